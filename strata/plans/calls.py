"""Emergency-call log analysis: when, where and why calls happen.

Every job reads ``emergency_calls`` from ``data_dir``, counts each ``call_id``
once (repeated rows are exact copies) and derives the call reason from the
title text before its first colon.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.textrules import prefix_before, trim_space
from strata.functions.timefmt import parse_wall_time
from strata.operators.regression import line_fit_aggs
from strata.operators.relational import (align_arithmetic, dedupe_on, top_k, top_n_per_group, with_minmax_shade,
                                         with_share_of_total)
from strata.session import scratch_path
from strata.sources.files import read_json_lines, read_text_lines, write_json_lines, write_text_lines
from strata.sources.registers import read_register, register_index, write_register
from strata.sources.tables import read_table, saved

DAY_NAMES = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]

CALL_COLUMNS = ["call_id", "lat", "lng", "description", "zip", "title", "time_stamp", "twp",
                "addr", "e"]
CALL_SCHEMA = ("call_id bigint, lat double, lng double, description string, zip string, "
               "title string, time_stamp string, twp string, addr string, e int, reason string")


def reason_of(title) -> F.Column:
    """Upper-cased, trimmed text before the first ':'; NULL without a colon."""
    return F.upper(trim_space(prefix_before(title, ":")))


def distinct_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """One row per call_id, with only the columns a job needs."""
    cols = ["call_id", *[c for c in columns if c != "call_id"]]
    return dedupe_on(read_table(spark, data_dir, "emergency_calls", *cols), ["call_id"])


def timed_calls(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Distinct calls whose time_stamp parses strictly, with the wall time as ``ts``."""
    calls = distinct_calls(spark, data_dir, "time_stamp", *columns)
    return calls.withColumn("ts", parse_wall_time("time_stamp")).filter(F.col("ts").isNotNull())


def reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and share of calls per reason."""
    calls = distinct_calls(spark, data_dir, "title")
    agg = calls.groupBy(reason_of("title").alias("reason")).agg(F.count(F.lit(1)).alias("n"))
    return with_share_of_total(agg, "n")


def top_places(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The k zip codes and k townships with the most calls (ties by value)."""
    calls = distinct_calls(spark, data_dir, "zip", "twp")
    parts = []
    for kind in ("zip", "twp"):
        counts = (calls.filter(F.col(kind).isNotNull())
                  .groupBy(F.col(kind).alias("value")).agg(F.count(F.lit(1)).alias("n")))
        ranked = top_k(counts, [F.col("n").desc(), F.col("value")], k)
        parts.append(ranked.select(F.lit(kind).alias("kind"), F.col("rank").cast("int"), "value", "n"))
    return parts[0].unionByName(parts[1])


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per calendar day and reason."""
    calls = timed_calls(spark, data_dir, "title")
    return (calls.groupBy(F.to_date("ts").alias("day"), reason_of("title").alias("reason"))
            .agg(F.count(F.lit(1)).alias("n")))


def weekday_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per weekday (0 = Monday) and reason, with the weekday's short name."""
    calls = timed_calls(spark, data_dir, "title")
    agg = (calls.groupBy(F.weekday("ts").alias("weekday_no"), reason_of("title").alias("reason"))
           .agg(F.count(F.lit(1)).alias("n")))
    names = F.array(*[F.lit(d) for d in DAY_NAMES])
    return agg.select(F.col("weekday_no").cast("int"),
                      F.element_at(names, F.col("weekday_no") + 1).alias("day_name"), "reason", "n")


def weekday_hour_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-by-hour call counts, one column per hour; empty cells are NULL."""
    calls = timed_calls(spark, data_dir).select(F.weekday("ts").alias("weekday_no"),
                                                 F.hour("ts").alias("hour"))
    cells = [F.nullif(F.count_if(F.col("hour") == h), F.lit(0)).alias(f"h{h:02d}") for h in range(24)]
    return calls.groupBy(F.col("weekday_no").cast("int").alias("weekday_no")).agg(*cells)


def weekday_month_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday-by-month call counts, one column per month (m01..m12); empty cells are NULL."""
    calls = timed_calls(spark, data_dir).select(F.weekday("ts").alias("weekday_no"), F.month("ts").alias("month"))
    cells = [F.nullif(F.count_if(F.col("month") == m), F.lit(0)).alias(f"m{m:02d}") for m in range(1, 13)]
    return calls.groupBy(F.col("weekday_no").cast("int").alias("weekday_no")).agg(*cells)


def profile_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Euclidean distance between every two weekdays' 24-hour call profiles.

    Profiles live in a table of at most 7 x 24 cells, so the pairing below is
    bounded by the weekday domain, not by the data.
    """
    wide = weekday_hour_crosstab(spark, data_dir)
    long = wide.select("weekday_no", F.posexplode(F.array(*[F.coalesce(F.col(f"h{h:02d}"), F.lit(0))
                                                           for h in range(24)])).alias("hour", "n"))
    a, b = long.alias("a"), long.alias("b")
    pairs = (a.join(b, (F.col("a.hour") == F.col("b.hour")) & (F.col("a.weekday_no") != F.col("b.weekday_no")))
             .groupBy(F.col("a.weekday_no").alias("weekday_a"), F.col("b.weekday_no").alias("weekday_b"))
             .agg(F.sqrt(F.sum((F.col("a.n") - F.col("b.n")) ** 2)).alias("distance")))
    w = Window.partitionBy("weekday_a").orderBy("distance", "weekday_b")
    return pairs.withColumn("nearest", F.row_number().over(w) == 1)


def monthly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares trend of monthly call counts per reason (m = 12*year + month)."""
    calls = timed_calls(spark, data_dir, "title")
    monthly = (calls.groupBy(reason_of("title").alias("reason"),
                             (F.year("ts") * 12 + F.month("ts")).alias("m"))
               .agg(F.count(F.lit(1)).alias("n")))
    return monthly.groupBy("reason").agg(F.count(F.lit(1)).alias("months"),
                                         *line_fit_aggs(F.col("n").cast("double"), F.col("m").cast("double")))


def township_shades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per township with a 0-to-1 shade and a 'TWP: n' label for a filled map."""
    calls = distinct_calls(spark, data_dir, "twp").filter(F.col("twp").isNotNull())
    agg = calls.groupBy("twp").agg(F.count(F.lit(1)).alias("n"))
    shaded = with_minmax_shade(agg, "n")
    return shaded.withColumn("label", F.concat(F.col("twp"), F.lit(": "), F.col("n").cast("string")))


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact distinct titles, townships, zips and reasons, with row and call counts."""
    raw = read_table(spark, data_dir, "emergency_calls", "call_id", "title", "twp", "zip")
    return raw.agg(F.count(F.lit(1)).alias("rows"),
                   F.count_distinct("call_id").alias("calls"),
                   F.count_distinct("title").alias("titles"),
                   F.count_distinct("twp").alias("twps"),
                   F.count_distinct("zip").alias("zips"),
                   F.count_distinct(reason_of("title")).alias("reasons"))


def first_per_township(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """The first ``n`` calls of every township in time order (ties by call_id)."""
    calls = timed_calls(spark, data_dir, "twp", "title").filter(F.col("twp").isNotNull())
    top = top_n_per_group(calls, ["twp"], ["ts", "call_id"], n)
    return top.select("twp", F.col("n").cast("int"), "call_id", "time_stamp", "title")


def township_year_change(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Calls per township in a year minus the year before, aligned on township (one-sided: NULL change)."""
    calls = timed_calls(spark, data_dir, "twp").filter(F.col("twp").isNotNull())
    per_year = calls.groupBy("twp", F.year("ts").alias("y")).agg(F.count(F.lit(1)).alias("n"))
    before = per_year.filter(F.col("y") == year - 1).select("twp", F.col("n").alias("n_before"))
    after = per_year.filter(F.col("y") == year).select("twp", F.col("n").alias("n_after"))
    return align_arithmetic(after, before, "twp", "n_after", "n_before", "-", "change").select(
        "twp", "n_before", "n_after", "change")


def json_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write distinct calls as JSON lines, one folder per reason, and read them back.

    The read uses the declared schema, so no type is inferred from the text.
    """
    calls = distinct_calls(spark, data_dir, *CALL_COLUMNS).withColumn("reason", reason_of("title"))
    target = out_dir or scratch_path(spark, "call-json")
    # The folder's name can't tell an empty reason from a missing one, so the rows keep theirs.
    write_json_lines(calls.withColumn("folder", F.col("reason")), target, partition_by=["folder"])
    return read_json_lines(spark, target, CALL_SCHEMA).select(*CALL_COLUMNS, "reason")


def township_register(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole log as sorted files: by township, the newest call first, with every call's position.

    ``<out_dir>/register`` holds the rows and ``<out_dir>/files`` the first and
    last township of each file, so that one township can be read alone
    (``strata.sources.registers.read_key``). Calls without a real time close
    their township, those without a township close the register.
    """
    base = out_dir or scratch_path(spark, "township-register")
    calls = distinct_calls(spark, data_dir, "twp", "time_stamp", "title")
    time = parse_wall_time("time_stamp").desc_nulls_last()
    write_register(calls, f"{base}/register", [F.col("twp").asc_nulls_last(), time, F.col("call_id").asc()])
    register_index(spark, f"{base}/register", "twp").write.parquet(f"{base}/files")
    return read_register(spark, f"{base}/register", spark.read.parquet(f"{base}/files")).select(
        "position", "twp", "time_stamp", "call_id", "title")


BLANKS = " \t\r\n"


def station_workload(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Calls, townships and the latest call of every station, from the descriptions as plain text.

    The descriptions are exported as text files (``<out_dir>/text``) and read back
    as records; those that name no station are set aside in ``<out_dir>/no-station``.
    """
    base = out_dir or scratch_path(spark, "station-workload")
    write_text_lines(distinct_calls(spark, data_dir, "description"), "description", f"{base}/text")
    parts = F.transform(F.split("description", ";"), lambda p: F.btrim(p, F.lit(BLANKS)))
    texts = read_text_lines(spark, f"{base}/text", "description").withColumn("parts", parts)
    is_station = F.transform("parts", lambda p: p.rlike(r"^(?i:station)[ \t\r\n]+[0-9]+\z"))
    found = texts.withColumn("at", F.array_position(is_station, True).cast("int")).select(
        "description", F.regexp_extract(F.get("parts", F.col("at") - 1), "[0-9]+", 0).alias("station"),
        F.when(F.col("at") > 1, F.nullif(F.get("parts", F.col("at") - 2), F.lit(""))).alias("township"),
        F.when(parse_wall_time(F.get("parts", "at")).isNotNull(), F.get("parts", "at")).alias("time"), "at")
    named = saved(found.withColumn("station", F.when(F.col("at") > 0, F.col("station"))), "station-calls")
    named.filter("station IS NULL").select("description").write.parquet(f"{base}/no-station")
    has = F.col("station").isNotNull()
    # Counting each township once first keeps a busy station's texts out of one task.
    by_township = named.groupBy("station", F.when(has, F.col("township")).alias("township")).agg(
        F.count("*").alias("n"), F.max(F.when(has, F.col("time"))).alias("last"))
    return by_township.groupBy("station").agg(F.sum("n").alias("n"), F.count("township").alias("townships"), F.max("last").alias("last_call"))


# Reference SQL (DuckDB) for the jobs above, over views named after the tables.

_CALLS_CTE = """
WITH calls AS (SELECT DISTINCT * FROM emergency_calls),
rc AS (SELECT *, CASE WHEN strpos(title, ':') > 0
                      THEN upper(regexp_replace(split_part(title, ':', 1), '^\\s+|\\s+$', '', 'g')) END AS reason,
              CASE WHEN regexp_full_match(time_stamp, '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                   THEN try_strptime(time_stamp, '%Y-%m-%d %H:%M:%S') END AS ts
       FROM calls)
"""

REASON_COUNTS_SQL = _CALLS_CTE + """
SELECT reason, count(*)::BIGINT AS n, count(*) / (SELECT count(*) FROM calls) AS share
FROM rc GROUP BY reason
"""

TOP_PLACES_SQL = _CALLS_CTE + """
SELECT kind, rank::INT AS rank, value, n FROM (
  SELECT kind, value, n, row_number() OVER (PARTITION BY kind ORDER BY n DESC, value) AS rank FROM (
    SELECT 'zip' AS kind, zip AS value, count(*)::BIGINT AS n FROM rc WHERE zip IS NOT NULL GROUP BY zip
    UNION ALL
    SELECT 'twp', twp, count(*)::BIGINT FROM rc WHERE twp IS NOT NULL GROUP BY twp))
WHERE rank <= 5
"""

DAILY_COUNTS_SQL = _CALLS_CTE + """
SELECT CAST(ts AS DATE) AS day, reason, count(*)::BIGINT AS n FROM rc WHERE ts IS NOT NULL GROUP BY 1, 2
"""

WEEKDAY_REASON_COUNTS_SQL = _CALLS_CTE + """
SELECT (isodow(ts) - 1)::INT AS weekday_no,
       ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][isodow(ts)] AS day_name,
       reason, count(*)::BIGINT AS n
FROM rc WHERE ts IS NOT NULL GROUP BY 1, 2, 3
"""

WEEKDAY_HOUR_CROSSTAB_SQL = _CALLS_CTE + """
SELECT (isodow(ts) - 1)::INT AS weekday_no,
""" + ",\n".join(
    f"       nullif(count(*) FILTER (WHERE hour(ts) = {h}), 0)::BIGINT AS h{h:02d}" for h in range(24)
) + """
FROM rc WHERE ts IS NOT NULL GROUP BY 1
"""

PROFILE_DISTANCES_SQL = _CALLS_CTE + """,
cells AS (SELECT (isodow(ts) - 1)::INT AS wd, hour(ts) AS h, count(*) AS n FROM rc WHERE ts IS NOT NULL GROUP BY 1, 2),
days AS (SELECT DISTINCT wd FROM cells),
grid AS (SELECT d.wd, h.h, coalesce(c.n, 0) AS n FROM days d CROSS JOIN range(24) h(h)
         LEFT JOIN cells c ON c.wd = d.wd AND c.h = h.h),
pairs AS (SELECT a.wd AS weekday_a, b.wd AS weekday_b, sqrt(sum((a.n - b.n) ^ 2)) AS distance
          FROM grid a JOIN grid b ON a.h = b.h AND a.wd <> b.wd GROUP BY 1, 2)
SELECT weekday_a, weekday_b, distance,
       row_number() OVER (PARTITION BY weekday_a ORDER BY distance, weekday_b) = 1 AS nearest
FROM pairs
"""

MONTHLY_TREND_SQL = _CALLS_CTE + """,
m AS (SELECT reason, year(ts) * 12 + month(ts) AS m, count(*) AS n FROM rc WHERE ts IS NOT NULL GROUP BY 1, 2)
SELECT reason, count(*)::BIGINT AS months,
       CASE WHEN var_pop(m) > 0 THEN regr_slope(n, m) END AS slope,
       CASE WHEN var_pop(m) > 0 THEN regr_intercept(n, m) END AS intercept,
       CASE WHEN var_pop(m) > 0 THEN regr_r2(n, m) END AS r2
FROM m GROUP BY reason
"""

TOWNSHIP_SHADES_SQL = _CALLS_CTE + """,
t AS (SELECT twp, count(*)::BIGINT AS n FROM rc WHERE twp IS NOT NULL GROUP BY twp)
SELECT twp, n,
       CASE WHEN max(n) OVER () = min(n) OVER () THEN 0.0
            ELSE (n - min(n) OVER ()) / (max(n) OVER () - min(n) OVER ()) END AS shade,
       twp || ': ' || n::VARCHAR AS label
FROM t
"""

DISTINCT_COUNTS_SQL = """
SELECT count(*)::BIGINT AS rows, count(DISTINCT call_id)::BIGINT AS calls,
       count(DISTINCT title)::BIGINT AS titles, count(DISTINCT twp)::BIGINT AS twps,
       count(DISTINCT zip)::BIGINT AS zips,
       count(DISTINCT CASE WHEN strpos(title, ':') > 0
                      THEN upper(regexp_replace(split_part(title, ':', 1), '^\\s+|\\s+$', '', 'g')) END)::BIGINT AS reasons
FROM emergency_calls
"""

FIRST_PER_TOWNSHIP_SQL = _CALLS_CTE + """
SELECT twp, n::INT AS n, call_id, time_stamp, title FROM (
  SELECT *, row_number() OVER (PARTITION BY twp ORDER BY ts, call_id) AS n
  FROM rc WHERE ts IS NOT NULL AND twp IS NOT NULL)
WHERE n <= 3
"""

JSON_EXPORT_SQL = _CALLS_CTE + """
SELECT call_id, lat, lng, description, zip, title, time_stamp, twp, addr, e, reason FROM rc
"""

TOWNSHIP_YEAR_CHANGE_SQL = _CALLS_CTE + """,
y AS (SELECT twp, year(ts) AS y, count(*)::BIGINT AS n FROM rc WHERE ts IS NOT NULL AND twp IS NOT NULL GROUP BY 1, 2),
b AS (SELECT twp, n AS n_before FROM y WHERE y = 2023),
a AS (SELECT twp, n AS n_after FROM y WHERE y = 2024)
SELECT coalesce(a.twp, b.twp) AS twp, n_before, n_after, n_after - n_before AS change
FROM a FULL OUTER JOIN b ON a.twp = b.twp
"""

WEEKDAY_MONTH_CROSSTAB_SQL = _CALLS_CTE + """
SELECT (isodow(ts) - 1)::INT AS weekday_no,
""" + ",\n".join(
    f"       nullif(count(*) FILTER (WHERE month(ts) = {m}), 0)::BIGINT AS m{m:02d}" for m in range(1, 13)
) + """
FROM rc WHERE ts IS NOT NULL GROUP BY 1
"""

TOWNSHIP_REGISTER_SQL = _CALLS_CTE + """
SELECT row_number() OVER (ORDER BY twp NULLS LAST, ts DESC NULLS LAST, call_id)::BIGINT AS position, twp, time_stamp, call_id, title FROM rc
"""

STATION_WORKLOAD_SQL = """
WITH p AS (SELECT DISTINCT call_id, list_transform(string_split(description, ';'), lambda t: trim(t, E' \\t\\r\\n')) AS parts FROM emergency_calls),
s AS (SELECT parts, list_position(list_transform(parts, lambda t: regexp_full_match(t, '(?i:station)[ \\t\\r\\n]+[0-9]+')), true) AS k FROM p),
f AS (SELECT CASE WHEN k > 0 THEN regexp_extract(parts[k], '[0-9]+') END AS station,
             CASE WHEN k > 1 THEN nullif(parts[k - 1], '') END AS township,
             CASE WHEN k > 0 AND regexp_full_match(parts[k + 1], '\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}')
                   AND try_strptime(parts[k + 1], '%Y-%m-%d %H:%M:%S') IS NOT NULL THEN parts[k + 1] END AS time FROM s)
SELECT station, count(*)::BIGINT AS n, count(DISTINCT township)::BIGINT AS townships, max(time) AS last_call FROM f GROUP BY station
"""
