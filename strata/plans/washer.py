"""Washing-machine sensor documents: validation, de-duplication, statistics and features.

Three document shapes (fluid, voltage, drum) share one sparse table; each
measure is NULL outside its shape. Jobs read ``washer_docs`` from ``data_dir``.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.hashing import md5_below
from strata.functions.timefmt import epoch_ms_to_date
from strata.operators.features import PrincipalComponents
from strata.operators.stats import box_stats, covariance_aggs, equal_width_bin, fit_range, kde_on_grid, moment_aggs
from strata.operators.windows import forward_frame
from strata.session import scratch_path
from strata.sources.tables import read_table
from strata.streaming.alerts import threshold_alerts
from strata.streaming.runner import run_to_parquet, stream_table

MEASURES = ["temperature", "hardness", "flowrate", "voltage", "frequency", "speed"]
# Fields each event type must carry; every other measure field must be NULL.
SHAPES = {
    "fluid": ["temperature", "hardness", "flowrate", "fluidlevel"],
    "voltage": ["voltage", "frequency"],
    "drum": ["speed"],
}
SHAPE_FIELDS = ["temperature", "hardness", "flowrate", "fluidlevel", "voltage", "frequency", "speed"]
WINDOW_MEASURES = ["temperature", "voltage", "flowrate", "frequency", "hardness", "speed"]
# Declared layout of a washer document, used when the table is read as a stream.
DOC_SCHEMA = ("doc_id string, washer_id string, event_type string, ts bigint, count bigint, temperature bigint, "
              "hardness bigint, flowrate bigint, fluidlevel string, voltage bigint, frequency bigint, speed bigint")


def docs(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Washer documents as stored, copies included."""
    return read_table(spark, data_dir, "washer_docs", *columns)


def daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents per UTC day and event type (documents without ts skipped)."""
    d = docs(spark, data_dir, "ts", "event_type").filter(F.col("ts").isNotNull())
    return d.groupBy(epoch_ms_to_date("ts").alias("day"), "event_type").agg(F.count(F.lit(1)).alias("n"))


def problem_of() -> F.Column:
    """First shape problem of a document, NULL when it is valid."""
    et = F.col("event_type")
    known = et.isin(list(SHAPES))
    missing = F.lit(False)
    foreign = F.lit(False)
    for kind, needed in SHAPES.items():
        miss_k = F.lit(False)
        for f in needed:
            miss_k = miss_k | F.col(f).isNull()
        extra_k = F.lit(False)
        for f in SHAPE_FIELDS:
            if f not in needed:
                extra_k = extra_k | F.col(f).isNotNull()
        missing = missing | ((et == kind) & miss_k)
        foreign = foreign | ((et == kind) & extra_k)
    return (F.when(F.col("ts").isNull(), "no_ts").when(~F.coalesce(known, F.lit(False)), "unknown_type")
            .when(missing, "missing_field").when(foreign, "foreign_field"))


def validate_docs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Problem of every document; valid ones go to a clean table, the rest to quarantine."""
    checked = docs(spark, data_dir).withColumn("problem", problem_of())
    target = out_dir or scratch_path(spark, "washer-validate")
    checked.write.mode("errorifexists").partitionBy("problem").parquet(f"{target}/checked")
    landed = spark.read.parquet(f"{target}/checked")
    landed.filter(F.col("problem").isNull()).drop("problem").write.parquet(f"{target}/clean")
    landed.filter(F.col("problem").isNotNull()).write.parquet(f"{target}/quarantine")
    return landed.select("doc_id", "event_type", "problem")


def dedupe_docs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One document per group of copies (equal in all but doc_id), keeping the smallest id."""
    d = docs(spark, data_dir)
    content = [c for c in d.columns if c != "doc_id"]
    kept = d.groupBy(*content).agg(F.min("doc_id").alias("doc_id")).select("doc_id", *content)
    target = out_dir or scratch_path(spark, "washer-dedupe")
    kept.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def sensor_moments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Population moments of each measure over all stored rows, in one pass."""
    d = docs(spark, data_dir, *MEASURES)
    aggs = []
    for m in MEASURES:
        aggs.extend(moment_aggs(m, prefix=f"{m}__"))
    row = d.agg(*aggs)
    stats = ["n", "mean", "sd", "skewness", "kurtosis"]
    structs = [F.struct(F.lit(m).alias("measure"), *[F.col(f"{m}__{s}").alias(s) for s in stats])
               for m in MEASURES]
    return row.select(F.inline(F.array(*structs)))


def hardness_temperature_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per washer: population covariance and Pearson r of hardness and temperature."""
    d = docs(spark, data_dir, "washer_id", "hardness", "temperature")
    both = d.filter(F.col("hardness").isNotNull() & F.col("temperature").isNotNull())
    return both.groupBy("washer_id").agg(*covariance_aggs("hardness", "temperature"))


def window_features(spark: SparkSession, data_dir: str, following: int = 10) -> DataFrame:
    """Min and max of each measure over a document and the next ``following`` of its washer."""
    d = docs(spark, data_dir, "doc_id", "washer_id", "ts", *WINDOW_MEASURES).filter(F.col("ts").isNotNull())
    aggs = {}
    for m in WINDOW_MEASURES:
        aggs[f"min_{m}"] = F.min(m)
        aggs[f"max_{m}"] = F.max(m)
    framed = forward_frame(d, ["washer_id"], ["ts", "doc_id"], following, aggs)
    names = list(aggs)
    complete = F.lit(True)
    for n in names:
        complete = complete & F.col(n).isNotNull()
    return framed.filter(complete).select("doc_id", "washer_id", "ts", *names)


def window_feature_names() -> list[str]:
    """The twelve min/max feature columns of ``window_features`` in order."""
    out = []
    for m in WINDOW_MEASURES:
        out += [f"min_{m}", f"max_{m}"]
    return out


def pca_projection(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Scores of the windowed features on their first ``k`` principal components."""
    feats = window_features(spark, data_dir).checkpoint(eager=True)
    names = window_feature_names()
    pca = PrincipalComponents.fit(feats, names, k)
    return feats.select("doc_id", *pca.score_columns([f"pc{i + 1}" for i in range(k)]))


def run_chart_sample(spark: SparkSession, data_dir: str, start_ms: int = 1710201600000,
                     end_ms: int = 1710806400000, fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """Repeatable hash sample of fluid readings inside [start_ms, end_ms)."""
    d = docs(spark, data_dir, "doc_id", "ts", "hardness", "temperature", "flowrate")
    keep = (F.col("hardness").isNotNull() & F.col("temperature").isNotNull() & F.col("flowrate").isNotNull()
            & (F.col("ts") >= start_ms) & (F.col("ts") < end_ms))
    return d.filter(keep).filter(md5_below(fraction, seed, "doc_id"))


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each column's position, name, type and non-null count, with the table's row count."""
    d = docs(spark, data_dir)
    fields = d.schema.fields
    row = d.agg(F.count(F.lit(1)).alias("_rows"), *[F.count(F.col(f.name)).alias(f"_nn{i}")
                                                    for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                        F.lit(f.dataType.simpleString()).alias("data_type"),
                        F.col(f"_nn{i}").alias("non_null"), F.col("_rows").alias("rows"))
               for i, f in enumerate(fields)]
    return row.select(F.inline(F.array(*structs)))


def speed_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot numbers of drum speed per washer."""
    d = docs(spark, data_dir, "washer_id", "speed")
    return box_stats(d, ["washer_id"], "speed")


def voltage_histogram(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of voltage with counts and densities; empty bins included."""
    d = docs(spark, data_dir, "voltage").filter(F.col("voltage").isNotNull())
    total, lo, hi = fit_range(d, "voltage")
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if not total:
        return all_bins.select("bin", *[F.lit(None).cast("double").alias(c) for c in ("left_edge", "right_edge")],
                               F.lit(0).cast("long").alias("n"), F.lit(None).cast("double").alias("density"))
    width = (hi - lo) / bins
    counts = d.groupBy(equal_width_bin(F.col("voltage").cast("double"), lo, width, bins).alias("bin")) \
              .agg(F.count(F.lit(1)).alias("n"))
    out = all_bins.join(counts, "bin", "left").withColumn("n", F.coalesce(F.col("n"), F.lit(0).cast("long")))
    density = (F.col("n") / F.lit(float(total * width))) if width else F.lit(None).cast("double")
    return out.select("bin", (F.lit(float(lo)) + (F.col("bin") - 1) * F.lit(float(width))).alias("left_edge"),
                      (F.lit(float(lo)) + F.col("bin") * F.lit(float(width))).alias("right_edge"),
                      "n", density.alias("density"))


def temperature_density(spark: SparkSession, data_dir: str, points: int = 64) -> DataFrame:
    """Gaussian kernel density of temperature on an even grid of ``points`` over its range."""
    d = docs(spark, data_dir, "temperature")
    return kde_on_grid(d, "temperature", points)


def temperature_alerts(spark: SparkSession, data_dir: str, limit: int = 100,
                       out_dir: str | None = None) -> DataFrame:
    """Streaming alert: each temperature reading labelled safe (<= limit) or critical, published to a sink."""
    stream = stream_table(spark, data_dir, "washer_docs", DOC_SCHEMA, max_files_per_trigger=1)
    alerts = threshold_alerts(stream, "temperature", limit, ["doc_id", "washer_id", "ts"])
    target = run_to_parquet(alerts, "washer-alerts", out_dir=out_dir)
    return spark.read.parquet(target)


# Reference SQL (DuckDB).

DAILY_COUNTS_SQL = """
SELECT CAST(to_timestamp(ts / 1000) AS DATE) AS day, event_type, count(*)::BIGINT AS n
FROM washer_docs WHERE ts IS NOT NULL GROUP BY 1, 2
"""

VALIDATE_DOCS_SQL = """
SELECT doc_id, event_type,
  CASE WHEN ts IS NULL THEN 'no_ts'
       WHEN coalesce(event_type NOT IN ('fluid', 'voltage', 'drum'), true) THEN 'unknown_type'
       WHEN (event_type = 'fluid' AND (temperature IS NULL OR hardness IS NULL OR flowrate IS NULL OR fluidlevel IS NULL))
         OR (event_type = 'voltage' AND (voltage IS NULL OR frequency IS NULL))
         OR (event_type = 'drum' AND speed IS NULL) THEN 'missing_field'
       WHEN (event_type = 'fluid' AND (voltage IS NOT NULL OR frequency IS NOT NULL OR speed IS NOT NULL))
         OR (event_type = 'voltage' AND (temperature IS NOT NULL OR hardness IS NOT NULL OR flowrate IS NOT NULL
                                         OR fluidlevel IS NOT NULL OR speed IS NOT NULL))
         OR (event_type = 'drum' AND (temperature IS NOT NULL OR hardness IS NOT NULL OR flowrate IS NOT NULL
                                      OR fluidlevel IS NOT NULL OR voltage IS NOT NULL OR frequency IS NOT NULL))
         THEN 'foreign_field' END AS problem
FROM washer_docs
"""

DEDUPE_DOCS_SQL = """
SELECT min(doc_id) AS doc_id, washer_id, event_type, ts, count, temperature, hardness, flowrate, fluidlevel,
       voltage, frequency, speed
FROM washer_docs GROUP BY ALL
"""

SENSOR_MOMENTS_SQL = """
WITH v AS (
  SELECT m.measure, m.x FROM washer_docs,
  LATERAL (VALUES ('temperature', temperature::DOUBLE), ('hardness', hardness::DOUBLE), ('flowrate', flowrate::DOUBLE),
                  ('voltage', voltage::DOUBLE), ('frequency', frequency::DOUBLE), ('speed', speed::DOUBLE)) m(measure, x)),
s AS (SELECT measure, count(x) AS n, avg(x) AS mean FROM v GROUP BY measure),
c AS (SELECT s.measure, s.n, s.mean, avg((x - mean) ^ 2) AS m2, avg((x - mean) ^ 3) AS m3, avg((x - mean) ^ 4) AS m4
      FROM s LEFT JOIN v ON v.measure = s.measure AND v.x IS NOT NULL GROUP BY s.measure, s.n, s.mean)
SELECT measure, n::BIGINT AS n, mean, CASE WHEN n > 0 THEN sqrt(m2) END AS sd,
       CASE WHEN n > 0 AND m2 > 0 THEN m3 / m2 ^ 1.5 END AS skewness,
       CASE WHEN n > 0 AND m2 > 0 THEN m4 / m2 ^ 2 END AS kurtosis
FROM c
"""

HARDNESS_TEMPERATURE_CORR_SQL = """
SELECT washer_id, count(*)::BIGINT AS n, covar_pop(hardness, temperature) AS cov,
  CASE WHEN stddev_pop(hardness) > 0 AND stddev_pop(temperature) > 0
       THEN covar_pop(hardness, temperature) / (stddev_pop(hardness) * stddev_pop(temperature)) END AS r
FROM washer_docs WHERE hardness IS NOT NULL AND temperature IS NOT NULL GROUP BY washer_id
"""

WINDOW_FEATURES_SQL = """
SELECT * FROM (
  SELECT doc_id, washer_id, ts,
""" + ",\n".join(f"    min({m}) OVER w AS min_{m}, max({m}) OVER w AS max_{m}" for m in WINDOW_MEASURES) + """
  FROM washer_docs WHERE ts IS NOT NULL
  WINDOW w AS (PARTITION BY washer_id ORDER BY ts, doc_id ROWS BETWEEN CURRENT ROW AND 10 FOLLOWING))
WHERE """ + " AND ".join(f"min_{m} IS NOT NULL AND max_{m} IS NOT NULL" for m in WINDOW_MEASURES)

RUN_CHART_SAMPLE_SQL = """
SELECT doc_id, ts, hardness, temperature, flowrate FROM washer_docs
WHERE hardness IS NOT NULL AND temperature IS NOT NULL AND flowrate IS NOT NULL
  AND ts >= 1710201600000 AND ts < 1710806400000
  AND ('0x' || substr(md5('42:' || doc_id), 1, 8))::UBIGINT < 0.1 * 4294967296
"""

TABLE_INFO_SQL = """
SELECT (row_number() OVER ())::INT AS position, column_name, data_type, non_null, rows FROM (
  SELECT * FROM (VALUES
""" + ",\n".join(
    f"    ({i}, '{c}', '{t}', (SELECT count({c}) FROM washer_docs)::BIGINT, (SELECT count(*) FROM washer_docs)::BIGINT)"
    for i, (c, t) in enumerate([("doc_id", "string"), ("washer_id", "string"), ("event_type", "string"),
                                ("ts", "bigint"), ("count", "bigint"), ("temperature", "bigint"),
                                ("hardness", "bigint"), ("flowrate", "bigint"), ("fluidlevel", "string"),
                                ("voltage", "bigint"), ("frequency", "bigint"), ("speed", "bigint")])
) + """
  ) t(i, column_name, data_type, non_null, rows) ORDER BY i)
"""

SPEED_BOX_STATS_SQL = """
WITH q AS (
  SELECT washer_id, count(*)::BIGINT AS n, quantile_cont(speed, 0.25) AS q1, quantile_cont(speed, 0.5) AS median,
         quantile_cont(speed, 0.75) AS q3
  FROM washer_docs WHERE speed IS NOT NULL GROUP BY washer_id)
SELECT q.washer_id, n, q1, median, q3,
  min(speed) FILTER (WHERE speed >= q1 - 1.5 * (q3 - q1)) AS lower_whisker,
  max(speed) FILTER (WHERE speed <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  count(*) FILTER (WHERE speed < q1 - 1.5 * (q3 - q1) OR speed > q3 + 1.5 * (q3 - q1))::BIGINT AS outliers
FROM q JOIN washer_docs w ON w.washer_id = q.washer_id AND w.speed IS NOT NULL
GROUP BY q.washer_id, n, q1, median, q3
"""

VOLTAGE_HISTOGRAM_SQL = """
WITH v AS (SELECT voltage::DOUBLE AS x FROM washer_docs WHERE voltage IS NOT NULL),
s AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS total, (max(x) - min(x)) / 10 AS width FROM v),
b AS (SELECT CASE WHEN width = 0 THEN 1
                  ELSE least(10, greatest(1, (SELECT count(*) FROM range(1, 11) e(k) WHERE x >= lo + k * width) + 1)) END AS bin
      FROM v, s),
bins AS (SELECT range::INT AS bin FROM range(1, 11))
SELECT bins.bin, lo + (bins.bin - 1) * width AS left_edge, lo + bins.bin * width AS right_edge,
       count(b.bin)::BIGINT AS n, CASE WHEN width > 0 THEN count(b.bin) / (total * width) END AS density
FROM bins CROSS JOIN s LEFT JOIN b ON b.bin = bins.bin
GROUP BY bins.bin, lo, width, total
"""

TEMPERATURE_DENSITY_SQL = """
WITH v AS (SELECT temperature::DOUBLE AS x FROM washer_docs WHERE temperature IS NOT NULL),
s AS (SELECT count(*) AS n, stddev_samp(x) AS sd, min(x) AS lo, max(x) AS hi FROM v),
p AS (SELECT n, lo, hi, pow(4 * pow(sd, 5) / (3 * n), 0.2) AS h FROM s WHERE n >= 2 AND sd > 0),
g AS (SELECT range::INT AS i, lo + range * (hi - lo) / 63 AS grid, n, h FROM p, range(64))
SELECT i, grid, sum(exp(-(((grid - x) / h) ^ 2) / 2) / sqrt(2 * pi())) / (n * h) AS density
FROM g, v GROUP BY i, grid, n, h
"""

TEMPERATURE_ALERTS_SQL = """
SELECT doc_id, washer_id, ts, temperature, CASE WHEN temperature <= 100 THEN 'safe' ELSE 'critical' END AS status
FROM washer_docs WHERE temperature IS NOT NULL
"""
