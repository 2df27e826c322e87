"""Daily price bars: returns, rolling statistics, weekly bars and cross-ticker views.

Bars are cleaned once: repeated (ticker, day) rows are exact copies and count
once, and rows without a close are dropped. Per-ticker windows are bounded by
the trading calendar (about 252 rows a year per ticker), so partitioning
windows by ticker keeps every window partition small at any table size.
"""

from __future__ import annotations

import numpy as np

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import tiles
from strata.operators.matrix import pair_moments, pearson_from_moments
from strata.operators.windows import slice_rows
from strata.operators.relational import dedupe_on, series_spread
from strata.operators.stats import equal_width_bin_by
from strata.sources.tables import read_table, saved


def clean_bars(spark: SparkSession, data_dir: str, *columns: str, keep_null_close: bool = False) -> DataFrame:
    """Bars with repeated (ticker, day) copies merged and, unless kept, rows without a close dropped."""
    cols = ["ticker", "day", *[c for c in columns if c not in ("ticker", "day")]]
    if not keep_null_close and "close" not in cols:
        cols.append("close")
    bars = dedupe_on(read_table(spark, data_dir, "stock_bars", *cols), ["ticker", "day"])
    return bars if keep_null_close else bars.filter(F.col("close").isNotNull())


def _by_ticker() -> Window:
    return Window.partitionBy("ticker").orderBy("day")


def with_returns(bars: DataFrame) -> DataFrame:
    """ret = close / previous row's close - 1, NULL on a ticker's first row."""
    prev = F.lag("close").over(_by_ticker())
    return bars.withColumn("ret", F.try_divide(F.col("close"), prev) - F.lit(1.0))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Close and its change over the ticker's previous trading row, per (ticker, day)."""
    return with_returns(clean_bars(spark, data_dir, "close")).select("ticker", "day", "close", "ret")


def rolling_means(spark: SparkSession, data_dir: str, periods: int = 30) -> DataFrame:
    """Trailing mean of close over ``periods`` rows; NULL until the window is full."""
    w = _by_ticker().rowsBetween(1 - periods, 0)
    bars = clean_bars(spark, data_dir, "close")
    return bars.select("ticker", "day", "close",
                       F.when(F.count("close").over(w) == periods, F.avg("close").over(w)).alias(f"ma{periods}"))


def bollinger_bands(spark: SparkSession, data_dir: str, periods: int = 20, width: float = 2.0) -> DataFrame:
    """Rolling mean of close plus and minus ``width`` rolling sample deviations."""
    w = _by_ticker().rowsBetween(1 - periods, 0)
    full = F.count("close").over(w) == periods
    mid = F.avg("close").over(w)
    sd = F.stddev_samp("close").over(w)
    bars = clean_bars(spark, data_dir, "close")
    return bars.select("ticker", "day", F.when(full, mid).alias("mid"),
                       F.when(full, mid + F.lit(width) * sd).alias("upper"),
                       F.when(full, mid - F.lit(width) * sd).alias("lower"))


def volatility(spark: SparkSession, data_dir: str, year: int = 2024) -> DataFrame:
    """Sample deviation of daily returns over all days and within one calendar year."""
    rets = with_returns(clean_bars(spark, data_dir, "close"))
    in_year = (F.year("day") == year) & F.col("ret").isNotNull()
    return rets.groupBy("ticker").agg(
        F.count("ret").alias("n"), F.stddev_samp("ret").alias("sd_all"),
        F.count_if(in_year).alias(f"n_{year}"),
        F.stddev_samp(F.when(in_year, F.col("ret"))).alias(f"sd_{year}"))


def return_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Worst and best daily return per ticker with the earliest day each occurs."""
    rets = with_returns(clean_bars(spark, data_dir, "close")).filter(F.col("ret").isNotNull())
    return rets.groupBy("ticker").agg(
        F.min_by("day", F.struct("ret", "day")).alias("min_day"), F.min("ret").alias("min_ret"),
        F.min_by("day", F.struct((-F.col("ret")).alias("neg"), "day")).alias("max_day"),
        F.max("ret").alias("max_ret"))


def weekly_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly bars (weeks start on Monday) from daily bars."""
    bars = clean_bars(spark, data_dir, "open", "high", "low", "close", "volume")
    week = F.date_sub(F.col("day"), F.weekday("day")).alias("week")
    return bars.groupBy("ticker", week).agg(
        F.min_by("open", "day").alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", "day").alias("close"), F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("days"))


def return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of daily returns for every ticker pair over shared days.

    Returns form a sparse day-by-ticker matrix; the pair statistics are its
    blocked Gram products, never a per-day pairing of tickers.
    """
    rets = with_returns(clean_bars(spark, data_dir, "close")).filter(F.col("ret").isNotNull())
    return _pair_correlation(rets.select("ticker", "day", F.col("ret").alias("x")))


def _pair_correlation(series: DataFrame) -> DataFrame:
    tickers = series.select("ticker").distinct().withColumn("tid", F.xxhash64("ticker"))
    cells = series.join(tickers, "ticker").select(F.unix_date("day").alias("d"), "tid", "x")
    moments = pair_moments(cells, "d", "tid", "x").filter(F.col("a") != F.col("b"))
    names_a = tickers.select(F.col("tid").alias("a"), F.col("ticker").alias("name_a"))
    names_b = tickers.select(F.col("tid").alias("b"), F.col("ticker").alias("name_b"))
    named = moments.join(names_a, "a").join(names_b, "b")
    r = pearson_from_moments(F.col("n"), F.col("sum_a"), F.col("sum_b"), F.col("sum_aa"),
                             F.col("sum_bb"), F.col("sum_ab"))
    swap = F.col("name_a") > F.col("name_b")
    return named.select(F.when(swap, F.col("name_b")).otherwise(F.col("name_a")).alias("ticker_a"),
                        F.when(swap, F.col("name_a")).otherwise(F.col("name_b")).alias("ticker_b"),
                        "n", r.alias("r"))


def close_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of closing prices for every ticker pair over the days both have a close.

    Same blocked day-by-ticker Gram products as the return correlation.
    """
    return _pair_correlation(clean_bars(spark, data_dir, "close").select("ticker", "day", F.col("close").alias("x")))


def return_histogram(spark: SparkSession, data_dir: str, year: int = 2024, bins: int = 100) -> DataFrame:
    """Per ticker, an equal-width histogram of the daily returns dated in one year, empty bins included."""
    rets = with_returns(clean_bars(spark, data_dir, "close")).filter(
        F.col("ret").isNotNull() & (F.year("day") == year)).select("ticker", "ret")
    ranges = rets.groupBy("ticker").agg(F.min("ret").alias("lo"), F.max("ret").alias("hi")).withColumn(
        "width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    counts = (rets.join(ranges, "ticker")
              .groupBy("ticker", equal_width_bin_by(F.col("ret"), F.col("lo"), F.col("width"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = ranges.select("ticker", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["ticker", "bin"], "left")
            .select("ticker", F.col("bin").cast("int"), (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("left_edge"),
                    F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")))


def close_side_by_side(spark: SparkSession, data_dir: str, count: int = 3) -> DataFrame:
    """Closes of the alphabetically first ``count`` tickers side by side per day."""
    bars = clean_bars(spark, data_dir, "close")
    chosen = [r["ticker"] for r in bars.select("ticker").distinct().orderBy("ticker").limit(count).collect()]
    wide = (bars.filter(F.col("ticker").isin(chosen)).groupBy("day")
            .agg(*[F.max(F.when(F.col("ticker") == t, F.col("close"))).alias(f"close_{i + 1}")
                   for i, t in enumerate(chosen)]))
    for i in range(len(chosen), count):
        wide = wide.withColumn(f"close_{i + 1}", F.lit(None).cast("double"))
    return wide


def max_close_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row on which a ticker closed at its highest close, ties kept."""
    bars = clean_bars(spark, data_dir, "close", "volume")
    top = bars.groupBy("ticker").agg(F.max("close").alias("close"))
    return bars.join(top, ["ticker", "close"], "left_semi").select("ticker", "day", "close", "volume")


def volume_stacked_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower and upper bound of each ticker's volume layer, stacked in ticker order per day."""
    bars = clean_bars(spark, data_dir, "volume", keep_null_close=True)
    w = Window.partitionBy("day").orderBy("ticker").rowsBetween(Window.unboundedPreceding, 0)
    upper = F.sum("volume").over(w)
    return bars.select("day", "ticker", (upper - F.col("volume")).alias("lower"), upper.alias("upper"))


def close_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closes of the two alphabetically first tickers per day and their difference."""
    bars = clean_bars(spark, data_dir, "close")
    chosen = [r["ticker"] for r in bars.select("ticker").distinct().orderBy("ticker").limit(2).collect()]
    if len(chosen) < 2:
        return spark.createDataFrame([], "day date, close_a double, close_b double, spread double")
    out = series_spread(bars, "day", "ticker", "close", chosen[0], chosen[1])
    return out.select("day", F.col("value_a").alias("close_a"), F.col("value_b").alias("close_b"), "spread")


def bars_by_position(spark: SparkSession, data_dir: str, start: int = 1000, stop: int = 2000) -> DataFrame:
    """Bars at 0-based positions start..stop-1 of the table ordered by (ticker, day)."""
    bars = clean_bars(spark, data_dir, "close")
    return slice_rows(bars, ["ticker", "day"], start, stop).select("position", "ticker", "day", "close")


def complete_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """A close for every ticker and trading day between its first and last known one.

    A known close holds until the ticker's next one; the days between are
    written out from their numbers in the common trading calendar.
    """
    bars = clean_bars(spark, data_dir, "close", keep_null_close=True)
    # One row per trading day, so numbering them in a single task stays small.
    days = saved(bars.select("day").distinct().withColumn("no", F.row_number().over(Window.orderBy("day"))), "trading-days")
    known = bars.filter(F.col("close").isNotNull() & ~F.isnan("close")).join(days, "day")
    until = F.coalesce(F.lead("no").over(Window.partitionBy("ticker").orderBy("no")) - 1, F.col("no"))
    held = known.withColumn("until", until).select(
        "ticker", "close", F.col("no").alias("from"), F.explode(F.sequence("no", "until")).alias("no"))
    return held.join(days, "no").select("ticker", "day", "close", (F.col("no") > F.col("from")).alias("filled"))


def _pair_covariance(n: np.ndarray, sums: np.ndarray, other_sums: np.ndarray, products: np.ndarray) -> np.ndarray:
    """Sample covariance from sums over the days two tickers share; 0 for fewer than two days."""
    return np.where(n >= 2, (products - sums * other_sums / np.maximum(n, 1)) / np.maximum(n - 1, 1), 0.0)


def risk_contributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each ticker adds to the variance of a portfolio that holds all of them in equal parts.

    Days by tickers, the returns and the days traded are two tiled matrices; their
    products give the covariance of all pairs at once.
    """
    rets = with_returns(clean_bars(spark, data_dir, "close")).filter(F.abs("ret") < float("inf")).select("ticker", "day", "ret")
    tickers = rets.groupBy("ticker").agg(F.count("*").alias("n"), F.avg("ret").alias("mean"))
    # One row per ticker and one per trading day, so numbering them in a single task stays small.
    tickers = saved(tickers.withColumn("i", F.row_number().over(Window.orderBy("ticker")) - 1), "tickers")
    days = saved(rets.select("day").distinct().withColumn("d", F.row_number().over(Window.orderBy("day")) - 1), "return-days")
    # Taking out each ticker's mean changes no covariance and keeps the sums small.
    cells = saved(rets.join(tickers, "ticker").join(days, "day").select("d", "i", (F.col("ret") - F.col("mean")).alias("r"), F.lit(1.0).alias("one")), "return-cells")
    r, traded = saved(tiles.from_cells(cells, "d", "i", "r"), "returns"), saved(tiles.from_cells(cells, "d", "i", "one"), "days-traded")
    r_t, traded_t = tiles.transpose(r), tiles.transpose(traded)
    sums = saved(tiles.multiply(r_t, traded), "return-sums")
    covariance = saved(tiles.elementwise(_pair_covariance, tiles.multiply(traded_t, traded), sums, tiles.transpose(sums),
                                         tiles.multiply(r_t, r)), "covariance")
    weight = 1.0 / max(tickers.count(), 1)
    return (tickers.join(tiles.row_sums(covariance), "i").join(tiles.diagonal(covariance), "i")
            .select("ticker", "n", F.col("v").alias("variance"), (F.col("total") * weight * weight).alias("contribution")))


# Reference SQL (DuckDB).

_BARS_CTE = """
WITH bars AS (SELECT DISTINCT * FROM stock_bars WHERE close IS NOT NULL),
r AS (SELECT ticker, day, close, volume, open, high, low,
             close / lag(close) OVER (PARTITION BY ticker ORDER BY day) - 1 AS ret FROM bars)
"""

DAILY_RETURNS_SQL = _BARS_CTE + "SELECT ticker, day, close, ret FROM r"

ROLLING_MEANS_SQL = _BARS_CTE + """
SELECT ticker, day, close,
  CASE WHEN count(close) OVER w = 30 THEN avg(close) OVER w END AS ma30
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN 29 PRECEDING AND CURRENT ROW)
"""

BOLLINGER_BANDS_SQL = _BARS_CTE + """
SELECT ticker, day,
  CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w END AS mid,
  CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w + 2 * stddev_samp(close) OVER w END AS upper,
  CASE WHEN count(close) OVER w = 20 THEN avg(close) OVER w - 2 * stddev_samp(close) OVER w END AS lower
FROM bars WINDOW w AS (PARTITION BY ticker ORDER BY day ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
"""

VOLATILITY_SQL = _BARS_CTE + """
SELECT ticker, count(*)::BIGINT AS n, stddev_samp(ret) AS sd_all,
  count(*) FILTER (WHERE year(day) = 2024)::BIGINT AS n_2024,
  stddev_samp(ret) FILTER (WHERE year(day) = 2024) AS sd_2024
FROM r WHERE ret IS NOT NULL GROUP BY ticker
"""

RETURN_EXTREMES_SQL = _BARS_CTE + """
SELECT ticker, arg_min(day, (ret, day)) AS min_day, min(ret) AS min_ret,
       arg_min(day, (-ret, day)) AS max_day, max(ret) AS max_ret
FROM r WHERE ret IS NOT NULL GROUP BY ticker
"""

WEEKLY_OHLC_SQL = _BARS_CTE + """
SELECT ticker, CAST(day - (isodow(day) - 1) * INTERVAL 1 DAY AS DATE) AS week,
  arg_min(open, day) AS open, max(high) AS high, min(low) AS low, arg_max(close, day) AS close,
  sum(volume)::BIGINT AS volume, count(*)::BIGINT AS days
FROM bars GROUP BY 1, 2
"""

RETURN_CORRELATION_SQL = _BARS_CTE + """
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 2 AND stddev_pop(a.ret) > 0 AND stddev_pop(b.ret) > 0
       THEN corr(a.ret, b.ret) END AS r
FROM r a JOIN r b ON a.day = b.day AND a.ticker < b.ticker
WHERE a.ret IS NOT NULL AND b.ret IS NOT NULL GROUP BY 1, 2
"""

CLOSE_SIDE_BY_SIDE_SQL = _BARS_CTE + """,
t AS (SELECT ticker, row_number() OVER (ORDER BY ticker) AS k FROM (SELECT DISTINCT ticker FROM bars))
SELECT day, max(close) FILTER (WHERE k = 1) AS close_1, max(close) FILTER (WHERE k = 2) AS close_2,
       max(close) FILTER (WHERE k = 3) AS close_3
FROM bars JOIN t USING (ticker) WHERE k <= 3 GROUP BY day
"""

MAX_CLOSE_DAYS_SQL = _BARS_CTE + """
SELECT ticker, day, close, volume FROM bars b
WHERE close = (SELECT max(close) FROM bars m WHERE m.ticker = b.ticker)
"""

VOLUME_STACKED_TOTALS_SQL = """
WITH bars AS (SELECT DISTINCT * FROM stock_bars)
SELECT day, ticker,
  (sum(volume) OVER w - volume)::BIGINT AS lower, (sum(volume) OVER w)::BIGINT AS upper
FROM bars WINDOW w AS (PARTITION BY day ORDER BY ticker ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

BARS_BY_POSITION_SQL = _BARS_CTE + """
SELECT position, ticker, day, close FROM (
  SELECT (row_number() OVER (ORDER BY ticker, day) - 1)::BIGINT AS position, ticker, day, close FROM bars)
WHERE position BETWEEN 1000 AND 1999
"""

CLOSE_SPREAD_SQL = _BARS_CTE + """,
t AS (SELECT ticker, row_number() OVER (ORDER BY ticker) AS k FROM (SELECT DISTINCT ticker FROM bars))
SELECT day, close_a, close_b, close_a - close_b AS spread FROM (
  SELECT day, max(close) FILTER (WHERE k = 1) AS close_a, max(close) FILTER (WHERE k = 2) AS close_b
  FROM bars JOIN t USING (ticker) WHERE k <= 2 AND (SELECT count(*) FROM t) >= 2 GROUP BY day)
"""

CLOSE_CORRELATION_SQL = _BARS_CTE + """
SELECT a.ticker AS ticker_a, b.ticker AS ticker_b, count(*)::BIGINT AS n,
  CASE WHEN count(*) >= 2 AND stddev_pop(a.close) > 0 AND stddev_pop(b.close) > 0
       THEN corr(a.close, b.close) END AS r
FROM bars a JOIN bars b ON a.day = b.day AND a.ticker < b.ticker GROUP BY 1, 2
"""

RETURN_HISTOGRAM_SQL = _BARS_CTE + """,
y AS (SELECT ticker, ret FROM r WHERE ret IS NOT NULL AND year(day) = 2024),
g AS (SELECT ticker, min(ret) AS lo, (max(ret) - min(ret)) / 100 AS width FROM y GROUP BY ticker),
b AS (SELECT y.ticker, CASE WHEN width = 0 THEN 1
             ELSE least(100, 1 + (SELECT count(*) FROM range(1, 100) e(k) WHERE ret >= lo + k * width)) END AS bin
      FROM y JOIN g USING (ticker)),
grid AS (SELECT ticker, lo, width, range::INT AS bin FROM g, range(1, 101))
SELECT grid.ticker, grid.bin, lo + (grid.bin - 1) * width AS left_edge, count(b.bin)::BIGINT AS n
FROM grid LEFT JOIN b ON b.ticker = grid.ticker AND b.bin = grid.bin GROUP BY grid.ticker, grid.bin, lo, width
"""

COMPLETE_CALENDAR_SQL = """
WITH b AS (SELECT DISTINCT ticker, day, CASE WHEN isnan(close) THEN NULL ELSE close END AS close FROM stock_bars),
span AS (SELECT ticker, min(day) AS a, max(day) AS z FROM b WHERE close IS NOT NULL GROUP BY ticker),
grid AS (SELECT ticker, day FROM span JOIN (SELECT DISTINCT day FROM stock_bars) ON day BETWEEN a AND z)
SELECT ticker, day, last_value(close IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY day) AS close, close IS NULL AS filled
FROM grid LEFT JOIN b USING (ticker, day)
"""

RISK_CONTRIBUTIONS_SQL = """
WITH b AS (SELECT DISTINCT ticker, day, close FROM stock_bars WHERE close IS NOT NULL),
p AS (SELECT ticker, day, close, lag(close) OVER (PARTITION BY ticker ORDER BY day) AS prev FROM b),
r AS (SELECT ticker, day, close / prev - 1 AS ret FROM p WHERE prev <> 0 AND isfinite(close / prev)),
k AS (SELECT count(DISTINCT ticker) AS k FROM r),
c AS (SELECT a.ticker, b.ticker AS other, coalesce(covar_samp(a.ret, b.ret), 0) AS cov FROM r a JOIN r b USING (day) GROUP BY 1, 2)
SELECT ticker, (SELECT count(*) FROM r WHERE r.ticker = c.ticker)::BIGINT AS n, sum(cov) FILTER (WHERE other = ticker) AS variance,
       sum(cov) / (SELECT k * k FROM k) AS contribution FROM c GROUP BY ticker
"""
