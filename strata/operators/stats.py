"""Descriptive statistics as Spark aggregates.

Exact quantiles are computed from value counts: rows are first reduced to
(group, value, count) with a map-side partial aggregate, then the quantile
positions are looked up in running counts. No group's raw values are held in
one task; a group's distinct values are, only below a checked size limit.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def varies(v: Column) -> Column:
    """Aggregate: the value is not constant. Deviations summed over partitions can miss zero by rounding."""
    return F.min(v) < F.max(v)


def moment_aggs(value: str, prefix: str = "") -> list[Column]:
    """n, mean, population sd, skewness m3/sd^3 and non-excess kurtosis m4/sd^4."""
    v = F.col(value).cast("double")
    n, ok = F.count(v), varies(v)
    sd = F.when(ok, F.stddev_pop(v)).otherwise(F.lit(0.0))
    return [n.alias(f"{prefix}n"), F.avg(v).alias(f"{prefix}mean"), F.when(n > 0, sd).alias(f"{prefix}sd"),
            F.when(ok, F.skewness(v)).alias(f"{prefix}skewness"),
            F.when(ok, F.kurtosis(v) + F.lit(3.0)).alias(f"{prefix}kurtosis")]


def covariance_aggs(x: str, y: str) -> list[Column]:
    """n, population covariance and Pearson r over rows where both are present."""
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    sx, sy = F.stddev_pop(xv), F.stddev_pop(yv)
    cov = F.covar_pop(xv, yv)
    return [F.count_if(both).alias("n"), cov.alias("cov"),
            F.when(varies(xv) & varies(yv), cov / (sx * sy)).alias("r")]


def value_counts(df: DataFrame, by: Sequence[str], value: str) -> DataFrame:
    """(group..., value, cnt) for non-null values: the input of exact quantiles."""
    return (df.filter(F.col(value).isNotNull()).groupBy(*by, F.col(value).alias("_v"))
            .agg(F.count(F.lit(1)).alias("_cnt")))


def quantiles_from_counts(counts: DataFrame, by: Sequence[str], probs: dict[str, float]) -> DataFrame:
    """Linear-interpolation quantiles (position p*(n-1)) from (group, _v, _cnt) rows.

    Each distinct value covers the sorted positions [_lo, _hi]; the value at a
    position is found by a conditional max, a partial aggregate. Running counts
    come from ``ordered_cumsum``, which spreads a group's values over many tasks.
    Returns one row per group with ``n`` and one column per named probability.
    """
    from strata.operators.windows import ordered_cumsum

    cum = ordered_cumsum(counts, by, ["_v"], "_cnt", "_end")
    if by:
        totals = counts.groupBy(*[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)]).agg(F.sum("_cnt").alias("_n"))
        same = [F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)]
        cum = cum.join(totals, same).drop(*[f"_by{i}" for i in range(len(by))])
    else:
        total = counts.agg(F.sum("_cnt").alias("n")).first()["n"] or 0
        cum = cum.withColumn("_n", F.lit(total).cast("long"))
    cum = cum.withColumn("_hi", F.col("_end") - 1).withColumn("_lo", F.col("_end") - F.col("_cnt"))
    aggs = [F.first("_n").alias("n")]
    for name, p in probs.items():
        pos = F.lit(p) * (F.col("_n") - 1)
        k = F.floor(pos)
        k1 = F.least(k + 1, F.col("_n") - 1)
        at_k = F.max(F.when((F.col("_lo") <= k) & (k <= F.col("_hi")), F.col("_v")))
        at_k1 = F.max(F.when((F.col("_lo") <= k1) & (k1 <= F.col("_hi")), F.col("_v")))
        frac = F.max(pos - k)
        aggs.append((at_k.cast("double") + frac * (at_k1.cast("double") - at_k.cast("double"))).alias(name))
    return cum.groupBy(*by).agg(*aggs)


def exact_quantiles(df: DataFrame, by: Sequence[str], value: str, probs: dict[str, float]) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group (see ``quantiles_from_counts``)."""
    return quantiles_from_counts(value_counts(df, by, value), by, probs)


def box_stats(df: DataFrame, by: Sequence[str], value: str, k: float = 1.5) -> DataFrame:
    """Quartiles, whiskers at the last values within k*IQR, and the outlier count."""
    counts = value_counts(df, by, value)
    q = quantiles_from_counts(counts, by, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    fences = q.withColumn("_lo_f", F.col("q1") - F.lit(k) * (F.col("q3") - F.col("q1"))) \
              .withColumn("_hi_f", F.col("q3") + F.lit(k) * (F.col("q3") - F.col("q1")))
    joined = counts.join(fences.select(*by, "_lo_f", "_hi_f"), list(by))
    inside = (F.col("_v") >= F.col("_lo_f")) & (F.col("_v") <= F.col("_hi_f"))
    whiskers = joined.groupBy(*by).agg(
        F.min(F.when(inside, F.col("_v"))).alias("lower_whisker"),
        F.max(F.when(inside, F.col("_v"))).alias("upper_whisker"),
        F.sum(F.when(~inside, F.col("_cnt")).otherwise(F.lit(0))).alias("outliers"))
    return q.join(whiskers, list(by)).select(*by, "n", "q1", "median", "q3", "lower_whisker",
                                             "upper_whisker", "outliers")


def fit_range(df: DataFrame, value: str) -> tuple:
    """(count, min, max) of a column: the fitted state of equal-width binning."""
    row = df.agg(F.count(value).alias("n"), F.min(value).alias("lo"), F.max(value).alias("hi")).first()
    return row["n"], row["lo"], row["hi"]


def equal_width_bin(value: Column, lo, width, bins: int) -> Column:
    """Bin 1..bins of [lo + (b-1)*width, lo + b*width); the last bin also holds the maximum.

    All values fall in bin 1 when width is 0.
    """
    if not width:
        return F.lit(1)
    lo_c, w_c = F.lit(float(lo)), F.lit(float(width))
    guess = F.floor((value - lo_c) / w_c).cast("int") + 1
    left = lo_c + (guess - 1).cast("double") * w_c
    right = lo_c + guess.cast("double") * w_c
    fixed = F.when(value < left, guess - 1).when(value >= right, guess + 1).otherwise(guess)
    return F.least(F.greatest(fixed, F.lit(1)), F.lit(bins))


def kde_bandwidth_silverman(n: int, sd: float) -> float:
    """h = (4 sd^5 / (3 n))^(1/5)."""
    return (4.0 * sd ** 5 / (3.0 * n)) ** 0.2


def gaussian_kernel(u: Column) -> Column:
    """Standard normal density of a column."""
    return F.exp(-(u * u) / F.lit(2.0)) / F.lit(math.sqrt(2.0 * math.pi))


def equal_width_bin_by(value: Column, lo: Column, width: Column, bins: int) -> Column:
    """Per-row form of ``equal_width_bin`` where each group carries its own lo and width."""
    guess = F.floor(F.try_divide(value - lo, width)).cast("int") + 1
    left = lo + (guess - 1).cast("double") * width
    right = lo + guess.cast("double") * width
    fixed = F.when(value < left, guess - 1).when(value >= right, guess + 1).otherwise(guess)
    return F.when(width == 0, F.lit(1)).otherwise(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)))


def kde_on_grid(df: DataFrame, value: str, points: int, by: Sequence[str] = ()) -> DataFrame:
    """Gaussian kernel density on ``points`` even grid points between each group's min and max.

    Bandwidth h = (4 s^5 / (3 n))^(1/5) with s the sample deviation; groups with
    n < 2 or s = 0 give no rows. Values are reduced to (group, value, count)
    first, so each distinct value meets the grid once whatever the row count.
    Returns (by..., i, grid, density).
    """
    vals = df.filter(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_x"))
    fit = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp("_x").alias("_s"),
                                F.min("_x").alias("_lo"), F.max("_x").alias("_hi"))
    fit = fit.filter((F.col("_n") >= 2) & (F.col("_lo") < F.col("_hi"))).withColumn(
        "_h", F.pow(F.lit(4.0) * F.pow("_s", 5) / (F.lit(3.0) * F.col("_n")), F.lit(0.2)))
    counts = vals.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_c"))
    if by:
        spread = counts.join(fit, list(by), "inner")
    else:
        row = fit.first()
        if row is None:
            return df.sparkSession.createDataFrame([], "i int, grid double, density double")
        spread = counts.select("_x", "_c", *[F.lit(row[c]).alias(c) for c in ("_n", "_s", "_lo", "_hi", "_h")])
    grid = spread.select(*by, "_x", "_c", "_n", "_h", "_lo", "_hi",
                         F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("i"))
    grid = grid.withColumn("grid", F.col("_lo") + F.col("i") * (F.col("_hi") - F.col("_lo")) / F.lit(points - 1))
    contrib = F.col("_c") * gaussian_kernel((F.col("grid") - F.col("_x")) / F.col("_h"))
    return (grid.groupBy(*by, F.col("i").cast("int").alias("i"), "grid", "_n", "_h")
            .agg(F.sum(contrib).alias("_k"))
            .select(*by, "i", "grid", (F.col("_k") / (F.col("_n") * F.col("_h"))).alias("density")))


def resampled_deviation(df: DataFrame, group: str, value: str, draws: int) -> DataFrame:
    """Population deviation of ``value`` in ``draws`` samples taken with replacement from each group.

    A row enters a sample a Poisson(1) number of times, so tasks can draw their
    rows alone; for a group of n rows that comes to n draws. Equal rows are
    counted and drawn together, seeded by their value, so reruns agree. Returns
    (group, draw, sd); a sample that drew no row is missing.
    """
    cells = df.filter(F.col(value).isNotNull()).groupBy(group, F.col(value).cast("double").alias("v")).agg(
        F.count(F.lit(1)).alias("n")).withColumn("seed", F.pmod(F.xxhash64(group, "v"), F.lit(2 ** 62)))
    # Sums around a round number near the mean keep their digits.
    shift = df.agg(F.round(F.avg(value))).first()[0] or 0.0

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict = {}
        for batch in batches:
            for start in range(0, len(batch), 512):
                for name, rows in batch.iloc[start:start + 512].groupby(group, dropna=False):
                    times = np.stack([np.random.default_rng(s).poisson(n, draws) for s, n in zip(rows["seed"], rows["n"])])
                    v = rows["v"].to_numpy() - shift
                    name = None if pd.isna(name) else name
                    sums[name] = sums.get(name, 0.0) + np.stack([np.ones(len(v)), v, v * v]) @ times
        for name, (n, total, squares) in sums.items():
            yield pd.DataFrame({group: [name] * draws, "draw": np.arange(draws), "n": n, "total": total, "squares": squares})

    key = df.select(group).schema[0].dataType.simpleString()
    drawn = cells.mapInPandas(run, f"{group} {key}, draw int, n double, total double, squares double")
    n, mean = F.sum("n"), F.try_divide(F.sum("total"), F.sum("n"))
    return drawn.groupBy(group, "draw").agg(
        F.sqrt(F.greatest(F.try_divide(F.sum("squares"), n) - mean * mean, F.lit(0.0))).alias("sd"), n.alias("drawn")
    ).filter(F.col("drawn") > 0).drop("drawn")


def summed_arrays(parts: DataFrame, value: str, by: Sequence[str] = ()) -> DataFrame:
    """Element-wise sum of arrays of one length per ``by`` group, added up on the executors."""
    cells = parts.select(*by, F.posexplode(value).alias("_at", "_v")).groupBy(*by, "_at").agg(F.sum("_v").alias("_v"))
    return cells.groupBy(*by).agg(F.transform(F.sort_array(F.collect_list(F.struct("_at", "_v"))), lambda c: c["_v"]).alias(value))
