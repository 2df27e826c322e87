"""Relational building blocks: de-duplication, per-group top rows, shares and extremes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def dedupe_on(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep one row per key, for tables where rows sharing the key are exact copies.

    Because copies agree in every column, this is a plain DISTINCT over the
    projected columns: a hash aggregate with a map-side partial step, so copies
    merge before the shuffle (``dropDuplicates`` on a key would need a
    sort-based aggregate to carry the other columns along).
    """
    if not set(keys) <= set(df.columns):
        raise ValueError(f"key columns {keys} must be among {df.columns}")
    return df.distinct()


def top_n_per_group(df: DataFrame, by: Sequence[str], order: Sequence, n: int,
                    rank_col: str = "n") -> DataFrame:
    """First ``n`` rows of each group under a total order, numbered 1..n.

    The ``row_number() <= n`` filter lets Spark insert a partial WindowGroupLimit
    before the shuffle, so a hot group ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*by).orderBy(*_cols(order))
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) <= n)


def with_share_of_total(agg: DataFrame, count_col: str, share_col: str = "share") -> DataFrame:
    """Share of each row's count in the total, for an already aggregated (small) frame."""
    total = F.sum(count_col).over(Window.partitionBy())
    return agg.withColumn(share_col, F.col(count_col) / total)


def with_minmax_shade(agg: DataFrame, value_col: str, shade_col: str = "shade") -> DataFrame:
    """0-to-1 position of each value between the minimum and maximum (0 when all equal).

    Meant for aggregated frames, one row per category.
    """
    w = Window.partitionBy()
    lo, hi = F.min(value_col).over(w), F.max(value_col).over(w)
    return agg.withColumn(shade_col, F.when(hi == lo, F.lit(0.0))
                          .otherwise((F.col(value_col) - lo) / (hi - lo)))


def top_k(df: DataFrame, order: Sequence, k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows under a total order, numbered 1..k (TakeOrderedAndProject)."""
    limited = df.orderBy(*_cols(order)).limit(k)
    return limited.withColumn(rank_col, F.row_number().over(Window.orderBy(*_cols(order))))


def with_computed_once(df: DataFrame, exprs: dict[str, Column]) -> DataFrame:
    """Add columns evaluated once per row even when later filters reference them many times.

    The expressions go through a one-element ``inline`` generator. The
    optimizer cannot push a predicate on generator output below the generator,
    so an expensive parse is not copied into every filter condition that uses it.
    """
    staged = F.inline(F.array(F.struct(*[e.alias(n) for n, e in exprs.items()])))
    return df.select("*", staged)


def align_arithmetic(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                     op: str = "-", out: str = "result") -> DataFrame:
    """Label-aligned arithmetic: full outer join on ``key``; a label on one side only gives NULL."""
    ops = {"-": lambda a, b: a - b, "+": lambda a, b: a + b, "*": lambda a, b: a * b,
           "/": lambda a, b: F.try_divide(a, b)}
    joined = left.select(key, left_value).join(right.select(key, right_value), key, "full")
    return joined.withColumn(out, ops[op](F.col(left_value), F.col(right_value)))


def series_spread(df: DataFrame, step: str, series: str, value: str, a, b) -> DataFrame:
    """Values of series ``a`` and ``b`` side by side per step and their difference (NULL if one is missing)."""
    pair = df.filter(F.col(series).isin(a, b)).groupBy(step).agg(
        F.max(F.when(F.col(series) == a, F.col(value))).alias("value_a"),
        F.max(F.when(F.col(series) == b, F.col(value))).alias("value_b"))
    return pair.withColumn("spread", F.col("value_a") - F.col("value_b"))
