"""Ordered positions and row frames that stay parallel when one group is huge.

A plain ``row_number()`` over ``Window.partitionBy(key)`` sends a whole key to
one task, and without a key the whole table. Here rows are range-partitioned
on (key, order) so a hot key spans many tasks; each task numbers its own rows,
and small per-(partition, key) counts turn local numbers into group positions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.session import checkpoint_root

_PID, _MID, _LOCAL = "_part", "_mono", "_local"


def _as_cols(names) -> list[Column]:
    return [F.col(n) if isinstance(n, str) else n for n in names]


def ordered_index(df: DataFrame, by: Sequence[str], order: Sequence[str], index_col: str = "idx",
                  partitions: int | None = None) -> DataFrame:
    """0-based position of every row within its ``by`` group under ``order``.

    ``order`` must be a total order within each group (add a unique
    tie-breaker). With ``by`` empty the position is global. The sorted rows are
    checkpointed to the shared checkpoint folder so the partition boundaries
    used for counting and numbering are the same ones, even after a lost
    executor.
    """
    checkpoint_root(df.sparkSession)
    keys = list(by) + list(order)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *_as_cols(keys)).sortWithinPartitions(*_as_cols(keys))
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    local = ranged.withColumn(_LOCAL, F.col(_MID) - F.col(_PID).cast("long") * F.lit(1 << 33))
    group_keys = [_PID, *by]
    stats = local.groupBy(*group_keys).agg(F.count(F.lit(1)).alias("_cnt"), F.min(_LOCAL).alias("_first"))
    before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
    joined = local.join(stats.drop("_cnt"), on=group_keys, how="inner")
    return (joined.withColumn(index_col, F.col("_offset") + F.col(_LOCAL) - F.col("_first"))
            .drop(_PID, _MID, _LOCAL, "_first", "_offset"))


def forward_frame(df: DataFrame, by: Sequence[str], order: Sequence[str], following: int,
                  aggs: dict[str, Column], block: int = 8192) -> DataFrame:
    """Aggregates over each row and the next ``following`` rows of its group.

    Positions are cut into blocks of ``block`` rows; the first ``following``
    rows of each block are copied into the block before it, so every frame
    lies inside one (group, block) window partition of bounded size.
    """
    idx = ordered_index(df, by, order, "_idx")
    blk = F.floor(F.col("_idx") / F.lit(block))
    own = idx.withColumn("_blk", blk).withColumn("_copy", F.lit(False))
    tail = (idx.filter((F.col("_idx") % F.lit(block) < F.lit(following)) & (F.col("_idx") >= F.lit(block)))
            .withColumn("_blk", blk - 1).withColumn("_copy", F.lit(True)))
    both = own.unionByName(tail)
    w = Window.partitionBy(*by, "_blk").orderBy("_idx").rowsBetween(0, following)
    framed = both.select("*", *[expr.over(w).alias(name) for name, expr in aggs.items()])
    return framed.filter(~F.col("_copy")).drop("_blk", "_copy", "_idx")


def slice_rows(df: DataFrame, order: Sequence[str], start: int, stop: int,
               position_col: str = "position", top_k_limit: int = 100_000) -> DataFrame:
    """Rows at 0-based positions ``start <= p < stop`` of ``df`` under a total order.

    Small ``stop`` uses a top-k per task (TakeOrderedAndProject with offset);
    larger slices number rows with ``ordered_index``.
    """
    if stop <= top_k_limit:
        part = df.orderBy(*_as_cols(order)).offset(start).limit(stop - start)
        w = Window.orderBy(*_as_cols(order))
        return part.withColumn(position_col, (F.row_number().over(w) + F.lit(start - 1)).cast("long"))
    idx = ordered_index(df, [], order, position_col)
    return idx.filter((F.col(position_col) >= start) & (F.col(position_col) < stop))


def ordered_cumsum(df: DataFrame, by: Sequence[str], order: Sequence[str], weight: str, out_col: str,
                   partitions: int | None = None) -> DataFrame:
    """Running (inclusive) sum of ``weight`` within each ``by`` group under ``order``.

    Like ``ordered_index``, rows are range-partitioned on (by, order) and
    checkpointed; each partition sums its own slice of a group, and per-(partition,
    group) totals give the offsets, so a group holding most rows still spreads
    over many tasks.
    """
    checkpoint_root(df.sparkSession)
    keys = list(by) + list(order)
    n_parts = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *_as_cols(keys)).sortWithinPartitions(*_as_cols(keys))
              .withColumn(_PID, F.spark_partition_id())
              .withColumn(_MID, F.monotonically_increasing_id())).checkpoint(eager=True)
    within = Window.partitionBy(_PID, *by).orderBy(_MID).rowsBetween(Window.unboundedPreceding, 0)
    local = ranged.withColumn("_local", F.sum(weight).over(within))
    stats = ranged.groupBy(_PID, *by).agg(F.sum(weight).alias("_tot"))
    before = Window.partitionBy(*by).orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    stats = stats.withColumn("_offset", F.coalesce(F.sum("_tot").over(before), F.lit(0)))
    offsets = stats.select(F.col(_PID).alias("_p"), *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], "_offset")
    same = [F.col(_PID) == F.col("_p"), *[F.col(c).eqNullSafe(F.col(f"_by{i}")) for i, c in enumerate(by)]]
    joined = local.join(offsets, same).drop("_p", *[f"_by{i}" for i in range(len(by))])
    return joined.withColumn(out_col, F.col("_offset") + F.col("_local")).drop(_PID, _MID, "_local", "_offset")
