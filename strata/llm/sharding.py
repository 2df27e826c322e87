"""Uniform shuffle into shards of exact size.

How many rows each input partition sends to each shard follows a multivariate
hypergeometric law when all row orders are equally likely. Drawing that small
matrix first lets every task permute its own rows, deal them out by the drawn
counts, and permute once more inside the shard: the result is a uniform
shuffle whose shard sizes are exact instead of merely expected.
"""

from __future__ import annotations

import math

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import kept_columns, text_or_empty
from strata.operators.windows import ordered_index
from strata.session import checkpoint_root
from strata.sources.tables import read_table


def _drawn(rng: np.random.Generator, good: int, bad: int, sample: int) -> int:
    """How many of ``sample`` items drawn without replacement are good: an exact hypergeometric draw at any size.

    The weights of neighbouring counts have a simple ratio. Counts over 12
    deviations from the mode weigh less than a random number can resolve.
    """
    if not good or not sample:
        return 0
    total, least, most = good + bad, max(sample - bad, 0), min(good, sample)
    mode = min(max((sample + 1) * (good + 1) // (total + 2), least), most)
    reach = 50 + int(12 * math.sqrt(sample * (good / total) * (bad / total)))
    first, last = max(least, mode - reach), min(most, mode + reach)
    k = np.arange(first, last, dtype=float)
    steps = np.log((good - k) / (k + 1)) + np.log((sample - k) / (bad - sample + k + 1))
    weight = np.concatenate([[0.0], np.cumsum(steps)])
    below = np.cumsum(np.exp(weight - weight.max()))
    return first + int(np.searchsorted(below, rng.random() * below[-1], side="right"))


def communication_matrix(rows: list[int], shards: int, seed: int) -> np.ndarray:
    """Rows each partition sends to each shard: row sums are ``rows``, column sums differ by one at most."""
    rng = np.random.default_rng(seed)
    total = sum(rows)
    left = np.full(shards, total // shards, dtype=np.int64)
    left[rng.permutation(shards)[:total % shards]] += 1
    out = np.zeros((len(rows), shards), dtype=np.int64)
    for i, n in enumerate(rows):
        room = int(left.sum())
        for s in range(shards):
            room -= int(left[s])
            out[i, s] = _drawn(rng, int(left[s]), room, n)
            n -= int(out[i, s])
        left -= out[i]
    return out


def shuffle_to_shards(df: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Every row with a uniformly random ``shard`` (0-based) and gapless ``slot`` in it.

    Shard sizes differ by one row at most, whatever the keys: repeated rows,
    nulls and hot keys are dealt like any other row. An empty table gives an
    empty result. Columns named ``shard`` or ``slot`` in the input are replaced.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    row = F.struct(*[F.col(f"`{c}`") for c in kept_columns(df, ["shard", "slot"])])
    permuted = (df.select(row.alias("row")).withColumn("first", F.rand(seed)).sortWithinPartitions("first")
                .select("row", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("mono"))
                .checkpoint())
    counts = {r["part"]: r["count"] for r in permuted.groupBy("part").count().collect()}
    parts = sorted(counts)
    ends = communication_matrix([counts[p] for p in parts], shards, seed).cumsum(axis=1)
    # One short list per partition, so this table's size is partitions x shards.
    dealt = spark.createDataFrame([(p, e.tolist()) for p, e in zip(parts, ends)], "part int, ends array<long>")
    local = F.col("mono") - F.shiftleft(F.col("part").cast("long"), 33)
    sent = (permuted.join(F.broadcast(dealt), "part")
            .select("row", "mono", F.size(F.filter("ends", lambda e: e <= local)).alias("shard"))
            .withColumn("second", F.rand(seed + 1)))
    slotted = ordered_index(sent, ["shard"], ["second", "mono"], "slot")
    return slotted.select("row.*", "shard", "slot")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents dealt into 16 shards with row counts at most one apart.

    ``size`` is the text's UTF-8 length plus one; a null text counts as empty.
    """
    text = text_or_empty()
    docs = read_table(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return shuffle_to_shards(docs, 16, seed=20).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
