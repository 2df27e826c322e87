"""Length buckets with the least padding, and token-budget batches inside them.

Texts in one batch are padded to a common length. Dynamic programming over the
global length histogram finds the bucket lengths that waste the fewest padded
positions; a batch then takes as many rows of one bucket as its budget holds.
"""

from __future__ import annotations

import numpy as np

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import SPACE, WORD, text_or_empty, word_count
from strata.operators.relational import with_computed_once
from strata.sources.tables import read_table


def bucket_lengths(histogram: np.ndarray, buckets: int) -> list[int]:
    """Upper lengths of at most ``buckets`` buckets with minimal total padding.

    ``histogram[n]`` counts texts of length n; the last bucket ends at the
    longest length present.
    """
    lengths = np.flatnonzero(histogram)
    if not len(lengths):
        return []
    count = np.concatenate([[0], np.cumsum(histogram[lengths])]).astype(float)
    total = np.concatenate([[0], np.cumsum(histogram[lengths] * lengths)]).astype(float)
    n = len(lengths)
    # padding[i, j]: texts i..j-1 (by distinct length) padded to the longest of them
    padding = np.full((n + 1, n + 1), np.inf)
    for j in range(1, n + 1):
        padding[:j, j] = lengths[j - 1] * (count[j] - count[:j]) - (total[j] - total[:j])
    best, came = padding[0].copy(), []
    best[0] = 0.0
    for _ in range(min(buckets, n) - 1):
        options = best[:, None] + padding
        options[0, 0] = 0.0
        came.append(options.argmin(axis=0))
        best = options.min(axis=0)
    ends, j = [], n
    for step in reversed(came):
        ends.append(int(lengths[j - 1]))
        j = int(step[j])
        if j == 0:
            return sorted(set(ends))
    return sorted({*ends, int(lengths[j - 1])})


def pack(docs: DataFrame, max_length: int = 2048, buckets: int = 8, batch_tokens: int = 65536,
         with_text: bool = False, seed: int = 0) -> DataFrame:
    """Place every document in padded batches, one output row per piece.

    A text longer than ``max_length`` words is cut into pieces of that length
    and a rest, so no word is lost. Returns doc_id, piece (from 0), first_word,
    n_words, bucket_length, batch, slot in the batch and, with ``with_text``, the
    piece's verbatim text; pieces of a document joined give its text back. Each
    task fills batches of its own from its slice of a bucket, so texts are shuffled
    once and never stored in between; batch numbers ascend within a bucket but skip
    some, and a task's first and last batch of a bucket may be short. An empty or null text makes one piece of no words.
    Repeated rows are packed once each. Other columns are not carried.
    """
    text = text_or_empty()
    if with_text:
        # Possessive groups run without recursion, whatever the text's length.
        whole = rf"(?:(?:{SPACE[:-1]}*+{WORD}+){{1,{max_length}}}+{SPACE[:-1]}*+)"
        pieces = with_computed_once(docs.select("doc_id", text.alias("text")), {
            "found": F.regexp_extract_all("text", F.lit(whole), F.lit(0))})
        found = F.when(F.size("found") > 0, F.col("found")).otherwise(F.array("text"))
        cut = (pieces.select("doc_id", F.posexplode(found).alias("piece", "piece_text"))
               .withColumn("n_words", word_count(F.col("piece_text"))))
    else:
        counted = docs.select("doc_id", word_count(text).alias("total"))
        last = F.greatest(F.ceil(F.col("total") / max_length) - 1, F.lit(0)).cast("int")
        cut = counted.select("doc_id", "total", F.explode(F.sequence(F.lit(0), last)).alias("piece")).select(
            "doc_id", "piece", F.least(F.lit(max_length), F.col("total") - F.col("piece") * max_length).alias("n_words"))
    padded = F.greatest(F.col("n_words"), F.lit(1))
    histogram = np.zeros(max_length + 1, dtype=np.int64)
    for r in cut.groupBy(padded.alias("n")).count().collect():  # max_length rows at most
        histogram[r["n"]] = r["count"]
    ends = bucket_lengths(histogram, buckets) or [max_length]
    bucket = F.element_at(F.filter(F.array(*[F.lit(e) for e in ends]), lambda e: e >= F.least(padded, F.lit(ends[-1]))), 1)
    placed = (cut.withColumn("bucket_length", bucket)
              .withColumn("draw", F.rand(seed)))  # not by id, which would seat repeated documents together
    order = ["bucket_length", "draw"]
    numbered = placed.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    rows = F.greatest(F.floor(F.lit(batch_tokens) / F.col("bucket_length")), F.lit(1))
    return numbered.select(
        "doc_id", "piece", (F.col("piece").cast("long") * max_length).alias("first_word"), "n_words", "bucket_length",
        F.floor(F.col("place") / rows).alias("batch"), (F.col("place") % rows).cast("int").alias("slot"),
        *[F.col("piece_text").alias("text")] * with_text)


def document_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, with their texts, in length buckets and batches of 65,536 padded words."""
    return pack(read_table(spark, data_dir, "documents", "doc_id", "text"), with_text=True)
