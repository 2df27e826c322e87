"""Text quality by a vote of the nearest labelled documents in a latent-semantic space.

Texts become counts of hashed three-byte strings, and marks for words repeated at
once, damped, weighted by rarity and projected on the leading singular vectors of a labelled sample. The labelled
vectors go to every task; each block of documents is multiplied with all of
them, and the labels of the most similar ones vote with their similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored, text_or_empty
from strata.llm.shingles import text_slices, word_hashes
from strata.sources.tables import read_table

TERMS = 2048
#: The last terms stand for the share of words that repeat the word before them.
REPEATS = np.array([1 / 32, 1 / 16, 1 / 8, 1 / 4, 3 / 8, 1 / 2, 5 / 8, 3 / 4])
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)
_BYTES = np.arange(256, dtype=np.uint32)
_BYTES[48:58] = 48  # one digit stands for all


def term_counts(texts: pa.StringArray) -> np.ndarray:
    """Damped counts (8 times the logarithm, one byte each) of the hashed terms of every whole text."""
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset:texts.offset + len(texts) + 1].astype(np.int64)
    data = _BYTES[np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0]:offsets[-1]]]
    counts = np.zeros((len(texts), TERMS), np.uint8)
    if len(data) > 2:
        term = (data[:-2] * _FACTORS[0] + data[1:-1] * _FACTORS[1] ^ data[2:] * _FACTORS[2]) * _FACTORS[0] >> np.uint32(21)
        for i, (a, b) in enumerate(zip(offsets[:-1] - offsets[0], offsets[1:] - offsets[0])):
            found = np.bincount(term[a:max(a, b - 2)], minlength=TERMS)
            counts[i] = np.minimum(8 * np.log1p(found), 255)
    words, first = word_hashes(texts)
    again = np.concatenate([[0], np.cumsum(np.concatenate([[False], words[1:] == words[:-1]])[:len(words)])])
    share = (again[first[1:]] - again[np.minimum(first[:-1] + 1, first[1:])]) / np.maximum(np.diff(first), 1)
    counts[:, -len(REPEATS):] = np.where(share[:, None] >= REPEATS, 255, 0)
    return counts


@dataclass
class NeighbourVote:
    """Labelled vectors of unit length with their labels, and how to bring counts into their space."""
    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int = 15

    @classmethod
    def fit(cls, counts: np.ndarray, labels: np.ndarray, dimensions: int = 64) -> "NeighbourVote":
        rarity = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))).astype(np.float32) + 1
        model = cls(rarity, np.eye(TERMS, dtype=np.float32), np.zeros((0, TERMS), np.float32), labels.astype(np.float32))
        if len(counts):
            scaled = model.project(counts)
            values, vectors = np.linalg.eigh(scaled.T @ scaled)
            model.directions = np.ascontiguousarray(vectors[:, ::-1][:, :dimensions])
            model.vectors = model.project(counts)
        return model

    def project(self, counts: np.ndarray) -> np.ndarray:
        """Unit vectors; a text without terms stays at zero."""
        weighted = counts.astype(np.float32) * self.rarity
        weighted /= np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)
        latent = weighted @ self.directions if self.directions.shape[1] < TERMS else weighted
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def score(self, counts: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest neighbours, weighted by similarity; the overall share where none is similar."""
        share = float(self.labels.mean()) if len(self.labels) else 0.5
        k = min(self.neighbours, len(self.labels))
        if not k:
            return np.full(len(counts), share)
        alike = self.project(counts) @ self.vectors.T
        nearest = np.argpartition(alike, -k, axis=1)[:, -k:]
        weight = np.maximum(np.take_along_axis(alike, nearest, axis=1), 0) ** 4
        total = weight.sum(axis=1)
        return np.where(total > 1e-9, (weight * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9), share).astype(float)


def labelled_sample(marks: DataFrame, per_label: int) -> DataFrame:
    """(doc_id, quality) of at most ``per_label`` ids of each label, by hash; tasks keep only their own first ones."""
    found = [r["quality"] for r in marks.select("quality").distinct().collect()]
    drawn = [marks.filter(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_label) for q in found]
    return reduce(DataFrame.union, drawn, marks.limit(0)).select("doc_id", "quality")


def fit_quality(docs: DataFrame, labels: DataFrame, per_label: int = 4096) -> NeighbourVote:
    """Fit on at most ``per_label`` documents of either label, drawn by hash of their id.

    Labels with a null id or mark are left out; a document labelled twice keeps the lower mark.
    """
    marks = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    drawn = stored(labelled_sample(marks, per_label), "labelled-sample")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, texts in text_slices(batch.column(1).cast(pa.string())):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, len(texts)), pa.array(
                    [c.tobytes() for c in term_counts(texts)], pa.binary())], ["quality", "counts"])
    sample = docs.select("doc_id", text_or_empty().alias("text")).join(F.broadcast(drawn), "doc_id").select(F.col("quality").cast("int").alias("quality"), "text")
    rows = sample.mapInArrow(count, "quality int, counts binary").toArrow()
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), np.uint8).reshape(-1, TERMS)
    return NeighbourVote.fit(counts, rows["quality"].to_numpy())


def score_quality(docs: DataFrame, model: NeighbourVote) -> DataFrame:
    """(doc_id, score) for every row, from its whole text alone; null texts count as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, texts in text_slices(batch.column(1).cast(pa.string()), 1 << 20):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(a, len(texts)), pa.array(
                    np.concatenate([shared.value.score(term_counts(texts.slice(i, 512))) for i in range(0, len(texts), 512)] or [np.zeros(0)]))],
                    ["doc_id", "score"])
    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(score, "doc_id long, score double")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores of all documents; a fifth of the ids is held out from learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read_table(spark, data_dir, "documents", "doc_id", "text")
    model = fit_quality(docs, read_table(spark, data_dir, "labels", "doc_id", "quality").filter(~held_out))
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted"))
