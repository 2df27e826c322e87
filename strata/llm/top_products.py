"""Exact top-k search by inner product, pruned by vector length.

No product exceeds the product of the lengths. Every query first meets the
longest vectors, which gives it a score to beat; shorter vectors that can't
reach it are never sent to it. The others arrive in slices by descending length,
rotated so that most of a product comes from the first coordinates: a partial
sum and the lengths of the remainders bound the rest (Cauchy-Schwarz), and only
what survives is multiplied in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored
from strata.operators.relational import top_n_per_group
from strata.operators.windows import ordered_index
from strata.sources.tables import read_table

HEAD, QUERIES, SLICE, LEADING, STEP = 4096, 1024, 16384, 16, 2048


def whole_vectors(df: DataFrame, id_col: str, vector_col: str, scale: int = 256) -> DataFrame:
    """(id, vector, length) with components floor(scale * x), as bytes of doubles; rows with an unusable one are left out."""
    x = F.col(vector_col).cast("array<double>")
    usable = F.coalesce(F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))), F.lit(False))

    def floored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.floor(scale * v.values.to_numpy()) + 0.0 for v in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary()), pa.array(
                [float(np.sqrt(r @ r)) for r in rows], pa.float64())], ["id", "vector", "length"])
    found = df.filter(F.col(id_col).isNotNull() & usable).select(F.col(id_col).alias("id"), x.alias("x"))
    return found.mapInArrow(floored, "id long, vector binary, length double")


def _matrix(column, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    rows = [np.frombuffer(v, np.float64) for v in column.to_pylist()]
    out = np.zeros((len(rows), size))
    for i, r in enumerate(rows):
        out[i, :len(r)] = r
    return out


def _rotation(vectors: DataFrame, size: int) -> np.ndarray:
    """Orthogonal directions of all vectors, the strongest first, from their summed products (size x size numbers)."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = _matrix(batch.column(0), size)
            total += x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], ["at", "value"])
    sums = vectors.select("vector").mapInArrow(products, "at long, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
    gram = np.zeros(size * size)
    gram[sums["at"].to_numpy()] = sums["value"].to_numpy()
    return np.linalg.eigh(gram.reshape(size, size))[1][:, ::-1]


def _best(scores: np.ndarray, ids: np.ndarray, own: int, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k highest scores, ties to the smaller id, without the query's own id."""
    scores, ids = scores[ids != own], ids[ids != own]
    if len(scores) > k:
        enough = scores >= np.partition(scores, -k)[-k]
        scores, ids = scores[enough], ids[enough]
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def top_products(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """(query_id, rank, id, score): for each query the k highest integer products with any other row.

    Takes the table made by ``whole_vectors``; ``is_query`` is a condition on
    its rows. Ties go to the smaller id. Queries with fewer than k others get
    them all; an empty table gives none. Where an id repeats, each of its rows
    is a candidate for the others and, if chosen, a query of its own.
    """
    # From here on a row goes by its place in the order of ids, which no other row shares.
    named = stored(ordered_index(vectors, [], ["id", "vector"], "place").withColumn("asks", F.coalesce(F.expr(is_query), F.lit(False)))
                   .withColumnsRenamed({"id": "name", "place": "id"}), "vectors")
    vectors = named.select("id", "vector", "length", "asks")
    size = int((vectors.agg(F.max(F.octet_length("vector"))).first()[0] or 8) // 8)
    turn = _rotation(vectors, size)
    head = vectors.orderBy(F.desc("length"), "id").limit(HEAD).toArrow()
    head_ids, head_rows = head["id"].to_numpy(), _matrix(head["vector"], size)

    def first_bound(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = _matrix(batch.column(1), size) @ head_rows.T
            scores[batch.column(0).to_numpy()[:, None] == head_ids] = -np.inf
            beat = np.partition(scores, -k, axis=1)[:, -k] if len(head_ids) > k else np.full(len(scores), -np.inf)
            length = batch.column(2).to_numpy()
            # A vector shorter than this can't reach the score to beat; the margin covers rounding.
            needed = np.where((beat > 0) & (length > 0), beat / np.maximum(length, 1e-9) * (1 - 1e-9), 0.0)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(beat), pa.array(needed)], ["id", "vector", "beat", "needed"])

    queries = vectors.filter("asks").drop("asks").mapInArrow(first_bound, "id long, vector binary, beat double, needed double")
    queries = stored(ordered_index(queries, [], ["needed", "id"], "place").withColumn(
        "block", F.floor(F.col("place") / QUERIES).cast("int")), "queries")
    placed = stored(ordered_index(vectors.withColumn("short", -F.col("length")), [], ["short", "id"], "place").select(
        "id", "vector", "length", F.floor(F.col("place") / SLICE).cast("int").alias("slice")), "by-length")
    # Blocks ascend by the length they need, so a vector goes to all blocks up to the last that it can serve.
    needs = [r["needed"] for r in queries.groupBy("block").agg(F.min("needed").alias("needed")).orderBy("block").collect()]
    last = F.size(F.filter(F.lit(needs).cast("array<double>"), lambda n: n <= F.col("length"))) - 1
    sent = placed.withColumn("last", last).filter("last >= 0")
    reach = sent.groupBy("slice").agg(F.max("last").alias("last"))
    asked = (reach.select("slice", F.explode(F.sequence(F.lit(0), "last")).alias("block"))
             .join(queries, "block").select("block", "slice", "id", "vector", "beat"))
    offered = sent.select(F.explode(F.sequence(F.lit(0), "last")).alias("block"), "slice", "id", "vector", F.lit(None).cast("double").alias("beat"))

    def search(table: pa.Table) -> pa.Table:
        ids, asks = table["id"].to_numpy(), np.array(table["beat"].is_valid())
        rows = _matrix(table["vector"], size)
        beat = table["beat"].to_numpy()[asks].copy()
        query_ids, queries = ids[asks], rows[asks]
        order = np.argsort(-np.linalg.norm(rows[~asks], axis=1), kind="stable")
        ids, rows = ids[~asks][order], rows[~asks][order]
        turned, turned_rows = queries @ turn, rows @ turn
        rest, rest_rows = (np.linalg.norm(t[:, LEADING:], axis=1) for t in (turned, turned_rows))
        length, lengths = np.linalg.norm(queries, axis=1), np.linalg.norm(rows, axis=1)
        best = [(np.zeros(0), np.zeros(0, np.int64))] * len(queries)
        for a in range(0, len(rows), STEP):
            part = slice(a, a + STEP)
            open_ = np.flatnonzero(length * lengths[a] * (1 + 1e-9) >= beat)
            bound = turned[open_, :LEADING] @ turned_rows[part, :LEADING].T + np.outer(rest[open_], rest_rows[part])
            slack = 1e-9 * np.outer(length[open_], lengths[part]) + 1e-6
            alive = bound + slack >= beat[open_, None]
            for q, may in zip(open_, alive):
                if may.any():
                    scores, found = best[q]
                    near = rows[part][may]
                    best[q] = _best(np.concatenate([scores, near @ queries[q]]), np.concatenate([found, ids[part][may]]), query_ids[q], k)
                    if len(best[q][0]) == k:
                        beat[q] = max(beat[q], best[q][0][-1])
        return pa.table({"query_id": pa.array(np.repeat(query_ids, [len(s) for s, _ in best]), pa.int64()),
                         "id": pa.array(np.concatenate([i for _, i in best] or [[]]).astype(np.int64)),
                         "score": pa.array(np.concatenate([s for s, _ in best] or [[]]).astype(np.int64))})

    found = asked.unionByName(offered).groupBy("block", "slice").applyInArrow(search, "query_id long, id long, score long")
    best = top_n_per_group(found, ["query_id"], [F.desc("score"), "id"], k, "rank")
    return (best.join(named.select("id", "name"), "id").join(named.select(F.col("id").alias("query_id"), F.col("name").alias("asked")), "query_id")
            .select(F.col("asked").alias("query_id"), "rank", F.col("name").alias("id"), "score"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest products of every fiftieth embedding with all others."""
    vectors = whole_vectors(read_table(spark, data_dir, "embeddings", "vec_id", "embedding"), "vec_id", "embedding")
    return top_products(vectors, "id % 50 = 0").withColumnRenamed("id", "vec_id")
