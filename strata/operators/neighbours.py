"""Exact k nearest neighbours without an all-pairs join.

Reference points are gathered around pivots, each point in the cell of its
nearest one. The distances to the pivots and the cells' radii bound how far a
query's k-th neighbour can be, and by the triangle inequality most cells lie
beyond that, so the query never meets them. A cell of many points is split into
blocks. Each (query block, reference block) is one co-grouped pandas task that
computes a dense distance matrix and keeps each query point's local top-k; the
final top-k comes from those. The work per task is bounded by the block sizes.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.relational import top_n_per_group
from strata.sources.tables import saved

MOST_PIVOTS = 256
CELLS_PER_BLOCK = 4
CANDIDATE_SCHEMA = "qid long, rid long, dist double, label string"


def _blocks(df: DataFrame, block: int) -> int:
    return max(1, math.ceil(df.count() / block))


def _local_top_k(k: int):
    def run(queries: pd.DataFrame, refs: pd.DataFrame) -> pd.DataFrame:
        if queries.empty or refs.empty:
            return pd.DataFrame()
        q = np.vstack(queries["f"].to_numpy())
        r = np.vstack(refs["f"].to_numpy())
        # Exact squared differences, a slice of queries at a time to bound memory.
        dist = np.empty((len(q), len(r)))
        step = max(1, 2_000_000 // max(1, len(r) * r.shape[1]))
        for s in range(0, len(q), step):
            dist[s:s + step] = np.sqrt(((q[s:s + step, None, :] - r[None, :, :]) ** 2).sum(-1))
        rid = refs["id"].to_numpy()
        take = min(k, len(rid))
        out_q, out_r, out_d, out_l = [], [], [], []
        labels = refs["label"].to_numpy()
        for i, qid in enumerate(queries["id"].to_numpy()):
            order = np.lexsort((rid, dist[i]))[:take]
            out_q.extend([qid] * take)
            out_r.extend(rid[order])
            out_d.extend(dist[i, order])
            out_l.extend(labels[order])
        return pd.DataFrame({"qid": out_q, "rid": out_r, "dist": out_d, "label": out_l})
    return run


def _pivot_distances(points: pd.Series, pivots: np.ndarray) -> np.ndarray:
    return np.linalg.norm(np.vstack(points.to_numpy())[:, None, :] - pivots[None, :, :], axis=-1)


def _in_cells(refs: DataFrame, pivots: np.ndarray) -> DataFrame:
    """Each reference point with the number of its nearest pivot and the distance to it."""
    def run(batches):
        for pdf in batches:
            if not pdf.empty:
                far = _pivot_distances(pdf["f"], pivots)
                yield pdf.assign(cell=far.argmin(axis=1), far=far.min(axis=1))
    return refs.mapInPandas(run, "id long, f array<double>, label string, cell int, far double")


def reachable_cells(queries: DataFrame, pivots: np.ndarray, radius: np.ndarray, held: np.ndarray, k: int) -> DataFrame:
    """(id, f, cell) for every cell that may hold one of a query's k nearest points.

    The cells whose far ends are nearest and that hold k points between them
    bound the k-th distance; a cell whose near end lies beyond is left out.
    """
    def run(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            far = _pivot_distances(pdf["f"], pivots)
            order = np.argsort(far + radius, axis=1)
            enough = np.cumsum(held[order], axis=1) >= k
            last = np.take_along_axis(order, enough.argmax(axis=1)[:, None], axis=1)
            bound = np.where(enough.any(axis=1), np.take_along_axis(far + radius, last, axis=1)[:, 0], np.inf)
            # A little slack, so that rounding never cuts off an equally near point.
            q, cell = np.nonzero((far - radius <= bound[:, None] * (1 + 1e-9) + 1e-12) & (held > 0))
            yield pd.DataFrame({"id": pdf["id"].to_numpy()[q], "f": pdf["f"].to_numpy()[q], "cell": cell})
    return queries.mapInPandas(run, "id long, f array<double>, cell int")


def nearest_neighbours(queries: DataFrame, refs: DataFrame, k: int, id_col: str, features_col: str,
                       label_col: str, block: int = 2048) -> DataFrame:
    """The k reference points nearest to each query point (Euclidean; ties by smaller reference id).

    Returns (qid, rid, dist, label, rank) with rank 1..k. At most ``MOST_PIVOTS``
    reference points, drawn by a hash of their id, serve as pivots.
    """
    q = queries.select(F.col(id_col).cast("long").alias("id"), F.col(features_col).alias("f"))
    r = refs.select(F.col(id_col).cast("long").alias("id"), F.col(features_col).alias("f"), F.col(label_col).alias("label"))
    n_q, n_pivots = _blocks(q, block), min(MOST_PIVOTS, CELLS_PER_BLOCK * _blocks(r, block))
    drawn = r.orderBy(F.xxhash64("id"), "id").limit(n_pivots).select("f").collect()
    if not drawn:
        return queries.sparkSession.createDataFrame([], f"{CANDIDATE_SCHEMA}, rank int")
    pivots = np.array([p["f"] for p in drawn], dtype=float)
    placed = saved(_in_cells(r, pivots), "neighbour-cells")
    radius, held = np.zeros(len(pivots)), np.zeros(len(pivots), dtype=np.int64)
    for c in placed.groupBy("cell").agg(F.max("far").alias("far"), F.count("*").alias("n")).collect():
        radius[c["cell"]], held[c["cell"]] = c["far"], c["n"]
    parts = F.element_at(F.array(*[F.lit(math.ceil(n / block)) for n in held]), F.col("cell") + 1)
    q = reachable_cells(q, pivots, radius, held, k).select(
        "id", "f", "cell", F.pmod(F.xxhash64("id"), F.lit(n_q)).alias("qb"), F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))
    r = placed.select("id", "f", "label", "cell", F.pmod(F.xxhash64("id"), parts).cast("int").alias("part"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_q - 1).cast("long"))).alias("qb"))
    group = ["qb", "cell", "part"]
    cands = q.groupBy(*group).cogroup(r.groupBy(*group)).applyInPandas(_local_top_k(k), CANDIDATE_SCHEMA)
    return top_n_per_group(cands, ["qid"], ["dist", "rid"], k, rank_col="rank")


def majority_vote(neighbours: DataFrame, k: int | None = None) -> DataFrame:
    """Most common label among each query's first k neighbours; ties go to the smallest label."""
    rows = neighbours if k is None else neighbours.filter(F.col("rank") <= k)
    votes = rows.groupBy("qid", "label").agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("qid").agg(
        F.min_by("label", F.struct((-F.col("votes")).alias("neg"), F.col("label"))).alias("prediction"))


def votes_for_every_k(neighbours: DataFrame, max_k: int) -> DataFrame:
    """Majority-vote prediction for each query and each k in 1..max_k from one neighbour list."""
    grown = neighbours.select("qid", "label", F.explode(F.sequence(F.col("rank"), F.lit(max_k))).alias("k"))
    votes = grown.groupBy("qid", "k", "label").agg(F.count(F.lit(1)).alias("votes"))
    return votes.groupBy("qid", "k").agg(
        F.min_by("label", F.struct((-F.col("votes")).alias("neg"), F.col("label"))).alias("prediction"))
