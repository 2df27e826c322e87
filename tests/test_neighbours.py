import math

import numpy as np

from strata.operators.neighbours import majority_vote, nearest_neighbours, reachable_cells, votes_for_every_k


def test_blocked_knn_equals_brute_force(spark):
    rng = np.random.default_rng(2)
    # Made-up points on a coarse grid so equal distances (ties) occur often.
    refs = [(i, [float(v) for v in rng.integers(0, 4, size=2)], "ab"[i % 2]) for i in range(40)]
    queries = [(100 + i, [float(v) for v in rng.integers(0, 4, size=2)]) for i in range(15)]
    r_df = spark.createDataFrame(refs, "id long, f array<double>, label string")
    q_df = spark.createDataFrame(queries, "id long, f array<double>")
    nn = nearest_neighbours(q_df, r_df, 4, "id", "f", "label", block=7)
    got = {}
    for row in nn.collect():
        got.setdefault(row["qid"], []).append((row["rank"], row["rid"]))
    for qid, f in queries:
        ranked = sorted(refs, key=lambda r: (math.dist(f, r[1]), r[0]))[:4]
        assert [rid for _, rid in sorted(got[qid])] == [r[0] for r in ranked]
    votes = {r["qid"]: r["prediction"] for r in majority_vote(nn).collect()}
    every = {(r["qid"], r["k"]): r["prediction"] for r in votes_for_every_k(nn, 4).collect()}
    for qid, f in queries:
        ranked = sorted(refs, key=lambda r: (math.dist(f, r[1]), r[0]))
        for k in (1, 2, 3, 4):
            labels = [r[2] for r in ranked[:k]]
            want = min(set(labels), key=lambda lab: (-labels.count(lab), lab))
            assert every[(qid, k)] == want
        assert votes[qid] == every[(qid, 4)]


def test_without_references_there_are_no_neighbours(spark):
    points = spark.createDataFrame([(1, [0.0, 1.0], "a"), (2, [1.0, 1.0], "b")], "id long, f array<double>, label string")
    assert nearest_neighbours(points, points.filter("id > 9"), 3, "id", "f", "label").count() == 0


def test_most_cells_are_never_compared(spark):
    """Made-up points all over a square: the answer equals brute force, and a query reaches few cells."""
    rng = np.random.default_rng(5)
    refs, queries = rng.random((3000, 2)), rng.random((200, 2))
    frame = lambda points, start: spark.createDataFrame([(start + i, list(map(float, p)), "a") for i, p in enumerate(points)], "id long, f array<double>, label string")
    got = {}
    for row in nearest_neighbours(frame(queries, 10_000), frame(refs, 0), 5, "id", "f", "label", block=100).collect():
        got.setdefault(row.qid - 10_000, {})[row["rank"]] = row.rid
    for i, q in enumerate(queries):
        assert [got[i][r] for r in range(1, 6)] == np.argsort(np.linalg.norm(refs - q, axis=1), kind="stable")[:5].tolist()
    pivots = refs[:120]
    far = np.linalg.norm(refs[:, None] - pivots, axis=-1)
    cell = far.argmin(axis=1)
    radius = np.array([far[cell == c, c].max() for c in range(120)])
    reached = reachable_cells(frame(queries, 0).drop("label"), pivots, radius, np.bincount(cell), 5).count()
    assert reached < 0.25 * len(queries) * len(pivots)
