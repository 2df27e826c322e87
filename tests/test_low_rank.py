import numpy as np
import pytest

from strata.operators import low_rank


@pytest.mark.parametrize("shape", [(300, 150), (12, 90), (40, 7)])
def test_vectors_span_the_best_subspace(spark, monkeypatch, shape):
    """More columns than vectors held, fewer rows than vectors wanted, and fewer columns; all over several blocks."""
    monkeypatch.setattr(low_rank, "BLOCK_ENTRIES", 1000)
    monkeypatch.setattr(low_rank, "STEP_ENTRIES", 100)
    monkeypatch.setattr(low_rank, "PIECE", 16)
    rng = np.random.default_rng(4)
    m = rng.integers(1, 6, shape) * (rng.random(shape) < 0.3) * 1.0
    m[:, 0] = 1.0  # no row is empty
    cells = [(10 * int(i), int(j), float(m[i, j])) for i, j in zip(*np.nonzero(m))]
    packed = low_rank.packed_rows(spark.createDataFrame(cells, "r long, c long, v double"), "r", "c", "v")
    k = min(20, shape[1])
    v = low_rank.right_singular_vectors(packed, shape[1], k)
    u, s, vt = np.linalg.svd(m, full_matrices=False)
    assert np.allclose(m @ v @ v.T, (u[:, :k] * s[:k]) @ vt[:k], atol=1e-6)
    rows = {r["id"]: r["v"] for r in low_rank.times_vectors(packed, v).collect()}
    assert np.allclose([rows[10 * i] for i in range(shape[0])], m @ v)
