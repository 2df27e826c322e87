"""Tiled matrices against NumPy, at sizes that don't fit the tiles."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from strata.operators import tiles
from strata.plans import stocks
from tests.oracle import duckdb_frame


SIDE = 8


def tiled(spark, m):
    rows = [(i, j, float(v)) for (i, j), v in np.ndenumerate(m) if v]
    return tiles.from_cells(spark.createDataFrame(rows, "i long, j long, v double"), "i", "j", "v", SIDE)


def dense(m, shape):
    out = np.zeros(shape)
    for r in tiles.to_cells(m).collect():
        assert out[r.i, r.j] == 0
        out[r.i, r.j] = r.v
    return out


def test_operations_equal_numpy(spark):
    rng = np.random.default_rng(1)
    a, b, c = (rng.normal(size=s) * (rng.random(s) < 0.7) for s in ((29, 21), (21, 35), (29, 21)))
    a[8:16] = 0  # a row of tiles that isn't stored
    ta, tb, tc = (tiled(spark, m) for m in (a, b, c))
    assert np.allclose(dense(ta, a.shape), a)
    assert np.allclose(dense(tiles.transpose(ta), a.T.shape), a.T)
    assert np.allclose(dense(tiles.elementwise(np.multiply, ta, tc), a.shape), a * c)
    assert np.allclose(dense(tiles.elementwise(lambda x, y, z: x + y - 2 * z, ta, tc, ta), a.shape), c - a)
    assert np.allclose(dense(tiles.multiply(ta, tb), (29, 35)), a @ b)
    assert np.allclose(dense(tiles.sub_block(tb, (3, 20), (9, 31), SIDE), (17, 22)), b[3:20, 9:31])
    assert np.allclose(dense(tiles.bind_rows(ta, tc, 29), (58, 21)), np.vstack([a, c]))
    assert np.allclose(dense(tiles.bind_columns(ta, tc, 21), (29, 42)), np.hstack([a, c]))
    sums = {r.i: r.total for r in tiles.row_sums(ta).collect()}
    assert np.allclose([sums.get(i, 0) for i in range(29)], a.sum(axis=1))
    square = tiled(spark, a[:21])
    assert np.allclose([r.v for r in tiles.diagonal(square).filter("i < 21 and (i < 8 or i > 15)").orderBy("i").collect()],
                       np.diagonal(a[:21])[[*range(8), *range(16, 21)]])


def test_risk_contributions_add_up(spark, data_root):
    sf_dir = f"{data_root}/sf0.1"
    got = {r.ticker: r for r in stocks.risk_contributions(spark, sf_dir).collect()}
    _, want = duckdb_frame(sf_dir, stocks.RISK_CONTRIBUTIONS_SQL)
    assert len(want) == len(got) > 1
    for ticker, n, variance, contribution in want:
        assert got[ticker].n == n and got[ticker].variance == pytest.approx(variance, rel=1e-9)
        assert got[ticker].contribution == pytest.approx(contribution, rel=1e-7, abs=1e-15)
    rets = stocks.with_returns(stocks.clean_bars(spark, sf_dir, "close"))
    assert rets.filter(F.col("ret").isNotNull()).select("ticker").distinct().count() == len(got)
