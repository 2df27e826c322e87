"""Fits recover coefficients planted in made-up data."""

import numpy as np
from pyspark.sql import functions as F

from strata.operators.least_squares import Design, fit_in_sample, solve
from strata.operators.logistic import fit_l2_logistic


def test_least_squares_recovers_planted_coefficients(spark):
    rng = np.random.default_rng(21)
    x = rng.normal(size=(2000, 3)) * [1.0, 10.0, 100.0] + [5.0, -20.0, 300.0]
    y = 7.0 + x @ np.array([2.0, -0.5, 0.03]) + rng.normal(scale=1e-6, size=2000)
    df = spark.createDataFrame([tuple(map(float, r)) + (float(t),) for r, t in zip(x, y)], "a double, b double, c double, y double")
    _, _, fit = fit_in_sample(df, {c: F.col(c) for c in "abc"}, F.col("y"))
    assert np.isclose(fit.intercept, 7.0, atol=1e-4)
    assert np.allclose(fit.coefficients, [2.0, -0.5, 0.03], rtol=1e-6)
    assert fit.r2 > 0.999999


def test_ridge_penalty_shrinks_towards_zero(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(500, 2))
    y = 1.0 + x @ np.array([3.0, -2.0]) + rng.normal(size=500)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, y double")
    design = Design.build(df, {"a": F.col("a"), "b": F.col("b")}, F.col("y"))
    m = design.moments(df)[None]
    norms = [np.linalg.norm(design.original_coefficients(solve(m, alpha))[1]) for alpha in (0.0, 10.0, 1000.0)]
    assert norms[0] > norms[1] > norms[2]
    xc, yc = x - x.mean(0), y - y.mean()
    want = np.linalg.solve(xc.T @ xc + 10.0 * np.eye(2), xc.T @ yc)
    assert np.allclose(design.original_coefficients(solve(m, 10.0))[1], want)


def test_l2_logistic_matches_newton_on_planted_data(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(3000, 2))
    p = 1 / (1 + np.exp(-(0.5 + x @ np.array([1.5, -1.0]))))
    y = (rng.random(3000) < p).astype(float)
    df = spark.createDataFrame([(float(a), float(b), float(t)) for (a, b), t in zip(x, y)], "a double, b double, y double")
    b0, w, steps = fit_l2_logistic(df, ["a", "b"], "y", c=1.0)
    assert steps < 20
    assert abs(b0 - 0.5) < 0.15 and np.allclose(w, [1.5, -1.0], atol=0.15)
    xd = np.column_stack([np.ones(len(x)), x])
    grad = xd.T @ (1 / (1 + np.exp(-(xd @ np.r_[b0, w]))) - y) + np.r_[0.0, w]
    assert np.abs(grad).max() < 1e-6
