"""L2-penalised logistic regression by Newton steps over distributed sufficient statistics.

Each step is one pass in which every partition reduces its rows with NumPy to
the gradient (d numbers) and Hessian (d x d) of the log loss; the executors add
these up, and the driver adds the penalty  |w|^2 / (2C)  (intercept unpenalised)
and solves the small Newton system. The objective is strictly convex, so the
steps converge quadratically to the unique optimum.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators.stats import summed_arrays


def _partition_newton_terms(w: np.ndarray):
    d = len(w)

    def run(batches):
        g, h = np.zeros(d), np.zeros((d, d))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf["x"].to_numpy()).astype(float)
            y = pdf["y"].to_numpy(dtype=float)
            p = 1.0 / (1.0 + np.exp(-(x @ w)))
            g += x.T @ (p - y)
            h += x.T @ (x * (p * (1.0 - p))[:, None])
        yield pd.DataFrame({"terms": [np.concatenate([g, h.reshape(-1)]).tolist()]})
    return run


def fit_l2_logistic(df: DataFrame, features: Sequence[str], label: str, c: float = 1.0,
                    tol: float = 1e-10, max_iter: int = 100) -> tuple[float, np.ndarray, int]:
    """Intercept, coefficients and Newton steps taken, for labels in {0, 1}."""
    d = len(features) + 1
    data = df.select(F.array(F.lit(1.0), *[F.col(f).cast("double") for f in features]).alias("x"),
                     F.col(label).cast("double").alias("y")).persist(StorageLevel.MEMORY_AND_DISK)
    w = np.zeros(d)
    penalty = np.eye(d) / c
    penalty[0, 0] = 0.0
    steps = 0
    try:
        for steps in range(1, max_iter + 1):
            parts = data.mapInPandas(_partition_newton_terms(w), "terms array<double>")
            terms = np.array(summed_arrays(parts, "terms").first()["terms"] or np.zeros(d + d * d))
            grad, hess = terms[:d] + penalty @ w, terms[d:].reshape(d, d) + penalty
            step = np.linalg.solve(hess, grad)
            w = w - step
            if np.max(np.abs(step)) <= tol * max(1.0, np.max(np.abs(w))):
                break
        else:
            raise RuntimeError(f"logistic regression did not converge in {max_iter} steps")
    finally:
        data.unpersist()
    return float(w[0]), w[1:], steps
