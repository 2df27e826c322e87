"""Least squares from distributed sufficient statistics.

One pass collects the moment matrix ``M = sum(u u^T)`` of the
augmented row ``u = [1, x_1 - s_1, ..., x_d - s_d, y - s_y]`` per group (fold,
split or all rows), where ``s`` are shifts (global means) that keep the sums
well conditioned. Moment matrices add up, so the training statistics of every
fold are ``M_total - M_fold``, and every penalty, fold or degree is a small
d x d solve on the driver. Residual sums then take one more pass with all the
fitted coefficient sets evaluated side by side.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.stats import summed_arrays


@dataclass
class Design:
    """Named feature expressions, a label and the shifts applied before summing."""
    names: list
    exprs: list
    label: Column
    shifts: np.ndarray  # length d + 1: feature shifts then the label shift

    @classmethod
    def build(cls, df: DataFrame, features: dict[str, Column], label: Column) -> "Design":
        names = list(features)
        exprs = [features[n].cast("double") for n in names]
        lab = label.cast("double")
        row = df.agg(*[F.avg(e).alias(f"m{i}") for i, e in enumerate(exprs)], F.avg(lab).alias("my")).first()
        shifts = np.array([row[f"m{i}"] or 0.0 for i in range(len(names))] + [row["my"] or 0.0])
        return cls(names, exprs, lab, shifts)

    def augmented(self) -> list[Column]:
        cols = [F.lit(1.0)]
        cols += [e - F.lit(float(s)) for e, s in zip(self.exprs, self.shifts[:-1])]
        cols.append(self.label - F.lit(float(self.shifts[-1])))
        return cols

    def moments(self, df: DataFrame, group: Column | None = None) -> dict:
        """Moment matrix per group value (key None for all rows).

        Each partition accumulates sum(u u^T) per group with NumPy; the
        executors add these up, so the driver gets one small matrix per group.
        """
        u = self.augmented()
        k = len(u)
        rows = df.select((group if group is not None else F.lit(0)).alias("_g"), F.array(*u).alias("_u"))
        gtype = rows.schema["_g"].dataType.simpleString()
        parts = rows.mapInPandas(_partition_moments(k), f"_g {gtype}, m array<double>")
        return {r["_g"] if group is not None else None: np.array(r["m"]).reshape(k, k)
                for r in summed_arrays(parts, "m", ["_g"]).collect()}

    def prediction(self, beta: np.ndarray) -> Column:
        """Prediction expression for coefficients in shifted coordinates (beta[0] = intercept)."""
        u = self.augmented()
        expr = F.lit(float(beta[0]))
        for coef, col in zip(beta[1:], u[1:-1]):
            expr = expr + F.lit(float(coef)) * col
        return expr + F.lit(float(self.shifts[-1]))

    def prediction_by(self, key: Column, betas: dict) -> Column:
        """Prediction using the coefficient set chosen by ``key`` (e.g. the row's fold)."""
        keys = list(betas)
        u = self.augmented()
        def pick(j):
            return F.element_at(F.create_map(*[x for k in keys for x in (F.lit(k), F.lit(float(betas[k][j])))]), key)
        expr = pick(0)
        for j in range(1, len(u) - 1):
            expr = expr + pick(j) * u[j]
        return expr + F.lit(float(self.shifts[-1]))

    def original_coefficients(self, beta: np.ndarray) -> tuple[float, np.ndarray]:
        """Intercept and slopes on the unshifted features."""
        w = beta[1:]
        intercept = beta[0] + self.shifts[-1] - float(np.dot(w, self.shifts[:-1]))
        return intercept, w


def _partition_moments(k: int):
    def run(batches):
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            for g, part in pdf.groupby("_g", dropna=False, sort=False):
                u = np.vstack(part["_u"].to_numpy()).astype(float)
                key = g.item() if hasattr(g, "item") else g
                acc[key] = acc.get(key, np.zeros((k, k))) + u.T @ u
        if acc:
            yield pd.DataFrame({"_g": list(acc), "m": [m.reshape(-1).tolist() for m in acc.values()]})
    return run


def solve(m: np.ndarray, alpha: float = 0.0) -> np.ndarray:
    """Minimise RSS + alpha * |w|^2 with a free intercept, from a moment matrix."""
    d1 = m.shape[0] - 1
    a = m[:d1, :d1].copy()
    b = m[:d1, d1].copy()
    if alpha:
        a[1:, 1:] += alpha * np.eye(d1 - 1)
    scale = np.sqrt(np.diag(a))
    scale[scale == 0] = 1.0
    a_s = a / np.outer(scale, scale)
    b_s = b / scale
    try:
        z = np.linalg.solve(a_s, b_s)
    except np.linalg.LinAlgError:
        z = np.linalg.lstsq(a_s, b_s, rcond=None)[0]
    return z / scale


def residual_sum(m: np.ndarray, beta: np.ndarray) -> float:
    """RSS of the rows summarised by ``m`` under ``beta`` (closed form, for in-sample fits)."""
    d1 = m.shape[0] - 1
    full = np.append(beta, -1.0)
    return float(full @ m @ full) if d1 else 0.0


def total_sum(m: np.ndarray) -> float:
    """Sum of squares of the label around its own mean."""
    n = m[0, 0]
    sy = m[0, -1]
    return float(m[-1, -1] - sy * sy / n) if n else 0.0


@dataclass
class FitSummary:
    names: list
    intercept: float
    coefficients: np.ndarray
    n: int
    r2: float
    mse: float


def fit_in_sample(df: DataFrame, features: dict[str, Column], label: Column) -> tuple[Design, np.ndarray, FitSummary]:
    """Ordinary least squares over all rows, with in-sample R-squared and MSE (divisor n)."""
    design = Design.build(df, features, label)
    m = design.moments(df).get(None, np.zeros((len(design.names) + 2, len(design.names) + 2)))
    beta = solve(m)
    n = int(round(m[0, 0]))
    rss = max(residual_sum(m, beta), 0.0)
    tss = total_sum(m)
    intercept, w = design.original_coefficients(beta)
    r2 = 1.0 - rss / tss if tss > 0 else None
    return design, beta, FitSummary(design.names, intercept, w, n, r2, rss / n if n else None)


def held_out_scores(df: DataFrame, design: Design, key: Column, betas: dict[object, dict[str, np.ndarray]],
                    moments: dict) -> dict:
    """R-squared on each held-out group for each named coefficient set.

    ``betas[group][setting]`` holds the coefficients fitted without ``group``.
    One pass computes the residual sums of all settings; the total sums come
    from the group's own moment matrix.
    """
    settings = list(next(iter(betas.values())))
    y = design.label
    aggs = []
    for s_i, s in enumerate(settings):
        pred = design.prediction_by(key, {g: betas[g][s] for g in betas})
        aggs.append(F.sum((y - pred) * (y - pred)).alias(f"rss{s_i}"))
    rows = df.filter(key.isin(list(betas))).groupBy(key.alias("_g")).agg(*aggs).collect()
    out = {}
    for row in rows:
        tss = total_sum(moments[row["_g"]])
        for s_i, s in enumerate(settings):
            rss = row[f"rss{s_i}"]
            out[(row["_g"], s)] = (1.0 - rss / tss) if tss > 0 else None
    return out


def feature_map(cols: Sequence[str]) -> dict[str, Column]:
    return {c: F.col(c) for c in cols}
