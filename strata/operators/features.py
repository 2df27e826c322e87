"""Feature scaling, encoding, expansion and principal components.

Fitting reduces the data to a handful of numbers with one aggregate (means,
deviations, ranges, a covariance matrix); applying them is a projection of
column expressions, so both steps run as ordinary Spark stages.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.stats import summed_arrays


@dataclass
class StandardScale:
    """z = (x - mean) / population sd; a constant column maps to 0."""
    means: dict
    sds: dict

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "StandardScale":
        row = df.agg(*[F.avg(c).alias(f"m_{i}") for i, c in enumerate(cols)],
                     *[F.when(F.min(c) < F.max(c), F.stddev_pop(c)).alias(f"s_{i}") for i, c in enumerate(cols)]).first()
        return cls({c: row[f"m_{i}"] for i, c in enumerate(cols)}, {c: row[f"s_{i}"] for i, c in enumerate(cols)})

    def column(self, c: str, source: Column | None = None) -> Column:
        x = (source if source is not None else F.col(c)).cast("double")
        sd = self.sds[c]
        if not sd:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(self.means[c])) / F.lit(sd)


@dataclass
class MinMaxScale:
    """(x - min) / (max - min); a constant column maps to 0."""
    lows: dict
    highs: dict

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str]) -> "MinMaxScale":
        row = df.agg(*[F.min(c).alias(f"lo_{i}") for i, c in enumerate(cols)],
                     *[F.max(c).alias(f"hi_{i}") for i, c in enumerate(cols)]).first()
        return cls({c: row[f"lo_{i}"] for i, c in enumerate(cols)}, {c: row[f"hi_{i}"] for i, c in enumerate(cols)})

    def column(self, c: str, source: Column | None = None) -> Column:
        x = (source if source is not None else F.col(c)).cast("double")
        lo, hi = self.lows[c], self.highs[c]
        if lo is None or hi is None or hi == lo:
            return F.when(x.isNotNull(), F.lit(0.0))
        return (x - F.lit(float(lo))) / F.lit(float(hi - lo))


def scale_by_max(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """x / max(x) for each column, the maximum fitted over ``df``."""
    row = df.agg(*[F.max(c).alias(c) for c in cols]).first()
    return df.withColumns({c: F.col(c) / F.lit(float(row[c])) for c in cols})


def one_hot(df: DataFrame, col: str, categories: Sequence[str], prefix: str | None = None) -> DataFrame:
    """0/1 indicator column per category, in the order given."""
    p = prefix or col
    return df.withColumns({f"{p}_{v}": F.when(F.col(col) == v, 1).otherwise(0) for v in categories})


def monomials(cols: Sequence[str], degree: int, include_bias: bool = False) -> list[tuple[str, ...]]:
    """All monomials of the columns up to ``degree`` as tuples of factor names."""
    terms: list[tuple[str, ...]] = [()] if include_bias else []
    for d in range(1, degree + 1):
        terms.extend(combinations_with_replacement(list(cols), d))
    return terms


def monomial_column(term: tuple[str, ...], source=None) -> Column:
    src = source or (lambda c: F.col(c).cast("double"))
    out = F.lit(1.0)
    for factor in term:
        out = out * src(factor)
    return out


def monomial_name(term: tuple[str, ...]) -> str:
    return "1" if not term else "*".join(term)


@dataclass
class PrincipalComponents:
    """Unit eigenvectors of the population covariance, by decreasing eigenvalue.

    Each component is signed so that its entry of largest magnitude is positive.
    """
    cols: list
    means: np.ndarray
    components: np.ndarray  # k x d
    variances: np.ndarray

    @classmethod
    def fit(cls, df: DataFrame, cols: Sequence[str], k: int) -> "PrincipalComponents":
        cols = list(cols)
        d = len(cols)
        mrow = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)],
                      F.count(F.lit(1)).alias("n")).first()
        means = np.array([mrow[f"m{i}"] for i in range(d)], dtype=float)
        n = mrow["n"]
        centred = [F.col(c).cast("double") - F.lit(means[i]) for i, c in enumerate(cols)]
        pairs = [(i, j) for i in range(d) for j in range(i, d)]
        crow = df.agg(*[F.sum(centred[i] * centred[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
        cov = np.zeros((d, d))
        for i, j in pairs:
            cov[i, j] = cov[j, i] = crow[f"c{i}_{j}"] / n
        values, vectors = np.linalg.eigh(cov)
        order = np.argsort(values)[::-1][:k]
        comps = vectors[:, order].T.copy()
        for row in comps:
            if row[np.argmax(np.abs(row))] < 0:
                row *= -1
        return cls(cols, means, comps, values[order])

    def score_columns(self, names: Sequence[str], source=None) -> list[Column]:
        src = source or (lambda c: F.col(c).cast("double"))
        out = []
        for name, comp in zip(names, self.components):
            expr = F.lit(0.0)
            for c, m, w in zip(self.cols, self.means, comp):
                expr = expr + (src(c) - F.lit(float(m))) * F.lit(float(w))
            out.append(expr.alias(name))
        return out


def _partition_gram(col: str, d: int):
    import pandas as pd

    def run(batches):
        n, s, g = 0, np.zeros(d), np.zeros((d, d))
        for pdf in batches:
            if pdf.empty:
                continue
            x = np.vstack(pdf[col].to_numpy()).astype(float)
            n += len(x)
            s += x.sum(axis=0)
            g += x.T @ x
        yield pd.DataFrame({"sums": [np.concatenate([[n], s, g.reshape(-1)]).tolist()]})
    return run


def array_moments(df: DataFrame, col: str, d: int, shift: np.ndarray | None = None) -> tuple[int, np.ndarray, np.ndarray]:
    """Row count, mean vector and population covariance of a fixed-length array column.

    Each partition reduces its rows to (n, sum, X^T X) with NumPy, and the
    executors add these up; only one d x d matrix reaches the driver. ``shift`` (e.g. a previous
    mean) is subtracted first to keep the sums well conditioned.
    """
    shift = np.zeros(d) if shift is None else np.asarray(shift, dtype=float)
    shifted = df.select(F.transform(F.col(col), lambda v, i: v.cast("double") - F.element_at(
        F.array(*[F.lit(float(x)) for x in shift]), i + 1)).alias(col))
    parts = shifted.mapInPandas(_partition_gram(col, d), "sums array<double>")
    sums = np.array(summed_arrays(parts, "sums").first()["sums"] or np.zeros(1 + d + d * d))
    n, total, gram = int(sums[0]), sums[1:d + 1], sums[d + 1:].reshape(d, d)
    mean_s = total / n if n else np.zeros(d)
    cov = gram / n - np.outer(mean_s, mean_s) if n else np.zeros((d, d))
    return n, mean_s + shift, cov


def principal_axes(cov: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Top-k unit eigenvectors (rows) of a covariance matrix, largest entry of each made positive."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1][:k]
    comps = vectors[:, order].T.copy()
    for row in comps:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    return comps, values[order]
