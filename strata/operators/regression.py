"""Least-squares lines computed with Spark's regression aggregates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_fit_aggs(y: str | Column, x: str | Column, prefix: str = "") -> list[Column]:
    """slope, intercept and r2 of y ~ a + b*x as aggregate expressions.

    NULL when x is constant (or fewer than two points).
    """
    y = F.col(y) if isinstance(y, str) else y
    x = F.col(x) if isinstance(x, str) else x
    paired = F.when(y.isNotNull(), x)
    degenerate = F.min(paired) == F.max(paired)
    return [
        F.when(~degenerate, F.regr_slope(y, x)).alias(f"{prefix}slope"),
        F.when(~degenerate, F.regr_intercept(y, x)).alias(f"{prefix}intercept"),
        F.when(~degenerate, F.regr_r2(y, x)).alias(f"{prefix}r2"),
    ]
