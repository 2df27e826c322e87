"""Missing-value handling as fitted aggregates applied by projection."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def mode_values(df: DataFrame, cols: Sequence[str]) -> dict:
    """Most frequent non-null value of each column; the smallest value wins ties.

    One pass per column over pre-aggregated value counts; only the winners reach the driver.
    """
    out = {}
    for c in cols:
        counts = df.filter(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_n"))
        row = counts.agg(F.min_by(c, F.struct((-F.col("_n")).alias("neg"), F.col(c))).alias("m")).first()
        out[c] = row["m"]
    return out


def impute_mode(df: DataFrame, cols: Sequence[str], flag_suffix: str | None = None) -> DataFrame:
    """Fill NULLs with each column's most frequent value (smallest on ties)."""
    modes = mode_values(df, cols)
    flagged = df.withColumns({f"{c}{flag_suffix}": F.col(c).isNull() for c in cols}) if flag_suffix else df
    return flagged.withColumns({c: F.coalesce(F.col(c), F.lit(modes[c])) for c in cols})
