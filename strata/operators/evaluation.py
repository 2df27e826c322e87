"""Model evaluation as aggregates over (label, prediction) rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.stats import varies


def confusion_counts(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """Rows per (true, predicted) pair."""
    return scored.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_report(scored: DataFrame, label: str, prediction: str, classes: Sequence,
                          class_col: str = "class") -> DataFrame:
    """Per-class tp, fp, fn, support, precision, recall, F1 (0 on a zero denominator) and accuracy.

    One aggregate pass over the scored rows; the per-class rows are read off it.
    """
    aggs = [F.count(F.lit(1)).alias("_rows"), F.count_if(F.col(label) == F.col(prediction)).alias("_hits")]
    for i, c in enumerate(classes):
        is_c, pred_c = F.col(label) == F.lit(c), F.col(prediction) == F.lit(c)
        aggs += [F.count_if(is_c & pred_c).alias(f"tp{i}"), F.count_if(~is_c & pred_c).alias(f"fp{i}"),
                 F.count_if(is_c & ~pred_c).alias(f"fn{i}")]
    row = scored.agg(*aggs)
    structs = [F.struct(F.lit(c).alias(class_col), F.col(f"tp{i}").alias("tp"), F.col(f"fp{i}").alias("fp"),
                        F.col(f"fn{i}").alias("fn")) for i, c in enumerate(classes)]
    per = row.select(F.inline(F.array(*structs)), "_rows", "_hits")
    precision = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _safe_ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    out = per.select(class_col, "tp", "fp", "fn", (F.col("tp") + F.col("fn")).alias("support"),
                     precision.alias("precision"), recall.alias("recall"),
                     _safe_ratio(F.col("_hits"), F.col("_rows")).alias("accuracy"))
    f1 = _safe_ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    return out.withColumn("f1", f1).select(class_col, "tp", "fp", "fn", "support", "precision", "recall", "f1",
                                           "accuracy")


def accuracy(scored: DataFrame, label: str, prediction: str) -> float:
    """Share of rows whose prediction equals the label."""
    row = scored.agg(F.avg(F.when(F.col(label) == F.col(prediction), 1.0).otherwise(0.0)).alias("a")).first()
    return row["a"]


def regression_metrics(scored: DataFrame, label: str, prediction: str) -> DataFrame:
    """MAE, MSE, RMSE and R-squared in one aggregate pass."""
    err = F.col(label).cast("double") - F.col(prediction).cast("double")
    row = scored.agg(F.count(F.lit(1)).alias("n"), F.avg(F.abs(err)).alias("mae"), F.avg(err * err).alias("mse"),
                     F.when(varies(label), F.var_pop(F.col(label).cast("double"))).alias("var_y"))
    return row.select("n", "mae", "mse", F.sqrt("mse").alias("rmse"),
                      F.when(F.col("var_y") > 0, F.lit(1.0) - F.col("mse") / F.col("var_y")).alias("r2"))
