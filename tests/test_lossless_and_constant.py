"""Rounding must not make a constant column vary, and no file order may lose a reading."""

import json

import pytest

from pyspark.sql import functions as F

from strata.functions.timefmt import parse_wall_time
from strata.operators.regression import line_fit_aggs
from strata.operators.stats import covariance_aggs, kde_on_grid, moment_aggs
from strata.plans.cars import group_stats_anova


@pytest.fixture(scope="module")
def constant(spark):
    return spark.range(879).repartition(3).select(F.lit(11.1).alias("x"), (F.col("id") % 97 + 0.3).alias("y"), F.lit("a").alias("g"))


def test_constant_column_has_no_shape(constant):
    assert tuple(constant.agg(*moment_aggs("x")).first())[2:] == (0.0, None, None)
    assert constant.agg(*covariance_aggs("x", "y")).first()["r"] is None
    assert constant.agg(*line_fit_aggs("y", "x")).first()["slope"] is None
    assert kde_on_grid(constant, "x", 5).count() == 0


def test_anova_of_one_group_has_no_f(constant):
    rows = group_stats_anova(constant, "g", "y").collect()
    assert [(r.comparison, r.k, r.f) for r in rows] == [("all", 1, None)]


def test_wall_time_is_strict(spark):
    rows = spark.createDataFrame([("2024-01-01 10:00:60",), ("2024-01-01 10:00:59\n",), ("2024-01-01 10:00:59",)], "s string")
    assert [r[0] is not None for r in rows.select(parse_wall_time("s")).collect()] == [False, False, True]
