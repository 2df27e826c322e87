import numpy as np
from pyspark.sql import functions as F
from strata.operators.evaluation import regression_metrics
from strata.sources.generated import grid_table, linspace_table, random_table


def test_random_columns_are_repeatable_and_distributed(spark):
    a = random_table(spark, 20000, 7, {"u": "uniform", "z": "normal", "k": "int:3:9"})
    b = random_table(spark, 20000, 7, {"u": "uniform", "z": "normal", "k": "int:3:9"}).repartition(5)
    assert sorted(a.collect()) == sorted(b.collect())
    row = a.agg(F.avg("u").alias("mu"), F.avg("z").alias("mz"), F.stddev_pop("z").alias("sz"),
                F.min("k").alias("lo"), F.max("k").alias("hi"), F.min("u").alias("umin")).first()
    assert abs(row["mu"] - 0.5) < 0.01 and abs(row["mz"]) < 0.03 and abs(row["sz"] - 1) < 0.03
    assert (row["lo"], row["hi"]) == (3, 8) and row["umin"] > 0


def test_grids(spark):
    got = [r["value"] for r in linspace_table(spark, 0.0, 1.0, 5).orderBy("i").collect()]
    assert got == [0.0, 0.25, 0.5, 0.75, 1.0]
    g = grid_table(spark, (0.0, 2.0, 3), (10.0, 20.0, 2)).collect()
    assert sorted((r["x"], r["y"]) for r in g) == [(x, y) for x in (0.0, 1.0, 2.0) for y in (10.0, 20.0)]


def _long(spark, m):
    return spark.createDataFrame([(i, j, float(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])
                                  if m[i, j]], "i long, j long, v double")


def test_regression_metrics(spark):
    rows = [(1.0, 1.5), (2.0, 1.0), (4.0, 4.0), (3.0, 3.5)]
    got = regression_metrics(spark.createDataFrame(rows, "y double, p double"), "y", "p").first()
    y, p = np.array(rows).T
    mse = ((y - p) ** 2).mean()
    assert np.isclose(got["mae"], np.abs(y - p).mean()) and np.isclose(got["mse"], mse)
    assert np.isclose(got["rmse"], mse ** 0.5) and np.isclose(got["r2"], 1 - mse / y.var())
