"""Exact samples: their size, their repeatability and that every row is equally likely."""

import numpy as np
import pytest

from pyspark.sql import functions as F

from strata.operators import sampling
from strata.operators.sampling import balanced_sample, sample_fixed, sample_with_replacement
from strata.plans import accel


@pytest.fixture(scope="module")
def rows(spark):
    # Group 0 holds most rows; one group has no name.
    group = F.when(F.col("id") % 10 < 7, 0).when(F.col("id") % 10 < 9, 1).when(F.col("id") > 100, 2)
    return spark.range(30_000).select("id", group.alias("g"), (F.col("id") * 3).alias("v"))


def test_fixed_size(rows, monkeypatch):
    monkeypatch.setattr(sampling, "ORDERED_ROWS", 3)
    for n in (1, 100, 5_000):
        got = sample_fixed(rows, n, ["id"], ["g"])
        held = {r.g: r.n for r in rows.groupBy("g").agg(F.count("*").alias("n")).collect()}
        assert {r.g: r.n for r in got.groupBy("g").agg(F.count_distinct("id").alias("n")).collect()} == {g: min(n, h) for g, h in held.items()}
    again = sample_fixed(rows.repartition(7), 100, ["id"], ["g"])
    assert sorted(map(str, again.collect())) == sorted(map(str, sample_fixed(rows, 100, ["id"], ["g"]).collect()))
    assert sample_fixed(rows, 0, ["id"]).count() == 0 and sample_fixed(rows, 777, ["id"]).count() == 777
    assert sample_fixed(rows.limit(0), 5, ["id"]).count() == 0


def test_fixed_sample_favours_no_row(rows):
    picks = np.zeros(1_000)
    for seed in range(12):
        for r in sample_fixed(rows.filter("id < 1000"), 250, ["id"], seed=seed).collect():
            picks[r.id] += 1
    assert picks.sum() == 3_000 and picks.var() == pytest.approx(12 * 0.25 * 0.75, rel=0.2)
    assert abs(picks[:500].sum() - 1_500) < 5 * (12 * 500 * 0.25 * 0.75) ** 0.5


@pytest.mark.parametrize("n", [1, 500, 40_000])
def test_draws_with_replacement(rows, n):
    got = sample_with_replacement(rows.filter("id < 2000"), n, ["id"], ["g"]).collect()
    for g in {r.g for r in got}:
        draws = np.array([r.draws for r in got if r.g == g])
        held = rows.filter("id < 2000").filter(F.col("g").eqNullSafe(F.lit(g))).count()
        assert draws.sum() == n and len(draws) <= held
        if n > 1:
            counts = np.concatenate([draws, np.zeros(held - len(draws))])
            assert abs(len(draws) / held - (1 - (1 - 1 / held) ** n)) < 0.1
            assert held < 30 or counts.var() == pytest.approx(n / held * (1 - 1 / held), rel=0.35)
    assert len({r.g for r in got}) == 4


def test_balanced_training_set(spark, data_root):
    folder = f"{data_root}/sf0.1"
    usable = accel.complete(accel.samples(spark, folder, "activity", "x", "y", "z")).filter("activity IS NOT NULL").toPandas()
    got = accel.balanced_training_set(spark, folder).toPandas()
    share = len(usable) // usable.activity.nunique()
    assert not got.sample_id.duplicated().any() and (got.groupby("activity").draws.sum() == share).all()
    merged = got.merge(usable, on=["sample_id", "activity", "x", "y", "z"])
    assert len(merged) == len(got)
    for activity, held in usable.groupby("activity"):
        mine = got[got.activity == activity]
        for axis in "xyz":
            assert abs((mine[axis] * mine.draws).sum() / share - held[axis].mean()) <= 5 * held[axis].std() / share ** 0.5
        if len(held) < share:
            assert abs(len(mine) / len(held) - (1 - np.exp(-share / len(held)))) < 0.05
        else:
            assert (mine.draws == 1).all()


def test_balance_of_nothing(rows):
    assert balanced_sample(rows.limit(0), "g", ["id"]).count() == 0


def test_rows_are_made_once(spark):
    made = spark.sparkContext.accumulator(0)

    def count(v: int) -> int:
        made.add(1)
        return v % 10 // 7
    rows = spark.range(1_000).withColumn("g", F.udf(count, "int")("id"))
    assert balanced_sample(rows, "g", ["id"]).agg(F.sum("draws")).first()[0] == 1_000
    assert made.value == 1_000
