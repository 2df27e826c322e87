import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.windows import forward_frame, ordered_index


def _frame(spark):
    # Made-up groups: one hot group holding most rows, a few small ones, tied order values.
    rows = [("hot", i // 3, i, float(i % 11)) for i in range(600)]
    rows += [(f"g{k}", i, 1000 * k + i, None if i % 4 == 0 else float(i)) for k in range(5) for i in range(7)]
    return spark.createDataFrame(rows, "g string, t long, id long, v double").repartition(7)


def test_ordered_index_matches_row_number(spark):
    df = _frame(spark)
    got = ordered_index(df, ["g"], ["t", "id"], "idx", partitions=6)
    want = df.withColumn("idx", F.row_number().over(Window.partitionBy("g").orderBy("t", "id")) - 1)
    assert sorted(got.select("id", "idx").collect()) == sorted(want.select("id", "idx").collect())


def test_global_ordered_index_is_dense(spark):
    df = _frame(spark)
    got = [r["idx"] for r in ordered_index(df, [], ["t", "id"], "idx", partitions=5).collect()]
    assert sorted(got) == list(range(df.count()))


def test_forward_frame_crosses_block_edges(spark):
    df = _frame(spark)
    aggs = {"lo": F.min("v"), "hi": F.max("v"), "c": F.count("v")}
    got = forward_frame(df, ["g"], ["t", "id"], 10, aggs, block=16)
    w = Window.partitionBy("g").orderBy("t", "id").rowsBetween(0, 10)
    want = df.select("*", *[e.over(w).alias(k) for k, e in aggs.items()])
    cols = ["id", "lo", "hi", "c"]
    assert sorted(got.select(cols).collect()) == sorted(want.select(cols).collect())


def test_exact_quantiles_with_a_hot_group(spark):
    import numpy as np
    from strata.operators.stats import exact_quantiles
    rng = np.random.default_rng(9)
    # Made-up values: one group holds most rows and many distinct values; one group has a single value.
    rows = [("hot", float(v)) for v in rng.normal(0, 5, 3000).round(1)]
    rows += [("small", float(v)) for v in (3, 1, 2, 2)] + [("one", 7.0)] + [(None, float(v)) for v in range(9)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(6)
    spark.conf.set("spark.sql.shuffle.partitions", "5")
    try:
        got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", {"q1": 0.25, "q2": 0.5, "q3": 0.9}).collect()}
        overall = exact_quantiles(df, [], "v", {"m": 0.5}).first()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    for g in ("hot", "small", "one", None):
        vals = np.array([v for k, v in rows if k == g])
        assert got[g]["n"] == len(vals)
        for name, p in (("q1", 0.25), ("q2", 0.5), ("q3", 0.9)):
            assert np.isclose(got[g][name], np.percentile(vals, 100 * p))
    assert np.isclose(overall["m"], np.percentile([v for _, v in rows], 50))


def test_frames_keep_only_complete_ones(spark):
    from strata.operators.signal import assemble_frames
    # Made-up samples: frame 0 complete, frame 1 missing a position, frame 2 with a repeated position,
    # frame 3 with a null value.
    rows = [(0, t, float(t)) for t in range(4)] + [(1, t, 1.0) for t in range(3)]
    rows += [(2, t, 2.0) for t in range(4)] + [(2, 1, 9.0)] + [(3, t, None if t == 2 else 3.0) for t in range(4)]
    df = spark.createDataFrame(rows, "f long, t long, x double")
    got = assemble_frames(df, ["f"], F.col("t"), ["x"], 4).collect()
    assert [(r["f"], r["x_values"]) for r in got] == [(0, [0.0, 1.0, 2.0, 3.0])]


def test_ordered_cumsum_matches_running_window(spark):
    from strata.operators.windows import ordered_cumsum
    df = _frame(spark).withColumn("w", F.coalesce(F.col("v"), F.lit(1.0)))
    got = ordered_cumsum(df, ["g"], ["t", "id"], "w", "run", partitions=5)
    running = Window.partitionBy("g").orderBy("t", "id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.withColumn("run", F.sum("w").over(running))
    assert sorted(got.select("g", "id", "run").collect()) == sorted(want.select("g", "id", "run").collect())
    # Ids repeat across groups, so the group completes the global order.
    total = ordered_cumsum(df, [], ["t", "id", "g"], "w", "run", partitions=4)
    everything = Window.orderBy("t", "id", "g").rowsBetween(Window.unboundedPreceding, 0)
    want_all = df.withColumn("run", F.sum("w").over(everything))
    assert sorted(total.select("g", "id", "run").collect()) == sorted(want_all.select("g", "id", "run").collect())
