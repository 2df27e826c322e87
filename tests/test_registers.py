"""Sorted files, their index, and text lines that hold line breaks."""

import functools

from pyspark.sql import functions as F

from strata.plans import calls
from strata.sources.registers import read_key, read_register, register_index, write_register


def test_files_in_order_of_names_give_the_total_order(spark, tmp_path):
    # Made-up rows with nulls in both keys, a hot key and mixed directions.
    rows = [(None if i % 11 == 0 else ["a", "hot", "hot", "hot", "z", "É"][i % 6], None if i % 7 == 0 else (i * 37) % 50, i) for i in range(500)]
    path = str(tmp_path / "register")
    write_register(spark.createDataFrame(rows, "k string, t int, id int"), path,
                   [F.col("k").asc_nulls_last(), F.col("t").desc_nulls_first(), F.col("id").asc()], files=9)

    def before(a, b):
        key = lambda r: ((r[0] is None, (r[0] or "").encode()), (r[1] is not None, -(r[1] or 0)), r[2])
        return -1 if key(a) < key(b) else 1
    want = sorted(rows, key=functools.cmp_to_key(before))
    files = sorted(p for p in (tmp_path / "register").iterdir() if p.suffix == ".parquet")
    assert len(files) > 4
    assert [tuple(r) for f in files for r in spark.read.parquet(str(f)).collect()] == want
    index = register_index(spark, path, "k")
    got = read_register(spark, path, index).collect()
    assert [tuple(r)[1:] for r in sorted(got, key=lambda r: r.position)] == want and {r.position for r in got} == set(range(1, 501))
    for value in ("a", "hot", "É", None, "missing", "zz"):
        found = read_key(spark, path, index, "k", value)
        assert sorted(r.id for r in found.collect()) == sorted(r[2] for r in rows if r[0] == value)
        assert len(found.inputFiles()) < len(files) or value in ("missing", "zz")


def test_township_register_files(spark, sf_dir, tmp_path):
    register = calls.township_register(spark, sf_dir, str(tmp_path / "out"))
    index = spark.read.parquet(str(tmp_path / "out" / "files"))
    town = register.filter("twp IS NOT NULL").first().twp
    alone = read_key(spark, str(tmp_path / "out" / "register"), index, "twp", town)
    assert alone.count() == register.filter(F.col("twp") == town).count() > 0


def test_station_workload_of_odd_texts(spark, tmp_path):
    # Made-up descriptions: a line break inside, other case, no station, a number alone, no time, two stations.
    texts = ["A ST; TOWN; Station 12; 2024-01-02 03:04:05;", "B\nST;\tTOWN \n;sTATION\t12 ; 2024-01-03 03:04:05", "C; TOWN; none;", "D;; Station 7; 2024-02-31 00:00:00",
             "Station 7", "E; X; Station 12; never; Station 9", "", "F; Station; 12", "G; Y; Station 1a;"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(0, texts[0])]
    spark.createDataFrame(rows, "call_id long, description string").write.parquet(str(tmp_path / "emergency_calls.parquet"))
    got = {tuple(r) for r in calls.station_workload(spark, str(tmp_path), str(tmp_path / "out")).collect()}
    assert got == {("12", 3, 2, "2024-01-03 03:04:05"), ("7", 2, 0, None), (None, 4, 0, None)}
    assert spark.read.parquet(str(tmp_path / "out" / "no-station")).count() == 4
