import numpy as np
import pytest

from strata.plans import washer
from tests.oracle import assert_matches_sql, duckdb_frame

CASES = [
    (washer.daily_counts, washer.DAILY_COUNTS_SQL, "day:date,event_type:string,n:bigint"),
    (washer.validate_docs, washer.VALIDATE_DOCS_SQL, "doc_id:string,event_type:string,problem:string"),
    (washer.dedupe_docs, washer.DEDUPE_DOCS_SQL,
     "doc_id:string,washer_id:string,event_type:string,ts:bigint,count:bigint,temperature:bigint,"
     "hardness:bigint,flowrate:bigint,fluidlevel:string,voltage:bigint,frequency:bigint,speed:bigint"),
    (washer.sensor_moments, washer.SENSOR_MOMENTS_SQL,
     "measure:string,n:bigint,mean:double,sd:double,skewness:double,kurtosis:double"),
    (washer.hardness_temperature_corr, washer.HARDNESS_TEMPERATURE_CORR_SQL,
     "washer_id:string,n:bigint,cov:double,r:double"),
    (washer.window_features, washer.WINDOW_FEATURES_SQL,
     "doc_id:string,washer_id:string,ts:bigint," + ",".join(
         f"min_{m}:bigint,max_{m}:bigint" for m in washer.WINDOW_MEASURES)),
    (washer.run_chart_sample, washer.RUN_CHART_SAMPLE_SQL,
     "doc_id:string,ts:bigint,hardness:bigint,temperature:bigint,flowrate:bigint"),
    (washer.table_info, washer.TABLE_INFO_SQL,
     "position:int,column_name:string,data_type:string,non_null:bigint,rows:bigint"),
    (washer.speed_box_stats, washer.SPEED_BOX_STATS_SQL,
     "washer_id:string,n:bigint,q1:double,median:double,q3:double,lower_whisker:bigint,"
     "upper_whisker:bigint,outliers:bigint"),
    (washer.voltage_histogram, washer.VOLTAGE_HISTOGRAM_SQL,
     "bin:int,left_edge:double,right_edge:double,n:bigint,density:double"),
    (washer.temperature_density, washer.TEMPERATURE_DENSITY_SQL, "i:int,grid:double,density:double"),
    (washer.temperature_alerts, washer.TEMPERATURE_ALERTS_SQL,
     "doc_id:string,washer_id:string,ts:bigint,temperature:bigint,status:string"),
]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_washer_matches_reference_sql(spark, data_root, folder, fn, sql, schema):
    d = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, d), d, sql, schema)


def test_dedupe_is_idempotent(spark, sf_dir, tmp_path):
    once = washer.dedupe_docs(spark, sf_dir)
    once.write.parquet(str(tmp_path / "washer_docs.parquet"))
    twice = washer.dedupe_docs(spark, str(tmp_path))
    assert sorted(once.collect()) == sorted(twice.collect())


def test_pca_scores_match_numpy(spark, sf_dir):
    got = washer.pca_projection(spark, sf_dir).toPandas().sort_values("doc_id")
    cols, rows = duckdb_frame(sf_dir, washer.WINDOW_FEATURES_SQL)
    feats = sorted(rows, key=lambda r: r[0])
    x = np.array([[float(v) for v in r[3:]] for r in feats])
    xc = x - x.mean(axis=0)
    vals, vecs = np.linalg.eigh(xc.T @ xc / len(x))
    order = np.argsort(vals)[::-1][:3]
    comps = vecs[:, order].T
    for c in comps:
        if c[np.argmax(np.abs(c))] < 0:
            c *= -1
    want = xc @ comps.T
    assert [r[0] for r in feats] == list(got["doc_id"])
    scores = got[["pc1", "pc2", "pc3"]].to_numpy()
    # Components with distinct eigenvalues are unique; compare score variances in general.
    assert np.allclose(scores.var(axis=0), want.var(axis=0), rtol=1e-6)
    gaps = np.abs(np.diff(vals[np.argsort(vals)[::-1]][:4]))
    if gaps.min() > 1e-6 * vals.max():
        assert np.allclose(scores, want, rtol=1e-6, atol=1e-6)


def test_threshold_alert_messages(spark):
    from strata.streaming.alerts import threshold_alerts
    # Made-up readings around the limit, one without a value.
    rows = [("a", 40), ("b", 41), ("c", None)]
    df = spark.createDataFrame(rows, "device string, temp long")
    got = threshold_alerts(df, "temp", 40, ["device"], message="%s: temperature %d is %s",
                           message_columns=["device", "temp", "status"]).orderBy("device").collect()
    assert [(r["status"], r["message"]) for r in got] == [("safe", "a: temperature 40 is safe"),
                                                        ("critical", "b: temperature 41 is critical")]


def test_alert_stream_equals_batch_for_any_file_split(spark, sf_dir):
    import duckdb
    import os
    import tempfile
    import time
    landing = tempfile.mkdtemp(prefix="washer-landing-")
    con = duckdb.connect()
    for i in range(3):
        path = f"{landing}/washer_docs-{i:03d}.parquet"
        con.execute(f"COPY (SELECT * FROM '{sf_dir}/washer_docs.parquet' WHERE hash(doc_id) % 3 = {i}) "
                    f"TO '{path}' (FORMAT parquet)")
        os.utime(path, (time.time() - 10 + i, time.time() - 10 + i))
    got = washer.temperature_alerts(spark, landing)
    assert_matches_sql(got, sf_dir, washer.TEMPERATURE_ALERTS_SQL,
                       "doc_id:string,washer_id:string,ts:bigint,temperature:bigint,status:string")
