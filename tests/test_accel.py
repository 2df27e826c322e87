import math

import numpy as np
import pytest

from strata.plans import accel
from tests.oracle import assert_matches_sql, duckdb_frame

CASES = [
    (accel.low_rank_product, accel.LOW_RANK_PRODUCT_SQL, "n:bigint,total:double"),
    (accel.recording_features, accel.RECORDING_FEATURES_SQL,
     "recording_id:bigint,volunteer:string,activity:string,n:bigint," + ",".join(
         f"mean_{a}:double,sd_{a}:double,min_{a}:bigint,max_{a}:bigint" for a in "xyz")),
    (accel.label_index, accel.LABEL_INDEX_SQL, "activity:string,n:bigint,label_index:double"),
    (accel.scaled_axes, accel.SCALED_AXES_SQL,
     "sample_id:bigint,z_x:double,z_y:double,z_z:double,mm_x:double,mm_y:double,mm_z:double"),
    (accel.frame_arrays, accel.FRAME_ARRAYS_SQL,
     "recording_id:bigint,frame:int,xs:array<bigint>,total:bigint,sd:double,min_x:bigint,max_x:bigint,"
     "argmax:int,head:array<bigint>"),
    (accel.dft_features, accel.DFT_FEATURES_SQL,
     "recording_id:bigint,frame:int,channel:string,k:int,activity:string,a:double,b:double"),
    (accel.gram_matrix, accel.GRAM_MATRIX_SQL, "a:string,b:string,g:double"),
]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_accel_matches_reference_sql(spark, data_root, folder, fn, sql, schema):
    d = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, d), d, sql, schema, rel=1e-6, abs_tol=1e-7)


def _points(sf_dir):
    cols, rows = duckdb_frame(sf_dir, accel.RECORDING_FEATURES_SQL)
    _, split = duckdb_frame(sf_dir, "SELECT DISTINCT recording_id, ('0x' || substr(md5('42:' || recording_id), 1, 8))"
                                    "::UBIGINT < 0.2 * 4294967296 FROM accel_samples")
    test = dict(split)
    pts = [dict(zip(cols, r)) for r in rows]
    for p in pts:
        p["is_test"] = test[p["recording_id"]]
    return pts


def test_knn_matches_brute_force(spark, sf_dir):
    pts = [p for p in _points(sf_dir) if p["activity"] is not None]
    train = [p for p in pts if not p["is_test"]]
    got = {r["recording_id"]: r["prediction"] for r in accel.knn_classify(spark, sf_dir).collect()}
    curve = {r["k"]: r for r in accel.knn_validation_curve(spark, sf_dir).collect()}
    tests = [p for p in pts if p["is_test"]]
    assert set(got) == {p["recording_id"] for p in tests}

    def vote(p, k):
        ranked = sorted(train, key=lambda q: (math.dist((p["mean_x"], p["mean_y"], p["mean_z"]),
                                                        (q["mean_x"], q["mean_y"], q["mean_z"])), q["recording_id"]))
        counts = {}
        for q in ranked[:k]:
            counts[q["activity"]] = counts.get(q["activity"], 0) + 1
        return min(counts, key=lambda a: (-counts[a], a))

    for p in tests:
        assert got[p["recording_id"]] == vote(p, 5)
    for k in (1, 2, 7, 40):
        err = np.mean([vote(p, k) != p["activity"] for p in tests])
        assert curve[k]["n_test"] == len(tests)
        assert math.isclose(curve[k]["error_rate"], err, abs_tol=1e-12)
    assert sorted(curve) == list(range(1, 41))


def test_pca_scores_have_component_variances(spark, sf_dir):
    pts = _points(sf_dir)
    x = np.array([[p[f] for f in accel.FEATURES] for p in pts], dtype=float)
    sd = x.std(axis=0)
    z = np.where(sd > 0, (x - x.mean(axis=0)) / np.where(sd > 0, sd, 1), 0.0)
    vals = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    got = accel.pca_recordings(spark, sf_dir).toPandas()
    assert len(got) == len(pts)
    assert np.allclose(got[["pc1", "pc2"]].var(ddof=0).to_numpy(), vals[:2], rtol=1e-6)


def test_walk_logistic_matches_newton_solution(spark, sf_dir):
    pts = [p for p in _points(sf_dir) if p["activity"] is not None and not p["is_test"]]
    x = np.array([[1.0] + [p[f] for f in accel.FEATURES] for p in pts], dtype=float)
    y = np.array([1.0 if p["activity"] == "walk" else 0.0 for p in pts])
    w = np.zeros(x.shape[1])
    pen = np.eye(x.shape[1])
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        grad = x.T @ (p - y) + pen @ w
        hess = x.T @ (x * (p * (1 - p))[:, None]) + pen
        w -= np.linalg.solve(hess, grad)
    got = {r["term"]: r["coefficient"] for r in accel.walk_logistic(spark, sf_dir).collect()}
    for name, value in zip(["intercept"] + accel.FEATURES, w):
        assert math.isclose(got[name], value, rel_tol=1e-7, abs_tol=1e-9), (name, got[name], value)


def _share(rows, key):
    from collections import Counter
    c = Counter(r[key] for r in rows)
    return max(c.values()) / len(rows)


def test_tree_models_beat_majority(spark, sf_dir):
    tree = accel.decision_tree(spark, sf_dir).collect()
    acc = np.mean([r["activity"] == r["prediction"] for r in tree])
    assert acc > _share(tree, "activity") + 0.1
    forest = accel.random_forest(spark, sf_dir).collect()
    support = sum(r["support"] for r in forest)
    forest_acc = sum(r["recall"] * r["support"] for r in forest) / support
    assert forest_acc >= acc - 0.02 and forest_acc > _share(tree, "activity") + 0.1


def test_linear_and_network_models(spark, sf_dir):
    soft = accel.softmax_regression(spark, sf_dir).collect()
    assert np.mean([r["activity"] == r["prediction"] for r in soft]) > _share(soft, "activity")
    assert all(0 < r["probability"] <= 1 for r in soft)
    svm = accel.walk_svm(spark, sf_dir).collect()
    assert np.mean([r["label"] == r["prediction"] for r in svm]) > _share(svm, "label")


def test_boosted_models(spark, sf_dir):
    dft = accel.gradient_boosting_dft(spark, sf_dir).collect()
    assert np.mean([r["label"] == r["prediction"] for r in dft]) > _share(dft, "label")
    raw = accel.activity_classifier(spark, sf_dir).collect()
    assert np.mean([r["label"] == r["prediction"] for r in raw]) > _share(raw, "label")


def test_network_beats_guessing(spark, data_root, tmp_path):
    """On the larger table, as the smaller ones hold back only a few recordings."""
    curve = accel.mlp_classifier(spark, f"{data_root}/sf0.1", report_dir=str(tmp_path / "report")).orderBy("iteration").collect()
    assert curve[-1]["loss"] < curve[0]["loss"]
    report = spark.read.parquet(str(tmp_path / "report")).first()
    assert report["n"] > 10 and report["accuracy"] > report["largest_share"]


def test_two_clusters_of_nothing(spark, tmp_path):
    spark.createDataFrame([], "sample_id long, activity string, x long, y long, z long").write.parquet(str(tmp_path / "accel_samples.parquet"))
    assert [tuple(r) for r in accel.two_cluster_accuracy(spark, str(tmp_path)).collect()] == [(0, None, None, None)]


def test_two_clusters(spark, sf_dir):
    row = accel.two_cluster_accuracy(spark, sf_dir).first()
    assert row["accuracy"] >= 0.55 and row["centre_a"][0] <= row["centre_b"][0]


def test_gram_entries_sum_to_squared_row_sums(spark, sf_dir):
    _, rows = duckdb_frame(sf_dir, "SELECT sum(pow(1 + x + y + z, 2)) FROM (SELECT DISTINCT * FROM accel_samples) "
                                   "WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL")
    total = sum(r["g"] for r in accel.gram_matrix(spark, sf_dir).collect())
    assert math.isclose(total, float(rows[0][0]), rel_tol=1e-12)


def test_knn_confusion_adds_up(spark, data_root):
    d = f"{data_root}/sf0.1"
    pred = accel.knn_classify(spark, d).collect()
    got = {(r["activity"], r["prediction"]): r["n"] for r in accel.knn_confusion(spark, d).collect()}
    labels = {r["activity"] for r in pred} | {r["prediction"] for r in pred}
    want = {(a, b): sum(r["activity"] == a and r["prediction"] == b for r in pred) for a in labels for b in labels}
    assert got == want and len(labels) > 1
