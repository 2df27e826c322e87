"""Labelled wrist-accelerometer recordings: features, frames, spectra and activity models.

Reads ``accel_samples`` from ``data_dir``; repeated rows (same sample_id) are
exact copies and count once. Recording-level points carry twelve features
(mean, population sd, min and max of each axis). Held-out recordings are
chosen by a hash of the recording id, so a split never depends on partitioning.
"""

from __future__ import annotations


import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.hashing import md5_below
from strata.operators.evaluation import classification_report, confusion_counts
from strata.operators.features import MinMaxScale, PrincipalComponents, StandardScale
from strata.operators.logistic import fit_l2_logistic
from strata.operators.neighbours import majority_vote, nearest_neighbours, votes_for_every_k
from strata.operators.signal import assemble_frames, frame_spectrum
from strata.session import scratch_path
from strata.operators.relational import dedupe_on
from strata.operators.sampling import balanced_sample
from strata.sources.files import read_json_lines, write_json_lines
from strata.sources.tables import read_table

AXES = ["x", "y", "z"]
FEATURES = [f"{s}_{a}" for a in AXES for s in ("mean", "sd", "min", "max")]
FRAME = 32
SPLIT_SEED = 42
TEST_FRACTION = 0.2
WALK = "walk"


def samples(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Accelerometer samples, one row per sample_id (repeated rows are exact copies)."""
    cols = ["sample_id", *[c for c in columns if c != "sample_id"]]
    return dedupe_on(read_table(spark, data_dir, "accel_samples", *cols), ["sample_id"])


def complete(df: DataFrame) -> DataFrame:
    """Samples with all three axes present."""
    return df.filter(F.col("x").isNotNull() & F.col("y").isNotNull() & F.col("z").isNotNull())


def recording_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per recording: label, sample count and mean, population sd, min and max of each axis."""
    s = complete(samples(spark, data_dir, "recording_id", "volunteer", "activity", "x", "y", "z"))
    aggs = [F.max("volunteer").alias("volunteer"), F.min("activity").alias("activity"),
            F.count(F.lit(1)).alias("n")]
    for a in AXES:
        aggs += [F.avg(a).alias(f"mean_{a}"), F.stddev_pop(a).alias(f"sd_{a}"), F.min(a).alias(f"min_{a}"),
                 F.max(a).alias(f"max_{a}")]
    return s.groupBy("recording_id").agg(*aggs)


def points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled recordings with their twelve features and the hash split; checkpointed for reuse."""
    feats = recording_features(spark, data_dir).filter(F.col("activity").isNotNull())
    return feats.withColumn("is_test", md5_below(TEST_FRACTION, SPLIT_SEED, "recording_id")).checkpoint(eager=True)


def label_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index per activity label, most frequent first (ties by label), as a double model label."""
    s = samples(spark, data_dir, "activity").filter(F.col("activity").isNotNull())
    counts = s.groupBy("activity").agg(F.count(F.lit(1)).alias("n"))
    w = Window.orderBy(F.col("n").desc(), F.col("activity"))
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("double"))


def scaled_axes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardised and min-max scaled axes, both fitted over all distinct samples."""
    s = samples(spark, data_dir, "x", "y", "z")
    std, mm = StandardScale.fit(s, AXES), MinMaxScale.fit(s, AXES)
    return s.select("sample_id", *[std.column(a).alias(f"z_{a}") for a in AXES],
                    *[mm.column(a).alias(f"mm_{a}") for a in AXES])


def balanced_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """As many draws from every activity: frequent ones thinned, rare ones drawn with replacement."""
    usable = complete(samples(spark, data_dir, "activity", *AXES)).filter(F.col("activity").isNotNull())
    return balanced_sample(usable, "activity", ["sample_id"], SPLIT_SEED).select("sample_id", "activity", *AXES, "draws")


def tilt_angles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Acceleration in g along each axis, its strength, and the angle to the upright axis in degrees.

    Raw readings 0 to 63 stand for -1.5 g to 1.5 g.
    """
    raw = complete(samples(spark, data_dir, *AXES))
    g = raw.select("sample_id", *[(3.0 * F.col(a) / 63.0 - 1.5).alias(f"g{a}") for a in AXES])
    across = F.hypot("gx", "gy")
    # The angle from both legs stays exact near 0 and 180 degrees, where an arc cosine loses digits.
    return g.withColumns({"strength": F.hypot(across, F.col("gz")), "tilt": F.degrees(F.atan2(across, F.col("gz")))})


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete 32-sample frames (pos div 32) of every recording, one array per axis."""
    s = samples(spark, data_dir, "recording_id", "pos", "activity", "x", "y", "z").withColumn(
        "frame", F.floor(F.col("pos") / FRAME).cast("int"))
    return assemble_frames(s, ["recording_id", "frame"], F.col("pos") % FRAME, AXES, FRAME, carry=["activity"])


def dft_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """a_k and b_k of each axis for k = 0..31 over every complete frame."""
    f = frames(spark, data_dir)
    spec = frame_spectrum(f, ["recording_id", "frame"], AXES, FRAME, carry=["activity"], names=("a", "b"),
                          sine_sign=1)
    return spec.select("recording_id", "frame", "channel", "k", "activity", "a", "b")


def frame_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each frame's x values as an array with sum, population sd, extremes, argmax and head."""
    f = frames(spark, data_dir).select("recording_id", "frame", F.col("x_values").alias("xs"))
    n = F.size("xs")
    total = F.aggregate("xs", F.lit(0).cast("long"), lambda acc, v: acc + v)
    mean = total / n
    var = F.aggregate("xs", F.lit(0.0), lambda acc, v: acc + (v - mean) * (v - mean)) / n
    return f.select("recording_id", "frame", "xs", total.alias("total"), F.sqrt(var).alias("sd"),
                    F.array_min("xs").alias("min_x"), F.array_max("xs").alias("max_x"),
                    (F.array_position("xs", F.array_max("xs")) - 1).cast("int").alias("argmax"),
                    F.slice("xs", 1, 4).alias("head"))


def gram_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """X^T X of the sample matrix with columns (one, x, y, z), as 16 (a, b, g) rows."""
    s = complete(samples(spark, data_dir, "x", "y", "z"))
    cols = {"one": F.lit(1.0), "x": F.col("x").cast("double"), "y": F.col("y").cast("double"),
            "z": F.col("z").cast("double")}
    names = list(cols)
    row = s.agg(*[F.sum(cols[a] * cols[b]).alias(f"{a}_{b}") for i, a in enumerate(names) for b in names[i:]])
    structs = [F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"),
                        F.coalesce(F.col(f"{a}_{b}" if names.index(a) <= names.index(b) else f"{b}_{a}"),
                                   F.lit(0.0)).alias("g"))
               for a in names for b in names]
    return row.select(F.inline(F.array(*structs)))


def pca_recordings(spark: SparkSession, data_dir: str, k: int = 2) -> DataFrame:
    """First principal component scores of the standardised recording features."""
    feats = recording_features(spark, data_dir).checkpoint(eager=True)
    std = StandardScale.fit(feats, FEATURES)
    scaled = feats.select("recording_id", *[std.column(c).alias(c) for c in FEATURES])
    pca = PrincipalComponents.fit(scaled, FEATURES, k)
    return scaled.select("recording_id", *pca.score_columns([f"pc{i + 1}" for i in range(k)]))


def two_cluster_accuracy(spark: SparkSession, data_dir: str, seed: int = 1) -> DataFrame:
    """k-means (k = 2) on walking and lying samples, scored against the labels under the better labelling.

    Fewer than two samples make no clusters: their row has neither accuracy nor centres.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    s = complete(samples(spark, data_dir, "activity", "x", "y", "z")).filter(
        F.col("activity").isin(WALK, "lie_down"))
    found = s.limit(2).count()
    if found < 2:
        return spark.createDataFrame([(found, None, None, None)],
                                     "n bigint, accuracy double, centre_a array<double>, centre_b array<double>")
    vec = VectorAssembler(inputCols=AXES, outputCol="features").transform(
        s.select("activity", *[F.col(a).cast("double") for a in AXES])).checkpoint(eager=True)
    model = KMeans(k=2, seed=seed, maxIter=100, tol=1e-9, featuresCol="features").fit(vec)
    scored = model.transform(vec)
    row = scored.agg(F.count(F.lit(1)).alias("n"),
                     F.avg(((F.col("prediction") == 1) == (F.col("activity") == WALK)).cast("double")).alias("acc")
                     ).first()
    centres = sorted([list(map(float, c)) for c in model.clusterCenters()], key=lambda c: c[0])
    acc = row["acc"]
    return spark.createDataFrame([(row["n"], max(acc, 1 - acc), centres[0], centres[1])],
                                 "n bigint, accuracy double, centre_a array<double>, centre_b array<double>")


def _trainable(train: DataFrame, label: str) -> bool:
    """A classifier needs rows and at least two classes to learn from."""
    row = train.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(label).alias("k")).first()
    return row["n"] > 0 and row["k"] >= 2


def _empty(spark: SparkSession, schema: str) -> DataFrame:
    return spark.createDataFrame([], schema)


def _features_array(cols=FEATURES) -> Column:
    return F.array(*[F.col(c).cast("double") for c in cols])


def knn_classify(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Activity of each held-out recording by majority vote of its k nearest training recordings."""
    pts = points(spark, data_dir).withColumn("f", _features_array(["mean_x", "mean_y", "mean_z"]))
    train, test = pts.filter(~F.col("is_test")), pts.filter(F.col("is_test"))
    nn = nearest_neighbours(test, train, k, "recording_id", "f", "activity")
    pred = majority_vote(nn)
    return test.select("recording_id", "activity").join(
        pred.withColumnRenamed("qid", "recording_id"), "recording_id", "left")


def knn_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the nearest-neighbour vote takes each activity for each other one, pairs that never occur included."""
    counts = confusion_counts(knn_classify(spark, data_dir), "activity", "prediction").checkpoint()
    labels = counts.select(F.explode(F.array("actual", "predicted")).alias("label")).agg(
        F.collect_set("label").alias("labels"))
    pairs = labels.select("labels", F.explode("labels").alias("actual")).select(
        "actual", F.explode("labels").alias("predicted"))
    return pairs.join(counts, ["actual", "predicted"], "left").select(
        F.col("actual").alias("activity"), F.col("predicted").alias("prediction"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def low_rank_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the entries of U^T (W o (U U^T)), U the recordings' features and W 1 where two share their activity.

    W splits the recordings into groups without common entries. Within a group
    the sum is that of (row sum of u) * (u . v) over all u and v, which is the
    product of two sums over the group, so no matrix of recordings is formed.
    """
    recordings = recording_features(spark, data_dir)
    total_u = sum((F.col(c).cast("double") for c in FEATURES), F.lit(0.0))
    groups = recordings.groupBy("activity").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(F.col(c) * total_u).alias(f"left_{c}") for c in FEATURES],
        *[F.sum(F.col(c).cast("double")).alias(f"right_{c}") for c in FEATURES])
    product = sum((F.col(f"left_{c}") * F.col(f"right_{c}") for c in FEATURES), F.lit(0.0))
    return groups.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
                      F.coalesce(F.sum(F.when(F.col("activity").isNotNull(), product)), F.lit(0.0)).alias("total"))


def knn_validation_curve(spark: SparkSession, data_dir: str, max_k: int = 40) -> DataFrame:
    """Held-out error rate of nearest-neighbour voting for every k, from one neighbour list."""
    pts = points(spark, data_dir).withColumn("f", _features_array(["mean_x", "mean_y", "mean_z"]))
    train, test = pts.filter(~F.col("is_test")), pts.filter(F.col("is_test"))
    nn = nearest_neighbours(test, train, max_k, "recording_id", "f", "activity")
    preds = votes_for_every_k(nn, max_k)
    truth = test.select(F.col("recording_id").alias("qid"), "activity")
    ks = spark.range(1, max_k + 1).select(F.col("id").cast("int").alias("k"))
    joined = truth.join(preds, "qid")
    rates = joined.groupBy("k").agg(F.count(F.lit(1)).alias("n_test"),
                                    F.avg((F.col("prediction") != F.col("activity")).cast("double")).alias("error_rate"))
    return ks.join(rates, "k", "inner").select(F.col("k").cast("int"), "n_test", "error_rate")


def _indexed(pts: DataFrame):
    from pyspark.ml.feature import StringIndexer, VectorAssembler
    indexer = StringIndexer(inputCol="activity", outputCol="label", stringOrderType="frequencyDesc").fit(pts)
    vec = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        indexer.transform(pts.select("recording_id", "activity", "is_test",
                                     *[F.col(c).cast("double") for c in FEATURES])))
    return vec, indexer.labels


def _label_of(labels: list[str], col: str) -> Column:
    return F.element_at(F.array(*[F.lit(lab) for lab in labels]), F.col(col).cast("int") + 1)


def decision_tree(spark: SparkSession, data_dir: str, max_depth: int = 10) -> DataFrame:
    """Gini decision tree on recording features; predicted activity of held-out recordings."""
    from pyspark.ml.classification import DecisionTreeClassifier
    pts = points(spark, data_dir)
    if not _trainable(pts.filter(~F.col("is_test")), "activity"):
        return _empty(spark, "recording_id bigint, activity string, prediction string")
    vec, labels = _indexed(pts)
    model = DecisionTreeClassifier(maxDepth=max_depth, impurity="gini", seed=SPLIT_SEED).fit(
        vec.filter(~F.col("is_test")))
    out = model.transform(vec.filter(F.col("is_test")))
    return out.select("recording_id", "activity", _label_of(labels, "prediction").alias("prediction"))


def random_forest(spark: SparkSession, data_dir: str, trees: int = 100) -> DataFrame:
    """Forest of Gini trees on recording features; per-class scores on held-out recordings."""
    from pyspark.ml.classification import RandomForestClassifier
    pts = points(spark, data_dir)
    if not _trainable(pts.filter(~F.col("is_test")), "activity"):
        return _empty(spark, "activity string, support bigint, precision double, recall double, f1 double")
    vec, labels = _indexed(pts)
    model = RandomForestClassifier(numTrees=trees, impurity="gini", maxDepth=10, seed=SPLIT_SEED).fit(
        vec.filter(~F.col("is_test")))
    scored = model.transform(vec.filter(F.col("is_test"))).select(
        "activity", _label_of(labels, "prediction").alias("predicted"))
    present = sorted(r["activity"] for r in scored.select("activity").distinct().collect())
    report = classification_report(scored, "activity", "predicted", present, class_col="activity")
    return report.select("activity", "support", "precision", "recall", "f1")


def softmax_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multinomial logistic regression on standardised features; predicted class and its probability."""
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.functions import vector_to_array
    pts = points(spark, data_dir)
    if not _trainable(pts.filter(~F.col("is_test")), "activity"):
        return _empty(spark, "recording_id bigint, activity string, prediction string, probability double")
    std = StandardScale.fit(pts.filter(~F.col("is_test")), FEATURES)
    scaled = pts.select("recording_id", "activity", "is_test", *[std.column(c).alias(c) for c in FEATURES])
    vec, labels = _indexed(scaled)
    model = LogisticRegression(family="multinomial", regParam=0.0, maxIter=500, tol=1e-10).fit(
        vec.filter(~F.col("is_test")))
    out = model.transform(vec.filter(F.col("is_test")))
    return out.select("recording_id", "activity", _label_of(labels, "prediction").alias("prediction"),
                      F.array_max(vector_to_array("probability")).alias("probability"))


def mlp_classifier(spark: SparkSession, data_dir: str, hidden=(16, 8), seed: int = SPLIT_SEED,
                   max_iter: int = 200, report_dir: str | None = None) -> DataFrame:
    """Feed-forward network (sigmoid hidden layers, softmax output) and its training loss per iteration.

    ``report_dir`` receives the network's accuracy on held-out recordings beside
    the share of their largest class, which guessing would reach.
    """
    from pyspark.ml.classification import MultilayerPerceptronClassifier
    pts = points(spark, data_dir)
    if not _trainable(pts.filter(~F.col("is_test")), "activity"):
        return _empty(spark, "iteration int, loss double")
    mm = MinMaxScale.fit(pts.filter(~F.col("is_test")), FEATURES)
    scaled = pts.select("recording_id", "activity", "is_test", *[mm.column(c).alias(c) for c in FEATURES])
    vec, labels = _indexed(scaled)
    layers = [len(FEATURES), *hidden, len(labels)]
    model = MultilayerPerceptronClassifier(layers=layers, seed=seed, maxIter=max_iter).fit(
        vec.filter(~F.col("is_test")))
    scored = model.transform(vec.filter("is_test")).groupBy("label").agg(
        F.count("*").alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("hits"))
    scored.agg(F.sum("n").alias("n"), (F.sum("hits") / F.sum("n")).alias("accuracy"),
               (F.max("n") / F.sum("n")).alias("largest_share")).write.parquet(report_dir or scratch_path(spark, "accel-network-report"))
    history = model.summary().objectiveHistory
    return spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate(history)], "iteration int, loss double")


def walk_logistic(spark: SparkSession, data_dir: str, c: float = 1.0) -> DataFrame:
    """L2 logistic regression of walking vs the rest: sum of log losses + |w|^2 / (2C), unscaled features.

    Fitted by Newton steps on distributed gradient and Hessian sums, which
    reach the unique optimum even when the raw features are badly scaled.
    """
    pts = points(spark, data_dir)
    train = pts.filter(~F.col("is_test")).select(
        *FEATURES, F.when(F.col("activity") == WALK, 1.0).otherwise(0.0).alias("label"))
    if not _trainable(train, "label"):
        return _empty(spark, "term string, coefficient double")
    intercept, coefs, _ = fit_l2_logistic(train, FEATURES, "label", c)
    rows = [("intercept", intercept)] + [(f, float(w)) for f, w in zip(FEATURES, coefs)]
    return spark.createDataFrame(rows, "term string, coefficient double")


def walk_svm(spark: SparkSession, data_dir: str, n_features: int = 400, c: float = 1.0, seed: int = 7) -> DataFrame:
    """Radial-kernel SVM of walking vs the rest, approximated with random Fourier features and a linear SVM."""
    from pyspark.ml.classification import LinearSVC
    from pyspark.ml.functions import array_to_vector
    pts = points(spark, data_dir)
    walk = F.when(F.col("activity") == WALK, 1.0).otherwise(0.0)
    if not _trainable(pts.filter(~F.col("is_test")).select(walk.alias("label")), "label"):
        return _empty(spark, "recording_id bigint, label int, prediction int")
    std = StandardScale.fit(pts.filter(~F.col("is_test")), FEATURES)
    d = len(FEATURES)
    gamma = 1.0 / d
    rng = np.random.default_rng(seed)
    w = rng.normal(0.0, np.sqrt(2.0 * gamma), size=(n_features, d))
    b = rng.uniform(0.0, 2.0 * np.pi, size=n_features)
    lifted = pts.select("recording_id", "is_test", F.when(F.col("activity") == WALK, 1.0).otherwise(0.0).alias("label"),
                        array_to_vector(random_fourier_features(
                            F.array(*[std.column(c) for c in FEATURES]), w, b)).alias("features"))
    lifted = lifted.checkpoint(eager=True)
    train = lifted.filter(~F.col("is_test"))
    n = train.count()
    model = LinearSVC(regParam=1.0 / (c * n), maxIter=100, tol=1e-6, standardization=False).fit(train)
    out = model.transform(lifted.filter(F.col("is_test")))
    return out.select("recording_id", F.col("label").cast("int").alias("label"),
                      F.col("prediction").cast("int").alias("prediction"))


def random_fourier_features(x: Column, w: np.ndarray, b: np.ndarray) -> Column:
    """sqrt(2/D) cos(W x + b): a random feature map whose inner products approximate a Gaussian kernel."""
    from pyspark.sql.types import ArrayType, DoubleType

    scale = float(np.sqrt(2.0 / len(b)))

    @F.pandas_udf(ArrayType(DoubleType()))
    def lift(arrays: pd.Series) -> pd.Series:
        m = np.vstack(arrays.to_numpy()).astype(float)
        z = scale * np.cos(m @ w.T + b)
        return pd.Series(list(z))

    return lift(x)


def _dft_magnitude_features(spark: SparkSession, data_dir: str, k_count: int = 9) -> tuple[DataFrame, list]:
    spec = dft_features(spark, data_dir).filter(F.col("k") < k_count)
    mags = spec.groupBy("recording_id", "channel", "k").agg(
        F.avg(F.sqrt(F.col("a") * F.col("a") + F.col("b") * F.col("b"))).alias("m"),
        F.max("activity").alias("activity"))
    names = [f"{c}_k{k}" for c in AXES for k in range(k_count)]
    wide = mags.groupBy("recording_id").agg(
        F.max("activity").alias("activity"),
        *[F.max(F.when((F.col("channel") == c) & (F.col("k") == k), F.col("m"))).alias(f"{c}_k{k}")
          for c in AXES for k in range(k_count)])
    return wide, names


def gradient_boosting_dft(spark: SparkSession, data_dir: str, rounds: int = 10) -> DataFrame:
    """Boosted trees on per-recording Fourier magnitudes (k = 0..8 per axis): walking vs the rest."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    wide, names = _dft_magnitude_features(spark, data_dir)
    data = wide.filter(F.col("activity").isNotNull()).select(
        "recording_id", *names, F.when(F.col("activity") == WALK, 1.0).otherwise(0.0).alias("label"),
        md5_below(TEST_FRACTION, SPLIT_SEED, "recording_id").alias("is_test"))
    if not _trainable(data.filter(~F.col("is_test")), "label"):
        return _empty(spark, "recording_id bigint, label double, prediction double")
    vec = VectorAssembler(inputCols=names, outputCol="features").transform(data).checkpoint(eager=True)
    model = GBTClassifier(maxIter=rounds, seed=SPLIT_SEED).fit(vec.filter(~F.col("is_test")))
    return model.transform(vec.filter(F.col("is_test"))).select("recording_id", "label", "prediction")


def activity_classifier(spark: SparkSession, data_dir: str, rounds: int = 10,
                        out_dir: str | None = None) -> DataFrame:
    """Boosted trees on raw axis readings (walking vs the rest); held-out predictions exported as JSON lines."""
    from pyspark.ml.classification import GBTClassifier
    from pyspark.ml.feature import VectorAssembler
    s = complete(samples(spark, data_dir, "recording_id", "activity", "x", "y", "z")).filter(
        F.col("activity").isNotNull())
    data = s.select("sample_id", *[F.col(a).cast("double") for a in AXES],
                    F.when(F.col("activity") == WALK, 1.0).otherwise(0.0).alias("label"),
                    md5_below(TEST_FRACTION, SPLIT_SEED, "recording_id").alias("is_test"))
    if not _trainable(data.filter(~F.col("is_test")), "label"):
        return _empty(spark, "sample_id bigint, label double, prediction double")
    vec = VectorAssembler(inputCols=AXES, outputCol="features").transform(data).checkpoint(eager=True)
    model = GBTClassifier(maxIter=rounds, seed=SPLIT_SEED).fit(vec.filter(~F.col("is_test")))
    scored = model.transform(vec.filter(F.col("is_test"))).select("sample_id", "label", "prediction")
    target = out_dir or scratch_path(spark, "accel-predictions")
    write_json_lines(scored, f"{target}/predictions")
    back = read_json_lines(spark, f"{target}/predictions", "sample_id bigint, label double, prediction double")
    acc = back.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"),
                   F.count(F.lit(1)).alias("n_test"))
    acc.write.json(f"{target}/accuracy")
    return back


# Reference SQL (DuckDB).

_SAMPLES_CTE = "WITH s AS (SELECT DISTINCT * FROM accel_samples)\n"

RECORDING_FEATURES_SQL = _SAMPLES_CTE + """
SELECT recording_id, max(volunteer) AS volunteer, min(activity) AS activity, count(*)::BIGINT AS n,
""" + ",\n".join(f"  avg({a}) AS mean_{a}, stddev_pop({a}) AS sd_{a}, min({a}) AS min_{a}, max({a}) AS max_{a}"
                 for a in AXES) + """
FROM s WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL GROUP BY recording_id
"""

LOW_RANK_PRODUCT_SQL = f"""
WITH f AS ({RECORDING_FEATURES_SQL}),
u AS (SELECT activity, [{", ".join(FEATURES)}]::DOUBLE[] AS v FROM f)
SELECT (SELECT count(*) FROM u)::BIGINT AS n, coalesce(sum(list_sum(a.v) * list_dot_product(a.v, b.v)), 0) AS total
FROM u a JOIN u b ON a.activity = b.activity
"""

LABEL_INDEX_SQL = _SAMPLES_CTE + """
SELECT activity, count(*)::BIGINT AS n, (row_number() OVER (ORDER BY count(*) DESC, activity) - 1)::DOUBLE AS label_index
FROM s WHERE activity IS NOT NULL GROUP BY activity
"""

SCALED_AXES_SQL = _SAMPLES_CTE + """,
f AS (SELECT """ + ", ".join(f"avg({a}) m{a}, stddev_pop({a}) s{a}, min({a}) lo{a}, max({a}) hi{a}" for a in AXES) + """ FROM s)
SELECT sample_id,
""" + ",\n".join(f"  CASE WHEN {a} IS NULL THEN NULL WHEN s{a} = 0 THEN 0.0 ELSE ({a} - m{a}) / s{a} END AS z_{a}"
                 for a in AXES) + ",\n" + ",\n".join(
    f"  CASE WHEN {a} IS NULL THEN NULL WHEN hi{a} = lo{a} THEN 0.0 ELSE ({a} - lo{a}) / (hi{a} - lo{a}) END AS mm_{a}"
    for a in AXES) + """
FROM s, f
"""

_FRAMES_CTE = _SAMPLES_CTE + """,
fr AS (SELECT recording_id, pos // 32 AS frame, max(activity) AS activity,
              list(x ORDER BY pos) AS xs, list(y ORDER BY pos) AS ys, list(z ORDER BY pos) AS zs
       FROM s GROUP BY 1, 2
       HAVING count(*) = 32 AND count(DISTINCT pos % 32) = 32
          AND count(*) FILTER (WHERE x IS NULL OR y IS NULL OR z IS NULL) = 0)
"""

FRAME_ARRAYS_SQL = _FRAMES_CTE + """
SELECT recording_id, frame::INT AS frame, xs, list_sum(xs)::BIGINT AS total,
  sqrt(list_sum(list_transform(xs, lambda v: (v - list_avg(xs)) ^ 2)) / 32) AS sd,
  list_min(xs) AS min_x, list_max(xs) AS max_x, (list_position(xs, list_max(xs)) - 1)::INT AS argmax,
  xs[1:4] AS head
FROM fr
"""

DFT_FEATURES_SQL = _FRAMES_CTE + """,
ch AS (SELECT recording_id, frame, activity, 'x' AS channel, xs AS v FROM fr
       UNION ALL SELECT recording_id, frame, activity, 'y', ys FROM fr
       UNION ALL SELECT recording_id, frame, activity, 'z', zs FROM fr)
SELECT recording_id, frame::INT AS frame, channel, k.range::INT AS k, activity,
  sum(v[t.range + 1] * cos(2 * pi() * k.range * t.range / 32)) AS a,
  sum(v[t.range + 1] * sin(2 * pi() * k.range * t.range / 32)) AS b
FROM ch, range(32) k, range(32) t GROUP BY recording_id, frame, channel, k.range, activity
"""

GRAM_MATRIX_SQL = _SAMPLES_CTE + """,
c AS (SELECT 1.0 AS one, x::DOUBLE AS x, y::DOUBLE AS y, z::DOUBLE AS z FROM s
      WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)
SELECT a, b, g FROM (
""" + "\n  UNION ALL ".join(f"SELECT '{a}' AS a, '{b}' AS b, sum({a} * {b}) AS g FROM c"
                          for a in ["one", "x", "y", "z"] for b in ["one", "x", "y", "z"]) + """)
"""

TILT_ANGLES_SQL = """
WITH g AS (SELECT DISTINCT sample_id, -1.5 + 3 * x / 63 AS gx, -1.5 + 3 * y / 63 AS gy, -1.5 + 3 * z / 63 AS gz FROM accel_samples
           WHERE x IS NOT NULL AND y IS NOT NULL AND z IS NOT NULL)
SELECT *, sqrt(gx * gx + gy * gy + gz * gz) AS strength, degrees(acos(gz / sqrt(gx * gx + gy * gy + gz * gz))) AS tilt FROM g
"""
