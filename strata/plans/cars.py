"""Used-car listings: cleaning, profiling, exploratory statistics and price models.

``autos`` arrives as parsed from a header-less delimited file: several
numeric columns are text with '?' for missing. ``cleaned_cars`` is the one
cleaning definition every later job reads through.
"""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.distributions import f_p_value, t_p_value
from strata.functions.hashing import md5_below, md5_fold
from strata.operators.cleaning import impute_mode
from strata.operators.evaluation import regression_metrics
from strata.operators.features import array_moments, monomial_column, monomial_name, monomials, one_hot
from strata.operators.least_squares import Design, fit_in_sample, held_out_scores, solve
from strata.operators.regression import line_fit_aggs
from strata.operators.stats import equal_width_bin, exact_quantiles, resampled_deviation, varies
from strata.session import scratch_path
from strata.sources.files import read_csv, write_csv
from strata.sources.tables import read_table

MISSING_MARK = "?"
# Text columns that hold numbers, with '?' for missing.
MARKED_NUMERIC = ["normalized_losses", "bore", "stroke", "horsepower", "peak_rpm", "price"]
MEAN_IMPUTED = ["normalized_losses", "bore", "stroke", "horsepower", "peak_rpm"]
CLEAN_COLUMNS = ["listing_id", "symboling", "normalized_losses", "make", "num_of_doors", "body_style",
                 "drive_wheels", "engine_location", "wheel_base", "length", "width", "height", "curb_weight",
                 "engine_type", "num_of_cylinders", "engine_size", "fuel_system", "bore", "stroke",
                 "compression_ratio", "horsepower", "peak_rpm", "city_mpg", "highway_mpg", "price",
                 "city_l_per_100km", "highway_l_per_100km", "horsepower_binned", "fuel_type_diesel",
                 "fuel_type_gas", "aspiration_std", "aspiration_turbo"]
NUMERIC_SUMMARY = ["symboling", "normalized_losses", "wheel_base", "length", "width", "height", "curb_weight",
                   "engine_size", "bore", "stroke", "compression_ratio", "horsepower", "peak_rpm", "city_mpg",
                   "highway_mpg", "price", "city_l_per_100km", "highway_l_per_100km"]
TEXT_SUMMARY = ["make", "num_of_doors", "body_style", "drive_wheels", "engine_location", "engine_type",
                "num_of_cylinders", "fuel_system", "horsepower_binned"]
CORRELATION_FEATURES = ["wheel_base", "length", "width", "height", "curb_weight", "engine_size", "bore", "stroke",
                        "compression_ratio", "horsepower", "peak_rpm", "city_mpg", "highway_mpg",
                        "normalized_losses"]
MULTIPLE_FEATURES = ["horsepower", "curb_weight", "engine_size", "highway_mpg"]
BODY_STYLES = ["convertible", "hardtop", "hatchback", "sedan", "wagon"]
HP_LABELS = ["Low", "Medium", "High"]
SPLIT_SEED = 42


def raw_cars(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """The listings as stored, numeric text columns still holding '?' for missing."""
    return read_table(spark, data_dir, "autos", *columns)


def unmarked(c: str) -> Column:
    """Text value as double, NULL for the missing mark."""
    return F.when(F.col(c) != MISSING_MARK, F.col(c)).try_cast("double")


def wrangle(raw: DataFrame) -> DataFrame:
    """Mark missing values, impute, drop unpriced cars, fix types, convert units, normalise, bin, encode."""
    parsed = raw.withColumns({c: unmarked(c) for c in MARKED_NUMERIC}).withColumn(
        "num_of_doors", F.when(F.col("num_of_doors") != MISSING_MARK, F.col("num_of_doors")))
    means = parsed.agg(*[F.avg(c).alias(c) for c in MEAN_IMPUTED]).first()
    filled = parsed.withColumns({c: F.coalesce(F.col(c), F.lit(means[c])) for c in MEAN_IMPUTED})
    filled = filled.withColumn("num_of_doors", F.coalesce(F.col("num_of_doors"), F.lit("four")))
    kept = filled.filter(F.col("price").isNotNull()).withColumns({
        "normalized_losses": F.col("normalized_losses").cast("int"),
        "horsepower": F.col("horsepower").cast("int"),
    })
    fit = kept.agg(F.max("length").alias("length"), F.max("width").alias("width"), F.max("height").alias("height"),
                   F.min("horsepower").alias("hp_lo"), F.max("horsepower").alias("hp_hi")).first()
    out = kept.withColumns({
        "city_l_per_100km": F.try_divide(F.lit(235.0), F.col("city_mpg").cast("double")),
        "highway_l_per_100km": F.try_divide(F.lit(235.0), F.col("highway_mpg").cast("double")),
        "length": F.col("length") / F.lit(fit["length"]),
        "width": F.col("width") / F.lit(fit["width"]),
        "height": F.col("height") / F.lit(fit["height"]),
        "horsepower_binned": right_closed_bins(F.col("horsepower"), fit["hp_lo"], fit["hp_hi"], HP_LABELS),
    })
    encoded = one_hot(one_hot(out, "fuel_type", ["diesel", "gas"]), "aspiration", ["std", "turbo"])
    return encoded.select(*CLEAN_COLUMNS)


def right_closed_bins(x: Column, lo, hi, labels: list[str]) -> Column:
    """Equal-width, right-closed bins between lo and hi; the minimum falls in the first."""
    k = len(labels)
    if lo is None:
        return F.lit(None).cast("string")
    step = (hi - lo) / k
    expr = F.when(x.isNull(), F.lit(None).cast("string"))
    for i, label in enumerate(labels[:-1]):
        expr = expr.when(x.cast("double") <= F.lit(lo + step * (i + 1)), F.lit(label))
    return expr.otherwise(F.lit(labels[-1]))


def cleaned_cars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cleaned listings every modelling and summary job reads."""
    return wrangle(raw_cars(spark, data_dir))


def data_wrangling(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean the listings, write them as a table and as a delimited file with a header."""
    target = out_dir or scratch_path(spark, "cars-clean")
    clean = cleaned_cars(spark, data_dir)
    clean.write.mode("errorifexists").parquet(f"{target}/table")
    landed = spark.read.parquet(f"{target}/table")
    write_csv(landed, f"{target}/csv", header=True)
    return landed


def csv_round_trip(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write raw listings as header-less CSV and read them back with the declared schema."""
    raw = raw_cars(spark, data_dir)
    target = out_dir or scratch_path(spark, "cars-csv")
    write_csv(raw, target)
    return read_csv(spark, target, raw.schema)


def csv_round_trip_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key columns of the listings as read back from the header-less CSV round trip."""
    back = csv_round_trip(spark, data_dir)
    return back.select("listing_id", "make", "price", "horsepower", "wheel_base", "engine_size")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ('?' or NULL) and present counts of every column except listing_id."""
    raw = raw_cars(spark, data_dir)
    fields = [f for f in raw.schema.fields if f.name != "listing_id"]

    def missing(f) -> Column:
        c = F.col(f.name)
        return (c.isNull() | (c == MISSING_MARK)) if f.dataType.simpleString() == "string" else c.isNull()

    row = raw.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(missing(f)).alias(f"_m{i}")
                                                      for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"),
                        (F.col("_rows") - F.col(f"_m{i}")).alias("present")) for i, f in enumerate(fields)]
    return row.select(F.inline(F.array(*structs)))


def drop_incomplete(spark: SparkSession, data_dir: str, min_known: int = 26) -> DataFrame:
    """Keep listings with at least ``min_known`` known values; report columns still missing."""
    raw = raw_cars(spark, data_dir)
    fields = raw.schema.fields

    def known(f) -> Column:
        c = F.col(f.name)
        ok = c.isNotNull() & (c != MISSING_MARK) if f.dataType.simpleString() == "string" else c.isNotNull()
        return F.when(ok, 1).otherwise(0)

    n_known = sum((known(f) for f in fields[1:]), known(fields[0]))
    kept = raw.filter(n_known >= min_known)
    row = kept.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(known(f) == 0).alias(f"_m{i}")
                                                       for i, f in enumerate(fields)])
    structs = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"_m{i}").alias("missing"),
                        (F.col(f"_m{i}") > 0).alias("dropped"), F.col("_rows").alias("kept_rows"))
               for i, f in enumerate(fields)]
    return row.select(F.inline(F.array(*structs)))


def complete_columns(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Listings with only the columns known for every car, written as a table and returned cell by cell."""
    raw = raw_cars(spark, data_dir)
    types = {c: t for c, t in raw.dtypes if c != "listing_id"}
    gaps = raw.agg(*[F.count_if(F.col(c).isNull() | (F.col(c) == MISSING_MARK if t == "string" else F.lit(False))).alias(c)
                     for c, t in types.items()]).first()
    kept = [c for c in types if not gaps[c]]
    target = out_dir or scratch_path(spark, "cars-complete-columns")
    raw.select("listing_id", *kept).write.mode("errorifexists").parquet(target)
    cells = [F.struct(F.lit(c).alias("column_name"),
                      F.col(c if types[c] == "string" else "_none").cast("string").alias("text_value"),
                      F.col("_none" if types[c] == "string" else c).cast("double").alias("number_value")) for c in kept]
    table = spark.read.parquet(target).withColumn("_none", F.lit(None))
    no_cells = F.array().cast("array<struct<column_name:string,text_value:string,number_value:double>>")
    return table.select("listing_id", F.inline(F.array(*cells) if cells else no_cells))


def group_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing horsepower with the median horsepower of cars with the same cylinder count."""
    cars = raw_cars(spark, data_dir, "listing_id", "num_of_cylinders", "horsepower").withColumn(
        "hp", unmarked("horsepower"))
    medians = exact_quantiles(cars, ["num_of_cylinders"], "hp", {"median": 0.5}).select(
        "num_of_cylinders", "median")
    joined = cars.join(medians, cars.num_of_cylinders.eqNullSafe(medians.num_of_cylinders), "left") \
                 .drop(medians.num_of_cylinders)
    filled = F.col("hp").isNull() & F.col("median").isNotNull()
    return joined.select("listing_id", "num_of_cylinders", F.coalesce("hp", "median").alias("horsepower"),
                         filled.alias("imputed"))


def mode_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing (marked) door counts with the most frequent value, smallest on ties."""
    cars = raw_cars(spark, data_dir, "listing_id", "num_of_doors").withColumn(
        "num_of_doors", F.when(F.col("num_of_doors") != MISSING_MARK, F.col("num_of_doors")))
    return impute_mode(cars, ["num_of_doors"], flag_suffix="_imputed").select(
        "listing_id", "num_of_doors", F.col("num_of_doors_imputed").alias("imputed"))


def mask_cells(spark: SparkSession, data_dir: str, max_compression: float = 20.0,
               max_price: int = 45000) -> DataFrame:
    """Blank implausible cells and keep every listing."""
    cars = raw_cars(spark, data_dir, "listing_id", "compression_ratio", "highway_mpg", "city_mpg", "price")
    price_num = F.when(F.col("price") != MISSING_MARK, F.col("price")).try_cast("long")
    return cars.select(
        "listing_id",
        F.when(~(F.col("compression_ratio") > max_compression), F.col("compression_ratio"))
         .alias("compression_ratio"),
        F.when(~(F.col("highway_mpg") < F.col("city_mpg")), F.col("highway_mpg")).alias("highway_mpg"),
        F.when((F.col("price") != MISSING_MARK) & ~F.coalesce(price_num > max_price, F.lit(False)), F.col("price"))
         .alias("price"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample sd, min, exact quartiles and max of every numeric column."""
    clean = cleaned_cars(spark, data_dir)
    long = clean.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                                     F.col(c).cast("double").alias("v"))
                                            for c in NUMERIC_SUMMARY])).alias("cell")).select("cell.*")
    basic = long.groupBy("column_name").agg(F.count("v").alias("count"), F.avg("v").alias("mean"),
                                            F.stddev_samp("v").alias("std"), F.min("v").alias("min"),
                                            F.max("v").alias("max"))
    q = exact_quantiles(long, ["column_name"], "v", {"q25": 0.25, "q50": 0.5, "q75": 0.75})
    return basic.join(q.drop("n"), "column_name", "left").select(
        "column_name", "count", "mean", "std", "min", "q25", "q50", "q75", "max")


def describe_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, distinct values, most frequent value (ties: smallest) and its count per text column."""
    clean = cleaned_cars(spark, data_dir)
    long = clean.select(F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("v"))
                                            for c in TEXT_SUMMARY])).alias("cell")).select("cell.*")
    counts = long.filter(F.col("v").isNotNull()).groupBy("column_name", "v").agg(F.count(F.lit(1)).alias("c"))
    return counts.groupBy("column_name").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("v", F.struct((-F.col("c")).alias("neg"), F.col("v"))).alias("top"),
        F.max("c").alias("freq"))


def price_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean price by drive wheels (rows) and body style (columns); empty cells are 0."""
    clean = cleaned_cars(spark, data_dir)
    return clean.groupBy("drive_wheels").agg(
        *[F.coalesce(F.avg(F.when(F.col("body_style") == b, F.col("price"))), F.lit(0.0)).alias(b)
          for b in BODY_STYLES])


def price_group_estimate(spark: SparkSession, data_dir: str, z: float = 1.96) -> DataFrame:
    """Mean price per body style with a normal interval for the mean."""
    clean = cleaned_cars(spark, data_dir)
    agg = clean.groupBy("body_style").agg(F.count(F.lit(1)).alias("n"), F.avg("price").alias("mean"),
                                          F.stddev_samp("price").alias("_sd"))
    half = F.lit(z) * F.col("_sd") / F.sqrt(F.col("n"))
    return agg.select("body_style", "n", "mean", F.when(F.col("n") >= 2, F.col("mean") - half).alias("lo"),
                      F.when(F.col("n") >= 2, F.col("mean") + half).alias("hi"))


def transpose_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price count, mean, sd, min and max per drive-wheel group, statistics as rows."""
    clean = cleaned_cars(spark, data_dir)
    groups = {"fwd": "fwd", "rwd": "rwd", "awd": "4wd"}
    aggs = []
    for name, value in groups.items():
        p = F.when(F.col("drive_wheels") == value, F.col("price"))
        aggs += [F.nullif(F.count(p), F.lit(0)).cast("double").alias(f"count_{name}"),
                 F.avg(p).alias(f"mean_{name}"), F.stddev_samp(p).alias(f"std_{name}"),
                 F.min(p).alias(f"min_{name}"), F.max(p).alias(f"max_{name}")]
    row = clean.agg(*aggs)
    stats = ["count", "mean", "std", "min", "max"]
    structs = [F.struct(F.lit(s).alias("statistic"), *[F.col(f"{s}_{g}").alias(g) for g in groups]) for s in stats]
    return row.select(F.inline(F.array(*structs)))


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per drive-wheel group: least-squares line of price on engine size and its R-squared."""
    clean = cleaned_cars(spark, data_dir)
    return clean.groupBy("drive_wheels").agg(F.count(F.lit(1)).alias("n"),
                                             *line_fit_aggs(F.col("price"), F.col("engine_size").cast("double")))


def pair_grid(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Binned scatter counts for every ordered pair of four measures.

    Rows are reduced once to counts per combination of the four bins, and the
    pairs are read off that small table.
    """
    measures = ["engine_size", "horsepower", "highway_mpg", "price"]
    clean = cleaned_cars(spark, data_dir).select(*[F.col(m).cast("double").alias(m) for m in measures])
    fits = clean.agg(*[F.min(m).alias(f"lo_{m}") for m in measures],
                     *[F.max(m).alias(f"hi_{m}") for m in measures]).first()
    binned = clean.select(*[equal_width_bin(F.col(m), fits[f"lo_{m}"],
                                            ((fits[f"hi_{m}"] - fits[f"lo_{m}"]) / bins) if fits[f"lo_{m}"] is not None else 0,
                                            bins).alias(m) for m in measures])
    cube = binned.groupBy(*measures).agg(F.count(F.lit(1)).alias("c"))
    pairs = F.explode(F.array(*[F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(a).alias("bin_a"),
                                         F.col(b).alias("bin_b")) for a, b in combinations(measures, 2)]))
    return (cube.select(pairs.alias("p"), "c").groupBy("p.a", "p.b", "p.bin_a", "p.bin_b")
            .agg(F.sum("c").alias("n")).select("a", "b", F.col("bin_a").cast("int"), F.col("bin_b").cast("int"), "n"))


def hexbin(spark: SparkSession, data_dir: str, gridsize: int = 20) -> DataFrame:
    """Cars per hexagonal cell of engine size against price."""
    clean = cleaned_cars(spark, data_dir).select(F.col("engine_size").cast("double").alias("x"),
                                                 F.col("price").alias("y"))
    fit = clean.agg(F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
                    F.max("y").alias("y1")).first()
    schema = "cu double, cw double, n bigint"
    if fit["x0"] is None or fit["x1"] == fit["x0"] or fit["y1"] == fit["y0"]:
        return spark.createDataFrame([], schema)
    u = F.lit(float(gridsize)) * (F.col("x") - F.lit(fit["x0"])) / F.lit(fit["x1"] - fit["x0"])
    w = F.lit(float(gridsize)) * (F.col("y") - F.lit(fit["y0"])) / F.lit((fit["y1"] - fit["y0"]) * math.sqrt(3.0))
    pts = clean.select(u.alias("u"), w.alias("w"))
    a_u, a_w = F.floor(F.col("u") + 0.5).cast("double"), F.floor(F.col("w") + 0.5).cast("double")
    b_u, b_w = F.floor("u").cast("double") + 0.5, F.floor("w").cast("double") + 0.5
    da = (F.col("u") - a_u) ** 2 + 3.0 * (F.col("w") - a_w) ** 2
    db = (F.col("u") - b_u) ** 2 + 3.0 * (F.col("w") - b_w) ** 2
    pick_a = da <= db
    cells = pts.select(F.when(pick_a, a_u).otherwise(b_u).alias("cu"), F.when(pick_a, a_w).otherwise(b_w).alias("cw"))
    return cells.groupBy("cu", "cw").agg(F.count(F.lit(1)).alias("n"))


def kde_2d(spark: SparkSession, data_dir: str, points: int = 20) -> DataFrame:
    """Joint Gaussian density of horsepower and price on a points x points grid.

    Each distinct car position contributes one row per grid column i carrying
    its kernel values for all grid rows j, so the work is points per position.
    """
    clean = cleaned_cars(spark, data_dir).select(F.col("horsepower").cast("double").alias("x"),
                                                 F.col("price").alias("y"))
    fit = clean.agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("x").alias("sx"), F.stddev_samp("y").alias("sy"),
                    F.min("x").alias("x0"), F.max("x").alias("x1"), F.min("y").alias("y0"),
                    F.max("y").alias("y1")).first()
    schema = "i int, j int, gx double, gy double, density double"
    n = fit["n"]
    if not n or fit["x0"] == fit["x1"] or fit["y0"] == fit["y1"]:
        return spark.createDataFrame([], schema)
    hx, hy = fit["sx"] * n ** (-1.0 / 6.0), fit["sy"] * n ** (-1.0 / 6.0)
    gx = [fit["x0"] + i * (fit["x1"] - fit["x0"]) / (points - 1) for i in range(points)]
    gy = [fit["y0"] + j * (fit["y1"] - fit["y0"]) / (points - 1) for j in range(points)]
    inv = 1.0 / math.sqrt(2.0 * math.pi)

    def phi(g, v, h):
        return F.exp(-((F.lit(g) - v) / F.lit(h)) ** 2 / 2.0) * F.lit(inv)

    weighted = clean.groupBy("x", "y").agg(F.count(F.lit(1)).alias("c"))
    per_i = weighted.select("c", "y", F.posexplode(F.array(*[phi(g, F.col("x"), hx) for g in gx])).alias("i", "kx"))
    sums = per_i.groupBy("i").agg(*[F.sum(F.col("c") * F.col("kx") * phi(g, F.col("y"), hy)).alias(f"s{j}")
                                    for j, g in enumerate(gy)])
    scale = 1.0 / (n * hx * hy)
    cells = sums.select(F.col("i").cast("int").alias("i"),
                        F.posexplode(F.array(*[F.col(f"s{j}") for j in range(points)])).alias("j", "s"))
    gx_arr = F.array(*[F.lit(float(v)) for v in gx])
    gy_arr = F.array(*[F.lit(float(v)) for v in gy])
    return cells.select("i", F.col("j").cast("int").alias("j"), F.element_at(gx_arr, F.col("i") + 1).alias("gx"),
                        F.element_at(gy_arr, F.col("j") + 1).alias("gy"), (F.col("s") * F.lit(scale)).alias("density"))


def price_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of each numeric feature with price, with t, two-sided p and rank by |r|."""
    clean = cleaned_cars(spark, data_dir)
    aggs = []
    for f in CORRELATION_FEATURES:
        x = F.col(f).cast("double")
        both = x.isNotNull() & F.col("price").isNotNull()
        xv, yv = F.when(both, x), F.when(both, F.col("price"))
        ok = varies(xv) & varies(yv)
        aggs += [F.count_if(both).alias(f"n_{f}"),
                 F.when(ok, F.covar_pop(xv, yv) / (F.stddev_pop(xv) * F.stddev_pop(yv))).alias(f"r_{f}")]
    row = clean.agg(*aggs)
    long = row.select(F.inline(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f"n_{f}").alias("n"),
                                                  F.col(f"r_{f}").alias("r")) for f in CORRELATION_FEATURES])))
    t = F.col("r") * F.sqrt((F.col("n") - 2) / (1 - F.col("r") * F.col("r")))
    with_t = long.withColumn("t", F.when(F.abs(F.col("r")) < 1, t))
    ranked = with_t.withColumn("p", t_p_value(F.col("t"), (F.col("n") - 2).cast("double")))
    w = Window.orderBy(F.abs(F.col("r")).desc_nulls_last(), F.col("feature"))
    return ranked.select("feature", "n", "r", "t", "p", F.row_number().over(w).alias("rank"))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the numeric features and price, as (a, b, r).

    One pass: each partition reduces its rows to a Gram matrix with NumPy. The
    cleaned listings hold no missing values, so every pair uses all rows; r is
    NULL where a column is constant.
    """
    cols = CORRELATION_FEATURES + ["price"]
    clean = cleaned_cars(spark, data_dir).select(F.array(*[F.col(c).cast("double") for c in cols]).alias("v"))
    first = clean.select([F.avg(F.col("v")[i]).alias(f"m{i}") for i in range(len(cols))]
                         + [varies(F.col("v")[i]).alias(f"varies{i}") for i in range(len(cols))]).first()
    shift = np.array([first[f"m{i}"] or 0.0 for i in range(len(cols))])
    n, _, cov = array_moments(clean, "v", len(cols), shift)
    sd = np.sqrt(np.clip(np.diag(cov), 0.0, None))
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            ok = n >= 2 and first[f"varies{i}"] and first[f"varies{j}"]
            rows.append((a, b, float(cov[i, j] / (sd[i] * sd[j])) if ok else None))
    return spark.createDataFrame(rows, "a string, b string, r double")


def group_stats_anova(values: DataFrame, group: str, value: str) -> DataFrame:
    """F and p of one-way ANOVA for all groups together and for each pair of groups."""
    stats = values.filter(F.col(value).isNotNull() & F.col(group).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.avg(value).alias("mean"),
        F.when(varies(F.col(value)), F.var_pop(value) * F.count(F.lit(1))).otherwise(F.lit(0.0)).alias("ssw"))
    everyone = stats.select(F.lit("all").alias("comparison"), group, "n", "mean", "ssw")
    # Group labels are categories: list them, name every pair, and attach stats by an equi-join.
    labels = sorted(r[group] for r in stats.select(group).collect())
    pairs = [(f"{a}-{b}", g) for i, a in enumerate(labels) for b in labels[i + 1:] for g in (a, b)]
    spark = values.sparkSession
    pair_rows = spark.createDataFrame(pairs, f"comparison string, {group} string") if pairs else None
    membership = everyone if pair_rows is None else everyone.unionByName(
        pair_rows.join(stats, group).select("comparison", group, "n", "mean", "ssw"))
    totals = membership.groupBy("comparison").agg(F.count(F.lit(1)).alias("k"), F.sum("n").alias("n_all"),
                                                  (F.sum(F.col("n") * F.col("mean")) / F.sum("n")).alias("grand"),
                                                  F.sum("ssw").alias("ssw_all"))
    ssb = membership.join(totals, "comparison").groupBy("comparison").agg(
        F.sum(F.col("n") * (F.col("mean") - F.col("grand")) ** 2).alias("ssb"))
    res = totals.join(ssb, "comparison")
    ok = (F.col("ssw_all") > 0) & (F.col("n_all") > F.col("k"))
    f_stat = F.when(ok, F.try_divide(F.col("ssb"), F.col("k") - 1) / (F.col("ssw_all") / (F.col("n_all") - F.col("k"))))
    out = res.select("comparison", F.col("k").cast("int").alias("k"), F.col("n_all").alias("n"), f_stat.alias("f"))
    return out.withColumn("p", f_p_value(F.col("f"), (F.col("k") - 1).cast("double"),
                                         (F.col("n") - F.col("k")).cast("double")))


def drive_wheels_anova(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-way ANOVA of price across drive-wheel groups, overall and for each pair."""
    return group_stats_anova(cleaned_cars(spark, data_dir), "drive_wheels", "price")


def price_linear_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simple (highway mpg) and multiple (four engine features) least-squares price models."""
    clean = cleaned_cars(spark, data_dir)
    rows = []
    for model, feats in (("simple", ["highway_mpg"]), ("multiple", MULTIPLE_FEATURES)):
        _, _, fit = fit_in_sample(clean, {f: F.col(f) for f in feats}, F.col("price"))
        rows.append((model, "intercept", float(fit.intercept), fit.r2, fit.mse))
        rows += [(model, f, float(c), fit.r2, fit.mse) for f, c in zip(feats, fit.coefficients)]
    return spark.createDataFrame(rows, "model string, term string, coefficient double, r2 double, mse double")


def price_model_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean absolute, mean squared and root mean squared error and R-squared of the simple and the multiple price model."""
    clean = cleaned_cars(spark, data_dir)
    out = []
    for model, feats in (("simple", ["highway_mpg"]), ("multiple", MULTIPLE_FEATURES)):
        design, beta, _ = fit_in_sample(clean, {f: F.col(f) for f in feats}, F.col("price"))
        scored = clean.select("price", design.prediction(beta).alias("prediction"))
        out.append(regression_metrics(scored, "price", "prediction").select(F.lit(model).alias("model"), "*"))
    return out[0].unionByName(out[1])


def price_holdout_metrics(spark: SparkSession, data_dir: str, test_fraction: float = 0.4, seed: int = 101) -> DataFrame:
    """Errors and R-squared of the simple and the multiple price model on cars held back from fitting."""
    cars = cleaned_cars(spark, data_dir).select("listing_id", "price", *MULTIPLE_FEATURES).withColumn(
        "is_test", md5_below(test_fraction, seed, "listing_id")).checkpoint()
    out = []
    for model, feats in (("simple", ["highway_mpg"]), ("multiple", MULTIPLE_FEATURES)):
        design, beta, _ = fit_in_sample(cars.filter(~F.col("is_test")), {f: F.col(f) for f in feats}, F.col("price"))
        scored = cars.filter("is_test").select("price", design.prediction(beta).alias("prediction"))
        out.append(regression_metrics(scored, "price", "prediction").select(
            F.lit(model).alias("model"), F.col("n").alias("n_test"), "mae", "mse", "rmse", "r2"))
    return out[0].unionByName(out[1])


def unpriced_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fair price of every car listed without one, from a least-squares model of the priced cars."""
    raw = raw_cars(spark, data_dir, "listing_id", "price", *MULTIPLE_FEATURES).withColumns(
        {c: unmarked(c) for c in ("price", "horsepower")})
    mean_power = raw.agg(F.avg("horsepower").cast("long")).first()[0]
    cars = raw.fillna({"horsepower": mean_power or 0})
    design, beta, _ = fit_in_sample(cars.dropna(subset=["price", *MULTIPLE_FEATURES]),
                                    {f: F.col(f) for f in MULTIPLE_FEATURES}, F.col("price"))
    return cars.filter(F.col("price").isNull()).select("listing_id", design.prediction(beta).alias("estimate"))


def price_spread_bootstrap(spark: SparkSession, data_dir: str, draws: int = 2000) -> DataFrame:
    """Deviation of price per body style with the interval that holds 95% of its resampled values."""
    cars = cleaned_cars(spark, data_dir).select("body_style", "price").checkpoint()
    exact = cars.groupBy("body_style").agg(F.count(F.lit(1)).alias("n"),
                                           F.when(varies("price"), F.stddev_pop("price")).otherwise(0.0).alias("sd"))
    spread = resampled_deviation(cars, "body_style", "price", draws).groupBy("body_style").agg(
        F.percentile("sd", F.lit(0.025)).alias("lower"), F.percentile("sd", F.lit(0.975)).alias("upper"))
    joined = exact.join(spread, exact.body_style.eqNullSafe(spread.body_style), "left").drop(spread.body_style)
    # A group of one price has no spread, whatever the rounding of its sums.
    return joined.select("body_style", "n", "sd", *[
        F.when(F.col("sd") > 0, F.col(c)).otherwise(0.0).alias(c) for c in ("lower", "upper")])


def residual_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Residuals of the simple highway-mpg model summarised at each mpg value."""
    clean = cleaned_cars(spark, data_dir)
    design, beta, _ = fit_in_sample(clean, {"highway_mpg": F.col("highway_mpg")}, F.col("price"))
    resid = clean.select("highway_mpg", (F.col("price") - design.prediction(beta)).alias("r"))
    return resid.groupBy("highway_mpg").agg(F.count(F.lit(1)).alias("n"), F.avg("r").alias("mean_residual"),
                                            F.stddev_pop("r").alias("sd_residual"), F.min("r").alias("min_residual"),
                                            F.max("r").alias("max_residual"))


def price_polynomial(spark: SparkSession, data_dir: str, degree: int = 3) -> DataFrame:
    """Cubic fit of price on highway mpg, as fitted values over the mpg range.

    Powers are taken of the standardised mpg, which spans the same polynomials
    as raw powers but keeps the normal equations well conditioned.
    """
    clean = cleaned_cars(spark, data_dir)
    st = clean.agg(F.avg("highway_mpg").alias("m"), F.stddev_pop("highway_mpg").alias("s"),
                   F.min("highway_mpg").alias("lo"), F.max("highway_mpg").alias("hi")).first()
    s = st["s"] or 1.0

    def powers(col: Column) -> dict[str, Column]:
        z = (col.cast("double") - F.lit(st["m"])) / F.lit(s)
        return {f"z{p}": z ** p for p in range(1, degree + 1)}

    design, beta, fit = fit_in_sample(clean, powers(F.col("highway_mpg")), F.col("price"))
    grid = spark.range(st["lo"], st["hi"] + 1).select(F.col("id").cast("int").alias("highway_mpg"))
    shifted = Design(design.names, list(powers(F.col("highway_mpg")).values()), F.lit(0.0), design.shifts)
    return grid.select("highway_mpg", shifted.prediction(beta).alias("fitted"), F.lit(fit.r2).alias("r2"),
                       F.lit(fit.mse).alias("mse"))


def _folded(clean: DataFrame, k: int) -> DataFrame:
    return clean.withColumn("fold", md5_fold(k, SPLIT_SEED, "listing_id"))


def _cv_betas(moments: dict, folds: list, alphas: list[float]) -> dict:
    total = sum(moments.values())
    return {f: {a: solve(total - moments.get(f, 0 * total), a) for a in alphas} for f in folds}


def price_cross_validation(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """k-fold cross-validated R-squared of price ~ horsepower, with mean and spread over folds."""
    clean = _folded(cleaned_cars(spark, data_dir), k)
    design = Design.build(clean, {"horsepower": F.col("horsepower")}, F.col("price"))
    moments = design.moments(clean, F.col("fold"))
    folds = sorted(moments)
    betas = _cv_betas(moments, folds, [0.0])
    scores = held_out_scores(clean, design, F.col("fold"), betas, moments)
    r2s = np.array([scores[(f, 0.0)] for f in folds], dtype=float)
    rows = [(int(f), int(round(moments[f][0, 0])), float(scores[(f, 0.0)]), float(r2s.mean()), float(r2s.std()))
            for f in folds]
    return spark.createDataFrame(rows, "fold int, n_test bigint, r2 double, mean_r2 double, sd_r2 double")


def price_oof_predictions(spark: SparkSession, data_dir: str, k: int = 4) -> DataFrame:
    """Out-of-fold prediction of price from horsepower for every car."""
    clean = _folded(cleaned_cars(spark, data_dir), k)
    design = Design.build(clean, {"horsepower": F.col("horsepower")}, F.col("price"))
    moments = design.moments(clean, F.col("fold"))
    betas = {f: b[0.0] for f, b in _cv_betas(moments, sorted(moments), [0.0]).items()}
    return clean.select("listing_id", "fold", "price", design.prediction_by(F.col("fold"), betas).alias("prediction"))


RIDGE_FEATURES = ["horsepower", "curb_weight", "engine_size", "highway_mpg", "normalized_losses", "symboling"]
RIDGE_ALPHAS = [0.001, 0.1, 1.0, 10.0, 100.0, 1000.0, 10000.0, 100000.0]


def ridge_grid_search(spark: SparkSession, data_dir: str, k: int = 4, alphas=None, model_dir: str | None = None) -> DataFrame:
    """Ridge penalty chosen by k-fold R-squared for a degree-2 model; the best is refit on all rows.

    All folds and penalties share one moment-matrix pass and one residual pass.
    The refit model is saved to ``model_dir`` as a table of terms and coefficients.
    """
    alphas = list(alphas or RIDGE_ALPHAS)
    clean = _folded(cleaned_cars(spark, data_dir), k)
    terms = monomials(RIDGE_FEATURES, 2)
    feats = {monomial_name(t): monomial_column(t) for t in terms}
    design = Design.build(clean, feats, F.col("price"))
    moments = design.moments(clean, F.col("fold"))
    folds = sorted(moments)
    betas = _cv_betas(moments, folds, alphas)
    scores = held_out_scores(clean, design, F.col("fold"), betas, moments)
    means = {a: float(np.mean([scores[(f, a)] for f in folds])) for a in alphas}
    best = max(alphas, key=lambda a: (means[a], -a))
    intercept, slopes = refit_on_all_rows(design, moments, best)
    model = [("intercept", float(intercept)), *zip(design.names, map(float, slopes))]
    spark.createDataFrame(model, "term string, coefficient double").write.parquet(model_dir or scratch_path(spark, "car-ridge-model"))
    rows = [(float(a), means[a], a == best) for a in alphas]
    return spark.createDataFrame(rows, "alpha double, mean_r2 double, best boolean")


def refit_on_all_rows(design: Design, moments: dict, alpha: float) -> tuple[float, np.ndarray]:
    """Coefficients of the chosen setting fitted on every row (the sum of all fold moments)."""
    total = sum(moments.values())
    return design.original_coefficients(solve(total, alpha))


def degree_validation_curve(spark: SparkSession, data_dir: str, max_degree: int = 5,
                            test_fraction: float = 0.15) -> DataFrame:
    """Held-out R-squared of polynomial price models on horsepower for degrees 1..max_degree."""
    clean = cleaned_cars(spark, data_dir).withColumn(
        "is_test", md5_below(test_fraction, SPLIT_SEED, "listing_id"))
    train = clean.filter(~F.col("is_test"))
    st = train.agg(F.avg("horsepower").alias("m"), F.stddev_pop("horsepower").alias("s")).first()
    z = (F.col("horsepower").cast("double") - F.lit(st["m"] or 0.0)) / F.lit(st["s"] or 1.0)
    rows = []
    counts = {r["is_test"]: r["c"] for r in clean.groupBy("is_test").agg(F.count(F.lit(1)).alias("c")).collect()}
    for d in range(1, max_degree + 1):
        design = Design.build(train, {f"z{p}": z ** p for p in range(1, d + 1)}, F.col("price"))
        moments = design.moments(clean, F.col("is_test"))
        beta = solve(moments[False])
        scores = held_out_scores(clean, design, F.col("is_test"), {True: {"fit": beta}}, moments)
        rows.append((d, int(counts.get(False, 0)), int(counts.get(True, 0)), scores.get((True, "fit"))))
    return spark.createDataFrame(rows, "degree int, n_train bigint, n_test bigint, r2 double")


GD_FEATURES = ["horsepower", "curb_weight", "engine_size", "highway_mpg", "city_mpg", "wheel_base", "length",
               "width", "height", "bore", "stroke", "compression_ratio"]


def price_gradient_descent(spark: SparkSession, data_dir: str, method: str = "cg", tol: float = 1e-8,
                           max_iter: int = 100_000) -> DataFrame:
    """Least-squares coefficients on standardised features by conjugate gradient or steepest descent.

    Each step is one distributed pass computing X^T (X p); only d-vectors
    reach the driver. The standardised design is checkpointed once.
    """
    clean = cleaned_cars(spark, data_dir)
    st = clean.agg(*[F.avg(f).alias(f"m_{f}") for f in GD_FEATURES],
                   *[F.stddev_pop(f).alias(f"s_{f}") for f in GD_FEATURES]).first()
    cols = [F.lit(1.0)] + [((F.col(f) - F.lit(st[f"m_{f}"])) / F.lit(st[f"s_{f}"] or 1.0)) for f in GD_FEATURES]
    design = clean.select(F.array(*[c.cast("double") for c in cols]).alias("x"),
                          F.col("price").cast("double").alias("y")).checkpoint(eager=True)
    d = len(cols)

    def xt_times(vec_expr: Column) -> np.ndarray:
        row = design.agg(*[F.sum(vec_expr * F.col("x")[j]).alias(f"g{j}") for j in range(d)]).first()
        return np.array([row[f"g{j}"] for j in range(d)], dtype=float)

    def x_dot(p: np.ndarray) -> Column:
        out = F.lit(0.0)
        for j in range(d):
            out = out + F.col("x")[j] * F.lit(float(p[j]))
        return out

    beta = np.zeros(d)
    xty = xt_times(F.col("y"))
    r = xty.copy()  # negative gradient at beta = 0
    g0 = np.linalg.norm(r)
    p = r.copy()
    iterations = 0
    while np.linalg.norm(r) > tol * g0 and iterations < max_iter:
        q = xt_times(x_dot(p))
        step = float(r @ r) / float(p @ q)
        beta = beta + step * p
        r_new = r - step * q
        if method == "cg":
            p = r_new + (float(r_new @ r_new) / float(r @ r)) * p
        else:
            p = r_new
        r = r_new
        iterations += 1
    terms = ["intercept"] + GD_FEATURES
    return spark.createDataFrame([(t, float(b), iterations) for t, b in zip(terms, beta)],
                                 "term string, coefficient double, iterations int")


CHAINED_FEATURES = ["horsepower", "curb_weight", "engine_size", "highway_mpg"]


def price_chained_model(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Standardise, expand to degree 2 and fit least squares as one Spark ML pipeline; save, reload, score."""
    from pyspark.ml import Pipeline, PipelineModel
    from pyspark.ml.feature import PolynomialExpansion, StandardScaler, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    clean = cleaned_cars(spark, data_dir).select("listing_id", *[F.col(c).cast("double") for c in CHAINED_FEATURES],
                                                 "price")
    stages = [VectorAssembler(inputCols=CHAINED_FEATURES, outputCol="raw"),
              StandardScaler(inputCol="raw", outputCol="scaled", withMean=True, withStd=True),
              PolynomialExpansion(degree=2, inputCol="scaled", outputCol="features"),
              LinearRegression(featuresCol="features", labelCol="price", solver="normal", regParam=0.0)]
    model = Pipeline(stages=stages).fit(clean)
    target = model_dir or scratch_path(spark, "car-price-model")
    model.save(target)
    reloaded = PipelineModel.load(target)
    return reloaded.transform(clean).select("listing_id", "price", "prediction")


# Reference SQL (DuckDB).

WRANGLING_SQL = """
WITH p AS (
  SELECT * REPLACE (
    CASE WHEN normalized_losses <> '?' THEN normalized_losses END::DOUBLE AS normalized_losses,
    CASE WHEN bore <> '?' THEN bore END::DOUBLE AS bore,
    CASE WHEN stroke <> '?' THEN stroke END::DOUBLE AS stroke,
    CASE WHEN horsepower <> '?' THEN horsepower END::DOUBLE AS horsepower,
    CASE WHEN peak_rpm <> '?' THEN peak_rpm END::DOUBLE AS peak_rpm,
    CASE WHEN price <> '?' THEN price END::DOUBLE AS price,
    CASE WHEN num_of_doors <> '?' THEN num_of_doors END AS num_of_doors)
  FROM autos),
m AS (SELECT avg(normalized_losses) nl, avg(bore) bo, avg(stroke) st, avg(horsepower) hp, avg(peak_rpm) pr FROM p),
k AS (
  SELECT p.* REPLACE (
    trunc(coalesce(normalized_losses, m.nl))::INT AS normalized_losses,
    coalesce(bore, m.bo) AS bore, coalesce(stroke, m.st) AS stroke,
    trunc(coalesce(horsepower, m.hp))::INT AS horsepower, coalesce(peak_rpm, m.pr) AS peak_rpm,
    coalesce(num_of_doors, 'four') AS num_of_doors)
  FROM p, m WHERE price IS NOT NULL),
f AS (SELECT max(length) ml, max(width) mw, max(height) mh, min(horsepower) lo, max(horsepower) hi FROM k)
SELECT listing_id, symboling, normalized_losses, make, num_of_doors, body_style, drive_wheels, engine_location,
  wheel_base, length / f.ml AS length, width / f.mw AS width, height / f.mh AS height, curb_weight, engine_type,
  num_of_cylinders, engine_size, fuel_system, bore, stroke, compression_ratio, horsepower, peak_rpm, city_mpg,
  highway_mpg, price, 235.0 / city_mpg AS city_l_per_100km, 235.0 / highway_mpg AS highway_l_per_100km,
  CASE WHEN horsepower <= f.lo + (f.hi - f.lo) / 3 * 1 THEN 'Low'
       WHEN horsepower <= f.lo + (f.hi - f.lo) / 3 * 2 THEN 'Medium' ELSE 'High' END AS horsepower_binned,
  (fuel_type = 'diesel')::INT AS fuel_type_diesel, (fuel_type = 'gas')::INT AS fuel_type_gas,
  (aspiration = 'std')::INT AS aspiration_std, (aspiration = 'turbo')::INT AS aspiration_turbo
FROM k, f
"""

_CLEAN_CTE = "WITH clean AS (" + WRANGLING_SQL + ")\n"

CSV_ROUND_TRIP_SQL = "SELECT listing_id, make, price, horsepower, wheel_base, engine_size FROM autos"

NULL_PROFILE_SQL = """
SELECT column_name, missing::BIGINT AS missing, (rows - missing)::BIGINT AS present FROM (
  SELECT * FROM (SELECT count(*) AS rows FROM autos),
  (UNPIVOT (SELECT
""" + ",\n".join(
    f"    count(*) FILTER (WHERE {c} IS NULL{' OR ' + c + ' = ' + chr(39) + '?' + chr(39) if s else ''}) AS {c}"
    for c, s in [("symboling", 0), ("normalized_losses", 1), ("make", 1), ("fuel_type", 1), ("aspiration", 1),
                 ("num_of_doors", 1), ("body_style", 1), ("drive_wheels", 1), ("engine_location", 1),
                 ("wheel_base", 0), ("length", 0), ("width", 0), ("height", 0), ("curb_weight", 0),
                 ("engine_type", 1), ("num_of_cylinders", 1), ("engine_size", 0), ("fuel_system", 1),
                 ("bore", 1), ("stroke", 1), ("compression_ratio", 0), ("horsepower", 1), ("peak_rpm", 1),
                 ("city_mpg", 0), ("highway_mpg", 0), ("price", 1)]) + """
  FROM autos) ON COLUMNS(*) INTO NAME column_name VALUE missing))
"""

def complete_columns_sql(columns: dict[str, str]) -> str:
    """Reference SQL of the complete columns, given the type of every column but the listing's id."""
    parts = []
    for c, t in columns.items():
        text, number, gap = (c, "NULL", f"{c} IS NULL OR {c} = '?'") if t == "string" else ("NULL", c, f"{c} IS NULL")
        parts.append(f"SELECT listing_id, '{c}' AS column_name, {text}::VARCHAR AS text_value, {number}::DOUBLE AS "
                     f"number_value FROM autos WHERE NOT EXISTS (SELECT 1 FROM autos WHERE {gap})")
    return " UNION ALL ".join(parts)


GROUP_IMPUTE_SQL = """
WITH c AS (SELECT listing_id, num_of_cylinders, CASE WHEN horsepower <> '?' THEN horsepower END::DOUBLE AS hp FROM autos),
m AS (SELECT num_of_cylinders, quantile_cont(hp, 0.5) AS med FROM c GROUP BY num_of_cylinders)
SELECT listing_id, c.num_of_cylinders, coalesce(hp, med) AS horsepower, hp IS NULL AND med IS NOT NULL AS imputed
FROM c LEFT JOIN m ON c.num_of_cylinders IS NOT DISTINCT FROM m.num_of_cylinders
"""

MASK_CELLS_SQL = """
SELECT listing_id,
  CASE WHEN NOT compression_ratio > 20 THEN compression_ratio END AS compression_ratio,
  CASE WHEN NOT highway_mpg < city_mpg THEN highway_mpg END AS highway_mpg,
  CASE WHEN price <> '?' AND NOT coalesce(TRY_CAST(price AS BIGINT) > 45000, false) THEN price END AS price
FROM autos
"""

DESCRIBE_NUMERIC_SQL = _CLEAN_CTE + """,
long AS (UNPIVOT (SELECT """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in NUMERIC_SUMMARY) + """ FROM clean)
         ON COLUMNS(*) INTO NAME column_name VALUE v)
SELECT column_name, count(v)::BIGINT AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
  quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM long GROUP BY column_name
"""

DESCRIBE_CATEGORICAL_SQL = _CLEAN_CTE + """,
long AS (UNPIVOT (SELECT """ + ", ".join(TEXT_SUMMARY) + """ FROM clean) ON COLUMNS(*) INTO NAME column_name VALUE v),
c AS (SELECT column_name, v, count(*) AS c FROM long GROUP BY ALL)
SELECT column_name, sum(c)::BIGINT AS count, count(*)::BIGINT AS unique, arg_min(v, (-c, v)) AS top,
       max(c)::BIGINT AS freq
FROM c GROUP BY column_name
"""

PRICE_PIVOT_SQL = _CLEAN_CTE + """
SELECT drive_wheels, """ + ", ".join(
    f"coalesce(avg(price) FILTER (WHERE body_style = '{b}'), 0) AS {b}" for b in BODY_STYLES) + """
FROM clean GROUP BY drive_wheels
"""

PRICE_GROUP_ESTIMATE_SQL = _CLEAN_CTE + """
SELECT body_style, count(*)::BIGINT AS n, avg(price) AS mean,
  CASE WHEN count(*) >= 2 THEN avg(price) - 1.96 * stddev_samp(price) / sqrt(count(*)) END AS lo,
  CASE WHEN count(*) >= 2 THEN avg(price) + 1.96 * stddev_samp(price) / sqrt(count(*)) END AS hi
FROM clean GROUP BY body_style
"""

TRANSPOSE_SUMMARY_SQL = _CLEAN_CTE + """,
s AS (SELECT drive_wheels AS g, count(*)::DOUBLE AS count, avg(price) AS mean, stddev_samp(price) AS std,
             min(price) AS min, max(price) AS max FROM clean GROUP BY 1),
l AS (UNPIVOT s ON count, mean, std, min, max INTO NAME statistic VALUE v),
stats AS (SELECT * FROM (VALUES ('count'), ('mean'), ('std'), ('min'), ('max')) t(statistic))
SELECT stats.statistic, max(v) FILTER (WHERE g = 'fwd') AS fwd, max(v) FILTER (WHERE g = 'rwd') AS rwd,
       max(v) FILTER (WHERE g = '4wd') AS awd
FROM stats LEFT JOIN l ON l.statistic = stats.statistic GROUP BY stats.statistic
"""

TREND_LINES_SQL = _CLEAN_CTE + """
SELECT drive_wheels, count(*)::BIGINT AS n,
  CASE WHEN var_pop(engine_size) > 0 THEN regr_slope(price, engine_size) END AS slope,
  CASE WHEN var_pop(engine_size) > 0 THEN regr_intercept(price, engine_size) END AS intercept,
  CASE WHEN var_pop(engine_size) > 0 THEN regr_r2(price, engine_size) END AS r2
FROM clean GROUP BY drive_wheels
"""

RESIDUAL_PROFILE_SQL = _CLEAN_CTE + """,
fit AS (SELECT regr_slope(price, highway_mpg) AS b, regr_intercept(price, highway_mpg) AS a FROM clean),
r AS (SELECT highway_mpg, price - (a + b * highway_mpg) AS r FROM clean, fit)
SELECT highway_mpg, count(*)::BIGINT AS n, avg(r) AS mean_residual, stddev_pop(r) AS sd_residual,
       min(r) AS min_residual, max(r) AS max_residual
FROM r GROUP BY highway_mpg
"""

PAIR_GRID_SQL = _CLEAN_CTE + """,
v AS (SELECT engine_size::DOUBLE AS engine_size, horsepower::DOUBLE AS horsepower,
             highway_mpg::DOUBLE AS highway_mpg, price FROM clean),
r AS (SELECT min(engine_size) a0, max(engine_size) a1, min(horsepower) b0, max(horsepower) b1,
             min(highway_mpg) c0, max(highway_mpg) c1, min(price) d0, max(price) d1 FROM v),
b AS (SELECT
""" + ",\n".join(
    f"  CASE WHEN {hi} = {lo} THEN 1 ELSE least(10, greatest(1, 1 + (SELECT count(*) FROM range(1, 10) e(k) "
    f"WHERE {m} >= {lo} + k * (({hi} - {lo}) / 10)))) END AS {m}"
    for m, lo, hi in [("engine_size", "a0", "a1"), ("horsepower", "b0", "b1"), ("highway_mpg", "c0", "c1"),
                      ("price", "d0", "d1")]) + """
  FROM v, r)
""" + "UNION ALL\n".join(
    f"SELECT '{a}' AS a, '{b}' AS b, {a}::INT AS bin_a, {b}::INT AS bin_b, count(*)::BIGINT AS n FROM b GROUP BY 1, 2, 3, 4\n"
    for a, b in combinations(["engine_size", "horsepower", "highway_mpg", "price"], 2))

HEXBIN_SQL = _CLEAN_CTE + """,
r AS (SELECT min(engine_size) x0, max(engine_size) x1, min(price) y0, max(price) y1 FROM clean),
p AS (SELECT 20.0 * (engine_size - x0) / (x1 - x0) AS u, 20.0 * (price - y0) / ((y1 - y0) * sqrt(3)) AS w
      FROM clean, r WHERE x1 > x0 AND y1 > y0),
c AS (SELECT u, w, floor(u + 0.5) AS au, floor(w + 0.5) AS aw, floor(u) + 0.5 AS bu, floor(w) + 0.5 AS bw FROM p)
SELECT CASE WHEN (u-au)^2 + 3*(w-aw)^2 <= (u-bu)^2 + 3*(w-bw)^2 THEN au ELSE bu END::DOUBLE AS cu,
       CASE WHEN (u-au)^2 + 3*(w-aw)^2 <= (u-bu)^2 + 3*(w-bw)^2 THEN aw ELSE bw END::DOUBLE AS cw,
       count(*)::BIGINT AS n
FROM c GROUP BY 1, 2
"""

KDE_2D_SQL = _CLEAN_CTE + """,
v AS (SELECT horsepower::DOUBLE AS x, price AS y FROM clean),
s AS (SELECT count(*) n, stddev_samp(x) sx, stddev_samp(y) sy, min(x) x0, max(x) x1, min(y) y0, max(y) y1 FROM v),
h AS (SELECT *, sx * pow(n, -1.0/6) AS hx, sy * pow(n, -1.0/6) AS hy FROM s WHERE sx > 0 AND sy > 0),
g AS (SELECT i.range::INT AS i, j.range::INT AS j, x0 + i.range * (x1 - x0) / 19 AS gx, y0 + j.range * (y1 - y0) / 19 AS gy,
             n, hx, hy FROM h, range(20) i, range(20) j)
SELECT i, j, gx, gy,
  sum(exp(-(((gx - x) / hx) ^ 2) / 2) / sqrt(2 * pi()) * exp(-(((gy - y) / hy) ^ 2) / 2) / sqrt(2 * pi())) / (n * hx * hy) AS density
FROM g, v GROUP BY i, j, gx, gy, n, hx, hy
"""

PRICE_POLYNOMIAL_GRID_SQL = _CLEAN_CTE + """
SELECT range::INT AS highway_mpg FROM range((SELECT min(highway_mpg) FROM clean), (SELECT max(highway_mpg) FROM clean) + 1)
"""

MODE_IMPUTE_SQL = """
WITH c AS (SELECT listing_id, CASE WHEN num_of_doors <> '?' THEN num_of_doors END AS d FROM autos),
m AS (SELECT d FROM c WHERE d IS NOT NULL GROUP BY d ORDER BY count(*) DESC, d LIMIT 1)
SELECT listing_id, coalesce(c.d, (SELECT d FROM m)) AS num_of_doors, c.d IS NULL AS imputed FROM c
"""

CORRELATION_MATRIX_SQL = _CLEAN_CTE + """,
long AS (UNPIVOT (SELECT listing_id, """ + ", ".join(f"{c}::DOUBLE AS {c}" for c in CORRELATION_FEATURES + ["price"]) + """
         FROM clean) ON COLUMNS(* EXCLUDE (listing_id)) INTO NAME col VALUE v)
SELECT a.col AS a, b.col AS b,
  CASE WHEN stddev_pop(a.v) > 0 AND stddev_pop(b.v) > 0 THEN corr(a.v, b.v) END AS r
FROM long a JOIN long b ON a.listing_id = b.listing_id GROUP BY 1, 2
"""
