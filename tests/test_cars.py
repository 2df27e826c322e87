import hashlib
import math

import numpy as np
import pytest

from strata.functions.distributions import f_upper_p, t_two_sided_p
from strata.plans import cars
from tests.oracle import assert_matches_sql, duckdb_frame

CLEAN_SCHEMA = ("listing_id:bigint,symboling:int,normalized_losses:int,make:string,num_of_doors:string,"
                "body_style:string,drive_wheels:string,engine_location:string,wheel_base:double,length:double,"
                "width:double,height:double,curb_weight:int,engine_type:string,num_of_cylinders:string,"
                "engine_size:int,fuel_system:string,bore:double,stroke:double,compression_ratio:double,"
                "horsepower:int,peak_rpm:double,city_mpg:int,highway_mpg:int,price:double,"
                "city_l_per_100km:double,highway_l_per_100km:double,horsepower_binned:string,"
                "fuel_type_diesel:int,fuel_type_gas:int,aspiration_std:int,aspiration_turbo:int")

CASES = [
    (cars.data_wrangling, cars.WRANGLING_SQL, CLEAN_SCHEMA),
    (cars.csv_round_trip_columns, cars.CSV_ROUND_TRIP_SQL,
     "listing_id:bigint,make:string,price:string,horsepower:string,wheel_base:double,engine_size:int"),
    (cars.null_profile, cars.NULL_PROFILE_SQL, "column_name:string,missing:bigint,present:bigint"),
    (cars.group_impute, cars.GROUP_IMPUTE_SQL,
     "listing_id:bigint,num_of_cylinders:string,horsepower:double,imputed:boolean"),
    (cars.mask_cells, cars.MASK_CELLS_SQL,
     "listing_id:bigint,compression_ratio:double,highway_mpg:int,price:string"),
    (cars.describe_numeric, cars.DESCRIBE_NUMERIC_SQL,
     "column_name:string,count:bigint,mean:double,std:double,min:double,q25:double,q50:double,q75:double,max:double"),
    (cars.describe_categorical, cars.DESCRIBE_CATEGORICAL_SQL,
     "column_name:string,count:bigint,unique:bigint,top:string,freq:bigint"),
    (cars.price_pivot, cars.PRICE_PIVOT_SQL,
     "drive_wheels:string,convertible:double,hardtop:double,hatchback:double,sedan:double,wagon:double"),
    (cars.price_group_estimate, cars.PRICE_GROUP_ESTIMATE_SQL,
     "body_style:string,n:bigint,mean:double,lo:double,hi:double"),
    (cars.transpose_summary, cars.TRANSPOSE_SUMMARY_SQL, "statistic:string,fwd:double,rwd:double,awd:double"),
    (cars.trend_lines, cars.TREND_LINES_SQL,
     "drive_wheels:string,n:bigint,slope:double,intercept:double,r2:double"),
    (cars.residual_profile, cars.RESIDUAL_PROFILE_SQL,
     "highway_mpg:int,n:bigint,mean_residual:double,sd_residual:double,min_residual:double,max_residual:double"),
    (cars.pair_grid, cars.PAIR_GRID_SQL, "a:string,b:string,bin_a:int,bin_b:int,n:bigint"),
    (cars.hexbin, cars.HEXBIN_SQL, "cu:double,cw:double,n:bigint"),
    (cars.kde_2d, cars.KDE_2D_SQL, "i:int,j:int,gx:double,gy:double,density:double"),
]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_cars_match_reference_sql(spark, data_root, folder, fn, sql, schema):
    d = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, d), d, sql, schema, rel=1e-6, abs_tol=1e-6)


def _clean_numpy(sf_dir):
    cols, rows = duckdb_frame(sf_dir, cars.WRANGLING_SQL)
    return {c: np.array([r[i] for r in rows], dtype=object) for i, c in enumerate(cols)}


def test_drop_incomplete_matches_reference(spark, sf_dir):
    cols, rows = duckdb_frame(sf_dir, "SELECT * FROM autos")
    known = [sum(1 for v in r if v is not None and v != "?") for r in rows]
    kept = [r for r, k in zip(rows, known) if k >= 26]
    got = {r["column_name"]: r for r in cars.drop_incomplete(spark, sf_dir).collect()}
    assert list(got) == cols
    for i, c in enumerate(cols):
        miss = sum(1 for r in kept if r[i] is None or r[i] == "?")
        assert (got[c]["missing"], got[c]["dropped"], got[c]["kept_rows"]) == (miss, miss > 0, len(kept))


def test_csv_round_trip_keeps_every_column(spark, sf_dir):
    back = cars.csv_round_trip(spark, sf_dir)
    assert sorted(back.collect()) == sorted(cars.raw_cars(spark, sf_dir).collect())


def test_p_values_match_closed_forms():
    for t in [0.0, 0.3, 1.0, 2.5, 10.0]:
        assert math.isclose(t_two_sided_p(t, 1), 1 - 2 / math.pi * math.atan(abs(t)), abs_tol=1e-12)
        assert math.isclose(t_two_sided_p(t, 2), 1 - abs(t) / math.sqrt(2 + t * t), abs_tol=1e-12)
    # F(1, d) is the square of t(d).
    for t in [0.5, 1.7, 3.0]:
        assert math.isclose(f_upper_p(t * t, 1, 7), t_two_sided_p(t, 7), rel_tol=1e-10)
    # F(2, 2) upper tail is 1 / (1 + f).
    assert math.isclose(f_upper_p(3.0, 2, 2), 0.25, rel_tol=1e-12)


def test_price_correlations(spark, sf_dir):
    data = _clean_numpy(sf_dir)
    got = {r["feature"]: r for r in cars.price_correlations(spark, sf_dir).collect()}
    y = data["price"].astype(float)
    rs = {}
    for f in cars.CORRELATION_FEATURES:
        x = data[f].astype(float)
        r = np.corrcoef(x, y)[0, 1]
        rs[f] = r
        n = len(x)
        assert got[f]["n"] == n
        assert math.isclose(got[f]["r"], r, rel_tol=1e-9)
        t = r * math.sqrt((n - 2) / (1 - r * r))
        assert math.isclose(got[f]["t"], t, rel_tol=1e-9)
        assert math.isclose(got[f]["p"], t_two_sided_p(t, n - 2), abs_tol=1e-12)
    order = sorted(rs, key=lambda f: (-abs(rs[f]), f))
    assert [got[f]["rank"] for f in order] == list(range(1, len(order) + 1))


def test_anova(spark, sf_dir):
    data = _clean_numpy(sf_dir)
    got = {r["comparison"]: r for r in cars.drive_wheels_anova(spark, sf_dir).collect()}
    groups = sorted(set(data["drive_wheels"]))
    y = data["price"].astype(float)

    def anova(gs):
        vals = [y[data["drive_wheels"] == g] for g in gs]
        allv = np.concatenate(vals)
        grand = allv.mean()
        ssb = sum(len(v) * (v.mean() - grand) ** 2 for v in vals)
        ssw = sum(((v - v.mean()) ** 2).sum() for v in vals)
        k, n = len(gs), len(allv)
        f = (ssb / (k - 1)) / (ssw / (n - k))
        return k, n, f, f_upper_p(f, k - 1, n - k)

    wanted = {"all": anova(groups)}
    for i, a in enumerate(groups):
        for b in groups[i + 1:]:
            wanted[f"{a}-{b}"] = anova([a, b])
    assert set(got) == set(wanted)
    for name, (k, n, f, p) in wanted.items():
        assert (got[name]["k"], got[name]["n"]) == (k, n)
        assert math.isclose(got[name]["f"], f, rel_tol=1e-9)
        assert math.isclose(got[name]["p"], p, abs_tol=1e-9)


def _lstsq(x, y):
    xd = np.column_stack([np.ones(len(y)), x])
    beta = np.linalg.lstsq(xd, y, rcond=None)[0]
    resid = y - xd @ beta
    return beta, 1 - (resid @ resid) / ((y - y.mean()) @ (y - y.mean())), (resid @ resid) / len(y)


def test_linear_models(spark, sf_dir):
    data = _clean_numpy(sf_dir)
    y = data["price"].astype(float)
    got = {(r["model"], r["term"]): r for r in cars.price_linear_models(spark, sf_dir).collect()}
    for model, feats in (("simple", ["highway_mpg"]), ("multiple", cars.MULTIPLE_FEATURES)):
        x = np.column_stack([data[f].astype(float) for f in feats])
        beta, r2, mse = _lstsq(x, y)
        for term, b in zip(["intercept"] + feats, beta):
            assert math.isclose(got[(model, term)]["coefficient"], b, rel_tol=1e-7)
            assert math.isclose(got[(model, term)]["r2"], r2, rel_tol=1e-9)
            assert math.isclose(got[(model, term)]["mse"], mse, rel_tol=1e-9)


def test_model_errors(spark, sf_dir):
    data = _clean_numpy(sf_dir)
    y = data["price"].astype(float)
    got = {r["model"]: r for r in cars.price_model_errors(spark, sf_dir).collect()}
    for model, feats in (("simple", ["highway_mpg"]), ("multiple", cars.MULTIPLE_FEATURES)):
        x = np.column_stack([data[f].astype(float) for f in feats])
        beta, r2, mse = _lstsq(x, y)
        mae = np.abs(y - beta[0] - x @ beta[1:]).mean()
        for name, want in {"mae": mae, "mse": mse, "rmse": mse ** 0.5, "r2": r2}.items():
            assert math.isclose(got[model][name], want, rel_tol=1e-7)


def test_polynomial(spark, sf_dir):
    data = _clean_numpy(sf_dir)
    h, y = data["highway_mpg"].astype(float), data["price"].astype(float)
    coef = np.polyfit(h, y, 3)
    resid = y - np.polyval(coef, h)
    got = cars.price_polynomial(spark, sf_dir).orderBy("highway_mpg").collect()
    assert [r["highway_mpg"] for r in got] == list(range(int(h.min()), int(h.max()) + 1))
    for r in got:
        assert math.isclose(r["fitted"], np.polyval(coef, r["highway_mpg"]), rel_tol=1e-6, abs_tol=1e-3)
        assert math.isclose(r["mse"], resid @ resid / len(y), rel_tol=1e-8)


def _folds(sf_dir, data):
    cols, rows = duckdb_frame(sf_dir, "SELECT listing_id, (('0x' || substr(md5('42:' || listing_id), 1, 8))::UBIGINT % 4)::INT "
                                      "FROM autos")
    fold_of = dict(rows)
    return np.array([fold_of[i] for i in data["listing_id"]])


def test_cross_validation_and_oof(spark, sf_dir):
    data = _clean_numpy(sf_dir)
    folds = _folds(sf_dir, data)
    x, y = data["horsepower"].astype(float), data["price"].astype(float)
    got = {r["fold"]: r for r in cars.price_cross_validation(spark, sf_dir).collect()}
    oof = {r["listing_id"]: r for r in cars.price_oof_predictions(spark, sf_dir).collect()}
    r2s = []
    for f in sorted(set(folds)):
        tr, te = folds != f, folds == f
        beta, _, _ = _lstsq(x[tr], y[tr])
        pred = beta[0] + beta[1] * x[te]
        r2 = 1 - ((y[te] - pred) ** 2).sum() / ((y[te] - y[te].mean()) ** 2).sum()
        r2s.append(r2)
        assert got[f]["n_test"] == te.sum()
        assert math.isclose(got[f]["r2"], r2, rel_tol=1e-8)
        for lid, p in zip(data["listing_id"][te], pred):
            assert oof[lid]["fold"] == f
            assert math.isclose(oof[lid]["prediction"], p, rel_tol=1e-8)
    for r in got.values():
        assert math.isclose(r["mean_r2"], np.mean(r2s), rel_tol=1e-8)
        assert math.isclose(r["sd_r2"], np.std(r2s), rel_tol=1e-6, abs_tol=1e-9)


def test_ridge_grid_search(spark, sf_dir):
    from itertools import combinations_with_replacement
    data = _clean_numpy(sf_dir)
    folds = _folds(sf_dir, data)
    base = [data[f].astype(float) for f in cars.RIDGE_FEATURES]
    cols = list(base) + [base[i] * base[j] for i, j in combinations_with_replacement(range(len(base)), 2)]
    x = np.column_stack(cols)
    y = data["price"].astype(float)
    got = {r["alpha"]: r for r in cars.ridge_grid_search(spark, sf_dir).collect()}
    means = {}
    for a in cars.RIDGE_ALPHAS:
        scores = []
        for f in sorted(set(folds)):
            tr, te = folds != f, folds == f
            xm, ym = x[tr].mean(axis=0), y[tr].mean()
            xc = x[tr] - xm
            w = np.linalg.solve(xc.T @ xc + a * np.eye(x.shape[1]), xc.T @ (y[tr] - ym))
            pred = ym + (x[te] - xm) @ w
            scores.append(1 - ((y[te] - pred) ** 2).sum() / ((y[te] - y[te].mean()) ** 2).sum())
        means[a] = np.mean(scores)
        assert math.isclose(got[a]["mean_r2"], means[a], rel_tol=1e-5, abs_tol=1e-6)
    best = max(means, key=lambda a: (means[a], -a))
    assert got[best]["best"] and sum(r["best"] for r in got.values()) == 1


def test_degree_validation_curve(spark, sf_dir):
    data = _clean_numpy(sf_dir)
    cols, rows = duckdb_frame(sf_dir, "SELECT listing_id, ('0x' || substr(md5('42:' || listing_id), 1, 8))::UBIGINT "
                                      "< 0.15 * 4294967296 FROM autos")
    is_test = dict(rows)
    te = np.array([is_test[i] for i in data["listing_id"]])
    x, y = data["horsepower"].astype(float), data["price"].astype(float)
    got = {r["degree"]: r for r in cars.degree_validation_curve(spark, sf_dir).collect()}
    for d in range(1, 6):
        coef = np.polyfit(x[~te], y[~te], d)
        pred = np.polyval(coef, x[te])
        r2 = 1 - ((y[te] - pred) ** 2).sum() / ((y[te] - y[te].mean()) ** 2).sum()
        assert (got[d]["n_train"], got[d]["n_test"]) == ((~te).sum(), te.sum())
        assert math.isclose(got[d]["r2"], r2, rel_tol=1e-6, abs_tol=1e-8)


def test_gradient_descent_matches_exact_solution(spark, sf_dir):
    data = _clean_numpy(sf_dir)
    xs = [data[f].astype(float) for f in cars.GD_FEATURES]
    z = np.column_stack([(v - v.mean()) / v.std() for v in xs])
    beta, _, _ = _lstsq(z, data["price"].astype(float))
    got = cars.price_gradient_descent(spark, sf_dir).collect()
    assert [r["term"] for r in got] == ["intercept"] + cars.GD_FEATURES
    for r, b in zip(got, beta):
        assert math.isclose(r["coefficient"], b, rel_tol=1e-6, abs_tol=1e-6 * abs(beta).max())


def test_chained_model_predictions(spark, sf_dir):
    from itertools import combinations_with_replacement
    data = _clean_numpy(sf_dir)
    xs = [data[f].astype(float) for f in cars.CHAINED_FEATURES]
    z = [(v - v.mean()) / v.std() for v in xs]
    cols = z + [z[i] * z[j] for i, j in combinations_with_replacement(range(4), 2)]
    y = data["price"].astype(float)
    beta, _, _ = _lstsq(np.column_stack(cols), y)
    pred = np.column_stack([np.ones(len(y))] + cols) @ beta
    want = dict(zip(data["listing_id"], pred))
    got = cars.price_chained_model(spark, sf_dir).collect()
    assert len(got) == len(want)
    for r in got:
        assert math.isclose(r["prediction"], want[r["listing_id"]], rel_tol=1e-6, abs_tol=1e-4)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_mode_impute(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_matches_sql(cars.mode_impute(spark, d), d, cars.MODE_IMPUTE_SQL,
                       "listing_id:bigint,num_of_doors:string,imputed:boolean")


def test_mode_prefers_smallest_on_ties(spark):
    from strata.operators.cleaning import impute_mode
    df = spark.createDataFrame([("b",), ("a",), (None,), ("b",), ("a",)], "v string")
    assert [r["v"] for r in impute_mode(df, ["v"]).collect()] == ["b", "a", "a", "b", "a"]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_correlation_matrix(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_matches_sql(cars.correlation_matrix(spark, d), d, cars.CORRELATION_MATRIX_SQL, "a:string,b:string,r:double",
                       rel=1e-7, abs_tol=1e-9)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_complete_columns_match_reference_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    types = {c: t for c, t in cars.raw_cars(spark, d).dtypes if c != "listing_id"}
    assert_matches_sql(cars.complete_columns(spark, d), d, cars.complete_columns_sql(types),
                       "listing_id:bigint,column_name:string,text_value:string,number_value:double")


def _least_squares(x, y):
    return np.linalg.lstsq(np.column_stack([np.ones(len(x)), x]), y, rcond=None)[0]


def test_holdout_metrics_match_numpy(spark, sf_dir):
    c = _clean_numpy(sf_dir)
    test = np.array([int(hashlib.md5(f"101:{i}".encode()).hexdigest()[:8], 16) < 0.4 * 2 ** 32 for i in c["listing_id"]])
    y = c["price"].astype(float)
    got = {r["model"]: r for r in cars.price_holdout_metrics(spark, sf_dir).collect()}
    for model, feats in (("simple", ["highway_mpg"]), ("multiple", cars.MULTIPLE_FEATURES)):
        x = np.column_stack([c[f].astype(float) for f in feats])
        beta = _least_squares(x[~test], y[~test])
        err = y[test] - beta[0] - x[test] @ beta[1:]
        want = [np.abs(err).mean(), (err ** 2).mean(), np.sqrt((err ** 2).mean()), 1 - (err ** 2).mean() / y[test].var()]
        assert got[model]["n_test"] == test.sum()
        assert np.allclose([got[model][k] for k in ("mae", "mse", "rmse", "r2")], want, rtol=1e-6)


def test_unpriced_estimates_match_numpy(spark, sf_dir):
    _, rows = duckdb_frame(sf_dir, "SELECT listing_id, nullif(price, '?')::DOUBLE, nullif(horsepower, '?')::DOUBLE, "
                                   "curb_weight, engine_size, highway_mpg FROM autos")
    a = np.array(rows, dtype=float)
    a[np.isnan(a[:, 2]), 2] = int(np.nanmean(a[:, 2]))
    priced = ~np.isnan(a[:, 1])
    beta = _least_squares(a[priced, 2:], a[priced, 1])
    want = {int(r[0]): beta[0] + r[2:] @ beta[1:] for r in a[~priced]}
    got = {r["listing_id"]: r["estimate"] for r in cars.unpriced_estimates(spark, sf_dir).collect()}
    assert got.keys() == want.keys() and want
    assert np.allclose([got[k] for k in want], list(want.values()), rtol=1e-6)


def test_resampled_spread_matches_plain_bootstrap(spark, sf_dir):
    c = _clean_numpy(sf_dir)
    got = {r["body_style"]: r for r in cars.price_spread_bootstrap(spark, sf_dir).collect()}
    assert got == {r["body_style"]: r for r in cars.price_spread_bootstrap(spark, sf_dir).collect()}
    rng = np.random.default_rng(5)
    for style in set(c["body_style"]):
        p = c["price"][c["body_style"] == style].astype(float)
        r = got[style]
        assert r["n"] == len(p) and np.isclose(r["sd"], p.std()) and 0 <= r["lower"] <= r["upper"]
        if len(p) >= 30:
            lo, hi = np.percentile([rng.choice(p, len(p)).std() for _ in range(4000)], [2.5, 97.5])
            assert abs(r["lower"] - lo) < 0.15 * (hi - lo) and abs(r["upper"] - hi) < 0.15 * (hi - lo)


def test_ridge_search_saves_the_refit_model(spark, sf_dir, tmp_path):
    grid = cars.ridge_grid_search(spark, sf_dir, model_dir=str(tmp_path / "model")).collect()
    alpha = next(r.alpha for r in grid if r.best)
    model = {r.term: r.coefficient for r in spark.read.parquet(str(tmp_path / "model")).collect()}
    rows = cars.cleaned_cars(spark, sf_dir).select("price", *cars.RIDGE_FEATURES).toPandas().astype(float)
    terms = [t for t in model if t != "intercept"]
    x = np.column_stack([np.prod([rows[c] for c in t.split("*")], axis=0) for t in terms])
    y = rows["price"].to_numpy()
    centred, scale = x - x.mean(axis=0), x.std(axis=0)
    # Solved on scaled columns, with the penalty scaled likewise.
    z = centred / scale
    want = np.linalg.solve(z.T @ z + alpha * np.diag(1 / scale ** 2), z.T @ (y - y.mean())) / scale
    fitted = lambda w: centred @ w
    assert len(terms) == 27 and np.allclose(fitted(np.array([model[t] for t in terms])), fitted(want), atol=1e-4 * y.std())
