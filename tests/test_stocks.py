import pytest

from strata.plans import stocks
from tests.oracle import assert_matches_sql

CASES = [
    (stocks.daily_returns, stocks.DAILY_RETURNS_SQL, "ticker:string,day:date,close:double,ret:double"),
    (stocks.rolling_means, stocks.ROLLING_MEANS_SQL, "ticker:string,day:date,close:double,ma30:double"),
    (stocks.bollinger_bands, stocks.BOLLINGER_BANDS_SQL,
     "ticker:string,day:date,mid:double,upper:double,lower:double"),
    (stocks.volatility, stocks.VOLATILITY_SQL,
     "ticker:string,n:bigint,sd_all:double,n_2024:bigint,sd_2024:double"),
    (stocks.return_extremes, stocks.RETURN_EXTREMES_SQL,
     "ticker:string,min_day:date,min_ret:double,max_day:date,max_ret:double"),
    (stocks.weekly_ohlc, stocks.WEEKLY_OHLC_SQL,
     "ticker:string,week:date,open:double,high:double,low:double,close:double,volume:bigint,days:bigint"),
    (stocks.return_correlation, stocks.RETURN_CORRELATION_SQL,
     "ticker_a:string,ticker_b:string,n:bigint,r:double"),
    (stocks.close_side_by_side, stocks.CLOSE_SIDE_BY_SIDE_SQL,
     "day:date,close_1:double,close_2:double,close_3:double"),
    (stocks.max_close_days, stocks.MAX_CLOSE_DAYS_SQL, "ticker:string,day:date,close:double,volume:bigint"),
    (stocks.volume_stacked_totals, stocks.VOLUME_STACKED_TOTALS_SQL,
     "day:date,ticker:string,lower:bigint,upper:bigint"),
    (stocks.bars_by_position, stocks.BARS_BY_POSITION_SQL,
     "position:bigint,ticker:string,day:date,close:double"),
]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_stocks_match_reference_sql(spark, data_root, folder, fn, sql, schema):
    d = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, d), d, sql, schema)


def test_large_slice_uses_global_index(spark):
    from strata.operators.windows import slice_rows
    df = spark.range(0, 5000).selectExpr("id", "id % 7 AS g").repartition(5)
    got = slice_rows(df, ["g", "id"], 100, 4900, top_k_limit=10).orderBy("position").collect()
    want = sorted(range(5000), key=lambda i: (i % 7, i))[100:4900]
    assert [r["id"] for r in got] == want
    assert [r["position"] for r in got] == list(range(100, 4900))


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1"])
def test_close_spread(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_matches_sql(stocks.close_spread(spark, d), d, stocks.CLOSE_SPREAD_SQL,
                       "day:date,close_a:double,close_b:double,spread:double")


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_close_correlation_and_return_histogram(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_matches_sql(stocks.close_correlation(spark, d), d, stocks.CLOSE_CORRELATION_SQL,
                       "ticker_a:string,ticker_b:string,n:bigint,r:double")
    assert_matches_sql(stocks.return_histogram(spark, d), d, stocks.RETURN_HISTOGRAM_SQL,
                       "ticker:string,bin:int,left_edge:double,n:bigint")
