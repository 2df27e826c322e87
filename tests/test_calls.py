import pytest

from strata.plans import calls
from tests.oracle import assert_matches_sql

CASES = [
    (calls.reason_counts, calls.REASON_COUNTS_SQL, "reason:string,n:bigint,share:double"),
    (calls.top_places, calls.TOP_PLACES_SQL, "kind:string,rank:int,value:string,n:bigint"),
    (calls.daily_counts, calls.DAILY_COUNTS_SQL, "day:date,reason:string,n:bigint"),
    (calls.weekday_reason_counts, calls.WEEKDAY_REASON_COUNTS_SQL,
     "weekday_no:int,day_name:string,reason:string,n:bigint"),
    (calls.weekday_hour_crosstab, calls.WEEKDAY_HOUR_CROSSTAB_SQL,
     "weekday_no:int," + ",".join(f"h{h:02d}:bigint" for h in range(24))),
    (calls.profile_distances, calls.PROFILE_DISTANCES_SQL,
     "weekday_a:int,weekday_b:int,distance:double,nearest:boolean"),
    (calls.monthly_trend, calls.MONTHLY_TREND_SQL,
     "reason:string,months:bigint,slope:double,intercept:double,r2:double"),
    (calls.township_shades, calls.TOWNSHIP_SHADES_SQL, "twp:string,n:bigint,shade:double,label:string"),
    (calls.distinct_counts, calls.DISTINCT_COUNTS_SQL,
     "rows:bigint,calls:bigint,titles:bigint,twps:bigint,zips:bigint,reasons:bigint"),
    (calls.first_per_township, calls.FIRST_PER_TOWNSHIP_SQL,
     "twp:string,n:int,call_id:bigint,time_stamp:string,title:string"),
    (calls.json_export, calls.JSON_EXPORT_SQL,
     "call_id:bigint,lat:double,lng:double,description:string,zip:string,title:string,"
     "time_stamp:string,twp:string,addr:string,e:int,reason:string"),
]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
def test_calls_match_reference_sql(spark, sf_dir, fn, sql, schema):
    assert_matches_sql(fn(spark, sf_dir), sf_dir, sql, schema)


def test_wall_time_parse_is_strict(spark):
    from pyspark.sql import functions as F
    from strata.functions.timefmt import parse_wall_time
    rows = spark.createDataFrame([("2023-04-31 10:00:00",), ("",), ("2024-02-29 23:59:59",),
                                  ("2023-1-05 10:00:00",), (None,)], "s string")
    got = [r[0] for r in rows.select(parse_wall_time(F.col("s")).cast("string")).collect()]
    assert got == [None, None, "2024-02-29 23:59:59", None, None]


def test_odd_tables_run(spark, data_root):
    odd = f"{data_root}/odd"
    for fn, sql, _ in CASES:
        if fn is calls.json_export:
            continue
        assert_matches_sql(fn(spark, odd), odd, sql)


def test_township_year_change(spark, sf_dir):
    assert_matches_sql(calls.township_year_change(spark, sf_dir), sf_dir, calls.TOWNSHIP_YEAR_CHANGE_SQL,
                       "twp:string,n_before:bigint,n_after:bigint,change:bigint")


def test_weekday_month_crosstab(spark, data_root):
    for folder in ("sf0.01", "odd"):
        d = f"{data_root}/{folder}"
        assert_matches_sql(calls.weekday_month_crosstab(spark, d), d, calls.WEEKDAY_MONTH_CROSSTAB_SQL,
                           "weekday_no:int," + ",".join(f"m{m:02d}:bigint" for m in range(1, 13)))
