import pytest

from strata.plans import sms
from tests.oracle import assert_matches_sql

CASES = [
    (sms.tokenize, sms.TOKENIZE_SQL, "msg_id:bigint,pos:int,token:string"),
    (sms.bag_of_words, sms.BAG_OF_WORDS_SQL, "msg_id:bigint,term:string,count:bigint"),
    (sms.term_flags, sms.TERM_FLAGS_SQL, "msg_id:bigint,term_no:int,term:string,flag:int"),
    (sms.tfidf_weights, sms.TFIDF_SQL, "msg_id:bigint,term:string,weight:double"),
    (sms.length_report, sms.LENGTH_REPORT_SQL,
     "class:string,tp:bigint,fp:bigint,fn:bigint,support:bigint,precision:double,recall:double,f1:double,"
     "accuracy:double"),
    (sms.describe_by_label, sms.DESCRIBE_BY_LABEL_SQL,
     "label:string,count:bigint,unique:bigint,top:string,freq:bigint,len_mean:double,len_std:double,"
     "len_min:int,len_q25:double,len_q50:double,len_q75:double,len_max:int"),
    (sms.length_histogram, sms.LENGTH_HISTOGRAM_SQL, "label:string,bin:int,left_edge:double,n:bigint"),
    (sms.word_match, sms.WORD_MATCH_SQL, "msg_id:bigint,has_word:boolean,n:int"),
]


@pytest.mark.parametrize("fn,sql,schema", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_sms_matches_reference_sql(spark, data_root, folder, fn, sql, schema):
    d = f"{data_root}/{folder}"
    assert_matches_sql(fn(spark, d), d, sql, schema)


def test_tfidf_rows_have_unit_norm(spark, sf_dir):
    from pyspark.sql import functions as F
    norms = sms.tfidf_weights(spark, sf_dir).groupBy("msg_id").agg(F.sum(F.col("weight") ** 2).alias("s"))
    assert norms.filter(F.abs(F.col("s") - 1) > 1e-9).count() == 0


def test_spam_filter_beats_majority(spark, sf_dir):
    from pyspark.sql import functions as F
    scored = sms.spam_classifier(spark, sf_dir)
    assert scored.columns == ["msg_id", "label", "prediction"]
    row = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("acc"),
                     F.avg((F.col("label") == "ham").cast("double")).alias("ham")).first()
    assert row["acc"] >= 0.9 and row["acc"] > row["ham"]
    n_test = sms.messages(spark, sf_dir).filter(sms.md5_below(0.2, 42, "msg_id")).count()
    assert scored.count() == n_test


def test_word_match_ignores_case(spark):
    # Made-up messages.
    rows = [(1, "FREE entry, free!"), (2, "freedom free2 Free_"), (3, ""), (4, "ça FrEe")]
    import tempfile
    d = tempfile.mkdtemp(prefix="sms-words-")
    spark.createDataFrame(rows, "msg_id long, message string").write.parquet(f"{d}/sms_messages.parquet")
    got = {r["msg_id"]: (r["has_word"], r["n"]) for r in sms.word_match(spark, d).collect()}
    assert got == {1: (True, 2), 2: (False, 0), 3: (False, 0), 4: (True, 1)}


def test_spam_confusion_counts_every_held_out_message(spark, sf_dir):
    from collections import Counter
    want = Counter((r.label, r.prediction) for r in sms.spam_classifier(spark, sf_dir).collect())
    assert {(r.actual, r.predicted): r.n for r in sms.spam_confusion(spark, sf_dir).collect()} == want
