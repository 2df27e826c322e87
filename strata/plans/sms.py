"""Short text messages with a spam label: tokens, term weights, a spam filter and length reports.

Reads ``sms_messages`` from ``data_dir``. Every job processes whole message
texts, however long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.hashing import md5_below
from strata.operators.evaluation import classification_report, confusion_counts
from strata.operators.stats import equal_width_bin_by, exact_quantiles, value_counts, quantiles_from_counts
from strata.operators.text import (clean_tokens, idf_table, limited_vocabulary, naive_bayes_fit, naive_bayes_predict,
                                   term_counts, tfidf, words)
from strata.session import scratch_path
from strata.sources.tables import read_table

# Stop words dropped by the token cleaner (compared ignoring case).
STOP_WORDS = ["a", "an", "and", "are", "at", "for", "i", "in", "is", "it", "me", "my", "of", "on", "or",
              "the", "to", "u", "we", "you"]
CLASSES = ["ham", "spam"]
SPLIT_SEED = 42


def messages(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Text messages with their ham/spam label."""
    return read_table(spark, data_dir, "sms_messages", *columns)


def tokenize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens after deleting punctuation and dropping stop words, case kept, numbered per message."""
    msgs = messages(spark, data_dir, "msg_id", "message")
    return msgs.select("msg_id", F.posexplode(clean_tokens(F.col("message"), STOP_WORDS)).alias("pos", "token"))


def bag_of_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-message counts of lower-cased terms of two or more word characters."""
    return term_counts(messages(spark, data_dir, "msg_id", "message"), "msg_id", "message")


def term_flags(spark: SparkSession, data_dir: str, size: int = 1000) -> DataFrame:
    """Which of the ``size`` most frequent terms each message holds: the 0/1 inputs of a text network, ones only."""
    counts = term_counts(messages(spark, data_dir, "msg_id", "message"), "msg_id", "message")
    return counts.join(limited_vocabulary(counts, size), "term").select("msg_id", "term_no", "term", F.lit(1).alias("flag"))


def tfidf_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smoothed TF-IDF weight of each term in each message, L2-normalised per message."""
    msgs = messages(spark, data_dir, "msg_id", "message")
    counts = term_counts(msgs, "msg_id", "message")
    n_docs = msgs.count()
    return tfidf(counts, "msg_id", idf_table(counts, n_docs))


def spam_classifier(spark: SparkSession, data_dir: str, test_fraction: float = 0.2,
                    report_dir: str | None = None) -> DataFrame:
    """Naive Bayes spam filter on TF-IDF features learnt from training messages; labels held-out ones.

    The confusion counts and per-class scores on the test messages are written
    as a report table next to the predictions.
    """
    msgs = messages(spark, data_dir, "msg_id", "label", "message").withColumn(
        "is_test", md5_below(test_fraction, SPLIT_SEED, "msg_id"))
    train, test = msgs.filter(~F.col("is_test")), msgs.filter(F.col("is_test"))
    train_counts = term_counts(train, "msg_id", "message")
    idf = idf_table(train_counts, train.count())
    priors, theta = naive_bayes_fit(tfidf(train_counts, "msg_id", idf), train, "msg_id", "label")
    test_weights = tfidf(term_counts(test, "msg_id", "message"), "msg_id", idf)
    predicted = naive_bayes_predict(test, test_weights, "msg_id", "label", priors, theta)
    scored = test.select("msg_id", "label").join(predicted, "msg_id")
    target = report_dir or scratch_path(spark, "sms-spam-report")
    scored.write.mode("errorifexists").parquet(f"{target}/predictions")
    landed = spark.read.parquet(f"{target}/predictions")
    classification_report(landed, "label", "prediction", CLASSES).write.parquet(f"{target}/report")
    return landed


def spam_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many held-out messages of each label the spam filter gives which label."""
    return confusion_counts(spam_classifier(spark, data_dir), "label", "prediction")


def length_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and per-class scores of the rule 'spam when longer than the median length'."""
    msgs = messages(spark, data_dir, "label", "message").withColumn("length", F.char_length("message"))
    median = exact_quantiles(msgs, [], "length", {"median": 0.5}).first()["median"]
    scored = msgs.withColumn("pred", F.when(F.col("length") > F.lit(median), "spam").otherwise("ham"))
    return classification_report(scored, "label", "pred", CLASSES)


def describe_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label: count, distinct texts, most frequent text and its count, and length statistics."""
    msgs = messages(spark, data_dir, "label", "message")
    texts = msgs.groupBy("label", "message").agg(F.count(F.lit(1)).alias("c"))
    text_stats = texts.groupBy("label").agg(
        F.sum("c").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("message", F.struct((-F.col("c")).alias("neg"), F.col("message"))).alias("top"),
        F.max("c").alias("freq"))
    lengths = msgs.select("label", F.char_length("message").alias("len"))
    len_basic = lengths.groupBy("label").agg(F.avg("len").alias("len_mean"), F.stddev_samp("len").alias("len_std"),
                                             F.min("len").alias("len_min"), F.max("len").alias("len_max"))
    q = quantiles_from_counts(value_counts(lengths, ["label"], "len"), ["label"],
                              {"len_q25": 0.25, "len_q50": 0.5, "len_q75": 0.75})
    return (text_stats.join(len_basic, "label").join(q.drop("n"), "label")
            .select("label", "count", "unique", "top", "freq", "len_mean", "len_std", "len_min", "len_q25",
                    "len_q50", "len_q75", "len_max"))


def length_histogram(spark: SparkSession, data_dir: str, bins: int = 50) -> DataFrame:
    """Equal-width histogram of message length per label, empty bins included."""
    lengths = messages(spark, data_dir, "label", "message").select("label", F.char_length("message").alias("len"))
    ranges = lengths.groupBy("label").agg(F.min("len").alias("lo"), F.max("len").alias("hi")).withColumn(
        "width", (F.col("hi") - F.col("lo")).cast("double") / F.lit(bins))
    counts = (lengths.join(ranges, "label")
              .groupBy("label", equal_width_bin_by(F.col("len").cast("double"), F.col("lo").cast("double"),
                                                   F.col("width"), bins).alias("bin"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = ranges.select("label", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    return (grid.join(counts, ["label", "bin"], "left")
            .select("label", F.col("bin").cast("int"),
                    (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("left_edge"),
                    F.coalesce(F.col("n"), F.lit(0).cast("long")).alias("n")))


def word_match(spark: SparkSession, data_dir: str, word: str = "free") -> DataFrame:
    """Whether each message holds a whole word (any case) and how many times."""
    msgs = messages(spark, data_dir, "msg_id", "message")
    n = F.size(F.filter(words(F.col("message")), lambda w: F.lower(w) == F.lit(word.lower())))
    return msgs.select("msg_id", (n > 0).alias("has_word"), n.cast("int").alias("n"))


# Reference SQL (DuckDB).

TOKENIZE_SQL = """
WITH t AS (
  SELECT msg_id, list_filter(regexp_split_to_array(regexp_replace(message, '[!-/:-@\\[-`{-~]', '', 'g'), '\\s+'),
         lambda x: x <> '' AND lower(x) NOT IN (""" + ", ".join(f"'{w}'" for w in STOP_WORDS) + """)) AS toks
  FROM sms_messages)
SELECT msg_id, (p - 1)::INT AS pos, toks[p] AS token FROM t, range(1, len(toks) + 1) r(p)
"""

BAG_OF_WORDS_SQL = """
WITH t AS (SELECT msg_id, unnest(regexp_extract_all(message, '[\\p{L}\\p{N}_]{2,}')) AS w FROM sms_messages)
SELECT msg_id, lower(w) AS term, count(*)::BIGINT AS count FROM t GROUP BY 1, 2
"""

TERM_FLAGS_SQL = f"""
WITH b AS ({BAG_OF_WORDS_SQL}),
v AS (SELECT term, row_number() OVER (ORDER BY sum(count) DESC, term) - 1 AS term_no FROM b GROUP BY term)
SELECT msg_id, term_no::INT AS term_no, term, 1::INT AS flag FROM b JOIN v USING (term) WHERE term_no < 1000
"""

TFIDF_SQL = """
WITH c AS (""" + BAG_OF_WORDS_SQL + """),
d AS (SELECT term, count(*) AS df FROM c GROUP BY term),
r AS (SELECT msg_id, c.term, count * (ln((1 + (SELECT count(*) FROM sms_messages)) / (1 + df)) + 1) AS raw
      FROM c JOIN d USING (term))
SELECT msg_id, term, raw / sqrt(sum(raw * raw) OVER (PARTITION BY msg_id)) AS weight FROM r
"""

LENGTH_REPORT_SQL = """
WITH m AS (SELECT label, length(message) AS len FROM sms_messages),
p AS (SELECT label, CASE WHEN len > (SELECT quantile_cont(len, 0.5) FROM m) THEN 'spam' ELSE 'ham' END AS pred FROM m),
c AS (SELECT k.class,
        count(*) FILTER (WHERE label = k.class AND pred = k.class) AS tp,
        count(*) FILTER (WHERE label <> k.class AND pred = k.class) AS fp,
        count(*) FILTER (WHERE label = k.class AND pred <> k.class) AS fn,
        count(*) FILTER (WHERE label = pred) / count(*) AS accuracy
      FROM p, (VALUES ('ham'), ('spam')) k(class) GROUP BY k.class),
s AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS precision,
              CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT class, tp::BIGINT AS tp, fp::BIGINT AS fp, fn::BIGINT AS fn, (tp + fn)::BIGINT AS support, precision, recall,
  CASE WHEN precision + recall = 0 THEN 0 ELSE 2 * precision * recall / (precision + recall) END AS f1, accuracy
FROM s
"""

DESCRIBE_BY_LABEL_SQL = """
WITH t AS (SELECT label, message, count(*) AS c FROM sms_messages GROUP BY 1, 2),
a AS (SELECT label, sum(c)::BIGINT AS count, count(*)::BIGINT AS unique, arg_min(message, (-c, message)) AS top,
             max(c)::BIGINT AS freq FROM t GROUP BY label),
l AS (SELECT label, avg(length(message)) AS len_mean, stddev_samp(length(message)) AS len_std,
             min(length(message))::INT AS len_min, quantile_cont(length(message), 0.25) AS len_q25,
             quantile_cont(length(message), 0.5) AS len_q50, quantile_cont(length(message), 0.75) AS len_q75,
             max(length(message))::INT AS len_max FROM sms_messages GROUP BY label)
SELECT a.*, len_mean, len_std, len_min, len_q25, len_q50, len_q75, len_max FROM a JOIN l USING (label)
"""

LENGTH_HISTOGRAM_SQL = """
WITH m AS (SELECT label, length(message)::DOUBLE AS len FROM sms_messages),
r AS (SELECT label, min(len) AS lo, max(len) AS hi, (max(len) - min(len)) / 50 AS width FROM m GROUP BY label),
b AS (SELECT m.label, CASE WHEN width = 0 THEN 1
             ELSE least(50, 1 + (SELECT count(*) FROM range(1, 50) e(k) WHERE len >= lo + k * width)) END AS bin
      FROM m JOIN r USING (label)),
g AS (SELECT label, lo, width, range::INT AS bin FROM r, range(1, 51))
SELECT g.label, g.bin, lo + (g.bin - 1) * width AS left_edge, count(b.bin)::BIGINT AS n
FROM g LEFT JOIN b ON b.label = g.label AND b.bin = g.bin GROUP BY g.label, g.bin, lo, width
"""

WORD_MATCH_SQL = """
SELECT msg_id, len(list_filter(regexp_extract_all(message, '[\\p{L}\\p{N}_]+'), lambda w: lower(w) = 'free')) > 0 AS has_word,
       len(list_filter(regexp_extract_all(message, '[\\p{L}\\p{N}_]+'), lambda w: lower(w) = 'free'))::INT AS n
FROM sms_messages
"""
