"""Text features: tokens, term counts, TF-IDF and multinomial naive Bayes.

Documents become long ``(doc, term, value)`` tables; vocabularies, document
frequencies and class statistics are aggregates joined back by term, so no
vocabulary or model has to pass through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.textrules import ASCII_PUNCTUATION, TERM_RUN, WORD_RUN


def clean_tokens(text: Column, stop_words: Sequence[str]) -> Column:
    """Delete ASCII punctuation, split on white space, drop empty tokens and stop words (any case)."""
    stripped = F.regexp_replace(text, ASCII_PUNCTUATION, "")
    parts = F.split(stripped, r"\s+")
    stops = F.array(*[F.lit(w.lower()) for w in stop_words])
    return F.filter(parts, lambda t: (t != F.lit("")) & ~F.array_contains(stops, F.lower(t)))


def lower_terms(text: Column) -> Column:
    """Lower-cased runs of two or more word characters."""
    return F.transform(F.regexp_extract_all(text, F.lit(TERM_RUN), 0), lambda t: F.lower(t))


def words(text: Column) -> Column:
    """Maximal runs of Unicode letters, digits or underscore."""
    return F.regexp_extract_all(text, F.lit(WORD_RUN), 0)


def term_counts(docs: DataFrame, doc_col: str, text_col: str) -> DataFrame:
    """(doc, term, count) of lower-cased terms; a document without terms gives no row."""
    terms = docs.select(doc_col, F.explode(lower_terms(F.col(text_col))).alias("term"))
    return terms.groupBy(doc_col, "term").agg(F.count(F.lit(1)).alias("count"))


def frequent_terms(terms: DataFrame, size: int) -> DataFrame:
    """(term_no, term, count) of the ``size`` most frequent values of ``term``, from 1; ties go to the smaller term."""
    order = [F.desc("count"), F.col("term")]
    top = terms.groupBy("term").agg(F.count(F.lit(1)).alias("count")).orderBy(*order).limit(size)
    # The window numbers ``size`` rows at most.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("term_no"), "term", "count")


def limited_vocabulary(counts: DataFrame, size: int) -> DataFrame:
    """(term, term_no) of the ``size`` terms counted most often, numbered from 0; ties go to the smaller term."""
    totals = counts.groupBy("term").agg(F.sum("count").alias("total"))
    order = [F.desc("total"), F.col("term")]
    # The window numbers ``size`` rows at most.
    top = totals.orderBy(*order).limit(size)
    return top.select("term", (F.row_number().over(Window.orderBy(*order)) - 1).alias("term_no"))


def idf_table(counts: DataFrame, n_docs: int | Column) -> DataFrame:
    """Smoothed inverse document frequency ln((1+N)/(1+df)) + 1 per term."""
    n = n_docs if isinstance(n_docs, Column) else F.lit(n_docs)
    df = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    return df.select("term", (F.log((F.lit(1.0) + n) / (F.lit(1.0) + F.col("df"))) + F.lit(1.0)).alias("idf"))


def tfidf(counts: DataFrame, doc_col: str, idf: DataFrame) -> DataFrame:
    """count * idf per term, L2-normalised within each document; terms outside ``idf`` are dropped."""
    raw = counts.join(idf, "term", "inner").withColumn("raw", F.col("count") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("raw") * F.col("raw")).over(Window.partitionBy(doc_col)))
    return raw.select(doc_col, "term", (F.col("raw") / norm).alias("weight"))


def naive_bayes_fit(weights: DataFrame, labels: DataFrame, doc_col: str, label_col: str,
                    smoothing: float = 1.0) -> tuple[DataFrame, DataFrame]:
    """Multinomial naive Bayes: log priors per class and log term probabilities per (class, term).

    theta(c, t) = (sum of weights of t in class c + a) / (total weight of class c + a * V),
    with V the training vocabulary size. Class statistics are a handful of
    numbers; the (class, term) table stays distributed.
    """
    docs = labels.select(doc_col, label_col)
    n_docs = docs.groupBy(label_col).agg(F.count(F.lit(1)).alias("n_c"))
    priors = n_docs.select(label_col,
                           (F.log("n_c") - F.log(F.sum("n_c").over(Window.partitionBy()))).alias("log_prior"))
    per_term = weights.join(docs, doc_col).groupBy(label_col, "term").agg(F.sum("weight").alias("s"))
    vocab = per_term.select("term").distinct()
    class_list = [r[label_col] for r in n_docs.select(label_col).collect()]
    v = vocab.count()
    total_of = {r[label_col]: r["total"] for r in per_term.groupBy(label_col).agg(F.sum("s").alias("total")).collect()}
    totals = F.create_map(*[x for c in class_list for x in (F.lit(c), F.lit(float(total_of.get(c, 0.0))))])
    # Every (class, term) pair of the vocabulary gets a probability, seen or not.
    filled = vocab.select("term", F.explode(F.array(*[F.lit(c) for c in class_list])).alias(label_col))
    theta = (filled.join(per_term, [label_col, "term"], "left")
             .withColumn("log_theta", F.log(F.coalesce(F.col("s"), F.lit(0.0)) + F.lit(smoothing))
                         - F.log(F.element_at(totals, F.col(label_col)) + F.lit(smoothing * v)))
             .select(label_col, "term", "log_theta"))
    return priors, theta


def naive_bayes_predict(docs: DataFrame, weights: DataFrame, doc_col: str, label_col: str, priors: DataFrame,
                        theta: DataFrame) -> DataFrame:
    """Most probable class per document (log prior + sum of weight * log theta); ties go to the smaller label.

    Documents without any vocabulary term are scored by their prior alone.
    """
    scored_terms = (weights.join(theta, "term").groupBy(doc_col, label_col)
                    .agg(F.sum(F.col("weight") * F.col("log_theta")).alias("ll")))
    class_rows = priors.collect()
    all_pairs = docs.select(doc_col).select(doc_col, F.inline(F.array(*[
        F.struct(F.lit(r[label_col]).alias(label_col), F.lit(float(r["log_prior"])).alias("log_prior"))
        for r in class_rows])))
    total = (all_pairs.join(scored_terms, [doc_col, label_col], "left")
             .withColumn("score", F.col("log_prior") + F.coalesce(F.col("ll"), F.lit(0.0))))
    return total.groupBy(doc_col).agg(
        F.min_by(label_col, F.struct((-F.col("score")).alias("neg"), F.col(label_col))).alias("prediction"))
