"""Text documents as inputs of a topic network.

Reads ``documents`` from ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.text import frequent_terms, lower_terms
from strata.session import scratch_path
from strata.sources.tables import read_table


def word_flags(spark: SparkSession, data_dir: str, size: int = 1000, out_dir: str | None = None) -> DataFrame:
    """Which of the ``size`` most frequent terms each document holds, as an ascending list of term numbers.

    The vocabulary (term_no, term, count) is written as a table. A document
    without any of its terms has an empty list.
    """
    terms = read_table(spark, data_dir, "documents", "doc_id", "text").select(
        "doc_id", F.explode_outer(lower_terms(F.col("text"))).alias("term"))
    target = out_dir or scratch_path(spark, "document-vocabulary")
    frequent_terms(terms.select("term").dropna(), size).write.mode("errorifexists").parquet(target)
    # Bounded by ``size`` rows.
    vocabulary = F.broadcast(spark.read.parquet(target).select("term", "term_no"))
    return terms.join(vocabulary, "term", "left").groupBy("doc_id").agg(
        F.sort_array(F.collect_set("term_no")).alias("term_nos"))


# Reference SQL (DuckDB).

WORD_FLAGS_SQL = """
WITH t AS (SELECT doc_id, lower(unnest(regexp_extract_all(text, '[\\p{L}\\p{N}_]{2,}'))) AS term FROM documents),
v AS (SELECT term, row_number() OVER (ORDER BY count(*) DESC, term) AS term_no FROM t GROUP BY term),
f AS (SELECT doc_id, list_sort(list(DISTINCT term_no::INT)) AS term_nos FROM t JOIN v USING (term)
      WHERE term_no <= 1000 GROUP BY doc_id)
SELECT doc_id, coalesce(term_nos, []) AS term_nos FROM (SELECT DISTINCT doc_id FROM documents) LEFT JOIN f USING (doc_id)
"""
