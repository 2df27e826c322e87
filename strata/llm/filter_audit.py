"""What each text filter contributes beside the others, in every order they could run in.

Documents are counted once, by part and by the set of filters they fail. For f
filters the counts of a part form a tensor with f axes of length two (pass,
fail). What a filter removes at some step of some order is a contraction of that
tensor: earlier filters passed, this one failed, later ones either way.
"""

from __future__ import annotations

from itertools import permutations
from string import ascii_lowercase

import numpy as np
import pandas as pd

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import SPACE, stored, text_or_empty
from strata.operators.relational import with_computed_once
from strata.sources.tables import read_table

PASSED, FAILED, EITHER = (1, 0), (0, 1), (1, 1)
MEASURES = ["n", "good", "toxic"]
STEPS = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
         "good_lost long, toxic_lost long, shapley long")


def contract(counts: np.ndarray, choices: np.ndarray) -> np.ndarray:
    """Sums of ``counts`` (measure, then one axis per filter), one row for each row of ``choices`` (row, filter, pass/fail)."""
    axes = ascii_lowercase[:choices.shape[1]]
    terms = [counts, *(choices[:, i] for i in range(choices.shape[1]))]
    return np.einsum(f"y{axes}," + ",".join(f"z{a}" for a in axes) + "->zy", *terms, optimize="greedy")


def audit_part(counts: np.ndarray, names: str) -> pd.DataFrame:
    """All orders and steps for one part's counts."""
    orders = list(permutations(range(len(names))))
    places = [(order, k) for order in orders for k in range(len(names))]
    own = np.array([order[k] for order, k in places])

    def chosen(earlier, at, later) -> np.ndarray:
        rows = np.empty((len(places), len(names), 2), dtype=np.int64)
        for row, (order, k) in zip(rows, places):
            for i, f in enumerate(order):
                row[f] = earlier if i < k else at if i == k else later
        return contract(counts, rows)

    kept, removed = chosen(PASSED, PASSED, EITHER), chosen(PASSED, FAILED, EITHER)
    failed, alone = chosen(EITHER, FAILED, EITHER), chosen(PASSED, FAILED, PASSED)
    shapley = np.zeros(len(names), dtype=np.int64)
    np.add.at(shapley, own, removed[:, 0])
    return pd.DataFrame({
        "filter_order": ["".join(names[f] for f in order) for order, _ in places], "step": [k + 1 for _, k in places],
        "kept": kept[:, 0], "removed": removed[:, 0], "redundant": failed[:, 0] - removed[:, 0], "unique_fails": alone[:, 0],
        "good_lost": removed[:, 1], "toxic_lost": removed[:, 2], "shapley": shapley[own]})


def audit_filters(rows: DataFrame, failures: dict[str, Column], part: str = "source") -> DataFrame:
    """Audit filters over rows with the 0/1 columns ``good`` and ``toxic``.

    ``failures`` maps a filter's letter to the condition under which a row fails
    it; a null condition passes. One row comes back for each part, order of the
    filters and step, zeros included. Rows without a part count under ''. Every
    row counts, repeated or not. Only counts are shuffled, at most 2^f for each part.
    """
    names = "".join(failures)
    size = (len(MEASURES), *[2] * len(names))
    cell = sum((F.coalesce(c, F.lit(False)).cast("int") * (1 << i) for i, c in enumerate(reversed(list(failures.values())))), F.lit(0))
    counts = rows.select(F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), cell.alias("cell"), "good", "toxic").groupBy(
        "part", "cell").agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic"))

    def audited(cells: pd.DataFrame) -> pd.DataFrame:
        counts = np.zeros((len(MEASURES), 1 << len(names)), dtype=np.int64)
        counts[:, cells["cell"]] = cells[MEASURES].to_numpy().T
        out = audit_part(counts.reshape(size), names)
        out.insert(0, "part", cells["part"].iloc[0])
        return out
    return counts.groupBy("part").applyInPandas(audited, STEPS)


def text_failures(docs: DataFrame) -> DataFrame:
    """doc_id, source, the text's digest and whether the text is short, repetitive, loud or full of symbols.

    Short: under 200 words. Repetitive: fewer than half of the words differ. Loud:
    over two capitals (A-Z) in a hundred characters. A null text is empty.
    """
    text = F.col("_text")
    words = F.filter(F.split("_text", SPACE), lambda w: w != "")
    df = with_computed_once(docs.select("doc_id", "source", text_or_empty().alias("_text")), {"_words": words})
    return df.select(
        "doc_id", "source", F.sha2(text, 256).alias("digest"), (F.size("_words") < 200).alias("short"),
        (100 * F.size(F.array_distinct("_words")) < 50 * F.size("_words")).alias("repetitive"),
        (100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.char_length(text)).alias("loud"),
        text.rlike("[#$%&*|]").alias("symbols"))


def with_copies(rows: DataFrame) -> DataFrame:
    """Add ``copied``: whether a row with a smaller doc_id has the same digest.

    The smallest id of every digest comes from an aggregate, and joining on both
    digest and id leaves no hot key, however many copies a text has. Rows
    without an id are never smaller, and are copies of any row that has one.
    """
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("first")).withColumnRenamed("digest", "_digest")
    same = (F.col("digest") == F.col("_digest")) & F.col("doc_id").eqNullSafe(F.col("first"))
    return rows.join(first, same, "left").withColumn("copied", F.col("_digest").isNull()).drop("_digest", "first")


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How five filters share the work over all documents: short, repetitive, loud, symbols and copied."""
    rows = with_copies(stored(text_failures(read_table(spark, data_dir, "documents", "doc_id", "source", "text")), "filter-marks"))
    marks = (read_table(spark, data_dir, "labels", "doc_id", "quality", "toxic").groupBy("doc_id")
             .agg(F.min(F.col("quality") == 1).cast("long").alias("good"), F.max(F.col("toxic") == 1).cast("long").alias("toxic")))
    return audit_filters(rows.join(marks, "doc_id", "left"), {
        "A": F.col("short"), "B": F.col("repetitive"), "C": F.col("loud"), "D": F.col("symbols"), "E": F.col("copied")})
