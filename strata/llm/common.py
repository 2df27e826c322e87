"""Helpers shared by the corpus operators: word rules, stored intermediate tables, column hygiene."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.session import scratch_path

#: A word is a run of anything but space, tab, line feed, vertical tab, form feed and carriage return.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def text_or_empty(name: str = "text") -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD)).cast("long")


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a frame once to the shared scratch folder and read it back.

    Later steps neither recompute it nor depend on the executors that made it,
    and Spark knows its size, so it broadcasts the table only if it is small.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def kept_columns(df: DataFrame, added: list[str]) -> list[str]:
    """The frame's columns without those that an operator is about to add under the same name."""
    taken = {a.lower() for a in added}
    return [c for c in df.columns if c.lower() not in taken]
