"""From raw documents to padded training batches, in five stages.

Every stage takes what the one before it kept, decides over all of it, and is
written to shared storage before the next begins, so a lost executor costs one
stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import mixing, near_duplicates, packing, personal_data, quality_rules
from strata.llm.common import stored
from strata.sources.tables import read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail the quality rules; cutoffs are proven on the labelled documents."""
    return quality_rules.filter_documents(docs, read_table(spark, sf_dir, "labels", "doc_id", "quality"))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of exact and near copies, which share four fifths of their shingles or more."""
    return near_duplicates.deduplicate(docs, percent=80)


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace identifiers in the texts by their kind."""
    return personal_data.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take from each source what its weight allows, repeating documents where that is more than it has."""
    return mixing.mix(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut texts to the longest length allowed and place the pieces in padded batches."""
    return packing.pack(docs, with_text=True)


STAGES = [("quality rules", keep_good_texts), ("near duplicates", keep_one_of_each),
          ("personal data", remove_personal_data), ("source mix", mix_sources), ("packing", pack_batches)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
