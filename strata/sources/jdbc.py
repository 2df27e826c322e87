"""Relational databases over JDBC: write a table, read it back in parallel key ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict | None = None, mode: str = "overwrite") -> None:
    df.write.jdbc(url, table, mode, dict(properties or {}))


def read_ranges(spark: SparkSession, url: str, table: str, column: str, partitions: int,
                properties: dict | None = None) -> DataFrame:
    """Read ``table`` as ``partitions`` parallel range queries on a numeric ``column``."""
    props = dict(properties or {})
    bounds = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}) b",
                             properties=props).first()
    lo, hi = bounds[0] or 0, bounds[1] or 0
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=partitions, properties=props)
