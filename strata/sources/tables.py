"""Parquet tables laid out as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.session import scratch_path, ship_package


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, *columns: str) -> DataFrame:
    """Scan one table; naming columns here keeps the scan's ReadSchema narrow."""
    ship_package(spark)
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def saved(df: DataFrame, label: str) -> DataFrame:
    """Write a frame once to the session's shared scratch folder and read it back.

    Later steps neither recompute it nor depend on the executors that made it,
    and as its size is known, Spark broadcasts it in joins only if it is small.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
