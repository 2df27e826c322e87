"""Tables written in a total order, with an index of their files.

Rows are range-partitioned and sorted, so the files, read in order of their names,
give all rows in order. The index holds where each file starts and its first and
last key, so a row's position needs no further sort and one key's rows are found
without opening the other files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def write_register(df: DataFrame, path: str, order: Sequence[Column], files: int | None = None) -> None:
    """Write ``df`` to the new folder ``path`` in the given order, which must be total; any directions and null places."""
    n = files or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartitionByRange(n, *order).sortWithinPartitions(*order).write.parquet(path)


def register_index(spark: SparkSession, path: str, key: str) -> DataFrame:
    """One row per file: name, rows before it, its rows, and the first and last ``key``."""
    rows = spark.read.parquet(path).select(key, F.col("_metadata.file_name").alias("file"), F.col("_metadata.row_index").alias("at"))
    files = rows.groupBy("file").agg(F.count("*").alias("n"), F.min_by(key, "at").alias("first_key"), F.max_by(key, "at").alias("last_key"))
    return files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("start"), "n", "first_key", "last_key")


def read_register(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """All rows with their 1-based ``position`` in the register."""
    rows = spark.read.parquet(path)
    return (rows.select("*", F.col("_metadata.file_name").alias("_file"), F.col("_metadata.row_index").alias("_at"))
            .join(index.select(F.col("file").alias("_file"), "start"), "_file")
            .select((F.col("start") + F.col("_at") + 1).alias("position"), *rows.columns))


def read_key(spark: SparkSession, path: str, index: DataFrame, key: str, value) -> DataFrame:
    """The rows of one key, reading only files that can hold it. Keys ascend in the register, null last."""
    last = F.col("last_key")
    held = last.isNull() if value is None else (F.col("first_key") <= value) & (last.isNull() | (last >= value))
    files = [f"{path.rstrip('/')}/{r['file']}" for r in index.filter(held).select("file").collect()]
    rows = spark.read.schema(spark.read.parquet(path).schema)
    found = rows.parquet(*files) if files else rows.parquet(path).limit(0)
    return found.filter(F.col(key).eqNullSafe(F.lit(value)))
