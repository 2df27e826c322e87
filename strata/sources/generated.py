"""Generated tables: ranges, even grids and seeded random columns.

Random values come from a hash of (seed, row id), so a row's value never
depends on partitioning or on which task computes it; normal values use the
Box-Muller transform of two such uniforms.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

def range_table(spark: SparkSession, start: int, stop: int, step: int = 1, name: str = "value") -> DataFrame:
    return spark.range(start, stop, step).withColumnRenamed("id", name)


def linspace_table(spark: SparkSession, start: float, stop: float, num: int, name: str = "value") -> DataFrame:
    """``num`` evenly spaced values from start to stop inclusive, with their 0-based index ``i``."""
    step = (stop - start) / (num - 1) if num > 1 else 0.0
    return spark.range(num).select(F.col("id").alias("i"), (F.lit(start) + F.col("id") * F.lit(step)).alias(name))


def grid_table(spark: SparkSession, xs: tuple[float, float, int], ys: tuple[float, float, int]) -> DataFrame:
    """Every (x, y) point of two even axes, with their indices; the size is fixed by the arguments."""
    gx = linspace_table(spark, *xs, name="x").withColumnRenamed("i", "ix")
    y_step = (ys[1] - ys[0]) / (ys[2] - 1) if ys[2] > 1 else 0.0
    iy = F.explode(F.sequence(F.lit(0), F.lit(ys[2] - 1))).alias("iy")
    return gx.select("ix", "x", iy).withColumn("y", F.lit(ys[0]) + F.col("iy") * F.lit(y_step))


def uniform(seed: int, row_id: Column, stream: int = 0) -> Column:
    """Uniform value in (0, 1) from a hash of (seed, stream, row id)."""
    h = F.xxhash64(F.lit(seed), F.lit(stream), row_id)
    return (F.pmod(h, F.lit(2 ** 62)).cast("double") + F.lit(0.5)) / F.lit(float(2 ** 62))


def normal(seed: int, row_id: Column, stream: int = 0) -> Column:
    """Standard normal value by Box-Muller from two hashed uniforms."""
    u1, u2 = uniform(seed, row_id, 2 * stream), uniform(seed, row_id, 2 * stream + 1)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def random_table(spark: SparkSession, n: int, seed: int, columns: dict[str, str]) -> DataFrame:
    """``n`` rows with an ``id`` and one column per (name -> 'uniform' | 'normal' | 'int:<lo>:<hi>')."""
    base = spark.range(n)
    exprs = []
    for i, (name, kind) in enumerate(columns.items()):
        if kind == "uniform":
            exprs.append(uniform(seed, F.col("id"), i).alias(name))
        elif kind == "normal":
            exprs.append(normal(seed, F.col("id"), i).alias(name))
        elif kind.startswith("int:"):
            _, lo, hi = kind.split(":")
            exprs.append((F.lit(int(lo)) + F.floor(uniform(seed, F.col("id"), i) * (int(hi) - int(lo)))).cast("long")
                         .alias(name))
        else:
            raise ValueError(f"unknown column kind {kind!r}")
    return base.select("id", *exprs)
