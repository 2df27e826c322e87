"""Dense matrices of any size, stored as square tiles.

A matrix is a frame of (bi, bj, cells): the tile's place in the grid and its
values row by row. Tiles that hold only zeros needn't be stored, and those at the
edge are filled up with zeros. Matrices that meet must have tiles of one size. Every operation sees a few tiles at a time,
however large the matrix is.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TILE = 128
SCHEMA = "bi long, bj long, cells array<double>"
#: Partial products that a task sums up before it sends them on.
HELD_TILES = 256
Tile = tuple[int, int, np.ndarray]


def _unpacked(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy()
    side = isqrt(len(flat) // max(len(column), 1))
    return flat.reshape(len(column), side, side)


def _packed(tiles: Iterator[Tile]) -> Iterator[pa.RecordBatch]:
    for bi, bj, cells in tiles:
        flat = np.ascontiguousarray(cells, dtype=np.float64).reshape(-1)
        values = pa.ListArray.from_arrays(pa.array([0, len(flat)], pa.int32()), pa.array(flat))
        yield pa.RecordBatch.from_arrays([pa.array([bi], pa.int64()), pa.array([bj], pa.int64()), values], ["bi", "bj", "cells"])


def _each(m: DataFrame, change: Callable[[int, int, np.ndarray], Iterator[Tile]]) -> DataFrame:
    """The tiles that ``change`` makes of every single tile."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for bi, bj, cells in zip(b["bi"].to_pylist(), b["bj"].to_pylist(), _unpacked(b["cells"])):
                yield from _packed(change(bi, bj, cells))
    return m.select("bi", "bj", "cells").mapInArrow(run, SCHEMA)


def _summed(pieces: DataFrame) -> DataFrame:
    """One tile for every place: the sum of all tiles there, read one after the other."""
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(_unpacked(b["cells"]).sum(axis=0) for b in batches)
        yield from _packed(iter([(key[0].as_py(), key[1].as_py(), total)]))
    return pieces.groupBy("bi", "bj").applyInArrow(run, SCHEMA)


def from_cells(cells: DataFrame, i: str, j: str, value: str, side: int = TILE) -> DataFrame:
    """Tiles with ``side`` rows of a table with at most one row for each cell; missing cells are 0."""
    def run(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile = np.zeros((side, side))
        for b in batches:
            tile[b["i"].to_numpy(), b["j"].to_numpy()] = b["v"].to_numpy()
        yield from _packed(iter([(key[0].as_py(), key[1].as_py(), tile)]))
    place = lambda c: F.floor(F.col(c) / side).cast("long")
    return (cells.filter(F.col(value).isNotNull())
            .select(place(i).alias("bi"), place(j).alias("bj"), F.pmod(i, F.lit(side)).cast("long").alias("i"),
                    F.pmod(j, F.lit(side)).cast("long").alias("j"), F.col(value).cast("double").alias("v"))
            .groupBy("bi", "bj").applyInArrow(run, SCHEMA))


def to_cells(m: DataFrame) -> DataFrame:
    """(i, j, v) for every cell that isn't 0."""
    side = F.sqrt(F.size("cells")).cast("int").alias("side")
    at = m.select("bi", "bj", side, F.posexplode("cells").alias("k", "v")).filter("v <> 0")
    return at.selectExpr("bi * side + k div side AS i", "bj * side + k % side AS j", "v")


def transpose(m: DataFrame) -> DataFrame:
    return _each(m, lambda bi, bj, cells: iter([(bj, bi, cells.T)]))


def elementwise(function: Callable[..., np.ndarray], *matrices: DataFrame) -> DataFrame:
    """A function of the cells that share a place, such as ``lambda a, b: a * b``; it must give 0 where all are 0."""
    joined = matrices[0].select("bi", "bj", F.col("cells").alias("c0"))
    for n, m in enumerate(matrices[1:], 1):
        joined = joined.join(m.select("bi", "bj", F.col("cells").alias(f"c{n}")), ["bi", "bj"], "full")
    names = [f"c{n}" for n in range(len(matrices))]
    zeros = F.transform(F.coalesce(*names), lambda _: F.lit(0.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for bi, bj, *cells in zip(b["bi"].to_pylist(), b["bj"].to_pylist(), *[_unpacked(b[n]) for n in names]):
                yield from _packed(iter([(bi, bj, function(*cells))]))
    return joined.select("bi", "bj", *[F.coalesce(n, zeros).alias(n) for n in names]).mapInArrow(run, SCHEMA)


def multiply(a: DataFrame, b: DataFrame) -> DataFrame:
    """The matrix product: tiles that meet are multiplied, summed up where they are, and summed again by place."""
    pairs = a.select("bi", F.col("bj").alias("k"), F.col("cells").alias("left")).join(
        b.select(F.col("bi").alias("k"), "bj", F.col("cells").alias("right")), "k")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[tuple[int, int], np.ndarray] = {}
        for batch in batches:
            for bi, bj, x, y in zip(batch["bi"].to_pylist(), batch["bj"].to_pylist(), _unpacked(batch["left"]), _unpacked(batch["right"])):
                if (bi, bj) in held:
                    held[bi, bj] += x @ y
                    continue
                if len(held) == HELD_TILES:
                    yield from _packed((*place, cells) for place, cells in held.items())
                    held.clear()
                held[bi, bj] = x @ y
        yield from _packed((*place, cells) for place, cells in held.items())
    return _summed(pairs.select("bi", "bj", "left", "right").mapInArrow(run, SCHEMA))


def _shifted(m: DataFrame, down: int, right: int) -> DataFrame:
    """All cells moved; a tile's parts may fall into up to four tiles. Cells moved above or left of the matrix are lost."""
    def change(bi: int, bj: int, cells: np.ndarray) -> Iterator[Tile]:
        side = len(cells)
        (ti, oi), (tj, oj) = divmod(bi * side + down, side), divmod(bj * side + right, side)
        wide = np.zeros((2 * side, 2 * side))
        wide[oi:oi + side, oj:oj + side] = cells
        for p in (0, 1):
            for q in (0, 1):
                part = wide[p * side:(p + 1) * side, q * side:(q + 1) * side]
                if ti + p >= 0 and tj + q >= 0 and part.any():
                    yield ti + p, tj + q, part
    return _each(m, change)


def sub_block(m: DataFrame, rows: tuple[int, int], cols: tuple[int, int], side: int = TILE) -> DataFrame:
    """Rows and columns from the first up to, not including, the second number, counted anew from 0."""
    def change(bi: int, bj: int, cells: np.ndarray) -> Iterator[Tile]:
        i, j = np.arange(side) + bi * side, np.arange(side) + bj * side
        yield bi, bj, cells * ((i >= rows[0]) & (i < rows[1]))[:, None] * ((j >= cols[0]) & (j < cols[1]))
    met = m.filter(F.col("bi").between(rows[0] // side, (rows[1] - 1) // side) & F.col("bj").between(cols[0] // side, (cols[1] - 1) // side))
    return _summed(_shifted(_each(met, change), -rows[0], -cols[0]))


def bind_rows(top: DataFrame, bottom: DataFrame, top_rows: int) -> DataFrame:
    """``bottom`` below the ``top_rows`` rows of ``top``."""
    return _summed(top.select("bi", "bj", "cells").unionByName(_shifted(bottom, top_rows, 0)))


def bind_columns(left: DataFrame, right: DataFrame, left_columns: int) -> DataFrame:
    """``right`` beside the ``left_columns`` columns of ``left``."""
    return _summed(left.select("bi", "bj", "cells").unionByName(_shifted(right, 0, left_columns)))


def row_sums(m: DataFrame) -> DataFrame:
    """(i, total) for every row that has a stored tile."""
    return _by_row(m, lambda bi, bj, cells: cells.sum(axis=1)).groupBy("i").agg(F.sum("v").alias("total"))


def diagonal(m: DataFrame) -> DataFrame:
    """(i, v) for every cell on the diagonal that lies in a stored tile."""
    return _by_row(m.filter("bi = bj"), lambda bi, bj, cells: np.diagonal(cells))


def _by_row(m: DataFrame, reduce: Callable[[int, int, np.ndarray], np.ndarray]) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for bi, bj, cells in zip(b["bi"].to_pylist(), b["bj"].to_pylist(), _unpacked(b["cells"])):
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(cells)) + bi * len(cells)), pa.array(np.array(reduce(bi, bj, cells)))], ["i", "v"])
    return m.select("bi", "bj", "cells").mapInArrow(run, "i long, v double")
