"""The leading singular vectors of a sparse matrix with any number of rows.

The matrix stays on the executors, packed into blocks of whole rows. Each pass
multiplies its Gram matrix with a few dozen vectors, so the driver holds these
vectors, but neither the matrix nor the Gram matrix.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.tables import saved

#: Entries of the matrix in a block, and those multiplied at a time.
BLOCK_ENTRIES, STEP_ENTRIES = 50_000, 50_000
#: Files that the blocks are spread over, as every pass reads them in as many tasks at most.
MOST_FILES = 48
#: Vectors beyond the wanted ones; they make the wanted ones settle sooner.
SPARE = 44
#: Products with the Gram matrix between two looks at how far the vectors have settled.
DEGREE = 6
MAX_ROUNDS = 60
PIECE = 4096


def packed_rows(cells: DataFrame, row: str, col: str, value: str) -> DataFrame:
    """Blocks of whole rows: (ids, starts, cols, vals), with the entries of row i from ``starts[i]`` on.

    ``col`` counts columns from 0; ``cells`` has at most one value for a cell.
    """
    blocks = max(1, -(-cells.count() // BLOCK_ENTRIES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by([("r", "ascending"), ("c", "ascending")])
        ids, starts = np.unique(table["r"].to_numpy(), return_index=True)
        parts = [pa.array(ids), pa.array(starts), table["c"].combine_chunks(), table["v"].combine_chunks()]
        lists = [pa.ListArray.from_arrays(pa.array([0, len(p)], pa.int32()), p) for p in parts]
        yield pa.RecordBatch.from_arrays(lists, ["ids", "starts", "cols", "vals"])

    placed = cells.select(F.col(row).cast("long").alias("r"), F.col(col).cast("int").alias("c"), F.col(value).cast("double").alias("v"))
    dealt = placed.withColumn("block", F.pmod(F.xxhash64("r"), F.lit(blocks))).repartition(min(blocks, MOST_FILES), "block")
    return saved(dealt.groupBy("block").applyInArrow(
        pack, "ids array<long>, starts array<long>, cols array<int>, vals array<double>"), "packed-rows")


def _row_products(batches: Iterator[pa.RecordBatch], vectors: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
    """(row ids, row of each entry, cols, vals, rows times ``vectors``) for some whole rows at a time."""
    for batch in batches:
        for i in range(len(batch)):
            ids, starts, cols, vals = (batch.column(n)[i].values.to_numpy() for n in ("ids", "starts", "cols", "vals"))
            ends = np.append(starts[1:], len(cols))
            first = 0
            while first < len(ids):
                last = max(first + 1, int(np.searchsorted(ends, starts[first] + STEP_ENTRIES, side="right")))
                a, b = starts[first], ends[last - 1]
                c, v = cols[a:b], vals[a:b]
                product = np.add.reduceat(vectors[c] * v[:, None], starts[first:last] - a, axis=0)
                yield ids[first:last], np.repeat(np.arange(last - first), ends[first:last] - starts[first:last]), c, v, product
                first = last


def _gram_times(packed: DataFrame, vectors: np.ndarray) -> np.ndarray:
    """A^T A times ``vectors``, summed up by the executors."""
    sent = packed.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(sent.value)
        for _, row, c, v, product in _row_products(batches, sent.value):
            order = np.argsort(c, kind="stable")
            found, at = np.unique(c[order], return_index=True)
            total[found] += np.add.reduceat(product[row[order]] * v[order][:, None], at, axis=0)
        for piece in range(0, len(total), PIECE):
            flat = total[piece:piece + PIECE].reshape(-1)
            yield pa.RecordBatch.from_arrays([pa.array([piece], pa.int64()), pa.ListArray.from_arrays(
                pa.array([0, len(flat)], pa.int32()), pa.array(flat))], ["piece", "cells"])

    def add(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat = sum(cells.values.to_numpy() for b in batches for cells in b["cells"])
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int64()), pa.ListArray.from_arrays(
            pa.array([0, len(flat)], pa.int32()), pa.array(flat))], ["piece", "cells"])

    schema = "piece long, cells array<double>"
    pieces = packed.mapInArrow(run, schema).groupBy("piece").applyInArrow(add, schema).toArrow()
    sent.destroy()
    out = np.zeros_like(vectors)
    for piece, cells in zip(pieces["piece"].to_pylist(), pieces["cells"]):
        part = cells.values.to_numpy().reshape(-1, vectors.shape[1])
        out[piece:piece + len(part)] = part
    return out


def right_singular_vectors(packed: DataFrame, columns: int, k: int, seed: int = 42) -> np.ndarray:
    """The ``k`` leading right singular vectors (columns x k) of ``packed_rows``.

    Subspace iteration: between two rounds a Chebyshev polynomial of the Gram
    matrix damps all that lies below the vectors held. It ends when what is left
    of the error is small beside the gap behind the k-th value.
    """
    width = min(columns, k + SPARE)
    held = np.linalg.qr(np.random.default_rng(seed).standard_normal((columns, width)))[0]
    for _ in range(MAX_ROUNDS):
        image = _gram_times(packed, held)
        values, turn = np.linalg.eigh(held.T @ image)
        values, turn = values[::-1], turn[:, ::-1]
        held, image = held @ turn, image @ turn
        error = np.linalg.norm(image[:, :k] - held[:, :k] * values[:k], axis=0).max()
        gap = values[k - 1] - values[k] if width > k else values[k - 1]
        if width == columns or error <= max(1e-7 * gap, 1e-13 * columns ** 0.5 * values[0]):
            return held[:, :k]
        # The polynomial stays within 1 from 0 to the lowest value held, and grows fast above it.
        half = max(values[-1], 1e-12 * values[0]) / 2
        before, now = held, image / half - held
        for _ in range(DEGREE - 1):
            before, now = now, 2 * (_gram_times(packed, now) / half - now) - before
            size = np.linalg.norm(now, axis=0)
            before, now = before / size, now / size
        held = np.linalg.qr(now)[0]
    raise RuntimeError(f"the {k} leading singular vectors didn't settle in {MAX_ROUNDS} rounds")


def times_vectors(packed: DataFrame, vectors: np.ndarray) -> DataFrame:
    """(id, v): every row of the matrix times ``vectors``."""
    sent = packed.sparkSession.sparkContext.broadcast(vectors)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, _, _, product in _row_products(batches, sent.value):
            ends = np.arange(len(ids) + 1, dtype=np.int32) * product.shape[1]
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.ListArray.from_arrays(pa.array(ends), pa.array(product.reshape(-1)))], ["id", "v"])
    return packed.mapInArrow(run, "id long, v array<double>")
