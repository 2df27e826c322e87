"""Fixed-length frames of ordered samples and their discrete Fourier transforms.

Frames are assembled with one bounded aggregate per (series, frame): a frame
holds at most its fixed number of samples, so ``collect_list`` never grows
with the data. Transforms run in Arrow batches of frames with NumPy.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Frames transformed at a time, as a spectrum takes several times the memory of its frame.
FRAMES_AT_ONCE = 64


def assemble_frames(samples: DataFrame, keys: Sequence[str], position: Column, channels: Sequence[str],
                    size: int, carry: Sequence[str] = ()) -> DataFrame:
    """One row per complete frame: ``keys``, carried columns and one array per channel ordered by position.

    A frame is complete when it holds exactly ``size`` samples at distinct
    positions and no channel value is NULL.
    """
    any_null = F.lit(False)
    for c in channels:
        any_null = any_null | F.col(c).isNull()
    # Keep at most size + 1 rows per frame (a partial group limit runs before the shuffle): a frame
    # with more rows than ``size`` still shows up oversized and is dropped, and no group grows past it.
    order = Window.partitionBy(*keys).orderBy(position, *[F.col(c) for c in channels])
    capped = samples.withColumn("_t", position).withColumn("_r", F.row_number().over(order)).filter(
        F.col("_r") <= size + 1)
    grouped = capped.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.count_distinct("_t").alias("_p"), F.count_if(any_null).alias("_bad"),
        *[F.max(c).alias(c) for c in carry],
        F.sort_array(F.collect_list(F.struct(F.col("_t").alias("t"), *[F.col(c) for c in channels]))).alias("_s"))
    complete = grouped.filter((F.col("_n") == size) & (F.col("_p") == size) & (F.col("_bad") == 0))
    return complete.select(*keys, *carry, *[F.transform("_s", _field_getter(c)).alias(f"{c}_values")
                                            for c in channels])


def _field_getter(name: str):
    def get(s: Column) -> Column:
        return s[name]
    return get


def _spectrum_rows(keys: Sequence[str], carry: Sequence[str], channels: Sequence[str], size: int, k_count: int,
                   names: tuple[str, str], negate_imag: bool):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ks = np.arange(k_count)
        for pdf in batches:
            if pdf.empty:
                continue
            m = len(pdf)
            for c in channels:
                values = np.vstack(pdf[f"{c}_values"].to_numpy()).astype(float)
                spec = np.fft.fft(values, axis=1)[:, :k_count]
                re = spec.real.reshape(-1)
                im = (-spec.imag if negate_imag else spec.imag).reshape(-1)
                out = {key: np.repeat(pdf[key].to_numpy(), k_count) for key in (*keys, *carry)}
                out["channel"] = np.repeat(c, m * k_count)
                out["k"] = np.tile(ks, m).astype("int32")
                out[names[0]] = re
                out[names[1]] = im
                yield pd.DataFrame(out)
    return run


def frame_spectrum(frames: DataFrame, keys: Sequence[str], channels: Sequence[str], size: int,
                   k_count: int | None = None, carry: Sequence[str] = (), names=("re", "im"),
                   sine_sign: int = -1) -> DataFrame:
    """Per frame and channel, for k = 0..k_count-1: sum v_t cos(2 pi k t / N) and sign * sum v_t sin(...).

    ``sine_sign = -1`` gives the usual complex spectrum (re, im); ``+1`` gives
    the (a_k, b_k) sine coefficients.
    """
    k_count = k_count or size
    key_fields = [f.simpleString().replace(":", " ", 1) for f in frames.select(*keys, *carry).schema.fields]
    schema = ", ".join(key_fields + ["channel string", "k int", f"{names[0]} double", f"{names[1]} double"])
    return frames.mapInPandas(_spectrum_rows(keys, carry, channels, size, k_count, names, sine_sign > 0), schema)


def band_magnitudes(frames: DataFrame, keys: Sequence[str], channels: Sequence[str], bands: int) -> DataFrame:
    """Mean log magnitude of each channel's spectrum in ``bands`` frequency bands of equal width, as ``bands``.

    One row per frame and channel. All frames have the same length, of at
    least ``2 * bands``. The constant part (frequency 0) is left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), FRAMES_AT_ONCE):
                some = batch.slice(start, FRAMES_AT_ONCE)
                for c in channels:
                    values = some[f"{c}_values"].flatten().to_numpy(zero_copy_only=False).reshape(len(some), -1)
                    spec = np.log1p(np.abs(np.fft.rfft(values.astype(float), axis=1))[:, 1:])
                    means = np.column_stack([part.mean(axis=1) for part in np.array_split(spec, bands, axis=1)])
                    lists = pa.ListArray.from_arrays(pa.array(np.arange(len(some) + 1, dtype=np.int32) * bands), pa.array(means.reshape(-1)))
                    yield pa.RecordBatch.from_arrays([*[some[k] for k in keys], pa.array([c] * len(some)), lists], [*keys, "channel", "bands"])

    key_fields = [f.simpleString().replace(":", " ", 1) for f in frames.select(*keys).schema.fields]
    needed = frames.select(*keys, *[f"{c}_values" for c in channels])
    return needed.mapInArrow(run, ", ".join([*key_fields, "channel string", "bands array<double>"]))
