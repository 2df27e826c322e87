"""Repeatable hash splits.

A row's bucket is the first 8 hex digits of ``md5('<seed>:<key>[:<key>...]')``
read as an unsigned 32-bit integer. The value depends only on the key, never on
partitioning or task order, so train/test splits, folds and samples are the
same on every run and on every cluster size.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 2 ** 32


def _text(c) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    return col.cast("string")


def md5_bucket(seed: int | str, *keys) -> Column:
    """Unsigned 32-bit value of the first 8 hex digits of md5 of 'seed:key...'."""
    text = F.concat_ws(":", F.lit(str(seed)), *[_text(k) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")


def md5_below(fraction: float, seed: int | str, *keys) -> Column:
    """True for the share ``fraction`` of keys whose bucket falls below fraction * 2^32."""
    return md5_bucket(seed, *keys) < F.lit(fraction * TWO_32)


def md5_fold(k: int, seed: int | str, *keys) -> Column:
    """Fold number 0..k-1 from the bucket value modulo k."""
    return F.pmod(md5_bucket(seed, *keys), F.lit(k)).cast("int")
