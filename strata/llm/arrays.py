"""Array expressions whose time grows with the length of the array, not with its square."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

CHUNK = 256
BLOCK = 1024


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _scan(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    last = lambda acc: F.coalesce(F.get(acc, F.size(acc) - 1), F.lit(0).cast("long"))
    return F.aggregate(values, F.array().cast("array<bigint>"), lambda acc, v: F.concat(acc, F.array(join(last(acc), v))))


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """Running totals of an array of non-negative longs under a sum or maximum.

    Each step copies what it has so far, so totals are built in short chunks,
    whose own totals then move the next ones.
    """
    starts = lambda vs: F.sequence(F.lit(0), F.greatest(F.ceil(F.size(vs) / CHUNK) - 1, F.lit(0)).cast("int"))
    chunks = let(values, lambda vs: F.transform(starts(vs), lambda c: _scan(F.slice(vs, c * CHUNK + 1, F.lit(CHUNK)), join)))
    whole = lambda cs: _scan(F.transform(cs, lambda c: F.coalesce(F.get(c, F.size(c) - 1), F.lit(0).cast("long"))), join)
    moved = lambda cs, before: F.flatten(F.transform(cs, lambda c, i: let(
        F.coalesce(F.get(before, i - 1), F.lit(0).cast("long")), lambda b: F.transform(c, lambda v: join(b, v)))))
    return let(chunks, lambda cs: let(whole(cs), lambda before: moved(cs, before)))


def text_blocks(text: Column) -> Column:
    """The text in blocks of ``BLOCK`` characters, for ``part_of``."""
    return F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{BLOCK}}}+"), F.lit(0))


def part_of(blocks: Column, start: Column, end: Column) -> Column:
    """Characters from ``start`` up to ``end``, reading only the blocks that hold them."""
    first = F.floor(start / BLOCK).cast("int")
    held = F.slice(blocks, first + 1, F.floor(end / BLOCK).cast("int") - first + 1)
    return F.substring(F.array_join(held, ""), (start % BLOCK + 1).cast("int"), (end - start).cast("int"))
