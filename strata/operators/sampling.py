"""Samples of an exact size, with and without replacement, at any table size.

Every row draws a random number from a hash of its key. A sample of n rows is the
n smallest draws, found without sorting the table: a histogram of the draws shows
in which slot the n-th smallest lies, and the next pass divides only that slot.
Two or three passes over the key columns leave a handful of rows to order. The
same rows give the same sample however they are spread over files and tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.sources.generated import uniform
from strata.sources.tables import saved

DRAW_BITS = 60
SLOT_BITS = 12
ORDERED_ROWS = 10_000
POISSON_PART = 16.0
_GROUP, _DRAW = "_group", "_draw"


def _group(by: Sequence[str]) -> Column:
    """The group as one value that can be compared, nulls included."""
    return F.struct(*[F.col(c) for c in by]) if by else F.struct(F.lit(0).alias("all"))


def _draw(seed: int, keys: Sequence[Column]) -> Column:
    """A random number of 60 bits, then the key itself for the case of equal numbers."""
    return F.struct(F.shiftrightunsigned(F.xxhash64(F.lit(seed), *keys), 64 - DRAW_BITS).alias("u"),
                    *[k.alias(f"k{i}") for i, k in enumerate(keys)])


def nth_smallest(draws: DataFrame, n: int) -> DataFrame:
    """(group, cut): the n-th smallest draw of every group that has at least n.

    ``draws`` holds the columns ``_group`` and ``_draw``. Each pass counts the draws
    by group and slot and keeps the slot with the n-th; what is ordered in the end
    are at most ``ORDERED_ROWS`` draws a group.
    """
    u, bits = F.col(f"{_DRAW}.u"), DRAW_BITS
    inside = draws.withColumns({"low": F.lit(0).cast("long"), "need": F.lit(n).cast("long")})
    while True:
        bits -= SLOT_BITS
        slots = inside.groupBy(_GROUP, "low", "need", F.shiftright(u - F.col("low"), bits).alias("slot")).agg(F.count("*").alias("held"))
        upto = F.sum("held").over(Window.partitionBy(_GROUP).orderBy("slot"))
        bounds = saved(
            slots.withColumn("before", upto - F.col("held"))
            .filter((F.col("before") < F.col("need")) & (F.col("need") <= F.col("before") + F.col("held")))
            .select(_GROUP, (F.col("low") + F.shiftleft(F.col("slot"), bits)).alias("low"),
                    (F.col("need") - F.col("before")).alias("need"), "held"), "sample-bounds")
        inside = draws.join(bounds.drop("held"), _GROUP).filter((u >= F.col("low")) & (F.shiftright(u - F.col("low"), bits) == 0))
        if bits == 0 or (bounds.agg(F.max("held")).first()[0] or 0) <= ORDERED_ROWS:
            break
    last = F.get(F.sort_array(F.collect_list(_DRAW)), F.max("need").cast("int") - 1)
    return saved(inside.groupBy(_GROUP).agg(last.alias("cut")), "sample-cuts")


def sample_fixed(df: DataFrame, n: int, key: Sequence[str], by: Sequence[str] = (), seed: int = 42) -> DataFrame:
    """Exactly ``n`` different rows of every ``by`` group, or all of a group with fewer.

    ``key`` names the columns that tell rows apart; each row of a group is equally likely.
    """
    if n <= 0:
        return df.limit(0)
    rows = df.withColumns({_GROUP: _group(by), _DRAW: _draw(seed, [F.col(k) for k in key])})
    cuts = nth_smallest(rows.select(_GROUP, _DRAW), n)
    return (rows.join(cuts, _GROUP, "left").filter(F.col("cut").isNull() | (F.col(_DRAW) <= F.col("cut")))
            .select(*df.columns))


def _poisson_parts(rate: Column) -> Column:
    """A high rate is the sum of so many lower ones."""
    return F.greatest(F.ceil(rate / POISSON_PART), F.lit(1)).cast("int")


def poisson_steps(rate: Column) -> Column:
    """The chances to draw at most 0, 1, 2 and so on at one part of ``rate``, for ``poisson``: the same for all rows of that rate."""
    each = rate / _poisson_parts(rate)
    start = F.struct(F.exp(-each).alias("p"), F.array(F.exp(-each)).alias("below"))

    def step(s: Column, k: Column) -> Column:
        p = s["p"] * each / k
        return F.struct(p.alias("p"), F.concat(s["below"], F.array(F.element_at(s["below"], -1) + p)).alias("below"))
    # Above 96 a rate of 16 leaves less than a double can tell from zero.
    return F.aggregate(F.sequence(F.lit(1), F.lit(95)), start, step, lambda s: F.array_distinct(s["below"]))


def poisson(rate: Column, steps: Column, seed: int, key: Column) -> Column:
    """A Poisson number from hashed uniforms, by inversion of ``poisson_steps(rate)``."""
    def part(i: Column) -> Column:
        u = F.array(uniform(seed, key, i))
        return F.get(F.transform(u, lambda v: F.size(F.filter(steps, lambda below: below <= v))), F.lit(0))
    return F.aggregate(F.sequence(F.lit(1), _poisson_parts(rate)), F.lit(0), lambda total, i: total + part(i))


def sample_with_replacement(df: DataFrame, n: int, key: Sequence[str], by: Sequence[str] = (), seed: int = 42) -> DataFrame:
    """``n`` independent draws from every ``by`` group: the rows drawn, with ``draws`` counting how often.

    Each row is first drawn a Poisson number of times at a rate that gives a little
    more than n draws in all; exactly n of them are then kept as in a sample without
    replacement. That leaves every sequence of n draws equally likely.
    """
    if n <= 0:
        return df.limit(0).withColumn("draws", F.lit(0).cast("long"))
    keys = [F.col(k) for k in key]
    rows = df.withColumn(_GROUP, _group(by))
    rates = rows.groupBy(_GROUP).agg(((n + 8 * n ** 0.5 + 16) / F.count("*")).alias("rate"))
    rates = saved(rates.withColumn("steps", poisson_steps(F.col("rate"))), "sample-rates")
    groups = rates.count()
    while True:
        times = poisson(F.col("rate"), F.col("steps"), seed, F.struct(*keys))
        # Stored, as several passes follow and each would draw all rows anew.
        drawn = saved(rows.join(rates, _GROUP).withColumn("_times", times).drop("rate", "steps").filter("_times > 0"), "drawn-rows")
        copies = F.explode(F.sequence(F.lit(1), F.col("_times"))).alias("_copy")
        copy = drawn.select(_GROUP, *keys, copies).select(_GROUP, _draw(seed, [*keys, F.col("_copy")]).alias(_DRAW))
        cuts = nth_smallest(copy, n)
        if cuts.count() == groups:
            break
        seed += 1  # one group was drawn fewer than n times, which hardly ever happens
    kept = F.filter(F.sequence(F.lit(1), F.col("_times")), lambda i: _draw(seed, [*keys, i]) <= F.col("cut"))
    return (drawn.join(cuts, _GROUP).withColumn("draws", F.size(kept).cast("long")).filter("draws > 0")
            .select(*df.columns, "draws"))


def balanced_sample(df: DataFrame, label: str, key: Sequence[str], seed: int = 42) -> DataFrame:
    """As many draws from every label: the mean number of rows a label, rounded down.

    Labels with enough rows are thinned; the rows of rarer ones may be drawn
    several times. Adds ``draws``. The rows are stored first, so that the passes
    over them don't repeat what made them.
    """
    df = saved(df, "labelled-rows")
    sizes = saved(df.groupBy(F.col(label).alias("_label")).agg(F.count("*").alias("_held")), "label-sizes")
    held, labels = sizes.agg(F.sum("_held"), F.count("*")).first()
    n = (held or 0) // max(labels, 1)
    sized = df.join(sizes, F.col(label).eqNullSafe(F.col("_label"))).drop("_label")
    frequent = sample_fixed(sized.filter(F.col("_held") >= n), n, key, [label], seed).withColumn("draws", F.lit(1).cast("long"))
    rare = sample_with_replacement(sized.filter(F.col("_held") < n), n, key, [label], seed)
    return frequent.unionByName(rare).select(*df.columns, "draws")
