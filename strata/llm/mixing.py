"""Mix sources to target weights with exact word budgets.

Every document gets a hash-random key. Within its source, documents are
sorted by that key over many tasks, distributed prefix sums of their word
counts run along the order, and the source is cut where its budget ends. A
budget above the source's size repeats whole passes first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import SPACE, WORD, kept_columns, stored, text_or_empty, word_count
from strata.operators.windows import ordered_cumsum, ordered_index
from strata.sources.tables import read_table

WEIGHTS = (5, 2, 1)


def _source_key() -> Column:
    """Sorts like the source by code point with null last, and is never null itself."""
    return F.coalesce(F.concat(F.lit("0"), F.col("source")), F.lit("1"))


def source_targets(sizes: DataFrame, share: float = 1.5, weights: tuple = WEIGHTS, most: float = 2.0) -> DataFrame:
    """Add each source's ``target`` words to a table of (key, source_size).

    Sources in order weigh ``weights``, repeating, and share ``share`` times all
    words. A target stops at ``most`` times its source; what that leaves over is
    shared again by weight until no target is above.
    """
    place = F.col("place") % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place + 1).cast("int"))
    ranked = stored(ordered_index(sizes, [], ["key"], "place").select(
        "key", "source_size", weight.alias("weight")), "mix-sources")
    limit = F.col("source_size") * F.lit(most)
    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        # Sources whose share at this level passes their limit are held there; the rest shares again.
        held = limit <= F.col("weight") * F.lit(level)
        s = ranked.agg(F.count_if(held), F.sum(F.when(held, limit)), F.sum(F.when(~held, F.col("weight")))).first()
        if s[0] == capped or not s[2]:
            break
        capped, level = s[0], (total * share - (s[1] or 0.0)) / s[2]
    return ranked.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def mix_plan(docs: DataFrame, share: float = 1.5, seed: int = 0) -> DataFrame:
    """``docs`` with size, source_size, target, and ``taken``: words the mix takes, repeats counted.

    Sizes are word counts; a null text has none. A document is taken whole once
    or twice, in part where its source's budget ends, or not at all. Rows equal
    in id and size share a cut evenly. The same input gives the same mix.
    """
    # Columns named like the working or output columns are replaced.
    added = ["key", "draw", "size", "source_size", "target", "taken", "passes", "rest", "at", "part"]
    sized = docs.select(*[F.col(f"`{c}`") for c in kept_columns(docs, added)], _source_key().alias("key"),
                        F.xxhash64(F.lit(seed), "doc_id").alias("draw"), word_count(text_or_empty()).alias("size"))
    light = stored(sized.groupBy("key", "draw", F.coalesce("doc_id", F.lit(-1)).alias("id"), "size")
                   .agg(F.count(F.lit(1)).alias("copies")).withColumn("words", F.col("size") * F.col("copies")),
                   "mix-sizes")
    budgets = source_targets(light.groupBy("key").agg(F.sum("words").alias("source_size")), share)
    passes = F.when(F.col("source_size") > 0, F.floor(F.col("budget") / F.col("source_size"))).otherwise(F.lit(0))
    budgets = (budgets.withColumn("budget", F.round("target").cast("long")).withColumn("passes", passes)
               .withColumn("rest", F.col("budget") - F.col("passes") * F.col("source_size"))).drop("weight", "budget")
    budgets = stored(budgets, "mix-budgets")
    run = ordered_cumsum(light.filter("words > 0"), ["key"], ["draw", "id", "size"], "words", "end")
    before = F.col("end") - F.col("words")
    # The one group of rows in each source where the last, partial pass ends.
    cut = (run.join(budgets, "key").filter((before <= F.col("rest")) & (F.col("end") > F.col("rest")))
           .select("key", F.struct("draw", "id", "size").alias("at"),
                   F.floor((F.col("rest") - before) / F.col("copies")).alias("part")))
    ends = stored(budgets.join(cut, "key", "left"), "mix-cuts")
    here = F.struct("draw", F.coalesce("doc_id", F.lit(-1)).alias("id"), "size")
    last = (F.when(F.col("at").isNull(), F.lit(0)).when(here < F.col("at"), F.col("size"))
            .when(here == F.col("at"), F.col("part")).otherwise(F.lit(0)))
    return (sized.join(ends, "key")
            .withColumn("taken", (F.col("passes") * F.col("size") + last).cast("long"))
            .drop("key", "draw", "rest", "at", "part"))


def mix(docs: DataFrame, share: float = 1.5, seed: int = 0) -> DataFrame:
    """The mixed corpus: a row for each time a document is taken, cut after its last taken word.

    Has the columns of ``docs``; ``n_chars``, if there, follows the cut.
    """
    row = docs.select(F.struct("*").alias("_row"), "doc_id", "text", "source")
    plan = mix_plan(row, share, seed)
    rest = F.col("taken") - F.col("passes") * F.col("size")
    all_words = F.lit(-1).cast("long")
    whole = F.array_repeat(all_words, F.when(F.col("size") > 0, F.col("passes")).otherwise(0).cast("int"))
    part = F.when(rest == F.col("size"), F.array(all_words)).otherwise(F.array(rest))
    takes = F.when((F.col("size") > 0) & (rest > 0), F.concat(whole, part)).otherwise(whole)
    rows = plan.withColumn("taken", F.explode(takes))
    # The pattern differs from row to row; only cut rows evaluate it.
    pattern = F.concat(F.lit(rf"^(?:{SPACE[:-1]}*+{WORD}+){{"), F.col("taken"), F.lit("}+"))
    head = F.call_function("regexp_extract", F.col("text"), pattern, F.lit(0))
    text = F.when(F.col("taken") < 0, F.col("text")).otherwise(head)
    made = {"text": text, "n_chars": F.char_length(text).cast("long")}
    return rows.select(*[made.get(c, F.col(f"_row.`{c}`")).alias(c) for c in docs.columns])


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with the words that a 150 % mix of their sources takes from each."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "source")
    return mix_plan(docs).select("doc_id", "size", "source_size", "target", "taken")
