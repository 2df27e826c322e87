"""Text quality rules whose cutoffs come with a proven bound on false rejection.

Each rule measures one kind of junk as a share between 0 and 1 and rejects
texts at or above a cutoff. Cutoffs are chosen per stratum on labelled
documents: a cutoff is allowed only if the exact binomial test shows, at a
confidence corrected for all strata and rules, that it rejects no more than
its part of the permitted share of good documents. As the tail probability
grows with every further good document rejected, all cutoffs from the most
lenient down to the last allowed one pass, so testing them in that order needs
no further correction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.common import SPACE, WORD, stored, text_or_empty
from strata.operators.relational import with_computed_once
from strata.sources.tables import read_table

MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines"]
#: Shares in which junk stands out: numerator and denominator.
RULES = {"symbols": ("n_symbols", "word_chars"), "repeats": ("n_repeat_words", "n_words"),
         "capitals": ("n_capitals", "word_chars"), "lines": ("n_dup_lines", "n_lines")}
STEPS = 200


def _chars_of(text: Column, chars: str) -> Column:
    """How many characters of the text belong to the class ``chars``."""
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, f"[{chars}]+", ""))).cast("long")


def measure(docs: DataFrame, keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the counts in MEASURES for every whole text; a null text has no words.

    n_repeat_words counts words inside any three-word window that occurs twice
    or more in the text; the windows are compared by 64-bit hash.
    """
    carried = F.struct(*[F.col(f"`{c}`") for c in keep]).alias("_row")
    df = docs.select(carried, text_or_empty().alias("_text"))
    words = F.filter(F.split("_text", SPACE), lambda w: w != "")
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(WORD))
    df = with_computed_once(df, {"_words": words, "_lines": lines}).select(
        "_row", "_words", F.size("_words").cast("long").alias("n_words"),
        F.char_length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        _chars_of(F.col("_text"), "#*$%&|<>").alias("n_symbols"), _chars_of(F.col("_text"), "A-Z").alias("n_capitals"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"))
    rest = [c for c in df.columns if c != "_words"]
    window = F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    df = with_computed_once(df, {"_windows": F.slice(window, 1, F.greatest(F.size("_words") - 2, F.lit(0)))})
    # Only texts with an equal pair of windows pay for sorting them with their places.
    df = with_computed_once(df.select(*rest, "_windows"), {"_sorted": F.when(
        F.size(F.array_distinct("_windows")) < F.size("_windows"),
        F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))})
    twice = F.filter("_sorted", lambda e, k: (F.get("_sorted", k + 1)["h"] == e["h"])
                     | ((k > 0) & (F.get("_sorted", k - 1)["h"] == e["h"])))
    places = F.sort_array(F.transform(twice, lambda e: e["i"].cast("long")))
    covered = F.aggregate(
        places, F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, i: F.struct((a["n"] + i + 3 - F.greatest(i, a["end"])).alias("n"), (i + 3).alias("end")),
        lambda a: a["n"])
    return df.select("_row.*", *[F.coalesce(covered, F.lit(0).cast("long")).alias(c) if c == "n_repeat_words" else F.col(c)
                                 for c in MEASURES])


def base_failed() -> Column:
    """Too short, or more than half of the words repeat."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def _log_factorial(n: Column) -> Column:
    x = F.greatest(n, F.lit(1)).cast("double")
    series = (x * F.log(x) - x + F.log(x * 6.283185307179586) / 2 + 1 / (12 * x) - 1 / (360 * x * x * x)
              + 1 / (1260 * x * x * x * x * x))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")).cast("double"))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X ~ Binomial(n, p) where k < n p; 1 from the mean on.

    Sums the terms from k downwards; below the mean they shrink so fast that
    those beyond forty standard deviations add nothing a double can hold.
    """
    at_k = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                 + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    reach = F.least(k, F.ceil(40 * F.sqrt(n * p)) + 40).cast("int")
    below = F.aggregate(
        F.sequence(F.lit(0), reach), F.struct(F.lit(1.0).alias("term"), F.lit(0.0).alias("sum")),
        lambda a, j: F.struct((a["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term"),
                              (a["sum"] + a["term"]).alias("sum")), lambda a: a["sum"])
    return F.when(k < n * p, at_k * below).otherwise(F.lit(1.0))


def _level(rule: str) -> Column:
    part, whole = RULES[rule]
    return F.floor(F.coalesce(F.try_divide(F.col(part) * STEPS, F.col(whole)), F.lit(0.0))).cast("int")


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum: str = "lang", risk: float = 0.05,
                error: float = 0.05, cost: float = 10.0) -> DataFrame:
    """Cutoff level of every rule for each stratum: (stratum, one column per rule, null for no cutoff).

    With probability 1 - ``error``, no stratum loses more than ``risk`` of its
    good documents to all rules together. Among allowed cutoffs a rule takes the
    one that rejects the largest share of bad documents less ``cost`` times the
    share of good ones, the most lenient on ties. A stratum with too few labels
    to prove anything gets no cutoff. Repeated labels count once, the worse one.
    """
    marks = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("good"))
    rule = F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), _level(r).alias("level")) for r in RULES]))
    counts = (measured.select("doc_id", F.coalesce(stratum, F.lit("")).alias("stratum"), rule.alias("r")).join(marks, "doc_id")
              .groupBy("stratum", "r.rule", "r.level").agg(F.sum("good").alias("good"), F.sum(1 - F.col("good")).alias("bad")))
    # From here on there are strata x rules x levels rows at most.
    group = Window.partitionBy("stratum", "rule")
    above = group.orderBy(F.desc("level"))
    tests = stored(counts, "quality-levels").select(
        "stratum", "rule", "level", *[f(c).over(w).alias(n) for c, w, n, f in (
            ("good", above, "k", F.sum), ("bad", above, "hit", F.sum), ("good", group, "n", F.sum), ("bad", group, "junk", F.sum))])
    strata = tests.select(F.count_distinct("stratum").alias("strata"))
    allowed = binomial_tail(F.col("k"), F.col("n"), risk / len(RULES)) <= error / (F.col("strata") * len(RULES))
    gain = F.try_divide("hit", "junk") - cost * F.try_divide("k", "n")
    best = (tests.join(F.broadcast(strata)).filter(allowed & (gain > 0)).groupBy("stratum", "rule")
            .agg(F.max_by("level", F.struct(gain, "level")).alias("cutoff")))
    return stored(best.groupBy("stratum").pivot("rule", list(RULES)).agg(F.first("cutoff")), "quality-cutoffs")


def judged(measured: DataFrame, cutoffs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Add ``base_failed`` and ``kept``: passed the base rules and every cutoff of its stratum."""
    over = F.lit(False)
    for r in RULES:
        over = over | F.coalesce(_level(r) >= F.col(f"_cut.{r}"), F.lit(False))
    cuts = cutoffs.select(F.col("stratum").alias("_stratum"), F.struct(*RULES).alias("_cut"))
    return (measured.join(cuts, F.coalesce(F.col(stratum), F.lit("")) == F.col("_stratum"), "left")
            .withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~over)
            .drop("_stratum", "_cut"))


def filter_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns; cutoffs are fitted on those labelled."""
    cutoffs = fit_cutoffs(measure(docs, ["doc_id", "lang"]), labels)
    # Measures replace input columns of the same name, so the row travels whole beside them.
    row = docs.select(F.struct("*").alias("_whole"), "text", "lang")
    return judged(measure(row, ["_whole", "lang"]), cutoffs).filter("kept").select("_whole.*")


def document_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures and verdict for all documents."""
    docs = read_table(spark, data_dir, "documents", "doc_id", "text", "lang")
    measured = stored(measure(docs, ["doc_id", "lang"]), "quality-measures")
    cutoffs = fit_cutoffs(measured, read_table(spark, data_dir, "labels", "doc_id", "quality"))
    return judged(measured, cutoffs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
