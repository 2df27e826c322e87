"""Personal data in texts: format rules, and identifiers known only by the company they keep.

Four formats are matched directly: e-mail and IPv4 addresses, card numbers and
telephone numbers. Those matches are the seeds of a bootstrapped search. The
words in front of a seed form a pattern; a pattern is as trustworthy as the
share of its instances that are identifiers, an instance as trustworthy as the
first trusted pattern it was seen in. Spark scores this graph in a few rounds,
and patterns that end up trusted mark identifiers that no format rule knows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.arrays import let, part_of, running, text_blocks
from strata.llm.common import stored, text_or_empty
from strata.operators.relational import with_computed_once
from strata.sources.tables import read_table

# Possessive forms of the plain patterns: they match the same text, but scan long runs once and never recurse.
_LOCAL = "A-Za-z0-9._%+-"
FORMATS = {
    "email": rf"(?:\G|(?<![{_LOCAL}]))[{_LOCAL}]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: A text without a match of these holds nothing of the kind.
_HINTS = {"email": "@", "phone": "+"}
KINDS = [*FORMATS, "id"]
SPAN = "array<struct<kind:string,start:bigint,end:bigint>>"
#: Every card number and IP address holds a match of this.
_DIGIT_HINT = r"[0-9][\x20-]?[0-9]|[0-9][.]"
#: Words with a digit or an at sign: what an identifier may look like.
_TOKEN = r"(?<![^\x20\x09-\x0D])[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+"


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda p: F.coalesce(p.try_cast("int") <= 255, F.lit(False)))
    if kind == "card":
        return F.char_length(_digits(match)).between(13, 19) & F.call_function("luhn_check", _digits(match))
    if kind == "phone":
        return F.char_length(_digits(match)).between(9, 15)
    return F.lit(True)


def _placed(matches: Column, gaps: Column, wanted, made, schema: str) -> Column:
    """Matches with their places, from the texts between them: made(match, gap before, start, end) of those wanted."""
    steps = F.zip_with(matches, F.slice(gaps, 1, F.size(matches)), lambda m, g: F.struct(
        m.alias("m"), g.alias("g"), F.char_length(m).cast("long").alias("long"), (F.char_length(g) + F.char_length(m)).cast("long").alias("step")))

    def placed(steps: Column) -> Column:
        ends = running(F.transform(steps, lambda x: x["step"]), lambda a, b: a + b)
        found = F.filter(F.zip_with(steps, ends, lambda x, e: F.struct(x.alias("x"), e.alias("end"))), lambda f: wanted(f["x"]["m"]))
        return F.transform(found, lambda f: made(f["x"]["m"], f["x"]["g"], f["end"] - f["x"]["long"], f["end"]))
    return let(steps, placed).cast(schema)


def _with_seeds(tokens: Column, spans: Column) -> Column:
    """Add ``seed`` to every token: whether a format span overlaps it.

    Tokens are looked up at their end among the starts of the spans before it: one
    of those overlaps if the furthest of them ends behind the token's start.
    """
    none = F.lit(None).cast("struct<pattern:string,token:string,start:bigint,end:bigint>")
    marks = F.sort_array(F.concat(
        F.transform(tokens, lambda t: F.struct(t["end"].alias("at"), F.lit(0).alias("span"), F.lit(0).cast("long").alias("reach"), t.alias("t"))),
        F.transform(spans, lambda s: F.struct(s["start"].alias("at"), F.lit(1).alias("span"), s["end"].alias("reach"), none.alias("t")))))
    seeded = lambda m: F.transform(
        F.filter(F.zip_with(m, running(F.transform(m, lambda x: x["reach"]), F.greatest), lambda x, r: F.struct(x["t"].alias("t"), r.alias("reach"))),
                 lambda x: x["t"].isNotNull()),
        lambda x: F.struct(*[x["t"][c].alias(c) for c in ("pattern", "token", "start", "end")], (x["reach"] > x["t"]["start"]).alias("seed")))
    return let(marks, seeded)


def with_format_spans(df: DataFrame, text: str, out: str) -> DataFrame:
    """Add array ``out`` of (kind, start, end) for every format match; code points, end exclusive, by kind and start."""
    found = {}
    for kind, pattern in FORMATS.items():
        has = F.contains(text, F.lit(_HINTS[kind])) if kind in _HINTS else F.col("_digit")
        found[f"_{kind}"] = F.when(has, F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    df = with_computed_once(df.withColumn("_digit", F.col(text).rlike(_DIGIT_HINT)), found)
    spans = [F.when(F.size(f"_{kind}") > 0, _placed(
        F.col(f"_{kind}"), F.split(text, pattern, -1), lambda m, k=kind: _valid(k, m),
        lambda m, g, start, end, k=kind: F.struct(F.lit(k).alias("kind"), start.alias("start"), end.alias("end")), SPAN))
        .otherwise(F.array().cast(SPAN)) for kind, pattern in FORMATS.items()]
    return with_computed_once(df, {out: F.concat(*spans)}).drop("_digit", *found)


def _row_key(text: str) -> Column:
    """Tells rows apart by id and text; repeated rows share it, which does no harm as their spans are equal."""
    return F.struct(F.coalesce("doc_id", F.lit(-1)).alias("id"), F.xxhash64(text, F.char_length(text)).alias("hash"))


def find_spans(docs: DataFrame, rounds: int = 3, trust: float = 0.8, support: int = 5) -> DataFrame:
    """(key, doc_id, base, added) for every row of ``docs``: format spans and those found by context.

    A pattern is the two words in front of a token. It marks identifiers when its
    score reaches ``trust`` and at least ``support`` different seeds stand behind
    it. Only such a pattern vouches for its other tokens, and a token keeps the
    score it got first, so no pattern is judged by what it said itself, be it
    directly or through others. Null texts count as empty.
    """
    rows = docs.select("doc_id", text_or_empty().alias("text"))
    rows = with_format_spans(rows, "text", "base")
    tokens = F.when(F.col("text").rlike("[0-9@]"), F.regexp_extract_all("text", F.lit(_TOKEN), F.lit(0)))
    rows = with_computed_once(rows, {"_tokens": tokens})
    before = lambda gap: F.lower(F.regexp_extract(F.right(gap, F.lit(60)), r"([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+([^\x20\x09-\x0D]+)[\x20\x09-\x0D]+$", 0))
    seen = _placed(F.col("_tokens"), F.split("text", _TOKEN, -1), lambda m: F.char_length(m) >= 6,
                   lambda m, g, start, end: F.struct(before(g).alias("pattern"), m.alias("token"), start.alias("start"), end.alias("end")),
                   "array<struct<pattern:string,token:string,start:bigint,end:bigint>>")
    rows = with_computed_once(rows, {"seen": F.when(F.size("_tokens") > 0, seen)})
    known = F.when(F.size("seen") > 0, _with_seeds(F.filter("seen", lambda t: t["pattern"] != ""), F.col("base")))
    found = stored(rows.select(_row_key("text").alias("key"), "doc_id", "base", known.alias("seen")), "personal-data")
    uses = found.select("key", F.explode("seen").alias("t")).select("key", "t.*")
    edges = stored(uses.groupBy("pattern", "token").agg(F.max(F.col("seed").cast("double")).alias("seed")), "context-edges")
    trusted_in = lambda scored: scored.groupBy("pattern").agg(
        F.avg(F.greatest("seed", "vouched")).alias("trust"), F.sum("seed").alias("seeds")).filter(
        (F.col("trust") >= trust) & (F.col("seeds") >= support)).select("pattern", "trust")
    scored = edges.withColumn("vouched", F.lit(0.0))
    for _ in range(rounds):
        instances = scored.filter("vouched = 0").join(trusted_in(scored), "pattern").groupBy("token").agg(F.max("trust").alias("best"))
        scored = stored(scored.join(instances, "token", "left").withColumn(
            "vouched", F.greatest("vouched", F.coalesce("best", F.lit(0.0)))).drop("best"), "context-scores")
    trusted = stored(trusted_in(scored).select("pattern"), "trusted-contexts")
    new = uses.filter(~F.col("seed")).join(trusted, "pattern").groupBy("key").agg(F.sort_array(F.collect_set(
        F.struct(F.lit("id").alias("kind"), "start", "end"))).alias("added"))
    return found.drop("seen").join(stored(new, "context-spans"), "key", "left").withColumn(
        "added", F.coalesce("added", F.array().cast(SPAN)))


def redact(docs: DataFrame) -> DataFrame:
    """``docs`` with every identifier in ``text`` replaced by its kind in brackets, such as [EMAIL].

    Overlapping spans become one, named for the first. Null texts stay null, and
    ``n_chars``, if there, follows the new text.
    """
    # Format spans are found again beside each text; only the few found by context are joined, so texts stay in place.
    added = find_spans(docs).filter(F.size("added") > 0).groupBy("key").agg(F.first("added").alias("_added"))
    own = {c: f"_own{i}" for i, c in enumerate(docs.columns)}  # away from the working columns' names
    row = (docs.select(*[F.col(f"`{c}`").alias(n) for c, n in own.items()], "doc_id", text_or_empty().alias("_text"))
           .withColumn("key", _row_key("_text")).drop("doc_id"))
    ordered = F.sort_array(F.transform("_spans", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))

    def cleaned(blocks: Column, spans: Column) -> Column:
        """Each span that starts behind all earlier ones gives the text since then and its kind."""
        reached = running(F.transform(spans, lambda s: s["end"]), F.greatest)
        parts = lambda ends: F.transform(spans, lambda s, i: let(F.coalesce(F.get(ends, i - 1), F.lit(0).cast("long")), lambda at: F.when(
            s["start"] >= at, F.concat(part_of(blocks, at, s["start"]), F.lit("["), F.upper(s["kind"]), F.lit("]")))))
        rest = lambda ends: F.array(part_of(blocks, F.get(ends, F.size(ends) - 1), F.char_length("_text").cast("long")))
        return let(reached, lambda ends: F.array_join(F.concat(parts(ends), rest(ends)), ""))
    spotted = with_format_spans(row, "_text", "_base").join(stored(added, "redactions"), "key", "left").withColumn(
        "_spans", F.concat("_base", F.coalesce("_added", F.array().cast(SPAN))))
    joined = with_computed_once(spotted, {
        "_clean": F.when(F.size("_spans") == 0, F.col(own["text"])).otherwise(
            let(text_blocks(F.col("_text")), lambda blocks: let(ordered, lambda spans: cleaned(blocks, spans))))})
    made = {"text": F.col("_clean"), "n_chars": F.char_length("_clean").cast("long")}
    return joined.select(*[made.get(c, F.col(own[c])).alias(c) for c in docs.columns])


def _written(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def document_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of all documents: counts by format, a digest of the format spans, and all spans.

    Spans read kind:start:end, comma-joined; those found by context have kind ``id`` and come last.
    """
    found = find_spans(read_table(spark, data_dir, "documents", "doc_id", "text"))
    kinds = F.transform("base", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in FORMATS]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("base")), 256).alias("base_sha256"),
                        _written(F.concat("base", "added")).alias("spans"))
