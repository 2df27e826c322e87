"""Near-duplicate documents: MinHash signatures, a multi-index Hamming join, and exact confirmation.

A signature holds MinHash values of 8 bits in chunks of 7. Where a chunk of two
signatures differs in at most one place, the pair agrees in a key made of that
chunk with one place masked. The lower the similarity limit, the more chunks
there are: 10 at 85 percent, 15 at 80. So of pairs at the limit, whatever it
is, about 3 in a million share no key.

Documents that share keys form neighbourhoods. Inside one, sets of similar size
meet in blocks of bounded size, where a parity sketch rules out most pairs
exactly and the full shingle sets decide the rest. Pairs already connected are
skipped, so a block returns fewer links than it has documents. In a large
neighbourhood, all sets first meet a few drawn from it. Those that this connects
needn't meet each other again, only the sets it left out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.common import stored, text_or_empty
from strata.llm.graph import components
from strata.llm.shingles import mixed, shingle_sets, text_slices
from strata.operators.relational import top_n_per_group
from strata.sources.tables import read_table

PLACES = 7
#: Share of pairs at the similarity limit that may go without a common key.
MISSED = 3.5e-6
BLOCK_DOCS, BLOCK_SHINGLES = 1500, 1_000_000
#: Sets drawn from a neighbourhood of more than one block to connect most of it.
DRAWN = 8


def chunks_for(percent: int) -> int:
    """The fewest chunks with which no more than MISSED of the pairs at the limit differ twice or more in every chunk."""
    same = percent / 100
    apart = 1 - same ** PLACES - PLACES * (1 - same) * same ** (PLACES - 1)
    return math.ceil(math.log(MISSED) / math.log(apart)) if apart > MISSED else 1


@cache
def _hashing(places: int) -> tuple[np.ndarray, np.ndarray]:
    """Factors and shifts of as many hash functions."""
    rng = np.random.default_rng(7)
    factors = rng.integers(1, 1 << 31, (places, 1), dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    return factors, rng.integers(0, 1 << 32, (places, 1), dtype=np.uint32)


def signature(shingles: np.ndarray, chunks: int) -> np.ndarray:
    """The 8-bit MinHash values of a set of hashes."""
    factors, shifts = _hashing(chunks * PLACES)
    low = np.full(len(factors), np.iinfo(np.uint32).max, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for k in range(0, len(values), 4096):
        np.minimum(low, ((values[k:k + 4096] ^ shifts) * factors).min(axis=1), out=low)
    return (low * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8)


def _describe(chunks: int):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, texts in text_slices(batch.column(1).cast(pa.string())):
                sets = shingle_sets(texts)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(a, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array(np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array(np.array([mixed(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)),
                    pa.array([signature(s, chunks).tobytes() for s in sets], pa.binary())], ["doc_id", "n_shingles", "f1", "f2", "signature"])
    return describe


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All keys of each signature: a chunk without one of its places, and which chunk and place that was."""
    for batch in batches:
        if not len(batch):
            continue
        chunks = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint8).reshape(len(batch), -1, PLACES)
        nodes = batch.column(0)
        for c in range(chunks.shape[1]):
            for p in range(PLACES):
                key = np.full(len(nodes), c * PLACES + p, np.int64)
                for q in range(PLACES):
                    if q != p:
                        key = key << 8 | chunks[:, c, q]
                yield pa.RecordBatch.from_arrays([nodes, pa.array(key)], ["node", "key"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for a, texts in text_slices(batch.column(2).cast(pa.string())):
            sets = shingle_sets(texts)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(a, len(texts)), batch.column(1).slice(a, len(texts)), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "root", "size", "shingles"])


def linked(nodes: np.ndarray, left: np.ndarray, right: np.ndarray, sets: list[np.ndarray], percent: int,
           settled: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect whatever pairs of a left and a right set, at or above the similarity, connect.

    The ``settled`` sets are known to be connected with each other.

    The parity sketch has a bit for each bucket of hashes, set where an odd number
    of them fell. Two sketches differ in no more bits than the sets differ in
    members, so a pair with too many differing bits can't be similar enough.
    """
    sizes = np.array([len(s) for s in sets])
    bits = 1 << max(10, int(4 * sizes.max() - 1).bit_length())
    sketch = np.stack([np.packbits((np.bincount((s & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).astype(bool))
                       for s in sets]).view(np.uint64)
    group, out = np.arange(len(sets)), []
    if settled is not None:
        group[settled] = len(sets)
    right = np.flatnonzero(right)
    for i in np.flatnonzero(left):
        others = right[(group[right] != group[i]) & (nodes[right] != nodes[i])]
        apart = np.bitwise_count(sketch[others] ^ sketch[i]).sum(axis=1, dtype=np.int64)
        near = others[apart * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[i])]
        for j in near:
            if group[i] == group[j]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (sizes[i] + sizes[j] - both):
                out.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return out


def _confirm(percent: int):
    def confirm(table: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table["shingles"]]
        side = table["side"].to_numpy()
        pairs = linked(table["node"].to_numpy(), (side & 1) > 0, (side & 2) > 0, sets, percent, np.array(table["settled"]))
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})
    return confirm


def _n_parts(rows: Column) -> Column:
    """How many parts keep the chosen rows' sets within the bounds of a block."""
    return F.ceil(F.greatest(F.count_if(rows) / BLOCK_DOCS, F.sum(F.when(rows, F.col("size")).otherwise(0)) / BLOCK_SHINGLES)).cast("int")


def _met_by_drawn(inside: DataFrame, percent: int) -> DataFrame:
    """Links between each neighbourhood's sets and a few drawn from it, as components (node, color).

    ``inside`` has the number of ``parts`` in which a neighbourhood's sets meet them.
    """
    ids = inside.select("root", "node", "parts", F.xxhash64("node").alias("turn"))
    drawn = stored(top_n_per_group(ids, ["root"], ["turn", "node"], DRAWN).select("node"), "drawn")
    side = lambda n: [F.lit(n).alias("side"), F.lit(False).alias("settled")]
    asked = inside.join(drawn, "node", "left_semi").select(
        "root", "node", "shingles", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"), *side(1))
    others = inside.select("root", "node", "shingles", F.pmod(F.xxhash64("node"), "parts").cast("int").alias("part"), *side(2))
    links = asked.union(others).groupBy("root", "part").applyInArrow(_confirm(percent), "a long, b long")
    return components(links).withColumnRenamed("root", "color")


def _in_blocks(items: DataFrame, percent: int) -> DataFrame:
    """Deal (root, node, size, shingles, settled) into blocks where every pair that can be similar meets.

    Similar sets lie in the same band of sizes or in neighbouring ones. A large
    band is cut into parts, and each pair of parts makes a block, unless both
    hold settled sets, which are connected already. ``side`` is 1 for sets on a
    block's left, 2 on its right, 3 on both.
    """
    band = F.floor(F.log(F.col("size").cast("double")) / math.log(100 / (percent - 0.01))).cast("int")
    items = items.withColumn("band", band)
    # Parts are numbered with those of open sets first.
    parts = items.groupBy("root", "band").agg(_n_parts(~F.col("settled")).alias("open"), _n_parts(F.col("settled")).alias("closed"))
    parts = parts.select("root", "band", F.struct("open", (F.col("open") + F.col("closed")).alias("all")).alias("parts"))
    sized = stored(parts.join(parts.select("root", (F.col("band") - 1).alias("band"), F.col("parts").alias("upper")), ["root", "band"], "left")
                   .join(parts.select("root", (F.col("band") + 1).alias("band"), F.col("parts").alias("lower")), ["root", "band"], "left"), "size-bands")
    turn = F.xxhash64("node")
    part = F.when(F.col("settled"), F.col("parts.open") + F.pmod(turn, F.col("parts.all") - F.col("parts.open"))).otherwise(
        F.pmod(turn, F.col("parts.open"))).cast("int")
    placed = items.join(sized, ["root", "band"]).withColumn("part", part)

    def met(which: str) -> Column:
        """The parts of a band that a set has to meet: all, or the open ones if it is settled."""
        last = F.when(F.col("settled"), F.col(f"{which}.open")).otherwise(F.col(f"{which}.all"))
        return F.when(last > 0, F.sequence(F.lit(0), last - 1)).otherwise(F.array().cast("array<int>"))

    block = lambda level, i, j, side: F.struct(level.alias("level"), i.alias("i"), j.alias("j"), F.lit(side).alias("side"))
    part, own = F.col("part"), F.col("band") * 2
    inside = F.transform(met("parts"), lambda k: F.when(
        k == part, block(own, part, part, 3)).when(k > part, block(own, part, k, 1)).otherwise(block(own, k, part, 2)))
    above = F.transform(met("upper"), lambda k: block(own + 1, part, k, 1))
    below = F.transform(met("lower"), lambda k: block(own - 1, k, part, 2))
    return placed.select("root", "node", "shingles", "settled", F.explode(F.concat(inside, above, below)).alias("at")).select(
        "root", "at.*", "node", "shingles", "settled")


def _links(items: DataFrame, percent: int) -> DataFrame:
    """Links (a, b) that connect what the similar pairs of each neighbourhood in (root, node, size, shingles) connect."""
    large = stored(items.groupBy("root").agg(_n_parts(F.lit(True)).alias("parts")).filter("parts > 1"), "large-neighbourhoods")
    inside = items.join(large, "root")
    met = stored(_met_by_drawn(inside, percent), "met")
    sizes = inside.select("root", "node").join(met, "node").groupBy("root", "color").count()
    main = sizes.groupBy("root").agg(F.max_by("color", "count").alias("color"))
    settled = stored(met.join(main, "color", "left_semi").select("node", F.lit(True).alias("settled")), "settled")
    columns = ["root", "node", "size", "shingles"]
    marked = inside.join(settled, "node", "left").select(*columns, F.coalesce("settled", F.lit(False)).alias("settled"))
    small = items.join(large, "root", "left_anti").select(*columns, F.lit(False).alias("settled"))
    links = _in_blocks(marked.union(small), percent).groupBy("root", "level", "i", "j").applyInArrow(_confirm(percent), "a long, b long")
    return links.union(met.select("node", "color"))


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of ``docs``.

    Documents link when 100 x common shingles >= percent x all their shingles;
    component_id is the smallest id reachable over links, and that document is
    kept. Texts without words link with nothing. Rows sharing a doc_id count as
    one document. A row without doc_id is kept, outside all components.
    """
    described = stored(docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(
        _describe(chunks_for(percent)), "doc_id long, n_shingles long, f1 long, f2 long, signature binary"), "signatures")
    whole = ["n_shingles", "f1", "f2"]
    distinct = stored(described.filter("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(*whole).agg(
        F.min("doc_id").alias("node"), F.first("signature").alias("signature")), "distinct-sets")
    keys = distinct.select("node", "signature").mapInArrow(_keys, "node long, key long")
    shared = keys.groupBy("key").agg(F.min("node").alias("first"), F.max("node").alias("last")).filter("first < last")
    near = components(keys.join(shared.select("key", "first"), "key").select(
        F.col("node").alias("a"), F.col("first").alias("b")))
    items = docs.select("doc_id", text_or_empty().alias("text")).join(near, F.col("doc_id") == F.col("node")).select("node", "root", "text")
    items = stored(items.mapInArrow(_sets, "node long, root long, size long, shingles binary").filter("size > 0"), "sets")
    found = components(_links(items, percent))
    member = distinct.drop("signature").join(found, "node", "left").select(*whole, F.coalesce("root", "node").alias("component_id"))
    return (described.drop("signature").join(member, whole, "left")
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def deduplicate(docs: DataFrame, percent: int = 85) -> DataFrame:
    """``docs`` with one row of each component: that with the smallest id, or any if none has an id.

    Rows are told apart by a hash of id and text, so ids may repeat or be
    missing. Of rows equal in both, one stays. Texts without words all stay.
    """
    text = text_or_empty()
    key = F.xxhash64("doc_id", text, F.char_length(text))
    found = near_duplicates(docs.select(key.alias("doc_id"), text.alias("text")), percent).filter("n_shingles > 0")
    groups = found.groupBy(F.col("doc_id").alias("key")).agg(F.min("component_id").alias("group"), F.count(F.lit(1)).alias("rows"))
    rows = stored(groups.join(docs.select(key.alias("key"), "doc_id").distinct(), "key"), "copies")
    first = rows.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")).alias("first"))
    # Joined on group and key, so that a large group isn't one task's work.
    first = first.select("group", F.col("first.key").alias("key"), F.lit(True).alias("first"))
    judged = rows.join(first, ["group", "key"], "left").select("key", "rows", F.col("first").isNotNull().alias("kept"))
    gone = stored(judged.filter("NOT kept OR rows > 1").select("key", "kept"), "near-copies")
    repeated = docs.join(gone.filter("kept"), key == gone["key"], "left_semi")
    one = repeated.groupBy(key).agg(F.first(F.struct(*[F.col(f"`{c}`") for c in docs.columns])).alias("row")).select("row.*")
    return docs.join(gone, key == gone["key"], "left_anti").union(one)


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents", "doc_id", "text"))
