"""Merkle manifest of a corpus: one root digest vouches for every document, and each document has its own proof.

Documents are the leaves. Per part of the corpus, eight consecutive nodes at a
time become one parent until a single subroot is left; the subroots grow into
the root in the same way. A document's witness holds, level by level, the
digests on either side of its ancestor, which is all it takes to recompute the
root from the document alone.

Nodes are appended in order, and a node's witness grows each time the run around
it is complete. Spark does this for blocks of 512 nodes in parallel; the blocks'
roots are then appended to the next tree in the same way, and their witnesses
extend those of the nodes below.
"""

from __future__ import annotations

from hashlib import sha256

import pyarrow as pa

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.common import stored
from strata.operators.windows import ordered_index

RUN = 8
BLOCK_LEVELS = 3
BLOCK = RUN ** BLOCK_LEVELS
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
WITNESS = "witness array<struct<before:string,after:string>>"
WITNESS_TYPE = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))


def leaf_digest(fields: list[Column]) -> Column:
    """SHA-256 over the fields, each as its length in bytes, a colon and its value, or '-' for a null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that follows from a leaf and its witness."""
    return F.aggregate(witness, leaf, lambda d, s: F.sha2(F.concat(s["before"], d, s["after"]), 256))


def proof_digest(witness: Column) -> Column:
    """A digest of all siblings in a witness, from the leaf's level up."""
    return F.sha2(F.array_join(F.transform(witness, lambda s: F.concat(s["before"], s["after"])), ""), 256)


class OpenTree:
    """A tree under construction: per level, the nodes whose run isn't complete, with the witnesses below them."""

    def __init__(self, levels: int):
        self.levels = levels
        self.open: list[list[tuple[str, list]]] = [[] for _ in range(levels + 1)]

    def append(self, digest: str) -> list[tuple[str, str]]:
        """Add a leaf; the returned witness grows as later siblings arrive."""
        witness: list[tuple[str, str]] = []
        self._place(0, digest, [witness])
        return witness

    def _place(self, level: int, digest: str, below: list) -> None:
        self.open[level].append((digest, below))
        if level < self.levels and len(self.open[level]) == RUN:
            self._complete(level)

    def _complete(self, level: int) -> None:
        run, self.open[level] = self.open[level], []
        digests = [d for d, _ in run]
        for i, (_, below) in enumerate(run):
            step = ("".join(digests[:i]), "".join(digests[i + 1:]))
            for witness in below:
                witness.append(step)
        self._place(level + 1, sha256("".join(digests).encode()).hexdigest(), [w for _, below in run for w in below])

    def close(self) -> str:
        """Complete the last, shorter runs and return the root."""
        for level in range(self.levels):
            if self.open[level]:
                self._complete(level)
        return self.open[self.levels][0][0]


def _grown(nodes: pa.Table) -> tuple[str, list]:
    """Root and witnesses of one block of nodes in order.

    A first block that isn't full is its part's only one, so it stops growing
    as soon as one node is left; others grow to the full height of a block.
    """
    levels = BLOCK_LEVELS
    if nodes["place"][0].as_py() == 0:
        levels = next(h for h in range(BLOCK_LEVELS + 1) if RUN ** h >= len(nodes))
    tree = OpenTree(levels)
    witnesses = [tree.append(d) for d in nodes["digest"].to_pylist()]
    return tree.close(), witnesses


def _block() -> Column:
    return F.floor(F.col("place") / BLOCK).cast("long")


def _roots(nodes: DataFrame) -> DataFrame:
    def root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        return pa.table({"part": rows["part"][:1], "place": pa.array([rows["place"][0].as_py() // BLOCK], pa.int64()),
                         "digest": [_grown(rows)[0]]})
    return nodes.select("part", "place", "digest").groupBy("part", _block()).applyInArrow(root, "part string, place long, digest string")


def _levels(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those blocks and so on, up to one node for each part."""
    rounds = [nodes]
    while len(rounds) == 1 or not rounds[-1].filter("place > 0").isEmpty():
        rounds.append(stored(_roots(rounds[-1]), "manifest-roots"))
    return rounds


def _witnessed(rounds: list[DataFrame], above: DataFrame) -> DataFrame:
    """Add to the first round's nodes their witness and ``top``, given both for each part's single last node."""
    def extend(rows: pa.Table, parents: pa.Table) -> pa.Table:
        rows = rows.sort_by("place")
        further = [(s["before"], s["after"]) for s in parents["witness"][0].as_py()]
        full = [[*own, *further] for own in _grown(rows)[1]]
        flat = [s for steps in full for s in steps]
        ends = [0]
        for steps in full:
            ends.append(ends[-1] + len(steps))
        steps = pa.StructArray.from_arrays([pa.array([s[i] for s in flat], pa.string()) for i in (0, 1)], ["before", "after"])
        return (rows.append_column("witness", pa.ListArray.from_arrays(pa.array(ends, pa.int32()), steps))
                .append_column("top", pa.array([parents["top"][0].as_py()] * len(rows), pa.string())))

    for nodes in reversed(rounds[:-1]):
        shape = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in nodes.schema)
        above = (nodes.groupBy("part", _block()).cogroup(above.select("part", "place", "witness", "top").groupBy("part", "place"))
                 .applyInArrow(extend, f"{shape}, {WITNESS}, top string"))
    return above


def with_witnesses(leaves: DataFrame, part: str = "lang", key: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """Add ``subroot``, ``root`` and ``witness`` to rows that carry their leaf digest.

    Leaves ascend by ``key`` within their part, rows without a key first; equal
    keys are ordered by digest, and repeated rows are leaves of their own. Parts
    ascend by the bytes of their name, the null part first. Columns of the three
    names are replaced, all others kept. An empty frame gives an empty one.
    """
    added = {"subroot", "root", "witness"}
    kept = [c for c in leaves.columns if c.lower() not in added]
    # A sign in front of the name tells an empty name from none.
    name = F.coalesce(F.concat(F.lit("="), F.col(f"`{part}`").cast("string")), F.lit(""))
    rows = stored(leaves.select(F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), name.alias("part"),
                                F.col(f"`{key}`").alias("key"), F.col(f"`{digest}`").alias("digest")), "manifest-leaves")
    lower = _levels(stored(ordered_index(rows, ["part"], ["key", "digest"], "place").drop("key"), "manifest-places"))
    tops = stored(ordered_index(lower[-1].select(F.col("part").alias("of"), "digest"), [], ["of"], "place")
                  .withColumn("part", F.lit("")), "manifest-subroots")
    upper = _levels(tops)
    start = upper[-1].select("part", "place", F.array().cast(WITNESS.split(" ", 1)[1]).alias("witness"), F.col("digest").alias("top"))
    subroots = stored(_witnessed(upper, start), "manifest-tops")
    above = subroots.select(F.col("of").alias("part"), F.lit(0).cast("long").alias("place"), "witness", F.concat("digest", "top").alias("top"))
    whole = _witnessed(lower, above)
    return whole.select("row.*", F.substring("top", 1, 64).alias("subroot"), F.substring("top", 65, 64).alias("root"), "witness")


def audit(docs: DataFrame, found: str = "found") -> DataFrame:
    """Build the manifest over ``docs`` and check against it the texts met later, in column ``found``.

    Returns doc_id, leaf, subroot, root, proof_sha256, the root folded from the
    document as found, and ``verified``: whether that is still the manifest's.
    """
    leaf = leaf_digest([F.col(c) for c in FIELDS])
    later = leaf_digest([F.col(c) for c in FIELDS if c != "text"] + [F.col(found)])
    leaves = docs.select("doc_id", "lang", leaf.alias("leaf"), F.when(~F.col(found).eqNullSafe(F.col("text")), later).alias("later"))
    whole = with_witnesses(leaves)
    return whole.select("doc_id", "leaf", "subroot", "root", proof_digest(F.col("witness")).alias("proof_sha256"),
                        folded(F.coalesce("later", "leaf"), F.col("witness")).alias("folded_root")).withColumn(
                            "verified", F.col("folded_root") == F.col("root"))
