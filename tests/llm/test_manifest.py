"""The corpus manifest against a plain loop over all nodes."""

from hashlib import sha256

import pytest

from strata.llm.manifest import FIELDS, audit

SCHEMA = "doc_id long, source string, lang string, n_chars int, text string, found string, place int, witness string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf_of(fields):
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def grow(nodes):
    """Root of a list of nodes, and for every node the siblings on either side at each level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in members[i]:
                    paths[leaf].append(("".join(nodes[run.start:i]), "".join(nodes[i + 1:run.stop])))
        members = [[leaf for i in run for leaf in members[i]] for run in runs]
        nodes = [digest(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    parts = {}
    for r in rows:
        parts.setdefault(r[2], []).append(r)
    parts = {p: sorted(rs, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r[:5])))
             for p, rs in sorted(parts.items(), key=lambda x: (x[0] is not None, (x[0] or "").encode()))}
    trees = {p: grow([leaf_of(r[:5]) for r in rs]) for p, rs in parts.items()}
    root, above = grow([t[0] for t in trees.values()])
    out = []
    for (p, rs), upper in zip(parts.items(), above):
        for r, path in zip(rs, trees[p][1]):
            steps = [*path, *upper]
            folded = leaf_of([*r[:4], r[5]])
            for before, after in steps:
                folded = digest(before, folded, after)
            out.append((r[0], leaf_of(r[:5]), trees[p][0], root, digest(*(b + a for b, a in steps)), folded, folded == root))
    return out


@pytest.mark.parametrize("sizes", [[1], [8], [9, 1, 64], [513, 7, 0, 4097, 512, 65, 1, 1, 1, 2]])
def test_equals_plain_loop(spark, sizes):
    langs = [None, "", "de", "en", "fr", "é", "z", "Z", "=", "long name"]
    rows = [(100 * i + p, None if i % 5 == 0 else f"s{i % 3}", langs[p], None if i % 7 == 0 else i, None if i % 11 == 0 else f"Text é {i}",
             None if i % 11 == 0 else f"Text é {i}" if i % 3 else "altered", 1, "clash") for p, n in enumerate(sizes) for i in range(n)]
    rows += [rows[0], (None, None, None, None, None, None, None, None), (None, "a", "de", 3, "", "", 0, "")] if len(sizes) > 1 else []
    got = audit(spark.createDataFrame(rows, SCHEMA)).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1])
    assert sorted(map(tuple, got), key=key) == sorted(expected(rows), key=key)


def test_empty_table(spark):
    assert audit(spark.createDataFrame([], SCHEMA)).collect() == []
    assert FIELDS == ["doc_id", "source", "lang", "n_chars", "text"]
