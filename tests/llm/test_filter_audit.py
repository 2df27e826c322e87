"""The filter audit against running all filters in all orders, row by row."""

import re
from collections import defaultdict
from itertools import permutations

from strata.llm.filter_audit import document_filter_audit

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def brute_force(docs, labels):
    """docs: (doc_id, source, text); labels: doc_id -> (quality, toxic)."""
    ids = defaultdict(list)
    for i, _, text in docs:
        if i is not None:
            ids[text or ""].append(i)
    fails, parts = [], defaultdict(list)
    for row, (i, source, text) in enumerate(docs):
        text = text or ""
        words = WORD.findall(text)
        fails.append({"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                      "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                      "E": any(i is None or j < i for j in ids[text])})
        parts[source or ""].append(row)
    out, removed_by = {}, defaultdict(int)
    for part, rows in parts.items():
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                lost = [r for r in left if fails[r][f]]
                left = [r for r in left if not fails[r][f]]
                label = lambda r, k: labels.get(docs[r][0], (0, 0))[k] == 1
                out[part, "".join(order), step] = (
                    len(left), len(lost), sum(fails[r][f] for r in rows) - len(lost),
                    sum(fails[r][f] and sum(fails[r].values()) == 1 for r in rows),
                    sum(label(r, 0) for r in lost), sum(label(r, 1) for r in lost))
                removed_by[part, f] += len(lost)
    return {k: (*v, removed_by[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def audited(spark, folder):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in document_filter_audit(spark, str(folder)).collect()}


def test_small_rows(spark, tmp_path):
    # Made-up texts: long and varied, repetitive, loud, with symbols, copied within and across parts, empty.
    varied = " ".join(f"word{i}" for i in range(250))
    texts = [varied, varied, varied + " $", "same " * 300, "LOUD " + varied[:50], "", None, varied.upper(), "a|b", varied, "é" * 5000]
    docs = [(i, [None, "", "a", "b"][i % 4], t) for i, t in enumerate(texts)] + [(0, "a", varied), (None, "b", varied), (None, "b", "alone")]
    labels = {0: (1, 0), 1: (1, 1), 2: (0, 1), 3: (None, None), 9: (1, 0)}
    spark.createDataFrame([(*d, 5) for d in docs], "doc_id long, source string, text string, digest int").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, *m) for i, m in labels.items()], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert audited(spark, tmp_path) == brute_force(docs, labels)


def test_whole_table(spark, sf_dir):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "source", "text").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in spark.read.parquet(f"{sf_dir}/labels.parquet").collect()}
    assert audited(spark, sf_dir) == brute_force(docs, labels)


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, source string, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    assert audited(spark, tmp_path) == {}
