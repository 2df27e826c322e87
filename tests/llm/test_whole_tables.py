"""Results over all documents of a table against plain Python."""

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from strata.llm import mixing, near_duplicates, personal_data, quality_rules, sharding, token_counts, token_files

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows(small_dir):
    """(doc_id, text, source) of every document, null texts as empty ones."""
    table = pq.read_table(f"{small_dir}/documents.parquet", columns=["doc_id", "text", "source"]).to_pylist()
    return [(r["doc_id"], r["text"] or "", r["source"]) for r in table]


def test_shards(spark, small_dir, rows):
    got = sharding.document_shards(spark, small_dir).collect()
    assert {(r.doc_id, r.size, r.text_crc32, r.law) for r in got} == {
        (i, len(t.encode()) + 1, zlib.crc32(t.encode()), "rows") for i, t, _ in rows}
    sizes = Counter(r.shard for r in got)
    assert len(got) == len(rows) and sorted(sizes) == list(range(16)) and max(sizes.values()) - min(sizes.values()) <= 1


def test_token_files(spark, small_dir, rows):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    want, start = [], 0
    for i, text, _ in sorted(rows):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 2], "<u4")
        want.append((i, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    got = token_files.document_token_files(spark, small_dir).select("doc_id", "start", "n_tokens", "ids_crc32").collect()
    assert sorted(map(tuple, got)) == want


def test_quality_verdicts(spark, small_dir, rows):
    want = {}
    for i, text, _ in rows:
        words, lines = WORD.findall(text), [s for s in text.split("\n") if WORD.search(s)]
        seen = Counter(zip(words, words[1:], words[2:]))
        repeated = len({k + j for k in range(len(words) - 2) if seen[tuple(words[k:k + 3])] > 1 for j in range(3)})
        want[i] = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated,
                   len(words) < 50 or 100 * repeated > 50 * len(words))
    got = {r.doc_id: r for r in quality_rules.document_verdicts(spark, small_dir).collect()}
    assert {i: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for i, r in got.items()} == want
    assert not any(r.kept and r.base_failed for r in got.values())


def test_components(spark, small_dir, rows):
    smallest, sets = {i: i for i, _, _ in rows}, {}
    for i, text, _ in rows:
        words = [w.translate({c: c + 32 for c in range(65, 91)}) for w in WORD.findall(text)]
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    for a, b in combinations(sorted((i for i in sets if sets[i]), key=lambda i: len(sets[i])), 2):
        if smallest[a] != smallest[b] and 100 * len(sets[a]) >= 85 * len(sets[b]):
            both = len(sets[a] & sets[b])
            if 100 * both >= 85 * (len(sets[a]) + len(sets[b]) - both):
                one, other = sorted((smallest[a], smallest[b]))
                smallest = {i: one if s == other else s for i, s in smallest.items()}
    got = near_duplicates.document_components(spark, small_dir).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(sets[i]), s, s == i) for i, s in smallest.items()}


def test_source_targets(spark, small_dir, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(WORD.findall(text))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    left, want = 1.5 * sum(sizes.values()), {}
    while weights:
        share = {s: left * w / sum(weights.values()) for s, w in weights.items()}
        full = [s for s in share if share[s] > 2 * sizes[s]]
        want |= {s: 2 * sizes[s] for s in full} if full else share
        left -= sum(2 * sizes[s] for s in full)
        weights = {s: w for s, w in weights.items() if s not in want}
    sources = {i: s for i, _, s in rows}
    got = {sources[r.doc_id]: (r.source_size, r.target) for r in mixing.document_mix(spark, small_dir).collect()}
    assert {s: n for s, (n, _) in got.items()} == dict(sizes)
    assert {s: t for s, (_, t) in got.items()} == pytest.approx(want)


@pytest.mark.parametrize("query", [
    sharding.document_shards, token_files.document_token_files, token_counts.document_token_counts, personal_data.document_findings,
    near_duplicates.document_components, mixing.document_mix], ids=lambda q: q.__name__)
def test_no_documents_give_no_rows(spark, small_dir, tmp_path, query):
    spark.read.parquet(f"{small_dir}/documents.parquet").limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert query(spark, str(tmp_path)).collect() == []
