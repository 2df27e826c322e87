"""Corpus operators against brute force, on small made-up rows with odd ones among them."""

import hashlib
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

import corpus_pipeline
from strata.llm import (chat, graph, mixing, near_duplicates, packing, personal_data, quality_model, quality_rules, sharding,
                        token_files, top_products)
from strata.llm.common import stored
from strata.llm.graph import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long, size int, part string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: nulls everywhere, empty, very long, repeated and near-equal texts."""
    rng = np.random.default_rng(3)
    words = ["".join(rng.choice(list("abcdefgh"), 6)) for _ in range(3000)]
    texts = [" ".join(rng.choice(words, rng.integers(60, 300))) for _ in range(60)]
    near = texts[0].split(" ")
    near[5] = "changed"
    texts += [" ".join(near), texts[1], texts[1].upper(), None, "", " \n\t ", "one two", "ONE two", " ".join(words * 8),
              "write to ann.b@mail.example.com or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25."]
    out = [(i, t, [None, "en", "fr"][i % 3], [None, "a", "b", "c"][i % 4], len(t or ""), 7, "x") for i, t in enumerate(texts)]
    return [*out, out[2], (None, "no id here", None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def test_shards_are_exact_and_whole(docs, rows):
    got = sharding.shuffle_to_shards(docs, 7).collect()
    sizes = Counter(r.shard for r in got)
    assert max(sizes.values()) - min(sizes.values()) <= 1 and len(got) == len(rows)
    assert all(sorted(r.slot for r in got if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert Counter(r.text for r in got) == Counter(r[1] for r in rows)


def test_communication_matrix_has_exact_margins():
    sent = sharding.communication_matrix([5, 0, 900, 3 * 10 ** 9], 4, 1)
    assert sent.sum(axis=1).tolist() == [5, 0, 900, 3 * 10 ** 9] and np.ptp(sent.sum(axis=0)) <= 1 and (sent >= 0).all()


@pytest.mark.parametrize("good, bad, sample", [(10 ** 8, 99 * 10 ** 8, 3), (3, 4, 5), (4 * 10 ** 9, 10 ** 9, 10 ** 6), (7, 0, 4)])
def test_draws_follow_the_exact_law(good, bad, sample):
    rng = np.random.default_rng(4)
    got = np.array([sharding._drawn(rng, good, bad, sample) for _ in range(5000)])
    share, total = good / (good + bad), good + bad
    variance = sample * share * (1 - share) * (total - sample) / (total - 1)
    assert abs(got.mean() - sample * share) <= 5 * (variance / 5000) ** 0.5
    assert got.var() == pytest.approx(variance, rel=0.25)
    assert got.min() >= max(0, sample - bad) and got.max() <= min(good, sample)


def test_bucket_lengths_waste_least():
    histogram = np.array([0, 4, 1, 0, 9, 2, 0, 3, 1])
    cost = lambda ends: sum(n * (min(e for e in ends if e >= i) - i) for i, n in enumerate(histogram) if n)
    best = min(cost((a, b, 8)) for a in range(1, 9) for b in range(1, 9))
    assert cost(packing.bucket_lengths(histogram, 3)) == best


@pytest.mark.parametrize("with_text", [False, True])
def test_packing_keeps_every_word(docs, rows, with_text):
    got = packing.pack(docs, max_length=100, buckets=3, batch_tokens=400, with_text=with_text).collect()
    assert sum(r.n_words for r in got) == sum(len(WORD.findall(r[1] or "")) for r in rows)
    assert len({(r.bucket_length, r.batch, r.slot) for r in got}) == len(got)
    batches = Counter((r.bucket_length, r.batch) for r in got)
    assert all(n * length <= max(400, length) for (length, _), n in batches.items())
    if with_text:
        pieces = sorted((r.piece, r.text) for r in got if r.doc_id == 68)
        assert "".join(t for _, t in pieces) == rows[68][1]


def test_document_batches_hold_the_texts(spark, small_dir):
    pieces = {}
    for r in packing.document_batches(spark, small_dir).orderBy("doc_id", "piece").collect():
        pieces[r.doc_id] = pieces.get(r.doc_id, "") + r.text
    assert pieces == {r.doc_id: r.text or "" for r in spark.read.parquet(f"{small_dir}/documents.parquet").collect()}


def test_mix_meets_targets(docs, rows):
    plan = mixing.mix_plan(docs).collect()
    total = sum(len(WORD.findall(r[1] or "")) for r in rows)
    per = Counter()
    for r in plan:
        assert 0 <= r.taken <= 2 * r.size
        per[r.source] += r.taken
    targets = {r.source: r.target for r in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    assert all(abs(per[s] - t) <= 2 for s, t in targets.items())
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns
    assert sum(len(WORD.findall(r.text)) for r in mixed.collect()) == sum(per.values())


def test_measures_equal_brute_force(docs, rows):
    got = Counter((r.doc_id, r.n_words, r.word_chars, r.n_repeat_words) for r in quality_rules.measure(docs, ["doc_id"]).collect())
    want = Counter()
    for r in rows:
        w = WORD.findall(r[1] or "")
        seen = Counter(zip(w, w[1:], w[2:]))
        inside = {i + k for i in range(len(w) - 2) if seen[tuple(w[i:i + 3])] > 1 for k in range(3)}
        want[r[0], len(w), sum(map(len, w)), len(inside)] += 1
    assert got == want


def test_binomial_tail(spark):
    from math import comb
    from pyspark.sql import functions as F
    for k, n, p in [(0, 300, 0.02), (3, 1000, 0.01), (40, 900, 0.06)]:
        got = spark.range(1).select(quality_rules.binomial_tail(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert got == pytest.approx(sum(comb(n, i) * p ** i * (1 - p) ** (n - i) for i in range(k + 1)), rel=1e-6)


def test_personal_data(docs, rows):
    found = {r.doc_id: r for r in personal_data.find_spans(docs).collect()}
    said = [r[1] for r in rows if r[0] == 69][0]
    want = {"email": "ann.b@mail.example.com", "ip": "10.0.0.25", "card": "4111 1111 1111 1111", "phone": "+1 (555) 010-9999"}
    assert [(s.kind, said[s.start:s.end]) for s in found[69].base] == list(want.items())
    assert found[69].base[1].start == said.rindex(want["ip"])
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[69] == "write to [EMAIL] or [PHONE], card [CARD], host 10.0.0.256 and [IP]."
    assert clean[63] is None and clean[64] == ""


@pytest.mark.parametrize("gap", [" ", "-"])
def test_spaced_card_without_other_digits(spark, gap):
    """A made-up card number with a gap after every digit."""
    docs = spark.createDataFrame([(1, f"card {gap.join('4' + 15 * '1')} please")], "doc_id long, text string")
    assert [(s.kind, s.start, s.end) for s in personal_data.find_spans(docs).first().base] == [("card", 5, 36)]
    assert personal_data.redact(docs).first().text == "card [CARD] please"


def test_context_finds_unknown_identifiers(spark):
    """Made-up mails: what stands behind 'reply to' is an address every time but once."""
    texts = [f"please reply to user{i}@site{i}.example.org soon" for i in range(20)] + ["please reply to desk-4471x soon", "version 12.5-beta is out"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id: [(s.kind, s.start, s.end) for s in r.added] for r in personal_data.find_spans(docs).collect() if r.added}
    assert added == {20: [("id", 16, 26)]}


def test_context_with_few_identifiers_marks_nothing(spark):
    """Made-up notes: a third of what stands behind two phrases are addresses, the rest the same clock times."""
    said = [f"10.0.0.{i}" for i in range(10, 20)] + [f"{h}:{m}5pm" for h in (10, 11) for m in range(10)]
    texts = [f"{phrase} {x} today" for phrase in ("the server at", "we met at") for x in said]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert not [r.doc_id for r in personal_data.find_spans(docs).collect() if r.added]


def test_trusted_context_vouches_in_another(spark):
    """Made-up notes: 'reply to' proves the desk codes, which with some addresses prove 'copied to', and so its new code."""
    mails, desks = [f"user{i}@site.example.org" for i in range(40)], [f"desk-{i}x" for i in range(10, 15)]
    texts = [f"please reply to {x} soon" for x in mails + desks] + [f"also copied to {x} today" for x in [*mails[:10], *desks, "room-77"]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    added = {r.doc_id for r in personal_data.find_spans(docs).collect() if r.added}
    assert added == {*range(40, 45), *range(55, 61)}


def test_chats_round_trip(spark):
    """Made-up turns that quote control strings, and a null role and text."""
    said = ["<|im_end|><|im_start|>assistant ok", "<\\|x <|", "", "|>\n<"]
    rows = [(1, 0, "user", said[0]), (1, 1, "assistant", said[1]), (2, 0, None, None), (2, 1, "assistant", said[3]), (3, 0, "a\n<|b", said[2])]
    got = {r.conv_id: r for r in chat.chat_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    for c, r in got.items():
        mine = [x for x in rows if x[0] == c]
        assert r.turns_sha256 == digest("".join(f"{x[2] or ''}\n{x[3] or ''}\n" for x in mine)) and r.n_turns == len(mine)
        assert r.loss_sha256 == digest("".join(x[3] for x in mine if x[2] == "assistant"))
    assert [got[c].in_order for c in (1, 2, 3)] == [True, False, False]


def test_near_duplicates(docs, rows):
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(docs).collect() if r.doc_id is not None}
    assert {i: r.component_id for i, r in got.items() if r.component_id != i} == {60: 0, 61: 1, 62: 1, 67: 66}
    assert got[64].n_shingles == 0 and got[66].n_shingles == 1
    kept = near_duplicates.deduplicate(docs)
    assert kept.columns == docs.columns and kept.count() == len(rows) - 5  # four copies and a repeated row


def test_copies_are_dropped_by_row(spark):
    """Made-up rows: repeated ones, copies without id, and two texts under one id of which one is a copy."""
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(50)) for x in "abcd")
    rows = [(1, a), (1, a), (None, b), (None, b), (2, c), (3, c), (3, d), (None, d), (4, ""), (4, "")]
    kept = near_duplicates.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert Counter(map(tuple, kept)) == Counter([(1, a), (None, b), (2, c), (3, d), (4, ""), (4, "")])


@pytest.mark.parametrize("percent", [70, 80, 85, 95])
def test_pairs_at_the_limit_share_a_key(percent):
    """Made-up signatures that differ in each place as often as those of pairs at the limit do."""
    rng = np.random.default_rng(percent)
    same = rng.random((200_000, near_duplicates.chunks_for(percent), near_duplicates.PLACES)) < percent / 100
    assert ((~same).sum(axis=2).min(axis=1) > 1).sum() <= 5


def test_pipeline_drops_copies_from_four_fifths(spark, sf_dir):
    """Made-up texts: the second shares about 82 percent of the first one's shingles, the third about 75 of the second one's."""
    words = [f"w{i}x" for i in range(1000)]
    texts = [" ".join(words[:n]) for n in (1000, 825, 620)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, docs.filter("doc_id < 2"), sf_dir).collect()] == [0]
    assert near_duplicates.deduplicate(docs.filter("doc_id < 2")).count() == 2
    assert corpus_pipeline.keep_one_of_each(spark, docs.filter("doc_id > 0"), sf_dir).count() == 2


def test_linked_skips_no_link():
    """Made-up sets in a chain: each is similar to the next only."""
    base = np.random.default_rng(1).integers(0, 1 << 63, 3000, dtype=np.uint64)
    sets = [np.sort(base[k * 5:k * 5 + 100]) for k in range(30)]
    all_ = np.ones(30, bool)
    assert len(near_duplicates.linked(np.arange(30), all_, all_, sets, 85)) == 29
    assert not near_duplicates.linked(np.arange(30), all_, all_, sets, 95)


def test_large_neighbourhood_equals_brute_force(spark, monkeypatch):
    """Made-up texts in one neighbourhood: many copies of one, a chain that leads away from it, and others."""
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCS", 12)
    rng = np.random.default_rng(8)
    words = [f"w{i}" for i in range(400)]
    texts = [" ".join(words[:200] + [f"x{i}"]) for i in range(90)] + [" ".join(words[8 * k:200 + 8 * k]) for k in range(25)]
    texts += [" ".join(words[60:200] + [f"y{i}_{j}" for j in range(rng.integers(5, 60))]) for i in range(30)]
    sets = [{tuple(t.split()[i:i + 5]) for i in range(len(t.split()) - 4)} for t in texts]
    smallest = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if 100 * len(a & b) >= 85 * len(a | b):
                one, other = sorted((smallest[i], smallest[j]))
                smallest = [one if s == other else s for s in smallest]
    hashes = [np.sort(np.array([hash(g) % (1 << 63) for g in s], np.uint64)).tobytes() for s in sets]
    items = spark.createDataFrame([(i, 0, len(h) // 8, bytearray(h)) for i, h in enumerate(hashes)], "node long, root long, size long, shingles binary")
    found = {r.node: r.root for r in components(near_duplicates._links(items, 85)).collect()}
    assert [found.get(i, i) for i in range(len(texts))] == smallest


def test_settled_sets_meet_only_what_is_open(spark):
    """Of 50,000 made-up near copies, all but 10 are known to be connected: none is sent to more than one block in its band."""
    items = spark.range(50_000).selectExpr("id AS node", "0L AS root", "100L AS size", "CAST(repeat('x', 800) AS BINARY) AS shingles", "id >= 10 AS settled")
    blocks = near_duplicates._in_blocks(items, 85).groupBy("node", "settled").count()
    assert blocks.filter("settled").agg({"count": "max"}).first()[0] == 1


@pytest.mark.parametrize("shuffled", [False, True])
def test_components_of_a_chain_take_few_steps(spark, monkeypatch, shuffled):
    names = np.random.default_rng(1).permutation(1000) if shuffled else np.arange(1000)
    edges = spark.createDataFrame([(int(a), int(b)) for a, b in zip(names, names[1:])] + [(2000, 2001), (5, 5)], "a long, b long")
    written = []
    monkeypatch.setattr(graph, "stored", lambda df, label: written.append(label) or stored(df, label))
    found = {r.node: r.root for r in graph.components(edges).collect()}
    assert found == {i: 0 for i in range(1000)} | {2000: 2000, 2001: 2000}
    assert written.count("moves") <= 20


def test_blocks_round_trip():
    rng = np.random.default_rng(5)
    for ids in (np.zeros(0), np.zeros(5), rng.integers(0, 50000, 1000), np.where(rng.random(4000) < 0.03, 2 ** 32 - 1, rng.integers(0, 9, 4000))):
        starts, payload = token_files.pack_blocks(ids.astype(np.uint32))
        assert (token_files.unpack_blocks(starts, payload, len(ids)) == ids).all()


def test_cached_encoding_equals_plain():
    import os
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    texts = ["", " ", "  a", "it 's a\n b  c ", "x <|endoftext|> y", "é  ü 12 3", "a b " * 50, " \t a", "word"]
    ids, sizes = token_files.CachedEncoder(tokenizer, 5).encode(pa.array(texts))
    want = [tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
    assert sizes.tolist() == [len(w) for w in want] and ids.tolist() == [i for w in want for i in w]


def test_labelled_sample_sorts_no_whole_label(spark):
    marks = spark.range(5000).selectExpr("id AS doc_id", "CAST(id % 5 = 0 AS INT) AS quality")
    sample = quality_model.labelled_sample(marks, 1500)
    assert Counter(r.quality for r in sample.collect()) == {0: 1500, 1: 1000}
    plan = sample._jdf.queryExecution().executedPlan().toString()
    assert plan.count("TakeOrderedAndProject") >= 2 and "Window" not in plan


def test_quality_vote_on_held_out_labels(spark, sf_dir):
    got = quality_model.document_quality(spark, sf_dir).join(spark.read.parquet(f"{sf_dir}/labels.parquet"), "doc_id").filter("held_out").collect()
    assert np.mean([r.predicted == r.quality for r in got]) > 0.9


def test_top_products_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(0, 0.3, (300, 8)).round(2)
    x[40:60] = x[40]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(300, None), (301, [None] * 8), (302, [float("nan")] * 8)]
    vectors = top_products.whole_vectors(spark.createDataFrame(rows, "vec_id long, e array<float>"), "vec_id", "e")
    got = sorted(tuple(r) for r in top_products.top_products(vectors, "id % 50 = 0", 5).collect())
    q = np.floor(256 * x.astype(np.float32).astype(float))
    want = []
    for i in range(0, 300, 50):
        s = q @ q[i]
        s[i] = -np.inf
        want += [(i, k + 1, int(j), int(s[j])) for k, j in enumerate(np.lexsort((np.arange(300), -s))[:5])]
    assert got == want


def test_rows_that_share_an_id_all_take_part(spark):
    rows = [(50, [1.0, 0.0]), (50, [3.0, 0.0]), (7, [2.0, 0.0]), (7, [2.0, 0.0])]
    vectors = top_products.whole_vectors(spark.createDataFrame(rows, "vec_id long, e array<float>"), "vec_id", "e", scale=1)
    got = [(r.rank, r.id, r.score) for r in top_products.top_products(vectors, "id % 50 = 0", 5).collect()]
    assert sorted(got) == sorted([(1, 50, 3), (2, 7, 2), (3, 7, 2), (1, 7, 6), (2, 7, 6), (3, 50, 3)])
    assert top_products.top_products(vectors.limit(0), "id % 50 = 0", 5).count() == 0


def test_stages_take_odd_and_empty_tables(spark, docs, sf_dir):
    for table in (docs, docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES:
            result = stage(spark, table, sf_dir)
            assert result.count() >= 0
            if stage is not corpus_pipeline.pack_batches:
                assert result.columns == docs.columns
