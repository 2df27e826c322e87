"""Token counts against the tokenizer library."""

import os

import pytest
from tokenizers import Tokenizer

from strata.llm.token_counts import TokenCounter, document_token_counts, with_token_counts

# Made-up texts: nothing, white space, contractions, special strings, several scripts, young characters, very long pieces.
TEXTS = [None, "", " ", "don't  DON'T\n\n x\t", "<|endoftext|> a<|endoftext|><|endoftext|>b", "Ünï çödé 12345 ½ ٣٤!?",
         "漢字かな交じり文 한국어   x", "ạ⃣ \U0001f469‍\U0001f52c", "x࢏꟎ \U00011de1 \U000323b0y",
         "ab" * 30_000, " " * 9_999 + "x", "word " * 20_000, "\x1c\x1d \x85 \r\n"]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_counts_equal_the_library(spark, path):
    rows = [(i, t, "clash", 7) for i, t in enumerate(TEXTS)] + [(1, "twice", "x", 1)] * 2 + [(None, "no id", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string, extra int")
    with open(path, encoding="utf-8") as f:
        got = with_token_counts(docs, f.read(), limit=3)
    library = Tokenizer.from_file(path)
    want = [(i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False))) for i, t, *_ in rows]
    key = lambda r: (r[0] is None, r)
    assert sorted([(r.doc_id, r.n_bytes, r.n_tokens) for r in got.collect()], key=key) == sorted(want, key=key)
    assert all(r.over_limit == (r.n_tokens > 3) for r in got.collect())
    assert got.columns == ["doc_id", "text", "extra", "n_bytes", "n_tokens", "over_limit"]


def test_whole_table_and_empty_table(spark, path, sf_dir, tmp_path):
    library = Tokenizer.from_file(path)
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()}
    sizes = {i: len(e) for i, e in zip(texts, library.encode_batch(list(texts.values()), add_special_tokens=False))}
    assert {r.doc_id: r.n_tokens for r in document_token_counts(spark, sf_dir).collect()} == sizes
    spark.createDataFrame([], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    assert document_token_counts(spark, str(tmp_path)).count() == 0


def test_forgetting_changes_nothing(path):
    with open(path, encoding="utf-8") as f:
        counter = TokenCounter(f.read(), most=3)
    assert counter.count("one two three four five") == counter.count("one two three four five") == 5


def test_other_kinds_of_tokenizer_are_refused():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        with pytest.raises(ValueError):
            TokenCounter(f.read())
