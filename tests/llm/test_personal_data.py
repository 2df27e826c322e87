"""Personal data against the format rules in Python, and texts full of identifiers."""

import re
import time
from hashlib import sha256

from pyspark.sql import functions as F

from strata.llm import personal_data

RULES = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind, match):
    digits = re.sub("[^0-9]", "", match)
    return {"email": True, "ip": all(int(p) <= 255 for p in match.split(".")) if kind == "ip" else False,
            "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]


def spans(text):
    return [(k, m.start(), m.end()) for k, rule in RULES.items() for m in re.finditer(rule, text or "") if valid(k, m.group())]


def test_whole_table_equals_the_rules(spark, sf_dir):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text").collect()}
    for r in personal_data.document_findings(spark, sf_dir).collect():
        want = spans(texts[r.doc_id])
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [sum(k == kind for k, *_ in want) for kind in RULES]
        assert r.base_sha256 == sha256(",".join(f"{k}:{a}:{b}" for k, a, b in want).encode()).hexdigest()


def test_redaction_equals_a_plain_loop(spark, sf_dir):
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    # Made-up texts: matches side by side, across block borders, at both ends, in other scripts.
    odd = ["10.0.0.1", "é" * 1023 + " a@b.de", "x" * 1000 + " 10.0.0.1 +49 170 1234567 4111 1111 1111 1111 " * 60, "@", ""]
    docs = docs.unionByName(spark.createDataFrame([(-1 - i, t) for i, t in enumerate(odd)], "doc_id long, text string"), allowMissingColumns=True)
    found = {r.doc_id: [tuple(s) for s in r.base + r.added] for r in personal_data.find_spans(docs).collect()}
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    for r in docs.collect():
        out, at = [], 0
        for start, end, kind in sorted((a, b, k) for k, a, b in found[r.doc_id]):
            if start >= at:
                out.append((r.text or "")[at:start] + f"[{kind.upper()}]")
            at = max(at, end)
        assert clean[r.doc_id] == (r.text if r.text is None else "".join(out) + r.text[at:])


def test_time_follows_the_number_of_matches(spark):
    def seconds(n):
        docs = spark.range(1).select(F.col("id").alias("doc_id"), F.array_join(F.transform(F.sequence(F.lit(1), F.lit(n)), lambda i: F.concat(
            F.lit("10.0."), (i / 256 % 256).cast("int").cast("string"), F.lit("."), (i % 256).cast("string"))), " ").alias("text"))
        start = time.perf_counter()
        row = personal_data.find_spans(docs).select(F.size("base").alias("n")).first()
        text = personal_data.redact(docs).first().text
        assert row.n == n and text == " ".join(["[IP]"] * n)
        return time.perf_counter() - start
    seconds(1_000)
    few, many = seconds(10_000), seconds(100_000)
    print(f"10,000 matches: {few:.1f} s, 100,000 matches: {many:.1f} s")
    assert many < 20 * few
