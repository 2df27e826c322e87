from pyspark.sql import functions as F

from strata.operators.text import clean_tokens, lower_terms, words


def test_token_rules_on_edge_cases(spark):
    # Made-up messages: punctuation only, tabs, stop words in any case, accents and emoji.
    rows = [(1, "?!..."), (2, "\tTHE  Cat\tsat ON the mat!"), (3, "ça va? 😊 naïve_test"), (4, "")]
    df = spark.createDataFrame(rows, "id long, text string")
    got = {r["id"]: r["t"] for r in df.select("id", clean_tokens(F.col("text"), ["the", "on"]).alias("t")).collect()}
    assert got == {1: [], 2: ["Cat", "sat", "mat"], 3: ["ça", "va", "😊", "naïvetest"], 4: []}
    terms = {r["id"]: r["t"] for r in df.select("id", lower_terms(F.col("text")).alias("t")).collect()}
    assert terms[2] == ["the", "cat", "sat", "on", "the", "mat"] and terms[3] == ["ça", "va", "naïve_test"]
    found = {r["id"]: r["w"] for r in df.select("id", words(F.col("text")).alias("w")).collect()}
    assert found[3] == ["ça", "va", "naïve_test"] and found[1] == []
