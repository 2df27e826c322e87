import pytest

from strata.plans import documents
from tests.oracle import assert_matches_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_word_flags_match_reference_sql(spark, data_root, folder):
    d = f"{data_root}/{folder}"
    assert_matches_sql(documents.word_flags(spark, d), d, documents.WORD_FLAGS_SQL, "doc_id:bigint,term_nos:array<int>")
