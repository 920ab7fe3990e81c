import pytest
from pyspark.errors import AnalysisException

from quayline.operators.user_code import expand_documents, map_values, snapshot_query
from tests.support import to_multiset, make_df


def test_map_values_preserves_bigint_precision_and_skips_nulls(spark):
    df = make_df(spark, [(2**62 + 1,), (None,)], "n BIGINT")
    mapped_df = map_values(df, lambda n: n + 1, "n", "BIGINT", "next")
    assert to_multiset(mapped_df) == to_multiset([(2**62 + 1, 2**62 + 2), (None, None)])


def test_failed_document_emits_one_error_row_without_affecting_others(spark):
    def parse_tokens(text):
        for token in text.split():
            yield (token if token == "unfit" else int(token),)

    texts = ["1 2", "", "3 raises", "4 unfit", None, "99999999999", "5"]
    documents_df = make_df(spark, enumerate(texts), "id INT, text STRING").coalesce(1)
    valid_rows = [(0, 1, False), (0, 2, False), (6, 5, False)]
    error_rows = [(doc_id, None, True) for doc_id in (2, 3, 4, 5)]
    assert to_multiset(
        expand_documents(documents_df, parse_tokens, "text", "n INT")
    ) == to_multiset(valid_rows + error_rows)


def test_snapshot_query_parameters_prevent_sql_injection(spark, new_table):
    # The SQL injection payloads are synthetic test data.
    payload = "x' OR '1' = '1"
    make_df(spark, [("x",), (payload,)], "text STRING").createOrReplaceTempView("texts")
    query = "SELECT * FROM IDENTIFIER(:source) WHERE text = :wanted"
    snapshot = new_table("snapshot")
    for _ in range(2):
        assert to_multiset(
            snapshot_query(query, {"source": "texts", "wanted": payload}, snapshot)
        ) == to_multiset([(payload,)])
    with pytest.raises(AnalysisException):
        snapshot_query(
            query, {"source": "texts UNION SELECT 'y'", "wanted": "x"}, snapshot
        )
    assert to_multiset(snapshot.read()) == to_multiset([(payload,)])
