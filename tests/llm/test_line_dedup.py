import random

from quayline.llm import queries, sql
from quayline.llm.line_dedup import remove_repeated_lines
from tests.llm.support import (
    assert_matches_sql,
    assert_no_python_udfs,
    documents,
    generate_text,
    with_extra_columns,
    write_documents,
)
from tests.support import to_multiset


def lines(letters: str) -> str:
    return "\n".join(letters)


def test_query_matches_sql(spark, corpus):
    result = queries.deduplicated_lines(spark, corpus)
    assert_no_python_udfs(result)
    assert_matches_sql(result, sql.DEDUPLICATED_LINES_SQL, corpus)


def test_query_matches_sql_with_many_overlapping_duplicates(spark, tmp_path):
    rng = random.Random(1)
    choices = [
        "",
        " ",
        "a",
        " a\r",
        *"bcdefgh",
        generate_text(1, 25),
        generate_text(2, 26),
        generate_text(3, 50),
        generate_text(4, 51),
    ]
    rows = [
        (doc_id, "\n".join(rng.choices(choices, k=rng.randint(0, 14))))
        for doc_id in range(150)
    ]
    folder = write_documents(documents(spark, rows), tmp_path)
    assert_matches_sql(
        queries.deduplicated_lines(spark, folder), sql.DEDUPLICATED_LINES_SQL, folder
    )


def test_merges_duplicate_lines_into_spans_and_keeps_first_occurrence(spark):
    rows = [
        (1, lines("abcd")),
        (2, lines("xabcdyabc")),
        (3, lines("abzcd")),
        (4, lines("ab")),
    ]
    result = {
        row.doc_id: row
        for row in remove_repeated_lines(documents(spark, rows)).collect()
    }
    assert [result[doc_id].text for doc_id in (1, 2, 3, 4)] == [
        rows[0][1],
        lines("xy"),
        rows[2][1],
        rows[3][1],
    ]
    assert [tuple(span) for span in result[2].removed_spans] == [(1, 4), (6, 8)]


def test_removes_duplicates_shorter_than_window_if_over_fifty_words(spark):
    long_passages = [
        generate_text(1, 51).replace(" ", "\v \t"),
        f"{generate_text(2, 25)}\n\n{generate_text(3, 26)}",
        f"{generate_text(4, 400)}\nend",
    ]
    short_passages = [
        f" {generate_text(5, 50)} ",
        f"{generate_text(6, 25)}\n{generate_text(7, 25)}",
    ]
    rows = [
        (n, f"before {n}\n{passage}\nafter {n}")
        for n, passage in enumerate([*long_passages, *short_passages] * 2)
    ]
    expected = dict(rows) | {n: f"before {n}\nafter {n}" for n in (5, 6, 7)}
    docs = documents(spark, rows)
    assert (
        dict(remove_repeated_lines(docs).select("doc_id", "text").collect()) == expected
    )
    assert to_multiset(
        remove_repeated_lines(docs, passage_words=None).select("doc_id", "text")
    ) == to_multiset(rows)


def test_deduplicates_document_with_many_lines(spark):
    passage = "\n".join(map(str, range(40_000)))
    (row,) = remove_repeated_lines(
        documents(spark, [(1, f"{passage}\n{passage}")])
    ).collect()
    assert (row.text, row.n_lines, row.n_removed_lines) == (passage, 80_000, 40_000)


def test_handles_null_ids_duplicates_column_collisions_and_empty_input(spark):
    text = lines("abc")
    docs = documents(
        spark, [(None, text), (2, text), (2, text), (3, text), (None, None)]
    )
    result = remove_repeated_lines(
        with_extra_columns(docs, "lines", "row", "doc", "n_lines")
    )
    assert result.columns[:6] == ["doc_id", "text", "lines", "row", "doc", "a.b"]
    assert to_multiset(result.select("doc_id", "text")) == to_multiset(
        [(None, ""), (2, text), (2, text), (3, ""), (None, None)]
    )
    assert remove_repeated_lines(documents(spark, [])).collect() == []
