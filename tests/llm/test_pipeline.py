import pytest
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from quayline.llm import queries
from quayline.llm.corpus import SCHEMAS, read_table, tokenizer_path
from quayline.llm.steps import stored
from tests.llm.support import EDGE_CASE_TEXTS, generate_text, with_extra_columns
from tests.support import to_multiset, data_folder, make_df

FOLDER = data_folder("sf0.001")


def collect_stage_results(spark, docs) -> list[list]:
    """Run each stage with unrelated columns added to its input, and return the output rows per stage."""
    schema, results = docs.schema.simpleString(), []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.schema.simpleString() == schema
        docs = stored(
            stage(
                spark, with_extra_columns(docs, "kept", "domain", "ids", "row"), FOLDER
            ),
            "stage",
        )
        results.append(docs.collect())
    return results


def test_each_stage_transforms_input_and_run_chains_stages(spark):
    docs = read_table(spark, FOLDER, "documents")
    *filtered, encoded = collect_stage_results(spark, docs)
    ids_by_stage = [
        {row.doc_id for row in rows} for rows in (docs.collect(), *filtered)
    ]
    assert all(after < before for before, after in zip(ids_by_stage, ids_by_stage[1:]))
    assert all(row.n_chars == len(row.text) for rows in filtered for row in rows)

    tokenizer = SentencePieceProcessor(
        model_file=tokenizer_path(queries.PIECE_MODEL_FILE)
    )
    expected = {
        row.doc_id: tokenizer.encode(row.text, add_eos=True) for row in filtered[-1]
    }
    assert {row.doc_id: row.ids for row in encoded if row.round_trips} == expected
    assert {
        row.doc_id: row.ids for row in corpus_pipeline.run(spark, FOLDER).collect()
    } == expected


@pytest.mark.parametrize(
    "texts",
    [[], [*EDGE_CASE_TEXTS, generate_text(1, 20_000)] * 2],
    ids=["empty", "odd"],
)
def test_all_stages_handle_empty_and_edge_case_input(spark, texts):
    rows = [(index % 9 or None, text) for index, text in enumerate(texts)]
    counts = [
        len(rows),
        *map(
            len,
            collect_stage_results(spark, make_df(spark, rows, SCHEMAS["documents"])),
        ),
    ]
    assert counts == sorted(counts, reverse=True) and bool(counts[-1]) == bool(rows)


def test_drops_only_documents_emptied_by_line_deduplication(spark):
    rows = [
        (1, "a\nb\nc", "en", "s", 5),
        (2, "a\nb\nc\n"),
        (3, "a\nb\nc\nd", None, None, 7),
        (4, None),
        (5, ""),
    ]
    deduplicated = corpus_pipeline.remove_repeated_passages(
        spark, make_df(spark, rows, SCHEMAS["documents"]), FOLDER
    )
    assert to_multiset(deduplicated.select("doc_id", "text", "n_chars")) == to_multiset(
        [(1, "a\nb\nc", 5), (3, "d", 1), (4, None, None), (5, "", None)]
    )
