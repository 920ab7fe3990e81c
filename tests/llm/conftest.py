import pytest

from quayline.llm import tasks
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, write_documents
from tests.support import data_folder


@pytest.fixture(autouse=True)
def small_slices(monkeypatch):
    """Reduce the slice size so that small test inputs split into many slices, as large inputs do."""
    monkeypatch.setattr(tasks, "_SLICE_BYTES", 20_000)


@pytest.fixture(scope="session")
def odd_corpus(spark, tmp_path_factory):
    passage = "\n".join(generate_text(seed, 9) for seed in range(4))
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        f"{passage}\n\n{passage}\r\n",
        f"Title\n{passage}",
        generate_text(7, 30_000),
    ]
    rows = [(7 * index - 20, text) for index, text in enumerate(texts)]
    return write_documents(documents(spark, rows), tmp_path_factory.mktemp("corpus"))


@pytest.fixture(params=["sample", "odd"])
def corpus(request, odd_corpus):
    """Return a corpus directory: the smallest sample, or edge-case texts with non-contiguous IDs."""
    return odd_corpus if request.param == "odd" else data_folder("sf0.001")


@pytest.fixture
def texts(spark, corpus):
    """Return the corpus texts keyed by ascending ``doc_id``, with nulls replaced by empty strings."""
    rows = spark.read.parquet(f"{corpus}/documents.parquet").orderBy("doc_id").collect()
    return {row.doc_id: row.text or "" for row in rows}
