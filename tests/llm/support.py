"""Synthetic texts and helpers for testing the corpus operators."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import to_multiset, data_folder, make_df

# Synthetic edge cases: unusual whitespace, control characters, special tokens and one very long word.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n\t \r\n",
    "one",
    "  two  words ",
    "Tab\tfeed\x0bform\x0creturn\r\nend",
    "no break em\x1cseparator\x85next",
    "nul\x00inside � replaced",
    "ÀÉÎ ΣΊΣΥΦΟΣ İstanbul straße é ́x",
    "汉字没有空格 😀𝔘 ▁marked▁▁ <s> </s> <unk> <0x41> <|endoftext|>",
    "it's 12345 o'clock, isn't it?! #*$%&|<>",
    " " * 50 + "indented" + " " * 33,
    "ab" * 3000,
]


def generate_text(seed: int, num_words: int) -> str:
    """Generate random words. Texts from different seeds have no word sequences in common."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 8)))
        for _ in range(num_words)
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, "doc_id BIGINT, text STRING").repartition(3)


def with_extra_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add map columns, which Spark cannot hash or sort, including one with a dot in its name."""
    return df.withColumns(
        {name: create_map(lit("k"), lit(1)) for name in (*names, "a.b")}
    )


def read_sample_rows(table: str, scale: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{data_folder(scale)}/{table}.parquet").to_pylist()


def write_documents(docs: DataFrame, folder) -> str:
    docs.write.parquet(f"{folder}/documents.parquet")
    return str(folder)


def assert_matches_sql(result: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``result`` matches the DuckDB query's output on the query's columns, ignoring row order."""
    with duckdb.connect() as connection:
        connection.register("documents", pq.read_table(f"{folder}/documents.parquet"))
        expected = connection.sql(sql)
        assert to_multiset(result.select(expected.columns)) == to_multiset(
            expected.fetchall()
        )


def assert_no_python_udfs(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in ("Python", "Pandas", "InArrow"))
