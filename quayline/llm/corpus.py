"""Schemas, readers and text column expressions for raw corpus tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8, regexp_count

from quayline.sources.datasets import dataset_path

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "labels": "doc_id BIGINT, quality INT, toxic INT",
    "pages": "page_id BIGINT, url STRING, html STRING",
}
DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(data_dir, name))


def tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path to a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def sanitize_text(column: str = "text") -> Column:
    """Replace null text with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def word_count(column: str = "text") -> Column:
    return regexp_count(sanitize_text(column), lit(WORD_PATTERN)).cast("bigint")
