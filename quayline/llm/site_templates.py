"""Extract the main text of web pages by removing site-wide boilerplate.

Every page is parsed once into blocks, each with the hash of its element subtree. Subtrees that appear
on many of a host's pages form its template and are removed. The remaining blocks are then filtered by
their markup, which handles comment sections and hosts with too few pages for template detection.
"""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    size,
    struct,
    trim,
    when,
    xxhash64,
)

from quayline.llm.arrays import to_python_list
from quayline.llm.corpus import sanitize_text
from quayline.llm.html_blocks import ARTICLE, FURNITURE, UNMARKED, page_blocks
from quayline.llm.steps import scratch_tables, broadcast_or_salted_join, stored
from quayline.llm.tasks import with_computed_columns
from quayline.operators.reuse import evaluate_once

_BLOCKS_SCHEMA = "blocks ARRAY<STRUCT<text: STRING, zone: INT, subtree: BIGINT>>"
_HOST_PATTERN = r"^(?:[a-z][a-z0-9+.-]*:)?//(?:[^/?#]*@)?(\[[^\]]*\]|[^/?#:]*)"


@dataclass(frozen=True)
class TemplateThreshold:
    """The minimum count (``pages``) and fraction (``share``) of a host's pages that contain a template subtree."""

    pages: int
    share: float

    def __post_init__(self):
        if self.pages < 2 or not 0 < self.share <= 1:
            raise ValueError(
                "a template needs two pages or more, and a share above 0 and up to 1"
            )

    def is_met(self) -> Column:
        return col("count") >= greatest(lit(self.pages), col("host_pages") * self.share)


def extract_main_text(
    pages: DataFrame,
    default_threshold: TemplateThreshold = TemplateThreshold(3, 0.5),
    article_threshold: TemplateThreshold = TemplateThreshold(5, 0.9),
) -> DataFrame:
    """Replace ``html`` with the main ``text``, ``n_chars`` and ``n_template_blocks`` (template blocks removed).

    Subtrees within article markup use the stricter ``article_threshold``, since articles can quote each
    other. Duplicate pages count once. A page whose ``url`` has no host has no template, and a null or
    empty page yields an empty text. Every row is returned, regardless of id.
    """
    source = pages.drop("text", "n_chars", "n_template_blocks").select(
        struct("*").dropFields("html").alias("row"),
        nullif(regexp_extract(lower(trim("url")), _HOST_PATTERN, 1), lit("")).alias(
            "host"
        ),
        "html",
    )
    parsed = with_computed_columns(
        source, sanitize_text("html"), _parse_pages, _BLOCKS_SCHEMA
    ).drop("html")
    content_hash = xxhash64(
        F.filter("blocks", lambda block: block.zone != FURNITURE)["subtree"]
    )
    parsed = stored(
        parsed.withColumn("content", content_hash).fillna({"host": ""}), "page-blocks"
    )

    def is_template(block: Column) -> Column:
        template_hashes = when(block.zone == ARTICLE, col("inside")).otherwise(
            col("around")
        )
        return array_contains(template_hashes, block.subtree)

    template_bytes = 8 * (size("around") + size("inside")) + _host_bytes()
    cleaned = broadcast_or_salted_join(
        parsed,
        _detect_templates(parsed, default_threshold, article_threshold),
        "host",
        "rows",
        xxhash64("content", "row.url"),
        template_bytes,
    ).withColumn(
        "own", evaluate_once(F.filter("blocks", lambda block: ~is_template(block)))
    )
    with_zone = cleaned.withColumn(
        "main_zone", evaluate_once(greatest(array_max("own.zone"), lit(UNMARKED)))
    )
    text = array_join(
        F.filter("own", lambda block: block.zone == col("main_zone"))["text"], "\n"
    )
    return with_zone.withColumn("text", text).select(
        "row.*",
        "text",
        length("text").cast("bigint").alias("n_chars"),
        (size("blocks") - size("own")).cast("bigint").alias("n_template_blocks"),
    )


def _detect_templates(
    parsed: DataFrame,
    default_threshold: TemplateThreshold,
    article_threshold: TemplateThreshold,
) -> DataFrame:
    """Return each host's row count (``rows``) and the subtree hashes that meet each threshold.

    Each such subtree appears on a minimum fraction of the host's pages, so each list is at most a few
    times the number of blocks in a page.
    """
    with scratch_tables(parsed, "subtrees") as materialize:
        host_stats = materialize(
            parsed.groupBy("host").agg(
                count("*").alias("rows"), count_distinct("content").alias("host_pages")
            )
        )
        occurrences = parsed.filter("host <> ''").select(
            "host",
            "content",
            explode(array_distinct("blocks.subtree")).alias("subtree"),
        )
        subtree_counts = occurrences.distinct().groupBy("host", "subtree").count()
        subtree_counts = subtree_counts.filter(
            col("count") >= min(default_threshold.pages, article_threshold.pages)
        )
        conditions = {
            "around": default_threshold.is_met(),
            "inside": article_threshold.is_met(),
        }
        template_hashes = (
            broadcast_or_salted_join(
                subtree_counts,
                host_stats,
                "host",
                "rows",
                col("subtree"),
                _host_bytes(),
            )
            .filter(default_threshold.is_met() | article_threshold.is_met())
            .groupBy("host")
            .agg(
                *[
                    collect_list(when(is_met, col("subtree"))).alias(name)
                    for name, is_met in conditions.items()
                ]
            )
        )
        templates = host_stats.join(template_hashes, "host", "left").select(
            "host",
            "rows",
            *[coalesce(name, array()).alias(name) for name in conditions]
        )
        return stored(templates, "templates")


def _host_bytes() -> Column:
    return octet_length("host") + 64


def _parse_pages(pages: pa.Array) -> dict[str, list]:
    parsed = map(page_blocks, to_python_list(pages))
    return {
        "blocks": [
            [(block.text, block.zone, block.subtree) for block in page]
            for page in parsed
        ]
    }
