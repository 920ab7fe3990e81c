"""Jobs that load name files. Each file is a full snapshot of its feed, and its load is all-or-nothing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import LongType, StructField, StructType

from quayline.operators.latest import latest_or_rejected
from quayline.operators.loads import replace_groups
from quayline.operators.reuse import spooled
from quayline.plans.names.files import (
    DOWNLOAD_ORDER,
    FILE_SCHEMA,
    data_lines,
    parse_name_rows,
    validate_files,
)
from quayline.sources.fetch import FetchPolicy, fetch_documents
from quayline.sources.tables import Table


def name_table(spark: SparkSession, path: str, num_buckets: int | None = None) -> Table:
    """Define the name list table. Its column widths are enforced on every load.

    With ``num_buckets``, it is hash-partitioned by feed, so a refresh rewrites only the affected buckets.
    """
    schema = StructType([StructField("feed_id", LongType()), *FILE_SCHEMA])
    return Table(
        spark,
        path,
        schema,
        f"pmod(hash(feed_id), {num_buckets})" if num_buckets else None,
    )


def download_files(
    urls: DataFrame, downloads: Table, policy: FetchPolicy = FetchPolicy()
) -> DataFrame:
    """Fetch each ``url`` once and save the decoded body or error with the row's other columns."""
    fetched = fetch_documents(urls, policy)
    downloads.recreate(
        fetched.selectExpr("* EXCEPT (error)", "error IS NOT NULL AS failed", "error")
    )
    return downloads.read()


def refresh_feeds(downloads: DataFrame, target: Table, rejects: Table) -> DataFrame:
    """Overwrite each feed's rows with its latest accepted download; record invalid files in ``rejects``.

    Feeds without an accepted file keep their rows.
    """
    latest_and_rejected = latest_or_rejected(
        _validate_and_drop_rejected_bodies(downloads),
        ["feed_id"],
        DOWNLOAD_ORDER,
        col("accepted"),
    )
    return _replace_feeds(latest_and_rejected, target, rejects)


def download_and_refresh(
    feeds: DataFrame,
    downloads: Table,
    target: Table,
    rejects: Table,
    policy: FetchPolicy = FetchPolicy(),
) -> DataFrame:
    """Download each ``(feed_id, url)`` in ``feeds`` and refresh the feeds whose file is accepted.

    ``rejects`` records invalid files and failed downloads with their errors.
    """
    return _replace_feeds(
        _validate_and_drop_rejected_bodies(download_files(feeds, downloads, policy)),
        target,
        rejects,
    )


def ingest_lines(files: DataFrame, target: Table, quarantine: Table) -> DataFrame:
    """Load the well-formed lines of ``(file_id, body)`` rows and quarantine the malformed ones."""
    # Opening many small files is slow, so compact them once and reuse the result for both tables.
    with spooled(files.hint("rebalance")) as compacted:
        lines = data_lines(compacted)
        quarantine.recreate(
            lines.filter("NOT well_formed").select("file_id", "line_no", "line")
        )
        target.recreate(
            lines.filter("well_formed").select("file_id", *FILE_SCHEMA.names)
        )
    return target.read()


def _validate_and_drop_rejected_bodies(files: DataFrame) -> DataFrame:
    """Validate files and null out rejected bodies, which are not needed downstream."""
    return validate_files(files).withColumn("body", expr("IF(accepted, body, NULL)"))


def _replace_feeds(validated: DataFrame, target: Table, rejects: Table) -> DataFrame:
    """Load accepted files and record rejected ones. Expects at most one accepted file per feed."""
    with spooled(validated) as files:
        rejects.recreate(
            files.filter("NOT accepted")
            .drop("body", "url", "accepted")
            .hint("rebalance")
        )
        accepted = files.filter("accepted")
        replace_groups(
            target, parse_name_rows(accepted, "feed_id"), accepted.select("feed_id")
        )
    return target.read()
