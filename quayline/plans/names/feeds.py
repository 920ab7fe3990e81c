"""Reports for reviewing feed downloads before a refresh."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    count,
    expr,
    max_by,
    struct,
)

from quayline.operators.joins import lookup_join
from quayline.operators.latest import latest_per_key
from quayline.operators.ordered import lag_by_key
from quayline.operators.reuse import materialize
from quayline.plans.names.files import (
    DOWNLOAD_ORDER,
    FILE_SCHEMA,
    lines_after_header,
    parse_name_rows,
    validate_files,
)


def preview_refresh(downloads: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Return the rows whose occurrence count ``refresh_feeds`` would change, with the old and new counts."""
    accepted = (
        validate_files(downloads)
        .filter("accepted")
        .select("feed_id", *DOWNLOAD_ORDER, "body")
    )
    latest_files = materialize(
        latest_per_key(accepted, ["feed_id"], DOWNLOAD_ORDER), "newest-files"
    )
    columns = ["feed_id", *FILE_SCHEMA.names]
    existing_rows = lookup_join(
        stored_names, latest_files.select("feed_id"), ["feed_id"], "left_semi"
    )
    return (
        existing_rows.selectExpr(*columns, "true AS is_stored")
        .unionByName(
            parse_name_rows(latest_files, "feed_id").selectExpr(
                *columns, "false AS is_stored"
            )
        )
        .groupBy(*columns)
        .agg(
            expr("count_if(is_stored) AS stored_rows"),
            expr("count_if(NOT is_stored) AS file_rows"),
        )
        .filter("stored_rows <> file_rows")
    )


def check_feed_freshness(downloads: DataFrame, stored_names: DataFrame) -> DataFrame:
    """Return each feed's status: 'current' if its latest download is valid, otherwise why it is stale.

    A refresh silently keeps the old rows of a feed that is 'failing' (its latest file is invalid),
    'never_valid' or 'silent' (it has stored rows but no downloads).
    """
    validated = validate_files(downloads)
    download_stats = validated.groupBy("feed_id").agg(
        count("*").alias("downloads"),
        expr("count_if(NOT accepted) AS rejected"),
        expr("max(fetched_at) FILTER (WHERE accepted) AS last_accepted_at"),
        max_by("accepted", struct(*DOWNLOAD_ORDER)).alias("is_current"),
    )
    stored_counts = stored_names.groupBy("feed_id").agg(count("*").alias("stored_rows"))
    feed_stats = download_stats.join(stored_counts, "feed_id", "full").fillna(0)
    return feed_stats.selectExpr(
        "feed_id",
        """CASE WHEN downloads = 0 THEN 'silent' WHEN is_current THEN 'current'
                WHEN rejected = downloads THEN 'never_valid' ELSE 'failing' END AS status""",
        "downloads",
        "rejected",
        "last_accepted_at",
        "stored_rows",
    )


def summarize_list_changes(downloads: DataFrame) -> DataFrame:
    """Count each accepted download's distinct lines, and those added or dropped since the previous one.

    A sudden drop of most of a feed's lines suggests a truncated file, which validation can't detect.
    """
    lines = array_distinct(array_remove(lines_after_header(), "")).alias("lines")
    accepted = (
        validate_files(downloads)
        .filter("accepted")
        .select("feed_id", *DOWNLOAD_ORDER, lines)
    )
    with_previous = lag_by_key(
        materialize(accepted, "name-lists"),
        ["feed_id"],
        DOWNLOAD_ORDER,
        "lines",
        "before",
    )
    return with_previous.selectExpr(
        "file_id",
        "feed_id",
        "fetched_at",
        "size(lines) AS listed",
        "size(array_except(lines, coalesce(before, array()))) AS added",
        "size(array_except(coalesce(before, array()), lines)) AS dropped",
    )
