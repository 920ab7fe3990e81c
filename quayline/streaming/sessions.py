"""Session metrics updated incrementally from streams."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, row_number
from pyspark.sql.streaming import StreamingQuery

from quayline.functions.dates import hour_start, truncate_to_month
from quayline.operators.distinct_counts import update_distinct_counts
from quayline.operators.hot_keys import find_hot_keys, route_hot_keys
from quayline.operators.joins import lookup_join, salted_join
from quayline.operators.reuse import cached
from quayline.plans.sessions.activity import Sessions
from quayline.plans.sessions.incremental import MonthlyUserCounts
from quayline.sources.tables import Table
from quayline.streaming.batches import MicroBatch, Progress, for_each_batch


def hourly_count_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        "hour_start TIMESTAMP_NTZ, stamp_count BIGINT, session_count BIGINT",
    )


def count_hourly_sessions(
    times: DataFrame, counts: Table, progress: Progress, days_per_partition: int = 1
) -> StreamingQuery:
    """Maintain distinct row and session counts per event-time hour, recomputing only affected hours.

    Deduplication state is partitioned by day. Increase ``days_per_partition`` for batches that span months.
    """
    state_table = Table(
        counts.spark,
        f"{progress.folder}/stamps",
        "hour_start TIMESTAMP_NTZ, sessionid STRING, ts TIMESTAMP_NTZ",
        partition_by=f"unix_date(to_date(hour_start)) DIV {days_per_partition}",
    )

    def process_batch(batch: MicroBatch) -> None:
        update_distinct_counts(
            batch.rows,
            state_table,
            counts,
            ["hour_start"],
            count("*").alias("stamp_count"),
            count_distinct("sessionid").alias("session_count"),
        )

    events = times.dropna(subset=["sessionid", "ts"]).withColumn(
        "hour_start", hour_start("ts")
    )
    return for_each_batch(events, process_batch, progress)


def count_monthly_users(
    sessions: Sessions,
    stored: MonthlyUserCounts,
    progress: Progress,
    buckets: int = 256,
) -> StreamingQuery:
    """Maintain monthly user counts as session timestamps and owners stream in, in any order.

    Each session's distinct months and owners are stored in one of ``buckets`` hash buckets. A micro-batch
    reads only its sessions' buckets, then joins new months to owners and new owners to months.
    These are batch joins, so unlike a stream-stream join they can salt a hot session key.
    Once the tables exist, a batch with no new rows does not modify them.
    """
    state_table = Table(
        stored.counts.spark,
        f"{progress.folder}/session-history",
        "sessionid STRING, month DATE, userid BIGINT, channel STRING",
        f"pmod(xxhash64(sessionid), {buckets})",
    )

    def read_session_state(batch_df: DataFrame) -> DataFrame:
        bucket_rows = state_table.read(state_table.partitions_of(batch_df))
        return _expand_session_state(
            lookup_join(
                bucket_rows,
                batch_df.select("sessionid").distinct(),
                ["sessionid"],
                "left_semi",
            )
        )

    def process_batch(batch: MicroBatch) -> None:
        with cached(batch.rows) as batch_df, cached(
            read_session_state(batch_df)
        ) as state_df:
            combined = state_df.selectExpr("*", "false AS is_new").unionByName(
                batch_df.selectExpr("*", "true AS is_new")
            )
            hot_keys = find_hot_keys(combined, "sessionid")
            # Unless a session is too large for one task, deduplication, the join and compaction share one shuffle.
            with cached(
                _deduplicate_session_rows(
                    combined if hot_keys else combined.repartition("sessionid")
                )
            ) as deduplicated:
                new_rows = deduplicated.filter("is_new")
                # This action also populates the cache, so the two sides of the join don't each compute these rows.
                if not new_rows.take(1) and state_table.exists():
                    return
                months = deduplicated.filter("month IS NOT NULL").selectExpr(
                    "sessionid", "month", "is_new AS is_new_month"
                )
                user_months = salted_join(
                    deduplicated.filter("month IS NULL").drop("month"),
                    months,
                    "sessionid",
                    hot=hot_keys,
                )
                stored.add(user_months.filter("is_new OR is_new_month"))
                batch.append_once(
                    state_table,
                    route_hot_keys(
                        new_rows,
                        "sessionid",
                        hot_keys,
                        _compact_session_state,
                        lambda df: df,
                    ),
                )

    active = sessions.active()
    months_and_owners = active.times.select(
        "sessionid", truncate_to_month("ts").alias("month")
    ).unionByName(active.owners, allowMissingColumns=True)
    return for_each_batch(
        months_and_owners.filter("sessionid IS NOT NULL"), process_batch, progress
    )


def _deduplicate_session_rows(halves: DataFrame) -> DataFrame:
    """Deduplicate each session's month and owner rows, preferring stored rows over new ones."""
    dedup_window = Window.partitionBy(
        "sessionid", "month", "userid", "channel"
    ).orderBy("is_new")
    return (
        halves.withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .drop("copy")
    )


def _compact_session_state(halves: DataFrame) -> DataFrame:
    """Merge each session's latest month into its owner rows so that later batches read fewer rows."""
    session_window = Window.partitionBy("sessionid")
    return (
        halves.withColumns(
            {
                "last_month": F.max("month").over(session_window),
                "owners": count("userid").over(session_window),
            }
        )
        .filter("owners = 0 OR month IS NULL OR month < last_month")
        .withColumn("month", coalesce("month", "last_month"))
        .drop("last_month", "owners")
    )


def _expand_session_state(history: DataFrame) -> DataFrame:
    """Unpivot state rows, which hold a month, an owner or both, into separate month and owner rows."""
    unpivot_expr = (
        "stack(2, month, NULL, NULL, NULL, userid, channel) AS (month, userid, channel)"
    )
    return history.selectExpr("sessionid", unpivot_expr).filter(
        "month IS NOT NULL OR userid IS NOT NULL"
    )
