"""Build, preview and audit the row-level session join used for reporting."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    count,
    expr,
    lit,
    row_number,
)

from quayline.functions.dates import day_label, month_label, calendar_months_between
from quayline.operators.hot_keys import find_hot_keys
from quayline.operators.joins import salted_join
from quayline.operators.reuse import materialize
from quayline.plans.sessions.activity import Sessions
from quayline.sources.tables import Table


def build_facts(sessions: Sessions, target: Table) -> DataFrame:
    """Join session timestamps to session owners and overwrite ``target``, partitioned by month.

    Reports that filter on ``date_ym`` benefit from partition pruning.
    """
    hot_keys = find_hot_keys(sessions.owners, "sessionid")
    facts = salted_join(
        sessions.times, sessions.owners, "sessionid", hot_in_other=hot_keys
    ).select(
        "sessionid",
        "userid",
        "channel",
        "ts",
        day_label("ts").alias("date"),
        month_label("ts").alias("date_ym"),
    )
    target.recreate(facts, partition_by="date_ym")
    return target.read()


def preview_facts(
    sessions: Sessions, num_rows: int = 5, head_rows: int = 200
) -> DataFrame:
    """Return the first joined rows, ordered by timestamp, session, user and channel, nulls last.

    Each matched timestamp row yields at least one joined row, so only the earliest ``num_rows``
    matches are needed. These are nearly always among the first ``head_rows`` timestamp rows, in
    which case neither table is shuffled. If too few of those match, all sessions are searched.
    """
    sort_order = [
        asc_nulls_last(name) for name in ("ts", "sessionid", "userid", "channel")
    ]

    def take_earliest(df: DataFrame, limit: int) -> DataFrame:
        return df.orderBy(*sort_order[:2]).limit(limit)

    def filter_by_sessions(df: DataFrame, keys_df: DataFrame) -> DataFrame:
        return df.join(broadcast(keys_df.select("sessionid")), "sessionid", "left_semi")

    earliest_times = materialize(
        take_earliest(sessions.times, head_rows), "earliest-times"
    )
    matched_ids = (
        filter_by_sessions(sessions.owners, earliest_times)
        .select("sessionid")
        .distinct()
    )
    times = materialize(
        filter_by_sessions(earliest_times, matched_ids), "matched-times"
    )
    if times.count() < num_rows:
        matched_sessions = _aggregate_by_session(sessions).filter(
            "sessionid IS NOT NULL AND times > 0 AND users > 0"
        )
        times = filter_by_sessions(
            sessions.times, take_earliest(matched_sessions, num_rows)
        )
    joined = (
        sessions.owners.join(broadcast(take_earliest(times, num_rows)), "sessionid")
        .orderBy(*sort_order)
        .limit(num_rows)
    )
    row_no = row_number().over(Window.orderBy(*sort_order))
    return joined.select(row_no.alias("row_no"), "sessionid", "userid", "channel", "ts")


def audit_join(sessions: Sessions) -> DataFrame:
    """Count the sessions and rows that the join would drop, keep or fan out, without running it."""
    status = expr("""CASE WHEN sessionid IS NULL THEN 'null_key'
                WHEN users = 0 THEN 'time_only'
                WHEN times = 0 THEN 'user_only'
                WHEN times = 1 AND users = 1 THEN 'one_to_one'
                ELSE 'fan_out' END""")
    return (
        _aggregate_by_session(sessions)
        .groupBy(status.alias("status"))
        .agg(
            count("sessionid").alias("sessions"),
            F.sum("times").alias("time_rows"),
            F.sum("users").alias("user_rows"),
            expr("sum(IF(sessionid IS NULL, 0, times * users)) AS joined_rows"),
        )
    )


def find_long_running_sessions(
    sessions: Sessions, threshold: timedelta = timedelta(hours=24)
) -> DataFrame:
    """Find sessions longer than ``threshold``, which mark users as active without a real visit."""
    return (
        sessions.times.filter("sessionid IS NOT NULL")
        .groupBy("sessionid")
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count("ts").alias("time_rows"),
        )
        .filter(expr("last_ts - first_ts") > lit(threshold))
        .withColumn(
            "months_spanned", calendar_months_between("last_ts", "first_ts") + 1
        )
    )


def _aggregate_by_session(sessions: Sessions) -> DataFrame:
    """Return the timestamp row count, owner row count and earliest timestamp per session ID."""
    unioned = sessions.times.selectExpr(
        "sessionid", "ts", "true AS is_time"
    ).unionByName(
        sessions.owners.selectExpr("sessionid", "NULL AS ts", "false AS is_time")
    )
    return unioned.groupBy("sessionid").agg(
        expr("count_if(is_time) AS times"),
        expr("count_if(NOT is_time) AS users"),
        F.min("ts").alias("ts"),
    )
