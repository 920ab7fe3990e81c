"""Exact active-user counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    explode,
    expr,
    first,
    lit,
    row_number,
)

from quayline.functions.dates import month_label, truncate_to_month
from quayline.operators.hot_keys import find_hot_keys, get_shuffle_partitions
from quayline.operators.joins import lookup_join
from quayline.plans.sessions.activity import (
    Activity,
    Sessions,
    deduplicate_periods,
    with_previous_period,
)


def count_monthly_users(sessions: Sessions, by: Sequence[str] = ()) -> DataFrame:
    """Count distinct users per month and the owner columns in ``by``, sorted by ``by`` and then month.

    Null timestamps are grouped under a null month. A group with only null user ids has a count of 0.
    """
    return (
        sessions.by_month("userid", *by)
        .groupBy("month", *by)
        .agg(count_distinct("userid").alias("user_count"))
        .select(month_label("month").alias("date"), *by, "user_count")
        .orderBy(*[asc_nulls_last(name) for name in (*by, "date")])
    )


def count_monthly_users_null_safe(sessions: Sessions) -> DataFrame:
    """Count monthly users with pandas semantics: null session ids match and null timestamps are dropped."""
    months = sessions.times.where("ts IS NOT NULL").select(
        "sessionid", truncate_to_month("ts").alias("month")
    )
    # Null session ids form one hot key, so salt its owners and replicate its few months to every bucket.
    salt_buckets = f"IF(sessionid IS NULL, {4 * get_shuffle_partitions(months)}, 1)"
    owners = sessions.owners.selectExpr(
        "sessionid", "userid", f"pmod(hash(userid), {salt_buckets}) AS salt"
    )
    months = months.distinct().selectExpr(
        "*", f"explode(sequence(0, {salt_buckets} - 1)) AS salt"
    )
    return (
        lookup_join(owners, months, ["sessionid", "salt"])
        .groupBy("month")
        .agg(count_distinct("userid").alias("user_count"))
        .select(month_label("month").alias("date_ym"), "user_count")
    )


def count_by_period(
    sessions: Sessions, grains: Sequence[str] = ("day", "week", "month", "quarter")
) -> DataFrame:
    """Count distinct users and sessions per calendar period of each grain. Weeks start on Monday.

    Each user or session is counted on its first active day in a period. This covers all grains in
    one pass over the distinct days, avoiding a separate distinct-count shuffle per grain.
    """
    active_sessions = sessions.active()
    days = active_sessions.by_day(
        "userid", hot=find_hot_keys(active_sessions.owners, "sessionid")
    ).selectExpr(
        "day",
        """inline(array(named_struct('userid', userid, 'sessionid', NULL),
                        named_struct('userid', NULL, 'sessionid', sessionid)))""",
    )
    day_pair_counts = (
        with_previous_period(deduplicate_periods(days, "day"), "day")
        .groupBy("day", "previous")
        .agg(count("userid").alias("users"), count("sessionid").alias("sessions"))
    )
    return (
        day_pair_counts.withColumn("grain", explode(lit(list(grains))))
        .withColumn("period_start", expr("IF(grain = 'day', day, trunc(day, grain))"))
        .where("previous IS NULL OR previous < period_start")
        .groupBy("grain", "period_start")
        .agg(
            F.sum("users").alias("user_count"), F.sum("sessions").alias("session_count")
        )
    )


def rolling(activity: Activity, windows: Sequence[int] = (7, 30)) -> DataFrame:
    """Compute exact daily and rolling active users, plus stickiness, for each day with activity.

    Each user is counted on their first active day in a window. Whether a day is the first depends
    only on the gap since the previous active day, so users are pre-aggregated by day and gap
    before the counts are exploded across the windows.
    """
    max_window = max(windows)
    gap_counts = (
        with_previous_period(activity.user_days(), "day")
        .groupBy("day", expr(f"least(datediff(day, previous), {max_window}) AS gap"))
        .count()
    )
    user_count_exprs = [
        expr(
            f"sum(IF(age < {days} AND age + gap >= {days}, count, 0)) AS users_{days}d"
        )
        for days in sorted({1, *windows})
    ]
    return (
        gap_counts.withColumn("age", expr(f"explode(sequence(0, {max_window - 1}))"))
        .groupBy(date_add("day", "age").alias("activity_day"))
        .agg(*user_count_exprs)
        .where("users_1d > 0")
        .withColumn("stickiness", expr(f"users_1d / users_{max_window}d"))
    )


def with_totals(activity: Activity) -> DataFrame:
    """Count distinct users by month and channel, with subtotals for each and a grand total."""
    # Deduplicate first, because the cube expands every row into four grouping sets.
    users = activity.active().by_month("userid", "channel").drop("sessionid").distinct()
    grouping_level = expr(
        "array('month_channel', 'month', 'channel', 'all')[grouping_id()]"
    )
    return (
        users.cube("month", "channel")
        .agg(
            grouping_level.alias("total_level"),
            count_distinct("userid").alias("user_count"),
        )
        .select(
            "total_level", month_label("month").alias("date"), "channel", "user_count"
        )
    )


def get_top_users(sessions: Sessions, top_n: int = 10) -> DataFrame:
    """Return each month's top users by distinct session count, with their share of its sessions."""
    session_counts = (
        sessions.active()
        .by_month("userid")
        .groupingSets([["month", "userid"], ["month"]], "month", "userid")
        .agg(count_distinct("sessionid").alias("session_count"))
    )
    # The monthly total has a null userid and sorts first. Spark applies the limit in every task
    # before the shuffle, which avoids sending all of a month's users to one partition.
    rank_window = Window.partitionBy("month").orderBy(desc("session_count"), "userid")
    ranked = session_counts.withColumn("row_no", row_number().over(rank_window)).where(
        col("row_no") <= top_n + 1
    )
    return ranked.select(
        month_label("month").alias("date"),
        (col("row_no") - 1).alias("place"),
        "userid",
        "session_count",
        (col("session_count") / first("session_count").over(rank_window)).alias(
            "session_share"
        ),
    ).where("place > 0")
