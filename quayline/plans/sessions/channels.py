"""Growth, overlap and correlation metrics for acquisition channels."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    collect_set,
    count,
    count_distinct,
    expr,
    lag,
    lit,
    sort_array,
    when,
)

from quayline.functions.dates import month_label, calendar_months_between
from quayline.operators.ordered import with_range_slices, with_previous
from quayline.plans.sessions.activity import Activity, Sessions


def growth_trend(activity: Activity) -> DataFrame:
    """Compute month-over-month user growth per channel."""
    return _compute_monthly_changes(activity).select(
        "channel",
        month_label("month").alias("date"),
        "user_count",
        "previous_count",
        "user_change",
        expr("try_divide(100 * user_change, previous_count) AS growth_pct"),
    )


def trend_similarity(activity: Activity) -> DataFrame:
    """Compute the Pearson correlation of month-over-month user changes for each channel pair.

    Sessions are aggregated to one row per channel and month before the self-join. The correlation
    is null if there are fewer than three shared months or either series is constant.
    """
    changes = _compute_monthly_changes(activity.with_known_channel()).filter(
        "previous_count > 0"
    )
    left = changes.selectExpr("month", "channel AS channel_a", "user_change AS a")
    right = changes.selectExpr("month", "channel AS channel_b", "user_change AS b")
    correlation = expr(
        """CASE WHEN count(*) >= 3 AND min(a) < max(a) AND min(b) < max(b)
           THEN round(covar_pop(a, b) / (stddev_pop(a) * stddev_pop(b)), 6) END"""
    )
    return (
        left.join(right, "month")
        .filter("channel_a < channel_b")
        .groupBy("channel_a", "channel_b")
        .agg(count("*").alias("shared_months"), correlation.alias("correlation"))
    )


def overlap(activity: Activity) -> DataFrame:
    """Compute monthly shared user counts and Jaccard similarity for channel pairs.

    Users are pre-aggregated by channel set, so pairs are generated once per set instead of once
    per user. Set size is bounded by the number of channels, regardless of user activity.
    """
    channel_sets = (
        activity.active()
        .with_known_channel()
        .by_month("userid", "channel")
        .groupBy("month", "userid")
        .agg(sort_array(collect_set("channel")).alias("mix"))
        .groupBy("month", "mix")
        .count()
        .selectExpr("*", "posexplode(mix) AS (pos, channel_a)")
    )
    # A channel's self-pair holds its total user count, which is the maximum over all its pairs.
    pair_counts = (
        channel_sets.withColumn(
            "channel_b", expr("explode(slice(mix, pos + 1, size(mix)))")
        )
        .groupBy("month", "channel_a", "channel_b")
        .agg(F.sum("count").alias("shared_users"))
    )
    return (
        pair_counts.select(
            month_label("month").alias("date"),
            "channel_a",
            "channel_b",
            "shared_users",
            F.max("shared_users")
            .over(Window.partitionBy("month", "channel_a"))
            .alias("users_a"),
            F.max("shared_users")
            .over(Window.partitionBy("month", "channel_b"))
            .alias("users_b"),
        )
        .filter("channel_a < channel_b")
        .withColumn(
            "overlap", expr("shared_users / (users_a + users_b - shared_users)")
        )
    )


def project_monthly_users(
    activity: Activity, target_month: date, history_months: int = 12
) -> DataFrame:
    """Forecast each channel's users in ``target_month`` by linear regression on the preceding months.

    Month indices are centered on the midpoint of the history. A month without users contributes
    nothing to either least-squares sum, so it counts as zero without gap filling.
    """
    midpoint = (history_months + 1) / 2
    sum_of_squares = history_months * (history_months**2 - 1) / 12
    slope = F.sum((midpoint - col("age")) * col("user_count")) / sum_of_squares
    mean = F.sum("user_count") / history_months
    start_year, month_index = divmod(
        12 * target_month.year + target_month.month - 1 - history_months, 12
    )
    history = activity.on_days(
        date(start_year, month_index + 1, 1),
        target_month.replace(day=1) - timedelta(days=1),
    )
    return (
        _count_monthly_users(history)
        .withColumn("age", calendar_months_between(lit(target_month), "month"))
        .groupBy("channel")
        .agg(
            count("*").cast("int").alias("active_months"),
            F.round(slope, 6).alias("monthly_growth"),
            F.round(mean + slope * midpoint, 6).alias("projected_users"),
        )
    )


def monthly_with_spellings_merged(activity: Activity) -> DataFrame:
    """Count monthly users and spelling variants per normalized (trimmed, lowercased) channel.

    Blank channels are normalized to null.
    """
    return (
        activity.active()
        .by_month("userid", "channel")
        .selectExpr("month", "userid", "channel AS spelling")
        .distinct()
        .groupBy("month", expr("nullif(lower(trim(spelling)), '') AS channel"))
        .agg(
            count_distinct("userid").alias("user_count"),
            count_distinct("spelling").alias("spellings"),
        )
        .select(
            month_label("month").alias("date"), "channel", "user_count", "spellings"
        )
    )


def count_transitions(sessions: Sessions) -> DataFrame:
    """Count channel transitions between each user's consecutive visits.

    ``share`` is the fraction of all transitions from ``from_channel``. If a user has several
    channels at the same timestamp, the one that sorts first is used.
    """
    visits = (
        sessions.active()
        .with_known_channel()
        .by_instant("userid", "channel")
        .groupBy("userid", "ts")
        .agg(F.min("channel").alias("to_channel"))
    )
    return (
        with_previous(
            with_range_slices(visits, ["userid"], ["ts"]),
            ["userid"],
            ["ts"],
            "to_channel",
            "from_channel",
        )
        .filter("from_channel IS NOT NULL")
        .groupBy("from_channel", "to_channel")
        .agg(count("*").alias("moves"), count_distinct("userid").alias("user_count"))
        .withColumn(
            "share",
            col("moves") / F.sum("moves").over(Window.partitionBy("from_channel")),
        )
    )


def _count_monthly_users(activity: Activity) -> DataFrame:
    return (
        activity.active()
        .by_month("userid", "channel")
        .groupBy("channel", "month")
        .agg(count_distinct("userid").alias("user_count"))
    )


def _compute_monthly_changes(activity: Activity) -> DataFrame:
    channel_window = Window.partitionBy("channel").orderBy("month")
    is_consecutive = lag("month").over(channel_window) == add_months("month", -1)
    previous_count = when(
        is_consecutive, lag("user_count").over(channel_window)
    ).otherwise(0)
    return (
        _count_monthly_users(activity)
        .withColumn("previous_count", previous_count)
        .withColumn("user_change", expr("user_count - previous_count"))
    )
