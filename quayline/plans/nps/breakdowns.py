"""Net Promoter Score (NPS) breakdowns by time period and by prior respondent activity."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    desc_nulls_last,
    expr,
    last,
    unix_date,
)

from quayline.functions.dates import month_label, truncate_to_month
from quayline.operators.latest import latest_per_key
from quayline.operators.ordered import with_range_slices
from quayline.plans.nps.answers import (
    COUNT_COLUMNS,
    created_day,
    compute_nps_by,
    sum_count_columns,
    with_count_columns,
)
from quayline.plans.sessions.activity import Activity, Sessions

# Standard normal critical value for a two-sided 95% confidence interval.
_Z_SCORE_95 = 1.96


def compute_daily_trend(answers: DataFrame, window_days: int = 30) -> DataFrame:
    """Compute daily NPS and rolling NPS over the trailing window for each day with answers."""
    daily_nps = compute_nps_by(
        with_count_columns(answers.filter("created_at IS NOT NULL")), created_day()
    )
    same_day_metrics = [
        expr(f"max({name}) FILTER (WHERE age = 0) AS {name}")
        for name in (*COUNT_COLUMNS, "nps")
    ]
    return (
        daily_nps.withColumn("age", expr(f"explode(sequence(0, {window_days - 1}))"))
        .groupBy(date_add("created_day", "age").alias("created_day"))
        .agg(
            expr(f"sum(answers) AS answers_{window_days}d"),
            expr(
                f"100 * sum(promoters - detractors) / sum(answers) AS nps_{window_days}d"
            ),
            *same_day_metrics,
        )
        .filter("answers IS NOT NULL")
        .select(*daily_nps.columns, f"answers_{window_days}d", f"nps_{window_days}d")
    )


def compute_score_distribution(answers: DataFrame) -> DataFrame:
    """Return the count and percentage of answers per score, and whether the score is within 0 to 10.

    NPS includes out-of-range scores, so this shows how much they contribute.
    """
    total_answers = answers.agg(count("*")).scalar()
    return (
        answers.groupBy("score")
        .agg(count("*").alias("answers"))
        .withColumn("percent", 100 * col("answers") / total_answers)
        .withColumn("on_scale", expr("coalesce(score BETWEEN 0 AND 10, false)"))
    )


def compute_monthly_nps_by_respondent(answers: DataFrame) -> DataFrame:
    """Compute monthly NPS from each known user's latest answer in the month to avoid double counting.

    ``margin`` is the margin of error (half-width of the 95% confidence interval).
    """
    monthly_answers = answers.filter(
        "userid IS NOT NULL AND created_at IS NOT NULL"
    ).select(
        truncate_to_month("created_at").alias("month"),
        "userid",
        "created_at",
        "id",
        "score",
    )
    latest_answers = latest_per_key(
        monthly_answers, ["month", "userid"], ["created_at", "id"]
    )
    variance = "(promoters + detractors) / answers - pow((promoters - detractors) / answers, 2)"
    return (
        compute_nps_by(
            with_count_columns(latest_answers), month_label("month").alias("date")
        )
        .withColumn(
            "margin", expr(f"{_Z_SCORE_95} * 100 * sqrt(({variance}) / answers)")
        )
        .withColumnRenamed("answers", "respondents")
    )


def compute_nps_by_last_channel(answers: DataFrame, sessions: Sessions) -> DataFrame:
    """Compute NPS by the channel of the respondent's last activity at or before the answer, if any.

    The as-of join is implemented by unioning activity and answers into one timeline per user and
    forward-filling the channel: first within equal-sized slices, then across the slice aggregates
    (one row per slice and channel). This spreads a hot key, such as a shared guest account, over many tasks.
    """
    activity = (
        sessions.active()
        .with_known_channel()
        .by_instant("userid", "channel")
        .drop("sessionid")
    )
    answer_counts = with_count_columns(answers).selectExpr(
        "userid", "created_at AS ts", *COUNT_COLUMNS
    )
    timeline = (
        activity.unionByName(answer_counts, allowMissingColumns=True)
        .groupBy("userid", "ts", "channel")
        .agg(*sum_count_columns())
    )
    slice_totals = (
        _forward_fill_channel(
            with_range_slices(timeline, ["userid"], _timeline_order()),
            "userid",
            "slice",
        )
        .groupBy("userid", "slice", "channel")
        .agg(F.max("ts").alias("ts"), *sum_count_columns())
    )
    return compute_nps_by(_forward_fill_channel(slice_totals, "userid"), "channel")


def compute_nps_by_active_days(
    answers: DataFrame, activity: Activity, window_days: int = 30
) -> DataFrame:
    """Compute NPS by the respondent's number of active days in the window before the answer date."""
    daily_activity = (
        activity.active()
        .by_day("userid")
        .selectExpr("userid", "day", "true AS was_active")
    )
    answer_counts = with_count_columns(
        answers.filter("userid IS NOT NULL AND created_at IS NOT NULL")
    ).selectExpr("userid", "to_date(created_at) AS day", *COUNT_COLUMNS)
    # Aggregate to one row per user and day so the window size is bounded by the number of days.
    user_days = (
        daily_activity.unionByName(answer_counts, allowMissingColumns=True)
        .groupBy("userid", "day")
        .agg(F.max("was_active").alias("was_active"), *sum_count_columns())
    )
    lookback_window = (
        Window.partitionBy("userid")
        .orderBy(unix_date("day"))
        .rangeBetween(-window_days, -1)
    )
    active_days = count("was_active").over(lookback_window).cast("int")
    return compute_nps_by(
        user_days.withColumn("active_days", active_days), "active_days"
    )


def _timeline_order() -> list[Column]:
    """Sort by timestamp. On ties, answers sort last, right after the activity with the lowest channel value."""
    return [col("ts"), desc_nulls_last("channel")]


def _forward_fill_channel(timeline: DataFrame, *partition_columns: str) -> DataFrame:
    """Fill null channels with the last non-null value in the window partition."""
    ordered_window = Window.partitionBy(*partition_columns).orderBy(_timeline_order())
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return timeline.withColumn(
        "channel", last("channel", ignorenulls=True).over(cumulative_window)
    )
