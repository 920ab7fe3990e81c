"""Approximate metrics from mergeable sketches, for dashboards where exact counts are too slow."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from quayline.functions.dates import month_label, truncate_to_month, seconds_between
from quayline.operators.ordered import with_range_slices, with_previous
from quayline.plans.sessions.activity import Activity, Sessions
from quayline.sources.tables import Table

# 2^14 HyperLogLog registers give a standard error of 0.8% and use at most 16 KB per sketch.
_SKETCH_PRECISION = 14
# Bounds the relative rank error of approximate quantiles at 1/2000.
_QUANTILE_ACCURACY = 2000


def monthly_users(activity: Activity) -> DataFrame:
    """Estimate distinct users per month and channel, and per month across all channels.

    Only sketches are shuffled after the join. Monthly totals merge the per-channel sketches.
    """
    sketches = (
        activity.active()
        .by_month("userid", "channel")
        .groupBy("month", "channel")
        .agg(_user_sketch())
    )
    return (
        sketches.groupingSets([["month", "channel"], ["month"]], "month", "channel")
        .agg(
            (grouping("channel") == 1).alias("all_channels"),
            hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate"),
        )
        .select(
            month_label("month").alias("date"),
            "all_channels",
            "channel",
            "user_estimate",
        )
    )


def daily_sketch_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, "day DATE, users BINARY")


def add_daily_sketches(activity: Activity, sketch_table: Table) -> None:
    """Merge activity into one stored sketch per day. Safe for late-arriving and duplicate data."""
    new_sketches = activity.active().by_day("userid").groupBy("day").agg(_user_sketch())
    sketch_table = sketch_table.pinned()
    all_sketches = sketch_table.read().unionByName(new_sketches)
    sketch_table.replace(
        all_sketches.groupBy("day").agg(hll_union_agg("users").alias("users"))
    )


def estimate_users_between(
    sketch_table: Table, start_date: date, end_date: date
) -> DataFrame:
    """Estimate distinct users in an inclusive date range, using only the stored sketches."""
    sketches = sketch_table.read().filter(col("day").between(start_date, end_date))
    return sketches.agg(
        hll_sketch_estimate(hll_union_agg("users")).alias("user_estimate")
    )


def estimate_rolling_users(
    sketch_table: Table, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Estimate rolling and cumulative distinct users per day, using only the stored sketches."""
    # The window is unpartitioned, but holds only one sketch per calendar day.
    day_window = Window.orderBy(unix_date("day"))
    frame_starts = {f"estimate_{length}d": 1 - length for length in window_days}
    frame_starts["estimate_to_date"] = Window.unboundedPreceding
    estimates = [
        hll_sketch_estimate(
            hll_union_agg("users").over(day_window.rangeBetween(start, 0))
        ).alias(name)
        for name, start in frame_starts.items()
    ]
    return sketch_table.read().select(col("day").alias("activity_day"), *estimates)


def estimate_return_gap_quantiles(sessions: Sessions) -> DataFrame:
    """Estimate monthly quantiles of the gap, in seconds, since each user's previous activity."""
    visits = sessions.active().by_instant("userid").select("userid", "ts").distinct()
    gaps = (
        with_previous(
            with_range_slices(visits, ["userid"], ["ts"]),
            ["userid"],
            ["ts"],
            "ts",
            "since",
        )
        .filter("since IS NOT NULL")
        .select(
            truncate_to_month("ts").alias("month"),
            seconds_between("ts", "since").alias("gap"),
        )
    )
    quantiles = percentile_approx("gap", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY)
    return (
        gaps.groupBy("month")
        .agg(count("*").alias("gap_count"), quantiles.alias("q"))
        .withColumn("date", month_label("month"))
        .selectExpr("date", "gap_count", "q[0] AS p50", "q[1] AS p90", "q[2] AS p99")
    )


def _user_sketch() -> Column:
    return hll_sketch_agg("userid", _SKETCH_PRECISION).alias("users")
