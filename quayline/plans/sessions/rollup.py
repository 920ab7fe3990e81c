"""A materialized activity rollup that avoids recomputing the session join for every report."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayline.functions.dates import truncate_to_month
from quayline.operators.loads import append_missing
from quayline.plans.sessions import active_users, channels, lifecycle
from quayline.plans.sessions.activity import Activity, Sessions
from quayline.sources.tables import Table

# Reports that can run on the rollup because they need neither session IDs nor the time of day.
REPORTS = {
    "rolling_active_users": active_users.rolling,
    "active_user_totals": active_users.with_totals,
    "channel_growth_trend": channels.growth_trend,
    "channel_trend_similarity": channels.trend_similarity,
    "channel_overlap": channels.overlap,
    "channel_users_merged_spellings": channels.monthly_with_spellings_merged,
    "user_growth_accounting": lifecycle.growth_accounting,
    "cohort_retention": lifecycle.cohort_retention,
}


@dataclass(frozen=True)
class Rollup(Activity):
    """An ``Activity`` backed by the rows of a ``rollup_table``, requiring no join."""

    rows: DataFrame

    def active(self) -> "Rollup":
        return self

    def with_known_channel(self) -> "Rollup":
        return Rollup(self.rows.filter("channel IS NOT NULL"))

    def on_days(self, start_date: date, end_date: date) -> "Rollup":
        return Rollup(self.rows.filter(self.rows["day"].between(start_date, end_date)))

    def by_month(self, *owner_columns: str) -> DataFrame:
        return self.rows.select(truncate_to_month("day").alias("month"), *owner_columns)

    def by_day(self, *owner_columns: str) -> DataFrame:
        return self.rows.select("day", *owner_columns)


def rollup_table(spark: SparkSession, path: str) -> Table:
    """Define the rollup table, with one row per day, active user and channel."""
    return Table(
        spark, path, "day DATE, userid BIGINT, channel STRING", "trunc(day, 'month')"
    )


def update_rollup(sessions: Sessions, rollup: Table) -> DataFrame:
    """Append new activity from ``sessions`` to the rollup and return the full table.

    Loads may overlap, so a daily run can pass ``sessions.since(...)`` with a lookback for late data.
    """
    append_missing(
        rollup,
        sessions.active().by_day("userid", "channel").drop("sessionid").distinct(),
    )
    return rollup.read()
