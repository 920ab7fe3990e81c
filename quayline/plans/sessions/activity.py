"""Join session timestamps to session owners to provide the input for all user metrics."""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array_append,
    bool_or,
    col,
    collect_set,
    explode,
    isnull,
    lag,
    row_number,
    to_date,
    when,
)

from quayline.functions.dates import truncate_to_month, on_days, timestamp_literal
from quayline.operators.joins import salted_join
from quayline.sources.datasets import read_dataset


class Activity(ABC):
    """Interface to user activity by time and channel, consumed by the user reports."""

    @abstractmethod
    def active(self) -> "Activity":
        """Filter to activity with a non-null user id and timestamp."""

    @abstractmethod
    def with_known_channel(self) -> "Activity":
        """Filter to activity with a non-null channel."""

    @abstractmethod
    def on_days(self, start_date: date, end_date: date) -> "Activity":
        """Filter to an inclusive date range, using a predicate that is pushed down to the scan."""

    @abstractmethod
    def by_month(self, *owner_columns: str) -> DataFrame:
        """Return ``month`` with ``userid`` or ``channel`` as requested. May contain duplicates."""

    @abstractmethod
    def by_day(self, *owner_columns: str) -> DataFrame:
        """Return ``day`` with ``userid`` or ``channel`` as requested. May contain duplicates."""

    def user_months(self) -> DataFrame:
        """Return each user's distinct active months."""
        return self.active().by_month("userid").select("userid", "month").distinct()

    def user_days(self) -> DataFrame:
        """Return each user's distinct active days."""
        return self.active().by_day("userid").select("userid", "day").distinct()


@dataclass(frozen=True)
class Sessions(Activity):
    """Activity backed by ``times`` (sessionid, ts) and ``owners`` (userid, sessionid, channel).

    ``sessionid`` is not unique on either side, so a plain join would fan out. The join methods
    first deduplicate one or both sides to the grain a report needs, which also removes the skew
    caused by a stuck session. Results may still contain multiple rows per user.
    """

    times: DataFrame
    owners: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Sessions":
        return cls(
            read_dataset(spark, folder, "session_timestamp"),
            read_dataset(spark, folder, "user_session_channel"),
        )

    def active(self) -> "Sessions":
        return Sessions(
            self.times.filter("ts IS NOT NULL"),
            self.owners.filter("userid IS NOT NULL"),
        )

    def with_known_channel(self) -> "Sessions":
        return Sessions(self.times, self.owners.filter("channel IS NOT NULL"))

    def on_days(self, start_date: date, end_date: date) -> "Sessions":
        return Sessions(
            self.times.filter(on_days("ts", start_date, end_date)), self.owners
        )

    def before(self, cutoff: datetime) -> "Sessions":
        return Sessions(
            self.times.filter(col("ts") < timestamp_literal(cutoff)), self.owners
        )

    def since(self, cutoff: datetime) -> "Sessions":
        return Sessions(
            self.times.filter(col("ts") >= timestamp_literal(cutoff)), self.owners
        )

    def by_month(self, *owner_columns: str) -> DataFrame:
        """Return (sessionid, month, ...) rows. Each owner row matches at most once per calendar month."""
        months = self.times.select(
            "sessionid", truncate_to_month("ts").alias("month")
        ).distinct()
        return months.join(self.owners.select("sessionid", *owner_columns), "sessionid")

    def by_day(
        self, *owner_columns: str, hot: Sequence[str] | None = None
    ) -> DataFrame:
        """Return distinct (sessionid, day, ...) rows.

        By default each side is shuffled to deduplicate and again to join, where AQE can split a skewed
        session. If ``hot`` provides the hot session ids in ``owners``, one shuffle can do both.
        """
        days = self.times.select("sessionid", to_date("ts").alias("day"))
        owners = self.owners.select("sessionid", *owner_columns)
        if hot is None:
            return days.distinct().join(owners.distinct(), "sessionid")
        owners = owners.distinct() if hot else _deduplicate_by_session(owners)
        joined = salted_join(
            owners, deduplicate_periods(days, "day"), "sessionid", hot=hot
        )
        return joined.select("sessionid", "day", *owner_columns)

    def by_instant(self, *owner_columns: str) -> DataFrame:
        """Return (sessionid, ts, ...) rows. Each timestamp row matches once per distinct owner."""
        owners = self.owners.select("sessionid", *owner_columns).distinct()
        return salted_join(self.times.select("sessionid", "ts"), owners, "sessionid")


def deduplicate_periods(df: DataFrame, period_column: str) -> DataFrame:
    """Deduplicate rows and partition by the non-period columns, so joins or windows on them need no shuffle.

    Duplicates are dropped map-side, and each collected set is bounded by the number of calendar periods.
    """
    key_columns = [name for name in df.columns if name != period_column]
    non_null_periods = collect_set(period_column)
    all_periods = when(
        bool_or(isnull(period_column)), array_append(non_null_periods, None)
    ).otherwise(non_null_periods)
    return df.groupBy(*key_columns).agg(explode(all_periods).alias(period_column))


def with_previous_period(df: DataFrame, period_column: str) -> DataFrame:
    """Add ``previous``, the latest earlier period that has the same values in the other columns.

    Input rows must be distinct, so each window holds at most one row per period, even for a hot key.
    """
    key_columns = [name for name in df.columns if name != period_column]
    period_window = Window.partitionBy(*key_columns).orderBy(period_column)
    return df.withColumn("previous", lag(period_column).over(period_window))


def _deduplicate_by_session(owners: DataFrame) -> DataFrame:
    """Deduplicate rows using the shuffle and sort that a join on ``sessionid`` already requires."""
    dedup_window = Window.partitionBy(owners.columns).orderBy("sessionid")
    numbered = owners.repartition("sessionid").withColumn(
        "copy", row_number().over(dedup_window)
    )
    return numbered.filter("copy = 1").drop("copy")
