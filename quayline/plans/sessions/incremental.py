"""An incrementally updated table of monthly active users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from quayline.functions.dates import month_label
from quayline.operators.distinct_counts import update_distinct_counts
from quayline.sources.tables import Table


class MonthlyUserCounts:
    """Maintains the monthly ``counts`` table, optionally per channel, and its ``users`` state table."""

    def __init__(self, spark: SparkSession, path: str, by_channel: bool = False):
        self._group_by = ["date", "channel"] if by_channel else ["date"]
        group_schema = ", ".join(f"{name} STRING" for name in self._group_by)
        self.counts = Table(
            spark,
            f"{path}/counts",
            f"{group_schema}, user_count BIGINT",
            partition_by="date",
        )
        self.users = Table(
            spark,
            f"{path}/users",
            f"{group_schema}, userid BIGINT",
            partition_by="date",
        )

    def add(self, activity: DataFrame) -> DataFrame:
        """Merge ``Sessions.by_month`` rows, recompute only the affected months and return all counts."""
        update_distinct_counts(
            activity.withColumn("date", month_label("month")),
            self.users,
            self.counts,
            self._group_by,
            count("userid").alias("user_count"),
        )
        return self.counts.read()
