"""The warehouse table of survey answers and Net Promoter Score (NPS) calculations."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, to_date

from quayline.sources.datasets import SCHEMAS
from quayline.sources.tables import Table

ANSWER_KEY = ("id",)
ANSWER_VERSION = ("created_at",)
ANSWER_COLUMNS = ("id", "created_at", "score", "userid", "remark")
COUNT_COLUMNS = ("answers", "promoters", "detractors")

BY_DAY = "to_date(created_at)"
BY_MONTH = "trunc(to_date(created_at), 'month')"

MIN_PROMOTER_SCORE = 9
MAX_DETRACTOR_SCORE = 6


def answer_table(
    spark: SparkSession, path: str, partition_by: str | None = BY_DAY
) -> Table:
    """Define an answer table. Use ``BY_MONTH`` to write fewer files when daily volume is low."""
    return Table(spark, path, SCHEMAS["nps"], partition_by)


def with_count_columns(answers: DataFrame) -> DataFrame:
    """Add ``COUNT_COLUMNS`` as 0/1 indicators. A null score counts only toward ``answers``."""
    return answers.selectExpr(
        "*",
        "1L AS answers",
        f"IF(score >= {MIN_PROMOTER_SCORE}, 1L, 0L) AS promoters",
        f"IF(score <= {MAX_DETRACTOR_SCORE}, 1L, 0L) AS detractors",
    )


def sum_count_columns() -> list[Column]:
    return [F.sum(name).alias(name) for name in COUNT_COLUMNS]


def compute_nps_by(answer_counts: DataFrame, *group_columns: Column | str) -> DataFrame:
    """Sum the counts per group and compute the unrounded ``nps``, excluding groups without answers."""
    return (
        answer_counts.groupBy(*group_columns)
        .agg(*sum_count_columns())
        .filter("answers > 0")
        .withColumn("nps", expr("100 * (promoters - detractors) / answers"))
    )


def created_day() -> Column:
    return to_date("created_at").alias("created_day")
