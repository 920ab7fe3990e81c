"""Apply incremental extracts of new and updated answers, and report on late-arriving data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, expr

from quayline.operators.latest import latest_per_key
from quayline.operators.loads import upsert_with_outcomes
from quayline.operators.reuse import materialize
from quayline.plans.nps.answers import ANSWER_KEY, ANSWER_VERSION
from quayline.sources.tables import Table


def apply_changes(changes: DataFrame, target: Table) -> DataFrame:
    """Upsert extracted changes and return the written rows with the upsert outcome for each id.

    Ties on ``created_at`` are broken by the latest ``extracted_at``.
    """
    return upsert_with_outcomes(
        target, changes, ANSWER_KEY, ANSWER_VERSION, ["extracted_at"]
    )


def deduplicate_answers(target: Table) -> DataFrame:
    """Keep only the latest row per id in the target; return those rows with each id's original row count."""
    target = target.pinned()
    latest_with_counts = latest_per_key(
        target.read(), ANSWER_KEY, ANSWER_VERSION, count("*").alias("stored_rows")
    )
    deduplicated = materialize(latest_with_counts, "latest-answers")
    target.replace(deduplicated, unique_by=ANSWER_KEY)
    return deduplicated


def summarize_late_arrivals(changes: DataFrame) -> DataFrame:
    """For each extract, count the late rows that a previous-day load would miss and report the maximum age."""
    counts_by_age = changes.groupBy(
        "extracted_at",
        expr("datediff(to_date(extracted_at), to_date(created_at)) AS age"),
    ).agg(count_distinct("id").alias("ids"))
    return counts_by_age.groupBy("extracted_at").agg(
        expr("sum(IF(age <= 1, ids, 0)) AS on_time_rows"),
        expr("sum(IF(age > 1, ids, 0)) AS late_rows"),
        expr("sum(IF(age IS NULL, ids, 0)) AS undated_rows"),
        expr("count_if(age > 1) AS late_days"),
        F.max("age").alias("max_age_days"),
    )
