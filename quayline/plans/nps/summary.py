"""The one-row Net Promoter Score summary table."""

from collections.abc import Mapping
from datetime import date
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from quayline.operators.checks import has_rows
from quayline.operators.user_code import snapshot_query
from quayline.plans.nps.answers import compute_nps_by, with_count_columns
from quayline.plans.nps.replication import upsert_days
from quayline.sources.jdbc import Source
from quayline.sources.staging import StagingArea
from quayline.sources.tables import Table

SUMMARY_SCHEMA = "positive FLOAT, negative FLOAT, nps INT"


def summarize(answers: DataFrame) -> DataFrame:
    """Compute the answer count, promoter and detractor percentages, and NPS.

    NPS is rounded to the nearest integer, with ties away from zero. Integer arithmetic prevents
    floating-point error from rounding a tie the wrong way.
    """
    return compute_nps_by(with_count_columns(answers)).selectExpr(
        "answers",
        "float(100 * promoters / answers) AS positive",
        "float(100 * detractors / answers) AS negative",
        """int((200 * (promoters - detractors) + IF(promoters < detractors, -answers, answers))
               DIV (2 * answers)) AS nps""",
    )


def rebuild_summary(
    query: str, parameters: Mapping[str, Any], snapshot: Table, summary: Table
) -> DataFrame:
    """Snapshot the answers that ``query`` selects and summarize them.

    Raises if the query returns no rows, leaving the previous summary unchanged.
    """
    return _publish(
        snapshot_query(query, parameters, snapshot), summary, SUMMARY_SCHEMA
    )


def replicate_and_rebuild(
    source: Source,
    staging: StagingArea,
    target: Table,
    summary: Table,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Upsert a date range and, only if that succeeds, summarize the whole target."""
    answers = upsert_days(source, staging, target, start_date, end_date)
    return _publish(answers, summary, f"answers BIGINT, {SUMMARY_SCHEMA}")


def _publish(answers: DataFrame, summary: Table, schema: str) -> DataFrame:
    has_rows(answers)
    summary.recreate(summarize(answers), StructType.fromDDL(schema))
    return summary.read()
