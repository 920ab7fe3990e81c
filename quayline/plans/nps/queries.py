"""NPS jobs and reports that run on the raw datasets in ``sf_dir``.

Jobs write to their own tables in the work folder and never modify the raw datasets.
"""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayline.operators.user_code import snapshot_query
from quayline.plans.nps import breakdowns, changes, drift, staged_files, summary
from quayline.plans.nps.answers import (
    BY_DAY,
    BY_MONTH,
    MAX_DETRACTOR_SCORE,
    answer_table,
)
from quayline.plans.nps.catch_up import catch_up, log_table
from quayline.plans.nps.history import build_history
from quayline.plans.sessions.activity import Sessions
from quayline.sources.datasets import dataset_path, read_dataset, read_documents
from quayline.sources.folders import new_work_folder
from quayline.sources.landing import LandingFolder
from quayline.sources.tables import Table, create_work_table

FIRST_MISSED_DAY = date(2021, 12, 27)
FIRST_RUN_LAST_DAY = date(2022, 1, 10)
LAST_MISSED_DAY = date(2022, 1, 31)
DETRACTORS_SINCE = datetime(2021, 11, 27)


def create_seeded_answer_table(spark: SparkSession, sf_dir: str) -> Table:
    """Create a target table seeded with the warehouse answers."""
    table = answer_table(spark, new_work_folder(spark, "answers"), BY_MONTH)
    return table.adopt(dataset_path(sf_dir, "nps_warehouse"))


def nps_catchup_resume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Backfill in two runs, the second resuming where the first stopped, and return the run log."""
    source = _read_source(spark, sf_dir)
    target = create_seeded_answer_table(spark, sf_dir)
    run_log = log_table(spark, new_work_folder(spark, "catch-up-log"))
    catch_up(source, target, run_log, FIRST_MISSED_DAY, FIRST_RUN_LAST_DAY)
    return catch_up(source, target, run_log, FIRST_MISSED_DAY, LAST_MISSED_DAY)


def nps_summary_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot the warehouse answers and rebuild the NPS summary from them."""
    return summary.rebuild_summary(
        "SELECT * FROM IDENTIFIER(:answers)",
        {"answers": _create_warehouse_view(spark, sf_dir)},
        create_work_table(spark, "snapshot"),
        create_work_table(spark, "summary"),
    )


def nps_query_snapshot(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Snapshot recent detractors using a SQL query with a parameterized table name and values."""
    return snapshot_query(
        "SELECT * FROM IDENTIFIER(:answers) WHERE score <= :highest AND created_at >= :since",
        {
            "answers": _create_warehouse_view(spark, sf_dir),
            "highest": MAX_DETRACTOR_SCORE,
            "since": DETRACTORS_SINCE,
        },
        create_work_table(spark, "snapshot"),
    )


def nps_upsert_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Upsert all extracted changes in one batch and return the outcome for each id."""
    return changes.apply_changes(
        _read_changes(spark, sf_dir), create_seeded_answer_table(spark, sf_dir)
    )


def nps_latest_per_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate the warehouse table after append loads, keeping the latest record per id."""
    return changes.deduplicate_answers(create_seeded_answer_table(spark, sf_dir))


def nps_version_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the version history of every changed answer."""
    return build_history(
        _read_changes(spark, sf_dir), create_work_table(spark, "answer-history")
    )


def nps_late_arrivals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Summarize late-arriving rows per extract."""
    return changes.summarize_late_arrivals(_read_changes(spark, sf_dir))


def nps_replica_diff(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ids whose rows differ between the warehouse and the source."""
    return drift.diff_replica(
        _read_source(spark, sf_dir), _read_warehouse(spark, sf_dir)
    )


def nps_repair_drifted_days(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Partition the warehouse table by day and reload the days that differ from the source."""
    target = answer_table(spark, new_work_folder(spark, "answers"), BY_DAY)
    target.replace(_read_warehouse(spark, sf_dir))
    return drift.repair_drifted_days(_read_source(spark, sf_dir), target)


def nps_apply_deletes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the warehouse table after applying source deletes, with no delete threshold."""
    return drift.apply_deletes(
        _read_source(spark, sf_dir), create_seeded_answer_table(spark, sf_dir)
    )


def nps_staged_validation(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Validate every staged file without loading it."""
    return staged_files.get_validation_results(
        staged_files.parse_and_validate(
            read_documents(spark, sf_dir, "nps_staged_files")
        )
    )


def nps_staged_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the staged files to a landing folder and bulk-load the valid ones."""
    landing = LandingFolder(spark, new_work_folder(spark, "staged-files"), ".csv")
    landing.land(read_documents(spark, sf_dir, "nps_staged_files"), "object_id")
    return staged_files.bulk_load(
        landing.read("object_id"),
        create_work_table(spark, "loaded"),
        create_work_table(spark, "quarantine"),
    )


def nps_score(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute overall NPS directly from the source, for reconciliation with the warehouse summary."""
    return summary.summarize(_read_source(spark, sf_dir))


def nps_score_distribution(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the score distribution, including null and out-of-range scores."""
    return breakdowns.compute_score_distribution(_read_source(spark, sf_dir))


def nps_monthly_by_respondent(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute monthly NPS and its margin of error, using one answer per user per month."""
    return breakdowns.compute_monthly_nps_by_respondent(_read_source(spark, sf_dir))


def nps_daily_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute daily and rolling 30-day NPS."""
    return breakdowns.compute_daily_trend(_read_source(spark, sf_dir))


def nps_by_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute NPS by the respondent's last-touch channel."""
    return breakdowns.compute_nps_by_last_channel(
        _read_source(spark, sf_dir), Sessions.read(spark, sf_dir)
    )


def nps_by_activity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute NPS by the respondent's number of active days in the 30 days before answering."""
    return breakdowns.compute_nps_by_active_days(
        _read_source(spark, sf_dir), Sessions.read(spark, sf_dir)
    )


def _read_source(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "nps")


def _read_warehouse(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "nps_warehouse")


def _create_warehouse_view(spark: SparkSession, sf_dir: str) -> str:
    view_name = "warehouse_answers"
    _read_warehouse(spark, sf_dir).createOrReplaceTempView(view_name)
    return view_name


def _read_changes(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_dataset(spark, sf_dir, "nps_changes")
