"""Session report queries over the raw datasets in the source directory ``sf_dir``."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayline.operators.user_code import map_values
from quayline.plans.sessions import active_users, channels, estimates, facts, lifecycle
from quayline.plans.sessions.activity import Sessions
from quayline.plans.sessions.incremental import MonthlyUserCounts
from quayline.plans.sessions.linked_users import find_linked_groups
from quayline.plans.sessions.return_model import predict_return
from quayline.plans.sessions.rollup import update_rollup, rollup_table
from quayline.sources.datasets import read_dataset
from quayline.sources.folders import new_work_folder
from quayline.sources.tables import create_work_table

SECOND_LOAD_FROM = datetime(2021, 12, 27)
PREDICTED_MONTH = date(2022, 1, 1)
PROJECTED_MONTH = date(2022, 2, 1)


def monthly_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct users per calendar month, ordered by month."""
    return active_users.count_monthly_users(Sessions.read(spark, sf_dir))


def monthly_active_users_by_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct users per channel and month; a user is counted in every channel they used."""
    return active_users.count_monthly_users(
        Sessions.read(spark, sf_dir), by=["channel"]
    )


def monthly_active_users_null_safe(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count monthly users with a null-safe join, to reconcile with results from pandas notebooks."""
    return active_users.count_monthly_users_null_safe(Sessions.read(spark, sf_dir))


def monthly_active_users_incremental(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run two incremental loads and return the stored monthly counts after each."""
    sessions = Sessions.read(spark, sf_dir).active()
    monthly_counts = MonthlyUserCounts(spark, new_work_folder(spark, "monthly-users"))
    initial_counts = monthly_counts.add(
        sessions.before(SECOND_LOAD_FROM).by_month("userid")
    )
    updated_counts = monthly_counts.add(
        sessions.since(SECOND_LOAD_FROM).by_month("userid")
    )
    return initial_counts.withColumnRenamed("user_count", "previous_count").join(
        updated_counts, "date", "right"
    )


def active_users_by_period(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count distinct users and sessions per day, week, month and quarter."""
    return active_users.count_by_period(Sessions.read(spark, sf_dir))


def rolling_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 30-day active users, and stickiness (daily / 30-day users)."""
    return active_users.rolling(Sessions.read(spark, sf_dir))


def active_user_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count users by month and channel, with totals that count each user once."""
    return active_users.with_totals(Sessions.read(spark, sf_dir))


def top_users_by_month(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each month's top ten users by session count, to help spot bots and shared logins."""
    return active_users.get_top_users(Sessions.read(spark, sf_dir))


def channel_growth_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the month-over-month change in users per channel."""
    return channels.growth_trend(Sessions.read(spark, sf_dir))


def channel_trend_similarity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the correlation of month-over-month user changes for each pair of channels."""
    return channels.trend_similarity(Sessions.read(spark, sf_dir))


def channel_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the monthly user overlap for each pair of channels."""
    return channels.overlap(Sessions.read(spark, sf_dir))


def channel_active_users_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Forecast next month's users per channel by linear regression on the last twelve months."""
    return channels.project_monthly_users(Sessions.read(spark, sf_dir), PROJECTED_MONTH)


def channel_users_merged_spellings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count monthly users per normalized channel name, so 'Social' and 'social ' are one channel."""
    return channels.monthly_with_spellings_merged(Sessions.read(spark, sf_dir))


def channel_transitions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count channel-to-channel transitions between each user's consecutive visits."""
    return channels.count_transitions(Sessions.read(spark, sf_dir))


def user_growth_accounting(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count new, retained, returning and churned users per month."""
    return lifecycle.growth_accounting(Sessions.read(spark, sf_dir))


def cohort_retention(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Compute the retention rate of each monthly cohort in subsequent months."""
    return lifecycle.cohort_retention(Sessions.read(spark, sf_dir))


def user_first_last_channel(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the first-touch and last-touch channel of every user."""
    return lifecycle.get_first_and_last_channel(Sessions.read(spark, sf_dir))


def user_return_predict(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each existing user's probability of returning in the next month."""
    return predict_return(Sessions.read(spark, sf_dir), PREDICTED_MONTH)


def linked_user_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group accounts that are transitively linked by shared sessions."""
    return find_linked_groups(read_dataset(spark, sf_dir, "user_session_channel"))


def approx_monthly_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate monthly users with HyperLogLog sketches, per channel and overall."""
    return estimates.monthly_users(Sessions.read(spark, sf_dir))


def approx_rolling_active_users(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Store one user sketch per day and estimate rolling active users from the stored sketches."""
    sketch_table = estimates.daily_sketch_table(
        spark, new_work_folder(spark, "daily-sketches")
    )
    estimates.add_daily_sketches(Sessions.read(spark, sf_dir), sketch_table)
    return estimates.estimate_rolling_users(sketch_table)


def approx_return_gap_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time between a user's visits, per month."""
    return estimates.estimate_return_gap_quantiles(Sessions.read(spark, sf_dir))


def session_facts_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the joined sessions to a fact table partitioned by month."""
    return facts.build_facts(
        Sessions.read(spark, sf_dir), create_work_table(spark, "session-facts")
    )


def user_days_build(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write a rollup of each user's active days and channels, so reports can skip the session join."""
    return update_rollup(
        Sessions.read(spark, sf_dir),
        rollup_table(spark, new_work_folder(spark, "user-days")),
    )


def session_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five earliest joined session rows."""
    return facts.preview_facts(Sessions.read(spark, sf_dir))


def session_join_audit(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit the session join for dropped rows and fan-out."""
    return facts.audit_join(Sessions.read(spark, sf_dir))


def session_long_running(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find sessions spanning more than 24 hours, which inflate the active-user counts."""
    return facts.find_long_running_sessions(Sessions.read(spark, sf_dir))


def session_custom_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Add day and month labels to each session timestamp using plain Python functions."""
    times = read_dataset(spark, sf_dir, "session_timestamp")
    formatters = {
        "day_label": lambda ts: f"{ts.year}-{ts.month:02}-{ts.day:02}",
        "month_label": lambda ts: f"{ts.year}-{ts.month:02}",
    }
    for output_column, formatter in formatters.items():
        times = map_values(times, formatter, "ts", "STRING", output_column)
    return times
