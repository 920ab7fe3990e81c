"""Backfill daily replication in date order, resuming where the last run stopped."""

from datetime import date, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import to_date

from quayline.functions.dates import is_on_any_day
from quayline.operators.loads import upsert
from quayline.operators.reuse import stable_snapshot
from quayline.plans.nps.answers import ANSWER_KEY, ANSWER_VERSION
from quayline.sources.jdbc import Source, rows_on_days
from quayline.sources.tables import Table

_LAST_LOAD_METADATA_KEY = "catch_up_entries"


def log_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        "logical_date DATE, extracted_rows BIGINT, inserted_ids BIGINT, target_ids BIGINT, run_no INT",
    )


def catch_up(
    source: Source,
    target: Table,
    log: Table,
    start_date: date,
    end_date: date,
    days_per_load: int = 31,
) -> DataFrame:
    """Upsert the days from ``start_date`` through ``end_date`` not yet logged as complete; return the log.

    Consecutive days are batched, producing the same table and log as daily loads with far fewer
    rewrites. An interruption loses at most ``days_per_load`` days of work. Each batch's log entries
    are committed with its rows as target table metadata and then copied to the log, so a failure
    between the two steps loses nothing.
    """
    # Safe to collect: the log has one row per calendar day.
    run_no_by_date = dict(
        log.read().selectExpr("string(logical_date)", "run_no").collect()
    )
    unlogged_entries = [
        entry
        for entry in target.notes.get(_LAST_LOAD_METADATA_KEY, [])
        if entry["logical_date"] not in run_no_by_date
    ]
    if unlogged_entries:
        _append_log_entries(log, unlogged_entries)
        run_no_by_date |= {
            entry["logical_date"]: entry["run_no"] for entry in unlogged_entries
        }
    run_no = max(run_no_by_date.values(), default=0) + 1

    requested_days = (
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    )
    pending_days = [
        day for day in requested_days if day.isoformat() not in run_no_by_date
    ]
    for offset in range(0, len(pending_days), days_per_load):
        batch_days = pending_days[offset : offset + days_per_load]
        source_rows = rows_on_days(source, "created_at", batch_days[0], batch_days[-1])
        with stable_snapshot(
            source_rows.filter(is_on_any_day("created_at", batch_days))
        ) as batch:
            entries = _build_log_entries(batch, target, batch_days, run_no)
            upsert(
                target,
                batch,
                ANSWER_KEY,
                ANSWER_VERSION,
                notes={_LAST_LOAD_METADATA_KEY: entries},
            )
        _append_log_entries(log, entries)
    return log.read()


def _build_log_entries(
    batch: DataFrame, target: Table, days: list[date], run_no: int
) -> list[dict]:
    """Build a log entry for each day as if it were loaded separately. Collects only a few counts per day."""
    existing_ids = target.read().select("id")
    if not target.is_unique_by(ANSWER_KEY):
        existing_ids = existing_ids.distinct()
    incoming_ids = batch.select("id", to_date("created_at").alias("day"))
    new_ids = (
        incoming_ids.groupBy("id")
        .agg(F.min("day").alias("day"))
        .join(existing_ids, "id", "left_anti")
    )
    events = incoming_ids.selectExpr("day", "'extracted' AS event").unionByName(
        new_ids.selectExpr("day", "'inserted' AS event")
    )
    counts = {
        (day, event): n
        for day, event, n in events.groupBy("day", "event").count().collect()
    }

    entries = []
    target_id_count = existing_ids.count()
    for day in days:
        target_id_count += counts.get((day, "inserted"), 0)
        entries.append(
            {
                "logical_date": day.isoformat(),
                "extracted_rows": counts.get((day, "extracted"), 0),
                "inserted_ids": counts.get((day, "inserted"), 0),
                "target_ids": target_id_count,
                "run_no": run_no,
            }
        )
    return entries


def _append_log_entries(log: Table, entries: list[dict]) -> None:
    log.append(
        log.spark.createDataFrame(pa.Table.from_pylist(entries)).hint("rebalance")
    )
