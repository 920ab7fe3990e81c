"""Streaming jobs that update NPS survey answers and the daily score."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from quayline.operators.latest import latest_per_key
from quayline.operators.loads import deduplicate_table, merge_latest_versions, upsert
from quayline.operators.reuse import cached
from quayline.plans.nps import staged_files
from quayline.plans.nps.answers import (
    ANSWER_KEY,
    ANSWER_VERSION,
    COUNT_COLUMNS,
    created_day,
    compute_nps_by,
    with_count_columns,
)
from quayline.sources.tables import Table
from quayline.streaming.batches import MicroBatch, Progress, for_each_batch

# State is partitioned by id range. Ids are assigned sequentially, so a batch touches few partitions.
IDS_PER_PARTITION = 1_000_000

_CHANGE_ORDER = (*ANSWER_VERSION, "extracted_at")


def upsert_changes(
    changes: DataFrame,
    target: Table,
    progress: Progress,
    ids_per_partition: int = IDS_PER_PARTITION,
) -> StreamingQuery:
    """Upsert extracted changes incrementally, with the same result as processing them in one batch.

    The target doesn't record which extract a row came from, so a narrow state table tracks the latest
    version of each id. This prevents an old, late-arriving extract from winning a tie against a newer one.
    The target is deduplicated by id even if there is no new input.
    """
    deduplicate_table(target, ANSWER_KEY, ANSWER_VERSION)
    state_table = _version_table(
        target.spark, f"{progress.folder}/applied-versions", ids_per_partition
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            latest_per_key(batch.rows, ANSWER_KEY, _CHANGE_ORDER)
        ) as incoming_df:
            partitions = state_table.partitions_of(incoming_df)
            state_df = state_table.read(partitions)
            latest_versions_df = state_df.select(
                "id", struct(*_CHANGE_ORDER).alias("best")
            )
            is_stale = coalesce(struct(*_CHANGE_ORDER) < col("best"), lit(False))
            with cached(
                incoming_df.join(latest_versions_df, "id", "left")
                .filter(~is_stale)
                .drop("best")
            ) as updates_df:
                upsert(target, updates_df, ANSWER_KEY, ANSWER_VERSION)
            state_table.replace(
                merge_latest_versions(state_df, incoming_df, ANSWER_KEY, _CHANGE_ORDER),
                partitions=partitions,
            )

    return for_each_batch(changes, process_batch, progress)


def daily_score_table(spark: SparkSession, path: str) -> Table:
    return Table(
        spark,
        path,
        "created_day DATE, answers BIGINT, promoters BIGINT, detractors BIGINT, nps DOUBLE",
    )


def track_daily_score(
    changes: DataFrame,
    summary: Table,
    progress: Progress,
    ids_per_partition: int = IDS_PER_PARTITION,
) -> StreamingQuery:
    """Maintain NPS by creation date, counting only the latest version of each answer.

    Each batch subtracts superseded versions from the daily counts and adds the new ones, so the
    summary never needs a full recomputation from all answers.
    """
    state_path = f"{progress.folder}/current-versions"
    state_table = _version_table(
        summary.spark, state_path, ids_per_partition, "score INT"
    )

    def process_batch(batch: MicroBatch) -> None:
        with cached(
            latest_per_key(batch.rows, ANSWER_KEY, _CHANGE_ORDER)
        ) as incoming_df:
            partitions = state_table.partitions_of(incoming_df)
            state_df = state_table.read(partitions)
            if not batch.is_in(summary):
                before_df = state_df.join(incoming_df, "id", "left_semi")
                after_df = merge_latest_versions(
                    before_df, incoming_df, ANSWER_KEY, _CHANGE_ORDER
                )
                counts_df = (
                    summary.read()
                    .drop("nps")
                    .unionByName(_build_daily_deltas(before_df, sign=-1))
                    .unionByName(_build_daily_deltas(after_df, sign=1))
                )
                summary.replace(
                    compute_nps_by(counts_df, "created_day"), notes=batch.note
                )
            state_table.replace(
                merge_latest_versions(state_df, incoming_df, ANSWER_KEY, _CHANGE_ORDER),
                partitions=partitions,
            )

    return for_each_batch(
        changes.select(state_table.schema.names), process_batch, progress
    )


def file_quarantine_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, "object_id BIGINT, verdict STRING, body STRING")


def append_staged_files(
    files: DataFrame,
    target: Table,
    quarantine: Table,
    progress: Progress,
    ids_per_partition: int = IDS_PER_PARTITION,
) -> StreamingQuery:
    """Append the rows of each valid staged file exactly once, and quarantine invalid files in full.

    A state table of processed object ids also filters out files redelivered in a later batch.
    """
    state_table = Table(
        target.spark,
        f"{progress.folder}/handled-files",
        "object_id BIGINT, verdict STRING, records BIGINT, bad_records BIGINT",
        f"object_id DIV {ids_per_partition}",
    )

    def process_batch(batch: MicroBatch) -> None:
        processed_df = state_table.read(state_table.partitions_of(batch.rows))
        new_files_df = batch.rows.dropDuplicates(["object_id"]).join(
            processed_df, "object_id", "left_anti"
        )
        with cached(
            staged_files.parse_and_validate(new_files_df, target.schema)
        ) as parsed_df:
            batch.append_once(target, staged_files.get_valid_rows(parsed_df))
            batch.append_once(quarantine, staged_files.get_invalid_files(parsed_df))
            batch.append_once(
                state_table, staged_files.get_validation_results(parsed_df)
            )

    return for_each_batch(files.select("object_id", "body"), process_batch, progress)


def _version_table(
    spark: SparkSession, path: str, ids_per_partition: int, *extra_columns: str
) -> Table:
    schema = ", ".join(
        [
            "id BIGINT, created_at TIMESTAMP_NTZ, extracted_at TIMESTAMP_NTZ",
            *extra_columns,
        ]
    )
    return Table(spark, path, schema, f"id DIV {ids_per_partition}")


def _build_daily_deltas(answers_df: DataFrame, sign: int) -> DataFrame:
    signed_counts = [(sign * col(name)).alias(name) for name in COUNT_COLUMNS]
    return with_count_columns(answers_df).select(created_day(), *signed_counts)
