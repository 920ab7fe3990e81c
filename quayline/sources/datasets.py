"""Schemas and readers for the raw datasets, each stored as one Parquet file or directory."""

from pyspark.sql import DataFrame, SparkSession

_ANSWER_SCHEMA = (
    "id BIGINT, created_at TIMESTAMP_NTZ, score INT, userid BIGINT, remark STRING"
)

SCHEMAS = {
    "session_timestamp": "sessionid STRING, ts TIMESTAMP_NTZ",
    "user_session_channel": "userid BIGINT, sessionid STRING, channel STRING",
    "nps": _ANSWER_SCHEMA,
    "nps_warehouse": _ANSWER_SCHEMA,
    "nps_changes": f"{_ANSWER_SCHEMA}, extracted_at TIMESTAMP_NTZ",
    "nps_staged_files": "object_id BIGINT, staged_at TIMESTAMP_NTZ, body STRING",
    "forecast_locations": (
        "location_id BIGINT, base_url STRING, lat STRING, lon STRING, skip_blocks STRING, "
        "api_key STRING, time_zone STRING"
    ),
    "forecast_responses": (
        "response_id BIGINT, location_id BIGINT, fetched_at TIMESTAMP_NTZ, http_status INT, "
        "body STRING"
    ),
    "weather_forecast": (
        "location_id BIGINT, date DATE, temp DOUBLE, min_temp DOUBLE, max_temp DOUBLE, "
        "created_at TIMESTAMP_NTZ"
    ),
    "forecast_line_batches": (
        "batch_id BIGINT, location_id BIGINT, handed_at TIMESTAMP_NTZ, lines ARRAY<STRING>"
    ),
    "name_files": (
        "file_id BIGINT, feed_id BIGINT, url STRING, fetched_at TIMESTAMP_NTZ, http_status INT, "
        "body STRING"
    ),
    "name_gender": "feed_id BIGINT, name STRING, gender STRING",
}


def dataset_path(base_path: str, name: str) -> str:
    return f"{base_path}/{name}.parquet"


def read_dataset(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a raw dataset using its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(dataset_path(base_path, name))


def read_documents(spark: SparkSession, base_path: str, name: str) -> DataFrame:
    """Read a dataset with enough partitions to parse its document bodies in parallel.

    Bodies are highly compressible, so a single file split can take many seconds to parse. Datasets
    with too few splits to use the available cores are repartitioned; larger ones are never shuffled.
    """
    documents_df = read_dataset(spark, base_path, name)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        documents_df.repartition(parallelism)
        if 4 * documents_df.rdd.getNumPartitions() <= parallelism
        else documents_df
    )
