"""Bulk-load headerless CSV files staged by upstream systems. Invalid files are rejected in full."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, get, size, struct, transform, when
from pyspark.sql.types import StructType

from quayline.functions import csv_text
from quayline.operators.reuse import evaluate_once, spooled
from quayline.sources.datasets import SCHEMAS
from quayline.sources.tables import Table


def parse_and_validate(files: DataFrame, schema: StructType | None = None) -> DataFrame:
    """Parse each file's ``body`` by column position into the ``parsed`` array and validate it.

    ``verdict`` is the first matching status of 'bad_quoting', 'bad_shape' (wrong field count) and
    'bad_value' (missing id or failed cast), otherwise 'ok'. Each file is validated within a single
    row, so no shuffle is needed.
    """
    schema = schema or StructType.fromDDL(SCHEMAS["nps"])

    def cast_fields(fields: Column) -> Column:
        values = [
            csv_text.try_cast_field(get(fields, position), column.dataType).alias(
                column.name
            )
            for position, column in enumerate(schema)
        ]
        return struct(fields.alias("fields"), struct(*values).alias("row"))

    def validate_record(record: Column) -> Column:
        fields, row = record["fields"], record["row"]
        cast_failures = [
            get(fields, position).isNotNull() & row[name].isNull()
            for position, name in enumerate(schema.names)
        ]
        error_code = when(size(fields) != len(schema), "bad_shape").when(
            reduce(or_, cast_failures, row["id"].isNull()), "bad_value"
        )
        return struct(row.alias("row"), error_code.alias("fault"))

    body = col("body")
    raw_records = transform(csv_text.records(body), csv_text.fields)
    parsed = when(
        csv_text.has_valid_quoting(body),
        transform(transform(raw_records, cast_fields), validate_record),
    )
    return files.withColumn("parsed", evaluate_once(parsed)).selectExpr(
        "*",
        """CASE WHEN parsed IS NULL THEN 'bad_quoting'
                WHEN array_contains(parsed.fault, 'bad_shape') THEN 'bad_shape'
                WHEN array_contains(parsed.fault, 'bad_value') THEN 'bad_value'
                ELSE 'ok' END AS verdict""",
        "CAST(array_size(parsed) AS BIGINT) AS records",
        "CAST(array_size(array_compact(parsed.fault)) AS BIGINT) AS bad_records",
    )


def get_validation_results(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.select("object_id", "verdict", "records", "bad_records")


def get_valid_rows(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.filter("verdict = 'ok'").selectExpr(
        "object_id", "inline(parsed.row)"
    )


def get_invalid_files(parsed_files: DataFrame) -> DataFrame:
    return parsed_files.filter("verdict <> 'ok'").select("object_id", "verdict", "body")


def bulk_load(files: DataFrame, target: Table, quarantine: Table) -> DataFrame:
    """Load valid files into ``target``, tagging each row with its file id, and quarantine the rest."""
    rejected_body = expr("IF(verdict = 'ok', NULL, body)")
    # Rebalance to merge the many small partitions produced by small input files.
    with spooled(
        parse_and_validate(files).withColumn("body", rejected_body).hint("rebalance")
    ) as parsed_files:
        quarantine.recreate(get_invalid_files(parsed_files))
        target.recreate(get_valid_rows(parsed_files))
    return target.read()
