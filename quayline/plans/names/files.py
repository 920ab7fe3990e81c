"""Parse and validate name files: a header, then ``name,gender`` lines with no quoting or trimming."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, get, posexplode, size, split
from pyspark.sql.types import StructType, VarcharType

from quayline.functions import csv_text
from quayline.operators.reuse import evaluate_once

NAME_WIDTH = 32
GENDER_WIDTH = 8
FILE_SCHEMA = (
    StructType()
    .add("name", VarcharType(NAME_WIDTH))
    .add("gender", VarcharType(GENDER_WIDTH))
)
DOWNLOAD_ORDER = ("fetched_at", "file_id")


def lines_after_header() -> Column:
    """Return the lines of ``body`` after the header as an array, which is empty for a null body."""
    return F.filter(
        csv_text.lines(expr("coalesce(body, '')")), lambda line, index: index > 0
    )


def data_lines(files: DataFrame) -> DataFrame:
    """Explode ``body`` into one row per non-empty line, skipping the header.

    ``body`` is replaced by ``line_no``, ``line``, ``well_formed`` (whether the field count matches
    the schema) and the parsed ``FILE_SCHEMA`` columns.
    """
    exploded = files.select("*", posexplode(lines_after_header()).alias("pos", "line"))
    fields = split("line", ",")
    return exploded.filter("line <> ''").select(
        *files.drop("body").columns,
        expr("pos + 2 AS line_no"),
        "line",
        (size(fields) == len(FILE_SCHEMA)).alias("well_formed"),
        *[
            get(fields, index).alias(name)
            for index, name in enumerate(FILE_SCHEMA.names)
        ],
    )


def parse_name_rows(files: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse well-formed lines into rows of ``passthrough_columns`` followed by the ``FILE_SCHEMA`` columns."""
    lines = data_lines(files.select(*passthrough_columns, "body"))
    return lines.filter("well_formed").select(*passthrough_columns, *FILE_SCHEMA.names)


def validate_files(files: DataFrame) -> DataFrame:
    """Add each file's line and error counts, first invalid line number and ``accepted`` flag.

    An accepted file contains a line break and no invalid lines. Validation runs row by row, so it
    needs no shuffle.
    """
    valid_or_empty_pattern = (
        rf"\A(?:[^,]{{0,{NAME_WIDTH}}},[^,]{{0,{GENDER_WIDTH}}})?\z"
    )

    def build_error_count_sql(condition: str, alias: str) -> str:
        return f"bigint(size(filter(_faulty_fields, fields -> {condition}))) AS {alias}"

    # A single regex validates most lines; only invalid lines are split to classify their errors.
    return (
        files.withColumn("_lines", evaluate_once(lines_after_header()))
        .withColumn(
            "_faulty",
            evaluate_once(
                F.filter("_lines", lambda line: ~line.rlike(valid_or_empty_pattern))
            ),
        )
        .withColumn(
            "_faulty_fields", expr("transform(_faulty, line -> split(line, ','))")
        )
        .selectExpr(
            *files.columns,
            "bigint(size(array_remove(_lines, ''))) AS data_lines",
            build_error_count_sql("size(fields) <> 2", "bad_shape"),
            build_error_count_sql(
                f"size(fields) = 2 AND length(fields[0]) > {NAME_WIDTH}", "long_names"
            ),
            build_error_count_sql(
                f"size(fields) = 2 AND length(fields[1]) > {GENDER_WIDTH}",
                "long_genders",
            ),
            "array_position(_lines, get(_faulty, 0)) + 1 AS first_bad_line",
            r"coalesce(contains(body, '\n'), false) AND size(_faulty) = 0 AS accepted",
        )
    )
