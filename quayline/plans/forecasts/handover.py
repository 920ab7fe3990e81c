"""Load comma-separated lines from the transform step, accepting or rejecting each batch as a whole."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, get, size, struct, transform, translate
from pyspark.sql.types import DateType, DoubleType

from quayline.functions import csv_text
from quayline.operators.loads import upsert
from quayline.operators.reuse import evaluate_once, spooled
from quayline.plans.forecasts.responses import FORECAST_KEY, TEMPERATURES
from quayline.sources.tables import Table


def typed_line(fields: Column) -> Column:
    """Parse fields into a forecast struct, or null unless they are a yyyy/MM/dd date and three finite numbers."""
    # Swap "/" and "-" so that yyyy/MM/dd parses as ISO and input already in ISO format is rejected.
    date_col = csv_text.try_cast_field(
        translate(get(fields, 0), "/-", "-/"), DateType()
    )
    temp_cols = [
        csv_text.try_cast_field(get(fields, index), DoubleType()) for index in (1, 2, 3)
    ]
    parsed = struct(
        date_col.alias("date"),
        *[col.alias(name) for col, name in zip(temp_cols, TEMPERATURES)]
    )

    def is_valid(record: Column) -> Column:
        temp_finite, min_finite, max_finite = (
            F.abs(record[name]) < float("inf") for name in TEMPERATURES
        )
        return (
            (size(fields) == 4)
            & record["date"].isNotNull()
            & temp_finite
            & min_finite
            & max_finite
        )

    return get(F.filter(array(parsed), is_valid), 0)


def parse_batches(batches: DataFrame) -> DataFrame:
    """Replace ``lines`` with typed ``days`` and a ``verdict`` of 'no_lines', 'bad_line' or 'ok'.

    The first line covers the day of the API call and is skipped without parsing, as are zero-length lines.
    """
    fields = expr(
        "transform(filter(lines, (line, i) -> i > 0 AND NOT line <=> ''), line -> split(line, ','))"
    )
    parsed = batches.withColumn("days", evaluate_once(transform(fields, typed_line)))
    verdict_sql = """CASE WHEN coalesce(array_size(lines), 0) = 0 THEN 'no_lines'
                      WHEN exists(days, day -> day IS NULL) THEN 'bad_line' ELSE 'ok' END"""
    return parsed.withColumn("verdict", expr(verdict_sql)).drop("lines")


def merge_batches(batches: DataFrame, target: Table, rejects: Table) -> DataFrame:
    """Upsert the latest forecast per location and date, and write invalid batches to ``rejects``.

    Rows are versioned by their handover time, so late-arriving and replayed batches are safe.
    """
    with spooled(parse_batches(batches)) as parsed:
        rejects.recreate(
            parsed.filter("verdict <> 'ok'").drop("days").hint("rebalance")
        )
        forecasts = parsed.filter("verdict = 'ok'").selectExpr(
            "*", "posexplode(days) AS (pos, day)"
        )
        forecasts = forecasts.selectExpr(
            "location_id", "day.*", "handed_at AS created_at", "batch_id", "pos"
        )
        upsert(
            target,
            forecasts,
            FORECAST_KEY,
            ["created_at"],
            batch_order=["batch_id", "pos"],
        )
    return target.read()
