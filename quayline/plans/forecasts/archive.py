"""Export and ingest saved responses as a JSON archive or as comma-separated handover lines."""

import uuid
from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, date_format, expr, split

from quayline.functions.numbers import format_plain_decimal
from quayline.operators.reuse import evaluate_once, spooled
from quayline.plans.forecasts.handover import typed_line
from quayline.plans.forecasts.responses import (
    TEMPERATURES,
    decode,
    explode_forecast_days,
    get_rejected_responses,
    get_valid_responses,
)
from quayline.sources.datasets import SCHEMAS
from quayline.sources.folders import Folder
from quayline.sources.tables import Table

LINE_DATE_FORMAT = "yyyy/MM/dd"
_ARCHIVE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}


def write_archive(responses: DataFrame, folder: str, run_id: str) -> None:
    """Archive a run's responses as JSON Lines, with many per file and each body stored verbatim.

    The run's folder is renamed into place only after the write completes, so reruns are idempotent.
    """
    archive = Folder(responses.sparkSession, folder)
    run_folder = f"run-{quote(run_id, safe='')}"
    if not archive.has(run_folder):
        staging_folder = f"_draft-{uuid.uuid4().hex}"
        responses.write.options(**_ARCHIVE_OPTIONS).json(
            f"{archive.path}/{staging_folder}"
        )
        archive.rename(staging_folder, run_folder)


def ingest_archive(folder: str, target: Table, quarantine: Table) -> DataFrame:
    """Flatten an archive into one row per entry, quarantining invalid responses in full."""
    reader = target.spark.read.schema(SCHEMAS["forecast_responses"])
    responses = reader.options(
        **_ARCHIVE_OPTIONS, mode="FAILFAST", recursiveFileLookup=True
    ).json(folder)
    rejected_body = expr("IF(verdict = 'ok', NULL, body)")
    with spooled(decode(responses).withColumn("body", rejected_body)) as decoded:
        quarantine.recreate(get_rejected_responses(decoded))
        forecasts = explode_forecast_days(
            get_valid_responses(decoded), skip_first=False, keep_undatable=True
        )
        target.recreate(
            forecasts.select(
                "response_id", "pos", "location_id", "fetched_at", "date", *TEMPERATURES
            )
        )
    return target.read()


def format_text_lines(responses: DataFrame) -> DataFrame:
    """Format each valid entry as a line such as ``2021/12/02,4,-0.5,6.25``, without losing precision."""
    forecasts = explode_forecast_days(
        get_valid_responses(decode(responses)), skip_first=False
    )
    temperatures = [format_plain_decimal(name) for name in TEMPERATURES]
    line = concat_ws(",", date_format("date", LINE_DATE_FORMAT), *temperatures)
    return forecasts.select("response_id", "pos", line.alias("line"))


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write lines as headerless text files. The output folder must not already exist."""
    lines.select("line").write.text(folder)


def load_lines(folder: str, target: Table, quarantine: Table) -> DataFrame:
    """Load a folder of comma-separated forecast lines as typed rows.

    Empty lines are skipped. Lines that don't parse as a date and three numbers are quarantined.
    """
    lines = target.spark.read.text(folder).toDF("line").filter("line <> ''")
    df = lines.withColumn("day", evaluate_once(typed_line(split("line", ","))))
    with spooled(df.withColumn("line", expr("IF(day IS NULL, line, NULL)"))) as parsed:
        quarantine.recreate(parsed.select("line").dropna().hint("rebalance"))
        target.recreate(parsed.filter("day IS NOT NULL").select("day.*"))
    return target.read()
