"""Type 2 slowly changing dimension (SCD) history of the answer versions that an upsert overwrites."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lag, lead, row_number, struct

from quayline.operators.hot_keys import find_hot_keys, route_hot_keys
from quayline.operators.ordered import with_range_slices, with_row_number, with_previous
from quayline.plans.nps.answers import ANSWER_COLUMNS, ANSWER_KEY
from quayline.sources.tables import Table

_VERSION_ORDER = ["valid_from"]
_IS_NEW_STATE = "state IS DISTINCT FROM state_before"


def build_history(changes: DataFrame, history_table: Table) -> DataFrame:
    """Write numbered versions of each answer, with validity intervals based on extract time.

    An unchanged record does not create a version. The current version has a null ``valid_to``.
    """
    deliveries = changes.distinct().select(
        "id",
        struct(*ANSWER_COLUMNS[1:]).alias("state"),
        col("extracted_at").alias("valid_from"),
    )
    versions = route_hot_keys(
        deliveries,
        "id",
        find_hot_keys(changes, "id"),
        _build_versions,
        _build_versions_in_slices,
    )
    history_table.recreate(
        versions.select("id", "version_no", "state.*", "valid_from", "valid_to")
    )
    return history_table.read()


def _build_versions(deliveries: DataFrame) -> DataFrame:
    id_window = Window.partitionBy("id").orderBy(*_VERSION_ORDER)
    return (
        deliveries.withColumn("state_before", lag("state").over(id_window))
        .filter(_IS_NEW_STATE)
        .withColumn("version_no", row_number().over(id_window))
        .withColumn("valid_to", lead("valid_from").over(id_window))
    )


def _build_versions_in_slices(deliveries: DataFrame) -> DataFrame:
    slices = with_range_slices(deliveries, ANSWER_KEY, _VERSION_ORDER)
    state_changes = with_previous(
        slices, ANSWER_KEY, _VERSION_ORDER, "state", "state_before"
    ).filter(_IS_NEW_STATE)
    versions = with_row_number(state_changes, ANSWER_KEY, _VERSION_ORDER, "position")
    end_times = versions.selectExpr(
        "id", "position - 1 AS position", "valid_from AS valid_to"
    )
    intervals = versions.join(end_times, ["id", "position"], "left")
    return intervals.withColumn("version_no", col("position").cast("int")).drop(
        "position"
    )
