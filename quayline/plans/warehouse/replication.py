"""Replicate any source table into the warehouse through staged CSV files."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from quayline.operators.loads import upsert
from quayline.sources.staging import StagingArea
from quayline.sources.tables import Table


def stage_rows(df: DataFrame, staging: StagingArea, target: Table) -> DataFrame:
    """Export ``df`` and read back only those files, applying the target schema by column position."""
    staging.export(df)
    return staging.read_as(target.schema)


def upsert_staged(
    source: DataFrame,
    staging: StagingArea,
    target: Table,
    keys: Sequence[str],
    order_by: str,
) -> DataFrame:
    """Stage ``source`` and upsert it into ``target``, keeping the row with the highest ``order_by`` per key.

    Ties are resolved in favor of the incoming row, then the greater values, so reruns are idempotent.
    """
    upsert(target, stage_rows(source, staging, target), keys, [order_by])
    return target.read()
