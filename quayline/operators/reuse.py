"""Caching and materialization helpers that avoid recomputation."""

from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode

from quayline.sources.folders import Folder, new_work_folder


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write ``rows`` to the shared work folder and read them back.

    This truncates the lineage, tolerates executor loss, and gives the optimizer accurate size
    statistics.
    """
    return _write_and_read_back(rows, new_work_folder(rows.sparkSession, label))


@contextmanager
def spooled(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` to temporary files that are deleted on exit.

    Unlike caching, this is suitable for DataFrames as large as the full input.
    """
    parent, _, name = new_work_folder(rows.sparkSession, "spool").rpartition("/")
    try:
        yield _write_and_read_back(rows, f"{parent}/{name}")
    finally:
        Folder(rows.sparkSession, parent).remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch or an aggregate within a ``with`` block. Lost partitions are recomputed."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def stable_snapshot(rows: DataFrame) -> AbstractContextManager[DataFrame]:
    """Ensure every action in a ``with`` block sees the same rows, even if the source is a live database."""
    # Count the files in the JVM, since a large table has too many paths to transfer to Python.
    is_file_based = len(rows._jdf.inputFiles()) > 0
    return nullcontext(rows) if rows.is_cached or is_file_based else spooled(rows)


def evaluate_once(expression: Column) -> Column:
    """Wrap an expensive expression so that it is evaluated once per row when selected.

    Predicate pushdown inlines a regular projection into every filter pushed through it. Generators
    are not inlined, and this one yields exactly one row per input row.
    """
    return explode(array(expression))


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
