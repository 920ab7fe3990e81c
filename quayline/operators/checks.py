"""Data quality checks that fail a load before it is published."""

from pyspark.sql import DataFrame

from quayline.sources.tables import Check


class DataQualityError(ValueError):
    """Raised when data fails a quality check and must not be published."""


def has_rows(rows: DataFrame) -> None:
    if rows.isEmpty():
        raise DataQualityError("there are no rows")


def unique(*keys: str) -> Check:
    """Return a check that each combination of ``keys`` is unique."""

    def check(rows: DataFrame) -> None:
        duplicate = rows.groupBy(*keys).count().filter("count > 1").first()
        if duplicate is not None:
            raise DataQualityError(f"a key is repeated: {duplicate.asDict()}")

    return check
