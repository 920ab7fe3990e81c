"""Order rows globally by an integer column without shuffling the table into a single partition."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    get,
    lag,
    lit,
    percentile_approx,
    row_number,
    split,
    when,
)

from quayline.llm.steps import unique_column_name
from quayline.operators.hot_keys import get_shuffle_partitions

_MIN_ID = -(2**63)


@dataclass(frozen=True)
class IdRanges:
    """Contiguous ranges of ``column`` with roughly equal row counts. Nulls sort first.

    ``ends`` holds each range's maximum id and ``sizes`` its row count. Both are literals in the query
    plan, so a retried task sees the same rows in its range.
    """

    column: str
    ends: Sequence[int]
    sizes: Sequence[int]

    @classmethod
    def of(
        cls, df: DataFrame, column: str, num_ranges: int | None = None
    ) -> "IdRanges":
        """Compute up to ``num_ranges`` ranges (default: one per shuffle partition) in two scans of the ids."""
        num_ranges = num_ranges or get_shuffle_partitions(df)
        ids = df.select(_id(column).alias("id"))
        quantiles = _array_literal(
            [i / num_ranges for i in range(1, num_ranges + 1)], "double"
        )
        boundaries = ids.agg(
            percentile_approx("id", quantiles, max(10_000, 4 * num_ranges))
        ).first()[0] or [0]
        range_stats = (
            ids.groupBy(_count_below(boundaries, col("id")))
            .agg(F.max("id"), count("*"))
            .collect()
        )
        _, ends, sizes = zip(*sorted(range_stats or [(0, 0, 0)]))
        return cls(column, ends, sizes)

    @property
    def total(self) -> int:
        return sum(self.sizes)

    def index(self) -> Column:
        """Return the index of the range that contains each row."""
        return _count_below(self.ends, _id(self.column))

    def with_row_number(
        self, df: DataFrame, output_col: str, ties: Sequence[str]
    ) -> DataFrame:
        """Add a zero-based global row number, ordered by id and then by the ``ties`` columns."""
        partition_col = unique_column_name("part", df)
        partitioned = df.withColumn(partition_col, self.index()).repartitionById(
            len(self.ends), partition_col
        )
        local_rank = row_number().over(
            Window.partitionBy(partition_col).orderBy(self.column, *ties)
        )
        return partitioned.withColumn(
            output_col, self._rows_before(partition_col) + local_rank - 1
        ).drop(partition_col)

    def with_predecessor(
        self, df: DataFrame, value_col: str, lag_col: str, index_col: str
    ) -> DataFrame:
        """Add the previous row's ``value_col`` as ``lag_col`` and a global row number as ``index_col``.

        Rows are ordered by id, then ``value_col``. The lag wraps around, so the first row gets the last row's
        value. The last row of each range is replicated to the next range, so only one shuffle is needed.
        """
        partition_col = unique_column_name("part", df)
        replica_col = unique_column_name("guest", df)
        is_range_end = _array_literal(self.ends)[col(partition_col)] == _id(self.column)
        replica_flags = when(is_range_end, lit([False, True])).otherwise(lit([False]))
        partitioned = (
            df.withColumn(partition_col, self.index())
            .withColumn(replica_col, explode(replica_flags))
            .withColumn(
                partition_col,
                (col(partition_col) + col(replica_col).cast("int")) % len(self.ends),
            )
            .repartitionById(len(self.ends), partition_col)
        )
        window = Window.partitionBy(partition_col).orderBy(
            desc(replica_col), self.column, value_col
        )
        local_rank = count_if(~col(replica_col)).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )
        columns = {
            lag_col: lag(value_col).over(window),
            index_col: self._rows_before(partition_col) + local_rank - 1,
        }
        return (
            partitioned.withColumns(columns)
            .filter(~col(replica_col))
            .drop(partition_col, replica_col)
        )

    def _rows_before(self, partition_col: str) -> Column:
        return _array_literal(list(accumulate(self.sizes, initial=0)))[
            col(partition_col)
        ]


def _id(column: str) -> Column:
    return coalesce(col(column).cast("bigint"), lit(_MIN_ID))


def _array_literal(values: Sequence[float], element_type: str = "bigint") -> Column:
    """Build an array literal, passing all values to the JVM in one call regardless of length."""
    return split(lit(",".join(map(repr, values))), ",").cast(f"array<{element_type}>")


def _count_below(sorted_bounds: Sequence[int], value: Column) -> Column:
    """Count the ascending ``sorted_bounds`` that are less than ``value``, using binary search."""
    bounds_array = _array_literal(sorted_bounds)
    strides = [2**power for power in reversed(range(len(sorted_bounds).bit_length()))]
    return aggregate(
        _array_literal(strides, "int"),
        lit(0),
        lambda acc, stride: when(
            get(bounds_array, acc + stride - 1) < value, acc + stride
        ).otherwise(acc),
    )
