"""Shuffle a corpus into shards using a keyed permutation of its row numbers.

The permutation is a Feistel network over the smallest square domain that covers all row numbers. An
out-of-range output is passed through the network again until it is back in range (cycle walking;
Black and Rogaway, "Ciphers with Arbitrary Finite Domains"). The mapping between row number and
(shard, slot) can be computed in both directions, so no lookup table has to be stored.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from quayline.llm.id_ranges import IdRanges
from quayline.operators.reuse import evaluate_once

_FEISTEL_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A seeded, invertible permutation of ``range(size)``, implemented as column expressions."""

    size: int
    seed: int

    def forward(self, index: Column) -> Column:
        def apply_round(value: Column, round_key: Column) -> Column:
            left = _div(value, self._side)
            right = value % self._side
            return (
                right * self._side + (left + self._noise(round_key, right)) % self._side
            )

        return self._walk(index, sequence(lit(1), lit(_FEISTEL_ROUNDS)), apply_round)

    def backward(self, position: Column) -> Column:
        def invert_round(value: Column, round_key: Column) -> Column:
            right = _div(value, self._side)
            mixed = value % self._side
            return (
                pmod(mixed - self._noise(round_key, right), self._side) * self._side
                + right
            )

        return self._walk(
            position, sequence(lit(_FEISTEL_ROUNDS), lit(1)), invert_round
        )

    @property
    def _side(self) -> int:
        return math.isqrt(max(self.size - 1, 0)) + 1

    def _noise(self, round_key: Column, half: Column) -> Column:
        return pmod(
            xxhash64(lit(self.seed).cast("bigint"), round_key, half), self._side
        )

    def _walk(
        self,
        start: Column,
        round_keys: Column,
        round_fn: Callable[[Column, Column], Column],
    ) -> Column:
        """Apply the Feistel rounds, cycle walking until the result is in range.

        Each out-of-range value is visited at most once, so the number of such values bounds both the
        length of a walk and the number of rows that need one.
        """

        def permute_if_out_of_range(value: Column, _: Column) -> Column:
            return when(value < self.size, value).otherwise(
                aggregate(round_keys, value, round_fn)
            )

        def cycle_walk(value: Column) -> Column:
            iterations = array_repeat(lit(0), self._side**2 - self.size)
            return when(value < self.size, value).otherwise(
                aggregate(iterations, value, permute_if_out_of_range)
            )

        return aggregate(round_keys, start.cast("bigint"), round_fn, cycle_walk)


def assign_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row.

    Shard sizes differ by at most one row, and each shard's slots are contiguous from 0. Rows are numbered
    by ``doc_id``, then ``text``, nulls first, so the result does not depend on how the input is
    partitioned. Duplicate rows get separate slots.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    ranges = IdRanges.of(docs, "doc_id")
    position = col("slot")
    return (
        ranges.with_row_number(
            docs.drop("row_number", "shard", "slot"), "row_number", ties=["text"]
        )
        .withColumn(
            "slot",
            evaluate_once(Permutation(ranges.total, seed).forward(col("row_number"))),
        )
        .withColumns(
            {"shard": (position % shards).cast("int"), "slot": _div(position, shards)}
        )
    )


def row_number_at(
    shard: Column, slot: Column, rows: int, shards: int, seed: int = 0
) -> Column:
    """Return the row number that ``assign_shards`` maps to a shard and slot. ``rows`` is the total row count."""
    return Permutation(rows, seed).backward(slot * shards + shard)


def write_shards(
    sharded_docs: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write a new Parquet dataset partitioned by shard, with each file sorted by slot.

    Tasks write slot ranges rather than whole shards, so parallelism is not limited by the shard count.
    """
    repartitioned = sharded_docs.repartition("shard", _div(col("slot"), rows_per_file))
    writer = repartitioned.sortWithinPartitions("shard", "slot").write.option(
        "maxRecordsPerFile", rows_per_file
    )
    writer.parquet(path, partitionBy="shard")


def _div(value: Column, divisor: int) -> Column:
    return call_function("div", value, lit(divisor))
