"""Find postings that share a signature with another posting.

There is roughly one posting per word and few of them match, so postings are shuffled as packed binary blocks,
one per batch and signature range, and only matches are expanded into rows. A signature that is frequent
within a batch is already known to match, so only one placeholder is sent to its range. This limits skew:
however common a signature is, it contributes at most a few postings per batch to its range.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import from_arrow_schema

from quayline.llm.arrays import (
    to_binary_array,
    flat_bytes,
    mix,
    row_sums,
    run_offsets,
    scale,
)
from quayline.llm.tasks import slices
from quayline.operators.hot_keys import get_shuffle_partitions

SignatureFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]

_POSTINGS_PER_RANGE = 1_000_000
_BATCH_FREQUENCY_THRESHOLD = 4
_PLACEHOLDER_NODE = -1


def estimate_range_count(df: DataFrame, num_postings: int) -> int:
    """Return a range count that keeps all tasks busy and fits each range's postings in worker memory."""
    num_partitions = get_shuffle_partitions(df)
    return num_partitions * (num_postings // (num_partitions * _POSTINGS_PER_RANGE) + 1)


def group_by_range(df: DataFrame, range_id: Column) -> GroupedData:
    """Group rows by range id, distributing the ranges evenly across partitions."""
    return (
        df.withColumn("range", range_id)
        .repartitionById(get_shuffle_partitions(df), "range")
        .groupBy("range")
    )


def find_matching_postings(
    sets: DataFrame, signature_fn: SignatureFunction, dtype: np.dtype, num_postings: int
) -> DataFrame:
    """Return postings that share a signature with another, where at least one of the two is not ``shortened``.

    ``signature_fn`` returns the 64-bit signatures and postings for a batch of sets. ``num_postings`` is the
    estimated total across all batches. The result may include a few false positives.
    """
    num_ranges = estimate_range_count(sets, num_postings)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in slices(batch["text"]):
                yield from _blocks(*signature_fn(batch[batch_slice]), num_ranges)

    def match_range(blocks: pa.Table) -> pa.Table:
        matches = _match_signatures(
            _unpack_postings(blocks.filter(~pc.field("settled")), dtype)
        )
        return _to_arrow_table(
            np.append(
                matches, _unpack_postings(blocks.filter(pc.field("settled")), dtype)
            )
        )

    blocks = sets.mapInArrow(
        pack_batches, "range INT, settled BOOLEAN, postings BINARY"
    )
    schema = from_arrow_schema(_to_arrow_table(np.zeros(0, dtype)).schema)
    return group_by_range(blocks, col("range")).applyInArrow(match_range, schema)


def _blocks(
    signatures: np.ndarray, postings: np.ndarray, num_ranges: int
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(signatures)
    signatures = signatures[order]
    postings = postings.take(order)
    postings["signature"] = signatures.astype(postings.dtype["signature"])
    offsets = run_offsets(signatures)
    is_prematched = np.repeat(
        np.diff(offsets) >= _BATCH_FREQUENCY_THRESHOLD, np.diff(offsets)
    )
    prematched = postings.compress(is_prematched)
    yield _pack_postings(prematched, scale(mix(prematched["node"]), num_ranges), True)

    placeholder_indices = offsets[:-1][is_prematched[offsets[:-1]]]
    (
        postings["node"][placeholder_indices],
        postings["shortened"][placeholder_indices],
    ) = (_PLACEHOLDER_NODE, False)
    is_prematched[placeholder_indices] = False
    yield _pack_postings(
        postings.compress(~is_prematched),
        scale(signatures[~is_prematched], num_ranges),
        False,
    )


def _pack_postings(
    postings: np.ndarray, range_ids: np.ndarray, is_prematched: bool
) -> pa.RecordBatch:
    """Pack one block per range, keeping each set's postings together so their shared fields compress well."""
    order = np.sort(
        range_ids << 40 | (postings["node"] & 0xFFF) << 28 | np.arange(len(range_ids))
    ) & (2**28 - 1)
    block_offsets = run_offsets(range_ids[order])
    payloads = to_binary_array(
        postings.take(order).view(np.uint8), block_offsets * postings.itemsize
    )
    return pa.record_batch(
        {
            "range": range_ids[order[block_offsets[:-1]]].astype(np.int32),
            "settled": np.full(len(payloads), is_prematched),
            "postings": payloads.cast(pa.binary()),
        }
    )


def _unpack_postings(blocks: pa.Table, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(flat_bytes(blocks["postings"].combine_chunks())[0], dtype)


def _match_signatures(postings: np.ndarray) -> np.ndarray:
    signatures = np.ascontiguousarray(postings["signature"])
    order = np.argsort(signatures)
    offsets = run_offsets(signatures[order])
    has_match = (np.diff(offsets) > 1) & (
        row_sums(~postings["shortened"][order], offsets) > 0
    )
    matches = postings.take(np.sort(order[np.repeat(has_match, np.diff(offsets))]))
    return matches.compress(matches["node"] != _PLACEHOLDER_NODE)


def _to_arrow_table(postings: np.ndarray) -> pa.Table:
    return pa.table(
        {name: np.ascontiguousarray(postings[name]) for name in postings.dtype.names}
    )
