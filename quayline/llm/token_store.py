"""Tokenize a corpus into raw binary shards with a minimal perfect hash index, and read it back.

Each task writes the shard for one document id range, and each index partition is built by one task
from a bounded number of keys. See ``token_files`` for the file format.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import replace
from itertools import accumulate, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, struct
from tokenizers import Tokenizer

from quayline.llm.arrays import to_binary_array, lengths_to_offsets, run_offsets
from quayline.llm.corpus import sanitize_text
from quayline.llm.id_ranges import IdRanges
from quayline.llm.steps import write_table
from quayline.llm.tasks import cache_per_worker, slices, limit_arrow_batch_size
from quayline.llm.text_encoder import TextEncoder
from quayline.llm.token_files import (
    MANIFEST_FILE,
    INDEX_RECORD_DTYPE,
    TokenFiles,
    fingerprints,
)
from quayline.llm.word_cache import Encoder, append_id
from quayline.operators.hot_keys import get_shuffle_partitions
from quayline.sources.folders import Folder

_LOCATION_SCHEMA = "doc_id BIGINT, shard INT, offset BIGINT, n_tokens BIGINT"
_IDS_PER_READ = 1 << 20


def write_tokens(
    docs_df: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    shards: int | None = None,
    keys_per_index_part: int = 100_000,
) -> TokenFiles:
    """Write each row's token ids, followed by ``end_id``, to a new folder in ascending ``doc_id`` order.

    Null or empty text produces only ``end_id``. Null ``doc_id`` values sort first, and duplicates are
    ordered by text. All rows are stored and appear in scans, but only the first row of each non-null
    ``doc_id`` is indexed. Writes at most ``shards`` shards, by default one per shuffle partition.
    """
    spark = docs_df.sparkSession
    folder = Folder(spark, path)
    if folder.last_name("*"):
        raise FileExistsError(folder.path)
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer_json = tokenizer.to_str()
    ranges = IdRanges.of(docs_df, "doc_id", shards)
    id_type = "<u2" if max(end_id, *tokenizer.get_vocab().values()) < 2**16 else "<u4"
    files = TokenFiles(
        folder.path,
        id_type,
        max(ranges.total // keys_per_index_part + 1, len(ranges.ends)),
    )

    limit_arrow_batch_size(spark)
    get_encoder = cache_per_worker(spark, lambda: TextEncoder(tokenizer_json).encode)
    locations_df = write_table(
        _write_shards(docs_df, ranges, files, get_encoder, end_id),
        f"{folder.path}/directory",
    )
    _write_index(locations_df, files)

    shard_sizes = dict(locations_df.groupBy("shard").sum("n_tokens").collect())
    shard_starts = list(
        accumulate((shard_sizes[shard] for shard in range(len(shard_sizes))), initial=0)
    )
    manifest = {
        "id_type": id_type,
        "index_parts": files.index_parts,
        "shard_starts": shard_starts,
    }
    folder.create_text(MANIFEST_FILE, json.dumps(manifest))
    return replace(files, shard_starts=shard_starts)


def lookup_tokens(keys_df: DataFrame, files: TokenFiles) -> DataFrame:
    """Look up documents in the index, returning one row per distinct ``doc_id`` in ``keys_df`` that is found.

    The columns are ``doc_id``, ``start`` (global token offset), ``n_tokens``, ``shard`` and ``ids``
    (packed little-endian unsigned 32-bit integers).
    """

    def lookup_locations(group: pa.Table) -> pa.Table:
        doc_ids = group["doc_id"].to_numpy()
        is_stored, records = files.find(group["part"][0].as_py(), fingerprints(doc_ids))
        return pa.table(
            _build_location_columns(
                doc_ids[is_stored],
                records["shard"],
                records["offset"],
                records["n_tokens"],
            )
        )

    doc_ids_df = keys_df.select(col("doc_id").cast("bigint")).distinct()
    return _read_tokens_at_locations(
        _group_by_index_part(doc_ids_df, files).applyInArrow(
            lookup_locations, _LOCATION_SCHEMA
        ),
        files,
    )


def scan_tokens(spark: SparkSession, files: TokenFiles) -> DataFrame:
    """Read all stored rows, with the same schema as ``lookup_tokens``."""
    return _read_tokens_at_locations(
        spark.read.schema(_LOCATION_SCHEMA).parquet(f"{files.root}/directory"), files
    )


def _write_shards(
    docs_df: DataFrame,
    ranges: IdRanges,
    files: TokenFiles,
    get_encoder: Callable[[], Encoder],
    end_id: int,
) -> DataFrame:
    """Write one shard per task and return the location of each row."""

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        shard, batches = first_batch["shard"][0].as_py(), chain([first_batch], batches)
        doc_ids, lengths = [], []

        def encode_batches() -> Iterator[np.ndarray]:
            for batch in batches:
                doc_ids.append(pa.concat_arrays([batch["doc_id"]]))
                for row_slice in slices(batch["text"]):
                    ids, offsets = append_id(
                        *get_encoder()(batch["text"][row_slice]), end_id
                    )
                    lengths.append(np.diff(offsets))
                    yield ids

        files.write_shard(shard, encode_batches())
        n_tokens = np.concatenate(lengths)
        shards = np.full(len(n_tokens), shard)
        yield pa.record_batch(
            _build_location_columns(
                pa.concat_arrays(doc_ids),
                shards,
                lengths_to_offsets(n_tokens)[:-1],
                n_tokens,
            )
        )

    return (
        docs_df.select(
            col("doc_id").cast("bigint"),
            sanitize_text().alias("text"),
            ranges.index().alias("shard"),
        )
        .repartitionById(len(ranges.ends), "shard")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _LOCATION_SCHEMA)
    )


def _write_index(locations_df: DataFrame, files: TokenFiles) -> None:
    def write_index_part(group: pa.Table) -> pa.Table:
        records = np.zeros(len(group), INDEX_RECORD_DTYPE)
        records["fingerprint"] = fingerprints(group["doc_id"].to_numpy())
        for name in ("shard", "offset", "n_tokens"):
            records[name] = group[name].to_numpy()
        files.write_index(group["part"][0].as_py(), records)
        return group.select(["part"])[:1]

    first_locations_df = locations_df.groupBy("doc_id").agg(
        F.min(struct("shard", "offset", "n_tokens")).alias("place")
    )
    written_parts_df = _group_by_index_part(
        first_locations_df.select("doc_id", "place.*"), files
    ).applyInArrow(write_index_part, "part INT")
    for part in set(range(files.index_parts)) - {
        row.part for row in written_parts_df.collect()
    }:
        files.write_index(part, np.zeros(0, INDEX_RECORD_DTYPE))


def _group_by_index_part(df: DataFrame, files: TokenFiles):
    @arrow_udf("int")
    def index_part(doc_ids: pa.Array) -> pa.Array:
        return pa.array(files.index_part(fingerprints(doc_ids.to_numpy())), pa.int32())

    keyed_df = df.filter("doc_id IS NOT NULL").withColumn("part", index_part("doc_id"))
    return keyed_df.repartitionById(
        min(files.index_parts, get_shuffle_partitions(df)), "part"
    ).groupBy("part")


def _read_tokens_at_locations(locations_df: DataFrame, files: TokenFiles) -> DataFrame:
    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shard = batch["shard"][0].as_py()
            boundaries = run_offsets(
                lengths_to_offsets(batch["n_tokens"].to_numpy())[:-1] // _IDS_PER_READ
            )
            for chunk in (
                batch[start:end] for start, end in zip(boundaries, boundaries[1:])
            ):
                offsets = chunk["offset"].to_numpy()
                lengths = chunk["n_tokens"].to_numpy()
                ids = files.read_ids(shard, offsets, lengths).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "start": offsets + files.shard_starts[shard],
                        "n_tokens": lengths,
                        "shard": chunk["shard"],
                        "ids": to_binary_array(
                            ids, 4 * lengths_to_offsets(lengths)
                        ).cast(pa.binary()),
                    }
                )

    sorted_df = locations_df.repartitionById(
        len(files.shard_starts), "shard"
    ).sortWithinPartitions("offset")
    return sorted_df.mapInArrow(
        read_partition,
        "doc_id BIGINT, start BIGINT, n_tokens BIGINT, shard INT, ids BINARY",
    )


def _build_location_columns(
    doc_ids, shards: np.ndarray, offsets: np.ndarray, n_tokens: np.ndarray
) -> dict:
    return {
        "doc_id": doc_ids,
        "shard": shards.astype(np.int32),
        "offset": offsets.astype(np.int64),
        "n_tokens": n_tokens.astype(np.int64),
    }
