"""Token store file format and key-based lookups that do not require a Spark session.

``manifest.json``   The ``TokenFiles`` fields. Written last to mark the store as complete.
``ids/N.bin``       Shard ``N``: raw little-endian token ids, concatenated across documents.
``index/N.mph``     Index partition ``N``: the key count, the perfect hash function's pilots, and
                    one ``INDEX_RECORD_DTYPE`` record per slot.
``directory/``      A Parquet listing of all stored rows, used for scans.
"""

import json
import uuid
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import quote

import numpy as np
import pyarrow as pa

from quayline.llm import perfect_hash
from quayline.llm.arrays import mix, scale
from quayline.sources.landing import open_storage

MANIFEST_FILE = "manifest.json"
INDEX_RECORD_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("n_tokens", "<u4"), ("shard", "<u4")]
)

_KEY_COUNT_DTYPE = np.dtype("<i8")


def fingerprints(doc_ids: np.ndarray) -> np.ndarray:
    """Hash document ids to collision-free fingerprints, so index lookups have no false positives."""
    return mix(doc_ids)


@dataclass(frozen=True)
class TokenFiles:
    """Reader and writer for a token store's shard and index files.

    ``shard_starts`` holds the global token offset of each shard, followed by the total token count.
    """

    root: str
    id_type: str
    index_parts: int
    shard_starts: Sequence[int] = ()

    @classmethod
    def open(cls, root: str) -> "TokenFiles":
        """Open the store at ``root``, which must be an absolute path or a URL."""
        storage, folder = _get_storage(root)
        with storage.open_input_stream(f"{folder}/{MANIFEST_FILE}") as file:
            return cls(root, **json.loads(file.read()))

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None if absent. Takes four small reads regardless of store size."""
        key = fingerprints(np.array([doc_id], np.int64))
        with self._open(f"index/{self.index_part(key)[0]}.mph") as file:
            num_keys = int(_read_array(file, _KEY_COUNT_DTYPE, 0)[0])
            if not num_keys:
                return None
            pilots_offset, records_offset = _index_layout(num_keys)
            pilot = _read_array(
                file,
                perfect_hash.PILOT_DTYPE,
                pilots_offset,
                perfect_hash.compute_buckets(key, num_keys)[0],
            )
            record = _read_array(
                file,
                INDEX_RECORD_DTYPE,
                records_offset,
                perfect_hash.compute_slots(key, pilot, num_keys)[0],
            )
        if record["fingerprint"][0] != key[0]:
            return None
        return self.read_ids(record["shard"][0], record["offset"], record["n_tokens"])

    def index_part(self, keys: np.ndarray) -> np.ndarray:
        return scale(keys, self.index_parts)

    def find(self, part: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in one index partition and return a membership mask and the matching records."""
        with self._open(f"index/{part}.mph") as file:
            num_keys = int(_read_array(file, _KEY_COUNT_DTYPE, 0)[0])
            pilots_offset, records_offset = _index_layout(num_keys)
            pilots = _read_array(
                file,
                perfect_hash.PILOT_DTYPE,
                pilots_offset,
                count=perfect_hash.bucket_count(num_keys),
            )
            records = _read_array(
                file, INDEX_RECORD_DTYPE, records_offset, count=num_keys
            )
        if not num_keys:
            return np.zeros(len(keys), bool), records
        records = records[
            perfect_hash.compute_slots(
                keys, pilots[perfect_hash.compute_buckets(keys, num_keys)], num_keys
            )
        ]
        is_stored = records["fingerprint"] == keys
        return is_stored, records[is_stored]

    def read_ids(
        self, shard: int, offsets: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Read documents' token ids from one shard, coalescing adjacent ranges into a single read."""
        ends = offsets + lengths
        is_gap = offsets[1:] != ends[:-1]
        spans = zip(offsets[np.append(True, is_gap)], ends[np.append(is_gap, True)])
        with self._open(f"ids/{shard}.bin") as file:
            return np.concatenate(
                [
                    _read_array(file, np.dtype(self.id_type), 0, start, end - start)
                    for start, end in spans
                ]
            )

    def write_shard(self, shard: int, chunks: Iterable[np.ndarray]) -> None:
        self._write(f"ids/{shard}.bin", (ids.astype(self.id_type) for ids in chunks))

    def write_index(self, part: int, records: np.ndarray) -> None:
        keys = records["fingerprint"]
        num_keys = len(records)
        pilots = perfect_hash.find_pilots(keys)
        slots = perfect_hash.compute_slots(
            keys, pilots[perfect_hash.compute_buckets(keys, num_keys)], num_keys
        )
        self._write(
            f"index/{part}.mph",
            [
                np.array([num_keys], _KEY_COUNT_DTYPE),
                pilots,
                records[np.argsort(slots)],
            ],
        )

    def _open(self, name: str) -> pa.NativeFile:
        storage, folder = _get_storage(self.root)
        return storage.open_input_file(f"{folder}/{name}")

    def _write(self, name: str, chunks: Iterable[np.ndarray]) -> None:
        """Write to a temporary file and rename it once complete. Task retries write identical bytes."""
        storage, folder = _get_storage(self.root)
        storage.create_dir(f"{folder}/{name.partition('/')[0]}")
        temp_path = f"{folder}/{name}.{uuid.uuid4().hex}.draft"
        with storage.open_output_stream(temp_path, compression=None) as file:
            for chunk in chunks:
                file.write(chunk.tobytes())
        storage.move(temp_path, f"{folder}/{name}")


def _get_storage(root: str):
    return open_storage(root if root.startswith("/") else quote(root, safe=":/@"))


def _index_layout(num_keys: int) -> tuple[int, int]:
    """Return the byte offsets of the pilots and records in an index partition with ``num_keys`` keys."""
    pilots_offset = _KEY_COUNT_DTYPE.itemsize
    return (
        pilots_offset,
        pilots_offset
        + perfect_hash.bucket_count(num_keys) * perfect_hash.PILOT_DTYPE.itemsize,
    )


def _read_array(
    file: pa.NativeFile,
    dtype: np.dtype,
    base_offset: int,
    start_index: int = 0,
    count: int = 1,
) -> np.ndarray:
    content = file.read_at(
        int(count) * dtype.itemsize, base_offset + int(start_index) * dtype.itemsize
    )
    return np.frombuffer(content, dtype, int(count))
