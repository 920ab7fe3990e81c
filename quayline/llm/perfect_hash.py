"""Minimal perfect hashing using the hash-and-displace algorithm.

Keys are hashed into buckets of two keys on average. Starting with the largest, each bucket is assigned
a pilot, a value that maps its keys to free slots. Singleton buckets take the remaining slots, and their
pilots encode the slot directly. Based on Belazzougui, Botelho and Dietzfelbinger, "Hash, Displace,
and Compress".
"""

import numpy as np

from quayline.llm.arrays import mix, scale

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(num_keys: int) -> int:
    return num_keys // 2 + 1


def compute_buckets(hashes: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's index into the pilot table of a hash function over ``num_keys`` keys."""
    return scale(mix(hashes), bucket_count(num_keys))


def compute_slots(hashes: np.ndarray, pilots: np.ndarray, num_keys: int) -> np.ndarray:
    """Return each key's slot, given its pilot. Keys outside the original key set map to arbitrary slots."""
    return np.where(pilots < 0, ~pilots, scale(mix(hashes ^ mix(pilots)), num_keys))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map distinct 64-bit ``hashes`` one-to-one onto ``range(len(hashes))``."""
    num_keys = len(hashes)
    if len(np.unique(hashes)) < num_keys:
        raise ValueError("keys must be distinct")
    bucket_ids = compute_buckets(hashes, num_keys)
    order = np.argsort(bucket_ids, kind="stable")
    hashes = hashes[order]
    bucket_ids = bucket_ids[order]
    bucket_sizes = np.bincount(bucket_ids)[bucket_ids]
    pilots = np.zeros(bucket_count(num_keys), PILOT_DTYPE)
    is_occupied = np.zeros(num_keys, bool)
    slot_claims = np.zeros(num_keys, np.int64)

    for size in range(bucket_sizes.max(initial=0), 1, -1):
        keys = hashes[bucket_sizes == size].reshape(-1, size)
        pending = bucket_ids[bucket_sizes == size][::size]
        while len(pending):
            # Try the next pilot for all pending buckets at once. If keys collide on a slot, only one claim wins.
            pilots[pending] += 1
            candidate_slots = compute_slots(keys, pilots[pending, None], num_keys)
            claim_ids = np.arange(candidate_slots.size).reshape(candidate_slots.shape)
            slot_claims[candidate_slots] = claim_ids
            is_placed = (
                (slot_claims[candidate_slots] == claim_ids)
                & ~is_occupied[candidate_slots]
            ).all(axis=1)
            is_occupied[candidate_slots[is_placed]] = True
            keys = keys[~is_placed]
            pending = pending[~is_placed]
    pilots[bucket_ids[bucket_sizes == 1]] = ~np.flatnonzero(~is_occupied)
    return pilots
