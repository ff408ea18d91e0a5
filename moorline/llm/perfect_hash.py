"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger, ESA 2009).

Each key is a row of two 64-bit hashes; the first selects its bucket. Each bucket stores one pilot, chosen so that
its keys map to free slots. A single-key bucket stores the slot directly, encoded as a negative number.
"""

import numpy as np

from moorline.llm.tasks import sizes_to_offsets, splitmix64

PILOT_DTYPE = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def bucket_indices(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (hashes[:, 0] % np.uint64(bucket_count(n_keys))).astype(np.int64)


def slot_indices(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return each key's slot, given its bucket's pilot. A key outside the set maps to another key's slot."""
    displaced = splitmix64(
        hashes[:, 1] ^ splitmix64(hashes[:, 0] + pilots.astype(np.uint64))
    ) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find pilots that map n distinct keys one-to-one onto slots 0 to n - 1, processing the largest buckets first."""
    n_keys = len(hashes)
    buckets = bucket_indices(hashes, n_keys)
    bucket_sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    sorted_hashes = hashes[np.argsort(buckets)]
    bucket_offsets = sizes_to_offsets(bucket_sizes)
    pilots = np.zeros(len(bucket_sizes), PILOT_DTYPE)
    is_free = np.ones(n_keys, bool)
    for bucket_size in range(bucket_sizes.max(), 1, -1):
        pending = np.flatnonzero(bucket_sizes == bucket_size)
        while len(pending):
            key_indices = (
                bucket_offsets[pending, None] + np.arange(bucket_size)
            ).ravel()
            slots = slot_indices(
                sorted_hashes[key_indices],
                np.repeat(pilots[pending], bucket_size),
                n_keys,
            )
            is_first_occurrence = np.zeros(len(slots), bool)
            is_first_occurrence[np.unique(slots, return_index=True)[1]] = True
            is_collision_free = (
                (is_first_occurrence & is_free[slots])
                .reshape(-1, bucket_size)
                .all(axis=1)
            )
            is_free[slots.reshape(-1, bucket_size)[is_collision_free]] = False
            pending = pending[~is_collision_free]
            pilots[pending] += 1
    pilots[bucket_sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
