"""Minimal perfect hashing with hash-and-displace: maps n distinct keys to slots 0 to n - 1, using 16 bits per key.

Each key hashes to a bucket, and the bucket's *pilot* determines its slot. A non-negative pilot seeds a hash that maps
the bucket's keys to collision-free slots. A negative pilot directly encodes the slot of a single-key bucket.
"""

from itertools import count

import numpy as np

from modelkeel.llm.ragged import Ragged, mix64

PILOT = np.dtype("<i4")

_KEYS_PER_BUCKET = 2
_BUCKET_SEED, _SLOT_SEED = 1, 2


def bucket_count(n_keys: int) -> int:
    return n_keys // _KEYS_PER_BUCKET + 1


def compute_buckets(keys: np.ndarray, n_keys: int) -> np.ndarray:
    return (mix64(keys, _BUCKET_SEED) % np.uint64(bucket_count(n_keys))).astype(
        np.int64
    )


def compute_slots(keys: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each key, given its bucket's pilot. Unknown keys map to an arbitrary slot."""
    hashed = mix64(mix64(keys, _SLOT_SEED) ^ mix64(pilots)) % np.uint64(n_keys)
    return np.where(pilots < 0, ~pilots, hashed.astype(np.int64))


def find_pilots(keys: np.ndarray) -> np.ndarray:
    """Find the pilot of every bucket.

    The largest buckets are placed first, while most slots are free. The search is vectorized over buckets of equal size.
    """
    n_keys = len(keys)
    if len(np.unique(keys)) < n_keys:
        raise ValueError("a perfect hash needs different keys")
    buckets = compute_buckets(keys, n_keys)
    order = np.argsort(buckets, kind="stable")
    keys_by_bucket = Ragged.from_rows(keys[order], buckets[order], bucket_count(n_keys))
    sizes = keys_by_bucket.lengths
    pilots = np.zeros(len(keys_by_bucket), PILOT)
    is_free = np.ones(n_keys, bool)

    for size in range(sizes.max(), 1, -1):
        pending_buckets = np.flatnonzero(sizes == size)
        pending_keys = keys_by_bucket.take(pending_buckets).values.reshape(-1, size)
        for pilot in count():
            if not len(pending_buckets):
                break
            slots = compute_slots(pending_keys, np.array([pilot]), n_keys)
            fits = is_free[slots].all(axis=1)
            _, inverse, slot_counts = np.unique(
                slots[fits].ravel(), return_inverse=True, return_counts=True
            )
            fits[fits] = (slot_counts[inverse] == 1).reshape(-1, size).all(axis=1)
            pilots[pending_buckets[fits]], is_free[slots[fits]] = pilot, False
            pending_buckets = pending_buckets[~fits]
            pending_keys = pending_keys[~fits]

    pilots[sizes == 1] = ~np.flatnonzero(is_free)
    return pilots
