"""Minimal perfect hashing using hash-and-displace (Belazzougui, Botelho and Dietzfelbinger).

Keys are hashed into buckets of about two keys each. Each bucket stores one 32-bit pilot, which maps
its keys to slots without collisions. ``n`` keys therefore fill exactly the slots 0 to ``n - 1``, and a
lookup reads a single pilot.
"""

import numpy as np

from barwright.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, mix64

PILOT = np.dtype("<i4")


def bucket_count(n_keys: int) -> int:
    return n_keys // 2 + 1


def buckets_of(hashes: np.ndarray, n_keys: int) -> np.ndarray:
    return (mix64(hashes) % np.uint64(bucket_count(n_keys))).astype(np.int64)


def slots_of(hashes: np.ndarray, pilots: np.ndarray, n_keys: int) -> np.ndarray:
    """Return the slot of each hash, given its bucket's pilot. A negative pilot encodes the slot directly."""
    displaced = mix64(hashes + pilots.astype(np.uint64) * GOLDEN_GAMMA) % np.uint64(
        n_keys
    )
    return np.where(pilots < 0, ~pilots, displaced.astype(np.int64))


def find_pilots(hashes: np.ndarray) -> np.ndarray:
    """Find the pilots for distinct 64-bit hashes. The result is independent of input order.

    The largest buckets are placed first, while most slots are free, and all buckets of the same size
    try each pilot in one vectorized step. Single-key buckets are assigned the remaining slots directly.
    """
    n_keys = len(hashes)
    if len(np.unique(hashes)) < n_keys:
        raise ValueError("the hashes are not distinct")
    buckets = buckets_of(hashes, n_keys)
    hashes_by_bucket = hashes[np.argsort(buckets)]
    sizes = np.bincount(buckets, minlength=bucket_count(n_keys))
    offsets = sizes_to_offsets(sizes)
    pilots = np.zeros(len(sizes), PILOT)
    occupied = np.zeros(n_keys, bool)
    for size in range(sizes.max(), 1, -1):
        pending = np.flatnonzero(sizes == size)
        while len(pending):
            pilots[pending] += 1
            slots = slots_of(
                hashes_by_bucket[offsets[pending, None] + np.arange(size)],
                pilots[pending, None],
                n_keys,
            )
            _, inverse, slot_counts = np.unique(
                slots, return_inverse=True, return_counts=True
            )
            collision_free = (~occupied[slots] & (slot_counts[inverse] == 1)).all(
                axis=1
            )
            occupied[slots[collision_free]] = True
            pending = pending[~collision_free]
    pilots[sizes == 1] = ~np.flatnonzero(~occupied)
    return pilots
