"""PartEnum signatures (Arasu, Ganti and Kaushik): Jaccard join candidates with no false negatives.

Sets are grouped into bands by size, and a set also probes the band below if it could have a match
there. Within a band, the feature domain is partitioned into parts, and each part into three cells.
Every pair of cells in a part gives a signature: a hash of the set's features in those cells. Two sets
share a signature unless every part differs in at least two cells, and there are enough parts to rule
that out for similar sets.

Most signatures are redundant, and frequent ones would match unrelated sets, so a prefix filter is
applied. All signatures are counted, and each set keeps just enough of its rarest ones that its
differences from a similar set cannot invalidate them all. Two similar sets then both keep the rarest
signature they share.

Each of the three steps operates on one chunk of sets or one bucket of signatures.
"""

import math
from fractions import Fraction
from typing import NamedTuple

import numpy as np

from barwright.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    mix64,
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
)

CELLS = 3
# Band b holds sizes of bit length b. Smaller sets share this band, so that their cells rarely collide.
MIN_BAND = 7

# A probe is one set in one band; ``visit`` is its index in the chunk. The low bits of ``key`` hold the part.
SIGNATURE_COUNT_DTYPE = np.dtype([("key", "<u4"), ("visit", "<u2"), ("holders", "<u2")])
SHARED_SIGNATURE_DTYPE = np.dtype(
    [("key", "<u4"), ("visit", "<u2"), ("holders", "<i8"), ("pivot", "<i8")]
)
PROBE_BITS = 16


class ChunkState(NamedTuple):
    """Per-chunk state carried from signature generation to pivot selection.

    ``rows``, ``bands``, ``parts`` and ``surplus`` have one entry per probe. ``surplus`` is the number
    of differences a probe can tolerate beyond those of a similar set and still keep a signature.
    ``full_parts`` is a bitmap of the parts with at least two non-empty cells. A signature repeated
    within the chunk is emitted for its first probe only; the duplicates are recorded in
    ``follower_signatures`` and ``follower_visits``.
    """

    rows: np.ndarray
    bands: np.ndarray
    parts: np.ndarray
    surplus: np.ndarray
    full_parts: np.ndarray
    follower_signatures: np.ndarray
    follower_visits: np.ndarray


def sign(
    features: np.ndarray, offsets: np.ndarray, threshold: Fraction, n_buckets: int
) -> tuple[ChunkState, np.ndarray, np.ndarray]:
    """Return a chunk's state, and the bucket ids and counts of its distinct signatures, sorted by bucket."""
    sizes = np.diff(offsets)
    rows, bands, max_distances = _build_band_probes(sizes, threshold)
    part_counts = np.array([_parts_in_band(band, threshold) for band in range(32)])[
        bands
    ]
    part_offsets = sizes_to_offsets(part_counts)

    probe_ids = segment_ids(sizes[rows])
    probe_features = features[concat_ranges(offsets[rows], sizes[rows])]
    cell_ids = CELLS * part_offsets[probe_ids] + (
        (probe_features >> 33).view(np.int64) * (CELLS * part_counts)[probe_ids] >> 31
    )
    cell_sums = np.zeros(CELLS * part_offsets[-1], np.uint64)
    np.add.at(cell_sums, cell_ids, probe_features)
    cell_sums = cell_sums.reshape(-1, CELLS)
    occupied = np.zeros(cell_sums.shape, np.int8)
    occupied.flat[cell_ids] = 1
    occupied_counts = sum(occupied.T)

    # Skip signatures that cover no features, since unrelated sets would share them.
    part_ids, omitted_cells = np.divmod(
        np.flatnonzero(occupied < occupied_counts[:, None]), CELLS
    )
    probe_ids = segment_ids(part_counts)[part_ids]
    salts = (CELLS * bands[probe_ids] + omitted_cells).view(np.uint64) * GOLDEN_GAMMA
    hashes = mix64(
        sum(cell_sums.T)[part_ids] - cell_sums[part_ids, omitted_cells] + salts
    ).view(np.int64)
    keys = (
        hashes & 0xFFFFFFFF & -part_counts[probe_ids]
        | part_ids - part_offsets[probe_ids]
    )
    signatures = ((hashes >> 32 & 0x7FFFFFFF) * n_buckets >> 31) << 32 | keys

    order = np.argsort(signatures)
    signatures = signatures[order]
    probe_ids = probe_ids[order]
    runs = run_offsets(signatures)
    first_probes = np.minimum.reduceat(probe_ids, runs[:-1])
    frequencies = np.diff(runs)
    is_duplicate = probe_ids != np.repeat(first_probes, frequencies)
    invalidation_costs = segment_sums(np.minimum(occupied_counts, 2), part_offsets)
    state = ChunkState(
        rows,
        bands,
        part_counts,
        invalidation_costs - max_distances - 1,
        np.packbits(occupied_counts >= 2),
        signatures[is_duplicate],
        probe_ids[is_duplicate].astype(np.uint16),
    )

    distinct = signatures[runs[:-1]]
    # Within a bucket, sorting by probe compresses far better than sorting by key.
    order = np.argsort(distinct >> 32 << PROBE_BITS | first_probes)
    counts = np.empty(len(order), SIGNATURE_COUNT_DTYPE)
    counts["key"], counts["visit"], counts["holders"] = (
        distinct[order],
        first_probes[order],
        frequencies[order],
    )
    return state, distinct[order] >> 32, counts


def count_bucket_signatures(
    chunk_ids: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk ids and entries of a bucket's signatures that occur in more than one probe.

    Each entry has the signature's corpus-wide frequency and a ``pivot`` identifying its first probe.
    """
    sorted_keys = np.sort(
        counts["key"].astype(np.uint64) << 32 | np.arange(len(counts), dtype=np.uint64)
    )
    runs = np.diff(run_offsets(sorted_keys >> 32))
    order = (sorted_keys & 0xFFFFFFFF).view(np.int64)
    order = order[np.repeat(runs > 1, runs) | (counts["holders"] > 1)[order]]

    runs = run_offsets(counts["key"][order])
    frequencies = np.add.reduceat(counts["holders"][order], runs[:-1], dtype=np.int64)
    pivots = np.minimum.reduceat(
        chunk_ids[order] << PROBE_BITS | counts["visit"][order], runs[:-1]
    )
    input_order = np.argsort(order)
    order = order[input_order]
    run_ids = segment_ids(np.diff(runs))[input_order]
    shared = np.empty(len(order), SHARED_SIGNATURE_DTYPE)
    shared["key"], shared["visit"] = counts["key"][order], counts["visit"][order]
    shared["holders"], shared["pivot"] = frequencies[run_ids], pivots[run_ids]
    return chunk_ids[order], shared


def choose_pivots(
    state: ChunkState, bucket_ids: np.ndarray, shared: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a chunk's sorted row indices and the distinct pivots of the shared signatures each row keeps.

    Any two similar sets share a pivot. If a set's features occupy too few cells, its differences from
    a similar set could invalidate all its signatures, so it also gets its negated band as a fallback pivot.
    """
    signatures = bucket_ids << 32 | shared["key"]
    order = np.argsort(signatures)
    duplicates = shared[
        order[np.searchsorted(signatures[order], state.follower_signatures)]
    ]
    duplicates["visit"] = state.follower_visits
    shared = np.concatenate([shared, duplicates])
    shared = shared[np.lexsort((-shared["pivot"], -shared["holders"], shared["visit"]))]
    probe_ids = shared["visit"].astype(np.int64)

    # After dropping a part's first of three signatures, or its last, one fewer difference invalidates it.
    part_ids = sizes_to_offsets(state.parts)[probe_ids] + (
        shared["key"] & state.parts[probe_ids] - 1
    )
    is_full = np.unpackbits(state.full_parts)[part_ids]
    part_order = np.argsort(part_ids, kind="stable")
    rank_in_part = np.empty(len(part_ids), np.int64)
    rank_in_part[part_order] = concat_ranges(
        0, np.diff(run_offsets(part_ids[part_order]))
    )
    cumulative_cost = sizes_to_offsets(rank_in_part != is_full)

    probe_offsets = run_offsets(probe_ids)
    is_required = (
        cumulative_cost[1:]
        - np.repeat(cumulative_cost[probe_offsets[:-1]], np.diff(probe_offsets))
        > state.surplus[probe_ids]
    )
    fallback_probes = np.flatnonzero(state.surplus < 0)
    rows = state.rows[np.concatenate([probe_ids[is_required], fallback_probes])]
    pivots = np.concatenate(
        [shared["pivot"][is_required], -state.bands[fallback_probes]]
    )
    unique_pivots, pivot_indices = np.unique(pivots, return_inverse=True)
    rows, pivot_indices = np.divmod(
        np.unique(rows * len(unique_pivots) + pivot_indices), max(len(unique_pivots), 1)
    )
    return rows, unique_pivots[pivot_indices]


def _build_band_probes(
    sizes: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build probes for each non-empty set in its own band and the band of its smallest possible match.

    Returns each probe's row index, band and maximum Hamming distance to a match in that band.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    own_bands, lower_bands = (
        np.maximum(np.frexp(size)[1], np.int64(MIN_BAND))
        for size in (sizes, -(-sizes * numerator // denominator))
    )
    own_rows = np.flatnonzero(sizes)
    lower_rows = np.flatnonzero(lower_bands < own_bands)
    rows = np.concatenate([own_rows, lower_rows])
    max_match_sizes = np.concatenate(
        [sizes[own_rows] * denominator // numerator, 2 ** lower_bands[lower_rows] - 1]
    )
    max_distances = (
        (sizes[rows] + max_match_sizes)
        * (denominator - numerator)
        // (denominator + numerator)
    )
    return (
        rows,
        np.concatenate([own_bands[own_rows], lower_bands[lower_rows]]),
        max_distances,
    )


def _parts_in_band(band: int, threshold: Fraction) -> int:
    """Return a power-of-two part count sized for 1.5x the maximum distance between similar sets in the band."""
    max_distance = 2**band * (1 - threshold) / threshold
    return 2 ** max(math.ceil(max_distance * 3 / 4) - 1, 1).bit_length()
