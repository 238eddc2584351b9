"""Word shingling and exact Jaccard matching for the bounded number of shingle sets in one task."""

from collections.abc import Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwright.llm.arrays import (
    sizes_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from barwright.llm.text import Words


def build_shingle_sets(
    texts: pa.LargeStringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the offsets of each set.

    ASCII letters are lowercased first. A text with fewer than ``width`` words produces one shingle,
    or none if it has no words.
    """
    words = Words.split(pc.ascii_lower(texts))
    starts = sizes_to_offsets(np.maximum(words.counts, width))
    padded = np.zeros(starts[-1], np.uint64)
    padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    hashes = window_hashes(padded, width)[concat_ranges(starts[:-1], sizes)]
    offsets = sizes_to_offsets(sizes)
    for start, stop in zip(offsets.tolist(), offsets[1:].tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(segment_sums(is_first[:-1], offsets))


def jaccard(left: np.ndarray, right: np.ndarray) -> Fraction:
    """Return the exact Jaccard similarity of two non-empty sets, each sorted in ascending order."""
    intersection_size = int(
        np.count_nonzero(right.take(np.searchsorted(right, left), mode="clip") == left)
    )
    return Fraction(intersection_size, len(left) + len(right) - intersection_size)


class BitmapFilter:
    """Prunes most dissimilar pairs using bitmaps, whose Hamming distance is a lower bound on that of their sets."""

    def __init__(self, sets: Sequence[np.ndarray], threshold: Fraction) -> None:
        self._sizes = np.array([len(shingles) for shingles in sets])
        self._bitmaps = _build_parity_bitmaps(sets, self._sizes)
        numerator, denominator = threshold.as_integer_ratio()
        self._slack = denominator - numerator
        self._scale = denominator + numerator

    def possible_partners(self, index: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidate indices whose sets may meet the similarity threshold with the set at ``index``."""
        distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[index]
        ).sum(axis=1, dtype=np.int64)
        return candidates[
            distances * self._scale
            <= self._slack * (self._sizes[candidates] + self._sizes[index])
        ]


def find_spanning_edges(
    labels: np.ndarray, sets: Sequence[np.ndarray], threshold: Fraction
) -> Iterator[tuple[int, int]]:
    """Yield a minimal set of label pairs that spans each connected component of the similarity graph.

    Sets with the same label are treated as already connected. The traversal compares each set only
    with unvisited ones, so a large group of duplicates costs one comparison per set.
    """
    bitmap_filter = BitmapFilter(sets, threshold)
    unvisited = np.ones(len(sets), bool)

    def visit_label_group(index: int) -> list[int]:
        group_indices = np.flatnonzero(labels == labels[index])
        unvisited[group_indices] = False
        return group_indices.tolist()

    for root in range(len(sets)):
        frontier = visit_label_group(root) if unvisited[root] else []
        while frontier and len(candidates := np.flatnonzero(unvisited)):
            current = frontier.pop()
            for candidate in bitmap_filter.possible_partners(current, candidates):
                if (
                    unvisited[candidate]
                    and jaccard(sets[current], sets[candidate]) >= threshold
                ):
                    yield int(labels[root]), int(labels[candidate])
                    frontier += visit_label_group(candidate)


def _build_parity_bitmaps(sets: Sequence[np.ndarray], sizes: np.ndarray) -> np.ndarray:
    """Build one bitmap per set, sized at about four bits per shingle. Each shingle flips one bit."""
    words_per_bitmap = int(sizes.mean()) // 16 + 1
    hashes = np.concatenate(sets)
    bitmaps = np.zeros(len(sets) * words_per_bitmap, np.uint64)
    index = segment_ids(sizes) * words_per_bitmap + (
        (hashes >> 32) * np.uint64(words_per_bitmap) >> 32
    ).view(np.int64)
    np.bitwise_xor.at(bitmaps, index, np.uint64(1) << (hashes & 63))
    return bitmaps.reshape(len(sets), words_per_bitmap)
