"""A BM25 inverted index of short entries, with batched block-max WAND search.

Blocks are entry ID ranges, aligned across all posting lists (Ding and Suel; Dimopoulos,
Nepomnyachiy and Suel). An entry's most common terms cannot reach the threshold by themselves, so only
its rarer, essential terms are used to select candidate blocks. The cursors of all query terms then
seek to those blocks, so the long posting lists of common terms are never scanned. A block is pruned
if its maxima sum to less than the threshold. In the remaining blocks, the cursors advance from pivot
to pivot, and only pivots are scored.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd

from barwright.llm.arrays import (
    segment_ids,
    concat_ranges,
    run_offsets,
    segment_sums,
    slice_by_size,
)

K1, B = 1.2, 0.75
BLOCK_ENTRIES = 8

# An entry's most common terms, with total weight up to this fraction of the threshold, are
# non-essential and excluded from candidate selection. The value does not affect results.
TRAILING_SHARE = 0.6

_CURSORS_PER_BATCH = 2**17
_BLOCK_BITS = 28
_IMPACT_BITS = 16
_IMPACT_SCALE = 2 ** (_IMPACT_BITS - 1)


@dataclass(frozen=True)
class Bm25Index:
    """Block-partitioned posting lists. Scores are normalized by each entry's score against itself.

    Each of the sorted ``keys`` encodes a term and a block. For each key, the index stores a bitmask
    of the entries containing the term, their maximum weight, and their start offset in ``weights``.

    ``lead_bounds`` holds each term's offsets into ``leads``. Each lead encodes a block and the term's
    impact there: its maximum contribution to an entry, as a fraction of the score that entry
    requires from its essential terms.
    """

    threshold: float
    terms: pd.Index
    keys: np.ndarray
    masks: np.ndarray
    maxima: np.ndarray
    first_weights: np.ndarray
    weights: np.ndarray
    leads: np.ndarray
    lead_bounds: np.ndarray

    @classmethod
    def build(
        cls, word_hashes: np.ndarray, sizes: np.ndarray, threshold: float
    ) -> "Bm25Index":
        """Build an index from concatenated word hashes and entry ``sizes``. ``threshold`` must be positive."""
        entry_count = max(len(sizes), 1)
        terms, term_ids = np.unique(word_hashes, return_inverse=True)
        postings, term_freq = np.unique(
            term_ids * entry_count + segment_ids(sizes), return_counts=True
        )
        term_ids, entry_ids = np.divmod(postings, entry_count)
        doc_freq = np.bincount(term_ids)[term_ids]
        idf = np.log1p((entry_count - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_size = sizes[entry_ids] * entry_count / max(len(word_hashes), 1)
        weights = (
            idf * term_freq * (K1 + 1) / (term_freq + K1 * (1 - B + B * relative_size))
        )
        weights = weights / np.bincount(entry_ids, weights)[entry_ids]

        block_ids, bit_positions = np.divmod(entry_ids, BLOCK_ENTRIES)
        keys = term_ids << _BLOCK_BITS | block_ids
        block_starts = run_offsets(keys)[:-1]
        impacts = np.maximum.reduceat(
            _compute_impacts(entry_ids, doc_freq, weights, threshold), block_starts
        )
        essential_starts = block_starts[impacts > 0]
        return cls(
            threshold,
            pd.Index(terms),
            keys[block_starts],
            np.bitwise_or.reduceat(1 << bit_positions, block_starts).astype(np.int16),
            np.maximum.reduceat(weights, block_starts),
            block_starts,
            weights,
            block_ids[essential_starts] << _IMPACT_BITS | impacts[impacts > 0],
            np.searchsorted(term_ids[essential_starts], np.arange(len(terms) + 1)),
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, entry, score)`` for every match that reaches the threshold.

        Query ``queries[i]`` contains term ID ``terms[i]``. Duplicate terms in a query count once.
        """
        pairs = np.sort(queries << 32 | terms)
        pairs = pairs[run_offsets(pairs)[:-1]]
        terms = pairs & 0xFFFFFFFF
        offsets = run_offsets(pairs >> 32)
        query_ids = pairs[offsets[:-1]] >> 32
        sizes = np.diff(offsets)
        for query_idx, block_ids in self.promising_blocks(terms, offsets):
            lanes = segment_ids(sizes[query_idx])
            lookup_keys = (
                terms[concat_ranges(offsets[query_idx], sizes[query_idx])]
                << _BLOCK_BITS
                | block_ids[lanes]
            )
            cursors = np.searchsorted(self.keys, lookup_keys)
            key_exists = self.keys.take(cursors, mode="clip") == lookup_keys
            lanes = lanes[key_exists]
            cursors = cursors[key_exists]
            active = (
                np.bincount(lanes, self.maxima[cursors]) >= self.threshold - 1e-9
            )[lanes]
            for lane, position, score in self._wand(
                lanes[active], len(query_idx), cursors[active]
            ):
                yield int(query_ids[query_idx[lane]]), int(
                    block_ids[lane] * BLOCK_ENTRIES + position
                ), float(score)

    def promising_blocks(
        self, terms: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of query-block pairs whose distinct terms' total impact reaches ``_IMPACT_SCALE``."""
        starts = self.lead_bounds[terms]
        lengths = self.lead_bounds[terms + 1] - starts
        lead_counts = segment_sums(lengths, offsets)
        sizes = np.diff(offsets)
        for batch in slice_by_size(lead_counts + 1, _CURSORS_PER_BATCH):
            term_slice = slice(offsets[batch.start], offsets[batch.stop])
            leads = self.leads[concat_ranges(starts[term_slice], lengths[term_slice])]
            leads = np.sort(
                segment_ids(lead_counts[batch]) << (_BLOCK_BITS + _IMPACT_BITS) | leads
            )
            pair_keys = leads >> _IMPACT_BITS
            impacts = leads & (2**_IMPACT_BITS - 1)
            run_starts = run_offsets(pair_keys)[:-1]
            query_idx, block_ids = np.divmod(
                pair_keys[
                    run_starts[np.add.reduceat(impacts, run_starts) >= _IMPACT_SCALE]
                ],
                2**_BLOCK_BITS,
            )
            query_idx += batch.start
            yield from (
                (query_idx[chunk], block_ids[chunk])
                for chunk in slice_by_size(sizes[query_idx], _CURSORS_PER_BATCH)
            )

    def _wand(
        self, lanes: np.ndarray, lane_count: int, cursors: np.ndarray
    ) -> Iterator[tuple]:
        """Run WAND vectorized across lanes. A lane is one query-block pair, with a cursor per term."""
        unread_masks = self.masks[cursors]
        while len(cursors):
            positions = np.bitwise_count((unread_masks & -unread_masks) - 1)
            upper_bounds = np.bincount(
                lanes * BLOCK_ENTRIES + positions,
                self.maxima[cursors],
                lane_count * BLOCK_ENTRIES,
            )
            # The pivot is the first entry at which the cumulative score upper bound reaches the threshold.
            pivots = (
                upper_bounds.reshape(lane_count, -1).cumsum(axis=1)
                < self.threshold - 1e-9
            ).sum(axis=1)
            pivot_bit = (1 << pivots).astype(np.int16)[lanes]
            hits = np.flatnonzero(unread_masks & pivot_bit)
            weight_offsets = np.bitwise_count(
                self.masks[cursors[hits]] & pivot_bit[hits] - 1
            )
            scores = np.bincount(
                lanes[hits],
                self.weights[self.first_weights[cursors[hits]] + weight_offsets],
            )
            matched_lanes = np.flatnonzero(scores >= self.threshold)
            yield from zip(matched_lanes, pivots[matched_lanes], scores[matched_lanes])

            unread_masks = unread_masks & -2 * pivot_bit
            active = np.flatnonzero(unread_masks)
            lanes = lanes[active]
            cursors = cursors[active]
            unread_masks = unread_masks[active]


def _compute_impacts(
    entry_ids: np.ndarray, doc_freq: np.ndarray, weights: np.ndarray, threshold: float
) -> np.ndarray:
    """Compute each posting's quantized impact, rounded up to avoid false negatives; 0 for non-essential terms."""
    freq_order = np.lexsort((-doc_freq, entry_ids))
    cumulative_weights = np.empty(len(weights))
    cumulative_weights[freq_order] = (
        pd.Series(weights[freq_order]).groupby(entry_ids[freq_order]).cumsum()
    )
    non_essential = cumulative_weights <= TRAILING_SHARE * threshold
    required_score = (
        threshold - np.bincount(entry_ids, weights * non_essential)[entry_ids]
    )
    return np.where(
        non_essential,
        0,
        (np.minimum(weights / required_score, 1) * _IMPACT_SCALE).astype(np.int64) + 1,
    )
