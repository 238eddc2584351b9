"""Text statistics and heuristic quality rules that reject texts that are mostly not prose.

A word is a run of characters other than ASCII whitespace. A rule takes a chunk of texts and returns
a boolean mask of the rejected ones. Empty texts are never rejected.
"""

import string
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from barwright.llm.arrays import (
    window_coverage_mask,
    segment_ids,
    concat_ranges,
    segment_sums,
    window_hashes,
)
from barwright.llm.text import WHITESPACE, Words, byte_mask, flatten_bytes, split_lines

Rule = Callable[[pa.LargeStringArray], np.ndarray]

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8

# UTF-8 lead bytes. All non-ASCII blocks count as letters, except those for signs, symbols and emoji.
_WORD_CHAR_LEAD_BYTES = bytes(
    {*range(0x80), *range(0xC0, 0x100)} - {*WHITESPACE.encode()}
)
_LETTER_LEAD_BYTES = string.ascii_letters.encode() + bytes(
    {*range(0xC3, 0xF0)} - {0xE2}
)


def compute_text_statistics(texts: pa.LargeStringArray) -> dict[str, np.ndarray]:
    """Count each text's words, code points in words, symbols, duplicate lines and words in repeated windows."""
    words = Words.split(texts)
    lines, line_offsets = split_lines(texts)
    return {
        "n_words": words.counts,
        "word_chars": _count_bytes(texts, _WORD_CHAR_LEAD_BYTES),
        "n_symbols": _count_bytes(texts, SYMBOLS),
        "n_dup_lines": segment_sums(
            _duplicate_line_mask(lines, line_offsets), line_offsets
        ),
        "n_repeat_words": _count_words_in_repeated_windows(words),
    }


def symbol_heavy(texts: pa.LargeStringArray) -> np.ndarray:
    """Reject texts in which over 5% of the bytes are markup symbols, as in menus and tables."""
    return 20 * _count_bytes(texts, SYMBOLS) > pc.binary_length(texts).to_numpy()


def shouting(texts: pa.LargeStringArray) -> np.ndarray:
    """Reject texts with more uppercase than lowercase ASCII letters."""
    lowercase = string.ascii_lowercase.encode()
    return _count_bytes(texts, lowercase.upper()) > _count_bytes(texts, lowercase)


def odd_word_length(texts: pa.LargeStringArray) -> np.ndarray:
    """Reject texts whose mean word length is below 2 or above 15 characters."""
    words = Words.split(texts)
    char_counts = _count_bytes(texts, _WORD_CHAR_LEAD_BYTES)
    return (char_counts < 2 * words.counts) | (char_counts > 15 * words.counts)


def few_letters(texts: pa.LargeStringArray) -> np.ndarray:
    """Reject texts in which under 60% of the words contain a letter."""
    words = Words.split(texts)
    has_letter = np.logical_or.reduceat(
        byte_mask(words.data, _LETTER_LEAD_BYTES), words.starts
    )
    return 10 * segment_sums(has_letter, words.bounds) < 6 * words.counts


def stuttering(texts: pa.LargeStringArray) -> np.ndarray:
    """Reject texts in which over 30% of the words repeat the previous word."""
    words = Words.split(texts)
    hashes = words.hashes()
    is_repeat = (hashes == np.roll(hashes, 1)) & (concat_ranges(0, words.counts) > 0)
    return 10 * segment_sums(is_repeat, words.bounds) > 3 * words.counts


def repeated_lines(texts: pa.LargeStringArray) -> np.ndarray:
    """Reject texts in which two or more lines, totalling over 30% of the bytes, duplicate an earlier line."""
    lines, offsets = split_lines(texts)
    is_duplicate = _duplicate_line_mask(lines, offsets)
    duplicate_bytes = segment_sums(
        is_duplicate * pc.binary_length(lines).to_numpy(), offsets
    )
    return (segment_sums(is_duplicate, offsets) >= 2) & (
        10 * duplicate_bytes > 3 * pc.binary_length(texts).to_numpy()
    )


def teasers(texts: pa.LargeStringArray) -> np.ndarray:
    """Reject texts in which at least three lines, and over 30% of all lines, end in an ellipsis."""
    lines, offsets = split_lines(texts)
    ends_with_ellipsis = pc.or_(pc.ends_with(lines, "..."), pc.ends_with(lines, "…"))
    ellipsis_counts = segment_sums(
        ends_with_ellipsis.to_numpy(zero_copy_only=False), offsets
    )
    return (ellipsis_counts >= 3) & (10 * ellipsis_counts > 3 * np.diff(offsets))


RULES: tuple[Rule, ...] = (
    odd_word_length,
    few_letters,
    stuttering,
    repeated_lines,
    teasers,
    shouting,
    symbol_heavy,
)


def _count_bytes(texts: pa.LargeStringArray, byte_values: bytes) -> np.ndarray:
    data, offsets = flatten_bytes(texts)
    return segment_sums(byte_mask(data, byte_values), offsets)


def _duplicate_line_mask(lines: pa.LargeStringArray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of the non-blank lines that duplicate an earlier line in the same text."""
    line_keys = (
        segment_ids(np.diff(offsets)) * len(lines)
        + lines.dictionary_encode().indices.to_numpy()
    )
    mask = pc.binary_length(pc.ascii_trim(lines, WHITESPACE)).to_numpy() > 0
    mask[np.unique(line_keys, return_index=True)[1]] = False
    return mask


def _count_words_in_repeated_windows(words: Words) -> np.ndarray:
    """Count the words covered by windows that occur more than once in their text, compared by 64-bit hash."""
    text_ids = segment_ids(words.counts)
    hashes = window_hashes(words.hashes() + text_ids.view(np.uint64), REPEAT_WINDOW)
    starts = np.flatnonzero(text_ids[: len(hashes)] == text_ids[REPEAT_WINDOW - 1 :])
    starts = starts[np.argsort(hashes[starts])]
    duplicate_indices = np.flatnonzero(np.diff(hashes[starts]) == 0)
    repeated_starts = np.concatenate(
        [starts[duplicate_indices], starts[duplicate_indices + 1]]
    )
    return segment_sums(
        window_coverage_mask(repeated_starts, REPEAT_WINDOW, len(text_ids)),
        words.bounds,
    )
