"""Tokenization with a ``tokenizers`` vocabulary file, caching the token ids of each distinct word."""

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from tokenizers import Tokenizer

from barwright.llm.arrays import sizes_to_offsets, concat_ranges
from barwright.llm.text import to_text_array, unflatten_bytes, flatten_bytes, hash_spans

CACHE_BYTES = 64 * 2**20
_PIECES_PER_CALL = 64

# UTF-8 lead bytes of non-ASCII whitespace, such as U+00A0, U+1680, U+2003 and U+3000.
_WIDE_SPACE_LEADS = [0xC2, 0xE1, 0xE2, 0xE3]
_BEGINS_WORD = (np.arange(256) > ord(" ")) & ~np.isin(np.arange(256), _WIDE_SPACE_LEADS)
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])

_PROBE = "It's  one of the 1,234 cases, e.g. in the U.S.\nAnother ;\n\n  naïve  text\t in the end . "


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


class DocumentEncoder:
    """Encodes documents without adding special tokens, and appends ``end_id`` to each.

    Most tokenizers never merge across the start of a word. Texts are split there, and each piece's
    token ids are cached under a 64-bit hash, which gives the same ids many times faster. If splitting
    changes how a probe text is tokenized, the encoder falls back to encoding whole texts.

    Broadcast the encoder so that executors need no copy of the file and reuse the cache across tasks.
    """

    def __init__(self, path: str, end_id: int) -> None:
        self.end_id = end_id
        self._tokenizer = Tokenizer.from_str(Path(path).read_text(encoding="utf-8"))
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._forget()
        self.cuts_words = True
        expected_ids = self._tokenizer.encode(_PROBE, add_special_tokens=False).ids
        self.cuts_words = self.encode(to_text_array([_PROBE]))[0].tolist() == [
            *expected_ids,
            end_id,
        ]

    @property
    def id_type(self) -> str:
        """The narrowest little-endian NumPy dtype that holds every token id."""
        return (
            "<u2"
            if max(self.end_id, *self._tokenizer.get_vocab().values()) < 2**16
            else "<u4"
        )

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat uint32 array of token ids and the offsets that delimit each text in it."""
        data, text_offsets = flatten_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_offsets] = True
        if self.cuts_words:
            is_boundary[_find_word_starts(data)] = True
        piece_offsets = np.flatnonzero(is_boundary)

        codes, unique_hashes = pd.factorize(
            hash_spans(data, piece_offsets[:-1], np.diff(piece_offsets)), sort=True
        )
        unique_indices = np.empty(len(unique_hashes), np.int64)
        unique_indices[codes] = np.arange(len(codes))
        self._learn(
            unique_hashes, unflatten_bytes(data, piece_offsets).take(unique_indices)
        )
        cache_indices = np.searchsorted(self._hashes, unique_hashes)
        token_counts = self._counts[cache_indices][codes]
        ids = self._ids[concat_ranges(self._starts[cache_indices][codes], token_counts)]
        token_offsets = sizes_to_offsets(token_counts)[
            np.searchsorted(piece_offsets, text_offsets)
        ]
        return np.insert(
            ids, token_offsets[1:], self.end_id
        ), token_offsets + np.arange(len(token_offsets))

    def _forget(self) -> None:
        """Clear the cache, which maps sorted piece hashes to ranges of token ids in ``_ids``."""
        self._hashes, self._ids = np.empty(0, np.uint64), np.empty(0, "<u4")
        self._starts, self._counts = np.empty(0, np.int32), np.empty(0, np.int32)

    def _learn(self, hashes: np.ndarray, pieces: pa.LargeBinaryArray) -> None:
        """Tokenize uncached pieces in batches and add them to the cache."""
        if len(self._ids) + 4 * len(self._hashes) > CACHE_BYTES // 4:
            self._forget()
        positions = np.searchsorted(self._hashes, hashes)
        is_miss = (
            self._hashes.take(positions, mode="clip") != hashes
            if len(self._hashes)
            else positions == 0
        )
        words = [
            piece.decode(errors="replace")
            for piece in pieces.filter(is_miss).to_numpy(zero_copy_only=False)
        ]
        ids = [self._ids]
        word_indices = [np.empty(0, np.int64)]
        for start in range(0, len(words), _PIECES_PER_CALL):
            batch = words[start : start + _PIECES_PER_CALL]
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, "<u4"))
            word_indices.append(np.array(encoding.word_ids, np.int64) + start)
        token_counts = np.bincount(np.concatenate(word_indices), minlength=len(words))
        self._hashes = np.insert(self._hashes, positions[is_miss], hashes[is_miss])
        self._starts = np.insert(
            self._starts,
            positions[is_miss],
            len(self._ids) + sizes_to_offsets(token_counts)[:-1],
        )
        self._counts = np.insert(self._counts, positions[is_miss], token_counts)
        self._ids = np.concatenate(ids)


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return byte offsets of spaces before words, commas or periods after words, and words after a period + newline."""
    prev_bytes = data[:-2]
    current_bytes = data[1:-1]
    next_bytes = data[2:]
    spaces = np.flatnonzero(current_bytes == ord(" "))
    punctuation = np.flatnonzero(
        (current_bytes == ord(",")) | (current_bytes == ord("."))
    )
    newlines = np.flatnonzero(current_bytes == ord("\n"))
    return 1 + np.concatenate(
        [
            spaces[_BEGINS_WORD[next_bytes[spaces]]],
            punctuation[_IS_LETTER[prev_bytes[punctuation]]],
            newlines[
                (prev_bytes[newlines] == ord(".")) & _BEGINS_WORD[next_bytes[newlines]]
            ]
            + 1,
        ]
    )
