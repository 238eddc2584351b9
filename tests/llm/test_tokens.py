import random

import numpy as np
import pytest
from tokenizers import Tokenizer, pre_tokenizers

from barwright.llm import tokens
from barwright.llm.text import to_text_array
from barwright.llm.tokens import DocumentEncoder, resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, prose

FRAGMENTS = [*" \n\t\r.,'sA1é́  \u0085…漢", " ", ".\n", "word", "<|endoftext|>"]


def encode_texts(encoder, texts):
    ids, offsets = encoder.encode(to_text_array(texts))
    return [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])]


def reference_encode(path, texts):
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache_bytes", [0, tokens.CACHE_BYTES])
def test_cached_word_encoding_matches_full_text_encoding(
    name, cache_bytes, monkeypatch
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", cache_bytes)
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randint(0, 14))) for _ in range(4_000)
    ]
    encoder = DocumentEncoder(resolve_tokenizer_path(name), 2)
    assert encoder.cuts_words
    for texts in (random_texts, EDGE_CASE_TEXTS + [prose(2_000, 1)], [None, ""]):
        assert encode_texts(encoder, texts) == reference_encode(
            resolve_tokenizer_path(name), texts
        )


def test_split_sensitive_tokenizer_falls_back_to_full_text_encoding(tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(path := str(tmp_path / "prefixing.json"))
    encoder = DocumentEncoder(path, 2)
    assert not encoder.cuts_words
    assert encode_texts(encoder, EDGE_CASE_TEXTS) == reference_encode(
        path, EDGE_CASE_TEXTS
    )
