"""Test in-place word hashing against regex tokenization."""

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from ledgerflow.llm.batches import hash_words
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text, words_of

# Synthetic words that differ only in length, in one late byte or in the order of their 8-byte blocks.
SIMILAR_WORDS = [
    *(letter * length for letter in "a\x00" for length in range(1, 40)),
    *("a" * position + "b" + "a" * (39 - position) for position in range(40)),
    *("".join(letter * 8 for letter in order) for order in ("abc", "acb", "bac")),
]


@settings(deadline=None)
@given(st.lists(st.text("ab\x00\x08\x0eé \t\r", max_size=40), max_size=6))
@example([text or "" for text in EDGE_CASE_TEXTS])
@example([*SIMILAR_WORDS, " ".join(SIMILAR_WORDS)])
@example([random_text("many", 100_000), "z" * 1_000_000])
def test_hashes_are_equal_iff_words_are_equal(texts):
    hashes, bounds = hash_words(
        pa.array(["before", *texts, "after"]).slice(1, len(texts))
    )
    assert np.diff(bounds).tolist() == [len(words_of(text)) for text in texts]
    words = [word for text in texts for word in words_of(text)]
    assert (
        len(set(words)) == len(set(hashes)) == len(set(zip(words, hashes, strict=True)))
    )
