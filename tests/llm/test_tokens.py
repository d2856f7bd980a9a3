import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from panelwright.llm.tokens import Tokens, characters, slices, split_words, words

TEXTS = st.lists(st.none() | st.text("ab é😀\t\n\x0b\x1c ", max_size=12), max_size=6)


def to_token_lists(tokens: Tokens) -> list[list]:
    return tokens.to_lists().to_pylist()


@given(TEXTS)
@settings(deadline=None, database=None)
def test_split_words_splits_on_ascii_whitespace(texts):
    token_ids, vocabulary = split_words(pa.array(texts, pa.string()))
    decoded = [
        [vocabulary[token_id].as_py() for token_id in row_ids]
        for row_ids in to_token_lists(token_ids)
    ]
    assert decoded == [re.findall("[^\x20\x09-\x0d]+", text or "") for text in texts]


@given(TEXTS, st.integers(1, 4))
@settings(deadline=None, database=None)
def test_ngrams_respect_text_boundaries_and_hash_without_collisions(texts, width):
    hashes = to_token_lists(characters(pa.array(texts, pa.string())).ngrams(width))
    ngrams = [
        [text[i : i + width] for i in range(len(text or "") - width + 1)]
        for text in texts
    ]
    assert list(map(len, hashes)) == list(map(len, ngrams))
    pairs = set(zip(sum(ngrams, []), sum(hashes, [])))
    assert (
        len(pairs)
        == len({ngram for ngram, _ in pairs})
        == len({hash_value for _, hash_value in pairs})
    )


@given(TEXTS)
@settings(deadline=None, database=None)
def test_padding_applies_only_to_non_empty_texts(texts):
    padded = characters(pa.array(texts, pa.string())).padded([1, 2], [3])
    assert to_token_lists(padded) == [
        [1, 2, *map(ord, text), 3] if text else [] for text in texts
    ]


def test_slices_cover_batch_without_splitting_texts():
    texts = pa.array(["a" * 30, None, "b", "c" * 5, "d" * 9, ""])
    chunks = [texts[batch_slice].to_pylist() for batch_slice in slices(texts, 10)]
    assert (
        list(map(len, chunks)) == [1, 3, 1, 1] and sum(chunks, []) == texts.to_pylist()
    )


def test_word_hashes_are_stable_across_batches():
    assert np.array_equal(
        words(pa.array(["x y"])).values, words(pa.array(["z", "y x"])).values[:0:-1]
    )
