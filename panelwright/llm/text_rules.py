"""Text statistics for detecting short texts, leftover markup and repetition, and a basic quality filter on them."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from panelwright.llm.frames import batched_text_udf, with_struct_fields
from panelwright.llm.tokens import Tokens, mix_hash64, split_words

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3
MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50

_COUNTS_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def apply_base_rules(
    docs: DataFrame,
    *,
    min_words: int = MIN_WORDS,
    max_repeat_percent: int = MAX_REPEAT_PERCENT,
) -> DataFrame:
    """Add statistics for the full ``text`` and a ``base_failed`` flag. Words are split on ASCII whitespace.

    ``word_chars`` counts the code points in words, ``n_symbols`` the characters in ``SYMBOLS``,
    ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the words
    covered by any repeated word trigram. A null text is treated as empty: its counts are 0 and it fails.
    Duplicate rows get the same result, and empty input produces empty output.
    """
    return with_struct_fields(docs, base_rules_struct(min_words, max_repeat_percent))


def base_rules_struct(
    min_words: int = MIN_WORDS, max_repeat_percent: int = MAX_REPEAT_PERCENT
) -> Column:
    """Return the columns added by :func:`apply_base_rules` as a single struct."""

    def evaluate_rules(texts: pa.Array) -> dict:
        stats = _compute_text_stats(texts)
        n_words = stats["n_words"]
        n_repeated = stats["n_repeat_words"]
        return stats | {
            "base_failed": (n_words < min_words)
            | (100 * n_repeated > max_repeat_percent * n_words)
        }

    return batched_text_udf(evaluate_rules, f"{_COUNTS_SCHEMA}, base_failed boolean")(
        "text"
    )


def _compute_text_stats(texts: pa.Array) -> dict:
    words, vocabulary = split_words(texts)
    encoded = texts.fill_null("").cast(pa.large_binary()).to_pylist()
    return {
        "n_words": words.counts,
        "word_chars": words.sums(pc.utf8_length(vocabulary).to_numpy()[words.values]),
        "n_symbols": [
            len(text) - len(text.translate(None, SYMBOLS)) for text in encoded
        ],
        "n_dup_lines": [_count_duplicate_lines(text) for text in encoded],
        "n_repeat_words": words.sums(_repeated_window_mask(words, len(vocabulary))),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _repeated_window_mask(words: Tokens, vocabulary_size: int) -> np.ndarray:
    per_text_hashes = Tokens(
        mix_hash64(words.owners * vocabulary_size + words.values), words.counts
    )
    window_ids = (
        pa.array(per_text_hashes.ngrams(REPEAT_WINDOW).values)
        .dictionary_encode()
        .indices.to_numpy()
    )
    starts = np.flatnonzero(words.window_starts(REPEAT_WINDOW))[
        np.bincount(window_ids)[window_ids] > 1
    ]
    covered = np.zeros(len(words.values), bool)
    for offset in range(REPEAT_WINDOW):
        covered[starts + offset] = True
    return covered
