"""Detect benchmark passages in training text with a single Aho-Corasick automaton and a single scan.

Texts are normalised to words of digits, lower-case ASCII letters and non-ASCII characters. Every benchmark word is
assigned an integer ID. Documents are scanned as sequences of those IDs, so matches are exact and on word boundaries.
"""

import re
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import DataError, RequestError
from panelwright.llm.automaton import NO_WORD, Automaton
from panelwright.llm.frames import batched_text_udf, with_struct_fields
from panelwright.llm.tokens import Tokens, split_words, hash_strings

_WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
_NORMALISATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()
_RESULT_SCHEMA = (
    "n_words long, n_hit long, item_ids array<string>, "
    "hit_spans array<struct<start_word: long, end_word: long, start: long, end: long>>"
)


def find_benchmark_passages(
    docs_df: DataFrame, benchmark: DataFrame, **options
) -> DataFrame:
    """Add columns describing the n-gram overlap between each full ``text`` and the items of ``benchmark``.

    An n-gram is ``window`` (default 10) consecutive words from one of an item's ``fields`` (default ``text``; pass
    the question and answer columns if there are any), or the whole field if it is shorter. Adds ``n_words``;
    ``n_hit``, the number of words covered by any match; ``item_ids``, the matched items, sorted as strings; and
    ``hit_spans``, the runs of matched words as half-open ranges of words and of characters in the original text.

    The corpus is read once and never shuffled. The automaton is broadcast to every task and is about five times the
    size of the benchmark, so a benchmark over ``max_benchmark_bytes`` (default 256 MiB) raises ``DataError``.

    Null texts have no words, and duplicate rows get the same result. An item with a null ``item_id`` still matches
    but is not listed, and an ID that occurs in several rows is listed once. An empty benchmark matches nothing, and
    empty input produces empty output.
    """
    return with_struct_fields(docs_df, _benchmark_matches_column(benchmark, **options))


def drop_contaminated(docs_df: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Return the rows, unchanged, in which :func:`find_benchmark_passages` finds no match."""
    return docs_df.where(_benchmark_matches_column(benchmark, **options).n_hit == 0)


def _benchmark_matches_column(
    benchmark: DataFrame,
    *,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    max_benchmark_bytes: int = 256 << 20,
) -> Column:
    if min(window, len(fields)) < 1:
        raise RequestError("decontamination needs a field and a positive window")
    items_df = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    ).distinct()
    (size,) = items_df.agg(
        F.zeroifnull(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text"))))
    ).first()
    if size > max_benchmark_bytes:
        raise DataError(
            f"the benchmark has {size} bytes; raise max_benchmark_bytes if tasks have the memory for it"
        )
    matcher_broadcast = items_df.sparkSession.sparkContext.broadcast(
        _build_matcher(items_df.toArrow(), window)
    )

    def scan_batch(texts: pa.Array) -> dict:
        automaton_attrs, vocabulary, hashes, item_ids = matcher_broadcast.value
        automaton = Automaton.from_parts(automaton_attrs)
        words, distinct_words = _tokenize_normalised(texts)
        word_ids = Tokens(
            _lookup_word_ids(distinct_words, vocabulary, hashes)[words.values],
            words.counts,
        ).padded([], [NO_WORD])
        match_ranges = [[] for _ in texts]
        matched_ids = [set() for _ in texts]
        doc_starts = word_ids.starts
        for length, match_starts, pattern_ids in automaton.scan(word_ids.values):
            boundaries = np.append(
                np.searchsorted(match_starts, doc_starts), len(match_starts)
            )
            for doc_idx in np.flatnonzero(np.diff(boundaries)):
                doc_slice = slice(boundaries[doc_idx], boundaries[doc_idx + 1])
                match_ranges[doc_idx] += [
                    (start, start + length)
                    for start in (
                        match_starts[doc_slice] - doc_starts[doc_idx]
                    ).tolist()
                ]
                matched_ids[doc_idx].update(
                    item_ids.take(automaton.items_with(length, pattern_ids[doc_slice]))
                    .drop_null()
                    .to_pylist()
                )
        spans_per_doc = list(map(_merge_ranges, match_ranges))
        return {
            "n_words": words.counts,
            "n_hit": [
                sum(end - start for start, end in spans) for spans in spans_per_doc
            ],
            "item_ids": list(map(sorted, matched_ids)),
            "hit_spans": [
                _add_char_offsets(spans, text.as_py()) if spans else []
                for spans, text in zip(spans_per_doc, texts)
            ],
        }

    return batched_text_udf(scan_batch, _RESULT_SCHEMA)("text")


def _build_matcher(
    items: pa.Table, window: int
) -> tuple[dict, pa.Array, np.ndarray, pa.Array]:
    """Return the automaton's attributes, the vocabulary in hash (word ID) order, the sorted hashes and the item IDs."""
    words, vocabulary = _tokenize_normalised(items["text"].combine_chunks())
    hashes = hash_strings(vocabulary)
    order = np.argsort(hashes)
    automaton = Automaton(
        Tokens(np.argsort(order).astype(np.int32)[words.values], words.counts), window
    )
    return (
        vars(automaton),
        vocabulary.take(order),
        hashes[order],
        items["item_id"].combine_chunks(),
    )


def _lookup_word_ids(
    words: pa.Array, vocabulary: pa.Array, hashes: np.ndarray
) -> np.ndarray:
    """Look up each word's ID by hash and verify it by string comparison. Unknown words map to ``NO_WORD``."""
    if not len(vocabulary):
        return np.full(len(words), NO_WORD)
    word_ids = np.searchsorted(hashes, hash_strings(words)).clip(max=len(hashes) - 1)
    return np.where(
        pc.equal(vocabulary.take(word_ids), words).to_numpy(zero_copy_only=False),
        word_ids,
        NO_WORD,
    )


def _tokenize_normalised(texts: pa.Array) -> tuple[Tokens, pa.Array]:
    normalised = [
        text.translate(_NORMALISATION_TABLE)
        for text in texts.fill_null("").cast(pa.large_binary()).to_pylist()
    ]
    return split_words(pa.array(normalised, pa.binary()).view(pa.string()))


def _merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _add_char_offsets(
    word_spans: list[list[int]], text: str
) -> list[tuple[int, int, int, int]]:
    char_spans = [word.span() for word in _WORD.finditer(text)]
    return [
        (start, end, char_spans[start][0], char_spans[end - 1][1])
        for start, end in word_spans
    ]
