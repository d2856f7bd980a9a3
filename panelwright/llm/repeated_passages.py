"""Cross-document passage deduplication using Rabin-Karp fingerprints of sliding word windows.

Tasks compute a rolling polynomial hash over their texts. Spark shuffles by fingerprint to find the first document
that contains each one. Duplicate fingerprints are joined back to the later documents, where the matching windows are
merged into maximal intervals. Text is shuffled at most once, and document pairs are never generated.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.llm.frames import (
    unique_column_name,
    batched_text_udf,
    stored,
    with_struct_fields,
    join_lookup,
    workspace,
)
from panelwright.llm.tokens import Tokens, mix_hash64, slices, without_words, words
from panelwright.operators.reshape import union_by_name

# Multipliers from Steele and Vigna (2021). Both are odd, so they are invertible modulo 2 ** 64.
_BASE = 0xD1342543DE82EF95
_CHECK_BASE = 0xF1357AEA2E62A9C5
_BLOCK_BYTES = 8 << 20
_RESULT_SCHEMA = "n_words long, n_removed long, removed_spans array<struct<start: long, end: long>>, kept_text string"


def remove_repeated_passages(
    docs: DataFrame, *, window: int = 13, passes: int = 3
) -> DataFrame:
    """Remove every ``window``-word passage of ``text`` that also occurs in a document with a smaller ``doc_id``.

    Adds ``n_words``, ``n_removed``, ``removed_spans`` (maximal half-open word ranges) and ``kept_text`` (the text
    without those words and their trailing whitespace). Windows are matched against the full input text, before any
    removal. Fingerprints are 96 bits wide, so a collision is unlikely even in 100 TB of text.

    Shuffled fingerprints take about three times the space of their text. They are split into ``passes`` buckets and
    processed sequentially, which reduces peak shuffle size without changing the result. Each pass rereads ``docs``.

    Null, empty and short texts have no windows and are unchanged. Rows with the same ``doc_id`` are not deduplicated
    against each other, and neither are repeats within a text. Rows with a null ``doc_id`` are excluded from
    matching. Empty input produces empty output.
    """
    if min(window, passes) < 1:
        raise RequestError("the window and the number of passes must be positive")
    texts = docs.select("doc_id", "text").dropna()
    with workspace(docs.sparkSession) as materialize:
        matches = union_by_name(
            [
                materialize(_find_repeated_windows(texts, window, bucket, passes))
                for bucket in range(passes)
            ]
        )
        repeats = stored(
            matches.repartition("doc_id")
            .groupBy("doc_id")
            .agg(F.collect_list("hash").alias("hashes"))
        )

    def remove_passages(texts: pa.Array, repeated: pa.Array) -> dict:
        tokens = words(texts)
        hashes = rolling_hashes(tokens, window, _BASE)
        repeated_keys = _document_window_keys(
            repeated.flatten().to_numpy().view(np.uint64),
            pc.list_parent_indices(repeated).to_numpy(),
        )
        is_repeated = pc.is_in(
            _document_window_keys(hashes.values, hashes.owners), repeated_keys
        ).to_numpy(zero_copy_only=False)
        spans = [[] for _ in texts]
        for text_index, start, end in tokens.stretches(
            np.flatnonzero(tokens.window_starts(window))[is_repeated], window
        ):
            spans[text_index].append((start, end))
        return {
            "n_words": tokens.counts,
            "n_removed": [
                sum(end - start for start, end in removed) for removed in spans
            ],
            "removed_spans": spans,
            "kept_text": list(map(without_words, texts.to_pylist(), spans)),
        }

    hashes_col = unique_column_name(docs)
    joined = join_lookup(
        docs,
        repeats,
        {"doc_id": F.col("doc_id")},
        lambda lookup: {hashes_col: lookup.hashes},
    )
    return with_struct_fields(
        joined, batched_text_udf(remove_passages, _RESULT_SCHEMA)("text", hashes_col)
    ).drop(hashes_col)


def rolling_hashes(tokens: Tokens, width: int, base: int) -> Tokens:
    """Hash each window as a polynomial in ``base`` modulo 2 ** 64. Prefix sums make this O(1) per window."""
    size = len(tokens.values)
    powers, inverse_powers = (
        np.cumprod(np.full(size, factor, np.uint64))
        for factor in (base, pow(base, -1, 1 << 64))
    )
    prefix_sums = np.append(np.uint64(0), np.cumsum(tokens.values * powers))
    starts = np.flatnonzero(tokens.window_starts(width))
    hashes = (prefix_sums[starts + width] - prefix_sums[starts]) * inverse_powers[
        starts
    ]
    return Tokens(hashes, np.maximum(tokens.counts - width + 1, 0))


def _find_repeated_windows(
    texts: DataFrame, window: int, bucket: int, n_buckets: int
) -> DataFrame:
    """Return ``doc_id`` and ``hash`` for the windows in one fingerprint bucket that occur in an earlier document.

    Within a block of texts, only the first document containing a window is a candidate for its first occurrence.
    The others are known duplicates, flagged as ``settled``, and their shuffle key includes their own id. This avoids
    skew even when a passage occurs in a third of all documents.
    """

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in slices(batch["text"], _BLOCK_BYTES):
                yield _distinct_windows(
                    batch[block].sort_by("doc_id"), window, bucket, n_buckets
                )

    schema = f"hash long, check int, doc_id {texts.schema['doc_id'].dataType.simpleString()}, settled boolean"
    by_fingerprint = Window.partitionBy(
        "hash", "check", F.when(F.col("settled"), F.col("doc_id"))
    )
    windows = texts.mapInArrow(fingerprint_batches, schema).withColumn(
        "first", F.min("doc_id").over(by_fingerprint)
    )
    return windows.where("settled OR doc_id > first").select("doc_id", "hash")


def _distinct_windows(
    block: pa.RecordBatch, window: int, bucket: int, n_buckets: int
) -> pa.RecordBatch:
    """Return one row per document and fingerprint in the bucket. ``block`` must be sorted by ``doc_id``."""
    ids = block["doc_id"].dictionary_encode()
    chunks = []
    for part in slices(block["text"]):
        tokens = words(block["text"][part])
        hashes = rolling_hashes(tokens, window, _BASE)
        checks = rolling_hashes(
            Tokens(mix_hash64(tokens.values), tokens.counts), window, _CHECK_BASE
        ).values >> np.uint64(32)
        selected = np.flatnonzero(checks % np.uint64(n_buckets) == bucket)
        ranks = ids.indices[part].to_numpy()[hashes.owners[selected]].astype(np.uint64)
        chunks.append(np.array([hashes.values[selected], checks[selected], ranks]))

    rows = np.hstack(chunks)
    hashes, checks, ranks = rows = rows[:, np.argsort(rows[0], kind="stable")]
    equals_previous = np.zeros(rows.shape, bool)
    equals_previous[:, 1:] = rows[:, 1:] == rows[:, :-1]
    columns = {
        "hash": hashes.astype(np.int64),
        "check": checks.astype(np.int32),
        "doc_id": ids.dictionary.take(ranks),
        "settled": equals_previous[0] & equals_previous[1],
    }
    return pa.record_batch(columns).filter(~equals_previous.all(axis=0))


def _document_window_keys(hashes: np.ndarray, text_indices: np.ndarray) -> pa.Array:
    """Combine each window hash with the index of its text into a lookup key."""
    return pa.array(hashes + mix_hash64(text_indices))
