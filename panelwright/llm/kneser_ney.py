"""Train an interpolated modified Kneser-Ney model per language (Chen and Goodman, 1998).

Each task counts the highest-order n-grams. All later steps are aggregations and joins over those
counts, so no pruning is needed and model size is unbounded. The result is a table sorted by 64-bit
n-gram hash, with a probability and a back-off weight for each n-gram.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.llm.frames import map_batches, stored, workspace
from panelwright.llm.tokens import Tokens, characters, slices, words
from panelwright.operators.bounds import broadcast_if_small
from panelwright.operators.skew import join_salted

UNIT_TOKENIZERS = {"characters": characters, "words": words}
# Start- and end-of-text sentinels, just above the Unicode code point range.
START, END = 0x110000, 0x110001
# Discounts for counts of 1, 2 and 3 or more, used when there are too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# The five XXH64 primes, and the seed used by Spark's xxhash64.
_XXHASH_PRIMES = np.array(
    [
        0x9E3779B185EBCA87,
        0xC2B2AE3D27D4EB4F,
        0x165667B19E3779F9,
        0x85EBCA77C2B2AE63,
        0x27D4EB2F165667C5,
    ],
    np.uint64,
)
_SPARK_HASH_SEED = 42


@dataclass(frozen=True)
class NgramModel:
    """An n-gram model. ``entries`` has ``size`` rows of ``key``, ``log_prob`` and ``log_backoff`` (as a context)."""

    entries: DataFrame
    size: int
    order: int
    unit: str


def language_key() -> Column:
    """Hash ``lang`` to a numeric key. Null is treated as a separate language."""
    return F.xxhash64(F.col("lang").cast("string"))


def train_kneser_ney(
    docs: DataFrame, *, order: int = 5, unit: str = "characters"
) -> NgramModel:
    """Train a model per ``lang`` on the full ``text`` of every row, over ``characters`` or ``words``.

    Character models need no tokenizer, work for every script, and grow slowly enough to be broadcast.
    Null and empty texts are ignored, duplicate rows are counted each time, and empty input produces an
    empty model. For a raw corpus, train on the output of ``select_training_text``.
    """
    require_known("unit", [unit], UNIT_TOKENIZERS)
    if order < 2:
        raise RequestError("the order must be 2 or more")
    texts = docs.select(language_key().alias("language"), "text")
    # Salt word joins against skew: rows per context or suffix are bounded by the vocabulary size, not the alphabet size.
    join_fn = (
        join_salted
        if unit == "words"
        else lambda df, lookup_df, key: df.join(lookup_df, key)
    )
    with workspace(docs.sparkSession) as materialize:
        partial_counts = map_batches(
            texts,
            partial(_count_ngrams, order=order, unit=unit),
            "language long, gram array<long>, n long",
        )
        top_order_counts = materialize(
            partial_counts.groupBy("language", "gram").agg(F.sum("n").alias("n"))
        )
        counts = materialize(
            _add_ngram_keys(
                top_order_counts.union(_continuation_counts(top_order_counts, order)),
                order,
            )
        )
        discounts = broadcast_if_small(materialize(_estimate_discounts(counts)))
        discount = F.element_at("discounts", F.least("n", F.lit(3)).cast("int"))
        counts = counts.join(discounts, ["language", "length"]).withColumn(
            "discount", discount
        )
        contexts = materialize(
            counts.groupBy("context").agg(
                F.sum("n").alias("total"),
                (
                    F.sum(F.col("discount").cast("decimal(12, 10)")).cast("double")
                    / F.sum("n")
                ).alias("backoff"),
                F.when(F.max("length") == 1, 1 / (F.count("*") + 1)).alias("uniform"),
            )
        )
        discounted_prob = ((F.col("n") - F.col("discount")) / F.col("total")).alias(
            "own_share"
        )
        terms = materialize(
            join_fn(counts, contexts, "context").select(
                "length", "key", "suffix", discounted_prob, "backoff"
            )
        )

        # Order 0 is a uniform distribution over the observed symbols plus one unknown symbol.
        probs_by_order = [
            contexts.where("uniform IS NOT NULL").selectExpr(
                "context AS key", "uniform AS prob"
            )
        ]
        for length in range(1, order + 1):
            lower_order_probs = probs_by_order[-1].withColumnRenamed("key", "suffix")
            joined_df = join_fn(
                terms.where(F.col("length") == length), lower_order_probs, "suffix"
            )
            probs_by_order.append(
                materialize(
                    joined_df.selectExpr("key", "own_share + backoff * prob AS prob")
                )
            )
        entries = stored(
            reduce(DataFrame.union, probs_by_order)
            .unionByName(
                contexts.selectExpr("context AS key", "backoff"),
                allowMissingColumns=True,
            )
            .repartitionByRange("key")
            .groupBy("key")
            .agg(
                F.max("prob").alias("prob"),
                F.coalesce(F.max("backoff"), F.lit(1.0)).alias("backoff"),
            )
            .selectExpr(
                "key",
                "float(ln(prob)) AS log_prob",
                "float(ln(backoff)) AS log_backoff",
            )
            .sortWithinPartitions("key")
        )
    return NgramModel(entries, entries.count(), order, unit)


def distinct_ngrams(
    texts: pa.Array, languages: np.ndarray, order: int, unit: str
) -> tuple[np.ndarray, Tokens]:
    """Return the distinct n-grams ending in a text symbol or ``END``, and each occurrence's index into them.

    Each column of the returned matrix is one n-gram: its language key followed by its symbols.
    """
    symbols = UNIT_TOKENIZERS[unit](texts).padded([START] * (order - 1), [END])
    ngrams = symbols.ngrams(order)
    ngram_languages = np.repeat(languages.view(np.uint64), ngrams.counts)
    encoded = pa.array(ngrams.values ^ ngram_languages).dictionary_encode()
    codes = encoded.indices.to_numpy()
    representative_indices = np.empty(len(encoded.dictionary), np.int64)
    representative_indices[codes] = np.arange(len(codes))
    starts = np.flatnonzero(symbols.window_starts(order))[representative_indices]
    rows = [
        ngram_languages[representative_indices],
        *(symbols.values[starts + offset] for offset in range(order)),
    ]
    return np.array(rows, np.uint64), Tokens(codes, ngrams.counts)


def hash_ngrams(languages: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """Hash the n-gram in each column of ``symbols``, matching Spark's ``xxhash64(language, gram)``."""
    keys = np.full(len(languages), _SPARK_HASH_SEED, np.uint64)
    for values in (languages, *symbols):
        keys = (keys + _XXHASH_PRIMES[4] + np.uint64(8)) ^ (
            _rotate_left(values * _XXHASH_PRIMES[1], 31) * _XXHASH_PRIMES[0]
        )
        keys = _rotate_left(keys, 27) * _XXHASH_PRIMES[0] + _XXHASH_PRIMES[3]
        keys = (keys ^ keys >> np.uint64(33)) * _XXHASH_PRIMES[1]
        keys = (keys ^ keys >> np.uint64(29)) * _XXHASH_PRIMES[2]
        keys ^= keys >> np.uint64(32)
    return keys.view(np.int64)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return values << np.uint64(bits) | values >> np.uint64(64 - bits)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], order: int, unit: str
) -> Iterator[pa.RecordBatch]:
    symbol_cols = [f"symbol{position}" for position in range(order)]
    for batch in batches:
        for language in batch["language"].unique():
            lang_batch = batch.filter(pc.equal(batch["language"], language))
            partial_counts = []
            for chunk in slices(lang_batch["text"]):
                ngrams, occurrences = distinct_ngrams(
                    lang_batch["text"][chunk],
                    lang_batch["language"][chunk].to_numpy(),
                    order,
                    unit,
                )
                partial_counts.append(
                    pa.table(
                        [*ngrams[1:].view(np.int64), np.bincount(occurrences.values)],
                        [*symbol_cols, "n"],
                    )
                )
            totals = (
                pa.concat_tables(partial_counts)
                .group_by(symbol_cols, use_threads=False)
                .aggregate([("n", "sum")])
            )
            symbols = np.column_stack(
                [totals[name].to_numpy() for name in symbol_cols]
            ).ravel()
            ngrams = Tokens(symbols, np.full(len(totals), order)).to_lists()
            result = pa.table(
                [pa.repeat(language, len(totals)), ngrams, totals["n_sum"]],
                ["language", "gram", "n"],
            )
            yield from result.to_batches(1 << 16)


def _continuation_counts(top_order_counts: DataFrame, order: int) -> DataFrame:
    """Count the distinct symbols that precede each lower-order n-gram."""
    suffixes = F.array(*[F.slice("gram", start, order) for start in range(1, order)])
    distinct_suffixes = top_order_counts.select(
        "language", F.explode(suffixes).alias("gram")
    ).distinct()
    return distinct_suffixes.groupBy(
        "language", F.slice("gram", 2, order).alias("gram")
    ).agg(F.count("*").alias("n"))


def _add_ngram_keys(counts: DataFrame, order: int) -> DataFrame:
    return counts.select(
        "language",
        F.size("gram").alias("length"),
        F.xxhash64("language", "gram").alias("key"),
        F.xxhash64("language", F.slice("gram", 1, F.size("gram") - 1)).alias("context"),
        F.xxhash64("language", F.slice("gram", 2, order)).alias("suffix"),
        "n",
    )


def _estimate_discounts(counts: DataFrame) -> DataFrame:
    """Estimate discounts for counts of 1, 2 and 3+ per language and length, from the frequencies of counts 1 to 4."""
    count_of_counts = {n: F.count_if(F.col("n") == n) for n in range(1, 5)}
    scale = F.try_divide(
        count_of_counts[1], count_of_counts[1] + 2 * count_of_counts[2]
    )
    discounts = []
    for n, fallback in enumerate(FALLBACK_DISCOUNTS, start=1):
        estimate = n - (n + 1) * scale * F.try_divide(
            count_of_counts[n + 1], count_of_counts[n]
        )
        discounts.append(
            F.when((estimate > 1e-6) & (estimate < n), estimate).otherwise(fallback)
        )
    return counts.groupBy("language", "length").agg(
        F.array(*discounts).alias("discounts")
    )
