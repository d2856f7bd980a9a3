"""Language identification with bit-sliced Bloom filters over character n-grams.

Each language has a Bloom filter of its characteristic n-grams. All filters use the same hash
functions and are stored slot by slot, one bit per language, so ANDing an n-gram's few slots gives
all languages that contain it. The predicted language is the one with the most hits, after
correcting for its filter's false positive rate.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.llm.copies import drop_copies
from panelwright.llm.frames import (
    map_batches,
    batched_text_udf,
    with_struct_fields,
    workspace,
)
from panelwright.llm.tokens import Tokens, characters, mix_hash64, slices
from panelwright.operators.bounds import broadcast_if_small, collect_bounded

log = logging.getLogger(__name__)

UNDETERMINED = "und"
NUM_PROBES = 3
# Below this share of a text's n-grams, hits are indistinguishable from false positives.
MIN_SHARE = 0.02

_SPACE = ord(" ")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters, one per language, in descending order of training data size.

    ``masks[b, slot]`` holds one bit for each of the languages ``8b`` to ``8b + 7``.
    ``retained_shares`` is the share of each language's training n-grams that its filter contains.
    ``held_out_shares`` is the leave-one-out equivalent, which estimates the hit rate on unseen text.
    """

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray
    retained_shares: np.ndarray
    held_out_shares: np.ndarray


def train_language_filters(
    docs: DataFrame,
    *,
    orders: Sequence[int] = (2, 4),
    min_rate: float = 4e-6,
    min_relative_rate: float = 0.25,
    slot_bits: int = 21,
    max_languages: int = 512,
) -> LanguageFilters:
    """Count the n-grams of every ``text`` that has a ``lang``, and build the filters.

    An n-gram is characteristic of a language if its relative frequency is at least ``min_rate``, and at
    least ``min_relative_rate`` times its frequency in any other language; the latter excludes quoted foreign
    text. A filter therefore holds at most ``1 / min_rate`` n-grams in ``2 ** slot_bits`` bits, regardless of
    corpus size. All filters are broadcast, so exceeding ``max_languages`` raises an error.

    Rows with no language or no letters are ignored, and empty input produces no filters. Duplicate rows and
    each cluster of exact or near duplicates count once, so they cannot displace other texts' n-grams.
    """
    if not orders or min(orders) < 1 or not 6 <= slot_bits <= 26:
        raise RequestError(
            "n-gram orders must be positive, and slot_bits between 6 and 26"
        )
    spark, orders, n_slots = docs.sparkSession, tuple(orders), 1 << slot_bits
    labelled_docs = docs.where(F.col("lang").isNotNull()).select(
        "doc_id", F.col("lang").cast("string"), "text"
    )
    with workspace(spark) as materialize:
        deduped_docs = drop_copies(labelled_docs, materialize)
        partial_counts = map_batches(
            deduped_docs,
            lambda batches: _count_ngrams(batches, orders),
            "lang string, gram long, n long",
        )
        counts = materialize(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        )
        totals = collect_bounded(
            counts.groupBy("lang").agg(F.sum("n").alias("total")),
            max_languages,
            "languages",
        )
        totals.sort(key=lambda row: (-row.total, row.lang))
        language_rows = [(bit, *row) for bit, row in enumerate(totals)]
        languages_df = spark.createDataFrame(
            language_rows, "bit int, lang string, total long"
        )
        probes = _probe_slots(
            F.col("gram").bitwiseAND(0xFFFFFFFF),
            F.shiftrightunsigned("gram", 32),
            n_slots,
        )
        selected_ngrams = materialize(
            counts.join(broadcast_if_small(languages_df, len(totals)), "lang")
            .withColumn("rate", F.col("n") / F.col("total"))
            .where(F.col("rate") >= min_rate)
            .withColumn("top_rate", F.max("rate").over(Window.partitionBy("gram")))
            .where(F.col("rate") >= min_relative_rate * F.col("top_rate"))
            .select(
                "bit",
                "gram",
                "n",
                F.when(F.col("n") - 1 >= min_rate * F.col("total"), F.col("n")).alias(
                    "safe"
                ),
            )
        )
        retained_counts = (
            selected_ngrams.groupBy("bit")
            .agg(F.sum("n"), F.zeroifnull(F.sum("safe")))
            .collect()
        )
        bitset_words = (
            selected_ngrams.select("bit", F.explode(F.array(*probes)).alias("slot"))
            .groupBy("bit", F.expr("int(slot DIV 64) AS word"))
            .agg(F.expr("bit_or(shiftleft(1L, int(slot % 64))) AS slots"))
            .toArrow()
        )

    bitsets = np.zeros((len(totals), n_slots // 64), "<i8")
    bitsets[bitset_words["bit"].to_numpy(), bitset_words["word"].to_numpy()] = (
        bitset_words["slots"].to_numpy()
    )
    masks = np.zeros((-(-len(totals) // 8), n_slots), np.uint8)
    fill_ratios = np.zeros(len(totals))
    for bit, bitset in enumerate(bitsets):
        is_set = np.unpackbits(bitset.view(np.uint8), bitorder="little")
        masks[bit // 8] |= is_set << (bit % 8)
        fill_ratios[bit] = is_set.mean()
    shares = np.zeros((2, len(totals)))
    for bit, *occurrences in retained_counts:
        shares[:, bit] = np.array(occurrences) / totals[bit].total
    return LanguageFilters(
        tuple(row.lang for row in totals),
        orders,
        masks,
        fill_ratios**NUM_PROBES,
        *shares,
    )


def identify_language(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the estimated share of all n-grams in ``text`` that match that language.

    Texts that are null or have no letters get ``und`` with score 0, as do all texts if ``filters`` has no
    languages. Ties are broken by the most training text, then by language name. Duplicate rows get the same
    result, and empty input produces empty output.
    """
    return with_struct_fields(docs, _build_predictor(docs, filters)("text"))


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    *,
    min_score: float = 0.3,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows, unchanged, that score at least ``min_score`` in one of ``languages`` (default: all trained).

    ``min_score`` is a fraction of the language's held-out share. In scripts with large alphabets most n-grams
    are rare, so a threshold on the raw score would drop clean texts. Texts with no letters are dropped.
    If ``filters`` has no languages, nothing can be scored, so all rows are kept and a warning is logged.
    """
    if not filters.languages:
        log.warning(
            "no language was learned, because no text has a label; all documents are kept"
        )
        return docs
    allowed_languages = list(filters.languages if languages is None else languages)
    prediction = F.array(_build_predictor(docs, filters, relative=True)("text"))
    return docs.where(
        F.exists(
            prediction,
            lambda pred: pred.lang_pred.isin(allowed_languages)
            & (pred.score >= min_score),
        )
    )


def _build_predictor(
    docs: DataFrame, filters: LanguageFilters, *, relative: bool = False
):
    broadcast_masks = docs.sparkSession.sparkContext.broadcast(filters.masks)
    labels = np.array([*filters.languages, UNDETERMINED], object)
    orders = filters.orders
    fp_rates = filters.false_positive_rates
    # In relative mode, rank languages by score over training share, then normalise the result by the held-out share.
    training_shares, held_out_shares = np.ones((2, len(labels)))
    if relative:
        training_shares[:-1], held_out_shares[:-1] = np.maximum(
            [filters.retained_shares, filters.held_out_shares], MIN_SHARE
        )

    def predict(texts: pa.Array) -> dict:
        letters = _normalise_letters(texts)
        hits, ngram_counts = _count_filter_hits(letters, orders, broadcast_masks.value)
        shares = (
            hits[:, : len(fp_rates)] / np.maximum(ngram_counts, 1)[:, None] - fp_rates
        ) / np.maximum(1 - fp_rates, 1e-9)
        shares = np.column_stack([shares.clip(0, 1), np.zeros(len(texts))])
        best_idx = np.where(
            letters.counts > 0, (shares / training_shares).argmax(axis=1), -1
        )
        return {
            "lang_pred": labels[best_idx],
            "score": shares[np.arange(len(texts)), best_idx]
            / held_out_shares[best_idx],
        }

    return batched_text_udf(predict, "lang_pred string, score double")


def _count_filter_hits(
    letters: Tokens, orders: Sequence[int], masks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's hit count in every language's filter, and its total n-gram count."""
    n_texts = len(letters.counts)
    hits = np.zeros((n_texts, 8 * len(masks)))
    ngram_counts = np.zeros(n_texts)
    for order in orders:
        ngrams = letters.ngrams(order)
        hashes = mix_hash64(ngrams.values)
        row_offsets = ngrams.owners * 256
        probes = _probe_slots(
            hashes.astype(np.uint32),
            (hashes >> np.uint64(32)).astype(np.uint32),
            masks.shape[1],
        )
        for byte, mask in enumerate(masks):
            match_bits = np.bitwise_and.reduce([mask.take(slot) for slot in probes])
            histogram = np.bincount(
                row_offsets + match_bits, minlength=256 * n_texts
            ).reshape(n_texts, 256)
            hits[:, 8 * byte : 8 * byte + 8] += histogram @ _BYTE_TO_BITS
        ngram_counts += ngrams.counts
    return hits, ngram_counts


def _probe_slots(hash_low, hash_high, n_slots: int) -> list:
    """Compute an n-gram's filter slots by double hashing. The hash halves may be Spark columns or NumPy arrays."""
    return [(hash_low + hash_high * probe) % n_slots for probe in range(NUM_PROBES)]


def _normalise_letters(texts: pa.Array) -> Tokens:
    """Reduce texts to lower-case letters with one space around each word. Texts with no letters become empty."""
    code_points = characters(texts)
    distinct_points = np.flatnonzero(np.bincount(code_points.values, minlength=1))
    translation_table = np.zeros(distinct_points.max(initial=0) + 1, np.uint32)
    translation_table[distinct_points] = [
        ord(char.lower()[0]) if char.isalpha() else _SPACE
        for char in map(chr, distinct_points)
    ]
    padded = Tokens(translation_table[code_points.values], code_points.counts).padded(
        [_SPACE], [_SPACE]
    )
    is_letter = padded.values != _SPACE
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[padded.starts[padded.sums(is_letter) > 0]] = True
    return padded.where(keep_mask)


def _count_ngrams(
    batches: Iterator[pa.RecordBatch], orders: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            normalised_chunks = (
                _normalise_letters(texts[chunk]) for chunk in slices(texts)
            )
            partial_counts = [
                pc.value_counts(letters.ngrams(order).values)
                for letters in normalised_chunks
                for order in orders
            ]
            table = pa.Table.from_struct_array(pa.concat_arrays(partial_counts))
            totals = table.group_by("values", use_threads=False).aggregate(
                [("counts", "sum")]
            )
            hashes = mix_hash64(totals["values"].to_numpy()).view(np.int64)
            result = pa.table(
                {
                    "lang": pa.repeat(lang, len(hashes)),
                    "gram": hashes,
                    "n": totals["counts_sum"],
                }
            )
            yield from result.to_batches()
