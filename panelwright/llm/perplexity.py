"""Filter out documents whose n-gram perplexity is an outlier for their language.

Noise and foreign-language text have unusually high perplexity, while loops and boilerplate have unusually
low perplexity. Texts are scored by binary search over the model's sorted hash arrays.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.frames import (
    batched_text_udf,
    stored,
    with_struct_fields,
    join_lookup,
    workspace,
)
from panelwright.llm.kneser_ney import (
    NgramModel,
    distinct_ngrams,
    language_key,
    hash_ngrams,
)
from panelwright.llm.tokens import slices
from panelwright.operators.bounds import broadcast_if_small

MAX_BROADCAST_ENTRIES = 6_000_000
BLOCK_BYTES = 16 << 20


class HashArrays(NamedTuple):
    """An n-gram model, or the subset needed to score some texts, as parallel arrays sorted by key."""

    keys: np.ndarray
    log_probs: np.ndarray
    log_backoffs: np.ndarray

    @classmethod
    def of(cls, entries: pa.Table) -> "HashArrays":
        sort_indices = np.argsort(entries["key"].to_numpy(), kind="stable")
        return cls(
            *(
                entries[name].to_numpy()[sort_indices]
                for name in ("key", "log_prob", "log_backoff")
            )
        )

    def find(self, keys: np.ndarray, values: np.ndarray, default: float) -> np.ndarray:
        if not len(self.keys):
            return np.full(len(keys), default)
        sort_indices = np.argsort(keys)
        positions = np.empty(len(keys), np.int64)
        positions[sort_indices] = np.minimum(
            np.searchsorted(self.keys, keys[sort_indices]), len(self.keys) - 1
        )
        return np.where(self.keys[positions] == keys, values[positions], default)

    def log_probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Score each n-gram as its longest known suffix's log probability plus the back-off weights of longer contexts."""
        totals = np.zeros(ngrams.shape[1])
        pending = np.arange(ngrams.shape[1])
        for start in range(1, len(ngrams) + 1):
            log_probs = self.find(
                hash_ngrams(ngrams[0], ngrams[start:]), self.log_probs, np.nan
            )
            is_unknown = np.isnan(log_probs)
            totals[pending[~is_unknown]] += log_probs[~is_unknown]
            pending = pending[is_unknown]
            ngrams = ngrams[:, is_unknown]
            totals[pending] += self.find(
                hash_ngrams(ngrams[0], ngrams[start:-1]), self.log_backoffs, 0.0
            )
        totals[pending] = np.nan
        return totals

    def perplexities(
        self, texts: pa.Array, languages: pa.Array, order: int, unit: str
    ) -> np.ndarray:
        ngrams, occurrences = distinct_ngrams(texts, languages.to_numpy(), order, unit)
        log_likelihoods = occurrences.sums(
            self.log_probabilities(ngrams)[occurrences.values], np.float64
        )
        return np.exp(
            -log_likelihoods
            / np.where(occurrences.counts > 0, occurrences.counts, np.nan)
        )


def score_perplexity(
    docs: DataFrame,
    model: NgramModel,
    *extra_structs: Column,
    broadcast_entries: int = MAX_BROADCAST_ENTRIES,
) -> DataFrame:
    """Add ``text_hash`` and the per-symbol ``perplexity`` of the full ``text`` under the model for its ``lang``.

    Perplexity is null for null or empty texts and for languages the model has not seen. A model with up to
    ``broadcast_entries`` n-grams (16 bytes each) is broadcast. A larger model is joined to the n-grams that each
    block of texts needs, with the same result; ``doc_id`` then spreads duplicate texts across blocks.
    The hash lets :func:`apply_perplexity_bands` identify duplicates after the text is dropped. The fields of
    ``extra_structs``, such as the base rules, are added in the same pass over the texts.
    """
    docs = docs.withColumn("text_hash", F.xxhash64("text"))
    if model.size > broadcast_entries:
        join_keys = {
            "doc_id": F.col("doc_id").cast("string"),
            "language": language_key(),
            "digest": F.sha2("text", 256),
        }
        texts = docs.select(
            *[key.alias(name) for name, key in join_keys.items()], "text"
        )
        return join_lookup(
            with_struct_fields(docs, *extra_structs) if extra_structs else docs,
            _score_by_join(texts, model),
            join_keys,
        )
    broadcast_arrays = docs.sparkSession.sparkContext.broadcast(
        tuple(HashArrays.of(model.entries.toArrow()))
    )
    order, unit = model.order, model.unit

    def score_batch(texts: pa.Array, languages: pa.Array) -> dict:
        return {
            "perplexity": HashArrays(*broadcast_arrays.value).perplexities(
                texts, languages, order, unit
            )
        }

    return with_struct_fields(
        docs,
        batched_text_udf(score_batch, "perplexity double")("text", language_key()),
        *extra_structs,
    )


def apply_perplexity_bands(
    scored_df: DataFrame,
    *,
    iqr_multiplier: float = 3.0,
    min_ratio: float = 1.2,
    left_out: DataFrame | None = None,
) -> DataFrame:
    """Add per-language ``band_low`` and ``band_high`` bounds, and an ``in_band`` flag for each ``perplexity``.

    The bounds are Tukey's fences on a log scale. They lie ``iqr_multiplier`` interquartile ranges beyond the
    quartiles of the language's distinct texts, and at least a factor of ``min_ratio``. Unlike fixed percentiles,
    this rejects nothing in a clean corpus. The bounds are inclusive, and a null perplexity is out of band.

    Rows with the same ``text_hash`` count once towards the quartiles. Rows whose ``row_key`` is in ``left_out``, such
    as near-duplicates, are excluded so that a large cluster cannot determine a quartile, but they still get a flag.
    ``scored_df`` is materialized once, so drop unneeded columns first. Empty input produces empty output.
    """
    scored_df = stored(scored_df)
    included_df = (
        scored_df
        if left_out is None
        else scored_df.join(left_out, "row_key", "left_anti")
    )
    distinct_texts = included_df.groupBy("lang", "text_hash").agg(
        F.min("perplexity").alias("perplexity")
    )
    bands = broadcast_if_small(
        stored(
            distinct_texts.groupBy("lang").agg(*tukey_fences(iqr_multiplier, min_ratio))
        )
    )
    in_band = F.col("perplexity").between(F.col("band_low"), F.col("band_high"))
    return join_lookup(scored_df, bands, {"lang": F.col("lang")}).withColumn(
        "in_band", F.coalesce(in_band, F.lit(False))
    )


def tukey_fences(iqr_multiplier: float, min_ratio: float) -> tuple[Column, Column]:
    """Return aggregate expressions for the lower and upper Tukey fences of ``perplexity``."""
    # Rounding leaves a few thousand distinct values, so the exact percentile needs little memory.
    quartiles = F.percentile(F.round(F.log("perplexity"), 3), [0.25, 0.75])
    margin = F.greatest(
        iqr_multiplier * (quartiles[1] - quartiles[0]), F.log(F.lit(min_ratio))
    )
    return F.exp(quartiles[0] - margin).alias("band_low"), F.exp(
        quartiles[1] + margin
    ).alias("band_high")


def _score_by_join(texts: DataFrame, model: NgramModel) -> DataFrame:
    """Score the distinct rows in blocks, joining each block to only the model entries it may need."""
    order, unit = model.order, model.unit

    def collect_lookup_keys(block: pa.Table) -> pa.Table:
        keys = np.empty(0, np.int64)
        for batch in _iter_block_slices(block):
            ngrams, _ = distinct_ngrams(
                batch["text"], batch["language"].to_numpy(), order, unit
            )
            spans = [
                ngrams[start:end]
                for start in range(1, order + 1)
                for end in (order, order + 1)
            ]
            keys = np.unique(
                np.concatenate(
                    [keys, *(hash_ngrams(ngrams[0], span) for span in spans)]
                )
            )
        return pa.table({"block": pa.repeat(block["block"][0], len(keys)), "key": keys})

    def score_block(block: pa.Table, entries: pa.Table) -> pa.Table:
        arrays = HashArrays.of(entries)
        scores = [
            arrays.perplexities(batch["text"], batch["language"], order, unit)
            for batch in _iter_block_slices(block)
        ]
        perplexities = pa.array(np.concatenate(scores), from_pandas=True)
        return block.select(["doc_id", "language", "digest"]).append_column(
            "perplexity", perplexities
        )

    with workspace(texts.sparkSession) as materialize:
        distinct_texts = materialize(texts.distinct())
        n_blocks = (
            distinct_texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // BLOCK_BYTES + 1
        texts_by_block = distinct_texts.withColumn(
            "block", F.pmod(F.xxhash64("doc_id", "digest"), F.lit(n_blocks))
        ).groupBy("block")
        block_entries = texts_by_block.applyInArrow(
            collect_lookup_keys, "block long, key long"
        ).join(model.entries, "key")
        cogrouped = texts_by_block.cogroup(block_entries.groupBy("block"))
        return stored(
            cogrouped.applyInArrow(
                score_block,
                "doc_id string, language long, digest string, perplexity double",
            )
        )


def _iter_block_slices(block: pa.Table) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in block.to_batches()
        for row_slice in slices(batch["text"])
    )
