"""Training data selection for the n-gram model used in quality filtering.

A model trained on the raw corpus also learns its frequent noise and heavily duplicated texts, and then assigns them
low perplexity. To avoid this, a character unigram model, too simple to memorize anything, is first fitted to the
deduplicated corpus. Outliers in both tails of its scores are dropped, and the final model is trained on the rest.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.llm.copies import (
    copy_keys,
    find_duplicate_row_keys,
    row_key,
    exclude_rows,
)
from panelwright.llm.frames import (
    Materializer,
    batched_text_udf,
    stored,
    with_struct_fields,
    workspace,
)
from panelwright.llm.perplexity import tukey_fences
from panelwright.llm.tokens import Tokens, characters
from panelwright.operators.joins import attach_totals, null_safe_join
from panelwright.operators.skew import look_up

_PROFILE_SCHEMA = (
    "copy_keys array<long>, n_chars long, symbols array<int>, times array<int>"
)


class TrainingTextSelection(NamedTuple):
    """The training ``texts`` with their ``lang``, and the ``row_key`` of each excluded row in ``left_out``."""

    texts: DataFrame
    left_out: DataFrame


def select_training_text(
    docs: DataFrame, *, iqr_multiplier: float = 1.5
) -> TrainingTextSelection:
    """Select training texts, excluding later duplicates and character-distribution outliers for each ``lang``.

    Each full ``text`` is scored against the character counts of all other deduplicated texts. It is an outlier if
    its score is more than ``iqr_multiplier`` interquartile ranges outside its language's quartiles. Excluding a row
    from training does not reject it from the corpus. Null and empty texts contribute nothing to training.
    """
    docs = docs.select("doc_id", "lang", "text")
    with workspace(docs.sparkSession) as materialize:
        profiled_docs = with_struct_fields(
            docs.withColumn("row_key", row_key()),
            batched_text_udf(_profile_texts, _PROFILE_SCHEMA)("text"),
        )
        profiles = materialize(profiled_docs.drop("doc_id", "text"))
        duplicate_keys = materialize(find_duplicate_row_keys(profiles))
        deduplicated = materialize(
            profiles.drop("copy_keys")
            .join(duplicate_keys, "row_key", "left_anti")
            .distinct()
        )
        scored = materialize(_character_perplexities(deduplicated, materialize))
        with_bands = look_up(
            scored,
            materialize(
                scored.groupBy("lang").agg(*tukey_fences(iqr_multiplier, 1.02))
            ),
            "lang",
        )
        excluded_keys = stored(
            with_bands.where("perplexity NOT BETWEEN band_low AND band_high")
            .select("row_key")
            .union(duplicate_keys)
        )
        return TrainingTextSelection(
            exclude_rows(docs, excluded_keys, profiles, stored), excluded_keys
        )


def _profile_texts(texts: pa.Array) -> dict:
    code_points = characters(texts)
    packed_keys, counts = map(
        np.asarray,
        pc.value_counts(code_points.owners << 32 | code_points.values).flatten(),
    )
    n_symbols = np.bincount(packed_keys >> 32, minlength=len(texts))
    symbols, counts = (
        Tokens(values.astype(np.int32), n_symbols).to_lists()
        for values in (packed_keys, counts)
    )
    return {
        "copy_keys": copy_keys(texts),
        "n_chars": code_points.counts,
        "symbols": symbols,
        "times": counts,
    }


def _character_perplexities(
    profiles: DataFrame, materialize: Materializer
) -> DataFrame:
    """Compute each text's leave-one-out character perplexity, divided by its perplexity under its own counts.

    The model interpolates equally between the language and corpus distributions, so that a foreign-language
    quotation is penalized less than noise.
    """
    doc_counts = profiles.select(
        "row_key", "lang", "n_chars", F.inline(F.arrays_zip("symbols", "times"))
    )
    doc_counts = doc_counts.withColumn("symbol", F.xxhash64("lang", "symbols"))
    counts = doc_counts.groupBy("lang", "symbols", "symbol").agg(
        F.sum("times").alias("lang_times")
    )
    counts = counts.withColumn(
        "all_times", F.sum("lang_times").over(Window.partitionBy("symbols"))
    )
    totals = profiles.groupBy("lang").agg(F.sum("n_chars").alias("lang_chars"))
    totals = attach_totals(totals, profiles.agg(F.sum("n_chars").alias("all_chars")))
    model = materialize(
        null_safe_join(counts, totals, ["lang"]).drop("lang", "symbols")
    )
    mixture_terms = [
        f"({scope}_times - times + 0.5D) / ({scope}_chars - n_chars + 1) / 2"
        for scope in ("lang", "all")
    ]
    perplexity = F.expr(
        f"exp(sum(times / n_chars * ln(times / n_chars / ({' + '.join(mixture_terms)}))))"
    )
    return (
        look_up(doc_counts, model, "symbol")
        .groupBy("row_key", "lang")
        .agg(perplexity.alias("perplexity"))
    )
