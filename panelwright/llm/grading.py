"""A quality classifier for graded ratings: ordinal regression with a cumulative logit link.

A single weight vector over hashed text features gives each document a latent score, and ordered thresholds
divide that scale into grades: P(grade above the k-th) = sigmoid(score - threshold k). Unlike with separate
per-grade classifiers, the cumulative probabilities are monotonic and every rating trains the same weights.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.llm.frames import batched_text_udf, with_struct_fields, workspace
from panelwright.llm.tokens import Tokens, mix_hash64, split_words, hash_strings
from panelwright.operators.bounds import broadcast_if_small

BATCH_SIZE = 32
LEARNING_RATE = 0.5
MIN_STEPS = 1000


@dataclass(frozen=True)
class GradeModel:
    """A fitted ordinal model. ``thresholds[k]`` separates ``grades[k]`` from the next grade; both are ascending."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray


def train_grade_model(
    docs: DataFrame,
    ratings: DataFrame,
    *,
    max_rows: int = 20_000,
    max_features: int = 8_000_000,
    feature_bits: int = 20,
    epochs: int = 6,
    l1_penalty: float = 1.5,
) -> GradeModel:
    """Train on the ``text`` of the documents that have a ``grade`` in ``ratings``, joined on ``doc_id``.

    The model is fitted on the driver on a bounded sample: the ratings with the smallest hashes, up to
    ``max_rows`` rows and ``max_features`` non-zero features (8 bytes each). Texts are never truncated. The
    model has ``2 ** feature_bits`` weights, regularised by ``l1_penalty``.

    Ratings with a null id or grade, or with no matching document, are ignored. Duplicate rows count once, and
    all distinct grades of a document are used. The result does not depend on the partitioning.
    """
    if not 8 <= feature_bits <= 24 or min(max_rows, max_features, epochs) < 1:
        raise RequestError(
            "feature_bits must be between 8 and 24, and the sample and epochs positive"
        )
    valid_ratings = (
        ratings.select("doc_id", F.col("grade").cast("double")).dropna().distinct()
    )
    valid_ratings = valid_ratings.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )

    def featurize(texts: pa.Array) -> dict:
        indices, values = _extract_features(texts, feature_bits)
        return {
            "slots": indices.to_lists(),
            "values": Tokens(values, indices.counts).to_lists(),
        }

    with workspace(docs.sparkSession) as materialize:
        sampled_ratings = materialize(
            valid_ratings.orderBy(F.xxhash64("doc_id", "grade")).limit(max_rows)
        )
        texts = docs.select("doc_id", "text").join(
            broadcast_if_small(sampled_ratings, max_rows), "doc_id"
        )
        texts = texts.select(
            F.xxhash64("text", "doc_id", "grade").alias("draw"), "grade", "text"
        ).distinct()
        features_df = with_struct_fields(
            texts,
            batched_text_udf(featurize, "slots array<int>, values array<float>")(
                "text"
            ),
        )
        examples = materialize(
            features_df.drop("text").withColumn("n_features", F.size("slots"))
        )
        sizes = (
            examples.select("draw", "n_features")
            .orderBy("draw")
            .limit(max_rows)
            .toArrow()
        )
        sample_keys = sizes["draw"].to_numpy()[
            np.cumsum(sizes["n_features"].to_numpy(), dtype=np.int64) <= max_features
        ]
        sample = examples.where(
            F.col("draw") <= int(sample_keys[-1]) if len(sample_keys) else F.lit(False)
        ).toArrow()
    return _fit(sample.sort_by("draw"), 1 << feature_bits, epochs, l1_penalty)


def grade_documents(
    docs: DataFrame, model: GradeModel, pass_grade: float, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``pass_probability`` (of ``pass_grade`` or better) and ``kept``.

    A null text is treated as empty. A model trained on a single grade always predicts that grade. A model
    trained on no ratings returns null for both scores and keeps every document. ``min_probability`` is
    inclusive. Duplicate rows get the same result, and empty input produces empty output.
    """
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.weights)
    grades = model.grades
    thresholds = model.thresholds
    feature_bits = len(model.weights).bit_length() - 1

    def predict(texts: pa.Array) -> dict:
        indices, values = _extract_features(texts, feature_bits)
        tail_probs = _tail_probabilities(
            indices.sums(broadcast_weights.value[indices.values] * values, np.float64),
            thresholds,
        )
        if len(grades):
            expected = -np.diff(tail_probs) @ grades
            pass_probs = tail_probs[:, np.searchsorted(grades, pass_grade)]
        else:
            expected = pass_probs = np.full(len(texts), np.nan)
        return {
            "expected_grade": expected,
            "pass_probability": pass_probs,
            "kept": ~(pass_probs < min_probability),
        }

    return with_struct_fields(
        docs,
        batched_text_udf(
            predict, "expected_grade double, pass_probability double, kept boolean"
        )("text"),
    )


def _extract_features(texts: pa.Array, bits: int) -> tuple[Tokens, np.ndarray]:
    """Return the hashed feature indices and feature values of each text.

    Word features are binary, because a single slur is as harmful in a long text as in a short one. Word
    shapes (case, length, attached punctuation) and repeated bigrams are weighted by relative frequency.
    Text length is a one-hot feature, bucketed on a log scale.
    """
    words, vocabulary = split_words(texts)
    text_ids = words.owners
    n_words = np.maximum(words.counts, 1)
    stripped = pc.utf8_trim(vocabulary, string.punctuation)
    stripped_lengths, raw_lengths = (
        pc.utf8_length(strings).to_numpy() for strings in (stripped, vocabulary)
    )
    is_upper, is_alpha = (
        predicate(stripped).to_numpy(zero_copy_only=False)
        for predicate in (pc.utf8_is_upper, pc.utf8_is_alpha)
    )
    shape_attributes = (
        (stripped_lengths + 3) // 4,
        raw_lengths - stripped_lengths,
        is_upper,
        is_alpha,
    )
    shape_ids = np.ravel_multi_index(shape_attributes, (7, 4, 2, 2), mode="clip")

    bigrams = Tokens(
        mix_hash64(text_ids * len(vocabulary) + words.values), words.counts
    ).ngrams(2)
    codes = pa.array(bigrams.values).dictionary_encode().indices.to_numpy()
    n_repeated_bigrams = bigrams.sums(
        np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    )

    def encode_keys(
        row_ids: np.ndarray, namespace: int, feature_ids: np.ndarray
    ) -> np.ndarray:
        indices = mix_hash64(
            mix_hash64(feature_ids) + np.uint64(namespace)
        ) >> np.uint64(64 - bits)
        return row_ids << bits | indices.astype(np.int64)

    all_text_ids = np.arange(len(texts))
    word_keys = pc.unique(
        encode_keys(text_ids, 0, hash_strings(pc.utf8_lower(stripped))[words.values])
    ).to_numpy()
    shape_keys, shape_counts = map(
        np.asarray,
        pc.value_counts(encode_keys(text_ids, 1, shape_ids[words.values])).flatten(),
    )
    feature_groups = [
        (word_keys, np.ones(len(word_keys))),
        (shape_keys, 10 * shape_counts / np.maximum(n_words[shape_keys >> bits], 20)),
        (
            encode_keys(all_text_ids, 2, np.zeros(len(texts))),
            10 * n_repeated_bigrams / n_words,
        ),
        (
            encode_keys(all_text_ids, 3, np.log2(n_words).astype(np.int64)),
            np.full(len(texts), 3.0),
        ),
    ]
    keys, values = map(np.concatenate, zip(*feature_groups))
    sort_order = np.argsort(keys)
    indices = (keys[sort_order] & ((1 << bits) - 1)).astype(np.int32)
    return Tokens(indices, np.bincount(keys >> bits, minlength=len(texts))), values[
        sort_order
    ].astype(np.float32)


def _tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(k-th grade or better) in column k. The first column is 1, and an extra final column is 0."""
    return 0.5 + 0.5 * np.tanh(
        (scores[:, None] - np.array([-np.inf, *thresholds, np.inf])) / 2
    )


def _compute_gradients(
    scores: np.ndarray, thresholds: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to each score and each threshold."""
    tail_probs = _tail_probabilities(scores, thresholds)
    rows = np.arange(len(scores))
    prob_at_least = tail_probs[rows, levels]
    prob_above = tail_probs[rows, levels + 1]
    edges = np.array([-np.inf, *thresholds, np.inf])
    gap_term = 1 / np.expm1(np.minimum(np.diff(edges)[levels], 50))
    edge_grad = np.bincount(levels, 1 - prob_at_least + gap_term, len(edges))
    edge_grad -= np.bincount(levels + 1, prob_above + gap_term, len(edges))
    return prob_at_least + prob_above - 1, edge_grad[1:-1]


def _fit(
    sample: pa.Table, n_weights: int, epochs: int, l1_penalty: float
) -> GradeModel:
    """Fit the weights with FTRL-Proximal (McMahan et al., 2013) and the thresholds with AdaGrad.

    Thresholds are parameterised as the first threshold followed by the log gaps, which keeps them ordered.
    """
    grades, levels, grade_counts = np.unique(
        sample["grade"].to_numpy(), return_inverse=True, return_counts=True
    )
    if len(grades) < 2:
        return GradeModel(grades, np.empty(0), np.zeros(n_weights, np.float32))
    cumulative_counts = np.cumsum(grade_counts)[:-1]
    thresholds = np.log(cumulative_counts / (len(levels) - cumulative_counts))
    threshold_params = np.append(thresholds[0], np.log(np.diff(thresholds)))
    param_grad_sq = np.ones(len(threshold_params))
    ftrl_z = np.zeros(n_weights)
    weight_grad_sq = np.zeros(n_weights)

    def compute_weights(
        indices: np.ndarray | slice, elapsed_epochs: float
    ) -> np.ndarray:
        magnitude = np.maximum(np.abs(ftrl_z[indices]) - l1_penalty * elapsed_epochs, 0)
        return (
            -np.sign(ftrl_z[indices])
            * magnitude
            * LEARNING_RATE
            / (1 + np.sqrt(weight_grad_sq[indices]))
        )

    batches = (
        sample.append_column("level", [levels]).combine_chunks().to_batches(BATCH_SIZE)
    )
    n_steps = max(epochs * len(batches), MIN_STEPS)
    for step in range(n_steps):
        batch = batches[step % len(batches)]
        encoded = batch["slots"].flatten().dictionary_encode()
        indices, values = (
            encoded.dictionary.to_numpy(),
            batch["values"].flatten().to_numpy(),
        )
        features = Tokens(
            encoded.indices.to_numpy(), batch["slots"].value_lengths().to_numpy()
        )
        weights = compute_weights(indices, step / len(batches))
        scores = features.sums(weights[features.values] * values, np.float64)
        score_grad, threshold_grad = _compute_gradients(
            scores, thresholds, batch["level"].to_numpy()
        )

        weight_grad = np.bincount(
            features.values, score_grad[features.owners] * values, len(indices)
        )
        sigma = (
            np.sqrt(weight_grad_sq[indices] + weight_grad**2)
            - np.sqrt(weight_grad_sq[indices])
        ) / LEARNING_RATE
        ftrl_z[indices] += weight_grad - sigma * weights
        weight_grad_sq[indices] += weight_grad**2

        param_grad = np.cumsum(threshold_grad[::-1])[::-1] * np.append(
            1, np.exp(threshold_params[1:])
        )
        param_grad_sq += param_grad**2
        threshold_params -= LEARNING_RATE * param_grad / np.sqrt(param_grad_sq)
        thresholds = np.cumsum(
            np.append(threshold_params[0], np.exp(threshold_params[1:]))
        )
    return GradeModel(
        grades,
        thresholds,
        compute_weights(slice(None), n_steps / len(batches)).astype(np.float32),
    )
