"""Deduplicate exact and near duplicates so that each group counts once in corpus statistics.

This is a cheap safeguard for statistics only and does not decide which documents stay in the corpus. Each text gets
MinHash keys over its byte shingles, which also works for languages without spaces between words. A text is kept if
no text with a smaller row key shares any of its keys.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.llm.frames import Materializer, batched_text_udf, with_struct_fields
from panelwright.llm.tokens import GOLDEN, Tokens, mix_hash64, slices, hash_strings
from panelwright.operators.bounds import broadcast_if_small

# Two texts that share 80% of their shingles have a key in common 99.98% of the time; at 10%, 0.2% of the time.
WINDOW_BYTES, KEYS, MINIMA_PER_KEY = 24, 16, 4

_NUM_BUCKETS = KEYS * MINIMA_PER_KEY
_EMPTY_BUCKET_HASH = np.iinfo(np.uint64).max


def row_key() -> Column:
    return F.xxhash64("doc_id", "lang", "text")


def drop_copies(docs_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Keep one row from each group of exact or near duplicates within a ``lang``."""
    keyed_df = with_struct_fields(
        docs_df,
        batched_text_udf(
            lambda texts: {"copy_keys": copy_keys(texts)}, "copy_keys array<long>"
        )("text"),
    )
    signatures_df = materialize(
        keyed_df.select(row_key().alias("row_key"), "lang", "copy_keys")
    )
    return exclude_rows(
        docs_df,
        materialize(find_duplicate_row_keys(signatures_df)),
        signatures_df,
        materialize,
    )


def copy_keys(texts: pa.Array) -> pa.Array:
    """Return each text's keys: a full-text hash, plus one per LSH band of four one-permutation MinHash values."""
    return pa.concat_arrays(
        [
            _compute_copy_keys(texts[chunk].fill_null(""))
            for chunk in slices(texts, 1 << 16)
        ]
    )


def find_duplicate_row_keys(signatures_df: DataFrame) -> DataFrame:
    """Return each ``row_key`` that shares any of its ``copy_keys`` with a smaller one, without joining on the keys."""
    first_rows_df = (
        signatures_df.select("row_key", "lang", F.explode("copy_keys").alias("key"))
        .groupBy(F.xxhash64("lang", "key"))
        .agg(F.min("row_key").alias("row_key"))
        .select("row_key", F.lit(1).alias("firsts"))
    )
    counts_df = first_rows_df.unionByName(
        signatures_df.selectExpr("row_key", "size(copy_keys) AS keys"),
        allowMissingColumns=True,
    )
    is_duplicate = F.zeroifnull(F.sum("firsts")) < F.max("keys")
    return (
        counts_df.groupBy("row_key")
        .agg(is_duplicate.alias("is_later"))
        .where("is_later")
        .select("row_key")
    )


def exclude_rows(
    docs_df: DataFrame,
    excluded_df: DataFrame,
    signatures_df: DataFrame,
    materialize: Materializer,
) -> DataFrame:
    """Return ``lang`` and ``text`` for rows whose key is not in ``excluded_df``, deduplicating identical rows."""

    def build_lookup(keys_df: DataFrame) -> DataFrame:
        return broadcast_if_small(keys_df.select("row_key"), keys_df.count())

    texts_df = docs_df.select(row_key().alias("row_key"), "lang", "text").join(
        build_lookup(excluded_df), "row_key", "left_anti"
    )
    repeated_keys_df = materialize(
        signatures_df.groupBy("row_key").count().where("count > 1")
    )
    if not repeated_keys_df.isEmpty():
        deduplicated_df = texts_df.join(
            build_lookup(repeated_keys_df), "row_key", "left_semi"
        ).distinct()
        texts_df = texts_df.join(
            build_lookup(repeated_keys_df), "row_key", "left_anti"
        ).union(deduplicated_df)
    return texts_df.drop("row_key")


def _compute_copy_keys(texts: pa.Array) -> pa.Array:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(encoded) + bytes(WINDOW_BYTES + 8)
    sizes = np.fromiter(map(len, encoded), np.int64, len(encoded))
    hashes = np.zeros(sizes.sum(), np.uint64)
    for offset in range(0, WINDOW_BYTES, 8):
        hashes += np.ndarray(len(hashes), "<u8", data, offset, strides=(1,))
        hashes ^= hashes >> np.uint64(31)
        hashes *= GOLDEN
    shingles = Tokens(hashes, sizes)
    hashes[~shingles.window_starts(WINDOW_BYTES)] = _EMPTY_BUCKET_HASH
    buckets = (hashes // np.uint64(2**64 // _NUM_BUCKETS)).view(np.int64)
    min_hashes = np.full(len(texts) * _NUM_BUCKETS, _EMPTY_BUCKET_HASH, np.uint64)
    np.minimum.at(min_hashes, shingles.owners * _NUM_BUCKETS + buckets, hashes)

    bands = min_hashes.reshape(len(texts), KEYS, MINIMA_PER_KEY)
    keys = np.column_stack([hash_strings(texts), mix_hash64(bands).sum(axis=2)])
    # Short texts leave most buckets empty, and a band with a single shingle is too weak a signal.
    is_usable = np.column_stack(
        [np.ones(len(texts), bool), (bands != _EMPTY_BUCKET_HASH).sum(axis=2) > 1]
    )
    return Tokens(keys[is_usable].view(np.int64), is_usable.sum(axis=1)).to_lists()
