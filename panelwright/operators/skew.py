"""Skew-tolerant joins to lookup tables of any size, for data dominated by a hot key such as a popular site."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.bounds import broadcast_if_small, is_small
from panelwright.operators.joins import null_safe_join

ROWS_PER_SALT = 10_000
CROWDED_KEYS = 100_000


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Perform a null-safe inner or left join on ``key``, salting skewed keys to spread their rows across tasks.

    ``sizes`` optionally provides precomputed row counts per key. They affect only partitioning, never the
    result. Up to ``CROWDED_KEYS`` of the largest keys are salted, so any key beyond that limit has less than
    ``1 / CROWDED_KEYS`` of the rows. A key's lookup row is replicated once per salt, and the salt count is capped
    at the square root of the key's row count. The salt is a hash of the row, so task retries are deterministic.
    """
    sizes = (rows.groupBy(key).count() if sizes is None else sizes).toDF(key, "size")
    skewed_keys_df = (
        sizes.where(F.col("size") > ROWS_PER_SALT)
        .orderBy(F.desc("size"), key)
        .limit(CROWDED_KEYS)
    )
    n_salts = F.ceil(F.least(F.col("size") / ROWS_PER_SALT, F.sqrt("size"))).alias(
        "n_salts"
    )
    salt_counts_df = broadcast_if_small(
        skewed_keys_df.select(key, n_salts), CROWDED_KEYS
    )

    row_salt = F.zeroifnull(F.pmod(F.xxhash64(*rows.columns), "n_salts"))
    exploded_salts = F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col("n_salts") - 1)))
    rows = (
        null_safe_join(rows, salt_counts_df, [key])
        .withColumn("salt", row_salt)
        .drop("n_salts")
    )
    lookup = (
        null_safe_join(lookup, salt_counts_df, [key])
        .withColumn("salt", exploded_salts)
        .drop("n_salts")
    )
    return null_safe_join(rows, lookup, [key, "salt"], how).drop("salt")


def look_up(
    rows: DataFrame,
    lookup: DataFrame,
    key: str,
    lookup_row_count: int | None = None,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Left join on ``key``, broadcasting ``lookup`` if it is small by rows or files, otherwise using :func:`join_salted`."""
    if is_small(lookup, lookup_row_count):
        return null_safe_join(rows, F.broadcast(lookup), [key])
    return join_salted(rows, lookup, key, "left", sizes)
