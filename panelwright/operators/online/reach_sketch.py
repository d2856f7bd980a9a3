"""Fixed-size sketches of daily visitors that can be merged to estimate reach over any date range.

Distinct-count sketches do not support weights, so this module uses priority sampling (Duffield, Lund
and Thorup, 2007): a person's priority is their weight divided by a hash of their id, and a sketch
keeps the highest priorities. Priorities are stable across days, so the top-k of a union equals the
top-k of the merged sketches. People are hashed into independent strata, which spreads a hot resource
across tasks. The relative standard error is below 1 / sqrt(NUM_STRATA * KEPT), about 1.6%, and
audiences that fit in the sample are exact.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.operators.ordering import top_n

NUM_STRATA = 8
KEPT = 512


def build_reach_sketches(visitors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Build one ``sample`` per key. Expects one row per key and person, with a fixed ``weight`` per person."""
    hashed = visitors.select(*keys, F.xxhash64("resp_id").alias("person"), "weight")
    return (
        _top_priority_per_stratum(hashed, keys)
        .groupBy(*keys)
        .agg(F.collect_list(F.struct("person", "weight")).alias("sample"))
    )


def estimate_reach(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's sketches into ``reach``, an unbiased estimate of the weighted distinct person count."""
    merged = _top_priority_per_stratum(
        sketches.select(*keys, F.inline("sample")).distinct(), keys
    )
    threshold = F.max(F.when(F.col("place") > KEPT, F.col("priority"))).over(
        Window.partitionBy(*keys, "stratum")
    )
    return (
        merged.withColumn("stands_for", F.greatest("weight", threshold))
        .where(F.col("place") <= KEPT)
        .groupBy(*keys)
        .agg(F.sum("stands_for").alias("reach"))
    )


def _top_priority_per_stratum(visitors: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the top ``KEPT + 1`` rows per key and stratum. The extra row's priority is the sampling threshold."""
    uniform = (F.shiftrightunsigned("person", 11) + 1) / float(2**53)
    df = visitors.withColumns(
        {
            "stratum": F.pmod("person", F.lit(NUM_STRATA)),
            "priority": F.col("weight") / uniform,
        }
    )
    return top_n(df, [F.desc("priority"), "person"], KEPT + 1, [*keys, "stratum"])
