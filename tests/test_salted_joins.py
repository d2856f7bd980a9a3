"""Tests for salted joins on skewed keys."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelwright.operators import skew
from panelwright.operators.skew import join_salted


@pytest.fixture(autouse=True)
def small_crowds(monkeypatch):
    """Lower the skew threshold so that four rows make a hot key."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 3)


@pytest.fixture
def fixed_partitions(spark):
    conf_key = "spark.sql.adaptive.enabled"
    original_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "false")
    yield
    spark.conf.set(conf_key, original_value)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_hot_key_is_spread_across_partitions(spark, fixed_partitions, hot_key):
    skewed_df = spark.range(20_000).selectExpr(
        "id", f"if(id < 18000, {hot_key}, id) AS key"
    )
    joined_df = join_salted(skewed_df, skewed_df.select("key").distinct(), "key")
    partition_sizes = Counter(
        row[0] for row in joined_df.select(F.spark_partition_id()).collect()
    )
    assert "SortMergeJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    assert partition_sizes.total() == 20_000 and max(partition_sizes.values()) < 5_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salting_preserves_results_when_hot_key_limit_is_exceeded(
    spark, monkeypatch, how
):
    monkeypatch.setattr(skew, "CROWDED_KEYS", 2)
    keys = [None] * 30 + [1] * 20 + [2] * 20 + [3] * 20 + [4]
    names = {None: "n", 1: "a", 2: "b", 4: "d", 5: "e"}
    rows = [(i // 2, key) for i, key in enumerate(keys)]
    lookup_df = spark.createDataFrame(list(names.items()), "key long, name string")
    joined_df = join_salted(
        spark.createDataFrame(rows, "id long, key long"), lookup_df, "key", how
    )
    expected = [
        (row_id, key, names.get(key))
        for row_id, key in rows
        if how == "left" or key in names
    ]
    assert Counter(
        map(tuple, joined_df.select("id", "key", "name").collect())
    ) == Counter(expected)
    assert join_salted(joined_df.drop("name").limit(0), lookup_df, "key", how).isEmpty()
