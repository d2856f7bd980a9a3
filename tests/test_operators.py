"""Test the generic operators against brute-force results on random rows with ties, duplicates and a hot key."""

import operator
import random
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from panelwright.errors import DataError, RequestError
from panelwright.functions.clock import DAY_END, DAY_START
from panelwright.operators.bounds import collect_bounded
from panelwright.operators.filters import (
    checked_where,
    explode_label_bitmask,
    with_label_bitmask,
    explode_group_labels,
)
from panelwright.operators.online import reach_sketch
from panelwright.operators.ordering import with_running_totals, sort_report
from panelwright.operators.reshape import pivot_report
from panelwright.operators.tv.exposure import exposures
from panelwright.operators.tv.intervals import (
    keep_longest_per_start,
    merge_runs,
    without_overlaps,
)
from panelwright.operators.tv.sweep import aggregate_viewing_by_band, with_total_viewing
from panelwright.operators.tv.viewers import tiers_by_count
from tests.compare import assert_same_rows
from tests.tables import DAY, collect_by_key

KEYS = ["resp_id", "research_date", "channel_id", "weight"]


@pytest.fixture(scope="module")
def sessions(spark):
    """Generate overlapping, adjacent, duplicate, reversed and open-ended sessions, and the seconds they cover."""
    rng = random.Random(1)
    rows = [(0, DAY, 1, 0.1, DAY_END - 90, DAY_END), (0, DAY, 1, 0.1, DAY_START, None)]
    for _ in range(150):
        resp_id = rng.choice([0, 0, 1, 2, 3, 4])
        start = DAY_START + rng.choice([1, 30]) * rng.randrange(400)
        rows.append(
            (
                resp_id,
                DAY,
                rng.randrange(2),
                0.1 + resp_id / 7,
                start,
                start + 30 * rng.randrange(-1, 8),
            )
        )
    covered = {
        (row[0], row[2], row[3], second)
        for row in rows
        for second in range(row[4], row[5] or 0)
    }
    schema = "resp_id long, research_date date, channel_id long, weight double, start_s int, end_s int"
    return (
        keep_longest_per_start(spark.createDataFrame(rows + rows[:40], schema), KEYS),
        covered,
    )


@pytest.fixture(scope="module")
def slots(spark):
    rng = random.Random(2)
    starts = [
        DAY_START + rng.choice([1, 30, 60]) * rng.randrange(300) for _ in range(120)
    ]
    rows = [
        (airing_id, DAY, airing_id % 2, start, start + rng.choice([0, 7, 60, 4000]))
        for airing_id, start in enumerate(starts)
    ]
    rows.append((len(rows), DAY, 1, DAY_END - 60, DAY_END))
    df = spark.createDataFrame(
        rows,
        "airing_id long, research_date date, channel_id long, start_s int, end_s int",
    )
    return df.select("airing_id", F.struct("*").alias("slot")), rows


@pytest.mark.parametrize("operator", [without_overlaps, merge_runs])
def test_intervals_cover_each_second_exactly_once(sessions, operator):
    sessions_df, covered = sessions
    intervals = operator(sessions_df, KEYS).collect()
    seconds = [
        (row.resp_id, row.channel_id, row.weight, second)
        for row in intervals
        for second in range(row.start_s, row.end_s)
    ]
    assert sorted(seconds) == sorted(covered)
    if operator is merge_runs:
        assert not any(
            (row.resp_id, row.channel_id, row.weight, row.end_s) in covered
            for row in intervals
        )


@pytest.mark.parametrize("seconds", [60, 900])
def test_viewing_by_band_matches_brute_force(sessions, seconds):
    sessions_df, covered = sessions
    expected = Counter()
    for _, channel_id, weight, second in covered:
        expected[channel_id, second - second % seconds] += weight
    result_df = aggregate_viewing_by_band(
        without_overlaps(sessions_df, KEYS), "weight", ["channel_id"], seconds
    )
    assert_same_rows(
        result_df.collect(), [(*band, viewed) for band, viewed in expected.items()]
    )


def test_total_viewing_is_exactly_zero_without_viewers(sessions, slots):
    (sessions_df, covered), (airings_df, airing_rows) = sessions, slots
    result = collect_by_key(
        with_total_viewing(
            airings_df, without_overlaps(sessions_df, KEYS), "weight", [], 1
        ),
        "airing_id",
    )
    for airing_id, _, _, start, end in airing_rows:
        expected = sum(
            weight for _, _, weight, second in covered if start <= second < end
        )
        assert result[airing_id].total_viewed == pytest.approx(
            expected, rel=1e-9, abs=0
        )


def test_exposures_count_each_overlap_once_across_buckets(sessions, slots):
    (sessions_df, covered), (airings_df, airing_rows) = sessions, slots
    overlap_seconds = Counter(
        (resp_id, airing_id, min(60, end - start))
        for airing_id, _, channel_id, start, end in airing_rows
        for resp_id, viewed_channel_id, _, second in covered
        if viewed_channel_id == channel_id and start <= second < end
    )
    result_df = exposures(without_overlaps(sessions_df, KEYS), airings_df).select(
        "resp_id", "airing_id", "seconds", "is_contact"
    )
    assert_same_rows(
        result_df.collect(),
        [
            (resp_id, airing_id, seconds, seconds >= threshold)
            for (resp_id, airing_id, threshold), seconds in overlap_seconds.items()
        ],
    )


def test_label_bitmask_round_trips_more_than_64_groups(spark):
    groups = {f"from {min_id}": f"id >= {min_id}" for min_id in range(130)}
    labelled_df = explode_label_bitmask(
        with_label_bitmask(spark.range(0, 130, 43), "group", groups), "group", groups
    )
    expected = {
        (row_id, f"from {min_id}")
        for row_id in (0, 43, 86, 129)
        for min_id in range(row_id + 1)
    }
    assert set(map(tuple, labelled_df.collect())) == expected


@pytest.mark.parametrize("block", [None, "value"])
def test_running_totals_handle_hot_and_null_keys(spark, block):
    rows = [([None, "hot", "hot", "cold"][i % 4], i * 7 % 5, i) for i in range(300)]
    df = spark.createDataFrame(rows, "name string, value int, id int")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        result = with_running_totals(
            df, ["value", "id"], {"run": "value"}, per=["name"], block=block
        ).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: row[1:]):
        groups[row[0]].append(row)
    expected = [
        (*row, running_total, sum(member[1] for member in members))
        for members in groups.values()
        for row, running_total in zip(
            members, accumulate(member[1] for member in members)
        )
    ]
    assert_same_rows(result, expected)


def test_tiers_by_count_matches_ntile(spark):
    rows = [
        (size, resp_id, resp_id % 3)
        for size in (1, 2, 3, 4, 5, 17)
        for resp_id in range(size)
    ]
    viewers_df = spark.createDataFrame(rows, "size int, resp_id int, seconds int")
    ntile = F.ntile(3).over(Window.partitionBy("size").orderBy("seconds", "resp_id"))
    assert_same_rows(
        tiers_by_count(viewers_df, 3, ["size"]).collect(),
        viewers_df.withColumn("tier", ntile).collect(),
    )


def test_merged_sketches_estimate_reach_far_beyond_sample_size(spark):
    visits_df = spark.range(600_000).selectExpr(
        "id % 20 AS site",
        "id % 7 AS day",
        "pmod(xxhash64(id), 400 + id % 20 * 3000) AS n",
    )
    visitors_df = visits_df.selectExpr(
        "site",
        "day",
        "site * 1000000 + n AS resp_id",
        "if(n % 50 = 0, 900D, 100 + n % 3) AS weight",
    )
    sketches_df = reach_sketch.build_reach_sketches(
        visitors_df.distinct(), ["site", "day"]
    ).cache()
    assert sketches_df.agg(F.max(F.size("sample"))).first()[
        0
    ] <= reach_sketch.NUM_STRATA * (reach_sketch.KEPT + 1)

    exact = collect_by_key(
        visitors_df.drop("day")
        .distinct()
        .groupBy("site")
        .agg(F.sum("weight").alias("reach")),
        "site",
    )
    estimates = collect_by_key(
        reach_sketch.estimate_reach(sketches_df, ["site"]), "site"
    )
    sketches_df.unpersist()
    assert estimates[0].reach == exact[0].reach
    assert estimates[19].reach != exact[19].reach
    assert all(
        estimates[site].reach == pytest.approx(row.reach, rel=0.05)
        for site, row in exact.items()
    )


def test_pivot_handles_special_characters_and_null_in_headings(spark):
    report_df = spark.createDataFrame(
        [("r", "a.b`c", 1.0), ("s", None, 2.0)],
        "row string, heading string, value double",
    )
    pivoted_df = pivot_report(report_df, ["row"], "heading", ["value"], fill=0.0)
    assert [row.asDict() for row in pivoted_df.collect()] == [
        {"row": "r", "a.b`c": 1.0, "None": 0.0},
        {"row": "s", "a.b`c": 0.0, "None": 2.0},
    ]


def test_custom_sort_order_puts_unlisted_values_last(spark):
    report_df = spark.createDataFrame(
        [("a", 1), ("b", None), ("b", 2), ("c", 3)], "name string, value int"
    )
    assert [
        row.value
        for row in sort_report(
            report_df, {"name": ["b", "a"], "value": "DESC"}
        ).collect()
    ] == [2, None, 1, 3]


def test_collect_bounded_raises_instead_of_truncating(spark):
    with pytest.raises(DataError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


@pytest.mark.parametrize("predicate", ["height > 2", "id >"])
def test_invalid_predicate_error_lists_available_attributes(spark, predicate):
    with pytest.raises(RequestError, match="available attributes: id"):
        checked_where(spark.range(1), predicate)
    with pytest.raises(RequestError, match="available attributes: id"):
        explode_group_labels(spark.range(1), "group", {"tall": predicate})
