"""Tests that partition count scales with panel size and activity, so that task size stays bounded."""

import re

import pytest

from panelwright.operators import workload
from panelwright.operators.tv.viewing import Television, TvScope
from panelwright.plans.inputs import open_television
from panelwright.registry import get_all_jobs
from tests.compare import assert_same_rows
from tests.tables import make_contact, person, session, write_tables

JOBS = get_all_jobs()
PEOPLE, ROWS_PER_TASK = 400, 40
# Each respondent contributes three rows: one panel row plus two TV sessions or two web contacts.
TASKS = 3 * PEOPLE // ROWS_PER_TASK


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("crowd"),
        panel_day=[
            person(resp_id, 100 + resp_id) | {"age": 30} for resp_id in range(PEOPLE)
        ],
        tv_viewing=[
            session(resp_id, 7, start, "20:30")
            for resp_id in range(PEOPLE)
            for start in ("18:30", "19:30")
        ],
        web_contact=[
            make_contact(contact_id, contact_id % PEOPLE, 5, "10:00")
            for contact_id in range(2 * PEOPLE)
        ],
        media_catalog=[
            {
                "object_id": 7,
                "kind": "channel",
                "object_name": "One",
                "holding": "H",
                "themes": ["news"],
            },
            {
                "object_id": 5,
                "kind": "product",
                "object_name": "Site",
                "holding": "H",
                "resource_name": "News",
            },
        ],
    )


@pytest.fixture
def tasks_of(spark, data, monkeypatch, capsys):
    """Return a function that gets a job's smallest explicit partition count on ``keys``, or 0 if there is none.

    The function also asserts that repartitioning does not change the job's results.
    """

    def get_partition_count(job, keys=("resp_id", "research_date")):
        expected = JOBS[job].plan(spark, data).collect()
        monkeypatch.setattr(workload, "ROWS_PER_TASK", ROWS_PER_TASK)
        report = JOBS[job].plan(spark, data)
        report.explain()
        keys_pattern = "".join(rf"{key}#\d+L?, " for key in keys)
        partition_counts = re.findall(
            rf"hashpartitioning\({keys_pattern}(\d+)\), REPARTITION_BY_NUM",
            capsys.readouterr().out,
        )
        assert expected
        assert_same_rows(report.collect(), expected)
        return min(map(int, partition_counts), default=0)

    return get_partition_count


def test_small_viewing_shuffles_are_not_coalesced_into_large_partitions(
    spark, data, monkeypatch
):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", ROWS_PER_TASK)
    spans = open_television(spark, data, TvScope()).spans()
    partition_sizes = [
        size
        for _, size in spans.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == PEOPLE and max(partition_sizes) <= ROWS_PER_TASK


def test_location_partitions_scale_with_row_count(tasks_of):
    assert tasks_of("tv_location_figures") >= TASKS


def test_daypart_partitions_scale_with_row_count(tasks_of):
    assert tasks_of("tv_daypart_share") >= TASKS


@pytest.mark.parametrize("job", ["tv_daypart_share", "tv_hourly_curve"])
def test_unskewed_viewing_skips_pre_aggregation_and_extra_shuffle(
    spark, data, monkeypatch, capsys, job
):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", PEOPLE)
    JOBS[job].plan(spark, data).explain()
    assert not re.search(
        r"(keys=\[|hashpartitioning\()resp_id[^\])]*start_s", capsys.readouterr().out
    )


def test_skewed_respondent_day_is_pre_aggregated_before_repartitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", 2000)
    captured_dfs = []
    original_partitioned = workload.WorkloadEstimator.partitioned
    monkeypatch.setattr(
        workload.WorkloadEstimator,
        "partitioned",
        lambda *args, **kwargs: captured_dfs.append(args[1])
        or original_partitioned(*args, **kwargs),
    )
    session_exprs = [
        "DATE '2024-03-01' AS research_date",
        "7 AS channel_id",
        "18000 + id % 10 AS start_s",
        "19000 + id AS end_s",
    ]
    sessions = spark.range(10_000).selectExpr(
        "least(id, 100) AS resp_id", *session_exprs
    )
    spans = Television(sessions, sessions.limit(0), None).spans()
    assert captured_dfs[0].count() == 100 + 10
    durations = (
        spans.selectExpr("resp_id", "end_s - start_s AS seconds")
        .groupBy("resp_id")
        .sum("seconds")
    )
    assert dict(durations.collect()) == {
        resp_id: 1000 + resp_id - resp_id % 10 for resp_id in range(100)
    } | {100: 10_999}


@pytest.mark.parametrize("as_runs", [False, True])
def test_sessions_with_same_start_merge_into_one_span(spark, tmp_path, as_runs):
    same_start_sessions = [
        session(1, 7, "19:00", end)
        for end in ("19:10", "20:00", "19:30", "20:00", "19:00", None)
    ]
    data_dir = write_tables(
        tmp_path, tv_viewing=[*same_start_sessions, session(1, 7, "22:00", "21:00")]
    )
    spans = open_television(spark, data_dir, TvScope()).spans(as_runs=as_runs)
    assert [(span.start_s, span.end_s) for span in spans.collect()] == [
        (19 * 3600, 20 * 3600)
    ]


def test_hourly_partitions_scale_with_row_count(tasks_of):
    assert tasks_of("tv_hourly_curve") >= TASKS


def test_hourly_partitions_scale_with_exploded_rows_of_long_sessions(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", ROWS_PER_TASK)
    resp_ids = range(50)
    all_day_sessions = [session(resp_id, 7, "05:00", "29:00") for resp_id in resp_ids]
    data_dir = write_tables(
        tmp_path,
        panel_day=[person(resp_id, 100) for resp_id in resp_ids],
        tv_viewing=all_day_sessions,
    )
    curve = JOBS["tv_hourly_curve"].plan(spark, data_dir)
    curve.explain()
    (num_partitions,) = re.findall(
        r"(\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out
    )
    assert int(num_partitions) >= 24 * len(resp_ids) / ROWS_PER_TASK
    assert [row.rtg_per for row in curve.collect()] == [100.0] * (2 * 24 * 2)


def test_media_hierarchy_partitions_scale_with_row_count(tasks_of):
    assert tasks_of("web_hierarchy_reach") >= TASKS


def test_per_respondent_aggregation_partitions_scale_with_row_count(tasks_of):
    assert tasks_of("tv_channel_group_reach", ["resp_id"]) >= TASKS
