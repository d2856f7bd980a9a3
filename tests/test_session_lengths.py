"""Tests for web session length and depth, with hand-calculated expected values."""

import re

import pytest

from panelwright.errors import RequestError
from panelwright.operators import workload
from panelwright.plans.web.sites.sessions import web_session_lengths
from panelwright.sources.part_table import PartTable
from panelwright.sources.session_store import get_sessions_table
from panelwright.sources.storage import StoragePath
from panelwright.streaming.contacts import web_sessions_stream
from tests.compare import assert_same_rows
from tests.tables import make_catalog_entry, make_contact, person, write_tables

PANEL = [person(1, 2000), person(2, 500, age=11)]
CATALOG = [make_catalog_entry(5, "product", "Mail", resource_name="Post")]


@pytest.fixture(scope="module")
def data(tmp_path_factory):
    contacts = [
        *[make_contact(1, 1, 5, "10:00", duration_s=20)] * 2,
        make_contact(2, 1, 5, "10:30", duration_s=10),
        make_contact(3, 1, 5, "11:00:01", duration_s=-4),
        make_contact(4, 2, 5, "10:00"),
        make_contact(5, 3, 5, "10:00", duration_s=29),
    ]
    return write_tables(
        tmp_path_factory.mktemp("data"),
        panel_day=PANEL,
        web_contact=contacts,
        media_catalog=CATALOG,
    )


def test_sessions_are_banded_and_weighted_totals_exclude_unweighted_respondents(
    spark, data, tmp_path
):
    assert_same_rows(
        web_session_lengths(spark, data, target=str(tmp_path)).collect(),
        [
            ("Post", "0", "1", 2, 50.0, 0.0, 2, 2.0),
            ("Post", "1-29", "1", 1, 25.0, 29.0, 1, 0.0),
            ("Post", "30-59", "2-4", 1, 25.0, 30.0, 1, 2.0),
        ],
    )
    with pytest.raises(RequestError, match="a batch job filled"):
        web_sessions_stream(spark, data, target=str(tmp_path))


def test_report_reads_streaming_table_without_source_contacts(spark, data, tmp_path):
    web_sessions_stream(spark, data, target=str(tmp_path / "store"))
    panel_only_dir = write_tables(tmp_path, panel_day=PANEL)
    bands = {"length_bands": ["1+"], "depth_bands": ["-9"]}
    rows = web_session_lengths(
        spark, panel_only_dir, target=str(tmp_path / "store"), **bands
    ).collect()
    assert_same_rows(rows, [("Post", "1+", "-9", 2, 50.0, 29.5, 2, 2.0)])


def collect_stored_sessions(spark, base_dir, contacts):
    data_dir = write_tables(
        base_dir / "data", panel_day=PANEL, web_contact=contacts, media_catalog=CATALOG
    )
    web_session_lengths(spark, data_dir, target=str(base_dir))
    sessions_df = get_sessions_table(StoragePath(spark, str(base_dir))).read()
    time_exprs = [
        f"date_format({col_name}, 'HH:mm')" for col_name in ("first_ts", "last_ts")
    ]
    return sorted(
        map(
            tuple,
            sessions_df.selectExpr(
                "resp_id", *time_exprs, "contacts", "duration_s"
            ).collect(),
        )
    )


def test_sessionization_shuffles_and_sorts_views_once(
    spark, data, tmp_path, monkeypatch, capsys
):
    original_write = PartTable.write_load
    monkeypatch.setattr(
        PartTable,
        "write_load",
        lambda table, df: df.explain() or original_write(table, df),
    )
    web_session_lengths(spark, data, target=str(tmp_path))
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan) == [
        "research_date",
        "resp_id, research_date",
    ]
    assert plan.count("Sort [") == 1


def test_deduplication_keeps_distinct_views_with_same_timestamp(spark, tmp_path):
    same_timestamp = [
        make_contact(contact_id, 1, 5, "10:00", duration_s=4)
        for contact_id in (1, 2, None)
    ]
    same_id = [
        make_contact(1, 1, 5, "10:00", duration_s=5),
        make_contact(1, 1, 5, "10:31"),
    ]
    invalid = [
        make_contact(7, None, 5, "10:00"),
        make_contact(8, 1, None, "10:00"),
        make_contact(9, 1, 6, "10:00"),
    ]
    sessions = collect_stored_sessions(
        spark, tmp_path, 2 * (same_timestamp + same_id + invalid)
    )
    assert sessions == [(1, "10:00", "10:00", 4, 17), (1, "10:31", "10:31", 1, 0)]


def test_empty_contacts_produce_no_sessions(spark, tmp_path):
    assert collect_stored_sessions(spark, tmp_path, []) == []


def test_skewed_respondent_day_is_not_assigned_to_one_task(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", 400)
    captured_dfs = []
    original_partitioned = workload.WorkloadEstimator.partitioned
    monkeypatch.setattr(
        workload.WorkloadEstimator,
        "partitioned",
        lambda *args: captured_dfs.append(args[1]) or original_partitioned(*args),
    )
    bot_contacts = [
        make_contact(i, 1, 5, f"10:{i % 60:02d}", duration_s=1) for i in range(600)
    ]
    sessions = collect_stored_sessions(
        spark,
        tmp_path,
        2 * [*bot_contacts, make_contact(600, 2, 5, "12:00", duration_s=7)],
    )
    assert sessions == [(1, "10:00", "10:59", 600, 600), (2, "12:00", "12:00", 1, 7)]
    assert [row.resp_id for row in captured_dfs[0].collect()] == [2, 2]
