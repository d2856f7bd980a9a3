"""Test deduplication, shuffle volume and skew handling in household-level viewing."""

import re

from panelwright.operators import workload
from panelwright.operators.panel import Panel
from panelwright.operators.tv.viewing import TvScope
from panelwright.plans.inputs import open_television
from panelwright.plans.tv.timebands.channels import tv_household_reach
from tests.compare import assert_same_rows
from tests.tables import person, session, write_tables

TWO_PERSON_HOUSEHOLD = [
    person(1, 1000, household_id=9),
    person(2, 2000, household_id=9),
]


def rating(minutes, weight, population):
    return 100 * minutes * weight / (24 * 60 * population)


def test_unskewed_viewing_is_shuffled_only_by_respondent_and_household(
    spark, tmp_path, capsys
):
    data = write_tables(
        tmp_path,
        panel_day=TWO_PERSON_HOUSEHOLD,
        tv_viewing=[session(1, 7, "19:00", "20:00")],
    )
    tv_household_reach.plan(spark, data).explain()
    plan = capsys.readouterr().out
    assert not re.search(r"(keys=\[|hashpartitioning\()resp_id[^\])]*start_s", plan)
    assert "location_code" not in plan


def test_duplicate_co_viewed_and_empty_sessions_do_not_inflate_metrics(spark, tmp_path):
    co_viewed = [
        session(resp_id, 7, "19:00", end)
        for resp_id in (1, 2)
        for end in ("19:10", "19:30", "19:30")
    ]
    overlapping = [session(2, 7, "19:20", "19:40", location_code=None)]
    empty = [session(1, 8, "21:00", end) for end in ("21:00", "20:00", None)]
    unmatched = [
        session(1, None, "10:00", "11:00"),
        session(4, 8, "10:00", "11:00"),
        session(None, 8, "10:00", "11:00"),
    ]
    data = write_tables(
        tmp_path,
        panel_day=[*TWO_PERSON_HOUSEHOLD, person(3, 500)],
        tv_viewing=co_viewed + overlapping + empty + unmatched,
    )
    assert_same_rows(
        tv_household_reach(spark, data).collect(),
        [(7, 2.0, 80.0, 2.5, 2, rating(40, 2000, 2500))],
    )


def test_skewed_respondent_day_is_deduplicated_before_panel_join(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", 400)
    join_inputs, original_attach = [], Panel.attach
    monkeypatch.setattr(
        Panel,
        "attach",
        lambda panel, df: join_inputs.append(df) or original_attach(panel, df),
    )
    skewed_sessions = [
        session(1, 7, "19:00", f"19:{i % 30 + 1:02d}") for i in range(600)
    ]
    data = write_tables(
        tmp_path,
        panel_day=TWO_PERSON_HOUSEHOLD,
        tv_viewing=[*skewed_sessions, session(2, 7, "19:20", "19:40")],
    )
    assert_same_rows(
        tv_household_reach(spark, data).collect(),
        [(7, 2.0, 100.0, 2.0, 1, rating(40, 2000, 2000))],
    )
    assert join_inputs[0].count() == 2


def test_skewed_household_is_deduplicated_before_partitioning_by_household(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(workload, "ROWS_PER_TASK", 400)
    resp_ids = range(300)
    data = write_tables(
        tmp_path,
        panel_day=[person(resp_id, 1000, household_id=999) for resp_id in resp_ids],
        tv_viewing=[
            session(resp_id, 7, "19:00", f"19:{resp_id % 30 + 1:02d}")
            for resp_id in resp_ids
        ],
    )
    assert open_television(spark, data, TvScope()).as_households().sessions.count() == 1
    assert_same_rows(
        tv_household_reach(spark, data).collect(),
        [(7, 1.0, 100.0, 1.0, 1, rating(30, 1000, 1000))],
    )
