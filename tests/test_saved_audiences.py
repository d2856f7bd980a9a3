"""Tests for bitmap-backed saved audiences, using Python sets as the reference."""

import operator
import random
from datetime import timedelta
from functools import reduce

import pyarrow.parquet as pq
import pytest

from panelwright.errors import RequestError
from panelwright.operators.tv.timebands import TimebandRequest
from panelwright.options import parse_options
from panelwright.plans.tv.cohorts.flow import (
    saved_audience_combination,
    saved_audience_flow,
)
from panelwright.plans.tv.requests import TvRequest, tv_report_request
from panelwright.sources.audiences import SavedAudiences
from panelwright.sources.storage import StoragePath
from tests.compare import assert_same_rows
from tests.tables import DAY, person, session, write_tables

OPERATIONS = {
    "union": operator.or_,
    "intersection": operator.and_,
    "difference": operator.sub,
}


def evaluate_combination(combination, sets):
    if isinstance(combination, str):
        return sets[combination]
    ((operation, operands),) = combination.items()
    return reduce(
        OPERATIONS[operation],
        [evaluate_combination(operand, sets) for operand in operands],
    )


def test_combinations_match_python_sets_without_storing_a_row_per_member(
    spark, tmp_path
):
    def make_random_combination(depth):
        if not depth:
            return rng.choice(list(sets))
        operands = [
            make_random_combination(rng.randrange(depth))
            for _ in range(rng.randint(1, 3))
        ]
        return {rng.choice(list(OPERATIONS)): operands}

    rng = random.Random(5)
    resp_ids = [rng.randrange(-(2**63), 2**63) for _ in range(80_000)]
    sets = {
        "old/a": set(resp_ids[:40_000]),
        "old/b": set(resp_ids[:40_000:3]),
        "new/c": set(rng.sample(resp_ids, 50_000)),
    }
    for family in ("old", "new"):
        rows = [
            (name[4:], resp_id)
            for name, members in sets.items()
            if name.startswith(family)
            for resp_id in members
        ]
        differences_df = spark.createDataFrame(
            [("rest", "a", "b")], ["audience", "within", "without"]
        )
        store = SavedAudiences(StoragePath(spark, str(tmp_path)))
        store.save(
            family,
            spark.createDataFrame(rows + rows[:9], ["audience", "resp_id"]),
            differences_df,
        )
    sets["old/rest"] = sets["old/a"] - sets["old/b"]
    assert pq.read_table(tmp_path / "rows").num_rows <= 2 + 2 + 3

    combinations = {f"mix{i}": make_random_combination(3) for i in range(12)} | {
        "nobody": {"difference": ["new/c"] * 2}
    }
    store.save_combinations("mixed", combinations)
    sets |= {
        f"mixed/{name}": evaluate_combination(combination, sets)
        for name, combination in combinations.items()
    }
    assert dict(store.listing().collect()) == {
        name: len(members) for name, members in sets.items()
    }
    subexpressions = [
        {"intersection": ["old/rest", "new/c"]},
        {"difference": ["mixed/mix0", "old/a"]},
    ]
    nested = {"union": ["mixed/nobody", *subexpressions]}
    assert sorted(resp_id for (resp_id,) in store.members(nested).collect()) == sorted(
        evaluate_combination(nested, sets)
    )


@pytest.mark.parametrize(
    ("combination", "complaint"),
    [
        ("missing", "no saved audience"),
        ({"xor": ["a"]}, "unknown set operation"),
        ({"union": []}, "list of operands"),
    ],
)
def test_invalid_combinations_are_rejected(spark, tmp_path, combination, complaint):
    with pytest.raises(RequestError, match=complaint):
        SavedAudiences(StoragePath(spark, str(tmp_path))).members(combination)


def test_weekly_flow_and_report_on_saved_combination(spark, tmp_path):
    """Respondent 1 stays on channel 7, 2 switches to channel 8, 3 stops watching and leaves the panel, and 4 is new.

    The two observed weeks are separated by a week with no data.
    """
    later_day = DAY + timedelta(days=14)
    store_path = str(tmp_path / "store")
    panel = [
        *(person(resp_id, 5) for resp_id in (1, 2, 3)),
        *(person(resp_id, 1000 * resp_id, later_day) for resp_id in (1, 2, 4)),
    ]
    viewing = [session(resp_id, 7, "10:00", "10:01") for resp_id in (1, 2, 3)]
    viewing += [
        session(resp_id, channel, "10:00", "10:01", later_day)
        for resp_id, channel in ((1, 7), (2, 8), (4, 7))
    ]
    data_dir = write_tables(tmp_path / "data", panel_day=panel, tv_viewing=viewing)
    expected = [
        ("EITHER", 4, 7.0),
        ("KEPT", 1, 1.0),
        ("GAINED", 1, 4.0),
        ("LOST", 2, 2.0),
        ("SWITCHED", 1, 2.0),
    ]
    flow = saved_audience_flow(spark, data_dir, audience_store=store_path).collect()
    assert_same_rows([row[2:] for row in flow if row[:2] == (7, later_day)], expected)
    panel_only_dir = write_tables(tmp_path / "panel", panel_day=panel)
    assert_same_rows(
        saved_audience_flow(
            spark, panel_only_dir, audience_store=store_path, save=False
        ).collect(),
        flow,
    )

    combinations = {
        "movers": {"intersection": [f"weekly/7/{DAY}", f"weekly/8/{later_day}"]}
    }
    raw_options = {
        "audience_store": store_path,
        "combinations": combinations,
        "save_as": "my",
    }
    options = parse_options(saved_audience_combination, raw_options)
    assert saved_audience_combination(spark, panel_only_dir, **options).collect() == [
        ("movers", 1, 0.005)
    ]
    request = TvRequest(timebands=TimebandRequest(["taud"]), saved_audience="my/movers")
    report_rows = tv_report_request(
        spark, data_dir, requests={"own": request}, audience_store=store_path
    ).collect()
    assert_same_rows(report_rows, [("own", 7, 5.0), ("own", 8, 2000.0)])


def test_flow_is_empty_for_empty_tables(spark, tmp_path):
    assert saved_audience_flow(spark, write_tables(tmp_path)).collect() == []
