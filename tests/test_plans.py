"""Test the physical plan properties that determine whether a job scales to large inputs."""

import re

import pytest

from panelwright.functions.dates import DateFilter
from panelwright.operators.online.contacts import WebScope
from panelwright.operators.tv import airing_ratings, exposure
from panelwright.operators.tv.viewing import TvScope, deduplicate_sessions
from panelwright.registry import get_all_jobs
from panelwright.sources import storage
from panelwright.sources.audiences import SavedAudiences
from tests.compare import assert_same_rows

JOBS = get_all_jobs()
# These reports cross join their already aggregated axes to produce one cell per pair.
MATRIX_JOBS = {
    "tv_duplication",
    "tv_nbd_duplication",
    "ad_media_combined_reach",
    "tv_viewer_cohort_followup",
}
MARCH = DateFilter([("2024-03-01", "2024-03-31")])


@pytest.fixture(scope="module")
def planned(spark, sample_dir):
    """Yield a function that builds a job's plan with auto-broadcast disabled, as if every table were large."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield lambda name, **options: JOBS[name].plan(spark, sample_dir, **options)
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.fixture(scope="module")
def default_plans(spark, sample_dir, tmp_path_factory, planned, for_selected_jobs):
    stores_dir = tmp_path_factory.mktemp("stores")

    def build_plan(name):
        """Build a job's plan, first creating the store for the two jobs that require one."""
        store_path = str(stores_dir / name)
        if name == "delivery_member_fetch":
            JOBS["delivery_member_index"](spark, sample_dir, target=store_path)
            return planned(name, target=store_path)
        if name == "saved_audience_combination":
            members_df = spark.range(3).selectExpr("'few' AS audience", "id AS resp_id")
            SavedAudiences(storage.StoragePath(spark, store_path)).save(
                "my", members_df
            )
            return planned(
                name,
                audience_store=store_path,
                combinations={"same": {"union": ["my/few"] * 2}},
            )
        return planned(name)

    return for_selected_jobs(build_plan)


@pytest.fixture
def plan_of(planned, capsys):
    def explain(name, **options):
        planned(name, **options).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name", [name for name, job in JOBS.items() if hasattr(job, "plan")]
)
def test_plans_avoid_nested_loop_joins_and_row_wise_python_udfs(
    default_plans, capsys, name
):
    default_plans[name].result().explain()
    plan = capsys.readouterr().out
    assert set(re.findall("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)) <= (
        {"NestedLoopJoin"} if name in MATRIX_JOBS else set()
    )
    assert (
        not re.search(r"keys=\[\], functions=\[(partial_)?collect_", plan)
        or name == "search_input_check"
    )


@pytest.mark.parametrize(
    "job", ["tv_nbd_reach", "tv_break_totals", "tv_break_reach_curve"]
)
def test_viewing_is_joined_to_airings_once(planned, monkeypatch, job):
    join_calls = []
    original_overlaps = exposure.overlaps
    for module in (exposure, airing_ratings):
        monkeypatch.setattr(
            module,
            "overlaps",
            lambda *args: join_calls.append(1) or original_overlaps(*args),
        )
    planned(job)
    assert len(join_calls) == 1


@pytest.mark.parametrize("job", ["survey_pooled_brand_reach", "survey_response_matrix"])
def test_project_and_question_filters_are_pushed_down_to_all_answer_scans(plan_of, job):
    scans = re.findall(r"survey_answer.parquet\]\nPushedFilters: (.*)", plan_of(job))
    assert scans and all(
        "In(project_id" in scan and re.search(r"(In|EqualTo)\(property_id", scan)
        for scan in scans
    )


def test_scans_use_predicate_pushdown_and_column_pruning(plan_of):
    tv_plan = plan_of("tv_channel_figures", scope=TvScope(MARCH, locations=[1, 2]))
    assert re.search(
        r"PushedFilters:.*LessThan\(research_date,2024-04-01\).*In\(location_code",
        tv_plan,
    )
    web_plan = plan_of("web_hourly_reach", scope=WebScope(MARCH))
    assert re.search(
        r"PushedFilters:.*LessThan\(ts,2024-04-01.*EqualTo\(side,media\)", web_plan
    )
    assert not re.search(r"ReadSchema:.*(url|contact_id|playback)", tv_plan + web_plan)


def test_dictionary_above_broadcast_limit_uses_shuffle_join(
    spark, sample_dir, plan_of, monkeypatch
):
    assert "BroadcastHashJoin" in plan_of("search_brand_share")
    broadcast_rows = JOBS["search_brand_share"].plan(spark, sample_dir).collect()
    monkeypatch.setattr(storage, "SMALL_BYTES", 100)
    assert "Broadcast" not in plan_of("search_brand_share")
    assert_same_rows(
        JOBS["search_brand_share"].plan(spark, sample_dir).collect(), broadcast_rows
    )


def test_skewed_meter_sessions_deduplicate_to_one_row_per_start_second(spark):
    meter_key_exprs = [
        f"1 AS {name}"
        for name in ("resp_id", "channel_id", "location_code", "platform", "playback")
    ]
    skewed_df = spark.range(500_000).selectExpr(
        *meter_key_exprs,
        "DATE '2024-03-01' AS research_date",
        "18000 + id % 100 AS start_s",
        "19000 + id % 4999 AS end_s",
    )
    assert deduplicate_sessions(skewed_df).count() == 100
