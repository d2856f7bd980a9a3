"""Tests of TV jobs against hand-calculated values, using the ``tests.evening`` dataset."""

from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pytest import approx

from panelwright.errors import RequestError
from panelwright.operators.tv.timebands import (
    ReachCondition,
    TimebandRequest,
    build_timeband_report,
)
from panelwright.plans.inputs import open_television
from panelwright.plans.tv.airings.campaigns import tv_campaign_frequency
from panelwright.plans.tv.airings.cities import (
    tv_city_advertising,
    tv_city_program_reach,
)
from panelwright.plans.tv.airings.programs import tv_top_programs_per_channel
from panelwright.plans.tv.airings.spots import tv_ad_inventory, tv_spot_target_ratings
from panelwright.plans.tv.cohorts.followup import (
    tv_viewer_cohort_followup,
    tv_viewer_tier_shares,
)
from panelwright.plans.tv.timebands.audiences import tv_audience_structure
from panelwright.plans.tv.timebands.reach import tv_reach_by_viewing_time
from panelwright.sources.audiences import SavedAudiences
from panelwright.sources.storage import StoragePath
from tests.compare import assert_same_rows
from tests.evening import EVENING_HOURS, FIRST_DAY_SCOPE, X, Y, write_evening_tables
from tests.tables import (
    DAY,
    airing,
    collect_by_key,
    make_catalog_entry,
    person,
    read_sheet,
    session,
    write_tables,
)

NEXT_DAY = DAY + timedelta(days=1)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_evening_tables(tmp_path_factory.mktemp("evening"))


@pytest.fixture(scope="module")
def two_days(spark, tmp_path_factory):
    """Write two days of panel and viewing data.

    On the first day, respondents 1 and 2 watch X. On the second, respondent 1 watches X and Y,
    and respondents 2 and 3 watch Y. Respondent 4 has no viewing.
    """
    panel = [
        person(resp_id, 100 * resp_id, day)
        for resp_id in (1, 2, 3, 4)
        for day in (DAY, NEXT_DAY)
    ]
    viewing = [
        session(1, X, "21:00", "21:30"),
        session(2, X, "21:00", "21:10"),
        session(1, X, "21:00", "21:30", NEXT_DAY),
        *[session(resp_id, Y, "22:00", "22:10", NEXT_DAY) for resp_id in (1, 2, 3)],
    ]
    return write_tables(
        tmp_path_factory.mktemp("two-days"), panel_day=panel, tv_viewing=viewing
    )


def test_base_day_outside_period_determines_panel_and_weights(spark, data):
    """Respondent 1 saw both Acme spots and has weight 150 of 1000 on the next day, when respondent 2 has left the panel."""
    options = {"scope": FIRST_DAY_SCOPE, "audiences": {"ALL": None}, "bands": ["1+"]}
    campaigns = tv_campaign_frequency(spark, data, base_date=NEXT_DAY, **options)
    assert_same_rows(campaigns.collect(), [("Acme", "ALL", "1+", 0.15, 15.0, 2.0)])
    tv = open_television(spark, data, replace(FIRST_DAY_SCOPE, base_date=NEXT_DAY))
    assert dict(
        build_timeband_report(tv, TimebandRequest(["reach_per"])).collect()
    ) == {X: 15, Y: 30}
    with pytest.raises(RequestError, match="2020-01-01 is not a panel date"):
        tv_campaign_frequency(spark, data, base_date="2020-01-01", **options)


def test_spot_target_ratings_include_spot_break_and_program_levels(spark, data):
    """All respondents are aged 18 to 64.

    Respondent 1 watches the whole break and 30 minutes of the news.
    Respondent 2 watches the first half of the break and 20 minutes of the news.
    """
    spots = collect_by_key(tv_spot_target_ratings(spark, data), "airing_id", "audience")
    assert tuple(spots[30, "A18_64"])[2:] == approx((20, 15, 25 / 3, 40, 100))
    assert tuple(spots[32, "A18_64"])[2:] == (10, None, approx(25 / 3), 0, 100)
    assert tuple(spots[30, "W25_54"])[2:] == (0, 0, 0, 0, 0)
    assert tuple(spots[30, "M25_45_BC"])[2:] == (None,) * 5


def test_programs_are_ranked_nationally_and_per_measured_city(spark, data):
    """Respondent 1 is the only resident of North and does not watch Y."""
    rankings = collect_by_key(
        tv_top_programs_per_channel(spark, data), "market", "title"
    )
    assert {key: row.rtg_per for key, row in rankings.items()} == approx(
        {("NATIONAL", "News"): 25 / 3, ("NATIONAL", "Match"): 20, ("North", "News"): 50}
    )


def test_city_reports_include_only_residents(spark, data, tmp_path):
    home_scope = replace(FIRST_DAY_SCOPE, locations=[1])
    advertising = tv_city_advertising(
        spark, data, scope=home_scope, output=str(tmp_path)
    )
    unwatched_rows = [
        ("North", "break", None, X, "N", group, None, 1, 0.0, 0.0) for group in "ABC"
    ]
    watched_rows = [
        ("North", "advertiser", "Acme", None, None, "ALL", 1, 2, 200.0, None),
        ("North", "break", None, X, "N", "NA", None, 1, 100.0, 0.1),
    ]
    assert_same_rows(advertising.collect(), watched_rows + unwatched_rows)
    assert read_sheet(tmp_path, "breaks")[0]["NA grp"] == "100.0"

    reach = collect_by_key(
        tv_city_program_reach(spark, data, scope=home_scope), "title", "audience"
    )
    assert {key: row.cum_reach_per for key, row in reach.items()} == {
        ("News", "A18_PLUS"): 100,
        ("Match", "A18_PLUS"): 0,
        ("News", "A25_PLUS"): None,
        ("Match", "A25_PLUS"): None,
    }
    assert tv_city_program_reach(spark, data, cities=["South"]).isEmpty()


def test_inventory_ratings_use_buying_audience(spark, tmp_path):
    """The buying audience is men (respondents 1 and 2).

    Respondent 1 watches the whole break at home, and respondent 2 watches half of it out of home.
    Respondent 3 (female) watches all of it.
    """
    data = write_tables(
        tmp_path,
        panel_day=[person(1, 100), person(2, 300), person(3, 600, sex=2)],
        tv_viewing=[
            session(1, X, "19:00", "19:01"),
            session(2, X, "19:00", "19:00:30", location_code=4),
            session(3, X, "19:00", "19:01"),
        ],
        tv_airing=[
            airing(
                1, "break", X, "19:00", "19:01", break_content="C", distribution="O"
            ),
            airing(
                2, "spot", X, "19:00", "19:00:40", break_airing_id=1, duration_rule="B"
            ),
            airing(
                3, "spot", X, "19:00:40", "19:01", break_airing_id=1, duration_rule="C"
            ),
        ],
        media_catalog=[
            make_catalog_entry(X, "channel", "X", buying_audience={"sex": 1})
        ],
    )
    assert_same_rows(
        tv_ad_inventory(spark, data).collect(),
        [(X, DAY.replace(day=1), 2, 125.0, 75.0, 170.0, 136.0)],
    )


def test_channel_audience_is_profiled_by_viewing_time_and_reach(spark, data):
    """Women have a total weight of 400.

    They watch 4,000 weighted minutes of X (men watch 2,000) and 22,000 weighted minutes of total TV.
    """
    structure = tv_audience_structure(spark, data, scope=FIRST_DAY_SCOPE)
    women = collect_by_key(structure, "channel_id", "attribute", "attribute_value")[
        X, "sex", "2"
    ]
    assert tuple(women)[3:] == approx(
        (100 * 10 / 1440, 100 * 4 / 22, 200 / 3, 500 / 3, 50, 125)
    )


def test_reach_supports_multiple_viewing_time_bands_in_one_request(spark, data):
    """Respondent 1 watches X for 30 consecutive minutes; respondent 2 has two 10-minute sessions."""
    bands = {
        "SHORT": ReachCondition("0-15"),
        "LONG": ReachCondition("20+"),
        "HALF": ReachCondition("50+", "percent"),
    }
    result = tv_reach_by_viewing_time(
        spark,
        data,
        scope=FIRST_DAY_SCOPE,
        time_band=EVENING_HOURS,
        audiences={"ALL": None},
        bands=bands,
    )
    reach = collect_by_key(result.where(f"channel_id = {X}"), "viewing_type", "band")
    assert {key: row.reach_per for key, row in reach.items()} == {
        ("NONCONSECUTIVE", "LONG"): 20,
        ("NONCONSECUTIVE", "HALF"): 10,
        ("CONSECUTIVE", "SHORT"): 10,
        ("CONSECUTIVE", "LONG"): 10,
        ("CONSECUTIVE", "HALF"): 10,
    }


def test_non_viewers_are_reported_and_queryable_without_being_materialized(
    spark, two_days, tmp_path
):
    result = tv_viewer_cohort_followup(
        spark, two_days, seed_days=1, audience_store=str(tmp_path)
    )
    assert_same_rows(
        result.collect(),
        [
            (X, "VIEWERS", X, 2, 100 / 3),
            (X, "VIEWERS", Y, 2, 100.0),
            (X, "NON_VIEWERS", Y, 2, 300 / 7),
        ],
    )
    bitmaps = pq.read_table(tmp_path / "rows")["words"].to_pylist()
    assert sorted(sum(word.bit_count() for word in words) for words in bitmaps) == [
        2,
        4,
    ]
    store = SavedAudiences(StoragePath(spark, str(tmp_path)))
    assert sorted(
        resp_id for (resp_id,) in store.members(f"cohorts/{X}/NON_VIEWERS").collect()
    ) == [3, 4]
    with pytest.raises(RequestError, match="delete both or neither"):
        store.delete([f"cohorts/{X}/VIEWERS"])
    store.delete(families=["cohorts"])
    assert store.listing().isEmpty()


def test_viewer_tiers_are_tracked_after_seed_period(spark, two_days):
    result = tv_viewer_tier_shares(spark, two_days, seed_days=1, tiers=2)
    assert_same_rows(
        result.collect(), [(X, 1, Y, 1, 100.0), (X, 2, X, 1, 75.0), (X, 2, Y, 1, 25.0)]
    )
