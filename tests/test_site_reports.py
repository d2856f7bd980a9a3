"""Tests for the standard site reports, with hand-calculated expected values.

The panel weights sum to 1,000. Respondent 1 (female, weight 100) spends one minute on Shop, then two on News a week
later. Respondent 2 (male, 200) spends one minute on News and has a zero-duration visit a week later. Respondent 3
(female, 300) spends one minute on a site missing from the catalog, and respondent 4 (male, 400) stays offline.
Respondents 1 and 2 see an ad on network N1, and respondent 1 also sees one on N2.
"""

from datetime import timedelta

import pytest
from panelwright.plans.web.ads.campaigns import ad_network_duplication
from panelwright.plans.web.requests import web_report_request
from panelwright.plans.web.sites.profile import (
    web_affinity,
    web_demo_profile,
    web_engagement,
    web_qualified_reach,
    web_reach_by_scale,
    web_target_geo_audience,
)
from panelwright.plans.web.sites.reach import web_audience_dynamics, web_hierarchy_reach
from tests.compare import assert_same_rows
from tests.tables import DAY, make_catalog_entry, make_contact, person, write_tables

MONTH = DAY.replace(day=1)
NEXT_WEEK = DAY + timedelta(days=7)
SHOP, NEWS, BANNER, CLIP, UNKNOWN = 1, 2, 3, 4, 99


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    contacts = [
        make_contact(1, 1, SHOP, "10:00:00", duration_s=20),
        make_contact(2, 1, SHOP, "10:30:00", duration_s=20),
        make_contact(3, 1, SHOP, "11:00:01", duration_s=20),
        make_contact(4, 1, NEWS, "09:00:00", NEXT_WEEK, duration_s=120),
        *[make_contact(5, 2, NEWS, "09:00:00", duration_s=60)] * 2,
        make_contact(6, 2, NEWS, "09:00:00", NEXT_WEEK, duration_s=-5),
        make_contact(7, 3, UNKNOWN, "09:00:00", duration_s=60),
        make_contact(8, 1, BANNER, "12:00:00", side="ad"),
        make_contact(9, 1, CLIP, "12:00:00", NEXT_WEEK, side="ad"),
        make_contact(10, 2, BANNER, "12:00:00", side="ad"),
    ]
    catalog = [
        make_catalog_entry(
            SHOP,
            "product",
            "Shop",
            holding="H",
            resource_name="Shop",
            themes=["auctions"],
        ),
        make_catalog_entry(NEWS, "product", "News", holding="H", resource_name="News"),
        make_catalog_entry(BANNER, "ad", "Banner", campaign="Spring", ad_network="N1"),
        make_catalog_entry(CLIP, "ad", "Clip", campaign="Spring", ad_network="N2"),
    ]
    panel = [
        person(resp_id, 100 * resp_id, day, sex=sex, age=age, city="North")
        for resp_id, sex, age in ((1, 2, 30), (2, 1, 40), (3, 2, 50), (4, 1, 60))
        for day in (DAY, NEXT_WEEK)
    ]
    return write_tables(
        tmp_path_factory.mktemp("sites"),
        panel_day=panel,
        web_contact=contacts,
        media_catalog=catalog,
    )


def test_affinity_relative_to_population_and_internet_users(spark, data):
    """Women make up 40% of the population, two thirds of internet users, and five ninths of online person-days."""
    assert_same_rows(
        web_affinity(spark, data).collect(),
        [("Shop", 250.0, 150.0, 250.0, 180.0), ("News", 250 / 3, 50.0, 50.0, 36.0)],
    )


def test_time_share_denominator_includes_uncatalogued_sites(spark, data):
    """Shop has 100 weighted minutes, News has 400 and the uncatalogued site has 300."""
    assert_same_rows(
        web_engagement(spark, data).collect(),
        [
            ("Shop", 0.1, 1.0, 12.5, 20.0, 1.0, 30.0, 0.05, 1.0),
            ("News", 0.4, 4 / 3, 50.0, 80.0, 5 / 3, 110 / 3, 0.2, 0.8),
        ],
    )


def test_session_splits_only_when_gap_exceeds_thirty_minutes(spark, data):
    assert_same_rows(
        web_qualified_reach(spark, data).collect(),
        [
            ("Shop", "30-59", 1, 0.1, 0.05),
            ("Shop", "1-29", 1, 0.1, 0.05),
            ("News", "60+", 2, 0.3, 0.15),
        ],
    )


def test_visitors_between_bands_are_excluded_and_empty_bands_are_kept(spark, data):
    bands_df = web_reach_by_scale(spark, data).where(
        "resource_name = 'News' AND scale_name != 'minutes'"
    )
    assert_same_rows(
        bands_df.select("band", "sample_n", "reach_000").collect(),
        [("1-5", 2, 0.3), ("10-20", 0, 0.0), ("2-10", 1, 0.2), ("20-50", 0, 0.0)],
    )


def test_contacts_are_additive_across_weeks_but_reach_is_not(spark, data):
    periods_df = web_audience_dynamics(spark, data).where(
        "resource_name = 'News' AND grain != 'day'"
    )
    assert_same_rows(
        periods_df.drop("resource_name").collect(),
        [
            ("week", DAY, 0.2, 20.0, 0.2),
            ("week", NEXT_WEEK, 0.3, 30.0, 0.3),
            ("month", MONTH, 0.3, 30.0, 0.5),
        ],
    )


def test_holding_reach_deduplicates_visitors_across_resources(spark, data):
    assert_same_rows(
        web_hierarchy_reach(spark, data).where("tree_level != 'resource'").collect(),
        [
            ("product", "H", "Shop", SHOP, 0.1, 0.05),
            ("product", "H", "News", NEWS, 0.3, 0.25),
            ("holding", "H", None, None, 0.3, 0.3),
            ("total", None, None, None, 0.3, 0.3),
        ],
    )


def test_penetration_is_relative_to_internet_users_in_group(spark, data):
    assert_same_rows(
        web_demo_profile(spark, data)
        .where("resource_name = 'News' AND attribute = 'sex'")
        .collect(),
        [
            ("News", "sex", "1", 1, 0.2, 200 / 3, 100.0),
            ("News", "sex", "2", 1, 0.1, 100 / 3, 25.0),
        ],
    )


def test_network_overlap_counts_respondents_exposed_to_both_on_any_date(spark, data):
    overlap_df = ad_network_duplication(spark, data)
    assert_same_rows(
        overlap_df.collect(), [("Spring", "N1", "N2", 1, 0.1, 10.0, 100 / 3, 100.0)]
    )


def test_default_request_reports_resources_by_use_type(spark, data):
    """Weekly reach is 200 then 300 for News, and 100 then 0 for Shop."""
    assert_same_rows(
        web_report_request(spark, data).collect(),
        [
            ("resources_by_use_type", "Shop", 1, 0.1, 0.05, 3.0, 0.1, 0.0, 1),
            ("resources_by_use_type", "News", 1, 0.3, 0.25, 5 / 3, 0.3, 0.0, 2),
        ],
    )


def test_target_geo_and_use_type_combinations_use_their_own_universes(spark, tmp_path):
    """Respondent 1 has two mobile use types, 2 has an unknown one, 3 is offline, and 4 is excluded as a child."""
    panel = [
        person(1, 100, sex=2, city="North", income_group="C"),
        person(2, 200, income_group="B", education="higher"),
        person(3, 700, sex=2, age=44, city="North", income_group="B"),
        person(4, 900, age=11),
    ]
    visits = [(1, 2), (1, 3), (2, None), (4, 1)]
    data_dir = write_tables(
        tmp_path,
        panel_day=panel,
        web_contact=[
            make_contact(i, resp_id, SHOP, "10:00:00", usetype=use_type)
            for i, (resp_id, use_type) in enumerate(visits)
        ],
        media_catalog=[
            make_catalog_entry(SHOP, "product", "Shop", resource_name="Shop")
        ],
    )
    reach_and_universe = {
        ("ALL", "COUNTRY"): (0.3, 1.0),
        ("ALL", "CITIES"): (0.1, 0.8),
        ("W25_44", "COUNTRY"): (0.1, 0.8),
        ("W25_44", "CITIES"): (0.1, 0.8),
        ("AFFLUENT", "COUNTRY"): (0.3, 0.3),
        ("AFFLUENT", "CITIES"): (0.1, 0.1),
    }
    assert_same_rows(
        web_target_geo_audience(spark, data_dir).collect(),
        [
            (*target_geo, use_set, "Shop", reach, universe, 100 * reach / universe)
            for target_geo, (total_reach, universe) in reach_and_universe.items()
            for use_set, reach in (("ALL", total_reach), ("MOBILE", 0.1))
        ],
    )
