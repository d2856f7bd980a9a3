"""Tests of web and ad metrics against hand-calculated values.

Respondent 1 (female, weight 100) visits News on both days.
Respondent 2 (male, weight 100) visits News and Video on the first day.
Respondent 3 (female, weight 300) visits only a site missing from the catalog.
Respondent 4 (male, weight 500) has no web contacts.
"""

from datetime import date, timedelta

import pytest
from pytest import approx
from panelwright.functions.dates import DateFilter
from panelwright.operators.online.advertising import CounterRequest
from panelwright.operators.online.contacts import WebScope
from panelwright.operators.online.reports import web_report
from panelwright.operators.online.request import WEB_STATISTICS, WebRequest
from panelwright.operators.panel import WOMEN
from panelwright.plans.inputs import open_web
from panelwright.plans.web.ads.campaigns import ad_campaign_report
from panelwright.plans.web.ads.counter import counter_hits_report
from panelwright.plans.web.sites.attribution import web_rule_attribution
from panelwright.plans.web.sites.reach import web_theme_reach
from tests.tables import (
    DAY,
    collect_by_key,
    make_catalog_entry,
    make_contact,
    person,
    write_tables,
)

NEXT_DAY = DAY + timedelta(days=1)
NEWS = 1
NEWS_APP = 2
VIDEO = 3
BANNER = 2**53 + 1
CLIP = 2**53 + 2


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    respondents = [
        (1, 100, 2, 20),
        (2, 100, 1, 40),
        (3, 300, 2, 30),
        (4, 500, 1, 30),
        (5, 900, 1, 11),
    ]
    ad_fields = {
        "side": "ad",
        "area_type": "campaign",
        "partner": "a",
        "device": "MOBILE",
        "country": "KZ",
    }
    contacts = [
        make_contact(1, 1, NEWS, "10:00:00", duration_s=60),
        make_contact(1, 1, NEWS, "10:00:00", duration_s=60),
        make_contact(2, 1, NEWS_APP, "10:30:00", duration_s=120, usetype=3),
        make_contact(3, 1, NEWS, "11:00:01", duration_s=-5),
        make_contact(4, 1, NEWS, "23:59:59", NEXT_DAY, duration_s=60),
        make_contact(5, 2, NEWS, "10:00:00", duration_s=120),
        make_contact(6, 2, VIDEO, "12:00:00", duration_s=240, usetype=2),
        make_contact(7, 3, 404, "12:00:00", duration_s=200),
        make_contact(8, 5, NEWS, "12:00:00", duration_s=999),
        make_contact(9, 1, BANNER, "12:00:00", **ad_fields),
        make_contact(9, 1, BANNER, "12:00:00", **ad_fields),
        make_contact(10, 1, CLIP, "12:00:00", **ad_fields),
        make_contact(11, None, BANNER, "23:59:59", **ad_fields),
        make_contact(12, None, BANNER, "12:00:00", **ad_fields | {"partner": "A"}),
        make_contact(13, None, BANNER, "00:00:00", NEXT_DAY, **ad_fields),
    ]
    return write_tables(
        tmp_path_factory.mktemp("web"),
        panel_day=[
            person(resp_id, weight, day, sex=sex, age=age)
            for resp_id, weight, sex, age in respondents
            for day in (DAY, NEXT_DAY)
        ],
        web_contact=contacts,
        media_catalog=[
            make_catalog_entry(
                NEWS, "product", "News site", resource_name="News", holding="H"
            ),
            make_catalog_entry(
                NEWS_APP,
                "product",
                "News app",
                resource_name="News",
                holding="H",
                themes=["live"],
            ),
            make_catalog_entry(
                VIDEO,
                "product",
                "Video site",
                resource_name="Video",
                themes=["live", "film", "live", None],
            ),
            make_catalog_entry(BANNER, "ad", "Banner", agency="One", campaign="Spring"),
            make_catalog_entry(CLIP, "ad", "Clip", agency="Two", campaign="Spring"),
        ],
    )


@pytest.fixture
def report(spark, data):
    def run_report(statistics, slices=("resource_name",), scope=WebScope(), **options):
        result = web_report(
            open_web(spark, data, scope), WebRequest(statistics, slices, **options)
        )
        key_columns = [name for name in result.columns if name not in statistics]
        return {
            key: tuple(row)[len(key_columns) :]
            for key, row in collect_by_key(result, *key_columns).items()
        }

    return run_report


def test_all_web_statistics(report):
    expected = {
        **{
            "universe_000": 1,
            "panel_n": 4,
            "sample_n": 2,
            "reach_000": 0.2,
            "reach_per": 20,
            "internet_reach_per": 40,
        },
        **{
            "ots_000": 0.5,
            "frequency": 2.5,
            "grp": 50,
            "sov_per": 500 / 6,
            "mean_age": 30,
        },
        **{
            "days_reached": 1.5,
            "weekly_days_reached": 1.5,
            "exclusive_reach_000": 0.1,
            "exclusive_ots_000": 0.4,
        },
        **dict.fromkeys(
            ["affinity", "affinity_adr", "affinity_internet", "affinity_adr_internet"],
            100,
        ),
        **{"adr_000": 0.15, "adr_per": 15, "ado_000": 0.25, "adf": 5 / 3},
        **{"awr_000": 0.2, "awr_per": 20, "awo_000": 0.5, "awf": 2.5},
        **{"amr_000": 0.2, "amr_per": 20, "amo_000": 0.5, "amf": 2.5},
        **{
            "minutes_per_person": 0.6,
            "minutes_per_user": 3,
            "attention_per": 30,
            "group_attention_per": 60,
        },
        **{"daily_minutes_per_person": 0.3, "daily_minutes_per_user": 2},
        **{"daily_attention_per": 30, "daily_group_attention_per": 60},
    }
    assert set(WEB_STATISTICS) - set(expected) == {
        "exclusive_use_reach_000",
        "exclusive_use_ots_000",
    }
    assert dict(zip(expected, report(list(expected))["News"])) == approx(expected)


def test_exclusive_use_statistics(report):
    assert report(
        ["exclusive_use_reach_000", "exclusive_use_ots_000"],
        ["resource_name", "usetype"],
    ) == {
        ("News", 1): (0.1, 0.1),
        ("News", 3): (0.0, 0.0),
        ("Video", 2): (0.1, 0.1),
    }


def test_affinity_against_population_and_internet_users(report):
    assert report(["affinity", "affinity_internet"], target=WOMEN)["News"] == approx(
        (125, 62.5)
    )


def test_media_filter_does_not_affect_total_internet(report):
    holdings = report(
        ["reach_000"], ["holding"], WebScope(media="holding IS NULL"), total_row=True
    )
    assert holdings == {(None, False): (0.1,), (None, True): (0.5,)}


def test_scope_filters_dates_hours_use_types_and_demographics(report):
    scope = WebScope(
        DateFilter([(DAY, DAY)]), hours=[10, 23], use_types=[1], demographics=WOMEN
    )
    assert report(["ots_000", "reach_per"], scope=scope) == {"News": (0.1, 25.0)}


def test_themes_and_object_groups_deduplicate_respondents(report):
    assert report(["reach_000", "ots_000"], ["theme"]) == {
        "live": (0.2, 0.2),
        "film": (0.1, 0.1),
    }
    groups = {
        "both": "resource_name IN ('News', 'Video')",
        "apps": "object_name LIKE '% app'",
    }
    assert report(["reach_000", "ots_000"], [], object_groups=groups) == {
        "both": (0.2, 0.6),
        "apps": (0.1, 0.1),
    }


def test_gap_of_exactly_30_minutes_does_not_end_session(report):
    statistics = [
        "session_180_plus_sessions",
        "session_0_0_sessions",
        "session_180_plus_adr_000",
    ]
    assert report(statistics, scales={"session": ["180+", "0-0"]})["News"] == (
        1,
        1,
        0.05,
    )


def test_minute_bands_exclude_upper_bound_and_use_per_slice_day_count(report):
    statistics = ["minutes_1_2_sample_n", "minutes_2_4_sample_n"]
    scales = {"minutes": ["1-2", "2-4"]}
    assert report(statistics, scales=scales)["News"] == (1, 1)
    assert report(statistics, ["resource_name", "research_date"], scales=scales)[
        "News", DAY
    ] == (0, 2)


def test_theme_reach_reads_site_groups_from_csv(spark, data, tmp_path):
    (tmp_path / "groups.csv").write_text(
        "group,site\nOurs,News\nOurs,Video\nOurs,Video\n", encoding="utf-8"
    )
    result = collect_by_key(
        web_theme_reach(spark, data, groups_file=str(tmp_path / "groups.csv")),
        "theme",
        "resource_name",
    )
    assert {key: row.reach_000 for key, row in result.items()} == {
        ("Ours", "News"): 0.2,
        ("Ours", "Video"): 0.1,
        ("Ours", None): 0.2,
    }


def test_campaign_report_applies_ad_filter(spark, data):
    def get_frequency(scope):
        return (
            ad_campaign_report(
                spark, data, scope=scope, levels=["campaign"], audiences={"ALL": None}
            )
            .first()
            .frequency
        )

    assert (
        get_frequency(WebScope()),
        get_frequency(WebScope(ads=f"object_id = {BANNER}")),
    ) == (2.0, 1.0)


def test_counter_report_applies_filters(spark, data):
    request = CounterRequest(
        DateFilter([(DAY, DAY)]),
        ["campaign"],
        ["research_date"],
        partners=["a"],
        geography="country = 'KZ'",
        ads="agency = 'One'",
    )
    assert [
        row.asDict()
        for row in counter_hits_report(spark, data, request=request).collect()
    ] == [{"hit_date": DAY, "hits": 2}]


def test_attribution_rules(spark, tmp_path):
    rules = {
        1: [{"host": "site.example", "priority": 9}, {"host": "www.site.example"}],
        2: [
            {
                "host": "site.example",
                "path_pattern": "^/video",
                "priority": 1,
                "date_to": DAY,
            }
        ],
        3: [
            {
                "host": "site.example",
                "path_pattern": "(unclosed",
                "priority": 0,
                "app_code": "site.app",
            }
        ],
        4: [{"host": "site.example", "date_from": date(2024, 3, 5)}, None],
    }
    contacts = [
        make_contact(
            1, 1, None, "10:00:00", url="https://WWW.Site.example:443/video/1"
        ),
        make_contact(
            1, 1, None, "10:00:00", url="https://WWW.Site.example:443/video/1"
        ),
        make_contact(
            2, 1, None, "10:00:00", NEXT_DAY, url="https://site.example/video/1"
        ),
        make_contact(
            3,
            1,
            None,
            "10:00:00",
            url=f"https://{'a.' * 5000}site.example/Video?/video",
        ),
        make_contact(4, 1, None, "10:00:00", url="https://parasite.example/video"),
        make_contact(5, 1, None, "10:00:00", url="site.example/video"),
        make_contact(6, None, None, "10:00:00", app_code="site.app"),
        make_contact(7, 1, None, "10:00:00", app_code="site.example"),
    ]
    catalog = [
        make_catalog_entry(object_id, "product", "Site", rules=object_rules)
        for object_id, object_rules in rules.items()
    ]
    result = web_rule_attribution(
        spark, write_tables(tmp_path, web_contact=contacts, media_catalog=catalog)
    )
    assert {
        key: (row.object_id, row.candidates)
        for key, row in collect_by_key(result, "contact_id").items()
    } == {
        1: (2, 2),
        2: (1, 2),
        3: (1, 1),
        4: (None, 0),
        5: (None, 0),
        6: (3, 1),
        7: (None, 0),
    }
