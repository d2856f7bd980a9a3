"""Tests for the web and ad jobs against hand-calculated expected values.

The panel weights sum to 1,000. Person 1 (weight 100) uses Video on a desktop and sees Acme's ad three times
across two days. Person 2 (weight 200) uses Video in an app and also uses Clips. Person 3 (weight 300) only
sees Bolt's ad, once.
"""

from datetime import timedelta

import pytest

from panelwright.plans.web.ads.campaigns import (
    ad_media_combined_reach,
    ad_media_exclusive_reach,
    ad_monitoring,
    ad_monitoring_frequency,
)
from panelwright.plans.web.sites.reach import web_hour_group_reach
from tests.compare import assert_same_rows
from tests.tables import DAY, make_catalog_entry, make_contact, person, write_tables

NEXT_WEEK = DAY + timedelta(days=7)
VIDEO, CLIPS, ACME, BOLT = 1, 2, 3, 4


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    ad_fields = {"side": "ad", "area_type": "network"}
    contacts = [
        *[make_contact(1, 1, VIDEO, "06:30:00")] * 2,
        make_contact(2, 1, VIDEO, "13:00:00"),
        make_contact(3, 2, VIDEO, "13:59:59", usetype=3),
        make_contact(4, 2, CLIPS, "00:10:00", usetype=2),
        *[make_contact(5, 1, ACME, "12:00:00", **ad_fields)] * 2,
        make_contact(6, 1, ACME, "12:05:00", **ad_fields),
        make_contact(7, 1, ACME, "12:00:00", NEXT_WEEK, **ad_fields),
        make_contact(8, 3, BOLT, "12:00:00", **ad_fields),
    ]
    catalog = [
        make_catalog_entry(
            VIDEO, "product", "Video", resource_name="Video", themes=["video"]
        ),
        make_catalog_entry(
            CLIPS, "product", "Clips", resource_name="Clips", themes=["video"]
        ),
        make_catalog_entry(
            ACME, "ad", "Banner", advertiser="Acme", brand="One", ad_network="N1"
        ),
        make_catalog_entry(BOLT, "ad", "Clip", advertiser="Bolt", ad_network="N2"),
    ]
    panel = [
        person(person_id, 100 * person_id, day)
        for person_id in (1, 2, 3, 4)
        for day in (DAY, NEXT_WEEK)
    ]
    return write_tables(
        tmp_path_factory.mktemp("web"),
        panel_day=panel,
        web_contact=contacts,
        media_catalog=catalog,
    )


def test_monitoring_deduplicates_contacts(spark, data):
    assert_same_rows(
        ad_monitoring(spark, data).collect(),
        [
            (1, "Acme", "One", 0.3, 50.0, 0.1, 10.0, 3.0, 2),
            (1, "Bolt", None, 0.3, 50.0, 0.3, 30.0, 1.0, 1),
        ],
    )


def test_monitoring_computes_frequency_bands_per_period(spark, data):
    assert_same_rows(
        ad_monitoring_frequency(
            spark, data, grains=["week", "whole"], slices=["advertiser"], bands=["2-2"]
        ).collect(),
        [
            ("week", DAY, "Acme", 0.2, 40.0, 0.1, 2.0, 0.1),
            ("week", DAY, "Bolt", 0.3, 60.0, 0.3, 1.0, 0.0),
            ("week", NEXT_WEEK, "Acme", 0.1, 100.0, 0.1, 1.0, 0.0),
            ("whole", None, "Acme", 0.3, 50.0, 0.1, 3.0, 0.0),
            ("whole", None, "Bolt", 0.3, 50.0, 0.3, 1.0, 0.0),
        ],
    )


def test_combined_reach_subtracts_overlap_and_sums_contacts(spark, data):
    assert_same_rows(
        ad_media_combined_reach(spark, data).collect(),
        [
            ("Video", "N1", 0.3, 30.0, 0.7),
            ("Video", "N2", 0.6, 60.0, 0.7),
            ("Clips", "N1", 0.3, 30.0, 0.5),
            ("Clips", "N2", 0.5, 50.0, 0.5),
        ],
    )


def test_exclusive_reach_ignores_same_side_overlap(spark, data):
    assert_same_rows(
        ad_media_exclusive_reach(spark, data).collect(),
        [
            ("media", "Video", 0.3, 0.2),
            ("media", "Clips", 0.2, 0.2),
            ("ad", "N1", 0.1, 0.0),
            ("ad", "N2", 0.3, 0.3),
        ],
    )


def test_hour_group_reach_counts_each_person_once_per_group(spark, data):
    assert_same_rows(
        web_hour_group_reach(spark, data)
        .where("resource_name = 'Video'")
        .drop("resource_name")
        .collect(),
        [
            ("NIGHT", 0.1, 10.0, 0.05),
            *[(group, 0.3, 30.0, 0.15) for group in ("DAYTIME", "LUNCH", "ALL_DAY")],
        ],
    )
    weekly_df = web_hour_group_reach(
        spark,
        data,
        hour_groups={"LATE": [0]},
        audiences={"MEN": "sex = 1"},
        date_slice="research_week",
    )
    assert_same_rows(
        weekly_df.collect(),
        [("MEN", "LATE", DAY, name, 0.2, 20.0, 0.2) for name in ("Clips", None)],
    )
