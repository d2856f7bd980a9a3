"""Test lookup tables that are too large to broadcast, and size limits on metadata collected to the driver."""

import re
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from panelwright.errors import DataError
from panelwright.operators import skew
from panelwright.operators.online.contacts import join_object_attributes
from panelwright.operators.tv import exposure
from panelwright.operators.tv.exposure import Extent
from panelwright.plans.search.quality import search_input_check
from panelwright.plans.web.ads.campaigns import ad_campaign_report
from panelwright.plans.web.sites.reach import web_audience
from panelwright.sources import storage
from tests.compare import assert_same_rows
from tests.tables import DAY, write_tables

SLOT_SCHEMA = (
    "slot struct<research_date: date, channel_id: bigint, start_s: int, end_s: int>"
)


@pytest.fixture
def shuffling(spark, monkeypatch):
    """Return a session with auto-broadcast and AQE disabled, and lower the salting threshold to a few rows."""
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session


@pytest.mark.parametrize("crowded", ["7", "NULL"])
def test_skewed_object_id_is_spread_across_partitions(shuffling, crowded):
    contacts_df = shuffling.range(9000).selectExpr(
        "id AS contact_id", f"if(id % 3 > 0, {crowded}, id) AS object_id"
    )
    objects_df = shuffling.range(4500).selectExpr(
        "id AS object_id", "string(id) AS object_name"
    )
    joined_rows = (
        join_object_attributes(contacts_df, objects_df, contacts_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert sorted(row.contact_id for row in joined_rows) == list(range(9000))
    names_by_id = {object_id: str(object_id) for object_id in range(4500)}
    assert all(row.object_name == names_by_id.get(row.object_id) for row in joined_rows)
    assert (
        max(
            sum(row.task == partition_id for row in joined_rows)
            for partition_id in range(8)
        )
        < 9000 / 4
    )


@pytest.mark.parametrize("job", [web_audience, ad_campaign_report])
def test_salted_catalog_join_matches_broadcast_join(
    spark, shuffling, rough_dir, monkeypatch, capsys, job
):
    expected = job.plan(spark, rough_dir).collect()
    monkeypatch.setattr(storage, "SMALL_BYTES", 0)
    report_df = job.plan(shuffling, rough_dir)
    report_df.explain()
    assert re.search(
        r"Exchange hashpartitioning\(.*object_id.*salt", capsys.readouterr().out
    )
    assert_same_rows(report_df.collect(), expected)


def test_input_check_finds_missing_names_without_collecting_dictionary(
    spark, tmp_path, capsys
):
    may, june, july = (date(2024, month, 1) for month in (5, 6, 7))
    tea = {"category1_id": 1, "category2_id": 1, "category3_id": 1}
    brands = [
        {"kind": "brand", "brand_id": brand_id, "brand": name}
        for brand_id, name in enumerate(["b", "B", "b", None])
    ]
    searches = [
        (may, 0, tea),
        (may, 1, tea),
        (june, 2, tea),
        (june, 1, {}),
        (july, 3, tea),
    ]
    data = write_tables(
        tmp_path,
        search_dict=[*brands, {"kind": "category", "dashboard_category": "tea", **tea}],
        search_activity=[
            {
                "subject_id": 1,
                "search_month": month,
                "brand_id": brand_id,
                "resource_type": "marketplace",
                **category,
            }
            for month, brand_id, category in searches
        ],
    )
    result_df = search_input_check(spark, data)
    result_df.explain()
    assert not re.search(r"collect_set\((?!search_month)", capsys.readouterr().out)
    assert sorted(map(tuple, result_df.collect())) == [
        (may, 2, 0, 0, 2, 2, [], [], False),
        (june, 2, 0, 1, 2, 1, ["B"], [], False),
        (july, 1, 1, 0, 1, 0, ["B", "b"], ["tea"], True),
    ]


def test_extent_collects_dates_and_channels_up_to_limit(spark, monkeypatch):
    next_day = DAY + timedelta(days=1)
    slots = [
        (next_day, 2, 20000, 20030),
        (DAY, 2, 19000, 19500),
        (DAY, 1, 50000, 50010),
        None,
    ]
    airings_df = spark.createDataFrame([(slot,) for slot in slots], SLOT_SCHEMA)
    assert Extent.of(airings_df) == Extent([DAY, next_day], [1, 2], 19000, 50010)
    assert Extent.of(airings_df.limit(0)) == Extent([], [], None, None)
    monkeypatch.setattr(exposure, "MAX_DATES_AND_CHANNELS", 3)
    with pytest.raises(DataError, match="dates and channels"):
        Extent.of(airings_df)
