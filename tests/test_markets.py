"""Test that a single-pass report over all cities matches separate per-city reports."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from panelwright.operators.reshape import union_with_labels
from panelwright.operators.tv.airing_request import AiringRequest
from panelwright.operators.tv.airings import build_airing_report
from panelwright.operators.tv.timebands import TimebandRequest, build_timeband_report
from panelwright.operators.tv.viewing import TvScope
from panelwright.plans.inputs import open_airings
from panelwright.plans.tv.timebands.reach import tv_city_timeband_reach
from tests.compare import assert_same_rows
from tests.tables import DAY, make_catalog_entry, person, session, write_tables


def time_bands(log, market):
    statistics = [
        "rtg_per",
        "share_per",
        "reach_per",
        "ttv_reach_000",
        "av_weekly_reach_per",
        "nbd_reach_per",
    ]
    return build_timeband_report(
        log.tv, TimebandRequest(statistics, [*market, "holding"], total_row=True)
    )


def campaigns(log, market):
    statistics = [
        "quantity",
        "rtg_per_sum",
        "sales_rtg_per_sum",
        "share_per_avg",
        "cum_reach_per",
        "frequency",
    ]
    return build_airing_report(
        log,
        AiringRequest(
            "spot", statistics, [*market, "advertiser"], grouped=True, base="age > 9"
        ),
    )


def curves(log, market):
    return build_airing_report(
        log, AiringRequest("program", ["rtg_per", "cum_reach_000"], market)
    )


@pytest.mark.parametrize("report", [time_bands, campaigns, curves])
def test_single_pass_matches_per_city_runs(spark, rough_dir, report):
    all_cities_df = report(
        open_airings(spark, rough_dir, TvScope()), ["market"]
    ).cache()
    cities = sorted(
        city for (city,) in all_cities_df.select("market").distinct().collect()
    )[:2]
    assert len(cities) == 2
    logs_by_city = {
        city: open_airings(spark, rough_dir, TvScope(city=city)) for city in cities
    }
    per_city_df = union_with_labels(
        "market", {city: report(log, []) for city, log in logs_by_city.items()}
    )
    assert_same_rows(
        all_cities_df.where(F.col("market").isin(cities))
        .select(*per_city_df.columns)
        .collect(),
        per_city_df.collect(),
    )
    all_cities_df.unpersist()


def test_relocated_respondent_viewing_is_attributed_to_city_on_each_base_day(
    spark, tmp_path
):
    days = [DAY + timedelta(days=offset) for offset in (0, 1, 7)]
    catalog = [
        make_catalog_entry(7, "channel", "All"),
        *(make_catalog_entry(i, "channel", "", city=f"C{i}") for i in (1, 2)),
    ]
    panel = [
        person(1, 1000, day, city=city) for day, city in zip(days, ("C1", "C2", "C2"))
    ]
    viewing = [
        session(1, 2, "10:00:00", "10:00:40"),
        session(1, 7, "10:00:00", "10:00:40"),
    ]
    viewing += [
        session(1, 7, "11:00:00", "11:00:20", days[1]),
        session(1, 2, "12:00", "13:00", location_code=4),
    ]
    data = write_tables(
        tmp_path, panel_day=panel, tv_viewing=viewing, media_catalog=catalog
    )
    assert_same_rows(
        tv_city_timeband_reach(spark, data).collect(),
        [
            *(("C1", channel, 0.0, None, 0.5, 100.0) for channel in (7, None)),
            *(("C2", channel, 1.0, 100.0, 0.0, 0.0) for channel in (7, None)),
            ("C1", 1, 0.0, None, 0.0, 0.0),
            ("C2", 2, 0.0, 0.0, 0.0, 0.0),
        ],
    )
    empty_audience_rows = (
        tv_city_timeband_reach(spark, data, cities=["C1"], audience="age > 90")
        .drop("channel_id")
        .collect()
    )
    assert_same_rows(empty_audience_rows, [("C1", 0.0, None, 0.0, None)] * 3)
