"""Tests of TV metrics against hand-calculated values for four respondents, two channels and one evening."""

from dataclasses import replace
from datetime import timedelta
from decimal import Decimal

import pytest
from pytest import approx

from panelwright.errors import RequestError
from panelwright.functions.dates import DateFilter
from panelwright.operators.panel import WOMEN
from panelwright.operators.tv.airing_log import AiringFilter
from panelwright.operators.tv.airing_request import AiringRequest
from panelwright.operators.tv.airings import build_airing_report
from panelwright.operators.tv.duplication import (
    OverlapAxis,
    TvOverlapRequest,
    build_tv_overlap_report,
)
from panelwright.operators.tv.intervals import TimeWindow
from panelwright.operators.tv.timebands import (
    TIMEBAND_STATISTICS,
    ReachCondition,
    TimebandRequest,
    build_timeband_report,
)
from panelwright.operators.tv.viewers import ViewerRequest, select_viewers
from panelwright.operators.tv.viewing import LOCATION_FILTERS, TvScope
from panelwright.plans.inputs import open_airings, open_television
from panelwright.plans.tv.airings.spots import tv_spot_report
from tests.evening import EVENING_HOURS, FIRST_DAY_SCOPE, X, Y, write_evening_tables
from tests.tables import DAY, collect_by_key


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_evening_tables(tmp_path_factory.mktemp("evening"))


@pytest.fixture
def timebands(spark, data):
    def run_report(
        statistics, slices=("channel_id",), scope=FIRST_DAY_SCOPE, **options
    ):
        request = TimebandRequest(
            statistics, slices, **{"time_band": EVENING_HOURS, **options}
        )
        report = build_timeband_report(open_television(spark, data, scope), request)
        return collect_by_key(
            report, *[name for name in report.columns if name not in statistics]
        )

    return run_report


@pytest.fixture
def airings(spark, data):
    def run_report(request, scope=FIRST_DAY_SCOPE):
        report = build_airing_report(open_airings(spark, data, scope), request)
        return collect_by_key(
            report, *[name for name in report.columns if name not in request.statistics]
        )

    return run_report


def select_expected_fields(row, expected):
    return {name: row[name] for name in expected}


def test_all_timeband_statistics(timebands):
    expected = {
        "universe_000": 1.0,
        "sample_avg": 4.0,
        "base_day_universe_000": 1.0,
        "base_day_sample": 4,
        "sample_n": 2,
        "rtg_000": 5000 / 60 / 1000,
        "rtg_per": 100 * 5000 / 60_000,
        "share_per": 100 * 5000 / 17_000,
        "taud": 5000,
        "atv": 5,
        "atv_reach": 25,
        **{
            f"{prefix}reach_000": 0.2
            for prefix in ("", "nbd_", "av_", "av_weekly_", "av_monthly_")
        },
        **{
            f"{prefix}reach_per": 20
            for prefix in ("", "nbd_", "av_", "av_weekly_", "av_monthly_")
        },
        **dict.fromkeys(
            ["affinity", "sat_per", "affinity_reach", "sat_reach_per"], 100
        ),
        **{"nbd_raw_reach_per": 20, "nbd_shape": None},
        "mean_age": (3000 * 20 + 2000 * 45) / 5000,
        "ttv_rtg_000": 17_000 / 60 / 1000,
        "ttv_rtg_per": 100 * 17_000 / 60_000,
        **{
            "ttv_reach_000": 0.5,
            "ttv_reach_per": 50,
            "ttv_av_reach_000": 0.5,
            "ttv_av_reach_per": 50,
        },
        "ttv_atv": 17,
        "ttv_atv_reach": 34,
    }
    assert set(expected) == set(TIMEBAND_STATISTICS)
    assert select_expected_fields(timebands(list(expected))[X], expected) == approx(
        expected
    )


def test_target_is_compared_with_base_audience(timebands):
    expected = {
        "sat_per": 60,
        "affinity": 150,
        "sat_reach_per": 50,
        "affinity_reach": 125,
        "universe_000": 0.4,
    }
    assert select_expected_fields(
        timebands(list(expected), target=WOMEN)[X], expected
    ) == approx(expected)


def test_multiple_targets_are_each_compared_with_full_base_audience(timebands, airings):
    targets = {"women": WOMEN, "older": "age > 40"}
    channels = timebands(["affinity"], target=targets)
    spots = airings(AiringRequest("spot", ["sat_per"], target=targets))
    assert [channels[name, X].affinity for name in targets] == approx([150, 400])
    assert [spots[31, name].sat_per for name in targets] == approx([100, 0])


def test_nbd_reach_corrects_for_panel_attrition(timebands):
    row = timebands(["reach_per", "nbd_reach_per"], scope=TvScope())[X]
    assert (row.reach_per, row.nbd_reach_per) == approx(
        (15, 100 * (1 - 0.85 ** (0.2 / 0.15)))
    )


def test_channel_filter_does_not_affect_total_tv(timebands):
    report = timebands(
        ["share_per"],
        ["holding", "theme"],
        replace(FIRST_DAY_SCOPE, channels="channel = 'Y'"),
    )
    assert {key: row.share_per for key, row in report.items()} == approx(
        {("H", "film"): 1200 / 17, ("H", "kids"): 1200 / 17}
    )


@pytest.mark.parametrize("total_type, minutes", [("THEMATIC", 12), ("TV_SET", 22)])
def test_total_tv_depends_on_total_type(timebands, total_type, minutes):
    report = timebands(["ttv_atv"], total_type=total_type)
    assert {channel: row.ttv_atv for channel, row in report.items()} == approx(
        {X: minutes, Y: minutes}
    )


@pytest.mark.parametrize(
    "condition, reach",
    [
        (ReachCondition("15+"), 0.2),
        (ReachCondition("15+", consecutive=True), 0.1),
        (ReachCondition("30-40", "percent"), 0.1),
    ],
)
def test_reach_conditions(timebands, condition, reach):
    assert tuple(
        timebands(["reach_000", "av_reach_000"], reach_condition=condition)[X]
    )[1:] == approx((reach, reach))


def test_universe_is_split_by_demographic_slices_but_not_media_slices(timebands):
    report = timebands(["universe_000", "reach_000"], ["sex", "location_code"])
    assert {key: tuple(row)[2:] for key, row in report.items()} == {
        (2, 1): (0.4, 0.4),
        (1, 1): (0.6, 0.1),
        (1, 4): (0.6, 0.1),
    }


def test_partial_bands_are_clipped_to_time_window(timebands):
    report = timebands(
        ["rtg_000"], time_band=[TimeWindow("19:20", "20:00")], band_minutes=30
    )
    assert (report[190000, X].rtg_000, report[193000, X].rtg_000) == approx(
        (0.1, 0.1 / 3)
    )


def test_averages_include_days_without_viewing_and_reach_uses_base_day_panel(timebands):
    row = timebands(["rtg_000", "av_reach_000", "reach_000"], scope=TvScope())[X]
    assert tuple(row)[1:] == approx((5000 / 180 / 1000, 0.2 / 3, 0.15))
    assert timebands(["reach_000"], scope=TvScope(base_date=DAY))[
        X
    ].reach_000 == approx(0.2)
    assert timebands(["reach_000"], ["research_date"], TvScope(), one_base_date=True)[
        DAY
    ].reach_000 == approx(0.45)
    assert timebands(["rtg_000"], ["day_type"], TvScope(DateFilter(day_types=["W"])))[
        "W"
    ].rtg_000 == approx(17 / 120)


def test_household_co_viewing_is_counted_once(timebands):
    assert tuple(timebands(["taud", "reach_000"], households=True)[X])[1:] == approx(
        (40 * 70, 0.07)
    )


def test_city_scope_filters_respondents_and_channels(timebands):
    report = timebands(
        ["share_per", "universe_000"], scope=replace(FIRST_DAY_SCOPE, city="South")
    )
    assert {channel: tuple(row)[1:] for channel, row in report.items()} == {
        X: (100.0, 0.1)
    }


def test_duplication_is_percentage_of_axis_a_audience(spark, data):
    request = TvOverlapRequest(
        OverlapAxis(EVENING_HOURS),
        OverlapAxis(
            EVENING_HOURS, channels="channel = 'Y'", by_channel=False, band_minutes=30
        ),
    )
    report = collect_by_key(
        build_tv_overlap_report(open_television(spark, data, FIRST_DAY_SCOPE), request),
        "channel_a",
        "time_band_b",
    )
    assert {key: row.cum_dupl_per for key, row in report.items()} == {
        (X, 190000): 50.0,
        (X, 193000): 50.0,
        (Y, 190000): 25.0,
        (Y, 193000): 100.0,
    }


@pytest.mark.parametrize(
    "selection, expected",
    [
        ("viewers", {1: 1, 2: 1}),
        ("non_viewers", {3: 1, 4: 1}),
        ("tiers_by_duration", {1: 3, 2: 2}),
    ],
)
def test_select_viewers(spark, data, selection, expected):
    airing_log = open_airings(
        spark, data, replace(FIRST_DAY_SCOPE, channels=f"channel_id = {X}")
    )
    assert {
        row.resp_id: row.tier
        for row in select_viewers(
            airing_log, ViewerRequest(selection, time_band=EVENING_HOURS)
        ).collect()
    } == expected


def test_all_spot_statistics(airings):
    expected = {
        **{
            "rtg_000": 0.1,
            "rtg_per": 25,
            "base_rtg_per": 20,
            "ttv_rtg_000": 0.1,
            "ttv_rtg_per": 25,
            "share_per": 100,
        },
        **{
            "sales_rtg_000": 0.1,
            "sales_rtg_per": 100 / 6,
            "reach_000": 0.1,
            "reach_per": 25,
            "sample_n": 1,
        },
        **{
            "taud": 50,
            "atv": 0.125,
            "atv_reach": 0.5,
            "fidelity": 100,
            "affinity": 125,
            "sales_affinity": 150,
        },
        **{"sat_per": 50, "universe_000": 0.4, "panel_n": 2, "duration": 30},
        **{"stand_rtg_per": 50, "stand_sales_rtg_per": 200 / 6},
        **{
            "cost_min_rub": 90,
            "cost_min_usd": 1,
            "cost_grp_rub": 180,
            "cost_grp_usd": 2,
            "cost_rub": 180,
            "cost_usd": 2,
        },
        **{"cum_reach_000": 0.1, "cum_reach_per": 25, "frequency": 1, "step": 1},
        **{
            "nbd_reach_000": 0.1,
            "nbd_reach_per": 25,
            "nbd_fitted_per": 25,
            "nbd_grp": 25,
            "nbd_shape": None,
        },
    }
    request = AiringRequest("spot", list(expected), target=WOMEN)
    assert set(expected) == set(request.available())
    actual = select_expected_fields(airings(request)[30], expected)
    assert {name: value and float(value) for name, value in actual.items()} == approx(
        expected
    )


def test_spot_includes_break_and_program_statistics(airings):
    statistics = ["stand_rtg_per", "break_rtg_per", "program_reach_000"]
    report = airings(
        AiringRequest("spot", statistics, standard_length=30, real_length=True)
    )
    assert tuple(report[30])[1:] == approx((20, 15, 0.2))
    assert tuple(report[32])[1:] == (0.0, None, 0.2)


def test_grouped_report_supports_all_statistics_in_one_request(airings):
    request = AiringRequest(
        "spot",
        ["quantity"],
        ["advertiser", "sex", "weekday"],
        grouped=True,
        bands=["2+", "1-1"],
    )
    report = airings(
        replace(request, statistics=list(request.available()), base_day="slice")
    )
    expected = {
        "quantity": 2,
        "rtg_per_sum": 50,
        "rtg_per_avg": 25,
        "reach_000_sum": 0.2,
        "frequency": 2,
        "reach_2_plus_000": 0.1,
    }
    assert select_expected_fields(report["Acme", 2, 1], expected) == approx(expected)
    assert (
        report["Acme", 1, 1].reach_1_1_per,
        report["Acme", 1, 1].nbd_reach_per,
    ) == approx((100 / 6, 100 / 6))
    assert report["Acme", 1, 1].cost_rub_sum == Decimal(180)


def test_grouped_report_without_slices_returns_one_row(airings):
    """The male viewer missed this spot but watched half of its break and some of its programme."""
    statistics = [
        "quantity",
        "cum_reach_000",
        "break_cum_reach_000",
        "program_cum_reach_000",
    ]
    brand_filter = AiringFilter(products="brand = 'Two'")
    request = AiringRequest(
        "spot", statistics, grouped=True, filters=brand_filter, base_day="airings"
    )
    assert tuple(airings(request, TvScope())[()]) == (1, 0.1, 0.1, 0.2)


def test_reach_accumulates_separately_per_context(airings):
    request = AiringRequest(
        "spot",
        ["reach_1_1_000", "cum_reach_000"],
        bands=["1-1"],
        contexts={"place": LOCATION_FILTERS},
    )
    report = airings(request)
    assert [tuple(report[spot_id, "HOME"])[2:] for spot_id in (30, 31, 32)] == [
        (0.2, 0.2),
        (0.1, 0.2),
        (0.0, 0.2),
    ]
    assert [
        report[spot_id, "OUT_OF_HOME"].cum_reach_000 for spot_id in (30, 31, 32)
    ] == [0.0, 0.0, 0.0]


def test_spot_report_returns_array_columns_or_one_row_per_product(spark, data):
    (spot,) = tv_spot_report(spark, data, categories=["TEA"]).collect()
    assert (spot.airing_id, spot.advertisers, spot.brands, spot.models) == (
        31,
        ["Acme"],
        ["One", "Two"],
        [],
    )
    assert set(
        collect_by_key(
            tv_spot_report(spark, data, advertisers=["Acme"], as_lists=False),
            "airing_id",
            "brand",
        )
    ) == {
        (30, "One"),
        (31, "One"),
        (31, "Two"),
    }


def test_period_without_airings_returns_empty_report(airings):
    next_day = DAY + timedelta(days=1)
    assert (
        airings(
            AiringRequest("program", ["share_per", "cum_reach_per"]),
            TvScope(DateFilter([(next_day, next_day)])),
        )
        == {}
    )


@pytest.mark.parametrize(
    "make",
    [
        lambda: TimebandRequest(["rating"]),
        lambda: TimebandRequest([]),
        lambda: TimebandRequest(["rtg_per"], ["genre"]),
        lambda: TimebandRequest(["rtg_per"], total_type="RADIO"),
        lambda: TimeWindow("20:00", "19:00"),
        lambda: AiringRequest("program", ["cost_rub"]),
        lambda: AiringRequest("program", ["rtg_per_sum"]),
        lambda: AiringRequest("break", ["rtg_per"], ["advertiser"]),
    ],
)
def test_invalid_requests_are_rejected_on_construction(make):
    with pytest.raises(RequestError):
        make()


@pytest.mark.parametrize(
    "options",
    [
        {"base": "height > 1"},
        {"target": "height > 1"},
        {"scope": TvScope(channels="height > 1")},
    ],
)
def test_unknown_attributes_are_rejected(timebands, options):
    with pytest.raises(RequestError, match="height"):
        timebands(["rtg_per", "reach_per"], **options)
