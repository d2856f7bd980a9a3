"""Tests for TV reports that depend on date or time of day, with hand-calculated expected values.

The panel has a total weight of 1,000 and is measured on a Friday and a Saturday in March and a Monday in April.
On Friday, respondent 1 (weight 100) watches channel X for 12 minutes, 8 of them consecutive. On Saturday morning,
respondent 2 (weight 300, age 60) watches channel Y for 144 minutes. On Monday, respondent 1 watches Y for 30 seconds
around 23:00.
"""

from datetime import date

import pytest

from panelwright.plans.tv.airings.programs import tv_series_averages
from panelwright.plans.tv.timebands.audiences import (
    tv_conditional_reach,
    tv_region_month_reach,
)
from panelwright.plans.tv.timebands.periods import tv_daypart_share, tv_period_figures
from tests.compare import assert_same_rows
from tests.tables import airing, person, session, write_tables

X, Y = 101, 102
FRIDAY = date(2024, 3, 29)
SATURDAY = date(2024, 3, 30)
MONDAY = date(2024, 4, 1)


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    panel = [
        person(resp_id, weight, day, age=age, day_type=day_type)
        for resp_id, weight, age in ((1, 100, 30), (2, 300, 60), (3, 600, 54))
        for day, day_type in ((FRIDAY, "W"), (SATURDAY, "E"), (MONDAY, "W"))
    ]
    viewing = [
        session(1, X, "19:00", "19:04", FRIDAY),
        *[session(1, X, "19:04", "19:08", FRIDAY)] * 2,
        session(1, X, "20:00", "20:04", FRIDAY),
        session(2, Y, "09:00", "11:24", SATURDAY),
        session(1, Y, "22:59:45", "23:00:15", MONDAY),
    ]
    return write_tables(
        tmp_path_factory.mktemp("calendar"), panel_day=panel, tv_viewing=viewing
    )


def test_reach_bands_use_total_or_longest_consecutive_minutes(spark, data):
    """Saturday's 144 minutes are exactly 10% of the day."""
    kinds = ("CONSECUTIVE", "NONCONSECUTIVE")
    bands = ("MIN_10_PLUS", "PCT_10_PLUS")
    assert_same_rows(
        tv_conditional_reach(spark, data).collect(),
        [
            (FRIDAY, X, "CONSECUTIVE", "MIN_5_9", 1, 0.1, 10.0),
            (FRIDAY, X, "NONCONSECUTIVE", "MIN_10_PLUS", 1, 0.1, 10.0),
            *[
                (SATURDAY, Y, kind, band, 1, 0.3, 30.0)
                for kind in kinds
                for band in bands
            ],
        ],
    )


def test_daypart_can_be_longer_on_weekends(spark, data):
    """The MIXED daypart starts at 10:00 on Saturday, so it includes 84 minutes of that morning's viewing."""
    daypart_minutes = {
        "WHOLE_DAY": 3 * 1440,
        "PRIME": 3 * 240,
        "MIXED": 240 + 780 + 240,
    }
    audience_sizes = {"ALL": 1000, "A18_54": 700}
    y_minutes = {
        ("WHOLE_DAY", "ALL"): 43_250,
        ("WHOLE_DAY", "A18_54"): 50,
        ("MIXED", "ALL"): 25_225,
    }
    expected = []
    for daypart, duration in daypart_minutes.items():
        for audience, size in audience_sizes.items():
            channel_minutes = {X: 1200, Y: y_minutes.get((daypart, audience), 25)}
            expected += [
                (
                    daypart,
                    audience,
                    channel,
                    100 * minutes / (duration * size),
                    100 * minutes / sum(channel_minutes.values()),
                )
                for channel, minutes in channel_minutes.items()
            ]
    assert_same_rows(tv_daypart_share(spark, data).collect(), expected)


def test_period_metrics_average_over_days_in_each_grain(spark, data):
    """Monday's 30-second session counts toward rating and share, but not reach."""
    april_periods = [
        (grain, "2024-04-01") for grain in ("day", "week", "month", "quarter")
    ]
    march_periods = [
        ("week", "2024-03-25"),
        ("month", "2024-03-01"),
        ("quarter", "2024-01-01"),
    ]
    # Each case is (periods, number of days, {channel: (weighted minutes, weighted reach)}).
    cases = [
        ([("day", "2024-03-29"), ("weekday", "5")], 1, {X: (1200, 100)}),
        (
            [("day", "2024-03-30"), ("weekday", "6"), ("day_type", "E")],
            1,
            {Y: (43_200, 300)},
        ),
        ([*april_periods, ("weekday", "1")], 1, {Y: (50, 0)}),
        (march_periods, 2, {X: (1200, 100), Y: (43_200, 300)}),
        ([("day_type", "W")], 2, {X: (1200, 100), Y: (50, 0)}),
        (
            [("year", "2024-01-01"), ("whole", "ALL")],
            3,
            {X: (1200, 100), Y: (43_250, 300)},
        ),
    ]
    expected = []
    for periods, num_days, channels in cases:
        total_minutes = sum(minutes for minutes, _ in channels.values())
        for channel, (minutes, reach) in channels.items():
            minutes_per_viewer = minutes / reach if reach else None
            metrics = (
                minutes / (14_400 * num_days),
                100 * minutes / total_minutes,
                reach / (10 * num_days),
                minutes_per_viewer,
            )
            expected += [(*period, channel, *metrics) for period in periods]
    assert_same_rows(tv_period_figures(spark, data).collect(), expected)


def test_monthly_reach_uses_base_day_weight_and_region(spark, tmp_path):
    """Five of six respondents total one minute of X only across both days. Y is suppressed with just four viewers."""
    panel = [person(resp_id, 100, FRIDAY) for resp_id in range(6)]
    panel += [person(resp_id, 200, SATURDAY, region="S") for resp_id in range(7)]
    viewing = [
        session(resp_id, X, "19:00:00", "19:00:30", day)
        for resp_id in range(5)
        for day in (FRIDAY, SATURDAY)
    ]
    viewing += [
        session(resp_id, Y, "20:00", "20:01", SATURDAY) for resp_id in range(2, 7)
    ]
    march = FRIDAY.replace(day=1)
    assert_same_rows(
        tv_region_month_reach(
            spark, write_tables(tmp_path, panel_day=panel, tv_viewing=viewing)
        ).collect(),
        [(march, "N", X, 5, 0.5, 500 / 6, False), (march, "N", Y, 4, None, None, True)],
    )


def test_series_averages_are_duration_weighted_and_skip_null_shares(spark, tmp_path):
    """Among adults, the episode ratings are 25, 12.5, 0 and 0, and the shares are 100, 100/7, 0 and null."""
    episodes = [
        ("18:45", "18:55"),
        ("19:00", "19:20"),
        ("19:30", "19:35"),
        ("20:15", "20:20"),
    ]
    too_short_or_late = [("19:40:00", "19:44:59"), ("20:20", "20:30")]
    slots = [(X, slot) for slot in episodes + too_short_or_late] + [
        (Y, slot) for slot in episodes[:3]
    ]
    data_dir = write_tables(
        tmp_path,
        panel_day=[person(1, 100), person(2, 300, age=18), person(3, 600, age=17)],
        tv_viewing=[
            session(1, X, "18:45", "19:10"),
            session(2, Y, "19:00", "19:35"),
            session(3, X, "18:00", "21:00"),
        ],
        tv_airing=[
            airing(airing_id, "program", channel, *slot, program_id=7, genre="SERIES")
            for airing_id, (channel, slot) in enumerate(slots)
        ],
    )
    expected_share = (600 * 100 + 1200 * 100 / 7) / 2100
    assert_same_rows(
        tv_series_averages(spark, data_dir).collect(),
        [(X, 7, 4, 600.0, 12.5, expected_share)],
    )
