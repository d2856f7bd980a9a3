"""Test the standard reports against hand-calculated values for the ``tests.evening`` dataset.

On the first day, channel X has 4,000 weighted minutes from respondent 1 (aged 20) and 2,000 from
respondent 2 (aged 45). Channel Y has 3,000 from respondent 2 and 18,000 from respondent 3 (aged 30).
Respondent 4 contributes 5,000 weighted minutes of TV set usage with no channel.
"""

from decimal import Decimal

import pytest

from panelwright.functions.clock import parse_clock
from panelwright.plans.tv.airings.campaigns import tv_frequency_curve
from panelwright.plans.tv.airings.programs import (
    tv_genre_reach,
    tv_genre_supply_demand,
    tv_program_subtotals,
    tv_top_programs,
)
from panelwright.plans.tv.airings.spots import (
    tv_brand_monthly_advertising,
    tv_spot_playback_ratings,
    tv_spot_products,
    tv_top_advertisers,
)
from panelwright.plans.tv.cohorts.selection import tv_viewer_tiers_by_duration
from panelwright.plans.tv.timebands.audiences import (
    panel_universe_sample,
    tv_viewing_runs,
)
from panelwright.plans.tv.timebands.channels import (
    tv_buying_audience_share,
    tv_channel_map,
    tv_city_figures,
    tv_household_reach,
    tv_total_figures,
)
from panelwright.plans.tv.timebands.periods import (
    tv_hourly_curve,
    tv_location_figures,
    tv_minute_ratings,
)
from tests.compare import assert_same_rows
from tests.evening import FIRST_DAY_SCOPE, X, Y, write_evening_tables
from tests.tables import DAY

MONTH = DAY.replace(day=1)
MINUTES_PER_DAY = 1440


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    return write_evening_tables(tmp_path_factory.mktemp("evening"))


def test_channel_map_weights_respondents_by_viewing_time(spark, data):
    assert_same_rows(
        tv_channel_map(spark, data, scope=FIRST_DAY_SCOPE).collect(),
        [(X, "X", 85 / 3, 200 / 3, 600 / 27), (Y, "Y", 225 / 7, 600 / 7, 2100 / 27)],
    )


def test_buying_audience_share_uses_audience_viewing_as_denominator(spark, data):
    shares_df = tv_buying_audience_share(spark, data, scope=FIRST_DAY_SCOPE)
    assert_same_rows(
        shares_df.collect(), [(X, 0.6, 100 * 2000 / (MINUTES_PER_DAY * 600), 40.0)]
    )


def test_city_figures_include_only_cities_with_local_channel(spark, data):
    cities_df = tv_city_figures(spark, data, scope=FIRST_DAY_SCOPE)
    assert_same_rows(
        cities_df.collect(),
        [("North", X, 0.1, 100 * 40 / MINUTES_PER_DAY, 100.0, 100.0)],
    )


def test_household_reach_counts_co_viewing_once(spark, data):
    """Respondents 1 and 2 form a household of weight 70 that watches X for 50 minutes, 10 of them co-viewed."""
    universe_minutes = MINUTES_PER_DAY * 870
    assert_same_rows(
        tv_household_reach(spark, data, scope=FIRST_DAY_SCOPE).collect(),
        [
            (X, 0.07, 100 * 70 / 870, 0.87, 3, 100 * 70 * 50 / universe_minutes),
            (
                Y,
                0.37,
                100 * 370 / 870,
                0.87,
                3,
                100 * (70 * 30 + 300 * 60) / universe_minutes,
            ),
        ],
    )


def test_total_tv_figures_for_each_base(spark, data):
    bases = [
        ("CHANNELS", 27.0, 50.0),
        ("TV_SET", 32.0, 100.0),
        ("THEMATIC", 21.0, 40.0),
    ]
    assert_same_rows(
        tv_total_figures(spark, data, scope=FIRST_DAY_SCOPE)
        .where("audience = 'ALL'")
        .collect(),
        [
            (base, "ALL", 1.0, 100 * minutes / MINUTES_PER_DAY, minutes, reach, reach)
            for base, minutes, reach in bases
        ],
    )


def test_hourly_total_sums_ratings_and_deduplicates_reach(spark, data):
    hour_df = tv_hourly_curve(spark, data, scope=FIRST_DAY_SCOPE).where(
        "audience = 'ALL' AND tv_hour = 19"
    )
    assert_same_rows(
        hour_df.drop("audience", "tv_hour").collect(),
        [
            (X, 25 / 3, 500 / 17, 20.0),
            (Y, 20.0, 1200 / 17, 40.0),
            (None, 85 / 3, 100.0, 50.0),
        ],
    )


def test_location_figures_omit_locations_without_audience_viewing(spark, data):
    """Respondent 2, the only out-of-home viewer, is above the audience's age range."""
    channels = [
        (X, 4 / MINUTES_PER_DAY, 400 / 22),
        (Y, 18 / MINUTES_PER_DAY, 1800 / 22),
    ]
    assert_same_rows(
        tv_location_figures(spark, data, scope=FIRST_DAY_SCOPE).collect(),
        [
            (MONTH, location, *metrics)
            for location in ("HOME", "ALL")
            for metrics in channels
        ],
    )


def test_minute_ratings_treat_session_end_as_exclusive(spark, data):
    assert_same_rows(
        tv_minute_ratings(spark, data).where("time_band IN (192900, 193000)").collect(),
        [
            (DAY, X, 192900, 0.1, 10.0, 50.0),
            (DAY, Y, 192900, 0.1, 10.0, 50.0),
            (DAY, Y, 193000, 0.4, 40.0, 100.0),
        ],
    )


def test_viewing_runs_merge_overlapping_sessions_and_drop_empty_ones(spark, data):
    runs = [
        (1, "18:50", "19:30", 2),
        (2, "19:00", "19:10", 1),
        (2, "19:40", "19:50", 1),
        (9, "19:00", "20:00", 1),
    ]
    assert_same_rows(
        tv_viewing_runs(spark, data).where(f"channel_id = {X}").collect(),
        [
            (resp_id, DAY, X, parse_clock(start), parse_clock(end), sessions)
            for resp_id, start, end, sessions in runs
        ],
    )


def test_mean_audience_size_includes_empty_days(spark, data):
    assert_same_rows(
        panel_universe_sample(spark, data)
        .where("audience IN ('ALL', 'A45_PLUS', 'A35_44')")
        .collect(),
        [
            (MONTH, "ALL", 1.0, 10 / 3),
            (MONTH, "A45_PLUS", 0.1 / 3, 1 / 3),
            (MONTH, "A35_44", 0.0, 0.0),
        ],
    )


def test_genre_reach_derives_base_day_from_genre_airings(spark, data):
    assert_same_rows(
        tv_genre_reach(spark, data).where("audience = 'WOMEN'").collect(),
        [
            ("NEWS", "WOMEN", 1, 3600, DAY, 0.1, 25.0),
            ("SPORT", "WOMEN", 1, 3600, DAY, 0.3, 75.0),
        ],
    )


def test_genres_with_equal_airtime_can_differ_in_demand(spark, data):
    """The news has 5,000 weighted minutes and the match has 12,000."""
    overall_rows = [(None, "NEWS", 29.41, 50.0), (None, "SPORT", 70.59, 50.0)]
    channel_rows = [(X, "NEWS", 100.0, 100.0), (Y, "SPORT", 100.0, 100.0)]
    assert_same_rows(
        tv_genre_supply_demand(spark, data).collect(), overall_rows + channel_rows
    )


def test_subtotals_sum_ratings_and_average_shares(spark, data):
    """Excluding respondent 2, the audience has weight 900 and 3,000 weighted minutes of news, 9,000 of the match."""
    totals_df = tv_program_subtotals(spark, data).where(
        "row_level IN ('genre', 'total')"
    )
    assert_same_rows(
        totals_df.drop("program_id", "airing_id").collect(),
        [
            ("genre", "NEWS", 1, 50 / 9, 25.0),
            ("genre", "SPORT", 1, 50 / 3, 75.0),
            ("total", None, 2, 200 / 9, 50.0),
        ],
    )


def test_programs_with_null_id_are_distinguished_by_channel(spark, data):
    ranked_rows = [
        (1, 11, Y, None, "Match", 20.0, 1200 / 17),
        (2, 10, X, None, "News", 25 / 3, 500 / 17),
    ]
    expected = [(chart, *row) for chart in ("AIRINGS", "UNIQUE") for row in ranked_rows]
    assert_same_rows(tv_top_programs(spark, data).collect(), expected)


def test_multi_product_spot_counts_once_per_advertiser(spark, data):
    assert_same_rows(
        tv_top_advertisers(spark, data).collect(), [(1, "Acme", 2, 30.0, 30.0)]
    )


def test_brand_advertising_uses_standardised_ratings_and_break_price(spark, data):
    """Only the first spot has a counted duration: 40 seconds, which doubles its rating of 20."""
    assert_same_rows(
        tv_brand_monthly_advertising(spark, data)
        .where("advertiser = 'Acme'")
        .collect(),
        [
            (MONTH, None, "Acme", "One", 2, 40.0, 20.0, Decimal("180.00")),
            (MONTH, "TEA", "Acme", "Two", 1, 0.0, 0.0, Decimal("0.00")),
        ],
    )


def test_break_viewed_live_has_zero_delayed_rating(spark, data):
    live = 100 / 9
    assert_same_rows(
        tv_spot_playback_ratings(spark, data).collect(),
        [(spot, live, 0.0, live, 0.0, 0.0, live) for spot in (30, 31)],
    )


def test_repeat_exposure_increases_frequency_but_not_reach(spark, data):
    assert_same_rows(
        tv_frequency_curve(spark, data, scope=FIRST_DAY_SCOPE).collect(),
        [("Acme", 30, 1, 0.2, 0.0, 0.0, 1.0), ("Acme", 31, 2, 0.2, 0.0, 0.0, 1.5)],
    )


def test_duration_tiers_split_viewing_time_into_quintiles(spark, data):
    """The second viewer's running total falls exactly on a tier boundary, at 3/5 of the 9,000 seconds."""
    assert_same_rows(
        tv_viewer_tiers_by_duration(spark, data).collect(),
        [(1, 2400, 2400, 2), (2, 3000, 5400, 3), (3, 3600, 9000, 5)],
    )


def test_spot_products_use_break_rating_in_buying_audience(spark, data):
    """X's buying audience is men (total weight 600), of whom respondent 2 watches half of the break.

    The break's rating across all respondents is 15. The first spot counts as 40 seconds; the second has
    no duration rule and counts as zero.
    """
    assert_same_rows(
        tv_spot_products(spark, data).collect(),
        [
            (30, X, "Acme", "One", None, None, 25 / 3, 50 / 3, 180.0),
            (31, X, "Acme", "One", None, None, 25 / 3, 0.0, 180.0),
            (31, X, "Acme", "Two", None, "TEA", 25 / 3, 0.0, 180.0),
            (31, X, None, None, None, None, 25 / 3, 0.0, 180.0),
        ],
    )
