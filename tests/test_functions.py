import math
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.functions import clock
from panelwright.functions.bands import Band, parse_bands
from panelwright.functions.dates import (
    DateFilter,
    calendar_field,
    months_with_look_back,
)
from panelwright.functions.distributions import (
    band_probability,
    negative_binomial_shape,
    two_sided_confidence,
)
from panelwright.functions.numbers import affinity_index, percent, round_half_up
from panelwright.functions.urls import url_host, url_path


@pytest.fixture
def evaluate(spark):
    return lambda *columns: tuple(spark.range(1).select(*columns).first())


def test_early_morning_belongs_to_previous_broadcast_day(evaluate):
    timestamp = F.expr("TIMESTAMP_NTZ '2024-01-02 01:30:00'")
    day = clock.broadcast_date(timestamp)
    seconds = clock.broadcast_seconds(timestamp)
    assert evaluate(
        day,
        seconds,
        clock.seconds_to_hhmmss(seconds),
        clock.format_clock(seconds),
        clock.to_local_timestamp(day, seconds),
    ) == (
        date(2024, 1, 1),
        91800,
        253000,
        "25:30:00",
        datetime(2024, 1, 2, 1, 30),
    )


def test_hhmmss_round_trips_for_every_second(spark):
    seconds_df = spark.range(clock.DAY_START, clock.DAY_END + 1)
    assert seconds_df.where(
        clock.hhmmss_to_seconds(clock.seconds_to_hhmmss("id")) != F.col("id")
    ).isEmpty()


@pytest.mark.parametrize("text", ["04:59", "29:00:01", "19:60", "noon", ""])
def test_parse_clock_rejects_invalid_times(text):
    with pytest.raises(RequestError):
        clock.parse_clock(text)


def test_round_half_up_tolerates_floating_point_error(evaluate):
    assert evaluate(
        round_half_up(0.25, 1), round_half_up(12.349999999999998, 1), round_half_up(2.5)
    ) == (0.3, 12.4, 3.0)


def test_division_by_zero_returns_null(evaluate):
    assert evaluate(
        percent(1, 0), affinity_index(1, 2, 0, 4), affinity_index(3, 4, 1, 2)
    ) == (None, None, 150.0)


def test_date_filter_combines_ranges_and_weekdays(spark):
    dates_df = spark.range(31).select(
        F.expr("DATE '2024-01-01' + int(id) AS research_date")
    )
    filtered_df = dates_df.where(
        DateFilter(
            [("2024-01-01", "2024-01-08"), ("2024-01-28", "2024-01-29")],
            weekdays=[1, 7],
        ).cover()
    )
    assert sorted(row.research_date.day for row in filtered_df.collect()) == [
        1,
        7,
        8,
        28,
        29,
    ]
    assert filtered_df.select(calendar_field("research_week")).distinct().count() == 4


@pytest.mark.parametrize(
    "fields",
    [
        {"ranges": [("2024-02-01", "2024-01-01")]},
        {"ranges": [("x", "y")]},
        {"weekdays": [0]},
        {"day_types": ["Z"]},
    ],
)
def test_date_filter_rejects_invalid_fields(fields):
    with pytest.raises(RequestError):
        DateFilter(**fields)


def test_look_back_crosses_year_boundary():
    assert months_with_look_back(["2025-01-15"], 2) == [
        date(2024, 11, 1),
        date(2024, 12, 1),
        date(2025, 1, 1),
    ]


def test_parse_bands_deduplicates_and_validates_labels():
    assert parse_bands(["3+", "4-7", "3+"]) == [Band(3), Band(4, 7)]
    with pytest.raises(RequestError):
        parse_bands(["7-4"])


def test_two_sided_confidence_matches_erf(evaluate):
    z_scores = [0.0, 0.01, 1.0, -1.96, 2.0966, 5.0, 8.4, 40.0]
    expected = [math.erf(abs(z) / math.sqrt(2)) for z in z_scores]
    assert evaluate(
        *[two_sided_confidence(F.lit(z)) for z in z_scores]
    ) == pytest.approx(expected, abs=1e-13)


@pytest.mark.parametrize(
    "mean, shape", [(2.0, 0.5), (0.01, 0.001), (300.0, 0.2), (1.5, 5000.0)]
)
def test_nbd_shape_is_recovered_from_mean_and_zero_probability(evaluate, mean, shape):
    p_zero = (1 + mean / shape) ** -shape
    assert evaluate(
        negative_binomial_shape(F.lit(mean), F.lit(p_zero))
    ) == pytest.approx((shape,), rel=1e-7)


def test_nbd_shape_is_null_when_zero_probability_is_below_poisson(evaluate):
    assert evaluate(
        *[negative_binomial_shape(F.lit(1.0), F.lit(p_zero)) for p_zero in (0.3, 0.0)]
    ) == (None, None)


def test_band_probability_handles_extreme_means(evaluate):
    poisson_shape = F.lit(None).cast("double")
    assert evaluate(
        band_probability(Band(1), F.lit(0.0), poisson_shape),
        band_probability(Band(0, 3), F.lit(0.0), F.lit(2.0)),
        band_probability(Band(500, 1500), F.lit(1000.0), poisson_shape),
    ) == pytest.approx((0.0, 1.0, 1.0))


@pytest.mark.parametrize(
    "url, host, path",
    [
        (
            "https://WWW.Site.example:8080/Video/1?x=/y#z",
            "www.site.example",
            "/Video/1",
        ),
        ("http://site.example?next=/video", "site.example", ""),
        ("http://a.example/go/http://b.example/", "a.example", "/go/http://b.example/"),
        ("site.example/video", None, ""),
    ],
)
def test_extracts_url_host_and_path(evaluate, url, host, path):
    assert evaluate(url_host(F.lit(url)), url_path(F.lit(url))) == (host, path)
