"""Check turnover-corrected reach curves, overlaps and viewing-time bands against pure-Python reference fits."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, product

import pytest
from pytest import approx

from panelwright.errors import RequestError
from panelwright.operators import isotonic
from panelwright.operators.tv.duplication import OverlapAxis
from panelwright.operators.tv.intervals import PRIME_TIME, TimeWindow
from panelwright.operators.tv.viewing import TvScope
from panelwright.operators.tv.viewing_time import ViewingTimeRequest
from panelwright.plans.tv.airings.campaigns import tv_nbd_reach, tv_nbd_reach_curve
from panelwright.plans.tv.requests import TvRequest, tv_report_request
from panelwright.plans.tv.timebands.audiences import tv_nbd_duplication
from panelwright.plans.tv.timebands.reach import tv_nbd_conditional_reach
from tests.compare import assert_same_rows
from tests.contact_model import nbd_pmf, corrected_reach, run_reference_sql, solve_shape
from tests.evening import EVENING_HOURS, FIRST_DAY_SCOPE, X, Y, write_evening_tables
from tests.tables import collect_by_key, write_tables


def isotonic_regression(values):
    """Return the slopes of the greatest convex minorant of the cumulative sums, keeping the last value fixed."""
    cumsum, fitted = [0, *accumulate(values[:-1])], []
    while (start := len(fitted)) < len(cumsum) - 1:
        slope, end = min(
            ((cumsum[end] - cumsum[start]) / (end - start), end)
            for end in range(start + 1, len(cumsum))
        )
        fitted += [min(slope, values[-1])] * (end - start)
    return [*fitted, values[-1]]


class AudienceWeights:
    """Respondent weights normalized within an audience, for each day and for the base day."""

    def __init__(self, data_dir, audience="true"):
        weight_sql = f"weight / sum(weight) OVER (PARTITION BY research_date) FROM {{}} WHERE {audience}"
        daily_rows = run_reference_sql(
            tv_nbd_reach,
            f"SELECT resp_id, research_date, {weight_sql.format('panel_day')}",
            data_dir,
        )
        self.daily = Counter(
            {(resp_id, day): weight for resp_id, day, weight in daily_rows}
        )
        self.base = Counter(
            dict(
                run_reference_sql(
                    tv_nbd_reach,
                    f"SELECT resp_id, {weight_sql.format('base')}",
                    data_dir,
                )
            )
        )

    def moments(self, contacts):
        reach = sum(
            self.base[resp_id] for resp_id in {resp_id for resp_id, _ in contacts}
        )
        return (
            sum(self.base[resp_id] for resp_id, _ in contacts),
            1 - reach,
            sum(self.daily[contact] for contact in contacts),
        )


@pytest.fixture(scope="module")
def evening(tmp_path_factory):
    return write_evening_tables(tmp_path_factory.mktemp("evening"))


@pytest.mark.parametrize("chunk", [16, 1000])
def test_isotonic_fit_is_independent_of_chunk_size(spark, monkeypatch, chunk):
    monkeypatch.setattr(isotonic, "CHUNK_POOLS", chunk)
    rng = random.Random(3)
    curves = {
        "noisy": [i + rng.gauss(0, 6) for i in range(90)],
        "early peak": [900.0, *map(float, range(60))],
        "falling": [float(-i) for i in range(40)],
        None: [5.0],
    }
    rows = [
        (name, step, value)
        for name, values in curves.items()
        for step, value in enumerate(values, 1)
    ]
    fitted_df = isotonic.fit_isotonic(
        spark.createDataFrame(rows, ["name", "step", "value"]),
        ["name"],
        "step",
        "value",
    )
    expected = [
        (name, *point)
        for name, values in curves.items()
        for point in enumerate(isotonic_regression(values), 1)
    ]
    assert_same_rows(fitted_df.collect(), expected)


def test_corrected_curve_is_non_decreasing_and_ends_at_corrected_reach(
    spark, rough_dir
):
    weights = AudienceWeights(rough_dir)
    campaigns = defaultdict(list)
    spots_sql = """
        SELECT advertiser, airing_id, research_date, coalesce(people, [])
        FROM (SELECT advertiser, airing_id FROM campaign) JOIN tv_airing USING (airing_id)
        LEFT JOIN (SELECT airing_id, list(resp_id) AS people FROM contact GROUP BY 1) USING (airing_id)
        ORDER BY research_date, start_s, airing_id
    """
    for advertiser, *spot in run_reference_sql(tv_nbd_reach, spots_sql, rough_dir):
        campaigns[advertiser].append(spot)
    result = collect_by_key(
        tv_nbd_reach_curve(spark, rough_dir), "advertiser", "airing_id"
    )
    totals = collect_by_key(tv_nbd_reach(spark, rough_dir), "advertiser")
    adjusted_count = 0
    assert len(result) == sum(map(len, campaigns.values()))
    for advertiser, spots in campaigns.items():
        contacts, fit, fits = [], (0, 0), []
        for _, day, resp_ids in spots:
            contacts += [(resp_id, day) for resp_id in resp_ids]
            if resp_ids and (moments := weights.moments(contacts))[0]:
                shape = solve_shape(moments[0], round(moments[1], 12))
                fit = corrected_reach(*moments), 100 * (
                    1 - sum(nbd_pmf(n, moments[2], shape) for n in range(3))
                )
            fits.append(fit)
        rows = [result[advertiser, airing_id] for airing_id, *_ in spots]
        for step, (row, fit, isotonic_reach) in enumerate(
            zip(rows, fits, isotonic_regression([fit[0] for fit in fits])), 1
        ):
            assert row[2:] == approx((step, *fit, isotonic_reach), abs=1e-6)
        curve = [row.reach_per for row in rows]
        assert curve == sorted(curve)
        assert curve[-1] == approx(
            totals[advertiser].nbd_reach_per if advertiser in totals else 0
        )
        adjusted_count += sum(row.reach_per != approx(row.fitted_per) for row in rows)
    assert adjusted_count > 0


def test_break_curve_matches_observed_reach_on_stable_panel(spark, evening):
    curve_df = tv_nbd_reach_curve(
        spark,
        evening,
        scope=FIRST_DAY_SCOPE,
        kind="break",
        audience="sex = 2",
        bands=[],
    )
    assert_same_rows(curve_df.collect(), [(20, 1, 25.0, 25.0)])


@pytest.mark.parametrize("audience", ["true", "age >= 30"])
def test_corrected_overlap_is_symmetric_and_bounded_by_both_reaches(
    spark, rough_dir, audience
):
    def get_contacts_by_channel(start_hour, end_hour):
        seconds_sql = f"greatest(least(end_s, {end_hour} * 3600) - greatest(start_s, {start_hour} * 3600), 0)"
        days_sql = f"SELECT channel_id, resp_id, research_date FROM viewing GROUP BY ALL HAVING sum({seconds_sql}) >= 60"
        contacts_sql = f"SELECT channel_id, list((resp_id, research_date)) FROM ({days_sql}) GROUP BY 1"
        return {
            channel: set(contacts)
            for channel, contacts in run_reference_sql(
                tv_nbd_reach, contacts_sql, rough_dir
            )
            if weights.moments(contacts)[0]
        }

    weights = AudienceWeights(rough_dir, audience)
    ((population,),) = run_reference_sql(
        tv_nbd_reach, f"SELECT sum(weight) FROM base WHERE {audience}", rough_dir
    )
    afternoon = get_contacts_by_channel(14, 18)
    prime = get_contacts_by_channel(19, 23)
    result = collect_by_key(
        tv_nbd_duplication(spark, rough_dir, audience=audience),
        "channel_a",
        "channel_b",
    )
    swapped_axes = {
        "side_a": OverlapAxis(PRIME_TIME),
        "side_b": OverlapAxis((TimeWindow("14:00", "18:00"),)),
    }
    swapped = collect_by_key(
        tv_nbd_duplication.plan(spark, rough_dir, audience=audience, **swapped_axes),
        "channel_b",
        "channel_a",
    )
    assert set(result) == set(swapped) == set(product(afternoon, prime))
    for pair, row in result.items():
        contacts_a, contacts_b = afternoon[pair[0]], prime[pair[1]]
        reach_a, reach_b, union_reach = (
            corrected_reach(*weights.moments(contacts))
            for contacts in (contacts_a, contacts_b, contacts_a | contacts_b)
        )
        overlap = min(
            max(reach_a + reach_b - union_reach, reach_a + reach_b - 100, 0),
            reach_a,
            reach_b,
        )
        assert row[2:] == approx(
            (
                reach_a,
                reach_b,
                overlap,
                overlap * population / 1e5,
                100 * overlap / reach_a,
            ),
            rel=1e-7,
            abs=1e-7,
        )
        assert swapped[pair].overlap_per == approx(row.overlap_per, abs=1e-9)
        assert 0 <= row.overlap_per <= min(row.reach_a_per, row.reach_b_per)


def test_corrected_overlap_matches_observed_overlap_on_stable_panel(spark, evening):
    rows = tv_nbd_duplication(
        spark,
        evening,
        scope=FIRST_DAY_SCOPE,
        side_a=OverlapAxis(EVENING_HOURS),
        side_b=OverlapAxis(EVENING_HOURS),
    ).collect()
    expected = [
        (X, X, 20, 20, 20, 0.2, 100),
        (X, Y, 20, 40, 10, 0.1, 50),
        (Y, X, 40, 20, 10, 0.1, 25),
    ]
    assert_same_rows(rows, [*expected, (Y, Y, 40, 40, 40, 0.4, 100)])


def test_viewing_time_bands_are_scaled_by_nbd_factors(spark, rough_dir):
    weights, seconds_by_channel, weighted_seconds, expected = (
        AudienceWeights(rough_dir),
        defaultdict(Counter),
        Counter(),
        [],
    )
    viewing_sql = "SELECT channel_id, resp_id, research_date, seconds FROM watched"
    for channel, resp_id, day, seconds in run_reference_sql(
        tv_nbd_reach, viewing_sql, rough_dir
    ):
        seconds_by_channel[channel][resp_id] += seconds
        weighted_seconds[channel] += seconds * weights.daily[resp_id, day]
    for channel, seconds_by_resp in seconds_by_channel.items():
        histogram = Counter()
        for resp_id, weight in weights.base.items():
            histogram[seconds_by_resp[resp_id] // 60] += weight
        if not (mean := sum(minutes * weight for minutes, weight in histogram.items())):
            continue
        shape = solve_shape(mean, histogram[0])
        scaled_mean = (
            mean
            * weighted_seconds[channel]
            / sum(
                seconds_by_resp[resp_id] * weight
                for resp_id, weight in weights.base.items()
            )
        )
        adjusted = raw = sum_by_frequency_band(
            [histogram[minutes] for minutes in range(10)]
        )
        if shape:
            scaled_probs, base_probs = (
                sum_by_frequency_band([nbd_pmf(n, mu, shape) for n in range(10)])
                for mu in (scaled_mean, mean)
            )
            adjusted = [
                weight * p_scaled / p_base
                for weight, p_scaled, p_base in zip(raw, scaled_probs, base_probs)
            ]
        band_weights = zip(ViewingTimeRequest.bands, raw, adjusted)
        expected += [
            (channel, band, 100 * weight, 100 * adjusted_weight / sum(adjusted))
            for band, weight, adjusted_weight in band_weights
        ]
    assert_same_rows(tv_nbd_conditional_reach(spark, rough_dir).collect(), expected)
    assert any(raw != approx(corrected) for *_, raw, corrected in expected)

    requests_with_gaps = {
        "some": TvRequest(viewing_time=ViewingTimeRequest(["10+", "1-4"]))
    }
    rows = (
        tv_report_request(spark, rough_dir, requests=requests_with_gaps)
        .drop("request")
        .collect()
    )
    assert_same_rows(rows, [row for row in expected if row[1] in ("10+", "1-4")])


def sum_by_frequency_band(probs_below_ten):
    return [
        probs_below_ten[0],
        sum(probs_below_ten[1:5]),
        sum(probs_below_ten[5:]),
        1 - sum(probs_below_ten),
    ]


def test_viewing_time_bands_are_unchanged_on_stable_panel(spark, evening):
    options = {"time_band": EVENING_HOURS, "bands": ["-19", "20", "21+"]}
    rows = (
        tv_nbd_conditional_reach(spark, evening, scope=FIRST_DAY_SCOPE, **options)
        .where(f"channel_id = {X}")
        .collect()
    )
    assert_same_rows(rows, [(X, "-19", 80, 80), (X, "20", 10, 10), (X, "21+", 10, 10)])
    south_rows = tv_nbd_conditional_reach(
        spark, evening, scope=TvScope(FIRST_DAY_SCOPE.days, city="South"), **options
    ).collect()
    assert_same_rows(
        south_rows, [(X, "-19", 0, 0), (X, "20", 100, 100), (X, "21+", 0, 0)]
    )
    with pytest.raises(RequestError, match="do not overlap"):
        ViewingTimeRequest(["-5", "5+"])


@pytest.mark.parametrize(
    "job", [tv_nbd_reach_curve, tv_nbd_duplication, tv_nbd_conditional_reach]
)
def test_empty_input_returns_empty_report(spark, tmp_path, job):
    assert job(spark, write_tables(tmp_path)).collect() == []
