"""Test modelled and estimated metrics, which SQL cannot express, against plain Python run on exact inputs."""

import pytest
from pytest import approx

from panelwright.errors import RequestError
from panelwright.functions.dates import DateFilter
from panelwright.operators.online.contacts import WebScope
from panelwright.plans.tv.airings.campaigns import (
    tv_campaign_frequency,
    tv_nbd_frequency_model,
    tv_nbd_reach,
)
from panelwright.plans.tv.cohorts.selection import tv_viewer_tier_limits
from panelwright.plans.tv.timebands.reach import tv_timeband_nbd_reach
from panelwright.plans.web.sites.reach import web_audience, web_reach_estimate
from tests.compare import assert_same_rows
from tests.contact_model import nbd_pmf, run_reference_sql, solve_shape
from tests.evening import FIRST_DAY_SCOPE, write_evening_tables
from tests.tables import collect_by_key

FREQUENCY_BANDS = {
    "1+": (1, None),
    "3+": (3, None),
    "5+": (5, None),
    "1-3": (1, 3),
    "4-7": (4, 7),
    "8-20": (8, 20),
}


@pytest.fixture(scope="module")
def moments(rough_dir):
    """Map each advertiser to its base-day mean contacts and zero-contact share, and its mean at daily weights."""
    query = """
        SELECT advertiser, sum(n * weight) / max(size), 1 - sum(weight) / max(size), sum(delivered)
        FROM (
            SELECT advertiser, resp_id, count(*) AS n, sum(part) AS delivered
            FROM contact JOIN campaign USING (airing_id)
            JOIN (SELECT *, weight / sum(weight) OVER (PARTITION BY research_date) AS part FROM panel_day)
                USING (resp_id, research_date)
            GROUP BY ALL
        )
        LEFT JOIN (SELECT *, sum(weight) OVER () AS size FROM base) USING (resp_id)
        GROUP BY ALL HAVING count(weight) > 0
    """
    return {
        advertiser: stats
        for advertiser, *stats in run_reference_sql(
            tv_campaign_frequency, query, rough_dir
        )
    }


def test_nbd_reach_matches_reference(spark, rough_dir, moments):
    result = collect_by_key(tv_nbd_reach(spark, rough_dir), "advertiser")
    assert set(result) == set(moments)
    assert {row.shape_k is None for row in result.values()} == {True, False}
    for advertiser, (mean, p_zero, delivered_mean) in moments.items():
        shape = solve_shape(mean, p_zero)
        p_unreached = (
            nbd_pmf(0, delivered_mean, shape)
            if shape
            else p_zero ** (delivered_mean / mean)
        )
        expected = (
            100 * (1 - p_zero),
            100 * delivered_mean,
            shape,
            100 * (1 - p_unreached),
        )
        assert list(result[advertiser])[1:] == [
            value and approx(value, rel=1e-8) for value in expected
        ]


def test_nbd_reach_per_frequency_band_matches_reference(spark, rough_dir, moments):
    result = collect_by_key(
        tv_nbd_frequency_model(spark, rough_dir), "advertiser", "band"
    )
    assert len(result) == len(moments) * len(FREQUENCY_BANDS)
    for (advertiser, band), row in result.items():
        (mean, p_zero, delivered_mean), (low, high) = (
            moments[advertiser],
            FREQUENCY_BANDS[band],
        )
        shape = solve_shape(mean, p_zero)
        probabilities = [nbd_pmf(count, delivered_mean, shape) for count in range(21)]
        expected = (
            sum(probabilities[low : high + 1]) if high else 1 - sum(probabilities[:low])
        )
        assert (row.model_name, row.reach_per) == (
            "nbd" if shape else "poisson",
            approx(100 * expected, abs=1e-7),
        )


def test_nbd_channel_reach_matches_reference(spark, rough_dir):
    query = """
        SELECT channel_id, sum(n * weight) / max(size), 1 - sum(weight) / max(size), sum(delivered), max(size)
        FROM (
            SELECT channel_id, resp_id, count(*) AS n, sum(weight / population) AS delivered
            FROM watched JOIN (SELECT research_date, sum(weight) AS population FROM panel_day GROUP BY 1)
                USING (research_date)
            WHERE seconds >= 60 GROUP BY ALL
        )
        LEFT JOIN (SELECT *, sum(weight) OVER () AS size FROM base) USING (resp_id)
        GROUP BY ALL HAVING count(weight) > 0
    """
    channel_stats = run_reference_sql(tv_campaign_frequency, query, rough_dir)
    result = collect_by_key(tv_timeband_nbd_reach(spark, rough_dir), "channel_id")
    assert len(result) == len(channel_stats)
    for channel_id, mean, p_zero, delivered_mean, universe in channel_stats:
        p_zero = round(p_zero, 12)
        shape = solve_shape(mean, p_zero)
        p_reached = 1 - (
            nbd_pmf(0, delivered_mean, shape)
            if shape
            else p_zero ** (delivered_mean / mean)
        )
        expected = (
            100 * (1 - p_zero),
            shape,
            100 * p_reached,
            p_reached * universe / 1000,
        )
        assert list(result[channel_id])[1:] == [
            value and approx(value, rel=1e-8) for value in expected
        ]


def test_nbd_reach_equals_raw_reach_for_stable_panel(spark, tmp_path):
    (row,) = tv_nbd_reach(
        spark, write_evening_tables(tmp_path), scope=FIRST_DAY_SCOPE
    ).collect()
    assert (row.raw_reach_per, row.grp, row.nbd_reach_per) == approx((20, 30, 20))


def test_tier_limits_are_accurate_to_one_percentile(spark, rough_dir):
    query = """
        SELECT channel_id, list(seconds)
        FROM (SELECT channel_id, resp_id, sum(seconds) AS seconds FROM viewing GROUP BY ALL)
        WHERE seconds >= 60 GROUP BY ALL
    """
    viewing_times = dict(run_reference_sql(tv_campaign_frequency, query, rough_dir))
    limits = collect_by_key(
        tv_viewer_tier_limits(spark, rough_dir), "channel_id", "percentile"
    )
    assert len(limits) == 4 * len(viewing_times)
    for (channel_id, percentile), row in limits.items():
        times = viewing_times[channel_id]
        assert row.viewers == len(times) and row.limit_s in times
        assert 100 * sum(time <= row.limit_s for time in times) >= (
            percentile - 1
        ) * len(times)
        assert 100 * sum(time < row.limit_s for time in times) <= (
            percentile + 1
        ) * len(times)


def test_sketch_estimate_approximates_exact_reach(spark, rough_dir):
    query = """
        SELECT resource_name, label, sum(w * n) / 1000, sum(w) / 1000
        FROM (
            SELECT resource_name, label, resp_id, w, count(*) AS n
            FROM (SELECT *, unnest([strftime(ts, '%Y-%m'), 'ALL']) AS label FROM site WHERE w > 0) GROUP BY ALL
        ) GROUP BY ALL
    """
    expected = {
        (resource, label): metrics
        for resource, label, *metrics in run_reference_sql(
            web_audience, query, rough_dir
        )
    }
    estimates = collect_by_key(
        web_reach_estimate(spark, rough_dir), "resource_name", "period_label"
    )
    assert set(estimates) == set(expected)
    for key, (ots, reach) in expected.items():
        assert (estimates[key].ots_000, estimates[key].reach_000) == (
            approx(ots),
            approx(reach, rel=0.05),
        )


def test_incremental_monthly_sketches_match_full_run(spark, rough_dir, tmp_path):
    def run_incremental(**scope_kwargs):
        return web_reach_estimate(
            spark,
            rough_dir,
            scope=WebScope(**scope_kwargs),
            summary_store=str(tmp_path),
        )

    run_incremental(days=DateFilter([("2024-03-01", "2024-03-31")]))
    incremental_df = run_incremental(days=DateFilter([("2024-04-01", "2024-04-30")]))
    full_run_df = web_reach_estimate(
        spark, rough_dir, scope=WebScope(base_date="2024-03-16")
    )
    assert_same_rows(incremental_df.collect(), full_run_df.collect())
    for incompatible_scope in ({"base_date": "2024-04-15"}, {"use_types": [1]}):
        with pytest.raises(RequestError, match="cannot be continued"):
            run_incremental(**incompatible_scope)
