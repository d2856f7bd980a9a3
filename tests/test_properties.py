"""Test invariants between metrics that must hold for any input data."""

from pyspark.sql import functions as F
from panelwright.operators.tv.airing_request import AiringRequest
from panelwright.operators.tv.airings import build_airing_report
from panelwright.operators.tv.timebands import (
    ReachCondition,
    TimebandRequest,
    build_timeband_report,
)
from panelwright.operators.tv.viewing import TvScope
from panelwright.plans.inputs import open_airings, open_television
from tests.compare import assert_same_rows


def test_report_is_invariant_to_session_splitting(spark, rough_dir):
    tv = open_television(spark, rough_dir, TvScope())
    midpoint = F.expr("int((start_s + end_s) div 2)")
    split_sessions_df = tv.sessions.withColumn("end_s", midpoint).union(
        tv.sessions.withColumn("start_s", midpoint)
    )
    request = TimebandRequest(
        ["rtg_per", "av_reach_per"],
        reach_condition=ReachCondition("20+", consecutive=True),
    )
    assert_same_rows(
        build_timeband_report(tv.of_sessions(split_sessions_df), request).collect(),
        build_timeband_report(tv, request).collect(),
    )


def test_disjoint_frequency_bands_sum_to_final_cumulative_reach(spark, rough_dir):
    log = open_airings(spark, rough_dir, TvScope())
    band_columns = ["reach_1_2_000", "reach_3_plus_000"]
    totals_df = build_airing_report(
        log,
        AiringRequest(
            "break", band_columns, ["channel_id"], grouped=True, bands=["1-2", "3+"]
        ),
    )
    curves_df = build_airing_report(
        log,
        AiringRequest(
            "break", ["cum_reach_000"], ["channel_id"], campaign=["channel_id"]
        ),
    )
    assert_same_rows(
        curves_df.groupBy("channel_id").max("cum_reach_000").collect(),
        totals_df.selectExpr("channel_id", " + ".join(band_columns)).collect(),
    )
