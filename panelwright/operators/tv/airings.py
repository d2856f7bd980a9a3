"""TV reports for programmes, breaks and spots: one row per airing, or per group of airings."""

from pyspark.sql import DataFrame

from panelwright.functions.numbers import safe_divide
from panelwright.operators.audience import Statistics
from panelwright.operators.joins import attach_totals
from panelwright.operators.tv.airing_log import AiringLog
from panelwright.operators.tv.airing_ratings import compute_airing_sums, needs_exposure
from panelwright.operators.tv.airing_reach import (
    with_group_reach,
    with_modelled_reach,
    with_reach_curves,
)
from panelwright.operators.tv.airing_request import AiringRequest
from panelwright.operators.tv.airing_study import AiringStudy

# Mean contacts per person for a group, with each contact weighted by that day's panel weight.
_DELIVERED_CONTACTS_SQL = "coalesce(sum(try_divide(reached, population)), 0)"


def build_airing_report(log: AiringLog, request: AiringRequest) -> DataFrame:
    """Return the request's key columns and statistics, computing only the sums its formulas reference."""
    report = None
    for slot, statistics in request.statistics_by_slot().items():
        study = AiringStudy(log, request, slot, statistics.inputs)
        slot_report = _compute_statistics(study, statistics)
        report = (
            slot_report
            if report is None
            else attach_totals(report, slot_report, study.keys)
        )
    return report.select(*study.keys, *request.statistics)


def _compute_statistics(study: AiringStudy, statistics: Statistics) -> DataFrame:
    cumulative = {
        name: formula
        for name, formula in statistics.formulas.items()
        if "cum_" in formula
    }
    daily = {
        name: formula
        for name, formula in statistics.formulas.items()
        if name not in cumulative
    }
    needs_nbd = any("nbd_" in name for name in cumulative)
    aggregates = Statistics(
        {"quantity": "count(*)"}
        | daily
        | ({"delivered": _DELIVERED_CONTACTS_SQL} if needs_nbd else {})
    )
    if cumulative and needs_exposure(aggregates.inputs):
        study.share_exposure()
    if not study.request.grouped:
        airing_sums = compute_airing_sums(study, aggregates.inputs)
        if needs_nbd:
            airing_sums = airing_sums.withColumn(
                "delivered", safe_divide("reached", "population")
            )
        if cumulative:
            airing_sums = with_reach_curves(
                study, airing_sums, statistics.inputs if needs_nbd else ()
            )
        return airing_sums.select(*study.keys, *statistics.columns())

    groups = (
        compute_airing_sums(study, aggregates.inputs)
        .groupBy(*study.keys)
        .agg(*aggregates.columns())
    )
    if cumulative:
        groups = with_group_reach(study, groups)
    if needs_nbd:
        groups = with_modelled_reach(study, groups)
    return groups.select(*study.keys, *daily, *Statistics(cumulative).columns())
