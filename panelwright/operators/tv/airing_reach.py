"""Cumulative (``cum_``) aggregates for metrics across multiple airings, using base-day panel weights."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.bands import Band, parse_bands
from panelwright.functions.distributions import band_probability
from panelwright.functions.numbers import sum_where
from panelwright.operators.bounds import collect_bounded, prevent_broadcast
from panelwright.operators.joins import attach_totals, null_safe_join
from panelwright.operators.panel import MAX_DATES, median_date
from panelwright.operators.tv.airing_study import AiringStudy
from panelwright.operators.tv.frequency import (
    AIRING_ORDER,
    compute_cumulative_curves,
    with_contact_model,
    with_corrected_curves,
)


def with_group_reach(study: AiringStudy, groups: DataFrame) -> DataFrame:
    """Add each group's reach and contacts, overall and per frequency band."""
    base_days = _BaseDays(study, study.attributes)
    contact_counts = (
        study.contacts(study.attributes)
        .groupBy("resp_id", *study.contexts, *study.attributes)
        .count()
    )
    band_conditions = {
        f"_{band.slug}": band.holds("count")
        for band in parse_bands(study.request.bands)
    }
    aggregates = {"cum_viewers": F.count("*")}
    for suffix, in_band in {"": F.lit(True), **band_conditions}.items():
        aggregates[f"cum_reach{suffix}"] = sum_where(in_band, "weight")
        aggregates[f"cum_contacts{suffix}"] = sum_where(
            in_band, F.expr("weight * count")
        )
    reach_df = (
        base_days.weigh(contact_counts)
        .groupBy(*study.keys)
        .agg(*[expr.alias(name) for name, expr in aggregates.items()])
    )
    return base_days.with_population(
        attach_totals(groups, reach_df, study.keys).fillna(0, list(aggregates))
    )


def with_modelled_reach(study: AiringStudy, groups: DataFrame) -> DataFrame:
    """Add model-corrected reach. ``groups`` must already contain measured reach and ``delivered`` contacts."""
    mean, shape = F.col("delivered"), F.col("shape")
    bands = parse_bands(study.request.bands)
    fitted_df = with_contact_model(groups).withColumns(
        {
            f"cum_model_reach_{band.slug}": band_probability(band, mean, shape)
            for band in bands
        }
    )
    return fitted_df.withColumnsRenamed(
        {name: f"cum_{name}" for name in ("delivered", "shape", "model_reach")}
    )


def with_reach_curves(
    study: AiringStudy, cells: DataFrame, modelled_sums: Collection[str] = ()
) -> DataFrame:
    """Add the campaign's running totals up to and including each airing.

    ``modelled_sums`` lists the model-corrected sums to compute, which require ``delivered`` contacts in ``cells``.
    """
    campaign_cols = [
        name for name in study.request.campaign if name in study.attributes
    ]
    base_days = _BaseDays(study, campaign_cols)
    partition_cols = [*campaign_cols, *study.splits]
    airing_sum_cols = ["delivered"] if modelled_sums else []
    contact_cols = list(dict.fromkeys([*AIRING_ORDER, *campaign_cols]))
    airing_keys = [*contact_cols, *study.splits]
    curves = compute_cumulative_curves(
        cells.select(*airing_keys, *airing_sum_cols).dropDuplicates(airing_keys),
        base_days.weigh(study.contacts(contact_cols)),
        partition_cols,
        parse_bands(["1+", *study.request.bands]),
        airing_sum_cols,
    )
    curves = curves.withColumns(
        {"cum_step": F.col("step"), "cum_reach": F.col(f"cum_reach_{Band(1).slug}")}
    )
    curves = base_days.with_population(curves)
    if modelled_sums:
        curves = with_corrected_curves(
            curves, partition_cols, parse_bands(study.request.bands), modelled_sums
        )
    return null_safe_join(cells.drop(*airing_sum_cols), curves, airing_keys)


class _BaseDays:
    """The base day (``cum_base_date``) of each ``group`` of airings, and the target respondents on that day."""

    def __init__(self, study: AiringStudy, group: Sequence[str]) -> None:
        self._panel = study.panel
        self._markets = study.cut.markets
        self._dates = None
        rule = "period" if study.tv.scope.base_date else study.request.base_day
        if rule == "slice":
            time_cols = [name for name in study.cut.time if name in group]
            self._dates = study.panel.periods(["whole"], time_cols).details.selectExpr(
                *time_cols, "base_date AS cum_base_date"
            )
        elif rule == "airings":
            median_airing_date = median_date(F.collect_set("research_date"))
            self._dates = study.airings.groupBy(*group).agg(
                median_airing_date.alias("cum_base_date")
            )

        if self._dates is None:
            panel_df, self._day = study.panel.base(), []
        else:
            base_date_rows = collect_bounded(
                self._dates.select("cum_base_date").distinct(), MAX_DATES, "base days"
            )
            panel_df = study.panel.rows.where(
                F.col("research_date").isin([day for (day,) in base_date_rows])
            )
            panel_df = panel_df.withColumn("cum_base_date", F.col("research_date"))
            self._day = ["cum_base_date"]
        self._keys = [*self._day, *study.cut.segments]
        self._people = (
            study.cut.segment(panel_df)
            .where("target_weight > 0")
            .select("resp_id", "weight", *self._keys)
        )

    def weigh(self, respondents: DataFrame) -> DataFrame:
        """Join each respondent's base-day ``weight`` and audiences, dropping respondents absent on that day."""
        weights_df = prevent_broadcast(self._people) if self._day else self._people
        return self._dated(respondents).join(
            weights_df, ["resp_id", *self._day, *self._markets]
        )

    def with_population(self, cells: DataFrame) -> DataFrame:
        population = self._people.groupBy(*self._keys).agg(
            F.sum("weight").alias("cum_population")
        )
        return attach_totals(self._dated(cells), population, self._keys)

    def _dated(self, df: DataFrame) -> DataFrame:
        if self._dates is None:
            return df.withColumn(
                "cum_base_date", F.lit(self._panel.base_date).cast("date")
            )
        return attach_totals(df, self._dates, self._dates.columns[:-1])
