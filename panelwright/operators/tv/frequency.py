"""Cumulative reach curves by contact frequency, and their negative binomial (NBD) correction."""

from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelwright.functions.bands import Band
from panelwright.functions.distributions import (
    band_probability,
    negative_binomial_shape,
    zero_probability,
)
from panelwright.functions.numbers import zero_if_null, safe_divide
from panelwright.operators.isotonic import fit_isotonic
from panelwright.operators.joins import null_safe_join
from panelwright.operators.ordering import with_running_totals
from panelwright.sources.storage import checkpoint, staged

AIRING_ORDER = ["research_date", "start_s", "airing_id"]


def compute_cumulative_curves(
    airings: DataFrame,
    contacts: DataFrame,
    campaign_keys: Sequence[str],
    bands: Sequence[Band],
    sum_cols: Sequence[str] = (),
) -> DataFrame:
    """Number each campaign's airings as ``step`` and add running totals of contacts and reach.

    ``contacts`` has one row per respondent and airing, with the respondent's ``weight``. Adds
    ``cum_contacts`` and, per band, ``cum_reach_<band>``: the total weight of respondents whose contact
    count is in the band at that step. A respondent's weight is added on entering a band and subtracted
    on leaving it, so the cost is linear in the number of contacts. The ``sum_cols`` columns of
    ``airings`` are replaced by their running totals.
    """
    contact_number = F.row_number().over(
        Window.partitionBy("resp_id", *campaign_keys).orderBy(*AIRING_ORDER)
    )
    delta_exprs = {"cum_contacts": F.lit(1)} | {
        f"cum_reach_{band.slug}": F.expr(
            f"int({band.sql('nth')}) - int(nth > 1 AND {band.sql('nth - 1')})"
        )
        for band in bands
    }
    airing_deltas = (
        contacts.withColumn("nth", contact_number)
        .groupBy(*campaign_keys, "airing_id")
        .agg(
            *[
                F.sum(delta * F.col("weight")).alias(name)
                for name, delta in delta_exprs.items()
            ]
        )
    )
    steps = checkpoint(
        null_safe_join(airings, airing_deltas, [*campaign_keys, "airing_id"])
    )
    sums = {"step": 1} | {name: name for name in (*delta_exprs, *sum_cols)}
    curves = with_running_totals(
        steps, AIRING_ORDER, sums, per=campaign_keys, block="research_date"
    )
    # Adding and then subtracting weights can leave floating-point error in an empty band.
    bounded_cols = [f"cum_reach_{band.slug}" for band in bands if band.high is not None]
    tolerance = F.col("cum_contacts") * 1e-14
    return curves.withColumns(
        {
            name: F.when(F.col(name) > tolerance, F.col(name)).otherwise(0.0)
            for name in bounded_cols
        }
    )


def with_contact_model(campaigns: DataFrame) -> DataFrame:
    """Fit each campaign's contact distribution and scale it to the contacts actually delivered.

    The base-day panel misses part of the campaign, so its ``cum_reach`` and ``cum_contacts`` (relative
    to ``cum_population``) are too low compared with ``delivered``, the mean contacts under daily weights.
    Adds the negative binomial ``shape``, which is null if the data is not overdispersed relative to a
    Poisson distribution, and ``model_reach``, the corrected reach as a fraction.
    """
    mean = safe_divide("cum_contacts", "cum_population")
    # Round so that full reach gives exactly zero, even if the same weights were summed in a different order.
    unreached = F.round(1 - safe_divide("cum_reach", "cum_population"), 12)
    fitted = campaigns.withColumns({"mean": mean, "missed": unreached}).withColumn(
        "shape", negative_binomial_shape(F.col("mean"), F.col("missed"))
    )
    model_unreached = F.when(
        F.col("shape").isNotNull(), zero_probability(F.col("delivered"), F.col("shape"))
    ).otherwise(F.pow("missed", safe_divide("delivered", "mean")))
    return fitted.withColumn(
        "model_reach",
        1 - F.when(F.col("mean") > 0, model_unreached).otherwise(F.col("missed")),
    )


def with_corrected_curves(
    curves: DataFrame,
    campaign_keys: Sequence[str],
    bands: Sequence[Band],
    required_cols: Container[str],
) -> DataFrame:
    """Refit the contact model at every ``step`` from the cumulative moments at that step.

    ``cum_fitted`` and ``cum_fitted_<band>`` hold the raw fits. Each step has its own shape parameter, so they can
    decrease even though reach cannot. ``cum_model_reach`` and ``cum_model_reach_<open band>``, added only if in
    ``required_cols``, are isotonic fits: the closest non-decreasing curves ending at the campaign's corrected reach.
    """
    has_contacts = F.col("mean") > 0
    fits = {"": zero_if_null("model_reach")}
    for band in bands:
        probability = band_probability(band, F.col("delivered"), F.col("shape"))
        fits[f"_{band.slug}"] = F.when(has_contacts, probability).otherwise(
            float(band.low == 0)
        )
    columns = {f"cum_fitted{suffix}": fit for suffix, fit in fits.items()}
    columns |= {f"cum_{name}": F.col(name) for name in ("delivered", "shape")}
    fitted = corrected = staged(with_contact_model(curves).withColumns(columns))
    for suffix in fits:
        if (name := f"cum_model_reach{suffix}") in required_cols:
            isotonic = fit_isotonic(
                fitted, campaign_keys, "step", f"cum_fitted{suffix}"
            ).withColumnRenamed("level", name)
            corrected = null_safe_join(corrected, isotonic, [*campaign_keys, "step"])
    return corrected
