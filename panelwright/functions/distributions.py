"""Normal and negative binomial distribution functions as column expressions, evaluated per report cell."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.bands import Band

# Beyond this z-score, the normal tail probability is negligible at double precision.
_Z_SATURATION = 8.5
_SERIES_TERMS = 120
# Bisection searches for log(shape) within plus or minus this bound.
_LOG_SHAPE_BOUND = 60.0
_BISECTION_ITERATIONS = 64


def two_sided_confidence(z: Column) -> Column:
    """Return the probability that a standard normal variable lies between ``-z`` and ``z``.

    Evaluates the Taylor series from Marsaglia, "Evaluating the Normal Distribution" (2004), using Horner's method.
    """
    abs_z = F.when(F.abs(z) > _Z_SATURATION, _Z_SATURATION).otherwise(F.abs(z))
    series = F.aggregate(
        F.sequence(F.lit(_SERIES_TERMS), F.lit(1)),
        F.lit(1.0),
        lambda acc, k: 1 + acc * abs_z * abs_z / (2 * k + 1),
    )
    return math.sqrt(2 / math.pi) * abs_z * F.exp(-abs_z * abs_z / 2) * series


def zero_probability(mean: Column, shape: Column) -> Column:
    """Return the probability of zero contacts under a negative binomial, or a Poisson if ``shape`` is null."""
    return F.exp(-F.coalesce(shape * F.log1p(mean / shape), mean))


def negative_binomial_shape(mean: Column, zero_share: Column) -> Column:
    """Fit the negative binomial shape parameter from the mean and the share of zeros (Ehrenberg, 1959).

    Returns null if the share of zeros does not exceed that of a Poisson distribution, since no solution exists.
    """

    def bisection_step(log_shape: Column, iteration: Column) -> Column:
        too_many_zeros = zero_probability(mean, F.exp(log_shape)) > zero_share
        return log_shape + F.when(too_many_zeros, 1).otherwise(
            -1
        ) * _LOG_SHAPE_BOUND / F.pow(2.0, iteration)

    root = F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS)), F.lit(0.0), bisection_step
    )
    return F.when(zero_share > F.exp(-mean), F.exp(root))


def band_probability(band: Band, mean: Column, shape: Column) -> Column:
    """Return the probability that the contact count falls in ``band``. A null ``shape`` means Poisson."""
    upper_cdf = (
        F.lit(1.0)
        if band.high is None
        else _probability_below(band.high + 1, mean, shape)
    )
    return F.greatest(upper_cdf - _probability_below(band.low, mean, shape), F.lit(0.0))


def _probability_below(count: int, mean: Column, shape: Column) -> Column:
    """Sum the probabilities of 0 to ``count - 1`` contacts, computing terms in log space to avoid underflow."""
    if count == 0:
        return F.lit(0.0)

    def add_term(acc: Column, contacts: Column) -> Column:
        term_ratio = (
            F.coalesce((shape + contacts) / (shape + mean), F.lit(1.0))
            * mean
            / (contacts + 1)
        )
        return F.struct(
            (acc["total"] + F.coalesce(F.exp(acc["log_term"]), F.lit(0.0))).alias(
                "total"
            ),
            (acc["log_term"] + F.log(term_ratio)).alias("log_term"),
        )

    log_zero_prob = -F.coalesce(shape * F.log1p(mean / shape), mean)
    initial = F.struct(F.lit(0.0).alias("total"), log_zero_prob.alias("log_term"))
    return F.aggregate(F.sequence(F.lit(0), F.lit(count - 1)), initial, add_term)[
        "total"
    ]
