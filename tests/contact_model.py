"""Pure-Python reference implementation of the negative binomial contact model, with exact inputs from SQL."""

import math

from panelwright.definitions import prepend_shared_ctes
from tests.compare import connect_duckdb


def run_reference_sql(related_job, statement, data_dir):
    """Run a SQL statement in DuckDB with the shared CTEs from a related job's definition in scope."""
    with connect_duckdb(data_dir) as connection:
        return connection.sql(prepend_shared_ctes(related_job, statement)).fetchall()


def solve_shape(mean, zero_prob):
    if zero_prob <= math.exp(-mean):
        return None
    low, high = 1e-12, 1e12
    while high / low > 1 + 1e-13:
        shape = math.sqrt(low * high)
        low, high = (
            (shape, high)
            if -shape * math.log1p(mean / shape) > math.log(zero_prob)
            else (low, shape)
        )
    return low


def nbd_pmf(count, mean, shape):
    if shape is None:
        return math.exp(-mean) * mean**count / math.factorial(count)
    coefficient = math.exp(
        math.lgamma(shape + count) - math.lgamma(shape)
    ) / math.factorial(count)
    return (
        coefficient
        * (shape / (shape + mean)) ** shape
        * (mean / (shape + mean)) ** count
    )


def corrected_reach(mean, zero_prob, delivered_mean):
    shape = solve_shape(mean, zero_prob := round(zero_prob, 12))
    return 100 * (
        1
        - (
            math.exp(-shape * math.log1p(delivered_mean / shape))
            if shape
            else zero_prob ** (delivered_mean / mean)
        )
    )
