"""The time-of-day axis of a TV report and the duration of its cells."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelwright.functions.dates import ALL_WEEKDAYS
from panelwright.operators.audience import POPULATION_MEASURES
from panelwright.operators.tv.intervals import Daypart, TimeWindow

# Time windows may differ by weekday, so panel weights are also summed per weekday.
WEEKDAY_POPULATION_MEASURES = {
    f"{name}_on_{weekday}": f"if(weekday(base_date) + 1 = {weekday}, {POPULATION_MEASURES[name]}, 0)"
    for name in ("population", "base_population")
    for weekday in ALL_WEEKDAYS
}

# A rating's denominator is the cell's duration on each weekday multiplied by one of these sums:
# the number of such days for ``airtime``, and the audience's total weight on those days for ``capacity``.
_LENGTH_FACTORS = {
    "airtime": "day_days_on_{}",
    "capacity": "day_population_on_{}",
    "base_capacity": "day_base_population_on_{}",
}


@dataclass(frozen=True)
class TimeGrid:
    """Dayparts, keyed by ``daypart`` if there are several, optionally split into fixed-width bands (``band_start``)."""

    dayparts: Mapping[str, Daypart]
    band_seconds: int | None = None

    def seconds_that_day(self) -> Column:
        """Return the duration in seconds of the row's cell on its ``research_date``."""
        return self._seconds_times(
            lambda weekday: f"int(weekday(research_date) + 1 = {weekday})"
        )

    def lengths(self, required_cols: set[str]) -> dict[str, Column]:
        return {
            name: self._seconds_times(factor.format)
            for name, factor in _LENGTH_FACTORS.items()
            if name in required_cols
        }

    @staticmethod
    def sums_behind_lengths(required_cols: set[str]) -> set[str]:
        factors = [
            factor for name, factor in _LENGTH_FACTORS.items() if name in required_cols
        ]
        return {
            factor.format(weekday) for factor in factors for weekday in ALL_WEEKDAYS
        }

    def _seconds_times(self, factor: Callable[[int], str]) -> Column:
        def build_product_sql(window: TimeWindow) -> str:
            return f"bigint({self._seconds(window)}) * ({' + '.join(map(factor, sorted(set(window.weekdays))))})"

        totals = {
            name: F.expr(" + ".join(map(build_product_sql, daypart)))
            for name, daypart in self.dayparts.items()
        }
        if len(totals) == 1:
            return next(iter(totals.values()))
        return F.coalesce(
            *[F.when(F.col("daypart") == name, total) for name, total in totals.items()]
        )

    def _seconds(self, window: TimeWindow) -> str:
        if not self.band_seconds:
            return str(window.end_s - window.start_s)
        end_sql = f"least(band_start + {self.band_seconds}, {window.end_s})"
        return f"greatest({end_sql} - greatest(band_start, {window.start_s}), 0)"
