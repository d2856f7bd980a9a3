"""Panelists' contacts with sites, apps and online ads, filtered to a report's scope."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import require_known
from panelwright.functions.dates import Day, DateFilter
from panelwright.functions.predicates import Predicate, all_of, among, holds
from panelwright.operators.bounds import broadcast_if_small, is_small
from panelwright.operators.filters import checked_where
from panelwright.operators.panel import PERSON_DAY_KEYS, Panel
from panelwright.operators.skew import join_salted
from panelwright.operators.workload import WorkloadEstimator

# Minimum age for internet audience measurement.
MIN_AGE = 12

# Levels of the media and ad hierarchies, followed by contact-level attributes.
OBJECT_ATTRIBUTES = {
    "media": ("holding", "resource_name", "object_id", "object_name", "theme"),
    "ad": (
        "agency",
        "advertiser",
        "brand",
        "campaign",
        "ad_network",
        "object_id",
        "object_name",
    ),
}
CONTACT_ATTRIBUTES = {
    "media": ("usetype", "day_hour"),
    "ad": ("usetype", "day_hour", "tag_name", "partner", "area_type", "device"),
}
# Use type codes: 1 = desktop web, 2 = mobile web, 3 = mobile app.
USETYPE_FILTERS = {"DESKTOP": "usetype = 1", "MOBILE": "usetype IN (2, 3)", "ALL": None}


@dataclass(frozen=True)
class WebScope:
    """Filters for a web or ad report. An empty field applies no filter.

    ``geography`` and ``demographics`` filter the panel, and therefore the universe. ``media`` and
    ``ads`` are predicates on any level of their hierarchy; they select the reported objects without
    affecting the total internet audience.
    """

    days: DateFilter = DateFilter()
    hours: Sequence[int] = ()
    use_types: Sequence[int] = ()
    geography: Predicate = None
    demographics: Predicate = None
    media: Predicate = None
    ads: Predicate = None
    base_date: Day | None = None


def build_object_lookup(catalog: DataFrame, side: str) -> DataFrame:
    """Return a lookup table of products (media side) or ads (ad side), keyed by ``object_id``."""
    require_known("side", [side], OBJECT_ATTRIBUTES)
    columns = [
        "themes" if name == "theme" else name for name in OBJECT_ATTRIBUTES[side]
    ]
    return broadcast_if_small(
        catalog.where(F.col("kind") == ("product" if side == "media" else "ad")).select(
            *columns
        )
    )


def join_object_attributes(
    contacts: DataFrame, object_lookup: DataFrame, raw_contacts: DataFrame
) -> DataFrame:
    """Left-join object attributes onto contacts, leaving nulls where the object is missing or unknown.

    A catalog too large to broadcast uses a salted shuffle join, which spreads hot keys and null keys across
    tasks. Hot keys are detected from ``raw_contacts``, a plain scan of the contacts.
    """
    if is_small(object_lookup):
        return contacts.join(object_lookup, "object_id", "left")
    return join_salted(
        contacts,
        object_lookup,
        "object_id",
        "left",
        raw_contacts.groupBy("object_id").count(),
    )


def distinct_themes() -> Column:
    return F.array_distinct(F.array_compact("themes"))


def contact_seconds() -> Column:
    """Return the contact duration in seconds, treating null and negative values as zero."""
    return F.greatest("duration_s", F.lit(0))


class WebDataset:
    """The contacts, panel and catalog for a report scope.

    Set ``bucketed`` if the contacts are bucketed by person, so that grouping by person needs no shuffle.
    """

    def __init__(
        self,
        contacts: DataFrame,
        person_days: DataFrame,
        catalog: DataFrame,
        scope: WebScope = WebScope(),
        bucketed: bool = False,
    ) -> None:
        self.scope, self.catalog = scope, catalog
        self._contacts = contacts.withColumns(
            {
                "research_date": F.col("ts").cast("date"),
                "day_hour": F.hour("ts"),
                "seconds": contact_seconds(),
            }
        ).where(
            all_of(
                "resp_id IS NOT NULL",
                scope.days.cover("ts", "TIMESTAMP_NTZ"),
                among("day_hour", scope.hours),
                among("usetype", scope.use_types),
            )
        )
        self._workload = WorkloadEstimator(
            self._contacts, person_days.where(scope.days.cover()), bucketed=bucketed
        )
        panel_filter = all_of(f"age >= {MIN_AGE}", scope.geography, scope.demographics)
        self.panel = Panel(
            person_days, scope.days, panel_filter, scope.base_date, self._workload
        )

    def contacts(
        self,
        side: str,
        *,
        counted: bool = False,
        keep: Predicate = None,
        others: bool = False,
    ) -> DataFrame:
        """Return one side's contacts matching the scope and ``keep``, with object attributes and a ``selected`` flag.

        ``others`` also includes unselected contacts, for the total internet audience. Rows are
        deduplicated only if ``counted`` is set, since reach does not need that shuffle.
        """
        object_lookup = build_object_lookup(self.catalog, side)
        columns = [
            "contact_id",
            *PERSON_DAY_KEYS,
            "ts",
            "seconds",
            "object_id",
            *CONTACT_ATTRIBUTES[side],
        ]
        df = raw_contacts = self._contacts.where(F.col("side") == side).select(*columns)
        enriched = join_object_attributes(df, object_lookup, raw_contacts)
        predicate = all_of(
            "object_name IS NOT NULL",
            self.scope.media if side == "media" else self.scope.ads,
            keep,
        )
        filtered = checked_where(enriched, predicate)
        if not others:
            df, enriched = filtered.select(*columns), filtered
        if counted:
            enriched = join_object_attributes(
                df.dropDuplicates(["contact_id", "resp_id"]),
                object_lookup,
                raw_contacts,
            )
        return enriched.withColumn(
            "selected", holds(predicate) if others else F.lit(True)
        )

    def partitioned(self, visits: DataFrame, *keys: str) -> DataFrame:
        """Partition ``visits`` by person or person-day."""
        return self._workload.partitioned(visits, *keys)

    def flooded_days(self) -> Column:
        """Return a predicate matching skewed person-days, which should be pre-aggregated before :meth:`partitioned`."""
        return self._workload.crowded(self._contacts, *PERSON_DAY_KEYS)

    def visits(
        self,
        side: str,
        by: Sequence[str | Column],
        *,
        counted: bool = False,
        keep: Predicate = None,
    ) -> DataFrame:
        """Aggregate the selected contacts to one row per person, day and ``by``."""
        return aggregate_daily_visits(
            self.contacts(side, counted=counted, keep=keep), by
        )


def aggregate_daily_visits(
    contacts: DataFrame, by: Sequence[str | Column], *aggregates: Column
) -> DataFrame:
    """Count ``contacts`` and sum ``seconds`` per person, day and ``by``.

    Partial aggregation reduces bot traffic before the shuffle.
    """
    return contacts.groupBy(*PERSON_DAY_KEYS, *by).agg(
        F.count("*").alias("contacts"),
        F.sum("seconds").alias("seconds"),
        F.lit(1).alias("days"),
        *aggregates,
    )


def roll_up_visits(
    visits: DataFrame, by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Roll up finer-grained visits to one row per person, day and ``by``."""
    return visits.groupBy(*PERSON_DAY_KEYS, *by).agg(
        F.sum("contacts").alias("contacts"),
        F.sum("seconds").alias("seconds"),
        F.lit(1).alias("days"),
        *aggregates,
    )


def visit_aggregates() -> dict[str, Column]:
    """Return the aggregate expressions that sum daily visits over a period."""
    return {name: F.sum(name) for name in ("contacts", "seconds", "days")}
