"""The broadcast log: a hierarchy of programmes, breaks and ad spots."""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.clock import seconds_to_hhmmss
from panelwright.functions.dates import CALENDAR_FIELDS, calendar_field
from panelwright.functions.predicates import Predicate
from panelwright.operators.filters import checked_where
from panelwright.operators.tv.intervals import length
from panelwright.operators.tv.viewing import CHANNEL_ATTRIBUTES, Television

SLOT_FIELDS = ("research_date", "channel_id", "start_s", "end_s")
COMMON_ATTRIBUTES = (
    "airing_id",
    "channel_id",
    "start_s",
    "end_s",
    "start_hhmmss",
    "duration_s",
)
PRODUCT_ATTRIBUTES = ("advertiser", "brand", "model", "category")
COST_COLUMNS = ("cost_min_rub", "cost_min_usd", "cost_grp_rub", "cost_grp_usd")
ATTRIBUTES_BY_KIND = {
    "program": ("program_id", "title", "genre"),
    "break": ("break_content", "distribution", "pricing"),
    "spot": ("issue_status", "duration_rule", "expected_s"),
}
PARENT_KINDS = {"program": (), "break": ("program",), "spot": ("break", "program")}

# Reference spot duration for standardised ratings, in seconds.
STANDARD_SPOT_SECONDS = 20

REAL_SPOTS = "issue_status = 'R'"
NETWORK_OR_ORBITAL = "distribution IN ('N', 'O')"
FIVE_MINUTES_OR_MORE = "duration_s >= 300"


@dataclass(frozen=True)
class AiringFilter:
    """Filters for each level of the log. An airing must pass its own level's filter and those of its parents."""

    programs: Predicate = None
    breaks: Predicate = None
    spots: Predicate = None
    products: Predicate = None

    def on(self, kind: str) -> Predicate:
        return {"program": self.programs, "break": self.breaks, "spot": self.spots}[
            kind
        ]


def get_airing_attributes(kind: str) -> list[str]:
    """Return the non-date attributes that airings of this kind can be grouped by."""
    require_known("kind of airing", [kind], PARENT_KINDS)
    level_attributes = [
        name
        for level in (kind, *PARENT_KINDS[kind])
        for name in ATTRIBUTES_BY_KIND[level]
    ]
    return [
        *COMMON_ATTRIBUTES,
        *CHANNEL_ATTRIBUTES,
        *level_attributes,
        *(PRODUCT_ATTRIBUTES if kind == "spot" else ()),
    ]


class AiringLog:
    """Airings filtered to the dates and channels of a TV study."""

    def __init__(self, airings: DataFrame, tv: Television) -> None:
        self.tv = tv
        self.airings = tv.selected(tv.in_market(airings.where(tv.on_selected_days())))

    def select(
        self,
        kind: str,
        filters: AiringFilter = AiringFilter(),
        extra_cols: Collection[str] = (),
    ) -> DataFrame:
        """Return airings of one kind with their own attributes, their ``slot`` and any ``extra_cols``.

        Extra columns may be channel, date, product or parent attributes, or a parent's ``break_slot``
        or ``program_slot``. If product attributes are requested, each spot gets one row per distinct
        combination of their values, and spots without products are dropped.
        """
        levels = (kind, *PARENT_KINDS[kind])
        invalid_levels = [
            level
            for level in PARENT_KINDS
            if level not in levels and filters.on(level) is not None
        ]
        if invalid_levels or (kind != "spot" and filters.products is not None):
            raise RequestError(
                f"a {kind} can only be filtered by itself and by what it lies in"
            )

        airings = checked_where(self._of_kind(kind), filters.on(kind))
        for parent_kind in PARENT_KINDS[kind]:
            if filters.on(parent_kind) is not None or {
                *ATTRIBUTES_BY_KIND[parent_kind],
                f"{parent_kind}_slot",
            } & set(extra_cols):
                airings = self._with_parent(
                    airings, parent_kind, filters.on(parent_kind)
                )
        product_attributes = [name for name in PRODUCT_ATTRIBUTES if name in extra_cols]
        if product_attributes or filters.products is not None:
            airings = _explode_products(airings, product_attributes, filters.products)
        if {*CHANNEL_ATTRIBUTES, "buying_audience"} & set(extra_cols):
            airings = self.tv.described(airings)
        if "theme" in extra_cols:
            airings = airings.withColumn(
                "theme", F.explode_outer(F.array_distinct("themes"))
            )
        if "day_type" in extra_cols:
            day_types = self.tv.panel.periods(
                ["day"], ["research_date", "day_type"]
            ).details
            airings = airings.join(
                day_types.select("research_date", "day_type"), "research_date", "left"
            )
        return airings.withColumns(
            {
                name: calendar_field(name)
                for name in CALENDAR_FIELDS
                if name in extra_cols
            }
        )

    def _of_kind(self, kind: str) -> DataFrame:
        return self.airings.where(F.col("kind") == kind).select(
            "airing_id",
            *SLOT_FIELDS,
            seconds_to_hhmmss("start_s").alias("start_hhmmss"),
            length().alias("duration_s"),
            F.struct("airing_id", *SLOT_FIELDS).alias("slot"),
            *[f"{parent_kind}_airing_id" for parent_kind in PARENT_KINDS[kind]],
            *ATTRIBUTES_BY_KIND[kind],
            *((*COST_COLUMNS, "products") if kind == "spot" else ()),
        )

    def _with_parent(
        self, airings: DataFrame, parent_kind: str, predicate: Predicate
    ) -> DataFrame:
        """Join the parent's slot and attributes. A missing parent gets a zero-length slot (null ratings) at the airing's start."""
        slot_col = f"{parent_kind}_slot"
        join_key = f"{parent_kind}_airing_id"
        parents = checked_where(self._of_kind(parent_kind), predicate)
        # Replace null join keys with the airing's own id, which also matches no parent but avoids skew.
        joined_df = airings.withColumn(
            join_key, F.coalesce(join_key, "airing_id")
        ).join(
            parents.selectExpr(
                f"airing_id AS {join_key}",
                f"slot AS {slot_col}",
                *ATTRIBUTES_BY_KIND[parent_kind],
            ),
            join_key,
            "left" if predicate is None else "inner",
        )
        return joined_df.withColumn(
            slot_col,
            F.coalesce(slot_col, F.col("slot").withField("end_s", F.col("start_s"))),
        )


def _explode_products(
    spots: DataFrame, attributes: list[str], predicate: Predicate
) -> DataFrame:
    if predicate is None:
        values = F.transform(
            "products",
            lambda product: F.struct(
                *[product[name].alias(name) for name in attributes]
            ),
        )
        return spots.select("*", F.inline(F.array_distinct(values)))
    matched_df = checked_where(spots.select("*", F.inline("products")), predicate)
    return matched_df.select(*spots.columns, *attributes).distinct()


def distinct_product_values(attribute: str) -> Column:
    """Return the sorted distinct values of ``attribute`` across a spot's products."""
    values = F.array_compact(F.coalesce(F.col("products")[attribute], F.array()))
    return F.sort_array(F.array_distinct(values))


def standard_spot_factor(
    standard_seconds: int = STANDARD_SPOT_SECONDS, use_aired_duration: bool = False
) -> Column:
    """Return a spot's duration in standard spots. Rule A uses the catalogue duration, B the aired duration, and C zero."""
    catalogue_duration = (
        F.col("duration_s")
        if use_aired_duration
        else F.coalesce("expected_s", "duration_s")
    )
    rule = F.col("duration_rule")
    return (
        F.when(rule == "A", catalogue_duration)
        .when(rule == "B", F.col("duration_s"))
        .otherwise(0)
        / standard_seconds
    )
