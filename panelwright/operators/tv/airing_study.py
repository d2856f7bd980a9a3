"""Selection of a request's airings and the viewing that may overlap them."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.functions.predicates import all_of
from panelwright.operators.tv.airing_log import AiringLog, standard_spot_factor
from panelwright.operators.tv.airing_request import AiringRequest
from panelwright.operators.tv.exposure import Extent, contacts, exposures
from panelwright.operators.tv.frequency import AIRING_ORDER
from panelwright.operators.tv.viewing import is_in_buying_audience
from panelwright.sources.storage import staged


class AiringStudy:
    """Inputs for evaluating a request over one ``slot``: that of the airing, its break or its programme.

    ``attributes`` are the airing-level slices, ``contexts`` the session-level slices, ``splits`` all columns
    that segment the viewing, and ``keys`` the columns that identify a report row. ``needed`` holds the
    identifiers referenced by the requested formulas.
    """

    def __init__(
        self, log: AiringLog, request: AiringRequest, slot: str, needed: Collection[str]
    ) -> None:
        self.request = request
        self.cut = request.breakdown()
        self._needed = needed
        self.tv = log.tv.by_market() if self.cut.markets else log.tv
        self.panel = self.tv.panel
        self.attributes = [*self.cut.time, *self.cut.media]
        self.contexts = [*request.contexts, *self.cut.markets]
        self.splits = [*request.contexts, *self.cut.segments]
        id_cols = [] if request.grouped else ["airing_id"]
        self.keys = list(
            dict.fromkeys([*id_cols, *request.slices, *self.contexts, *self.cut.groups])
        )

        airings = log.select(
            request.kind, request.filters, {*self.attributes, *needed, slot}
        )
        airings = airings.withColumns(
            {"slot": F.col(slot), "slot_s": F.expr(f"{slot}.end_s - {slot}.start_s")}
        )
        if "factor" in needed:
            airings = airings.withColumn(
                "factor",
                standard_spot_factor(request.standard_length, request.real_length),
            )
        required_cols = {"slot", "channel_id", *AIRING_ORDER, *self.attributes, *needed}
        self.airings = airings.select(
            *[name for name in airings.columns if name in required_cols]
        )
        self.extent = Extent.of(self.airings)
        filtered_tv = self.extent.narrow(self.tv, "total_viewed" in needed)
        self.spans = filtered_tv.spans(contexts=request.contexts, by=self.cut.markets)
        self.slots = self.airings.select("slot.airing_id", "slot").distinct()
        self.exposure: DataFrame | None = None

    def viewing(self) -> DataFrame:
        """Return the viewing spans used for daily statistics, with that day's weight and attributes."""
        return self.at_home(self._weighted_spans())

    def at_home(self, df: DataFrame) -> DataFrame:
        """For city-level reports, keep only respondents who lived in the city on the row's date."""
        in_scope = F.col("city") == self.tv.scope.city if self.tv.scope.city else None
        return df.where(all_of(in_scope, "market = city" if self.cut.markets else None))

    def share_exposure(self) -> None:
        """Join viewing to airings once and stage it as ``exposure``, for reuse by daily and cumulative statistics."""
        viewing = self._weighted_spans()
        required_cols = self.cut.attributes_read | {
            "sales_weight",
            *self.contexts,
            *(["city"] if self.tv.scope.city else []),
        }
        group_cols = [
            name
            for name in viewing.columns
            if name in required_cols and name != "resp_id"
        ]
        self.exposure = staged(
            exposures(viewing, self.slots, group_cols).drop("slot_date", "longest")
        )

    def contacts(self, airing_cols: Sequence[str]) -> DataFrame:
        """Return one row per respondent, context and airing with a contact, including ``airing_cols``."""
        airings = self.airings.select(
            *dict.fromkeys(["airing_id", *airing_cols, "slot"])
        ).distinct()
        if self.exposure is None:
            return contacts(
                self.panel.present(self.spans), airings, self.contexts, airing_cols
            )
        slot_contacts = self.exposure.where("is_contact").selectExpr(
            "resp_id", *self.contexts, "airing_id AS slot_id"
        )
        return slot_contacts.join(
            airings.withColumn("slot_id", F.col("slot.airing_id")).drop("slot"),
            "slot_id",
        ).drop("slot_id")

    def _weighted_spans(self) -> DataFrame:
        viewing = self.panel.reporting().attach(self.spans)
        if "sales_viewed" not in self._needed:
            return viewing
        return self.tv.described(viewing).withColumn(
            "sales_weight", F.when(is_in_buying_audience(), F.col("weight"))
        )
