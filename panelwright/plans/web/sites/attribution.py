"""Rule-based product attribution for contacts that the meter could not assign."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelwright.functions.dates import Day, DateFilter
from panelwright.operators.online.attribution import attribute_contacts
from panelwright.plans.inputs import open_table
from panelwright.sources.reports import publishable


@publishable
def web_rule_attribution(
    spark: SparkSession, data_dir: str, *, dates: Sequence[Sequence[Day]] = ()
) -> DataFrame:
    """Map raw URLs and app codes to media products using the collection rules in effect on the contact date.

    ``dates`` restricts processing to the given inclusive ``(start, end)`` date ranges.
    """
    contacts_df = open_table(spark, data_dir, "web_contact").where(
        DateFilter(dates).cover("ts", "TIMESTAMP_NTZ")
    )
    unassigned_df = contacts_df.where("side = 'media' AND object_id IS NULL")
    return attribute_contacts(
        unassigned_df, open_table(spark, data_dir, "media_catalog")
    )
