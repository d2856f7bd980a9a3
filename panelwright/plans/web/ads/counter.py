"""Census-level counts of ad-tag hits."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from panelwright.functions.dates import DateFilter
from panelwright.operators.online.advertising import (
    AREA_TYPES,
    CounterRequest,
    counter_report,
)
from panelwright.plans.inputs import open_table
from panelwright.sources.reports import published

ALL_HITS_BY_MONTH = CounterRequest(
    DateFilter([(date.min, date.max)]),
    AREA_TYPES,
    (
        "research_month",
        "agency",
        "brand",
        "campaign",
        "tag_name",
        "partner",
        "country",
        "device",
    ),
)


@published
def counter_hits_report(
    spark: SparkSession, data_dir: str, *, request: CounterRequest = ALL_HITS_BY_MONTH
) -> DataFrame:
    """Count unweighted ad-tag hits. Rows are deduplicated, and late-arriving hits count on their event date."""
    tables = [
        open_table(spark, data_dir, name) for name in ("web_contact", "media_catalog")
    ]
    hits_df = counter_report(*tables, request)
    return hits_df.toDF(
        *[name.replace("research_", "hit_") for name in hits_df.columns]
    )
