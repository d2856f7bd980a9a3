"""Load zipped search extracts into tables, or compute brand shares directly from the archives."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.functions.dates import Day, months_with_look_back
from panelwright.functions.numbers import to_thousands
from panelwright.operators.search import (
    LOOKBACK_MONTHS,
    SearchLog,
    SearchScope,
    compute_brand_shares,
)
from panelwright.plans.inputs import open_deliveries
from panelwright.registry import job
from panelwright.sources.reports import published
from panelwright.sources.search_archives import DICTIONARIES, SearchArchives
from panelwright.sources.search_store import SearchStore
from panelwright.sources.storage import resolve_job_folder, staged


@job
def search_archive_load(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: str | None = None,
    target: str | None = None,
    months: Sequence[Day] = (),
    look_back: int = LOOKBACK_MONTHS,
    with_dictionary: bool = False,
) -> DataFrame:
    """Load search and demographic extracts into monthly tables in ``target`` and summarise the stored data.

    Extracts are deduplicated, keeping the latest delivery of each. ``months`` limits the load to those
    months plus the lookback window that demographic reports need. ``with_dictionary`` also stores
    the latest dictionaries, so that search reports can run directly on ``target``.
    """
    archives = SearchArchives(
        open_deliveries(spark, data_dir, deliveries),
        months_with_look_back(months, look_back),
    )
    store = SearchStore(resolve_job_folder(spark, target, "search-tables"))
    store.load(archives)
    if with_dictionary:
        store.load_dictionary(archives)
    grouped_by_month = store.rows().groupBy("table_name", "search_month")
    return grouped_by_month.agg(
        F.count_distinct("extract").alias("extracts"),
        F.count("*").alias("row_count"),
        F.count_distinct("subject_id").alias("subjects"),
        F.sum("weight").alias("weight_sum"),
    )


@published
def search_archive_brand_share(
    spark: SparkSession,
    data_dir: str,
    *,
    deliveries: str | None = None,
    scope: SearchScope = SearchScope(),
) -> DataFrame:
    """Compute each brand's monthly category share from the raw archives and their latest dictionaries."""
    archives = SearchArchives(
        open_deliveries(spark, data_dir, deliveries),
        months_with_look_back(scope.months, 0),
    )
    member_counts = archives.count_members(required=["activity", *DICTIONARIES])
    searches_df = SearchLog(
        archives.read("activity", member_counts["activity"]),
        staged(archives.dictionary()),
    ).searches(scope)
    return scope.of_brands(compute_brand_shares(searches_df)).select(
        "search_month",
        "category",
        "brand",
        to_thousands("volume").alias("qcnt_000"),
        "share_per",
    )
