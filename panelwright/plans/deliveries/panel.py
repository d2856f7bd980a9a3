"""Load panel, viewing and contact data into the panel store and report rows with no matching weight."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.errors import RequestError, require_known
from panelwright.functions.numbers import zero_if_null, percent, sum_where, to_thousands
from panelwright.operators.bounds import prevent_broadcast
from panelwright.operators.panel import PERSON_DAY_KEYS
from panelwright.operators.reshape import union_by_name, union_with_labels
from panelwright.sources.panel_store import PANEL_TABLES, PanelStore
from panelwright.sources.ranged import list_data_files
from panelwright.sources.reports import Report, published
from panelwright.sources.schemas import TABLE_SCHEMAS
from panelwright.sources.storage import (
    StoragePath,
    resolve_job_folder,
    run_concurrently,
)

BUCKET_BYTES = 256 * 1024 * 1024
# Spark's default for spark.sql.sources.bucketing.maxBuckets.
MAX_BUCKETS = 100_000


@published
def panel_store_load(
    spark: SparkSession,
    data_dir: str,
    *,
    target: str | None = None,
    tables: Mapping[str, str] | None = None,
    buckets: int | None = None,
) -> Report:
    """Load panel, viewing and contact data into the store in ``target`` and report daily counts of unweighted rows.

    TV and web reports can then use ``target`` as their data folder. The load is idempotent.
    ``tables`` overrides the Parquet locations of ``panel_day``, ``tv_viewing`` and ``web_contact``. The first load
    fixes the number of ``buckets``, by default one per 256 MiB of its largest table and at least one per core.
    """
    require_known("table", tables or {}, PANEL_TABLES)
    source_paths = {name: f"{data_dir}/{name}.parquet" for name in PANEL_TABLES} | dict(
        tables or {}
    )
    source_dfs = {
        name: spark.read.schema(TABLE_SCHEMAS[name]).parquet(path)
        for name, path in source_paths.items()
    }
    folder = resolve_job_folder(spark, target, "panel-store")
    if PanelStore.exists_in(folder):
        store = PanelStore(folder)
    else:
        num_buckets = (
            _estimate_bucket_count(spark, source_paths) if buckets is None else buckets
        )
        store = PanelStore.create(
            folder, num_buckets, StoragePath(spark, str(data_dir)).qualified()
        )
    if buckets not in (None, store.buckets):
        raise RequestError(
            f"the store has {store.buckets} buckets; load into a new target to change that"
        )

    run_concurrently(spark, lambda name: store.add(name, source_dfs[name]), source_dfs)
    daily_counts_df = union_with_labels(
        "dataset",
        {
            name: compute_daily_counts(store, name)
            for name in ("tv_viewing", "web_contact")
        },
    )
    return Report(
        daily_counts_df,
        lambda result_df: {"account": result_df.orderBy("dataset", "research_date")},
    )


def compute_daily_counts(store: PanelStore, table_name: str) -> DataFrame:
    """Count a stored fact table's anonymous, weighted and unweighted rows and its active panelists per date."""
    date_col = F.col(PANEL_TABLES[table_name]).cast("date").alias("research_date")
    parts = {
        placement: df.select("resp_id", date_col)
        for placement, df in store.parts(table_name).items()
    }
    panel_df = store.table("panel_day").withColumn("rows", F.lit(0))
    for placement in sorted(parts.keys() - {"anonymous"}):
        joined_df = panel_df.join(
            prevent_broadcast(parts[placement].groupBy(*PERSON_DAY_KEYS).count()),
            PERSON_DAY_KEYS,
            "left",
        )
        panel_df = joined_df.withColumn(
            "rows", F.col("rows") + zero_if_null("count")
        ).drop("count")

    is_active = F.col("rows") > 0
    weighted_df = panel_df.groupBy("research_date").agg(
        F.sum("rows").alias("weighted_rows"),
        F.count_if(is_active).alias("sample_n"),
        sum_where(is_active, "weight").alias("active"),
        F.sum("weight").alias("population"),
    )
    count_aggs = F.count("*").alias("row_count"), F.count_if(
        F.col("resp_id").isNull()
    ).alias("anonymous_rows")
    daily_df = (
        union_by_name(parts.values())
        .groupBy("research_date")
        .agg(*count_aggs)
        .join(weighted_df, "research_date", "left")
    )
    return daily_df.fillna(0).select(
        "research_date",
        "row_count",
        "anonymous_rows",
        "weighted_rows",
        F.expr("row_count - anonymous_rows - weighted_rows AS unweighted_rows"),
        "sample_n",
        to_thousands("active").alias("active_000"),
        percent("active", "population").alias("active_per"),
    )


def _estimate_bucket_count(spark: SparkSession, source_paths: Mapping[str, str]) -> int:
    files_df = union_with_labels(
        "table_name",
        {name: list_data_files(spark, path) for name, path in source_paths.items()},
    )
    (max_table_bytes,) = (
        files_df.groupBy("table_name")
        .agg(F.sum("length").alias("size"))
        .agg(zero_if_null(F.max("size")))
        .first()
    )
    return min(
        max(max_table_bytes // BUCKET_BYTES, spark.sparkContext.defaultParallelism),
        MAX_BUCKETS,
    )
