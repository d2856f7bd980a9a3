"""Streaming ingestion of survey deliveries into the survey tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.registry import job
from panelwright.sources.storage import resolve_job_folder
from panelwright.sources.survey_store import SurveyStore
from panelwright.streaming.feed import StreamSource
from panelwright.streaming.folding import run_periodic_maintenance


@job
def survey_delivery_stream(
    spark: SparkSession,
    data_dir: str,
    *,
    source: str | None = None,
    target: str | None = None,
    batches: int = 2
) -> DataFrame:
    """Load each project's latest delivery into the survey tables in ``target`` and return their row counts.

    The store skips any delivery that is not newer than the stored one, so loads are idempotent and order-independent.
    """
    folder = resolve_job_folder(spark, target, "survey-tables")
    store = SurveyStore(folder)

    def load_batch(deliveries: DataFrame, batch_id: int) -> None:
        store.load(deliveries)
        for table in store.tables.values():
            run_periodic_maintenance(table, batch_id)

    stream = StreamSource(
        "delivery_file", "delivered_at", ["file_id", "file_name", "payload"]
    )
    stream.run(
        folder,
        lambda deliveries: deliveries,
        load_batch,
        data_dir=data_dir,
        source=source,
        batches=batches,
    )
    project_keys = ["table_name", "project_id"]
    row_counts = (
        store.rows().groupBy(*project_keys).agg(F.count("*").alias("row_count"))
    )
    return (
        store.deliveries()
        .join(row_counts, project_keys)
        .select(*project_keys, "file_id", "row_count")
    )
