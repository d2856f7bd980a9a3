"""Two ``foreachBatch`` strategies, merge and recompute, for exactly-once writes to a stored table.

Neither uses Spark's state store. State from earlier batches is kept in a date-partitioned journal, and each
batch lists and reads only the dates it affects, in both the journal and the table.
"""

import operator
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.operators.bounds import broadcast_if_small, collect_bounded
from panelwright.operators.panel import MAX_DATES
from panelwright.sources.part_table import PartTable
from panelwright.sources.storage import StoragePath, checkpoint, run_concurrently

BATCHES_PER_VACUUM = 20

Transform = Callable[[DataFrame], DataFrame]
BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Journal:
    """An append-only log of ``columns``, partitioned by ``research_date``. A replayed batch may append duplicates."""

    folder: StoragePath
    columns: str

    def append(self, df: DataFrame, batch_id: int) -> None:
        entries = df.withColumn("batch_id", F.lit(batch_id)).to(self._read([]).schema)
        entries.hint("rebalance", "research_date").write.parquet(
            str(self.folder), "append", "research_date"
        )

    def before(self, batch_id: int, days: list[date]) -> DataFrame:
        """Return the rows that earlier batches wrote for ``days``. Those batches completed before this one started."""
        folders = [self.folder / f"research_date={day}" for day in days]
        entries = self._read([str(folder) for folder in folders if folder.exists()])
        return entries.where(F.col("batch_id") < batch_id).drop("batch_id")

    def _read(self, folders: list[str]) -> DataFrame:
        reader = self.folder.spark.read.schema(
            f"{self.columns}, batch_id bigint, research_date date"
        )
        return (
            reader.option("basePath", str(self.folder)) if folders else reader
        ).parquet(*folders)


def make_merge_handler(
    table: PartTable, seen_journal: Journal, reduce: Transform, merge: Transform
) -> BatchHandler:
    """Build a batch handler for additive metrics that deduplicates contacts against ``seen_journal``.

    Duplicates of a contact share its date, so ids are only compared within the batch's dates. ``reduce``
    pre-aggregates the new contacts, and ``merge`` combines them with the stored rows of the affected partitions.
    The batch id is committed with the rows, so a batch replayed after a restart is not applied twice.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        contacts = checkpoint(batch_df.distinct())
        partitions, days = _get_affected_partitions(contacts, table)

        def merge_new_rows() -> None:
            if table.facts.get("batch_id", -1) < batch_id:
                new_df = reduce(
                    contacts.join(
                        seen_journal.before(batch_id, days), "contact_id", "left_anti"
                    )
                )
                existing_df = table.read(F.col(table.key[0]).isin(days)).join(
                    partitions, table.key, "left_semi"
                )
                table.replace(
                    merge(existing_df.unionByName(new_df.select(*existing_df.columns))),
                    batch_id=batch_id,
                )

        if days:
            run_concurrently(
                table.root.spark,
                operator.call,
                [merge_new_rows, lambda: seen_journal.append(contacts, batch_id)],
            )
        run_periodic_maintenance(table, batch_id)

    return process_batch


def make_recompute_handler(
    table: PartTable,
    journal: Journal,
    reduce: Transform,
    recompute: Callable[[DataFrame, list[date]], DataFrame],
) -> BatchHandler:
    """Build a batch handler for non-additive metrics, where new rows may overlap existing ones.

    ``recompute`` rebuilds the affected partitions from the reduced batch and the ``journal``. Duplicate rows
    must not change its result, so that reprocessing a batch is idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = checkpoint(reduce(batch_df))
        partitions, days = _get_affected_partitions(new_df, table)
        if days:
            history_df = (
                journal.before(batch_id, days)
                .join(partitions, table.key, "left_semi")
                .unionByName(new_df)
            )
            writes = [
                lambda: journal.append(new_df, batch_id),
                lambda: table.replace(recompute(history_df, days)),
            ]
            run_concurrently(table.root.spark, operator.call, writes)
        run_periodic_maintenance(table, batch_id)

    return process_batch


def run_periodic_maintenance(table: PartTable, batch_id: int) -> None:
    if (batch_id + 1) % BATCHES_PER_VACUUM == 0:
        table.compact()
        table.vacuum()


def _get_affected_partitions(
    df: DataFrame, table: PartTable
) -> tuple[DataFrame, list[date]]:
    """Return the distinct partition keys in a batch and their dates. The date is the first key column."""
    partitions = df.select(*table.key).distinct()
    counts_by_day = dict(
        collect_bounded(
            partitions.groupBy(table.key[0]).count(), MAX_DATES, "dates in one batch"
        )
    )
    return broadcast_if_small(partitions, sum(counts_by_day.values())), sorted(
        counts_by_day
    )
