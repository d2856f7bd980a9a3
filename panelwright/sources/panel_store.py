"""Panel, TV viewing and web contact tables, bucketed and sorted by respondent.

Every weighted report groups facts by respondent and joins them to the panel. With identical bucketing, the tables
are shuffled once at write time instead of in every query. Rows that would skew a bucket are stored in separate
partitions: those with a null ``resp_id``, and those with a hot key such as a bot or a faulty meter.
"""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelwright.errors import DataError, RequestError
from panelwright.functions.predicates import is_in_ids
from panelwright.operators.panel import PERSON_DAY_KEYS
from panelwright.operators.reshape import union_by_name
from panelwright.sources.schemas import TABLE_SCHEMAS
from panelwright.sources.storage import StoragePath

# Maps each stored table to its date or timestamp column.
PANEL_TABLES = {
    "panel_day": "research_date",
    "tv_viewing": "research_date",
    "web_contact": "ts",
}
SKEW_ROW_THRESHOLD = 5_000_000
MAX_SKEWED_KEYS = 10_000

_LAYOUT_FILE = "panel_store.json"


class PanelStore:
    """Store of bucketed panel tables. Concurrent writers are not supported.

    Each ``<table>.parquet`` has the partitions ``placed=by_person`` (bucketed), ``placed=anonymous`` (null keys)
    and ``placed=crowded`` (skewed keys). ``lookups`` is the data folder with the other tables, such as the catalog.
    """

    def __init__(self, folder: StoragePath) -> None:
        layout = json.loads((folder / _LAYOUT_FILE).read_text())
        self.folder = folder
        self.buckets = layout["buckets"]
        self.lookups = layout["lookups"]

    @staticmethod
    def exists_in(folder: StoragePath) -> bool:
        return (folder / _LAYOUT_FILE).exists()

    @classmethod
    def create(
        cls, folder: StoragePath, num_buckets: int, lookups: str
    ) -> "PanelStore":
        if num_buckets < 1:
            raise RequestError("a store needs at least one bucket")
        if any((folder / f"{name}.parquet").exists() for name in PANEL_TABLES):
            raise RequestError(f"{folder} already holds tables that are no panel store")
        (folder / _LAYOUT_FILE).write_text(
            json.dumps({"buckets": num_buckets, "lookups": lookups})
        )
        return cls(folder)

    def add(self, name: str, df: DataFrame) -> None:
        """Deduplicate ``df`` and append the rows not yet stored. Idempotent, so safe to retry after any failure.

        Only stored rows within the input's date range are compared. A panel row that conflicts with the stored row
        for the same person-day raises ``DataError``, because reports would double-count that respondent.
        """
        time_col = F.col(PANEL_TABLES[name])
        parts = self.parts(name)
        df = df.select(*parts["by_person"].columns)
        min_time, max_time = df.agg(
            F.min(time_col).cast("string"), F.max(time_col).cast("string")
        ).first()
        stored = union_by_name(parts.values()).where(
            time_col.between(min_time, max_time) | time_col.isNull()
        )
        is_first_load = not stored.inputFiles()
        new_rows = df.distinct() if is_first_load else df.subtract(stored)
        if (
            name == "panel_day"
            and not is_first_load
            and (
                conflict := new_rows.join(stored, PERSON_DAY_KEYS, "left_semi").first()
            )
        ):
            raise DataError(
                f"the store has another panel row for person {conflict.resp_id} on {conflict.research_date}"
            )

        is_skewed = is_in_ids("resp_id", _find_skewed_respondents(df))
        is_unbucketed = F.col("resp_id").isNull() | is_skewed
        bucket = F.pmod(F.hash("resp_id"), F.lit(self.buckets))
        with self._declared(name) as table:
            rebalanced = (
                new_rows.where(~is_unbucketed)
                .withColumn("bucket", bucket)
                .hint("rebalance", "bucket")
            )
            rebalanced.drop("bucket").write.insertInto(table)
        unbucketed = new_rows.where(is_unbucketed).withColumn(
            "placed", F.when(is_skewed, "crowded").otherwise("anonymous")
        )
        unbucketed.write.parquet(
            str(self.folder / f"{name}.parquet"), "append", "placed"
        )

    def table(self, name: str) -> DataFrame:
        """Return all rows. Plans that require a ``resp_id`` can use the bucketing, unless there are skewed keys."""
        return union_by_name(self.parts(name).values())

    def parts(self, name: str) -> dict[str, DataFrame]:
        """Return one DataFrame per partition: ``by_person``, plus ``anonymous`` and ``crowded`` if they exist."""
        spark = self.folder.spark
        with self._declared(name) as table:
            parts = {"by_person": spark.table(table)}
        for partition in ("anonymous", "crowded"):
            if (folder := self._folder_of(name, partition)).exists():
                df = spark.read.schema(TABLE_SCHEMAS[name]).parquet(str(folder))
                # A null literal lets the optimizer prune this partition from any plan that requires a resp_id.
                parts[partition] = (
                    df.withColumn("resp_id", F.lit(None))
                    if partition == "anonymous"
                    else df
                )
        return parts

    def home_of(self, name: str) -> str:
        """Return a table's data folder. A table in the store's own folder takes precedence over ``lookups``."""
        return (
            str(self.folder)
            if (self.folder / f"{name}.parquet").exists()
            else self.lookups
        )

    def is_all_by_person(self, name: str) -> bool:
        return not self._folder_of(name, "crowded").exists()

    def _folder_of(self, name: str, partition: str) -> StoragePath:
        return self.folder / f"{name}.parquet" / f"placed={partition}"

    @contextmanager
    def _declared(self, name: str) -> Iterator[str]:
        """Temporarily register the table, because Spark only reads bucketing metadata from a catalog.

        The table is external, so dropping it leaves the files in place.
        """
        spark = self.folder.spark
        table = f"panelwright_{uuid.uuid4().hex}"
        spark.sql(
            f"CREATE TABLE {table} ({TABLE_SCHEMAS[name]}) USING parquet CLUSTERED BY (resp_id) "
            f"SORTED BY (resp_id, {PANEL_TABLES[name]}) INTO {self.buckets:d} BUCKETS LOCATION {{folder}}",
            folder=self._folder_of(name, "by_person").qualified(),
        )
        try:
            yield table
        finally:
            spark.sql(f"DROP TABLE {table}")


def _find_skewed_respondents(df: DataFrame) -> list[int]:
    """Return the IDs of the top respondents whose distinct row count exceeds ``SKEW_ROW_THRESHOLD``.

    The result only affects which partition rows are written to.
    """

    def find_ids_above_threshold(input_df: DataFrame) -> list[int]:
        counts = (
            input_df.dropna(subset="resp_id")
            .groupBy("resp_id")
            .count()
            .where(F.col("count") > SKEW_ROW_THRESHOLD)
        )
        return [
            row.resp_id
            for row in counts.orderBy(F.desc("count"), "resp_id").take(MAX_SKEWED_KEYS)
        ]

    candidate_ids = find_ids_above_threshold(df)
    return candidate_ids and find_ids_above_threshold(
        df.where(is_in_ids("resp_id", candidate_ids)).distinct()
    )
