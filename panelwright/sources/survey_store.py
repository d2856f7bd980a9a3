"""Stored survey tables, updated incrementally per project from delivered archives."""

import logging
from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.errors import DataError, require_known
from panelwright.functions.labels import to_map_column
from panelwright.functions.predicates import Predicate, all_of, among, condition
from panelwright.operators.ordering import first_row_per_key
from panelwright.operators.reshape import union_with_labels
from panelwright.operators.survey import RESPONDENT_KEYS, Survey
from panelwright.sources.archives import (
    DELIVERY_METADATA_SCHEMA,
    DELIVERY_ORDER,
    list_members,
    order_by_latest_delivery,
    read_members,
)
from panelwright.sources.part_table import PartTable
from panelwright.sources.schemas import ANSWER_COLUMNS, TABLE_SCHEMAS
from panelwright.sources.storage import StoragePath, checkpoint, run_concurrently

log = logging.getLogger(__name__)

SURVEY_TABLES = {
    "answer": ANSWER_COLUMNS,
    "boost_answer": ANSWER_COLUMNS,
    "weight": TABLE_SCHEMAS["survey_weight"],
}

# Maps archive folders to their target tables.
FOLDER_TABLES = {
    "data/answer": "answer",
    "data/profile/answer": "answer",
    "data/profile/boost/answer": "boost_answer",
    "data/weight": "weight",
    "data/profile/weight": "weight",
}
PROJECT_MEMBER_PATTERN = (
    rf"^(?:\./)?({'|'.join(FOLDER_TABLES)})/project_id=(-?[0-9]+)\.csv\.gz$"
)
PROJECT_KEYS = ["table_name", "project_id"]

# A load is partitioned by project if it has at most this many projects, or they average at least this many rows.
SHARED_FILES_PROJECT_THRESHOLD = 100
ROWS_PER_FOLDER = 100_000

_METADATA_SCHEMA = f"{DELIVERY_METADATA_SCHEMA}, written_rows bigint"
_LOG_SCHEMA = (
    f"project_id bigint, {_METADATA_SCHEMA}, source_rows bigint, before_count bigint"
)


def list_project_members(deliveries: DataFrame) -> DataFrame:
    """List every delivered project file with its ``table_name``, ``project_id`` and number of ``records``."""
    members = list_members(deliveries, "tar.gz", PROJECT_MEMBER_PATTERN).withColumns(
        {
            "table_name": F.try_element_at(
                to_map_column(FOLDER_TABLES),
                F.regexp_extract("member", PROJECT_MEMBER_PATTERN, 1),
            ),
            "project_id": F.regexp_extract(
                "member", PROJECT_MEMBER_PATTERN, 2
            ).try_cast("bigint"),
        }
    )
    member_cols = ("member", "location", "records")
    return members.dropna(subset="project_id").select(
        "table_name", "project_id", *DELIVERY_ORDER, *member_cols
    )


def get_latest_members(
    deliveries: DataFrame, project_ids: Sequence[int] = ()
) -> DataFrame:
    """Return the latest non-empty delivered file for each table and project."""
    candidates = list_project_members(deliveries).where(
        all_of("records > 0", among("project_id", project_ids))
    )
    return first_row_per_key(candidates, order_by_latest_delivery(), PROJECT_KEYS)


class SurveyStore:
    """Survey tables partitioned by project, so that reports can prune and purges leave other projects untouched.

    Many small projects loaded together share files instead, since writing, listing and opening a partition for
    each would cost far more than processing its rows. Purging one of them rewrites the others from the same load.
    """

    def __init__(self, folder: StoragePath) -> None:
        self._spark = folder.spark
        self.tables = {
            name: PartTable(
                folder / name, schema, ["project_id"], "project_id", _METADATA_SCHEMA
            )
            for name, schema in SURVEY_TABLES.items()
        }

    def load(self, deliveries: DataFrame, project_ids: Sequence[int] = ()) -> None:
        """Update each project to its latest non-empty delivery.

        The result is the same as applying the deliveries sequentially. Deliveries no newer than the stored
        one are skipped, so loading is idempotent and unaffected by out-of-order or duplicate deliveries.
        """
        latest_members = get_latest_members(deliveries, project_ids)
        self._write(
            deliveries,
            latest_members,
            "stored IS NULL OR (delivered_at, file_id) > stored",
        )

    def reload(self, deliveries: DataFrame, members: DataFrame) -> None:
        """Overwrite projects with ``members`` from :func:`get_latest_members`, regardless of the stored version."""
        self._write(deliveries, members, None)

    def audit(self, members: DataFrame) -> DataFrame:
        """Reconcile the rows on disk with ``members`` from :func:`get_latest_members` and log discrepancies.

        A project is ``stale`` if it came from another archive or from none, and a ``mismatch`` if row counts differ.
        """
        stored_cols = [
            "file_id AS loaded_file_id",
            "load",
            "written_rows",
            "stored_rows",
        ]
        stored_df = self.stored_counts().selectExpr(*PROJECT_KEYS, *stored_cols)
        flags = {
            "stale": F.expr("NOT file_id <=> loaded_file_id"),
            "mismatch": F.expr("stored_rows != records"),
        }
        audit_df = checkpoint(
            members.join(stored_df, PROJECT_KEYS, "left")
            .fillna(0, "stored_rows")
            .withColumns(flags)
        )
        mismatched_df = audit_df.withColumn(
            "due", F.expr("if(stale, written_rows, records)")
        ).where("stored_rows != due")
        for row in (
            mismatched_df.select(*PROJECT_KEYS, "due", "stored_rows")
            .coalesce(1)
            .toLocalIterator()
        ):
            log.warning(
                "table %s, project %d: its archive had %d rows but the store holds %d",
                *row,
            )
        if n_stale := audit_df.where("stale").count():
            log.warning(
                "%d project files are missing from the store or outdated", n_stale
            )
        return audit_df

    def retire_damaged(self, audit_df: DataFrame) -> None:
        """Move projects out of shared folders with missing rows, since a corrupt file there would fail every report."""
        damaged_df = audit_df.where("stored_rows < written_rows")
        for (name,) in damaged_df.select("table_name").distinct().collect():
            self.tables[name].repack(
                damaged_df.where(F.col("table_name") == name), ignoreCorruptFiles=True
            )

    def stored_counts(self) -> DataFrame:
        """Return every stored project with its delivery metadata and ``stored_rows``, counted from the data files."""
        count_dfs = run_concurrently(
            self._spark, PartTable.counted_parts, self.tables.values()
        )
        return union_with_labels("table_name", dict(zip(self.tables, count_dfs)))

    def load_log(self) -> DataFrame:
        """Return one row per project load, with its source archive and the source, previous and written row counts.

        ``load_no`` orders the loads within a table. Uncommitted loads are excluded.
        """
        entries = union_with_labels(
            "table_name",
            {name: self._log_of(table) for name, table in self.tables.items()},
        )
        return entries.selectExpr(
            *PROJECT_KEYS,
            "load_no",
            "file_id",
            "delivered_at",
            "source_rows",
            "before_count",
            "written_rows",
            "written_rows - before_count AS net_change",
            "written_rows != source_rows AS mismatch",
        )

    def exists(self) -> bool:
        return any(PartTable.exists_in(table.root) for table in self.tables.values())

    def fill(self, survey: Survey) -> None:
        """Populate the tables from an existing survey's answers and weights."""
        source_dfs = {
            "answer": survey.answers.where("NOT is_boost"),
            "boost_answer": survey.answers.where("is_boost"),
            "weight": survey.weights,
        }

        def populate_table(name: str) -> None:
            table = self.tables[name]
            counts = (
                source_dfs[name]
                .agg(F.count_distinct("project_id"), F.count("*"))
                .first()
            )
            load = table.write_load(
                source_dfs[name].hint("rebalance", "project_id"),
                packed=_should_share_files(*counts),
            )
            table.commit_load(load, _count_written_rows(table.rows_in(load)))

        run_concurrently(self._spark, populate_table, self.tables)

    def purge(self, projects: DataFrame, tables: Sequence[str] = ()) -> None:
        """Delete each listed ``project_id`` from the given tables (default: all) and from storage.

        A run only deletes folders that it wrote itself. If folders from earlier runs still contain the projects'
        rows, the rows are logically deleted, but the purge raises ``DataError`` listing those folders.
        """
        require_known("table", tables, self.tables)
        if projects.isEmpty():
            return

        def purge_table(name: str) -> list[str]:
            table = self.tables[name]
            table.delete(projects)
            return table.folders_holding(projects) if table.vacuum() else []

        remaining_folders = run_concurrently(
            self._spark, purge_table, set(tables or self.tables)
        )
        if folders := sorted(
            folder for table_folders in remaining_folders for folder in table_folders
        ):
            raise DataError(
                "the projects are no longer in the tables, but their rows are still on disk in folders of earlier "
                f"runs; remove these to finish the purge: {', '.join(folders)}"
            )

    def rows(self) -> DataFrame:
        """Return the union of all three tables, labeled by ``table_name``."""
        return union_with_labels("table_name", self._read())

    def deliveries(self) -> DataFrame:
        """Return the source delivery of each stored project."""
        return union_with_labels(
            "table_name",
            {name: table.parts().drop("load") for name, table in self.tables.items()},
        )

    def survey(self, dictionary: DataFrame) -> Survey:
        """Return the stored tables as input for survey reports, keeping the maximum weight per respondent."""
        main_answers, boost_answers, weights = map(
            self._read().get, ("answer", "boost_answer", "weight")
        )
        weights = (
            weights.groupBy(*RESPONDENT_KEYS)
            .agg(F.max("weight").alias("weight"))
            .dropna()
        )
        return Survey(
            union_with_labels("is_boost", {False: main_answers, True: boost_answers}),
            weights,
            dictionary,
        )

    def _read(self) -> dict[str, DataFrame]:
        return dict(
            zip(
                self.tables,
                run_concurrently(self._spark, PartTable.read, self.tables.values()),
            )
        )

    def _write(
        self, deliveries: DataFrame, members: DataFrame, should_load: Predicate
    ) -> None:
        stored_df = self.deliveries().selectExpr(
            *PROJECT_KEYS,
            "(delivered_at, file_id) AS stored",
            "written_rows AS held_rows",
        )
        pending_df = members.join(stored_df, PROJECT_KEYS, "left").where(
            condition(should_load)
        )
        pending_df = checkpoint(
            pending_df.withColumn(
                "before_count", F.expr("nvl2(stored, held_rows, 0)")
            ).drop("written_rows")
        )
        totals = (
            pending_df.groupBy("table_name")
            .agg(F.count("*"), F.sum("records"), _row_count_checksum(F.col("records")))
            .collect()
        )
        run_concurrently(
            self._spark,
            lambda row: self._write_table(deliveries, pending_df, *row),
            totals,
        )

    def _write_table(
        self,
        deliveries: DataFrame,
        pending_df: DataFrame,
        name: str,
        n_members: int,
        n_rows: int,
        expected_checksum: Decimal,
    ) -> None:
        """Write one table while observing a row count checksum. The output is reread only on a checksum mismatch."""
        table = self.tables[name]
        members = pending_df.where(F.col("table_name") == name)
        observation = Observation()
        # Each project's archive member is read by a single task, so the write needs no shuffle.
        columns = {
            column: column for column in table.schema.names if column != "project_id"
        }
        df = read_members(deliveries, members, ["project_id"], columns, n_members)
        observed_df = df.observe(
            observation, _row_count_checksum(F.lit(1)).alias("tally")
        )
        load = table.write_load(
            observed_df, packed=_should_share_files(n_members, n_rows)
        )
        if observation.get["tally"] == expected_checksum:
            entries = members.withColumn("written_rows", F.col("records"))
        else:
            entries = members.join(
                _count_written_rows(table.rows_in(load)), "project_id", "left"
            ).fillna(0, "written_rows")
            mismatched_df = entries.where("written_rows != records").select(
                "project_id", "records", "written_rows"
            )
            for row in mismatched_df.toLocalIterator():
                log.warning(
                    "table %s, project %d: %d rows were delivered but %d were stored",
                    name,
                    *row,
                )
        entries = entries.withColumnRenamed("records", "source_rows").to(
            StructType.fromDDL(_LOG_SCHEMA)
        )
        entries.write.parquet(str(table.root / "log" / load.name))
        table.commit_load(load, entries)

    def _log_of(self, table: PartTable) -> DataFrame:
        if not (PartTable.exists_in(table.root) and (table.root / "log").exists()):
            return self._spark.createDataFrame([], f"{_LOG_SCHEMA}, load_no bigint")
        entries = self._spark.read.schema(f"{_LOG_SCHEMA}, load string").parquet(
            str(table.root / "log")
        )
        commits = self._spark.read.json(
            str(table.root / "commits" / "*.json"), "number bigint, load string"
        )
        loads = commits.groupBy(F.substring_index("load", "=", -1).alias("load")).agg(
            F.min("number").alias("load_no")
        )
        return entries.join(loads, "load")


def _should_share_files(n_projects: int, n_rows: int) -> bool:
    return n_projects > max(SHARED_FILES_PROJECT_THRESHOLD, n_rows / ROWS_PER_FOLDER)


def _row_count_checksum(row_count: Column) -> Column:
    """Return an aggregate expression that sums each project's row count multiplied by a hash of its ID.

    Observations only support global aggregates. This checksum changes when any project's row count does, even if
    the total stays the same.
    """
    project_hash = F.xxhash64(F.col("project_id").cast("bigint")).bitwiseOR(1)
    return F.sum(project_hash.cast("decimal(20, 0)") * row_count.cast("decimal(14, 0)"))


def _count_written_rows(stored_df: DataFrame) -> DataFrame:
    return stored_df.groupBy("project_id").agg(F.count("*").alias("written_rows"))
