"""Stored survey dictionaries, each fully overwritten by its latest delivery."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.operators.bounds import collect_bounded
from panelwright.operators.reshape import union_by_name
from panelwright.sources.archives import DELIVERY_ORDER, list_members, read_members
from panelwright.sources.part_table import PartTable
from panelwright.sources.schemas import TABLE_SCHEMAS
from panelwright.sources.storage import (
    StoragePath,
    checkpoint,
    run_concurrently,
    staged,
)

log = logging.getLogger(__name__)

DICTIONARY_MEMBER_PATTERN = r"^(?:\./)?dictionary/([\w-]+)\.csv\.gz$"
# Dictionary columns with these suffixes are integers and all others are strings. Schema inference is not used.
INTEGER_SUFFIXES = ("_id", "_order")
MAX_DICTIONARIES = 1_000
SUMMARY_SCHEMA = "table_name string, loads bigint, skipped bigint, file_id bigint, row_count bigint, column_names array<string>"

# Maps each delivered dictionary to (entry kind, ID column, code column, text column).
NAMED_ENTRIES = {
    "property": ("property", "property_id", "property_sys_name", "property_text"),
    "property_option": (
        "option",
        "property_option_id",
        "property_option_sys_name",
        "property_option_text",
    ),
    "brand": ("brand", "brand_id", "sys_name", "brand_name"),
    "category": ("category", "category_id", "sys_name", "category_name"),
}


class DictionaryStore:
    def __init__(self, folder: StoragePath) -> None:
        self._folder = folder

    def refresh(self, deliveries: DataFrame) -> DataFrame:
        """Apply deliveries newer than each table's stored version and return a summary per table."""
        members = checkpoint(
            list_members(deliveries, "tar.gz", DICTIONARY_MEMBER_PATTERN)
            .where(F.col("member").rlike(DICTIONARY_MEMBER_PATTERN))
            .withColumn(
                "table_name", F.regexp_extract("member", DICTIONARY_MEMBER_PATTERN, 1)
            )
        )
        table_names = collect_bounded(
            members.select("table_name").distinct(), MAX_DICTIONARIES, "dictionaries"
        )
        spark = self._folder.spark
        summaries = run_concurrently(
            spark,
            lambda row: self._refresh_table(row.table_name, deliveries, members),
            table_names,
        )
        return spark.createDataFrame(summaries, SUMMARY_SCHEMA)

    def entries(self, projects: DataFrame) -> DataFrame:
        """Return the dictionaries in the ``survey_dict`` schema, taking each column's maximum for duplicate IDs.

        Deliveries have no project list, so each given ``project_id`` becomes an entry with no profile or category.
        """
        entry_dfs = [
            projects.selectExpr(
                "project_id AS entry_id",
                "'project' AS kind",
                "string(project_id) AS sys_name",
            )
        ]
        for name, (kind, id_col, code_col, text_col) in NAMED_ENTRIES.items():
            if PartTable.exists_in(self._folder / name):
                df = PartTable.open(self._folder / name).read()
                source_cols = {"sys_name": code_col, "entry_text": text_col}
                if kind == "option":
                    source_cols |= {
                        "parent_id": "property_id",
                        "sort_order": "property_option_order",
                    }
                agg_exprs = [
                    F.max(source).alias(column)
                    for column, source in source_cols.items()
                    if source in df.columns
                ]
                entry_dfs.append(
                    df.groupBy(F.col(id_col).alias("entry_id")).agg(
                        F.lit(kind).alias("kind"), *agg_exprs
                    )
                )
        if PartTable.exists_in(self._folder / "brand_category"):
            brand_categories = PartTable.open(self._folder / "brand_category").read()
            entry_dfs.append(
                brand_categories.selectExpr(
                    "'brand_category' AS kind", "brand_id AS parent_id", "category_id"
                )
            )
        return staged(
            union_by_name(entry_dfs).to(
                StructType.fromDDL(TABLE_SCHEMAS["survey_dict"])
            )
        )

    def _refresh_table(
        self, name: str, deliveries: DataFrame, members: DataFrame
    ) -> tuple:
        root = self._folder / name
        table_members = members.where(F.col("table_name") == name)
        stored_metadata = (
            PartTable.open(root).facts if PartTable.exists_in(root) else {}
        )
        is_eligible = has_rows = F.col("records") > 0
        if "file_id" in stored_metadata:
            delivered_at = (
                F.lit(stored_metadata["delivered_at"])
                .cast("timestamp_ntz")
                .alias("delivered_at")
            )
            stored_version = F.struct(
                delivered_at,
                F.lit(stored_metadata["file_id"]).cast("bigint").alias("file_id"),
            )
            is_eligible &= F.struct("delivered_at", "file_id") > stored_version
        latest = F.max(
            F.when(is_eligible, F.struct(*DELIVERY_ORDER, "header", "records"))
        )
        n_loads, n_skipped, n_empty, latest = table_members.agg(
            *map(F.count_if, (is_eligible, ~is_eligible, ~has_rows)), latest
        ).first()
        if n_empty:
            log.warning(
                "dictionary %s: %d empty or unreadable files were skipped",
                name,
                n_empty,
            )

        if latest:
            types = {
                column: "bigint" if column.endswith(INTEGER_SUFFIXES) else "string"
                for column in latest.header
            }
            is_latest = F.col("file_id") == latest.file_id
            df = read_members(
                deliveries.where(is_latest),
                table_members.where(is_latest),
                ["table_name"],
                dict(zip(types, types)),
                1,
            )
            table = PartTable(
                root,
                ", ".join(
                    f"`{column}` {data_type}" for column, data_type in types.items()
                ),
            )
            table.replace(
                df,
                delivered_at=str(latest.delivered_at),
                file_id=latest.file_id,
                header=latest.header,
            )
        elif not stored_metadata:
            return name, n_loads, n_skipped, None, 0, None

        table = PartTable.open(root)
        row_count = table.read().count()
        if latest and row_count != latest.records:
            log.warning(
                "dictionary %s: %d rows were delivered but %d were stored",
                name,
                latest.records,
                row_count,
            )
        return (
            name,
            n_loads,
            n_skipped,
            table.facts.get("file_id"),
            row_count,
            table.facts.get("header"),
        )
