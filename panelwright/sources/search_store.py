"""Stored search tables, partitioned by month and overwritten per extract."""

from pyspark.sql import DataFrame

from panelwright.operators.reshape import union_with_labels
from panelwright.operators.search import SearchLog
from panelwright.sources.archives import (
    DELIVERY_METADATA_SCHEMA,
    filter_newer_than_stored,
)
from panelwright.sources.part_table import PartTable
from panelwright.sources.schemas import TABLE_SCHEMAS
from panelwright.sources.search_archives import (
    DICTIONARIES,
    SearchArchives,
    get_extract_schema,
)
from panelwright.sources.storage import StoragePath, run_concurrently

TABLE_KINDS = {"activity": "activity", "socdem": "socdem_dict"}


class SearchStore:
    def __init__(self, folder: StoragePath) -> None:
        self._spark = folder.spark
        self._dictionary = PartTable(
            folder / "search_dict", TABLE_SCHEMAS["search_dict"]
        )
        self.tables = {
            name: PartTable(
                folder / name,
                get_extract_schema(kind),
                ["extract"],
                "search_month",
                DELIVERY_METADATA_SCHEMA,
            )
            for name, kind in TABLE_KINDS.items()
        }

    def load(self, archives: SearchArchives) -> None:
        """Load new and redelivered extracts. Rerunning with the same archives is a no-op."""

        def load_table(name: str) -> None:
            pending_members = filter_newer_than_stored(
                archives.members(TABLE_KINDS[name]), self.tables[name]
            )
            if count := pending_members.count():
                df = archives.read(TABLE_KINDS[name], count, pending_members)
                self.tables[name].replace(
                    df.hint("rebalance", "search_month"), pending_members
                )

        run_concurrently(self._spark, load_table, self.tables)

    def load_dictionary(self, archives: SearchArchives) -> None:
        archives.count_members(required=DICTIONARIES)
        self._dictionary.replace(archives.dictionary())

    def rows(self) -> DataFrame:
        """Return the union of both tables, labeled by ``table_name``."""
        return union_with_labels(
            "table_name", {name: table.read() for name, table in self.tables.items()}
        )

    def search_log(self) -> SearchLog:
        """Return the stored tables as input for search reports. Fails if no dictionary has been loaded."""
        dictionary = PartTable.open(self._dictionary.root).read()
        return SearchLog(
            self.tables["activity"].read(), dictionary, self.tables["socdem"].read()
        )
