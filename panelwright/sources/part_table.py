"""Parquet tables whose parts (such as a project, an extract or a day) are replaced atomically.

Overwriting partitions in place is not atomic on plain Parquet, so files are never overwritten. Each
load writes its rows to a new folder, followed by a new index that maps each part to its load. A small
commit file then makes that index current. A job that fails before committing leaves the table unchanged,
and readers never see a partial load. Concurrent writers are not supported.

A load has one folder per value of the table's partition column, unless it is packed. The parts of a
packed load share files, which avoids the small-files problem when there are many small parts.
"""

import json
import logging
from collections.abc import Iterator, Sequence
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.errors import DataError
from panelwright.functions.predicates import Predicate, condition
from panelwright.operators.bounds import broadcast_if_small, collect_bounded
from panelwright.sources.storage import OwnFolder, StoragePath

log = logging.getLogger(__name__)

MAX_FOLDERS = 1_000_000
_PACKED_PREFIX = "packed-"


class PartTable:
    """A Parquet table made up of atomically replaceable parts.

    ``key`` lists the non-null columns that identify a part; if empty, the whole table is a single part.
    ``partition`` is the partition column, and ``notes`` is the DDL schema of extra metadata columns in the index.
    """

    def __init__(
        self,
        root: StoragePath,
        schema: str,
        key: Sequence[str] = (),
        partition: str | None = None,
        notes: str = "",
    ) -> None:
        self.root = root
        self.key = list(key)
        self.partition = partition
        self.schema = StructType.fromDDL(schema)
        self._layout = {
            "schema": schema,
            "key": self.key,
            "partition": partition,
            "notes": notes,
        }
        metadata_fields = StructType.fromDDL(
            f"{notes}, load string" if notes else "load string"
        )
        self._index_schema = StructType(
            [*(self.schema[name] for name in key), *metadata_fields]
        )
        # If the index includes the partition column, reads can prune and vacuum can remove individual partitions.
        self._address = [
            name for name in ("load", partition) if name in self._index_schema.names
        ]
        self._own_folders: list[OwnFolder] = []

    @classmethod
    def open(cls, root: StoragePath) -> "PartTable":
        """Open an existing table using the layout recorded in its latest commit."""
        commit = _read_last_commit(root)
        if not commit:
            raise DataError(f"{root} holds no table")
        return cls(root, **commit["layout"])

    @staticmethod
    def exists_in(root: StoragePath) -> bool:
        return bool(_read_last_commit(root))

    def parts(self) -> DataFrame:
        """Return the index: one row per current part, with its metadata columns and the ``load`` that contains it."""
        return self._index(_read_last_commit(self.root))

    def read(self, predicate: Predicate = None) -> DataFrame:
        """Read the current rows, optionally filtered by a predicate on the key. Only matching loads are listed."""
        commit = _read_last_commit(self.root)
        if not commit:
            return self._empty(self.schema)
        if not self.key:
            return self._parquet(self.schema, self.root / "rows" / commit["load"])
        index = self._index(commit).where(condition(predicate))
        rows = self._rows_of(_collect_load_folders(index)).where(condition(predicate))
        current_rows = rows.join(
            broadcast_if_small(index), sorted({*self.key, *self._address}), "left_semi"
        )
        return current_rows.select(*self.schema.names)

    @property
    def facts(self) -> dict:
        """Metadata of the latest commit: its ``number``, its folders and any custom values recorded by loads."""
        return _read_last_commit(self.root)

    def replace(
        self,
        df: DataFrame,
        parts: DataFrame | None = None,
        *,
        dropping: Predicate = "false",
        **metadata: object,
    ) -> DataFrame:
        """Atomically replace the parts present in ``df`` and return the new rows as stored.

        If given, ``parts`` lists the parts to replace and their metadata columns; those with no rows become empty.
        The same commit drops existing parts that match ``dropping`` and records ``metadata``. Each task writes
        one file per partition it has rows for, so repartition by the partition column first.
        """
        load = self.write_load(df)
        stored = self.rows_in(load)
        if self.key and parts is None:
            parts = stored.select(*{*self.key, *self._address[1:]}).distinct()
        self.commit_load(load, parts, dropping=dropping, **metadata)
        return stored

    def write_load(self, df: DataFrame, *, packed: bool = False) -> StoragePath:
        """Stage a new load, the first phase of :meth:`replace`. It is invisible to readers until committed.

        A ``packed`` load has one file per task, sorted by key so that scans can skip other parts' row groups.
        """
        load = self._new_folder("rows", f"load={_PACKED_PREFIX}" if packed else "load=")
        typed_df = df.select(
            *[F.col(f"`{field.name}`").cast(field.dataType) for field in self.schema]
        )
        if packed:
            typed_df.sortWithinPartitions(*self.key).write.parquet(str(load))
        else:
            typed_df.write.parquet(str(load), partitionBy=self.partition)
        return load

    def rows_in(self, load: StoragePath) -> DataFrame:
        return self._parquet(self.schema, load)

    def commit_load(
        self,
        load: StoragePath,
        parts: DataFrame | None,
        *,
        dropping: Predicate = "false",
        **metadata: object,
    ) -> None:
        commit = _read_last_commit(self.root)
        changes = {"load": load.name, **metadata}
        if self.key:
            new_entries = parts.withColumn(
                "load", F.lit(load.name.removeprefix("load="))
            ).to(self._index_schema)
            retained_entries = (
                self._index(commit)
                .where(~condition(dropping))
                .join(parts, self.key, "left_anti")
            )
            changes["index"] = self._write_index(new_entries.union(retained_entries))
        self._commit(commit, changes)

    def counted_parts(self) -> DataFrame:
        """Return the index with on-disk counts in ``stored_rows``. Missing folders and corrupt files count as empty."""
        join_keys = sorted({*self.key, *self._address})
        rows = self._rows_of(self._load_names(), ignoreCorruptFiles=True)
        counts = rows.groupBy(*join_keys).agg(F.count("*").alias("stored_rows"))
        return self.parts().join(counts, join_keys, "left").fillna(0, "stored_rows")

    def delete(self, parts: DataFrame) -> None:
        """Delete the parts with the given keys. Call :meth:`vacuum` to reclaim their storage.

        Parts sharing a packed load with any version of them are copied to a new load so the old one can be vacuumed.
        """
        commit = _read_last_commit(self.root)
        if commit:
            self._commit(
                commit,
                {
                    "index": self._write_index(
                        self._index(commit).join(parts, self.key, "left_anti")
                    )
                },
            )
            if packed_loads := self._packed_loads():
                self.repack(
                    self._rows_of(packed_loads).join(parts, self.key, "left_semi")
                )

    def repack(self, loads: DataFrame, **options: bool) -> None:
        """Rewrite the current parts of the packed loads in ``loads`` to a new load, preserving their metadata."""
        if selected_loads := sorted(
            set(_collect_load_folders(loads)).intersection(self._packed_loads())
        ):
            parts = self.parts().where(
                F.col("load").isin(
                    [load.removeprefix("load=") for load in selected_loads]
                )
            )
            rows = self._rows_of(selected_loads, **options).join(
                broadcast_if_small(parts), [*self.key, "load"], "left_semi"
            )
            self.commit_load(self.write_load(rows, packed=True), parts)

    def compact(self) -> None:
        """Rewrite packed loads in which most rows are superseded, so that :meth:`vacuum` can remove them."""
        if packed_loads := self._packed_loads():
            join_keys = [*self.key, "load"]
            current_parts = self.parts().select(
                *join_keys, F.lit(True).alias("is_current")
            )
            part_counts = (
                self._rows_of(packed_loads)
                .groupBy(*join_keys)
                .count()
                .join(current_parts, join_keys, "left")
            )
            loads = part_counts.groupBy("load").agg(
                F.expr("sum(if(is_current, count, -count)) AS balance")
            )
            self.repack(loads.where("balance < 0"))

    def folders_holding(self, parts: DataFrame) -> list[str]:
        """Return every folder on disk that contains rows of the given parts, including superseded versions."""
        stored_parts = (
            self._rows_of(self._load_names())
            .select(*{*self.key, *self._address})
            .distinct()
        )
        locations = stored_parts.join(parts, self.key, "left_semi").select(
            *self._address
        )
        return sorted(
            str(self.root / "rows" / "/".join(path))
            for path in _resolve_paths(locations)
        )

    def vacuum(self) -> list[str]:
        """Remove folders written by this instance that no longer contain a current part.

        Orphaned folders from earlier runs are never removed. They are logged, returned and left to
        the storage's retention policy. Reads that started before the latest load may fail.
        """
        orphaned_paths = []
        for folder in list(self._unused_folders()):
            owner = next(
                (owned for owned in self._own_folders if owned.holds(folder)), None
            )
            if owner:
                owner.remove(folder)
            else:
                orphaned_paths.append(str(folder))
        self._own_folders = [folder for folder in self._own_folders if folder.exists()]
        if orphaned_paths:
            log.warning(
                "these folders of earlier runs are no longer used: %s",
                ", ".join(orphaned_paths),
            )
        return orphaned_paths

    def _folders_in_use(self, commit: dict) -> set[str]:
        """Return the load folders that contain a current part, plus their partitions if the index tracks them."""
        if not self.key:
            return {commit["load"]} if commit else set()
        paths = _resolve_paths(self._index(commit).select(*self._address))
        return {folder for path in paths for folder in (path[0], "/".join(path))}

    def _unused_folders(self) -> Iterator[StoragePath]:
        commit = _read_last_commit(self.root)
        index_dir = self.root / "index"
        rows_dir = self.root / "rows"
        yield from (
            index_dir / name
            for name in index_dir.names()
            if name != commit.get("index")
        )
        in_use = self._folders_in_use(commit)
        for load in rows_dir.names():
            if load not in in_use:
                yield rows_dir / load
            elif self.partition in self._address:
                partitions = [name for name in (rows_dir / load).names() if "=" in name]
                yield from (
                    rows_dir / load / name
                    for name in partitions
                    if f"{load}/{unquote(name)}" not in in_use
                )

    def _packed_loads(self) -> list[str]:
        """Return the packed loads that contain a current part. Runs no Spark job if none are on disk."""
        packed = set(filter(_is_packed, self._load_names()))
        return (
            sorted(packed.intersection(_collect_load_folders(self.parts())))
            if packed
            else []
        )

    def _load_names(self) -> list[str]:
        return (self.root / "rows").names()

    def _rows_of(self, loads: Sequence[str], **options: bool) -> DataFrame:
        root = self.root / "rows"
        schema = StructType([*self.schema, self._index_schema["load"]])
        if not loads:
            return self._empty(schema)
        reader = root.spark.read.schema(schema).options(basePath=str(root), **options)
        # Read packed and unpacked loads separately, because one scan cannot mix partition depths.
        paths_by_layout = [
            [str(root / load) for load in loads if _is_packed(load) == packed]
            for packed in (False, True)
        ]
        return reduce(
            DataFrame.unionByName,
            [reader.parquet(*paths) for paths in paths_by_layout if paths],
        )

    def _new_folder(self, parent: str, prefix: str = "") -> OwnFolder:
        self._own_folders.append(OwnFolder.inside(self.root / parent, prefix))
        return self._own_folders[-1]

    def _index(self, commit: dict) -> DataFrame:
        if "index" not in commit:
            return self._empty(self._index_schema)
        return self._parquet(self._index_schema, self.root / "index" / commit["index"])

    def _write_index(self, index: DataFrame) -> str:
        folder = self._new_folder("index")
        index.write.parquet(str(folder))
        return folder.name

    def _commit(self, previous: dict, changes: dict) -> None:
        commit = {
            **previous,
            **changes,
            "number": previous.get("number", 0) + 1,
            "layout": self._layout,
        }
        (self.root / "commits" / f"{commit['number']:012d}.json").write_text(
            json.dumps(commit)
        )

    def _parquet(self, schema: StructType, folder: StoragePath) -> DataFrame:
        return self.root.spark.read.schema(schema).parquet(str(folder))

    def _empty(self, schema: StructType) -> DataFrame:
        return self.root.spark.range(1).limit(0).select().to(schema)


def _is_packed(load: str) -> bool:
    return load.startswith(f"load={_PACKED_PREFIX}")


def _collect_load_folders(parts: DataFrame) -> list[str]:
    return [
        f"load={load}"
        for (load,) in collect_bounded(
            parts.select("load").distinct(), MAX_FOLDERS, "loads"
        )
    ]


def _resolve_paths(locations: DataFrame) -> list[list[str]]:
    """Return the path segments of each distinct load and partition. Packed loads have no partition subfolders."""
    partition_columns = {
        name: F.when(~F.col("load").startswith(_PACKED_PREFIX), F.col(name))
        for name in locations.columns[1:]
    }
    rows = collect_bounded(
        locations.withColumns(partition_columns).distinct(), MAX_FOLDERS, "folders"
    )
    paths = [
        [f"{name}={value}" for name, value in row.asDict().items()] for row in rows
    ]
    return [path[:1] if _is_packed(path[0]) else path for path in paths]


def _read_last_commit(root: StoragePath) -> dict:
    commit_files = [
        name for name in (root / "commits").names() if name.endswith(".json")
    ]
    return (
        json.loads((root / "commits" / commit_files[-1]).read_text())
        if commit_files
        else {}
    )
