"""Shared storage utilities: working folders, reliable checkpoints and basic file operations."""

import tempfile
import uuid
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from panelwright.errors import RequestError

SMALL_BYTES = 8 * 1024 * 1024
SMALL_FILE_COUNT = 64


@dataclass(frozen=True)
class StoragePath:
    """A path on any Hadoop-compatible file system, accessed with the Spark session's credentials."""

    spark: SparkSession
    location: str

    def __str__(self) -> str:
        return self.location

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self.spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.location.rstrip("/").rpartition("/")[2]

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted names of this folder's entries, or an empty list if it does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def size(self) -> int:
        fs, path = self._resolve()
        return fs.getFileStatus(path).getLen()

    def read_text(self) -> str:
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small text file. Raises ``FileExistsError`` if it already exists."""
        fs, path = self._resolve()
        temp_path = path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            fs.delete(temp_path, False)
            raise FileExistsError(self.location)

    def move_to(self, target: "StoragePath") -> None:
        fs, path = self._resolve()
        _, target_path = target._resolve()
        fs.mkdirs(target_path.getParent())
        if fs.exists(target_path) or not fs.rename(path, target_path):
            raise OSError(f"cannot move {self} to {target}")

    def _resolve(self):
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.location)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


@dataclass(frozen=True)
class OwnFolder(StoragePath):
    """A uniquely named folder owned by the current run. The library can only delete data in such folders."""

    @classmethod
    def inside(cls, parent: StoragePath, prefix: str) -> "OwnFolder":
        return cls(parent.spark, str(parent / f"{prefix}{uuid.uuid4().hex}"))

    def holds(self, path: StoragePath) -> bool:
        return f"{path}/".startswith(f"{self}/") and ".." not in str(path).removeprefix(
            str(self)
        ).split("/")

    def remove(self, content: StoragePath) -> None:
        """Recursively delete ``content``, which must be this folder or a path inside it."""
        if not self.holds(content):
            raise ValueError(f"{content} was not made by this run")
        fs, path = content._resolve()
        fs.delete(path, True)


def has_small_files(df: DataFrame) -> bool:
    """Check whether ``df`` reads only a few files totaling at most ``SMALL_BYTES``. Does not trigger a Spark job."""
    files = df.inputFiles()
    if not 0 < len(files) <= SMALL_FILE_COUNT:
        return False
    return (
        sum(StoragePath(df.sparkSession, unquote(file)).size() for file in files)
        <= SMALL_BYTES
    )


def get_shared_folder(spark: SparkSession) -> StoragePath:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave that unset."""
    sc = spark.sparkContext
    location = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not location:
        if not sc.master.startswith("local"):
            raise RequestError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        location = tempfile.mkdtemp(prefix="panelwright-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(location)
    return StoragePath(spark, location)


def resolve_job_folder(
    spark: SparkSession, location: str | None, job: str
) -> StoragePath:
    """Return ``location`` if given, otherwise a new unique path under the shared folder."""
    if location is not None:
        return StoragePath(spark, str(location))
    return get_shared_folder(spark) / "panelwright" / f"{job}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage, so that it survives executor loss and is not recomputed."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame) -> DataFrame:
    """Like :func:`checkpoint`, but materialize as Parquet so that join planning has accurate size statistics."""
    location = str(resolve_job_folder(df.sparkSession, None, "staged"))
    df.write.parquet(location)
    return df.sparkSession.read.schema(df.schema).parquet(location)


def run_concurrently(spark: SparkSession, work: Callable, tables: Collection) -> list:
    """Apply ``work`` to independent tables in a thread pool, so that their Spark jobs run concurrently."""
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), table)
            for table in tables
        ]
        return [future.result() for future in futures]
