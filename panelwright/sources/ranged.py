"""List files with Spark and open them for byte-range reads inside a task."""

import sys
from typing import BinaryIO
from urllib.parse import quote, urlsplit

import pyarrow.fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems that Arrow supports.
ARROW_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3": "s3", "s3a": "s3", "gs": "gs"}


def list_data_files(spark: SparkSession, location: str) -> DataFrame:
    """Recursively list data files without opening them, excluding marker and checksum files."""
    return (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(location)
    )


def can_seek(uri: str) -> bool:
    return urlsplit(uri).scheme in ARROW_SCHEMES


def open_ranged(uri: str) -> BinaryIO:
    """Open a ``_metadata.file_path`` URI as a seekable stream, using the executor's own credentials."""
    scheme, _, remainder = uri.partition(":")
    fs, path = pyarrow.fs.FileSystem.from_uri(
        f"{ARROW_SCHEMES[scheme]}:{quote(remainder, safe='/%:@')}"
    )
    return fs.open_input_file(path)
