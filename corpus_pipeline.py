"""Pipeline from raw documents to training shards: language ID, deduplication, decontamination, mixing, sharding.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except
the last preserve the input columns, regardless of their names. Every stage handles nulls, duplicate rows
and empty input; see the operators' docstrings for details.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelwright.llm.decontamination import drop_contaminated
from panelwright.llm.frames import temporary_tables, write_table
from panelwright.llm.language import filter_by_language, train_language_filters
from panelwright.llm.mixing import mix_sources
from panelwright.llm.near_duplicates import drop_near_duplicates
from panelwright.llm.queries import (
    SHARDS,
    SOURCE_WEIGHTS,
    read_corpus,
    shard_dimensions,
)
from panelwright.llm.sharding import assign_shards, stored_size_bytes
from panelwright.sources.storage import OwnFolder, get_shared_folder

SHARD_BYTES = 256 << 20


def identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, empty or match no labelled language. If there are no labels, keep all rows."""
    return filter_by_language(docs, train_language_filters(docs))


def deduplicated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates (80% shared five-word shingles), keeping one row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def decontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full."""
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights, preserving total size. Each document appears zero to three times."""
    return mix_sources(docs, SOURCE_WEIGHTS)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign rows to shards of roughly equal byte size, adding or overwriting the ``shard`` and ``slot`` columns."""
    dimensions = shard_dimensions(stored_size_bytes(F.col("text")))
    return assign_shards(docs, dimensions, target_bytes=SHARD_BYTES, min_shards=SHARDS)


STAGES = [
    ("language_id", identified),
    ("near_dedup", deduplicated),
    ("decontamination", decontaminated),
    ("mixing", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to the shared checkpoint folder and reading it back.

    After each write, the previous checkpoint and the stage's temporary tables are deleted, so only the last remains.
    """
    docs = read_corpus(spark, sf_dir, "documents")
    previous_stage = None
    checkpoint_dir = OwnFolder.inside(
        get_shared_folder(spark) / "panelwright", "pipeline-"
    )
    for name, stage in STAGES:
        with temporary_tables(spark):
            docs = write_table(stage(spark, docs, sf_dir), checkpoint_dir / name)
        if previous_stage:
            checkpoint_dir.remove(checkpoint_dir / previous_stage)
        previous_stage = name
    return docs
