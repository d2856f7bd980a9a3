"""Checkpoint the results of completed steps so that an interrupted job can resume without recomputing them."""

import hashlib
import json
from collections import defaultdict
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelwright.sources.reports import format_conditions
from panelwright.sources.storage import OwnFolder, StoragePath


def run_steps(
    folder: StoragePath,
    steps: Mapping[str, Mapping[str, object]],
    build_batch: Callable[[list[str]], DataFrame],
    batch_size: int = 1,
) -> list[DataFrame]:
    """Run the ``steps`` that have no checkpoint in ``folder``, and return the results of all steps.

    ``build_batch`` computes up to ``batch_size`` steps in one DataFrame, identifying each in a ``step`` column.
    Checkpoints are keyed by a hash of the step's name and conditions, so a changed request never reuses a stale result.
    """
    markers = {
        name: folder
        / f"{hashlib.sha256(format_conditions({name: conditions}).encode()).hexdigest()}.json"
        for name, conditions in steps.items()
    }
    pending = [name for name, marker in markers.items() if not marker.exists()]
    for start in range(0, len(pending), batch_size):
        names = pending[start : start + batch_size]
        result = build_batch(names)
        result_dir = OwnFolder.inside(folder, "result-")
        result.write.parquet(str(result_dir))
        for name in names:
            markers[name].write_text(
                json.dumps(
                    {"table": result_dir.name, "schema": result.schema.jsonValue()}
                )
            )

    steps_by_metadata = defaultdict(list)
    for name, marker in markers.items():
        steps_by_metadata[marker.read_text()].append(name)
    return [
        _read_step_result(folder, json.loads(metadata)).where(F.col("step").isin(names))
        for metadata, names in steps_by_metadata.items()
    ]


def _read_step_result(folder: StoragePath, metadata: dict) -> DataFrame:
    return folder.spark.read.schema(StructType.fromJson(metadata["schema"])).parquet(
        str(folder / metadata["table"])
    )
