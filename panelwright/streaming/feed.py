"""Run a streaming query over new files, or replay a stored table in arrival order."""

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import functions as F

from panelwright.errors import RequestError
from panelwright.sources.schemas import TABLE_SCHEMAS
from panelwright.sources.storage import OwnFolder, StoragePath
from panelwright.sources.tables import read_table
from panelwright.streaming.folding import BatchHandler, Transform

REPLAY_BATCHES = 3
# Approximate micro-batch size when processing a backlog of files.
BATCH_BYTES = 16 * 1024**3


@dataclass(frozen=True)
class StreamSource:
    """A table read as a stream. ``arrival`` is its arrival-time column and ``columns`` are the others to read."""

    table: str
    arrival: str
    columns: Sequence[str]

    def run(
        self,
        folder: StoragePath,
        transform: Transform,
        handler: BatchHandler,
        *,
        data_dir: str,
        source: str | None,
        batches: int,
    ) -> None:
        """Process new files in ``source`` or, if none is given, replay the table in ``data_dir`` in micro-batches."""
        inbox = folder / "inbox"
        reader = folder.spark.readStream.schema(TABLE_SCHEMAS[self.table]).option(
            "maxBytesPerTrigger", BATCH_BYTES
        )
        stream_df = reader.parquet(source or str(inbox / "*"))
        writer = transform(
            stream_df.select(self.arrival, *self.columns)
        ).writeStream.foreachBatch(handler)
        writer = writer.option("checkpointLocation", str(folder / "checkpoint"))
        if source:
            writer.trigger(availableNow=True).start().awaitTermination()
            return

        backlog = self._backlog(folder, data_dir, batches)
        query = writer.start()
        try:
            for name in sorted(backlog.names(), key=lambda name: (len(name), name)):
                if name.startswith("batch="):
                    (backlog / name).move_to(inbox / name.replace("=", "-"))
                    query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()

    def _backlog(self, folder: StoragePath, data_dir: str, batches: int) -> StoragePath:
        """Stage a copy of the table, once per target, partitioned into equal-width buckets of arrival time."""
        if batches < 1:
            raise RequestError("a replay needs at least one batch")
        marker = folder / "backlog.json"
        if not marker.exists():
            history_df = read_table(folder.spark, data_dir, self.table).select(
                self.arrival, *self.columns
            )
            arrival_s = F.unix_seconds(F.col(self.arrival).cast("timestamp"))
            time_range = history_df.agg(
                F.struct(
                    F.min(arrival_s).alias("first"), F.max(arrival_s).alias("last")
                )
            ).scalar()
            batch_no = F.width_bucket(
                arrival_s, F.col("span.first"), F.col("span.last") + 1, F.lit(batches)
            )
            staging_folder = OwnFolder.inside(folder, "backlog-")
            batched_df = (
                history_df.withColumn("span", time_range)
                .withColumn("batch", batch_no)
                .drop("span")
            )
            batched_df.write.partitionBy("batch").parquet(str(staging_folder))
            marker.write_text(json.dumps({"folder": staging_folder.name}))
        return folder / json.loads(marker.read_text())["folder"]
