"""Structured Streaming jobs over a folder of movement files.

Order lines are consolidated by a streaming aggregation keyed by
``(so, product_id)``: Spark keeps each line's mergeable state in its state
store and, with the checkpoint, restarts after a stop without losing or
double counting a movement. No watermark is set, because a late move must
still update its line. Every micro-batch's updated lines go to a
``foreachBatch`` sink that versions them by batch id, which makes a replayed
batch overwrite its own output; the sink can also maintain weekly sales and
the rotation classes from the changed lines.

For large state, run the session with the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stockcast import schemas
from stockcast.operators.sales import line_state, usable_movements
from stockcast.streaming import maintenance


def movement_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = None, recursive: bool = False) -> DataFrame:
    """Movements read as a stream from a folder of Parquet files, with the declared schema.

    New files are taken in arrival order; ``recursive=True`` also picks up
    files written into sub-folders (one per export, say).
    """
    reader = spark.readStream.schema(schemas.MOVEMENTS)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(files_per_trigger))
    return reader.parquet(folder)


def check_store(spark: SparkSession, store: str, checkpoint: str) -> None:
    """Refuse a new checkpoint over a store in use: its batches would count from 0 and lose to the old versions."""
    try:
        spark.read.text(os.path.join(checkpoint, "metadata"))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        if not maintenance.line_changes(spark, store).isEmpty():
            raise ValueError(f"{store} was filled with another checkpoint; use that one, or a new store") from None


def start_movement_stream(
    movements: DataFrame,
    store: str,
    checkpoint: str,
    maintain_weekly: bool = True,
    maintain_rotation: bool = False,
    year: str = "iso",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the line-consolidation stream; its sink writes into ``store``.

    ``available_now=True`` processes everything present and stops, as a
    scheduled refresh would; otherwise the query keeps running. A store that
    was filled with another checkpoint is refused.
    """
    check_store(movements.sparkSession, store, checkpoint)

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if maintain_weekly or maintain_rotation:
            maintenance.apply_line_states(spark, store, batch_id, batch, year)
        else:
            maintenance.record_lines_only(spark, store, batch_id, batch)
        if maintain_rotation:
            maintenance.refresh_rotation(spark, store, batch_id)

    states = line_state(usable_movements(movements))
    writer = states.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(sink)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()
