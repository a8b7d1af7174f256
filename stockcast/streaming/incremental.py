"""Merge batches of movements into stored order lines and weekly sales.

Each merge combines the batch's line states with the stored states of the
same lines (all line aggregates merge exactly), records them as a new
version and recomputes only the product-weeks those lines touch. Merged batch
numbers are logged last, so re-running a batch that was already merged
changes nothing, and a merge that stopped half way is simply redone. Batch
numbers must increase in the order the batches are merged.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcast.operators.sales import LINE_KEYS, line_state, merge_line_states, usable_movements
from stockcast.streaming import changelog, maintenance

LOG_SCHEMA = T.StructType([T.StructField("batch", T.LongType())])


def _log_path(store: str) -> str:
    return os.path.join(store, "merged_batches")


def merged_batches(spark: SparkSession, store: str) -> DataFrame:
    return changelog.read_changes(spark, _log_path(store), LOG_SCHEMA).select("batch")


def merge_movement_batch(spark: SparkSession, rows: DataFrame, batch: int, store: str, year: str = "iso") -> bool:
    """Merge one batch of movement rows; returns False when the batch was merged before."""
    if merged_batches(spark, store).filter(F.col("batch") == batch).limit(1).count():
        return False
    partial = line_state(usable_movements(rows))
    buckets = changelog.buckets_of(usable_movements(rows))
    previous = maintenance.current_line_states(spark, store, below=batch, buckets=buckets).join(partial.select(*LINE_KEYS), list(LINE_KEYS), "left_semi")
    merged = merge_line_states(previous.unionByName(partial))
    maintenance.apply_line_states(spark, store, batch, merged, year)
    changelog.write_version(spark.createDataFrame([(int(batch),)], LOG_SCHEMA), _log_path(store), batch)
    return True


def stored_weekly_sales(spark: SparkSession, store: str) -> DataFrame:
    """The weekly sales table kept by the merges."""
    return maintenance.current_weekly_sales(spark, store)
