"""The weekly sales table, stored by week so that a report reads only the weeks it looks at."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_weekly_table(weekly: DataFrame, path: str) -> None:
    """Write weekly rows into one folder for each ``week``, under a path that must not exist yet.

    Spark splits weeks that are too large for one task and puts small ones together.
    """
    weekly.hint("rebalance", "week").write.partitionBy("week").parquet(path)


def read_weekly_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the table back; a filter on ``week`` leaves all other folders unread."""
    table = spark.read.parquet(path)
    return table.withColumn("week", table["week"].cast("date"))
