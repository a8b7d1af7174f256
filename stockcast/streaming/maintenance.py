"""Apply changed order lines to the stored lines and weekly sales.

The new state of every order line touched by a batch is added to the lines
changelog. The product-weeks touched are the old and the new weeks of those
lines (a late move can move a split line to a later week); only they are
written anew, and those left without lines are written as tombstones. Of the
stored lines, only the buckets that hold the batch's products are read, once.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stockcast.functions.weeks import week_start
from stockcast.operators.rotation import classify_rotation
from stockcast.operators.sales import LINE_COLUMNS, LINE_KEYS
from stockcast.streaming import changelog

LINE_STATE_SCHEMA = T.StructType(
    [
        T.StructField("so", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("mov_id", T.LongType()),
        T.StructField("wh_id", T.LongType()),
        T.StructField("wh_mov", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_qty", T.DoubleType()),
        T.StructField("date", T.TimestampNTZType()),
    ]
)

WEEKLY_CHANGE_SCHEMA = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("week", T.DateType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("customers", T.LongType()),
        T.StructField("deleted", T.BooleanType()),
    ]
)


def lines_path(store: str) -> str:
    return os.path.join(store, "lines")


def weekly_path(store: str) -> str:
    return os.path.join(store, "weekly")


def rotation_path(store: str) -> str:
    return os.path.join(store, "rotation")


def line_changes(spark: SparkSession, store: str) -> DataFrame:
    return changelog.read_changes(spark, lines_path(store), LINE_STATE_SCHEMA)


def weekly_changes(spark: SparkSession, store: str) -> DataFrame:
    return changelog.read_changes(spark, weekly_path(store), WEEKLY_CHANGE_SCHEMA)


def current_line_states(
    spark: SparkSession, store: str, upto: int | None = None, below: int | None = None, buckets: list[int] | None = None
) -> DataFrame:
    return changelog.state(spark, lines_path(store), LINE_STATE_SCHEMA, list(LINE_KEYS), upto=upto, below=below, buckets=buckets)


def current_order_lines(spark: SparkSession, store: str) -> DataFrame:
    """Dated order lines as of the last applied version."""
    return current_line_states(spark, store).filter(F.col("date").isNotNull()).select(*LINE_COLUMNS)


def current_weekly_sales(spark: SparkSession, store: str, year: str = "iso") -> DataFrame:
    state = changelog.state(spark, weekly_path(store), WEEKLY_CHANGE_SCHEMA, ["product_id", "week"])
    return state.select("product_id", "week", "sales", "customers")


# Versions between snapshots of the stored lines and weekly sales.
COMPACT_EVERY = 20


def maybe_compact(spark: SparkSession, store: str, version: int, weekly: bool = True, every: int | None = None) -> None:
    """Snapshot the stored lines (and weekly sales) every ``every`` versions (``COMPACT_EVERY`` by default)."""
    every = COMPACT_EVERY if every is None else every
    if every and version > 0 and version % every == 0:
        changelog.compact(spark, lines_path(store), LINE_STATE_SCHEMA, list(LINE_KEYS), version)
        if weekly:
            changelog.compact(spark, weekly_path(store), WEEKLY_CHANGE_SCHEMA, ["product_id", "week"], version)


def record_line_states(store: str, version: int, new_states: DataFrame) -> None:
    """Record ``new_states`` (full states of the lines touched) as version ``version`` of the lines."""
    changelog.write_version(new_states.select(*LINE_STATE_SCHEMA.fieldNames()), lines_path(store), version)


def record_lines_only(spark: SparkSession, store: str, version: int, new_states: DataFrame) -> None:
    """Record changed lines without maintaining weekly sales, snapshotting the lines periodically."""
    record_line_states(store, version, new_states)
    maybe_compact(spark, store, version, weekly=False)


def apply_line_states(spark: SparkSession, store: str, version: int, new_states: DataFrame, year: str = "iso") -> None:
    """Record ``new_states`` as version ``version`` of the lines and update weekly sales to match.

    The new states are read back from the written version, so a micro-batch
    is computed once however many plans use it.
    """
    record_line_states(store, version, new_states)
    written = line_changes(spark, store).filter(F.col(changelog.VERSION) == version)
    stored = changelog.history(spark, lines_path(store), LINE_STATE_SCHEMA, version, changelog.buckets_of(written))
    changelog.write_version(changed_weeks(stored, version, year), weekly_path(store), version)
    maybe_compact(spark, store, version, weekly=True)


def changed_weeks(stored: DataFrame, version: int, year: str = "iso") -> DataFrame:
    """Weekly sales of the product-weeks that ``version`` of the lines changed; those left without lines are marked deleted.

    ``stored`` has all versions of the lines. It is read once: each line counts
    in its present week, and a line that moved also names the week it left.
    """
    number = F.col(changelog.VERSION)
    lines = stored.groupBy(*LINE_KEYS).agg(
        *[F.max_by(c, number).alias(c) for c in ("product_qty", "customer_id", "date")],
        F.max_by("date", F.when(number < version, number)).alias("date_before"),
        (F.max(number) == version).alias("changed"),
    )
    present = F.struct(week_start("date", year).alias("week"), "product_qty", "customer_id", "changed", F.lit(True).alias("filled"))
    left = F.struct(
        week_start("date_before", year).alias("week"),
        F.lit(None).cast("double").alias("product_qty"),
        F.lit(None).cast("bigint").alias("customer_id"),
        "changed",
        F.lit(False).alias("filled"),
    )
    places = lines.select("product_id", F.inline(F.when(F.col("changed"), F.array(present, left)).otherwise(F.array(present))))
    weeks = places.filter(F.col("week").isNotNull()).groupBy("product_id", "week").agg(
        F.sum("product_qty").alias("sales"), F.count_distinct("customer_id").alias("customers"), F.max("changed").alias("changed"), F.max("filled").alias("filled")
    )
    customers = F.when(F.col("filled"), F.col("customers")).alias("customers")
    return weeks.filter("changed").select("product_id", "week", "sales", customers, (~F.col("filled")).alias("deleted"))


def refresh_rotation(spark: SparkSession, store: str, version: int) -> None:
    """Write the rotation classes over the current weekly sales as snapshot ``version``.

    The anchor is the latest week seen so far, so the window moves forward as
    new weeks arrive and products can leave it.
    """
    rotation = classify_rotation(current_weekly_sales(spark, store))
    rotation.write.mode("overwrite").parquet(os.path.join(rotation_path(store), f"{changelog.VERSION}={int(version)}"))


def current_rotation(spark: SparkSession, store: str) -> DataFrame:
    """The latest rotation snapshot."""
    schema = T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("active_weeks", T.LongType()),
            T.StructField("total_sales", T.DoubleType()),
            T.StructField("weekly_avg", T.DoubleType()),
            T.StructField("cls", T.StringType()),
        ]
    )
    snaps = changelog.read_changes(spark, rotation_path(store), schema)
    latest = snaps.agg(F.max(changelog.VERSION)).scalar()
    return snaps.filter(F.col(changelog.VERSION) == latest).drop(changelog.VERSION)
