"""Versioned changelog tables on plain Parquet.

A changelog keeps one folder per version (``version=<n>``) holding the rows
that changed in that version. Writing a version overwrites only its own
folder, so replaying a version after a failure replaces it instead of adding
to it. The current table is, per key, the row of the highest version; rows
flagged ``deleted`` are tombstones.

``compact`` writes the whole state as of a version into a snapshot folder
beside the changelog; reads then start from the latest usable snapshot and
only merge the versions after it, so the cost of reading stays bounded by the
state size plus the recent changes.

Tables with a product are split into buckets of products, so that a reader who
names the buckets it needs (``buckets_of``) opens only their files.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

VERSION = "version"
DELETED = "deleted"
BUCKET = "bucket"
BUCKETS = 64


def _bucket():
    return F.pmod(F.xxhash64("product_id"), F.lit(BUCKETS)).cast("int")


def buckets_of(rows: DataFrame) -> list[int]:
    """The buckets (at most ``BUCKETS``) in which the products of ``rows`` lie."""
    return [r[0] for r in rows.select(_bucket().alias(BUCKET)).distinct().collect()]


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write (or rewrite) version ``version`` of the changelog at ``path``."""
    target = os.path.join(path, f"{VERSION}={int(version)}")
    if "product_id" in df.columns:
        # Rebalancing gives a small bucket one file and splits a large one. Inside a
        # stream Spark ignores that hint, and the repartition gives each bucket one file.
        split = df.withColumn(BUCKET, _bucket()).repartition(BUCKET).hint("rebalance", BUCKET)
        split.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(BUCKET).parquet(target)
    else:
        df.write.mode("overwrite").parquet(target)


def read_changes(spark: SparkSession, path: str, schema: T.StructType, buckets: list[int] | None = None) -> DataFrame:
    """All versions of a changelog, or of some of its buckets; an empty frame before the first version."""
    full = T.StructType(list(schema.fields) + [T.StructField(VERSION, T.LongType()), T.StructField(BUCKET, T.IntegerType())])
    try:
        rows = spark.read.schema(full).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], full)
    if buckets is not None:
        rows = rows.filter(F.col(BUCKET).isin(buckets))
    return rows.drop(BUCKET)


def current(changes: DataFrame, keys, upto: int | None = None, below: int | None = None) -> DataFrame:
    """Latest row per key among versions ``<= upto`` (or ``< below``), tombstones removed.

    One aggregation by key with ``max_by``: partial aggregation keeps a hot key
    from landing whole on one task. Columns are taken one by one, as Spark must
    sort the rows to keep a whole row per key. A key has one row per version.
    """
    rows = changes
    if upto is not None:
        rows = rows.filter(F.col(VERSION) <= upto)
    if below is not None:
        rows = rows.filter(F.col(VERSION) < below)
    values = [c for c in rows.columns if c not in keys and c != VERSION]
    out = rows.groupBy(*keys).agg(*[F.max_by(c, VERSION).alias(c) for c in values])
    if DELETED in values:
        out = out.filter(~F.col(DELETED)).drop(DELETED)
    return out


def _snapshots_path(path: str) -> str:
    return path.rstrip("/") + "_snapshots"


def history(spark: SparkSession, path: str, schema: T.StructType, upto: int | None = None, buckets: list[int] | None = None) -> DataFrame:
    """The rows that decide the state as of ``upto``: the latest snapshot before it, and all versions since.

    Only snapshots before the limit are used: writing the snapshot of a version
    again must not read the one it replaces.
    """
    changes = read_changes(spark, path, schema, buckets)
    snaps = read_changes(spark, _snapshots_path(path), schema, buckets)
    if upto is not None:
        snaps = snaps.filter(F.col(VERSION) < upto)
    base = snaps.agg(F.coalesce(F.max(VERSION), F.lit(-1))).scalar()
    recent = changes.filter(F.col(VERSION) > base)
    if upto is not None:
        recent = recent.filter(F.col(VERSION) <= upto)
    return snaps.filter(F.col(VERSION) == base).unionByName(recent)


def state(
    spark: SparkSession, path: str, schema: T.StructType, keys, upto: int | None = None, below: int | None = None, buckets: list[int] | None = None
) -> DataFrame:
    """Current rows of the changelog at ``path`` (as of ``upto`` or before ``below``), using snapshots."""
    limit = upto if upto is not None else (below - 1 if below is not None else None)
    return current(history(spark, path, schema, limit, buckets), keys)


def compact(spark: SparkSession, path: str, schema: T.StructType, keys, version: int) -> None:
    """Write the state as of ``version`` as a snapshot (tombstones dropped)."""
    rows = state(spark, path, schema, keys, upto=version)
    if DELETED in schema.fieldNames():
        rows = rows.withColumn(DELETED, F.lit(False))
    write_version(rows.select(*schema.fieldNames()), _snapshots_path(path), version)
