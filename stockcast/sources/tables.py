"""Read the raw catalogue, movement and stock tables with declared schemas.

Each table is a Parquet file or folder named after it inside a data folder
(``products.parquet``, ``movements.parquet``, ``inventory.parquet``). CSV
exports can be read with ``fmt="csv"``; the header must name every column.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stockcast import schemas


def read_table(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet") -> DataFrame:
    """Read one table with ``schema``; no inference, columns in schema order."""
    reader = spark.read.schema(schema)
    if fmt == "parquet":
        df = reader.parquet(path)
    elif fmt == "csv":
        df = reader.options(header=True, enforceSchema=False, mode="FAILFAST", escape='"', multiLine=True).csv(path)
    else:
        raise ValueError(f"unsupported table format: {fmt}")
    return df.select(*schema.fieldNames())


def _table_path(folder: str, name: str, fmt: str) -> str:
    return os.path.join(folder, f"{name}.{fmt}")


def read_products(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, _table_path(folder, "products", fmt), schemas.PRODUCTS, fmt)


def read_movements(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, _table_path(folder, "movements", fmt), schemas.MOVEMENTS, fmt)


def read_inventory(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    return read_table(spark, _table_path(folder, "inventory", fmt), schemas.INVENTORY, fmt)


def read_forecasts(spark: SparkSession, folder: str, fmt: str = "parquet") -> DataFrame:
    """The log of published forecasts."""
    return read_table(spark, _table_path(folder, "forecasts", fmt), schemas.FORECASTS, fmt)


def read_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> dict[str, DataFrame]:
    """All three raw tables of ``folder``, keyed by table name."""
    return {name: read_table(spark, _table_path(folder, name, fmt), schema, fmt) for name, schema in schemas.TABLES.items()}
