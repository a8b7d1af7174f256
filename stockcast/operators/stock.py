"""Stock exports and stock data-quality reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.measures import warehouse_label


def warehouse_stock(inventory: DataFrame) -> DataFrame:
    """Every raw stock row, unchanged, with a readable warehouse label in ``almacen``."""
    return inventory.select("product_id", "wh_id", "on_hand", "reserved_quantity", warehouse_label("wh_id").alias("almacen"))


def stock_by_warehouse(inventory: DataFrame) -> DataFrame:
    """Rows, distinct products and summed quantities per warehouse; NULL warehouses form one group."""
    return (
        inventory.groupBy("wh_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("product_id").alias("products"),
            F.sum("on_hand").alias("on_hand"),
            F.coalesce(F.sum("reserved_quantity"), F.lit(0.0)).alias("reserved_quantity"),
        )
        .withColumn("warehouse", warehouse_label("wh_id"))
    )


def uncatalogued_stock(inventory: DataFrame, products: DataFrame, clean: DataFrame) -> DataFrame:
    """Stock held for products without a clean catalogue row, flagged when cleaning removed them."""
    held = inventory.groupBy("product_id").agg(F.count(F.lit(1)).alias("rows"), F.sum("on_hand").alias("on_hand"))
    missing = held.join(clean.select("product_id"), "product_id", "left_anti")
    raw_ids = products.select("product_id").distinct().withColumn("in_raw_catalogue", F.lit(True))
    return missing.join(raw_ids, "product_id", "left").select(
        "product_id", "rows", "on_hand", F.coalesce(F.col("in_raw_catalogue"), F.lit(False)).alias("in_raw_catalogue")
    )


# Reference SQL (DuckDB), used by the tests.
WAREHOUSE_STOCK_SQL = """
SELECT product_id, wh_id, on_hand, reserved_quantity,
       CASE WHEN wh_id IS NOT NULL THEN 'Almacén ' || CAST(wh_id AS VARCHAR) END AS almacen
FROM inventory
"""

STOCK_BY_WAREHOUSE_SQL = """
SELECT wh_id, count(*) AS rows, count(DISTINCT product_id) AS products, sum(on_hand) AS on_hand,
       coalesce(sum(reserved_quantity), 0) AS reserved_quantity,
       CASE WHEN wh_id IS NOT NULL THEN 'Almacén ' || CAST(wh_id AS VARCHAR) END AS warehouse
FROM inventory GROUP BY wh_id
"""


def _uncatalogued_stock_sql():
    from stockcast.operators.cleaning import CLEAN_PRODUCTS_SQL

    return f"""WITH clean AS ({CLEAN_PRODUCTS_SQL})
SELECT product_id, count(*) AS rows, sum(on_hand) AS on_hand,
       product_id IN (SELECT product_id FROM products) AS in_raw_catalogue
FROM inventory WHERE product_id NOT IN (SELECT product_id FROM clean) GROUP BY product_id"""


UNCATALOGUED_STOCK_SQL = _uncatalogued_stock_sql()
