"""How stock should be spread over the warehouses, as a basis for transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.weeks import iso_week_start
from stockcast.operators.rotation import ROTATION_WEEKS, trailing_weeks


def warehouse_sales(lines: DataFrame) -> DataFrame:
    """Quantity sold per product, warehouse and ISO week; lines without a warehouse form groups of their own."""
    return lines.groupBy("product_id", "wh_id", iso_week_start("date").alias("week")).agg(F.sum("product_qty").alias("sales"))


def warehouse_rebalance(sold: DataFrame, inventory: DataFrame, weeks: int = ROTATION_WEEKS) -> DataFrame:
    """Per product and warehouse, its free stock and the part of the product's stock that it should hold.

    ``sold`` are rows of ``warehouse_sales``. The free stock of a product, summed
    over its warehouses, is split in proportion to their sales in the recent
    window; a warehouse with more returns than sales counts as one without
    sales. Products without free stock or without sales are left out, as are
    rows that name no warehouse.
    """
    keys = ["product_id", "wh_id"]
    recent = trailing_weeks(sold, weeks).filter(F.col("wh_id").isNotNull()).groupBy(*keys).agg(F.greatest(F.sum("sales"), F.lit(0.0)).alias("sales"))
    free = F.sum("on_hand") - F.coalesce(F.sum("reserved_quantity"), F.lit(0.0))
    stock = inventory.filter(F.col("wh_id").isNotNull()).groupBy(*keys).agg(free.alias("available"))
    product = Window.partitionBy("product_id")  # as many rows as there are warehouses
    return (
        stock.join(recent, keys, "full")
        .na.fill(0.0, ["available", "sales"])
        .withColumn("all_stock", F.sum("available").over(product))
        .withColumn("all_sales", F.sum("sales").over(product))
        .filter((F.col("all_stock") > 0) & (F.col("all_sales") > 0))
        .select(*keys, "available", "sales", (F.col("all_stock") * F.col("sales") / F.col("all_sales")).alias("target"))
    )
