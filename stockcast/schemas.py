"""Declared schemas of the three raw ERP tables and of the derived tables.

Raw inputs are read with these schemas instead of inferring them, so a file
with a missing or re-typed column fails at read time rather than deep inside
a report.
"""

from pyspark.sql import types as T

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("default_code", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("vendor_id", T.LongType()),
        T.StructField("multiple", T.DoubleType()),
        T.StructField("sale_delay", T.DoubleType()),
    ]
)

MOVEMENTS = T.StructType(
    [
        T.StructField("mov_id", T.LongType()),
        T.StructField("so", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("wh_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_qty", T.DoubleType()),
        T.StructField("date", T.TimestampNTZType()),
    ]
)

INVENTORY = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("wh_id", T.LongType()),
        T.StructField("on_hand", T.DoubleType()),
        T.StructField("reserved_quantity", T.DoubleType()),
    ]
)

ORDER_LINES = T.StructType(
    [
        T.StructField("so", T.StringType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("mov_id", T.LongType()),
        T.StructField("wh_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("product_qty", T.DoubleType()),
        T.StructField("date", T.TimestampNTZType()),
    ]
)

WEEKLY_SALES = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("week", T.DateType()),
        T.StructField("sales", T.DoubleType()),
        T.StructField("customers", T.LongType()),
    ]
)

FORECASTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("published", T.DateType()),
        T.StructField("week", T.DateType()),
        T.StructField("forecast", T.DoubleType()),
        T.StructField("model", T.StringType()),
        T.StructField("mse", T.DoubleType()),
    ]
)

TABLES = {"products": PRODUCTS, "movements": MOVEMENTS, "inventory": INVENTORY}
