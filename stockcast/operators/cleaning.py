"""Catalogue cleaning and catalogue data-quality reports.

Cleaning rules, applied in order to every catalogue row:

1. drop rows without ``default_code``, ``vendor_id`` or ``multiple``
   (an empty or blank code is present and stays);
2. a lead time (``sale_delay``) of at most 10 days becomes 11; 10.5 stays;
3. drop rows whose lead time is missing or above 365 days;
4. an order ``multiple`` of exactly 0 becomes 1; negatives stay.

Nothing is deduplicated: a re-exported product id keeps every row, and the
``duplicate_product_ids`` report shows where that multiplies report rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REQUIRED_PRODUCT_FIELDS = ("default_code", "vendor_id", "multiple")
LEAD_TIME_FLOOR_AT_MOST = 10.0
LEAD_TIME_FLOOR_TO = 11.0
LEAD_TIME_MAX_DAYS = 365.0


def require_fields(df: DataFrame, cols) -> DataFrame:
    """Drop rows where any of ``cols`` is NULL."""
    return df.na.drop(how="any", subset=list(cols))


def floor_lead_time(df: DataFrame, at_most: float = LEAD_TIME_FLOOR_AT_MOST, to: float = LEAD_TIME_FLOOR_TO) -> DataFrame:
    c = F.col("sale_delay")
    return df.withColumn("sale_delay", F.when(c <= at_most, F.lit(to)).otherwise(c))


def limit_lead_time(df: DataFrame, max_days: float = LEAD_TIME_MAX_DAYS) -> DataFrame:
    """Keep rows with a known lead time of at most ``max_days`` (NULL fails the filter)."""
    return df.filter(F.col("sale_delay") <= max_days)


def default_multiple(df: DataFrame) -> DataFrame:
    c = F.col("multiple")
    return df.withColumn("multiple", F.when(c == 0, F.lit(1.0)).otherwise(c))


def clean_products(products: DataFrame) -> DataFrame:
    """The clean catalogue: one row per surviving input row, columns in input order."""
    out = require_fields(products, REQUIRED_PRODUCT_FIELDS)
    out = floor_lead_time(out)
    out = limit_lead_time(out)
    out = default_multiple(out)
    return out.select(*products.columns)


def product_reject_reason() -> F.Column:
    """First cleaning rule a raw catalogue row fails, or NULL when it survives."""
    return (
        F.when(F.col("default_code").isNull(), F.lit("missing_code"))
        .when(F.col("vendor_id").isNull(), F.lit("missing_vendor"))
        .when(F.col("multiple").isNull(), F.lit("missing_multiple"))
        .when(F.col("sale_delay").isNull(), F.lit("missing_lead_time"))
        .when(F.col("sale_delay") > LEAD_TIME_MAX_DAYS, F.lit("lead_time_over_365"))
    )


def product_rejects(products: DataFrame) -> DataFrame:
    """Raw rows that cleaning removes, unchanged, with the first rule they fail.

    Rows of ``clean_products`` plus rows of this table equal the input rows.
    """
    return products.withColumn("reason", product_reject_reason()).filter(F.col("reason").isNotNull())


def duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Catalogue ids on two or more rows: row count, distinct versions, rows that survive cleaning.

    One aggregation by ``product_id``; distinct versions compare all six
    columns with NULLs equal (a struct never is NULL itself).
    """
    survives = product_reject_reason().isNull()
    whole_row = F.struct(*[F.col(c) for c in products.columns])
    return (
        products.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(whole_row).alias("versions"),
            F.count(F.when(survives, F.lit(1))).alias("clean_rows"),
        )
        .filter(F.col("rows") >= 2)
    )


# Reference SQL (DuckDB, over a ``products`` view) of the cleaning rules, used by the tests.
CLEAN_PRODUCTS_SQL = """
SELECT product_id, default_code, description, vendor_id,
       CASE WHEN multiple = 0 THEN 1.0 ELSE multiple END AS multiple,
       CASE WHEN sale_delay <= 10 THEN 11.0 ELSE sale_delay END AS sale_delay
FROM products
WHERE default_code IS NOT NULL AND vendor_id IS NOT NULL AND multiple IS NOT NULL
  AND (CASE WHEN sale_delay <= 10 THEN 11.0 ELSE sale_delay END) <= 365
"""

PRODUCT_REJECTS_SQL = """
SELECT * FROM (
  SELECT *, CASE WHEN default_code IS NULL THEN 'missing_code'
                 WHEN vendor_id IS NULL THEN 'missing_vendor'
                 WHEN multiple IS NULL THEN 'missing_multiple'
                 WHEN sale_delay IS NULL THEN 'missing_lead_time'
                 WHEN sale_delay > 365 THEN 'lead_time_over_365' END AS reason
  FROM products) WHERE reason IS NOT NULL
"""

DUPLICATE_PRODUCT_IDS_SQL = f"""
WITH clean AS ({CLEAN_PRODUCTS_SQL}),
raw AS (SELECT product_id, count(*) AS rows FROM products GROUP BY product_id),
versions AS (SELECT product_id, count(*) AS versions FROM (SELECT DISTINCT * FROM products) GROUP BY product_id),
kept AS (SELECT product_id, count(*) AS clean_rows FROM clean GROUP BY product_id)
SELECT r.product_id, r.rows, v.versions, coalesce(k.clean_rows, 0) AS clean_rows
FROM raw r JOIN versions v USING (product_id) LEFT JOIN kept k USING (product_id)
WHERE r.rows >= 2
"""
