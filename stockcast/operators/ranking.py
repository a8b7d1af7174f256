"""Sales ranking, replenishment parameters and sales without a catalogue row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.measures import REVIEW_LABEL
from stockcast.functions.weeks import add_weeks
from stockcast.operators.rotation import ROTATION_WEEKS, latest_week, product_activity, product_labels, with_class


def product_parameters(clean: DataFrame) -> DataFrame:
    """Cleaned lead time and order multiple of every clean catalogue row."""
    return clean.select("product_id", "default_code", "sale_delay", "multiple")


def valid_labels(df: DataFrame, cols=("code", "desc")) -> DataFrame:
    """Drop rows whose label is NULL, exactly 'REVISAR' or exactly ''."""
    cond = None
    for c in cols:
        ok = F.col(c).isNotNull() & ~F.col(c).isin(REVIEW_LABEL, "")
        cond = ok if cond is None else cond & ok
    return df.filter(cond)


def top_sales(weekly: DataFrame, clean: DataFrame, weeks: int = ROTATION_WEEKS) -> DataFrame:
    """Recently sold, properly labelled products ranked by order-line frequency.

    ``weekly`` has the number of order ``lines``. ``frecuencia_venta`` counts consolidated order lines whose week is in the
    recent window (not raw moves). ``clientes_unicos`` sums the weekly distinct
    customers, so one customer buying in three weeks counts three times.
    There is no row limit: every qualifying product is ranked.
    """
    activity = with_class(product_activity(weekly, weeks), weeks).filter(F.col("active_weeks") > 0)
    start = add_weeks(latest_week(weekly), -weeks)
    frequency = weekly.filter(F.col("week") >= start).groupBy("product_id").agg(F.sum("lines").alias("frecuencia_venta"))
    ranked = (
        activity.join(frequency, "product_id", "left")
        .join(product_labels(clean), "product_id", "left")
        .select(
            "product_id",
            F.col("total_sales").alias("ventas_totales"),
            F.coalesce(F.col("frecuencia_venta"), F.lit(0)).cast("bigint").alias("frecuencia_venta"),
            F.col("customer_weeks").cast("bigint").alias("clientes_unicos"),
            "code",
            "desc",
            "cls",
            F.col("weekly_avg").alias("avg_semanal"),
        )
    )
    return valid_labels(ranked).orderBy(F.desc("frecuencia_venta"), F.asc("product_id"))


def uncatalogued_sales(weekly: DataFrame, products: DataFrame, clean: DataFrame) -> DataFrame:
    """Selling products without a clean catalogue row, with lines, all-time sales and last week."""
    sold = weekly.groupBy("product_id").agg(F.sum("sales").alias("total_sales"), F.max("week").alias("last_sale"), F.sum("lines").alias("lines"))
    missing = sold.join(clean.select("product_id"), "product_id", "left_anti")
    raw_ids = products.select("product_id").distinct().withColumn("in_raw_catalogue", F.lit(True))
    return (
        missing.join(raw_ids, "product_id", "left")
        .select(
            "product_id",
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            "total_sales",
            "last_sale",
            F.coalesce(F.col("in_raw_catalogue"), F.lit(False)).alias("in_raw_catalogue"),
        )
    )


# Reference SQL (DuckDB), used by the tests.
def _base():
    from stockcast.operators.rotation import _sql_base
    from stockcast.operators.sales import ISO_WEEK_SQL, ORDER_LINES_SQL

    return f"""{_sql_base()}, lines AS ({ORDER_LINES_SQL}),
freq AS (SELECT product_id, count(*) AS frecuencia_venta FROM lines, anchor
         WHERE {ISO_WEEK_SQL.format(d="date")} >= anchor.start GROUP BY product_id)"""


TOP_SALES_SQL = f"""WITH {_base()}
SELECT r.product_id, r.total_sales AS ventas_totales, CAST(coalesce(f.frecuencia_venta, 0) AS BIGINT) AS frecuencia_venta,
       CAST(r.customer_weeks AS BIGINT) AS clientes_unicos, c.default_code AS code, c.description AS "desc",
       r.cls, r.weekly_avg AS avg_semanal
FROM rot r LEFT JOIN freq f ON r.product_id = f.product_id LEFT JOIN clean c ON r.product_id = c.product_id
WHERE c.default_code IS NOT NULL AND c.description IS NOT NULL
  AND c.default_code NOT IN ('REVISAR', '') AND c.description NOT IN ('REVISAR', '')"""

PRODUCT_PARAMETERS_SQL = f"""WITH {_base()} SELECT product_id, default_code, sale_delay, multiple FROM clean"""

UNCATALOGUED_SALES_SQL = f"""WITH {_base()},
sold AS (SELECT product_id, sum(sales) AS total_sales, max(week) AS last_sale FROM weekly GROUP BY product_id),
n AS (SELECT product_id, count(*) AS lines FROM lines GROUP BY product_id)
SELECT s.product_id, CAST(coalesce(n.lines, 0) AS BIGINT) AS lines, s.total_sales, s.last_sale,
       s.product_id IN (SELECT product_id FROM products) AS in_raw_catalogue
FROM sold s LEFT JOIN n ON s.product_id = n.product_id
WHERE s.product_id NOT IN (SELECT product_id FROM clean)"""
