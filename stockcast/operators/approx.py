"""Approximate aggregates for very large histories.

Distinct customers use HyperLogLog sketches and the
weekly-sales percentiles use Spark's quantile sketch (``percentile_approx``).
Both are mergeable sketches: Spark builds them map-side and merges them after
the shuffle, so memory per group stays fixed however many rows a hot product
or class has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.weeks import add_weeks, week_start
from stockcast.operators.rotation import ROTATION_WEEKS, classify_rotation, latest_week, trailing_weeks

# A sketch starts as a short list and only grows to 2 ** 12 or 2 ** 14 registers with
# its group, so the many groups with few customers stay small.
WEEKLY_LOG_REGISTERS = 12
RECENT_LOG_REGISTERS = 14
QUANTILES = (0.5, 0.9, 0.99)
QUANTILE_ACCURACY = 10000


def approx_weekly_customers(lines: DataFrame, year: str = "iso", log_registers: int = WEEKLY_LOG_REGISTERS) -> DataFrame:
    """Weekly sales with an approximate distinct-customer count per product and week."""
    return (
        lines.withColumn("week", week_start("date", year))
        .groupBy("product_id", "week")
        .agg(F.sum("product_qty").alias("sales"), F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_registers)).alias("customers_approx"))
    )


def approx_recent_customers(lines: DataFrame, weeks: int = ROTATION_WEEKS, year: str = "iso", log_registers: int = RECENT_LOG_REGISTERS, last_day: Column | None = None) -> DataFrame:
    """Per product, its order lines in the recent window and the approximate number of distinct buyers.

    Unlike the customer-weeks of the sales ranking, a customer counts once
    however many weeks they bought. ``last_day`` is the latest day of all sales;
    without it the order lines are read once more to find it.
    """
    dated = lines.withColumn("week", week_start("date", year))
    last = latest_week(dated) if last_day is None else week_start(last_day, year)
    recent = dated.filter(F.col("week") >= add_weeks(last, -weeks))
    customers = F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", log_registers))
    return recent.groupBy("product_id").agg(F.count(F.lit(1)).alias("lines"), customers.alias("customers_approx"))


def weekly_sales_quantiles(weekly: DataFrame, weeks: int = ROTATION_WEEKS, quantiles=QUANTILES, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate percentiles of weekly sales per rotation class over the recent window.

    Only weeks with sales rows count; no zero weeks are added.
    """
    recent = trailing_weeks(weekly, weeks).join(classify_rotation(weekly, weeks).select("product_id", "cls"), "product_id")
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    per_class = recent.groupBy("cls").agg(
        F.count(F.lit(1)).alias("rows"), F.percentile_approx("sales", qs, accuracy).alias("values")
    )
    z = F.arrays_zip(qs.alias("q"), F.col("values").alias("value"))
    return per_class.select("cls", F.inline(z), "rows").select("cls", "q", "rows", "value")
