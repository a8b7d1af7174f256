"""Who buys: how many customers a product reaches over time, and who has stopped buying it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.weeks import add_weeks, week_start
from stockcast.operators.approx import WEEKLY_LOG_REGISTERS
from stockcast.operators.rotation import ROTATION_WEEKS, latest_week
from stockcast.operators.sales import ISO_WEEK_SQL, ORDER_LINES_SQL

LEAST_WEEKS = 5


def weekly_summary(lines: DataFrame, log_registers: int = WEEKLY_LOG_REGISTERS) -> DataFrame:
    """Weekly sales per product with exact ``customers`` and ``lines``, and ``buyers``, a sketch of the distinct customers.

    Exact counts of several weeks can't be added up, as a customer may buy in
    each of them. Sketches can be merged, so any span of weeks can be answered
    from this table without the order lines.
    """
    bought = lines.groupBy("product_id", week_start("date").alias("week"), "customer_id").agg(F.sum("product_qty").alias("sales"), F.count("*").alias("lines"))
    return bought.groupBy("product_id", "week").agg(
        F.sum("sales").alias("sales"), F.count("customer_id").alias("customers"), F.sum("lines").alias("lines"), F.hll_sketch_agg("customer_id", log_registers).alias("buyers")
    )


def customer_reach(summary: DataFrame, weeks: int = ROTATION_WEEKS) -> DataFrame:
    """Order lines and approximate distinct customers of each product, over the span of weeks that ends at each recent week.

    There is a row for each of the last ``weeks + 1`` weeks whose span has a
    line of the product. Each stored week is merged into the spans it lies in.
    """
    last = latest_week(summary)
    ends = F.sequence(F.greatest("week", add_weeks(last, -weeks)), F.least(add_weeks("week", weeks), last), F.expr("INTERVAL 7 DAYS"))
    recent = summary.where(F.col("week") >= add_weeks(last, -2 * weeks))
    spans = recent.select("product_id", "lines", "buyers", F.explode(ends).alias("week"))
    return spans.groupBy("product_id", "week").agg(F.sum("lines").alias("lines"), F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers_approx"))


def lapsed_buyers(lines: DataFrame, least_weeks: int = LEAST_WEEKS) -> DataFrame:
    """Customers who bought a product in at least ``least_weeks`` weeks and have been silent longer than ever between two of them.

    Returns lines are no purchase, but they count for the latest week of all
    sales, up to which silence is measured. A pair of customer and product has
    at most one entry for each week of the calendar, so its list of weeks stays short.
    """
    dated = lines.withColumn("week", week_start("date"))
    pairs = dated.where("product_qty > 0").groupBy("customer_id", "product_id").agg(F.sort_array(F.collect_set("week")).alias("weeks"), F.sum("product_qty").alias("total_qty"))
    size = F.size("weeks")
    gaps = F.transform(F.sequence(F.lit(1), size - 1), lambda i: F.date_diff(F.get("weeks", i), F.get("weeks", i - 1)) / 7)
    regular = pairs.where(size >= max(2, least_weeks)).withColumn("longest_gap", F.array_max(gaps).cast("long")).withColumn("last_week", F.array_max("weeks"))
    silent = regular.withColumn("silent_weeks", (F.date_diff(latest_week(dated), "last_week") / 7).cast("long"))
    return silent.where("silent_weeks > longest_gap").select("customer_id", "product_id", size.cast("long").alias("weeks_bought"), "last_week", "longest_gap", "silent_weeks", "total_qty")


LAPSED_BUYERS_SQL = f"""
WITH lines AS (SELECT *, {ISO_WEEK_SQL.format(d="date")} AS week FROM ({ORDER_LINES_SQL})),
bought AS (SELECT customer_id, product_id, week, sum(product_qty) AS qty FROM lines WHERE product_qty > 0 GROUP BY ALL),
gaps AS (SELECT *, (week - lag(week) OVER (PARTITION BY customer_id, product_id ORDER BY week)) // 7 AS gap FROM bought)
SELECT customer_id, product_id, count(*) AS weeks_bought, max(week) AS last_week, max(gap) AS longest_gap,
       ((SELECT max(week) FROM lines) - max(week)) // 7 AS silent_weeks, sum(qty) AS total_qty
FROM gaps GROUP BY customer_id, product_id
HAVING count(*) >= {LEAST_WEEKS} AND ((SELECT max(week) FROM lines) - max(week)) // 7 > max(gap)
"""
