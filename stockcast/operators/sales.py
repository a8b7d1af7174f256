"""From sales movements to order lines and weekly demand.

A sales order line ``(so, product_id)`` often ships as several stock moves
days or weeks apart. The line is consolidated first (quantities summed, dated
by its *last* move) and only then bucketed by week, so a split delivery lands
wholly in the week of its last move.

``so`` is compared exactly: a lower-case or space-padded order number is a
different order. Rows without order, customer or product cannot reach weekly
demand; ``movement_rejects`` lists them with the reason instead of losing them
silently.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.weeks import calendar_parts, calendar_week_start, iso_week_start, week_start

LINE_KEYS = ("so", "product_id")


def usable_movements(movements: DataFrame) -> DataFrame:
    """Movements that name an order, a customer and a product."""
    return movements.filter(F.col("so").isNotNull() & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())


def line_state(rows: DataFrame, order_by: str = "mov_id") -> DataFrame:
    """Mergeable per-line state of usable movement rows, one row per ``(so, product_id)``.

    Besides the order-line columns it keeps ``wh_mov`` (the move that chose
    ``wh_id``) so that two states of the same line (say, from two batches)
    combine exactly with ``merge_line_states``. ``date`` is NULL while no move
    of the line is dated.
    """
    order = F.col(order_by)
    wh_order = F.when(F.col("wh_id").isNotNull(), order)
    return rows.groupBy(*LINE_KEYS).agg(
        F.min("mov_id").alias("mov_id"),
        F.min_by("wh_id", wh_order).alias("wh_id"),
        F.min(wh_order).alias("wh_mov"),
        F.min_by("customer_id", order).alias("customer_id"),
        F.sum("product_qty").alias("product_qty"),
        F.max("date").alias("date"),
    )


def merge_line_states(states: DataFrame) -> DataFrame:
    """Combine several ``line_state`` rows per line into one (min, min-by, sum and max all merge)."""
    return states.groupBy(*LINE_KEYS).agg(
        F.min("mov_id").alias("mov_id"),
        F.min_by("wh_id", "wh_mov").alias("wh_id"),
        F.min("wh_mov").alias("wh_mov"),
        F.min_by("customer_id", "mov_id").alias("customer_id"),
        F.sum("product_qty").alias("product_qty"),
        F.max("date").alias("date"),
    )


LINE_COLUMNS = ("so", "product_id", "mov_id", "wh_id", "customer_id", "product_qty", "date")


def order_lines(movements: DataFrame, order_by: str = "mov_id") -> DataFrame:
    """One row per ``(so, product_id)`` with a dated move.

    ``mov_id`` is the smallest id, ``wh_id`` the warehouse of the earliest move
    that names one, ``customer_id`` that of the earliest move, ``product_qty``
    the sum of every move (repeats, zeros and returns included) and ``date`` the
    latest move date. All aggregates are mergeable, so Spark combines them
    map-side before the shuffle and a hot order line never lands whole on one
    task.
    """
    return line_state(usable_movements(movements), order_by).filter(F.col("date").isNotNull()).select(*LINE_COLUMNS)


def weekly_sales(lines: DataFrame, year: str = "iso", count_lines: bool = False) -> DataFrame:
    """Summed quantity and distinct customers per product and week bucket.

    ``year="iso"`` buckets by the Monday of the ISO week; ``year="calendar"``
    reproduces the old workbook bucket (calendar year with ISO week number).
    The distinct count is planned by Spark as a two-level aggregation keyed by
    ``(product_id, week, customer_id)``, so it also combines map-side.
    ``count_lines`` adds ``lines``, the number of order lines.
    """
    counts = [F.count(F.lit(1)).alias("lines")] if count_lines else []
    return (
        lines.withColumn("week", week_start("date", year))
        .groupBy("product_id", "week")
        .agg(
            F.sum("product_qty").alias("sales"),
            F.count_distinct("customer_id").alias("customers"),
            *counts,
        )
    )


def movement_rejects(movements: DataFrame) -> DataFrame:
    """Movement rows that cannot reach weekly demand, each with the first reason.

    ``missing_date`` rejects every row of an order line none of whose usable
    moves has a date; a NULL-dated move of a dated line is kept.
    """
    early = (
        F.when(F.col("so").isNull(), F.lit("missing_so"))
        .when(F.col("customer_id").isNull(), F.lit("missing_customer"))
        .when(F.col("product_id").isNull(), F.lit("missing_product"))
    )
    flagged = movements.withColumn("reason", early).filter(F.col("reason").isNotNull())
    usable = usable_movements(movements)
    undated_lines = usable.groupBy(*LINE_KEYS).agg(F.max("date").alias("last")).filter(F.col("last").isNull()).select(*LINE_KEYS)
    undated = usable.filter(F.col("date").isNull()).join(undated_lines, list(LINE_KEYS), "left_semi").withColumn("reason", F.lit("missing_date"))
    return flagged.unionByName(undated)


def duplicate_movements(movements: DataFrame) -> DataFrame:
    """Movement ids on two or more rows, with their copy count and whether all copies agree.

    Copies agree when the smallest and largest whole-row struct are equal
    (NULLs compare equal), which Spark computes with partial aggregation even
    when one id carries a large share of the table.
    """
    whole_row = F.struct(*[F.col(c) for c in movements.columns])
    return (
        movements.groupBy("mov_id")
        .agg(F.count(F.lit(1)).alias("copies"), F.min(whole_row).alias("lo"), F.max(whole_row).alias("hi"))
        .filter(F.col("copies") >= 2)
        .select("mov_id", "copies", F.col("lo").eqNullSafe(F.col("hi")).alias("identical"))
    )


def split_order_lines(movements: DataFrame) -> DataFrame:
    """Dated order lines that shipped as two or more distinct moves.

    ``moved_week`` is true when the first move's ISO week differs from the
    line's week, i.e. when consolidation moved quantity to a later week.
    """
    return (
        usable_movements(movements)
        .groupBy(*LINE_KEYS)
        .agg(
            F.count_distinct("mov_id").alias("moves"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .filter(F.col("last_date").isNotNull() & (F.col("moves") >= 2))
        .withColumn("week", iso_week_start("last_date"))
        .withColumn("moved_week", iso_week_start("first_date") != F.col("week"))
    )


def week_buckets(movements: DataFrame) -> DataFrame:
    """Every distinct movement day with its calendar parts and both week buckets."""
    days = movements.select(F.to_date("date").alias("day")).filter(F.col("day").isNotNull()).distinct()
    year, iso_week, month = calendar_parts("day")
    return days.select(
        "day",
        year.alias("year"),
        iso_week.alias("iso_week"),
        month.alias("month"),
        iso_week_start("day").alias("iso_week_start"),
        calendar_week_start("day").alias("calendar_week_start"),
    )


# Reference SQL (DuckDB, over a ``movements`` view), used by the tests.
ORDER_LINES_SQL = """
SELECT so, product_id, min(mov_id) AS mov_id,
       arg_min(wh_id, mov_id) FILTER (WHERE wh_id IS NOT NULL) AS wh_id,
       arg_min(customer_id, mov_id) AS customer_id,
       sum(product_qty) AS product_qty, max(date) AS date
FROM movements
WHERE so IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY so, product_id
HAVING max(date) IS NOT NULL
"""

ISO_WEEK_SQL = "CAST(date_trunc('week', CAST({d} AS DATE)) AS DATE)"
CALENDAR_WEEK_SQL = (
    "CAST(CAST(date_trunc('week', make_date(year(CAST({d} AS DATE)), 1, 4)) AS DATE)"
    " + CAST(7 * (weekofyear(CAST({d} AS DATE)) - 1) AS INTEGER) AS DATE)"
)


def weekly_sales_sql(year: str = "iso") -> str:
    week = (ISO_WEEK_SQL if year == "iso" else CALENDAR_WEEK_SQL).format(d="date")
    return f"""
SELECT product_id, {week} AS week, sum(product_qty) AS sales, count(DISTINCT customer_id) AS customers
FROM ({ORDER_LINES_SQL}) GROUP BY 1, 2
"""


WEEKLY_SALES_SQL = weekly_sales_sql("iso")
WEEKLY_SALES_CALENDAR_YEAR_SQL = weekly_sales_sql("calendar")

MOVEMENT_REJECTS_SQL = """
WITH usable AS (SELECT * FROM movements WHERE so IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL),
undated AS (SELECT so, product_id FROM usable GROUP BY so, product_id HAVING max(date) IS NULL)
SELECT *, CASE WHEN so IS NULL THEN 'missing_so' WHEN customer_id IS NULL THEN 'missing_customer'
               ELSE 'missing_product' END AS reason
FROM movements WHERE so IS NULL OR customer_id IS NULL OR product_id IS NULL
UNION ALL
SELECT u.*, 'missing_date' AS reason FROM usable u SEMI JOIN undated d ON u.so = d.so AND u.product_id = d.product_id
"""

DUPLICATE_MOVEMENTS_SQL = """
WITH versions AS (SELECT mov_id, count(*) AS versions FROM (SELECT DISTINCT * FROM movements) GROUP BY mov_id)
SELECT mov_id, count(*) AS copies, any_value(v.versions) = 1 AS identical
FROM movements JOIN versions v USING (mov_id)
GROUP BY mov_id HAVING count(*) >= 2
"""

SPLIT_ORDER_LINES_SQL = f"""
SELECT so, product_id, count(DISTINCT mov_id) AS moves, min(date) AS first_date, max(date) AS last_date,
       {ISO_WEEK_SQL.format(d="max(date)")} AS week,
       {ISO_WEEK_SQL.format(d="min(date)")} <> {ISO_WEEK_SQL.format(d="max(date)")} AS moved_week
FROM movements
WHERE so IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
GROUP BY so, product_id
HAVING max(date) IS NOT NULL AND count(DISTINCT mov_id) >= 2
"""

WEEK_BUCKETS_SQL = f"""
SELECT day, CAST(year(day) AS INTEGER) AS year, CAST(weekofyear(day) AS INTEGER) AS iso_week,
       CAST(month(day) AS INTEGER) AS month,
       {ISO_WEEK_SQL.format(d="day")} AS iso_week_start, {CALENDAR_WEEK_SQL.format(d="day")} AS calendar_week_start
FROM (SELECT DISTINCT CAST(date AS DATE) AS day FROM movements WHERE date IS NOT NULL)
"""
