"""Rotation classes, last sales and the stock-against-rotation report.

All windows are data-relative: the anchor ``L`` is the latest week in the
weekly sales, not today, and the 24-week cutoff is inclusive, so the recent
window holds 25 weekly buckets while the weekly average still divides by 24.

The anchor is a scalar subquery (``DataFrame.scalar``): Spark runs the one-row
aggregate once and folds the value into the filter, so no join or broadcast
of a bounds table is needed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.functions.measures import DEFAULT_CLASS, REVIEW_LABEL, rotation_class, weekly_average
from stockcast.functions.weeks import add_weeks

ROTATION_WEEKS = 24
MOVING_CLASSES = ("A", "B")
MIN_STOCK = 0.5


def latest_week(weekly: DataFrame) -> Column:
    """The latest week of ``weekly`` as a scalar subquery column."""
    return weekly.agg(F.max("week")).scalar()


def as_of_date(as_of) -> Column:
    """A Monday given as a Column, a ``datetime.date`` or an ISO string."""
    return as_of if isinstance(as_of, Column) else F.to_date(F.lit(str(as_of)))


def trailing_weeks(df: DataFrame, weeks: int, anchor: Column | None = None, week_col: str = "week") -> DataFrame:
    """Rows whose week lies in ``anchor - weeks .. anchor`` (inclusive, so ``weeks + 1`` buckets).

    The default anchor is the latest week of ``df`` itself, as a scalar subquery.
    """
    end = latest_week(df) if anchor is None else anchor
    return df.filter((F.col(week_col) >= add_weeks(end, -weeks)) & (F.col(week_col) <= end))


def stocked_or_moving(df: DataFrame, min_stock: float = MIN_STOCK, classes=MOVING_CLASSES) -> DataFrame:
    """Keep products holding more than ``min_stock`` units, or in ``classes`` whatever their stock.

    A product without stock rows (NULL ``on_hand``) passes only through its class.
    """
    return df.filter((F.col("on_hand") > min_stock) | F.col("cls").isin(*classes))


def _as_of_window(weekly: DataFrame, as_of) -> tuple[DataFrame, Column]:
    if as_of is None:
        return weekly, latest_week(weekly)
    anchor = as_of_date(as_of)
    return weekly.filter(F.col("week") <= anchor), anchor


def product_activity(weekly: DataFrame, weeks: int = ROTATION_WEEKS, as_of=None) -> DataFrame:
    """Per product, in one aggregation over its weekly rows up to the anchor:

    ``first_sale`` and ``last_sale`` (over all history), ``active_weeks`` (rows in the
    recent window, a week netting to 0 or less still counts), ``total_sales``
    and ``customer_weeks`` (NULL / 0 without recent rows).
    """
    rows, anchor = _as_of_window(weekly, as_of)
    recent = F.col("week") >= add_weeks(anchor, -weeks)
    return rows.groupBy("product_id").agg(
        F.min("week").alias("first_sale"),
        F.max("week").alias("last_sale"),
        F.count(F.when(recent, F.lit(1))).alias("active_weeks"),
        F.sum(F.when(recent, F.col("sales"))).alias("total_sales"),
        F.sum(F.when(recent, F.col("customers"))).alias("customer_weeks"),
    )


def with_class(activity: DataFrame, weeks: int = ROTATION_WEEKS) -> DataFrame:
    """Add ``weekly_avg`` and ``cls`` to rows of ``product_activity``."""
    return activity.withColumn("weekly_avg", weekly_average("total_sales", weeks)).withColumn("cls", rotation_class("active_weeks"))


def classify_rotation(weekly: DataFrame, weeks: int = ROTATION_WEEKS, as_of=None) -> DataFrame:
    """Class A/B/C/D of every product with a weekly row in the recent window, the only weeks that are read.

    ``as_of`` (a Monday) classifies as things stood then: only weeks up to it
    count and the window ends at it.
    """
    anchor = latest_week(weekly) if as_of is None else as_of_date(as_of)
    act = product_activity(trailing_weeks(weekly, weeks, anchor), weeks, anchor)
    return with_class(act, weeks).select("product_id", "active_weeks", "total_sales", "weekly_avg", "cls")


def classify_rotation_as_of(weekly: DataFrame, as_of, weeks: int = ROTATION_WEEKS) -> DataFrame:
    return classify_rotation(weekly, weeks, as_of).select(as_of_date(as_of).alias("as_of"), "*")


def class_transitions(weekly: DataFrame, before, after, weeks: int = ROTATION_WEEKS) -> DataFrame:
    """Rotation class of every product at two past Mondays and whether it moved.

    A product without sales in a window has class NULL there (it was not yet
    selling, or had stopped); ``moved`` compares the classes with NULLs equal.
    """
    old = classify_rotation(weekly, weeks, before).select("product_id", F.col("cls").alias("cls_before"))
    new = classify_rotation(weekly, weeks, after).select("product_id", F.col("cls").alias("cls_after"))
    both = old.join(new, "product_id", "full")
    return both.select(
        as_of_date(before).alias("before"),
        as_of_date(after).alias("after"),
        "product_id",
        "cls_before",
        "cls_after",
        (~F.col("cls_before").eqNullSafe(F.col("cls_after"))).alias("moved"),
    )


def last_sale(weekly: DataFrame) -> DataFrame:
    """Latest sales week of every product over all history."""
    return weekly.groupBy("product_id").agg(F.max("week").alias("last_sale"))


def consolidate_stock(inventory: DataFrame) -> DataFrame:
    """On-hand and reserved stock summed over warehouses and lots; reserved of only NULLs is 0."""
    return inventory.groupBy("product_id").agg(
        F.sum("on_hand").alias("on_hand"),
        F.coalesce(F.sum("reserved_quantity"), F.lit(0.0)).alias("reserved_quantity"),
    )


def product_labels(clean: DataFrame) -> DataFrame:
    """``product_id, code, desc`` of the clean catalogue, one row per catalogue row."""
    return clean.select("product_id", F.col("default_code").alias("code"), F.col("description").alias("desc"))


def rotation_report(weekly: DataFrame, inventory: DataFrame, clean: DataFrame, average: str = "sales", weeks: int = ROTATION_WEEKS) -> DataFrame:
    """Stock against rotation for every stocked or recently sold product.

    Keeps products holding more than half a unit, plus A/B products even
    without stock (dead stock and unstocked fast sellers both show). A product
    without a class is 'D'. Labels come from the clean catalogue: a repeated
    catalogue id gives one row per catalogue row, and a product without one
    (or with a NULL label) shows 'REVISAR'.

    ``average="sales"`` reports the true weekly average; ``"active_weeks"``
    reproduces the old report, which showed the active-week count there.
    """
    if average not in ("sales", "active_weeks"):
        raise ValueError("average must be 'sales' or 'active_weeks'")
    activity = with_class(product_activity(weekly, weeks), weeks)
    recent = F.col("active_weeks") > 0
    classified = activity.select(
        "product_id",
        "last_sale",
        F.when(recent, F.col("active_weeks")).alias("active_weeks"),
        F.when(recent, F.col("total_sales")).alias("total_sales"),
        F.when(recent, F.col("weekly_avg")).alias("weekly_avg"),
        F.when(recent, F.col("cls")).alias("cls"),
    )
    stock = consolidate_stock(inventory)
    both = stock.join(classified, "product_id", "full").withColumn("cls", F.coalesce(F.col("cls"), F.lit(DEFAULT_CLASS)))
    kept = stocked_or_moving(both)
    active = F.coalesce(F.col("active_weeks"), F.lit(0)).cast("bigint")
    avg = active.cast("double") if average == "active_weeks" else F.coalesce(F.col("weekly_avg"), F.lit(0.0))
    report = kept.select(
        "product_id",
        F.coalesce(F.col("on_hand"), F.lit(0.0)).alias("stock"),
        F.coalesce(F.col("reserved_quantity"), F.lit(0.0)).alias("reserved_quantity"),
        active.alias("semanas_con_venta"),
        F.col("total_sales").alias("ventas_totales"),
        avg.alias("avg_semanal"),
        "cls",
        F.col("last_sale").alias("ultima_venta"),
    )
    labelled = report.join(product_labels(clean), "product_id", "left")
    return labelled.withColumn("code", F.coalesce(F.col("code"), F.lit(REVIEW_LABEL))).withColumn(
        "desc", F.coalesce(F.col("desc"), F.lit(REVIEW_LABEL))
    )


def dead_stock(weekly: DataFrame, inventory: DataFrame, weeks: int = ROTATION_WEEKS) -> DataFrame:
    """Products holding more than half a unit with no sale in the recent window.

    ``weeks_idle`` counts whole weeks from the last sale to the anchor week;
    products that never sold have NULL there. Uncatalogued products are kept.
    """
    activity = product_activity(weekly, weeks)
    anchor = latest_week(weekly)
    stock = consolidate_stock(inventory).filter(F.col("on_hand") > MIN_STOCK)
    idle = stock.join(activity, "product_id", "left").filter(F.coalesce(F.col("active_weeks"), F.lit(0)) == 0)
    return idle.select(
        "product_id",
        F.col("on_hand").alias("stock"),
        "reserved_quantity",
        "last_sale",
        (F.datediff(anchor, F.col("last_sale")) / 7).cast("bigint").alias("weeks_idle"),
    )


def rotation_summary(rotation: DataFrame) -> DataFrame:
    """Products, total sales and active weeks per rotation class."""
    return rotation.groupBy("cls").agg(
        F.count(F.lit(1)).alias("products"),
        F.sum("total_sales").alias("total_sales"),
        F.sum("active_weeks").alias("active_weeks"),
    )


# Reference SQL (DuckDB, over ``products``, ``movements`` and ``inventory`` views), used by the tests.
def _sql_base(year: str = "iso") -> str:
    from stockcast.operators.cleaning import CLEAN_PRODUCTS_SQL
    from stockcast.operators.sales import weekly_sales_sql

    return f"""
weekly AS ({weekly_sales_sql(year)}),
clean AS ({CLEAN_PRODUCTS_SQL}),
anchor AS (SELECT max(week) AS l, max(week) - 7 * {ROTATION_WEEKS} AS start FROM weekly),
act AS (SELECT product_id, max(week) AS last_sale,
               count(*) FILTER (WHERE week >= start) AS active_weeks,
               sum(sales) FILTER (WHERE week >= start) AS total_sales,
               sum(customers) FILTER (WHERE week >= start) AS customer_weeks
        FROM weekly, anchor GROUP BY product_id),
rot AS (SELECT product_id, active_weeks, total_sales, customer_weeks,
               round_even(total_sales / {ROTATION_WEEKS} * 10, 0) / 10 AS weekly_avg,
               CASE WHEN active_weeks >= 11 THEN 'A' WHEN active_weeks >= 5 THEN 'B'
                    WHEN active_weeks >= 2 THEN 'C' ELSE 'D' END AS cls
        FROM act WHERE active_weeks > 0),
stock AS (SELECT product_id, sum(on_hand) AS on_hand, coalesce(sum(reserved_quantity), 0) AS reserved_quantity
          FROM inventory GROUP BY product_id)
"""


CLASSIFY_ROTATION_SQL = f"WITH {_sql_base()} SELECT product_id, active_weeks, total_sales, weekly_avg, cls FROM rot"

LAST_SALE_SQL = f"WITH {_sql_base()} SELECT product_id, last_sale FROM act"

CONSOLIDATE_STOCK_SQL = f"WITH {_sql_base()} SELECT * FROM stock"

ROTATION_SUMMARY_SQL = f"""WITH {_sql_base()}
SELECT cls, count(*) AS products, sum(total_sales) AS total_sales, sum(active_weeks) AS active_weeks FROM rot GROUP BY cls"""


def classify_rotation_as_of_sql(as_of: str) -> str:
    return f"""WITH {_sql_base()},
as_of_rows AS (SELECT product_id, count(*) AS active_weeks, sum(sales) AS total_sales FROM weekly
         WHERE week <= DATE '{as_of}' AND week >= DATE '{as_of}' - 7 * {ROTATION_WEEKS} GROUP BY product_id)
SELECT DATE '{as_of}' AS as_of, product_id, active_weeks, total_sales,
       round_even(total_sales / {ROTATION_WEEKS} * 10, 0) / 10 AS weekly_avg,
       CASE WHEN active_weeks >= 11 THEN 'A' WHEN active_weeks >= 5 THEN 'B'
            WHEN active_weeks >= 2 THEN 'C' ELSE 'D' END AS cls
FROM as_of_rows"""


def rotation_report_sql(year: str = "iso", average: str = "sales") -> str:
    avg = "CAST(coalesce(r.active_weeks, 0) AS DOUBLE)" if average == "active_weeks" else "coalesce(r.weekly_avg, 0)"
    return f"""WITH {_sql_base(year)},
j AS (SELECT coalesce(s.product_id, r.product_id) AS product_id, s.on_hand, s.reserved_quantity,
             r.active_weeks, r.total_sales, {avg} AS avg_semanal, coalesce(r.cls, 'D') AS cls
      FROM stock s FULL JOIN rot r ON s.product_id = r.product_id)
SELECT j.product_id, coalesce(j.on_hand, 0) AS stock, coalesce(j.reserved_quantity, 0) AS reserved_quantity,
       CAST(coalesce(j.active_weeks, 0) AS BIGINT) AS semanas_con_venta, j.total_sales AS ventas_totales,
       j.avg_semanal, j.cls, a.last_sale AS ultima_venta,
       coalesce(c.default_code, 'REVISAR') AS code, coalesce(c.description, 'REVISAR') AS "desc"
FROM j LEFT JOIN act a ON j.product_id = a.product_id LEFT JOIN clean c ON j.product_id = c.product_id
WHERE j.on_hand > 0.5 OR j.cls IN ('A', 'B')"""


ROTATION_REPORT_SQL = rotation_report_sql()
ROTATION_REPORT_LEGACY_SQL = rotation_report_sql("calendar", "active_weeks")

DEAD_STOCK_SQL = f"""WITH {_sql_base()}
SELECT s.product_id, s.on_hand AS stock, s.reserved_quantity, a.last_sale,
       CAST((anchor.l - a.last_sale) // 7 AS BIGINT) AS weeks_idle
FROM stock s LEFT JOIN act a ON s.product_id = a.product_id, anchor
WHERE s.on_hand > 0.5 AND coalesce(a.active_weeks, 0) = 0"""


def class_transitions_sql(before: str, after: str) -> str:
    def cls(n: str) -> str:
        return f"CASE WHEN {n} >= 11 THEN 'A' WHEN {n} >= 5 THEN 'B' WHEN {n} >= 2 THEN 'C' WHEN {n} >= 1 THEN 'D' END"

    def window(at: str) -> str:
        return f"""SELECT product_id, count(*) AS n FROM weekly
        WHERE week <= DATE '{at}' AND week >= DATE '{at}' - 7 * {ROTATION_WEEKS} GROUP BY product_id"""

    return f"""WITH {_sql_base()}, b AS ({window(before)}), a AS ({window(after)}),
t AS (SELECT coalesce(b.product_id, a.product_id) AS product_id, {cls("b.n")} AS cls_before, {cls("a.n")} AS cls_after
      FROM b FULL JOIN a ON b.product_id = a.product_id)
SELECT DATE '{before}' AS before, DATE '{after}' AS after, product_id, cls_before, cls_after,
       cls_before IS DISTINCT FROM cls_after AS moved FROM t"""
