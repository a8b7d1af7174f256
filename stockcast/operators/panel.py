"""The data-relative sales calendar, the dense A/B demand panel and its features.

Only A/B products are forecast. They all share one calendar of Mondays that
ends at the latest A/B sales week and starts 78 weeks earlier (79 buckets),
or at the first A/B sales week when history is shorter, so weeks before a
launch or after a product stopped selling are zeros.

The panel is built without a cross join: each product's sparse weekly rows
inside the calendar (at most 79 per product, a proven bound) are gathered into
a week-keyed map by one shuffle on ``product_id``, and the dense series is
read from that map along ``sequence(panel_start, last, 7 days)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockcast.functions.weeks import add_weeks, mondays
from stockcast.operators.rotation import MOVING_CLASSES, ROTATION_WEEKS, product_activity, with_class

PANEL_WEEKS = 78
CHART_WEEKS = 13
EWM_SPANS = (4, 8, 16)
ROLLING_SIZES = (4, 8)
FEATURES = ("ewm_4", "ewm_8", "ewm_16", "rolling_4", "rolling_8", "customers", "iso_week", "month")


def moving_activity(weekly: DataFrame, classes=MOVING_CLASSES) -> DataFrame:
    """``product_activity`` rows (with class) of the products in ``classes``."""
    activity = with_class(product_activity(weekly, ROTATION_WEEKS), ROTATION_WEEKS)
    return activity.filter((F.col("active_weeks") > 0) & F.col("cls").isin(*classes))


def calendar_bounds(weekly: DataFrame, panel_weeks: int = PANEL_WEEKS, chart_weeks: int = CHART_WEEKS) -> dict[str, Column]:
    """Scalar-subquery columns of the shared calendar.

    One one-row aggregate over the product-level activity gives every bound:
    all weekly sales, and the A/B products' first and last sales weeks. Spark
    runs it once and folds the values into the plan, so no join with a bounds
    table is needed.
    """
    activity = with_class(product_activity(weekly, ROTATION_WEEKS), ROTATION_WEEKS)
    moving = (F.col("active_weeks") > 0) & F.col("cls").isin(*MOVING_CLASSES)
    bounds = activity.agg(
        F.struct(
            F.min("first_sale").alias("lo"),
            F.max("last_sale").alias("hi"),
            F.min(F.when(moving, F.col("first_sale"))).alias("ab_lo"),
            F.max(F.when(moving, F.col("last_sale"))).alias("ab_hi"),
        )
    ).scalar()
    ab_first, ab_last = bounds.getField("ab_lo"), bounds.getField("ab_hi")
    return {
        "first_week": bounds.getField("lo"),
        "last_week": bounds.getField("hi"),
        "rotation_start": add_weeks(bounds.getField("hi"), -ROTATION_WEEKS),
        "ab_first_week": ab_first,
        "ab_last_week": ab_last,
        "panel_start": F.greatest(ab_first, add_weeks(ab_last, -panel_weeks)),
        "chart_start": add_weeks(ab_last, -chart_weeks),
    }


def sales_calendar_bounds(weekly: DataFrame) -> DataFrame:
    """One row with the calendar every report is anchored on."""
    b = calendar_bounds(weekly)
    one = weekly.sparkSession.range(1).select(*[c.alias(k) for k, c in b.items()])
    n = F.size(mondays("panel_start", "ab_last_week"))
    panel_weeks = F.when(F.col("ab_last_week").isNull(), F.lit(0)).otherwise(n).cast("bigint")
    return one.withColumn("panel_weeks", panel_weeks)


def _weekly_map(weekly: DataFrame, first: Column, last: Column) -> DataFrame:
    """Per A/B product, a map week -> (sales, customers) of its weekly rows in [first, last].

    The window filter runs before the shuffle, and both sides of the join are
    aggregates hash-partitioned by ``product_id``, so the join adds no shuffle.
    """
    rows = weekly.filter((F.col("week") >= first) & (F.col("week") <= last))
    entry = F.struct("week", F.struct(F.col("sales"), F.col("customers")))
    gathered = rows.groupBy("product_id").agg(F.map_from_entries(F.collect_list(entry)).alias("by_week"))
    return gathered.join(moving_activity(weekly).select("product_id"), "product_id")


def _dense(by_week: str, calendar: Column, field: str, zero) -> Column:
    return F.transform(calendar, lambda w: F.coalesce(F.col(by_week)[w].getField(field), F.lit(zero)))


def packed_series(weekly: DataFrame, panel_weeks: int = PANEL_WEEKS) -> DataFrame:
    """One row per A/B product: its zero-filled weekly sales and customer series in week order.

    Every A/B product has sales inside the 25-week window, which the panel
    calendar always covers, so no product is lost by the gather.
    """
    b = calendar_bounds(weekly, panel_weeks)
    start, last = b["panel_start"], b["ab_last_week"]
    gathered = _weekly_map(weekly, start, last).select(
        "product_id", "by_week", start.alias("first_week"), last.alias("last_week"), mondays(start, last).alias("calendar")
    )
    calendar = F.col("calendar")
    return gathered.select(
        "product_id",
        "first_week",
        "last_week",
        F.size(calendar).cast("bigint").alias("weeks"),
        _dense("by_week", calendar, "sales", 0.0).alias("sales"),
        _dense("by_week", calendar, "customers", 0).cast("array<bigint>").alias("customers"),
    )


def unpack_series(packed: DataFrame) -> DataFrame:
    """Long ``(product_id, week, sales, customers)`` rows of packed series."""
    cal = mondays("first_week", "last_week")
    z = F.arrays_zip(cal.alias("week"), F.col("sales").alias("sales"), F.col("customers").alias("customers"))
    return packed.select("product_id", F.inline(z))


def demand_panel(weekly: DataFrame, panel_weeks: int = PANEL_WEEKS) -> DataFrame:
    """Dense A/B panel: one zero-filled row per product and calendar Monday."""
    return unpack_series(packed_series(weekly, panel_weeks))


def chart_history(weekly: DataFrame, chart_weeks: int = CHART_WEEKS) -> DataFrame:
    """The last 14 weekly buckets of sales of every A/B product, zero-filled.

    The gather window is the panel calendar widened to the chart start, so a
    product with no sale in the last 14 weeks still gets its 14 zero rows.
    """
    b = calendar_bounds(weekly, chart_weeks=chart_weeks)
    start, last = b["chart_start"], b["ab_last_week"]
    gathered = _weekly_map(weekly, F.least(start, b["panel_start"]), last)
    with_calendar = gathered.select("product_id", "by_week", mondays(start, last).alias("calendar"))
    calendar = F.col("calendar")
    z = F.arrays_zip(calendar.alias("semana_fecha"), _dense("by_week", calendar, "sales", 0.0).alias("valor"))
    return with_calendar.select("product_id", F.inline(z))


def demand_features(panel: DataFrame, spans=EWM_SPANS, sizes=ROLLING_SIZES) -> DataFrame:
    """Features of each product-week that see only earlier weeks, warm-up rows dropped.

    ``ewm_s`` is the adjusted exponential mean of earlier sales, ``rolling_k``
    the mean of the previous k weeks, plus same-week customers, ISO week and
    month. The adjusted mean ``sum r^(t-1-j) x_j / sum r^(t-1-j)`` equals
    ``sum r^-j x_j / sum r^-j`` over the earlier positions j (the common factor
    cancels), so it is a ratio of two running window sums: linear in the
    series length. The weights stay finite for series of up to about 1,000
    weeks at span 4; the panel has at most 79. All window functions share one
    ``partitionBy(product_id)`` ordering, so Spark sorts once.
    """
    w = Window.partitionBy("product_id").orderBy("week")
    earlier = w.rowsBetween(Window.unboundedPreceding, -1)
    positioned = panel.withColumn("pos", F.row_number().over(w) - 1)
    cols = [F.col(c) for c in ("product_id", "week", "sales")]
    for s in spans:
        weight = F.pow(F.lit(1.0 - 2.0 / (s + 1.0)), -F.col("pos"))
        cols.append((F.sum(F.col("sales") * weight).over(earlier) / F.sum(weight).over(earlier)).alias(f"ewm_{s}"))
    for k in sizes:
        frame = w.rowsBetween(-k, -1)
        cols.append(F.when(F.count("sales").over(frame) == k, F.avg("sales").over(frame)).alias(f"rolling_{k}"))
    cols += [F.col("customers"), F.weekofyear("week").alias("iso_week"), F.month("week").alias("month")]
    out = positioned.select(*cols)
    return out.na.drop(subset=[f"ewm_{s}" for s in spans] + [f"rolling_{k}" for k in sizes])


# Reference SQL (DuckDB), used by the tests.
def _panel_sql_base() -> str:
    from stockcast.operators.rotation import _sql_base

    return f"""{_sql_base()},
ab AS (SELECT product_id FROM rot WHERE cls IN ('A', 'B')),
abw AS (SELECT w.* FROM weekly w SEMI JOIN ab ON w.product_id = ab.product_id),
cal AS (SELECT min(week) AS ab_first, max(week) AS ab_last,
               greatest(min(week), max(week) - 7 * {PANEL_WEEKS}) AS panel_start,
               max(week) - 7 * {CHART_WEEKS} AS chart_start FROM abw),
mondays AS (SELECT CAST(unnest(generate_series(panel_start, ab_last, INTERVAL 7 DAY)) AS DATE) AS week FROM cal),
chart_mondays AS (SELECT CAST(unnest(generate_series(chart_start, ab_last, INTERVAL 7 DAY)) AS DATE) AS week FROM cal),
panel AS (SELECT ab.product_id, m.week, coalesce(w.sales, 0.0) AS sales, CAST(coalesce(w.customers, 0) AS BIGINT) AS customers
          FROM ab CROSS JOIN mondays m LEFT JOIN weekly w ON w.product_id = ab.product_id AND w.week = m.week),
packed AS (SELECT product_id, min(week) AS first_week, max(week) AS last_week, count(*) AS weeks,
                  list(sales ORDER BY week) AS sales, list(customers ORDER BY week) AS customers
           FROM panel GROUP BY product_id),
chart_history AS (SELECT ab.product_id, m.week AS semana_fecha, coalesce(w.sales, 0.0) AS valor
                  FROM ab CROSS JOIN chart_mondays m LEFT JOIN weekly w ON w.product_id = ab.product_id AND w.week = m.week)"""


DEMAND_PANEL_SQL = f"WITH {_panel_sql_base()} SELECT * FROM panel"
PACKED_SERIES_SQL = f"WITH {_panel_sql_base()} SELECT * FROM packed"
CHART_HISTORY_SQL = f"WITH {_panel_sql_base()} SELECT * FROM chart_history"

SALES_CALENDAR_BOUNDS_SQL = f"""WITH {_panel_sql_base()}
SELECT (SELECT min(week) FROM weekly) AS first_week, anchor.l AS last_week, anchor.start AS rotation_start,
       cal.ab_first AS ab_first_week, cal.ab_last AS ab_last_week, cal.panel_start, cal.chart_start,
       CAST(CASE WHEN cal.ab_last IS NULL THEN 0 ELSE (cal.ab_last - cal.panel_start) // 7 + 1 END AS BIGINT) AS panel_weeks
FROM anchor, cal"""


def _demand_features_sql() -> str:
    decays = {s: repr(1.0 - 2.0 / (s + 1.0)) for s in EWM_SPANS}
    zero_state = ", ".join(f"CAST(0.0 AS DOUBLE) AS n{s}, CAST(0.0 AS DOUBLE) AS d{s}" for s in EWM_SPANS)
    step = ", ".join(
        f"r.sales + CAST({d} AS DOUBLE) * r.n{s}, CAST(1.0 AS DOUBLE) + CAST({d} AS DOUBLE) * r.d{s}" for s, d in decays.items()
    )
    ewm = ", ".join(f"CASE WHEN d{s} > 0 THEN n{s} / d{s} END AS ewm_{s}" for s in EWM_SPANS)
    rolling = ", ".join(
        f"CASE WHEN count(sales) OVER (PARTITION BY product_id ORDER BY week ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) = {k} "
        f"THEN avg(sales) OVER (PARTITION BY product_id ORDER BY week ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING) END AS rolling_{k}"
        for k in ROLLING_SIZES
    )
    not_null = " AND ".join([f"ewm_{s} IS NOT NULL" for s in EWM_SPANS] + [f"rolling_{k} IS NOT NULL" for k in ROLLING_SIZES])
    return f"""WITH RECURSIVE {_panel_sql_base()},
p AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY week) - 1 AS t FROM panel),
rec AS (SELECT product_id, t, week, sales, customers, {zero_state} FROM p WHERE t = 0
        UNION ALL
        SELECT p.product_id, p.t, p.week, p.sales, p.customers, {step}
        FROM rec r JOIN p ON p.product_id = r.product_id AND p.t = r.t + 1),
f AS (SELECT product_id, week, sales, {ewm}, {rolling}, customers,
             CAST(weekofyear(week) AS INTEGER) AS iso_week, CAST(month(week) AS INTEGER) AS month FROM rec)
SELECT * FROM f WHERE {not_null}"""


DEMAND_FEATURES_SQL = _demand_features_sql()
