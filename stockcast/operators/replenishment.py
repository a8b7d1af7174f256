"""What to order from suppliers, from forecast, stock, lead time and order multiple."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockcast.operators.cleaning import CLEAN_PRODUCTS_SQL
from stockcast.operators.forecast.baselines import array_sum
from stockcast.operators.panel import DEMAND_PANEL_SQL

#: Of so many past periods, stock at the reorder point lasts through all but one.
PERIODS_SERVED = 20
#: Weeks of extra stock that a replay compares.
COVERS = (0, 2, 4)
#: Restocking looks at the mean demand of so many latest weeks.
LEVEL_WEEKS = 4


def order_terms(clean: DataFrame) -> DataFrame:
    """One row of supplier, lead time and order multiple per product; the most cautious of several.

    That is the longest lead time, then the largest multiple, then the smallest
    supplier id. A negative multiple counts as 1.
    """
    multiple = F.when(F.col("multiple") < 0, F.lit(1.0)).otherwise(F.col("multiple"))
    terms = F.struct("sale_delay", multiple.alias("multiple"), (-F.col("vendor_id")).alias("vendor"), "vendor_id")
    return clean.groupBy("product_id").agg(F.max(terms).alias("terms")).select("product_id", "terms.vendor_id", "terms.sale_delay", "terms.multiple")


def replenishment_proposal(forecast: DataFrame, clean: DataFrame, inventory: DataFrame) -> DataFrame:
    """Per product with a forecast and a clean catalogue row, how much to order now.

    Stock that is not reserved should cover the demand until an order placed
    now arrives. Weekly demand is the mean of the forecast weeks, also for lead
    times that reach beyond them. ``order_qty`` lifts the stock to that demand
    in whole multiples, and is 0 if the stock suffices.
    """
    demand = forecast.groupBy("product_id").agg(F.avg("forecast").alias("weekly_demand"))
    stock = inventory.groupBy("product_id").agg((F.sum("on_hand") - F.coalesce(F.sum("reserved_quantity"), F.lit(0.0))).alias("available"))
    lead = F.bround(F.col("weekly_demand") * F.col("sale_delay") / 7, 1)
    missing = F.col("lead_demand") - F.col("available")
    ordered = F.when(missing <= 0, F.lit(0.0)).otherwise(F.greatest(F.lit(1), F.ceil(F.round(missing / F.col("multiple"), 6))) * F.col("multiple"))
    return (
        demand.join(order_terms(clean), "product_id")
        .join(stock, "product_id", "left")
        .withColumn("available", F.coalesce("available", F.lit(0.0)))
        .withColumn("lead_demand", lead)
        .select("product_id", "vendor_id", "sale_delay", "multiple", "available", "weekly_demand", "lead_demand", ordered.alias("order_qty"))
    )


def reorder_points(packed: DataFrame, clean: DataFrame, periods_served: int = PERIODS_SERVED) -> DataFrame:
    """Per product with a weekly series and a clean catalogue row, the stock level at which to order again.

    An order placed at that level arrives before stock runs out in all but one
    of ``periods_served`` past periods as long as the lead time. Periods overlap:
    one starts in each week. ``safety_stock`` is what the level holds beyond the
    mean demand of a period. Products with a series shorter than the lead time
    are left out.
    """
    lead = clean.groupBy("product_id").agg(F.max("sale_delay").alias("sale_delay")).withColumn("lead_weeks", F.ceil(F.col("sale_delay") / 7).cast("int"))
    known = packed.join(lead, "product_id").where("lead_weeks <= size(sales)")
    starts = F.sequence(F.lit(1), F.size("sales") - F.col("lead_weeks") + 1)
    demands = F.array_sort(F.transform(starts, lambda start: array_sum(F.slice("sales", start, F.col("lead_weeks")))))
    count = F.size("demands")
    served = F.ceil(count * (periods_served - 1) / F.lit(periods_served)).cast("int")
    found = known.withColumn("demands", demands).withColumn("mean_demand", array_sum(F.col("demands")) / count).withColumn("reorder_point", F.get("demands", served - 1))
    return found.select("product_id", "sale_delay", "lead_weeks", count.cast("long").alias("periods"), "mean_demand", "reorder_point", (F.col("reorder_point") - F.col("mean_demand")).alias("safety_stock"))


REORDER_POINTS_SQL = f"""
WITH lead AS (SELECT product_id, max(sale_delay) AS sale_delay, CAST(ceil(max(sale_delay) / 7) AS INTEGER) AS lead_weeks FROM ({CLEAN_PRODUCTS_SQL}) GROUP BY 1),
numbered AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY week) AS pos, count(*) OVER (PARTITION BY product_id) AS n
             FROM ({DEMAND_PANEL_SQL}) JOIN lead USING (product_id)),
periods AS (SELECT a.product_id, a.sale_delay, a.lead_weeks, a.pos, sum(b.sales) AS demand
            FROM numbered a JOIN numbered b ON a.product_id = b.product_id AND b.pos BETWEEN a.pos AND a.pos + a.lead_weeks - 1
            WHERE a.pos + a.lead_weeks - 1 <= a.n GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY demand) AS place, count(*) OVER (PARTITION BY product_id) AS periods FROM periods)
SELECT product_id, sale_delay, lead_weeks, any_value(periods) AS periods, avg(demand) AS mean_demand,
       min(demand) FILTER (place * {PERIODS_SERVED} >= periods * {PERIODS_SERVED - 1}) AS reorder_point,
       min(demand) FILTER (place * {PERIODS_SERVED} >= periods * {PERIODS_SERVED - 1}) - avg(demand) AS safety_stock
FROM ranked GROUP BY 1, 2, 3
"""


def replenishment_replay(packed: DataFrame, clean: DataFrame, covers=COVERS) -> DataFrame:
    """Replay each product's past weeks to see how much demand restocking by lead time and multiple would have served.

    Per product with a weekly series of at least five weeks and a clean catalogue
    row, and per number of weeks of extra stock in ``covers``. Each week, the
    order placed a lead time ago arrives, stock serves the week's sales (returns
    count as none) and the rest is lost; then stock and open orders are lifted to
    the mean demand of the latest four weeks times the weeks to cover, in whole
    multiples. The replay starts with full stock and nothing on order.
    """
    demand = F.transform("sales", lambda x: F.greatest(x, F.lit(0.0)))
    terms = order_terms(clean).select("product_id", "multiple", F.ceil(F.col("sale_delay") / 7).cast("int").alias("lead_weeks"))
    known = packed.filter(F.size("sales") > LEVEL_WEEKS).select("product_id", demand.alias("demand")).join(terms, "product_id")
    runs = known.select("*", F.explode(F.array(*[F.lit(c) for c in covers])).alias("cover"))

    def level(week: Column) -> Column:
        """Stock wanted at the end of a week (counted from 1)."""
        return (F.col("lead_weeks") + 1 + F.col("cover")) * array_sum(F.slice("demand", week - LEVEL_WEEKS + 1, LEVEL_WEEKS)) / LEVEL_WEEKS

    weeks = F.sequence(F.lit(LEVEL_WEEKS + 1), F.size("demand"))
    items = F.transform(weeks, lambda week: F.struct(F.get("demand", week - 1).alias("demand"), level(week).alias("level")))
    runs = runs.select("product_id", "cover", "lead_weeks", "multiple", items.alias("weeks"), level(F.lit(LEVEL_WEEKS)).alias("start"))

    def serve(state: Column, week: Column) -> Column:
        """Receive, sell and order in one week. ``orders`` holds every order so far, the latest last."""
        before = F.size(state.orders) - F.col("lead_weeks")
        arrived = F.when(before >= 0, F.get(state.orders, before)).otherwise(0.0)
        left = state.stock + arrived - week.demand
        stock = F.greatest(left, F.lit(0.0))
        on_order = state.on_order - arrived
        missing = week.level - stock - on_order
        ordered = F.when(missing > 0, F.ceil(missing / F.col("multiple")) * F.col("multiple")).otherwise(0.0)
        return F.struct(
            stock.alias("stock"),
            (on_order + ordered).alias("on_order"),
            F.array_append(state.orders, ordered).alias("orders"),
            (state.lost + F.greatest(-left, F.lit(0.0))).alias("lost"),
            (state.short_weeks + F.when(left < 0, 1).otherwise(0)).cast("long").alias("short_weeks"),
            (state.held + stock).alias("held"),
        )

    nothing = F.lit(0.0)
    first = F.struct(
        F.col("start").alias("stock"), nothing.alias("on_order"), F.array().cast("array<double>").alias("orders"),
        nothing.alias("lost"), F.lit(0).cast("long").alias("short_weeks"), nothing.alias("held"),
    )
    total = array_sum(F.transform("weeks", lambda week: week.demand))
    return runs.select("product_id", "cover", "weeks", total.alias("demand"), F.aggregate("weeks", first, serve).alias("end")).select(
        "product_id",
        "cover",
        "demand",
        (F.col("demand") - F.col("end.lost")).alias("served"),
        array_sum(F.col("end.orders")).alias("ordered"),
        "end.short_weeks",
        (F.col("end.held") / F.size("weeks")).alias("mean_stock"),
    )


REPLENISHMENT_REPLAY_SQL = f"""
WITH RECURSIVE ranked AS (
    SELECT product_id, sale_delay, CASE WHEN multiple < 0 THEN 1 ELSE multiple END AS multiple FROM ({CLEAN_PRODUCTS_SQL})),
terms AS (SELECT product_id, CAST(ceil(sale_delay / 7) AS INTEGER) AS k, multiple FROM ranked
          QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY sale_delay DESC, multiple DESC) = 1),
demands AS (SELECT product_id, greatest(sales, 0) AS demand, row_number() OVER (PARTITION BY product_id ORDER BY week) AS pos FROM ({DEMAND_PANEL_SQL})),
means AS MATERIALIZED (SELECT *, avg(demand) OVER (PARTITION BY product_id ORDER BY pos ROWS 3 PRECEDING) AS mean FROM demands),
replay AS (
    SELECT product_id, cover, k, multiple, pos, (k + 1 + cover) * mean AS stock, 0.0::DOUBLE AS demand, 0.0::DOUBLE AS served,
           [0.0::DOUBLE for i in range(k)] AS open, 0.0::DOUBLE AS ordered
    FROM means JOIN terms USING (product_id), (SELECT unnest([{", ".join(map(str, COVERS))}]) AS cover) WHERE pos = {LEVEL_WEEKS}
    UNION ALL
    SELECT product_id, cover, k, multiple, pos, stock, demand, served, list_append(open[2:], ordered), ordered
    FROM (SELECT *, greatest(ceil((wanted - stock - coalesce(list_sum(open[2:]), 0)) / multiple), 0) * multiple AS ordered
          FROM (SELECT r.product_id, r.cover, r.k, r.multiple, m.pos, r.open, m.demand, (r.k + 1 + r.cover) * m.mean AS wanted,
                       least(r.stock + r.open[1], m.demand) AS served, r.stock + r.open[1] - least(r.stock + r.open[1], m.demand) AS stock
                FROM replay r JOIN means m ON m.product_id = r.product_id AND m.pos = r.pos + 1)))
SELECT product_id, CAST(cover AS INTEGER) AS cover, sum(demand) AS demand, sum(served) AS served, sum(ordered) AS ordered,
       count(*) FILTER (served < demand) AS short_weeks, avg(stock) AS mean_stock
FROM replay WHERE pos > {LEVEL_WEEKS} GROUP BY 1, 2
"""
