"""Demand of slow-moving products, from one model learned across all of them.

A product that sells in few weeks has too short a record for a model of its own.
What many such products sold in the four weeks after a past Monday, given how
they had sold until then, tells what to expect of each of them now.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.functions.measures import rotation_class
from stockcast.functions.weeks import add_weeks
from stockcast.operators.rotation import ROTATION_WEEKS, as_of_date, latest_week
from stockcast.session import reuse

SLOW_CLASSES = ("C", "D")
HORIZON = 4
#: The model learns from so many past Mondays, ``HORIZON`` weeks apart.
ORIGINS = 12
#: Sums of sales over so many latest weeks, beside the total of the whole window.
RECENT_WEEKS = (4, 8, 13)
FEATURES = ("average", "active_weeks", "silent_weeks", *(f"recent_{n}" for n in RECENT_WEEKS))


def product_origins(weekly: DataFrame, as_of, origins: int = ORIGINS, weeks: int = ROTATION_WEEKS, horizon: int = HORIZON) -> DataFrame:
    """Per product and origin (``as_of`` and ``origins`` Mondays before it), how it had sold and what it sold next.

    Features see only the recent window that ends at the origin; ``next_sales``
    is the total of the ``horizon`` weeks after it. Only products with a weekly
    row in the window are returned. Each weekly row is read once and counts for
    the few origins whose window or horizon it lies in.
    """
    anchor = as_of_date(as_of)
    rows = weekly.filter((F.col("week") >= add_weeks(anchor, -weeks - horizon * origins)) & (F.col("week") <= add_weeks(anchor, horizon)))
    steps = F.sequence(F.lit(0), F.lit(origins))
    near = F.filter(
        F.transform(steps, lambda s: F.date_sub(anchor, s * 7 * horizon)),
        lambda o: (F.col("week") >= F.date_sub(o, 7 * weeks)) & (F.col("week") <= F.date_add(o, 7 * horizon)),
    )
    age = F.floor(F.date_diff("origin", "week") / 7)  # negative in the weeks after the origin
    rows = rows.select("product_id", "sales", "week", F.explode(near).alias("origin")).withColumn("age", age)
    past = F.col("age") >= 0
    sold = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("sales"))), F.lit(0.0))
    found = rows.groupBy("product_id", "origin").agg(
        F.count(F.when(past, F.lit(1))).alias("active_weeks"),
        F.min(F.when(past, F.col("age"))).alias("silent_weeks"),
        (sold(past) * horizon / (weeks + 1)).alias("average"),
        *[sold(past & (F.col("age") < n)).alias(f"recent_{n}") for n in RECENT_WEEKS],
        sold(~past).alias("next_sales"),
    )
    return found.filter("active_weeks > 0").withColumn("cls", rotation_class("active_weeks"))


def slow_mover_forecast(weekly: DataFrame, as_of, classes=SLOW_CLASSES) -> DataFrame:
    """Expected total sales of each slow-moving product over the four weeks after the Monday ``as_of``.

    A linear model is fitted on all slow-moving products at earlier Mondays
    whose next four weeks end by ``as_of``, so later sales change no forecast,
    and whose recent window the history covers. Products that sell much weigh
    less, as their sales vary more. Without such rows, the forecast is the
    product's own average. ``actual`` is what was sold, or NULL while these weeks
    are not over.
    """
    anchor = as_of_date(as_of)
    known = reuse(product_origins(weekly, as_of).filter(F.col("cls").isin(*classes)))
    first_week = weekly.agg(F.min("week")).scalar()
    past = known.filter((F.col("origin") < anchor) & (F.col("origin") >= add_weeks(first_week, ROTATION_WEEKS)))
    past = past.withColumn("weight", 1 / (1 + F.abs("average")))
    now = known.filter(F.col("origin") == anchor)
    if past.isEmpty():
        now = now.withColumn("prediction", F.col("average"))
    else:
        vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        model = LinearRegression(labelCol="next_sales", weightCol="weight", solver="normal", regParam=1e-3).fit(vectors.transform(past))
        now = model.transform(vectors.transform(now))
    over = add_weeks(anchor, HORIZON) <= latest_week(weekly)
    return now.select(
        F.col("origin").alias("as_of"),
        "product_id",
        "cls",
        F.greatest("prediction", F.lit(0.0)).alias("forecast"),
        F.when(over, F.col("next_sales")).alias("actual"),
    )
