"""The log of published forecasts: adding a run, and how past runs turned out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.operators.rotation import as_of_date, latest_week


def publish_run(log: DataFrame, forecast: DataFrame, published) -> DataFrame:
    """The log with ``forecast`` as the run of the day ``published``.

    Rows that the log already has for that day are replaced, so a repeated run
    adds nothing. All others stay as they are, repeats and undated rows included.
    """
    day = as_of_date(published)
    others = log.filter(~F.col("published").eqNullSafe(day))
    return others.unionByName(forecast.withColumn("published", day).select(*log.columns))


def forecast_accuracy(forecasts: DataFrame, weekly: DataFrame) -> DataFrame:
    """Per product and model, how its forecasts compare with the sales that followed.

    Scored are forecasts for weeks up to the latest sales week; a week without
    sales of the product counts as 0. Repeated rows of the log count once, and
    a week that several runs forecast counts once for each. ``mse`` is the
    realised error, ``holdout_mse`` the mean of the errors published with the
    forecasts.
    """
    due = forecasts.distinct().withColumn("week", F.trunc("week", "week").cast("date")).filter(F.col("week") <= latest_week(weekly))
    actual = F.coalesce("sales", F.lit(0.0))
    return (
        due.join(weekly.select("product_id", "week", "sales"), ["product_id", "week"], "left")
        .groupBy("product_id", "model")
        .agg(
            F.count(F.lit(1)).alias("scored"),
            F.avg("forecast").alias("mean_forecast"),
            F.avg(actual).alias("mean_actual"),
            F.avg((actual - F.col("forecast")) * (actual - F.col("forecast"))).alias("mse"),
            F.avg("mse").alias("holdout_mse"),
        )
    )
