"""The forecast chart: recent history stacked on the forecast, labelled from the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockcast.operators.rotation import product_labels

HISTORY_KIND = "historico"
FORECAST_KIND = "forecast"


def stack_chart(history: DataFrame, forecast: DataFrame) -> DataFrame:
    """History rows (``tipo='historico'``, ``modelo=''``) UNION ALL forecast rows, matched by name."""
    past = history.select("product_id", "semana_fecha", "valor", F.lit(HISTORY_KIND).alias("tipo"), F.lit("").alias("modelo"))
    future = forecast.select(
        "product_id",
        F.col("week").alias("semana_fecha"),
        F.col("forecast").alias("valor"),
        F.col("model").alias("modelo"),
        F.lit(FORECAST_KIND).alias("tipo"),
    )
    return past.unionByName(future)


def forecast_chart(history: DataFrame, forecast: DataFrame, clean: DataFrame) -> DataFrame:
    """Chart rows repeated per clean catalogue row of their product; missing labels stay NULL."""
    stacked = stack_chart(history, forecast).join(product_labels(clean), "product_id", "left")
    return stacked.select("product_id", "semana_fecha", "valor", "tipo", "modelo", "code", "desc")
