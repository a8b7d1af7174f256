"""The refresh entry point: all five reports from the three raw tables in one run.

Weekly sales are computed once and kept in the shared checkpoint folder, then
every report reads them. Each report is written as a CSV folder with a header, overwriting the
previous run; Spark's committer publishes a report only when all its parts
are written, so a rerun after a stop leaves complete reports.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockcast.operators import panel, ranking, rotation, stock
from stockcast.operators.forecast import chart, selection
from stockcast.plans.inputs import Inputs
from stockcast.session import reuse
from stockcast.sources.reports import write_report
from stockcast.sources.tables import read_table
from pyspark.sql import types as T

REPORTS = ("rotation", "forecast_chart", "productos_params", "stock_almacen", "ventas_top")


def build_reports(i: Inputs) -> dict[str, DataFrame]:
    """The five report frames of one set of inputs, in publication order."""
    features = panel.demand_features(panel.unpack_series(i.packed))
    history = panel.chart_history(i.weekly)
    return {
        "rotation": rotation.rotation_report(i.weekly, i.inventory, i.clean),
        "forecast_chart": chart.forecast_chart(history, selection.demand_forecast(i.packed, features), i.clean),
        "productos_params": ranking.product_parameters(i.clean),
        "stock_almacen": stock.warehouse_stock(i.inventory),
        "ventas_top": ranking.top_sales(i.weekly, i.clean),
    }


def refresh_reports(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Compute and write the five reports; returns ``(report, rows)`` read back from what was written."""
    i = Inputs(spark, data_dir)
    i.packed = reuse(i.packed)
    frames = build_reports(i)
    counts = None
    for name, df in frames.items():
        path = os.path.join(out_dir, name)
        write_report(df, path)
        schema = T.StructType([T.StructField(c, T.StringType()) for c in df.columns])
        written = read_table(spark, path, schema, fmt="csv").agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("report"), "rows")
        counts = written if counts is None else counts.unionByName(written)
    return counts


def main(argv=None) -> None:
    """``python -m stockcast.plans.refresh DATA_DIR OUT_DIR``: write the five reports and show their row counts."""
    import argparse

    parser = argparse.ArgumentParser(description="Compute and write the five stock and forecast reports.")
    parser.add_argument("data_dir", help="folder holding products, movements and inventory as Parquet")
    parser.add_argument("out_dir", help="folder that receives one CSV folder per report")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("stockcast-refresh").getOrCreate()
    refresh_reports(spark, args.data_dir, args.out_dir).show()


if __name__ == "__main__":
    main()
