"""Shared derivations of the three raw tables, built once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from stockcast.operators.cleaning import clean_products
from stockcast.operators.panel import packed_series
from stockcast.operators.rotation import classify_rotation
from stockcast.operators.sales import order_lines, weekly_sales
from stockcast.session import reuse
from stockcast.sources.tables import read_inventory, read_movements, read_products
from stockcast.sources.weekly_table import read_weekly_table


class Inputs:
    """Lazily derived tables of one data folder; every property is a lazy DataFrame.

    ``year`` selects the week bucket ("iso", or "calendar" for the old reports).
    With ``weekly_table`` weekly sales come from that stored table, and neither
    movements nor weeks outside a report's window are read for them.
    """

    def __init__(self, spark: SparkSession, data_dir: str, year: str = "iso", fmt: str = "parquet", weekly_table: str | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.year = year
        self.fmt = fmt
        self.weekly_table = weekly_table

    @cached_property
    def products(self) -> DataFrame:
        return read_products(self.spark, self.data_dir, self.fmt)

    @cached_property
    def movements(self) -> DataFrame:
        return read_movements(self.spark, self.data_dir, self.fmt)

    @cached_property
    def inventory(self) -> DataFrame:
        return read_inventory(self.spark, self.data_dir, self.fmt)

    @cached_property
    def clean(self) -> DataFrame:
        return clean_products(self.products)

    @cached_property
    def lines(self) -> DataFrame:
        return order_lines(self.movements)

    @cached_property
    def weekly(self) -> DataFrame:
        """Weekly sales with the number of order lines, kept: every report and subquery of a job reads them."""
        if self.weekly_table:
            return read_weekly_table(self.spark, self.weekly_table).select("product_id", "week", "sales", "customers", "lines")
        return reuse(weekly_sales(self.lines, self.year, count_lines=True))

    @cached_property
    def rotation(self) -> DataFrame:
        return classify_rotation(self.weekly)

    @cached_property
    def packed(self) -> DataFrame:
        return packed_series(self.weekly)
