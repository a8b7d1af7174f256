"""Every exactly specified job against its DuckDB reference SQL, on the smallest tables."""

import pytest

from cases import ORACLE_CASES
from oracle import compare


@pytest.mark.parametrize("name", sorted(ORACLE_CASES))
def test_matches_reference_sql(spark, small_dir, name):
    job, sql = ORACLE_CASES[name]
    ok, msg = compare(job(spark, small_dir), small_dir, sql)
    assert ok, msg


NULL_SENSITIVE = (
    "clean_products",
    "product_rejects",
    "duplicate_product_ids",
    "lapsed_buyers",
    "order_lines",
    "movement_rejects",
    "duplicate_movements",
    "split_order_lines",
    "weekly_sales",
    "consolidate_stock",
    "reorder_points",
    "replenishment_replay",
    "rotation_report",
    "top_sales",
    "warehouse_stock",
    "stock_by_warehouse",
    "uncatalogued_sales",
    "uncatalogued_stock",
    "demand_forecast_baselines",
)


@pytest.mark.parametrize("name", NULL_SENSITIVE)
def test_matches_reference_sql_on_odd_rows(spark, data_root, name):
    import os

    odd = os.path.join(data_root, "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd-row tables")
    job, sql = ORACLE_CASES[name]
    ok, msg = compare(job(spark, odd), odd, sql)
    assert ok, msg
