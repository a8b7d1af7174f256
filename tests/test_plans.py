"""Plan checks: pushdown and pruning reach the scan, and no Python runs outside the model fits."""

from stockcast.plans import jobs


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rotation_report_is_jvm_only(spark, small_dir):
    plan = _plan(jobs.rotation_report_job(spark, small_dir))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_scan_prunes_columns_and_pushes_filters(spark, small_dir):
    df = jobs.order_lines_job(spark, small_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(so), IsNotNull(customer_id), IsNotNull(product_id)]" in text
    stock = jobs.consolidate_stock_job(spark, small_dir)
    assert "ReadSchema: struct<product_id:bigint,on_hand:double,reserved_quantity:double>" in _plan(stock)


def test_panel_plan_has_no_cartesian_product(spark, small_dir):
    plan = _plan(jobs.demand_panel_job(spark, small_dir))
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_no_python_outside_model_fits(spark, small_dir):
    from cases import ORACLE_CASES

    for name, (job, _) in ORACLE_CASES.items():
        plan = _plan(job(spark, small_dir))
        assert "MapInPandas" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_line_and_weekly_aggregations_combine_map_side(spark, small_dir):
    from stockcast.operators.sales import order_lines, weekly_sales
    from stockcast.sources.tables import read_movements

    plan = _plan(weekly_sales(order_lines(read_movements(spark, small_dir))))
    for partial in ("partial_min_by", "partial_sum", "partial_max"):
        assert partial in plan
    # A product holding a third of the rows still gives one row per week, summed exactly.
    import datetime as dt

    from stockcast import schemas

    hot = [(i, f"SO{i % 7}", 1 if i % 3 == 0 else 2 + i % 11, 1, i % 5, 1.0, dt.datetime(2026, 1, 5) + dt.timedelta(days=i % 30)) for i in range(3000)]
    df = spark.createDataFrame(hot, schemas.MOVEMENTS).repartition(16)
    rows = {(r.product_id, r.week): r.sales for r in weekly_sales(order_lines(df)).collect()}
    assert sum(v for (p, _), v in rows.items() if p == 1) == 1000.0
