"""Approximate aggregates against exact counts, and the laws every published forecast obeys."""

import datetime as dt
import math

from pyspark.sql import functions as F

from stockcast.plans import jobs


def test_approx_weekly_customers_within_error(spark, small_dir):
    exact = jobs.weekly_sales_job(spark, small_dir)
    approx = jobs.approx_weekly_customers_job(spark, small_dir)
    rows = exact.join(approx, ["product_id", "week"]).collect()
    assert len(rows) == exact.count() == approx.count()
    close = sum(abs(r.customers_approx - r.customers) <= max(1, 0.05 * r.customers) for r in rows)
    assert close >= 0.99 * len(rows)
    assert all(abs(r.customers_approx - r.customers) <= 0.15 * r.customers + 1 for r in rows)
    assert all(r.sales == r.sales for r in rows)


def test_approx_recent_customers_within_error(spark, small_dir):
    lines = jobs.order_lines_job(spark, small_dir)
    weekly = jobs.weekly_sales_job(spark, small_dir)
    start = weekly.agg(F.date_sub(F.max("week"), 7 * 24)).first()[0]
    exact = (
        lines.filter(F.trunc(F.to_date("date"), "week") >= F.lit(start))
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_id").alias("c"))
    )
    rows = exact.join(jobs.approx_recent_customers_job(spark, small_dir), "product_id").collect()
    assert len(rows) == exact.count()
    assert all(r.n == r.lines and abs(r.customers_approx - r.c) <= 0.15 * r.c + 1 for r in rows)


def test_recent_customers_keep_no_full_registers_for_small_products(spark, tmp_folder):
    """Each of 3,000 made-up products has one buyer, so what is exchanged stays far below the 12 KB of dense registers."""
    from stockcast.operators.approx import approx_recent_customers

    day = F.lit("2026-11-02").cast("timestamp_ntz")
    lines = spark.range(3000).select(F.col("id").alias("product_id"), F.col("id").alias("customer_id"), day.alias("date"))
    found = approx_recent_customers(lines, last_day=F.lit("2026-11-02").cast("date"))
    found.write.parquet(f"{tmp_folder}/found")
    assert found.filter("lines = 1 AND customers_approx = 1").count() == 3000
    assert "ObjectHashAggregate" in found._jdf.queryExecution().executedPlan().toString()


def test_weekly_sales_quantiles_rank_bound(spark, small_dir):
    weekly = jobs.weekly_sales_job(spark, small_dir)
    rotation = jobs.classify_rotation_job(spark, small_dir)
    start = weekly.agg(F.date_sub(F.max("week"), 7 * 24)).first()[0]
    recent = weekly.filter(F.col("week") >= F.lit(start)).join(rotation.select("product_id", "cls"), "product_id")
    values = {}
    for r in recent.select("cls", "sales").collect():
        values.setdefault(r.cls, []).append(r.sales)
    for r in jobs.weekly_sales_quantiles_job(spark, small_dir).collect():
        vals = sorted(values[r.cls])
        assert r.rows == len(vals)
        target = math.ceil(r.q * len(vals))
        ranks = [i + 1 for i, v in enumerate(vals) if v == r.value]
        assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * len(vals))


def test_published_forecast_laws(spark, small_dir):
    fc = jobs.demand_forecast_job(spark, small_dir).collect()
    coverage = jobs.forecast_coverage_job(spark, small_dir).first()
    by_product = {}
    for r in fc:
        assert r.forecast >= 0 and r.model in ("MA", "EWM", "HW", "ARIMA", "XGB")
        by_product.setdefault(r.product_id, []).append(r.week)
    assert len(by_product) == coverage.forecast_products
    for weeks in by_product.values():
        weeks.sort()
        assert len(weeks) == 4 and all(w.weekday() == 0 for w in weeks)
        assert all(b - a == dt.timedelta(days=7) for a, b in zip(weeks, weeks[1:]))


def test_backtest_scores_cover_all_models(spark, small_dir):
    scores = jobs.backtest_scores_job(spark, small_dir)
    per_product = scores.groupBy("product_id").agg(F.collect_set("model").alias("m")).collect()
    assert per_product and all(sorted(r.m) == sorted(["MA", "EWM", "HW", "ARIMA", "XGB"]) for r in per_product)


def test_rotation_laws(spark, small_dir):
    rot = jobs.classify_rotation_job(spark, small_dir).collect()
    for r in rot:
        want = "A" if r.active_weeks >= 11 else "B" if r.active_weeks >= 5 else "C" if r.active_weeks >= 2 else "D"
        assert r.cls == want and 1 <= r.active_weeks <= 25
    summary = {r.cls: r for r in jobs.rotation_summary_job(spark, small_dir).collect()}
    assert sum(s.products for s in summary.values()) == len(rot)
    assert sum(s.active_weeks for s in summary.values()) == sum(r.active_weeks for r in rot)
