"""The stored weekly table: same reports, fewer weeks read, and customer reach over any span."""

import os

import pytest
from pyspark.sql import functions as F

from stockcast.plans import jobs
from stockcast.sources.weekly_table import read_weekly_table


@pytest.fixture(scope="module")
def stored(spark, data_root):
    return jobs.store_weekly_table(spark, os.path.join(data_root, "sf0.001"))


def rows(df):
    return sorted(map(str, df.collect()))


def test_reports_are_the_same_from_the_stored_table(spark, small_dir, stored):
    for job in (jobs.classify_rotation_job, jobs.rotation_report_job, jobs.top_sales_job, jobs.demand_panel_job):
        assert rows(job(spark, small_dir, weekly_table=stored)) == rows(job(spark, small_dir)), job.__name__


def test_classes_read_only_the_weeks_of_their_window(spark, small_dir, stored):
    found = jobs.classify_rotation_job(spark, small_dir, weekly_table=stored)
    found.collect()
    plan = found._jdf.queryExecution().executedPlan()
    scans, parts = [], [plan]
    while parts:
        part = parts.pop()
        if part.nodeName().startswith("AdaptiveSparkPlan"):
            parts.append(part.executedPlan())
        elif "QueryStage" in part.nodeName():
            parts.append(part.plan())
        elif part.nodeName().startswith("Scan parquet"):
            scans.append(part.metrics().apply("numPartitions").value())
        children = part.children()
        parts += [children.apply(i) for i in range(children.size())]
    assert scans == [25] and read_weekly_table(spark, stored).select("week").distinct().count() > 100


def test_customer_reach_is_near_the_exact_count(spark, small_dir, stored):
    found = {(r.product_id, r.week): r for r in jobs.customer_reach_trend_job(spark, small_dir, stored).collect()}
    lines = jobs.order_lines_job(spark, small_dir).withColumn("bought", F.trunc("date", "week"))
    last = lines.agg(F.max("bought")).first()[0]
    ends = F.explode(F.sequence(F.lit(0), F.lit(24))).alias("back")
    spans = lines.select("*", ends).withColumn("week", F.date_sub(F.lit(last), F.col("back") * 7)).where("bought between week - interval 168 days and week")
    exact = spans.groupBy("product_id", "week").agg(F.count("*").alias("n"), F.count_distinct("customer_id").alias("c")).collect()
    assert len(exact) == len(found) and all(found[r.product_id, r.week].lines == r.n for r in exact)
    error = [abs(found[r.product_id, r.week].customers_approx - r.c) for r in exact]
    assert sum(e <= max(1, 0.05 * r.c) for e, r in zip(error, exact)) >= 0.99 * len(exact)
    assert all(e <= 0.15 * r.c + 1 for e, r in zip(error, exact))
