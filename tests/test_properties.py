"""Properties: results do not depend on partitioning or row order, and totals are conserved."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from stockcast import schemas
from stockcast.operators.sales import order_lines, weekly_sales

row = st.tuples(
    st.integers(1, 40),
    st.sampled_from(["SO1", "SO2", "SO3", "so1", None]),
    st.sampled_from([1, 2, 3, None]),
    st.sampled_from([1, 2, None]),
    st.sampled_from([10, 11, None]),
    st.sampled_from([0.0, 1.0, 2.5, -1.0]),
    st.one_of(st.none(), st.integers(0, 120).map(lambda n: dt.datetime(2025, 12, 1) + dt.timedelta(days=n, hours=n % 7))),
)


def _copies_agree(rows):
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    return [first[r[0]] for r in rows]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=30))
def test_weekly_sales_independent_of_partitioning(spark, rows):
    rows = _copies_agree(rows)
    df = spark.createDataFrame(rows, schemas.MOVEMENTS)
    a = sorted(tuple(r) for r in weekly_sales(order_lines(df)).collect())
    b = sorted(tuple(r) for r in weekly_sales(order_lines(df.repartition(5).orderBy(F.rand(7)))).collect())
    assert a == b
    lines_total = order_lines(df).agg(F.sum("product_qty")).first()[0]
    weekly_total = weekly_sales(order_lines(df)).agg(F.sum("sales")).first()[0]
    assert (lines_total or 0.0) == (weekly_total or 0.0)


@settings(max_examples=3, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=4, max_size=24), st.lists(st.integers(1, 23), min_size=1, max_size=3))
def test_incremental_merge_independent_of_batch_cuts(spark, rows, cuts):
    import os
    import tempfile

    from stockcast.streaming import incremental

    rows = _copies_agree(rows)
    bounds = sorted({c for c in cuts if c < len(rows)} | {0, len(rows)})
    store = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "store")
    for n, (lo, hi) in enumerate(zip(bounds, bounds[1:])):
        incremental.merge_movement_batch(spark, spark.createDataFrame(rows[lo:hi], schemas.MOVEMENTS), n, store)
    whole = spark.createDataFrame(rows, schemas.MOVEMENTS)
    got = sorted(tuple(r) for r in incremental.stored_weekly_sales(spark, store).collect())
    assert got == sorted(tuple(r) for r in weekly_sales(order_lines(whole)).collect())
