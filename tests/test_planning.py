"""Forecast accuracy and replenishment on rows written by hand."""

from datetime import date

import pytest

from builders import inventory, mondays_back, movements
from stockcast.operators.forecast.accuracy import forecast_accuracy, publish_run
from stockcast.operators.rebalancing import warehouse_rebalance, warehouse_sales
from stockcast.operators.forecast.slow_movers import slow_mover_forecast
from stockcast.operators.replenishment import replenishment_proposal, replenishment_replay
from stockcast.operators.sales import order_lines


def test_accuracy_scores_only_weeks_with_sales_known(spark):
    monday, later, future = date(2026, 3, 2), date(2026, 3, 9), date(2026, 3, 16)
    log = [
        (1, date(2026, 2, 27), monday, 10.0, "MA", 4.0),
        (1, date(2026, 2, 27), monday, 10.0, "MA", 4.0),  # repeated: counts once
        (1, date(2026, 3, 6), date(2026, 3, 11), 6.0, "MA", None),  # a Wednesday stands for its week
        (1, date(2026, 3, 6), future, 99.0, "MA", 1.0),
        (2, None, later, 3.0, None, None),  # no sales: actual is 0
    ]
    forecasts = spark.createDataFrame(log, "product_id long, published date, week date, forecast double, model string, mse double")
    weekly = spark.createDataFrame([(1, monday, 12.0, 1), (1, later, 5.0, 1)], "product_id long, week date, sales double, customers long")
    rows = {(r.product_id, r.model): tuple(r)[2:] for r in forecast_accuracy(forecasts, weekly).collect()}
    assert rows == {(1, "MA"): (2, 8.0, 8.5, 2.5, 4.0), (2, None): (1, 3.0, 0.0, 9.0, None)}


def test_proposal_covers_the_lead_time_in_whole_multiples(spark):
    forecast = spark.createDataFrame([(p, w, 7.0 + w) for p in (1, 2, 3, 4) for w in range(4)], "product_id long, week int, forecast double")
    clean = spark.createDataFrame(
        [(1, 50, 14.0, 12.0), (1, 40, 21.0, 5.0), (2, 9, 7.0, -1.0), (3, 9, 70.0, 10.0), (9, 9, 7.0, 1.0)], "product_id long, vendor_id long, sale_delay double, multiple double"
    )
    stock = spark.createDataFrame([(1, 10.0, None), (1, 5.0, 3.0), (2, 100.0, 0.0)], "product_id long, on_hand double, reserved_quantity double")
    rows = {r.product_id: tuple(r)[1:] for r in replenishment_proposal(forecast, clean, stock).collect()}
    assert rows == {
        1: (40, 21.0, 5.0, 12.0, 8.5, 25.5, 15.0),  # the longer lead time wins; 13.5 missing, so three packs of 5
        2: (9, 7.0, 1.0, 100.0, 8.5, 8.5, 0.0),
        3: (9, 70.0, 10.0, 0.0, 8.5, 85.0, 90.0),  # ten weeks at the same mean
    }


def test_publishing_replaces_the_run_of_the_day_only(spark):
    day, before, monday = date(2026, 3, 6), date(2026, 2, 27), date(2026, 3, 9)
    schema = "product_id long, published date, week date, forecast double, model string, mse double"
    old = [(1, before, monday, 1.0, "MA", 1.0)] * 2 + [(1, None, monday, 2.0, None, None)]
    log = spark.createDataFrame([*old, (1, day, monday, 3.0, "HW", 1.0), (9, day, monday, 3.0, "HW", 1.0)], schema)
    forecast = spark.createDataFrame([(1, monday, 4.0, "XGB", 0.5)], "product_id long, week date, forecast double, model string, mse double")
    once = publish_run(log, forecast, "2026-03-06")
    expected = sorted([*old, (1, day, monday, 4.0, "XGB", 0.5)], key=str)
    assert once.columns == log.columns
    assert sorted(map(tuple, once.collect()), key=str) == expected
    assert sorted(map(tuple, publish_run(once, forecast, day).collect()), key=str) == expected


def test_stock_is_spread_by_recent_sales(spark):
    lines = order_lines(
        movements(
            spark,
            [
                (1, "A", 1, 1, 5, 6, "2026-10-20"),
                (2, "B", 1, 2, 5, 2, "2026-10-21"),
                (3, "C", 1, 3, 5, -4, "2026-10-21"),  # more returns than sales: no sales
                (4, "D", 1, 4, 5, 50, "2026-01-05"),  # before the window
                (5, "E", 1, None, 5, 50, "2026-10-21"),
                (6, "F", 2, 1, 5, 5, "2026-10-21"),  # no free stock
                (7, "G", 3, None, 5, 5, "2026-11-02"),  # the latest week ends the window
            ],
        )
    )
    stock = inventory(spark, [(1, 1, 10.0, 4.0), (1, 1, 2.0, None), (1, 7, 8.0, 0.0), (1, None, 99.0, 0.0), (2, 1, 3.0, 3.0), (4, 1, 5.0, None)])
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in warehouse_rebalance(warehouse_sales(lines), stock).collect()}
    assert rows == {(1, 1): (8.0, 6.0, 12.0), (1, 2): (0.0, 2.0, 4.0), (1, 3): (0.0, 0.0, 0.0), (1, 7): (8.0, 0.0, 0.0)}


def test_replay_receives_serves_and_orders_in_this_order(spark):
    packed = spark.createDataFrame(
        [(1, [4.0, 4.0, 4.0, 4.0, 12.0, 0.0, -5.0, 4.0]), (2, [1.0] * 4), (3, [0.0] * 6), (4, [1.0] * 6)], "product_id long, sales array<double>"
    )
    clean = spark.createDataFrame([(1, 50, 10.0, 5.0), (2, 9, 7.0, 1.0), (3, 9, 7.0, 1.0)], "product_id long, vendor_id long, sale_delay double, multiple double")
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in replenishment_replay(packed, clean, covers=(0, 1)).collect()}
    # Product 1, two weeks of lead time, no extra stock. It starts with 3 * 4 = 12 units.
    # 12 sold, 0 left, level 18: order 20. Then levels 15, 12 and 12: the 20 on order, later in stock, suffice
    # until 4 are sold from 20, which leaves 16.
    assert rows[1, 0] == (16.0, 16.0, 20.0, 0, (0 + 0 + 20 + 16) / 4)
    assert rows[3, 0] == (0.0, 0.0, 0.0, 0, 0.0)
    assert set(rows) == {(1, 0), (1, 1), (3, 0), (3, 1)}  # 2 is too short, 4 is not in the catalogue


def slow_sales(spark, later):
    """Products of 60 weeks that sell 8 units every eighth week, each from another week on, and what follows."""
    weeks = mondays_back("2026-10-05", 60)
    rows = [(p, week, 8.0, 1) for p in range(40) for n, week in enumerate(weeks) if (n + p) % 8 == 0]
    rows += [(99, week, 5.0, 1) for week in weeks]  # sells every week, so it is no slow mover
    return spark.createDataFrame(rows + later, "product_id long, week date, sales double, customers long")


def test_slow_movers_are_forecast_from_earlier_sales_alone(spark):
    later = [(0, date(2026, 10, 12), 1000.0, 1), (77, date(2026, 10, 12), 3.0, 1), (1, date(2026, 11, 2), 7.0, 1)]
    over = {r.product_id: r for r in slow_mover_forecast(slow_sales(spark, later), "2026-10-05").collect()}
    running = {r.product_id: r for r in slow_mover_forecast(slow_sales(spark, []), "2026-10-05").collect()}
    assert set(over) == set(running) == set(range(40))
    assert all(over[p].forecast == pytest.approx(running[p].forecast) for p in over)
    assert {p: r.actual for p, r in over.items()} == {p: {0: 1000.0, 1: 7.0}.get(p, 0.0) for p in over}
    assert all(r.actual is None for r in running.values())
    # A sale is due for products silent for four to seven weeks, and for no others.
    due = {p: (59 + p) % 8 >= 4 for p in running}
    assert all((r.forecast > 4) == due[p] for p, r in running.items())


def test_slow_movers_without_history_get_their_own_average(spark):
    weekly = spark.createDataFrame([(1, date(2026, 10, 5), 50.0, 1), (2, date(2026, 9, 7), -3.0, 1)], "product_id long, week date, sales double, customers long")
    rows = {r.product_id: r.forecast for r in slow_mover_forecast(weekly, "2026-10-05").collect()}
    assert rows == {1: 8.0, 2: 0.0}
    assert slow_mover_forecast(weekly.limit(0), "2026-10-05").count() == 0
