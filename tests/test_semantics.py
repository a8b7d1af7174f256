"""Hand-written cases for the rules every report depends on."""


import pytest
from pyspark.sql import functions as F

from builders import d, inventory, mondays_back, movements, products, ts, weekly
from stockcast.functions.measures import finalize_forecast, weekly_average
from stockcast.functions.weeks import calendar_week_start, iso_week_start
from stockcast.operators.cleaning import clean_products, product_rejects
from stockcast.operators.forecast.baselines import forecast_ewm, forecast_moving_average, recursive_level
from stockcast.operators.forecast.selection import best_model, model_selection
from stockcast.operators.panel import demand_features, packed_series, unpack_series
from stockcast.operators.ranking import top_sales
from stockcast.operators.rotation import classify_rotation, rotation_report
from stockcast.operators.sales import movement_rejects, order_lines, split_order_lines, weekly_sales


@pytest.mark.parametrize(
    "day, iso, calendar",
    [
        ("2024-01-03", "2024-01-01", "2024-01-01"),
        ("2024-12-30", "2024-12-30", "2024-01-01"),
        ("2023-01-01", "2022-12-26", "2023-12-25"),
        ("2021-01-01", "2020-12-28", "2022-01-03"),
        ("1999-01-01", "1998-12-28", "2000-01-03"),
    ],
)
def test_week_buckets(spark, day, iso, calendar):
    row = spark.range(1).select(F.to_date(F.lit(day)).alias("x")).select(
        iso_week_start("x").alias("iso"), calendar_week_start("x").alias("cal")
    ).first()
    assert (row.iso, row.cal) == (d(iso), d(calendar))


def test_exponential_means(spark):
    df = spark.range(1).select(F.array(*[F.lit(float(v)) for v in (10, 0, 20, 5)]).alias("x"))
    prefixes = [F.slice("x", 1, n) for n in range(1, 5)]
    recursive = df.select(*[recursive_level(p, 8).alias(f"r{i}") for i, p in enumerate(prefixes)]).first()
    assert [round(v, 6) for v in recursive] == [10, 7.777778, 10.493827, 9.272977]


def test_features_see_only_earlier_weeks(spark):
    sales = [10.0, 0.0, 20.0, 5.0, 99.0]
    panel = weekly(spark, [(1, str(w), s, i) for i, (w, s) in enumerate(zip(mondays_back("2026-02-02", 5), sales))])
    rows = [tuple(r) for r in demand_features(panel, spans=(4,), sizes=(1, 2)).orderBy("week").collect()]
    rounded = [(r[1], r[2], round(r[3], 6), *r[4:]) for r in rows]
    assert rounded == [
        (d("2026-01-19"), 20.0, 3.75, 0.0, 5.0, 2, 4, 1),
        (d("2026-01-26"), 5.0, 12.040816, 20.0, 10.0, 3, 5, 1),
        (d("2026-02-02"), 99.0, 8.805147, 5.0, 12.5, 4, 6, 2),
    ]


def test_rejected_movements_have_their_first_reason(spark):
    day = "2024-01-02 00:00:00"
    mv = movements(
        spark,
        [
            (1, None, 5, 1, None, 1, day),
            (2, "A", None, 1, None, 1, day),
            (3, "A", None, 1, 9, 1, None),
            (4, "B", 5, 1, 9, 1, None),
            (4, "B", 5, 1, 9, 1, None),
            (5, "C", 5, 1, 9, 1, None),  # its line has a date
            (6, "C", 5, None, 9, -1, day),
            (7, "D", 5, 1, 9, 1, None),  # the dated move of its line has no customer
            (8, "D", 5, 1, None, 1, day),
        ],
    )
    found = sorted((r.mov_id, r.reason) for r in movement_rejects(mv).collect())
    assert found == [
        (1, "missing_so"), (2, "missing_customer"), (3, "missing_product"), (4, "missing_date"), (4, "missing_date"), (7, "missing_date"), (8, "missing_customer"),
    ]


def test_lines_of_several_moves(spark):
    mv = movements(
        spark,
        [
            (1, "A", 5, 1, 9, 1, "2024-01-05 10:00:00"),
            (2, "A", 5, 1, 9, 1, "2024-01-08 00:00:00"),
            (3, "B", 5, 1, 9, 1, "2024-01-08 10:00:00"),
            (4, "B", 5, 1, 9, 1, None),
            (5, "C", 5, 1, 9, 1, "2024-01-08 10:00:00"),
            (5, "C", 5, 1, 9, 1, "2024-01-08 10:00:00"),  # a repeat is no second move
            (6, "D", 5, 1, 9, 1, None),
            (7, "D", 5, 1, 9, 1, None),
        ],
    )
    found = {r.so: (r.moves, r.first_date, r.last_date, r.week, r.moved_week) for r in split_order_lines(mv).collect()}
    monday, morning = ts("2024-01-08 00:00:00"), ts("2024-01-08 10:00:00")
    assert found == {"A": (2, ts("2024-01-05 10:00:00"), monday, d("2024-01-08"), True), "B": (2, morning, morning, d("2024-01-08"), False)}


def test_lead_time_and_multiple(spark):
    rows = [
        (1, "A", None, 1, 1.0, 3.0),
        (2, "B", None, 1, 6.0, 10.0),
        (3, "C", None, 1, 0.0, 10.5),
        (4, "D", None, 1, 1.0, 365.0),
        (5, "E", None, 1, 1.0, 366.0),
        (6, "F", None, 1, 1.0, None),
        (7, "", None, 1, -1.0, 20.0),
        (8, None, None, 1, 1.0, 20.0),
        (9, "G", None, 1, None, 20.0),
    ]
    clean = {r.product_id: (r.sale_delay, r.multiple) for r in clean_products(products(spark, rows)).collect()}
    assert clean == {1: (11.0, 1.0), 2: (11.0, 6.0), 3: (10.5, 1.0), 4: (365.0, 1.0), 7: (20.0, -1.0)}
    rejects = {r.product_id: r.reason for r in product_rejects(products(spark, rows)).collect()}
    assert rejects == {5: "lead_time_over_365", 6: "missing_lead_time", 8: "missing_code", 9: "missing_multiple"}


def test_split_order_line_lands_in_last_week(spark):
    mv = movements(spark, [(1, "SO1", 5, None, 9, 2, "2024-01-05 10:00:00"), (2, "SO1", 5, 7, 9, 3, "2024-01-09 08:00:00")])
    line = order_lines(mv).first()
    assert (line.mov_id, line.wh_id, line.product_qty) == (1, 7, 5.0)
    week = weekly_sales(order_lines(mv)).first()
    assert (week.week, week.sales, week.customers) == (d("2024-01-08"), 5.0, 1)


def test_order_line_ignores_undated_and_unusable_rows(spark):
    mv = movements(
        spark,
        [
            (1, "SO1", 5, 1, 9, 1, None),
            (2, "SO1", 5, 2, 9, 1, "2024-01-02 00:00:00"),
            (3, "SO2", 5, 1, 9, 4, None),
            (4, None, 5, 1, 9, 4, "2024-01-02 00:00:00"),
            (5, "SO3", 5, 1, None, 4, "2024-01-02 00:00:00"),
            (6, "so1", 5, 1, 9, 1, "2024-01-02 00:00:00"),
        ],
    )
    lines = {r.so: (r.mov_id, r.wh_id, r.product_qty) for r in order_lines(mv).collect()}
    assert lines == {"SO1": (1, 1, 2.0), "so1": (6, 1, 1.0)}


def _weeks_rows(product, last, active, sales=1.0):
    return [(product, str(w), sales, 1) for w in mondays_back(last, active)]


def test_window_edge_and_classes(spark):
    last = "2026-11-02"
    rows = [(1, str(mondays_back(last, 25)[0]), 1.0, 1), (1, last, 1.0, 1), (2, str(mondays_back(last, 26)[0]), 1.0, 1), (3, last, 1.0, 1)]
    for pid, n in ((10, 1), (11, 2), (12, 4), (13, 5), (14, 10), (15, 11)):
        rows += _weeks_rows(pid, last, n)
    rot = {r.product_id: (r.active_weeks, r.cls) for r in classify_rotation(weekly(spark, rows)).collect()}
    assert rot[1] == (2, "C")
    assert 2 not in rot
    assert [rot[p][1] for p in (10, 11, 12, 13, 14, 15)] == ["D", "C", "C", "B", "B", "A"]


def test_weekly_average_half_even(spark):
    vals = spark.createDataFrame([(6.0,), (18.0,), (30.0,)], "t double").select(weekly_average("t").alias("a")).collect()
    assert [r.a for r in vals] == [0.2, 0.8, 1.2]


def test_stock_filter_and_labels(spark):
    last = "2026-11-02"
    wk = weekly(spark, _weeks_rows(1, last, 2) + _weeks_rows(2, last, 2) + _weeks_rows(3, last, 6))
    inv = inventory(spark, [(1, 1, 0.5, None), (2, 1, 0.75, None), (4, None, 2.0, 1.0), (4, 2, 1.0, None)])
    cat = products(spark, [(2, "P2", None, 1, 1.0, 20.0), (3, "P3", "Three", 1, 1.0, 20.0), (3, "P3b", "Three again", 1, 1.0, 20.0)])
    rep = {(r.product_id, r.code): r for r in rotation_report(wk, inv, clean_products(cat)).collect()}
    assert (1, "REVISAR") not in rep
    assert rep[(2, "P2")].desc == "REVISAR" and rep[(2, "P2")].cls == "C"
    assert rep[(3, "P3")].stock == 0.0 and rep[(3, "P3b")].cls == "B"
    assert rep[(4, "REVISAR")].cls == "D" and rep[(4, "REVISAR")].ventas_totales is None and rep[(4, "REVISAR")].stock == 3.0
    assert rep[(4, "REVISAR")].reserved_quantity == 1.0 and rep[(4, "REVISAR")].ultima_venta is None


def test_customer_weeks(spark):
    mv = movements(spark, [(i, f"SO{i}", 1, 1, 7, 1, f"2026-10-{12 + 7 * i:02d} 09:00:00") for i in range(3)])
    cat = products(spark, [(1, "P1", "One", 1, 1.0, 20.0)])
    row = top_sales(weekly_sales(order_lines(mv), count_lines=True), clean_products(cat)).first()
    assert (row.clientes_unicos, row.frecuencia_venta, row.ventas_totales) == (3, 3, 3.0)


def _panel_for(spark, n_weeks):
    last = "2026-11-02"
    rows = _weeks_rows(1, last, n_weeks, sales=2.0)
    return packed_series(weekly(spark, rows))


def test_series_length_guard(spark):
    assert forecast_moving_average(_panel_for(spark, 17)).count() == 0
    fc = forecast_moving_average(_panel_for(spark, 18)).collect()
    assert len(fc) == 4 and {r.forecast for r in fc} == {2.0}
    weeks = sorted(r.week for r in fc)
    assert [(b - a).days for a, b in zip(weeks, weeks[1:])] == [7, 7, 7]
    assert len(forecast_ewm(_panel_for(spark, 18)).collect()) == 4


def test_feature_rows_per_series(spark):
    feats = demand_features(unpack_series(_panel_for(spark, 79)))
    assert feats.count() == 71


def test_model_tie_goes_to_simpler_model(spark):
    scores = spark.createDataFrame([(1, "EWM", 0.0), (1, "MA", 0.0), (2, "XGB", 1.0), (2, "HW", float("nan")), (2, "ARIMA", float("inf"))], "product_id long, model string, mse double")
    best = {r.product_id: r.model for r in best_model(scores).collect()}
    assert best == {1: "MA", 2: "XGB"}


def test_final_value(spark):
    vals = spark.createDataFrame([(-3.0,), (2.25,), (float("nan"),), (-0.04,)], "f double").select(finalize_forecast("f").alias("v")).collect()
    assert [r.v for r in vals] == [0.0, 2.2, 0.0, 0.0]


def test_safety_floor():
    import numpy as np

    from stockcast.operators.forecast import models

    # A flat series of 1s whose last four weeks average 10: the boosted forecast is raised to 5.
    sales = [1.0] * 20 + [10.0] * 4
    x = [[float(i), 0, 0, 0, 0, 0, 1, 1] for i in range(16)]
    pdf = __import__("pandas").DataFrame({"product_id": [1], "sales": [sales], "model": ["XGB"], "x": [x], "y": [[1.0] * 16]})
    out = models.refit_batch(pdf, 4)
    assert np.allclose(out["value"], 5.0) and not out["fallback"].any()


def test_class_transitions(spark):
    from stockcast.operators.rotation import class_transitions

    rows = _weeks_rows(1, "2026-01-05", 12) + _weeks_rows(1, "2026-06-01", 3) + _weeks_rows(2, "2026-06-01", 6) + _weeks_rows(3, "2025-11-24", 2)
    out = {r.product_id: (r.cls_before, r.cls_after, r.moved) for r in class_transitions(weekly(spark, rows), "2026-01-05", "2026-06-01").collect()}
    assert out[1][0] == "A" and out[1][2] is True
    assert out[2] == (None, "B", True)
    assert out[3] == ("C", None, True)


def test_failed_refit_falls_back_to_the_moving_average():
    import pandas as pd

    from stockcast.operators.forecast import models

    short = [float(i) for i in range(20)]  # less than the two seasons that Holt-Winters needs
    out = models.refit_batch(pd.DataFrame({"product_id": [3], "sales": [short], "model": ["HW"], "x": [None], "y": [None]}), 4)
    assert out["fallback"].all() and out["value"].tolist() == [17.5] * 4


def test_flat_series_is_left_to_the_moving_average(spark):
    packed = _panel_for(spark, 20)
    row = model_selection(packed, demand_features(unpack_series(packed))).collect()
    assert [tuple(r) for r in row] == [(1, "MA", 0.0, False)]
