"""Small hand-built tables for the semantic tests (all rows are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from stockcast import schemas


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def movements(spark, rows):
    """Rows of (mov_id, so, product_id, wh_id, customer_id, product_qty, date-string-or-None)."""
    data = [(m, so, p, w, c, float(q), ts(t) if t else None) for m, so, p, w, c, q, t in rows]
    return spark.createDataFrame(data, schemas.MOVEMENTS)


def products(spark, rows):
    return spark.createDataFrame(rows, schemas.PRODUCTS)


def inventory(spark, rows):
    return spark.createDataFrame(rows, schemas.INVENTORY)


def weekly(spark, rows):
    """Rows of (product_id, week-string, sales, customers)."""
    return spark.createDataFrame([(p, d(w), float(s), c) for p, w, s, c in rows], schemas.WEEKLY_SALES)


def mondays_back(last: str, n: int) -> list[dt.date]:
    """The ``n`` Mondays ending at ``last``, oldest first."""
    end = d(last)
    return [end - dt.timedelta(weeks=n - 1 - i) for i in range(n)]
