"""Rounding, classification and labelling expressions.

Rounding is half-to-even on the decimal shown, computed as
``rint(x * 10**d) / 10**d`` so that it agrees with NumPy's ``around``; SQL
``round`` rounds halves up and disagrees on values such as ``k / 24``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rotation class thresholds: at least 11 active weeks is A, 5 is B, 2 is C, else D.
CLASS_CUTS = (("A", 11), ("B", 5), ("C", 2))
DEFAULT_CLASS = "D"

# Placeholder shown for a missing code or description ("to review").
REVIEW_LABEL = "REVISAR"

# Prefix of the readable warehouse label ("Almacén 7").
WAREHOUSE_PREFIX = "Almacén "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(x: Column | str, digits: int = 1) -> Column:
    scale = float(10**digits)
    return F.rint(_col(x) * scale) / scale


def weekly_average(total: Column | str, weeks: int = 24, digits: int = 1) -> Column:
    """``total / weeks`` rounded half-even to ``digits`` decimals (6, 18, 30 over 24 give 0.2, 0.8, 1.2)."""
    return round_half_even(_col(total) / F.lit(float(weeks)), digits)


def rotation_class(active_weeks: Column | str, cuts=CLASS_CUTS, default: str = DEFAULT_CLASS) -> Column:
    """A/B/C/D by number of active weeks; a frequency class, not a revenue share."""
    c = _col(active_weeks)
    expr = None
    for label, at_least in cuts:
        expr = F.when(c >= at_least, F.lit(label)) if expr is None else expr.when(c >= at_least, F.lit(label))
    return expr.otherwise(F.lit(default))


def warehouse_label(wh_id: Column | str) -> Column:
    """'Almacén <id>' with the id as a whole number; NULL for a NULL warehouse."""
    c = _col(wh_id)
    return F.when(c.isNotNull(), F.concat(F.lit(WAREHOUSE_PREFIX), c.cast("bigint").cast("string")))


def finalize_forecast(f: Column | str) -> Column:
    """Forecast as published: one decimal half-even, then 0 when negative or not a number."""
    r = round_half_even(_col(f), 1)
    return F.when(F.isnan(r) | r.isNull() | (r <= 0), F.lit(0.0)).otherwise(r)


def finalize_mse(mse: Column | str) -> Column:
    """Holdout error as published: two decimals, half-even."""
    return round_half_even(_col(mse), 2)
