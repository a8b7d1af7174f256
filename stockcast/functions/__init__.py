"""Column expressions shared by the operators (all JVM-side built-ins)."""

from stockcast.functions.measures import (
    finalize_forecast,
    finalize_mse,
    round_half_even,
    rotation_class,
    warehouse_label,
    weekly_average,
)
from stockcast.functions.weeks import add_weeks, calendar_parts, calendar_week_start, iso_week_start, mondays, week_start

__all__ = [
    "add_weeks",
    "calendar_parts",
    "calendar_week_start",
    "finalize_forecast",
    "finalize_mse",
    "iso_week_start",
    "mondays",
    "round_half_even",
    "rotation_class",
    "warehouse_label",
    "week_start",
    "weekly_average",
]
