"""Column expressions built only from Spark's built-in functions."""

from reelscope.functions.columns import (
    default_if_null, list_items, parse_double, parse_int, period_label,
    rate_per_period, round_half_up, snap, span_label, year_difference)

__all__ = [
    "default_if_null", "list_items", "parse_double", "parse_int", "period_label",
    "rate_per_period", "round_half_up", "snap", "span_label", "year_difference",
]
