"""Reusable column expressions (dates, strict JSON, ratios, tax split, correlation)."""

from marginflow.functions.expressions import (
    action_sum,
    exact_quotient,
    guarded_corr,
    guarded_slope,
    local_date,
    month_start,
    ratio,
    round_half_up,
    split_tax,
    strength,
    strict_json_array,
    strict_json_object,
    week_start,
    z,
)

__all__ = [
    "action_sum",
    "exact_quotient",
    "guarded_corr",
    "guarded_slope",
    "local_date",
    "month_start",
    "ratio",
    "round_half_up",
    "split_tax",
    "strength",
    "strict_json_array",
    "strict_json_object",
    "week_start",
    "z",
]
