"""Column-level building blocks: durations, time parts, rounding, labels, keys."""

from tripcraft.functions.columns import (
    NULL_KEY_MARKER,
    PAYMENT_LABELS,
    VENDOR_NAMES,
    any_rule,
    day_of,
    exact_mean,
    exact_parts,
    exact_sum,
    first_matching_label,
    flag_equals,
    hour_of,
    label_from_codes,
    minutes_between,
    month_number,
    month_of,
    payment_label,
    revenue_per_mile,
    round_half_away,
    safe_divide,
    speed_mph,
    sum_of_parts,
    surrogate_key,
    vendor_name,
    weekday_of,
    year_of,
    zero_filled_total,
)

__all__ = [
    "NULL_KEY_MARKER",
    "PAYMENT_LABELS",
    "VENDOR_NAMES",
    "any_rule",
    "day_of",
    "exact_mean",
    "exact_parts",
    "exact_sum",
    "first_matching_label",
    "flag_equals",
    "hour_of",
    "label_from_codes",
    "minutes_between",
    "month_number",
    "month_of",
    "payment_label",
    "revenue_per_mile",
    "round_half_away",
    "safe_divide",
    "speed_mph",
    "sum_of_parts",
    "surrogate_key",
    "vendor_name",
    "weekday_of",
    "year_of",
    "zero_filled_total",
]
