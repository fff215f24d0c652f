"""Column expressions shared by the pipelines."""

from tidewater.functions.columns import (
    EXACT,
    exact,
    exact_mean,
    exact_sum,
    nan_to_null,
    payment_label,
    round_half_up,
    round_to_long,
    snake_case,
    surrogate_key,
    trim_blanks,
)
