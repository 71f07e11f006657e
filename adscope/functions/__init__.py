"""Column expressions shared by the operators (all JVM-side built-ins)."""

from adscope.functions.columns import (
    batch_key, censored_amount, day_from_text, floor_zero, keyed_whole_number,
    midpoint, parse_number, to_double, to_exact_share, to_fraction, week_start_sunday,
)
