"""Column expressions shared by all operators (built-in Spark functions only)."""

from couponflow.functions.days import day_to_int, parse_day, day_text_state
from couponflow.functions.discounts import (
    clean_spec,
    discount_rate,
    is_off,
    spec_parses,
    spec_saving,
    spec_threshold,
)
from couponflow.functions.numeric import safe_ratio, zero_to_null

__all__ = [
    "clean_spec",
    "day_text_state",
    "day_to_int",
    "discount_rate",
    "is_off",
    "parse_day",
    "safe_ratio",
    "spec_parses",
    "spec_saving",
    "spec_threshold",
    "zero_to_null",
]
