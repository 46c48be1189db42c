"""Column expressions shared by the operators (all built-in, JVM-side)."""

from reviewlens.functions.columns import (
    TIME_FORMAT,
    category_names,
    finite_or_null,
    parse_time_strict,
    review_weight,
    text_length,
    zero_if_missing,
)
