"""Column expressions shared by the operators: text rules and time rules."""

from flowmetrics.functions.text import (
    clean,
    cut,
    escape_commas,
    is_blank,
    or_none,
    strip_outer_whitespace,
    text_in,
    text_is,
    text_key,
)
from flowmetrics.functions.time import (
    AsOf,
    age_days,
    display_datetime,
    metric_time_text,
    parse_wall_clock,
    wall_clock_text,
)

__all__ = [
    "AsOf",
    "age_days",
    "clean",
    "cut",
    "display_datetime",
    "escape_commas",
    "is_blank",
    "metric_time_text",
    "or_none",
    "parse_wall_clock",
    "strip_outer_whitespace",
    "text_in",
    "text_is",
    "text_key",
    "wall_clock_text",
]
