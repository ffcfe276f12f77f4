"""Column expressions shared by the operators (JVM-side, no Python UDFs)."""

from touchline.functions.columns import (
    clock_micros,
    completed_pass,
    event_time,
    from_micros,
    is_pass,
    is_shot,
    nan_to_null,
    null_field_count,
    ratio,
    to_micros,
    window_start,
)

__all__ = [
    "clock_micros",
    "completed_pass",
    "event_time",
    "from_micros",
    "is_pass",
    "is_shot",
    "nan_to_null",
    "null_field_count",
    "ratio",
    "to_micros",
    "window_start",
]
