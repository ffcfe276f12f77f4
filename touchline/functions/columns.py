"""Reusable column expressions.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation and works the same on batch and stream plans.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Match clock text, hours:minutes:seconds.milliseconds since the period started.
CLOCK_PATTERN = r"^(\d{2}):(\d{2}):(\d{2})\.(\d{3})$"

WINDOW_MICROS = 5 * 60 * 1_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_pass(type_col: str | Column = "type") -> Column:
    return _col(type_col) == F.lit("Pass")


def is_shot(type_col: str | Column = "type") -> Column:
    return _col(type_col) == F.lit("Shot")


def completed_pass(type_col: str | Column = "type", outcome_col: str | Column = "pass_outcome") -> Column:
    """A pass whose outcome is missing (the provider's 'completed') or 'Complete'."""
    outcome = _col(outcome_col)
    return is_pass(type_col) & (outcome.isNull() | (outcome == F.lit("Complete")))


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double, NULL when the denominator is 0 or NULL."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def nan_to_null(c: str | Column) -> Column:
    col = _col(c)
    return F.when(~F.isnan(col), col)


def clock_micros(c: str | Column = "timestamp") -> Column:
    """Microseconds encoded by an 'HH:MM:SS.mmm' clock, NULL when it does not parse.

    One regular-expression check per row; the fields then sit at fixed positions.
    """
    text = _col(c)

    def part(pos: int, length: int) -> Column:
        return F.substring(text, pos, length).cast("long")

    micros = ((part(1, 2) * 60 + part(4, 2)) * 60 + part(7, 2)) * 1_000_000 + part(10, 3) * 1_000
    return F.when(text.rlike(CLOCK_PATTERN), micros)


def event_time(
    kickoff: str | Column = "kickoff",
    period: str | Column = "period",
    clock: str | Column = "timestamp",
) -> Column:
    """Wall-clock time of an event: kick-off + (period - 1) hours + the period clock.

    Assumes the clock restarts at every period. Kick-off is a TIMESTAMP_NTZ
    meaning UTC, so the arithmetic never depends on the session time zone.
    """
    offset = (_col(period).cast("long") - 1) * 3_600_000_000 + clock_micros(clock)
    return F.timestamp_add("MICROSECOND", offset, _col(kickoff))


def window_start(ts: str | Column, duration: str = "5 minutes") -> Column:
    """Start of the tumbling, half-open, epoch-aligned window holding ts."""
    return F.window(_col(ts), duration).start


_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def to_micros(ts: str | Column) -> Column:
    """Microseconds since the epoch of a TIMESTAMP_NTZ that means UTC."""
    return F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), _col(ts))


def from_micros(micros: str | Column) -> Column:
    """The TIMESTAMP_NTZ, meaning UTC, of microseconds since the epoch."""
    return F.timestamp_add("MICROSECOND", _col(micros), F.expr(_EPOCH))


def null_field_count(columns: list[str]) -> Column:
    """How many of the given columns are NULL in a row."""
    total = F.lit(0)
    for name in columns:
        total = total + F.col(name).isNull().cast("int")
    return total
