"""Tick arithmetic as column expressions.

Ticks of a feed are the multiples of its ``slide_ms`` since the epoch, so
"the first tick at or after x" is an integer ceiling and never needs a
search. All arithmetic stays in ``bigint`` milliseconds (or microseconds
for timestamps) and runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_MIN_REMEMBER_MS = 60000
DAY_MS = 86400000


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def ceil_to_grid(ms, step) -> Column:
    """Smallest multiple of ``step`` that is >= ``ms`` (exact integer math)."""
    ms, step = _c(ms), _c(step)
    return ms + F.pmod(-ms, step)


def floor_to_grid(ms, step) -> Column:
    """Greatest multiple of ``step`` that is <= ``ms``."""
    ms, step = _c(ms), _c(step)
    return ms - F.pmod(ms, step)


def first_tick(start_ms="start_ms", slide_ms="slide_ms") -> Column:
    """First multiple of the slide strictly after the start time."""
    return floor_to_grid(start_ms, slide_ms) + _c(slide_ms)


def remember_window(slide_ms="slide_ms", min_remember_ms="min_remember_ms") -> Column:
    """R: the minimum remember window rounded up to whole slides."""
    rem = F.coalesce(_c(min_remember_ms), F.lit(DEFAULT_MIN_REMEMBER_MS).cast("bigint"))
    return ceil_to_grid(rem, slide_ms)


def retain_window(r_ms="r_ms", retain_ms="retain_ms", slide_ms="slide_ms") -> Column:
    """How long released history is kept: at least R, in whole slides."""
    r = _c(r_ms)
    return ceil_to_grid(F.greatest(r, F.coalesce(_c(retain_ms), r)), slide_ms)


def admission_floor(new_files_only="new_files_only", start_ms="start_ms") -> Column:
    """Entries must be modified strictly after this time."""
    return F.when(_c(new_files_only), _c(start_ms)).otherwise(F.lit(0).cast("bigint"))


def ts_micros(ts) -> Column:
    """UTC epoch microseconds of a timestamp, independent of the session zone."""
    return F.unix_micros(_c(ts))


def tick_of_timestamp(ts, slide_ms="slide_ms") -> Column:
    """Smallest tick not earlier than ``ts``, compared at microsecond precision."""
    step_us = _c(slide_ms) * F.lit(1000)
    # The ceiling is a multiple of 1000 µs, so the division is exact.
    return (ceil_to_grid(ts_micros(ts), step_us) / F.lit(1000)).cast("bigint")


def utc_day_of_ms(ms) -> Column:
    """UTC calendar date of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(DAY_MS)).cast("int"))


def utc_day_of_ts(ts) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.date_from_unix_date(F.floor(ts_micros(ts) / F.lit(DAY_MS * 1000)).cast("int"))


def round_up(duration_ms: int, slide_ms: int) -> int:
    """A duration in whole slides, rounded up."""
    return -(-duration_ms // slide_ms) * slide_ms
