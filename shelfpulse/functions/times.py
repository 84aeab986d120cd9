"""Event-time conversion and windowing helpers.

Tables store UTC times as ``timestamp_ntz``, while watermarks require ``timestamp``. Casting between
the two, like ``date_trunc``, uses the session time zone and is lossy around DST transitions, so
these helpers work in epoch microseconds instead.
"""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

GRAINS = {"minute": MINUTE, "hour": HOUR, "day": DAY}


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_ntz_literal(value: datetime) -> Column:
    """Convert a naive ``datetime`` to a ``timestamp_ntz`` literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat()}'")


def epoch_micros(time_col: Column | str) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since the Unix epoch."""
    return (
        (_to_column(time_col) - timestamp_ntz_literal(EPOCH)).cast("decimal(19,6)")
        * 1_000_000
    ).cast("bigint")


def from_epoch_micros(micros: Column) -> Column:
    """Convert microseconds since the Unix epoch to a ``timestamp_ntz``."""
    return timestamp_ntz_literal(EPOCH) + F.expr("INTERVAL 1 MICROSECOND") * micros


def ntz_to_timestamp(time_col: Column | str) -> Column:
    """Convert a UTC ``timestamp_ntz`` to a ``timestamp``."""
    return F.timestamp_micros(epoch_micros(time_col))


def timestamp_to_ntz(time_col: Column | str) -> Column:
    """Convert a ``timestamp`` to a UTC ``timestamp_ntz``."""
    return from_epoch_micros(F.unix_micros(time_col))


def period_start_micros(time_col: Column | str, period: timedelta) -> Column:
    """Return the start of the period containing ``time_col``, in epoch microseconds."""
    micros = epoch_micros(time_col)
    return micros - F.pmod(micros, F.lit(period // MICROSECOND))


def floor_time(time_col: Column | str, period: timedelta) -> Column:
    """Truncate ``time_col`` to the start of its period."""
    return from_epoch_micros(period_start_micros(time_col, period))


def enclosing_periods(time_col: Column | str) -> Column:
    """Generate ``grain, period_start`` rows for the minute, hour and day containing ``time_col``."""
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            floor_time(time_col, length).alias("period_start"),
        )
        for grain, length in GRAINS.items()
    ]
    return F.inline(F.array(*periods))


def format_duration(duration: timedelta) -> str:
    """Format a duration as an interval string for windows, watermarks and triggers."""
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


@dataclass(frozen=True)
class SlidingWindows:
    """Length and watermark delay of ``[start, end)`` windows with a one-minute slide."""

    length: timedelta
    watermark: timedelta

    def of(self, time_col: Column | str) -> Column:
        """Return the ``window`` grouping column for all windows containing ``time_col``."""
        return F.window(time_col, format_duration(self.length), format_duration(MINUTE))

    def starts(self, minute_col: Column | str) -> Column:
        """Generate a ``window_start`` row for each window containing a minute-aligned timestamp."""
        starts = [
            _to_column(minute_col) - F.lit(step * MINUTE)
            for step in range(self.length // MINUTE)
        ]
        return F.explode(F.array(*starts)).alias("window_start")


TREND_WINDOWS = SlidingWindows(length=2 * MINUTE, watermark=3 * MINUTE)
SENTIMENT_WINDOWS = SlidingWindows(length=3 * MINUTE, watermark=5 * MINUTE)
