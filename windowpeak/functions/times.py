"""Time helpers. All arithmetic is on epoch milliseconds, so results do not
depend on the session time zone."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

_UNITS_MS = {
    "millisecond": 1,
    "ms": 1,
    "second": 1000,
    "s": 1000,
    "minute": 60_000,
    "m": 60_000,
    "hour": 3_600_000,
    "h": 3_600_000,
    "day": 86_400_000,
    "d": 86_400_000,
}


def delay_ms(delay: int | str) -> int:
    """Parse a delay such as ``0``, ``"10 seconds"`` or ``"1h"`` to ms."""
    if isinstance(delay, int):
        ms = delay
    else:
        m = re.fullmatch(r"\s*(\d+)\s*([a-zA-Z]+)\s*", str(delay))
        unit = m.group(2).lower() if m else ""
        if unit not in _UNITS_MS and unit.endswith("s"):
            unit = unit[:-1]
        if not m or unit not in _UNITS_MS:
            raise ValueError(f"cannot read duration {delay!r}")
        ms = int(m.group(1)) * _UNITS_MS[unit]
    if ms < 0:
        raise ValueError(f"duration must not be negative, got {delay!r}")
    return ms


def duration_ms(size: int | str) -> int:
    """Parse a window size such as ``20000``, ``"20 seconds"`` or ``"1h"`` to ms."""
    ms = delay_ms(size)
    if ms == 0:
        raise ValueError(f"window size must be positive, got {size!r}")
    return ms


def epoch_ms(ts: Column) -> Column:
    """Timestamp to epoch milliseconds, cutting any microseconds."""
    return F.unix_millis(ts)


def from_epoch_ms(ms: Column) -> Column:
    return F.timestamp_millis(ms)


def cut_to_ms(ts: Column) -> Column:
    """Timestamp cut to whole milliseconds."""
    return F.timestamp_millis(F.unix_millis(ts))


def window_start_ms(ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window ``[start, start + size)``."""
    return ms - F.pmod(ms, F.lit(size_ms))


def window_spec(size_ms: int) -> str:
    """Interval text for ``F.window`` from a size in milliseconds."""
    return f"{size_ms} milliseconds"


def iso_ms(ts: Column) -> Column:
    """Render an instant as ``yyyy-MM-ddTHH:mm:ss.SSSZ`` in UTC.

    Built from epoch arithmetic so the session time zone does not matter.
    """
    ms = F.unix_millis(ts)
    day = F.floor(ms / F.lit(86_400_000)).cast("int")
    tod = F.pmod(ms, F.lit(86_400_000))
    # Hours, minutes, seconds and milliseconds as digits of one number, after a 1.
    hours, minutes, rest = F.floor(tod / 3_600_000), F.pmod(F.floor(tod / 60_000), F.lit(60)), F.pmod(tod, F.lit(60_000))
    digits = (F.lit(1_000_000_000) + hours * 10_000_000 + minutes * 100_000 + rest).cast("string")
    hh, mm, ss, millis = (F.substring(digits, at, n) for at, n in ((2, 2), (4, 2), (6, 2), (8, 3)))
    date = F.date_from_unix_date(day).cast("string")
    return F.concat(date, F.lit("T"), hh, F.lit(":"), mm, F.lit(":"), ss, F.lit("."), millis, F.lit("Z"))
