"""Peak (arg-max) aggregation as a single ``max`` over a packed number.

A peak is the largest value in a group together with the time of the row that
carried it; on equal values the latest time wins. Packing value and time into
one orderable number lets Spark use a hash aggregate with map-side partial
aggregation, instead of the sort aggregate that ``max(struct)`` needs.

``WindowPeakCode`` packs into a long: the value in the high bits and the
row's offset inside its epoch-aligned window in the low bits. It needs the
time to lie inside the window, which holds whenever the window is derived from
the time itself, and windows up to 2**31 ms (about 24.8 days).

``AbsolutePeakCode`` packs into a decimal(38, 0): value * 10**15 plus the
epoch milliseconds shifted to be positive. It takes any time, and a null time
packs lowest so it loses ties. It is used where times come from stored peaks.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_OFFSET_BITS = 31
# Shift that makes epoch milliseconds of year 1 and later positive, plus one so
# that zero stays free for a missing time.
_ABS_SHIFT = 62_135_596_800_000 + 1
_ABS_SCALE = 10**15
_ABS_TYPE = "decimal(38,0)"


class WindowPeakCode:
    """Long code ``value << bits | (time - window_start)`` for one window size."""

    type_name = "long"

    def __init__(self, size_ms: int):
        self.size_ms = size_ms
        self.bits = max(1, (size_ms - 1).bit_length())
        if self.bits > _MAX_OFFSET_BITS:
            raise ValueError("window too large for a long peak code")
        self.mask = (1 << self.bits) - 1

    def encode(self, value: Column, t_ms: Column) -> Column:
        offset = F.pmod(t_ms, F.lit(self.size_ms))
        return F.when(
            value.isNotNull() & t_ms.isNotNull(),
            F.shiftleft(value.cast("long"), self.bits).bitwiseOR(offset),
        )

    def value(self, code: Column) -> Column:
        return F.shiftright(code, self.bits).cast("int")

    def time_ms(self, code: Column, start_ms: Column) -> Column:
        return F.when(code.isNotNull(), start_ms + code.bitwiseAND(F.lit(self.mask)))


class AbsolutePeakCode:
    """Decimal code ``value * 10**15 + shifted epoch ms``; a null time packs as 0."""

    type_name = _ABS_TYPE

    def encode(self, value: Column, t_ms: Column) -> Column:
        shifted = F.coalesce(t_ms + F.lit(_ABS_SHIFT), F.lit(0))
        return F.when(
            value.isNotNull(),
            value.cast(_ABS_TYPE) * F.lit(_ABS_SCALE).cast(_ABS_TYPE)
            + shifted.cast(_ABS_TYPE),
        )

    def value(self, code: Column) -> Column:
        return F.floor(code / F.lit(_ABS_SCALE).cast(_ABS_TYPE)).cast("int")

    def time_ms(self, code: Column, start_ms: Column | None = None) -> Column:
        rest = (code - self.value(code).cast(_ABS_TYPE) * F.lit(_ABS_SCALE).cast(_ABS_TYPE)).cast(
            "long"
        )
        return F.when(rest > 0, rest - F.lit(_ABS_SHIFT))


class MergePeakCode:
    """Codes for merging stored peaks, whose times may be missing or lie anywhere.

    A time up to 24 days after its window's start, or none, packs into a long
    (``near``). All other peaks use the decimal code (``far``), which takes many
    times the work. ``best`` is the larger of both maxima.
    """

    mask = (1 << _MAX_OFFSET_BITS) - 1
    absolute = AbsolutePeakCode()

    def maxima(self, value: Column, t_ms: Column, start_ms: Column) -> list[Column]:
        """The aggregates ``near`` and ``far`` of a group with one window start."""
        # Zero stays free for a missing time.
        offset = F.coalesce(t_ms - start_ms + 1, F.lit(0))
        is_near = start_ms.isNotNull() & (t_ms.isNull() | offset.between(1, self.mask))
        near = F.when(value.isNotNull() & is_near, F.shiftleft(value.cast("long"), _MAX_OFFSET_BITS).bitwiseOR(offset))
        far = F.when(~is_near, self.absolute.encode(value, t_ms))
        return [F.max(near).alias("near"), F.max(far).alias("far")]

    def best(self, start_ms: Column) -> Column:
        """The group's peak as a struct of ``value`` and ``t_ms``."""
        near, far = F.col("near"), F.col("far")
        offset = near.bitwiseAND(F.lit(self.mask))
        near_ms = F.when(offset > 0, start_ms + offset - 1)
        near_peak = F.struct(F.shiftright(near, _MAX_OFFSET_BITS).cast("int").alias("value"), near_ms.alias("t_ms"))
        far_peak = F.struct(self.absolute.value(far).alias("value"), self.absolute.time_ms(far).alias("t_ms"))
        return F.greatest(F.when(near.isNotNull(), near_peak), F.when(far.isNotNull(), far_peak))


def codec_for(size_ms: int):
    """The fastest exact code for windows of ``size_ms``."""
    if (size_ms - 1).bit_length() <= _MAX_OFFSET_BITS:
        return WindowPeakCode(size_ms)
    return AbsolutePeakCode()
