"""Per-key windowed peaks: the project's core aggregate and its compositions.

A *peak* of a group is its largest non-null value and the time of the row
that carried it, the latest time winning ties. A group whose values are all
null has a null peak. Every operator here is a plain ``groupBy`` over a packed
code (see ``windowpeak.functions.peaks``), so Spark aggregates partially on the
map side and one hot key costs no more than its number of windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from windowpeak.functions.peaks import AbsolutePeakCode, MergePeakCode, codec_for
from windowpeak.functions.times import (
    cut_to_ms,
    duration_ms,
    epoch_ms,
    from_epoch_ms,
    window_spec,
)

RESULT_COLUMNS = [
    "window_start",
    "window_end",
    "key",
    "max_value",
    "original_time",
    "final_time",
]


def attach_element_time(
    rows: DataFrame, time_col: str | Column = "event_time", name: str = "event_time"
) -> DataFrame:
    """Stamp each row with its time cut to whole milliseconds, as ``name``.

    Pass ``F.current_timestamp()`` to stamp rows with the time they are read.
    """
    t = F.col(time_col) if isinstance(time_col, str) else time_col
    return rows.withColumn(name, cut_to_ms(t))


def tumbling_window(size: int | str, time_col: str = "event_time") -> Column:
    """Spark's window struct for epoch-aligned tumbling windows
    ``[start, start + size)`` over a timestamp column. On a stream with a
    watermark on ``time_col``, grouping by it lets append mode emit each
    window once, after the watermark passes its end."""
    return F.window(time_col, window_spec(duration_ms(size)))


def window_peaks(
    timed: DataFrame,
    size: int | str = 20_000,
    time_col: str = "event_time",
    key_col: str = "key",
    value_col: str = "value",
    marker_col: str | None = None,
) -> DataFrame:
    """Group rows by tumbling window and key and keep each group's peak.

    ``timed`` carries a timestamp already cut to milliseconds; rows with a null
    time are ignored. Returns ``window`` (Spark's window struct, so a later
    stage can window it again), ``key``, ``max_value``, ``original_time`` and
    ``rows``. Works on tables and, with a watermark on ``time_col``, on
    streams in append mode. Rows flagged by ``marker_col`` (end-of-input ticks)
    move time forward but never form a result.
    """
    size_ms = duration_ms(size)
    codec = codec_for(size_ms)
    t_ms = epoch_ms(F.col(time_col))
    real = F.lit(1) if marker_col is None else F.when(F.col(marker_col), 0).otherwise(1)
    grouped = (
        timed.where(F.col(time_col).isNotNull())
        .groupBy(tumbling_window(size_ms, time_col).alias("window"), F.col(key_col).alias("key"))
        .agg(
            F.max(codec.encode(F.col(value_col), t_ms)).alias("code"),
            F.sum(real).cast("long").alias("rows"),
        )
    )
    if marker_col is not None:
        grouped = grouped.where(F.col("rows") > 0)
    start_ms = epoch_ms(F.col("window.start"))
    return grouped.select(
        "window",
        "key",
        codec.value(F.col("code")).alias("max_value"),
        from_epoch_ms(codec.time_ms(F.col("code"), start_ms)).alias("original_time"),
        "rows",
    )


def rewindow_peaks(peaks: DataFrame, size: int | str) -> DataFrame:
    """Window peak results again and keep the peak of each larger window.

    The winner keeps its original time. ``size`` must be a whole multiple of
    the input's window size, so every input window lies inside one output
    window; the caller checks this (see ``chained_argmax``).
    """
    size_ms = duration_ms(size)
    codec = codec_for(size_ms)
    grouped = peaks.groupBy(
        F.window(F.col("window"), window_spec(size_ms)).alias("window"), "key"
    ).agg(
        F.max(codec.encode(F.col("max_value"), epoch_ms(F.col("original_time")))).alias("code"),
        F.sum("rows").cast("long").alias("rows"),
    )
    start_ms = epoch_ms(F.col("window.start"))
    return grouped.select(
        "window",
        "key",
        codec.value(F.col("code")).alias("max_value"),
        from_epoch_ms(codec.time_ms(F.col("code"), start_ms)).alias("original_time"),
        "rows",
    )


def result_columns(peaks: DataFrame) -> DataFrame:
    """Flatten peaks to the published result shape; final_time = end - 1 ms."""
    return peaks.select(
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        "key",
        "max_value",
        "original_time",
        window_result_time(F.col("window")).alias("final_time"),
    )


def window_result_time(window: Column) -> Column:
    """A result's own time: the last millisecond of its window."""
    return from_epoch_ms(epoch_ms(window.getField("end")) - 1)


def keyed_argmax(
    rows: DataFrame,
    size: int | str = 20_000,
    time_col: str = "event_time",
    key_col: str = "key",
    value_col: str = "value",
) -> DataFrame:
    """Per key and tumbling window: the largest value and the time it occurred."""
    timed = rows.select(
        F.col(key_col).alias("key"),
        F.col(value_col).alias("value"),
        cut_to_ms(F.col(time_col)).alias("event_time"),
    )
    return result_columns(window_peaks(timed, size))


def check_multiple(first: int | str, second: int | str) -> tuple[int, int]:
    s1, s2 = duration_ms(first), duration_ms(second)
    if s2 % s1 != 0:
        raise ValueError(
            f"second window size {s2} ms is not a whole multiple of the first, {s1} ms"
        )
    return s1, s2


def chained_argmax(
    rows: DataFrame, first: int | str = 20_000, second: int | str = 20_000
) -> DataFrame:
    """Peaks per key and window of size ``first``, then windowed and reduced
    again with size ``second``; the second size must be a whole multiple."""
    s1, s2 = check_multiple(first, second)
    timed = rows.select("key", "value", cut_to_ms(F.col("event_time")).alias("event_time"))
    return result_columns(rewindow_peaks(window_peaks(timed, s1), s2))


def drop_empty_results(results: DataFrame) -> DataFrame:
    """Remove results whose window held only null values."""
    return results.where(F.col("max_value").isNotNull())


def peak_alerts(results: DataFrame, threshold: int, factor: int) -> DataFrame:
    """Peaks above ``threshold`` or at least ``factor`` times the same key's
    previous peak, if that is positive. Windows without a value don't count."""
    before = F.lag("max_value").over(Window.partitionBy("key").orderBy("window_start"))
    jumped = (F.col("previous_value") > 0) & (F.col("max_value") >= F.lit(factor).cast("long") * F.col("previous_value"))
    return (
        drop_empty_results(results)
        .withColumn("previous_value", before)
        .withColumn("over_threshold", F.col("max_value") > threshold)
        .withColumn("jumped", F.coalesce(jumped, F.lit(False)))
        .where("over_threshold or jumped")
        .select("window_start", "window_end", "key", "max_value", "original_time", "previous_value", "over_threshold", "jumped")
    )


def merge_partial_results(partials: DataFrame) -> DataFrame:
    """Merge peak results computed apart into one peak per window and key.

    ``partials`` has ``window`` struct<start, end>, ``key`` and ``best``
    struct<value, original_time>. A partial counts only if ``best`` and its
    value are set; times are cut to milliseconds and a null time loses ties.
    Merging any split of the partials gives the same rows.
    """
    codec = AbsolutePeakCode()
    best_ok = F.col("best").isNotNull() & F.col("best.value").isNotNull()
    code = F.when(
        best_ok, codec.encode(F.col("best.value"), epoch_ms(F.col("best.original_time")))
    )
    return (
        partials.groupBy(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "key",
        )
        .agg(F.max(code).alias("code"))
        .select(*_decode_absolute(codec))
    )


def _decode_absolute(codec: AbsolutePeakCode) -> list[Column]:
    return [
        "window_start",
        "window_end",
        "key",
        codec.value(F.col("code")).alias("max_value"),
        from_epoch_ms(codec.time_ms(F.col("code"))).alias("original_time"),
        from_epoch_ms(epoch_ms(F.col("window_end")) - 1).alias("final_time"),
    ]


def merge_results(*results: DataFrame) -> DataFrame:
    """Merge published result tables (``RESULT_COLUMNS``) by window and key.

    The larger value wins, then the later time; a null time loses. This is the
    upsert rule for stored peak tables: merging a table with itself, or the
    same increment twice, changes nothing.
    """
    union = results[0].select(RESULT_COLUMNS)
    for extra in results[1:]:
        union = union.unionByName(extra.select(RESULT_COLUMNS))
    return _merge_stored(union)


def _merge_stored(peaks: DataFrame, *others: Column) -> DataFrame:
    """One peak per window and key of published ``peaks``, and the aggregates ``others``."""
    codec, start_ms = MergePeakCode(), epoch_ms(F.col("window_start"))
    maxima = codec.maxima(F.col("max_value"), epoch_ms(F.col("original_time")), start_ms)
    merged = peaks.groupBy("window_start", "window_end", "key").agg(*maxima, *others).withColumn("best", codec.best(start_ms))
    return merged.select(
        "window_start",
        "window_end",
        "key",
        F.col("best.value").alias("max_value"),
        from_epoch_ms(F.col("best.t_ms")).alias("original_time"),
        from_epoch_ms(epoch_ms(F.col("window_end")) - 1).alias("final_time"),
        *merged.columns[5:-1],
    )


def merge_changes(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """``merge_results`` of both, with the ``previous_value`` that was stored, and
    whether the row is ``incoming``."""
    union = stored.select(*RESULT_COLUMNS, F.lit(False).alias("incoming")).unionByName(incoming.select(*RESULT_COLUMNS, F.lit(True).alias("incoming")))
    previous = F.max(F.when(~F.col("incoming"), F.col("max_value"))).alias("previous_value")
    return _merge_stored(union, previous, F.max("incoming").alias("incoming"))


ROLLUP_LEVELS = (("20s", "20 seconds"), ("1m", "1 minute"), ("1h", "1 hour"), ("1d", "1 day"))


def peak_rollup_levels(
    rows: DataFrame, levels=ROLLUP_LEVELS, materialize=None
) -> dict[str, DataFrame]:
    """Peaks per key at each level, each level reduced from the one before.

    Each size must be a whole multiple of the previous one. Returns one peaks
    DataFrame (with its window column) per level name; flattened with
    ``result_columns`` each equals ``keyed_argmax`` at its size. ``materialize``
    (such as a checkpoint) is applied to each level before the next is built.
    """
    timed = rows.select("key", "value", cut_to_ms(F.col("event_time")).alias("event_time"))
    out: dict[str, DataFrame] = {}
    previous = None
    prev_size = None
    for name, size in levels:
        if previous is None:
            current = window_peaks(timed, size)
        else:
            check_multiple(prev_size, size)
            current = rewindow_peaks(previous, size)
        if materialize is not None:
            current = materialize(current)
        out[name] = current
        previous, prev_size = current, size
    return out
