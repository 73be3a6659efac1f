"""Silences and gaps, found across slots, against plain comparisons of sorted
neighbours; one key and one partition hold most of the rows."""

import datetime as dt
import random
from itertools import pairwise

import pytest

from windowpeak.operators.audit import archive_gaps
from windowpeak.operators.silence import silent_keys
from windowpeak.sources.topics import RAW_SCHEMA

T0 = dt.datetime(2024, 3, 4)


@pytest.mark.parametrize(("limit", "slots"), [(1, 3), (500, 2), (5_000, 4096)])
def test_silences_equal_sorted_neighbours(spark, limit, slots):
    pick = random.Random(limit)
    rows = [(pick.choice(["hot"] * 20 + ["a", "A", None]), pick.choice([None, 1]), pick.randrange(100_000)) for _ in range(600)] + [("once", 1, -70_000), ("none", 1, None)]
    df = spark.createDataFrame([(k, v, None if t is None else T0 + dt.timedelta(milliseconds=t)) for k, v, t in rows + rows[:50]], "key string, value int, event_time timestamp")
    times = {}
    for key, _, t in rows:
        if t is not None:
            times.setdefault(key, set()).add(t)
    newest = max(max(found) for found in times.values())
    expected = {(k, a, b, b - a) for k, found in times.items() for a, b in pairwise(sorted(found)) if b - a > limit}
    expected |= {(k, max(found), None, newest - max(found)) for k, found in times.items() if newest - max(found) > limit}
    ms = lambda t: t and round((t - T0).total_seconds() * 1000)
    found = [(r.key, ms(r.silent_from), ms(r.silent_until), r.silent_ms) for r in silent_keys(df, limit, slots).collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_gaps_equal_sorted_neighbours(spark):
    pick = random.Random(1)
    kept = {p: sorted(pick.sample(range(10 * n), n)) for p, n in ((0, 400), (1, 9), (2, 1))}
    rows = [(None, None, "t", p, offset, T0 + dt.timedelta(seconds=offset), 0) for p, offsets in kept.items() for offset in offsets]
    expected = {(p, a + 1, b - 1, b - a - 1, a, b) for p, offsets in kept.items() for a, b in pairwise(offsets) if b > a + 1}
    found = archive_gaps(spark.createDataFrame(rows + rows[:30], RAW_SCHEMA), offsets_per_slot=16).collect()
    second = lambda t: round((t - T0).total_seconds())
    assert len(found) == len(expected)
    assert {(r.partition, r.first_missing, r.last_missing, r.missing, second(r.time_before), second(r.time_after)) for r in found} == expected
