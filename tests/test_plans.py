"""Plan shapes that matter at scale: hash aggregation with a map-side partial
step, pruned and filtered scans, broadcast of the per-batch watermarks."""

import os
from windowpeak.plans import queries as Q


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_peaks_use_partial_hash_aggregation(spark, small_tables):
    text = plan(Q.keyed_argmax_query(spark, small_tables))
    assert "partial_max" in text and "HashAggregate" in text
    assert "SortAggregate" not in text
    assert "ReadSchema: struct<key:string,value:int,event_time:timestamp>" in text


def test_merge_uses_hash_aggregation(spark, small_tables):
    text = plan(Q.merge_partial_results_query(spark, small_tables))
    assert "HashAggregate" in text and "SortAggregate" not in text
    assert "shard" not in text.split("ReadSchema:")[1].split("\n")[0]
