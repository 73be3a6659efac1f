"""Size checks before a broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windowpeak.workspace import checkpoint_root

# Largest row count this library broadcasts. Its small tables have one row per
# batch, topic partition or consumer commit, a few dozen bytes each.
MAX_BROADCAST_ROWS = 2_000_000


def bounded_broadcast(small: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize ``small`` (cutting its lineage) and mark it for broadcast
    only if it holds at most ``max_rows`` rows; otherwise return it unmarked so
    the join shuffles both sides."""
    checkpoint_root(small.sparkSession)
    done = small.checkpoint(eager=True)
    if done.count() <= max_rows:
        return F.broadcast(done)
    return done
