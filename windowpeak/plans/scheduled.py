"""The peak job run on a schedule, as a consumer group, in place of a stream.

Each run takes the records that the group has not read, merges their peaks into
the stored table, and then commits the group's new positions. Before it changes
anything, a run writes down in its journal which offsets it takes and how the
days it touches will look. A run that was killed, at whatever point, is finished
by the next one from that journal: the table is the same as without the failure,
and no record is read twice or skipped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from windowpeak.operators.argmax import RESULT_COLUMNS, keyed_argmax, merge_changes
from windowpeak.operators.offsets import partition_bounds, start_offsets
from windowpeak.operators.records import decode_records, select_topic
from windowpeak.sources.files import path_exists, read_peaks_table, stored_days_of, write_peaks_table
from windowpeak.workspace import checkpoint_root

COMMIT_COLUMNS = ["group_id", "topic", "partition", "committed_offset", "committed_at", "commit_metadata"]


@dataclass
class ScheduledRuns:
    """The runs of one group over one topic. ``folder`` holds the stored peaks,
    the group's own commits and the journal."""

    spark: SparkSession
    folder: str
    group: str
    topic: str
    size: int | str = "20 seconds"

    @property
    def peaks_path(self) -> str:
        return f"{self.folder}/peaks"

    def peaks(self) -> DataFrame:
        """The stored peaks."""
        return read_peaks_table(self.spark, self.peaks_path)

    def commits(self) -> DataFrame | None:
        """The positions that runs have committed, if any."""
        path = f"{self.folder}/commits"
        return self.spark.read.parquet(path) if path_exists(self.spark, path) else None

    def _once(self, path: str, build) -> DataFrame:
        """The table at ``path``, built and written if no run has finished it."""
        if not path_exists(self.spark, f"{path}/_SUCCESS"):
            build().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def _offsets(self, raw: DataFrame, commits: DataFrame) -> DataFrame:
        """For each partition, the offsets that the run takes: from its start
        offset to its present end."""
        own = self.commits()
        known = commits.select(COMMIT_COLUMNS)
        known = known if own is None else known.unionByName(own.select(COMMIT_COLUMNS))
        return start_offsets(raw, known, self.group).join(partition_bounds(raw), ["topic", "partition"]).select("partition", "start_offset", "end")

    def _peaks_of(self, raw: DataFrame, offsets: DataFrame, new: bool) -> DataFrame:
        """Peaks of the records that the run takes, or of all before them."""
        first, offset = F.col("start_offset"), F.col("offset")
        taken = (offset >= first) & (offset < F.col("end")) if new else offset < first
        return keyed_argmax(decode_records(raw.join(offsets, "partition").where(taken)), self.size, time_col="timestamp")

    def run(self, raw: DataFrame, commits: DataFrame) -> DataFrame:
        """One run over the topic's archived records ``raw``. ``commits`` is the
        log of positions from elsewhere; the group's latest one counts.

        Returns each window and key with a new record: its peak as now stored,
        and the ``previous_value``. A value that is not 4 bytes long stops the
        run before any change. The first run also stores the peaks of all
        records before the group's position.
        """
        checkpoint_root(self.spark)
        raw, own = select_topic(raw, self.topic), self.commits()
        number = 0 if own is None else own.agg(F.max("run")).first()[0] + 1
        journal = f"{self.folder}/journal/{number}"
        offsets = self._once(f"{journal}/offsets", lambda: self._offsets(raw, commits))
        new = self._once(f"{journal}/new_peaks", lambda: self._peaks_of(raw, offsets, True))
        if not path_exists(self.spark, f"{self.peaks_path}/_SUCCESS"):
            write_peaks_table(self._peaks_of(raw, offsets, False), self.peaks_path)
        days = self._once(f"{journal}/days", lambda: merge_changes(stored_days_of(self.spark, self.peaks_path, new), new))
        write_peaks_table(days, self.peaks_path)
        self._commit(offsets, number)
        return days.where("incoming").select("window_start", "window_end", "key", "previous_value", *RESULT_COLUMNS[3:])

    def _commit(self, offsets: DataFrame, number: int) -> None:
        ends = offsets.select(
            F.lit(self.group).alias("group_id"),
            F.lit(self.topic).alias("topic"),
            "partition",
            F.col("end").alias("committed_offset"),
            F.current_timestamp().alias("committed_at"),
            F.lit(None).cast("string").alias("commit_metadata"),
        )
        ends.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/commits/run={number}")
