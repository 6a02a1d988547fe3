"""Stop a feed job after any tick and go on from there.

A save holds what the ticks since the last one decided: each judged entry, the new
versions and every feed's last tick. The next job reads it back and runs only
later ticks. It judges entries that are new or were still open, next to the
remembered ones of their paths, and reads no file that was admitted before.

A save counts once its last table is complete. One cut short by a crash is
ignored, and its ticks are run again.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.operators import admission, ticks
from snapfeed.plans.history import FeedHistory
from snapfeed.sources.tables import Tables

_TABLES = {"entries": "entry_id long, feed_id long, status string, t0_ms long, tick_ms long",
           "versions": "feed_id long, version_ms long",
           "ticks": "feed_id long, tick_ms long"}


class Progress:
    """The saved progress of a job's feeds, in a folder that all executors share."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def saves(self) -> list[str]:
        """Names of the complete saves, oldest first."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path
        store = path(self.root).getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not store.exists(path(self.root)):
            return []
        names = sorted(x.getPath().getName() for x in store.listStatus(path(self.root)))
        return [x for x in names if store.exists(path(f"{self.root}/{x}/ticks/_SUCCESS"))]

    def save(self, history: FeedHistory) -> None:
        """Add what ``history`` decided since the last save."""
        folder = f"{self.root}/{len(self.saves()):09d}"
        known = self.read("versions")
        found = {"entries": history.judged, "versions": history.versions.join(known, ["feed_id", "version_ms"], "left_anti"),
                 "ticks": history.ticks.groupBy("feed_id").agg(F.max("tick_ms").alias("tick_ms"))}
        for name, schema in _TABLES.items():  # the last one completes the save
            columns = [x.split()[0] for x in schema.split(", ")]
            found[name].select(columns).write.mode("overwrite").parquet(f"{folder}/{name}")

    def read(self, table: str) -> DataFrame:
        """All saved rows of a table, with the number of their ``save``."""
        paths = [f"{self.root}/{x}/{table}" for x in self.saves()]
        if not paths:
            return self.spark.createDataFrame([], _TABLES[table] + ", save string")
        number = F.element_at(F.split(F.col("_metadata.file_path"), "/"), -3)
        return self.spark.read.schema(_TABLES[table]).parquet(*paths).withColumn("save", number)

    def entries(self) -> DataFrame:
        """The last decision on each entry."""
        last = F.max_by(F.struct("feed_id", "status", "t0_ms", "tick_ms"), "save").alias("e")
        return self.read("entries").groupBy("entry_id").agg(last).select("entry_id", "e.*")


class ResumedHistory(FeedHistory):
    """The history of the ticks after a saved one.

    ``judged`` and ``admitted`` hold entries that were new or open, ``timeline`` the
    later ticks, ``versions`` all versions. With nothing saved, it is the whole history.
    """

    def __init__(self, tables: Tables, progress: Progress, ticks_override: DataFrame | None = None):
        super().__init__(tables, ticks_override=ticks_override)
        self._known_entries = self.checkpoint(progress.entries())
        self._known_versions = self.checkpoint(progress.read("versions").select("feed_id", "version_ms").distinct())
        self._known_ticks = self.checkpoint(progress.read("ticks").groupBy("feed_id").agg(F.max("tick_ms").alias("done_ms")))

    @cached_property
    def ticks(self) -> DataFrame:
        """Counted listings of the ticks that were not run yet."""
        counted = self._ticks_override if self._ticks_override is not None else ticks.counted_ticks(self.tables.listing_attempts)
        return (counted.join(self._known_ticks, "feed_id", "left")
                .where(F.col("done_ms").isNull() | (F.col("tick_ms") > F.col("done_ms"))).drop("done_ms"))

    @cached_property
    def grid(self) -> DataFrame:
        # Versions of earlier ticks have a place on the grid too.
        first = self._known_versions.groupBy("feed_id").agg(F.min("version_ms").alias("_known_ms"))
        start = self.settings.join(first, "feed_id", "left").withColumn("first_tick_ms", F.least("first_tick_ms", "_known_ms"))
        return self.checkpoint(ticks.tick_grid(self.ticks, start))

    @cached_property
    def _judged_and_versions(self) -> tuple[DataFrame, DataFrame]:
        # A path that is still remembered may be forgotten later, and then its entry is judged again.
        is_open = F.col("t0_ms").isNull() | (F.col("status") == "already_seen")
        settled = self._known_entries.where(~is_open).select("entry_id")
        unsettled = self.checkpoint(self.entries.join(settled, "entry_id", "left_anti").select("entry_id", "feed_id", "path"))
        related = self.entries.join(unsettled.select("feed_id", "path").distinct(), ["feed_id", "path"], "left_semi")
        known = self._known_entries.where("t0_ms IS NOT NULL").select(
            "entry_id", F.when(~is_open, F.col("status")).alias("known_status"),
            F.when(is_open, F.col("t0_ms")).otherwise(F.col("tick_ms")).alias("known_ms"))
        judged, versions = admission.judge(related, self.settings, self.lanes, self.grid, self.checkpoint,
                                           (known, self._known_versions))
        return (self.checkpoint(judged.join(unsettled.select("entry_id"), "entry_id", "left_semi")),
                self.checkpoint(versions))
