"""The shared plan of a feed history: settings, ticks, admission, versions.

Built lazily from the input tables and reused by every job; the judged
entries and versions are saved once (lineage cut, in files beside the shared
checkpoints) because the path-memory rounds are iterative.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.operators import admission, ticks, timeline
from snapfeed.session import ensure_checkpoint_dir, saved, ship_package
from snapfeed.sources.tables import Tables


class FeedHistory:
    """Admission and versions of every feed, from listings and entries.

    Without ``drop_late`` no entry is ever too late; all else stays as configured.
    """

    def __init__(self, tables: Tables, settings_override: DataFrame | None = None,
                 ticks_override: DataFrame | None = None, drop_late: bool = True):
        self.tables = tables
        self._drop_late = drop_late
        self.spark = tables.spark
        self._settings_override = settings_override
        self._ticks_override = ticks_override
        ensure_checkpoint_dir(self.spark)
        ship_package(self.spark)

    def checkpoint(self, df: DataFrame) -> DataFrame:
        return saved(df)

    @cached_property
    def settings(self) -> DataFrame:
        feeds = self._settings_override if self._settings_override is not None else self.tables.feeds
        settings = ticks.feed_settings(feeds)
        return settings if self._drop_late else settings.withColumn("r_ms", F.lit(1 << 60))

    @cached_property
    def ticks(self) -> DataFrame:
        """Counted listing per (feed_id, tick_ms)."""
        if self._ticks_override is not None:
            return self._ticks_override
        return ticks.counted_ticks(self.tables.listing_attempts)

    @cached_property
    def lanes(self) -> list[tuple[DataFrame, DataFrame]]:
        """Successful ticks whose runs are in order, each lane with its grid."""
        lanes = ticks.run_lanes(self.ticks, self.checkpoint)
        if len(lanes) == 1:
            return [(lanes[0], self.grid)]
        def only(lane: DataFrame) -> DataFrame:
            mine = lane.select("feed_id", "tick_ms", F.lit(True).alias("_mine"))
            return self.ticks.join(ticks.spread(mine), ["feed_id", "tick_ms"], "left").withColumn("ok", F.coalesce("_mine", F.lit(False)))
        return [(lane, self.checkpoint(ticks.tick_grid(only(lane), self.settings))) for lane in lanes]

    @cached_property
    def grid(self) -> DataFrame:
        return self.checkpoint(ticks.tick_grid(self.ticks, self.settings))

    @cached_property
    def entries(self) -> DataFrame:
        return admission.clean_entries(self.tables.entries, self.settings)

    @cached_property
    def _judged_and_versions(self) -> tuple[DataFrame, DataFrame]:
        judged, versions = admission.judge(self.entries, self.settings, self.lanes, self.grid,
                                           checkpoint=self.checkpoint)
        return self.checkpoint(judged), self.checkpoint(versions)

    @cached_property
    def judged(self) -> DataFrame:
        """One row per entry: status, tick_ms and the judging details."""
        return self._judged_and_versions[0]

    @cached_property
    def versions(self) -> DataFrame:
        return self._judged_and_versions[1]

    @cached_property
    def chain(self) -> DataFrame:
        """Versions with previous/next version and release time."""
        return timeline.version_chain(self.versions, self.settings)

    @cached_property
    def gridv(self) -> DataFrame:
        return self.checkpoint(timeline.grid_versions(self.grid, self.versions))

    @cached_property
    def timeline(self) -> DataFrame:
        return timeline.version_timeline(self.gridv, self.chain)

    @cached_property
    def admitted(self) -> DataFrame:
        """The ledger: one row per accepted entry, keyed by its version."""
        return self.judged.where(F.col("status") == "accepted").select(
            "feed_id", F.col("tick_ms").alias("version_ms"), "entry_id", "path", "name",
            "is_dir", "size", "mtime_ms", "vis_ms")

    # -- records -------------------------------------------------------------
    def files(self) -> DataFrame:
        """Contents rows of admitted entries with the skip flag and delimiter."""
        from snapfeed.sources.reader import readable_files
        return readable_files(self.admitted, self.tables.contents).join(
            self.settings.select("feed_id", "record_delimiter"), "feed_id")

    def decode(self, keep_raw: bool = False) -> DataFrame:
        """Records of every admitted entry, decoded from the file bytes."""
        from snapfeed.sources.reader import read_records
        return read_records(self.files().where(~F.col("skipped")), keep_raw=keep_raw)

    @cached_property
    def store(self):
        from snapfeed.store import store_for
        return store_for(self.spark, self.tables.root, "store" if self._drop_late else "store-with-late")

    @cached_property
    def records(self) -> DataFrame:
        """Records of every version, persisted once per version in the store.

        The first use commits the replay into the store (snapshots, then
        ledger and tick table, and last the commit's own row); later uses and
        reruns find nothing changed and read the stored rows back.
        """
        self.commit_replay(self.store)
        return self.store.snapshots()

    def commit_replay(self, store, crash_before_marker: bool = False) -> int:
        ticks = self.timeline.select("feed_id", "tick_ms", "version_ms", F.col("ok").alias("listing_ok"), "run_ms")
        ledger = self.admitted.select("feed_id", "version_ms", "entry_id", "path", "is_dir", "size", "mtime_ms")
        return store.commit(ticks, ledger, None, self.files().where(~F.col("skipped")), crash_before_marker=crash_before_marker)

    def keyed_records(self) -> DataFrame:
        """Records with their lookup key: text before the first tab for
        key/value feeds, before the first field separator for text feeds,
        the whole record when the separator does not occur."""
        return self.keyed(self.records)

    def keyed(self, records: DataFrame) -> DataFrame:
        """Add ``key`` to records of these feeds."""
        sep = F.when(F.col("payload_format") == "keyvalue", F.lit("\t")).otherwise(F.col("field_sep"))
        return records.join(self.settings.select("feed_id", "payload_format", "field_sep"), "feed_id").withColumn(
            "_sep", sep).withColumn(
            "key", F.when(F.col("_sep").isNull() | (F.col("_sep") == ""), F.col("value")).otherwise(
                F.expr("substring_index(value, _sep, 1)"))).drop("_sep")
