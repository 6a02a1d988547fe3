"""Live mode: listings and lookups arrive as streams, snapshots are served tick by tick.

Each micro-batch brings the listing runs, and perhaps the lookups, that came in
since the last one. Inside ``foreachBatch`` the job

1. adds them to what arrived before,
2. judges entries and versions with the same operators as batch mode,
3. merges the result into the snapshot store: only files of new or changed
   versions are decoded, and a tick counts once its commit is complete, and
4. answers the new and waiting lookups whose tick is committed. Others wait. If a
   tick is run again later and changes the version, its lookups are answered anew.

The streaming checkpoint records which batches completed. After a stop or a crash
the query goes on from there; the store's upsert by version makes a redone batch
commit nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.batches import BatchTable
from snapfeed.functions.timegrid import utc_day_of_ts
from snapfeed.operators.ticks import spread
from snapfeed.plans.history import FeedHistory
from snapfeed.plans.lookups import resolve_lookups
from snapfeed.session import saved
from snapfeed.sources.tables import Tables
from snapfeed.store import SnapshotStore

LISTINGS = "feed_id long, tick_ms long, run_ms long, ok boolean"
LOOKUPS = "lookup_id long, feed_id long, lookup_key string, event_ts timestamp"
ENRICHED = ("lookup_id long, feed_id long, tick_ms long, version_ms long, lookup_key string, record string, matched boolean, "
            "day date, batch_id long")
_LAST_BATCH = 1 << 40  # answers given when the streams have ended


class SimulatedCrash(RuntimeError):
    """Raised where a job was told to crash."""


class _Stopped(RuntimeError):
    """Raised where a job was told to stop."""


def latest_answers(answers: DataFrame) -> DataFrame:
    """The rows of each lookup's last answer. Few lookups have more than one, so only their ids are compared."""
    again = answers.groupBy("lookup_id").agg(F.max("batch_id").alias("_last"), F.min("batch_id").alias("_first")).where("_first < _last")
    return (answers.join(again.select("lookup_id", "_last"), "lookup_id", "left")
            .where(F.col("_last").isNull() | (F.col("batch_id") == F.col("_last"))).drop("_last"))


class LiveFeedJob:
    """Runs feeds live against a store.

    ``listings`` is a stream of listing runs (``feed_id``, ``tick_ms``, ``run_ms``,
    ``ok``), ``lookups`` one of facts to answer. ``tables`` gives the feeds' settings
    and what their folders hold.
    """

    def __init__(self, spark: SparkSession, tables: Tables, store: SnapshotStore, listings: DataFrame, lookups: DataFrame | None = None):
        self.spark, self.tables, self.store, self.lookups = spark, tables, store, lookups
        arrivals = listings.select("feed_id", "tick_ms", "run_ms", "ok")
        if lookups is not None:
            arrivals = arrivals.unionByName(lookups.select("lookup_id", "feed_id", "lookup_key", "event_ts"), allowMissingColumns=True)
        self.arrivals = arrivals
        self.listed = BatchTable(spark, f"{store.root}/_listings", LISTINGS)
        self.waiting = BatchTable(spark, f"{store.root}/_waiting", LOOKUPS)
        self.answered = BatchTable(spark, f"{store.root}/_enriched", ENRICHED)
        self.crash_next = False
        self._stop_at: int | None = None
        self._last: FeedHistory | None = None

    def history(self) -> FeedHistory:
        """The history over all listings that arrived."""
        return FeedHistory(self.tables.with_table("listing_attempts", self.listed.read()))

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        if self._stop_at is not None:
            seen = self.listed.read().agg(F.max("run_ms")).first()[0]
            if seen is not None and seen >= self._stop_at:
                raise _Stopped("the job was told to stop here")
        self.listed.write(batch_id, batch.where("tick_ms is not null").select("feed_id", "tick_ms", "run_ms", "ok"))
        h = self.history()
        crash, self.crash_next = self.crash_next, False
        h.commit_replay(self.store, crash_before_marker=crash)
        if crash:
            raise SimulatedCrash(f"stopped after writing the snapshots of batch {batch_id}")
        if self.lookups is not None:
            self._answer(h, batch.where("lookup_id is not null").select("lookup_id", "feed_id", "lookup_key", "event_ts"), batch_id)
        self._last = h

    def _answer(self, h: FeedHistory, asked: DataFrame, batch_id: int) -> None:
        """Answer new and waiting lookups, and again those whose tick now has another version.

        Until the streams have ended, those after the last committed tick wait.
        """
        now = resolve_lookups(h, asked.unionByName(self.waiting.last(before=batch_id)))
        if batch_id != _LAST_BATCH:
            committed = self.store.ticks().groupBy("feed_id").agg(F.max("tick_ms").alias("_last_tick"))
            now = saved(now.join(committed, "feed_id", "left").withColumn("_due", F.coalesce(F.col("tick_ms") <= F.col("_last_tick"), F.lit(False))))
            self.waiting.write(batch_id, now.where("not _due").select(*asked.columns))
            now = now.where("_due")
        given = self.answered.read().where(F.col("batch_id") < batch_id)
        columns = ["lookup_id", "feed_id", "tick_ms", "version_ms", "lookup_key", "day"]
        new = now.withColumn("day", utc_day_of_ts("event_ts")).select(columns).join(given.select("lookup_id"), "lookup_id", "left_anti")
        due = new.unionByName(self._outdated(h, given).select(columns))
        keyed = h.keyed(self.store.snapshots()).select("feed_id", "version_ms", F.col("key").alias("lookup_key"), F.col("value").alias("record"))
        self.answered.write(batch_id, due.join(keyed, ["feed_id", "version_ms", "lookup_key"], "left").select(
            "lookup_id", "feed_id", "tick_ms", "version_ms", "lookup_key", "record", F.col("record").isNotNull().alias("matched"),
            "day", F.lit(batch_id).cast("long").alias("batch_id")))

    def _outdated(self, h: FeedHistory, given: DataFrame) -> DataFrame:
        """Lookups whose last answer came from another version than their tick has now, with that version."""
        versions = h.gridv.select("feed_id", F.col("grid_ms").alias("tick_ms"), F.col("version_ms").alias("_now"))
        moved = given.select("feed_id", "tick_ms", "version_ms").distinct().join(spread(versions), ["feed_id", "tick_ms"]).where(
            "version_ms != _now").select("feed_id", "tick_ms", "_now").distinct()
        return (latest_answers(given.join(moved, ["feed_id", "tick_ms"])).where("version_ms != _now")
                .withColumn("version_ms", F.col("_now")).dropDuplicates(["lookup_id"]))

    def run(self, stop_at_ms: int | None = None) -> None:
        """Run, or go on, until the streams end or a listing of ``stop_at_ms`` was processed."""
        self._stop_at = stop_at_ms
        failure: list[BaseException] = []

        def process(batch: DataFrame, batch_id: int) -> None:
            try:
                self._process(batch.persist(), batch_id)
            except BaseException as error:
                failure.append(error)
                raise
            finally:
                batch.unpersist()

        query = (self.arrivals.writeStream.foreachBatch(process).option("checkpointLocation", f"{self.store.root}/_checkpoint")
                 .trigger(availableNow=True).start())
        try:
            query.awaitTermination()
        except Exception as error:
            if not (failure and isinstance(failure[0], _Stopped)):
                raise (failure[0] if failure else error) from error
        if stop_at_ms is None and self.lookups is not None:
            self._answer(self._last or self.history(), self.spark.createDataFrame([], LOOKUPS), _LAST_BATCH)

    # -- results -------------------------------------------------------------
    def served(self) -> DataFrame:
        """Per committed tick: version served, whether new, records served."""
        t = self.store.ticks()
        v = self.store.versions().select("feed_id", "version_ms", "n_records")
        return t.join(v, ["feed_id", "version_ms"], "left").fillna(0, ["n_records"]).withColumn(
            "is_new", F.col("tick_ms") == F.col("version_ms"))

    def enriched(self) -> DataFrame:
        """Each lookup's rows, answered once."""
        return latest_answers(self.answered.read())
