"""Jobs about versions, the tick timeline, retention and the listing log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.functions.timegrid import ceil_to_grid, floor_to_grid
from snapfeed.operators.ticks import first_tick_run_at_least
from snapfeed.operators.timeline import version_at
from snapfeed.plans.common import history, typed
from snapfeed.plans.history import FeedHistory
from snapfeed.plans.progress import Progress, ResumedHistory
from snapfeed.retention import RetainedStore
from snapfeed.session import work_dir
from snapfeed.sources.reader import read_records
from snapfeed.store import SnapshotStore


def version_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Every listed tick of every feed mapped to the version in force, with
    the version's validity interval and the snapshot's age."""
    t = history(spark, root).timeline
    return typed(t, [("feed_id", "bigint"), ("tick_ms", "bigint"), ("version_ms", "bigint"),
                     ("next_version_ms", "bigint"), ("is_new", "boolean"), ("age_ms", "bigint")])


def replace_on_arrival(spark: SparkSession, root: str) -> DataFrame:
    """Each admitting tick as a new version and the version it replaced."""
    h = history(spark, root)
    groups = h.admitted.groupBy("feed_id", "version_ms").agg(
        F.sort_array(F.collect_set("entry_id")).alias("entry_ids"))
    out = groups.join(h.chain.select("feed_id", "version_ms", F.col("previous_version_ms").alias(
        "replaced_version_ms")), ["feed_id", "version_ms"])
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("replaced_version_ms", "bigint"),
                       ("entry_ids", "array<bigint>")])


def served_ticks(h) -> DataFrame:
    """Per version: last tick served, ticks served (all versions, 0 if none)."""
    per = h.timeline.groupBy("feed_id", "version_ms").agg(
        F.max("tick_ms").alias("last_tick_ms"), F.count(F.lit(1)).alias("n_ticks"))
    return h.chain.select("feed_id", "version_ms").join(per, ["feed_id", "version_ms"], "left").fillna(
        0, ["n_ticks"])


def carry_forward(spark: SparkSession, root: str) -> DataFrame:
    """How long each version was served, idle and failed ticks included."""
    out = served_ticks(history(spark, root))
    out = out.withColumn("n_idle_ticks", F.greatest(F.col("n_ticks") - 1, F.lit(0))).withColumn(
        "max_age_ms", F.col("last_tick_ms") - F.col("version_ms"))
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("last_tick_ms", "bigint"),
                       ("n_ticks", "bigint"), ("n_idle_ticks", "bigint"), ("max_age_ms", "bigint")])


def expire_versions(spark: SparkSession, root: str) -> DataFrame:
    """When each version, and the paths it admitted, leave history. The
    current version is never released.

    The store records the versions released by each feed's last listed
    tick; its retained views then drop their records and forget their
    paths, while the full history stays readable for audits.
    """
    h = history(spark, root)
    c = h.chain
    h.commit_replay(h.store)
    now = h.ticks.groupBy("feed_id").agg(F.max("tick_ms").alias("now_ms"))
    h.store.release(c, now)
    return typed(c, [("feed_id", "bigint"), ("version_ms", "bigint"), ("next_version_ms", "bigint"),
                     ("released_ms", "bigint")])


def replay_with_retention(h, store: RetainedStore, steps: int = 8) -> None:
    """Run a history through a store that drops released versions.

    The ticks are run in ``steps`` parts of equal length. Each part stores the versions
    that its ticks admitted and ends with a clean-up as of each feed's last tick in it.
    """
    first, last = h.ticks.agg(F.min("tick_ms"), F.max("tick_ms")).first()
    span = (last - first) // steps + 1 if first is not None else 0
    chain = h.chain.select("feed_id", "version_ms", "released_ms").checkpoint()
    for start in range(first, last + 1, span) if span else []:
        now = F.col("version_ms").between(start, start + span - 1)
        admitted = h.admitted.where(now)
        ids = admitted.agg(F.min("entry_id"), F.max("entry_id")).first()
        # Bounds on the ids let the scan skip files of other versions.
        records = read_records(h.files().where(now & ~F.col("skipped") & F.col("entry_id").between(*(x or 0 for x in ids))))
        store.add([tuple(r) for r in chain.where(now).select("feed_id", "version_ms").collect()], records, admitted)
        ticks = h.ticks.where(F.col("tick_ms") < start + span).groupBy("feed_id").agg(F.max("tick_ms").alias("now_ms"))
        released = chain.join(ticks, "feed_id").where("released_ms <= now_ms").select("feed_id", "version_ms")
        store.clean_up({tuple(r) for r in released.collect()})
    store.clean_up(set())  # nobody reads the lists before the last one any more


def retained_snapshot_store(spark: SparkSession, root: str) -> DataFrame:
    """What a store with retention holds after the last tick: the records of all
    versions that are not released yet."""
    h = history(spark, root)
    store = RetainedStore(spark, work_dir(spark, f"retained-{uuid.uuid4().hex}"))
    replay_with_retention(h, store)
    out = store.read().join(h.chain.select("feed_id", "version_ms", "released_ms"), ["feed_id", "version_ms"])
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("released_ms", "bigint"), ("entry_id", "bigint"),
                       ("file_path", "string"), ("record_no", "bigint"), ("value", "string")])


def retained_storage_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Per tick, the versions still retained and their listed bytes.

    Each version is retained on the ticks [version_ms, released_ms]; the
    counts are running sums of +1/-1 events over the feed's tick grid, so
    no tick x version product is built.
    """
    h = history(spark, root)
    vbytes = h.admitted.groupBy("feed_id", "version_ms").agg(F.sum("size").alias("bytes"))
    v = h.chain.join(vbytes, ["feed_id", "version_ms"], "left").fillna(0, ["bytes"])
    events = v.select("feed_id", F.col("version_ms").alias("grid_ms"), F.lit(1).alias("dn"),
                      F.col("bytes").alias("db")).unionByName(
        v.where(F.col("released_ms").isNotNull()).select(
            "feed_id", (F.col("released_ms") + F.col("slide_ms")).alias("grid_ms"), F.lit(-1).alias("dn"),
            (-F.col("bytes")).alias("db")))
    ev = events.groupBy("feed_id", "grid_ms").agg(F.sum("dn").alias("dn"), F.sum("db").alias("db"))
    upto = Window.partitionBy("feed_id").orderBy("grid_ms").rowsBetween(Window.unboundedPreceding, 0)
    g = h.grid.select("feed_id", "grid_ms", "listed").join(ev, ["feed_id", "grid_ms"], "left").fillna(0, ["dn", "db"])
    g = g.withColumn("n_retained_versions", F.sum("dn").over(upto)).withColumn(
        "retained_bytes", F.sum("db").over(upto))
    out = g.where(F.col("listed")).withColumnRenamed("grid_ms", "tick_ms")
    return typed(out, [("feed_id", "bigint"), ("tick_ms", "bigint"), ("n_retained_versions", "bigint"),
                       ("retained_bytes", "bigint")])


def survive_listing_failure(spark: SparkSession, root: str) -> DataFrame:
    """Failed listings: the version they kept serving and the entries whose
    judging they deferred.

    An entry is deferred by the failed ticks between the first tick whose
    run could have seen it (and not before its mtime) and its judging tick,
    the first successful listing that shows it.
    Those ticks are enumerated on the grid per entry; the span only covers
    ticks that ran after the entry was visible, so it stays short.
    """
    h = history(spark, root)
    allt = h.ticks.join(h.settings.select("feed_id", "slide_ms"), "feed_id")
    e = h.judged.where(F.col("t0_ms").isNotNull()).select(
        "entry_id", "feed_id", "slide_ms", "mtime_ms", "vis_ms", "t0_ms", "status")
    e = first_tick_run_at_least(e, allt, ["entry_id"], "vis_ms", "any_seen_ms")
    e = e.withColumn("_from", F.greatest(ceil_to_grid("mtime_ms", "slide_ms"), F.col("any_seen_ms"))).where(
        F.col("_from") < F.col("t0_ms"))
    spans = e.select("entry_id", "feed_id", "vis_ms", "status", F.explode(F.sequence(
        F.col("_from"), F.col("t0_ms") - F.col("slide_ms"), F.col("slide_ms"))).alias("f_tick"))
    failed = h.ticks.where(~F.col("ok")).select("feed_id", F.col("tick_ms").alias("f_tick"), "run_ms")
    deferred = spans.join(failed, ["feed_id", "f_tick"]).where(F.col("vis_ms") <= F.col("run_ms")).groupBy(
        "feed_id", "f_tick").agg(
        F.count_distinct("entry_id").alias("n_deferred"),
        F.count_distinct(F.when(F.col("status") == "late", F.col("entry_id"))).alias("n_deferred_late"))
    out = (
        h.timeline.where(~F.col("ok"))
        .join(deferred.withColumnRenamed("f_tick", "tick_ms"), ["feed_id", "tick_ms"], "left")
        .fillna(0, ["n_deferred", "n_deferred_late"])
    )
    return typed(out, [("feed_id", "bigint"), ("tick_ms", "bigint"), ("version_ms", "bigint"),
                       ("n_deferred", "bigint"), ("n_deferred_late", "bigint")])


def resume_and_catch_up(spark: SparkSession, root: str) -> DataFrame:
    """Ticks that ran in catch-up after a stop, with what they admitted.

    Each feed's job stops before its first tick that ran late. Its progress is saved
    there, and a second job restores it and runs the missed ticks and all later ones.
    """
    h = history(spark, root)
    behind = F.col("run_ms") - F.col("tick_ms") > F.col("slide_ms")
    slides = h.settings.select("feed_id", "slide_ms")
    stops = h.ticks.join(slides, "feed_id").where(behind).groupBy("feed_id").agg(F.min("tick_ms").alias("stop_ms"))
    before = h.ticks.join(stops, "feed_id", "left").where(F.col("stop_ms").isNull() | (F.col("tick_ms") < F.col("stop_ms")))
    progress = Progress(spark, work_dir(spark, f"progress-{uuid.uuid4().hex}"))
    progress.save(FeedHistory(h.tables, ticks_override=before.drop("stop_ms")))
    resumed = ResumedHistory(h.tables, progress)
    progress.save(resumed)
    n_adm = resumed.admitted.groupBy("feed_id", F.col("version_ms").alias("tick_ms")).agg(
        F.count_distinct("entry_id").alias("n_admitted"))
    out = (resumed.timeline.join(slides, "feed_id").where(behind)
           .join(n_adm, ["feed_id", "tick_ms"], "left").fillna(0, ["n_admitted"]))
    return typed(out, [("feed_id", "bigint"), ("tick_ms", "bigint"), ("run_ms", "bigint"),
                       ("version_ms", "bigint"), ("n_admitted", "bigint")])


def correct_history(before, after, store: SnapshotStore) -> DataFrame:
    """Correct a stored history for listings that were run again, and return the
    entries judged otherwise now.

    ``before`` is the history as logged, ``after`` the one over the listings that
    count now. Only versions and ticks that differ are written again; a repeated
    correction changes nothing.
    """
    before.commit_replay(store)
    after.commit_replay(store)
    old = before.judged.select("entry_id", F.col("status").alias("old_status"), F.col("tick_ms").alias("old_tick_ms"))
    changed = after.judged.select("entry_id", "feed_id", "status", "tick_ms").join(old, "entry_id").where(
        ~F.col("status").eqNullSafe(F.col("old_status")) | ~F.col("tick_ms").eqNullSafe(F.col("old_tick_ms")))
    return typed(changed, [("entry_id", "bigint"), ("feed_id", "bigint"), ("old_status", "string"), ("old_tick_ms", "bigint"),
                           ("status", "string"), ("tick_ms", "bigint")])


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: age of the served snapshot at the last tick and how often
    versions arrived (lower median gap between consecutive versions)."""
    h = history(spark, root)
    t = h.timeline
    last = t.groupBy("feed_id").agg(
        F.max("tick_ms").alias("last_tick_ms"),
        F.max_by("version_ms", "tick_ms").alias("current_version_ms"),
        F.max("age_ms").alias("max_age_ms"))
    gaps = h.chain.where(F.col("previous_version_ms").isNotNull()).select(
        "feed_id", (F.col("version_ms") - F.col("previous_version_ms")).alias("gap"))
    w = Window.partitionBy("feed_id").orderBy("gap")
    med = gaps.withColumn("_i", F.row_number().over(w)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy("feed_id"))).where(
        F.col("_i") == F.floor((F.col("_n") + 1) / 2)).select("feed_id", F.col("gap").alias("median_gap_ms"))
    nv = h.chain.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_versions"))
    out = last.join(nv, "feed_id", "left").join(med, "feed_id", "left").withColumn(
        "age_ms", F.col("last_tick_ms") - F.col("current_version_ms"))
    return typed(out, [("feed_id", "bigint"), ("last_tick_ms", "bigint"), ("current_version_ms", "bigint"),
                       ("age_ms", "bigint"), ("n_versions", "bigint"), ("max_age_ms", "bigint"),
                       ("median_gap_ms", "bigint")])


def _islands(df: DataFrame, flag: str) -> DataFrame:
    """Label maximal runs of consecutive ticks (in tick order) where ``flag``
    holds, via the difference of two row numbers."""
    w = Window.partitionBy("feed_id").orderBy("tick_ms")
    wf = Window.partitionBy("feed_id", flag).orderBy("tick_ms")
    return df.withColumn("_island", F.row_number().over(w) - F.row_number().over(wf))


def listing_failure_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: failed listings, the longest run of failed ticks, retried
    ticks and retried ticks rescued by a later successful attempt."""
    h = history(spark, root)
    t = _islands(h.ticks.withColumn("failed", ~F.col("ok")), "failed")
    runs = t.where(F.col("failed")).groupBy("feed_id", "_island").agg(F.count(F.lit(1)).alias("len"))
    longest = runs.groupBy("feed_id").agg(F.max("len").alias("longest_failure_run"))
    per = h.ticks.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.count(F.when(~F.col("ok"), 1)).alias("n_failed"),
        F.count(F.when(F.col("n_attempts") >= 2, 1)).alias("n_retried"),
        F.count(F.when((F.col("n_attempts") >= 2) & F.col("ok") & F.col("any_failed_before"), 1)).alias("n_rescued"))
    out = per.join(longest, "feed_id", "left").fillna(0, ["longest_failure_run"])
    return typed(out, [("feed_id", "bigint"), ("n_ticks", "bigint"), ("n_failed", "bigint"),
                       ("longest_failure_run", "bigint"), ("n_retried", "bigint"), ("n_rescued", "bigint")])


def downtime_windows(spark: SparkSession, root: str) -> DataFrame:
    """Periods a feed's job was down, from runs of ticks that ran late."""
    h = history(spark, root)
    t = h.ticks.join(h.settings.select("feed_id", "slide_ms"), "feed_id").withColumn(
        "delayed", F.col("run_ms") - F.col("tick_ms") > F.col("slide_ms"))
    out = _islands(t, "delayed").where(F.col("delayed")).groupBy("feed_id", "_island").agg(
        F.min("tick_ms").alias("first_tick_ms"), F.max("tick_ms").alias("last_tick_ms"),
        F.count(F.lit(1)).alias("n_ticks"), F.min("run_ms").alias("resumed_ms"))
    return typed(out, [("feed_id", "bigint"), ("first_tick_ms", "bigint"), ("last_tick_ms", "bigint"),
                       ("n_ticks", "bigint"), ("resumed_ms", "bigint")])


def cross_feed_version_alignment(spark: SparkSession, root: str, price_feed: int = 1,
                                 other_feeds: tuple[int, int] = (2, 3)) -> DataFrame:
    """The price feed's ticks with the rate and rule versions in force at
    the same instant, each feed's versions taken from its own ticks."""
    h = history(spark, root)
    base = h.timeline.where(F.col("feed_id") == price_feed).select(
        "tick_ms", F.col("version_ms").alias("version_1_ms"))
    out = base
    for i, fid in enumerate(other_feeds, start=2):
        q = base.select("tick_ms").withColumn("feed_id", F.lit(fid).cast("bigint")).join(
            h.settings.select("feed_id", F.col("slide_ms").alias("_s")), "feed_id")
        q = q.withColumn("_at", floor_to_grid("tick_ms", "_s"))
        q = version_at(q, h.gridv, "_at", f"version_{i}_ms").select("tick_ms", f"version_{i}_ms")
        out = out.join(q, "tick_ms", "left")
    return typed(out, [("tick_ms", "bigint"), ("version_1_ms", "bigint"), ("version_2_ms", "bigint"),
                       ("version_3_ms", "bigint")])


def replay_feed_history(spark: SparkSession, root: str) -> DataFrame:
    """Replay every feed's recorded history into the snapshot store and
    return the persisted ledger of admitted entries per version.

    The store keeps snapshots, ledger and tick table; rerunning over the
    same inputs commits nothing new.
    """
    h = history(spark, root)
    h.commit_replay(h.store)
    return typed(h.store.ledger(), [("feed_id", "bigint"), ("version_ms", "bigint"), ("entry_id", "bigint"),
                                    ("path", "string"), ("is_dir", "boolean"), ("size", "bigint"),
                                    ("mtime_ms", "bigint")])


# Reference SQL (DuckDB dialect) for the listing-log reports.
LISTING_FAILURE_REPORT_SQL = """
WITH a AS (SELECT DISTINCT feed_id, tick_ms, run_ms, ok FROM listing_attempts),
     c AS (SELECT feed_id, tick_ms, max(run_ms) AS run_ms, arg_max(ok, run_ms) AS ok, count(*) AS n,
                  bool_or(NOT ok) FILTER (WHERE run_ms < (SELECT max(run_ms) FROM a a2
                      WHERE a2.feed_id = a.feed_id AND a2.tick_ms = a.tick_ms)) AS failed_before
           FROM a GROUP BY feed_id, tick_ms),
     i AS (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY tick_ms)
                   - row_number() OVER (PARTITION BY feed_id, ok ORDER BY tick_ms) AS island FROM c),
     runs AS (SELECT feed_id, island, count(*) AS len FROM i WHERE NOT ok GROUP BY feed_id, island)
SELECT c.feed_id, count(*) AS n_ticks, count(*) FILTER (WHERE NOT ok) AS n_failed,
       coalesce((SELECT max(len) FROM runs WHERE runs.feed_id = c.feed_id), 0) AS longest_failure_run,
       count(*) FILTER (WHERE n >= 2) AS n_retried,
       count(*) FILTER (WHERE n >= 2 AND ok AND coalesce(failed_before, false)) AS n_rescued
FROM c GROUP BY c.feed_id
"""

DOWNTIME_WINDOWS_SQL = """
WITH a AS (SELECT DISTINCT feed_id, tick_ms, run_ms, ok FROM listing_attempts),
     c AS (SELECT feed_id, tick_ms, max(run_ms) AS run_ms FROM a GROUP BY feed_id, tick_ms),
     d AS (SELECT c.*, (c.run_ms - c.tick_ms) > f.slide_ms AS delayed
           FROM c JOIN feeds f USING (feed_id)),
     i AS (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY tick_ms)
                   - row_number() OVER (PARTITION BY feed_id, delayed ORDER BY tick_ms) AS island FROM d)
SELECT feed_id, min(tick_ms) AS first_tick_ms, max(tick_ms) AS last_tick_ms, count(*) AS n_ticks,
       min(run_ms) AS resumed_ms
FROM i WHERE delayed GROUP BY feed_id, island
"""
