"""Jobs over the records of versions: readers, snapshots and their profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.key_history import KeyHistory
from snapfeed.plans.common import history, typed
from snapfeed.session import saved, work_dir

RECORD_COLS = [("feed_id", "bigint"), ("entry_id", "bigint"), ("file_path", "string"),
               ("record_no", "bigint"), ("value", "string")]
SNAPSHOT_COLS = [("feed_id", "bigint"), ("version_ms", "bigint"), ("entry_id", "bigint"),
                 ("file_path", "string"), ("record_no", "bigint"), ("value", "string")]


def value_projection(spark: SparkSession, root: str) -> DataFrame:
    """Text records of every admitted entry, decoded as a line reader with
    the feed's record delimiter would, values kept verbatim."""
    return typed(history(spark, root).records, RECORD_COLS)


def entry_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Every served record with the ticks that serve it, its entry and file,
    and its place in the delivered bytes."""
    h = history(spark, root)
    served = h.timeline.groupBy("feed_id", "version_ms").agg(F.max("tick_ms").alias("last_tick_ms"))
    out = (h.decode().join(h.admitted.select("entry_id", "path", "mtime_ms"), "entry_id")
           .join(served, ["feed_id", "version_ms"], "left"))
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("last_tick_ms", "bigint"),
                       ("entry_id", "bigint"), ("path", "string"), ("mtime_ms", "bigint"), ("file_path", "string"),
                       ("record_no", "bigint"), ("byte_offset", "bigint"), ("n_bytes", "bigint"), ("value", "string")])


def reader_options(spark: SparkSession, root: str) -> DataFrame:
    """Records of feeds that declare their own record delimiter."""
    h = history(spark, root)
    feeds = h.settings.where(F.col("record_delimiter").isNotNull()).select("feed_id")
    return typed(h.records.join(feeds, "feed_id", "left_semi"), RECORD_COLS)


def text_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every version's complete snapshot as text records, stored once per
    version; a version replaces its predecessor entirely."""
    return typed(history(spark, root).records, SNAPSHOT_COLS)


def keyvalue_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots of key/value feeds as key and value columns."""
    h = history(spark, root)
    feeds = h.settings.where(F.col("payload_format") == "keyvalue").select("feed_id")
    r = h.records.join(feeds, "feed_id", "left_semi")
    tab = F.instr(F.col("value"), "\t")
    out = r.withColumn("key", F.when(tab > 0, F.expr("substring(value, 1, instr(value, '\t') - 1)")).otherwise(
        F.col("value"))).withColumn(
        "value", F.when(tab > 0, F.expr("substring(value, instr(value, '\t') + 1)")).otherwise(F.lit("")))
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("entry_id", "bigint"),
                       ("file_path", "string"), ("record_no", "bigint"), ("key", "string"), ("value", "string")])


def _records_per_version(h) -> DataFrame:
    return h.records.groupBy("feed_id", "version_ms").agg(F.count(F.lit(1)).alias("n_records"))


def directory_delivery(spark: SparkSession, root: str) -> DataFrame:
    """Admitted subdirectories: files read together as one delivery, marker
    and hidden files skipped."""
    h = history(spark, root)
    dirs = h.admitted.where(F.col("is_dir"))
    files = h.files().join(dirs.select("entry_id"), "entry_id", "left_semi").groupBy("entry_id").agg(
        F.count(F.when(~F.col("skipped"), 1)).alias("n_files_read"),
        F.count(F.when(F.col("skipped"), 1)).alias("n_files_skipped"))
    recs = h.records.join(dirs.select("entry_id"), "entry_id", "left_semi").groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("n_records"))
    out = dirs.join(files, "entry_id", "left").join(recs, "entry_id", "left").fillna(
        0, ["n_files_read", "n_files_skipped", "n_records"])
    return typed(out, [("entry_id", "bigint"), ("feed_id", "bigint"), ("version_ms", "bigint"),
                       ("n_files_read", "bigint"), ("n_files_skipped", "bigint"), ("n_records", "bigint")])


def union_delivery(spark: SparkSession, root: str) -> DataFrame:
    """All records of versions built from two or more entries (bag union)."""
    h = history(spark, root)
    multi = h.admitted.groupBy("feed_id", "version_ms").agg(F.count_distinct("entry_id").alias("n")).where(
        F.col("n") >= 2).select("feed_id", "version_ms")
    return typed(h.records.join(multi, ["feed_id", "version_ms"], "left_semi"), SNAPSHOT_COLS)


def configured_snapshots(spark: SparkSession, root: str) -> DataFrame:
    """Every feed run with its own settings; one summary row per version.

    Feeds whose settings cannot drive the source are refused first.
    """
    from snapfeed.plans.quality import rejected_feeds
    h = history(spark, root)
    bad = rejected_feeds(h.tables.feeds).select("feed_id")
    adm = h.admitted.groupBy("feed_id", "version_ms").agg(
        F.count_distinct("entry_id").alias("n_entries"), F.sum("size").alias("n_bytes"))
    files = h.files().where(~F.col("skipped")).groupBy("feed_id", "version_ms").agg(
        F.count(F.lit(1)).alias("n_files"))
    ticks = h.timeline.groupBy("feed_id", "version_ms").agg(F.count(F.lit(1)).alias("n_ticks"))
    out = (
        h.chain.select("feed_id", "version_ms")
        .join(adm, ["feed_id", "version_ms"], "left").join(files, ["feed_id", "version_ms"], "left")
        .join(_records_per_version(h), ["feed_id", "version_ms"], "left")
        .join(ticks, ["feed_id", "version_ms"], "left")
        .join(bad, "feed_id", "left_anti")
        .fillna(0, ["n_entries", "n_files", "n_records", "n_bytes", "n_ticks"])
    )
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("n_entries", "bigint"),
                       ("n_files", "bigint"), ("n_records", "bigint"), ("n_bytes", "bigint"),
                       ("n_ticks", "bigint")])


AS_OF_MS = 1739577600000  # 2025-02-15 00:00 UTC, the instant of the as-of report


def snapshot_as_of(spark: SparkSession, root: str, at_ms: int = AS_OF_MS) -> DataFrame:
    """The records in force in every feed at a given instant."""
    h = history(spark, root)
    at = h.timeline.where(F.col("tick_ms") <= F.lit(at_ms)).groupBy("feed_id").agg(
        F.max("tick_ms").alias("tick_ms"), F.max_by("version_ms", "tick_ms").alias("version_ms"))
    out = h.records.join(at, ["feed_id", "version_ms"])
    return typed(out, [("feed_id", "bigint"), ("tick_ms", "bigint"), ("version_ms", "bigint"),
                       ("entry_id", "bigint"), ("file_path", "string"), ("record_no", "bigint"),
                       ("value", "string")])


def current_versions(h) -> DataFrame:
    """Per feed: its last listed tick and the version in force there."""
    return h.timeline.groupBy("feed_id").agg(
        F.max("tick_ms").alias("last_tick_ms"), F.max_by("version_ms", "tick_ms").alias("version_ms"))


def publish_current_snapshots(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Publish each feed's current snapshot to a folder per feed.

    Each publication is written to a fresh folder named after the feed and
    version, and a one-row pointer table per feed is appended after the
    data is complete; readers follow the latest pointer, so a folder never
    shows a mix of two versions. Empty versions publish an empty folder.
    """
    from snapfeed.publish import publish
    h = history(spark, root)
    cur = current_versions(h)
    rows = h.records.join(cur, ["feed_id", "version_ms"])
    publish(spark, rows, cur, out_dir or h.store.root + "/published")
    return typed(rows, [("feed_id", "bigint"), ("last_tick_ms", "bigint"), ("version_ms", "bigint"),
                        ("entry_id", "bigint"), ("file_path", "string"), ("record_no", "bigint"),
                        ("value", "string")])


def quarantine_undecodable_records(spark: SparkSession, root: str) -> DataFrame:
    """Records whose bytes are not valid UTF-8, raw bytes beside the
    repaired text; the records stay in their snapshots."""
    h = history(spark, root)
    bad = h.decode(keep_raw=True).where(F.col("raw").isNotNull())
    out = typed(bad, [("feed_id", "bigint"), ("entry_id", "bigint"), ("file_path", "string"),
                      ("record_no", "bigint"), ("raw", "binary"), ("value", "string")])
    out = out.checkpoint(eager=True)
    out.write.mode("append").parquet(h.store.root + f"/quarantine/run={_run_id()}")
    return out


def _run_id() -> str:
    import uuid
    return uuid.uuid4().hex


def _key_sets(h) -> DataFrame:
    """Distinct (feed_id, version_ms, key, value) of every version."""
    return h.keyed_records().select("feed_id", "version_ms", "key", "value").distinct()


def key_changes(h) -> DataFrame:
    """Per (feed, version, key) present in the version or its predecessor:
    added, removed, changed or unchanged.

    Exact set comparison without collecting records: the new version's
    distinct (key, record) pairs are outer-joined to the predecessor's,
    relabelled with the version that replaced it.
    """
    ks = _key_sets(h)
    nxt = h.chain.select("feed_id", F.col("version_ms").alias("_pv"), F.col("next_version_ms"))
    old = ks.join(nxt, (ks["feed_id"] == nxt["feed_id"]) & (ks["version_ms"] == nxt["_pv"])).where(
        F.col("next_version_ms").isNotNull()).select(
        ks["feed_id"], F.col("next_version_ms").alias("version_ms"), "key", "value", F.lit(True).alias("in_old"))
    new = ks.withColumn("in_new", F.lit(True))
    both = new.join(old, ["feed_id", "version_ms", "key", "value"], "full")
    per_key = both.groupBy("feed_id", "version_ms", "key").agg(
        F.max(F.coalesce("in_new", F.lit(False))).alias("has_new"),
        F.max(F.coalesce("in_old", F.lit(False))).alias("has_old"),
        F.max(F.col("in_new").isNull() | F.col("in_old").isNull()).alias("differs"))
    change = (F.when(~F.col("has_old"), "added").when(~F.col("has_new"), "removed")
              .when(F.col("differs"), "changed").otherwise("unchanged"))
    return per_key.withColumn("change", change).join(
        h.chain.select("feed_id", "version_ms", "previous_version_ms"), ["feed_id", "version_ms"])


def snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys added, removed or changed between each version and the one it
    replaced."""
    out = key_changes(history(spark, root)).where(F.col("change") != "unchanged")
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("previous_version_ms", "bigint"),
                       ("key", "string"), ("change", "string")])


def snapshot_change_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per version: keys added, removed, changed and kept."""
    h = history(spark, root)
    counts = key_changes(h).groupBy("feed_id", "version_ms").agg(
        *[F.count(F.when(F.col("change") == c, 1)).alias(f"n_{c}") for c in
          ("added", "removed", "changed", "unchanged")])
    out = h.chain.select("feed_id", "version_ms", "previous_version_ms").join(
        counts, ["feed_id", "version_ms"], "left").fillna(0, ["n_added", "n_removed", "n_changed", "n_unchanged"])
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("previous_version_ms", "bigint"),
                       ("n_added", "bigint"), ("n_removed", "bigint"), ("n_changed", "bigint"),
                       ("n_unchanged", "bigint")])


def _key_contents(h) -> DataFrame:
    """The sorted distinct records of each key of each version."""
    return _key_sets(h).groupBy("feed_id", "version_ms", "key").agg(F.sort_array(F.collect_list("value")).alias("records"))


def _key_intervals(contents: DataFrame, chain: DataFrame) -> DataFrame:
    """The interval in which each distinct content of a key was in force."""
    vidx = chain.withColumn("v_idx", F.row_number().over(
        Window.partitionBy("feed_id").orderBy("version_ms"))).select(
        "feed_id", "version_ms", "v_idx", "next_version_ms")
    c = contents.join(vidx, ["feed_id", "version_ms"])
    w = Window.partitionBy("feed_id", "key").orderBy("v_idx")
    c = c.withColumn("_new_run", (F.lag("v_idx").over(w).isNull()) | (F.lag("v_idx").over(w) != F.col("v_idx") - 1)
                     | (F.lag("records").over(w) != F.col("records")))
    c = c.withColumn("_run", F.sum(F.col("_new_run").cast("int")).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return c.groupBy("feed_id", "key", "_run").agg(
        F.min("version_ms").alias("valid_from_ms"),
        F.max_by("next_version_ms", "v_idx").alias("valid_to_ms"),
        F.first("records").alias("records")).drop("_run")


HISTORY_COLS = [("feed_id", "bigint"), ("key", "string"), ("valid_from_ms", "bigint"), ("valid_to_ms", "bigint"),
                ("records", "array<string>")]


def key_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    """A slowly changing history of every key: the interval in which each
    distinct content of the key was in force."""
    h = history(spark, root)
    return typed(_key_intervals(_key_contents(h), h.chain), HISTORY_COLS)


def incremental_key_history(spark: SparkSession, root: str, from_ms: int = AS_OF_MS) -> DataFrame:
    """The same history, stored up to an instant and then kept up to date by
    merging each feed's later versions one at a time."""
    h = history(spark, root)
    stored = KeyHistory(spark, work_dir(spark, f"keys-{_run_id()}"))
    early = F.col("version_ms") < F.lit(from_ms)
    later = saved(h.chain.where(~early).select("feed_id", "version_ms", F.row_number().over(
        Window.partitionBy("feed_id").orderBy("version_ms")).alias("turn")))
    # Each merge reads the contents of its own versions only.
    contents = saved(_key_contents(h).join(later, ["feed_id", "version_ms"], "left"), by="turn")
    before = h.chain.where(early).withColumn("next_version_ms", F.when(F.col("next_version_ms") < from_ms, F.col("next_version_ms")))
    stored.start(_key_intervals(contents.where("turn is null").drop("turn"), before))
    for turn in range(1, (later.agg(F.max("turn")).first()[0] or 0) + 1):
        now = F.col("turn") == turn
        stored.merge(later.where(now), contents.where(now))
    return typed(stored.rows(), [*HISTORY_COLS, ("origin", "string")])


def snapshot_record_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per version: records, distinct records, blank records, distinct keys
    and the longest record in UTF-8 bytes."""
    h = history(spark, root)
    stats = h.keyed_records().groupBy("feed_id", "version_ms").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_distinct("value").alias("n_distinct_records"),
        F.count(F.when(F.col("value").rlike("^[ \\t\\r\\n]*$"), 1)).alias("n_blank"),
        F.count_distinct("key").alias("n_distinct_keys"),
        F.max(F.octet_length("value")).alias("max_record_bytes"))
    out = h.chain.select("feed_id", "version_ms").join(stats, ["feed_id", "version_ms"], "left").fillna(
        0, ["n_records", "n_distinct_records", "n_blank", "n_distinct_keys", "max_record_bytes"])
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("n_records", "bigint"),
                       ("n_distinct_records", "bigint"), ("n_blank", "bigint"), ("n_distinct_keys", "bigint"),
                       ("max_record_bytes", "bigint")])


def approx_distinct_keys_per_version(spark: SparkSession, root: str) -> DataFrame:
    """Distinct keys per version estimated with HyperLogLog++ (1% relative
    standard deviation) instead of an exact distinct count."""
    h = history(spark, root)
    est = h.keyed_records().groupBy("feed_id", "version_ms").agg(
        F.approx_count_distinct("key", rsd=0.01).cast("double").alias("est_distinct_keys"))
    out = h.chain.select("feed_id", "version_ms").join(est, ["feed_id", "version_ms"], "left").fillna(
        0.0, ["est_distinct_keys"])
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("est_distinct_keys", "double")])


def duplicate_records_report(spark: SparkSession, root: str) -> DataFrame:
    """Records occurring more than once in a version (kept, not removed)."""
    out = history(spark, root).records.groupBy("feed_id", "version_ms", "value").agg(
        F.count(F.lit(1)).alias("n_copies")).where(F.col("n_copies") >= 2)
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("value", "string"),
                       ("n_copies", "bigint")])


def duplicate_keys_in_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Keys with several records in a version: enrichment returns several
    rows for them."""
    out = history(spark, root).keyed_records().groupBy("feed_id", "version_ms", "key").agg(
        F.count(F.lit(1)).alias("n_records"), F.count_distinct("value").alias("n_distinct_records")).where(
        F.col("n_records") >= 2)
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("key", "string"),
                       ("n_records", "bigint"), ("n_distinct_records", "bigint")])


def arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per tick: newly admitted paths, their newline-joined description and
    real record counts; idle and failed ticks report nothing new."""
    h = history(spark, root)
    return arrival_rows(h.timeline, h.admitted, h.records)


def arrival_rows(timeline: DataFrame, admitted: DataFrame, records: DataFrame) -> DataFrame:
    paths = admitted.groupBy("feed_id", F.col("version_ms").alias("tick_ms")).agg(
        F.sort_array(F.collect_list("path")).alias("new_paths"))
    nrec = records.groupBy("feed_id", F.col("version_ms").alias("tick_ms")).agg(F.count(F.lit(1)).alias("n_records"))
    out = (
        timeline.select("feed_id", "tick_ms").join(paths, ["feed_id", "tick_ms"], "left")
        .join(nrec, ["feed_id", "tick_ms"], "left")
        .withColumn("new_paths", F.coalesce("new_paths", F.array().cast("array<string>")))
        .withColumn("n_new_files", F.size("new_paths"))
        .withColumn("description", F.array_join("new_paths", "\n"))
        .fillna(0, ["n_records"])
    )
    return typed(out, [("feed_id", "bigint"), ("tick_ms", "bigint"), ("n_new_files", "bigint"),
                       ("new_paths", "array<string>"), ("description", "string"), ("n_records", "bigint")])


def empty_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Admitted entries without records; ``alone`` when no entry with
    records came at the same tick, so the version is empty."""
    h = history(spark, root)
    with_rec = h.records.select("entry_id").distinct()
    empty = h.admitted.join(with_rec, "entry_id", "left_anti")
    full_versions = h.records.select("feed_id", "version_ms").distinct().withColumn("_has", F.lit(True))
    out = empty.join(full_versions, ["feed_id", "version_ms"], "left").withColumn(
        "alone", F.col("_has").isNull())
    return typed(out, [("entry_id", "bigint"), ("feed_id", "bigint"), ("version_ms", "bigint"),
                       ("path", "string"), ("size", "bigint"), ("alone", "boolean")])


def empty_initial_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Each feed's first tick is a version even without files, so an empty
    snapshot is served until the first delivery."""
    h = history(spark, root)
    first = h.settings.join(h.ticks.select("feed_id").distinct(), "feed_id", "left_semi").select(
        "feed_id", F.col("first_tick_ms"))
    adm = h.admitted.groupBy("feed_id", "version_ms").agg(F.count_distinct("entry_id").alias("n_entries"))
    served = h.timeline.groupBy("feed_id", "version_ms").agg(F.count(F.lit(1)).alias("n_served"))
    out = (
        first.join(h.chain.select("feed_id", F.col("version_ms").alias("first_tick_ms"), "next_version_ms"),
                   ["feed_id", "first_tick_ms"], "left")
        .join(adm.withColumnRenamed("version_ms", "first_tick_ms"), ["feed_id", "first_tick_ms"], "left")
        .join(_records_per_version(h).withColumnRenamed("version_ms", "first_tick_ms"),
              ["feed_id", "first_tick_ms"], "left")
        .join(served.withColumnRenamed("version_ms", "first_tick_ms"), ["feed_id", "first_tick_ms"], "left")
        .fillna(0, ["n_entries", "n_records", "n_served"])
        .withColumn("n_empty_ticks", F.when(F.col("n_records") == 0, F.col("n_served")).otherwise(F.lit(0)))
    )
    return typed(out, [("feed_id", "bigint"), ("first_tick_ms", "bigint"), ("n_entries", "bigint"),
                       ("n_records", "bigint"), ("next_version_ms", "bigint"), ("n_empty_ticks", "bigint")])


def split_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries split over two consecutive ticks: the second version hides
    the records of the first, which served a single tick."""
    h = history(spark, root)
    adm = h.admitted.groupBy("feed_id", "version_ms").agg(F.count_distinct("entry_id").alias("n_entries"))
    nrec = _records_per_version(h)
    v = (h.chain.join(adm, ["feed_id", "version_ms"]).join(nrec, ["feed_id", "version_ms"], "left")
         .fillna(0, ["n_records"]))
    prev = v.select("feed_id", F.col("version_ms").alias("previous_version_ms"),
                    F.col("n_records").alias("hidden_records"))
    out = v.join(prev, ["feed_id", "previous_version_ms"]).where(
        F.col("version_ms") - F.col("previous_version_ms") == F.col("slide_ms"))
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("previous_version_ms", "bigint"),
                       ("hidden_records", "bigint"), ("n_entries", "bigint"), ("n_records", "bigint")])
