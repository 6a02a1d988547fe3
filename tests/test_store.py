"""The snapshot store commits each version once and survives a crash."""

import os
import tempfile

from pyspark.sql import functions as F

from snapfeed import store as store_module
from snapfeed.plans.history import FeedHistory
from snapfeed.session import saved
from snapfeed.sources.tables import Tables
from snapfeed.store import SnapshotStore


def test_commit_is_idempotent_and_crash_safe(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    h = FeedHistory(Tables(spark, root))
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="snapfeed-store-test-"))
    assert h.commit_replay(store, crash_before_marker=True) == 0
    assert store.snapshots().count() == 0  # leftovers of the crash are not served
    assert h.commit_replay(store) > 0
    n = store.snapshots().count()
    assert n == h.decode().count()
    assert h.commit_replay(store) == 0  # a rerun commits nothing
    assert store.snapshots().count() == n
    assert store.ticks().count() == h.timeline.count()
    ledger = {r.entry_id for r in store.ledger().collect()}
    assert ledger == {r.entry_id for r in h.admitted.collect()}


def test_corrected_records_are_served_after_one_commit(spark):
    ticks = spark.createDataFrame([(1, 10, 10, True, 11)], "feed_id long, tick_ms long, version_ms long, listing_ok boolean, run_ms long")
    ledger = spark.createDataFrame([(1, 10, 5, "/d/a", False, 3, 9)],
                                   "feed_id long, version_ms long, entry_id long, path string, is_dir boolean, size long, mtime_ms long")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="snapfeed-store-test-"))

    def commit(value):
        records = spark.createDataFrame([(1, 10, 5, "/d/a", 0, value)],
                                        "feed_id long, version_ms long, entry_id long, file_path string, record_no long, value string")
        return store.commit(ticks, ledger, records)

    assert commit("old") > 0
    assert commit("new") > 0  # neither the ticks nor the entry changed
    assert [r.value for r in store.snapshots().collect()] == ["new"]
    assert commit("new") == 0


def test_only_files_of_new_versions_are_decoded(spark, monkeypatch):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="snapfeed-store-test-"))
    decoded, read = [], store_module.read_records
    monkeypatch.setattr(store_module, "read_records", lambda files: decoded.append([r.entry_id for r in files.collect()]) or read(files))

    def commit(versions):
        ticks = spark.createDataFrame([(1, v, v, True, v) for v in versions], "feed_id long, tick_ms long, version_ms long, listing_ok boolean, run_ms long")
        ledger = spark.createDataFrame([(1, v, v, f"/d/{v}", False, 3, v) for v in versions],
                                       "feed_id long, version_ms long, entry_id long, path string, is_dir boolean, size long, mtime_ms long")
        files = spark.createDataFrame([(1, v, v, f"/d/{v}", bytearray(b"a\nb"), None) for v in versions],
                                      "feed_id long, version_ms long, entry_id long, file_path string, content binary, record_delimiter string")
        return store.commit(ticks, ledger, None, files)

    assert commit([10]) > 0 and commit([10, 20]) > 0 and commit([10, 20]) == 0
    assert decoded == [[10], [20]]
    assert sorted((r.version_ms, r.value) for r in store.snapshots().collect()) == [(10, "a"), (10, "b"), (20, "a"), (20, "b")]


def test_many_small_versions_share_files(spark):
    versions = range(10, 1010, 10)
    ticks = spark.createDataFrame([(1, v, v, True, v) for v in versions], "feed_id long, tick_ms long, version_ms long, listing_ok boolean, run_ms long")
    ledger = spark.createDataFrame([(1, v, v, f"/d/{v}", False, 3, v) for v in versions],
                                   "feed_id long, version_ms long, entry_id long, path string, is_dir boolean, size long, mtime_ms long")
    records = spark.createDataFrame([(1, v, v, f"/d/{v}", 0, f"r{v}") for v in versions],
                                    "feed_id long, version_ms long, entry_id long, file_path string, record_no long, value string")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="snapfeed-store-test-"))
    assert store.commit(ticks, ledger, records) > 0
    assert {(r.version_ms, r.value) for r in store.snapshots().collect()} == {(v, f"r{v}") for v in versions}
    files = [x for _, _, names in os.walk(f"{store.root}/snapshots") for x in names if x.endswith(".parquet")]
    assert len(files) < len(versions) / 2


def test_rounds_of_joins_keep_the_size_of_their_rows(spark):
    rows = spark.range(100).select("id", (F.col("id") * 2).alias("n"))
    for _ in range(6):
        rows = saved(rows.join(rows.select("id", F.col("n").alias("m")), "id").select("id", (F.col("n") + F.col("m")).alias("n")))
    assert rows.where("id = 3").first().n == 6 * 2**6
    assert rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() < 100_000


def test_known_ticks_are_not_copied_to_every_task(spark, monkeypatch):
    ticks = spark.createDataFrame([(1, 10, 10, True, 11)], "feed_id long, tick_ms long, version_ms long, listing_ok boolean, run_ms long")
    ledger = spark.createDataFrame([], "feed_id long, version_ms long, entry_id long, path string, is_dir boolean, size long, mtime_ms long")
    records = spark.createDataFrame([], "feed_id long, version_ms long, entry_id long, file_path string, record_no long, value string")
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="snapfeed-store-test-"))
    store.commit(ticks, ledger, records)
    kind, plans = type(ticks), []
    checkpoint = kind.checkpoint

    def watched(df, eager=True):
        done = checkpoint(df, eager)
        plans.append((df.columns, df._jdf.queryExecution().executedPlan().toString()))
        return done

    monkeypatch.setattr(kind, "checkpoint", watched)
    assert store.commit(ticks, ledger, records) == 0
    compared = [plan for columns, plan in plans if "tick_ms" in columns]
    assert compared and all("SortMergeJoin [feed_id" in x for x in compared)
    assert not any("BroadcastHashJoin [feed_id" in line and "tick_ms" in line for x in compared for line in x.splitlines())
