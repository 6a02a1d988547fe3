"""Repeated runs into one store leave what a single run leaves."""

from types import SimpleNamespace

from pyspark.sql import functions as F

from snapfeed.plans import live
from snapfeed.plans.common import history
from snapfeed.streaming import live as streaming


def test_upsert_store_equals_snapshots(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    got = sorted(tuple(r) for r in live.snapshot_store_upsert(spark, root).collect())
    h = history(spark, root)
    exp = sorted(tuple(r) for r in h.records.select(
        "feed_id", "version_ms", "entry_id", "file_path", "record_no", "value").collect())
    assert got == exp
    assert h.records.where(F.col("version_ms").isNull()).count() == 0


def test_only_open_or_outdated_lookups_are_answered(spark, tmp_path, monkeypatch):
    resolved, resolve = [], streaming.resolve_lookups
    monkeypatch.setattr(streaming, "resolve_lookups", lambda h, rows: resolved.append(sorted(r.lookup_id for r in rows.collect())) or resolve(h, rows))
    snapshots = spark.createDataFrame([(1, 0, "k", "old"), (1, 1000, "k", "new")], "feed_id long, version_ms long, key string, value string")
    committed = []
    store = SimpleNamespace(root=str(tmp_path), snapshots=lambda: snapshots,
                            ticks=lambda: spark.createDataFrame([(1, x) for x in committed], "feed_id long, tick_ms long"))
    job = streaming.LiveFeedJob(spark, None, store, spark.createDataFrame([], streaming.LISTINGS))

    def answer(batch_id, ticks, asked):
        committed[:] = ticks
        h = SimpleNamespace(settings=spark.createDataFrame([(1, 1000, 0)], "feed_id long, slide_ms long, first_tick_ms long"), keyed=lambda rows: rows,
                            gridv=spark.createDataFrame([(1, t, v) for t, v in ticks.items()], "feed_id long, grid_ms long, version_ms long"))
        rows = spark.createDataFrame(asked, "lookup_id long, feed_id long, lookup_key string, ms long")
        job._answer(h, rows.select("lookup_id", "feed_id", "lookup_key", F.timestamp_millis("ms").alias("event_ts")), batch_id)
        return sorted((r.lookup_id, r.tick_ms, r.record) for r in job.enriched().collect())

    asked = [(1, 1, "k", 500), (2, 1, "k", 1500)]
    assert answer(0, {0: 0, 1000: 0}, asked) == [(1, 1000, "old")]  # the second one waits for its tick
    # Tick 1000 ran again and made a version; the first lookup was sent twice.
    after = [(1, 1000, "new"), (2, 2000, "new"), (3, 2000, None)]
    for _ in range(2):  # a batch that is run again gives the same answers
        assert answer(1, {0: 0, 1000: 1000, 2000: 1000}, [asked[0], (3, 1, "x", 1600)]) == after
    assert answer(2, {0: 0, 1000: 1000, 2000: 1000}, []) == after
    assert resolved == [[1, 2], [1, 2, 3], [1, 2, 3], []]
