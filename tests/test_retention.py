"""The retained store on a made-up history, and on the given tables."""

from pyspark.sql import functions as F

from snapfeed.plans.common import history
from snapfeed.plans.versions import replay_with_retention
from snapfeed.retention import RetainedStore


def test_released_versions_leave_the_list_then_the_disk(spark, tmp_path):
    store = RetainedStore(spark, str(tmp_path / "store"))
    records = spark.range(20_000).select(F.lit(1).alias("feed_id"), F.lit(10).alias("version_ms"), F.lit(7).alias("entry_id"),
                                         F.lit("/d/a").alias("file_path"), F.col("id").alias("record_no"), F.sha2(F.col("id").cast("string"), 256).alias("value"))
    paths = spark.createDataFrame([(1, 10, "/d/a"), (1, 20, "/d/b")], "feed_id long, version_ms long, path string")
    store.add([(1, 10), (1, 20)], records, paths)
    full = store.size()
    reader = store.read()
    store.clean_up({(1, 10)})
    assert store.read().count() == 0 and [r.path for r in store.read("paths").collect()] == ["/d/b"]
    assert reader.count() == 20_000  # a reader that began before the clean-up still can finish
    store.clean_up(set())
    assert store.size() < full / 10
    # After a crash, a new process goes on from the last list and deletes nothing it did not write.
    again = RetainedStore(spark, str(tmp_path / "store"))
    assert list(again.versions()) == [(1, 20)]
    size = again.size()
    again.clean_up({(1, 20)})
    again.clean_up(set())
    assert again.versions() == {} and again.size() >= size


def test_history_leaves_what_is_not_released(spark, data_dir, tmp_path):
    h = history(spark, f"{data_dir}/sf0.01")
    store = RetainedStore(spark, str(tmp_path / "store"))
    last = h.ticks.groupBy("feed_id").agg(F.max("tick_ms").alias("last"))
    kept = h.chain.join(last, "feed_id").where("released_ms is null or released_ms > last").select("feed_id", "version_ms")
    want = sorted(map(tuple, h.records.join(kept, ["feed_id", "version_ms"], "left_semi").select(
        "feed_id", "version_ms", "entry_id", "record_no", "value").collect()))
    for _ in range(2):  # run again, it leaves the same rows
        replay_with_retention(h, store, steps=3)
        got = sorted(map(tuple, store.read().select("feed_id", "version_ms", "entry_id", "record_no", "value").collect()))
        assert got == want != []
    assert 0 < len(store.versions()) == kept.count() < h.chain.count()


def test_many_small_versions_share_files(spark, tmp_path):
    store = RetainedStore(spark, str(tmp_path / "store"))
    versions = [(1, v) for v in range(10, 510, 10)]
    records = spark.createDataFrame([(1, v, v, f"/d/{v}", 0, f"r{v}") for _, v in versions],
                                    "feed_id long, version_ms long, entry_id long, file_path string, record_no long, value string")
    store.add(versions, records, records.selectExpr("feed_id", "version_ms", "file_path AS path"))
    assert len(list((tmp_path / "store" / "records").rglob("*.parquet"))) < len(versions) / 2
    store.clean_up(set(versions[:-2]))
    store.clean_up(set())
    assert sorted(r.value for r in store.read().collect()) == ["r490", "r500"]
    assert sorted(r.path for r in store.read("paths").collect()) == ["/d/490", "/d/500"]
    left = [x for x in (tmp_path / "store" / "records").rglob("*.parquet")]
    assert spark.read.parquet(*map(str, left)).count() == 2  # nothing of the released versions stays on disk
