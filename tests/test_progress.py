"""Jobs that stop and go on, against one that never stopped. All feeds are made up for the tests."""

import os
import random

from pyspark.sql import functions as F

from snapfeed.plans import versions
from snapfeed.plans.common import history
from snapfeed.plans.history import FeedHistory
from snapfeed.plans.progress import Progress, ResumedHistory
from snapfeed.sources.tables import ENTRIES, FEEDS, LISTING_ATTEMPTS, Tables


def made_up_tables(spark, seed):
    rng = random.Random(seed)
    feeds = [(f, f"/{f}", "text", "|", None, 10, rng.choice([None, 25]), f % 2 == 0, 45, rng.choice([None, 10, 60]), None)
             for f in range(1, 9)]
    entries, listing = [], []
    for f, *_ in feeds:
        for i in range(rng.randint(5, 25)):
            name, at = rng.choice("abcd"), rng.randint(5, 380)
            entries.append((1000 * f + i, f, f"/{f}/{name}", name, False, 5, at, at + rng.choice([0, 0, 3, 25, -20])))
        for t in range(50, 401, 10):
            listing.append((f, t, t + 1, rng.random() > 0.1))
            if seed and rng.random() < 0.06:  # run again late
                listing.append((f, t, t + rng.randint(15, 150), rng.random() > 0.2))
    tables = Tables(spark, "unused")
    for name, rows, schema in (("feeds", feeds, FEEDS), ("entries", entries, ENTRIES), ("listing_attempts", listing, LISTING_ATTEMPTS)):
        tables = tables.with_table(name, spark.createDataFrame(rows, schema))
    return tables


def decisions(df):
    return {r.entry_id: (r.status, r.tick_ms) for r in df.select("entry_id", "status", "tick_ms").collect()}


def test_stops_change_nothing(spark, tmp_path):
    tables = made_up_tables(spark, 1)
    whole = FeedHistory(tables)
    progress = Progress(spark, str(tmp_path / "progress"))
    admitted, ticks_run = [], []
    for stop in (200, 1000):
        # Feeds stop at different ticks; some have run nothing before the first stop.
        part = ResumedHistory(tables, progress, whole.ticks.where(F.col("tick_ms") <= stop - 10 * F.col("feed_id")))
        if stop == 1000:
            part = ResumedHistory(tables, progress)
        progress.save(part)
        admitted += [r.entry_id for r in part.admitted.collect()]
        ticks_run += [tuple(r) for r in part.timeline.select("feed_id", "tick_ms", "version_ms").collect()]
    assert decisions(progress.entries()) == decisions(whole.judged)
    assert sorted(admitted) == sorted(r.entry_id for r in whole.admitted.collect())
    assert sorted(ticks_run) == sorted(tuple(r) for r in whole.timeline.select("feed_id", "tick_ms", "version_ms").collect())
    idle = ResumedHistory(tables, progress)
    assert idle.ticks.isEmpty() and idle.admitted.isEmpty()


def test_a_save_cut_short_is_run_again(spark, tmp_path):
    tables = made_up_tables(spark, 0)
    progress = Progress(spark, str(tmp_path / "progress"))
    whole = FeedHistory(tables)
    progress.save(whole)
    os.rename(tmp_path / "progress/000000000/ticks/_SUCCESS", tmp_path / "unfinished")
    assert progress.saves() == [] and progress.entries().isEmpty()
    again = ResumedHistory(tables, progress)
    assert decisions(again.judged) == decisions(whole.judged)
    progress.save(again)
    assert progress.saves() == ["000000000"] and decisions(progress.entries()) == decisions(whole.judged)


def test_catch_up_after_a_stop_equals_the_whole_history(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    h = history(spark, root)
    late = {(r.feed_id, r.tick_ms): (r.run_ms, r.version_ms, 0) for r in h.timeline.join(
        h.settings.select("feed_id", "slide_ms"), "feed_id").where("run_ms - tick_ms > slide_ms").collect()}
    for r in h.admitted.groupBy("feed_id", "version_ms").agg(F.count_distinct("entry_id").alias("n")).collect():
        key = r.feed_id, r.version_ms
        if key in late:
            late[key] = *late[key][:2], r.n
    got = {(r.feed_id, r.tick_ms): (r.run_ms, r.version_ms, r.n_admitted) for r in versions.resume_and_catch_up(spark, root).collect()}
    assert got == late and got


def test_lanes_of_ticks_are_not_copied_to_every_task(spark):
    plans = []

    class Watched(FeedHistory):
        def checkpoint(self, df):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().checkpoint(df)

    lanes = Watched(made_up_tables(spark, 1)).lanes
    assert len(lanes) > 1
    marked = [x for x in plans if "_mine" in x]
    assert len(marked) == len(lanes)
    assert all("SortMergeJoin [feed_id" in x and not any("BroadcastHashJoin" in y and "tick_ms" in y for y in x.splitlines()) for x in marked)
