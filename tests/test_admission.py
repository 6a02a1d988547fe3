"""Set-based admission against a literal tick-by-tick simulation."""

import random
import re

import pandas as pd
import pytest

from pyspark.sql import functions as F

from brute_force import simulate
from snapfeed.operators.ticks import feed_settings, next_ok_tick, tick_grid
from snapfeed.plans.history import FeedHistory
from snapfeed.plans.sweep import CANDIDATE_SLIDES_MS, SWEEP_END_MS, slide_sweep
from snapfeed.sources.tables import ENTRIES, FEEDS, LISTING_ATTEMPTS, Tables


def compare(spark, tables, feeds, entries, listing):
    expected, exp_versions = simulate(feeds, entries, listing)
    h = FeedHistory(tables)
    got = {r.entry_id: (r.status, r.tick_ms) for r in h.judged.select("entry_id", "status", "tick_ms").collect()}
    assert got == expected
    versions = {}
    for r in h.versions.collect():
        versions.setdefault(r.feed_id, []).append(r.version_ms)
    assert {k: sorted(v) for k, v in versions.items()} == exp_versions


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_admission_matches_simulation(spark, data_dir, scale):
    root = f"{data_dir}/{scale}"
    def rd(name):
        return pd.read_parquet(f"{root}/{name}.parquet")
    compare(spark, Tables(spark, root), rd("feeds"), rd("entries"), rd("listing_attempts"))


def _tables(spark, feeds, entries, listing):
    t = Tables(spark, "unused")
    t = t.with_table("feeds", spark.createDataFrame(feeds, FEEDS))
    t = t.with_table("entries", spark.createDataFrame(entries, ENTRIES))
    return t.with_table("listing_attempts", spark.createDataFrame(listing, LISTING_ATTEMPTS))


def test_rewrites_failures_and_release(spark):
    # Made-up feed: slide 10, R 30, retain 40. Paths are rewritten in place
    # while remembered and after release, listings fail and a retried tick
    # succeeds on its second attempt; a marker, a hidden file, a late move
    # and a file with a future mtime are included.
    feeds = [(1, "/d", "text", "|", None, 10, 25, True, 3, 40, None),
             (2, "/e", "text", ",", None, 10, None, False, 3, None, "(?i)[a-z]+\\.CSV")]
    entries = [
        (1, 1, "/d/a.txt", "a.txt", False, 5, 12, 12),
        (2, 1, "/d/a.txt", "a.txt", False, 6, 25, 25),      # rewrite while remembered
        (3, 1, "/d/b.txt", "b.txt", False, 5, 31, 31),
        (4, 1, "/d/a.txt", "a.txt", False, 7, 95, 95),      # rewrite after release
        (5, 1, "/d/.h.txt", ".h.txt", False, 1, 40, 40),
        (6, 1, "/d/late.txt", "late.txt", False, 1, 40, 75),
        (7, 1, "/d/fut.txt", "fut.txt", False, 1, 58, 41),
        (8, 1, "/d/_SUCCESS", "_SUCCESS", False, 0, 61, 61),
        (8, 1, "/d/_SUCCESS", "_SUCCESS", False, 0, 61, 61),  # listed twice
        (9, 1, "/d/c.txt", "c.txt", False, 3, 140, None),
        (10, 1, "/d/c.txt", "c.txt", False, 3, 142, 143),    # supersedes 9 before judging
        (11, 2, "/e/x.csv", "x.csv", False, 3, 15, 15),
        (12, 2, "/e/Y.CSV", "Y.CSV", False, 3, 25, 25),
        (13, 2, "/e/.z.csv", ".z.csv", False, 3, 25, 25),
        (14, 2, "/e/old.csv", "old.csv", False, 3, 1, 1),
        (15, 2, "/e/x.csv", "x.csv", False, 3, 33, 33),      # path remembered forever
        (16, 99, "/q/x", "x", False, 1, 20, 20),             # unknown feed
    ]
    listing = []
    for t in range(10, 201, 10):
        ok = t not in (40, 50, 130)
        listing.append((1, t, t + 1, ok))
        listing.append((2, t, t + 2, True))
    listing.append((1, 130, 139, True))   # retried after a failure, later attempt counts
    listing.append((1, 60, 61, True))     # logged twice
    def pdf(rows, schema):
        return pd.DataFrame(rows, columns=schema.fieldNames())
    compare(spark, _tables(spark, feeds, entries, listing), pdf(feeds, FEEDS), pdf(entries, ENTRIES),
            pdf(listing, LISTING_ATTEMPTS))


@pytest.mark.parametrize("seed", range(2))
def test_ticks_run_again_late_and_in_any_order(spark, seed):
    # Made-up feeds: few paths rewritten often, and some ticks run again long after others.
    rng = random.Random(seed)
    feeds = [(f, f"/{f}", "text", "|", None, 10, rng.choice([None, 25]), False, 3, rng.choice([None, 10, 60]), None) for f in range(1, 13)]
    entries, listing = [], []
    for f, *_ in feeds:
        for i in range(rng.randint(5, 25)):
            name, at = rng.choice("abcd"), rng.randint(5, 380)
            entries.append((1000 * f + i, f, f"/{f}/{name}", name, False, 5, at, at + rng.choice([0, 0, 3, 25, -20])))
        for t in range(10, 401, 10):
            listing.append((f, t, t + 1, rng.random() > 0.1))
            if rng.random() < 0.06:
                listing.append((f, t, t + rng.randint(15, 150), rng.random() > 0.2))
    def pdf(rows, schema):
        return pd.DataFrame(rows, columns=schema.fieldNames())
    compare(spark, _tables(spark, feeds, entries, listing), pdf(feeds, FEEDS), pdf(entries, ENTRIES), pdf(listing, LISTING_ATTEMPTS))


def test_entries_without_a_tick_stay_pending(spark):
    # Made-up feed: one entry appears after the last listing, one is dated after it.
    feeds = [(1, "/d", "text", "|", None, 10, None, False, 3, None, None)]
    entries = [(1, 1, "/d/a", "a", False, 5, 12, 12), (2, 1, "/d/unseen", "unseen", False, 5, 45, 90),
               (3, 1, "/d/future", "future", False, 5, 500, 20)]
    listing = [(1, t, t + 1, True) for t in range(10, 60, 10)]
    h = FeedHistory(_tables(spark, feeds, entries, listing))
    got = {r.entry_id: (r.status, r.tick_ms) for r in h.judged.select("entry_id", "status", "tick_ms").collect()}
    assert got == {1: ("accepted", 20), 2: ("pending", None), 3: ("pending", None)}


def test_feeds_that_cannot_run_do_not_stop_others(spark):
    # Made-up feeds: one without a tick interval, one with a broken pattern.
    good = (1, "/d", "text", "|", None, 10, None, False, 3, None, None)
    feeds = [good, (2, "/e", "text", "|", None, 0, None, False, 3, None, None), (3, "/f", "text", "|", None, 10, None, False, 3, None, "(")]
    entries = [(i, i, f"{d}/a", "a", False, 5, 12, 12) for i, d in ((1, "/d"), (2, "/e"), (3, "/f"))]
    listing = [(i, t, t + 1, True) for i in (1, 2, 3) for t in range(10, 60, 10)]
    h = FeedHistory(_tables(spark, feeds, entries, listing))
    assert [(r.entry_id, r.status) for r in h.judged.collect()] == [(1, "accepted")]


def test_slide_sweep_matches_simulation(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    feeds, entries, listing = (pd.read_parquet(f"{root}/{x}.parquet") for x in ("feeds", "entries", "listing_attempts"))
    feeds = feeds[feeds.feed_id.isin(listing.feed_id)]
    got = {(r.feed_id, r.slide_ms): (r.n_versions, r.n_accepted, r.n_late) for r in slide_sweep(spark, root).collect()}
    for slide in CANDIDATE_SLIDES_MS[2:]:
        ideal = pd.DataFrame([(f.feed_id, t, t, True) for f in feeds.itertuples()
                              for t in range(f.start_ms // slide * slide + slide, SWEEP_END_MS + 1, slide)],
                             columns=["feed_id", "tick_ms", "run_ms", "ok"])
        statuses, versions = simulate(feeds.assign(slide_ms=slide), entries, ideal)
        for feed in feeds.feed_id:
            mine = [statuses[e][0] for e in entries[entries.feed_id == feed].entry_id.unique()]
            assert got[feed, slide] == (len(versions[feed]), mine.count("accepted"), mine.count("late"))


def test_ticks_made_of_few_feeds_are_not_copied_to_every_task(spark, capsys):
    feed = (1, "/d", "text", ",", None, 1000, None, False, 0, None, None)
    settings = feed_settings(spark.createDataFrame([feed], FEEDS))
    ticks = settings.select("feed_id", F.explode(F.sequence("slide_ms", F.lit(9000).cast("long"), "slide_ms")).alias("tick_ms"))
    grid = tick_grid(ticks.select("*", F.col("tick_ms").alias("run_ms"), F.lit(True).alias("ok")), settings)
    asked = spark.createDataFrame([(1, 1000, 2500)], "feed_id long, slide_ms long, at_ms long")
    found = next_ok_tick(asked, grid, "at_ms", "next_ms")
    assert [r.next_ms for r in found.collect()] == [3000]
    found.explain()
    plan = capsys.readouterr().out
    assert re.search(r"SortMergeJoin \[feed_id#\d+L, grid_ms#", plan) and re.search(r"SortMergeJoin \[feed_id#\d+L, _g_key#", plan)
