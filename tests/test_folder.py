"""A watched folder serves the right snapshot at each tick."""

import os

import pytest

from snapfeed.sources.folder import Rules
from snapfeed.streaming.folder import FolderFeed, FolderSource, RecordFeed, read_copies

START = 1_000_000_000_000


def put(path, text, at_ms):
    path.write_text(text)
    os.utime(path, (at_ms / 1000, at_ms / 1000))


def values(snapshot):
    return sorted(r[0] for r in snapshot.collect())


def test_snapshots_tick_by_tick(spark, tmp_path):
    folder, state = tmp_path / "in", str(tmp_path / "state")
    folder.mkdir()
    put(folder / "old", "before the start", START - 5)
    source = FolderSource(str(folder), slide_ms=10_000)
    feed = FolderFeed(spark, source, state, START)
    tick = lambda n: values(feed.tick(START + n * 10_000))

    assert tick(1) == []  # nothing delivered yet
    put(folder / "a[1]*", "x\ny\n", START + 12_000)
    put(folder / ".hidden", "no", START + 12_000)
    put(folder / "future", "later", START + 35_000)
    assert tick(2) == ["x", "y"]
    put(folder / "seen at last", "z", START + 19_000)
    assert tick(2) == ["x", "y"]  # run again
    assert tick(3) == ["z"]
    assert feed.tick(START + 32_000).count() == 1  # idle
    assert tick(4) == ["later"]  # its time has come, and it replaces the version

    (folder / "part").mkdir()
    put(folder / "part" / "1", "p", START + 41_000)
    put(folder / "part" / "2", "q", START + 41_000)
    put(folder / "part" / "_SUCCESS", "no", START + 41_000)
    os.utime(folder / "part", (START / 1000 + 42,) * 2)
    assert tick(5) == ["p", "q"]  # a subdirectory is one delivery

    folder.rename(tmp_path / "away")
    assert tick(6) == ["p", "q"]  # the listing fails, the snapshot stays
    (tmp_path / "away").rename(folder)

    feed = FolderFeed(spark, source, state, START + 999_000)  # restart
    put(folder / "part" / "1", "changed after delivery", START + 41_000)
    os.utime(folder / "part", (START / 1000 + 42,) * 2)
    assert tick(7) == ["p", "q"]
    put(folder / "none", "", START + 75_000)
    assert tick(8) == []  # an empty file empties the snapshot
    put(folder / "late", "late", START + 20_000)
    assert tick(9) == []  # outside the remember window
    with pytest.raises(ValueError):
        tick(7)


def test_paths_are_forgotten_after_their_version_is_released(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    feed = FolderFeed(spark, FolderSource(str(folder), slide_ms=10_000, remember_ms=20_000), str(tmp_path / "s"), START)
    tick = lambda n: values(feed.tick(START + n * 10_000))
    put(folder / "a", "1", START + 5_000)
    assert tick(1) == ["1"]
    put(folder / "b", "2", START + 15_000)
    assert tick(2) == ["2"]
    put(folder / "a", "3", START + 25_000)
    assert tick(3) == ["2"]  # the path is still known
    assert tick(4) == ["3"]


def test_own_filter_format_and_files_from_before_the_start(spark, tmp_path):
    put(tmp_path / "rates.csv", "a;1\nb;2\n", START - 5_000)
    put(tmp_path / "notes.txt", "no", START - 5_000)
    source = FolderSource(str(tmp_path), slide_ms=10_000, accept=lambda name: name.endswith(".csv"), new_files_only=False,
                          format="csv", schema="name string, rate int", options={"sep": ";"})
    feed = FolderFeed(spark, source, str(tmp_path / "state"), START)
    assert feed.tick(START).columns == ["name", "rate"]
    assert {tuple(r) for r in feed.tick(START + 10_000).collect()} == {("a", 1), ("b", 2)}


def test_versions_of_replaced_files_are_read_by_one_query(spark, tmp_path):
    (tmp_path / "in").mkdir()
    feed = RecordFeed(str(tmp_path / "in"), str(tmp_path / "state"), Rules(10_000, START, retain_ms=0, remember_ms=10_000))
    spark.sparkContext.setJobGroup("ticks", "ticks of a watched folder")
    for tick in range(1, 13):  # the same path again once it is forgotten, written in place
        put(tmp_path / "in" / f"a{tick % 3}.csv", f"{tick}\nend", START + tick * 10_000 - 5_000)
        feed.tick(START + tick * 10_000)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("ticks")
    spark.sparkContext.setJobGroup("", "")
    again = RecordFeed(str(tmp_path / "in"), str(tmp_path / "state"), feed.rules)
    copies = [(7, None, x["version_ms"], x["folder"], x["file"], x["size"]) for x in again.copies()]
    read = read_copies(spark.createDataFrame(copies, "feed_id long, record_delimiter string, version_ms long, folder string, file string, size long"))
    assert sorted((r.feed_id, (r.version_ms - START) // 10_000, r.file, r.record_no, r.value) for r in read.collect()) == [
        row for tick in range(1, 13) for row in ((7, tick, f"a{tick % 3}.csv", 0, str(tick)), (7, tick, f"a{tick % 3}.csv", 1, "end"))]
