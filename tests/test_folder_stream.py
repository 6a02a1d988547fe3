"""A stream over a real folder: repeats, restarts, missed ticks. All files are made up for the tests."""

import os

from snapfeed.sources import folder as source

START = 1_000_000_000_000
SLIDE = 10_000


def put(path, text, at_ms):
    path.parent.mkdir(exist_ok=True)
    path.write_text(text)
    os.utime(path, (at_ms / 1000, at_ms / 1000))


class Following:
    """A query that runs until a given tick, with its checkpoint, on a clock of the test's own."""

    def __init__(self, spark, tmp_path, **options):
        self.spark, self.at, self.tmp_path, self.options = spark, str(tmp_path / "clock"), tmp_path, options
        at = self.at
        source.register(spark, "followed", lambda path: not path.endswith(".tmp"), lambda: int(open(at).read()))

    def run(self, ticks):
        """Go on to ``START + ticks * SLIDE`` and return all that was served so far, by tick."""
        with open(self.at, "w") as clock:
            clock.write(str(START + ticks * SLIDE))
        out = str(self.tmp_path / "out")
        stream = (self.spark.readStream.format("followed").option("path", str(self.tmp_path / "in")).option("state", str(self.tmp_path / "state"))
                  .option("slide_ms", SLIDE).option("started_ms", START).options(**self.options).load())
        query = stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", str(self.tmp_path / "checkpoint")).start()
        try:
            state = source.FeedState(str(self.tmp_path / "state"))
            while query.isActive and ((last := state.last()) is None or last.tick_ms < START + ticks * SLIDE):
                query.awaitTermination(0.05)
            query.processAllAvailable()
        finally:
            query.stop()
        served = {}
        for r in self.spark.read.schema(source.SCHEMA).parquet(out).collect():
            served.setdefault((r.tick_ms - START) // SLIDE, []).append((r.file, r.record_no, r.value))
        return {tick: sorted(rows) for tick, rows in served.items()}


def test_idle_ticks_repeat_the_snapshot_also_after_a_restart(spark, tmp_path):
    feed = Following(spark, tmp_path)
    put(tmp_path / "in" / "_a [1]%20", "x\r\ny", START + 5_000)
    put(tmp_path / "in" / "b.tmp", "not yet", START + 5_000)
    first = [("_a [1]%20", 0, "x"), ("_a [1]%20", 1, "y")]
    assert feed.run(3) == {1: first, 2: first, 3: first}
    # While the query is down, deliveries come for two different ticks; one is a subdirectory.
    put(tmp_path / "in" / "part" / "1", "p", START + 41_000)
    put(tmp_path / "in" / "part" / "_SUCCESS", "", START + 41_000)
    os.utime(tmp_path / "in" / "part", (START / 1000 + 42,) * 2)
    put(tmp_path / "in" / "c", "z", START + 55_000)
    served = feed.run(7)
    assert served == {1: first, 2: first, 3: first, 4: first, 5: [("part/1", 0, "p")], 6: [("c", 0, "z")], 7: [("c", 0, "z")]}


def test_ticks_decided_but_not_served_before_a_crash_are_served_once(spark, tmp_path):
    feed = Following(spark, tmp_path)
    put(tmp_path / "in" / "a", "1", START + 5_000)
    feed.run(1)
    # A crash after two ticks were decided: the state is ahead of the query's checkpoint.
    state = source.FeedState(str(tmp_path / "state"))
    put(tmp_path / "in" / "b", "2", START + 15_000)
    rules = source.Rules(SLIDE, START)
    for tick in (2, 3):
        state.save(source.run_tick(rules, state.last(), START + tick * SLIDE, source.list_folder(str(tmp_path / "in"))))
    assert feed.run(4) == {1: [("a", 0, "1")], 2: [("b", 0, "2")], 3: [("b", 0, "2")], 4: [("b", 0, "2")]}


def test_a_folder_that_cannot_be_listed_keeps_the_snapshot():
    rules = source.Rules(SLIDE, START)
    served = source.run_tick(rules, None, START + SLIDE, [("a", START + 1), (".b", START + 1), ("old", START - 1)])
    assert (served.version_ms, served.entries) == (START + SLIDE, ["a"])
    assert source.run_tick(rules, served, START + 2 * SLIDE, None).entries == ["a"]
    assert source.run_tick(rules, None, START + SLIDE, None).entries == []
