"""Follow a real folder: each tick lists it and serves the snapshot in force.

A delivery is a file, or a subdirectory moved in as one unit. A tick that
finds new deliveries makes them the current version; its records are copied
once, so later ticks and restarts read neither the folder's files nor
earlier versions again. Every other tick keeps serving the current version.

The listing of the one watched folder runs on Spark's driver, as in Spark's
own file sources. Records are read and written by tasks.
"""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.session import ship_package
from snapfeed.sources.folder import FeedState, Rules, Served, copy_file, delivered_files, list_folder, read_file, run_tick

log = logging.getLogger(__name__)
RECORDS = "feed_id long, version_ms long, file string, record_no long, value string"
READ_BYTES = 32 << 20  # of copied files, for a task


@dataclass(frozen=True)
class FolderSource:
    """What to watch and how to read it.

    ``accept`` decides by name; names that start with ``.`` or ``_`` never
    count, because Spark's readers skip them (a ``RecordFeed`` takes any name). ``format``, ``schema`` and
    ``options`` are those of ``spark.read``. ``remember_ms`` is how late a file
    may show up after its modification time, ``retain_ms`` how long a replaced
    version's paths stay known; both are rounded up to whole slides.
    """

    path: str
    slide_ms: int
    accept: Callable[[str], bool] = lambda name: True
    new_files_only: bool = True
    remember_ms: int = 60_000
    retain_ms: int = 0
    format: str = "text"
    schema: str = "value string"
    options: dict[str, str] = field(default_factory=dict)


class FolderFeed:
    """Serves the snapshot of a ``FolderSource`` tick by tick.

    ``state`` is a shared folder of this feed alone. A feed that is made again
    over the same ``state`` continues where the last one stopped; missed ticks
    can then be run in order. A version counts once its list of paths is
    complete, so a crash leaves nothing half delivered. ``started_ms`` only
    matters the first time.
    """

    def __init__(self, spark: SparkSession, source: FolderSource, state: str, started_ms: int):
        if source.slide_ms <= 0:
            raise ValueError("slide_ms must be positive")
        self.spark, self.source, self.state = spark, source, state.rstrip("/")
        committed = self._committed()
        if not committed:
            self.started_ms = started_ms
            self._commit(started_ms, {}, [])
        else:
            self.version_ms, self._folder = max(committed)
            rows = self.spark.read.parquet(f"{self._folder}/paths").collect()  # one folder's remembered names
            self.started_ms = rows[0].started_ms
            self._known = {r.path: [r.admitted_ms, r.replaced_ms] for r in rows if r.path is not None}
        self._rules = Rules(source.slide_ms, self.started_ms, source.remember_ms, source.retain_ms, source.new_files_only, source.accept)

    def tick(self, tick_ms: int) -> DataFrame:
        """Judge the folder at ``tick_ms`` and return the snapshot in force.

        Running a version's tick again changes nothing. When the folder cannot be
        listed, the current snapshot stays and the next tick tries again.
        """
        if tick_ms < self.version_ms:
            raise ValueError(f"tick {tick_ms} is before the current version {self.version_ms}")
        if tick_ms == self.version_ms:
            return self.snapshot()
        try:
            listed = self._list(self.source.path)
        except Py4JJavaError as error:
            log.warning("Could not list %s: %s", self.source.path, error.java_exception)
            return self.snapshot()
        names = [(name, mtime) for name, _, mtime in listed if not name.startswith((".", "_"))]
        served = run_tick(self._rules, Served(self.version_ms, self.version_ms, [], self._known), tick_ms, names)
        if served.version_ms == tick_ms:
            paths = {name: path for name, path, _ in listed}
            self._commit(tick_ms, served.known, [paths[name] for name in served.entries])
        return self.snapshot()

    def snapshot(self) -> DataFrame:
        """Records of the current version; none before the first delivery."""
        if self.version_ms == self.started_ms:
            return self.spark.createDataFrame([], self.source.schema)
        return self.spark.read.parquet(f"{self._folder}/records")

    def _commit(self, version_ms: int, known: dict[str, list[int | None]], new: list[str]) -> None:
        folder = f"{self.state}/{version_ms}-{uuid.uuid4().hex}"
        if new:
            # A name may hold characters that a reader would take for a pattern.
            literal = [re.sub(r"([\\{}\[\]*?])", r"\\\1", path) for path in new]
            reader = self.spark.read.format(self.source.format).schema(self.source.schema).options(**self.source.options)
            reader.option("recursiveFileLookup", True).load(literal).write.parquet(f"{folder}/records")
        rows = [(self.started_ms, name, *times) for name, times in known.items()] or [(self.started_ms, None, None, None)]
        (self.spark.createDataFrame(rows, "started_ms long, path string, admitted_ms long, replaced_ms long")
         .coalesce(1).write.parquet(f"{folder}/paths"))
        self.version_ms, self._known, self._folder = version_ms, known, folder

    def _hadoop(self, path: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(path)
        return target, target.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _list(self, path: str) -> list[tuple[str, str, int]]:
        target, files = self._hadoop(path)
        return [(x.getPath().getName(), x.getPath().toString(), x.getModificationTime()) for x in files.listStatus(target)]

    def _committed(self) -> list[tuple[int, str]]:
        target, files = self._hadoop(self.state)
        if not files.exists(target):
            return []
        return [(int(name.split("-")[0]), path) for name, path, _ in self._list(self.state)
                if files.exists(self._hadoop(f"{path}/paths/_SUCCESS")[0])]


class RecordFeed:
    """Serves a folder's deliveries as text records with their file and number.

    Unlike a ``FolderFeed`` it opens the files itself, so ``rules.accept`` alone
    decides which entries count, whatever their names. A tick needs no Spark session:
    it copies the files of a new version as they are, so that they may be replaced
    afterwards, and many feeds can be followed by tasks at the same time. A feed made
    again over the same ``state`` goes on after its last tick and copies no file again.
    """

    def __init__(self, path: str, state: str, rules: Rules):
        self.path, self.rules, self.root = path, rules, state
        self.state = FeedState(state)
        self.served = self.state.last()

    def tick(self, tick_ms: int, reachable: bool = True) -> None:
        """Run a tick after the last one. A folder that can't be listed, or is not
        ``reachable``, leaves the snapshot in force."""
        if self.served and tick_ms <= self.served.tick_ms:
            return
        try:
            listed = list_folder(self.path) if reachable else None
        except OSError as error:
            log.warning("Could not list %s: %s", self.path, error)
            listed = None
        served = run_tick(self.rules, self.served, tick_ms, listed)
        if served.version_ms == tick_ms:
            served.records = f"{self.root}/files/{tick_ms}"
            served.files = [[file, copy_file(self.path, served.records, file)]
                            for name in served.entries for file in delivered_files(self.path, name)]
        self.state.save(served)
        self.served = served

    def copies(self) -> list[dict]:
        """The copied files of every version: rows for ``read_copies``."""
        versions = [self.state.version(v) for v in self.state.versions()]
        return [{"version_ms": x.version_ms, "folder": x.records, "file": file, "size": size} for x in versions for file, size in x.files]


def read_copies(copies: DataFrame) -> DataFrame:
    """The records in the copied files of any number of feeds.

    ``copies`` has ``feed_id``, ``record_delimiter`` (may be null) and what
    ``RecordFeed.copies`` returns. Each task reads about as many bytes as the others.
    """
    spark = copies.sparkSession
    ship_package(spark)
    total = copies.agg(F.sum("size")).first()[0] or 0

    def read(batches):
        for file in (x for batch in batches for x in batch.to_pylist()):
            records = read_file(file["folder"], file["file"], file["record_delimiter"])
            for at in range(0, len(records), 8192):
                part = records.slice(at, 8192)
                yield from pa.table({
                    "feed_id": pa.array([file["feed_id"]] * len(part), pa.int64()), "version_ms": pa.array([file["version_ms"]] * len(part), pa.int64()),
                    "file": pa.array([file["file"]] * len(part), pa.string()), "record_no": part["record_no"], "value": part["value"],
                }).combine_chunks().to_batches()

    return copies.repartition(total // READ_BYTES + spark.sparkContext.defaultParallelism).mapInArrow(read, RECORDS)
