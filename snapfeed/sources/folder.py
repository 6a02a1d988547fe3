"""A folder of deliveries as a source that a stream can read.

``spark.readStream.format("delivery_folder")`` follows a folder that is filled
at irregular times. Each micro-batch is one tick and holds the whole snapshot in
force: the records of the newest delivery, or those of the last one again when
nothing new came. A plain file stream gives an empty batch there.

A tick's decision is written to the state folder before the stream sees it, one
small file for each version. A query that restarts from its checkpoint asks for
the ticks after its last committed one. Ticks already decided are served as they
were; those missed meanwhile run now, in order. Only the listing of the one
folder runs in one place; files are read by tasks.

The folder and the state folder can be in any store that pyarrow opens.
"""

from __future__ import annotations

import json
import logging
import re
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field, replace

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from snapfeed.functions.timegrid import round_up
from snapfeed.session import ship_package
from snapfeed.sources.reader import file_records

log = logging.getLogger(__name__)
FORMAT = "delivery_folder"
SCHEMA = "tick_ms long, version_ms long, file string, record_no long, value string"


def not_hidden(path: str) -> bool:
    """The path test used unless the caller gives one: names that start with '.' don't count."""
    return not path.rsplit("/", 1)[-1].startswith(".")


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or address, and the path in it."""
    return fs.FileSystem.from_uri(path) if re.match(r"[a-z0-9]+:", path) else (fs.LocalFileSystem(), path)


def list_folder(path: str) -> list[tuple[str, int]]:
    """The names and modification times in ms of what lies directly in a folder."""
    store, root = open_folder(path)
    return [(x.base_name, x.mtime_ns // 1_000_000) for x in store.get_file_info(fs.FileSelector(root))]


def delivered_files(path: str, name: str) -> list[str]:
    """The files of an entry, relative to the folder. Of a subdirectory these are all
    inside it but those whose name starts with '_' or '.'."""
    store, root = open_folder(path)
    if store.get_file_info(f"{root}/{name}").type != fs.FileType.Directory:
        return [name]
    inside = store.get_file_info(fs.FileSelector(f"{root}/{name}", recursive=True))
    return sorted(f"{name}/{x.path.split(f'{root}/{name}/', 1)[1]}" for x in inside
                  if x.type == fs.FileType.File and not x.base_name.startswith(("_", ".")))


def read_file(path: str, file: str, delimiter: str | None) -> pa.Table:
    """The records of a file below a folder."""
    store, root = open_folder(path)
    with store.open_input_stream(f"{root}/{file}", compression=None) as source:
        return file_records(source.read(), file, delimiter)


def copy_file(path: str, target: str, file: str) -> int:
    """Copy a file below a folder to the same place below another one; return its size."""
    (store, root), (to, copies) = open_folder(path), open_folder(target)
    to.create_dir(f"{copies}/{file}".rsplit("/", 1)[0], recursive=True)
    size = 0
    with store.open_input_stream(f"{root}/{file}", compression=None) as source, to.open_output_stream(f"{copies}/{file}", compression=None) as out:
        while part := source.read(1 << 20):
            size += out.write(part)
    return size


@dataclass(frozen=True)
class Rules:
    """Which entries of a folder count. Durations are rounded up to whole slides.

    ``remember_ms`` is how late a file may show up after its modification time,
    ``retain_ms`` how long the paths of a replaced version stay known, and
    ``accept`` any test of an entry's path below the folder.
    """

    slide_ms: int
    started_ms: int
    remember_ms: int = 60_000
    retain_ms: int = 0
    new_files_only: bool = True
    accept: Callable[[str], bool] = not_hidden

    @property
    def first_tick(self) -> int:
        return self.started_ms // self.slide_ms * self.slide_ms + self.slide_ms


@dataclass
class Served:
    """What a feed knows between ticks: the last tick, the version in force with its
    entries, for each known path when it was admitted and its version replaced, and
    where the version's files were copied to, with their sizes, if they were."""

    tick_ms: int
    version_ms: int
    entries: list[str] = field(default_factory=list)
    known: dict[str, list[int | None]] = field(default_factory=dict)
    records: str | None = None
    files: list[list] = field(default_factory=list)


def run_tick(rules: Rules, served: Served | None, tick_ms: int, listed: list[tuple[str, int]] | None) -> Served:
    """Judge a listing (names and modification times; None if it failed) at a tick.

    New entries replace the version in force; the first tick is a version even
    without any. Otherwise the version stays.
    """
    remember = round_up(rules.remember_ms, rules.slide_ms)
    retain = max(remember, round_up(rules.retain_ms, rules.slide_ms))
    known = {} if served is None else {path: times for path, times in served.known.items()
                                       if times[1] is None or tick_ms <= times[1] + retain - rules.slide_ms}
    oldest = max(tick_ms - remember, rules.started_ms if rules.new_files_only else 0)
    new = sorted(name for name, mtime in listed or [] if oldest < mtime <= tick_ms and name not in known and rules.accept(name))
    if not new and served is not None:
        return Served(tick_ms, served.version_ms, served.entries, known, served.records, served.files)
    replaced = {path: [at, tick_ms if until is None else until] for path, (at, until) in known.items()}
    return Served(tick_ms, tick_ms, new, replaced | {name: [tick_ms, None] for name in new})


class FeedState:
    """The decisions of a feed in a folder of its own: a file for each version, and the last tick."""

    def __init__(self, path: str):
        self.store, self.root = open_folder(path)
        self.store.create_dir(f"{self.root}/versions", recursive=True)

    def _write(self, name: str, value: dict) -> None:
        with self.store.open_output_stream(f"{self.root}/.{name.replace('/', '-')}") as out:
            out.write(json.dumps(value).encode())
        self.store.move(f"{self.root}/.{name.replace('/', '-')}", f"{self.root}/{name}")

    def _read(self, name: str) -> dict | None:
        if self.store.get_file_info(f"{self.root}/{name}").type == fs.FileType.NotFound:
            return None
        with self.store.open_input_stream(f"{self.root}/{name}") as source:
            return json.loads(source.read())

    def last(self) -> Served | None:
        at = self._read("last")
        return at and replace(self.version(at["version_ms"]), tick_ms=at["tick_ms"])

    def save(self, served: Served) -> None:
        """The version first: a tick counts once ``last`` names it, and is judged again if a crash comes between."""
        if served.tick_ms == served.version_ms:
            self._write(f"versions/{served.version_ms}", served.__dict__)
        self._write("last", {"tick_ms": served.tick_ms, "version_ms": served.version_ms})

    def versions(self) -> list[int]:
        return sorted(int(x.base_name) for x in self.store.get_file_info(fs.FileSelector(f"{self.root}/versions")))

    def version(self, version_ms: int) -> Served:
        return Served(**self._read(f"versions/{version_ms}"))

    def started(self, started_ms: int) -> int:
        """When the feed first started: ``started_ms`` the first time, the same ever after."""
        if self._read("started") is None:
            self._write("started", {"ms": started_ms})
        return self._read("started")["ms"]


@dataclass
class Delivered(InputPartition):
    """One file served at one tick."""

    tick_ms: int
    version_ms: int
    file: str


class FolderStream(DataSourceStreamReader):
    def __init__(self, options: dict[str, str], accept: Callable[[str], bool], clock: Callable[[], int]):
        self.path, self.delimiter, self.clock = options["path"].rstrip("/"), options.get("delimiter"), clock
        self.state = FeedState(options["state"].rstrip("/"))
        self.rules = Rules(int(options["slide_ms"]), self.state.started(int(options.get("started_ms", clock()))),
                           int(options.get("remember_ms", 60_000)), int(options.get("retain_ms", 0)),
                           options.get("new_files_only", "true").lower() == "true", accept)

    def initialOffset(self) -> dict:
        return {"tick_ms": self.rules.first_tick - self.rules.slide_ms}

    def latestOffset(self) -> dict:
        """Run the next tick if it is due."""
        served = self.state.last()
        tick = served.tick_ms + self.rules.slide_ms if served else self.rules.first_tick
        if tick <= self.clock():
            try:
                listed = list_folder(self.path)
            except OSError as error:
                log.warning("Could not list %s: %s", self.path, error)
                listed = None
            served = run_tick(self.rules, served, tick, listed)
            self.state.save(served)
        return {"tick_ms": served.tick_ms} if served else self.initialOffset()

    def partitions(self, start: dict, end: dict) -> list[Delivered]:
        versions, slide = self.state.versions(), self.rules.slide_ms
        found = []
        for tick in range(start["tick_ms"] + slide, end["tick_ms"] + 1, slide):
            version = max(x for x in versions if x <= tick)
            found += [Delivered(tick, version, file) for name in self.state.version(version).entries
                      for file in delivered_files(self.path, name)]
        return found

    def read(self, partition: Delivered) -> Iterator[pa.RecordBatch]:
        records = read_file(self.path, partition.file, self.delimiter)
        n = len(records)
        table = pa.table({"tick_ms": [partition.tick_ms] * n, "version_ms": [partition.version_ms] * n, "file": pa.array([partition.file] * n, pa.string()),
                          "record_no": records["record_no"], "value": records["value"]})
        yield from table.to_batches(max_chunksize=8192)


def now_ms() -> int:
    return int(time.time() * 1000)


def register(spark: SparkSession, name: str = FORMAT, accept: Callable[[str], bool] = not_hidden, clock: Callable[[], int] = now_ms) -> None:
    """Make the source known to a session as ``name``.

    ``accept`` takes an entry's path below the folder and may be any function;
    ``clock`` tells the time in ms. Options of the stream: ``path``, ``state`` (a
    folder of this feed alone), ``slide_ms``, and if needed ``started_ms``,
    ``remember_ms``, ``retain_ms``, ``new_files_only`` and ``delimiter``.
    """
    ship_package(spark)

    class DeliveryFolder(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SCHEMA

        def streamReader(self, schema) -> FolderStream:
            return FolderStream(dict(self.options), accept, clock)

    spark.dataSource.register(DeliveryFolder)
