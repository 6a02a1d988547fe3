"""A store that keeps versions only as long as they are needed.

Versions added together share a folder for their records and one for their admitted
paths, so the number of files follows the amount of data. A list names each version's
folders. Adding or releasing versions writes a new list; a reader works from the list it
began with. When versions are released, what else their folders hold moves to new ones.
The old folders are deleted one clean-up after they left the list, so a reader has until
then to finish, and a crash at any point leaves a complete list and at most some folders
too many.

Only folders written by this object are deleted. Those of an earlier process
leave the list all the same, and can be removed with the storage's own tools.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

RECORDS = "entry_id long, file_path string, record_no long, value string, feed_id long, version_ms long"
PATHS = "path string, feed_id long, version_ms long"
_TABLES = {"records": RECORDS, "paths": PATHS}


class RetainedStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        target, self._files = self._path("lists")
        self._files.mkdirs(target)
        self._made: set[str] = set()
        self._leaving: list[str] = []

    def _path(self, name: str):
        target = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        return target, target.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def _names(self, name: str) -> list[str]:
        target = self._path(name)[0]
        return [x.getPath().getName() for x in self._files.listStatus(target)] if self._files.exists(target) else []

    def versions(self) -> dict[tuple[int, int], list[str]]:
        """The folders of every version held, by feed and version."""
        lists = sorted(x for x in self._names("lists") if not x.startswith("."))
        if not lists:
            return {}
        text = self.spark.read.text(f"{self.root}/lists/{lists[-1]}", wholetext=True).first()
        return {(feed, version): folders for feed, version, folders in json.loads(text.value)}

    def _publish(self, versions: dict[tuple[int, int], list[str]]) -> None:
        number = max((int(x) for x in self._names("lists") if x.isdigit()), default=0) + 1
        draft, final = self._path(f"lists/.{uuid.uuid4().hex}")[0], self._path(f"lists/{number:012d}")[0]
        out = self._files.create(draft)
        out.write(bytearray(json.dumps([[*key, folders] for key, folders in versions.items()]).encode()))
        out.close()
        self._files.rename(draft, final)

    def _write(self, table: str, rows: DataFrame) -> str:
        folder = f"{table}/{uuid.uuid4().hex}"
        rows.select(*(x.split()[0] for x in _TABLES[table].split(", "))).hint("rebalance").write.parquet(f"{self.root}/{folder}")
        self._made.add(folder)
        return folder

    def _rows(self, table: str, folders: list[str]) -> DataFrame:
        return self.spark.read.schema(_TABLES[table]).parquet(*(f"{self.root}/{x}" for x in folders))

    def _keys(self, versions) -> DataFrame:
        return self.spark.createDataFrame(list(versions), "feed_id long, version_ms long")

    def add(self, versions: list[tuple[int, int]], records: DataFrame, paths: DataFrame) -> None:
        """Store new versions with their records and admitted paths. Versions already held stay as they are."""
        held = self.versions()
        new = [x for x in versions if x not in held]
        if not new:
            return
        keys = self._keys(new)
        folders = [self._write(table, rows.join(keys, ["feed_id", "version_ms"], "left_semi"))
                   for table, rows in (("records", records), ("paths", paths))]
        self._publish(held | dict.fromkeys(new, folders))

    def clean_up(self, released: set[tuple[int, int]]) -> None:
        """Take released versions off the list and delete the folders that left it last time.

        What else their folders hold is written again, to new ones.
        """
        held = self.versions()
        gone = {folder for key in held.keys() & released for folder in held[key]}
        if gone:
            kept = {key: folders for key, folders in held.items() if key not in released}
            moved = [key for key, folders in kept.items() if gone.intersection(folders)]
            if moved:
                keys = self._keys(moved)
                new = [self._write(table, self._rows(table, old).join(keys, ["feed_id", "version_ms"], "left_semi"))
                       for table in _TABLES if (old := sorted(x for x in gone if x.startswith(table)))]
                kept |= dict.fromkeys(moved, new)
            self._publish(kept)
        for folder in self._leaving:
            self._files.delete(self._path(folder)[0], True)
        self._leaving = [x for x in gone if x in self._made]

    def read(self, table: str = "records") -> DataFrame:
        """The ``records`` or ``paths`` of all versions held."""
        folders = sorted({x for y in self.versions().values() for x in y if x.startswith(table)})
        return self._rows(table, folders) if folders else self.spark.createDataFrame([], _TABLES[table])

    def size(self) -> int:
        """Bytes that the store takes up."""
        return self._files.getContentSummary(self._path("")[0]).getLength()
