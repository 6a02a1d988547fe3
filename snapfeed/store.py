"""A persistent, versioned snapshot store on plain Parquet folders.

Layout under the store root:

- ``snapshots/commit_id=C/``: the records of all versions that a commit created
  or replaced. Files hold many versions, so their number follows the amount of
  data and not the number of versions.
- ``ledger/``: admitted entries per version, tagged with their commit.
- ``versions/``: one row per version and commit, with a fingerprint of
  its admitted entries and ``live`` (false when a later run dropped it).
- ``ticks/``: the tick-to-version table.
- ``commits/``: one row for each commit, written last: a commit without it (a crash
  mid-way) is ignored by every reader, so its leftovers are never served
  and a retry simply writes a new commit.

Every write appends new files; nothing is deleted. Readers take, per key,
the row of the latest committed commit, which gives upsert-by-version:
a rerun over the same inputs finds nothing changed and writes nothing,
and a rerun over longer inputs writes only new or changed ticks and
versions. One writer per store at a time.
"""

from __future__ import annotations

import hashlib
import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.operators.ticks import spread
from snapfeed.session import work_dir
from snapfeed.sources.reader import read_records

TICKS = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("tick_ms", T.LongType()),
    T.StructField("version_ms", T.LongType()), T.StructField("listing_ok", T.BooleanType()),
    T.StructField("run_ms", T.LongType()), T.StructField("commit_id", T.LongType()),
])
VERSIONS = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("version_ms", T.LongType()),
    T.StructField("entry_fp", T.StringType()), T.StructField("n_records", T.LongType()),
    T.StructField("live", T.BooleanType()), T.StructField("commit_id", T.LongType()),
])
LEDGER = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("version_ms", T.LongType()),
    T.StructField("entry_id", T.LongType()), T.StructField("path", T.StringType()),
    T.StructField("is_dir", T.BooleanType()), T.StructField("size", T.LongType()),
    T.StructField("mtime_ms", T.LongType()), T.StructField("commit_id", T.LongType()),
])
COMMITS = T.StructType([T.StructField("commit_id", T.LongType())])

RELEASED = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("version_ms", T.LongType()),
    T.StructField("released_ms", T.LongType()),
])
SNAPSHOT_ROWS = T.StructType([
    T.StructField("entry_id", T.LongType()), T.StructField("file_path", T.StringType()),
    T.StructField("record_no", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("feed_id", T.LongType()), T.StructField("version_ms", T.LongType()),
    T.StructField("commit_id", T.LongType()),
])


_CODE_FP: str | None = None


def code_fingerprint() -> str:
    """Hash of this package's source: derived tables are keyed by the code
    that derived them, so a changed reader or admission rule never reuses
    snapshots an earlier version wrote."""
    global _CODE_FP
    if _CODE_FP is None:
        import os
        pkg = os.path.dirname(os.path.abspath(__file__))
        h = hashlib.sha1()
        for base, _, files in sorted(os.walk(pkg)):
            for name in sorted(files):
                if name.endswith(".py"):
                    with open(os.path.join(base, name), "rb") as fh:
                        h.update(name.encode("utf-8"))
                        h.update(fh.read())
        _CODE_FP = h.hexdigest()[:12]
    return _CODE_FP


def store_for(spark: SparkSession, source_root: str, name: str = "store") -> "SnapshotStore":
    """The store that holds the snapshots built from ``source_root``."""
    key = hashlib.sha1((source_root + "|" + code_fingerprint()).encode("utf-8")).hexdigest()[:16]
    return SnapshotStore(spark, work_dir(spark, f"{name}-{key}"))


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths and raw reads -------------------------------------------------
    def _path(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _exists(self, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        path = jvm.org.apache.hadoop.fs.Path(self._path(table))
        fs = path.getFileSystem(jsc.hadoopConfiguration())
        return fs.exists(path)

    def _read(self, table: str, schema: T.StructType) -> DataFrame:
        if not self._exists(table):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(table))

    def read_extra(self, table: str, schema: T.StructType) -> DataFrame:
        """A table that a job keeps beside the snapshots; empty if not written yet."""
        return self._read(table, schema)

    def committed_ids(self) -> DataFrame:
        return self._read("commits", COMMITS).distinct()

    def _latest(self, df: DataFrame, keys: list[str]) -> DataFrame:
        """Per key, the row of the latest committed commit."""
        df = df.join(self.committed_ids(), "commit_id", "left_semi")
        w = Window.partitionBy(*keys).orderBy(F.col("commit_id").desc())
        return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")

    # -- committed views -----------------------------------------------------
    def ticks(self) -> DataFrame:
        """Committed tick-to-version table."""
        return self._latest(self._read("ticks", TICKS), ["feed_id", "tick_ms"])

    def versions(self, include_dropped: bool = False) -> DataFrame:
        v = self._latest(self._read("versions", VERSIONS), ["feed_id", "version_ms"])
        return v if include_dropped else v.where(F.col("live"))

    def ledger(self) -> DataFrame:
        """Admitted entries of live versions; rows of uncommitted commits are ignored."""
        live = self.versions().select("feed_id", "version_ms", "commit_id")
        return self._read("ledger", LEDGER).join(live, ["feed_id", "version_ms", "commit_id"], "left_semi")

    def snapshots(self) -> DataFrame:
        """Records of every live version, each version stored once."""
        live = self.versions().select("feed_id", "version_ms", "commit_id")
        rows = self._read("snapshots", SNAPSHOT_ROWS)
        return rows.join(live, ["feed_id", "version_ms", "commit_id"], "left_semi").select(
            "feed_id", "version_ms", "entry_id", "file_path", "record_no", "value")

    # -- retention -----------------------------------------------------------
    def released(self) -> DataFrame:
        return self._read("released", RELEASED).dropDuplicates(["feed_id", "version_ms"])

    def release(self, chain: DataFrame, now_ms_by_feed: DataFrame) -> int:
        """Record every version released by each feed's current tick.

        ``chain`` has feed_id, version_ms, released_ms; ``now_ms_by_feed``
        has feed_id, now_ms. A version is released once now_ms is past its
        released_ms; the current version (no released_ms) never is. Returns
        the number of newly released versions.
        """
        due = (chain.join(now_ms_by_feed, "feed_id")
               .where(F.col("released_ms").isNotNull() & (F.col("now_ms") > F.col("released_ms")))
               .select("feed_id", "version_ms", "released_ms")
               .join(self.released().select("feed_id", "version_ms"), ["feed_id", "version_ms"], "left_anti")
               .checkpoint(eager=True))
        n = due.count()
        if n:
            due.write.mode("append").parquet(self._path("released"))
        return n

    def retained_ledger(self) -> DataFrame:
        """Ledger without released versions: their paths are forgotten."""
        return self.ledger().join(self.released().select("feed_id", "version_ms"),
                                  ["feed_id", "version_ms"], "left_anti")

    def retained_snapshots(self) -> DataFrame:
        """Records still kept: released versions' records are dropped."""
        return self.snapshots().join(self.released().select("feed_id", "version_ms"),
                                     ["feed_id", "version_ms"], "left_anti")

    # -- writing -------------------------------------------------------------
    def _next_commit_id(self) -> int:
        """A fresh id, greater than every committed one and than the id of
        any attempt that crashed before (ids follow the wall clock)."""
        now = int(time.time() * 1000)
        row = self._read("commits", COMMITS).agg(F.max("commit_id")).first()
        return max(now, int(row[0] or 0) + 1)

    def commit(self, ticks: DataFrame, ledger: DataFrame, records: DataFrame | None, files: DataFrame | None = None,
               replace_missing: bool = True, crash_before_marker: bool = False) -> int:
        """Merge a run's results into the store; return the commit id or 0.

        ticks: feed_id, tick_ms, version_ms, listing_ok, run_ms.
        ledger: feed_id, version_ms, entry_id, path, is_dir, size, mtime_ms.
        records: feed_id, version_ms, entry_id, file_path, record_no, value.
        files, in place of records that are yet to be decoded: feed_id, version_ms,
        entry_id, file_path, content, record_delimiter.
        Versions are matched by (feed_id, version_ms) and compared by the
        fingerprint of their admitted entries and of their files or records, so
        that new reader settings or corrected bytes count too; only new or changed
        versions are decoded and written. With ``replace_missing``, versions of the run's feeds
        that the run no longer produces are marked dropped.
        A commit counts once its row in ``commits`` is written, last of all.
        ``crash_before_marker`` stops before that row, as a crash would.
        """
        cid = self._next_commit_id()
        run_versions = ticks.where(F.col("tick_ms") == F.col("version_ms")).select("feed_id", "version_ms")
        # Order-independent fingerprint of a version's entries, without
        # collecting them: their count and the xor of their hashes.
        fp = ledger.groupBy("feed_id", "version_ms").agg(
            F.concat_ws(":", F.count(F.lit(1)).cast("string"),
                        F.bit_xor(F.xxhash64("entry_id", "size", "mtime_ms")).cast("string")).alias("entry_fp"))
        compared = (files, ("content", "record_delimiter")) if files is not None else (records, ("record_no", "value"))
        held = compared[0].groupBy("feed_id", "version_ms").agg(
            F.bit_xor(F.xxhash64("entry_id", "file_path", *compared[1])).cast("string").alias("record_fp"))
        new_v = (run_versions.join(fp, ["feed_id", "version_ms"], "left")
                 .join(held, ["feed_id", "version_ms"], "left")
                 .select("feed_id", "version_ms", F.concat_ws(":", "entry_fp", "record_fp").alias("entry_fp"),
                         F.lit(True).alias("live")))
        old_v = self.versions(include_dropped=True).select(
            "feed_id", "version_ms", F.col("entry_fp").alias("old_fp"), F.col("live").alias("old_live"))
        changed_v = new_v.join(old_v, ["feed_id", "version_ms"], "left").where(
            F.col("old_fp").isNull() | (F.col("old_fp") != F.col("entry_fp")) | ~F.col("old_live")).select(
            *new_v.columns)
        if replace_missing:
            feeds = ticks.select("feed_id").distinct()
            gone = (old_v.where(F.col("old_live")).join(feeds, "feed_id", "left_semi")
                    .join(new_v.select("feed_id", "version_ms"), ["feed_id", "version_ms"], "left_anti")
                    .select("feed_id", "version_ms", F.col("old_fp").alias("entry_fp"), F.lit(False).alias("live")))
            changed_v = changed_v.unionByName(gone)
        changed_v = changed_v.withColumn("commit_id", F.lit(cid).cast("bigint")).checkpoint(eager=True)

        old_t = self.ticks().select("feed_id", "tick_ms", F.col("version_ms").alias("old_v"),
                                    F.col("listing_ok").alias("old_ok"), F.col("run_ms").alias("old_run"))
        changed_t = ticks.join(spread(old_t), ["feed_id", "tick_ms"], "left").where(
            F.col("old_v").isNull() | (F.col("old_v") != F.col("version_ms"))
            | (F.col("old_ok") != F.col("listing_ok")) | (F.col("old_run") != F.col("run_ms"))
        ).select("feed_id", "tick_ms", "version_ms", "listing_ok", "run_ms").withColumn(
            "commit_id", F.lit(cid).cast("bigint")).checkpoint(eager=True)
        changed_keys = changed_v.where(F.col("live")).select("feed_id", "version_ms")
        if changed_t.limit(1).count() == 0 and changed_v.limit(1).count() == 0:
            return 0
        changed = compared[0].join(changed_keys, ["feed_id", "version_ms"], "left_semi")
        ((read_records(changed) if files is not None else changed)
         .select(*(x for x in SNAPSHOT_ROWS.fieldNames() if x != "commit_id"))
         .write.parquet(self._path(f"snapshots/commit_id={cid}")))
        (ledger.join(changed_keys, ["feed_id", "version_ms"], "left_semi")
         .withColumn("commit_id", F.lit(cid).cast("bigint")).select(*LEDGER.fieldNames())
         .write.mode("append").parquet(self._path("ledger")))
        written = self._read("snapshots", SNAPSHOT_ROWS).where(F.col("commit_id") == cid).groupBy("feed_id", "version_ms").agg(
            F.count(F.lit(1)).alias("n_records"))
        (changed_v.join(written, ["feed_id", "version_ms"], "left").fillna(0, ["n_records"])
         .select(*VERSIONS.fieldNames()).write.mode("append").parquet(self._path("versions")))
        changed_t.select(*TICKS.fieldNames()).write.mode("append").parquet(self._path("ticks"))
        if crash_before_marker:
            return 0
        self.spark.createDataFrame([(cid,)], COMMITS).write.mode("append").parquet(self._path("commits"))
        return cid
