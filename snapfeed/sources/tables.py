"""Input tables with declared schemas.

Every table is read with an explicit schema so that a listing with a
missing or retyped column fails at the scan instead of silently changing
the admission rules. Only the columns a job selects are read (Parquet
column pruning) and filters on them reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FEEDS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("directory", T.StringType()),
    T.StructField("payload_format", T.StringType()),
    T.StructField("field_sep", T.StringType()),
    T.StructField("record_delimiter", T.StringType()),
    T.StructField("slide_ms", T.LongType()),
    T.StructField("min_remember_ms", T.LongType()),
    T.StructField("new_files_only", T.BooleanType()),
    T.StructField("start_ms", T.LongType()),
    T.StructField("retain_ms", T.LongType()),
    T.StructField("name_filter", T.StringType()),
])

ENTRIES = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("is_dir", T.BooleanType()),
    T.StructField("size", T.LongType()),
    T.StructField("mtime_ms", T.LongType()),
    T.StructField("visible_ms", T.LongType()),
])

CONTENTS = T.StructType([
    T.StructField("entry_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("content", T.BinaryType()),
])

LISTING_ATTEMPTS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("tick_ms", T.LongType()),
    T.StructField("run_ms", T.LongType()),
    T.StructField("ok", T.BooleanType()),
])

LOOKUPS = T.StructType([
    T.StructField("lookup_id", T.LongType()),
    T.StructField("feed_id", T.LongType()),
    T.StructField("lookup_key", T.StringType()),
    T.StructField("event_ts", T.TimestampType()),
    T.StructField("received_ts", T.TimestampType()),
    T.StructField("qty", T.IntegerType()),
    T.StructField("amount", T.DoubleType()),
])

SCHEMAS = {
    "feeds": FEEDS,
    "entries": ENTRIES,
    "contents": CONTENTS,
    "listing_attempts": LISTING_ATTEMPTS,
    "lookups": LOOKUPS,
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema."""
    path = root.rstrip("/") + "/" + name + ".parquet"
    schema = SCHEMAS.get(name)
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


class Tables:
    """The five inputs of a feed history, read lazily from one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            if name not in self._cache:
                self._cache[name] = read_table(self.spark, self.root, name)
            return self._cache[name]
        raise AttributeError(name)

    def with_table(self, name: str, df: DataFrame) -> "Tables":
        """A copy of this set with one input replaced (e.g. a cut-off listing)."""
        other = Tables(self.spark, self.root)
        other._cache = dict(self._cache)
        other._cache[name] = df
        return other
