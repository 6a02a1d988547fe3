"""Shared entry point for jobs: one feed history per folder and state of its files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.plans.history import FeedHistory
from snapfeed.sources.tables import SCHEMAS, Tables

_HISTORIES: dict[str, tuple[tuple, FeedHistory]] = {}


def _state_of_inputs(spark: SparkSession, root: str) -> tuple:
    """The application, and each table's files with their sizes and times."""
    files = []
    for name in SCHEMAS:
        target = spark._jvm.org.apache.hadoop.fs.Path(f"{root.rstrip('/')}/{name}.parquet")
        store = target.getFileSystem(spark._jsc.hadoopConfiguration())
        if store.exists(target):
            files += [(x.getPath().toString(), x.getLen(), x.getModificationTime()) for x in store.listStatus(target)]
    return spark.sparkContext.applicationId, *sorted(files)


def history(spark: SparkSession, root: str) -> FeedHistory:
    """The feed history of the tables in ``root``.

    Jobs over the same folder share the judged entries and versions, which are
    checkpointed on first use, until a file of the tables changes.
    """
    state = _state_of_inputs(spark, root)
    known, found = _HISTORIES.get(root, (None, None))
    if known != state:
        found = FeedHistory(Tables(spark, root))
        _HISTORIES[root] = state, found
    return found


def distinct_count(col: str):
    return F.count_distinct(F.col(col))


def typed(df: DataFrame, columns: list[tuple[str, str]]) -> DataFrame:
    """Project to the declared output columns and types, in order."""
    return df.select(*[F.col(name).cast(dtype).alias(name) for name, dtype in columns])
