"""Jobs that merge repeated runs into a persistent store, and reports of live runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.plans.common import history, typed
from snapfeed.plans.history import FeedHistory
from snapfeed.plans.lookups import match_rate
from snapfeed.session import work_dir
from snapfeed.store import SnapshotStore

UPSERT_CUTOFF_MS = 1739577600000  # 2025-02-15 00:00 UTC


def _fresh_store(spark: SparkSession, name: str) -> SnapshotStore:
    return SnapshotStore(spark, work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}"))


def snapshot_store_upsert(spark: SparkSession, root: str, cutoff_ms: int = UPSERT_CUTOFF_MS) -> DataFrame:
    """Replay into one store twice, first over the listings before a cutoff
    and then over all; the second run replaces recomputed versions, and
    running it again changes nothing."""
    h = history(spark, root)
    store = _fresh_store(spark, "upsert")
    early = FeedHistory(h.tables.with_table(
        "listing_attempts", h.tables.listing_attempts.where(F.col("run_ms") < F.lit(cutoff_ms))))
    early.commit_replay(store)
    h.commit_replay(store)
    h.commit_replay(store)
    return typed(store.snapshots(), [("feed_id", "bigint"), ("version_ms", "bigint"), ("entry_id", "bigint"),
                                     ("file_path", "string"), ("record_no", "bigint"), ("value", "string")])


def live_match_rate(answers: DataFrame) -> DataFrame:
    """Per feed and day, the share of a live run's lookups that found their key."""
    per_lookup = answers.groupBy("lookup_id", "feed_id", "day").agg(
        F.max("matched").alias("matched"), F.max(F.col("lookup_key").isNull()).alias("_null"))
    return match_rate(per_lookup.select("feed_id", "day", F.when(~F.col("_null"), "k").alias("lookup_key"), "matched", F.lit(1).alias("n")))
