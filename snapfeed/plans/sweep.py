"""Replaying feeds under alternative tick intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.functions.timegrid import first_tick
from snapfeed.plans.common import history, typed
from snapfeed.plans.history import FeedHistory

CANDIDATE_SLIDES_MS = [60000, 300000, 900000, 3600000, 86400000]
SWEEP_END_MS = 1740960000000  # 2025-03-03 00:00 UTC, end of the listing history


def slide_sweep(spark: SparkSession, root: str, slides: list[int] | None = None,
                end_ms: int = SWEEP_END_MS) -> DataFrame:
    """Every feed replayed with each candidate slide on ideal listings (one
    successful run at every tick): versions, admissions, late drops and
    pending entries per feed and slide.

    All candidates run as one job: each (feed, slide) pair becomes its own
    synthetic feed, so admission, path memory and versions are computed
    for all of them together by the same operators.
    """
    slides = slides or CANDIDATE_SLIDES_MS
    variants = len(slides)  # synthetic id = id * variants + candidate index
    base = history(spark, root)
    listed = base.ticks.select("feed_id").distinct()
    feeds = base.tables.feeds.join(listed, "feed_id", "left_semi").withColumn(
            "cands", F.array(*[F.struct(F.lit(i).alias("cand"), F.lit(s).cast("bigint").alias("cand_slide"))
                               for i, s in enumerate(slides)])).withColumn("c", F.explode("cands")).drop("cands")
    feeds = (feeds.withColumn("orig_feed_id", F.col("feed_id"))
             .withColumn("feed_id", F.col("feed_id") * variants + F.col("c.cand"))
             .withColumn("slide_ms", F.col("c.cand_slide")).drop("c"))
    ticks = feeds.select(
        "feed_id", F.explode(F.sequence(first_tick("start_ms", "slide_ms"), F.lit(end_ms).cast("bigint"),
                                        F.col("slide_ms"))).alias("tick_ms")).select(
        "feed_id", "tick_ms", F.col("tick_ms").alias("run_ms"), F.lit(True).alias("ok"))
    # Every copy is an entry of its own, so repeated rows go before the copies are made.
    entries = base.tables.entries.dropDuplicates(["entry_id"]).join(
        feeds.select(F.col("orig_feed_id").alias("_f"), F.col("feed_id").alias("_sid")),
        F.col("feed_id") == F.col("_f")).withColumn(
        "entry_id", F.col("entry_id") * variants + F.pmod("_sid", F.lit(variants))).withColumn(
        "feed_id", F.col("_sid")).drop("_f", "_sid")
    tables = base.tables.with_table("entries", entries).with_table("feeds", feeds.drop("orig_feed_id"))
    h = FeedHistory(tables, ticks_override=ticks)
    nv = h.versions.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_versions"))
    st = h.judged.groupBy("feed_id").agg(
        F.count(F.when(F.col("status") == "accepted", 1)).alias("n_accepted"),
        F.count(F.when(F.col("status") == "late", 1)).alias("n_late"),
        F.count(F.when(F.col("status") == "pending", 1)).alias("n_pending"))
    out = (feeds.select("feed_id", "orig_feed_id", "slide_ms").join(nv, "feed_id", "left")
           .join(st, "feed_id", "left").fillna(0, ["n_versions", "n_accepted", "n_late", "n_pending"])
           .withColumn("feed_id", F.col("orig_feed_id")))
    return typed(out, [("feed_id", "bigint"), ("slide_ms", "bigint"), ("n_versions", "bigint"),
                       ("n_accepted", "bigint"), ("n_late", "bigint"), ("n_pending", "bigint")])
