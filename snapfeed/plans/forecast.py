"""Forecasts from a feed's history: next delivery and late-drop risk."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.functions.timegrid import DAY_MS, ceil_to_grid, utc_day_of_ms
from snapfeed.plans.common import history, typed

FORECAST_CUTOFF_MS = 1740182400000  # 2025-02-22 00:00 UTC


def delivery_time_forecast(spark: SparkSession, root: str, cutoff_ms: int = FORECAST_CUTOFF_MS,
                           recent: int = 8) -> DataFrame:
    """Forecast each feed's first version after a cutoff from its rhythm.

    Uses only versions that admitted entries and are not after the
    cutoff. The typical gap is the median of the ``recent`` last
    gaps, which follows a feed whose rhythm changes; the forecast steps
    from the last version by whole gaps until it passes the cutoff.
    """
    h = history(spark, root)
    adm = h.admitted.select("feed_id", "version_ms").distinct().where(F.col("version_ms") <= F.lit(cutoff_ms))
    w = Window.partitionBy("feed_id").orderBy("version_ms")
    gaps = adm.withColumn("gap", F.col("version_ms") - F.lag("version_ms").over(w)).withColumn(
        "_i", F.row_number().over(Window.partitionBy("feed_id").orderBy(F.col("version_ms").desc())))
    per = gaps.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_versions"), F.max("version_ms").alias("last_ms"),
        F.percentile(F.when((F.col("_i") <= recent) & F.col("gap").isNotNull(), F.col("gap")), 0.5).alias("gap_ms"))
    per = per.where((F.col("n_versions") >= 3) & (F.col("gap_ms") > 0))
    steps = F.greatest(F.lit(1), F.ceil((F.lit(cutoff_ms) - F.col("last_ms")) / F.col("gap_ms")))
    out = per.withColumn("predicted_next_ms", F.greatest(
        F.lit(cutoff_ms), (F.col("last_ms") + steps * F.col("gap_ms")).cast("bigint")))
    return typed(out, [("feed_id", "bigint"), ("predicted_next_ms", "bigint")])


def late_arrival_risk(spark: SparkSession, root: str) -> DataFrame:
    """Score each entry's risk of being dropped as late, as soon as it is
    listed and before its judging tick.

    The margin is how long after its first possible judging tick the entry
    would still be inside the remember window: mtime + R minus the first
    tick at or after both its mtime and its visibility. A margin of zero
    or less is certain loss. Otherwise the risk is the chance that the
    listing delay (judging tick minus visibility) exceeds the margin,
    under a normal fit of the delays the feed saw on earlier days only;
    the fit uses per-day sums, so it never pairs entries with each other.
    """
    h = history(spark, root)
    j = h.judged.where(F.col("seen_from_ms").isNotNull())
    j = j.withColumn("first_chance_ms", ceil_to_grid(F.greatest("mtime_ms", "vis_ms"), "slide_ms")).withColumn(
        "margin_ms", F.col("mtime_ms") + F.col("r_ms") - F.col("first_chance_ms")).withColumn(
        "day", utc_day_of_ms("vis_ms"))
    judged = j.where(F.col("tick_ms").isNotNull() & F.col("status").isin("accepted", "late")).withColumn(
        "delay", (F.col("tick_ms") - F.col("vis_ms")).cast("double")).withColumn(
        "day", utc_day_of_ms("tick_ms"))  # a delay is known once it has ended
    daily = judged.groupBy("feed_id", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum("delay").alias("s"), F.sum(F.col("delay") * F.col("delay")).alias("ss"))
    before = Window.partitionBy("feed_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    hist = daily.select("feed_id", "day", F.sum("n").over(before).alias("hn"), F.sum("s").over(before).alias("hs"),
                        F.sum("ss").over(before).alias("hss"))
    # Entries on days without judged entries use the history up to the
    # latest earlier day that had some.
    days = j.select("feed_id", "day").distinct().unionByName(hist.select("feed_id", "day")).distinct()
    upto = Window.partitionBy("feed_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    stats = days.join(hist, ["feed_id", "day"], "left").select(
        "feed_id", "day",
        F.last("hn", ignorenulls=True).over(upto).alias("hn"),
        F.last("hs", ignorenulls=True).over(upto).alias("hs"),
        F.last("hss", ignorenulls=True).over(upto).alias("hss"))
    mean = F.col("hs") / F.col("hn")
    sd = F.sqrt(F.greatest(F.col("hss") / F.col("hn") - mean * mean, F.lit(0.0))) + F.lit(1000.0)
    z = (F.col("margin_ms") - mean) / sd
    normal_tail = F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(1.702) * z))
    prior = F.when(F.col("margin_ms") > F.col("slide_ms"), F.lit(0.05)).otherwise(F.lit(0.5))
    out = j.join(stats, ["feed_id", "day"], "left").withColumn(
        "risk", F.when(F.col("margin_ms") <= 0, F.lit(1.0))
        .when(F.coalesce(F.col("hn"), F.lit(0)) < 3, prior).otherwise(normal_tail)).withColumn(
        "predicted_late", F.col("risk") >= 0.5).withColumn("listed_ms", F.col("seen_from_ms"))
    return typed(out, [("entry_id", "bigint"), ("feed_id", "bigint"), ("listed_ms", "bigint"),
                       ("margin_ms", "bigint"), ("risk", "double"), ("predicted_late", "boolean"),
                       ("status", "string")])
