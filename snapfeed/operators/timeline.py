"""Versions and the tick-to-version timeline.

A version is a feed's first tick or a tick that admitted at least one
entry. Every tick serves the greatest version at or before it, so idle
ticks and failed listings carry the last version forward without limit.
Windows here run over a feed's ticks or versions only, never over records
or lookups: their size is bounded by the listing history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapfeed.operators.ticks import spread


def version_chain(versions: DataFrame, settings: DataFrame) -> DataFrame:
    """Versions with their neighbours and release time.

    released_ms = next_version_ms + retain - slide: the tick after which
    the version and the paths it admitted are forgotten. The current
    version (no successor) is never released.
    """
    w = Window.partitionBy("feed_id").orderBy("version_ms")
    return (
        versions.select("feed_id", "version_ms").distinct()
        .withColumn("previous_version_ms", F.lag("version_ms").over(w))
        .withColumn("next_version_ms", F.lead("version_ms").over(w))
        .join(settings.select("feed_id", "slide_ms", "retain_eff_ms", "first_tick_ms"), "feed_id")
        .withColumn("released_ms", F.col("next_version_ms") + F.col("retain_eff_ms") - F.col("slide_ms"))
    )


def grid_versions(grid: DataFrame, versions: DataFrame) -> DataFrame:
    """Version in force at every grid tick of every feed."""
    upto = Window.partitionBy("feed_id").orderBy("grid_ms").rowsBetween(Window.unboundedPreceding, 0)
    v = versions.select("feed_id", F.col("version_ms").alias("grid_ms"), F.lit(True).alias("_is_version"))
    return (
        grid.join(v, ["feed_id", "grid_ms"], "left")
        .withColumn("version_ms", F.last(F.when(F.col("_is_version"), F.col("grid_ms")), ignorenulls=True).over(upto))
        .drop("_is_version")
    )


def version_timeline(gridv: DataFrame, chain: DataFrame) -> DataFrame:
    """One row per listed (feed_id, tick_ms) with the version in force."""
    return (
        gridv.where(F.col("listed"))
        .select("feed_id", F.col("grid_ms").alias("tick_ms"), "version_ms", "run_ms", "ok")
        .join(chain.select("feed_id", "version_ms", "next_version_ms"), ["feed_id", "version_ms"], "left")
        .withColumn("is_new", F.col("tick_ms") == F.col("version_ms"))
        .withColumn("age_ms", F.col("tick_ms") - F.col("version_ms"))
    )


def version_at(df: DataFrame, gridv: DataFrame, tick_col: str, out_col: str = "version_ms") -> DataFrame:
    """Add the version in force at ``tick_col`` (a grid tick), by equality.

    Ticks after the last listed tick get the last version: without a
    listing nothing can be admitted. ``df`` must carry feed_id.
    """
    last = gridv.groupBy("feed_id").agg(F.max("grid_ms").alias("_last_grid"))
    g = gridv.select(F.col("feed_id").alias("_v_feed"), F.col("grid_ms").alias("_v_at"),
                     F.col("version_ms").alias(out_col))
    return (
        df.join(last, "feed_id", "left")
        .withColumn("_v_key", F.least(F.col(tick_col), F.col("_last_grid")))
        .join(spread(g), (F.col("feed_id") == F.col("_v_feed")) & (F.col("_v_key") == F.col("_v_at")), "left")
        .drop("_v_feed", "_v_at", "_v_key", "_last_grid")
    )
