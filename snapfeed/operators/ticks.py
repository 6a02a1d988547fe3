"""Feed settings, counted listings and the per-feed tick index.

The listing history of a feed has at most one counted row per tick, and
ticks sit on the slide grid. Everything that maps a time to a tick
(entries to their judging tick, lookups to their version) is therefore an
equality join on ``(feed_id, grid tick)`` against a small dense index,
never a range join: a feed holding a third of all rows is spread over its
ticks instead of landing in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfeed.functions.timegrid import (
    admission_floor,
    ceil_to_grid,
    first_tick,
    floor_to_grid,
    remember_window,
    retain_window,
)


def filter_compiles() -> Column:
    """Whether ``name_filter`` is a pattern of the engine that matches names."""
    return F.expr("try_reflect('java.util.regex.Pattern', 'compile', name_filter)").isNotNull()


def feed_settings(feeds: DataFrame) -> DataFrame:
    """Feeds with derived settings: R, floor, retain and first tick.

    A feed without a tick interval, or with a broken name filter, can't run
    and is left out, so that it doesn't stop the others.
    """
    return (
        feeds
        .where((F.col("slide_ms") > 0) & (F.col("name_filter").isNull() | filter_compiles()))
        .withColumn("r_ms", remember_window())
        .withColumn("floor_ms", admission_floor())
        .withColumn("retain_eff_ms", retain_window("r_ms", "retain_ms", "slide_ms"))
        .withColumn("first_tick_ms", first_tick())
    )


def counted_ticks(listing_attempts: DataFrame) -> DataFrame:
    """One row per (feed_id, tick_ms): the attempt with the greatest run_ms.

    Repeated identical rows collapse; ``n_attempts`` counts distinct
    attempts and ``any_failed_before`` tells whether an earlier attempt of
    a retried tick failed. Partial aggregation happens map-side.
    """
    attempts = listing_attempts.select("feed_id", "tick_ms", "run_ms", "ok").dropDuplicates(
        ["feed_id", "tick_ms", "run_ms"])
    counted = attempts.groupBy("feed_id", "tick_ms").agg(
        F.max("run_ms").alias("run_ms"),
        F.max_by("ok", "run_ms").alias("ok"),
        F.count(F.lit(1)).alias("n_attempts"),
        F.min(F.col("run_ms")).alias("first_run_ms"),
        F.max(F.when(~F.col("ok"), F.col("run_ms"))).alias("last_failed_run_ms"),
    )
    return counted.withColumn(
        "any_failed_before",
        F.coalesce(F.col("last_failed_run_ms") < F.col("run_ms"), F.lit(False)),
    ).drop("last_failed_run_ms")


def run_lanes(ticks: DataFrame, checkpoint) -> list[DataFrame]:
    """Successful ticks, dealt into lanes whose run times never go back in tick order.

    A listing shows an entry from one run time until another. Within a lane those
    ticks are one range, so two lookups find it. Logs in order make a single lane; a
    tick that was run again late adds one for the ticks that ran before it.
    """
    before = Window.partitionBy("feed_id").orderBy("tick_ms").rowsBetween(Window.unboundedPreceding, -1)
    lanes, left = [], ticks.where(F.col("ok")).select("feed_id", "tick_ms", "run_ms")
    while not lanes or not left.isEmpty():
        marked = checkpoint(left.withColumn("latest_ms", F.max("run_ms").over(before)))
        behind = F.coalesce(F.col("run_ms") < F.col("latest_ms"), F.lit(False))
        lanes.append(marked.where(~behind).drop("latest_ms"))
        left = marked.where(behind).drop("latest_ms")
    return lanes


def spread(table: DataFrame) -> DataFrame:
    """A table with a row for each tick, to be joined where its rows are.

    Spark takes it for as small as the few feeds it was made of. It would collect it
    on the driver and copy it to every task.
    """
    return table.hint("merge")


def tick_grid(ticks: DataFrame, settings: DataFrame) -> DataFrame:
    """Dense grid of every slide multiple of every listed feed.

    Columns: feed_id, grid_ms, slide_ms, listed (a counted row exists),
    ok, run_ms, next_ok_ms (first successful listing tick >= grid_ms) and
    next_ok_run_ms. The grid spans from the feed's first tick (or first
    listed tick, if earlier) to its last listed tick; it grows with the
    listing history, not with the data.
    """
    bounds = ticks.groupBy("feed_id").agg(
        F.min("tick_ms").alias("min_tick_ms"), F.max("tick_ms").alias("max_tick_ms"))
    span = bounds.join(settings.select("feed_id", "slide_ms", "first_tick_ms"), "feed_id")
    grid = span.select(
        "feed_id", "slide_ms", "max_tick_ms",
        F.explode(F.sequence(F.least("first_tick_ms", "min_tick_ms"), F.col("max_tick_ms"),
                             F.col("slide_ms"))).alias("grid_ms"),
    )
    grid = grid.join(
        spread(ticks.select("feed_id", F.col("tick_ms").alias("grid_ms"), "run_ms", "ok")),
        ["feed_id", "grid_ms"], "left",
    ).withColumn("listed", F.col("ok").isNotNull())
    # "First successful tick at or after g" is a running value in
    # descending tick order; a running frame is evaluated incrementally,
    # whereas an UNBOUNDED FOLLOWING frame is re-evaluated for every row.
    following = Window.partitionBy("feed_id").orderBy(F.col("grid_ms").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    ok_tick = F.when(F.col("ok"), F.col("grid_ms"))
    ok_run = F.when(F.col("ok"), F.col("run_ms"))
    return grid.select(
        "feed_id", "grid_ms", "slide_ms", "max_tick_ms", "listed", "ok", "run_ms",
        F.last(ok_tick, ignorenulls=True).over(following).alias("next_ok_ms"),
        F.last(ok_run, ignorenulls=True).over(following).alias("next_ok_run_ms"),
    )


def next_ok_tick(df: DataFrame, grid: DataFrame, at_col: str, out_col: str,
                 run_col: str | None = None) -> DataFrame:
    """Add the first successful listing tick >= ``at_col`` (null if none).

    ``df`` must carry feed_id and slide_ms. ``at_col`` is rounded up to the
    grid and clamped to the grid start; beyond the last listed tick there
    is no listing, hence null.
    """
    g = grid.select(
        F.col("feed_id").alias("_g_feed"), F.col("grid_ms").alias("_g_at"),
        F.col("next_ok_ms").alias(out_col),
        *([F.col("next_ok_run_ms").alias(run_col)] if run_col else []),
    )
    start = grid.groupBy("feed_id").agg(F.min("grid_ms").alias("_g_start")).withColumnRenamed(
        "feed_id", "_s_feed")
    key = F.greatest(ceil_to_grid(at_col, "slide_ms"), F.col("_g_start"))
    out = (
        df.join(start, df["feed_id"] == start["_s_feed"], "left")
        .withColumn("_g_key", F.when(F.col(at_col).isNotNull(), key))
        .join(spread(g), (F.col("feed_id") == F.col("_g_feed")) & (F.col("_g_key") == F.col("_g_at")), "left")
        .drop("_g_feed", "_g_at", "_g_key", "_s_feed", "_g_start")
    )
    return out


def first_tick_run_at_least(df: DataFrame, okt: DataFrame, id_cols: list[str], value_col: str,
                            out_col: str) -> DataFrame:
    """Add the smallest successful tick whose run_ms >= ``value_col``.

    A bucketed successor join: run times are bucketed by the feed's slide.
    The answer is the smaller of (a) the best tick in the value's own
    bucket, found by an equality join on (feed_id, bucket) and a filter,
    and (b) the smallest tick of any later bucket, read from a dense
    per-feed suffix table. Both joins are on equality keys; the only
    per-row fan-out is the handful of ticks that ran in the same bucket.
    ``df`` must carry feed_id, slide_ms and the unique ``id_cols``.
    """
    runs = okt.select("feed_id", "tick_ms", "run_ms", "slide_ms").withColumn(
        "bucket_ms", floor_to_grid("run_ms", "slide_ms"))
    per_bucket = runs.groupBy("feed_id", "slide_ms", "bucket_ms").agg(F.min("tick_ms").alias("min_tick"))
    # Suffix minima as running frames in descending bucket order.
    desc = Window.partitionBy("feed_id").orderBy(F.col("bucket_ms").desc())
    w_prev = Window.partitionBy("feed_id").orderBy("bucket_ms")
    suffix = per_bucket.select(
        "feed_id", "slide_ms", "bucket_ms",
        F.min("min_tick").over(desc.rowsBetween(Window.unboundedPreceding, -1)).alias("later_min_tick"),
        F.min("min_tick").over(desc.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias(
            "from_min_tick"),
        F.lag("bucket_ms").over(w_prev).alias("prev_bucket_ms"),
    )
    # Dense table: for every bucket value d, the smallest tick in buckets > d.
    # Values between two non-empty buckets (prev, b) have answer from_min_tick(b).
    # For d equal to a non-empty bucket: later buckets only. For d in the
    # gap before a non-empty bucket b: b and everything after it.
    gap_start = F.coalesce(F.col("prev_bucket_ms") + F.col("slide_ms"),
                           F.col("bucket_ms") - F.col("slide_ms"))
    gap_end = F.col("bucket_ms") - F.col("slide_ms")
    gaps = suffix.where(gap_start <= gap_end).select(
        "feed_id",
        F.explode(F.sequence(gap_start, gap_end, F.col("slide_ms"))).alias("d_ms"),
        F.col("from_min_tick").alias("after_tick"),
    )
    exact = suffix.select("feed_id", F.col("bucket_ms").alias("d_ms"),
                          F.col("later_min_tick").alias("after_tick"))
    dense = gaps.unionByName(exact)
    lowest = per_bucket.groupBy("feed_id").agg(F.min("bucket_ms").alias("_low_bucket"))

    q = df.select(*id_cols, "feed_id", "slide_ms", value_col).where(F.col(value_col).isNotNull())
    q = q.withColumn("_qb", floor_to_grid(value_col, "slide_ms"))
    same = (
        q.join(spread(runs.select("feed_id", F.col("bucket_ms").alias("_qb"), "tick_ms", "run_ms")),
               ["feed_id", "_qb"])
        .where(F.col("run_ms") >= F.col(value_col))
        .groupBy(*id_cols).agg(F.min("tick_ms").alias("_same"))
    )
    later = (
        q.join(lowest, "feed_id", "left")
        .withColumn("_d", F.greatest("_qb", F.col("_low_bucket") - F.col("slide_ms")))
        .join(spread(dense.withColumnRenamed("d_ms", "_d")), ["feed_id", "_d"], "left")
        .select(*id_cols, F.col("after_tick").alias("_later"))
    )
    found = later.join(same, id_cols, "left").select(
        *id_cols, F.least("_same", "_later").alias(out_col))
    return df.join(found, id_cols, "left")
