"""How long streamed lookups wait for the tick that answers them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapfeed.batches import BatchTable
from snapfeed.functions.timegrid import tick_of_timestamp, ts_micros, utc_day_of_ts

PARTS = ("feed_id long, day date, n_lookups long, n_waited long, n_uncommitted long, n_timed long, wait_us decimal(38,0), max_wait_us long")


def lookup_wait_times(lookups: DataFrame, settings: DataFrame, ticks: DataFrame, folder: str) -> DataFrame:
    """Read a stream of lookups to its end and return the waits per feed and UTC day of the event.

    A lookup waits from its arrival until the counted listing of its tick ran; one
    that came later didn't wait. ``ticks`` are the counted ones. Each micro-batch adds
    its sums to the days of its lookups, so late lookups update their day, and a
    restart over the same ``folder`` goes on after the last batch. Resent lookups
    count once: the stream's state holds the ids seen.
    """
    spark = lookups.sparkSession
    parts = BatchTable(spark, f"{folder}/parts", PARTS)
    known = settings.select("feed_id", "slide_ms", "first_tick_ms")
    runs = ticks.select("feed_id", "tick_ms", "run_ms")
    wait = F.greatest(F.col("run_ms") * 1000 - ts_micros("received_ts"), F.lit(0))

    def add(batch: DataFrame, batch_id: int) -> None:
        timed = (batch.join(known, "feed_id", "left")
                 .withColumn("tick_ms", F.greatest("first_tick_ms", tick_of_timestamp("event_ts", "slide_ms")))
                 .join(runs, ["feed_id", "tick_ms"], "left").withColumn("wait", wait))
        timed = timed.withColumn("wait", F.when(F.col("run_ms").isNotNull(), F.col("wait")))
        parts.write(batch_id, timed.groupBy("feed_id", utc_day_of_ts("event_ts").alias("day")).agg(
            F.count("*").alias("n_lookups"), F.count(F.when(F.col("wait") > 0, 1)).alias("n_waited"),
            F.count(F.when(F.col("wait").isNull(), 1)).alias("n_uncommitted"), F.count("wait").alias("n_timed"),
            F.sum("wait").cast("decimal(38,0)").alias("wait_us"), F.max("wait").alias("max_wait_us")))

    (lookups.select("lookup_id", "feed_id", "event_ts", "received_ts").dropDuplicates(["lookup_id"]).writeStream.foreachBatch(add)
     .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start().awaitTermination())
    total = parts.read().groupBy("feed_id", "day").agg(
        *(F.sum(x).alias(x) for x in ("n_lookups", "n_waited", "n_uncommitted", "n_timed", "wait_us")), F.max("max_wait_us").alias("max_wait_us"))
    return total.select("feed_id", "day", "n_lookups", "n_waited", "n_uncommitted",
                        F.try_divide(F.col("wait_us").cast("double"), F.col("n_timed") * 1000).alias("avg_wait_ms"),
                        (F.col("max_wait_us") / 1000).alias("max_wait_ms"))
