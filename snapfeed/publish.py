"""Publishing each feed's current snapshot to an output folder.

A publication run writes the records of every feed's current version to a
fresh folder ``runs/<run id>/feed_id=<feed>/`` and only then appends one
pointer row per feed to ``current/``. Readers follow the latest pointer of
a feed, so switching publications is a single append: a reader sees either
the old or the new version, never a mix. A feed whose current version is
empty gets a pointer with no data folder (an empty publication). Earlier
runs stay in place; nothing is deleted.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

POINTER = T.StructType([
    T.StructField("feed_id", T.LongType()), T.StructField("version_ms", T.LongType()),
    T.StructField("last_tick_ms", T.LongType()), T.StructField("location", T.StringType()),
    T.StructField("n_records", T.LongType()), T.StructField("published_ms", T.LongType()),
])


def publish(spark: SparkSession, rows: DataFrame, current: DataFrame, out_dir: str) -> str:
    """Write ``rows`` (records with feed_id) per feed and switch pointers.

    ``current`` holds one row per feed to publish: feed_id, version_ms,
    last_tick_ms. Returns the run folder.
    """
    run = f"{out_dir.rstrip('/')}/runs/{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
    data = rows.drop("last_tick_ms").repartition("feed_id")
    data.write.mode("errorifexists").partitionBy("feed_id").parquet(run)
    counts = rows.groupBy("feed_id").agg(F.count(F.lit(1)).alias("n_records"))
    pointers = (
        current.join(counts, "feed_id", "left").fillna(0, ["n_records"])
        .withColumn("location", F.when(F.col("n_records") > 0,
                                       F.concat(F.lit(run + "/feed_id="), F.col("feed_id").cast("string"))))
        .withColumn("published_ms", F.lit(int(time.time() * 1000)).cast("bigint"))
        .select(*POINTER.fieldNames())
    )
    pointers.coalesce(1).write.mode("append").parquet(f"{out_dir.rstrip('/')}/current")
    return run


def current_pointers(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest publication of every feed."""
    p = spark.read.schema(POINTER).parquet(f"{out_dir.rstrip('/')}/current")
    w = Window.partitionBy("feed_id").orderBy(F.col("published_ms").desc())
    return p.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")
