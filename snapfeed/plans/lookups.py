"""Jobs joining lookups (facts) to the snapshot version in force.

A lookup's tick is arithmetic (the first slide multiple not before its
event time, at least the feed's first tick); its version comes from an
equality join on (feed_id, tick) with the per-feed version grid. Matching
is an equality join on (feed_id, version_ms, key). The as-of join is thus
two equi-joins and never a range join, and a hot feed is spread over its
ticks. Aggregating jobs first collapse lookups per (feed, version, key,
...) with map-side partial aggregation, so a hot key becomes one row
before the join with the snapshot keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.functions.timegrid import tick_of_timestamp, ts_micros, utc_day_of_ts
from snapfeed.operators.timeline import version_at
from snapfeed.plans.common import history, typed


def resolve_lookups(h, lookups: DataFrame | None = None) -> DataFrame:
    """Distinct lookups with tick_ms and the version in force there.

    Resent lookups are rare, so looking for them before the shuffle would only slow the scan down.
    """
    lk = (lookups if lookups is not None else h.tables.lookups).repartition("lookup_id").dropDuplicates(["lookup_id"])
    lk = lk.join(h.settings.select("feed_id", "slide_ms", "first_tick_ms"), "feed_id")
    lk = lk.withColumn("tick_ms", F.greatest(F.col("first_tick_ms"), tick_of_timestamp("event_ts", "slide_ms")))
    return version_at(lk, h.gridv, "tick_ms", "version_ms")


def snapshot_keys(h) -> DataFrame:
    """Distinct (feed_id, version_ms, key) present in each version."""
    return h.keyed_records().select("feed_id", "version_ms", "key").distinct()


def enrich(h, lookups: DataFrame | None = None) -> DataFrame:
    """Each lookup with every matching record of its version (left join)."""
    lk = resolve_lookups(h, lookups)
    recs = h.keyed_records().select("feed_id", "version_ms", F.col("key").alias("lookup_key"),
                                    F.col("value").alias("record"))
    return lk.join(recs, ["feed_id", "version_ms", "lookup_key"], "left")


ENRICH_COLS = [("lookup_id", "bigint"), ("feed_id", "bigint"), ("tick_ms", "bigint"), ("version_ms", "bigint"),
               ("lookup_key", "string"), ("record", "string")]


def enrich_with_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every lookup paired with the matching records of the snapshot in
    force at its tick; no match (or no key) gives one row with null."""
    return typed(enrich(history(spark, root)), ENRICH_COLS)


def matched_groups(h, group_cols: list, aggs: list, lookups: DataFrame | None = None) -> DataFrame:
    """Pre-aggregate lookups per (feed, version, key, group) then flag
    whether the version holds the key. Returns the group columns, the
    aggregates and ``matched``."""
    lk = resolve_lookups(h, lookups)
    pre = lk.groupBy("feed_id", "version_ms", "lookup_key", *group_cols).agg(*aggs)
    keys = snapshot_keys(h).withColumnRenamed("key", "lookup_key").withColumn("matched", F.lit(True))
    return pre.join(keys, ["feed_id", "version_ms", "lookup_key"], "left").withColumn(
        "matched", F.coalesce("matched", F.lit(False)))


def _cents(amount: str = "amount"):
    return F.round(F.col(amount) * 100).cast("bigint")


def lookup_totals_by_version(spark: SparkSession, root: str) -> DataFrame:
    """Lookups and their amounts per feed and version in force, split by
    whether the snapshot had the key."""
    h = history(spark, root)
    g = matched_groups(h, [], [F.count(F.lit(1)).alias("n"), F.sum(_cents()).alias("c"),
                               F.sum("qty").alias("q")])
    out = g.groupBy("feed_id", "version_ms", "matched").agg(
        F.sum("n").alias("n_lookups"), F.coalesce(F.sum("c"), F.lit(0)).alias("value_cents"),
        F.coalesce(F.sum("q"), F.lit(0)).alias("qty_total"))
    return typed(out, [("feed_id", "bigint"), ("version_ms", "bigint"), ("matched", "boolean"),
                       ("n_lookups", "bigint"), ("value_cents", "bigint"), ("qty_total", "bigint")])


def value_lookups_at_list_price(spark: SparkSession, root: str) -> DataFrame:
    """Quantities valued at the list price in force at each lookup's tick,
    per feed, day and currency; lookups without a price count under 'none'.

    A record is a price if an amount with two decimals and a three-letter
    currency follow its key. Of several prices the latest file's counts.
    """
    h = history(spark, root)
    sep = F.when(F.col("payload_format") == "keyvalue", F.lit("\t")).otherwise(F.col("field_sep"))
    rest = F.expr("substring(value, length(key) + length(_sep) + 1)")
    prices = (h.keyed_records().withColumn("_sep", sep).where(F.length("field_sep") > 0).withColumn("_rest", rest)
              .withColumn("_price", F.split_part("_rest", F.col("field_sep"), F.lit(1)))
              .withColumn("currency", F.split_part("_rest", F.col("field_sep"), F.lit(2)))
              .where(F.col("_price").rlike(r"\A[0-9]+\.[0-9]{2}\z") & F.col("currency").rlike(r"\A[A-Z]{3}\z"))
              .join(h.admitted.select("entry_id", "mtime_ms"), "entry_id")
              .groupBy("feed_id", "version_ms", F.col("key").alias("lookup_key"))
              .agg(F.max_by(F.struct("currency", F.replace("_price", F.lit("."), F.lit("")).cast("decimal(38,0)").alias("cents")),
                            F.struct("mtime_ms", "entry_id", "file_path", "record_no")).alias("_best"))
              .select("feed_id", "version_ms", "lookup_key", "_best.*"))
    asked = resolve_lookups(h).groupBy("feed_id", "version_ms", "lookup_key", utc_day_of_ts("event_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.coalesce("qty", F.lit(0))).alias("qty"))
    out = asked.join(prices, ["feed_id", "version_ms", "lookup_key"], "left").groupBy(
        "feed_id", "day", F.coalesce("currency", F.lit("none")).alias("currency")).agg(
        F.sum("n").alias("n_lookups"), F.sum("qty").alias("qty_total"),
        F.sum(F.col("qty") * F.coalesce("cents", F.lit(0))).alias("value_cents"))
    return typed(out, [("feed_id", "bigint"), ("day", "date"), ("currency", "string"), ("n_lookups", "bigint"),
                       ("qty_total", "bigint"), ("value_cents", "bigint")])


def match_rate(g: DataFrame) -> DataFrame:
    out = g.groupBy("feed_id", "day").agg(
        F.sum("n").alias("n_lookups"),
        F.sum(F.when(F.col("lookup_key").isNull(), F.col("n")).otherwise(0)).alias("n_null_key"),
        F.sum(F.when(F.col("matched"), F.col("n")).otherwise(0)).alias("n_matched"),
    ).withColumn("match_rate", F.col("n_matched") / F.col("n_lookups"))
    return typed(out, [("feed_id", "bigint"), ("day", "date"), ("n_lookups", "bigint"), ("n_null_key", "bigint"),
                       ("n_matched", "bigint"), ("match_rate", "double")])


def enrichment_match_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per feed and UTC day of the event: lookups, null keys and lookups
    whose key was in the snapshot in force."""
    h = history(spark, root)
    lk_day = utc_day_of_ts("event_ts").alias("day")
    g = matched_groups(h, [lk_day], [F.count(F.lit(1)).alias("n")])
    return match_rate(g)


def unmatched_keys_topk(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Per feed, the lookup keys most often missing from the snapshot in
    force (top 20, ties by key in code-point order)."""
    h = history(spark, root)
    g = matched_groups(h, [], [F.count(F.lit(1)).alias("n")]).where(
        ~F.col("matched") & F.col("lookup_key").isNotNull())
    misses = g.groupBy("feed_id", "lookup_key").agg(F.sum("n").alias("n_misses"))
    w = Window.partitionBy("feed_id").orderBy(F.col("n_misses").desc(), F.col("lookup_key").asc())
    out = misses.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return typed(out, [("feed_id", "bigint"), ("rank", "int"), ("lookup_key", "string"), ("n_misses", "bigint")])


def lookup_snapshot_age(spark: SparkSession, root: str) -> DataFrame:
    """How old the snapshot in force was when lookups used it."""
    h = history(spark, root)
    lk = resolve_lookups(h).withColumn("age_ms", F.col("tick_ms") - F.col("version_ms")).withColumn(
        "day", utc_day_of_ts("event_ts"))
    out = lk.groupBy("feed_id", "day").agg(
        F.count(F.lit(1)).alias("n_lookups"), F.avg("age_ms").alias("avg_age_ms"),
        F.max("age_ms").alias("max_age_ms"))
    return typed(out, [("feed_id", "bigint"), ("day", "date"), ("n_lookups", "bigint"),
                       ("avg_age_ms", "double"), ("max_age_ms", "bigint")])


def expired_version_lookups(spark: SparkSession, root: str) -> DataFrame:
    """Lookups that arrived after the version they need was released; live
    enrichment reports them instead of treating them as empty."""
    h = history(spark, root)
    lk = resolve_lookups(h).join(h.chain.select("feed_id", "version_ms", "released_ms"), ["feed_id", "version_ms"])
    out = lk.where(F.col("released_ms").isNotNull() & (ts_micros("received_ts") > F.col("released_ms") * 1000))
    return typed(out, [("lookup_id", "bigint"), ("feed_id", "bigint"), ("version_ms", "bigint"),
                       ("released_ms", "bigint"), ("received_ts", "timestamp")])


def _key_counts(spark: SparkSession, root: str) -> DataFrame:
    lk = history(spark, root).tables.lookups.select("lookup_id", "feed_id", "lookup_key").dropDuplicates(
        ["lookup_id"])
    return lk.groupBy("feed_id", "lookup_key").agg(F.count(F.lit(1)).alias("n"))


def top_lookup_keys(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per feed, the ten most requested keys and their share of lookups."""
    kc = _key_counts(spark, root)
    total = kc.groupBy("feed_id").agg(F.sum("n").alias("total"))
    w = Window.partitionBy("feed_id").orderBy(F.col("n").desc(), F.col("lookup_key").asc())
    top = kc.where(F.col("lookup_key").isNotNull()).withColumn("rank", F.row_number().over(w)).where(
        F.col("rank") <= k)
    out = top.join(total, "feed_id").withColumn("share", F.col("n") / F.col("total")).withColumnRenamed(
        "n", "n_lookups")
    return typed(out, [("feed_id", "bigint"), ("rank", "int"), ("lookup_key", "string"), ("n_lookups", "bigint"),
                       ("share", "double")])


def approx_heavy_lookup_keys(spark: SparkSession, root: str, share: float = 0.01) -> DataFrame:
    """Keys holding at least 1% of a feed's lookups (null keys excluded).

    Counting per (feed, key) with map-side partial aggregation is cheap
    and exact, so the reported counts carry no estimation error.
    """
    kc = _key_counts(spark, root).where(F.col("lookup_key").isNotNull())
    total = kc.groupBy("feed_id").agg(F.sum("n").alias("total"))
    out = kc.join(total, "feed_id").where(F.col("n") >= F.lit(share) * F.col("total")).withColumnRenamed(
        "n", "est_count")
    return typed(out, [("feed_id", "bigint"), ("lookup_key", "string"), ("est_count", "bigint")])


def approx_visibility_lag_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Per feed, approximate 50/90/99th percentiles of visible_ms - mtime_ms
    (Greenwald-Khanna summaries, rank error well below 1%)."""
    e = history(spark, root).tables.entries.dropDuplicates(["entry_id"]).where(F.col("visible_ms").isNotNull())
    lag = (F.col("visible_ms") - F.col("mtime_ms")).cast("double")
    q = e.groupBy("feed_id").agg(
        F.count(F.lit(1)).alias("n_entries"),
        F.percentile_approx(lag, [0.5, 0.9, 0.99], 10000).alias("q"))
    out = q.select("feed_id", "n_entries", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                   F.col("q")[2].alias("p99"))
    return typed(out, [("feed_id", "bigint"), ("n_entries", "bigint"), ("p50", "double"), ("p90", "double"),
                       ("p99", "double")])


# Reference SQL (DuckDB dialect) for the lookup-key rankings, over the
# input tables registered as views under their own names.
TOP_LOOKUP_KEYS_SQL = """
WITH l AS (SELECT lookup_id, any_value(feed_id) AS feed_id, any_value(lookup_key) AS lookup_key
           FROM lookups GROUP BY lookup_id),
     k AS (SELECT feed_id, lookup_key, count(*) AS n FROM l GROUP BY feed_id, lookup_key),
     t AS (SELECT feed_id, count(*) AS total FROM l GROUP BY feed_id),
     r AS (SELECT feed_id, lookup_key, n,
                  row_number() OVER (PARTITION BY feed_id ORDER BY n DESC, lookup_key ASC) AS rank
           FROM k WHERE lookup_key IS NOT NULL)
SELECT r.feed_id, CAST(r.rank AS INTEGER) AS rank, r.lookup_key, r.n AS n_lookups,
       r.n / t.total AS share
FROM r JOIN t USING (feed_id) WHERE r.rank <= 10
"""

HEAVY_LOOKUP_KEYS_SQL = """
WITH l AS (SELECT lookup_id, any_value(feed_id) AS feed_id, any_value(lookup_key) AS lookup_key
           FROM lookups GROUP BY lookup_id),
     k AS (SELECT feed_id, lookup_key, count(*) AS n FROM l WHERE lookup_key IS NOT NULL
           GROUP BY feed_id, lookup_key),
     t AS (SELECT feed_id, sum(n) AS total FROM k GROUP BY feed_id)
SELECT k.feed_id, k.lookup_key, k.n AS est_count FROM k JOIN t USING (feed_id)
WHERE k.n >= 0.01 * t.total
"""
