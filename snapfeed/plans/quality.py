"""Checks of feed settings and listing rows before anything is admitted."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.operators.ticks import filter_compiles
from snapfeed.plans.common import history, typed
from snapfeed.sources.tables import read_table


def _reasons(checks: list[tuple[str, F.Column]]) -> F.Column:
    """Sorted array of the names of the checks that hold (nulls do not)."""
    arr = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks])
    return F.array_sort(F.filter(arr, lambda x: x.isNotNull()))


def rejected_feeds(feeds: DataFrame) -> DataFrame:
    """Feeds whose settings cannot drive the source, with the reasons.

    A pattern is checked by compiling it with the JVM's regular expression
    engine, the one that later matches names.
    """
    n_dir = F.count(F.lit(1)).over(Window.partitionBy("directory"))
    f = feeds.withColumn("_n_dir", n_dir)
    checks = [
        ("bad_slide", F.col("slide_ms") <= 0),
        ("bad_remember", F.col("min_remember_ms") <= 0),
        ("bad_retain", F.col("retain_ms") < 0),
        ("bad_format", ~F.coalesce(F.col("payload_format"), F.lit("")).isin("text", "keyvalue")),
        ("empty_sep", F.col("field_sep") == ""),
        ("empty_delimiter", F.col("record_delimiter") == ""),
        ("bad_filter", F.col("name_filter").isNotNull() & ~filter_compiles()),
        ("trailing_slash", F.col("directory").endswith("/")),
        ("duplicate_directory", F.col("_n_dir") > 1),
    ]
    return f.select("feed_id", _reasons(checks).alias("reasons")).where(F.size("reasons") > 0)


def validate_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Feeds rejected before any run, with every reason that applies."""
    feeds = read_table(spark, root, "feeds")
    return typed(rejected_feeds(feeds), [("feed_id", "bigint"), ("reasons", "array<string>")])


def manifest_violations(feeds: DataFrame, entries: DataFrame, contents: DataFrame) -> DataFrame:
    """Entries breaking the manifest's invariants, with sorted reasons."""
    e = entries.dropDuplicates(["entry_id"])
    files = contents.select(
        "entry_id", "file_path", F.octet_length("content").alias("n_bytes"))
    per_entry = files.groupBy("entry_id").agg(
        F.count(F.lit(1)).alias("n_files"), F.max("n_bytes").alias("n_bytes"))
    bad_inner = files.join(e.where(F.col("is_dir")).select("entry_id", "path"), "entry_id").where(
        ~F.col("file_path").startswith(F.concat(F.col("path"), F.lit("/")))).select("entry_id").distinct().withColumn(
        "_bad_inner", F.lit(True))
    x = (
        e.join(feeds.select("feed_id", "directory", F.lit(True).alias("_known")), "feed_id", "left")
        .join(per_entry, "entry_id", "left").join(bad_inner, "entry_id", "left")
    )
    checks = [
        ("unknown_feed", F.col("_known").isNull()),
        ("path_mismatch", F.col("_known") & (F.col("path") != F.concat(F.col("directory"), F.lit("/"), F.col("name")))),
        ("name_has_slash", F.col("name").contains("/")),
        ("negative_size", F.col("size") < 0),
        ("dir_with_size", F.col("is_dir") & (F.col("size") > 0)),
        ("no_content", F.col("n_files").isNull()),
        ("size_mismatch", ~F.col("is_dir") & ((F.col("n_files") > 1) | (F.col("n_bytes") != F.col("size")))),
        ("bad_inner_path", F.col("_bad_inner")),
    ]
    return x.select("entry_id", "feed_id", _reasons(checks).alias("reasons")).where(F.size("reasons") > 0)


def validate_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Listing rows checked against their feed and file bytes; failing
    entries are added to a quarantine table, each once for the same reasons.
    ``admissible_entries`` keeps them out of an admission."""
    h = history(spark, root)
    bad = typed(manifest_violations(h.tables.feeds, h.tables.entries, h.tables.contents),
                [("entry_id", "bigint"), ("feed_id", "bigint"), ("reasons", "array<string>")])
    bad = bad.checkpoint(eager=True)
    known = h.store.read_extra("manifest_quarantine", bad.schema)
    bad.join(known, ["entry_id", "reasons"], "left_anti").select(*bad.columns).write.mode("append").parquet(
        h.store.root + "/manifest_quarantine")
    return bad


def admissible_entries(entries: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Entries that passed validation: quarantined entry ids are removed."""
    return entries.join(quarantined.select("entry_id"), "entry_id", "left_anti")


# Reference SQL (DuckDB dialect) for the manifest checks.
VALIDATE_MANIFEST_SQL = """
WITH e AS (SELECT DISTINCT ON (entry_id) * FROM entries),
     fl AS (SELECT entry_id, file_path, octet_length(content) AS n_bytes FROM contents),
     pe AS (SELECT entry_id, count(*) AS n_files, max(n_bytes) AS n_bytes FROM fl GROUP BY entry_id),
     bi AS (SELECT DISTINCT fl.entry_id FROM fl JOIN e USING (entry_id)
            WHERE e.is_dir AND NOT starts_with(fl.file_path, e.path || '/')),
     x AS (SELECT e.entry_id, e.feed_id, list_sort(list_filter([
              CASE WHEN f.feed_id IS NULL THEN 'unknown_feed' END,
              CASE WHEN f.feed_id IS NOT NULL AND e.path <> f.directory || '/' || e.name THEN 'path_mismatch' END,
              CASE WHEN contains(e.name, '/') THEN 'name_has_slash' END,
              CASE WHEN e.size < 0 THEN 'negative_size' END,
              CASE WHEN e.is_dir AND e.size > 0 THEN 'dir_with_size' END,
              CASE WHEN pe.entry_id IS NULL THEN 'no_content' END,
              CASE WHEN NOT e.is_dir AND (pe.n_files > 1 OR pe.n_bytes <> e.size) THEN 'size_mismatch' END,
              CASE WHEN bi.entry_id IS NOT NULL THEN 'bad_inner_path' END], lambda r: r IS NOT NULL)) AS reasons
           FROM e LEFT JOIN feeds f USING (feed_id) LEFT JOIN pe USING (entry_id) LEFT JOIN bi USING (entry_id))
SELECT * FROM x WHERE len(reasons) > 0
"""
