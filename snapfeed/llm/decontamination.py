"""Find benchmark items in a corpus.

A document can only hold an item if it holds most of the item's five-word
shingles, which one join tells. Around these shingles, windows as long as the
item get a 64-bit SimHash. Fingerprints are cut into one block more than the
radius has bits, so any two within the radius agree in a block; a join on the
blocks finds all of them. What is close enough is confirmed by the weighted
similarity of the shingles. Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.shards import id_and_text
from snapfeed.session import ensure_checkpoint_dir

WIDTH = 5
# Shingle sets with a similarity of 0.8 differ in 10 of 64 bits on average,
# with a standard deviation of 3.
RADIUS = 20
_BITS = 64
_MOST_BROADCAST = 2_000_000  # item shingles, about 50 MB


def _word_hashes(text: Column) -> Column:
    """Hashes of the lower-case words of a text."""
    words = F.split(F.trim(F.regexp_replace(F.lower(text), r"[ \t-\r]+", " ")), " ")
    return F.transform(F.filter(words, lambda x: x != ""), lambda x: F.xxhash64(x))


def _once(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _shingles(words: Column) -> Column:
    """Hashes of every run of five words, in order; null if there are fewer."""
    def runs(w: Column) -> Column:
        return F.when(F.size(w) >= WIDTH, F.transform(F.sequence(F.lit(0), F.size(w) - WIDTH),
                                                      lambda i: F.xxhash64(*(w[i + k] for k in range(WIDTH)))))
    return _once(words, runs)


def _fingerprint(shingles: Column) -> Column:
    """SimHash: each bit is the majority of that bit over all shingles."""
    def bits(values: Column) -> Column:
        def bit(k: Column) -> Column:
            ones = F.aggregate(values, F.lit(0), lambda n, x: n + F.getbit(x, k))
            return F.when(2 * ones > F.size(values), F.lit("1")).otherwise("0")
        return F.array_join(F.transform(F.sequence(F.lit(0), F.lit(_BITS - 1)), bit), "")
    return _once(shingles, bits)


def _blocks(bits: Column, radius: int) -> Column:
    """The fingerprint's blocks, each with its number."""
    cuts = [round(k * _BITS / (radius + 1)) for k in range(radius + 2)]
    return F.array(*(F.concat(F.lit(f"{k}:"), F.substring(bits, a + 1, b - a)) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))))


def _similarity(x: Column, y: Column) -> Column:
    """Weighted Jaccard similarity; a shingle weighs as often as it occurs."""
    def count(values: Column, value: Column) -> Column:
        return F.size(F.filter(values, lambda v: v == value))
    both = F.aggregate(F.array_intersect(x, y), F.lit(0), lambda n, v: n + F.least(count(x, v), count(y, v)))
    return both / (F.size(x) + F.size(y) - both)


def find_items(docs: DataFrame, items: DataFrame, threshold: float = 0.8, id_col: str = "doc_id", text_col: str = "text",
               item_col: str = "item_id", item_text_col: str = "text", radius: int = RADIUS) -> DataFrame:
    """Documents that hold an item, with the most similar window of each item.

    Returns the document's id, the item's id, ``start`` (the window's first
    word, from 0), ``n_words`` and ``similarity``. Documents without an item
    give no row. Null texts and ids hold nothing, items with fewer than five
    words are not searched for. Rows that repeat an id are one document: the
    best window of any of them counts. Of equally similar windows the first wins.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    docs = id_and_text(docs, id_col, text_col).where("id IS NOT NULL AND text IS NOT NULL")
    items = (items.select(F.col(item_col).alias("item"), _word_hashes(F.col(item_text_col)).alias("words"))
             .where(F.col("item").isNotNull() & (F.size("words") >= WIDTH)).distinct()
             .select("item", F.size("words").alias("n"), _shingles(F.col("words")).alias("item_shingles")).checkpoint())
    parts = items.select("item", "n", F.posexplode("item_shingles").alias("item_place", "shingle"))
    # Benchmarks are small; one beyond the bound is joined by a shuffle.
    if parts.count() <= _MOST_BROADCAST:
        parts = F.broadcast(parts)

    # A window as similar as the threshold holds that part of the item's shingles.
    hits = (docs.select("id", F.posexplode(_shingles(_word_hashes(F.col("text")))).alias("place", "shingle"))
            .join(parts, "shingle")
            .groupBy("id", "item", "n").agg(F.countDistinct("item_place").alias("held"),
                                            F.collect_set(F.col("place") - F.col("item_place")).alias("starts"))
            .where(F.col("held") >= threshold * (F.col("n") - WIDTH + 1) - 1e-6)
            .select("id", "n", F.explode("starts").alias("start")).distinct().checkpoint())
    holders = hits.groupBy("id").agg(F.collect_set(F.struct("start", "n")).alias("windows"))
    windows = (docs.join(holders, "id").select("id", _shingles(_word_hashes(F.col("text"))).alias("all"), F.explode("windows").alias("w"))
               .select("id", F.greatest("w.start", F.lit(0)).alias("start"), F.col("w.n").alias("n"), "all")
               .select("id", "start", "n", F.slice("all", F.col("start") + 1, F.col("n") - WIDTH + 1).alias("shingles"))
               .where(F.size("shingles") > 0).withColumn("bits", _fingerprint(F.col("shingles"))).checkpoint())

    marked = items.withColumn("item_bits", _fingerprint(F.col("item_shingles")))
    apart = F.size(F.filter(F.sequence(F.lit(1), F.lit(_BITS)), lambda k: F.substr("bits", k, F.lit(1)) != F.substr("item_bits", k, F.lit(1))))
    near = (windows.select("id", "start", "n", "bits", F.explode(_blocks(F.col("bits"), radius)).alias("block"))
            .join(marked.select("item", "n", "item_bits", F.explode(_blocks(F.col("item_bits"), radius)).alias("block")), ["n", "block"])
            .select("id", "start", "n", "item", "bits", "item_bits").distinct().where(apart <= radius))
    best = F.max(F.struct("similarity", (-F.col("start")).alias("back"), "n")).alias("b")
    return (near.select("id", "start", "n", "item").join(windows.select("id", "start", "n", "shingles"), ["id", "start", "n"])
            .join(items.select("item", "item_shingles"), "item")
            .withColumn("similarity", _similarity(F.col("shingles"), F.col("item_shingles"))).where(F.col("similarity") >= threshold)
            .groupBy("id", "item").agg(best)
            .select(F.col("id").alias(id_col), F.col("item").alias(item_col), (-F.col("b.back")).alias("start"),
                    F.col("b.n").alias("n_words"), F.col("b.similarity").alias("similarity")))


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Items of ``benchmark`` held by any of the ``documents``."""
    return find_items(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
