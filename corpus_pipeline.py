"""Prepare a text corpus for training, from raw documents to token ids.

Each stage takes (spark, documents, folder of the input tables) and works on
all that the stage before it kept. ``run`` writes every stage as Parquet
beside the checkpoints and reads it again, so that a failure costs one stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm import byte_pairs, decontamination, language_id, near_duplicates, surrogates
from snapfeed.session import work_dir


def _keep(docs: DataFrame, rows: DataFrame, how: str = "left_semi") -> DataFrame:
    """Rows of ``docs`` whose ``row_id`` is (or, with an anti join, is not) in ``rows``."""
    return docs.join(rows.select(F.col("row_id").alias("_chosen")), F.col("row_id") == F.col("_chosen"), how)


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Set ``lang`` to the predicted language, and number the rows in ``row_id``.

    Only null texts and texts without a letter go. Where no row has a language
    to learn from, ``lang`` is ``und``. The stages after this one tell rows apart
    by ``row_id``, so a ``doc_id`` may be null or repeated.
    """
    return language_id.set_languages(docs).withColumn("row_id", F.monotonically_increasing_id())


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group.

    Groups link texts that share four fifths of their five-word shingles. A null
    id counts as the largest; of equal ids the first row stays. Texts that share
    an id but are not alike all stay."""
    groups = near_duplicates.near_duplicates(docs, id_col="row_id", width=5).select("row_id", "component_id")
    order = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row_id")
    first = docs.select("doc_id", "row_id").join(groups, "row_id").groupBy("component_id").agg(F.min(order).alias("first"))
    return _keep(docs, first.select("first.row_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold an item of ``benchmark``."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    return _keep(docs, decontamination.find_items(docs, items, id_col="row_id"), "left_anti")


def replace_private_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Put surrogates in the place of personal data and secrets."""
    return surrogates.replace_in_place(docs, surrogates.session_key(spark)).withColumn("n_chars", F.length("text").cast("long"))


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each text, and whether they decode to the text again."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))
    decoded = byte_pairs.decode(byte_pairs.encode(docs, ranks, keep_text=True), ranks)
    same = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    return decoded.select("doc_id", "n_tokens", "ids", same.alias("round_trip"))


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_leaks),
    ("private_data", replace_private_data),
    ("tokens", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Take the ``documents`` table through all stages."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = f"{work_dir(spark, 'corpus')}/{uuid.uuid4().hex}"
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
