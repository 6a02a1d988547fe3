"""Language identification by multinomial naive Bayes over character n-grams.

Runs of one to three characters are hashed into a fixed number of features,
which Spark counts for each language over all learned documents. The table of
log probabilities then goes to the tasks, which score whole batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.shards import id_and_text
from snapfeed.llm.words import slices
from snapfeed.session import ship_package

FEATURES = 1 << 15
UNKNOWN = "und"
_SPACE = 32


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Which code points are letters."""
    return np.array([chr(c).isalpha() for c in range(0x110000)])


def _features(texts: pa.Array) -> tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]:
    """For each n-gram length the features and their text; which texts have a letter.

    Characters other than letters count as one space each, and n-grams of
    spaces alone are left out. Two spaces keep neighbouring texts apart.
    """
    low = [("" if x is None else x).lower() + "  " for x in texts.to_pylist()]
    code = np.frombuffer("".join(low).encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[code]
    code = np.where(letter, code, _SPACE).astype(np.uint32)
    text = np.repeat(np.arange(len(low)), [len(x) for x in low])
    found, value, any_letter = [], np.zeros(len(code), np.uint32), np.zeros(len(code), bool)
    for size in (1, 2, 3):
        n = len(code) - size + 1
        if n <= 0:
            break
        with np.errstate(over="ignore"):
            value = (value[:n] + code[size - 1:]) * np.uint32(0x9E3779B1)
        any_letter = any_letter[:n] | letter[size - 1:]
        found.append((((value ^ (value >> np.uint32(15))) % np.uint32(FEATURES))[any_letter].astype(np.int32), text[:n][any_letter]))
    return found, np.bincount(text, letter, len(low)) > 0


def learn(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, their log priors and log probabilities (language, feature).

    ``docs`` holds ``text`` and ``lang``. What reaches the driver is one count
    for each language and feature, however many documents there are.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                names, number = np.unique(np.array(batch.column("lang").slice(at, len(texts)).to_pylist(), object).astype(str), return_inverse=True)
                found, some = _features(texts)
                for k, name in enumerate(names):
                    total = totals.setdefault(str(name), np.zeros(FEATURES + 1, np.int64))
                    total[FEATURES] += int((some & (number == k)).sum())
                    for feature, text in found:
                        total[:FEATURES] += np.bincount(feature[number[text] == k], minlength=FEATURES)
        for name, total in totals.items():
            at = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(at), pa.string()), "feature": at, "n": total[at]})

    rows = (docs.where("lang IS NOT NULL AND text IS NOT NULL").select("text", "lang")
            .mapInArrow(count, "lang string, feature long, n long")
            .groupBy("lang", "feature").agg(F.sum("n").alias("n")).toPandas())
    names = sorted(rows.lang.unique())
    counts = np.zeros((len(names), FEATURES + 1))
    counts[rows.lang.map({x: i for i, x in enumerate(names)}).to_numpy(int), rows.feature.to_numpy(int)] = rows.n
    grams = counts[:, :FEATURES] + 0.1
    return names, np.log(counts[:, FEATURES] + 1), np.log(grams / grams.sum(axis=1, keepdims=True))


def _judge(spark: SparkSession, lessons: DataFrame) -> Callable[[pa.Array], tuple[list[str], np.ndarray, np.ndarray]]:
    """A function that gives texts' languages, their probabilities, and which texts have a letter."""
    names, prior, table = learn(lessons)
    shared = spark.sparkContext.broadcast(table.astype(np.float32))  # languages x FEATURES values of four bytes

    def judge(texts: pa.Array) -> tuple[list[str], np.ndarray, np.ndarray]:
        table = shared.value
        found, letters = _features(texts)
        if not names:
            return [UNKNOWN] * len(texts), np.zeros(len(texts)), letters
        total = np.tile(prior, (len(texts), 1))
        for k in range(len(names)):
            for feature, text in found:
                total[:, k] += np.bincount(text, table[k][feature], len(texts))
        score = 1 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
        return [names[b] if s else UNKNOWN for b, s in zip(total.argmax(axis=1), letters)], np.where(letters, score, 0.0), letters

    return judge


def set_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """The same columns with the predicted language, learned from all rows.

    Rows whose text is null or has no letter are left out. Where no row has a
    language to learn from, all get ``und``.
    """
    ship_package(docs.sparkSession)
    judge = _judge(docs.sparkSession, docs.select(F.col(text_col).alias("text"), F.col(lang_col).cast("string").alias("lang")))
    docs = docs.withColumn(lang_col, F.col(lang_col).cast("string"))
    place = docs.columns.index(lang_col)

    def put(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column(text_col)):
                lang, _, letters = judge(texts)
                rows = batch.slice(at, len(texts)).set_column(place, lang_col, pa.array(lang, pa.string()))
                yield rows.filter(pa.array(letters))

    return docs.mapInArrow(put, docs.schema)


def identify_languages(docs: DataFrame, learned: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """Predict the language of every whole text.

    ``learned`` tells which rows may be learned from; of these, rows without a
    text or language teach nothing. Returns for each row its id, ``held_out``
    (not ``learned``), ``lang_pred`` and ``score``, the probability of that
    language. A null text, or one without a letter, gets ``und`` and score 0,
    and so does every text where nothing could be learned. Ties go to the
    language that sorts first.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = id_and_text(docs, id_col, text_col, F.col(lang_col).cast("string").alias("lang"),
                       F.coalesce(learned, F.lit(False)).alias("learned"))
    judge = _judge(spark, rows.where("learned"))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                lang, score, _ = judge(texts)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(at, len(texts)),
                    "held_out": pa.array([not x for x in batch.column("learned").slice(at, len(texts)).to_pylist()], pa.bool_()),
                    "lang_pred": pa.array(lang, pa.string()), "score": score})

    return (rows.select("id", "text", "learned")
            .mapInArrow(predict, "id long, held_out boolean, lang_pred string, score double").withColumnRenamed("id", id_col))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of all documents, learning from three quarters of them by id."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"),
                              F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 != 2)
