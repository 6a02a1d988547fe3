"""Text quality on an ordered scale, by cumulative-link regression.

One set of weights for hashed text features gives a text its place on a line,
and ordered thresholds cut the line into grades. From that follow the
expected grade and the probability of at least a given grade, by which texts
are selected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.shards import id_and_text
from snapfeed.llm.words import mix, slices, words_of
from snapfeed.session import ship_package

FEATURES = 1 << 16


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value: distinct words, how words end, variety and length.

    The values of a text's words have a length of one together."""
    words = words_of(texts, lower=True)
    text, n = words.text, len(texts)
    word = np.unique(text * FEATURES + (words.hash % np.uint64(FEATURES - 256 - 64)).astype(np.int64))
    ends = np.unique(text * 256 + words.data[words.end - 1], return_counts=True) if len(text) else (np.empty(0, np.int64),) * 2
    total = np.maximum(words.counts, 1)
    distinct = np.bincount(word // FEATURES, minlength=n)
    variety = (16 * distinct / total).astype(np.int64).clip(0, 16)
    length = np.log2(total).astype(np.int64).clip(0, 40)
    every = np.arange(n)
    return (np.concatenate([word // FEATURES, ends[0] // 256, every, every]),
            np.concatenate([word % FEATURES, FEATURES - 256 + ends[0] % 256, FEATURES - 320 + variety, FEATURES - 300 + length]),
            np.concatenate([1 / np.sqrt(distinct[word // FEATURES]), ends[1] / total[ends[0] // 256], np.ones(n), np.ones(n)]))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(text: np.ndarray, feature: np.ndarray, value: np.ndarray, grade: np.ndarray, grades: int,
        rounds: int = 300, penalty: float = 1e-4) -> tuple[np.ndarray, np.ndarray]:
    """Weights and ordered thresholds that make the grades likeliest.

    P(grade <= k) is the logistic function of threshold k less the text's place.
    The gaps between thresholds are exponentials, which keeps their order.
    """
    n = len(grade)
    share = np.cumsum(np.bincount(grade, minlength=grades) + 1)[:-1] / (n + grades)
    start = np.log(share / (1 - share))
    theta = np.concatenate([np.zeros(FEATURES), start[:1], np.log(np.maximum(np.diff(start), 1e-3))])
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        weights, first, gaps = theta[:FEATURES], theta[FEATURES], np.exp(theta[FEATURES + 1:])
        cuts = np.r_[-np.inf, first + np.r_[0, np.cumsum(gaps)], np.inf]
        place = np.bincount(text, value * weights[feature], n)
        upper, lower = _sigmoid(cuts[grade + 1] - place), _sigmoid(cuts[grade] - place)
        chance = np.maximum(upper - lower, 1e-9)
        up, low = upper * (1 - upper) / chance, lower * (1 - lower) / chance
        cut = np.bincount(grade, -up, grades)[:-1] + np.bincount(grade, low, grades)[1:]
        later = np.cumsum(cut[::-1])[::-1]  # a gap moves all thresholds after it
        gradient = np.r_[np.bincount(feature, value * (up - low)[text], FEATURES), later[0], later[1:] * gaps] / n
        gradient[:FEATURES] += penalty * weights
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        theta = theta - 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return theta[:FEATURES], theta[FEATURES] + np.r_[0, np.cumsum(np.exp(theta[FEATURES + 1:]))]


def grade_texts(docs: DataFrame, ratings: DataFrame, at_least: int = 1, sample: int = 8_000,
                id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade") -> DataFrame:
    """Grade every whole text.

    ``ratings`` has whole grades from 0 for some ids. The model is fitted on at
    most ``sample`` rated texts, chosen by a hash of their id. Returns for each
    row its id, ``expected_grade``, ``tail`` (the probability of grade
    ``at_least`` or more) and ``selected`` (a tail of at least one half). Null
    and empty texts are graded by their length alone. Where no text is rated, the
    three values are null; ratings of a single grade raise an error. An empty
    table gives an empty result.
    """
    ship_package(docs.sparkSession)
    docs = id_and_text(docs, id_col, text_col)
    rated = (ratings.where(F.col(grade_col) >= 0).groupBy(F.col(id_col).cast("long").alias("id"))
             .agg(F.max(F.col(grade_col).cast("long")).alias("grade"))
             .where("id IS NOT NULL").orderBy(F.xxhash64("id"), "id").limit(sample))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                text, feature, value = _features(texts)
                order = np.argsort(text, kind="stable")
                ends = pa.array(np.searchsorted(text[order], np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_pydict({
                    "grade": batch.column("grade").slice(at, len(texts)),
                    "feature": pa.ListArray.from_arrays(ends, pa.array(feature[order], pa.int32())),
                    "value": pa.ListArray.from_arrays(ends, pa.array(value[order], pa.float32()))})

    # ``rated`` has at most ``sample`` rows of two numbers.
    known = (docs.join(F.broadcast(rated), "id").select("text", "grade")
             .mapInArrow(describe, "grade long, feature array<int>, value array<float>").toArrow())
    schema = "id long, expected_grade double, tail double, selected boolean"
    if not len(known):
        return docs.selectExpr("id", "double(NULL) AS expected_grade", "double(NULL) AS tail", "boolean(NULL) AS selected").withColumnRenamed("id", id_col)
    grade = known["grade"].to_numpy()
    if len(np.unique(grade)) < 2:
        raise ValueError("the ratings of the given texts need two grades at least")
    many = np.array([len(x) for x in known["feature"]])
    column = {x: np.concatenate([c.flatten().to_numpy() for c in known[x].chunks]) for x in ("feature", "value")}
    weights, cuts = fit(np.repeat(np.arange(len(grade)), many), column["feature"], column["value"], grade, int(grade.max()) + 1)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                text, feature, value = _features(texts)
                place = np.bincount(text, value * weights[feature], len(texts))
                above = _sigmoid(place[:, None] - cuts)  # probability of each grade from 1 on, or a higher one
                tail = above[:, at_least - 1]
                yield pa.RecordBatch.from_pydict({"id": batch.column("id").slice(at, len(texts)), "expected_grade": above.sum(axis=1),
                                                  "tail": tail, "selected": tail >= 0.5})

    return docs.mapInArrow(score, schema).withColumnRenamed("id", id_col)


def document_grades(spark: SparkSession, folder: str) -> DataFrame:
    """Grade all documents: 0 is poor text, 1 good but toxic, 2 good text."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    grade = F.when(F.col("quality") == 0, 0).when(F.col("toxic") == 1, 1).otherwise(2)
    return grade_texts(spark.read.parquet(f"{folder}/documents.parquet"), labels.select("doc_id", grade.alias("grade")))
