"""Toxicity scores for texts whose offending words may be disguised.

Words written with look-alike digits and signs, stretched by repeated letters
or spaced out letter by letter are restored first: a lattice holds what each
character may stand for, and the Viterbi path under a character model of the
corpus gives the likeliest plain word. Then the restored words are scored.
A logistic regression gives every word and word beginning a weight, so that
the evidence of many rare words adds up.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.shards import id_and_text
from snapfeed.llm.words import slices, span_hashes, words_of
from snapfeed.session import ship_package

FEATURES = 1 << 20  # hashed words
FOLDS = 10  # parts of the labelled texts that are left out in turn
BEGINNINGS = (4, 6)  # bytes; forms of one word mostly begin alike
# What a character may stand for besides itself.
LOOKALIKES = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s", "!": "i", "+": "t"}
_LETTERS = "abcdefghijklmnopqrstuvwxyz"
_EDGE = np.zeros(256, bool)
_EDGE[list(b".,;:!?()[]{}\"'*%&#|-_/<>=~`")] = True
_SIGN = np.zeros(256, bool)
_SIGN[[ord(c) for c in LOOKALIKES]] = True
_SIGN[list(b".-_*")] = True  # letters may be spaced out by these
_ALPHA = np.zeros(256, bool)
_ALPHA[97:123] = True
_REMEMBERED = 40  # longer words are restored each time


def _class(char: str) -> int:
    return ord(char) - 96 if char in _LETTERS and char else 0


def restore(word: str, model: np.ndarray) -> str:
    """The likeliest plain spelling of ``word``, which may be several words.

    ``model`` holds log probabilities of a letter after two others (0 is a word
    edge). Each place of the lattice may keep its letter, read a look-alike,
    drop a spacing sign, or drop a repeated letter. Between letters spaced out
    by blanks a word may end.
    """
    # A path is its score and its letters, the last one first.
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    for char in word:
        options = char if char in _LETTERS else LOOKALIKES.get(char, "")
        following: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in paths.items():
            steps = [(score + model[a, b, _class(x)] - (x != char), (b, _class(x)), (x, text)) for x in options]
            if char == " ":
                steps = [(score, (a, b), text), (score + model[a, b, 0], (b, 0), (" ", text))]
            elif not options or (text and text[0] in options):
                steps.append((score - 0.5, (a, b), text))
            for value, state, spelled in steps:
                if state not in following or value > following[state][0]:
                    following[state] = (value, spelled)
        paths = following
    text = max(((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items()), key=lambda x: x[0])[1]
    letters = []
    while text:
        letters.append(text[0])
        text = text[1]
    return "".join(reversed(letters))


def _plain_words(texts: pa.Array):
    """Words without punctuation at their edges: bytes, start, end, text, and which look disguised."""
    words = words_of(texts, lower=True)
    data, start, end, text = words.data, words.start, words.end, words.text
    if not len(start):
        return data, start, end, text, np.zeros(0, bool), np.zeros(0, bool)
    n = len(data)
    solid = np.where(_EDGE[data], n, np.arange(n))
    start = np.minimum.accumulate(solid[::-1])[::-1][start]
    solid = np.where(_EDGE[data], -1, np.arange(n))
    end = np.maximum.accumulate(solid)[end - 1] + 1
    keep = start < end
    start, end, text = start[keep], end[keep], text[keep]
    upto = lambda mask: np.r_[0, np.cumsum(mask)]
    sign, alpha = upto(_SIGN[data]), upto(_ALPHA[data])
    twice = np.zeros(n, bool)
    twice[2:] = (data[2:] == data[1:-1]) & (data[1:-1] == data[:-2]) & _ALPHA[data[2:]]
    twice = upto(twice)
    letters = alpha[end] - alpha[start]
    signs = sign[end] - sign[start]
    plain = letters + signs == end - start
    odd = plain & (letters > 0) & ((signs > 0) & (letters >= 2) | (twice[end] - twice[np.minimum(start + 2, end)] > 0))
    return data, start, end, text, odd, (end - start == 1) & (plain | (letters == 1))


def _with_beginnings(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A row of hashes for whole words and one for each length of beginning."""
    return np.stack([span_hashes(data, start, end), *(span_hashes(data, start, np.minimum(end, start + k)) for k in BEGINNINGS)])


def _word_features(texts: pa.Array, model: np.ndarray | None, known: dict[bytes, bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, feature) pairs of a batch, with restored words if there is a model."""
    data, start, end, text, odd, single = _plain_words(texts)
    hashes = _with_beginnings(data, start, end)
    if model is not None and len(start):
        raw = data.tobytes()
        more, place = [], []

        def plain(word: bytes) -> bytes:
            if len(word) > _REMEMBERED:
                return restore(word.decode(), model).encode()
            if word not in known:
                if len(known) > 200_000:
                    known.clear()
                known[word] = restore(word.decode(), model).encode()
            return known[word]

        for i in np.flatnonzero(odd).tolist():
            more.append(plain(raw[start[i]:end[i]]))
            place.append(text[i])
        # Four or more single characters in a row of one text are words spaced out.
        run = np.where(single, text, -1)
        edge = np.flatnonzero(np.diff(run, prepend=-1, append=-1))
        for a, b in zip(edge[:-1].tolist(), edge[1:].tolist()):
            if b - a >= 4 and single[a]:
                found = plain(b" ".join(raw[x:x + 1] for x in start[a:b].tolist())).split()
                more += found
                place += [text[a]] * len(found)
        if more:
            length = np.array([len(x) for x in more])
            extra = _with_beginnings(np.frombuffer(b"".join(more), np.uint8), np.cumsum(length) - length, np.cumsum(length))
            hashes, text = np.concatenate([hashes, extra], axis=1), np.r_[text, np.array(place, text.dtype)]
    pairs = np.unique(text.astype(np.int64) * FEATURES + (hashes % np.uint64(FEATURES)).astype(np.int64))
    return pairs // FEATURES, pairs % FEATURES


def character_model(docs: DataFrame) -> np.ndarray:
    """Log probabilities of a letter after two others, from the words of ``text``."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27 ** 3, np.int64)
        for batch in batches:
            for _, texts in slices(batch.column("text")):
                words = words_of(texts, lower=True)
                code = np.where(_ALPHA[words.data], words.data.astype(np.int64) - 96, 0)
                code = np.r_[0, 0, code, 0]
                total += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27 ** 3)
        yield pa.RecordBatch.from_pydict({"gram": np.arange(27 ** 3), "n": total})

    rows = docs.select("text").mapInArrow(count, "gram long, n long").groupBy("gram").agg(F.sum("n")).collect()
    total = np.full(27 ** 3, 0.5)
    for gram, n in rows:
        total[gram] += n
    total = total.reshape(27, 27, 27)
    return np.log(total / total.sum(axis=2, keepdims=True))


def learn_weights(text: np.ndarray, feature: np.ndarray, label: np.ndarray, share: np.ndarray,
                  rounds: int = 100, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights of all features and the offset of a logistic regression.

    A feature's value is the signed square of its log odds in toxic texts over
    their standard error, so the penalty holds back words that say little. A text learns from the
    values that the other folds give, as its own label would make it look clearer
    than a new text. ``share`` tells which part of all texts with a label (0, 1)
    was sampled.
    """
    n = len(label)
    distinct, feature = np.unique(feature, return_inverse=True)

    def values(used: np.ndarray) -> np.ndarray:
        yes = np.bincount(feature, (used & (label == 1))[text], len(distinct)) + 0.5
        no = np.bincount(feature, (used & (label == 0))[text], len(distinct)) + 0.5
        odds = np.log(yes / ((used & (label == 1)).sum() + 1)) - np.log(no / ((used & (label == 0)).sum() + 1))
        z = odds / np.sqrt(1 / yes + 1 / no)
        return z * np.abs(z) / 9

    scale, value, fold = values(np.ones(n, bool)), np.zeros(len(feature)), np.arange(n) % FOLDS
    for k in range(FOLDS):
        mine = fold[text] == k
        value[mine] = values(fold != k)[feature[mine]]
    counts = 1 / share[label]
    counts /= counts.sum()
    toxic = counts @ label
    theta = np.r_[np.zeros(len(distinct)), np.log(toxic / (1 - toxic))]
    m, v = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, rounds + 1):
        place = np.bincount(text, value * theta[feature], n) + theta[-1]
        error = counts * (1 / (1 + np.exp(-np.clip(place, -30, 30))) - label)
        gradient = np.r_[np.bincount(feature, value * error[text], len(distinct)) + penalty * theta[:-1], error.sum()]
        m, v = 0.9 * m + 0.1 * gradient, 0.99 * v + 0.01 * gradient ** 2
        theta = theta - 0.05 * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    weights = np.zeros(FEATURES, np.float32)  # four megabytes, whatever the corpus
    weights[distinct] = scale * theta[:-1]
    return weights, float(theta[-1])


def score_toxicity(docs: DataFrame, labels: DataFrame, learned: Column, id_col: str = "doc_id",
                   text_col: str = "text", label_col: str = "toxic", sample: int = 8_000) -> DataFrame:
    """Score every whole text from 0 to 1; the higher, the likelier toxic.

    ``labels`` has a 0/1 label for some ids, of which only rows that ``learned``
    selects are used. The weights are learned from about ``sample`` of these at
    most, half of them toxic, chosen by a hash. Returns for each row its id,
    ``held_out``, ``score`` and ``predicted`` (1 from a score of 0.5). Null and
    empty texts have no evidence and get the score for none. Without labels of
    both kinds every score is the share of toxic labels, or 0.
    """
    spark = docs.sparkSession
    ship_package(spark)
    rows = id_and_text(docs, id_col, text_col, F.coalesce(learned, F.lit(False)).alias("learned"))
    marks = (labels.where(F.col(label_col).isin(0, 1)).groupBy(F.col(id_col).cast("long").alias("id"))
             .agg(F.max(F.col(label_col).cast("int")).alias("label")))
    texts = rows.where("learned AND text IS NOT NULL")
    model = character_model(texts)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                text, feature = _word_features(texts, model, known)
                ends = pa.array(np.searchsorted(text, np.arange(len(texts) + 1)), pa.int32())
                yield pa.RecordBatch.from_pydict({"label": batch.column("label").slice(at, len(texts)),
                                                  "feature": pa.ListArray.from_arrays(ends, pa.array(feature, pa.int32()))})

    # Only ids meet their labels here; texts are fetched for the sample alone.
    many = dict(texts.select("id").join(marks, "id").groupBy("label").count().collect())
    no, yes = many.get(0, 0), many.get(1, 0)
    weights, offset = np.zeros(FEATURES, np.float32), 30.0 if yes else -30.0
    if no and yes:
        share = np.minimum(1, sample / 2 / np.array([no, yes]))
        drawn = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < F.when(F.col("label") == 1, float(share[1] * 1e6)).otherwise(float(share[0] * 1e6))
        chosen = texts.select("id").join(marks.where(drawn), "id").distinct()  # about ``sample`` rows
        lessons = texts.join(F.broadcast(chosen), "id").select("text", "label")
        known = lessons.mapInArrow(describe, "label int, feature array<int>").toArrow()
        label = known["label"].to_numpy()
        size = np.concatenate([np.diff(x.offsets.to_numpy()) for x in known["feature"].chunks])
        feature = np.concatenate([x.flatten().to_numpy() for x in known["feature"].chunks])
        weights, offset = learn_weights(np.repeat(np.arange(len(label)), size), feature, label, share)
    shared = spark.sparkContext.broadcast(weights)

    def evidence(texts: pa.Array, known: dict) -> np.ndarray:
        text, feature = _word_features(texts, model, known)
        return np.bincount(text, shared.value[feature], len(texts))

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict = {}
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                score = 1 / (1 + np.exp(-np.clip(evidence(texts, known) + offset, -30, 30)))
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(at, len(texts)),
                    "held_out": pa.array([not x for x in batch.column("learned").slice(at, len(texts)).to_pylist()], pa.bool_()),
                    "score": score, "predicted": (score >= 0.5).astype(np.int32)})

    return rows.mapInArrow(scores, "id long, held_out boolean, score double, predicted int").withColumnRenamed("id", id_col)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from four fifths of the labels by id."""
    return score_toxicity(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"),
                          F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 != 0)
