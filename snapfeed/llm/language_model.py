"""Score texts with a bigram model by deleted interpolation.

The probability of a word mixes its maximum-likelihood estimate after the
word before with an estimate that ignores the word before. How much each
counts depends on how often the context was seen: contexts fall into buckets
by frequency, and expectation-maximisation learns each bucket's weight from
held-out counts, that is, from training documents whose own counts were
deleted. Counts cover all training documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.shards import (ask, finish, from_bytes, id_and_text, pack, part_count, sum_answers, sum_questions,
                                 sums)
from snapfeed.llm.words import mix, slices, words_of
from snapfeed.session import ensure_checkpoint_dir, ship_package

END = np.uint64(0x5BF03635F0935AD1)  # stands for the end of a text, and for what precedes its first word
ADDED = 0.1  # added to every word's count in the estimate that ignores context
_STEP = 16  # bins for each doubling of the ratio of the two estimates
_NEW = -(1 << 30)  # the bin of pairs that were not seen


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's words and an end: token, token before, text number."""
    words = words_of(texts, lower=True)
    token = np.insert(words.hash, words.first[1:], END)
    text = np.repeat(np.arange(len(texts)), words.counts + 1)
    before = np.r_[END, token[:-1]]
    return token, before, text


def _pairs(before: np.ndarray, token: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return mix(mix(before) + token)


def _shard_tokens(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    parts = []
    for start, texts in slices(rows["text"].combine_chunks()):
        token, before, text = _tokens(texts)
        parts.append((token, before, text + start))
    return tuple(np.concatenate(x) for x in zip(*parts))


def bucket_of(count: np.ndarray) -> np.ndarray:
    """The frequency bucket of a context seen ``count`` times."""
    return np.where(count > 0, 1 + np.log2(np.maximum(count, 1)).astype(np.int64), 0)


def learn_weights(ratios: list[tuple[int, float, int]], rounds: int = 50) -> np.ndarray:
    """The weight of the context's estimate for each frequency bucket.

    ``ratios`` has (bucket, ratio of the context's estimate to the other one,
    held-out tokens). In each round a token counts
    for the context's estimate by its share of the token's probability.
    """
    weights = np.full(64, 0.5)
    table = np.array(ratios, float).reshape(-1, 3)
    bucket, ratio, count = table[:, 0].astype(int), table[:, 1], table[:, 2]
    total = np.bincount(bucket, count, 64)
    for _ in range(rounds):
        share = weights[bucket] * ratio / (weights[bucket] * ratio + 1 - weights[bucket])
        weights = np.where(total > 0, np.bincount(bucket, count * share, 64) / np.maximum(total, 1), weights)
        weights = np.clip(weights, 1e-6, 1 - 1e-6)
    weights[0] = 0.0
    # Buckets that no held-out token reached take the weight of the next lower one.
    for b in range(2, 64):
        if total[b] == 0:
            weights[b] = weights[b - 1]
    return weights


def score_texts(docs: DataFrame, learn: Column, tune: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Log10 probability of every whole text.

    ``learn`` and ``tune`` are conditions on the rows: which documents are
    counted, and which of these also serve as held-out counts for the weights.
    Returns for each row its id, ``held_out`` (not learned from), ``n_tokens``
    (words and one end), ``n_known`` (seen in training), ``train_tokens``,
    ``base_score`` (smoothed word frequencies alone) and ``score``. Null and
    empty texts have their end as only token. A row without an id is scored,
    but never learned from; repeated rows count and are returned each.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    shards = part_count(docs)
    buckets = shards // 2  # tuned texts double the shards, so there are half as many buckets
    docs = id_and_text(docs, id_col, text_col, F.coalesce(learn, F.lit(False)).alias("learned"),
                       F.coalesce(learn & tune, F.lit(False)).alias("tuned"))
    packed = pack(docs, shards, apart="tuned")

    def grams(rows: pa.Table):
        """Tokens, and the sorted distinct keys of words and pairs with each token's place."""
        token, before, text = _shard_tokens(rows)
        # Keys keep 52 bits of the hash. A word's key is even and a pair's odd, so
        # that one question holds both.
        drop, one = np.uint64(12), np.uint64(1)
        single = token >> drop << one, before >> drop << one
        keys, place = np.unique(np.r_[*single, _pairs(before, token) >> drop << one | one], return_inverse=True)
        return text, keys, place.reshape(3, -1)

    def questions(rows: pa.Table) -> Iterator[tuple[int, bytes]]:
        text, keys, (word, _, pair) = grams(rows)
        amounts = []
        for name in ("learned", "tuned"):
            mine = rows[name].to_numpy()[text]
            amounts.append(np.bincount(np.r_[word[mine], pair[mine]], minlength=len(keys)))
        return sum_questions(keys, amounts, buckets)

    def summary(keys: np.ndarray, learned: np.ndarray) -> pa.Table:
        words = learned[keys % np.uint64(2) == 0]
        return pa.table({"tokens": [int(words.sum())], "types": [int((words > 0).sum())]})

    told = ask(packed, questions, lambda group: sum_answers(group, summary)).checkpoint()
    # One row for each bucket.
    parts = [pa.ipc.open_stream(x.body).read_all() for x in told.where("shard < 0").select("body").collect()]
    n, v = (sum(x[name][0].as_py() for x in parts) for name in ("tokens", "types"))
    told = told.where("shard >= 0")

    def held_out(rows: pa.Table, answers: pa.Table) -> pa.Table:
        """Held-out tokens by their context's bucket and the ratio of the estimates."""
        _, keys, places = grams(rows)
        count, held = sums(keys, answers, buckets, 2)
        word, context, pair = (count - held)[places]
        base = (word + ADDED) / (n + ADDED * (v + 1))
        ratio = np.where(pair > 0, np.round(_STEP * np.log2(np.maximum(pair, 1) / np.maximum(context, 1) / base)), _NEW)
        bins, many = np.unique(np.c_[bucket_of(context), ratio.astype(np.int64)], axis=0, return_counts=True)
        return pa.table({"bucket": bins[:, 0], "ratio": bins[:, 1], "n": many})

    # At most 64 buckets by some 2,000 bins, however large the corpus.
    tuned = F.col("shard") >= shards
    histogram = (finish(packed.where(tuned), told.where(tuned), held_out, "bucket long, ratio long, n long")
                 .groupBy("bucket", "ratio").agg(F.sum("n")).collect())
    weights = learn_weights([(b, 0.0 if r == _NEW else 2.0 ** (r / _STEP), m) for b, r, m in histogram])

    def scores(rows: pa.Table, answers: pa.Table) -> pa.Table:
        text, keys, places = grams(rows)
        word, context, pair = sums(keys, answers, buckets, 2)[0][places]
        base = (word + ADDED) / (n + ADDED * (v + 1))
        weight = weights[bucket_of(context)]
        mixed = weight * pair / np.maximum(context, 1) + (1 - weight) * base

        def total(x: np.ndarray) -> np.ndarray:
            return np.bincount(text, x, len(rows))

        return pa.table({"id": rows["id"], "held_out": pc.invert(rows["learned"]),
                         "n_tokens": np.bincount(text, minlength=len(rows)), "n_known": total(word > 0).astype(np.int64),
                         "train_tokens": np.full(len(rows), n), "base_score": total(np.log10(base)),
                         "score": total(np.log10(mixed))})

    return finish(packed, told, scores, "id long, held_out boolean, n_tokens long, n_known long, train_tokens long, "
                                        "base_score double, score double").withColumnRenamed("id", id_col)


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents, learning from nine tenths of them by id."""
    part = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), part != 0, part == 1)
