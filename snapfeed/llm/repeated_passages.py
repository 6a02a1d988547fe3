"""Remove passages that an earlier document already holds.

A window is a run of 13 words. Windows next to each other mostly share their
minimiser, the smallest hash among the word triples in them, and travel as
one packed string to the bucket of that minimiser. All copies of a window
have the same minimiser, so their bucket sees them all; there the windows are
cut out, sorted and compared. A shard of documents sends each distinct string
once, with the smallest id that holds it, so that a passage found in a third
of all documents stays small.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.shards import ask, finish, id_and_text, pack, part_count, to_bytes
from snapfeed.llm.words import gather, slices, span_hashes, windows, words_of
from snapfeed.session import ship_package

WINDOW = 13
_SEED = 3  # words that a minimiser spans
_LAST = np.iinfo(np.int64).max


def _least_in_runs(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every run of ``size`` values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:len(values) - width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


class _Strings:
    """Words of a batch joined by single spaces, and its packed strings.

    ``first`` and ``last`` are the first and last window of each string (by the
    number of the first word), ``minimiser`` and ``hash`` belong to the strings.
    """

    def __init__(self, texts: pa.Array):
        words = words_of(texts, lower=False)
        length = words.end - words.start + 1
        self.data = np.r_[words.data, np.uint8(32)][gather(words.start, length)]
        self.stop = np.cumsum(length)
        self.data[self.stop - 1] = 32
        self.start = self.stop - length
        self.text, self.counts = words.text, words.counts
        _, at = windows(words, WINDOW)
        self.first = self.last = at
        self.minimiser = self.hash = np.empty(0, np.uint64)
        if len(at):
            seeds = np.full(len(words.hash), np.uint64(0xFFFFFFFFFFFFFFFF))
            value, place = windows(words, _SEED)
            seeds[place] = value
            least = _least_in_runs(seeds, WINDOW - _SEED + 1)[at]
            new = np.r_[True, (least[1:] != least[:-1]) | (at[1:] != at[:-1] + 1) | (self.text[at[1:]] != self.text[at[:-1]])]
            self.first, self.last = at[new], at[np.r_[np.flatnonzero(new)[1:] - 1, len(at) - 1]]
            self.minimiser = least[new]
            self.hash = span_hashes(self.data, self.start[self.first], self.stop[self.last + WINDOW - 1] - 1)


def _shard_strings(rows: pa.Table, buckets: int):
    """A shard's runs of texts, and its distinct strings ordered by bucket.

    Gives the runs, each string occurrence's distinct string, and for these
    their bucket, smallest id, number of windows and one occurrence."""
    runs = [(at, _Strings(texts)) for at, texts in slices(rows["text"].combine_chunks())]
    ids = rows["id"].combine_chunks().fill_null(_LAST).to_numpy()
    value = np.concatenate([x.hash for _, x in runs])
    bucket = (np.concatenate([x.minimiser for _, x in runs]) % np.uint64(buckets)).astype(np.int64)
    owner = np.concatenate([ids[at + x.text[x.first]] for at, x in runs])
    many = np.concatenate([x.last - x.first + 1 for _, x in runs])
    order = np.lexsort((owner, value, bucket))
    new = np.ones(len(order), bool)
    new[1:] = value[order][1:] != value[order][:-1]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    one = order[new]
    return runs, ids, which, bucket[one], owner[one], many[one], one


def _earliest(strings: pa.Array, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``strings`` that a string with a smaller id holds too.

    Returns their string, their place in it and that smallest id.
    """
    found = []
    base = 0
    for at, part in slices(strings):
        words = words_of(part, lower=False)
        value, place = windows(words, WINDOW)
        string = words.text[place]
        found.append((value, string + at, place - words.first[string], words.start[place] + base, words.end[place + WINDOW - 1] + base))
        base += len(words.data)
    value, string, place, start, end = (np.concatenate(x) for x in zip(*found))
    order = np.lexsort((ids[string], value))
    group = np.cumsum(np.r_[True, value[order][1:] != value[order][:-1]]) - 1
    lead = order[np.searchsorted(group, np.arange(group[-1] + 1))][group] if len(order) else order
    later = ids[string[order]] > ids[string[lead]]
    order, lead = order[later], lead[later]
    # Equal hashes are confirmed on the words themselves.
    raw = b"".join(_bytes(strings))
    same = [raw[a:b] == raw[c:d] for a, b, c, d in zip(start[order].tolist(), end[order].tolist(), start[lead].tolist(), end[lead].tolist())]
    least = ids[string[lead]]
    for i in np.flatnonzero(~np.array(same, bool)):  # two windows with one hash: look through all of them
        mine = raw[start[order[i]]:end[order[i]]]
        least[i] = min(ids[string[j]] for j in np.flatnonzero(value == value[order[i]]) if raw[start[j]:end[j]] == mine)
    return string[order], place[order], least


def _bytes(strings: pa.Array) -> list[bytes]:
    return strings.cast(pa.large_binary()).to_pylist()


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop every word that lies in a window which a smaller id holds too.

    Returns for each row its id, ``n_words``, ``n_removed`` and ``kept``, the
    words left, joined by single spaces. Windows are judged on the texts as they
    came in. Null and empty texts have no words. Rows that repeat an id do not
    remove words from each other; rows without an id count as the last ones.
    """
    ship_package(docs.sparkSession)
    buckets = part_count(docs)
    packed = pack(id_and_text(docs, id_col, text_col), buckets)

    def questions(rows: pa.Table) -> Iterator[tuple[int, bytes]]:
        runs, _, _, bucket, owner, _, one = _shard_strings(rows, buckets)
        strings: list[bytes] = [b""] * len(one)
        begin = 0
        for _, x in runs:
            here = np.flatnonzero((one >= begin) & (one < begin + len(x.hash)))
            at, raw = one[here] - begin, x.data.tobytes()
            for k, a, b in zip(here.tolist(), x.start[x.first[at]].tolist(), x.stop[x.last[at] + WINDOW - 1].tolist()):
                strings[k] = raw[a:b - 1]
            begin += len(x.hash)
        starts = np.searchsorted(bucket, np.arange(buckets + 1))
        for b in np.flatnonzero(np.diff(starts)):
            part = slice(starts[b], starts[b + 1])
            yield int(b), to_bytes(pa.table({"string": pa.array(strings[part], pa.binary()), "id": owner[part]}))

    def answers(group: pa.Table) -> Iterator[tuple[int, bytes]]:
        asked = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in group["body"]]
        strings = pa.concat_arrays([x["string"].combine_chunks() for x in asked]).cast(pa.large_utf8())
        string, place, least = _earliest(strings, np.concatenate([x["id"].to_numpy() for x in asked]))
        order = np.lexsort((place, string))
        string, place, least = string[order], place[order], least[order]
        at = np.cumsum([0] + [len(x) for x in asked])
        cuts = np.searchsorted(string, at)
        for k, shard in enumerate(group["shard"].to_pylist()):
            part = slice(cuts[k], cuts[k + 1])
            if part.start < part.stop:
                yield shard, to_bytes(pa.table({"string": string[part] - at[k], "place": place[part], "id": least[part]}))

    def conclude(rows: pa.Table, told: pa.Table) -> pa.Table:
        runs, ids, which, bucket, owner, many, _ = _shard_strings(rows, buckets)
        begin = np.cumsum(many) - many
        least = np.repeat(owner, many)  # of every window of the distinct strings
        starts = np.searchsorted(bucket, np.arange(buckets + 1))
        for b, body in zip(told["bucket"].to_pylist(), told["body"]):
            x = pa.ipc.open_stream(body.as_buffer()).read_all()
            at = begin[starts[b] + x["string"].to_numpy()] + x["place"].to_numpy()
            least[at] = np.minimum(least[at], x["id"].to_numpy())
        counts, removed, kept, done = [], [], [], 0
        for at, x in runs:
            mine = which[done:done + len(x.hash)]
            done += len(x.hash)
            window = gather(x.first, x.last - x.first + 1)
            hit = window[least[gather(begin[mine], many[mine])] < ids[at + x.text[window]]]
            n = len(x.start)
            cover = np.cumsum(np.bincount(hit, minlength=n + WINDOW) - np.bincount(hit + WINDOW, minlength=n + WINDOW))[:n] > 0
            left = np.flatnonzero(~cover)
            length = (x.stop - x.start)[left]
            raw = x.data[gather(x.start[left], length)].tobytes()
            size = np.bincount(x.text[left], length, len(x.counts)).astype(np.int64)
            ends = np.cumsum(size)
            kept += [raw[e - s:max(e - 1, e - s)] for e, s in zip(ends.tolist(), size.tolist())]
            counts.append(x.counts)
            removed.append(np.bincount(x.text[cover.nonzero()[0]], minlength=len(x.counts)))
        return pa.table({"id": rows["id"], "n_words": np.concatenate(counts), "n_removed": np.concatenate(removed),
                         "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    return finish(packed, ask(packed, questions, answers), conclude,
                  "id long, n_words long, n_removed long, kept string").withColumnRenamed("id", id_col)


def cleaned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of all documents, as word counts and digests."""
    kept = remove_repeats(spark.read.parquet(f"{folder}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
