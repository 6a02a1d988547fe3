"""Pack token sequences of a fixed size with as little padding as possible.

Texts become token ids, and only texts longer than a sequence are cut. The
pieces are dealt into groups. In each, the largest piece goes first, always to
the fullest sequence that still takes it. A local search then empties the
sequences left underfull: it moves pieces out of the emptiest one, or exchanges
one or two of them for a smaller one elsewhere, so that the sum of squared fills
rises with every step. What is left underfull in one group meets the leftovers
of the others in the next round, until a single group remains.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from snapfeed.llm.byte_pairs import encode_words
from snapfeed.llm.words import LOWER, utf8
from snapfeed.session import ensure_checkpoint_dir

SEQUENCE = 4096
END = 1  # the id after each text
GROUP = 8192  # pieces packed together
VOCABULARY = "word_bpe_49k.json"
_STEPS = 3000  # exchanges tried in a group
_SHARE = 16  # one piece of so many goes on to the next round

# A word's bytes: white space, letters, other ASCII, and what may belong to either side.
_KIND = np.full(256, 3, np.uint8)
_KIND[:128] = 2
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[39] = 3
_KIND[[9, 10, 11, 12, 13, 32]] = 0


def word_parts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a batch; start, end and text number of each part of a word.

    A part ends at white space and between an ASCII letter and other ASCII, but
    not at an apostrophe. The vocabulary ignores case and never joins across such
    an end, so a text's ids are those of its parts in order.
    """
    data, offsets = utf8(texts)
    if not len(data):
        return data, *(np.empty(0, np.int64) for _ in range(3))
    # A letter before a combining mark keeps its case: the two may be one character.
    data = np.where(np.r_[data[1:] < 128, True], LOWER[data], data)
    kind = _KIND[data]
    begins = np.zeros(len(data), bool)
    begins[offsets[:-1][np.diff(offsets) > 0]] = True
    begins[1:] |= (kind[:-1] == 0) | (kind[:-1] + kind[1:] == 3) & (kind[:-1] * kind[1:] == 2)
    begins &= kind > 0
    closes = (kind > 0) & np.r_[begins[1:] | (kind[1:] == 0), True]
    closes[offsets[1:][offsets[1:] > 0] - 1] = kind[offsets[1:][offsets[1:] > 0] - 1] > 0
    start = np.flatnonzero(begins)
    return data, start, np.flatnonzero(closes) + 1, np.searchsorted(offsets, start, "right") - 1


@lru_cache(maxsize=1)
def _tokenizer(vocabulary: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core; more threads would also hold memory of their own
    found = Tokenizer.from_str(vocabulary)
    found.encode_special_tokens = True  # their strings in a text are ordinary text
    return found


def token_pieces(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", size: int = SEQUENCE,
                 end: int = END, keep_ids: bool = False) -> DataFrame:
    """Every text's ids and ``end``, cut every ``size`` tokens: the id, ``piece`` from 0,
    ``start``, ``length``, ``ids_crc32`` and, if asked for, ``ids`` (little-endian, 32 bits).

    ``vocabulary`` is the content of a tokenizer file with lower-case words. A null or
    empty text is the end token alone. Each row gives its own pieces, also where ids
    repeat or are null.
    """
    def lookup(words: list[bytes]) -> list[list[int]]:
        tokenizer = _tokenizer(vocabulary)
        return [x.ids for at in range(0, len(words), 1000)
                for x in tokenizer.encode_batch_fast([w.decode() for w in words[at:at + 1000]], add_special_tokens=False)]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = np.array([end], "<u4").tobytes()
        for batch in batches:
            rows = []
            for key, ids in zip(batch["id"].to_pylist(), batch["ids"]):
                ids = ids.as_py() + last
                for piece, at in enumerate(range(0, len(ids), 4 * size)):
                    part = ids[at:at + 4 * size]
                    rows.append((key, piece, at // 4, len(part) // 4, zlib.crc32(part), part if keep_ids else None))
            for at in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows[at:at + 10_000]), (
                    pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()))],
                    ["id", "piece", "start", "length", "ids_crc32", "ids"])

    ids = encode_words(docs, word_parts, lookup, id_col, text_col).withColumnRenamed(id_col, "id")
    pieces = ids.select("id", "ids").mapInArrow(cut, "id long, piece int, start long, length long, ids_crc32 long, ids binary")
    return (pieces if keep_ids else pieces.drop("ids")).withColumnRenamed("id", id_col)


def _best_fit(length: np.ndarray, size: int) -> np.ndarray:
    """The bin of each piece: the fullest that takes it, largest pieces first."""
    bins, open_bins, free_sizes, n = np.empty(len(length), np.int64), [[] for _ in range(size + 1)], 0, 0
    for i in np.argsort(-length, kind="stable").tolist():
        need = int(length[i])
        fits = free_sizes >> need
        if fits:
            free = need + (fits & -fits).bit_length() - 1
            at = open_bins[free].pop()
            if not open_bins[free]:
                free_sizes ^= 1 << free
        else:
            at, free, n = n, size, n + 1
        bins[i] = at
        if free > need:
            open_bins[free - need].append(at)
            free_sizes |= 1 << (free - need)
    return bins


def _offers(length: np.ndarray, pieces: np.ndarray, size: int) -> tuple[np.ndarray, dict[int, tuple[int, ...]]]:
    """The greatest total of one or two of the pieces up to each size, and who makes it."""
    by_length: dict[int, list[int]] = {}
    for i in pieces.tolist():
        by_length.setdefault(int(length[i]), []).append(i)
    found = {}
    for a, first in by_length.items():
        for b, second in by_length.items():
            if a < b or a == b and len(first) > 1:
                found[a + b] = (first[0], second[-1])
    found |= {a: (x[0],) for a, x in by_length.items()}
    best = np.zeros(size + 1, np.int64)
    totals = [x for x in found if x <= size]
    best[totals] = totals
    return np.maximum.accumulate(best), found


def fill_bins(length: np.ndarray, size: int, steps: int = _STEPS) -> np.ndarray:
    """The bin of each piece, so that few bins of ``size`` are needed."""
    bins = _best_fit(length, size)
    fill = np.bincount(bins, length).astype(np.int64)
    fewest, stuck = -(-int(length.sum()) // size), np.zeros(len(fill), bool)
    for _ in range(steps):
        open_bins = np.flatnonzero((fill > 0) & (fill < size) & ~stuck)
        if np.count_nonzero(fill) == fewest or not len(open_bins):
            break
        # The emptiest bin gives one or two pieces for a smaller one elsewhere, or for nothing.
        least = int(open_bins[np.argmin(fill[open_bins])])
        others = (fill >= fill[least]) & (fill < size)
        others[least] = False
        theirs, whole = np.flatnonzero(others[bins]), np.flatnonzero(others)
        gives, takes = np.r_[length[theirs], np.zeros(len(whole), np.int64)], np.r_[bins[theirs], whole]
        best, offer = _offers(length, np.flatnonzero(bins == least), size)
        gain = best[gives + size - fill[takes]] - gives
        at = int(np.argmax(gain)) if len(gain) else -1
        if at < 0 or gain[at] <= 0:
            stuck[least] = True
            continue
        bins[list(offer[int(gain[at] + gives[at])])] = takes[at]
        if at < len(theirs):
            bins[theirs[at]] = least
        fill[[takes[at], least]] += [gain[at], -gain[at]]
        stuck[:] = False
    return np.unique(bins, return_inverse=True)[1]


def pack(pieces: DataFrame, size: int = SEQUENCE, group: int = GROUP) -> DataFrame:
    """Add ``sequence_id`` and ``offset``, each piece's place in a sequence, to ``pieces``.

    ``length`` says how large each piece is, from 1 to ``size``; all other columns
    stay. A sequence's pieces stand end to end from 0. Equal rows are packed each
    on its own; an empty table stays empty.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    full = pieces.where(F.col("length") == size).select("*", (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left = pieces.where(F.col("length") < size).select("*", F.lit(None).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    schema, done, turn = T.StructType([*left.schema, T.StructField("_left", T.BooleanType())]), [full], 0
    while True:
        groups = max(1, -(-left.count() // group))
        number = F.pmod(F.xxhash64("_row", F.lit(turn)), F.lit(groups))
        packed = (left.withColumn("_group", (F.lit(turn << 32) + number) * (1 << 24)).groupBy("_group")
                  .applyInArrow(_packer(size, groups > 1), schema).checkpoint())
        done.append(packed.where("not _left").drop("_left"))
        if groups == 1:
            return reduce(DataFrame.unionByName, done).drop("_row")
        left, turn = packed.where("_left").drop("_left"), turn + 1


def _packer(size: int, more: bool):
    def run(group: pa.Table) -> pa.Table:
        group = group.sort_by("_row")  # the result doesn't depend on the order of arrival
        length = group["length"].to_numpy().astype(np.int64)
        before, bins = np.unique(group["sequence_id"].fill_null(-1).to_numpy(), return_inverse=True)
        found = fill_bins(length, size)
        if before[0] == -1 or found.max() + 1 < len(before):
            bins, before = found, group["_group"][0].as_py() + np.arange(found.max() + 1)
        order = np.argsort(bins, kind="stable")
        ends, fill = np.cumsum(length[order]), np.bincount(bins, length).astype(np.int64)
        offset = np.empty(len(bins), np.int64)
        offset[order] = ends - length[order] - (np.cumsum(fill) - fill)[bins[order]]
        # The emptiest sequences, with a share of the pieces, meet those of other groups.
        emptiest = np.argsort(fill, kind="stable")
        passed = np.cumsum(np.bincount(bins)[emptiest]) <= max(len(bins) // _SHARE, np.bincount(bins)[emptiest[0]])
        left = np.isin(bins, emptiest[passed]) & more
        rest = group.drop_columns(["_group", "sequence_id", "offset"])
        return (rest.append_column("sequence_id", pa.array(before[bins], pa.int64())).append_column("offset", pa.array(offset))
                .append_column("_left", pa.array(left)))

    return run


def sequences(packed: DataFrame) -> DataFrame:
    """The token ids of every sequence, from packed pieces with their ``ids``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(pieces.alias("pieces")).select(
        "sequence_id", F.expr("aggregate(pieces, cast('' as binary), (all, x) -> concat(all, x.ids))").alias("ids"))


def packed_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Where each piece of every document lies in sequences of 4096 tokens.

    ``tokenizers`` is the folder of the vocabulary, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], VOCABULARY), encoding="utf-8") as file:
        vocabulary = file.read()
    return pack(token_pieces(spark.read.parquet(f"{folder}/documents.parquet"), vocabulary))
