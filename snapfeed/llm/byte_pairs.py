"""Byte-level BPE encoding and decoding of whole corpora.

Most words of a corpus repeat, so each distinct word is encoded once. A
word here is a run of white space with the run of other characters after it;
the split pattern never joins across its start, so that a text's ids are
those of its words in order. Each shard of texts sends its distinct words to
buckets, the buckets encode what they receive once, and the shard puts the
ids back in the places of the words.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from snapfeed.llm.shards import ask, finish, id_and_text, narrow, pack, part_count, split, to_bytes
from snapfeed.llm.words import gather, slices, span_hashes, utf8
from snapfeed.session import ship_package

# The pattern that goes with byte-level rank files of this kind.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_50k.tiktoken"
# White space outside ASCII, as the pattern's \s takes it.
_LONG_SPACES = [chr(c).encode() for c in (0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)]


def read_ranks(path: str) -> bytes:
    """The content of a rank file: a token in base64 and its id on each line."""
    with open(path, "rb") as file:
        return file.read()


@lru_cache(maxsize=2)
def _encoder(ranks: bytes, pattern: str) -> tiktoken.Encoding:
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("texts", pat_str=pattern, mergeable_ranks=table, special_tokens={})


@lru_cache(maxsize=2)
def _token_bytes(ranks: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The token-byte table: all bytes, and each id's start and length."""
    table = {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, ranks.splitlines())}
    tokens = [table.get(i, b"") for i in range(max(table) + 1)]
    length = np.array([len(x) for x in tokens])
    return np.frombuffer(b"".join(tokens), np.uint8), np.cumsum(length) - length, length


def _pieces(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes of a batch; start, end and text number of each word with its space."""
    data, offsets = utf8(texts)
    space = (data == 32) | ((data >= 9) & (data <= 13))
    if (data >= 0xC2).any():
        for code in _LONG_SPACES:
            at = np.flatnonzero(data[:len(data) - len(code) + 1] == code[0])
            for k, byte in enumerate(code[1:], 1):
                at = at[data[at + k] == byte]
            for k in range(len(code)):
                space[at + k] = True
    opens = space.copy()
    opens[1:] &= ~space[:-1]
    opens[offsets[:-1][np.diff(offsets) > 0]] = True
    start = np.flatnonzero(opens)
    return data, start, np.r_[start[1:], len(data)][:len(start)], np.searchsorted(offsets, start, "right") - 1


def encode(docs: DataFrame, ranks: bytes, pattern: str = PATTERN, id_col: str = "doc_id",
           text_col: str = "text", keep_text: bool = False) -> DataFrame:
    """Token ids of every text: the id, ``n_tokens``, ``ids`` and, if asked for, ``text``.

    ``ids`` holds little-endian unsigned 32-bit integers. Null and empty texts
    have no tokens. Each row gives a row, also where ids repeat or are null.
    Text that looks like a special token is ordinary text.
    """
    def lookup(words: list[bytes]) -> list[list[int]]:
        encoder = _encoder(ranks, pattern)
        return [encoder.encode_ordinary(x.decode()) for x in words]

    return encode_words(docs, _pieces, lookup, id_col, text_col, keep_text)


def encode_words(docs: DataFrame, cut: Callable[[pa.Array], tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]],
                 lookup: Callable[[list[bytes]], list[list[int]]], id_col: str, text_col: str, keep_text: bool = False) -> DataFrame:
    """Token ids of every text by any vocabulary, with each distinct word encoded once.

    ``cut`` takes texts and returns their bytes and the start, end and text number
    of each word; ``lookup`` gives the ids of distinct words. Returns what
    ``encode`` returns.
    """
    ship_package(docs.sparkSession)
    buckets = part_count(docs)
    packed = pack(id_and_text(docs, id_col, text_col), buckets)

    def distinct(rows: pa.Table):
        """Sorted hashes of the shard's words, one place of each, and all words by text run."""
        runs = []
        for at, texts in slices(rows["text"].combine_chunks()):
            data, start, end, text = cut(texts)
            runs.append((data, start, end, text, len(texts), span_hashes(data, start, end)))
        keys, first = np.unique(np.concatenate([x[5] for x in runs]), return_index=True)
        return runs, keys, first

    def questions(rows: pa.Table) -> Iterator[tuple[int, bytes]]:
        runs, keys, first = distinct(rows)
        words: list[bytes] = [b""] * len(keys)
        begin = 0
        for data, start, end, *_ in runs:
            here = np.flatnonzero((first >= begin) & (first < begin + len(start)))
            raw, at = data.tobytes(), first[here] - begin
            for k, a, b in zip(here.tolist(), start[at].tolist(), end[at].tolist()):
                words[k] = raw[a:b]
            begin += len(start)
        order, starts = split(keys, buckets)
        words = pa.array(words, pa.binary())
        for bucket in np.flatnonzero(np.diff(starts)):
            yield int(bucket), to_bytes(pa.table({"word": words.take(pa.array(order[starts[bucket]:starts[bucket + 1]]))}))

    def answers(group: pa.Table) -> Iterator[tuple[int, bytes]]:
        asked = [pa.ipc.open_stream(x.as_buffer()).read_all()["word"].combine_chunks() for x in group["body"]]
        words = pa.concat_arrays(asked).dictionary_encode()
        ids = pa.array(lookup(words.dictionary.to_pylist()), pa.list_(pa.int32()))
        at = 0
        for shard, x in zip(group["shard"].to_pylist(), asked):
            mine = ids.take(words.indices.slice(at, len(x)))
            yield shard, to_bytes(pa.table({"n": [narrow(np.diff(mine.offsets.to_numpy()))], "ids": [narrow(mine.flatten().to_numpy())]}))
            at += len(x)

    def conclude(rows: pa.Table, told: pa.Table) -> pa.Table:
        runs, keys, _ = distinct(rows)
        order, starts = split(keys, buckets)
        length, begin, flat, size = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64), [np.empty(0, np.int32)], 0
        for bucket, body in zip(told["bucket"].to_pylist(), told["body"]):
            answer = pa.ipc.open_stream(body.as_buffer()).read_all()
            at = order[starts[bucket]:starts[bucket + 1]]
            length[at] = answer["n"].combine_chunks().flatten().to_numpy()
            begin[at] = np.cumsum(length[at]) - length[at] + size
            flat.append(answer["ids"].combine_chunks().flatten().to_numpy())
            size += len(flat[-1])
        flat = np.concatenate(flat).astype("<u4")
        out, counts = [], []
        for _, _, _, text, n, hashes in runs:
            word = np.searchsorted(keys, hashes)
            tokens = flat[gather(begin[word], length[word])]
            many = np.bincount(text, length[word], n).astype(np.int64)
            raw, ends = tokens.tobytes(), 4 * np.cumsum(many)
            out += [raw[b - 4 * m:b] for b, m in zip(ends.tolist(), many.tolist())]
            counts.append(many)
        found = {"id": rows["id"], "n_tokens": np.concatenate(counts), "ids": pa.array(out, pa.binary())}
        return pa.table(found | ({"text": rows["text"]} if keep_text else {}))

    schema = "id long, n_tokens long, ids binary" + (", text string" if keep_text else "")
    return finish(packed, ask(packed, questions, answers), conclude, schema).withColumnRenamed("id", id_col)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes that ``ids`` stand for.

    Every id is looked up in the token-byte table, which has one entry for each
    token of the vocabulary. Null ids give null.
    """
    ship_package(encoded.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, start, length = _token_bytes(ranks)
        for batch in batches:
            out = []
            for ids in batch.column("ids"):
                ids = None if ids.as_py() is None else np.frombuffer(ids.as_buffer(), "<u4")
                out.append(None if ids is None else data[gather(start[ids], length[ids])].tobytes())
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(out, pa.binary())],
                                             names=[*batch.schema.names, "decoded"])

    rest = encoded.drop("decoded")
    return rest.mapInArrow(run, T.StructType([*rest.schema, T.StructField("decoded", T.BinaryType())]))


def encoded_documents(spark: SparkSession, folder: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of the ids and of the decoded bytes of all documents.

    ``tokenizers`` is the folder of the rank file, by default the one that the
    environment variable TOKENIZER_DIR names.
    """
    ranks = read_ranks(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], RANKS))
    texts = decode(encode(spark.read.parquet(f"{folder}/documents.parquet"), ranks), ranks)
    return texts.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))
