"""Let every part of a corpus ask the whole corpus about what it holds.

Many corpus jobs need a fact about each word, n-gram or passage of a text
that only the whole corpus can tell, such as how often it occurs. Shuffling
every occurrence there and back costs many times the size of the texts, and
a frequent item makes a hot key. Here texts are dealt into shards instead.
A shard asks about each of its distinct items once, the questions of all
shards meet in buckets by the item's hash, and the answers go back to the
shards, which then finish their texts. An item in a third of all texts is
thus one entry for each shard, and both shards and buckets shrink as
``spark.sql.shuffle.partitions`` grows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapfeed.llm.words import mix

_PACK_BYTES = 24_000_000


def part_count(docs: DataFrame) -> int:
    """How many shards or buckets to make: two for each shuffle partition."""
    return 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def to_bytes(table: pa.Table | pa.RecordBatch) -> bytes:
    """A table as a compressed Arrow stream."""
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 3))
    with pa.ipc.new_stream(sink, table.schema, options=options) as out:
        out.write(table)
    return sink.getvalue().to_pybytes()


def from_bytes(bodies: pa.ChunkedArray) -> pa.Table | None:
    """The tables written by ``to_bytes``, one after another."""
    tables = [pa.ipc.open_stream(x.as_buffer()).read_all() for x in bodies]
    return pa.concat_tables(tables).combine_chunks() if tables else None


def pack(docs: DataFrame, shards: int, apart: str | None = None) -> DataFrame:
    """Deal rows into shards: ``shard``, ``body`` (compressed rows).

    ``docs`` has an ``id`` first. The shard depends on the id alone, so a
    task that runs again deals its rows in the same way. Rows where the column
    ``apart`` is true get shards of their own, numbered from ``shards`` on.
    """
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            held.append(batch)
            if sum(x.nbytes for x in held) >= _PACK_BYTES:
                yield from send(held)
                held = []
        if held:
            yield from send(held)

    def send(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        ids = table.column(0).combine_chunks().fill_null(0).to_numpy(zero_copy_only=False)
        shard = (mix(ids.astype(np.int64).view(np.uint64)) % np.uint64(shards)).astype(np.int32)
        if apart:
            shard += np.int32(shards) * table[apart].to_numpy()
        order = np.argsort(shard, kind="stable")
        cuts = np.flatnonzero(np.diff(shard[order], prepend=-1, append=-1))
        for a, b in zip(cuts[:-1], cuts[1:]):
            rows = table.take(pa.array(order[a:b])).combine_chunks()
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard[order[a]]], pa.int32()),
                                              "body": pa.array([to_bytes(rows)], pa.binary())})

    return docs.mapInArrow(deal, "shard int, body binary")


def ask(packed: DataFrame, questions: Callable[[pa.Table], Iterator[tuple[int, bytes]]],
        answers: Callable[[pa.Table], Iterator[tuple[int, bytes]]]) -> DataFrame:
    """Put the shards' questions to buckets: ``shard``, ``bucket``, ``body``.

    ``questions`` takes a shard's rows and yields a body for each bucket.
    ``answers`` takes all questions of a bucket (``shard``, ``body``) and
    yields a body for each shard.
    """
    asked_type = pa.schema([("bucket", pa.int32()), ("shard", pa.int32()), ("body", pa.binary())])
    told_type = pa.schema([("shard", pa.int32()), ("bucket", pa.int32()), ("body", pa.binary())])

    def put(group: pa.Table) -> pa.Table:
        shard = group["shard"][0].as_py()
        rows = [(bucket, shard, body) for bucket, body in questions(from_bytes(group["body"]))]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), asked_type.types)] if rows else
                                    [pa.array([], t) for t in asked_type.types], schema=asked_type)

    def tell(group: pa.Table) -> pa.Table:
        bucket = group["bucket"][0].as_py()
        rows = [(shard, bucket, body) for shard, body in answers(group.select(["shard", "body"]))]
        return pa.Table.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), told_type.types)] if rows else
                                    [pa.array([], t) for t in told_type.types], schema=told_type)

    asked = packed.groupBy("shard").applyInArrow(put, "bucket int, shard int, body binary")
    return asked.groupBy("bucket").applyInArrow(tell, "shard int, bucket int, body binary")


def finish(packed: DataFrame, told: DataFrame, conclude: Callable[[pa.Table, pa.Table], pa.Table],
           schema: str) -> DataFrame:
    """Give each shard its rows and the answers (``bucket``, ``body``)."""
    def run(rows: pa.Table, answers: pa.Table) -> pa.Table:
        return conclude(from_bytes(rows["body"]), answers.select(["bucket", "body"]))

    return packed.groupBy("shard").cogroup(told.groupBy("shard")).applyInArrow(run, schema)


def narrow(values: np.ndarray) -> np.ndarray:
    """Whole numbers from 0 on in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max()) if len(values) else 0))


# --- questions about numbers: how much do all shards hold of each key? ------

def split(keys: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Order sorted keys by bucket; also where each bucket starts."""
    bucket = (keys >> np.uint64(32)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.int32), kind="stable")
    return order, np.searchsorted(bucket[order], np.arange(buckets + 1))


def sum_questions(keys: np.ndarray, amounts: list[np.ndarray], buckets: int) -> Iterator[tuple[int, bytes]]:
    """Questions about distinct sorted keys, with this shard's amounts."""
    order, starts = split(keys, buckets)
    for bucket in np.flatnonzero(np.diff(starts)):
        at = order[starts[bucket]:starts[bucket + 1]]
        # Steps between sorted keys need fewer bytes than the keys; each byte has a column.
        steps = np.diff(keys[at], prepend=np.uint64(0)).astype("<u8").view(np.uint8).reshape(-1, 8)
        yield int(bucket), to_bytes(pa.table({f"b{k}": np.ascontiguousarray(steps[:, k]) for k in range(8)} | {f"n{i}": narrow(x[at]) for i, x in enumerate(amounts)}))


def sum_answers(group: pa.Table, summary: Callable[[np.ndarray, np.ndarray], pa.Table] | None = None) -> Iterator[tuple[int, bytes]]:
    """Answer with the sum of each amount over all shards, in asked order.

    ``summary`` of the bucket's distinct keys and their first sums goes to shard -1.
    """
    asked = [from_bytes(pa.chunked_array([pa.array([x.as_py()], pa.binary())])) for x in group["body"]]
    steps = [np.stack([x[f"b{k}"].to_numpy() for k in range(8)], axis=1).view("<u8").ravel() for x in asked]
    keys = np.concatenate([np.cumsum(x, dtype=np.uint64) for x in steps])
    distinct, place = np.unique(keys, return_inverse=True)
    totals = {}
    for name in asked[0].column_names[8:]:
        amount = np.concatenate([x[name].to_numpy() for x in asked])
        total = np.bincount(place, amount).astype(np.int64)
        if summary and not totals:
            yield -1, to_bytes(summary(distinct, total))
        totals[name] = total[place]
    at = 0
    for shard, x in zip(group["shard"].to_pylist(), asked):
        yield shard, to_bytes(pa.table({k: narrow(v[at:at + len(x)]) for k, v in totals.items()}))
        at += len(x)


def sums(keys: np.ndarray, answers: pa.Table, buckets: int, names: int = 1) -> list[np.ndarray]:
    """The answers for a shard's distinct sorted keys, in the keys' order."""
    order, starts = split(keys, buckets)
    out = [np.zeros(len(keys), np.int64) for _ in range(names)]
    for bucket, body in zip(answers["bucket"].to_pylist(), answers["body"]):
        told = pa.ipc.open_stream(body.as_buffer()).read_all()
        for i in range(names):
            out[i][order[starts[bucket]:starts[bucket + 1]]] = told[f"n{i}"].to_numpy()
    return out


def id_and_text(docs: DataFrame, id_col: str, text_col: str, *more: Column) -> DataFrame:
    """The columns an operator works on, whatever else ``docs`` holds."""
    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"), *more)
