"""What conversations share: a trie over their turns.

Conversations that begin alike need their common turns stored, or computed by a
model, only once. Every distinct beginning is a node of a trie. Turns become
16-byte digests and conversations strings of them, which are sorted over the
cluster, so that each block of neighbours is a shard of the trie, however many
conversations begin alike. A shard numbers its turns densely and packs its nodes
into the BASE and CHECK arrays of a double-array trie. Only nodes on the path of
a shard's first or last conversation can lie in other shards too. Their sums are
merged over all shards; the others are final where they are made.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.session import ensure_checkpoint_dir, ship_package

BLOCK = 200_000  # turns in a shard
FAMILY = 20  # conversations that may share their first turns
_CHUNK = 4096  # ids of equal conversations joined at a time
_DIGEST = 16
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_NODES = ("key binary, above binary, conv_id long, parent_conv_id long, depth long, n_convs long, "
          "n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


class DoubleArray:
    """A trie in two arrays: symbol c leads from state s to t = BASE[s] + c if CHECK[t] = s.

    State 0 is the root. Rows of symbols must be sorted, without equal rows.
    """

    def __init__(self, symbols: np.ndarray, length: np.ndarray):
        n = int(symbols.max()) + 1 if len(symbols) else 1
        self.base, self.check = np.zeros(n, np.int64), np.full(n, -1, np.int64)
        taken, states, first = bytearray(b"\1"), np.zeros(len(length), np.int64), np.cumsum(length) - length
        for depth in range(int(length.max(initial=0))):
            rows = np.flatnonzero(length > depth)
            symbol, state = symbols[first[rows] + depth], states[rows]
            new = np.r_[True, (state[1:] != state[:-1]) | (symbol[1:] != symbol[:-1])]
            parents, children = state[new], symbol[new]
            cuts = np.flatnonzero(np.r_[True, parents[1:] != parents[:-1], True])
            for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                self.base[parents[a]] = base = self._place(taken, children[a:b].tolist())
                self._reserve(base + int(children[b - 1]) + 1)
                self.check[base + children[a:b]] = parents[a]
            states[rows] = self.base[state] + symbol

    @staticmethod
    def _place(taken: bytearray, children: list[int]) -> int:
        """The first base at which all children fall on free places; after a few tries, one past the end."""
        at = children[0]
        for _ in range(50):
            at = taken.find(0, at + 1)
            if at < 0:
                break
            base = at - children[0]
            if not any(taken[base + c] for c in children if base + c < len(taken)):
                break
        else:
            at = -1
        if at < 0:
            base = max(len(taken) - children[0], 1)
        taken.extend(bytes(max(0, base + children[-1] + 1 - len(taken))))
        for c in children:
            taken[base + c] = 1
        return base

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            more = max(size, 2 * len(self.check)) - len(self.check)
            self.base = np.r_[self.base, np.zeros(more, np.int64)]
            self.check = np.r_[self.check, np.full(more, -1, np.int64)]

    def step(self, states: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Where each symbol leads from its state, -1 if nowhere."""
        to = self.base[states] + symbols
        inside = to < len(self.check)
        return np.where(inside & (self.check[np.where(inside, to, 0)] == states), to, -1)


def _keys(path: bytes, depth: int) -> list[bytes]:
    """What identifies the first nodes of a path in all shards."""
    digest, keys = hashlib.sha256(), []
    for d in range(depth + 1):
        keys.append(digest.digest()[:_DIGEST])
        digest.update(path[d * _DIGEST:(d + 1) * _DIGEST])
    return keys


def shard_nodes(shard: list[tuple[bytes, list[int], int, int, str]], before: int, after: int) -> pa.RecordBatch:
    """The nodes of sorted distinct conversations: path, words by turn, copies, least id, digest of ids.

    ``before`` and ``after`` count the turns shared with the neighbour outside, -1
    if there is none. Sums of nodes that neighbours share hold this shard's part.
    """
    paths, words, copies, least, ends = zip(*shard)
    length = np.array([len(x) // _DIGEST for x in paths])
    first = np.cumsum(length) - length
    turns = np.frombuffer(b"".join(paths), f"S{_DIGEST}") if length.any() else np.empty(0, f"S{_DIGEST}")
    symbols = np.unique(turns, return_inverse=True)[1]
    words = np.array([w for x in words for w in x], np.int64)
    trie = DoubleArray(symbols, length)

    size = len(trie.check)
    total, saved, leaves, children = (np.zeros(size, np.int64) for _ in range(4))
    smallest, ending = np.full(size, np.iinfo(np.int64).max), np.full(size, -1, np.int64)
    states, levels = np.zeros(len(paths), np.int64), [(np.array([0]), np.array([0]), np.array([len(paths) - 1]))]
    for depth in range(int(length.max()) + 1):
        if depth:
            rows = np.flatnonzero(length >= depth)
            states[rows] = trie.step(states[rows], symbols[first[rows] + depth - 1])
            new = np.flatnonzero(np.r_[True, states[rows[1:]] != states[rows[:-1]], True])
            levels.append((states[rows[new[:-1]]], rows[new[:-1]], rows[new[1:] - 1]))
        done = np.flatnonzero(length == depth)
        ending[states[done]] = done
    total[ending >= 0] = np.array(copies)[ending[ending >= 0]]
    smallest[ending >= 0] = np.array(least)[ending[ending >= 0]]

    outer = [_keys(paths[0], max(before, 0)), _keys(paths[-1], max(after, 0))]
    out: list[pa.RecordBatch] = []
    shared_above = np.zeros(size, bool)
    known: dict[int, bytes] = {}
    for depth, (nodes, low, high) in enumerate(levels):
        left, right = (low == 0) & (depth <= before), (high == len(paths) - 1) & (depth <= after)
        shared = left | right | (depth == 0)
        shared_above[nodes] = shared
        for node, is_left in zip(nodes[shared].tolist(), left[shared].tolist()):
            known[node] = outer[0 if is_left or not depth else 1][depth]
    for depth in range(len(levels) - 1, -1, -1):
        nodes, low, high = levels[depth]
        new = ~((low == 0) & (depth <= before))
        continued = (high == len(paths) - 1) & (after == depth)
        leaves[nodes] += (ending[nodes] >= 0) & (children[nodes] == 0) & (leaves[nodes] == 0) & ~continued
        parents = trie.check[nodes]
        if depth:
            saved[nodes] += (total[nodes] - new) * words[first[low] + depth - 1]
            for sums in (total, saved, leaves):
                np.add.at(sums, parents, sums[nodes])
            np.add.at(children, parents, new)
            np.minimum.at(smallest, parents, smallest[nodes])
    for depth, (nodes, _, _) in enumerate(levels):
        parents = trie.check[nodes] if depth else np.zeros(1, np.int64)
        far = shared_above[parents] & (depth > 0)
        out.append(pa.RecordBatch.from_arrays([
            pa.array([known.get(x) for x in nodes.tolist()], pa.binary()),
            pa.array([known[x] if f else None for x, f in zip(parents.tolist(), far.tolist())], pa.binary()),
            pa.array(smallest[nodes]), pa.array(smallest[parents], mask=far | (depth == 0)), pa.array(np.full(len(nodes), depth)),
            *(pa.array(x[nodes]) for x in (total, children, leaves, saved)),
            pa.array([ends[x] if x >= 0 else None for x in ending[nodes].tolist()], pa.string())],
            ["key", "above", "conv_id", "parent_conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]))
    return pa.Table.from_batches(out).combine_chunks().to_batches()[0]


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths begin with alike."""
    n = min(len(a), len(b)) // _DIGEST
    low = 0
    while low < n:  # the longest equal beginning, found by halving
        middle = (low + n + 1) // 2
        low, n = (middle, n) if a[:middle * _DIGEST] == b[:middle * _DIGEST] else (low, middle - 1)
    return low


def _shards(borders: dict[int, tuple[int, int]], block: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def conversations():
            last = ids = None
            for batch in batches:
                for part, path, words, copies, least, joined in zip(*(x.to_pylist() for x in batch.columns)):
                    if last and last[1] == path:
                        last[3], last[4] = last[3] + copies, min(last[4], least)
                        ids.update(b",")
                    else:
                        if last:
                            yield *last, ids.hexdigest()
                        last, ids = [part, path, words, copies, least], hashlib.sha256()
                    ids.update(joined.encode())
            if last:
                yield *last, ids.hexdigest()

        shard, turns, before, part = [], 0, -1, None
        for part, *row in conversations():
            if not shard:
                before = borders[part][0]
            elif turns >= block:
                shared = _shared(shard[-1][0], row[0])
                yield shard_nodes(shard, before, shared)
                shard, turns, before = [], 0, shared
            shard.append(tuple(row))
            turns += len(row[1])
        if shard:
            yield shard_nodes(shard, before, borders[part][1])

    return run


def trie_nodes(conversations: DataFrame, block: int = BLOCK) -> DataFrame:
    """The nodes of the trie over ``conversations``: ``conv_id``, ``turns`` (array of ``digest``, ``words``).

    A node is told apart by its smallest member and its depth. ``saved_tokens`` is
    what storing each node's last turn once saves in its subtree. An empty table
    has no nodes; a conversation without turns belongs to the root alone.
    """
    spark = conversations.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    paths = conversations.select("conv_id", F.expr("aggregate(turns, cast('' as binary), (all, x) -> concat(all, x.digest))").alias("path"),
                                 F.transform("turns", lambda x: x["words"]).alias("words"))
    # Equal conversations meet in chunks of their ids first: there may be very many.
    rows = (paths.groupBy("path", F.floor(F.col("conv_id") / _CHUNK).alias("chunk"))
            .agg(F.first("words").alias("words"), F.sort_array(F.collect_list("conv_id")).alias("ids"))
            .select("path", "chunk", "words", F.size("ids").alias("copies"), F.col("ids")[0].alias("least"), F.array_join("ids", ",").alias("joined"))
            .repartitionByRange("path").sortWithinPartitions("path", "chunk").checkpoint().withColumn("part", F.spark_partition_id()))
    ends = rows.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    order = Window.orderBy("part")  # one row for each part
    shared = F.udf(lambda a, b: -1 if a is None or b is None else _shared(bytes(a), bytes(b)), "int")
    borders = ends.select("part", shared(F.lag("high").over(order), "low"), shared("high", F.lead("low").over(order))).collect()
    nodes = (rows.select("part", "path", "words", "copies", "least", "joined")
             .mapInArrow(_shards({part: (before, after) for part, before, after in borders}, block), _NODES).checkpoint())
    sums = [F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = (nodes.where("key is not null").groupBy("key")
              .agg(F.max("above").alias("above"), F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
                   F.max("depth").alias("depth"), *sums, F.max("ends_sha256").alias("ends_sha256")).checkpoint())
    every = nodes.where("key is null").unionByName(merged)
    upper = merged.select(F.col("key").alias("of"), F.col("conv_id").alias("found"))
    joined = (every.where("above is not null").join(upper, F.col("above") == F.col("of")).withColumn("parent_conv_id", F.col("found"))
              .select(*every.columns).unionByName(every.where("above is null")))
    return joined.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                         F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))


def turn_arrays(turns: DataFrame, *groups: str | Column) -> DataFrame:
    """Conversations from rows of turns (``conv_id``, ``turn``, ``role``, ``text``): ``conv_id`` and ``turns``.

    Turns stand in order of ``turn``, null first, then of role and text. A null role
    or text counts as empty; rows without a ``conv_id`` are left out. ``groups`` name
    more columns to keep, which then say how conversations are dealt over the cluster.
    """
    role, text = (F.coalesce(F.col(x).cast("string"), F.lit("")) for x in ("role", "text"))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.octet_length("role").cast("string"), F.lit(":"), "role", "text"), 256)), 1, _DIGEST)
    rows = (turns.where("conv_id is not null").select(*groups, "conv_id", "turn", role.alias("role"), text.alias("text")))
    names = rows.columns[:-3]
    number = F.row_number().over(Window.partitionBy(*names).orderBy("turn", "role", "text"))
    return (rows.repartition(names[0]).select(*names, number.alias("no"), digest.alias("digest"),
                                              F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")).alias("words"))
            .groupBy(*names).agg(F.sort_array(F.collect_list(F.struct("no", "digest", "words"))).alias("turns")))


def regrouped_conversation_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """The trie of all conversations after each took up to three first turns from the head of its family.

    Conversations whose ids share all but the remainder by 20 are a family, headed
    by the one with remainder 0; how many turns change depends on the id's checksum.
    """
    head = F.col("conv_id") - F.col("conv_id") % FAMILY
    own = turn_arrays(spark.read.parquet(f"{folder}/conversations.parquet"), head.alias("family"))
    heads = F.max(F.when(F.col("conv_id") == F.col("family"), F.slice("turns", 1, 3))).over(Window.partitionBy("family"))
    taken = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % 4).cast("int")
    turns = F.expr("concat(coalesce(slice(first, 1, taken), slice(turns, 1, 0)), slice(turns, taken + 1, size(turns)))")
    return trie_nodes(own.select("conv_id", "turns", heads.alias("first"), taken.alias("taken")).select("conv_id", turns.alias("turns")))
