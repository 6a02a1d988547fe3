"""Approximate nearest neighbours with an inverted multi-index.

The two halves of a vector are quantised separately, so k centroids each make
k * k cells. A query walks the centroid pairs in order of their summed
distance, with a heap, until the cells passed hold a given share of all
vectors; the entries of these cells are then ranked by their exact product.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.session import ensure_checkpoint_dir, ship_package

_PART = 8192  # entries, and queries, that one group holds


def fit_centroids(sample: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means of the rows of ``sample``; fewer rows give fewer centroids."""
    centres = sample[np.linspace(0, len(sample) - 1, min(k, len(sample))).astype(int)]
    for _ in range(rounds):
        nearest = (sample @ centres.T - (centres ** 2).sum(axis=1) / 2).argmax(axis=1)
        count = np.bincount(nearest, minlength=len(centres))
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        centres = np.where(count[:, None] > 0, total / np.maximum(count, 1)[:, None], centres)
    return centres


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, enough: float) -> list[int]:
    """Cells in order of ``first[i] + second[j]`` until they hold ``enough`` entries.

    A heap holds the frontier: after the pair at places (i, j) of the two
    sorted lists come those at (i + 1, j) and, from the first row on, (i, j + 1).
    """
    a, b = np.argsort(first, kind="stable"), np.argsort(second, kind="stable")
    heap, cells, held = [(first[a[0]] + second[b[0]], 0, 0)], [], 0
    while heap and held < enough:
        _, i, j = heapq.heappop(heap)
        cell = int(a[i] * len(second) + b[j])
        if sizes[cell]:
            cells.append(cell)
            held += sizes[cell]
        if i + 1 < len(a):
            heapq.heappush(heap, (first[a[i + 1]] + second[b[j]], i + 1, j))
        if i == 0 and j + 1 < len(b):
            heapq.heappush(heap, (first[a[0]] + second[b[j + 1]], 0, j + 1))
    return cells


def _matrix(column: pa.Array) -> np.ndarray:
    return np.stack([np.asarray(x, np.float64) for x in column.to_numpy(zero_copy_only=False)])


def nearest_vectors(vectors: DataFrame, is_query: Column, neighbours: int = 20, centroids: int = 16, share: float = 0.7,
                    sample: int = 20_000, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The rows with the largest inner product for each query row.

    ``is_query`` selects the queries among the rows; a query is not its own
    neighbour. Centroids are fitted on at most ``sample`` rows, every row is
    indexed. ``share`` is the part of all rows that a query looks at: clustered
    vectors need little of it, vectors without any structure nearly all. However small it is, a query finds
    ``neighbours`` rows, or all others where there are fewer.

    Returns ``query_id``, ``rank`` from 1, the neighbour's id and ``score``;
    ties go to the smaller id. Rows without an id, null vectors, zero vectors,
    those with a null or non-finite component and those whose length is not the
    most frequent one take no part. Rows that repeat an id count once.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    values = F.col(vector_col).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0)
    rows = (vectors.where(F.col(id_col).isNotNull() & usable)
            .select(F.col(id_col).cast("long").alias("id"), values.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
            .groupBy("id").agg(F.max(F.struct("v", "asks")).alias("r")).select("id", "r.*").checkpoint())
    schema = "query_id long, rank int, id long, score double"
    length = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if length is None:
        return spark.createDataFrame([], schema).withColumnRenamed("id", id_col)
    rows = rows.where(F.size("v") == length["n"])
    half = (length["n"] + 1) // 2
    fitted = np.array([x.v for x in rows.orderBy(F.xxhash64("id"), "id").limit(sample).select("v").collect()])
    left, right = fit_centroids(fitted[:, :half], centroids), fit_centroids(fitted[:, half:] if half < length["n"] else fitted[:, :1] * 0, centroids)

    def halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return x[:, :half], x[:, half:] if half < x.shape[1] else x[:, :1] * 0

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                a, b = ((x @ c.T - (c ** 2).sum(axis=1) / 2).argmax(axis=1)
                        for x, c in zip(halves(_matrix(batch.column("v"))), (left, right)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(a * len(right) + b, pa.int64())], names=["id", "v", "asks", "cell"])

    indexed = rows.mapInArrow(index, "id long, v array<double>, asks boolean, cell long").checkpoint()
    sizes = np.zeros(len(left) * len(right), np.int64)
    for cell, n in indexed.groupBy("cell").count().collect():  # one row for each pair of centroids at most
        sizes[cell] = n
    # Small cells share a part, large ones are split over several.
    part, split, filled = np.zeros(len(sizes), np.int64), np.ones(len(sizes), np.int64), 0
    parts = 0
    for cell in np.flatnonzero(sizes):
        if filled + sizes[cell] > _PART and filled:
            parts, filled = parts + 1, 0
        part[cell], split[cell] = parts, -(-sizes[cell] // _PART)
        filled += sizes[cell]
        if split[cell] > 1:
            parts, filled = parts + int(split[cell]), 0
    blocks = max(1, -(-indexed.where("asks").count() // _PART))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Entries go to their part, once for each block of queries."""
        for batch in batches:
            cell, ids = batch.column("cell").to_numpy(), batch.column("id").to_numpy()
            to = pa.array(part[cell] + ids % split[cell])
            for block in range(blocks):
                yield pa.RecordBatch.from_arrays([to, pa.array(np.full(len(ids), block)), *(batch.column(x) for x in ("id", "v", "cell"))],
                                                 names=["part", "block", "id", "v", "cell"])

    def travel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries go to every part that holds one of their cells."""
        for batch in batches:
            if not len(batch):
                continue
            ids, x = batch.column("id").to_numpy(), _matrix(batch.column("v"))
            a, b = (-(h @ c.T) for h, c in zip(halves(x), (left, right)))
            to, row, cells = [], [], []
            for i in range(len(ids)):
                mine: dict[int, list[int]] = {}
                for cell in walk(a[i], b[i], sizes, max(share * sizes.sum(), neighbours + 1)):
                    for p in range(part[cell], part[cell] + split[cell]):
                        mine.setdefault(int(p), []).append(cell)
                to += mine
                row += [i] * len(mine)
                cells += mine.values()
            row = np.array(row)
            yield pa.RecordBatch.from_arrays([pa.array(to, pa.int64()), pa.array(ids[row] % blocks), pa.array(ids[row]),
                                              batch.column("v").take(pa.array(row)), pa.array(cells, pa.list_(pa.int64()))],
                                             names=["part", "block", "id", "v", "cells"])

    def rank(entries: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = [(np.empty(0, np.int64),) * 2 + (np.empty(0),)]
        if len(entries) and len(queries):
            entries = entries.sort_by("id")
            ids, cell, x = entries["id"].to_numpy(), entries["cell"].to_numpy(), _matrix(entries["v"].combine_chunks())
            for start in range(0, len(queries), 512):
                some = queries.slice(start, 512)
                scores = _matrix(some["v"].combine_chunks()) @ x.T
                for query, cells, score in zip(some["id"].to_pylist(), some["cells"].to_pylist(), scores):
                    at = np.flatnonzero(np.isin(cell, cells) & (ids != query))
                    if len(at) > neighbours:  # all that tie with the last one stay for now
                        at = at[score[at] >= np.partition(score[at], -neighbours)[-neighbours]]
                        at = at[np.argsort(-score[at], kind="stable")[:neighbours]]
                    out.append((np.full(len(at), query), ids[at], score[at]))
        query, near, score = (np.concatenate(x) for x in zip(*out))
        return pa.table({"query_id": query, "id": near, "score": score})

    entries = indexed.mapInArrow(place, "part long, block long, id long, v array<double>, cell long")
    queries = indexed.where("asks").mapInArrow(travel, "part long, block long, id long, v array<double>, cells array<long>")
    found = (entries.groupBy("part", "block").cogroup(queries.groupBy("part", "block"))
             .applyInArrow(rank, "query_id long, id long, score double"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= neighbours)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest rows for every row whose id is divisible by 20."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
