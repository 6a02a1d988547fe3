"""Near-duplicate documents by bottom-k sketches.

A document's set holds its distinct runs of four words, hashed with one hash
function. Its sketch is the k smallest values, which is the whole set of a
short document.

1. Exact copies of a set fold into one representative.
2. The sketches' values form inverted lists. Which of them a document needs
   depends on how rare they are: two sketches that overlap enough must share
   one of each side's rarest values, so common passages cause no pairs.
3. Each list has a central document, the one whose values are the most
   common. Every document is compared with the centre that it shares the most
   lists with. That joins large groups of copies with one comparison for each
   member.
4. The documents of a list that are still in different components are then
   compared with each other, where sizes and places in the lists allow a
   link at all.
5. Where many documents of a list are still apart, as with letters from one
   form, step 4 would compare nearly all of them. Their lists are made again
   from whole sets, in which letters whose own words keep them from being
   alike share none of the values they need.
6. The union of two sketches estimates the similarity; pairs near or above
   the threshold are confirmed on full sets.

No link above the threshold is dropped on purpose: up to k values a sketch
decides exactly, beyond that the bounds leave four standard deviations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapfeed.llm.components import components
from snapfeed.llm.shards import (ask, finish, from_bytes, id_and_text, part_count, sum_answers, sum_questions,
                                 sums, to_bytes)
from snapfeed.llm.words import mix, slices, windows, words_of
from snapfeed.session import ensure_checkpoint_dir, ship_package

SKETCH = 256  # values that a sketch keeps
_WHOLE = 1 << 40  # a sketch size that no set reaches
_FEW = 32  # documents apart from a list's largest component that sketches alone may compare
_HELD_BYTES = 16_000_000  # sketches that a task holds before it sends them
_PART_VALUES = 1_000_000  # values of whole sets that a shard holds
_MARKS = 1 << 26  # bits that mark which documents a join needs, 8 MB in all


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Each text's sorted distinct shingle hashes.

    A text with fewer than ``width`` words has its whole sequence as its one
    shingle, a text without words has none.
    """
    words = words_of(texts, lower=True)
    hashes, at = windows(words, width)
    text = words.text[at]
    for size in range(1, width):
        short = np.flatnonzero(words.counts == size)
        whole, begin = windows(words, size)
        keep = np.isin(words.text[begin], short)
        hashes, text = np.concatenate([hashes, whole[keep]]), np.concatenate([text, words.text[begin][keep]])
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    fresh = np.ones(len(hashes), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    hashes, text = hashes[fresh], text[fresh]
    return np.split(hashes, np.searchsorted(text, np.arange(1, len(texts)))) if len(texts) else []


def _digest(values: np.ndarray) -> bytes:
    """128 bits that tell one set from another."""
    with np.errstate(over="ignore"):
        return mix(np.array([values.sum(), mix(values).sum() + np.uint64(len(values))], np.uint64)).tobytes()


def _least_overlap(size: np.ndarray, threshold: float, sketch: int) -> np.ndarray:
    """How many values a sketch must share with that of any linked document.

    A set that fits its sketch may be linked with a larger one that does not.
    """
    exact = np.ceil(threshold * size - 1e-9)
    sampled = np.floor(threshold * sketch - 4 * np.sqrt(sketch * threshold * (1 - threshold)))
    return np.where(size <= threshold * sketch, exact, np.minimum(exact, sampled)).astype(np.int64)


def _sets(docs: DataFrame, width: int) -> DataFrame:
    """``id``, ``size`` and ``digest`` of every document's shingle set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                sets = shingle_sets(texts, width)
                yield pa.RecordBatch.from_pydict({
                    "id": batch.column("id").slice(at, len(texts)), "size": pa.array([len(x) for x in sets], pa.int64()),
                    "digest": pa.array([_digest(x) if len(x) else None for x in sets], pa.binary())})

    return docs.mapInArrow(run, "id long, size long, digest binary")


def _sketches(docs: DataFrame, width: int, sketch: int, shards: int) -> DataFrame:
    """Sketches dealt into shards by digest, copies read together only once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, tuple] = {}
        held = 0
        for batch in batches:
            for at, texts in slices(batch.column("text")):
                for doc, values in zip(batch.column("id").slice(at, len(texts)).to_pylist(), shingle_sets(texts, width)):
                    if len(values) and doc is not None:
                        key = _digest(values)
                        if key not in found or doc < found[key][0]:
                            held += 0 if key in found else 8 * min(sketch, len(values))
                            found[key] = (doc, len(values), values[:sketch].tobytes())
                if held >= _HELD_BYTES:
                    yield from send(found)
                    found, held = {}, 0
        yield from send(found)

    def send(found: dict[bytes, tuple]) -> Iterator[pa.RecordBatch]:
        by_shard: dict[int, list] = {}
        for key, row in found.items():
            by_shard.setdefault(int.from_bytes(key[:7], "little") % shards, []).append((key, *row))
        for shard, rows in by_shard.items():
            key, doc, size, values = zip(*rows)
            body = to_bytes(pa.table({"digest": pa.array(key, pa.binary()), "id": pa.array(doc, pa.int64()),
                                      "size": pa.array(size, pa.int64()), "values": pa.array(values, pa.binary())}))
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "body": pa.array([body], pa.binary())})

    return docs.mapInArrow(run, "shard int, body binary")


def _representatives(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Ids and sizes of a shard's distinct sets; all sketch values and their owner."""
    rows = rows.sort_by([("digest", "ascending"), ("id", "ascending")])
    digest = np.array(rows["digest"].to_pylist(), object)
    rows = rows.take(pa.array(np.flatnonzero(np.r_[True, digest[1:] != digest[:-1]])))
    values = [np.frombuffer(x, np.uint64) for x in rows["values"].to_pylist()]
    owner = np.repeat(np.arange(len(values)), [len(x) for x in values])
    return rows["id"].to_numpy(), rows["size"].to_numpy(), np.concatenate(values), owner


def _rare_values(docs: DataFrame, width: int, threshold: float, sketch: int, parts: int) -> DataFrame:
    """The inverted lists: the rare values that each representative needs.

    ``place`` counts the document's rarer values, ``common`` tells how common
    its values are on average.
    """
    packed = _sketches(docs, width, sketch, parts)

    def questions(rows: pa.Table) -> Iterator[tuple[int, bytes]]:
        keys, counts = np.unique(_representatives(rows)[2], return_counts=True)
        return sum_questions(keys, [counts], parts)

    def lists(rows: pa.Table, answers: pa.Table) -> pa.Table:
        ids, size, values, owner = _representatives(rows)
        keys, inverse = np.unique(values, return_inverse=True)
        found = sums(keys, answers, parts)[0][inverse]
        order = np.lexsort((values, found, owner))
        values, found, owner = values[order], found[order], owner[order]
        kept = np.minimum(size, sketch)
        place = np.arange(len(values)) - np.repeat(np.cumsum(kept) - kept, kept)
        common = np.bincount(owner, found) / kept
        need = (place <= (kept - _least_overlap(size, threshold, sketch))[owner]) & (found > 1)
        own = owner[need]
        return pa.table({"value": values[need].view(np.int64), "id": ids[own], "size": size[own], "place": place[need],
                         "common": common[own]})

    return finish(packed, ask(packed, questions, sum_answers), lists,
                  "value long, id long, size long, place long, common double")


def _close(threshold: float) -> Column:
    """Whether the sizes of ``x`` and ``y`` allow a link."""
    return F.least("x.size", "y.size") >= threshold * F.greatest("x.size", "y.size") - 1e-6


def _to_centres(lists: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a``, ``b`` of a central document and one that shares the most lists with it."""
    centres = lists.groupBy("value").agg(F.max(F.struct("common", (-F.col("id")).alias("id"), "size")).alias("c"))
    centres = centres.select("value", (-F.col("c.id")).alias("id"), F.col("c.size").alias("size"))
    return (lists.alias("x").join(centres.alias("y"), "value").where(_close(threshold) & (F.col("x.id") != F.col("y.id")))
            .groupBy(F.col("x.id").alias("b"), F.col("y.id").alias("a")).count()
            .groupBy("b").agg(F.max_by("a", F.struct("count", "a")).alias("a")).select("a", "b"))


def _apart(lists: DataFrame, groups: DataFrame) -> DataFrame:
    """Lists that hold several components, with each entry's ``component``, the
    list's largest one (``main``) and the number of entries outside it (``others``)."""
    joined = lists.join(groups, "id", "left").withColumn("component", F.coalesce("component", "id")).checkpoint()
    main = (joined.groupBy("value", "component").count().groupBy("value")
            .agg(F.max(F.struct("count", "component")).alias("m"), F.sum("count").alias("n")).where("n > m.count")
            .select("value", F.col("m.component").alias("main"), (F.col("n") - F.col("m.count")).alias("others")))
    return joined.join(main, "value")


def _across(members: DataFrame, threshold: float, sketch: int) -> DataFrame:
    """Pairs ``a``, ``b`` in different components of a list that may be linked.

    Two sketches of a linked pair share a part ``p`` of the larger set's values,
    less four standard deviations where they are samples. Values rarer than
    the first shared one are not shared.
    """
    larger = F.greatest("x.size", "y.size")
    p = threshold / (1 + threshold) * (F.col("x.size") + F.col("y.size")) / larger
    kept = F.least(F.lit(sketch), larger)
    shared = kept * p - F.when(larger > sketch, 4 * F.sqrt(kept * p * F.greatest(1 - p, F.lit(0)))).otherwise(0) - 1e-6
    possible = F.least(*(F.least(F.lit(sketch), F.col(f"{x}.size")) - F.col(f"{x}.place") for x in "xy")) >= shared
    return (members.where("component <> main").alias("x")
            .join(members.alias("y"), (F.col("x.value") == F.col("y.value")) & _close(threshold) & possible
                  & (F.col("x.component") != F.col("y.component"))
                  & ((F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))))
            .select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())


def candidates(docs: DataFrame, lists: DataFrame, groups: DataFrame, width: int, threshold: float, sketch: int) -> DataFrame:
    """Pairs ``a``, ``b`` of documents that may link two of the ``groups``.

    Lists with few documents apart are compared as they are. The documents of
    all other lists get new lists from their whole sets first.
    """
    members = _apart(lists, groups).checkpoint()
    few = _across(members.where(F.col("others") <= _FEW), threshold, sketch)
    crowd = members.where(F.col("others") > _FEW).select("id", "size").distinct().checkpoint()
    # Each shard writes to each bucket, so there are only as many as the crowd needs.
    parts = (crowd.agg(F.sum("size")).first()[0] or 0) // _PART_VALUES + 1
    crowd = crowd.select("id").distinct()
    whole = _rare_values(_only(docs, crowd).join(crowd, "id"), width, threshold, _WHOLE, parts)
    return few.unionByName(_across(_apart(whole, groups), threshold, _WHOLE)).distinct()


def _only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``docs`` without most of those whose ``id`` is not in ``ids``.

    A join on ids would shuffle every text to find the few it needs. A bitmap of
    hashed ids, of the same size for any corpus, drops the others at the scan.
    The more ids there are, the more other documents pass, so a join must follow.
    """
    place = F.pmod(F.xxhash64("id"), F.lit(_MARKS))
    block, bit = F.shiftright(place, 15), place.bitwiseAND(F.lit(32767))
    marks = ids.select(block.alias("_block"), bit.alias("_bit")).groupBy("_block").agg(F.bitmap_construct_agg("_bit").alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (bit / 8).cast("int") + 1, 1)), 16, 10).cast("int")
    return (docs.join(F.broadcast(marks), block == F.col("_block"))
            .where(F.getbit(byte, (bit % 8).cast("int")) == 1).select(docs.columns))


def confirmed(pairs: DataFrame, docs: DataFrame, width: int, threshold: float, sketch: int = SKETCH) -> DataFrame:
    """Those pairs ``a``, ``b`` whose full sets are similar enough."""
    percent = round(100 * threshold)
    bound = threshold - 4 * (threshold * (1 - threshold) / sketch) ** 0.5

    def similar(x: np.ndarray, y: np.ndarray) -> bool:
        if len(x) > sketch and len(y) > sketch:
            union = np.union1d(x[:sketch], y[:sketch])[:sketch]
            if np.isin(union, np.intersect1d(x[:sketch], y[:sketch], True), True).mean() < bound:
                return False
        both = len(np.intersect1d(x, y, assume_unique=True))
        return 100 * both >= percent * (len(x) + len(y) - both)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets: dict[int, np.ndarray] = {}
            for side in "ab":
                ids, first = np.unique(batch.column(side).to_numpy(), return_index=True)
                texts = batch.column(f"text_{side}").take(pa.array(first))
                for at, part in slices(texts):
                    sets.update(zip(ids[at:at + len(part)].tolist(), shingle_sets(part, width)))
            a, b = batch.column("a").to_pylist(), batch.column("b").to_pylist()
            keep = [similar(sets[x], sets[y]) for x, y in zip(a, b)]
            yield pa.RecordBatch.from_pydict({k: batch.column(k).filter(pa.array(keep, pa.bool_())) for k in "ab"})

    pairs = pairs.checkpoint()
    docs = _only(docs, pairs.select(F.explode(F.array("a", "b")).alias("id")))
    side = {x: docs.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")) for x in "ab"}
    return pairs.join(side["b"], "b").join(side["a"], "a").select("a", "b", "text_a", "text_b").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 4,
                    threshold: float = 0.8, sketch: int = SKETCH) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``threshold``.

    Returns one row for each id: the id, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links) and ``kept`` (whether it is that id).
    Null and empty texts have no shingles and link with nothing. Rows without
    an id are left out. Rows that repeat an id count as one document, with the
    largest of their texts. An empty table gives an empty result.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    docs = id_and_text(docs, id_col, text_col).where("id IS NOT NULL")
    sets = _sets(docs, width).groupBy("id").agg(F.max(F.struct("size", "digest")).alias("s")).select("id", "s.*")
    copies = sets.where("size > 0").groupBy("digest").agg(F.min("id").alias("first"))

    lists = _rare_values(docs, width, threshold, sketch, part_count(docs)).checkpoint()
    links = confirmed(_to_centres(lists, threshold), docs, width, threshold, sketch).checkpoint()
    # What is left are links between the components found so far.
    more = confirmed(candidates(docs, lists, components(links), width, threshold, sketch), docs, width, threshold, sketch)

    groups = components(links.unionByName(more))
    first = F.coalesce("component", "first", "id")
    return (sets.join(copies, "digest", "left").join(groups.withColumnRenamed("id", "first"), "first", "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), first.alias("component_id"),
                    (F.col("id") == first).alias("kept")))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
