"""A manifest that proves which rows a dataset held.

Every row becomes a leaf digest. The leaves of a group are hashed in runs of
three, level by level, to the group's root, and the group roots in the same
way to the root of the dataset. A row's proof is the digests beside its path:
with it, anyone who knows the root can check a single row without the rest.

Proofs are found by pointer jumping. Each node first knows the digests beside
it and so the way to its parent. Joining the nodes with themselves then gives
each the way to its ancestor twice as far up, until every leaf reaches the
root: a tree over a billion rows takes five joins.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from snapfeed.session import ensure_checkpoint_dir

FANOUT = 3
LEVELS = 5  # hashed in one pass over the nodes
COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
_NO_STEPS = "cast(array() as array<struct<before: binary, after: binary>>)"


def _hex(digest) -> Column:
    return F.lower(F.hex(digest))


def row_digest(*columns: Column) -> Column:
    """SHA-256 over the columns in turn: ``-`` for null, else the number of
    bytes, ``:`` and the value, so that no two rows run together alike."""
    values = [c.cast("string") for c in columns]
    fields = [F.when(v.isNull(), "-").otherwise(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v)) for v in values]
    return F.unhex(F.sha2(F.concat(*fields), 256))


def fold(leaf: Column, proof: Column) -> Column:
    """The root in hex that a leaf digest and its proof lead to."""
    return F.aggregate(proof, _hex(leaf), lambda got, step: F.sha2(
        F.concat(_hex(step["before"]), got, _hex(step["after"])), 256))


def proof_digest(proof: Column) -> Column:
    """SHA-256 in hex of a proof's digests, from the leaf up and left to right."""
    steps = F.transform(proof, lambda step: F.concat(_hex(step["before"]), _hex(step["after"])))
    return F.sha2(F.array_join(steps, ""), 256)


def _numbered(rows: DataFrame) -> DataFrame:
    """Number rows from 0 in their group in sorted order: ``pos``, of ``n`` rows.

    Rows are sorted over the cluster, so a group may hold most of them. Each
    sorted part counts its rows of each group, and only these counts are summed up.
    """
    order = ["grp", "key", "digest"]
    rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()
    rows = rows.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    before = Window.partitionBy("of").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy("part", F.col("grp").alias("of")).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
              .select(F.col("part").alias("in"), "of", F.sum("rows").over(Window.partitionBy("of")).alias("n"),
                      (F.col("first") - F.coalesce(F.sum("rows").over(before), F.lit(0))).alias("zero")))
    return (rows.join(counts, (F.col("part") == F.col("in")) & F.col("grp").eqNullSafe(F.col("of")))
            .select("grp", "row", "digest", (F.col("at") - F.col("zero")).alias("pos"), "n"))


def _beside(nodes: str) -> Column:
    """The digests before and after node ``i`` in its run, as one step of a proof."""
    parts = [f"slice({nodes}, i - i % {FANOUT} + 1, i % {FANOUT})", f"slice({nodes}, i + 2, {FANOUT} - 1 - i % {FANOUT})"]
    joined = [F.expr(f"aggregate({part}, cast('' as binary), (all, x) -> concat(all, x))") for part in parts]
    return F.array(F.struct(joined[0].alias("before"), joined[1].alias("after")))


def _climb(level: DataFrame) -> DataFrame:
    """Hash up to ``LEVELS`` levels at once: a row for each ``FANOUT ** LEVELS`` nodes.

    ``levels`` holds the digests of each level, ``n`` how many nodes its tree has
    on the last of them. A tree with one node left has reached its top.
    """
    def up(state: Column, _: Column) -> Column:
        nodes = F.element_at(state["levels"], -1)
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(nodes) - 1) / FANOUT).cast("int")), lambda i: F.unhex(F.sha2(
            F.array_join(F.transform(F.slice(nodes, i * FANOUT + 1, F.lit(FANOUT)), _hex), ""), 256)))
        higher = F.struct(F.floor((state["n"] + FANOUT - 1) / FANOUT).alias("n"), F.concat(state["levels"], F.array(runs)).alias("levels"))
        return F.when(state["n"] == 1, state).otherwise(higher)

    start = F.struct("n", F.array(F.transform("run", lambda x: x["digest"])).alias("levels"))
    return (level.groupBy("grp", F.expr(f"pos div {FANOUT ** LEVELS}").alias("pos"), "n")
            .agg(F.sort_array(F.collect_list(F.struct("pos", "digest", "row"))).alias("run"))
            .select("grp", "pos", F.transform("run", lambda x: x["row"]).alias("rows"),
                    F.aggregate(F.sequence(F.lit(1), F.lit(LEVELS)), start, up).alias("up"))
            .select("grp", "pos", "rows", "up.*").checkpoint())


def _trees(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash the rows of every group (``grp``, ``key``, ``digest``, ``row``) to one root.

    Returns ``grp``, ``row``, ``digest``, ``proof`` for each row, and ``grp``,
    ``top`` for each group.
    """
    blocks = _climb(_numbered(rows))
    leaves = (blocks.select("grp", "pos", "levels", F.posexplode("rows").alias("i", "row"))
              .select("grp", "row", F.expr("levels[0][i]").alias("digest"), F.expr(f"pos * {FANOUT ** LEVELS} + i").alias("pos"),
                      F.when(F.size("levels") > 1, _beside("levels[0]")).otherwise(F.expr(_NO_STEPS)).alias("proof")))
    tops, upper, lowest = [], [], 0
    while True:
        nodes = (blocks.select("grp", "pos", F.size("levels").alias("height"), F.posexplode("levels").alias("up", "nodes"))
                 .where(f"up < height - 1 and up + {lowest} > 0")
                 .select("grp", "pos", "up", "nodes", F.posexplode("nodes").alias("i", "digest")))
        upper.append(nodes.select("grp", (F.col("up") + lowest).alias("level"), _beside("nodes").alias("proof"),
                                  F.expr(f"pos * cast(power({FANOUT}, {LEVELS} - up) as long) + i").alias("pos")))
        last = F.expr("element_at(levels, -1)[0]")
        tops.append(blocks.where("n = 1").select("grp", last.alias("top")))
        if blocks.where("n > 1").isEmpty():
            break
        lowest += LEVELS
        blocks = _climb(blocks.where("n > 1").select("grp", "pos", "n", last.alias("digest"), F.lit(None).alias("row")))
    return _jump(leaves, reduce(DataFrame.unionByName, upper), lowest + LEVELS), reduce(DataFrame.unionByName, tops)


def _jump(leaves: DataFrame, upper: DataFrame, height: int) -> DataFrame:
    """Lengthen the leaves' proofs to 1, 2, 4, ... levels until they reach the top.

    ``upper`` has the nodes above the leaves with their way to the parent. Before
    a join at distance d, only levels that are multiples of d are still needed.
    """
    def further(nodes: DataFrame, distance: int, level: Column) -> DataFrame:
        above = upper.select(F.col("grp").alias("of"), F.col("level").alias("on"), F.col("pos").alias("at"), F.col("proof").alias("more"))
        return (nodes.join(above, F.col("grp").eqNullSafe(F.col("of")) & (level + distance == F.col("on"))
                           & (F.expr(f"pos div {FANOUT ** distance}") == F.col("at")), "left")
                .withColumn("proof", F.concat("proof", F.coalesce("more", F.expr(_NO_STEPS)))).drop("of", "on", "at", "more"))

    distance = 1
    while distance < height:
        leaves = further(leaves, distance, F.lit(0))
        upper = further(upper.where(F.col("level") % (2 * distance) == 0), distance, F.col("level")).checkpoint()
        distance *= 2
    return leaves.select("grp", "row", "digest", "proof")


def manifest(rows: DataFrame, digest: Column, group: str, order: str, *keep: Column) -> DataFrame:
    """Digests and proofs of all rows: the columns ``keep``, then ``leaf``,
    ``subroot``, ``root`` (binary) and ``proof``, steps of digests ``before`` and ``after``.

    Leaves stand in order of ``order``, groups in order of ``group``, null first.
    Rows equal in ``order`` stand in order of their digests, so repeated rows are
    leaves of their own and the root never depends on how the rows are stored. An
    empty table gives no rows. ``order`` and ``group`` may be null.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    leaves = rows.select(F.col(group).alias("grp"), F.col(order).alias("key"), digest.alias("digest"), F.struct(*keep).alias("row"))
    proved, subroots = _trees(leaves)
    groups = subroots.select(F.lit(0).alias("grp"), F.col("grp").alias("key"), F.col("top").alias("digest"), F.struct("grp").alias("row"))
    above, roots = _trees(groups)
    root = roots.first()  # one row
    above = above.select(F.col("row.grp").alias("of"), F.col("digest").alias("subroot"), F.col("proof").alias("more"))
    return (proved.join(above, F.col("grp").eqNullSafe(F.col("of")))
            .select("row.*", F.col("digest").alias("leaf"), "subroot", F.lit(bytes(root.top) if root else None).cast("binary").alias("root"),
                    F.concat("proof", "more").alias("proof")))


def audited_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Prove every document against the manifest, after an edit that some suffered.

    Documents whose id has an even checksum are checked as if their line feeds had
    been lost; ``verified`` is false for those that had any.
    """
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    fields = [F.col(c) for c in COLUMNS]
    edited = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    found = F.when(edited, row_digest(*fields[:-1], F.replace("text", F.lit("\n"), F.lit("")))).otherwise(row_digest(*fields))
    proved = manifest(docs, row_digest(*fields), "source", "doc_id", F.col("doc_id"), found.alias("found"))
    return (proved.withColumn("folded_root", fold(F.col("found"), F.col("proof")))
            .select("doc_id", _hex("leaf").alias("leaf"), _hex("subroot").alias("subroot"), _hex("root").alias("root"),
                    proof_digest(F.col("proof")).alias("proof_sha256"), "folded_root",
                    (F.col("folded_root") == _hex("root")).alias("verified")))
