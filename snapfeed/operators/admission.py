"""Admission: which directory entries become part of a version, and when.

An entry is judged at the first successful listing tick at or after its
mtime that shows it (a listing shows the latest visible entry of a path).
The tests, in order: the name filter (``filtered``), the new-files-only
floor (``before_start``), the remember window (``late``), path memory
(``already_seen``), otherwise ``accepted``. An entry that no listing shows
is ``superseded`` when a later entry of its path exists, else ``pending``.

Everything except path memory is a per-entry computation joined to the
tick index. Path memory couples entries of the same path through the
feed's versions: a remembered path is forgotten when its version is
released, which depends on the next version of the feed. Since a decision
at tick t only depends on versions before t, the coupled part is solved
by a fixed-point iteration over the entries of repeated paths only; each
round is a handful of equality joins and one window per path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapfeed.operators.ticks import first_tick_run_at_least, next_ok_tick
from snapfeed.session import saved


def clean_entries(entries: DataFrame, feeds: DataFrame) -> DataFrame:
    """One row per entry_id of a known feed, with its effective visibility."""
    return (
        entries.dropDuplicates(["entry_id"])
        .join(feeds.select("feed_id"), "feed_id", "left_semi")
        .withColumn("vis_ms", F.coalesce(F.col("visible_ms"), F.col("mtime_ms")))
    )


def name_passes(name="name", name_filter="name_filter"):
    """The entry filter: a feed's own pattern, matched against the whole
    name, or else the default rule that rejects names starting with '.'."""
    full = F.concat(F.lit("\\A(?:"), F.col(name_filter), F.lit(")\\z"))
    return F.when(F.col(name_filter).isNull(), ~F.col(name).startswith(".")).otherwise(
        F.regexp(F.col(name), full))


def _least(columns: list[Column]) -> Column:
    return F.least(*columns) if len(columns) > 1 else columns[0]


def showing_ranges(entries: DataFrame, settings: DataFrame, lanes: list[tuple[DataFrame, DataFrame]], checkpoint) -> DataFrame:
    """Per entry, the successful ticks that show it.

    ``lanes`` holds the ticks of each lane and their grid. In lane i the entry shows
    from tick ``from_i`` on, the first whose run saw it, until ``end_i``, the first
    whose run already saw the next entry of the same path (null when there is
    none). ``t0_ms`` is the first tick at or after the mtime that shows the entry,
    ``lo_ms`` the same as if its path were never written again, and ``seen_from_ms``
    the first tick whose run saw it regardless of its mtime.
    """
    by_path = Window.partitionBy("feed_id", "path").orderBy("vis_ms", "entry_id")
    e = (
        entries
        .withColumn("vnext_ms", F.lead("vis_ms").over(by_path))
        .withColumn("has_later", F.lead("entry_id").over(by_path).isNotNull())
        .withColumn("path_rank", F.row_number().over(by_path))
        .withColumn("n_path_entries", F.count(F.lit(1)).over(Window.partitionBy("feed_id", "path")))
        .join(settings.select("feed_id", "slide_ms", "r_ms", "floor_ms", "retain_eff_ms",
                              "first_tick_ms", "name_filter"), "feed_id")
    )
    for i, (okt, grid) in enumerate(lanes):
        okt_s = okt.join(F.broadcast(settings.select("feed_id", "slide_ms")), "feed_id")  # feeds are few, ticks many
        e = next_ok_tick(e, grid, "mtime_ms", f"mtime_next_{i}")
        e = first_tick_run_at_least(e, okt_s, ["entry_id"], "vis_ms", f"from_{i}")
        e = first_tick_run_at_least(e, okt_s, ["entry_id"], "vnext_ms", f"end_{i}")
        # An entry that no listing saw, or dated after the last tick, has no tick yet.
        e = e.withColumn(f"lo_{i}", F.when(F.col(f"mtime_next_{i}").isNotNull() & F.col(f"from_{i}").isNotNull(),
                                           F.greatest(f"mtime_next_{i}", f"from_{i}")))
        if len(lanes) > 1:  # the lookups join the entries with themselves
            e = checkpoint(e)
    each = range(len(lanes))
    shown = [F.when(F.col(f"end_{i}").isNull() | (F.col(f"lo_{i}") < F.col(f"end_{i}")), F.col(f"lo_{i}")) for i in each]
    return (e.withColumns({"lo_ms": _least([F.col(f"lo_{i}") for i in each]), "t0_ms": _least(shown),
                           "seen_from_ms": _least([F.col(f"from_{i}") for i in each])})
            .drop(*(f"{x}_{i}" for i in each for x in ("mtime_next", "lo"))))


def base_status(e: DataFrame) -> DataFrame:
    """Status at the judging tick, before path memory is considered."""
    passes = name_passes()
    return e.withColumn("passes_filter", passes).withColumn(
        "base_status",
        F.when(F.col("t0_ms").isNull(),
               F.when(F.col("has_later"), F.lit("superseded")).otherwise(F.lit("pending")))
        .when(~F.col("passes_filter"), F.lit("filtered"))
        .when(F.col("mtime_ms") <= F.col("floor_ms"), F.lit("before_start"))
        .when(F.col("mtime_ms") <= F.col("t0_ms") - F.col("r_ms"), F.lit("late"))
        .otherwise(F.lit("candidate")),
    )


def _first_showing_at_or_after(df: DataFrame, lanes: list[tuple[DataFrame, DataFrame]], at_col: str, out_col: str) -> DataFrame:
    """First tick >= ``at_col``, itself at or after the mtime, that shows the entry, or null."""
    found = []
    for i, (_, grid) in enumerate(lanes):
        df = next_ok_tick(df, grid, at_col, f"_next_{i}")
        t = F.greatest(f"_next_{i}", f"from_{i}")
        found.append(F.when(F.col(f"_next_{i}").isNotNull() & F.col(f"from_{i}").isNotNull()
                            & (F.col(f"end_{i}").isNull() | (t < F.col(f"end_{i}"))), t))
    return df.withColumn(out_col, _least(found)).drop(*(f"_next_{i}" for i in range(len(lanes))))


def _versions_with_release(fixed_versions: DataFrame, chain_acc: DataFrame, settings: DataFrame) -> DataFrame:
    versions = fixed_versions.unionByName(
        chain_acc.where(F.col("acc_ms").isNotNull()).select("feed_id", F.col("acc_ms").alias("version_ms"))
    ).distinct()
    w = Window.partitionBy("feed_id").orderBy("version_ms")
    return (
        versions.withColumn("next_version_ms", F.lead("version_ms").over(w))
        .join(settings.select("feed_id", "slide_ms", "retain_eff_ms"), "feed_id")
        .withColumn("released_ms",
                    F.col("next_version_ms") + F.col("retain_eff_ms") - F.col("slide_ms"))
        .select("feed_id", "version_ms", "next_version_ms", "released_ms")
    )


def _remembered_since(chain: DataFrame) -> DataFrame:
    """Add ``prev_acc_ms``: when the entry's path was last admitted before ``ask_ms``,
    through any other entry."""
    moments = F.array(F.struct(F.col("acc_ms").alias("at"), F.col("acc_ms").alias("acc"), F.lit(False).alias("asks")),
                      F.struct(F.col("ask_ms").alias("at"), F.lit(None).cast("long").alias("acc"), F.lit(True).alias("asks")))
    by_tick = Window.partitionBy("feed_id", "path").orderBy("_m.at")
    before = F.last("_m.acc", ignorenulls=True).over(by_tick.rangeBetween(Window.unboundedPreceding, -1))
    latest = F.last(F.when(F.col("_m.acc").isNotNull(), F.struct("_m.acc", "_before")), ignorenulls=True)
    return (chain.withColumn("_m", F.explode(moments)).where(F.col("_m.at").isNotNull() | F.col("_m.asks"))
            .withColumn("_before", before)
            .withColumn("_latest", latest.over(by_tick.rangeBetween(Window.unboundedPreceding, -1))).where("_m.asks")
            .withColumn("prev_acc_ms", F.when(F.col("_latest.acc") == F.col("acc_ms"), F.col("_latest._before"))
                        .otherwise(F.col("_latest.acc"))).drop("_m", "_before", "_latest"))


def _resolve_chain(chain: DataFrame, vrel: DataFrame, lanes: list[tuple[DataFrame, DataFrame]], checkpoint) -> DataFrame:
    """One round: decide every repeated-path entry given the current versions.

    An entry asks at its judging tick whether its path is still remembered. If so, it
    asks again at the first tick that shows it once the path is forgotten. With
    listings in order no other entry of the path can be admitted in between.
    """
    c = chain.withColumn("ask_ms", F.when(F.col("base_status") == "candidate", F.col("t0_ms")))
    moved = True
    while moved:
        c = _remembered_since(c).join(
            vrel.select("feed_id", F.col("version_ms").alias("prev_acc_ms"), F.col("released_ms").alias("prev_rel_ms")),
            ["feed_id", "prev_acc_ms"], "left")
        c = _first_showing_at_or_after(c.withColumn("_forget_at", F.col("prev_rel_ms") + 1), lanes, "_forget_at", "_forget_ms")
        free = F.col("prev_acc_ms").isNull() | F.coalesce(F.col("ask_ms") > F.col("prev_rel_ms"), F.lit(False))
        c = c.withColumn("_asked_ms", F.col("ask_ms")).withColumn("ask_ms", F.when(free, F.col("ask_ms")).otherwise(F.col("_forget_ms")))
        if len(lanes) > 1:
            c = checkpoint(c)
        moved = len(lanes) > 1 and not c.where(F.col("ask_ms") > F.col("_asked_ms")).isEmpty()
        c = c.drop("_forget_at", "_forget_ms", "_asked_ms", "prev_acc_ms", "prev_rel_ms")
    status = (
        F.when(F.col("base_status") != "candidate", F.col("base_status"))
        .when(F.col("ask_ms").isNull(), F.lit("already_seen"))
        # A remembered entry is judged again once its path is forgotten.
        .when((F.col("ask_ms") > F.col("t0_ms")) & (F.col("mtime_ms") <= F.col("ask_ms") - F.col("r_ms")), F.lit("late"))
        .otherwise(F.lit("accepted"))
    )
    return (c.withColumn("status", status)
            .withColumn("tick_ms", F.when(F.col("base_status") == "candidate", F.col("ask_ms")).otherwise(F.col("t0_ms")))
            .withColumn("new_acc_ms", F.when(F.col("status") == "accepted", F.col("tick_ms"))).drop("ask_ms"))


def judge(entries: DataFrame, settings: DataFrame, lanes: list[tuple[DataFrame, DataFrame]], grid: DataFrame,
          checkpoint=None, known: tuple[DataFrame, DataFrame] | None = None) -> tuple[DataFrame, DataFrame]:
    """Judge every entry; return (judged entries, versions).

    judged: one row per entry with status, tick_ms and the showing range.
    versions: (feed_id, version_ms) for first ticks and admitting ticks.
    ``lanes`` pairs the ticks of each lane of runs with their grid.
    ``checkpoint`` cuts lineage between rounds (``session.saved`` when not given).
    ``known`` holds decisions and versions of earlier ticks, which ``lanes`` then leaves
    out: ``entry_id``, ``known_status`` (null while open) and ``known_ms``, the tick of the
    decision or, for an open entry, the first tick that showed it.
    """
    cp = checkpoint or saved
    e = showing_ranges(entries, settings, lanes, cp)
    if known:
        e = e.join(known[0], "entry_id", "left").withColumn("t0_ms", F.coalesce("known_ms", "t0_ms"))
        e = base_status(e).withColumn("base_status", F.coalesce("known_status", "base_status")).drop("known_status", "known_ms")
    else:
        e = base_status(e)
    e = cp(e)

    single = e.where(F.col("n_path_entries") < 2)
    chain = e.where(F.col("n_path_entries") >= 2)
    first_ticks = settings.join(grid.groupBy("feed_id").agg(F.min("grid_ms")), "feed_id", "left_semi").select(
        "feed_id", F.col("first_tick_ms").alias("version_ms"))
    fixed_versions = first_ticks.unionByName(
        single.where(F.col("base_status") == "candidate").select(
            "feed_id", F.col("t0_ms").alias("version_ms"))
    )
    if known:
        fixed_versions = fixed_versions.unionByName(known[1])
    fixed_versions = cp(fixed_versions.distinct())

    chain = cp(chain.withColumn("acc_ms", F.when(F.col("base_status").isin("candidate", "accepted"), F.col("t0_ms"))))
    resolved = None
    changed = True
    while changed:  # each round settles at least the earliest tick still open
        vrel = _versions_with_release(fixed_versions, chain.select("feed_id", "acc_ms"), settings)
        resolved = cp(_resolve_chain(chain, vrel, lanes, cp))
        changed = not resolved.where(~F.col("acc_ms").eqNullSafe(F.col("new_acc_ms"))).isEmpty()
        chain = resolved.drop("acc_ms", "status", "tick_ms").withColumnRenamed(
            "new_acc_ms", "acc_ms")

    single_out = single.withColumn(
        "status", F.when(F.col("base_status") == "candidate", F.lit("accepted")).otherwise(F.col("base_status"))
    ).withColumn("tick_ms", F.col("t0_ms"))
    chain_out = resolved.select(*single_out.columns)
    judged = single_out.unionByName(chain_out)
    versions = fixed_versions.unionByName(
        chain_out.where(F.col("status") == "accepted").select("feed_id", F.col("tick_ms").alias("version_ms"))
    ).distinct()
    return judged, versions
