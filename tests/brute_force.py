"""Tick-by-tick reference simulation of admission, in plain Python.

It walks every feed's counted listings in tick order, shows each path's
latest visible entry, applies the admission tests literally and keeps the
set of remembered paths, releasing a version at
``next_version + retain - slide``. Slow but obviously faithful; the
tests compare the set-based Spark jobs against it on small tables.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pandas as pd


def _ceil_to(x: int, step: int) -> int:
    return -((-x) // step) * step


def feed_params(f) -> dict:
    slide = int(f.slide_ms)
    rem = 60000 if pd.isna(f.min_remember_ms) else int(f.min_remember_ms)
    r = _ceil_to(rem, slide)
    retain_raw = r if pd.isna(f.retain_ms) else int(f.retain_ms)
    retain = _ceil_to(max(r, retain_raw), slide)
    floor = int(f.start_ms) if bool(f.new_files_only) else 0
    first = (int(f.start_ms) // slide) * slide + slide
    return dict(slide=slide, r=r, retain=retain, floor=floor, first=first,
                name_filter=None if f.name_filter is None or (isinstance(f.name_filter, float) and math.isnan(f.name_filter)) else f.name_filter)


def counted(listing: pd.DataFrame) -> pd.DataFrame:
    la = listing.drop_duplicates(["feed_id", "tick_ms", "run_ms"])
    idx = la.groupby(["feed_id", "tick_ms"])["run_ms"].idxmax()
    return la.loc[idx].sort_values(["feed_id", "tick_ms"])


def name_ok(name: str, pattern) -> bool:
    import regex
    if pattern is None:
        return not name.startswith(".")
    return regex.fullmatch(pattern, name) is not None


def simulate(feeds: pd.DataFrame, entries: pd.DataFrame, listing: pd.DataFrame,
             override_ticks: dict | None = None, slide_override: dict | None = None):
    """Return (statuses: entry_id -> (status, tick), versions: feed -> sorted list)."""
    entries = entries.drop_duplicates(["entry_id"])
    entries = entries[entries.feed_id.isin(feeds.feed_id)].copy()
    entries["vis"] = entries.visible_ms.fillna(entries.mtime_ms).astype("int64")
    cnt = counted(listing)
    statuses: dict[int, tuple] = {}
    versions: dict[int, list] = {}
    for f in feeds.itertuples():
        p = feed_params(f)
        if slide_override and f.feed_id in slide_override:
            s = slide_override[f.feed_id]
            f2 = f._replace(slide_ms=s)
            p = feed_params(f2)
        fe = entries[entries.feed_id == f.feed_id].sort_values(["vis", "entry_id"])
        if override_ticks is not None:
            fticks = override_ticks.get(f.feed_id, [])
        else:
            ft = cnt[cnt.feed_id == f.feed_id]
            fticks = list(zip(ft.tick_ms.astype("int64"), ft.run_ms.astype("int64"), ft.ok.astype(bool)))
        if not fticks:
            for e in fe.itertuples():
                pass
            continue
        by_path = defaultdict(list)
        for e in fe.itertuples():
            by_path[e.path].append(e)
        vers = [p["first"]]
        remembered: dict[str, int] = {}  # path -> version that admitted it
        waiting: dict[int, object] = {}
        judged: set = set()
        shown_ever = set()

        def released(v):
            i = vers.index(v)
            if i + 1 >= len(vers):
                return None
            return vers[i + 1] + p["retain"] - p["slide"]

        for tick, run, ok in fticks:
            if not ok:
                continue
            admitted_now = False
            new_acc = []
            for path, lst in by_path.items():
                shown = None
                for e in lst:
                    if e.vis <= run:
                        shown = e
                if shown is None:
                    continue
                e = shown
                if tick < e.mtime_ms:
                    continue
                if e.entry_id in statuses:
                    continue
                rem_v = remembered.get(path)
                is_rem = False
                if rem_v is not None:
                    rel = released(rem_v)
                    is_rem = rel is None or tick <= rel
                if e.entry_id in waiting:
                    if is_rem:
                        continue
                    if e.mtime_ms <= tick - p["r"]:
                        statuses[e.entry_id] = ("late", tick)
                        del waiting[e.entry_id]
                    else:
                        statuses[e.entry_id] = ("accepted", tick)
                        del waiting[e.entry_id]
                        new_acc.append(e)
                    continue
                if not name_ok(e.name, p["name_filter"]):
                    statuses[e.entry_id] = ("filtered", tick)
                elif e.mtime_ms <= p["floor"]:
                    statuses[e.entry_id] = ("before_start", tick)
                elif e.mtime_ms <= tick - p["r"]:
                    statuses[e.entry_id] = ("late", tick)
                elif is_rem:
                    waiting[e.entry_id] = e
                else:
                    statuses[e.entry_id] = ("accepted", tick)
                    new_acc.append(e)
            for e in new_acc:
                remembered[e.path] = tick
                admitted_now = True
            if admitted_now and vers[-1] != tick:
                vers.append(tick)
        for eid in waiting:
            statuses[eid] = ("already_seen", None)
        for path, lst in by_path.items():
            for i, e in enumerate(lst):
                if e.entry_id not in statuses:
                    statuses[e.entry_id] = ("superseded" if i + 1 < len(lst) else "pending", None)
        versions[f.feed_id] = sorted(set(vers))
    return statuses, versions
