"""Values at list prices and record lineage, compared with plain Python."""

import gzip
import re
from collections import defaultdict

from snapfeed.plans import lookups, records
from snapfeed.plans.common import history


def test_lineage_points_at_the_delivered_bytes(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    files = {(r.entry_id, r.file_path): r.content for r in spark.read.parquet(f"{root}/contents.parquet").collect()}
    rows = records.entry_lineage(spark, root).collect()
    assert len(rows) == records.text_snapshots(spark, root).count() > 0
    for r in rows:
        data = bytes(files[r.entry_id, r.file_path])
        data = gzip.decompress(data) if r.file_path.endswith(".gz") else data
        assert data[r.byte_offset:r.byte_offset + r.n_bytes].decode("utf-8", errors="replace") == r.value
        assert r.version_ms <= r.last_tick_ms


def test_values_at_list_prices(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    h = history(spark, root)
    feeds = {r.feed_id: r for r in h.settings.collect()}
    mtime = {r.entry_id: r.mtime_ms for r in h.admitted.collect()}
    prices = {}
    for r in h.records.collect():
        feed = feeds[r.feed_id]
        key, _, rest = r.value.partition("\t" if feed.payload_format == "keyvalue" else feed.field_sep)
        parts = rest.split(feed.field_sep)
        if len(parts) > 1 and re.fullmatch(r"[0-9]+\.[0-9]{2}", parts[0]) and re.fullmatch("[A-Z]{3}", parts[1]):
            place = (mtime[r.entry_id], r.entry_id, r.file_path, r.record_no)
            at = (r.feed_id, r.version_ms, key)
            prices[at] = max(prices.get(at, ((),)), (place, parts[1], int(parts[0].replace(".", ""))))
    want = defaultdict(lambda: [0, 0, 0])
    for r in lookups.resolve_lookups(h).selectExpr("*", "cast(event_ts as date) as day").collect():
        _, currency, cents = prices.get((r.feed_id, r.version_ms, r.lookup_key), (None, "none", 0))
        total = want[r.feed_id, r.day, currency]
        for i, x in enumerate((1, r.qty or 0, (r.qty or 0) * cents)):
            total[i] += x
    got = {tuple(r[:3]): list(r[3:]) for r in lookups.value_lookups_at_list_price(spark, root).collect()}
    assert got == want and {"none"} < {currency for _, _, currency in got}


def test_lookups_are_dealt_out_before_resent_ones_are_dropped(spark, data_dir):
    plan = lookups.resolve_lookups(history(spark, f"{data_dir}/sf0.001"))._jdf.queryExecution().executedPlan().toString()
    dealt = plan[plan.index("Exchange hashpartitioning(lookup_id"):]
    assert "Aggregate" not in dealt[:dealt.index("FileScan")]
