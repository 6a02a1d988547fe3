"""Late drops, held-back deliveries and merged key histories, on rows made up for the tests."""

import pytest
from snapfeed.plans import records
from snapfeed.plans.common import history


def test_merged_history_equals_the_one_built_anew(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    merged = records.incremental_key_history(spark, root)
    assert {r.origin for r in merged.select("origin").distinct().collect()} == {"stored", "closed", "opened"}
    rows = [sorted((r[0], r[1], r[2], r[3] or 0, r[4]) for r in x.collect()) for x in (merged.drop("origin"), records.key_history_scd2(spark, root))]
    assert rows[0] == rows[1]
