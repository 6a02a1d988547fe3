import tracemalloc

import pyarrow as pa
import pytest

from snapfeed.llm import language_id
from snapfeed.llm.near_duplicates import shingle_sets
from snapfeed.llm.words import slices


@pytest.mark.parametrize("work", [language_id._features, lambda texts: shingle_sets(texts, 5)])
def test_working_memory_stays_small_for_large_batches(work):
    texts = pa.array([" ".join(f"word{i * j % 9973}" for j in range(500)) for i in range(1000)])
    work(texts[:10])  # tables that are made once
    tracemalloc.start()
    for _, part in slices(texts):
        work(part)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 40_000_000
