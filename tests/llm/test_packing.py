"""Packing against direct encoding. All texts are made up for the tests."""

import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from snapfeed.llm import packing


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], packing.VOCABULARY), encoding="utf-8") as file:
        return file.read()


def direct(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.encode_special_tokens = True
    return [x.ids for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def test_parts_of_words_encode_like_whole_texts(vocabulary):
    rng = random.Random(1)
    odd = ["a", "B", "É", "é", "J̌", "'", "'s", "'LL", " ", "\n", "\xa0", "1", "23", "!", "—", "İ", "Σ", "日本", "<|endoftext|>", "\0", "\x1c", "̸", "🙂"]
    texts = ["".join(rng.choices(odd, k=rng.randint(0, 30))) for _ in range(3000)]
    data, start, end, text = packing.word_parts(pa.array(texts))
    found = [[] for _ in texts]
    for i, ids in zip(text, direct(vocabulary, [data.tobytes()[a:b].decode() for a, b in zip(start, end)])):
        found[i] += ids
    assert found == direct(vocabulary, texts)


def test_search_empties_bins_that_best_fit_leaves():
    rng = np.random.default_rng(5)
    saved = 0
    for _ in range(200):
        # Bins of 98 cut in three, so that nearly all free space is needed.
        length = np.concatenate([np.diff(np.r_[0, np.sort(rng.choice(np.arange(1, 98), 2, replace=False)), 98]) for _ in range(rng.integers(1, 30))])
        bins = packing.fill_bins(length, 100)
        assert np.bincount(bins, length).max() <= 100
        saved += len(set(packing._best_fit(length, 100).tolist())) - len(set(bins.tolist()))
        assert saved >= 0
    assert saved > 0


def test_sequences_hold_every_piece_once(spark, vocabulary):
    rng = random.Random(2)
    rows = [(i, " ".join(rng.choices(["one", "Two", "x9!", "é"], k=rng.randint(0, 60)))) for i in range(300)]
    rows += [(1, "one"), (1, "one"), (None, "no id"), (901, None), (902, ""), (903, " \n"), (904, "word " * 30_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"id": F.lit("x"), "length": F.lit(0), "piece": F.lit(None).cast("int")})
    pieces = packing.token_pieces(docs, vocabulary, size=128, keep_ids=True)
    packed = packing.pack(pieces, 128, group=50).checkpoint()
    by_sequence, texts = {}, {}
    for r in packed.collect():
        by_sequence.setdefault(r.sequence_id, []).append((r.offset, r.length))
        texts.setdefault(r.doc_id, []).append((r.piece, r.start, bytes(r.ids)))
    for places in by_sequence.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [0, *ends[:-1]] == [at for at, _ in sorted(places)] and ends[-1] <= 128
    used, tokens = len(by_sequence), sum(n for places in by_sequence.values() for _, n in places)
    assert used <= -(-tokens // 128) + 2
    for (i, text), ids in zip(rows, direct(vocabulary, [t or "" for _, t in rows])):
        whole = np.array([*ids, 1], "<u4").tobytes()
        if i != 1:
            assert b"".join(x for _, _, x in sorted(texts[i])) == whole
            assert all(start == piece * 128 for piece, start, _ in texts[i])
    assert len(texts[1]) >= 3
    assert sum(len(r.ids) for r in packing.sequences(packed).collect()) == 4 * tokens
    assert packing.pack(pieces.limit(0)).collect() == []
