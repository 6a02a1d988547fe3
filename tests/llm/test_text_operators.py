"""Text operators against brute force, round trips and odd rows.

All texts here are made up for the tests.
"""

import hashlib
import math
import os
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from snapfeed.llm import (byte_pairs, decontamination, language_id, language_model, near_duplicates, nearest_vectors,
                          quality, repeated_passages, surrogates, toxicity)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ODD = [(9001, None), (9002, ""), (9003, " \n\t"), (9004, "one"), (9005, "long " * 30_000), (9006, "%%% 12   \x0b"), (None, "no id here")]


def texts(spark, rows):
    """The rows with extra columns whose names clash with the operators' own."""
    return (spark.createDataFrame(rows, "doc_id long, text string")
            .withColumns({"id": F.lit("x"), "size": F.lit(None).cast("int"), "component": F.lit(1), "lang": F.lit("en")}))


def random_texts(seed, n, words="ab cd ef gh ij kl mn op qr st uv wx yz".split(), longest=60):
    rng = random.Random(seed)
    return [(i, " ".join(rng.choices(words, k=rng.randint(0, longest)))) for i in range(n)]


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(3)
    rows = random_texts(1, 40)
    base = [f"w{rng.randrange(10 ** 6)}" for _ in range(300)]
    for i in range(100, 160):  # near copies with up to 12 other words, and exact ones
        copy = list(base)
        for _ in range(rng.randrange(13)):
            copy[rng.randrange(300)] = f"x{rng.randrange(10 ** 6)}"
        rows += [(i, " ".join(copy)), (i + 100, " ".join(copy).upper())]
    rows += ODD
    sets = {}
    for i, text in rows:
        if i is not None:
            w = WORD.findall((text or "").lower())
            sets[i] = {tuple(w[j:j + 4]) for j in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a in sorted(sets):
        for b in sorted(sets):
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * (len(sets[a]) + len(sets[b]) - both) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    got = near_duplicates.near_duplicates(texts(spark, rows)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, len(s), group[i], group[i] == i) for i, s in sets.items()}
    assert len(got) == len(sets)


def test_near_duplicates_on_both_sides_of_the_sketch_size(spark):
    rows = []
    for pair in range(40):  # 256 shingles, all of them among the 320 of the other text
        words = [f"w{pair}x{k}" for k in range(323)]
        rows += [(2 * pair, " ".join(words)), (2 * pair + 1, " ".join(words[:259]))]
    got = near_duplicates.near_duplicates(texts(spark, rows)).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in got} == {(i, 256 if i % 2 else 320, i - i % 2) for i in range(80)}


def test_letters_of_one_form_give_few_candidates(spark, monkeypatch):
    seen = []
    confirmed = near_duplicates.confirmed
    monkeypatch.setattr(near_duplicates, "confirmed", lambda pairs, *more: seen.append(pairs.count()) or confirmed(pairs, *more))
    form = [f"w{k}" for k in range(400)]
    rows = [(i, " ".join(form + [f"own{i}x{k}" for k in range(70)])) for i in range(200)]
    rows += [(200 + i, " ".join(form + [f"own{i}x{k}" for k in range(60)])) for i in range(3)]  # these are links
    got = near_duplicates.near_duplicates(texts(spark, rows)).collect()
    assert {(r.doc_id, r.component_id) for r in got} == {(i, i % 200) for i in range(203)}
    assert sum(seen) < 6 * len(rows)


def test_repeated_passages_equal_brute_force(spark):
    rows = random_texts(2, 80, ["a", "b"], 70) + [r for r in ODD if r[0]]
    words = {i: WORD.findall(text or "") for i, text in rows}
    first = {}
    for i in sorted(words, reverse=True):
        first.update({tuple(words[i][j:j + 13]): i for j in range(len(words[i]) - 12)})
    for r in repeated_passages.remove_repeats(texts(spark, rows)).collect():
        w = words[r.doc_id]
        gone = {k for j in range(len(w) - 12) if first[tuple(w[j:j + 13])] < r.doc_id for k in range(j, j + 13)}
        assert (r.n_words, r.n_removed, r.kept) == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_language_model_base_and_gain(spark):
    rows = random_texts(4, 200, "the cat sat on a mat and the dog ran".split()) + ODD
    got = language_model.score_texts(texts(spark, rows), F.col("doc_id") % 10 != 0, F.col("doc_id") % 10 == 1).collect()
    tokens = [(i, WORD.findall((text or "").lower()) + [None]) for i, text in rows]
    count = Counter(x for i, w in tokens if i is not None and i % 10 for x in w)
    n, v = sum(count.values()), len(count)
    want = Counter((i, len(w), sum(count[x] > 0 for x in w), round(sum(math.log10((count[x] + .1) / (n + .1 * (v + 1))) for x in w), 4)) for i, w in tokens)
    assert Counter((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 4)) for r in got) == want
    assert {r.train_tokens for r in got} == {n}
    assert all(r.score <= 0 for r in got)


def test_held_out_weights_favour_the_better_estimate():
    weights = language_model.learn_weights([(1, 0.0, 90), (1, 2.0, 10), (5, 50.0, 100)])
    assert weights[0] == 0 and weights[1] < 0.05 and weights[5] > 0.95


def test_byte_pairs_round_trip(spark):
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], byte_pairs.RANKS))
    encoder = byte_pairs._encoder(ranks, byte_pairs.PATTERN)
    rng = random.Random(5)
    signs = ["a", "B", "é", "中", " ", "  ", "\n", " ", "　", " ", "'s", "'", "1", "²", "!", "\x1c", "<|endoftext|>", "😀"]
    rows = [(i, "".join(rng.choices(signs, k=rng.randrange(15)))) for i in range(400)] + ODD
    got = byte_pairs.decode(byte_pairs.encode(texts(spark, rows), ranks), ranks).collect()
    want = Counter((i, np.array(encoder.encode_ordinary(text or ""), "<u4").tobytes(), (text or "").encode()) for i, text in rows)
    assert Counter((r.doc_id, bytes(r.ids), bytes(r.decoded)) for r in got) == want


def test_decontamination_finds_copied_items(spark):
    item = " ".join(f"q{i}" for i in range(40))
    edited = item.replace("q39", "other")
    rows = random_texts(6, 30) + ODD + [(500, f"before it {item} after"), (501, edited.upper()), (502, " ".join(item.split()[:20]))]
    items = spark.createDataFrame([(1, item), (2, "too short"), (3, None)], "item_id long, text string")
    got = {(r.doc_id, r.item_id, r.start, round(r.similarity, 3)) for r in decontamination.find_items(texts(spark, rows), items).collect()}
    assert got == {(500, 1, 2, 1.0), (501, 1, 0, round(35 / 37, 3))}


def test_surrogates_keep_identity_and_leave_other_text(spark):
    rows = [(1, "Mrs Anna Smith wrote to Mr Smith at ann.lee@example.com."), (2, "Dr Smith: +1 (434) 555-2368, +14345552368, 10.1.2.3"),
            (3, "Госпожа Анна Иванова"), *ODD]
    got = {r.doc_id: r for r in surrogates.replace_entities(texts(spark, rows), "key").collect()}
    family = re.fullmatch(r"Mrs (\w+na) (\w+) wrote to Mr (\w+) at [a-z]{3}\.[a-z]{3}@[a-z]{7}\.com\.", got[1].text)
    assert family and family[2] == family[3] != "Smith"
    assert got[2].text.startswith(f"Dr {family[2]}: ")
    numbers = [re.sub(r"\D", "", x) for x in got[2].text.split(": ")[1].split(", ")]
    assert numbers[0] == numbers[1] != "14345552368" and "10.1.2.3" not in got[2].text
    assert re.fullmatch("Госпожа [А-Яа-я]+на [А-Яа-я]+", got[3].text) and "Анна" not in got[3].text
    assert {i: got[i].text for i, _ in ODD} == dict(ODD)


def test_people_and_numbers_without_a_title_are_replaced(spark):
    rows = [(1, "Mr Smith came. Later Smith left, and Anna Smith called 434-555-2368. Anna's friends knew."),  # all made up for the test
            (2, "Dr O'Neill, 434.555.2368"), (3, "O'Neill and Smith stay, as no text before named them"),
            (4, "DE89370400440532013000 or DE89 3704 0044 0532 0130 00"), (5, "api key: sk_live_abcdef"), (6, "030 12345678; 06 12 34 56 78"),
            (7, "On 01-02-2020 10 people met in Room 12, and ABOUT 10 MORE CAME LATER")]
    got = {r.doc_id: r for r in surrogates.replace_entities(texts(spark, rows), "key").collect()}
    said = re.fullmatch(r"Mr (\w+) came\. Later (\w+) left, and (\w+na) (\w+) called (\d{3}-\d{3}-\d{4})\. (\w+)'s friends knew\.", got[1].text)
    assert said and said[1] == said[2] == said[4] != "Smith" and said[3] == said[6] != "Anna" and said[5] != "434-555-2368"
    assert got[1].n_replaced == 5
    assert "Neill" not in got[2].text and got[2].text.split(", ")[1].replace(".", "-") == said[5]
    assert [got[i].text for i in (3, 7)] == [rows[2][1], rows[6][1]]
    one, other = got[4].text.split(" or ")
    assert one == other.replace(" ", "") != "DE89370400440532013000"
    assert "sk_live_abcdef" not in got[5].text
    assert re.fullmatch(r"\d{3} \d{8}; \d\d( \d\d){4}", got[6].text) and "345678" not in got[6].text and "12 34" not in got[6].text


def test_many_surrogates_stay_distinct(spark):
    entities = spark.range(3000).selectExpr("'family' AS kind", "concat('Name', id) AS entity", "'' AS gender")
    drawn = surrogates.draw_surrogates(entities, "key")
    assert drawn.select("surrogate").distinct().count() == drawn.count() == 3000


def test_surrogates_never_run_out(spark):
    names = spark.range(70_000).selectExpr("'family' AS kind", "concat('Name', id) AS entity", "'' AS gender")
    digits = spark.range(10).selectExpr("'secret'", "concat('password: *****', id)", "''")
    drawn = surrogates.draw_surrogates(names.union(digits), "key")
    assert drawn.select("surrogate").distinct().count() == drawn.count() == 70_010


def test_secrets_without_latin_letters_are_replaced(spark):
    secrets = ["********", "!?!?!?!?", "Секретный", "秘密秘密秘密"]  # made up for the test
    rows = [(i, f"password: {x}") for i, x in enumerate(secrets)]
    got = {r.doc_id: r.text for r in surrogates.replace_entities(texts(spark, rows), "key").collect()}
    for i, secret in enumerate(secrets):
        assert len(got[i]) == len(rows[i][1]) and not set(got[i][10:]) & set("*!?秘密") and secret not in got[i]
    assert re.fullmatch("password: [А-Я][а-я]{8}", got[2])


def test_secrets_of_any_length_and_case_are_replaced_whole(spark):
    rng = random.Random(12)
    key, digits = "".join(rng.choices("ABCxyz", k=100_000)), "".join(rng.choices("0123456789abcdef", k=300))  # made up for the test
    rows = [(1, f"token={key[:300]} end"), (2, f"{digits} end"), (3, "API_KEY=Abcdefgh end"), (4, "Password: Abcdefgh end"), (5, f"token={key} end")]
    got = {r.doc_id: r.text for r in surrogates.replace_entities(texts(spark, rows), "key").collect()}
    for i, text in rows:
        old, new = (re.split("[=:] ?", x.removesuffix(" end"))[-1] for x in (text, got[i]))
        assert got[i].endswith(" end") and len(got[i]) == len(text)
        assert not any(old[k:k + 8] == new[k:k + 8] for k in range(0, len(old), 8))
    assert got[3][8:] == got[4][10:]  # one secret, one surrogate


def test_disguises_of_any_length_are_restored(spark):
    plain = random_texts(7, 300, "the cat sat on a mat and it was an idiom".split(), 40)
    rows = [(i, text + (" you idiot" if i % 4 == 0 else "")) for i, text in plain]  # made up for the test
    model = toxicity.character_model(texts(spark, rows))
    spaced = " ".join("thecatsatonamatandthecatsatonamatandyouidiot")
    assert toxicity.restore(spaced, model).split() == "the cat sat on a mat and the cat sat on a mat and you idiot".split()

    def features(*batch):
        text, feature = toxicity._word_features(pa.array(batch), model, {})
        return [set(feature[text == i].tolist()) for i in range(len(batch))]
    idiot, = features("idiot")
    stretched = "idi" + "o" * 100 + "t"
    got = features(spaced, stretched, "an i d i o t", "A cat", "you i d i o t", "I sat")
    assert [idiot <= x for x in got] == [True, True, True, False, True, False]


@pytest.mark.parametrize("many", [40, 400])
def test_rare_toxic_words_add_up_in_each_language(spark, many):
    rng = random.Random(13)
    rows, toxic = [], {}
    for i in range(2 * many):
        lang = "abcd"[i % 4]
        toxic[i] = int(i // 4 % 4 == 0)
        words = [f"{lang}{rng.randrange(300)}plain" for _ in range(30)]
        words += [f"{lang}{rng.randrange(many // 8)}bad" for _ in range(8 * toxic[i])]  # made up for the test
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame(list(toxic.items()), "doc_id long, toxic int")
    got = toxicity.score_toxicity(texts(spark, rows), labels, F.col("doc_id") < many).where("held_out").collect()
    for lang in range(4):
        found = [r.predicted for r in got if r.doc_id % 4 == lang and toxic[r.doc_id]]
        assert sum(found) >= 0.8 * len(found)
    assert sum(r.predicted for r in got if not toxic[r.doc_id]) <= 0.05 * many


def test_languages(spark):
    rows = [(i, t) for i, t in random_texts(8, 60, "the with and thing that house".split()) if t]
    other = [(i + 100, t) for i, t in random_texts(9, 60, "der und nicht eine schön straße".split()) if t]
    docs = texts(spark, rows + other + ODD).withColumn("lang", F.when(F.col("doc_id").between(100, 199), "de").otherwise("en"))
    got = {r.doc_id: r for r in language_id.identify_languages(docs, F.col("doc_id") % 4 != 2).collect()}
    assert all(got[i].lang_pred == "en" for i, _ in rows) and all(got[i].lang_pred == "de" for i, _ in other)
    assert all(got[i].lang_pred == "und" and got[i].score == 0 for i in (9001, 9002, 9003, 9006))


def test_pipeline_keeps_rows_without_language_or_own_id(spark, tmp_path):
    rows = [(1, "one text about cats"), (1, "another text about dogs"), (None, "a text without an id"), (None, "ONE text about cats"),
            (3, None), (4, "12 %"), (5, "holds q1 q2 q3 q4 q5 q6 here")]
    spark.createDataFrame([(1, "q1 q2 q3 q4 q5 q6")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("lang", F.lit(None).cast("string"))
    for k, stage in enumerate([corpus_pipeline.identify_language, corpus_pipeline.drop_near_duplicates, corpus_pipeline.drop_benchmark_leaks]):
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{k}")
        docs = spark.read.parquet(f"{tmp_path}/{k}")
    assert Counter((r.doc_id, r.text, r.lang) for r in docs.collect()) == Counter((i, t, "und") for i, t in rows[:3])


def test_nearest_vectors_recall_and_odd_rows(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=(1500, 16)).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000, None), (5001, [0.0] * 16), (5002, [None] * 16), (5003, [1.0]), (5004, [float("nan")] * 16)]
    got = nearest_vectors.nearest_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 20 == 0).collect()
    score = x[::20].astype(float) @ x.T.astype(float)
    score[np.arange(75), np.arange(75) * 20] = -np.inf
    want = {(20 * q, int(i)) for q, s in enumerate(score) for i in np.argsort(-s)[:20]}
    assert len(want & {(r.query_id, r.vec_id) for r in got}) / len(want) >= 0.9
    assert len(got) == 1500


def test_few_vectors_are_all_found_with_ties_by_id(spark):
    rows = [(i, [1.0, float(i // 2)]) for i in range(6)] + [(3, [1.0, 1.0])]  # pairs of equal vectors, one row twice
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumns({"id": F.lit("x"), "cell": F.lit(1), "score": F.lit(None)})
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest_vectors.nearest_vectors(vectors, F.lit(True)).collect()}
    want = {}
    for q in range(6):
        near = sorted((-(1.0 + (q // 2) * (i // 2)), i) for i in range(6) if i != q)
        want |= {(q, k): (i, -score) for k, (score, i) in enumerate(near, 1)}
    assert got == want
    assert nearest_vectors.nearest_vectors(vectors.limit(0), F.lit(True)).count() == 0


def test_quality_without_ratings_is_unknown(spark):
    ratings = spark.createDataFrame([], "doc_id long, grade int")
    got = quality.grade_texts(texts(spark, ODD), ratings).collect()
    assert len(got) == len(ODD) and {(r.expected_grade, r.tail, r.selected) for r in got} == {(None, None, None)}
    assert quality.grade_texts(texts(spark, ODD).limit(0), ratings).count() == 0


def test_quality_grades_follow_the_ratings(spark):
    good = [(i, t + " fine") for i, t in random_texts(10, 100)]
    poor = [(i + 100, t + " spam### spam###") for i, t in random_texts(11, 100)]
    ratings = spark.createDataFrame([(i, 2 if i % 2 else 1) for i, _ in good] + [(i, 0) for i, _ in poor], "doc_id long, grade int")
    got = {r.doc_id: r for r in quality.grade_texts(texts(spark, good + poor + ODD), ratings).collect()}
    assert sum(got[i].selected for i, _ in good) > 95 and sum(got[i].selected for i, _ in poor) < 5
    with pytest.raises(ValueError):
        quality.grade_texts(texts(spark, good), ratings.where("grade = 2"))


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, repeated_passages.remove_repeats, lambda d: language_model.score_texts(d, F.lit(True), F.lit(False)),
    lambda d: surrogates.replace_entities(d, "key"), lambda d: language_id.identify_languages(d, F.lit(True))])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(texts(spark, ODD).limit(0)).count() == 0
