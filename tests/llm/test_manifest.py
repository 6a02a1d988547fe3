"""Manifests against a literal construction. All rows are made up for the tests."""

import hashlib

import pytest
from pyspark.sql import functions as F

from snapfeed.llm.manifest import audited_documents, fold, manifest, proof_digest, row_digest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def tree(leaves):
    """The top of a list of digests, and each one's siblings by level."""
    under, siblings = [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(leaves) > 1:
        runs = [range(i, min(i + 3, len(leaves))) for i in range(0, len(leaves), 3)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    siblings[leaf].append(([leaves[j] for j in run if j < i], [leaves[j] for j in run if j > i]))
        leaves, under = [digest(*(leaves[i] for i in run)) for run in runs], [[x for i in run for x in under[i]] for run in runs]
    return leaves[0], siblings


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row[1], []).append(row)
    sources = sorted(by_source, key=lambda x: (x is not None, (x or "").encode()))
    tops, found = [], []
    for source in sources:
        leaves = sorted(((r[0] is not None, r[0] or 0, digest(*map(field, r))), r) for r in by_source[source])
        top, siblings = tree([key[2] for key, _ in leaves])
        tops.append(top)
        found += [(row[0], key[2], top, source, path) for (key, row), path in zip(leaves, siblings)]
    root, above = tree(tops)
    above = dict(zip(sources, above))
    return sorted(str((i, leaf, top, root, digest(*(x for a, b in path + above[source] for x in a + b))))
                  for i, leaf, top, source, path in found)


@pytest.mark.parametrize("sizes", [[1], [3, 1], [250, 9, 10, 1, 28]])
def test_equals_literal_construction(spark, sizes):
    rows = [(i * 7 % 1000 + 1000 * s, None if s == 1 else f"s{s}é", "en", i, f"text {i}\n") for s, n in enumerate(sizes) for i in range(n)]
    rows += [(None, "odd", None, None, None), (5, "odd", "", 0, ""), (5, "odd", "", 0, ""), (6, "odd", "en", 1, "long " * 50_000)] if len(sizes) > 3 else []
    docs = spark.createDataFrame(rows, SCHEMA).withColumns({"digest": F.lit(1), "pos": F.lit("x"), "row": F.lit(None).cast("int")})
    leaf = row_digest(*(F.col(x) for x in ("doc_id", "source", "lang", "n_chars", "text")))
    proved = manifest(docs.repartition(5), leaf, "source", "doc_id", F.col("doc_id"))
    got = proved.select("doc_id", *(F.lower(F.hex(x)) for x in ("leaf", "subroot", "root")), proof_digest(F.col("proof")),
                        fold(F.col("leaf"), F.col("proof"))).collect()
    assert sorted(str(tuple(r[:5])) for r in got) == expected(rows)
    assert all(r[5] == r[3] for r in got)


def test_edits_are_found_and_empty_tables_pass(spark, tmp_path):
    rows = [(i, f"s{i % 3}", "en", 3, "a\nb" if i % 2 else "a b") for i in range(40)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/some/documents.parquet")
    edited = spark.range(40).where("crc32(cast(id as string)) % 2 = 0 and id % 2 = 1").collect()
    got = audited_documents(spark, f"{tmp_path}/some").where("not verified").collect()
    assert {r.doc_id for r in got} == {r.id for r in edited} != set()
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/none/documents.parquet")
    assert audited_documents(spark, f"{tmp_path}/none").collect() == []
