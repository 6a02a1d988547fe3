"""Record reader cases: line endings, delimiters, gzip, BOM, invalid bytes."""

import gzip
import random
import re

from pyspark.sql import functions as F

from snapfeed.sources.reader import file_records, read_records, record_spans


def values(content, path="f.txt", delim=None):
    return file_records(content, path, delim)["value"].to_pylist()


def test_line_endings_bom_blank_and_invalid_bytes():
    data = b"\xef\xbb\xbfa\r\nb\rc\n\nd\xff\ne"
    assert values(data) == ["a", "b", "c", "", "d�", "e"]


def test_final_terminator_and_empty_file():
    assert values(b"x\n") == ["x"]
    assert values(b"x\r\n") == ["x"]
    assert values(b"") == []
    assert values(b"\xef\xbb\xbf") == []
    assert values(b"\n") == [""]


def test_custom_delimiter_keeps_line_breaks():
    assert values(b"a;b\nc;", delim=";") == ["a", "b\nc"]
    assert values(b"a;b\r\nc", delim=";") == ["a", "b\r\nc"]


def test_gzip_is_decompressed():
    assert values(gzip.compress(b"g1\ng2\n"), path="g.txt.gz") == ["g1", "g2"]


def test_invalid_sequence_is_one_replacement_and_raw_kept():
    table = file_records(b"ok\nbad\xe2\x82\nfine \xc3\xa9\n", "f.txt", None).drop_columns("record_no")
    recs = [tuple(r.values()) for r in table.to_pylist()]
    assert recs[0] == ("ok", None, 0, 2)
    assert recs[1] == ("bad�", b"bad\xe2\x82", 3, 5)
    assert recs[2] == ("fine é", None, 9, 7)


def test_spans_leave_out_terminators():
    starts, ends = record_spans(b"k1\tv1\tv2\r\nk2\n", None)
    assert list(zip(starts, ends)) == [(0, 8), (10, 12)]


def test_spans_equal_a_pattern_search():
    rng = random.Random(3)
    for _ in range(500):
        data, delimiter = bytes(rng.choices(b"\r\n;ab", k=rng.randint(0, 12))), rng.choice([None, b";", b";a", b"aa"])
        start, want = 0, []
        for end in re.finditer(rb"\r\n|\r|\n" if delimiter is None else delimiter, data):
            want.append((start, end.start()))
            start = end.end()
        want += [(start, len(data))] if start < len(data) else []
        assert list(zip(*record_spans(data, delimiter))) == want
        assert values(data, delim=delimiter and delimiter.decode()) == [data[a:b].decode() for a, b in want]


def test_damaged_gzip_gives_all_before_the_damage():
    # Made-up file: whole members, then one that breaks off or is overwritten.
    lines = "".join(f"line {i * i}\n" for i in range(5000)).encode()
    first, second = gzip.compress(b"a\nb\n"), gzip.compress(lines)
    want = ["a", "b", *lines.decode().splitlines()]
    assert values(first + second, path="g.gz") == want
    for damaged in (second[:len(second) // 2], second[:-400] + b"\xff" * 400):
        got = values(first + damaged, path="g.gz")
        assert len(got) > 2000 and got[:-1] == want[:len(got) - 1]
    assert values(b"plain\ntext", path="g.gz") == ["plain", "text"]


def test_reader_on_spark(spark):
    from pyspark.sql import functions as F

    from snapfeed.sources.reader import read_records
    # Made-up file bytes for the test: a directory part, a gzip file and an empty file.
    rows = [(1, 10, 100, "d/p0", b"a\nb\n", None), (1, 10, 101, "g.txt.gz", gzip.compress(b"x\r\ny"), None),
            (1, 10, 102, "e.txt", b"", None), (2, 20, 200, "s.txt", b"1;2;", ";")]
    df = spark.createDataFrame(rows, "feed_id long, version_ms long, entry_id long, file_path string, "
                                     "content binary, record_delimiter string")
    got = sorted((r.entry_id, r.record_no, r.value) for r in read_records(df).collect())
    assert got == [(100, 0, "a"), (100, 1, "b"), (101, 0, "x"), (101, 1, "y"), (200, 0, "1"), (200, 1, "2")]
    assert read_records(df).where(F.col("raw").isNotNull()).count() == 0


def test_files_scanned_by_one_task_are_decoded_by_many(spark):
    text = F.expr("array_join(transform(sequence(1, 20000), x -> sha2(string(x + id * 100000), 256)), '\\n')")
    files = spark.range(0, 12, 1, 1).select(
        F.lit(1).alias("feed_id"), F.lit(10).alias("version_ms"), F.col("id").alias("entry_id"), F.col("id").cast("string").alias("file_path"),
        F.encode(text, "UTF-8").alias("content"), F.lit(None).cast("string").alias("record_delimiter"))
    by_task = read_records(files).groupBy(F.spark_partition_id()).count().collect()
    assert len(by_task) > 1 and sum(r["count"] for r in by_task) == 12 * 20_000
