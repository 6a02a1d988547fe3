"""Record reader: the bytes of delivered files become text records.

Behaves like a line reader over each file: gzip files are decompressed, a
leading UTF-8 byte-order mark is dropped, records end at LF, CRLF or a
lone CR (or exactly at the feed's own record delimiter), a final
terminator does not start an empty record, and every invalid UTF-8
sequence becomes one U+FFFD. Nothing is trimmed or deduplicated.

Decoding runs inside Spark tasks via ``mapInArrow``: files are spread over
partitions by Spark and each task emits Arrow batches of records, so no
file content passes through the driver.
"""

from __future__ import annotations

import gzip
import re
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BOM = b"\xef\xbb\xbf"
_BATCH_ROWS = 8192

RECORDS = T.StructType([
    T.StructField("feed_id", T.LongType()),
    T.StructField("version_ms", T.LongType()),
    T.StructField("entry_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("record_no", T.LongType()),
    T.StructField("value", T.StringType()),
    T.StructField("raw", T.BinaryType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("n_bytes", T.LongType()),
])


def gunzip(data: bytes) -> bytes:
    """All members of a gzip file, up to the first damage if there is any.

    A file that does not start like gzip is taken as it is.
    """
    if not data.startswith(b"\x1f\x8b"):
        return data
    try:
        return gzip.decompress(data)
    except (OSError, EOFError, zlib.error):
        out, at = [], 0
    while data.startswith(b"\x1f\x8b", at):
        member = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            while not member.eof and at < len(data):  # small steps lose little before the damage
                out.append(member.decompress(data[at:at + 64]))
                at += 64
        except zlib.error:
            break
        at = min(at, len(data)) - len(member.unused_data)
    return b"".join(out)


def record_spans(data: bytes, delimiter: bytes | None, start: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Where the records begin and end, without their terminators."""
    each = np.frombuffer(data, np.uint8)
    if delimiter is None:
        ends = np.flatnonzero((each == 10) | (each == 13))
        second = (each[ends] == 10) & (ends > start) & (each[ends - 1] == 13)  # the LF of a CRLF
        after = ends + 1
        after[:-1] += second[1:]
        ends, after = ends[~second], after[~second]
    elif len(delimiter) == 1:
        ends = np.flatnonzero(each == delimiter[0])
        after = ends + 1
    else:
        ends = np.array([m.start() for m in re.finditer(re.escape(delimiter), data)], np.int64)
        after = ends + len(delimiter)
    ends, after = ends[ends >= start], after[ends >= start]
    begins = np.r_[start, after]
    if begins[-1] < len(data):
        return begins, np.r_[ends, len(data)]
    return begins[:-1], ends


def file_records(content: bytes | None, file_path: str, delimiter: str | None) -> pa.Table:
    """The records of one file: ``record_no``, ``value``, ``raw`` (the bytes of a
    record that is not valid UTF-8), ``byte_offset`` after decompression, ``n_bytes``.

    The text of all records is one array cut by offsets, so a file costs no
    Python object for each record unless its bytes need repair.
    """
    data = content or b""
    if file_path.endswith(".gz"):
        data = gunzip(data)
    starts, ends = record_spans(data, None if delimiter is None else delimiter.encode("utf-8"), len(BOM) if data.startswith(BOM) else 0)
    length = ends - starts
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts[length > 0]] = 1
    inside[ends[length > 0]] = -1
    kept = np.frombuffer(data, np.uint8)[np.cumsum(inside[:-1], dtype=np.int8) > 0]
    parts = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(length), [
        None, pa.py_buffer(np.r_[0, np.cumsum(length)].astype(np.int64)), pa.py_buffer(kept)])
    raw = pa.nulls(len(length), pa.binary())
    try:
        data.decode("utf-8")
        values = parts.cast(pa.large_string()).cast(pa.string())
    except UnicodeDecodeError:
        texts = [x.decode("utf-8", errors="replace") for x in parts.to_pylist()]
        values = pa.array(texts, pa.string())
        raw = pa.array([x if t.encode() != x else None for t, x in zip(texts, parts.to_pylist())], pa.binary())
    return pa.table({"record_no": np.arange(len(length)), "value": values, "raw": raw, "byte_offset": starts.astype(np.int64), "n_bytes": length.astype(np.int64)})


def _reader(keep_raw: bool):
    def read(batches):
        for batch in batches:
            for i in range(len(batch)):
                file = {name: batch.column(name)[i].as_py() for name in batch.schema.names}
                records = file_records(file["content"], file["file_path"], file["record_delimiter"])
                if not keep_raw:
                    records = records.set_column(2, "raw", pa.nulls(len(records), pa.binary()))
                for at in range(0, len(records), _BATCH_ROWS):
                    part = records.slice(at, _BATCH_ROWS).combine_chunks()
                    same = [pa.array([file[name]] * len(part), pa.string() if name == "file_path" else pa.int64())
                            for name in RECORDS.fieldNames()[:4]]
                    yield pa.RecordBatch.from_arrays([*same, *(x.combine_chunks() for x in part.columns)], names=RECORDS.fieldNames())
    return read


def readable_files(admitted: DataFrame, contents: DataFrame) -> DataFrame:
    """Contents rows of admitted entries that a reader opens.

    Inside a directory delivery, files whose name starts with '_' or '.'
    (such as ``_SUCCESS``) are skipped; a file entry is always read.
    ``admitted`` carries entry_id, feed_id, version_ms and is_dir. The
    contents table holds each (entry_id, file_path) once, so no dedup
    shuffle of file bytes is needed; the join prunes unadmitted files
    before any byte is decoded.
    """
    files = contents.join(admitted.select("entry_id", "feed_id", "version_ms", "is_dir"), "entry_id")
    inner = F.substring_index(F.col("file_path"), "/", -1)
    skipped = F.col("is_dir") & (inner.startswith("_") | inner.startswith("."))
    return files.withColumn("skipped", skipped)


def read_records(files: DataFrame, keep_raw: bool = False) -> DataFrame:
    """Decode files (feed_id, version_ms, entry_id, file_path, content,
    record_delimiter) into one row per record: feed_id, version_ms,
    entry_id, file_path, record_no, value, the record's place and length in
    the file and, with ``keep_raw``, the raw bytes of records that are not
    valid UTF-8. ``version_ms`` may be null
    and is passed through.

    The files are dealt out anew first. A contents table has few rows for its size, often
    all in one row group, so the task that scans it would decode every file."""
    src = files.select("feed_id", F.col("version_ms").cast("bigint"), "entry_id", "file_path",
                       "content", "record_delimiter").hint("rebalance", "entry_id", "file_path")
    return src.mapInArrow(_reader(keep_raw), RECORDS)
