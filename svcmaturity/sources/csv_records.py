"""Records of CSV files whose quoted fields may span lines, read by many tasks.

Whether a line break ends a record depends on everything before it.  So each file is cut
into ranges, and a first pass finds for each range whether it ends within a quoted field,
once for either state that it may start in.  With these answers the start of every range
is known, and each task reads the records that begin in its own range.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RANGE_BYTES = 32 << 20
_BLOCK_BYTES = 64 << 10
_BATCH_ROWS = 10_000

# What follows within a quoted field up to the field's end; a field; the other fields of a record.
_QUOTED = rb'[^"]*+(?:""[^"]*+)*+"[^,\n]*+'
_FIELD = rb'(?:"' + _QUOTED + rb'|[^",\n][^,\n]*+)?+'
_OTHERS = rb"(?:," + _FIELD + rb")*+\n"
_RECORD = re.compile(_FIELD + _OTHERS)
_REST_OF_RECORD = re.compile(_QUOTED + _OTHERS)


@dataclass(frozen=True)
class FileRange:
    delivery_id: int
    path: str
    size: int
    start: int
    end: int


def _opened(path: str) -> pa.NativeFile:
    files, name = fs.FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))
    return files.open_input_file(name)


def _read(stream: pa.NativeFile, start: int, length: int) -> bytes:
    stream.seek(start)
    return stream.read(length)


def _line_start(stream: pa.NativeFile, at: int, size: int) -> int:
    """The first start of a line at or after a place."""
    if at <= 0:
        return 0
    place = at - 1
    while place < size:
        block = _read(stream, place, _BLOCK_BYTES)
        if (found := block.find(b"\n")) >= 0:
            return place + found + 1
        place += len(block)
    return size


def _lines(stream: pa.NativeFile, part: FileRange) -> tuple[bytes, int]:
    """The lines that begin in a range, and where the last one ends; a missing line ending at the file's end is added."""
    start, end = _line_start(stream, part.start, part.size), _line_start(stream, part.end, part.size)
    data = _read(stream, start, end - start)
    return data + b"\n" if end == part.size and data and not data.endswith(b"\n") else data, end


def _ends_quoted(data: bytes, quoted: bool) -> bool:
    """Whether whole lines end within a quoted field, given whether they start within one."""
    at = 0
    if quoted and data:
        rest = _REST_OF_RECORD.match(data)
        if rest is None:
            return True
        at = rest.end()
    while found := _RECORD.match(data, at):
        at = found.end()
    return at < len(data) or (quoted and not data)


def _records(part: FileRange, quoted: bool) -> Iterator[bytes]:
    """The records that begin in a range, without their line endings; the file's first record is its header."""
    with _opened(part.path) as stream:
        first_line = _read(stream, 0, _line_start(stream, 1, part.size))
        ending = b"\r\n" if first_line.endswith(b"\r\n") else b"\n"
        data, end = _lines(stream, part)
        at, header, last = 0, part.start == 0, False
        if quoted:
            rest = _REST_OF_RECORD.match(data)
            if rest is None:
                return
            at = rest.end()
        more = _BLOCK_BYTES
        while at < len(data):
            found = _RECORD.match(data, at)
            if found is None and end < part.size:  # the last record goes on after this range
                upto = _line_start(stream, end + more, part.size)
                data, at = data[at:] + _read(stream, end, upto - end), 0
                if upto == part.size and not data.endswith(b"\n"):
                    data += b"\n"
                end, more, last = upto, 2 * more, True
                continue
            stop = found.end() if found else len(data)
            record = data[at:stop].removesuffix(b"\n")
            if ending == b"\r\n":
                record = record.removesuffix(b"\r")
            at = stop
            if record and header:
                header = False
            elif record:
                yield record
            if last:
                return


def read_records(spark: SparkSession, path: str, delivery_id, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """``delivery_id, record``: the text of every record below the headers of the files at ``path``.

    ``delivery_id`` makes a file's id from the column of its path.  The first pass runs at once."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = spark.read.format("binaryFile").load(path).select(delivery_id(F.col("_metadata.file_path")), "path", "length").collect()
    ranges = [FileRange(i, name, size, at, min(at + range_bytes, size)) for i, name, size in files for at in range(0, size, range_bytes)]

    def states(batches):
        for batch in batches:
            for k in batch.column(0).to_pylist():
                with _opened(ranges[k].path) as stream:
                    data, _ = _lines(stream, ranges[k])
                yield pa.RecordBatch.from_pydict({"k": [k], "plain": [_ends_quoted(data, False)], "quoted": [_ends_quoted(data, True)]})

    within = [False] * len(ranges)
    if len(ranges) > len(files):
        found = {r["k"]: r for r in spark.range(0, len(ranges), 1, len(ranges)).mapInArrow(states, "k bigint, plain boolean, quoted boolean").collect()}
        for k in range(1, len(ranges)):
            within[k] = ranges[k].start > 0 and found[k - 1]["quoted" if within[k - 1] else "plain"]

    def read(batches):
        for batch in batches:
            for k in batch.column(0).to_pylist():
                held = []
                for record in _records(ranges[k], within[k]):
                    held.append(record)
                    if len(held) == _BATCH_ROWS:
                        yield pa.RecordBatch.from_pydict({"delivery_id": [ranges[k].delivery_id] * len(held), "record": held})
                        held = []
                if held:
                    yield pa.RecordBatch.from_pydict({"delivery_id": [ranges[k].delivery_id] * len(held), "record": held})

    rows = spark.range(0, len(ranges), 1, max(len(ranges), 1)).mapInArrow(read, "delivery_id bigint, record binary")
    return rows.select("delivery_id", F.col("record").cast("string").alias("record"))
