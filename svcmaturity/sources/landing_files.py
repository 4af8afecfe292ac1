"""The data source ``landing_files``: every file of a landing folder with its first line.

Unlike Spark's own file sources it lists empty files too, and it reads no more of a
file than its first line, however long the file is.  As a stream it delivers files that
are new or were replaced since the last batch, wherever their names or times would sort.
The stream's offset names the files seen, so it grows by one entry for each upload.

Files are opened through Arrow's file systems (local disks, HDFS, S3, GCS, Azure), which
each machine must be able to reach.
"""

from __future__ import annotations

import datetime as dt
import string
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import quote

from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, InputPartition

NAME = "landing_files"

_LINE_BYTES = 16 << 10
_FILES_TOGETHER = 64
# Characters of a path that stay as they are in the file paths that Spark reports.
_PLAIN = set(string.ascii_letters + string.digits + "_-!.~'()*,;:$&+=/@")


def _opened(folder: str) -> tuple[fs.FileSystem, str, str]:
    """The folder's file system, its path there, and what stands before such paths in Spark's file paths."""
    files, path = fs.FileSystem.from_uri(folder.replace("s3a://", "s3://", 1))
    prefix = "file:" if isinstance(files, fs.LocalFileSystem) else folder.removesuffix(path)
    return files, path, prefix


def _listed(folder: str) -> dict[str, int]:
    """Every finished file under the folder with the microsecond of its last change; names that begin with ``.`` or ``_`` are not finished."""
    files, path, _ = _opened(folder)
    found = files.get_file_info(fs.FileSelector(path, allow_not_found=True, recursive=True))
    hidden = lambda name: any(part[:1] in "._" for part in name.removeprefix(path).strip("/").split("/"))
    return {f.path: (f.mtime_ns or 0) // 1000 for f in found if f.is_file and not hidden(f.path)}


def _first_line(files: fs.FileSystem, path: str) -> str | None:
    """The first line with its line ending; None for an empty file."""
    read = b""
    with files.open_input_stream(path) as stream:
        while b"\n" not in read and (more := stream.read(_LINE_BYTES)):
            read += more
    line, end, _ = read.partition(b"\n")
    return (line + end).decode("utf-8", errors="replace") if read else None


@dataclass
class SomeFiles(InputPartition):
    files: list[tuple[str, int]]


class _FileReader:
    def __init__(self, folder: str):
        self.folder = folder

    def split(self, found: dict[str, int]) -> list[SomeFiles]:
        ordered = sorted(found.items())
        return [SomeFiles(ordered[k : k + _FILES_TOGETHER]) for k in range(0, len(ordered), _FILES_TOGETHER)]

    def read(self, partition: SomeFiles) -> Iterator[tuple]:
        files, _, prefix = _opened(self.folder)
        for path, changed in partition.files:
            name = prefix + "".join(c if c in _PLAIN or not c.isascii() else quote(c, safe="") for c in path)
            yield name, _first_line(files, path), dt.datetime.fromtimestamp(changed / 1e6, dt.UTC)


class LandingReader(_FileReader, DataSourceReader):
    def partitions(self) -> list[SomeFiles]:
        return self.split(_listed(self.folder))


class LandingStreamReader(_FileReader, DataSourceStreamReader):
    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        return _listed(self.folder)

    def partitions(self, start: dict, end: dict) -> list[SomeFiles]:
        return self.split({path: changed for path, changed in end.items() if start.get(path) != changed})


class LandingFiles(DataSource):
    """``file_path``, ``header_line`` (with its line ending; NULL for an empty file) and ``arrived_at`` of each file."""

    @classmethod
    def name(cls) -> str:
        return NAME

    def schema(self) -> str:
        return "file_path string, header_line string, arrived_at timestamp"

    def reader(self, schema) -> LandingReader:
        return LandingReader(self.options["path"])

    def streamReader(self, schema) -> LandingStreamReader:
        return LandingStreamReader(self.options["path"])


def register(spark: SparkSession) -> None:
    """Make the source known to the session; its code travels with it, so other machines need not have this package."""
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(LandingFiles)
