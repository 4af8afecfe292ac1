"""Versioned storage of published tables.

Each load writes every table it produces into its own version folder; nothing
already published is touched while it runs.  A load becomes current by
appending one row to the feed's manifest, the last step, so readers see either
the old tables or the new ones, never a mix.  A replayed load writes a new
version folder and publishes the same rows again.

Replaced versions stay until :meth:`TableStore.expire` removes them.  It removes only
versions that this process made itself: a process that refreshes again and again, such
as a stream, clears up after itself and after nobody else.
"""

from __future__ import annotations

import dataclasses
import time
from collections import Counter, defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

MANIFEST = "_manifest"
_MANIFEST_SCHEMA = (
    "feed string, run_id string, path string, source string, delivery_id bigint, "
    "arrived_at timestamp, published_seq bigint, state string"
)


@dataclass(frozen=True)
class Version:
    """One published load of a feed."""

    feed: str
    run_id: str
    path: str
    source: str
    delivery_id: int
    arrived_at: object
    published_seq: int
    state: str | None = None

    def table_path(self, name: str) -> str:
        return f"{self.path}/{name}"

    def read(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(self.table_path(name))


# Versions made by this process, by feed folder, oldest first, and how many readers hold each.
_MADE: dict[str, list[Version]] = defaultdict(list)
_READERS: Counter[str] = Counter()


@contextmanager
def reading(version: Version) -> Iterator[Version]:
    """Keep a version from being removed by this process while its tables are read."""
    _READERS[version.path] += 1
    try:
        yield version
    finally:
        _READERS[version.path] -= 1


class TableStore:
    """Parquet tables under ``root/<feed>/<layer>/``."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def feed_root(self, feed: str) -> str:
        return f"{self.root}/{feed}"

    def version_path(self, feed: str, run_id: str) -> str:
        return f"{self.feed_root(feed)}/versions/{run_id}"

    def manifest_path(self, feed: str, layer: str) -> str:
        return f"{self.feed_root(feed)}/{MANIFEST}/{layer}"

    def publish(
        self, spark: SparkSession, layer: str, feed: str, run_id: str, source: str, delivery_id: int, arrived_at, state: str | None = None
    ) -> Version:
        """Make a version current for a layer by appending its manifest row."""
        version = Version(feed, run_id, self.version_path(feed, run_id), source, int(delivery_id), arrived_at, time.time_ns(), state)
        row = spark.createDataFrame([dataclasses.astuple(version)], _MANIFEST_SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.manifest_path(feed, layer))
        _MADE[self.feed_root(feed)].append(version)
        return version

    def expire(self, spark: SparkSession, feed: str, keep: int, after_seconds: float = 0) -> list[str]:
        """Remove the versions of a feed that this process made, but for the newest ``keep`` and those being read.

        A version goes only when it was replaced ``after_seconds`` ago or earlier, which leaves other processes that long
        to finish reading it.  Returns the removed folders."""
        made = _MADE[self.feed_root(feed)]
        removed = []
        for version, successor in zip(made[: -max(keep, 1)], made[1:], strict=False):
            if _READERS[version.path] or time.time_ns() - successor.published_seq < after_seconds * 1e9:
                continue
            path = spark._jvm.org.apache.hadoop.fs.Path(version.path)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
            removed.append(version.path)
        made[:] = [v for v in made if v.path not in removed]
        return removed

    def current(self, spark: SparkSession, layer: str, feed: str, source: str | None = None) -> Version | None:
        """The latest published version of a layer (optionally for one source), or None."""
        try:
            manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(self.manifest_path(feed, layer))
        except AnalysisException:
            return None
        if source is not None:
            manifest = manifest.where(F.col("source") == source)
        rows = manifest.orderBy(F.col("published_seq").desc()).limit(1).collect()
        if not rows:
            return None
        return Version(**rows[0].asDict())
