"""A landing folder of delivered CSV files, read into the shape of the landing tables.

Deliveries arrive as one CSV file per upload under ``<folder>/<feed>/``.  These
readers turn such a folder into the deliveries listing (path, first line,
modification time) and the feed rows (every field a string, taken by position)
that the jobs consume, so the same jobs run on files or on tables.
"""

from __future__ import annotations

import re
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..feeds import FEEDS, FeedSpec
from . import landing_files
from .csv_records import read_records


def delivery_id_of(path) -> F.Column:
    """Stable id of a delivered file: a 64-bit hash of its path."""
    return F.xxhash64(path)


def location(file_path: str) -> str:
    """The path to read a listed file by: listings write blanks and the like as ``%20``, and readers take ``*`` for a pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", unquote(file_path))


def _as_deliveries(files: DataFrame) -> DataFrame:
    return files.select(
        delivery_id_of(F.col("file_path")).alias("delivery_id"),
        F.regexp_extract("file_path", r"/([^/]+)/[^/]+$", 1).alias("feed"),
        "file_path",
        "header_line",
        "arrived_at",
    )


def list_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The deliveries listing of a landing folder.

    One row per file under ``<folder>/<feed>/``: ``delivery_id`` (hash of the
    path), ``feed`` (the sub-folder), ``file_path``, ``header_line`` (first line,
    NULL when the file is empty) and ``arrived_at`` (modification time).  Only
    the first line of each file is read."""
    landing_files.register(spark)
    return _as_deliveries(spark.read.format(landing_files.NAME).load(folder.rstrip("/")))


def stream_landing(spark: SparkSession, folder: str) -> DataFrame:
    """The same listing as a stream of files that are new or were replaced."""
    landing_files.register(spark)
    return _as_deliveries(spark.readStream.format(landing_files.NAME).load(folder.rstrip("/")))


def read_delivery(spark: SparkSession, path: str, spec: FeedSpec, line_breaks: bool = False) -> DataFrame:
    """Rows of one delivered file by position: ``delivery_id`` then the feed's raw
    columns as strings, whatever names the file's header line carries.

    Quotes inside a quoted field are doubled.  With ``line_breaks`` a quoted field
    may span lines; such files are split too, after a pass that finds where their
    records begin (:mod:`svcmaturity.sources.csv_records`)."""
    if line_breaks:
        columns = ", ".join(f"`{c}` string" for c in spec.raw_columns)
        # Each record is parsed on its own, so every line break left in it belongs to a field.
        options = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
        records = read_records(spark, path, delivery_id_of)
        return records.select("delivery_id", F.from_csv("record", columns, options).alias("_row")).select("delivery_id", "_row.*")
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in spec.raw_columns])
    rows = (
        spark.read.schema(schema)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("encoding", "UTF-8")
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )
    return rows.select(delivery_id_of(F.col("_metadata.file_path")).alias("delivery_id"), *spec.raw_columns)


def read_landing_rows(spark: SparkSession, folder: str, spec: FeedSpec) -> DataFrame:
    """Rows of every file of one feed in a landing folder, with their delivery ids."""
    return read_delivery(spark, f"{folder.rstrip('/')}/{spec.name}/", spec)


__all__ = ["FEEDS", "delivery_id_of", "list_landing", "read_delivery", "read_landing_rows", "stream_landing"]
