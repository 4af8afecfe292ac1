"""Readers for the landing tables: the deliveries listing and each feed's rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..feeds import FeedSpec

DELIVERIES = "deliveries"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landing-folder listing: ``delivery_id, feed, file_path, header_line, arrived_at``."""
    return spark.read.parquet(table_path(tables_dir, DELIVERIES))


def read_feed_rows(spark: SparkSession, tables_dir: str, spec: FeedSpec) -> DataFrame:
    """All delivered rows of one feed: ``delivery_id`` and the raw string columns in file order."""
    return spark.read.parquet(table_path(tables_dir, spec.raw_table))


def read_silver_csv(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """Read an exported silver CSV back with the feed's declared clean schema
    (no inference, so text ids such as ``0010187`` keep their zeros)."""
    from ..feeds import COUNT, DECIMAL, ID_INT

    types = {COUNT: "bigint", DECIMAL: "double", ID_INT: "int"}
    schema = ", ".join(f"`{c.clean}` {types.get(c.kind, 'string')}" for c in spec.kept)
    return spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").csv(path)
