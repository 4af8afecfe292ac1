"""Header audit of delivered files and choice of each feed's current delivery.

The deliveries listing has one row per delivered file, so everything here is
bounded by the number of files, not by the rows inside them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..feeds import FEEDS, FeedSpec

# Characters stripped from each header name: byte-order marks anywhere,
# white space (space, tab, CR, LF) at the edges.
_BOM = "﻿"
_EDGE_BLANKS = r"^[ \t\r\n]+|[ \t\r\n]+$"


def received_header(header_line: Column) -> Column:
    """The header as delivered: split on every comma, each name without BOMs
    and edge white space; NULL when the file had no header line."""
    parts = F.split(header_line, ",", -1)
    return F.transform(parts, lambda p: F.regexp_replace(F.regexp_replace(p, _BOM, ""), _EDGE_BLANKS, ""))


def _contract(feed: Column, feeds: Sequence[FeedSpec]) -> Column:
    expr = None
    for spec in feeds:
        arr = F.array(*[F.lit(h) for h in spec.header])
        expr = F.when(feed == spec.name, arr) if expr is None else expr.when(feed == spec.name, arr)
    return expr


def _audited(deliveries: DataFrame, feeds: Sequence[FeedSpec]) -> DataFrame:
    """The listing with ``ok``, ``reason`` and ``received`` added, in one projection."""
    received = received_header(F.col("header_line"))
    suffix_ok = F.lower(F.col("file_path")).endswith(".csv")
    header_ok = F.coalesce(received == _contract(F.col("feed"), feeds), F.lit(False))
    ok = suffix_ok & F.col("header_line").isNotNull() & header_ok
    reason = (
        F.when(ok, F.lit(None).cast("string"))
        .when(~suffix_ok, F.lit("suffix"))
        .when(F.col("header_line").isNull(), F.lit("empty"))
        .otherwise(F.lit("header"))
    )
    return deliveries.select("*", ok.alias("ok"), reason.alias("reason"), received.alias("received"))


def header_audit(deliveries: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """One row per delivery: ``delivery_id, feed, file_path, ok, reason, received``.

    A file is accepted when its name ends in ``.csv`` (any case) and its header,
    once BOMs and edge blanks are stripped from each name, equals the feed's
    contract name by name, in order and case.  ``reason`` is the first failing
    rule of ``suffix``, ``empty`` (no header line) and ``header``.
    """
    return _audited(deliveries, feeds).select("delivery_id", "feed", "file_path", "ok", "reason", "received")


def accepted_deliveries(deliveries: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Accepted deliveries with their arrival time: ``feed, delivery_id, arrived_at``."""
    return _audited(deliveries, feeds).where("ok").select("feed", "delivery_id", "arrived_at")


def current_deliveries(deliveries: DataFrame, feeds: Sequence[FeedSpec] = FEEDS) -> DataFrame:
    """Per feed, the newest accepted delivery: latest ``arrived_at``, ties to the
    greater ``delivery_id``.  Rejected files never count, whenever they arrived."""
    newest = F.max(F.struct("arrived_at", "delivery_id"))
    return (
        accepted_deliveries(deliveries, feeds)
        .groupBy("feed")
        .agg(newest.alias("_newest"))
        .select("feed", F.col("_newest.delivery_id").alias("delivery_id"), F.col("_newest.arrived_at").alias("arrived_at"))
    )


def current_delivery_of(deliveries: DataFrame, spec: FeedSpec):
    """``(delivery_id, arrived_at)`` of the feed's current delivery, or None.

    The listing has one row per file, so this small action lets the jobs filter
    the feed's rows with a literal id that Parquet pushes down to its scan.
    """
    rows = current_deliveries(deliveries, [spec]).where(F.col("feed") == spec.name).collect()
    if not rows:
        return None
    return rows[0]["delivery_id"], rows[0]["arrived_at"]


def previous_delivery_of(deliveries: DataFrame, spec: FeedSpec):
    """``(delivery_id, arrived_at)`` of the accepted delivery just before the current one, or None."""
    ordered = (
        accepted_deliveries(deliveries, [spec])
        .where(F.col("feed") == spec.name)
        .orderBy(F.col("arrived_at").desc(), F.col("delivery_id").desc())
        .limit(2)
        .collect()
    )
    if len(ordered) < 2:
        return None
    return ordered[1]["delivery_id"], ordered[1]["arrived_at"]


def delivery_history(deliveries: DataFrame, rows_by_feed: Sequence[tuple[FeedSpec, DataFrame]]) -> DataFrame:
    """Every delivered file with its audit result, its row count in its feed's
    table (0 when it has none) and whether it is the feed's current delivery.

    Rows are counted per delivery id with map-side partial counts; the listing
    side has one row per file."""
    counts = None
    for spec, rows in rows_by_feed:
        part = rows.groupBy("delivery_id").agg(F.count(F.lit(1)).alias("n_rows")).withColumn("feed", F.lit(spec.name))
        counts = part if counts is None else counts.unionByName(part)
    current = current_deliveries(deliveries, [spec for spec, _ in rows_by_feed]).select(
        "delivery_id", F.lit(True).alias("is_current")
    )
    audited = _audited(deliveries, [spec for spec, _ in rows_by_feed])
    return (
        audited.join(counts, ["feed", "delivery_id"], "left")
        .join(current, "delivery_id", "left")
        .select(
            "feed",
            "delivery_id",
            "file_path",
            "arrived_at",
            "ok",
            "reason",
            F.coalesce(F.col("n_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
            F.coalesce(F.col("is_current"), F.lit(False)).alias("is_current"),
        )
    )
