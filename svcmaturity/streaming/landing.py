"""Publish scores from a landing folder of CSV files as they are uploaded.

The folder itself is the stream (:mod:`svcmaturity.sources.landing_files`).  Each
micro-batch audits the files that came or changed since the last one.  For every feed
the newest accepted file is scored and replaces what the feed had published, all at
once.  Rejected and empty files change nothing.

Every file gets one row in the folder's arrival log, with the audit's reason and the
load that the file led to.  The row is written after the load was published, so a file
without one is processed again after a failure, which publishes the same rows, and a
logged one is not.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..feeds import FEEDS, FeedSpec
from ..operators import audit as audit_ops
from ..plans import feed_job as fj
from ..session import new_run_id, store_root
from ..sources.csv_landing import location, read_delivery, stream_landing
from ..sources.store import TableStore
from .arrival import append_missing

_FILE = ["delivery_id", "arrived_at"]


def arrival_log_path(store: TableStore, folder: str) -> str:
    return f"{store.root}/_landing_log/{hashlib.sha1(folder.rstrip('/').encode()).hexdigest()[:12]}"


def process_files(spark: SparkSession, folder: str, store: TableStore, feeds: Sequence[FeedSpec], files: DataFrame, batch_id: int, line_breaks: bool) -> None:
    """Audit some new files and publish the newest accepted one of each feed."""
    log = arrival_log_path(store, folder)
    audited = files.join(audit_ops.header_audit(files, feeds).select("delivery_id", "ok", "reason"), "delivery_id")
    try:
        audited = audited.join(spark.read.parquet(log).select(_FILE), _FILE, "left_anti")
    except AnalysisException:  # no file was logged yet
        pass
    newest_first = Window.partitionBy("feed", "ok").orderBy(F.desc("arrived_at"), F.desc("delivery_id"))
    latest = F.col("ok") & (F.row_number().over(newest_first) == 1)
    # One row for each uploaded file, held while the loads run.
    audited = audited.withColumn("_latest", latest).persist()
    try:
        runs = {}
        for row in audited.where("_latest").collect():
            spec = next(s for s in feeds if s.name == row["feed"])
            runs[spec.name] = f"batch-{batch_id}-{new_run_id()}"
            rows = read_delivery(spark, location(row["file_path"]), spec, line_breaks)
            delivery = (row["delivery_id"], row["arrived_at"])
            fj.full_refresh(spark, spec, files, rows, source=folder, store=store, run_id=runs[spec.name], delivery=delivery)
        led_to = F.lit(None).cast("string")
        for feed, run_id in runs.items():
            led_to = F.when(F.col("_latest") & (F.col("feed") == feed), run_id).otherwise(led_to)
        logged = audited.select("delivery_id", "feed", "file_path", "arrived_at", "ok", "reason", led_to.alias("run_id"), F.lit(batch_id).alias("batch_id"))
        append_missing(logged, log, _FILE)
    finally:
        audited.unpersist()


def refresh_from_landing(
    spark: SparkSession,
    folder: str,
    checkpoint_location: str,
    store: TableStore | None = None,
    feeds: Sequence[FeedSpec] = FEEDS,
    available_now: bool = True,
    line_breaks: bool = False,
) -> StreamingQuery:
    """Start the stream over ``<folder>/<feed>/*``; with ``available_now`` it processes what has landed and stops.

    ``line_breaks`` is for files whose quoted fields may span lines.
    """
    store = store or TableStore(store_root(spark))
    folder = folder.rstrip("/")
    writer = (
        stream_landing(spark, folder)
        .writeStream.queryName(f"landing_{new_run_id()}")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(lambda files, batch_id: process_files(spark, folder, store, feeds, files, batch_id, line_breaks))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
