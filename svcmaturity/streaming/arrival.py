"""Refresh a feed's scores whenever a new delivery lands, as a restartable stream.

The deliveries listing is read as a file stream; each micro-batch:

1. audits every file of the feed in the batch and appends the result, with
   the batch id, to the feed's arrival log (a replayed batch adds only the
   rows that it does not find there);
2. picks the newest accepted file of the batch by (arrived_at, delivery_id);
3. runs the feed's full refresh for it when it is newer than the delivery
   currently published, writing the load under a version folder named after
   the batch, so a replay publishes the same rows again.

Rejected or empty files, and accepted files older than the published one,
change nothing.  Progress lives in the stream's checkpoint, so a restart
resumes after the last finished batch.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from ..feeds import FeedSpec
from ..operators import audit as audit_ops
from ..plans import feed_job as fj
from ..session import new_run_id, store_root
from ..sources.store import TableStore

DELIVERIES_SCHEMA = "delivery_id bigint, feed string, file_path string, header_line string, arrived_at timestamp"


def read_deliveries_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The deliveries listing at ``path`` (a folder or file of Parquet) as a stream, oldest files first."""
    reader = spark.readStream.schema(DELIVERIES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def append_missing(rows: DataFrame, path: str, keys: list[str]) -> None:
    """Append the rows whose keys the table at ``path`` lacks; a write that died half-way is completed so."""
    try:
        written = rows.sparkSession.read.schema(rows.schema).parquet(path)
    except AnalysisException:  # nothing was written yet
        written = rows.limit(0)
    rows.join(written.select(keys), keys, "left_anti").write.mode("append").parquet(path)


def _newer(candidate: tuple, published) -> bool:
    if published is None:
        return True
    return (candidate[1], candidate[0]) > (published.arrived_at, published.delivery_id)


def process_batch(
    spark: SparkSession, spec: FeedSpec, rows: DataFrame, source: str, store: TableStore, batch: DataFrame, batch_id: int, state: str | None = None
) -> None:
    """Audit one micro-batch of deliveries and refresh the feed when it brings a newer accepted file."""
    # The batch holds one row per delivered file; it is read several times below.
    mine = batch.where(F.col("feed") == spec.name).persist()
    try:
        _process(spark, spec, rows, source, store, mine, batch_id, state)
    finally:
        mine.unpersist()


def _process(spark, spec, rows, source, store, mine, batch_id, state) -> None:
    stream = hashlib.sha1(source.encode()).hexdigest()[:12]
    arrivals = f"{store.feed_root(spec.name)}/_arrivals/stream={stream}/batch={batch_id}"
    audited = audit_ops.header_audit(mine, [spec]).withColumn("batch_id", F.lit(batch_id))
    append_missing(audited, arrivals, ["delivery_id"])
    accepted = (
        mine.join(audited.where("ok").select("delivery_id"), "delivery_id", "left_semi")
        .orderBy(F.col("arrived_at").desc(), F.col("delivery_id").desc())
        .limit(1)
        .collect()
    )
    if not accepted:
        return
    candidate = (accepted[0]["delivery_id"], accepted[0]["arrived_at"])
    published = store.current(spark, fj.PUBLISHED, spec.name, source)
    if not _newer(candidate, None if published is None else published):
        return
    run_id = f"batch-{batch_id}-{new_run_id()}"
    landed = rows() if callable(rows) else rows
    fj.full_refresh(spark, spec, mine, landed, source=source, store=store, run_id=run_id, delivery=candidate, state=state)


def refresh_on_arrival(
    spark: SparkSession,
    deliveries: DataFrame,
    rows: DataFrame | Callable[[], DataFrame],
    spec: FeedSpec,
    source: str,
    checkpoint_location: str,
    store: TableStore | None = None,
    available_now: bool = True,
    state: str | None = None,
) -> StreamingQuery:
    """Start the stream; with ``available_now`` it processes what has landed and stops.

    A DataFrame's files are listed when it is made.  A stream that keeps running
    needs ``rows`` as a function, which is called for each batch and so sees rows
    that landed since.  ``state`` is published with each load.
    """
    store = store or TableStore(store_root(spark))
    writer = (
        deliveries.writeStream.queryName(f"refresh_{spec.short}_{new_run_id()}")
        .option("checkpointLocation", checkpoint_location)
        .foreachBatch(lambda batch, batch_id: process_batch(spark, spec, rows, source, store, batch, batch_id, state))
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
