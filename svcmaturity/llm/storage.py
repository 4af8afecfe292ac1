"""Cutting lineage in the shared folder, joins with a small side, small batches for Python, and compressed arrays."""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir

#: Bytes up to which a side of a join is sent to every task.
BROADCAST_BYTES = 32 << 20
#: Bytes of rows that Python gets at a time.
BATCH_BYTES = 2 << 20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def checkpointed(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the cluster's checkpoint folder, which survives lost executors."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def small_side(df: DataFrame) -> DataFrame:
    """Compute ``df``, and mark it for broadcast if its rows' measured size allows that.

    Beyond the limit the join shuffles both sides, and Spark splits skewed keys.
    """
    df = checkpointed(df)
    size = df.select(F.sum(F.length(F.to_json(F.struct(*df.columns)))).alias("n")).first()["n"] or 0
    return F.broadcast(df) if size <= BROADCAST_BYTES else df


def send_small_batches(spark: SparkSession) -> None:
    """Bound the batches that this session sends to Python by bytes.

    Spark and the Python process each hold a batch several times over, and Spark's own
    bound lets thousands of texts into one.  A smaller bound already set as plain bytes stays.
    """
    size = spark.sql(f"SET {_BATCH_SETTING}").first()["value"]
    if not size.isdigit() or int(size) > BATCH_BYTES:
        spark.conf.set(_BATCH_SETTING, str(BATCH_BYTES))


def compressed(array: np.ndarray) -> bytes:
    """Compressed with equal-ranking bytes side by side, which suits sorted numbers."""
    planes = array.view(np.uint8).reshape(-1, array.itemsize).T if array.size else array.view(np.uint8)
    return zstandard.compress(np.ascontiguousarray(planes), 1)


def expanded(raw: bytes, kind: type) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(raw), np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(planes.T).view(kind).ravel()
