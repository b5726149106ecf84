"""Written intermediate tables, size-checked broadcasts and bounded batches for Python."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.session import scratch_path

# Most bytes of a table that may be sent whole to every executor.
BROADCAST_BYTES = 32_000_000
# Most bytes of rows that a task hands to Python at once; a longer row goes alone.
BATCH_BYTES = 4_000_000
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` written to a fresh folder of the shared checkpoint storage and read back:
    later steps start from the files, also after an executor is lost."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_within(df: DataFrame, row_bytes: int, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """`df` marked for broadcast if its rows, of about `row_bytes` each, stay under
    `max_bytes`; otherwise unchanged, to be joined by a shuffle."""
    return F.broadcast(df) if df.count() * row_bytes <= max_bytes else df


def in_small_batches(df: DataFrame) -> DataFrame:
    """`df`, after its session was told to hand rows to Python in batches of BATCH_BYTES:
    Spark's own limit lets long texts fill hundreds of MB outside an executor's heap. A
    limit that the session already has stays."""
    if df.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_SETTING, str(BATCH_BYTES))
    return df
