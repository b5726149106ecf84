"""Structured Streaming jobs that clean and enrich release files as they arrive.

Files are picked up from a folder (or glob) and processed in arrival order,
optionally at most ``max_files`` per micro-batch.  Within a micro-batch rows
are ordered by (file path, row index), so keep-first is exact however many
files a batch holds.  Progress lives in a checkpoint folder, the keys already seen are those of
the output folder, which therefore stays with it, and results go to sinks that commit each micro-batch
exactly once, so a stopped job restarted on the same folders neither loses
nor repeats rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from kerbside.functions.columns import parse_release_date
from kerbside.operators.clean import dedup_stored, normalize_keys, null_sentinels
from kerbside.operators.enrich import assert_many_to_one, left_lookup
from kerbside.plans.prepare import clean_collisions, enrich_casualties_from
from kerbside.sources.tables import ORDER_COL, drop_order, with_file_order
from kerbside.spec import COLLISION_KEY, REFERENCE_COLUMNS, VEHICLE_KEYS


def file_stream(spark: SparkSession, source: str, schema: T.StructType, max_files: int | None = None,
                ordered: bool = False) -> DataFrame:
    """A stream of Parquet rows from files arriving under ``source``, at most
    ``max_files`` new files per micro-batch (all available when None)."""
    reader = spark.readStream.schema(schema)
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", max_files)
    df = reader.parquet(source)
    return with_file_order(df) if ordered else df


def _run(query: StreamingQuery) -> StreamingQuery:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def _append_parquet(df: DataFrame, out_dir: str, checkpoint: str, name: str,
                    once: bool) -> StreamingQuery:
    writer = (df.writeStream.format("parquet").outputMode("append").queryName(name)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start(out_dir)
    return _run(query) if once else query


def ingest_collisions(spark: SparkSession, source: str, schema: T.StructType, out_dir: str,
                      checkpoint: str, once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Clean each arriving collision row and append it to ``out_dir``.

    Cleaning is row-local (sentinels, box, speed domain), so the query keeps
    no state; the file sink's commit log makes each batch land once.
    """
    cleaned = clean_collisions(file_stream(spark, source, schema, max_files))
    return _append_parquet(cleaned, out_dir, checkpoint, "collision_ingest", once)


def new_first_rows(batch: DataFrame, keys: Sequence[str], seen: DataFrame | None) -> DataFrame:
    """The first row in file order of each key of ``batch`` that is not in
    ``seen``, the keys of all earlier micro-batches (null equal to null).

    Seen keys have no file order and so come before all rows of the batch: one
    count of the keys finds both repeats within the batch and those of earlier
    ones, and only the rows of such keys are moved to be compared.
    """
    rows = batch if seen is None else batch.unionByName(seen, allowMissingColumns=True)
    return drop_order(dedup_stored(rows, keys).where(F.col(ORDER_COL).isNotNull()))


def _append_batches(stream: DataFrame, keys: Sequence[str], build, out_dir: str, checkpoint: str, name: str,
                    once: bool) -> StreamingQuery:
    """Run ``build(new_rows)`` on the rows of each micro-batch whose key is new
    and write the result to ``out_dir/batch_id=<id>``, overwriting that folder, so a
    micro-batch replayed after a failure replaces its own output instead of
    adding to it.  The keys seen are those of the earlier folders, so neither executors nor
    the checkpoint hold any rows.  Adaptive execution is on for these joins, so
    that a hot key is split."""
    def publish(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        seen = None
        if batch_id > 0:
            seen = spark.read.parquet(out_dir).where(F.col("batch_id") < batch_id).select(*keys)
        streaming = spark.conf.get("spark.sql.adaptive.enabled")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        try:
            build(new_first_rows(batch, keys, seen)).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")
        finally:
            spark.conf.set("spark.sql.adaptive.enabled", streaming)

    writer = (stream.writeStream.outputMode("append").queryName(name)
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    return _run(query) if once else query


def read_batches(spark: SparkSession, out_dir: str) -> DataFrame:
    """The table appended by ``_append_batches``, without its batch folders."""
    return spark.read.parquet(out_dir).drop("batch_id")


def enrich_vehicle_stream(spark: SparkSession, source: str, schema: T.StructType, context: DataFrame,
                          out_dir: str, checkpoint: str, once: bool = True,
                          max_files: int | None = None) -> StreamingQuery:
    """Sentinels, keep-first across the stream, key text and collision
    context for arriving vehicle rows; appended to ``out_dir``.

    ``context`` is the cleaned collisions' context, a static table that must
    be unique on the collision key.
    """
    assert_many_to_one(context.select(COLLISION_KEY), [COLLISION_KEY], "collision context")
    events = normalize_keys(null_sentinels(file_stream(spark, source, schema, max_files, ordered=True)), REFERENCE_COLUMNS)

    def build(first: DataFrame) -> DataFrame:
        return left_lookup(first, context, [COLLISION_KEY])

    return _append_batches(events, VEHICLE_KEYS, build, out_dir, checkpoint, "vehicle_enrich", once)


def enrich_casualty_stream(spark: SparkSession, source: str, schema: T.StructType, context: DataFrame,
                           vehicles: DataFrame, out_dir: str, checkpoint: str, once: bool = True,
                           max_files: int | None = None) -> StreamingQuery:
    """As ``enrich_vehicle_stream`` for casualties, plus the vehicle type of
    the casualty's vehicle from the prepared (static) vehicles."""
    from kerbside.spec import CASUALTY_KEYS

    assert_many_to_one(context.select(COLLISION_KEY), [COLLISION_KEY], "collision context")
    events = normalize_keys(null_sentinels(file_stream(spark, source, schema, max_files, ordered=True)), REFERENCE_COLUMNS)
    # Narrow and unique on its keys: each task holds its share, which spares sorting all vehicles for every micro-batch.
    lookup = vehicles.select(*VEHICLE_KEYS, "vehicle_type").hint("shuffle_hash")

    def build(first: DataFrame) -> DataFrame:
        return enrich_casualties_from(first, context, lookup)

    return _append_batches(events, CASUALTY_KEYS, build, out_dir, checkpoint, "casualty_enrich", once)


def daily_counts_stream(spark: SparkSession, source: str, schema: T.StructType, out_dir: str,
                        checkpoint: str, once: bool = True, max_files: int | None = None) -> StreamingQuery:
    """Collisions per (day, severity), updated as late reports arrive.

    No watermark: a report counts however late it arrives, so the state holds
    one count per day and severity seen (a few thousand rows per decade).
    Each micro-batch rewrites the complete, small result table.
    """
    events = null_sentinels(file_stream(spark, source, schema, max_files))
    counts = (events.select(parse_release_date(F.col("date")).alias("day"), "collision_severity")
              .where(F.col("day").isNotNull())
              .groupBy("day", "collision_severity").agg(F.count(F.lit(1)).cast("long").alias("collisions")))

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out_dir)

    writer = (counts.writeStream.outputMode("complete").queryName("daily_counts")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    query = writer.start()
    return _run(query) if once else query

