"""Apply a new release to the processed tables, all three together or not at all.

Every release gives a new version of the tables, in a folder of its own under
``releases``.  It counts from the moment its marker file is there, which is
created in one step after all tables are written; until then, and after a stop
at any point before, readers get the version before it.  Nothing is renamed or removed,
so this also holds on object stores and for readers of the old version.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.clean import dedup_stored
from kerbside.operators.enrich import assert_many_to_one, enrich_with_parent
from kerbside.operators.lookup import split_by_membership
from kerbside.plans.prepare import OUTPUT_TABLES, clean_collisions, context_of, enrich_casualties_from, prepare_child
from kerbside.sources.tables import drop_order, table_path
from kerbside.spec import CASUALTY_KEYS, COLLISION_KEY, VEHICLE_KEYS

_MARKER = "_PUBLISHED"


def _versions(spark: SparkSession, processed: str) -> dict[int, str]:
    """The published versions by number."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{processed}/releases/*/{_MARKER}-*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    markers = [marker.getPath() for marker in found]
    return {int(m.getName().rsplit("-", 1)[1]): m.getParent().toString() for m in markers}


def current_folder(spark: SparkSession, processed: str) -> str:
    """The folder that holds the latest version of the processed tables."""
    versions = _versions(spark, processed.rstrip("/"))
    return versions[max(versions)] if versions else processed.rstrip("/")


def apply_release(spark: SparkSession, processed: str, collisions: DataFrame, vehicles: DataFrame, casualties: DataFrame) -> str:
    """Replace the release's collisions in the processed tables, together with their
    vehicles and casualties, prepared as the prepare job does; all other rows stay.
    The release's tables are raw; its children carry their file order.

    A revised collision's children are those of the release alone: withdrawn ones
    vanish.  A revised collision outside the national box leaves ``collisions_clean``.  A release that repeats a
    collision key fails before anything is written; rows without a key are left out.
    Applying a release again gives the same tables.  Returns the folder of the new version.
    """
    processed = processed.rstrip("/")
    collisions = drop_order(collisions).where(f"{COLLISION_KEY} is not null")
    assert_many_to_one(collisions.select(COLLISION_KEY), [COLLISION_KEY], "release")
    before, number = current_folder(spark, processed), max(_versions(spark, processed), default=0) + 1
    folder = f"{processed}/releases/{number}-{uuid.uuid4().hex[:12]}"
    keys, clean = collisions.select(COLLISION_KEY), clean_collisions(collisions)
    old = [spark.read.parquet(table_path(before, name)) for name in OUTPUT_TABLES]
    parts = split_by_membership([*old, vehicles, casualties], keys, COLLISION_KEY)
    kept, released = {name: others for name, (_, others) in zip(OUTPUT_TABLES, parts)}, [own for own, _ in parts[len(old):]]

    def write(name: str, new: DataFrame) -> None:
        kept[name].unionByName(new).write.option("compression", "zstd").parquet(table_path(folder, name))

    write("collisions_clean", clean)
    vehicles, casualties = (prepare_child(child, of, dedup_stored) for child, of in zip(released, (VEHICLE_KEYS, CASUALTY_KEYS)))
    write("vehicles_enriched", enrich_with_parent(vehicles, context_of(clean), COLLISION_KEY, validate=False))
    types = vehicles.select(*[c for c in (*VEHICLE_KEYS, "vehicle_type") if c in vehicles.columns])
    write("casualties_enriched", enrich_casualties_from(casualties, context_of(clean), types))
    _publish(spark, folder, number)
    return folder


def _publish(spark: SparkSession, folder: str, number: int) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{folder}/{_MARKER}-{number}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, False).close()
