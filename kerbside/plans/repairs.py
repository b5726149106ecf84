"""Repairs of child records: keys that are only misspelt, and corrections that
keeping the first row of a key would lose."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.lookup import split_by_key
from kerbside.session import scratch_path
from kerbside.sources.tables import ORDER_COL, data_columns, read_table, table_path
from kerbside.spec import CASUALTY_KEYS, COLLISION_KEY, VEHICLE_KEYS

_CHILDREN = {"vehicles": VEHICLE_KEYS, "casualties": CASUALTY_KEYS}


def _plain(key: str):
    """A key without surrounding white space, in one case."""
    return F.lower(F.upper(F.regexp_replace(key, r"(?U)^\s+|\s+$", "")))


def broken_keys(child: DataFrame, collisions: DataFrame) -> DataFrame:
    """The distinct keys of ``child`` that are null or no collision's, with ``repaired_index``:
    the only collision key that agrees with theirs but for case and surrounding white
    space, null if none or several do."""
    parents = collisions.select(F.col(COLLISION_KEY).alias("_key")).where("_key is not null").distinct()
    candidates = parents.groupBy(_plain("_key").alias("_plain")).agg(F.min("_key").alias("_least"), F.max("_key").alias("_most"))
    candidates = candidates.where("_least = _most").select("_plain", F.col("_least").alias("repaired_index"))
    broken = child.select(F.col(COLLISION_KEY).alias("_broken")).distinct().join(parents, F.col("_broken") == F.col("_key"), "left_anti")
    return broken.join(candidates, _plain("_broken") == F.col("_plain"), "left").select("_broken", "repaired_index", F.lit(True).alias("_is_broken"))


def repair_child_links(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Relink vehicles and casualties whose collision key is only misspelt.

    Written under ``out_dir``: ``vehicles`` and ``casualties`` with all linked rows, repaired keys
    in place and file order kept, so that the prepare job can run on them; and under
    ``quarantine`` the rows that have no collision.  Returned are the rows that were
    broken, with the key each was given.
    """
    out_dir = (out_dir or scratch_path(spark, "relinked")).rstrip("/")
    collisions = read_table(spark, root, "collisions")
    results = []
    for name, keys in _CHILDREN.items():
        child = read_table(spark, root, name, ordered=True)
        keys_found = broken_keys(child, collisions).checkpoint()
        # Only rows that may be broken are moved to be joined.
        suspects, others = split_by_key(child, [COLLISION_KEY], keys_found.select(F.xxhash64("_broken")))
        suspects = suspects.join(keys_found, F.col(COLLISION_KEY).eqNullSafe(F.col("_broken")), "left").drop("_broken")
        broken = suspects.where("_is_broken").drop("_is_broken").checkpoint()
        sound = others.unionByName(suspects.where("_is_broken is null").drop("_is_broken", "repaired_index"))
        repaired = broken.where("repaired_index is not null").withColumn(COLLISION_KEY, F.col("repaired_index"))
        sound.unionByName(repaired.drop("repaired_index")).write.mode("overwrite").parquet(table_path(out_dir, name))
        broken.where("repaired_index is null").drop("repaired_index").write.mode("overwrite").parquet(table_path(f"{out_dir}/quarantine", name))
        casualty = F.col("casualty_reference") if "casualty_reference" in keys else F.lit(None).cast("bigint")
        results.append(broken.select(F.lit(name).alias("table_name"), COLLISION_KEY, "vehicle_reference",
                                     casualty.alias("casualty_reference"), "repaired_index"))
    return results[0].unionByName(results[1])


def _corrections(child: DataFrame, name: str, keys: tuple[str, ...]) -> DataFrame:
    """One row per column in which the last row of a key differs from its first."""
    values = [c for c in data_columns(child) if c not in keys]
    row = F.struct(ORDER_COL, *[F.col(c).cast("string").alias(c) for c in values])
    versions = child.dropna(subset=list(keys)).groupBy(*keys).agg(F.min(row).alias("first"), F.max(row).alias("last"), F.count(F.lit(1)).alias("n"))
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col("first")[c].alias("kept_value"), F.col("last")[c].alias("last_value")) for c in values])
    casualty = F.col("casualty_reference") if "casualty_reference" in keys else F.lit(None).cast("bigint")
    return versions.where("n > 1").select(
        F.lit(name).alias("table_name"), COLLISION_KEY, "vehicle_reference", casualty.alias("casualty_reference"),
        F.inline(F.filter(cells, lambda c: ~c["kept_value"].eqNullSafe(c["last_value"]))))


def dropped_corrections(spark: SparkSession, root: str) -> DataFrame:
    """Values that later rows of a vehicle or casualty correct, which keeping the first
    row of each key loses. Each table is aggregated once: a key's first and
    last rows are found before the shuffle."""
    parts = [_corrections(read_table(spark, root, name, ordered=True), name, keys) for name, keys in _CHILDREN.items()]
    return parts[0].unionByName(parts[1])
