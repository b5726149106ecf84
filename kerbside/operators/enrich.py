"""Enrichment joins: many-to-one validation, parent context and key lookups.

Joins are left joins, so child rows never disappear: a child without a parent
simply gets null context.  Spark chooses the join algorithm; a broadcast is
used only when the planner's size estimate of the right side is under
``spark.sql.autoBroadcastJoinThreshold``, otherwise it is a sort-merge join
whose hot child keys adaptive execution splits across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class ManyToOneError(ValueError):
    """The right side of a many-to-one join repeats a key."""


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values that occur in more than one row, with their row counts.

    Null keys form one group.  Aggregates partially before the shuffle, so
    only one row per key and map task crosses the network.
    """
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def assert_many_to_one(right: DataFrame, keys: Sequence[str], name: str = "right side") -> None:
    """Fail when ``right`` repeats a key, even one that no left row uses.

    Runs as its own small job over the key columns only, so a bad parent is
    caught before anything is written.
    """
    offenders = repeated_keys(right.select(*keys), keys)
    sample = offenders.limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r[k] for k in keys)) for r in sample)
        raise ManyToOneError(f"{name} repeats keys {list(keys)}: {shown}")


def _suffix_overlaps(child: DataFrame, parent: DataFrame, keys: Sequence[str],
                     suffixes: tuple[str, str]) -> tuple[DataFrame, DataFrame]:
    shared = (set(child.columns) & set(parent.columns)) - set(keys)
    if not shared:
        return child, parent
    child = child.withColumnsRenamed({c: c + suffixes[0] for c in shared})
    parent = parent.withColumnsRenamed({c: c + suffixes[1] for c in shared})
    return child, parent


def left_lookup(left: DataFrame, right: DataFrame, keys: Sequence[str],
                null_safe: bool = False, suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """Left join ``right``'s non-key columns onto ``left`` by ``keys``.

    Output columns: those of ``left``, then those of ``right`` without the
    keys; names present on both sides get ``suffixes``.  With ``null_safe`` a
    null key matches a null key, otherwise null keys match nothing.  Row
    count equals ``left``'s when ``right`` is unique on ``keys``.
    """
    left, right = _suffix_overlaps(left, right, keys, suffixes)
    tmp = {k: f"_right_{i}_{k}" for i, k in enumerate(keys)}
    r = right.withColumnsRenamed(tmp)
    cond = None
    for k in keys:
        term = left[k].eqNullSafe(r[tmp[k]]) if null_safe else left[k] == r[tmp[k]]
        cond = term if cond is None else cond & term
    payload = [c for c in r.columns if c not in tmp.values()]
    return left.join(r, cond, "left").select(*[left[c] for c in left.columns], *[r[c] for c in payload])


def hot_keys(df: DataFrame, keys: Sequence[str], min_rows: int) -> DataFrame:
    """Key values holding at least ``min_rows`` rows of ``df`` (null keys form
    one group).  At most ``rows / min_rows`` keys, found by a partially
    aggregated group-by."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows).drop("_n")


def salted_left_lookup(left: DataFrame, right: DataFrame, keys: Sequence[str], hot_rows: int,
                       buckets: int = 32, null_safe: bool = False,
                       suffixes: tuple[str, str] = ("_x", "_y")) -> DataFrame:
    """``left_lookup`` for a ``right`` side unique on ``keys``, with the rows of
    each hot key (``hot_rows`` or more) spread over ``buckets`` join tasks.

    Left rows of a hot key get a bucket from a hash of the whole row; the
    hot key's single right row is copied once per bucket; every other key
    joins in bucket 0.  Results equal ``left_lookup``; no task receives more
    than about ``1 / buckets`` of a hot key.
    """
    from kerbside.operators.lookup import broadcast_if_small

    left, right = _suffix_overlaps(left, right, keys, suffixes)
    hot = broadcast_if_small(hot_keys(left, keys, hot_rows).withColumn("_hot", F.lit(True)))
    hot_l = hot.withColumnsRenamed({k: f"_hl_{i}" for i, k in enumerate(keys)})
    hot_r = hot.withColumnsRenamed({k: f"_hr_{i}" for i, k in enumerate(keys)})

    def match(df: DataFrame, h: DataFrame, prefix: str):
        cond = None
        for i, k in enumerate(keys):
            term = df[k].eqNullSafe(h[f"{prefix}{i}"])
            cond = term if cond is None else cond & term
        return cond

    row_hash = F.xxhash64(*[F.col(c) for c in left.columns])
    salted_left = (left.join(hot_l, match(left, hot_l, "_hl_"), "left")
                   .withColumn("_salt", F.when(F.col("_hot"), F.pmod(row_hash, F.lit(buckets))).otherwise(0))
                   .drop("_hot", *[f"_hl_{i}" for i in range(len(keys))]))
    salted_right = (right.join(hot_r, match(right, hot_r, "_hr_"), "left")
                    .withColumn("_salt", F.explode(F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1)))
                                                   .otherwise(F.array(F.lit(0)))))
                    .drop("_hot", *[f"_hr_{i}" for i in range(len(keys))]))
    joined = left_lookup(salted_left, salted_right, [*keys, "_salt"], null_safe=null_safe, suffixes=suffixes)
    return joined.drop("_salt")


def enrich_with_parent(child: DataFrame, parent: DataFrame, key: str = "collision_index",
                       suffixes: tuple[str, str] = ("_x", "_y"), validate: bool = True,
                       hot_key_rows: int | None = None) -> DataFrame:
    """Attach the parent's columns to every child row by exact key equality.

    Orphans, null keys and children of dropped parents keep their row with
    null context.  With ``validate`` the parent must be unique on ``key``.
    With ``hot_key_rows`` a key holding that many child rows is split over
    several join tasks (``salted_left_lookup``) instead of relying on
    adaptive execution to split its partition.
    """
    if key not in child.columns:
        return child
    if validate:
        assert_many_to_one(parent, [key], "parent")
    if hot_key_rows:
        return salted_left_lookup(child, parent, [key], hot_key_rows, suffixes=suffixes)
    return left_lookup(child, parent, [key], null_safe=False, suffixes=suffixes)


def lookup_attribute(left: DataFrame, lookup: DataFrame, keys: Sequence[str],
                     columns: Sequence[str], validate: bool = True) -> DataFrame:
    """Give each ``left`` row ``columns`` of the ``lookup`` row with equal keys
    (null equal to null); null when none matches."""
    right = lookup.select(*keys, *columns)
    if validate:
        assert_many_to_one(right, keys, "lookup")
    return left_lookup(left, right, keys, null_safe=True)
