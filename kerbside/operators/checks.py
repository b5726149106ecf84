"""Data-contract checks: key uniqueness, duplicates, orphans, parity, ranges.

Checks return DataFrames; nothing here raises.  Where a check joins a child
table to its parent only to count, the child is first aggregated to one row
per key, so a key that holds a large share of the child rows reaches the join
as a single row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbside.functions.columns import as_number, whole_part
from kerbside.spec import ALLOWED_SPEED_LIMITS, RANGE_RULES, RangeRule


def key_surplus(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row: ``rows`` and ``surplus_rows`` = rows minus distinct keys
    (null counting as one value)."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("long").alias("surplus_rows"),
    )


def duplicate_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row ``duplicate_rows``: rows whose key occurs at least twice, every
    such row counted; null equal to null."""
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n"))), F.lit(0)).cast("long")
                       .alias("duplicate_rows"))


def orphan_rows(child: DataFrame, parent: DataFrame, key: str = "collision_index") -> DataFrame:
    """Child rows whose ``key`` matches no parent key (null matches only null)."""
    parent_keys = parent.select(F.col(key).alias("_parent_key"))
    return child.join(parent_keys, child[key].eqNullSafe(parent_keys["_parent_key"]), "left_anti")


def orphan_count(child: DataFrame, parent: DataFrame, key: str = "collision_index") -> DataFrame:
    """One row ``missing_fk``: child rows without a parent, repeats counted.

    The child is reduced to (key, rows) before the anti-join.
    """
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return orphan_rows(per_key, parent, key).agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("missing_fk"))


def children_per_key(child: DataFrame, key: str, ref: str) -> DataFrame:
    """Distinct ``ref`` values per ``key``; a null ref counts as one value and
    the null key is a group of its own."""
    return child.groupBy(key).agg(F.count_distinct(F.struct(ref)).alias("actual"))


def parity_detail(parent: DataFrame, child: DataFrame, key: str, declared: str,
                  ref: str) -> DataFrame:
    """Keys whose declared child count differs from the recorded one.

    Compared over the union of keys: a missing side counts as 0, and a key
    with neither a declared value nor children mismatches.  Columns: key,
    ``declared`` (null if null or no parent), ``actual`` (null if no children)
    and ``mismatch``.
    """
    d = parent.select(F.col(key).alias("_d_key"), F.col(declared).cast("long").alias("declared"),
                      F.lit(True).alias("_has_parent"))
    a = children_per_key(child, key, ref).withColumnRenamed(key, "_a_key")
    joined = d.join(a, d["_d_key"].eqNullSafe(a["_a_key"]), "full_outer")
    mismatch = ((F.col("declared").isNull() & F.col("actual").isNull())
                | (F.coalesce(F.col("declared"), F.lit(0)) != F.coalesce(F.col("actual"), F.lit(0))))
    return joined.select(
        F.when(F.col("_has_parent"), F.col("_d_key")).otherwise(F.col("_a_key")).alias(key),
        "declared", "actual", mismatch.alias("mismatch"))


def parity_counts(detail: DataFrame) -> DataFrame:
    """One row (mismatches, compared) from ``parity_detail``."""
    return detail.agg(F.count_if("mismatch").cast("long").alias("mismatches"),
                      F.count(F.lit(1)).cast("long").alias("compared"))


def range_violations(df: DataFrame, table_name: str,
                     rules: Sequence[RangeRule] = RANGE_RULES) -> DataFrame:
    """One row per rule: values strictly outside [lo, hi]; nulls, NaN and
    unparseable text ignored; 0 when the column is absent.  One pass."""
    types = {f.name: f.dataType for f in df.schema.fields}
    exprs = []
    for r in rules:
        if r.column in types:
            x = as_number(F.col(r.column), types[r.column])
            exprs.append(F.count_if((x < r.lo) | (x > r.hi)).cast("long"))
        else:
            exprs.append(F.lit(0).cast("long"))
    counts = df.agg(*[e.alias(f"v{i}") for i, e in enumerate(exprs)])
    stacked = F.array(*[
        F.struct(F.lit(r.column).alias("column_name"), F.lit(table_name).alias("table_name"),
                 F.lit(float(r.lo)).alias("lo"), F.lit(float(r.hi)).alias("hi"),
                 F.col(f"v{i}").alias("violations"))
        for i, r in enumerate(rules)])
    return counts.select(F.inline(stacked))


def membership_violations(df: DataFrame, column: str = "speed_limit",
                          allowed: Sequence[int] = ALLOWED_SPEED_LIMITS) -> DataFrame:
    """One row ``violations``: non-null values whose whole-number part is not
    allowed (30.7 passes, 25 and infinity fail); 0 when the column is absent."""
    if column not in df.columns:
        return df.sparkSession.range(1).select(F.lit(0).cast("long").alias("violations"))
    x = as_number(F.col(column), df.schema[column].dataType)
    bad = x.isNotNull() & ~F.coalesce(whole_part(x).isin(list(allowed)), F.lit(False))
    return df.agg(F.count_if(bad).cast("long").alias("violations"))


def years_present(df: DataFrame, column: str = "collision_year") -> DataFrame:
    """Distinct whole-number years; no rows when the column is absent."""
    if column not in df.columns:
        return df.sparkSession.range(0).select(F.lit(None).cast("long").alias(column))
    y = whole_part(as_number(F.col(column), df.schema[column].dataType))
    return df.select(y.alias(column)).where(F.col(column).isNotNull()).distinct()


def year_disagreements(child: DataFrame, parent: DataFrame, key: str = "collision_index",
                       year: str = "collision_year") -> DataFrame:
    """Child rows with a parent whose year differs from the parent's, or where
    exactly one of the two is null, counted per (child_year, parent_year).

    Children are counted per (key, year) before the join.
    """
    c = child.groupBy(key, F.col(year).cast("long").alias("child_year")).agg(
        F.count(F.lit(1)).alias("n"))
    p = parent.select(F.col(key).alias("_p_key"), F.col(year).cast("long").alias("parent_year"))
    j = c.join(p, c[key] == p["_p_key"], "inner")
    differs = ~F.col("child_year").eqNullSafe(F.col("parent_year"))
    return (j.where(differs).groupBy("child_year", "parent_year")
            .agg(F.sum("n").cast("long").alias("rows")))
