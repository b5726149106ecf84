"""Cleaning operators: sentinel nulling, key text, box filter, domains, dedup.

Each takes and returns a DataFrame so they chain with ``DataFrame.transform``.
None of them hard-codes a column name; the release's rules come from
``kerbside.spec``.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import (
    as_number,
    is_integral,
    key_text,
    null_if_code,
)
from kerbside.sources.tables import ORDER_COL
from kerbside.spec import ALLOWED_SPEED_LIMITS, NATIONAL_BOX, SENTINEL_CODES, BoundingBox


def integral_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if is_integral(f.dataType) and f.name != ORDER_COL]


def null_sentinels(df: DataFrame, codes: Sequence[int] = SENTINEL_CODES,
                   cols: Iterable[str] | None = None, exclude: Iterable[str] = ()) -> DataFrame:
    """Turn sentinel codes into null in every integer column (or ``cols``).

    Doubles and strings are left alone; other columns keep order and type.
    One projection, so it fuses with the scan.
    """
    targets = set(integral_columns(df) if cols is None else cols) - set(exclude)
    return df.select(*[
        null_if_code(F.col(f.name), codes).alias(f.name) if f.name in targets and is_integral(f.dataType)
        else F.col(f.name)
        for f in df.schema.fields
    ])


def normalize_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Cast whichever of ``keys`` exist to text so joins compare one type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    present = [k for k in keys if k in types]
    return df.withColumns({k: key_text(F.col(k), types[k]) for k in present}) if present else df


def bbox_keep(lat, lon, box: BoundingBox = NATIONAL_BOX):
    """Keep condition: a coordinate is missing, or the point is inside the box."""
    return (lat.isNull() | lon.isNull()
            | (lat.between(box.lat_min, box.lat_max) & lon.between(box.lon_min, box.lon_max)))


def bbox_filter(df: DataFrame, box: BoundingBox = NATIONAL_BOX,
                lat: str = "latitude", lon: str = "longitude") -> DataFrame:
    """Drop rows whose coordinates are both present and outside ``box``.

    A row with a missing coordinate is kept even if the other is wild.
    Skipped when either column is absent.  The predicate is deterministic, so
    Catalyst pushes it towards the scan.
    """
    if lat not in df.columns or lon not in df.columns:
        return df
    return df.where(bbox_keep(F.col(lat), F.col(lon), box))


def null_outside_domain(df: DataFrame, column: str = "speed_limit",
                        allowed: Sequence[float] = ALLOWED_SPEED_LIMITS) -> DataFrame:
    """Null values of ``column`` that are not in ``allowed``; rows are kept.

    The value is compared as a number, so 30.7 is off the list while "30"
    text would be on it.
    """
    if column not in df.columns:
        return df
    dtype = df.schema[column].dataType
    x = as_number(F.col(column), dtype)
    return df.withColumn(column, F.when(x.isin([float(a) for a in allowed]), F.col(column)))


def project_present(df: DataFrame, wanted: Iterable[str]) -> DataFrame:
    """Select those ``wanted`` columns that exist, in list order."""
    return df.select(*[c for c in wanted if c in df.columns])


def dedup_keep_first(df: DataFrame, keys: Sequence[str], order_col: str = ORDER_COL) -> DataFrame:
    """Keep the first row in ``order_col`` order for each key; null equals null.

    Skipped when a key column is absent.  Expressed as ``row_number() = 1``,
    which Spark plans with a partial group limit *before* the shuffle: each
    map task forwards at most one row per key, so a key holding a large
    share of the table never lands whole in one task.
    """
    if any(k not in df.columns for k in keys):
        return df
    w = Window.partitionBy(*keys).orderBy(order_col)
    return df.withColumn("_rank_in_key", F.row_number().over(w)).where("_rank_in_key = 1").drop(
        "_rank_in_key"
    )


def dedup_stored(df: DataFrame, keys: Sequence[str], order_col: str = ORDER_COL) -> DataFrame:
    """``dedup_keep_first`` for a stored table in which few keys repeat.

    The table is read more than once: first only its keys, to find those that
    repeat.  Only their rows are then moved to be compared; all others stay where they are.
    """
    from kerbside.operators.lookup import split_by_key

    if any(k not in df.columns for k in keys):
        return df
    repeated = df.groupBy(F.xxhash64(*keys).alias("_hash")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    again, once = split_by_key(df, keys, repeated.select("_hash"))
    return once.unionByName(dedup_keep_first(again, keys, order_col))
