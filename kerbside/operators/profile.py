"""Column profiles: shapes, null counts, distinct counts, sizes, top values,
examples and approximate sketches.

All per-column statistics of a table are computed in one aggregation over
that table (one scan), then reshaped into long form with ``inline`` so that a
wide table never triggers one job per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.columns import (
    display_text,
    is_integral,
    null_if_code,
    ratio_half_up,
)
from kerbside.sources.tables import ORDER_COL, beginnings, data_columns
from kerbside.spec import SENTINEL_CODES

# Bytes per value of fixed-width types, for logical data size.
_FIXED_WIDTH = {
    T.LongType: 8, T.DoubleType: 8, T.IntegerType: 4, T.FloatType: 4, T.ShortType: 2,
    T.ByteType: 1, T.BooleanType: 1, T.DateType: 4, T.TimestampType: 8, T.TimestampNTZType: 8,
}


def _fields(df: DataFrame) -> list[T.StructField]:
    return [f for f in df.schema.fields if f.name != ORDER_COL]


def table_shape(df: DataFrame, table_name: str) -> DataFrame:
    """One row (table_name, rows, cols)."""
    return df.agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
        F.lit(table_name).alias("table_name"), "rows",
        F.lit(len(data_columns(df))).cast("long").alias("cols"))


def sentinel_null_delta(df: DataFrame, table_name: str,
                        codes: Sequence[int] = SENTINEL_CODES) -> DataFrame:
    """Null cells before and after sentinel nulling, from one aggregation."""
    before, after = [], []
    for f in _fields(df):
        c = F.col(f.name)
        before.append(F.count_if(c.isNull()))
        after.append(F.count_if(null_if_code(c, codes).isNull()) if is_integral(f.dataType)
                     else F.count_if(c.isNull()))
    if not before:
        before = after = [F.lit(0)]
    return df.agg(_total(before).alias("nulls_before"), _total(after).alias("nulls_after")).select(
        F.lit(table_name).alias("table_name"), "nulls_before", "nulls_after",
        (F.col("nulls_after") - F.col("nulls_before")).alias("new_nulls"))


def _total(terms):
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out.cast("long")


def _size_expr(f: T.StructField):
    c = F.col(f.name)
    if isinstance(f.dataType, T.StringType):
        return F.coalesce(F.sum(F.octet_length(c)), F.lit(0)).cast("long")
    width = next((w for t, w in _FIXED_WIDTH.items() if isinstance(f.dataType, t)), 8)
    return (F.count(c) * F.lit(width)).cast("long")


def approx_distinct(df: DataFrame, table_name: str) -> DataFrame:
    """Estimated distinct non-null values per column (standard error below 1%).

    One aggregation reads the table once and keeps one sketch per column, so
    only the sketches are shuffled.
    """
    fields = _fields(df)
    # Sketches skip empty strings, so every text gets a leading character.
    estimates = [F.hll_sketch_estimate(F.hll_sketch_agg(
        F.concat(F.lit("="), display_text(F.col(f.name), f.dataType)), F.lit(14))) for f in fields]
    wide = df.agg(*[F.coalesce(e, F.lit(0)).cast("long").alias(f"d{i}") for i, e in enumerate(estimates)])
    stacked = F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f"d{i}").alias("approx_distinct"))
                        for i, f in enumerate(fields)])
    return wide.select(F.lit(table_name).alias("table_name"), F.inline(stacked))


def column_stats(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: dtype, non_null, null_pct (unrounded and 2 dp), nunique and
    size_bytes.

    Counts and sizes come from one narrow aggregation over the table.
    Distinct values are counted on the unpivoted (column, value) pairs by a
    two-level group-by whose first level combines repeats on the map side.
    """
    fields = _fields(df)
    aggs = [F.count(F.lit(1)).cast("long").alias("_rows")]
    for i, f in enumerate(fields):
        aggs += [F.count(F.col(f.name)).cast("long").alias(f"n{i}"), _size_expr(f).alias(f"s{i}")]
    wide = df.agg(*aggs)
    stacked = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.lit(f.dataType.simpleString()).alias("dtype"),
                 F.col(f"n{i}").alias("non_null"), F.col(f"s{i}").alias("size_bytes"))
        for i, f in enumerate(fields)])
    counts = wide.select(F.col("_rows").alias("rows"), F.inline(stacked))
    cells = text_columns(df.select(*[f.name for f in fields])).where(F.col("value").isNotNull())
    distinct = (cells.select("column_name", "value").distinct()
                .groupBy("column_name").agg(F.count(F.lit(1)).cast("long").alias("nunique")))
    rows = F.col("rows")
    nulls = rows - F.col("non_null")
    return counts.join(distinct, "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "dtype", "non_null",
        F.when(rows > 0, F.lit(100.0) * nulls / rows).alias("null_pct"),
        ratio_half_up(nulls, rows).alias("null_pct_2dp"),
        F.coalesce("nunique", F.lit(0)).cast("long").alias("nunique"), "size_bytes", "rows")


def text_columns(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Unpivot ``columns`` (default all) into (column_name, value) as text,
    keeping the file-order column when present.  Planned as one ``Expand``
    inside the scan's code-generated stage."""
    types = {f.name: f.dataType for f in _fields(df)}
    names = [c for c in (columns if columns is not None else types) if c in types]
    keep = [ORDER_COL] if ORDER_COL in df.columns else []
    if not names:
        return df.select(*keep, F.lit(None).cast("string").alias("column_name"),
                         F.lit(None).cast("string").alias("value")).limit(0)
    texts = df.select(*keep, *[display_text(F.col(c), types[c]).alias(c) for c in names])
    return texts.unpivot(keep, names, "column_name", "value")


def top_values(df: DataFrame, table_name: str, columns: Sequence[str], k: int = 12) -> DataFrame:
    """The ``k`` most frequent text values per column, null included, ranked by
    count descending, then value ascending with null last."""
    present = [c for c in columns if c in df.columns]
    if not present:
        schema = "table_name string, column_name string, rank bigint, value string, count bigint"
        return df.sparkSession.createDataFrame([], schema)
    counts = text_columns(df.select(*present), present).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).cast("long").alias("count"))
    w = Window.partitionBy("column_name").orderBy(F.col("count").desc(), F.col("value").asc_nulls_last())
    return (counts.withColumn("rank", F.row_number().over(w).cast("long")).where(F.col("rank") <= k)
            .select(F.lit(table_name).alias("table_name"), "column_name", "rank", "value", "count"))


def column_examples(df: DataFrame, table_name: str, k: int = 10) -> DataFrame:
    """First ``k`` non-null values of every column in file order, as text.

    ``df`` must carry the file-order column.  Ever longer beginnings of the
    table are read, each only for the columns that still lack values, so most columns
    end with the first block and only one that is nearly all null is read
    whole.  Each task forwards at most ``k`` values per column.  The values found, ``k`` per
    column, are part of the returned plan.
    """
    found: list[tuple] = []
    missing = data_columns(df)
    first = Window.partitionBy("column_name").orderBy(ORDER_COL)
    for head in beginnings(df):
        cells = text_columns(head, missing).where(F.col("value").isNotNull())
        ranked = cells.withColumn("position", F.row_number().over(first)).where(F.col("position") <= k)
        values: dict[str, list[tuple]] = {}
        for r in ranked.select("column_name", "position", "value").collect():
            values.setdefault(r.column_name, []).append((table_name, *r))
        done = set(missing) if head is df else {c for c, rows in values.items() if len(rows) == k}
        found += [row for c in done for row in values.get(c, [])]
        missing = [c for c in missing if c not in done]
        if not missing:
            break
    return df.sparkSession.createDataFrame(found, "table_name string, column_name string, position bigint, value string")


def approx_quantiles(df: DataFrame, columns: Sequence[str],
                     probabilities: Sequence[float] = (0.25, 0.5, 0.75, 0.99),
                     accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles (rank error about 1/accuracy) with exact min and
    max, per column, from one aggregation of mergeable sketches."""
    present = [c for c in columns if c in df.columns]
    aggs = []
    for i, c in enumerate(present):
        aggs += [F.percentile_approx(F.col(c), list(probabilities), accuracy).alias(f"q{i}"),
                 F.min(c).cast("long").alias(f"lo{i}"), F.max(c).cast("long").alias(f"hi{i}")]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.lit(float(p)).alias("p"),
                 F.col(f"q{i}")[j].cast("long").alias("value"),
                 F.col(f"lo{i}").alias("min"), F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(present) for j, p in enumerate(probabilities)])
    return wide.select(F.inline(rows))


def heavy_hitters(df: DataFrame, columns: Sequence[str], min_share: float = 0.01) -> DataFrame:
    """Values holding at least ``min_share`` of a column's rows, with counts.

    Counted exactly with a partially-aggregated group-by, which is both
    cheaper and more precise than a sketch for this selection; only values
    over the share threshold are returned, so the result is bounded by
    ``1 / min_share`` rows per column.
    """
    cells = text_columns(df.select(*columns), columns)
    counts = cells.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("approx_count"))
    totals = cells.groupBy("column_name").agg(F.count(F.lit(1)).alias("_total"))
    return (counts.join(F.broadcast(totals), "column_name")
            .where(F.col("value").isNotNull() & (F.col("approx_count") >= F.col("_total") * min_share))
            .select("column_name", "value", F.col("approx_count").cast("long")))
