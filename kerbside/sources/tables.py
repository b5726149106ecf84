"""Read the raw tables of a release and remember their file order.

"First" in the release means earliest in file order: files by ascending path,
rows in stored order.  ``with_file_order`` captures that as one sortable
struct column taken from Parquet's hidden file metadata, so ordering survives
shuffles and does not depend on partitioning.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ORDER_COL = "_file_order"
_BY_FILE = {"order": "path"}  # marks an order taken from the files that are read
_STORED = {"order": "stored"}  # marks an order that the table itself holds
FIRST_BLOCK = 10_000          # rows that the shortest beginning of a table holds at most


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under a release folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def with_file_order(df: DataFrame) -> DataFrame:
    """Add ``_file_order`` = (file path, row index within the file)."""
    order = F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    return df.select("*", order.alias(ORDER_COL, metadata=_BY_FILE))


def read_table(spark: SparkSession, root: str, name: str, ordered: bool = False) -> DataFrame:
    """Read one raw table; with ``ordered`` also its file-order column.

    Tables staged from other formats carry that column already.  A missing
    table fails here, while the plan is built, before any job runs.
    """
    df = spark.read.parquet(table_path(root, name))
    if ORDER_COL in df.columns:
        return df.withMetadata(ORDER_COL, _STORED) if ordered else df.drop(ORDER_COL)
    return with_file_order(df) if ordered else df


def data_columns(df: DataFrame) -> list[str]:
    """Columns of ``df`` without the hidden ordering column."""
    return [c for c in df.columns if c != ORDER_COL]


def drop_order(df: DataFrame) -> DataFrame:
    """Remove the hidden ordering column if present."""
    return df.drop(ORDER_COL) if ORDER_COL in df.columns else df


def order_col() -> Column:
    return F.col(ORDER_COL)


def _file_offsets(df: DataFrame) -> DataFrame:
    """Per file: the rows of all files before it, and its lowest row number."""
    per_file = df.groupBy(F.col(f"{ORDER_COL}.file").alias("_of_file")).agg(
        F.count(F.lit(1)).alias("_rows"), F.min(f"{ORDER_COL}.row").alias("_first"))
    before = F.sum("_rows").over(Window.orderBy("_of_file").rowsBetween(Window.unboundedPreceding, -1))
    return per_file.select("_of_file", "_first", F.coalesce(before, F.lit(0)).alias("_offset"))


def with_row_number(df: DataFrame, name: str = "row_number") -> DataFrame:
    """Add the 1-based position of each row in file order.

    Rows are counted per file (one small row per file), the files' starting
    offsets are summed in path order, and each row's number is its file's
    offset plus its index in the file.  No row moves: the per-file offsets,
    bounded by the number of input files, are broadcast to the scan tasks.
    ``df`` must carry the file-order column and hold whole files.
    """
    from kerbside.operators.lookup import broadcast_if_small

    joined = df.join(broadcast_if_small(_file_offsets(df)), F.col(f"{ORDER_COL}.file") == F.col("_of_file"))
    return joined.withColumn(name, (F.col("_offset") + F.col(f"{ORDER_COL}.row") - F.col("_first") + 1).cast("long")) \
        .drop("_of_file", "_first", "_offset")


def listed_files(df: DataFrame) -> list[str]:
    """The files of ``df`` by ascending path, written as ``_metadata.file_path``
    writes them: without the empty host of ``file:///``."""
    return sorted(re.sub(r"^(\w+):///", r"\1:/", f) for f in df.inputFiles())


def _files_in_order(df: DataFrame) -> tuple[list[str], int]:
    """The files named by the order column, ascending, and the lowest row number
    in the first.  A stored order is read for them, without other columns."""
    if df.schema[ORDER_COL].metadata == _BY_FILE:
        return listed_files(df), 0
    found = df.groupBy(F.col(f"{ORDER_COL}.file").alias("file")).agg(F.min(f"{ORDER_COL}.row").alias("first")).collect()
    starts = sorted((r.file, r.first) for r in found)
    return [file for file, _ in starts], starts[0][1] if starts else 0


def beginnings(df: DataFrame) -> Iterator[DataFrame]:
    """Ever longer beginnings of ``df`` in file order: some rows of its first
    file, the first file, the first four, and so on up to all of ``df``.

    The filter reaches the scan, so a beginning costs what its own files
    cost.  Rows whose order is neither stored nor taken from their files
    are their only beginning.
    """
    if df.schema[ORDER_COL].metadata in (_BY_FILE, _STORED):
        (files, start), taken = _files_in_order(df), 1
        if files:
            yield df.where((F.col(f"{ORDER_COL}.file") <= files[0]) & (F.col(f"{ORDER_COL}.row") < start + FIRST_BLOCK))
        while taken < len(files):
            yield df.where(F.col(f"{ORDER_COL}.file") <= files[taken - 1])
            taken *= 4
    yield df


def first_rows(df: DataFrame, n: int, position: str | None = None) -> DataFrame:
    """The first ``n`` rows in file order (all rows if fewer), with their
    1-based ``position`` if named.  Later files are neither read nor counted."""
    for head in beginnings(df):
        if head.count() >= n:
            break
    name = position or "_position"
    rows = with_row_number(head, name).where(F.col(name) <= n)
    return rows if position else rows.drop(name)
