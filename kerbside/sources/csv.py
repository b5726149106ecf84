"""Read headered CSV exports of the release.

Every field is first read as text, so the reader never guesses: null tokens
are mapped to null, then columns get either a declared schema or a type
chosen from all of their non-null fields in one aggregation (bigint, else
double, else string).  Rows with too few fields fail the read.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kerbside.functions.columns import DECIMAL_PATTERN, INTEGER_PATTERN
from kerbside.sources.tables import ORDER_COL, first_rows, listed_files, table_path
from kerbside.spec import TABLES, column_type

# Text read as null in every column, as the release's exports write missing values.
NULL_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "n/a", "NULL", "null", "None", "NaN", "nan", "<NA>", "#N/A")


def _text_reader(spark: SparkSession, multi_line: bool):
    return (spark.read.option("header", True).option("mode", "FAILFAST").option("escape", '"')
            .option("enforceSchema", False).option("multiLine", multi_line).option("encoding", "UTF-8")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))


def header_columns(spark: SparkSession, path: str | Sequence[str]) -> list[str]:
    """Column names from the header line, without reading the data."""
    return spark.read.option("header", True).option("inferSchema", False).option("escape", '"').csv(path).columns


def files_by_header(spark: SparkSession, files: Sequence[str]) -> dict[tuple[str, ...], list[str]]:
    """Files grouped by their header line. Only first lines are read, several
    files at a time; files without a header line are left out."""
    with ThreadPoolExecutor(16) as pool:
        headers = list(pool.map(lambda f: tuple(header_columns(spark, f)), files))
    groups: dict[tuple[str, ...], list[str]] = {}
    for header, file in zip(headers, files):
        if header:
            groups.setdefault(header, []).append(file)
    return groups


def files_with_line_breaks(spark: SparkSession, files: Sequence[str]) -> set[str]:
    """The files in which a quoted field goes on in the next line: those with a
    line that has an odd number of quotes.  Lines are read by many tasks."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    found = spark.read.text(list(files)).where(quotes % 2 == 1).select("_metadata.file_path").distinct()
    return {r.file_path for r in found.collect()}


def _read_groups(spark: SparkSession, groups: dict[tuple[str, ...], list[str]], names: Sequence[str],
                 multi_line: bool | None) -> DataFrame:
    """The columns ``names`` of all files, each found by its own file's
    header, and the rows' file order: (file and start of the split, number
    within it). A blank sorts before every character of an encoded path."""
    place = F.struct(
        F.concat_ws(" ", "_metadata.file_path", F.lpad(F.col("_metadata.file_block_start").cast("string"), 19, "0"))
        .alias("file"),
        F.monotonically_increasing_id().alias("row"))
    every = [f for files in groups.values() for f in files]
    whole = files_with_line_breaks(spark, every) if multi_line is None else set(every) if multi_line else set()
    parts = []
    for header, files in groups.items():
        schema = T.StructType([T.StructField(n, T.StringType()) for n in header])
        for together in (False, True):
            if chosen := [f for f in files if (f in whole) == together]:
                read = _text_reader(spark, together).schema(schema).csv(chosen)
                parts.append(read.select(*names, place.alias(ORDER_COL)))
    return reduce(DataFrame.unionAll, parts)


def read_csv_text(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] | None = None,
                  null_tokens: Sequence[str] = NULL_TOKENS, multi_line: bool | None = None,
                  nrows: int | None = None, ordered: bool = False) -> DataFrame:
    """All columns as text, null tokens as null.

    Each file's columns are found by the names in its own header, so files may
    list them in different orders; a column missing from a file fails the
    read.  Without ``columns`` the first file's are taken.

    ``path`` may be a file, a folder or a glob; all matching files are read.
    A file with quoted line breaks is read by one task, all others are split
    over many; a first pass over the lines tells them apart.  ``multi_line`` set to True
    or False saves that pass where all files or none have such breaks.  With ``nrows``
    only the first ``nrows`` rows in file order are kept (files by path, then
    place in the file), and only as many files are read as hold them.
    ``ordered`` adds the file-order column.
    """
    files = listed_files(spark.read.text(path))
    groups = files_by_header(spark, files)
    if not groups:
        raise ValueError(f"no header line in {path}")
    names = list(columns) if columns is not None else list(next(iter(groups)))
    for header, members in groups.items():
        if missing := [n for n in names if n not in header]:
            raise ValueError(f"columns missing from the header of {members[0]}: {missing}")
    if nrows is None:
        raw = _read_groups(spark, groups, names, multi_line)
    else:
        taken = 1
        while True:
            chosen = set(files[:taken])
            some = {h: [f for f in members if f in chosen] for h, members in groups.items()}
            some = {h: members for h, members in some.items() if members}
            if some:
                raw = _read_groups(spark, some, names, multi_line)
                if taken >= len(files) or raw.count() >= nrows:
                    break
            taken *= 2
        raw = first_rows(raw, nrows)
    tokens = list(null_tokens)
    return raw.select(*[F.when(~F.col(n).isin(tokens), F.col(n)).alias(n) for n in names],
                      *([ORDER_COL] if ordered else []))


def apply_schema(text: DataFrame, schema: T.StructType) -> DataFrame:
    """Cast text columns to a declared schema; a value that does not fit fails
    the job rather than silently becoming null."""
    return text.select(*[
        (F.col(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name).cast(f.dataType)).alias(f.name)
        for f in schema.fields])


def infer_types(text: DataFrame) -> T.StructType:
    """bigint if every non-null field is an optional '-' and digits within
    64-bit range; else double if every field is a plain decimal number;
    else string.  One aggregation over the data decides all columns."""
    checks = []
    for n in text.columns:
        c = F.col(n)
        not_long = c.isNotNull() & ~(c.rlike(INTEGER_PATTERN) & c.try_cast("long").isNotNull())
        not_decimal = c.isNotNull() & ~c.rlike(DECIMAL_PATTERN)
        checks += [F.count_if(not_long).alias(f"{n}__l"), F.count_if(not_decimal).alias(f"{n}__d")]
    verdict = text.agg(*checks).first()
    fields = []
    for n in text.columns:
        if verdict[f"{n}__l"] == 0:
            t = T.LongType()
        elif verdict[f"{n}__d"] == 0:
            t = T.DoubleType()
        else:
            t = T.StringType()
        fields.append(T.StructField(n, t))
    return T.StructType(fields)


def read_csv(spark: SparkSession, path: str | Sequence[str], schema: T.StructType | None = None,
             null_tokens: Sequence[str] = NULL_TOKENS, multi_line: bool | None = None,
             nrows: int | None = None) -> DataFrame:
    """Read a headered CSV export with a declared schema, or with types chosen
    from the data when ``schema`` is None; with ``nrows`` only the first rows
    in file order, before types are chosen."""
    columns = [f.name for f in schema.fields] if schema is not None else None
    text = read_csv_text(spark, path, columns, null_tokens, multi_line, nrows)
    return apply_schema(text, schema if schema is not None else infer_types(text))


def write_csv(df: DataFrame, path: str, max_records_per_file: int = 0, folders_by: Sequence[str] = (),
              compression: str = "none") -> None:
    """Write a headered CSV export: quotes doubled, white space kept, nulls
    as empty fields, replacing earlier output.  The columns ``folders_by`` name
    the files' folders instead of being written."""
    (df.write.mode("overwrite").partitionBy(*folders_by).option("compression", compression).option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("maxRecordsPerFile", max_records_per_file).csv(path))


def _any_case(name: str) -> str:
    """A glob for names that begin with ``name``, in capitals or not."""
    return "".join(f"[{c.lower()}{c.upper()}]" if c.isalpha() else c for c in name) + "*"


def stage_release(spark: SparkSession, folder: str, out_dir: str, patterns: dict[str, str] | None = None,
                  multi_line: bool | None = None) -> str:
    """Parse a release's CSV exports once into Parquet tables that the jobs read.

    Files of a table are those under ``folder`` whose name begins with the
    table's in any case, or matches its glob in ``patterns``.  All tables' files and headers
    are checked before anything is written.  Rows keep their file order in a
    column of its own.  Returns ``out_dir``.
    """
    tables = {}
    for name in TABLES:
        path = f"{folder.rstrip('/')}/{(patterns or {}).get(name, _any_case(name))}"
        try:
            text = read_csv_text(spark, path, multi_line=multi_line, ordered=True)
        except AnalysisException as error:
            raise FileNotFoundError(f"no CSV file of {name} at {path}") from error
        tables[name] = text.select(*[F.col(c) if c == ORDER_COL else F.col(c).cast(column_type(c)).alias(c)
                                     for c in text.columns])
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(table_path(out_dir, name))
    return out_dir
