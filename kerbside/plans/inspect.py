"""The inspection job: profile the raw tables and check their key contracts
before they are merged.

Tables are read after sentinel nulling only; keys are neither cast nor
trimmed.  Each table's column statistics come from one aggregation over it,
and the small results are unioned into long-form report tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.operators import checks, profile
from kerbside.operators.clean import null_sentinels
from kerbside.sources.tables import drop_order, first_rows, read_table
from kerbside.spec import (
    ALLOWED_SPEED_LIMITS,
    CAPPED_ROWS,
    CASUALTY_KEYS,
    CATEGORICAL_COLUMNS,
    COLLISION_KEY,
    EXAMPLES_K,
    PREVIEW_K,
    SAMPLE_ROWS,
    TABLE_LABELS,
    TABLES,
    TOP_K,
    VEHICLE_KEYS,
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def raw_tables(spark: SparkSession, root: str, ordered: bool = False,
               cap: int | None = None) -> dict[str, DataFrame]:
    """The raw tables, optionally cut to their first ``cap`` rows in file
    order, each table independently."""
    tables = {t: read_table(spark, root, t, ordered or cap is not None) for t in TABLES}
    if cap is not None:
        tables = {t: first_rows(df, cap) for t, df in tables.items()}
    return tables if ordered else {t: drop_order(df) for t, df in tables.items()}


def nulled_tables(spark: SparkSession, root: str, ordered: bool = False,
                  cap: int | None = None) -> dict[str, DataFrame]:
    """The raw tables after sentinel nulling, optionally cut to their first
    ``cap`` rows in file order, each table independently."""
    return {t: null_sentinels(df) for t, df in raw_tables(spark, root, ordered, cap).items()}


# ----------------------------------------------------------------- shapes and profiles

def table_shapes(spark: SparkSession, root: str) -> DataFrame:
    """Rows and columns of each raw table."""
    return _union([profile.table_shape(df, TABLE_LABELS[t]) for t, df in raw_tables(spark, root).items()])


def sentinel_null_delta(spark: SparkSession, root: str) -> DataFrame:
    """Null cells per table before and after sentinel nulling."""
    return _union([profile.sentinel_null_delta(df, TABLE_LABELS[t])
                   for t, df in raw_tables(spark, root).items()])


def _stats(spark: SparkSession, root: str) -> DataFrame:
    return _union([profile.column_stats(df, TABLE_LABELS[t])
                   for t, df in nulled_tables(spark, root).items()])


def column_stats(spark: SparkSession, root: str) -> DataFrame:
    """Type, non-null count, null share and exact distinct count per column."""
    return _stats(spark, root).select("table_name", "column_name", "dtype", "non_null", "null_pct",
                                      "null_pct_2dp", "nunique")


def approx_column_distinct(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct counts per column (standard error below 1%)."""
    return _union([profile.approx_distinct(df, TABLE_LABELS[t]) for t, df in nulled_tables(spark, root).items()])


def _sizes(stats: DataFrame) -> DataFrame:
    w = Window.partitionBy("table_name")
    return stats.select("table_name", "column_name", "size_bytes",
                        (F.sum("size_bytes").over(w) / F.lit(1048576.0)).alias("table_mib"))


def column_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Logical bytes per column and MiB per table."""
    return _sizes(_stats(spark, root))


def columns_profile(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """All columns of the three tables in one table sorted by table, column;
    also written as one headered CSV ``columns_profile.csv`` under
    ``out_dir``.  The profile (one row per column) is checkpointed so the CSV
    and the returned table come from one computation."""
    from kerbside.sources.reports import write_profile_csv

    stats = _stats(spark, root)
    w = Window.orderBy("table_name", "column_name")
    out = stats.select("table_name", "column_name", "dtype", "non_null", "null_pct", "nunique",
                       "size_bytes", F.row_number().over(w).cast("long").alias("position")).checkpoint()
    out_dir = (out_dir or default_report_dir(spark)).rstrip("/")
    write_profile_csv(out.drop("position"), f"{out_dir}/columns_profile.csv")
    return out


def top_values(spark: SparkSession, root: str) -> DataFrame:
    """Twelve most frequent values of each categorical column, null included."""
    return _union([profile.top_values(df, TABLE_LABELS[t], CATEGORICAL_COLUMNS, TOP_K)
                   for t, df in nulled_tables(spark, root).items()])


def column_examples(spark: SparkSession, root: str) -> DataFrame:
    """First ten non-null values of every column in file order, as text."""
    return _union([profile.column_examples(df, TABLE_LABELS[t], EXAMPLES_K)
                   for t, df in nulled_tables(spark, root, ordered=True).items()])


def category_previews(spark: SparkSession, root: str) -> DataFrame:
    """One line ``value×count, ...`` of the six most frequent values."""
    top = top_values(spark, root).where(F.col("rank") <= PREVIEW_K)
    entry = F.struct(
        F.col("rank"),
        F.concat(F.coalesce(F.col("value"), F.lit("NA")), F.lit("×"),
                 F.col("count").cast("string")).alias("label"))
    return top.groupBy("table_name", "column_name").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(entry)), lambda e: e["label"]), ", ")
        .alias("preview"))


def table_profile(spark: SparkSession, root: str) -> DataFrame:
    """Shape, logical size and per-column statistics with examples."""
    stats = _stats(spark, root)
    w = Window.partitionBy("table_name")
    total = F.sum("size_bytes").over(w)
    cols = F.count(F.lit(1)).over(w)
    from kerbside.functions.columns import ratio_half_up

    examples = column_examples(spark, root).groupBy("table_name", "column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))),
                    lambda e: e["value"]).alias("examples"))
    base = stats.select(
        "table_name", "rows", cols.cast("long").alias("cols"),
        ratio_half_up(total, F.lit(1048576), scale=1).alias("size_mib"),
        "column_name", "dtype", "non_null", F.col("null_pct_2dp").alias("null_pct"), "nunique")
    return base.join(examples, ["table_name", "column_name"], "left").select(
        "table_name", "rows", "cols", "size_mib", "column_name", "dtype", "non_null", "null_pct",
        "nunique", F.coalesce("examples", F.array().cast("array<string>")).alias("examples"))


# ----------------------------------------------------------------- key contracts

def _pk(df: DataFrame, label: str) -> DataFrame:
    if COLLISION_KEY not in df.columns:
        return df.sparkSession.createDataFrame(
            [(label, COLLISION_KEY, False, -1)],
            "table_name string, key_column string, is_unique boolean, surplus_rows bigint")
    return checks.key_surplus(df, [COLLISION_KEY]).select(
        F.lit(label).alias("table_name"), F.lit(COLLISION_KEY).alias("key_column"),
        (F.col("surplus_rows") == 0).alias("is_unique"), "surplus_rows")


def _dups(df: DataFrame, label: str, keys) -> DataFrame:
    if any(k not in df.columns for k in keys):
        return df.sparkSession.range(1).select(F.lit(label).alias("table_name"),
                                               F.lit(-1).cast("long").alias("duplicate_rows"))
    return checks.duplicate_rows(df, keys).select(F.lit(label).alias("table_name"), "duplicate_rows")


def _orphans(child: DataFrame, parent: DataFrame, label: str) -> DataFrame:
    if COLLISION_KEY not in child.columns:
        return child.sparkSession.range(1).select(F.lit(label).alias("table_name"),
                                                  F.lit(0).cast("long").alias("missing_fk"))
    return checks.orphan_count(child, parent, COLLISION_KEY).select(
        F.lit(label).alias("table_name"), "missing_fk")


def _speed(df: DataFrame, label: str) -> DataFrame:
    return checks.membership_violations(df, "speed_limit", ALLOWED_SPEED_LIMITS).select(
        F.lit(label).alias("table_name"), "violations")


def pk_uniqueness(spark: SparkSession, root: str) -> DataFrame:
    """Whether collision_index is unique, and the surplus rows if not."""
    return _pk(nulled_tables(spark, root)["collisions"], "Collisions")


def duplicate_key_rows(spark: SparkSession, root: str) -> DataFrame:
    """Child rows sharing their full key with another row, all counted."""
    t = nulled_tables(spark, root)
    return _dups(t["vehicles"], "Vehicles", VEHICLE_KEYS).unionByName(
        _dups(t["casualties"], "Casualties", CASUALTY_KEYS))


def fk_orphans(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose collision key matches no collision."""
    t = nulled_tables(spark, root)
    return _orphans(t["vehicles"], t["collisions"], "Vehicles").unionByName(
        _orphans(t["casualties"], t["collisions"], "Casualties"))


def range_violations(spark: SparkSession, root: str) -> DataFrame:
    """Six plausibility rules on each of the three tables (18 rows)."""
    return _union([checks.range_violations(df, TABLE_LABELS[t])
                   for t, df in nulled_tables(spark, root).items()])


def speed_membership_violations(spark: SparkSession, root: str) -> DataFrame:
    """Speed limits off the allowed list, per table."""
    return _union([_speed(df, TABLE_LABELS[t]) for t, df in nulled_tables(spark, root).items()])


def years_present(spark: SparkSession, root: str) -> DataFrame:
    """Distinct collision years per table."""
    return _union([checks.years_present(df).select(F.lit(TABLE_LABELS[t]).alias("table_name"),
                                                   "collision_year")
                   for t, df in nulled_tables(spark, root).items()])


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """The counts behind the key contracts and the issue list (table_name, check, value)."""
    c, v, k = tables["collisions"], tables["vehicles"], tables["casualties"]
    parts = [
        (_pk(c, "Collisions"), "surplus_rows", "surplus_rows"),
        (_dups(v, "Vehicles", VEHICLE_KEYS), "duplicate_key_rows", "duplicate_rows"),
        (_dups(k, "Casualties", CASUALTY_KEYS), "duplicate_key_rows", "duplicate_rows"),
        (_orphans(v, c, "Vehicles"), "missing_fk", "missing_fk"),
        (_orphans(k, c, "Casualties"), "missing_fk", "missing_fk"),
        *((_speed(tables[t], label), "speed_limit_outside_allowed", "violations") for t, label in TABLE_LABELS.items()),
    ]
    return _union([df.select("table_name", F.lit(check).alias("check"), F.col(count).cast("long").alias("value"))
                   for df, check, count in parts])


def _contracts(found: DataFrame) -> DataFrame:
    """The eight key-contract rows (table_name, check, value) from ``key_checks``."""
    surplus = F.col("check") == "surplus_rows"
    return found.select("table_name", F.when(surplus, "collision_index_unique").otherwise(F.col("check")).alias("check"),
                        F.when(surplus, (F.col("value") == 0).cast("long")).otherwise(F.col("value")).alias("value"))


def contract_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """The eight key-contract rows (table_name, check, value)."""
    return _contracts(key_checks(tables))


def premerge_contract_summary(spark: SparkSession, root: str) -> DataFrame:
    """Parent uniqueness, duplicate child keys, missing parents, speed limits."""
    return contract_summary(nulled_tables(spark, root))


def premerge_contracts_capped(spark: SparkSession, root: str, n: int = CAPPED_ROWS) -> DataFrame:
    """The contract summary on only the first ``n`` rows of each table."""
    return contract_summary(nulled_tables(spark, root, cap=n))


def _issues(found: DataFrame) -> DataFrame:
    """Ordered issue messages (up to five rows) from ``key_checks``."""
    messages = [("Collisions", "surplus_rows", "[Collisions] collision_index not unique (dups=%d)")]
    messages += [(t, "missing_fk", f"[{t}] %d rows missing FK -> Collisions") for t in ("Vehicles", "Casualties")]
    for t, keys in (("Vehicles", VEHICLE_KEYS), ("Casualties", CASUALTY_KEYS)):
        names = ", ".join(f"'{k}'" for k in keys)
        messages.append((t, "duplicate_key_rows", f"[{t}] duplicate rows on [{names}]: %d"))
    seq, message = F.lit(None).cast("long"), F.lit(None).cast("string")
    for i, (table, check, text) in enumerate(messages, 1):
        this = (F.col("table_name") == table) & (F.col("check") == check)
        seq, message = F.when(this, F.lit(i)).otherwise(seq), F.when(this, F.format_string(text, "value")).otherwise(message)
    name = F.when(F.col("check") == "surplus_rows", "collision_index_unique").otherwise(F.col("check"))
    rows = found.where((F.col("check") != "speed_limit_outside_allowed")
                       & ((F.col("value") > 0) | ((F.col("check") == "surplus_rows") & (F.col("value") != 0))))
    return rows.select(seq.cast("long").alias("seq"), "table_name", name.alias("check"), F.col("value").alias("n"), message.alias("message"))


def inspection_issues(spark: SparkSession, root: str) -> DataFrame:
    """Human-readable issue list of the inspection report."""
    return _issues(key_checks(nulled_tables(spark, root)))


# ----------------------------------------------------------------- samples

def sample_rows(spark: SparkSession, root: str, n: int = SAMPLE_ROWS) -> dict[str, DataFrame]:
    """First ``n`` rows of each table in file order after sentinel nulling,
    with their 1-based position."""
    out = {}
    for t in TABLES:
        df = first_rows(read_table(spark, root, t, ordered=True), n, "row_number")
        out[t] = null_sentinels(drop_order(df), exclude=["row_number"])
    return out


def sample_rows_export(spark: SparkSession, root: str, n: int = SAMPLE_ROWS,
                       out_dir: str | None = None) -> DataFrame:
    """Sampled rows as (table_name, row_number, row_json); each table's
    sample is also written as one headered CSV ``samples/<table>_sample_<n>.csv``
    under ``out_dir``.  Samples (at most ``n`` rows each) are checkpointed so
    both outputs come from one computation."""
    from kerbside.sources.reports import write_sample_csv

    out_dir = (out_dir or default_report_dir(spark)).rstrip("/")
    parts = []
    for t, df in sample_rows(spark, root, n).items():
        df = df.checkpoint()
        write_sample_csv(df, f"{out_dir}/samples/{t}_sample_{n}.csv")
        cols = [c for c in df.columns if c != "row_number"]
        parts.append(df.select(
            F.lit(t).alias("table_name"), "row_number",
            F.to_json(F.struct(*cols), {"ignoreNullFields": "false"}).alias("row_json")))
    return _union(parts)


# ----------------------------------------------------------------- approximate profiles

def approx_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles and 99th percentile with exact extremes of driver
    age, vehicle age, engine size and casualty age, sentinels ignored."""
    t = nulled_tables(spark, root)
    v = profile.approx_quantiles(t["vehicles"], ["age_of_driver", "age_of_vehicle", "engine_capacity_cc"])
    c = profile.approx_quantiles(t["casualties"], ["age_of_casualty"])
    return v.unionByName(c)


def approx_top_values(spark: SparkSession, root: str) -> DataFrame:
    """Values of make/model and small-area codes holding at least 1% of rows."""
    v = profile.heavy_hitters(read_table(spark, root, "vehicles"), ["generic_make_model", "lsoa_of_driver"])
    c = profile.heavy_hitters(read_table(spark, root, "casualties"), ["lsoa_of_casualty"])
    return v.unionByName(c)


# ----------------------------------------------------------------- the written report

_KEEP_NULLS = {"ignoreNullFields": "false"}


def _json_map(df: DataFrame, key: str, value) -> DataFrame:
    return df.agg(F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col(key), value))), _KEEP_NULLS)
                  .alias("body"))


REPORT_SECTIONS = ("paths", "shapes", "profiles", "ranges", "categories_top", "years_present", "contracts",
                   "issues", "run")


def findings(spark: SparkSession, root: str, nrows: int | None = None) -> dict[str, DataFrame]:
    """Everything that the inspection finds out, each result computed once and
    checkpointed, for all reports to draw on.  Results are small: a few rows
    per column."""
    raw, tables = raw_tables(spark, root, cap=nrows), nulled_tables(spark, root, ordered=True, cap=nrows)

    def each(measure, of: dict[str, DataFrame] = tables) -> DataFrame:
        return _union([measure(df, TABLE_LABELS[t]) for t, df in of.items()])

    found = {
        "shapes": each(profile.table_shape, raw),
        "sentinels": each(profile.sentinel_null_delta, raw),
        "stats": each(profile.column_stats),
        "examples": each(lambda df, label: profile.column_examples(df, label, EXAMPLES_K)),
        "top": each(lambda df, label: profile.top_values(df, label, CATEGORICAL_COLUMNS, TOP_K)),
        "ranges": each(checks.range_violations),
        "years": each(lambda df, label: checks.years_present(df).select(F.lit(label).alias("table_name"), "collision_year")),
        "checks": key_checks(tables),
    }
    return {name: df.checkpoint() for name, df in found.items()}


def report_sections(spark: SparkSession, root: str, found: dict[str, DataFrame],
                    options: dict[str, object]) -> DataFrame:
    """The JSON report's sections as (position, section, body) rows, from ``findings``."""
    from kerbside.sources.tables import table_path

    labels = TABLE_LABELS
    shapes, stats, examples, ranges, top, years = (found[n] for n in ("shapes", "stats", "examples", "ranges", "top", "years"))
    ex = examples.groupBy("table_name", "column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "value"))), lambda e: e["value"])
        .alias("examples"))
    cols = stats.join(ex, ["table_name", "column_name"], "left").groupBy("table_name").agg(
        F.first("rows").alias("rows"),
        F.sum("size_bytes").alias("size_bytes"),
        F.array_sort(F.collect_list(F.struct(
            "column_name", "dtype", "non_null", F.col("null_pct_2dp").alias("null_pct"), "nunique",
            F.coalesce("examples", F.array().cast("array<string>")).alias("examples")))).alias("columns"))
    from kerbside.functions.columns import ratio_half_up

    profiles = cols.select("table_name", F.struct(
        "rows", F.size("columns").cast("long").alias("cols"),
        ratio_half_up(F.col("size_bytes"), F.lit(1048576), scale=1).alias("memory_mb"), "columns").alias("v"))
    ranges = ranges.groupBy("table_name").agg(
        F.map_from_entries(F.collect_list(F.struct(
            "column_name", F.struct(F.col("lo").alias("min"), F.col("hi").alias("max"), "violations")))).alias("v"))
    top = top.groupBy("table_name", "column_name").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "value", "count"))),
                    lambda e: F.struct(e["value"].alias("value"), e["count"].alias("count"))).alias("values"))
    top = top.groupBy("table_name").agg(F.map_from_entries(F.collect_list(F.struct("column_name", "values")))
                                        .alias("v"))
    years = years.groupBy("table_name").agg(F.array_sort(F.collect_list("collision_year")).alias("v"))
    contracts = _contracts(found["checks"]).select(
        F.concat_ws(".", "table_name", "check").alias("k"), F.col("value").alias("v"))
    issues = _issues(found["checks"]).agg(F.to_json(F.transform(
        F.array_sort(F.collect_list(F.struct("seq", "message"))), lambda e: e["message"]), _KEEP_NULLS)
        .alias("body"))
    paths = spark.createDataFrame([(labels[t], table_path(root, t)) for t in TABLES], "k string, v string")
    run = spark.range(1).select(
        F.to_json(F.struct(*[F.lit(v).alias(k) for k, v in options.items()]), _KEEP_NULLS).alias("body"))
    parts = [
        ("paths", _json_map(paths, "k", F.col("v"))),
        ("shapes", _json_map(shapes, "table_name", F.struct("rows", "cols"))),
        ("profiles", _json_map(profiles, "table_name", F.col("v"))),
        ("ranges", _json_map(ranges, "table_name", F.col("v"))),
        ("categories_top", _json_map(top, "table_name", F.col("v"))),
        ("years_present", _json_map(years, "table_name", F.col("v"))),
        ("contracts", _json_map(contracts, "k", F.col("v"))),
        ("issues", issues),
        ("run", run),
    ]
    return _union([df.select(F.lit(i).alias("position"), F.lit(name).alias("section"), "body")
                   for i, (name, df) in enumerate(parts)])


def profile_json_report(spark: SparkSession, root: str, out_dir: str | None = None,
                        nrows: int | None = None, emit_samples: bool = False) -> DataFrame:
    """Build the JSON report document and write it as ``premerge_profile.json``
    under ``out_dir``; returns its sections (position, section, body)."""
    from kerbside.sources.reports import json_document, write_json_document

    sections = report_sections(spark, root, findings(spark, root, nrows), {"nrows": nrows, "emit_samples": emit_samples})
    out_dir = (out_dir or default_report_dir(spark)).rstrip("/")
    write_json_document(json_document(sections), f"{out_dir}/premerge_profile.json")
    return spark.read.text(f"{out_dir}/premerge_profile.json").select(
        F.inline(F.array(*[F.struct(F.lit(i).cast("long").alias("position"), F.lit(name).alias("section"),
                                    F.get_json_object("value", f"$.{name}").alias("body"))
                           for i, name in enumerate(REPORT_SECTIONS)])))


def default_report_dir(spark: SparkSession) -> str:
    """Reports of each run go to a folder of their own under the shared
    checkpoint folder unless the caller names one."""
    from kerbside.session import scratch_path

    return scratch_path(spark, "profile")


def write_reports(spark: SparkSession, root: str, found: dict[str, DataFrame], out_dir: str,
                  nrows: int | None = None, emit_samples: bool = False) -> None:
    """Write ``columns_profile.csv``, ``premerge_profile.json`` and, with
    ``emit_samples``, one sample CSV per table under ``out_dir``."""
    from kerbside.sources.reports import json_document, write_json_document, write_profile_csv, write_sample_csv

    write_profile_csv(found["stats"].select("table_name", "column_name", "dtype", "non_null", "null_pct", "nunique",
                                            "size_bytes"), f"{out_dir}/columns_profile.csv")
    sections = report_sections(spark, root, found, {"nrows": nrows, "emit_samples": emit_samples})
    write_json_document(json_document(sections), f"{out_dir}/premerge_profile.json")
    if emit_samples:
        for t, df in sample_rows(spark, root, min(SAMPLE_ROWS, nrows or SAMPLE_ROWS)).items():
            write_sample_csv(df, f"{out_dir}/samples/{t}_sample_{SAMPLE_ROWS}.csv")


def premerge_inspection(spark: SparkSession, root: str, out_dir: str | None = None,
                        nrows: int | None = None, emit_samples: bool = False) -> DataFrame:
    """The whole inspection: writes the reports of ``write_reports`` under
    ``out_dir`` and returns the scalar results in long form (section,
    table_name, item, value).  Each result is computed once."""
    found = findings(spark, root, nrows)
    write_reports(spark, root, found, (out_dir or default_report_dir(spark)).rstrip("/"), nrows, emit_samples)
    parts = [
        found["shapes"].select(
            F.lit("shapes").alias("section"), "table_name",
            F.inline(F.array(F.struct(F.lit("rows").alias("item"), F.col("rows").alias("value")),
                             F.struct(F.lit("cols").alias("item"), F.col("cols").alias("value"))))),
        found["sentinels"].select(
            F.lit("sentinels").alias("section"), "table_name", F.lit("new_nulls").alias("item"),
            F.col("new_nulls").alias("value")),
        _contracts(found["checks"]).select(F.lit("contracts").alias("section"), "table_name",
                                        F.col("check").alias("item"), "value"),
        found["ranges"].select(
            F.lit("ranges").alias("section"), "table_name", F.col("column_name").alias("item"),
            F.col("violations").alias("value")),
        found["years"].select(F.lit("years_present").alias("section"), "table_name",
                              F.lit("collision_year").alias("item"), F.col("collision_year").alias("value")),
        found["top"].select(F.lit("top_values").alias("section"), "table_name",
                   F.concat_ws("=", "column_name", "value").alias("item"), F.col("count").alias("value")),
        found["stats"].select(F.lit("columns").alias("section"), "table_name", F.inline(F.array(*[
            F.struct(F.concat_ws(".", "column_name", F.lit(n)).alias("item"), F.col(n).cast("long").alias("value"))
            for n in ("non_null", "nunique", "size_bytes")]))),
        _issues(found["checks"]).select(F.lit("issues").alias("section"), "table_name", F.col("check").alias("item"),
                                   F.col("n").alias("value")),
    ]
    return _union(parts).select("section", "table_name", "item", F.col("value").cast("long"))


# ----------------------------------------------------------------- exports as input

def _long_form(df: DataFrame, section: str, item: str | None = None, position: str | None = None,
               leave_out: tuple[str, ...] = ()) -> DataFrame:
    """One row per result row and remaining column: numbers under ``number``,
    text under ``text``."""
    null_text, null_number = F.lit(None).cast("string"), F.lit(None).cast("double")
    values = []
    for f in df.schema.fields:
        if f.name in ("table_name", item, position, *leave_out):
            continue
        is_text = f.dataType.typeName() == "string"
        values.append(F.struct(F.lit(f.name).alias("metric"),
                               (null_number if is_text else F.col(f.name).cast("double")).alias("number"),
                               (F.col(f.name) if is_text else null_text).alias("text")))
    return df.select(F.lit(section).alias("section"), "table_name",
                     (F.col(item) if item else null_text).alias("item"),
                     (F.col(position) if position else F.lit(None)).cast("bigint").alias("position"),
                     F.inline(F.array(*values)))


def inspection_results(found: dict[str, DataFrame]) -> DataFrame:
    """All ``findings`` in one long table (section, table_name, item, position,
    metric, number, text). Years are numbered in ascending order."""
    place = F.row_number().over(Window.partitionBy("table_name").orderBy("collision_year"))
    stats = found["stats"].select("table_name", "column_name", "dtype", "non_null", "null_pct", "nunique", "size_bytes")
    profile_rows = stats.withColumn("position", F.row_number().over(Window.orderBy("table_name", "column_name")))
    return _union([
        _long_form(found["shapes"], "table_shapes"),
        _long_form(found["sentinels"], "sentinel_null_delta"),
        _long_form(_contracts(found["checks"]), "premerge_contract_summary", "check"),
        _long_form(_issues(found["checks"]), "inspection_issues", None, "seq", ("check",)),
        _long_form(found["ranges"], "range_violations", "column_name"),
        _long_form(found["years"].withColumn("position", place), "years_present", None, "position"),
        _long_form(found["top"], "top_values", "column_name", "rank"),
        _long_form(found["examples"], "column_examples", "column_name", "position"),
        _long_form(profile_rows, "columns_profile", "column_name", "position"),
    ])


def inspect_csv_release(spark: SparkSession, folder: str, out_dir: str | None = None,
                        emit_samples: bool = False) -> DataFrame:
    """Inspect a folder of CSV exports: writes the reports of
    ``premerge_inspection`` under ``out_dir`` and returns all its results."""
    from kerbside.session import scratch_path
    from kerbside.sources.csv import stage_release

    root = stage_release(spark, folder, scratch_path(spark, "staged"))
    found = findings(spark, root)
    write_reports(spark, root, found, (out_dir or default_report_dir(spark)).rstrip("/"), emit_samples=emit_samples)
    return inspection_results(found)
