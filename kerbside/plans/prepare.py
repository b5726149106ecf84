"""The prepare job: clean the parent, deduplicate and enrich the children,
write analysis-ready Parquet and reconcile declared against actual counts.

Every query function takes ``(spark, root)``, where ``root`` is a release
folder holding ``collisions.parquet``, ``vehicles.parquet`` and
``casualties.parquet``, and returns a DataFrame.  Validation that must stop
the job (a repeated parent key) runs as its own small action before any
output is written.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.checks import parity_counts, parity_detail
from kerbside.operators.clean import (
    bbox_filter,
    dedup_keep_first,
    dedup_stored,
    normalize_keys,
    null_outside_domain,
    null_sentinels,
    project_present,
)
from kerbside.operators.enrich import assert_many_to_one, enrich_with_parent, lookup_attribute
from kerbside.session import scratch_path
from kerbside.sources.csv import stage_release
from kerbside.sources.tables import drop_order, read_table, table_path
from kerbside.spec import (
    CASUALTY_KEYS,
    COLLISION_KEY,
    CONTEXT_COLUMNS,
    REFERENCE_COLUMNS,
    TABLES,
    VEHICLE_KEYS,
)

log = logging.getLogger("kerbside.prepare")

OUTPUT_TABLES = ("collisions_clean", "vehicles_enriched", "casualties_enriched")


# ----------------------------------------------------------------- building blocks

def clean_collisions(collisions: DataFrame) -> DataFrame:
    """Sentinels to null, out-of-box positions dropped, off-list speeds nulled.

    The parent is not deduplicated; strings are left as stored.
    """
    return (collisions.transform(null_sentinels)
            .transform(bbox_filter)
            .transform(null_outside_domain))


def prepare_child(child: DataFrame, keys: tuple[str, ...], dedup=dedup_keep_first) -> DataFrame:
    """Sentinels to null, first row per key in file order, keys as text.

    ``child`` must carry the file-order column; it is dropped on return.
    """
    deduped = child.transform(null_sentinels).transform(lambda d: dedup(d, keys))
    return drop_order(deduped).transform(lambda d: normalize_keys(d, REFERENCE_COLUMNS))


def context_of(clean: DataFrame) -> DataFrame:
    return project_present(clean, CONTEXT_COLUMNS)


def enrich_vehicles(vehicles: DataFrame, context: DataFrame) -> DataFrame:
    return enrich_with_parent(vehicles, context, COLLISION_KEY, validate=True)


def enrich_casualties(casualties: DataFrame, context: DataFrame, vehicles: DataFrame) -> DataFrame:
    out = enrich_with_parent(casualties, context, COLLISION_KEY, validate=True)
    if "vehicle_type" in vehicles.columns and all(k in out.columns for k in VEHICLE_KEYS):
        out = lookup_attribute(out, vehicles, VEHICLE_KEYS, ["vehicle_type"], validate=False)
    return out


def _require(df: DataFrame, columns, table: str) -> None:
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"{table} lacks join key column(s) {missing}")


# ----------------------------------------------------------------- queries

def cleaned_collisions(spark: SparkSession, root: str) -> DataFrame:
    """The cleaned parent table as a lazy plan (nothing written)."""
    return clean_collisions(read_table(spark, root, "collisions"))


def collision_context(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned collisions projected to the context carried into children."""
    return context_of(cleaned_collisions(spark, root))


def vehicles_first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw vehicles, first row in file order per (collision, vehicle)."""
    return drop_order(dedup_keep_first(read_table(spark, root, "vehicles", ordered=True), VEHICLE_KEYS))


def casualties_first_per_key(spark: SparkSession, root: str) -> DataFrame:
    """Raw casualties, first row in file order per full casualty key."""
    return drop_order(dedup_keep_first(read_table(spark, root, "casualties", ordered=True),
                                       CASUALTY_KEYS))


def prepared_vehicles(spark: SparkSession, root: str) -> DataFrame:
    return prepare_child(read_table(spark, root, "vehicles", ordered=True), VEHICLE_KEYS)


def prepared_casualties(spark: SparkSession, root: str) -> DataFrame:
    return prepare_child(read_table(spark, root, "casualties", ordered=True), CASUALTY_KEYS)


def vehicles_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated vehicles with the cleaned parent's context, as a lazy plan;
    fails at once when the cleaned parent repeats a key."""
    return enrich_vehicles(prepared_vehicles(spark, root), collision_context(spark, root))


def casualties_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated casualties with context and their vehicle's type, as a
    lazy plan; fails at once when the cleaned parent repeats a key."""
    return enrich_casualties(prepared_casualties(spark, root), collision_context(spark, root),
                             prepared_vehicles(spark, root))


def _write_and_read(spark: SparkSession, df: DataFrame, out_dir: str | None, name: str) -> DataFrame:
    path = table_path((out_dir or default_output_dir(spark)).rstrip("/"), name)
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def prepare_collisions_clean(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write ``collisions_clean`` (replacing earlier output), log the rows the
    box dropped and return the written table."""
    out = _write_and_read(spark, cleaned_collisions(spark, root), out_dir, "collisions_clean")
    log.info("collisions: %d rows outside the box dropped",
             read_table(spark, root, "collisions").count() - out.count())
    return out


def prepare_vehicles_enriched(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the parent, write ``vehicles_enriched`` (replacing earlier
    output), log the rows dropped as repeated keys, return the written table."""
    out = _write_and_read(spark, vehicles_enriched(spark, root), out_dir, "vehicles_enriched")
    log.info("vehicles: %d repeated-key rows dropped", read_table(spark, root, "vehicles").count() - out.count())
    return out


def prepare_casualties_enriched(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate the parent, write ``casualties_enriched`` (replacing earlier
    output), log the rows dropped as repeated keys, return the written table."""
    out = _write_and_read(spark, casualties_enriched(spark, root), out_dir, "casualties_enriched")
    log.info("casualties: %d repeated-key rows dropped",
             read_table(spark, root, "casualties").count() - out.count())
    return out


def casualty_vehicle_type(spark: SparkSession, root: str) -> DataFrame:
    """Raw casualties (repeats kept) with the vehicle type of their vehicle,
    looked up on (collision_index, vehicle_reference), null-safe."""
    casualties = read_table(spark, root, "casualties")
    lookup = vehicles_first_per_key(spark, root).select(*VEHICLE_KEYS, "vehicle_type")
    return lookup_attribute(casualties, lookup, VEHICLE_KEYS, ["vehicle_type"], validate=False)


def nulled_child(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A child table with sentinels nulled and keys as text, not deduplicated.

    Keep-first on the full key never removes a distinct (collision, reference)
    pair, so distinct-reference counts taken here equal those of the
    deduplicated table without its sort.
    """
    return normalize_keys(null_sentinels(read_table(spark, root, name)), REFERENCE_COLUMNS)


def vehicle_parity_detail(spark: SparkSession, root: str) -> DataFrame:
    return parity_detail(cleaned_collisions(spark, root), nulled_child(spark, root, "vehicles"),
                         COLLISION_KEY, "number_of_vehicles", "vehicle_reference")


def casualty_parity_detail(spark: SparkSession, root: str) -> DataFrame:
    return parity_detail(cleaned_collisions(spark, root), nulled_child(spark, root, "casualties"),
                         COLLISION_KEY, "number_of_casualties", "casualty_reference")


def vehicle_count_parity(spark: SparkSession, root: str) -> DataFrame:
    """(mismatches, compared) of declared vehicle counts against recorded ones."""
    return parity_counts(vehicle_parity_detail(spark, root))


def casualty_count_parity(spark: SparkSession, root: str) -> DataFrame:
    """(mismatches, compared) of declared casualty counts against recorded ones."""
    return parity_counts(casualty_parity_detail(spark, root))


def parity_mismatch_detail(spark: SparkSession, root: str) -> DataFrame:
    """Each mismatching key per kind, with declared and actual counts."""
    parts = [
        d.where("mismatch").select(F.lit(kind).alias("kind"), COLLISION_KEY, "declared", "actual")
        for kind, d in (("vehicles", vehicle_parity_detail(spark, root)),
                        ("casualties", casualty_parity_detail(spark, root)))
    ]
    return parts[0].unionByName(parts[1])


def distinct_children(spark: SparkSession, root: str) -> DataFrame:
    """Distinct vehicles and casualties per collision key after deduplication."""
    v = nulled_child(spark, root, "vehicles").groupBy(COLLISION_KEY).agg(
        F.count_distinct(F.struct("vehicle_reference")).alias("vehicles"))
    c = nulled_child(spark, root, "casualties").groupBy(COLLISION_KEY).agg(
        F.count_distinct(F.struct("casualty_reference")).alias("casualties"))
    v = v.withColumnRenamed(COLLISION_KEY, "_v_key")
    j = v.join(c, v["_v_key"].eqNullSafe(c[COLLISION_KEY]), "full_outer")
    return j.select(F.coalesce(F.col("_v_key"), F.col(COLLISION_KEY)).alias(COLLISION_KEY),
                    F.coalesce("vehicles", F.lit(0)).cast("long").alias("vehicles"),
                    F.coalesce("casualties", F.lit(0)).cast("long").alias("casualties"))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    """Rows in, dropped by dedup, dropped by the box, and written, per table.

    Dedup drops equal rows minus distinct keys, so the children are counted
    by one partially-aggregated group-by rather than by building the joins.
    """
    col = null_sentinels(read_table(spark, root, "collisions"))
    col_counts = col.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~F.coalesce(_box_keep_expr(col), F.lit(True))).alias("box_dropped"))
    parts = [col_counts.select(F.lit("collisions").alias("table_name"), "rows_in",
                               F.lit(0).cast("long").alias("dedup_dropped"), "box_dropped")]
    for name, keys in (("vehicles", VEHICLE_KEYS), ("casualties", CASUALTY_KEYS)):
        child = null_sentinels(read_table(spark, root, name))
        per_key = child.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))
        parts.append(per_key.agg(
            F.coalesce(F.sum("n"), F.lit(0)).alias("rows_in"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("dedup_dropped")).select(
            F.lit(name).alias("table_name"), "rows_in", "dedup_dropped",
            F.lit(0).cast("long").alias("box_dropped")))
    out = parts[0].unionByName(parts[1]).unionByName(parts[2])
    return out.select(
        "table_name", F.col("rows_in").cast("long"), F.col("dedup_dropped").cast("long"),
        F.col("box_dropped").cast("long"),
        (F.col("rows_in") - F.col("dedup_dropped") - F.col("box_dropped")).cast("long").alias("rows_out"))


def _box_keep_expr(df: DataFrame):
    from kerbside.operators.clean import bbox_keep

    if "latitude" not in df.columns or "longitude" not in df.columns:
        return F.lit(True)
    return bbox_keep(F.col("latitude"), F.col("longitude"))


def not_null_key_check(spark: SparkSession, root: str) -> DataFrame:
    """Null parent keys in the enriched child tables; reported, never raised.

    The enriched tables carry the child's own key and keep one row per
    distinct full key, so the count is the number of distinct keys among the
    rows with a null collision key: a filter the scan can push down,
    without the dedup sort or the joins.
    """
    parts = []
    for name, table, keys in (("vehicles_enriched", "vehicles", VEHICLE_KEYS),
                              ("casualties_enriched", "casualties", CASUALTY_KEYS)):
        child = null_sentinels(read_table(spark, root, table))
        n = child.where(F.col(COLLISION_KEY).isNull()).select(*keys).distinct().agg(
            F.count(F.lit(1)).cast("long").alias("null_key_rows"))
        parts.append(n.select(F.lit(name).alias("table_name"), "null_key_rows",
                              (F.col("null_key_rows") == 0).alias("passed")))
    return parts[0].unionByName(parts[1])


def prepare_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Null parent keys and parity mismatches of the prepared tables; logs the
    two mismatch counts."""
    nulls = not_null_key_check(spark, root).select(
        F.when(F.col("table_name") == "vehicles_enriched", "vehicles_null_key")
        .otherwise("casualties_null_key").alias("check"),
        F.col("null_key_rows").alias("value"))
    v = vehicle_count_parity(spark, root).select(
        F.lit("vehicle_count_mismatches").alias("check"), F.col("mismatches").alias("value"))
    c = casualty_count_parity(spark, root).select(
        F.lit("casualty_count_mismatches").alias("check"), F.col("mismatches").alias("value"))
    found = nulls.unionByName(v).unionByName(c).checkpoint()
    for row in found.where(F.col("check").endswith("mismatches")).collect():
        log.info("%s: %d", row.check, row.value)
    return found


# ----------------------------------------------------------------- the written job

def default_output_dir(spark: SparkSession) -> str:
    """Processed tables live in a folder of their own for each run, under the
    cluster-shared checkpoint folder, unless the caller names one."""
    return scratch_path(spark, "processed")


def _write(df: DataFrame, path: str) -> int:
    """Overwrite one Parquet table and return its row count, read back from
    the written files (a scan without columns)."""
    df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path).count()


def run_prepare(spark: SparkSession, root: str, out_dir: str | None = None,
                hot_key_rows: int | None = None) -> dict[str, int]:
    """Build, validate and write the three processed tables of a release folder."""
    tables = {t: read_table(spark, root, t, ordered=t != "collisions") for t in TABLES}
    return write_prepared(spark, out_dir or default_output_dir(spark), **tables, hot_key_rows=hot_key_rows)


def write_prepared(spark: SparkSession, out_dir: str, collisions: DataFrame, vehicles: DataFrame, casualties: DataFrame,
                   hot_key_rows: int | None = None) -> dict[str, int]:
    """Build, validate and write the three processed tables of raw tables whose
    children carry their file order.

    Order of work: inputs and join keys are checked while the plans are
    built; the cleaned parent is checked for repeated keys; only then are the
    outputs written, each replacing any earlier output whole.  The children
    are enriched from the *written* parent, which cuts the lineage so that a
    lost executor recomputes from Parquet rather than from the raw scan.
    With ``hot_key_rows`` a collision key holding that many child rows is
    salted over several join tasks; otherwise adaptive execution splits
    skewed join partitions.
    """
    out_dir = out_dir.rstrip("/")
    _require(collisions, [COLLISION_KEY], "collisions")
    _require(vehicles, VEHICLE_KEYS, "vehicles")
    _require(casualties, CASUALTY_KEYS, "casualties")

    clean = clean_collisions(collisions)
    assert_many_to_one(clean.select(COLLISION_KEY), [COLLISION_KEY], "cleaned collisions")

    written = {}
    written["collisions_clean"] = _write(clean, table_path(out_dir, "collisions_clean"))
    context = context_of(spark.read.parquet(table_path(out_dir, "collisions_clean")))
    veh = prepare_child(vehicles, VEHICLE_KEYS, dedup_stored)
    cas = prepare_child(casualties, CASUALTY_KEYS, dedup_stored)
    written["vehicles_enriched"] = _write(
        enrich_with_parent(veh, context, COLLISION_KEY, validate=False, hot_key_rows=hot_key_rows),
        table_path(out_dir, "vehicles_enriched"))
    veh_written = spark.read.parquet(table_path(out_dir, "vehicles_enriched"))
    lookup = veh_written.select(*VEHICLE_KEYS, "vehicle_type") if "vehicle_type" in veh_written.columns \
        else veh_written.select(*VEHICLE_KEYS)
    written["casualties_enriched"] = _write(
        enrich_casualties_from(cas, context, lookup, hot_key_rows),
        table_path(out_dir, "casualties_enriched"))
    for name, n in written.items():
        log.info("wrote %s: %d rows", name, n)
    return written


def enrich_casualties_from(casualties: DataFrame, context: DataFrame, lookup: DataFrame,
                           hot_key_rows: int | None = None) -> DataFrame:
    """Casualties with their collision's context and then their vehicle's type.
    The type is looked up first, while the rows to be moved are still narrow."""
    if "vehicle_type" not in lookup.columns:
        return enrich_with_parent(casualties, context, COLLISION_KEY, validate=False, hot_key_rows=hot_key_rows)
    typed = lookup_attribute(casualties, lookup, VEHICLE_KEYS, ["vehicle_type"], validate=False)
    out = enrich_with_parent(typed, context, COLLISION_KEY, validate=False, hot_key_rows=hot_key_rows)
    vehicle_type = typed.columns[-1]
    return out.select(*[c for c in out.columns if c != vehicle_type], vehicle_type)


def prepare_all(spark: SparkSession, root: str, out_dir: str | None = None,
                hot_key_rows: int | None = None) -> DataFrame:
    """Run the prepare job and return rows written per processed table."""
    out_dir = (out_dir or default_output_dir(spark)).rstrip("/")
    written = run_prepare(spark, root, out_dir, hot_key_rows)
    log_reconciliation(spark, root, out_dir, written)
    return spark.createDataFrame([(k, v) for k, v in written.items()],
                                 "table_name string, rows_written bigint")


def prepare_csv_release(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Run the prepare job on a folder of CSV exports and return the written
    ``casualties_enriched``."""
    out_dir = (out_dir or default_output_dir(spark)).rstrip("/")
    prepare_all(spark, stage_release(spark, folder, scratch_path(spark, "staged")), out_dir)
    return spark.read.parquet(table_path(out_dir, "casualties_enriched"))


def log_reconciliation(spark: SparkSession, root: str, out_dir: str, written: dict[str, int]) -> None:
    """Log rows dropped by dedup and by the box, null parent keys and parity
    mismatches, taken from the written tables (cheaper than recomputing the
    cleaning from the raw files)."""
    raw = {t: read_table(spark, root, t).count() for t in ("collisions", "vehicles", "casualties")}
    log.info("collisions: %d rows outside the box dropped", raw["collisions"] - written["collisions_clean"])
    log.info("vehicles: %d repeated-key rows dropped", raw["vehicles"] - written["vehicles_enriched"])
    log.info("casualties: %d repeated-key rows dropped", raw["casualties"] - written["casualties_enriched"])
    clean = spark.read.parquet(table_path(out_dir, "collisions_clean"))
    for name, declared, ref in (("vehicles_enriched", "number_of_vehicles", "vehicle_reference"),
                                ("casualties_enriched", "number_of_casualties", "casualty_reference")):
        child = spark.read.parquet(table_path(out_dir, name)).select(COLLISION_KEY, ref)
        counts = parity_counts(parity_detail(clean, child, COLLISION_KEY, declared, ref)).first()
        nulls = child.where(F.col(COLLISION_KEY).isNull()).count()
        log.info("%s: %d rows without a collision key; %d of %d keys mismatch %s", name, nulls,
                 counts.mismatches, counts.compared, declared)


# ----------------------------------------------------------------- gates and validation

class QualityGateError(RuntimeError):
    """Strict mode found inspection issues; nothing was written."""


def strict_quality_gate(spark: SparkSession, root: str, strict: bool = False,
                        out_dir: str | None = None) -> DataFrame:
    """Run the inspection's key contracts before the prepare job.

    With ``strict`` and at least one issue, fail before anything is written;
    otherwise run and write the prepare job.  Returns (passed, issue_count).
    """
    from kerbside.plans.inspect import inspection_issues

    issue_count = inspection_issues(spark, root).count()
    if strict and issue_count > 0:
        raise QualityGateError(f"{issue_count} inspection issue(s); prepare job not run")
    prepare_all(spark, root, out_dir)
    return spark.createDataFrame([(issue_count == 0, issue_count)], "passed boolean, issue_count bigint")


def _sentinel_cells(df: DataFrame):
    from kerbside.functions.columns import is_integral
    from kerbside.spec import SENTINEL_CODES

    terms = [F.count_if(F.col(f.name).isin(list(SENTINEL_CODES)))
             for f in df.schema.fields if is_integral(f.dataType)]
    out = F.lit(0).cast("long")
    for t in terms:
        out = out + t
    return out.cast("long")


def validate_processed(spark: SparkSession, out_dir: str) -> DataFrame:
    """Check the written processed tables against their contracts.

    Rows (table_name, rule, value): null keys, key surplus, positions outside
    the box, off-list speed limits, sentinel cells left behind, children
    without parent context and casualties without a vehicle type.
    """
    from kerbside.operators.clean import bbox_keep
    from kerbside.spec import ALLOWED_SPEED_LIMITS

    def rows(table: str, values: DataFrame) -> DataFrame:
        names = values.columns
        return values.select(F.inline(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(n).alias("rule"), F.col(n).cast("long").alias("value"))
            for n in names])))

    col = spark.read.parquet(table_path(out_dir, "collisions_clean"))
    col_counts = col.agg(
        F.count_if(F.col(COLLISION_KEY).isNull()).alias("null_key"),
        (F.count(F.lit(1)) - F.count_distinct(F.col(COLLISION_KEY))
         - F.coalesce(F.max(F.col(COLLISION_KEY).isNull().cast("int")), F.lit(0)).cast("long")).alias("key_surplus"),
        F.count_if(~bbox_keep(F.col("latitude"), F.col("longitude"))).alias("outside_box"),
        F.count_if(F.col("speed_limit").isNotNull()
                   & ~F.col("speed_limit").isin(list(ALLOWED_SPEED_LIMITS))).alias("speed_not_allowed"),
        _sentinel_cells(col).alias("sentinel_cells"))
    parts = [rows("collisions_clean", col_counts)]
    for name, keys in (("vehicles_enriched", VEHICLE_KEYS), ("casualties_enriched", CASUALTY_KEYS)):
        df = spark.read.parquet(table_path(out_dir, name))
        surplus = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).agg(
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("key_surplus"))
        aggs = [F.count_if(F.col(COLLISION_KEY).isNull()).alias("null_key"),
                F.count_if(F.col("collision_ref_no").isNull()).alias("no_parent"),
                _sentinel_cells(df).alias("sentinel_cells")]
        if name == "casualties_enriched":
            aggs.append(F.count_if(F.col("vehicle_type").isNull()).alias("no_vehicle_type"))
        counts = df.agg(*aggs)
        parts.append(rows(name, surplus))
        parts.append(rows(name, counts))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def processed_contract_validation(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Run the prepare job, then validate what it wrote by reading it back."""
    out_dir = (out_dir or default_output_dir(spark)).rstrip("/")
    run_prepare(spark, root, out_dir)
    return validate_processed(spark, out_dir)


# ----------------------------------------------------------------- single cleaning steps

def nulled_vehicles(spark: SparkSession, root: str) -> DataFrame:
    """Raw vehicles with sentinel codes nulled in every integer column."""
    return null_sentinels(read_table(spark, root, "vehicles"))


def casualties_with_text_keys(spark: SparkSession, root: str) -> DataFrame:
    """Raw casualties with the reference keys cast to plain-digit text."""
    return normalize_keys(read_table(spark, root, "casualties"), REFERENCE_COLUMNS)


def collisions_in_box(spark: SparkSession, root: str) -> DataFrame:
    """Raw collisions without those placed clearly outside the national box."""
    return bbox_filter(read_table(spark, root, "collisions"))


def collisions_speed_domain(spark: SparkSession, root: str) -> DataFrame:
    """Raw collisions with off-list speed limits nulled."""
    return null_outside_domain(read_table(spark, root, "collisions"))
