"""Detail queries that list the rows and keys behind failed checks, plus
date/time validity, code-guide coverage and the decoded collision view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.columns import (
    HHMM_PATTERN,
    is_integral,
    is_iso_date,
    parse_release_date,
    sunday_first_weekday,
)
from kerbside.operators import checks, profile
from kerbside.operators.clean import null_sentinels
from kerbside.operators.enrich import repeated_keys
from kerbside.operators.lookup import broadcast_if_small
from kerbside.sources.tables import read_table
from kerbside.spec import CASUALTY_KEYS, COLLISION_KEY, DECODED_COLLISION_COLUMNS, TABLES, VEHICLE_KEYS


def orphan_rows_detail(spark: SparkSession, root: str) -> DataFrame:
    """Every child row whose collision key matches no collision."""
    col = read_table(spark, root, "collisions")
    v = checks.orphan_rows(read_table(spark, root, "vehicles"), col).select(
        F.lit("vehicles").alias("table_name"), COLLISION_KEY, "vehicle_reference",
        F.lit(None).cast("long").alias("casualty_reference"))
    c = checks.orphan_rows(read_table(spark, root, "casualties"), col).select(
        F.lit("casualties").alias("table_name"), COLLISION_KEY, "vehicle_reference", "casualty_reference")
    return v.unionByName(c)


def duplicate_key_groups(spark: SparkSession, root: str) -> DataFrame:
    """Repeated child keys with row counts and the number of distinct versions."""
    parts = []
    for name, keys in (("vehicles", VEHICLE_KEYS), ("casualties", CASUALTY_KEYS)):
        df = read_table(spark, root, name)
        whole = F.struct(*[F.col(c) for c in df.columns])
        g = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias("rows"),
                                  F.count_distinct(whole).cast("long").alias("versions"))
        g = g.where(F.col("rows") > 1)
        parts.append(g.select(
            F.lit(name).alias("table_name"), COLLISION_KEY, "vehicle_reference",
            (F.col("casualty_reference") if "casualty_reference" in keys
             else F.lit(None).cast("long")).alias("casualty_reference"), "rows", "versions"))
    return parts[0].unionByName(parts[1])


def many_to_one_violations(spark: SparkSession, root: str) -> DataFrame:
    """Keys that would make the prepare job's many-to-one joins invalid."""
    col = repeated_keys(read_table(spark, root, "collisions"), [COLLISION_KEY]).select(
        F.lit("collisions").alias("table_name"), COLLISION_KEY,
        F.lit(None).cast("long").alias("vehicle_reference"), F.col("rows").cast("long"))
    veh = repeated_keys(read_table(spark, root, "vehicles"), list(VEHICLE_KEYS)).select(
        F.lit("vehicles").alias("table_name"), COLLISION_KEY, "vehicle_reference",
        F.col("rows").cast("long"))
    return col.unionByName(veh)


def year_consistency(spark: SparkSession, root: str) -> DataFrame:
    """Child rows whose collision year disagrees with their parent's."""
    parent = null_sentinels(read_table(spark, root, "collisions"))
    parts = []
    for name in ("vehicles", "casualties"):
        child = null_sentinels(read_table(spark, root, name))
        parts.append(checks.year_disagreements(child, parent).select(
            F.lit(name).alias("table_name"), "child_year", "parent_year", "rows"))
    return parts[0].unionByName(parts[1])


def casualty_vehicle_link_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Casualties of a known collision whose vehicle does not exist in it."""
    cas = read_table(spark, root, "casualties")
    col = read_table(spark, root, "collisions").select(F.col(COLLISION_KEY).alias("_k"))
    veh = read_table(spark, root, "vehicles").select(
        F.col(COLLISION_KEY).alias("_vk"), F.col("vehicle_reference").alias("_vr")).distinct()
    known = cas.join(col, cas[COLLISION_KEY] == col["_k"], "left_semi")
    gaps = known.join(veh, known[COLLISION_KEY].eqNullSafe(veh["_vk"])
                      & known["vehicle_reference"].eqNullSafe(veh["_vr"]), "left_anti")
    return gaps.select(COLLISION_KEY, "vehicle_reference", "casualty_reference")


def date_time_validity(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of missing, re-formatted or invalid dates and times and of
    weekdays or years that disagree with the date."""
    c = read_table(spark, root, "collisions")
    d = parse_release_date(F.col("date"))
    dow = F.col("day_of_week")
    checks_ = {
        "date_null": F.col("date").isNull(),
        "date_other_format": d.isNotNull() & is_iso_date(F.col("date")),
        "date_invalid": F.col("date").isNotNull() & d.isNull(),
        "time_null": F.col("time").isNull(),
        "time_invalid": F.col("time").isNotNull() & ~F.col("time").rlike(HHMM_PATTERN),
        "weekday_mismatch": d.isNotNull() & dow.isNotNull() & (dow != -1) & (dow != sunday_first_weekday(d)),
        "year_mismatch": d.isNotNull() & F.col("collision_year").isNotNull()
        & (F.year(d) != F.col("collision_year")),
    }
    wide = c.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in checks_.items()])
    return wide.select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("check"), F.col(name).alias("rows")) for name in checks_])))


def clean_labels(labels: DataFrame) -> DataFrame:
    """One label per (field_name, code): trimmed, the smallest if several."""
    return labels.groupBy("field_name", "code").agg(F.min(F.regexp_replace("label", r"(?U)^\s+|\s+$", "")).alias("label"))


def code_label_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Coded values in the data that the code guide does not label."""
    labels = read_table(spark, root, "code_labels")
    fields = {r.field_name for r in labels.select("field_name").distinct().collect()}
    keys = broadcast_if_small(labels.select("field_name", "code").distinct())
    parts = []
    for t in TABLES:
        df = read_table(spark, root, t)
        cols = [f.name for f in df.schema.fields if f.name in fields and is_integral(f.dataType)]
        if not cols:
            continue
        cells = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("field_name"), F.col(c).cast("long").alias("code")) for c in cols])))
        counts = cells.where(F.col("code").isNotNull()).groupBy("field_name", "code").agg(
            F.count(F.lit(1)).cast("long").alias("rows"))
        missing = counts.join(keys, ["field_name", "code"], "left_anti")
        parts.append(missing.select(F.lit(t).alias("table_name"), "field_name", "code", "rows"))
    if not parts:
        return spark.createDataFrame([], "table_name string, field_name string, code bigint, rows bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def decoded_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Collisions with each coded condition replaced by its label."""
    col = read_table(spark, root, "collisions")
    labels = broadcast_if_small(clean_labels(read_table(spark, root, "code_labels")))
    out = col.select(COLLISION_KEY, *[c for c in DECODED_COLLISION_COLUMNS if c in col.columns])
    for c in DECODED_COLLISION_COLUMNS:
        if c not in col.columns:
            out = out.withColumn(f"{c}_label", F.lit(None).cast("string"))
            continue
        lab = labels.where(F.col("field_name") == c).select(
            F.col("code").alias(f"_{c}_code"), F.col("label").alias(f"{c}_label"))
        out = out.join(lab, out[c] == lab[f"_{c}_code"], "left").drop(f"_{c}_code")
    return out.select(COLLISION_KEY, *[f"{c}_label" for c in DECODED_COLLISION_COLUMNS])


def profile_drift_by_year(spark: SparkSession, root: str, year_a: int = 2022,
                          year_b: int = 2023) -> DataFrame:
    """Null share and distinct counts per column in two yearly releases."""
    raw = read_table(spark, root, "collisions")
    stats = {}
    for tag, year in (("a", year_a), ("b", year_b)):
        rel = null_sentinels(raw.where(F.col("collision_year") == year))
        stats[tag] = profile.column_stats(rel, f"{year}").select(
            "column_name", F.col("null_pct").alias(f"null_pct_{tag}"), F.col("nunique").alias(f"nunique_{tag}"))
    j = stats["a"].join(stats["b"], "column_name")
    return j.select("column_name", "null_pct_a", "null_pct_b", "nunique_a", "nunique_b",
                    (F.col("null_pct_b") - F.col("null_pct_a")).alias("null_pct_delta"))


# ----------------------------------------------------------------- added data-quality views

LATE_BLOCK_ROWS = 1_000_000


def late_reports(collisions: DataFrame, block_rows: int = LATE_BLOCK_ROWS) -> DataFrame:
    """Collisions with a parseable date, flagged ``late`` when an earlier row
    in file order carries a later date, with ``days_late`` behind that date.

    The running maximum of dates in file order is computed in blocks of
    ``block_rows`` rows of one file: the maximum of each block (one small row
    per block) gives, by a window over the blocks, the maximum before each
    block; inside a block a window partitioned by the block carries it on.
    No window ever holds more than one block, whatever the file sizes.
    ``collisions`` must carry the file-order column.
    """
    from pyspark.sql import Window

    from kerbside.operators.lookup import broadcast_if_small
    from kerbside.sources.tables import ORDER_COL

    d = collisions.select(
        F.col(f"{ORDER_COL}.file").alias("_file"), F.col(f"{ORDER_COL}.row").alias("_row"),
        F.floor(F.col(f"{ORDER_COL}.row") / block_rows).alias("_block"),
        COLLISION_KEY, parse_release_date(F.col("date")).alias("day"))
    blocks = d.groupBy("_file", "_block").agg(F.max("day").alias("_block_max"))
    before = blocks.select(
        "_file", "_block",
        F.max("_block_max").over(Window.orderBy("_file", "_block")
                                 .rowsBetween(Window.unboundedPreceding, -1)).alias("_before_block"))
    within = Window.partitionBy("_file", "_block").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    j = d.join(broadcast_if_small(before), ["_file", "_block"])
    seen = F.greatest(F.col("_before_block"), F.max("day").over(within))
    out = j.withColumn("_seen", seen).where(F.col("day").isNotNull())
    return out.select(COLLISION_KEY, "day", F.coalesce(F.col("day") < F.col("_seen"), F.lit(False)).alias("late"),
                      F.when(F.col("day") < F.col("_seen"), F.datediff("_seen", "day")).cast("long")
                      .alias("days_late"))


def late_report_summary(spark: SparkSession, root: str, block_rows: int = LATE_BLOCK_ROWS) -> DataFrame:
    """Per month of the collision date: collisions, those reported after a
    later-dated collision (late), their share and mean days late."""
    late = late_reports(read_table(spark, root, "collisions", ordered=True), block_rows)
    per = late.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).cast("long").alias("collisions"),
        F.count_if("late").cast("long").alias("late_collisions"),
        F.avg("days_late").alias("mean_days_late"))
    return per.select("month", "collisions", "late_collisions",
                      (F.col("late_collisions") / F.col("collisions")).alias("late_share"), "mean_days_late")


def police_force_quality_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Per reporting force (code as stored): collisions and the share with a
    missing coordinate, a position outside the box, an unusable speed limit
    (missing, a sentinel code or off the list), an unusable date, and a
    declared vehicle count that differs from the distinct vehicles recorded.

    Vehicles are reduced to one count per collision before the join.
    """
    from kerbside.functions.columns import null_if_code
    from kerbside.operators.clean import bbox_keep
    from kerbside.spec import ALLOWED_SPEED_LIMITS, SENTINEL_CODES

    col = read_table(spark, root, "collisions")
    veh = null_sentinels(read_table(spark, root, "vehicles"))
    recorded = veh.groupBy(F.col(COLLISION_KEY).alias("_k")).agg(
        F.count_distinct(F.struct("vehicle_reference")).alias("_recorded"))
    declared = null_if_code(F.col("number_of_vehicles"), SENTINEL_CODES)
    j = col.join(recorded, col[COLLISION_KEY] == recorded["_k"], "left")
    lat, lon = F.col("latitude"), F.col("longitude")
    flags = {
        "missing_position": lat.isNull() | lon.isNull(),
        "outside_box": ~bbox_keep(lat, lon),
        "unusable_speed_limit": ~F.coalesce(F.col("speed_limit").isin(list(ALLOWED_SPEED_LIMITS)), F.lit(False)),
        "unusable_date": parse_release_date(F.col("date")).isNull(),
        "vehicle_count_mismatch": (declared.isNull() & F.col("_recorded").isNull())
        | (F.coalesce(declared, F.lit(0)) != F.coalesce(F.col("_recorded"), F.lit(0))),
    }
    per = j.groupBy("police_force").agg(F.count(F.lit(1)).cast("long").alias("collisions"),
                                        *[F.count_if(c).cast("long").alias(n) for n, c in flags.items()])
    return per.select("police_force", "collisions",
                      *[(F.col(n) / F.col("collisions")).alias(f"{n}_share") for n in flags])


NUMERIC_TEXT_COLUMNS: tuple[str, ...] = ("collision_ref_no", "time", "lsoa_of_accident_location")


def numeric_text_values(spark: SparkSession, root: str,
                        columns: tuple[str, ...] = NUMERIC_TEXT_COLUMNS) -> DataFrame:
    """Each non-null value of the collisions' text columns with its numeric
    parse, as the range and domain checks read text (null when it is not a
    plain number)."""
    from kerbside.functions.columns import numeric_text

    col = read_table(spark, root, "collisions")
    present = [c for c in columns if c in col.columns]
    cells = col.select(COLLISION_KEY, F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in present])))
    return cells.where(F.col("value").isNotNull()).select(
        COLLISION_KEY, "column_name", "value", numeric_text(F.col("value")).alias("number"))
