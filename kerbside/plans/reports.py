"""Analysis queries over the release: trends, league tables and cross-tabs.

Counting queries that need a child table joined to its parent aggregate the
child to one row per (key, attribute) first, so the shuffle into the join
carries at most one row per key and attribute however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.functions.columns import clock_hour, parse_release_date, sunday_first_weekday
from kerbside.operators.clean import dedup_keep_first, null_sentinels
from kerbside.plans.prepare import cleaned_collisions
from kerbside.sources.tables import drop_order, read_table
from kerbside.spec import CASUALTY_KEYS, COLLISION_KEY, VEHICLE_KEYS


def _ksi(severity: str = "collision_severity"):
    return F.col(severity).isin(1, 2)


def nulled(spark: SparkSession, root: str, name: str) -> DataFrame:
    return null_sentinels(read_table(spark, root, name))


def nulled_first_per_key(spark: SparkSession, root: str, name: str, keys) -> DataFrame:
    """Sentinels nulled, then the first row in file order per key."""
    return drop_order(dedup_keep_first(null_sentinels(read_table(spark, root, name, ordered=True)), keys))


def yearly_severity_trend(spark: SparkSession, root: str) -> DataFrame:
    """Collisions per year by severity, with the fatal-or-serious share."""
    c = nulled(spark, root, "collisions").where(F.col("collision_year").isNotNull())
    sev = F.col("collision_severity")
    return c.groupBy("collision_year").agg(
        F.count(F.lit(1)).alias("collisions"), F.count_if(sev == 1).alias("fatal"),
        F.count_if(sev == 2).alias("serious"), F.count_if(sev == 3).alias("slight"),
    ).select("collision_year", *[F.col(x).cast("long") for x in ("collisions", "fatal", "serious", "slight")],
             ((F.col("fatal") + F.col("serious")) / F.col("collisions")).alias("ksi_share"))


def monthly_collision_trend(spark: SparkSession, root: str) -> DataFrame:
    """Collisions and declared casualties per month with a rolling 12-month
    total; months without collisions appear with zeros."""
    c = nulled(spark, root, "collisions")
    dated = c.select(F.trunc(parse_release_date(F.col("date")), "month").alias("month"),
                     "number_of_casualties").where(F.col("month").isNotNull())
    per_month = dated.groupBy("month").agg(
        F.count(F.lit(1)).alias("collisions"),
        F.coalesce(F.sum("number_of_casualties"), F.lit(0)).alias("casualties"))
    bounds = per_month.agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    spine = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    full = spine.join(per_month, "month", "left").select(
        "month", F.coalesce("collisions", F.lit(0)).cast("long").alias("collisions"),
        F.coalesce("casualties", F.lit(0)).cast("long").alias("casualties"))
    w = Window.orderBy("month").rowsBetween(-11, 0)
    return full.withColumn("rolling_12m", F.sum("collisions").over(w).cast("long"))


def ksi_casualties_by_year(spark: SparkSession, root: str) -> DataFrame:
    """Killed, seriously and slightly injured casualties per collision year."""
    cas = nulled_first_per_key(spark, root, "casualties", CASUALTY_KEYS)
    per_key = cas.groupBy(COLLISION_KEY, "casualty_severity").agg(F.count(F.lit(1)).alias("n"))
    col = nulled(spark, root, "collisions").select(F.col(COLLISION_KEY).alias("_k"), "collision_year")
    j = per_key.join(col, per_key[COLLISION_KEY] == col["_k"]).where(F.col("collision_year").isNotNull())
    sev = F.col("casualty_severity")
    out = j.groupBy("collision_year").agg(
        F.sum(F.when(sev == 1, F.col("n")).otherwise(0)).alias("killed"),
        F.sum(F.when(sev == 2, F.col("n")).otherwise(0)).alias("seriously_injured"),
        F.sum(F.when(sev == 3, F.col("n")).otherwise(0)).alias("slightly_injured"))
    return out.select("collision_year", *[F.col(x).cast("long") for x in
                                          ("killed", "seriously_injured", "slightly_injured")],
                      (F.col("killed") + F.col("seriously_injured")).cast("long").alias("ksi"))


def police_force_summary(spark: SparkSession, root: str) -> DataFrame:
    """League table of police forces (codes as stored, so 97 and 98 count)."""
    c = read_table(spark, root, "collisions")
    per = c.groupBy("police_force").agg(F.count(F.lit(1)).alias("collisions"),
                                        F.count_if(F.col("collision_severity") == 1).alias("fatal"))
    everything = Window.partitionBy(F.lit(0))
    return per.select(
        "police_force", F.col("collisions").cast("long"), F.col("fatal").cast("long"),
        (F.col("fatal") / F.col("collisions")).alias("fatal_rate"),
        (F.col("collisions") / F.sum("collisions").over(everything)).alias("share"),
        F.rank().over(Window.orderBy(F.col("collisions").desc())).cast("long").alias("rank"))


def speed_limit_severity(spark: SparkSession, root: str) -> DataFrame:
    """Severity mix per cleaned speed limit."""
    c = cleaned_collisions(spark, root)
    per = c.groupBy("speed_limit", "collision_severity").agg(F.count(F.lit(1)).alias("collisions"))
    w = Window.partitionBy("speed_limit")
    return per.select("speed_limit", "collision_severity", F.col("collisions").cast("long"),
                      (F.col("collisions") / F.sum("collisions").over(w)).alias("share"))


def conditions_crosstab(spark: SparkSession, root: str) -> DataFrame:
    """Collisions and fatal-or-serious share by weather, light and surface."""
    c = nulled(spark, root, "collisions")
    per = c.groupBy("weather_conditions", "light_conditions", "road_surface_conditions").agg(
        F.count(F.lit(1)).alias("collisions"), F.count_if(_ksi()).alias("ksi"))
    return per.select("weather_conditions", "light_conditions", "road_surface_conditions",
                      F.col("collisions").cast("long"), F.col("ksi").cast("long"),
                      (F.col("ksi") / F.col("collisions")).alias("ksi_share"))


def weekday_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Collisions by weekday of the parsed date and hour of the time."""
    c = read_table(spark, root, "collisions")
    cells = c.select(sunday_first_weekday(parse_release_date(F.col("date"))).alias("weekday"),
                     clock_hour(F.col("time")).alias("hour"), "collision_severity")
    cells = cells.where(F.col("weekday").isNotNull() & F.col("hour").isNotNull())
    return cells.groupBy("weekday", "hour").agg(
        F.count(F.lit(1)).cast("long").alias("collisions"), F.count_if(_ksi()).cast("long").alias("ksi"))


def vehicle_type_involvement(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles, collisions and fatal collisions per vehicle type."""
    veh = nulled_first_per_key(spark, root, "vehicles", VEHICLE_KEYS)
    per_key = veh.groupBy(COLLISION_KEY, "vehicle_type").agg(F.count(F.lit(1)).alias("n"))
    parents = nulled(spark, root, "collisions").groupBy(F.col(COLLISION_KEY).alias("_k")).agg(
        F.max(F.coalesce(F.col("collision_severity") == 1, F.lit(False))).alias("_fatal"))
    j = per_key.join(parents, per_key[COLLISION_KEY] == parents["_k"])
    return j.groupBy("vehicle_type").agg(
        F.sum("n").cast("long").alias("vehicles"),
        # One row per collision and type, so plain counts are distinct counts.
        F.count(F.lit(1)).cast("long").alias("collisions"),
        F.count_if("_fatal").cast("long").alias("fatal_collisions"))


def driver_age_band_profile(spark: SparkSession, root: str) -> DataFrame:
    """Drivers by age band and sex with their mean age."""
    veh = nulled_first_per_key(spark, root, "vehicles", VEHICLE_KEYS)
    return veh.groupBy("age_band_of_driver", "sex_of_driver").agg(
        F.count(F.lit(1)).cast("long").alias("drivers"), F.avg("age_of_driver").alias("mean_age"))


def casualty_type_severity(spark: SparkSession, root: str) -> DataFrame:
    """Casualties by type and severity with the type's fatal-or-serious share."""
    cas = nulled_first_per_key(spark, root, "casualties", CASUALTY_KEYS)
    per = cas.groupBy("casualty_type", "casualty_severity").agg(F.count(F.lit(1)).alias("casualties"))
    w = Window.partitionBy("casualty_type")
    ksi = F.sum(F.when(F.col("casualty_severity").isin(1, 2), F.col("casualties")).otherwise(0)).over(w)
    return per.select("casualty_type", "casualty_severity", F.col("casualties").cast("long"),
                      (ksi / F.sum("casualties").over(w)).alias("type_ksi_share"))


def district_year_summary(spark: SparkSession, root: str) -> DataFrame:
    """Collisions, fatal-or-serious collisions and casualties per district and year."""
    c = nulled(spark, root, "collisions")
    return c.groupBy("local_authority_ons_district", "collision_year").agg(
        F.count(F.lit(1)).cast("long").alias("collisions"), F.count_if(_ksi()).cast("long").alias("ksi"),
        F.coalesce(F.sum("number_of_casualties"), F.lit(0)).cast("long").alias("casualties"))


def normalize_make_model(c):
    """Trim, collapse inner white space, upper-case; '-1' and empty become null."""
    t = F.upper(F.trim(F.regexp_replace(c, r"(?U)\s+", " ")))
    return F.when((t != "") & (t != "-1"), t)


def make_model_counts(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles per normalised make and model."""
    veh = drop_order(dedup_keep_first(read_table(spark, root, "vehicles", ordered=True), VEHICLE_KEYS))
    return veh.groupBy(normalize_make_model(F.col("generic_make_model")).alias("make_model")).agg(
        F.count(F.lit(1)).cast("long").alias("vehicles"))


def junction_severity(spark: SparkSession, root: str) -> DataFrame:
    """Collisions and fatal-or-serious share by junction detail and first road
    class, on the cleaned collisions (codes nulled, box applied)."""
    c = cleaned_collisions(spark, root)
    per = c.groupBy("junction_detail", "first_road_class").agg(
        F.count(F.lit(1)).alias("collisions"), F.count_if(_ksi()).alias("ksi"))
    return per.select("junction_detail", "first_road_class", F.col("collisions").cast("long"),
                      F.col("ksi").cast("long"), (F.col("ksi") / F.col("collisions")).alias("ksi_share"))


def casualty_age_band_trend(spark: SparkSession, root: str) -> DataFrame:
    """Casualties per collision year (the casualty's own) by age band and
    severity, after sentinel nulling and keep-first on the casualty key."""
    cas = nulled_first_per_key(spark, root, "casualties", CASUALTY_KEYS)
    return cas.groupBy("collision_year", "age_band_of_casualty", "casualty_severity").agg(
        F.count(F.lit(1)).cast("long").alias("casualties"))
