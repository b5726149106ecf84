"""Severity models: the chance that a collision, or a casualty, is fatal or
serious, learned with Spark ML's distributed logistic regression.

Coded conditions are one-hot encoded (missing codes form their own level),
the model is trained on earlier years and every row of the scored year gets
``p_ksi``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.functions.columns import clock_hour, parse_release_date
from kerbside.operators.clean import null_sentinels
from kerbside.operators.enrich import left_lookup
from kerbside.plans.prepare import prepared_casualties, prepared_vehicles
from kerbside.sources.tables import read_table
from kerbside.spec import COLLISION_KEY, VEHICLE_KEYS

MISSING_LEVEL = -999

COLLISION_FEATURES: tuple[str, ...] = (
    "police_force", "day_of_week", "first_road_class", "road_type", "speed_limit", "junction_detail",
    "light_conditions", "weather_conditions", "road_surface_conditions", "urban_or_rural_area",
    "did_police_officer_attend_scene_of_accident", "hour", "month",
)

CASUALTY_FEATURES: tuple[str, ...] = (
    "casualty_class", "sex_of_casualty", "age_band_of_casualty", "pedestrian_location", "car_passenger",
    "casualty_type", "casualty_home_area_type", "vehicle_type", "vehicle_manoeuvre", "age_band_of_driver",
    "speed_limit", "light_conditions", "road_type", "urban_or_rural_area", "weather_conditions",
)


def ksi_label(severity: str) -> F.Column:
    """1.0 for fatal or serious, 0.0 for slight, null otherwise."""
    s = F.col(severity)
    return F.when(s.isin(1, 2), F.lit(1.0)).when(s == 3, F.lit(0.0))


def fit_and_score(train: DataFrame, score: DataFrame, categorical: Sequence[str],
                  ids: Sequence[str], reg: float = 0.01) -> DataFrame:
    """Train a one-hot logistic regression on ``train`` (column ``label``) and
    return ``ids`` with ``p_ksi`` for every row of ``score``."""
    from pyspark.ml import Pipeline
    from pyspark.ml.classification import LogisticRegression
    from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.functions import vector_to_array

    def levels(df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.coalesce(F.col(c).cast("long"), F.lit(MISSING_LEVEL)).cast("string")
                               for c in categorical})

    idx = [f"{c}__i" for c in categorical]
    vec = [f"{c}__v" for c in categorical]
    stages = [StringIndexer(inputCols=list(categorical), outputCols=idx, handleInvalid="keep"),
              OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
              VectorAssembler(inputCols=vec, outputCol="features"),
              LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=100)]
    training = levels(train).persist()
    try:
        model = Pipeline(stages=stages).fit(training)
    finally:
        training.unpersist()
    scored = model.transform(levels(score))
    return scored.select(*ids, vector_to_array("probability")[1].alias("p_ksi"))


def collision_features(collisions: DataFrame) -> DataFrame:
    return collisions.withColumns({
        "hour": clock_hour(F.col("time")),
        "month": F.month(parse_release_date(F.col("date"))).cast("long"),
        "label": ksi_label("collision_severity"),
    })


def severity_model(spark: SparkSession, root: str, score_year: int = 2023) -> DataFrame:
    """p_ksi for every collision of ``score_year``, from a model trained on
    the labelled collisions of earlier years."""
    c = collision_features(null_sentinels(read_table(spark, root, "collisions")))
    train = c.where((F.col("collision_year") < score_year) & F.col("label").isNotNull())
    score = c.where(F.col("collision_year") == score_year)
    return fit_and_score(train, score, COLLISION_FEATURES, [COLLISION_KEY])


def casualty_severity_model(spark: SparkSession, root: str, score_year: int = 2023) -> DataFrame:
    """p_ksi for every deduplicated casualty of ``score_year`` from casualty,
    vehicle and collision attributes, trained on earlier years."""
    cas = prepared_casualties(spark, root)
    veh = prepared_vehicles(spark, root).select(*VEHICLE_KEYS, "vehicle_type", "vehicle_manoeuvre",
                                                 "age_band_of_driver")
    col = null_sentinels(read_table(spark, root, "collisions")).select(
        COLLISION_KEY, "speed_limit", "light_conditions", "road_type", "urban_or_rural_area",
        "weather_conditions")
    rows = left_lookup(left_lookup(cas, col, [COLLISION_KEY]), veh, VEHICLE_KEYS, null_safe=True)
    rows = rows.withColumn("label", ksi_label("casualty_severity"))
    train = rows.where((F.col("collision_year") < score_year) & F.col("label").isNotNull())
    score = rows.where(F.col("collision_year") == score_year)
    return fit_and_score(train, score, CASUALTY_FEATURES,
                         [COLLISION_KEY, "vehicle_reference", "casualty_reference"])


def auc(scored: DataFrame, labels: DataFrame, on: Sequence[str]) -> float:
    """Area under the ROC curve of ``p_ksi`` against ``label``."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    j = scored.join(labels, list(on)).where(F.col("label").isNotNull())
    return BinaryClassificationEvaluator(rawPredictionCol="p_ksi", labelCol="label").evaluate(j)
