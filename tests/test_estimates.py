"""Approximate profiles, samples, clusters and models against exact answers."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from kerbside.operators.clean import null_sentinels
from kerbside.operators.geo import connected_areas
from kerbside.operators.profile import approx_distinct
from kerbside.plans import hotspots, inspect, models
from kerbside.plans.prepare import prepared_casualties
from kerbside.sources.tables import read_table

TABLES = ("collisions", "vehicles", "casualties")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_distinct_estimates_are_close_to_exact_counts(spark, root):
    exact = {(r.table_name, r.column_name): r.nunique for r in inspect.column_stats(spark, root).collect()}
    estimates = {(r.table_name, r.column_name): r.approx_distinct
                 for r in inspect.approx_column_distinct(spark, root).collect()}
    assert estimates.keys() == exact.keys()
    for column, n in exact.items():
        assert abs(estimates[column] - n) <= (0.05 if n <= 100 else 0.15) * n, column


def test_distinct_estimates_count_empty_text_but_not_null(spark):
    df = spark.createDataFrame([("", None), ("a", None), (None, None)], "a string, b bigint")
    assert {r.column_name: r.approx_distinct for r in approx_distinct(df, "T").collect()} == {"a": 2, "b": 0}
    assert {r.approx_distinct for r in approx_distinct(df.limit(0), "T").collect()} == {0}


def test_quantiles_have_the_right_ranks(spark, root):
    tables = {t: null_sentinels(read_table(spark, root, t)) for t in ("vehicles", "casualties")}
    rows = inspect.approx_age_quantiles(spark, root).collect()
    assert len(rows) == 16
    for column in {r.column_name for r in rows}:
        df = next(df for df in tables.values() if column in df.columns)
        values = sorted(r[0] for r in df.select(column).dropna().collect())
        for r in (r for r in rows if r.column_name == column):
            below, through = sum(v < r.value for v in values), sum(v <= r.value for v in values)
            assert through > below
            assert below - 0.01 * len(values) <= r.p * len(values) <= through + 0.01 * len(values)
            assert (r.min, r.max) == (values[0], values[-1])


def test_top_values_hold_every_frequent_value(spark, root):
    rows = inspect.approx_top_values(spark, root).collect()
    for table, columns in (("vehicles", ("generic_make_model", "lsoa_of_driver")), ("casualties", ("lsoa_of_casualty",))):
        df = read_table(spark, root, table)
        total = df.count()
        for column in columns:
            counts = {r[0]: r["count"] for r in df.groupBy(column).count().collect() if r[0] is not None}
            got = {r.value: r.approx_count for r in rows if r.column_name == column}
            assert {v for v, n in counts.items() if n >= 0.01 * total} <= got.keys()
            assert all(counts[v] >= 0.009 * total and abs(counts[v] - n) <= 0.001 * total for v, n in got.items())


def test_sample_holds_the_first_rows_in_order(spark, root):
    got = {(r.table_name, r.row_number): json.loads(r.row_json) for r in inspect.sample_rows_export(spark, root).collect()}
    for table in TABLES:
        df = null_sentinels(read_table(spark, root, table).coalesce(1)).limit(1000)
        expected = [json.loads(r[0]) for r in df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()]
        assert [got[(table, i + 1)] for i in range(len(expected))] == expected
        assert (table, len(expected) + 1) not in got


def test_long_chain_of_cells_is_one_area(spark):
    df = spark.range(300).selectExpr("id as cell_row", "0L as cell_col")
    assert [tuple(r) for r in connected_areas(df).select("area_row", "area_col").distinct().collect()] == [(0, 0)]


def test_kmeans_assigns_the_nearest_centre(spark, root):
    out = hotspots.hotspot_kmeans(spark, root)
    centres = out.groupBy("cluster").agg(F.first("centre_latitude").alias("lat"), F.first("centre_longitude").alias("lon"),
                                         F.first("cluster_size").alias("size"), F.count("*").alias("n")).collect()
    assert len(centres) == 12 and all(c.size == c.n for c in centres)
    shrink = 0.5877852522924731  # cosine of 54 degrees
    for r in out.collect():
        distance = {c.cluster: (r.latitude - c.lat) ** 2 + ((r.longitude - c.lon) * shrink) ** 2 for c in centres}
        assert distance[r.cluster] <= min(distance.values()) + 1e-9


def test_casualty_model_ranks_held_out_casualties(spark, root):
    keys = ["collision_index", "vehicle_reference", "casualty_reference"]
    scored = models.casualty_severity_model(spark, root).persist()
    actual = prepared_casualties(spark, root).where("collision_year = 2023")
    assert scored.count() == actual.count()
    assert scored.where("p_ksi is null or p_ksi < 0 or p_ksi > 1").isEmpty()
    labels = actual.select(*keys, models.ksi_label("casualty_severity").alias("label")).dropna(subset=keys)
    assert models.auc(scored, labels, keys) >= 0.55
