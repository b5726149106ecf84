"""Edge cases of the operators on small hand-built rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbside.functions.columns import numeric_text, parse_release_date, ratio_half_up
from kerbside.operators import checks, profile
from kerbside.operators.clean import (
    bbox_filter,
    dedup_keep_first,
    dedup_stored,
    normalize_keys,
    null_outside_domain,
    null_sentinels,
)
from kerbside.operators.enrich import ManyToOneError, enrich_with_parent, lookup_attribute
from kerbside.operators.lookup import split_by_key
from kerbside.sources.tables import ORDER_COL, read_table


def ordered(spark, rows, schema):
    """Rows with a file-order column following their list order."""
    df = spark.createDataFrame(rows, schema)
    with_pos = df.rdd.zipWithIndex().map(lambda p: (*p[0], ("f", p[1])))
    return spark.createDataFrame(with_pos, f"{schema}, {ORDER_COL} struct<file:string,row:bigint>")


def test_null_sentinels_only_touches_integers(spark):
    df = spark.createDataFrame([(-1, -1.0, "99"), (9, 1.0, "x"), (98, None, None), (999, 2.0, "1"),
                                (1000, 3.0, "2"), (None, 4.0, "3")], "a bigint, b double, c string")
    out = null_sentinels(df).collect()
    assert [r.a for r in out] == [None, 9, None, None, 1000, None]
    assert [r.b for r in out] == [-1.0, 1.0, None, 2.0, 3.0, 4.0]
    assert out[0].c == "99"


def test_null_sentinels_is_idempotent(spark):
    df = spark.createDataFrame([(v,) for v in (-1, 5, 97, 997, 7, None)], "a bigint")
    once = null_sentinels(df)
    assert sorted(once.collect(), key=str) == sorted(null_sentinels(once).collect(), key=str)


def test_normalize_keys_plain_digits(spark):
    df = spark.createDataFrame([(1.0, 1), (None, -2), (3.5, None)], "d double, n bigint")
    out = normalize_keys(df, ["d", "n", "absent"]).collect()
    assert [(r.d, r.n) for r in out] == [("1", "1"), (None, "-2"), ("3.5", None)]


@pytest.mark.parametrize("text,expected", [
    ("30", 30.0), (" 30 ", 30.0), ("30.7", 30.7), ("abc", None), ("NaN", None), ("30d", None),
    ("09:00", None), ("L00012345", None), ("-1", -1.0), ("450001E23", 4.50001e28), ("", None),
    ("Infinity", None), ("1E400", None), ("+2.5e-1", 0.25),
])
def test_numeric_text(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(numeric_text(F.col("t")).alias("x")).first().x
    assert got == expected


def test_bbox_filter_keeps_missing_and_inclusive_bounds(spark):
    rows = [(49.8, -8.7), (60.9, 1.8), (None, 50.0), (95.0, None), (49.79, 0.0), (51.0, 1.81),
            (0.0, 0.0), (-1.5, 52.0)]
    df = spark.createDataFrame(rows, "latitude double, longitude double")
    kept = [(r.latitude, r.longitude) for r in bbox_filter(df).collect()]
    assert kept == rows[:4]
    assert bbox_filter(bbox_filter(df)).count() == 4


def test_bbox_filter_skips_without_columns(spark):
    df = spark.createDataFrame([(1,)], "x bigint")
    assert bbox_filter(df).count() == 1


def test_speed_domain_and_membership_disagree_on_fractions(spark):
    df = spark.createDataFrame([(30.0,), (25.0,), (30.7,), (None,)], "speed_limit double")
    assert [r.speed_limit for r in null_outside_domain(df).collect()] == [30.0, None, None, None]
    assert checks.membership_violations(df).first().violations == 1
    inf = spark.createDataFrame([(float("inf"),), (40.0,)], "speed_limit double")
    assert checks.membership_violations(inf).first().violations == 1


def test_membership_absent_column_is_zero(spark):
    df = spark.createDataFrame([(1,)], "x bigint")
    assert checks.membership_violations(df).first().violations == 0


def test_range_violations(spark):
    df = spark.createDataFrame([(0,), (110,), (111,), (-2,), (None,)], "age_of_driver bigint")
    out = {r.column_name: r.violations for r in checks.range_violations(df, "Vehicles").collect()}
    assert out["age_of_driver"] == 2
    assert out["latitude"] == 0 and len(out) == 6


def test_range_violations_count_infinity_and_skip_nan(spark):
    df = spark.createDataFrame([(float("nan"),), (float("inf"),), (10.0,)], "latitude double")
    out = {r.column_name: r.violations for r in checks.range_violations(df, "Collisions").collect()}
    assert out["latitude"] == 1


def test_dedup_keeps_first_in_file_order_null_equal(spark):
    rows = [("A", 1, "x"), ("A", 1, "y"), ("A", None, "p"), ("A", None, "q"), ("B", 2, "z")]
    df = ordered(spark, rows, "k string, r bigint, v string")
    out = sorted(r.v for r in dedup_keep_first(df, ["k", "r"]).collect())
    assert out == ["p", "x", "z"]


def test_dedup_is_independent_of_partitioning(spark):
    rows = [(f"K{i % 13}", i % 3, i) for i in range(400)]
    df = ordered(spark, rows, "k string, r bigint, v bigint")
    a = sorted(tuple(r) for r in dedup_keep_first(df, ["k", "r"]).drop(ORDER_COL).collect())
    b = sorted(tuple(r) for r in dedup_keep_first(df.repartition(7), ["k", "r"]).drop(ORDER_COL).collect())
    assert a == b
    assert len(a) == 39 and all(v < 39 for _, _, v in a)


def test_key_surplus_and_duplicate_rows(spark):
    df = spark.createDataFrame([("A",), ("A",), ("A",), ("B",)], "k string")
    assert checks.key_surplus(df, ["k"]).first().surplus_rows == 2
    assert checks.duplicate_rows(df, ["k"]).first().duplicate_rows == 3


def test_nulls_repeat_in_key_checks(spark):
    df = spark.createDataFrame([(None,), (None,), ("B",)], "k string")
    assert checks.key_surplus(df, ["k"]).first().surplus_rows == 1
    assert checks.duplicate_rows(df, ["k"]).first().duplicate_rows == 2


def test_enrich_suffixes_and_orphans(spark):
    child = spark.createDataFrame([("A", 2019, 1), ("Z", 2020, 2), (None, 2021, 3)],
                                  "collision_index string, collision_year bigint, vehicle_reference bigint")
    parent = spark.createDataFrame([("A", 2018, 5), ("B", 2019, 6)],
                                   "collision_index string, collision_year bigint, speed_limit bigint")
    out = enrich_with_parent(child, parent)
    assert out.columns == ["collision_index", "collision_year_x", "vehicle_reference", "collision_year_y",
                           "speed_limit"]
    rows = {r.vehicle_reference: r for r in out.collect()}
    assert (rows[1].collision_year_y, rows[1].speed_limit) == (2018, 5)
    assert rows[2].collision_year_y is None and rows[3].speed_limit is None


def test_enrich_fails_on_repeated_parent_key_even_unused(spark):
    child = spark.createDataFrame([("A",)], "collision_index string")
    parent = spark.createDataFrame([("A", 1), ("B", 2), ("B", 3)], "collision_index string, x bigint")
    with pytest.raises(ManyToOneError):
        enrich_with_parent(child, parent)


def test_lookup_is_null_safe(spark):
    left = spark.createDataFrame([("A", None), ("A", "1"), ("B", "2")], "k string, r string")
    right = spark.createDataFrame([("A", None, 7), ("A", "1", 8)], "k string, r string, t bigint")
    out = {(r.k, r.r): r.t for r in lookup_attribute(left, right, ["k", "r"], ["t"]).collect()}
    assert out == {("A", None): 7, ("A", "1"): 8, ("B", "2"): None}


def test_orphans_count_rows_and_match_null_to_null(spark):
    child = spark.createDataFrame([("A",), ("Z",), ("Z",), (None,)], "collision_index string")
    parent = spark.createDataFrame([("A",), (None,)], "collision_index string")
    assert checks.orphan_count(child, parent).first().missing_fk == 2
    parent_no_null = spark.createDataFrame([("A",)], "collision_index string")
    assert checks.orphan_count(child, parent_no_null).first().missing_fk == 3


def test_parity_cases(spark):
    parent = spark.createDataFrame(
        [("P1", 2), ("P2", 0), ("P3", 2), ("P4", 1), ("P6", None), ("P7", None)],
        "collision_index string, number_of_vehicles bigint")
    child = spark.createDataFrame(
        [("P1", "1"), ("P1", "2"), ("P3", "1"), ("P5", "1"), ("P6", "1")],
        "collision_index string, vehicle_reference string")
    detail = checks.parity_detail(parent, child, "collision_index", "number_of_vehicles", "vehicle_reference")
    bad = sorted(r.collision_index for r in detail.where("mismatch").collect())
    assert bad == ["P3", "P4", "P5", "P6", "P7"]
    counts = checks.parity_counts(detail).first()
    assert (counts.mismatches, counts.compared) == (5, 7)


def test_distinct_children_null_ref_counts_once(spark):
    child = spark.createDataFrame([("P", None), ("P", None), ("P", "1"), (None, "1")],
                                  "collision_index string, vehicle_reference string")
    got = {r.collision_index: r.actual for r in
           checks.children_per_key(child, "collision_index", "vehicle_reference").collect()}
    assert got == {"P": 2, None: 1}


def test_top_values_null_is_a_value(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (None,), (2,)], "speed_limit bigint")
    out = [(r.value, r["count"]) for r in profile.top_values(df, "T", ["speed_limit"], 2)
           .orderBy("rank").collect()]
    assert out == [(None, 3), ("1", 2)]


def test_top_values_ties_by_value_then_null_last(spark):
    df = spark.createDataFrame([(3,), (2,), (None,), (1,)], "speed_limit bigint")
    out = [r.value for r in profile.top_values(df, "T", ["speed_limit"], 12).orderBy("rank").collect()]
    assert out == ["1", "2", "3", None]


def test_column_examples_first_non_null_in_order(spark):
    df = ordered(spark, [(None,), (5,), (5,), (7,)], "x bigint")
    out = [r.value for r in profile.column_examples(df, "T", 10).orderBy("position").collect()]
    assert out == ["5", "5", "7"]


def test_column_examples_double_text(spark):
    df = ordered(spark, [(52.952346,), (-0.0,), (0.5,)], "x double")
    out = [r.value for r in profile.column_examples(df, "T", 10).orderBy("position").collect()]
    assert out == ["52.952346", "0.0", "0.5"]


def test_column_stats_small_and_empty(spark):
    df = spark.createDataFrame([(1,), (1,), (None,)], "x bigint")
    r = profile.column_stats(df, "T").first()
    assert (r.non_null, r.null_pct_2dp, r.nunique, r.size_bytes) == (2, 33.33, 1, 16)
    assert abs(r.null_pct - 100 / 3) < 1e-12
    empty = spark.createDataFrame([], "x bigint")
    e = profile.column_stats(empty, "T").first()
    assert (e.non_null, e.null_pct, e.null_pct_2dp, e.nunique) == (0, None, None, 0)


def test_column_stats_negative_zero_is_zero(spark):
    df = spark.createDataFrame([(0.0,), (-0.0,), (1.0,)], "x double")
    assert profile.column_stats(df, "T").first().nunique == 2


def test_ratio_half_up_rounds_ties_up(spark):
    df = spark.createDataFrame([(1, 32), (1, 3), (2, 3), (0, 0)], "n bigint, d bigint")
    got = [r.x for r in df.select(ratio_half_up(F.col("n"), F.col("d")).alias("x")).collect()]
    assert got == [3.13, 33.33, 66.67, None]


def test_release_dates(spark):
    df = spark.createDataFrame([("01/02/2020",), ("2020-02-01",), ("31/02/2020",), ("1/2/2020",), (None,)],
                               "date string")
    got = [r.d for r in df.select(parse_release_date(F.col("date")).alias("d")).collect()]
    assert [str(x) if x else None for x in got] == ["2020-02-01", "2020-02-01", None, None, None]


def test_salted_lookup_equals_plain_and_spreads_hot_key(spark):
    from kerbside.operators.enrich import left_lookup, salted_left_lookup

    # Made-up child rows: one key holds most of them, plus nulls and an orphan.
    rows = [("HOT", i, i % 7) for i in range(3000)] + [("A", 1, 1), ("B", 2, 2), (None, 3, 3), ("Z", 4, 4)]
    child = spark.createDataFrame(rows, "collision_index string, vehicle_reference bigint, v bigint")
    parent = spark.createDataFrame([("HOT", 10, "h"), ("A", 11, "a"), ("B", 12, "b")],
                                   "collision_index string, v bigint, name string")
    plain = left_lookup(child, parent, ["collision_index"])
    salted = salted_left_lookup(child, parent, ["collision_index"], hot_rows=1000, buckets=8)
    assert salted.columns == plain.columns == ["collision_index", "vehicle_reference", "v_x", "v_y", "name"]
    assert sorted(map(tuple, salted.collect()), key=repr) == sorted(map(tuple, plain.collect()), key=repr)
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        per_task = (salted_left_lookup(child, parent, ["collision_index"], hot_rows=1000, buckets=8)
                    .groupBy(F.spark_partition_id()).count().collect())
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert max(r["count"] for r in per_task) < 2000


def test_dedup_of_a_stored_table_moves_only_rows_of_repeated_keys(spark, tmp_path):
    rows = [(k, r, i) for i, (k, r) in enumerate([("A", 1), ("B", 1), ("A", 1), (None, 1), (None, 1), ("B", None), ("C", 2)])]
    spark.createDataFrame(rows, "k string, r bigint, v bigint").coalesce(1).write.parquet(str(tmp_path / "t.parquet"))
    df = read_table(spark, str(tmp_path), "t", ordered=True)
    got = dedup_stored(df, ["k", "r"])
    assert sorted(r.v for r in got.collect()) == [0, 1, 3, 5, 6]
    repeated = spark.createDataFrame([("A",)], "k string").select(F.xxhash64("k"))
    some, others = split_by_key(df, ["k"], repeated)
    assert sorted(r.v for r in some.collect()) == [0, 2] and others.count() == 5
    assert "hashpartitioning" not in others._jdf.queryExecution().executedPlan().toString()
    some, others = split_by_key(df, ["k"], repeated, max_keys=0)
    assert some.count() == 7 and others.isEmpty()
