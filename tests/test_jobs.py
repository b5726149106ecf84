"""Jobs end to end on small hand-built releases and on the test releases:
readers and writers, validation before writes, reruns, merge, streaming,
hotspot areas against a brute-force answer, models on held-out years, and
plan shape."""

from __future__ import annotations

import os
import uuid

import pytest
from pyspark.sql import functions as F

from kerbside.operators import clean
from kerbside.operators.enrich import ManyToOneError
from kerbside.operators.geo import connected_areas
from kerbside.operators.merge import merge_release
from kerbside.operators.profile import column_examples
from kerbside.plans import hotspots, inspect, models, prepare, reports
from kerbside.sources.csv import read_csv
from kerbside.sources.tables import ORDER_COL, first_rows, read_table, with_file_order, with_row_number
from kerbside.spec import VEHICLE_KEYS
from kerbside.streaming import files

COLLISIONS = ("collision_index string, collision_year bigint, latitude double, longitude double, "
              "collision_severity bigint, number_of_vehicles bigint, number_of_casualties bigint, "
              "speed_limit bigint")
VEHICLES = "collision_index string, collision_year bigint, vehicle_reference bigint, vehicle_type bigint"
CASUALTIES = ("collision_index string, collision_year bigint, vehicle_reference bigint, "
              "casualty_reference bigint, casualty_severity bigint")


def fresh(tmp_path, name):
    return str(tmp_path / f"{name}-{uuid.uuid4().hex[:8]}")


def write_release(spark, folder, collisions, vehicles, casualties):
    for name, rows, schema in (("collisions", collisions, COLLISIONS), ("vehicles", vehicles, VEHICLES),
                               ("casualties", casualties, CASUALTIES)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.fixture()
def small_release(spark, tmp_path):
    # Made-up collision, vehicle and casualty rows for the test, with repeated
    # keys, sentinel codes, an orphan, a null key and out-of-box positions.
    collisions = [("C1", 2020, 51.0, -1.0, 3, 2, 1, 30), ("C2", 2021, 95.0, 0.0, 1, 1, 1, 25),
                  ("C3", 2022, None, 40.0, 2, -1, 2, 99), ("C4", 2023, 52.0, -2.0, 3, 1, 0, 70)]
    vehicles = [("C1", 2020, 1, 9), ("C1", 2020, 2, 11), ("C1", 2020, 2, 19), ("C2", 2021, 1, 9),
                ("C9", 2021, 1, 3), (None, 2022, 1, 9), ("C3", 2022, 99, 9), ("C3", 2022, -1, 5)]
    casualties = [("C1", 2020, 1, 1, 3), ("C1", 2020, 1, 1, 1), ("C1", 2020, 2, 2, 2), ("C3", 2022, 99, 1, 3),
                  ("C3", 2022, 7, 2, 3), ("C2", 2021, 1, 1, 1)]
    return write_release(spark, fresh(tmp_path, "release"), collisions, vehicles, casualties)


def test_prepare_small_release(spark, small_release):
    clean = prepare.prepare_collisions_clean(spark, small_release)
    assert sorted(r.collision_index for r in clean.collect()) == ["C1", "C3", "C4"]
    c3 = clean.where("collision_index = 'C3'").first()
    assert c3.speed_limit is None and c3.number_of_vehicles is None
    veh = prepare.prepare_vehicles_enriched(spark, small_release)
    rows = {(r.collision_index, r.vehicle_reference): r for r in veh.collect()}
    assert rows[("C1", "2")].vehicle_type == 11
    assert rows[("C2", "1")].collision_year_y is None
    assert rows[("C3", None)].vehicle_type == 9
    assert len(rows) == 6
    cas = prepare.prepare_casualties_enriched(spark, small_release)
    got = {(r.collision_index, r.vehicle_reference, r.casualty_reference): (r.casualty_severity, r.vehicle_type)
           for r in cas.collect()}
    assert got[("C1", "1", "1")] == (3, 9)
    assert got[("C3", None, "1")] == (3, 9)
    assert got[("C3", "7", "2")] == (3, None)


def test_prepare_all_fails_before_writing_and_reruns_identically(spark, small_release, tmp_path):
    out = fresh(tmp_path, "processed")
    first = {r.table_name: r.rows_written for r in prepare.prepare_all(spark, small_release, out).collect()}
    again = {r.table_name: r.rows_written for r in prepare.prepare_all(spark, small_release, out).collect()}
    assert first == again == {"collisions_clean": 3, "vehicles_enriched": 6, "casualties_enriched": 5}
    bad = fresh(tmp_path, "bad")
    write_release(spark, bad, [("C1", 2020, 51.0, -1.0, 3, 1, 1, 30), ("C1", 2020, 51.0, -1.0, 3, 1, 1, 30)],
                  [("C1", 2020, 1, 9)], [("C1", 2020, 1, 1, 3)])
    target = fresh(tmp_path, "untouched")
    with pytest.raises(ManyToOneError):
        prepare.prepare_all(spark, bad, target)
    assert not os.path.exists(target)


def test_prepare_all_salted_writes_the_same_tables(spark, data_dir, tmp_path):
    root = f"{data_dir}/sf0.01"
    plain, salted = fresh(tmp_path, "plain"), fresh(tmp_path, "salted")
    prepare.prepare_all(spark, root, plain)
    prepare.prepare_all(spark, root, salted, hot_key_rows=500)
    for name in ("vehicles_enriched", "casualties_enriched"):
        a = spark.read.parquet(f"{plain}/{name}.parquet")
        b = spark.read.parquet(f"{salted}/{name}.parquet")
        assert a.columns == b.columns
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_prepare_all_reports_missing_inputs(spark, tmp_path):
    with pytest.raises(Exception):
        prepare.prepare_all(spark, fresh(tmp_path, "nothing"), fresh(tmp_path, "out"))


def test_strict_gate_stops_before_writes(spark, small_release, tmp_path):
    out = fresh(tmp_path, "gated")
    with pytest.raises(prepare.QualityGateError):
        prepare.strict_quality_gate(spark, small_release, strict=True, out_dir=out)
    assert not os.path.exists(out)
    r = prepare.strict_quality_gate(spark, small_release, strict=False, out_dir=out).first()
    assert (r.passed, r.issue_count) == (False, 3)
    assert os.path.exists(f"{out}/vehicles_enriched.parquet")


def test_reconciliation_counts(spark, small_release):
    got = {r.check: r.value for r in prepare.prepare_reconciliation(spark, small_release).collect()}
    assert got["vehicles_null_key"] == 1 and got["casualties_null_key"] == 0
    audit = {r.table_name: tuple(r)[1:] for r in prepare.cleaning_audit(spark, small_release).collect()}
    assert audit["collisions"] == (4, 0, 1, 3)
    assert audit["vehicles"] == (8, 2, 0, 6)


def test_csv_declared_schema_keeps_identifiers(spark, tmp_path):
    folder = tmp_path / "csv"
    folder.mkdir()
    (folder / "a.csv").write_text('ref,time,note,n\n010219808,09:00,NA,1\n01E220496,"10:30","x, ""y""",2\n')
    (folder / "b.csv").write_text("ref,time,note,n\n007,23:59,,3\n")
    df = read_csv(spark, str(folder / "*.csv"), schema=spark.createDataFrame(
        [], "ref string, time string, note string, n bigint").schema)
    rows = sorted((tuple(r) for r in df.collect()), key=lambda t: t[3])
    assert rows == [("010219808", "09:00", None, 1), ("01E220496", "10:30", 'x, "y"', 2), ("007", "23:59", None, 3)]


def test_csv_inferred_types(spark, tmp_path):
    folder = tmp_path / "inf"
    folder.mkdir()
    (folder / "a.csv").write_text("a,b,c,d\n1,1.5,09:00,-3\n2,2,x,NA\n")
    (folder / "b.csv").write_text("a,b,c,d\n-7,3,01E2,4\n")
    df = read_csv(spark, str(folder))
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "double", "string", "bigint"]
    assert sorted(r.c for r in df.collect()) == ["01E2", "09:00", "x"]


def test_csv_first_rows_in_file_order(spark, tmp_path):
    folder = tmp_path / "capped"
    folder.mkdir()
    (folder / "a.csv").write_text("a,b\n1,x\n2,y\n3,z\n")
    (folder / "b.csv").write_text("a,b\n4,1.5\n5,w\n")
    df = read_csv(spark, str(folder), nrows=4)
    assert sorted(r.a for r in df.collect()) == [1, 2, 3, 4]
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["bigint", "string"]


def test_csv_short_row_fails(spark, tmp_path):
    p = tmp_path / "short.csv"
    p.write_text("a,b,c\n1,2,3\n4,5\n")
    with pytest.raises(Exception):
        read_csv(spark, str(p), schema=spark.createDataFrame([], "a bigint, b bigint, c bigint").schema).collect()


def test_row_numbers_follow_file_order(spark, tmp_path):
    folder = fresh(tmp_path, "multi")
    for i, rows in enumerate([[(1,), (2,)], [(3,)], [(4,), (5,), (6,)]]):
        spark.createDataFrame(rows, "v bigint").coalesce(1).write.parquet(f"{folder}/t.parquet/part{i}")
    df = spark.read.option("recursiveFileLookup", True).parquet(f"{folder}/t.parquet")
    numbered = with_row_number(with_file_order(df))
    assert sorted((r.row_number, r.v) for r in numbered.collect()) == [(i, i) for i in range(1, 7)]
    assert sorted(r.v for r in first_rows(with_file_order(df), 4).collect()) == [1, 2, 3, 4]


def test_examples_and_first_rows_leave_later_files_unread(spark, tmp_path):
    folder = tmp_path / "a table.parquet"  # the blank is encoded in file paths
    for i in range(6):
        rows = [(10 * i + k, None if i < 5 else f"t{k}", None) for k in range(5)]
        spark.createDataFrame(rows, "v bigint, late string, never string").coalesce(1).write.parquet(f"{folder}/part{i}")
    df = with_file_order(spark.read.option("recursiveFileLookup", True).parquet(str(folder)))
    got = {(r.column_name, r.position): r.value for r in column_examples(df, "T", 3).collect()}
    assert got == {**{("v", i + 1): str(i) for i in range(3)}, **{("late", i + 1): f"t{i}" for i in range(3)}}
    # Made up for the test: a damaged last file, which reading would fail on.
    (last,) = (folder / "part5").glob("*.parquet")
    last.write_bytes(b"damaged")
    assert sorted(r.v for r in first_rows(df, 7).collect()) == [0, 1, 2, 3, 4, 10, 11]
    assert column_examples(df.select("v", "_file_order"), "T", 12).count() == 12
    with pytest.raises(Exception):
        column_examples(df, "T", 3)


def test_merge_release_replaces_inserts_and_is_repeatable(spark, tmp_path):
    target = fresh(tmp_path, "target")
    spark.createDataFrame([("A", 1), ("B", 2), ("C", 3)], "k string, v bigint").write.parquet(target)
    release = spark.createDataFrame([("B", 20), ("D", 40)], "k string, v bigint")
    assert merge_release(spark, target, release, "k") == 4
    assert merge_release(spark, target, release, "k") == 4
    assert sorted(tuple(r) for r in spark.read.parquet(target).collect()) == [
        ("A", 1), ("B", 20), ("C", 3), ("D", 40)]
    with pytest.raises(ManyToOneError):
        merge_release(spark, target, spark.createDataFrame([("E", 1), ("E", 2)], "k string, v bigint"), "k")
    assert spark.read.parquet(target).count() == 4


def test_merge_release_after_a_stop_applies_both_releases(spark, tmp_path):
    target = fresh(tmp_path, "target")
    kind = "k string, v bigint"
    # As a run leaves it that stopped between the two renames: the merge of A and B is complete.
    spark.createDataFrame([("A", 1)], kind).write.parquet(f"{target}._previous-x")
    spark.createDataFrame([("A", 1), ("B", 2)], kind).write.parquet(f"{target}._merge-x")
    assert merge_release(spark, target, spark.createDataFrame([("C", 3)], kind), "k") == 3
    assert sorted(r.k for r in spark.read.parquet(target).collect()) == ["A", "B", "C"]


def test_merge_release_does_not_multiply_a_null_key(spark, tmp_path):
    target = fresh(tmp_path, "target")
    spark.createDataFrame([("A", 1)], "k string, v bigint").write.parquet(target)
    release = spark.createDataFrame([(None, 2)], "k string, v bigint")
    assert merge_release(spark, target, release, "k") == 2
    assert merge_release(spark, target, release, "k") == 2


def test_csv_columns_are_found_by_name(spark, tmp_path):
    (tmp_path / "one.csv").write_text("b,a\n2,x\n")
    schema = spark.createDataFrame([], "a string, b bigint").schema
    assert [tuple(r) for r in read_csv(spark, str(tmp_path / "one.csv"), schema=schema).collect()] == [("x", 2)]
    (tmp_path / "two.csv").write_text("a,b\ny,3\n")
    both = read_csv(spark, str(tmp_path / "*.csv"), schema=schema)
    assert sorted(tuple(r) for r in both.collect()) == [("x", 2), ("y", 3)]
    (tmp_path / "zero.csv").write_text("a,c\nz,4\n")
    with pytest.raises(ValueError, match="header"):
        read_csv(spark, str(tmp_path / "*.csv"), schema=schema)


def test_streaming_keeps_keys_that_a_later_file_of_the_batch_repeats(spark, tmp_path):
    src, out, ck = (fresh(tmp_path, n) for n in ("src", "out", "ck"))
    context = spark.createDataFrame([], COLLISIONS)
    schema = spark.createDataFrame([], VEHICLES).schema
    for i, keys in enumerate(["KL", "KLM"]):
        rows = [(k, 2020, 1, 10 * i + n) for n, k in enumerate(keys)]
        spark.createDataFrame(rows, VEHICLES).coalesce(1).write.parquet(f"{src}/batch-{i:04d}")
    for _ in range(2):
        files.enrich_vehicle_stream(spark, f"{src}/batch-*", schema, context, out, ck)
    spark.createDataFrame([("L", 2020, 1, 30), ("N", 2020, 1, 31)], VEHICLES).coalesce(1).write.parquet(f"{src}/batch-0002")
    files.enrich_vehicle_stream(spark, f"{src}/batch-*", schema, context, out, ck)
    got = sorted((r.collision_index, r.vehicle_type) for r in files.read_batches(spark, out).collect())
    assert got == [("K", 0), ("L", 1), ("M", 12), ("N", 31)]


def test_capped_inspection_describes_the_same_rows(spark, data_dir, tmp_path):
    found = inspect.premerge_inspection(spark, f"{data_dir}/sf0.001", out_dir=fresh(tmp_path, "capped"), nrows=50)
    rows = {(r.section, r.table_name, r.item): r.value for r in found.collect()}
    assert {v for (s, _, item), v in rows.items() if s == "shapes" and item == "rows"} == {50}
    assert max(v for (s, _, item), v in rows.items() if s == "columns" and item.endswith("non_null")) == 50


def test_streaming_dedup_and_restart(spark, tmp_path):
    src, out, ck = (fresh(tmp_path, n) for n in ("src", "out", "ck"))
    batches = [[("C1", 2020, 1, 9), ("C1", 2020, 1, 10), ("C2", 2020, None, 3)],
               [("C1", 2020, 1, 11), ("C2", 2020, None, 4), ("C3", 2021, 2, 5)]]
    context = spark.createDataFrame([("C1", 2019, 51.0, -1.0, 3, 1, 1, 30)], COLLISIONS)
    schema = spark.createDataFrame([], VEHICLES).schema
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, VEHICLES).coalesce(1).write.parquet(f"{src}/batch-{i:04d}")
        files.enrich_vehicle_stream(spark, f"{src}/batch-*", schema, context, out, ck)
    got = sorted((r.collision_index, r.vehicle_reference, r.vehicle_type, r.collision_year_y)
                 for r in files.read_batches(spark, out).collect())
    assert got == [("C1", "1", 9, 2019), ("C2", None, 3, None), ("C3", "2", 5, None)]


def test_streaming_keep_first_across_files_of_one_batch(spark, tmp_path):
    src, out, ck = (fresh(tmp_path, n) for n in ("src", "out", "ck"))
    files_rows = [[("K", 2020, 1, 1), ("L", 2020, 1, 2)], [("K", 2020, 1, 3), ("M", 2020, 1, 4)],
                  [("K", 2020, 1, 5), ("L", 2020, 1, 6), ("N", 2020, 1, 7)]]
    context = spark.createDataFrame([], COLLISIONS)
    schema = spark.createDataFrame([], VEHICLES).schema
    for i in (0, 1):
        spark.createDataFrame(files_rows[i], VEHICLES).coalesce(1).write.parquet(f"{src}/batch-{i:04d}")
    files.enrich_vehicle_stream(spark, f"{src}/batch-*", schema, context, out, ck)
    spark.createDataFrame(files_rows[2], VEHICLES).coalesce(1).write.parquet(f"{src}/batch-0002")
    files.enrich_vehicle_stream(spark, f"{src}/batch-*", schema, context, out, ck)
    files.enrich_vehicle_stream(spark, f"{src}/batch-*", schema, context, out, ck)
    got = sorted((r.collision_index, r.vehicle_type) for r in files.read_batches(spark, out).collect())
    assert got == [("K", 1), ("L", 2), ("M", 4), ("N", 7)]


def test_streaming_moves_only_rows_whose_key_repeats(spark, monkeypatch):
    moved, keep_first = [], clean.dedup_keep_first

    def recorded(rows, *args):
        moved.extend(r.vehicle_type for r in rows.collect())
        return keep_first(rows, *args)

    monkeypatch.setattr(clean, "dedup_keep_first", recorded)
    schema = f"collision_index string, vehicle_reference string, vehicle_type long, {ORDER_COL} struct<file: string, row: long>"
    batch = spark.createDataFrame([(k, "1", n, ("a", n)) for n, k in enumerate("KLKMN")], schema)
    seen = spark.createDataFrame([("M", "1"), ("O", "1")], "collision_index string, vehicle_reference string")
    first = files.new_first_rows(batch, VEHICLE_KEYS, seen)
    assert sorted(r.vehicle_type for r in first.collect()) == [0, 1, 4]
    assert sorted(n for n in moved if n is not None) == [0, 2, 3]


def test_streaming_holds_no_rows_and_takes_new_keys_of_a_file_that_sorts_first(spark, tmp_path):
    src, out, ck = (fresh(tmp_path, n) for n in ("src", "out", "ck"))
    context = spark.createDataFrame([], COLLISIONS)
    schema = spark.createDataFrame([], VEHICLES).schema
    for name, rows in (("batch-0001", [("K", 2020, 1, 1), (None, 2020, 1, 2)]),
                       ("batch-0000", [("K", 2020, 1, 3), (None, 2020, 1, 4), ("L", 2020, 1, 5)])):
        spark.createDataFrame(rows, VEHICLES).coalesce(1).write.parquet(f"{src}/{name}")
        query = files.enrich_vehicle_stream(spark, f"{src}/batch-*", schema, context, out, ck)
        assert not query.lastProgress.stateOperators
    assert sorted(r.vehicle_type for r in files.read_batches(spark, out).collect()) == [1, 2, 5]


def test_streaming_daily_counts_take_late_rows(spark, tmp_path):
    src, out, ck = (fresh(tmp_path, n) for n in ("src", "out", "ck"))
    schema_sql = "date string, collision_severity bigint"
    batches = [[("02/01/2020", 3), ("03/01/2020", 1)], [("01/01/2020", 3), ("2020-01-02", 3), (None, 2)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schema_sql).coalesce(1).write.parquet(f"{src}/batch-{i:04d}")
        files.daily_counts_stream(spark, f"{src}/batch-*", spark.createDataFrame([], schema_sql).schema, out, ck)
    got = sorted((str(r.day), r.collision_severity, r.collisions) for r in spark.read.parquet(out).collect())
    assert got == [("2020-01-01", 3, 1), ("2020-01-02", 3, 2), ("2020-01-03", 1, 1)]


def brute_force_areas(cells):
    """Reference: flood fill over a Python set of cells."""
    remaining, label = set(cells), {}
    while remaining:
        start = min(remaining)
        stack, area = [start], []
        remaining.discard(start)
        while stack:
            r, c = stack.pop()
            area.append((r, c))
            for dr in (-1, 0, 1):
                for dc in (-1, 0, 1):
                    n = (r + dr, c + dc)
                    if n in remaining:
                        remaining.discard(n)
                        stack.append(n)
        for cell in area:
            label[cell] = min(area)
    return label


def test_connected_areas_match_flood_fill(spark):
    import random

    rng = random.Random(3)
    cells = sorted({(rng.randrange(0, 25), rng.randrange(-12, 12)) for _ in range(160)} | {(40, 0), (41, 1), (42, 2)})
    df = spark.createDataFrame(cells, "cell_row bigint, cell_col bigint")
    got = {(r.cell_row, r.cell_col): (r.area_row, r.area_col) for r in connected_areas(df).collect()}
    assert got == brute_force_areas(cells)
    assert got[(42, 2)] == (40, 0)


def test_hotspot_clusters_on_release(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    out = hotspots.hotspot_grid_clusters(spark, root).collect()
    cells = [(r.cell_row, r.cell_col) for r in out]
    expected = brute_force_areas(cells)
    assert all((r.area_row, r.area_col) == expected[(r.cell_row, r.cell_col)] for r in out)
    counts = {}
    for v in expected.values():
        counts[v] = counts.get(v, 0) + 1
    assert all(r.area_cells == counts[(r.area_row, r.area_col)] for r in out)


def test_severity_model_held_out(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    from kerbside.operators.clean import null_sentinels

    scored = models.severity_model(spark, root)
    labels = null_sentinels(read_table(spark, root, "collisions")).select(
        "collision_index", models.ksi_label("collision_severity").alias("label"))
    assert models.auc(scored, labels, ["collision_index"]) >= 0.55
    j = scored.join(labels, "collision_index").where("label IS NOT NULL")
    r = j.agg(F.avg("p_ksi").alias("p"), F.avg("label").alias("y")).first()
    assert abs(r.p - r.y) <= 0.05


def test_monthly_trend_has_every_month(spark, data_dir):
    out = reports.monthly_collision_trend(spark, f"{data_dir}/sf0.001").orderBy("month").collect()
    months = [(r.month.year, r.month.month) for r in out]
    assert len(months) == len(set(months))
    assert len(months) == (months[-1][0] - months[0][0]) * 12 + months[-1][1] - months[0][1] + 1


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
    prepare.prepare_vehicles_enriched, prepare.prepare_casualties_enriched, prepare.vehicle_count_parity,
    inspect.column_stats, inspect.top_values, inspect.premerge_contract_summary, reports.ksi_casualties_by_year,
])
def test_batch_plans_have_no_python(spark, data_dir, query):
    plan = _plan(query(spark, f"{data_dir}/sf0.001"))
    assert "Python" not in plan and "CartesianProduct" not in plan


def test_keep_first_limits_before_the_shuffle(spark, data_dir):
    df = prepare.vehicles_first_per_key(spark, f"{data_dir}/sf0.001")
    text = df._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in text
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "Partial" in formatted


def test_scan_prunes_columns(spark, data_dir):
    df = reports.yearly_severity_trend(spark, f"{data_dir}/sf0.001")
    formatted = df._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted"))
    assert "ReadSchema: struct<collision_year:bigint,collision_severity:bigint>" in formatted


def test_inspection_writes_its_reports(spark, data_dir, tmp_path):
    import glob
    import json

    out = fresh(tmp_path, "profile")
    summary = inspect.premerge_inspection(spark, f"{data_dir}/sf0.001", out_dir=out, emit_samples=True)
    assert {r.section for r in summary.collect()} >= {
        "shapes", "sentinels", "contracts", "ranges", "years_present", "top_values", "columns"}
    profile_csv = glob.glob(f"{out}/columns_profile.csv/*.csv")
    assert len(profile_csv) == 1
    lines = open(profile_csv[0]).read().splitlines()
    assert lines[0] == "table_name,column_name,dtype,non_null,null_pct,nunique,size_bytes"
    assert len(lines) == 1 + 23 + 16 + 15
    keys = [tuple(line.split(",")[:2]) for line in lines[1:]]
    assert keys == sorted(keys)
    docs = glob.glob(f"{out}/premerge_profile.json/*.txt")
    assert len(docs) == 1
    doc = json.loads(open(docs[0]).read())
    assert list(doc) == ["paths", "shapes", "profiles", "ranges", "categories_top", "years_present",
                         "contracts", "issues", "run"]
    assert doc["run"] == {"nrows": None, "emit_samples": True}
    for t in ("collisions", "vehicles", "casualties"):
        sample = glob.glob(f"{out}/samples/{t}_sample_1000.csv/*.csv")
        assert len(sample) == 1 and len(open(sample[0]).read().splitlines()) >= 2
