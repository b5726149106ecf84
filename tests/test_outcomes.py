"""Outcome, repair and release queries: laws that their results obey, and small
hand-built releases with known answers."""

from __future__ import annotations

import pytest

from kerbside.operators import lookup
from kerbside.operators.enrich import ManyToOneError
from kerbside.plans import prepare, releases, repairs
from kerbside.sources.tables import read_table, table_path


def same(a, b):
    assert a.columns == b.columns and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


CHILD = "collision_index string, vehicle_reference bigint, vehicle_type bigint"
CASUALTY = "collision_index string, vehicle_reference bigint, casualty_reference bigint, casualty_severity bigint"


def write(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(table_path(str(folder), name))
    return str(folder)


def test_misspelt_keys_are_relinked_and_ambiguous_ones_set_apart(spark, tmp_path):
    root = write(spark, tmp_path / "in", collisions=([("A1",), ("b2",), ("B2",), (" C3 ",)], "collision_index string"),
                 vehicles=([("A1", 1, 1), ("a1\t", 1, 1), ("a1\t", 1, 1), ("B2 ", 1, 1), ("c3", 2, 1), (None, 1, 1), ("zz", 1, 1), ("b2", 1, 1)], CHILD),
                 casualties=([("a1", 1, 1, 3), ("A1", 1, 2, 3)], CASUALTY))
    got = repairs.repair_child_links(spark, root, str(tmp_path / "out"))
    assert sorted((tuple(r) for r in got.collect()), key=str) == sorted([
        ("vehicles", "a1\t", 1, None, "A1"), ("vehicles", "a1\t", 1, None, "A1"), ("vehicles", "B2 ", 1, None, None), ("vehicles", "c3", 2, None, " C3 "),
        ("vehicles", None, 1, None, None), ("vehicles", "zz", 1, None, None), ("casualties", "a1", 1, 1, "A1")], key=str)
    linked, apart = (read_table(spark, str(tmp_path / p), "vehicles") for p in ("out", "out/quarantine"))
    assert linked.count() + apart.count() == 8 and sorted(r[0] for r in linked.collect()) == [" C3 ", "A1", "A1", "A1", "b2"]


def test_corrections_compare_the_first_and_last_row_only(spark, tmp_path):
    root = write(spark, tmp_path, vehicles=([("A", 1, 5), ("A", 1, 6), ("A", 1, None), ("B", 1, 5), ("B", 1, 9), ("B", 1, 5), (None, 1, 1), (None, 1, 2), ("C", 1, None), ("C", 1, 7)], CHILD),
                 casualties=([("A", 1, 1, 3), ("A", 1, 1, 2), ("A", 1, 2, 2)], CASUALTY))
    assert {tuple(r) for r in repairs.dropped_corrections(spark, root).collect()} == {
        ("vehicles", "A", 1, None, "vehicle_type", "5", None), ("vehicles", "C", 1, None, "vehicle_type", None, "7"),
        ("casualties", "A", 1, 1, "casualty_severity", "3", "2")}


COLLISION = ("collision_index string, collision_year bigint, latitude double, longitude double, number_of_vehicles bigint")


@pytest.fixture()
def processed(spark, tmp_path):
    root = write(spark, tmp_path / "old", collisions=([("A", 2020, 51.0, 0.0, 1), ("B", 2020, 51.0, 0.0, 2), ("C", 2020, 51.0, 0.0, 1)], COLLISION),
                 vehicles=([("A", 1, 1), ("B", 1, 1), ("B", 2, 1), ("C", 1, 1), (None, 1, 1)], CHILD), casualties=([("A", 1, 1, 3), ("B", 2, 1, 3)], CASUALTY))
    prepare.run_prepare(spark, root, str(tmp_path / "processed"))
    return str(tmp_path / "processed")


def contents(spark, processed):
    folder = releases.current_folder(spark, processed)
    return {name: sorted(map(str, spark.read.parquet(table_path(folder, name)).collect())) for name in prepare.OUTPUT_TABLES}


def new_release(spark, folder, extra=()):
    # B is revised and loses a vehicle, C has moved outside the box, D is new; X is no collision of the release.
    root = write(spark, folder, collisions=([("B", 2021, 52.0, 0.0, 1), ("C", 2020, 0.0, 0.0, 1), ("D", 2021, None, None, 1), *extra], COLLISION),
                 vehicles=([("B", 1, 9), ("B", 1, 8), ("C", 1, 1), ("D", 1, 3), ("X", 1, 1)], CHILD), casualties=([("D", 1, 1, 2)], CASUALTY))
    return {t: read_table(spark, root, t, ordered=True) for t in ("collisions", "vehicles", "casualties")}


def test_a_release_replaces_collisions_with_their_children(spark, processed, tmp_path):
    release = new_release(spark, tmp_path / "new")
    releases.apply_release(spark, processed, **release)
    after = contents(spark, processed)
    whole = write(spark, tmp_path / "whole", collisions=([("A", 2020, 51.0, 0.0, 1), ("B", 2021, 52.0, 0.0, 1), ("C", 2020, 0.0, 0.0, 1), ("D", 2021, None, None, 1)], COLLISION),
                  vehicles=([("A", 1, 1), (None, 1, 1), ("B", 1, 9), ("C", 1, 1), ("D", 1, 3)], CHILD), casualties=([("A", 1, 1, 3), ("D", 1, 1, 2)], CASUALTY))
    prepare.run_prepare(spark, whole, str(tmp_path / "expected"))
    assert after == contents(spark, str(tmp_path / "expected"))
    releases.apply_release(spark, processed, **release)
    assert contents(spark, processed) == after


def test_a_stop_at_any_step_leaves_all_tables_as_they_were(spark, processed, tmp_path, monkeypatch):
    before = contents(spark, processed)
    with pytest.raises(ManyToOneError):
        releases.apply_release(spark, processed, **new_release(spark, tmp_path / "repeated", [("B", 2021, 52.0, 0.0, 1)]))
    release = new_release(spark, tmp_path / "new")

    def stop(*_args, **_kwargs):
        raise RuntimeError("stopped")

    for step in ("enrich_with_parent", "enrich_casualties_from", "_publish"):  # after none, one or two and all tables
        with monkeypatch.context() as patch:
            patch.setattr(releases, step, stop)
            with pytest.raises(RuntimeError, match="stopped"):
                releases.apply_release(spark, processed, **release)
        assert contents(spark, processed) == before
    releases.apply_release(spark, processed, **release)
    assert contents(spark, processed) != before


def test_rows_that_a_release_leaves_alone_are_not_moved(spark, tmp_path):
    rows = [(f"K{n * 7919 % 3001}", 2020, 51.0, 0.0, 1) for n in range(3000)]
    root = write(spark, tmp_path / "many", collisions=(rows, COLLISION), vehicles=([("A", 1, 1)], CHILD), casualties=([("A", 1, 1, 3)], CASUALTY))
    prepare.run_prepare(spark, root, str(tmp_path / "processed"))
    release, threshold = new_release(spark, tmp_path / "new"), spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables that are too large to be sent to every task
    try:
        folder = releases.apply_release(spark, str(tmp_path / "processed"), **release)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)

    def stored(where):
        table = spark.read.parquet(table_path(str(where), "collisions_clean")).where("collision_index like 'K%'")
        return [r[0] for r in table.select("collision_index", "_metadata.file_path", "_metadata.row_index").orderBy("file_path", "row_index").collect()]

    assert len(stored(folder)) == 3000 and stored(folder) == stored(tmp_path / "processed")


@pytest.mark.parametrize("bits", [2**30, 64])  # with few bits, most other keys look like wanted ones at first
def test_membership_is_exact_whatever_the_bitmap_lets_through(spark, monkeypatch, bits):
    monkeypatch.setattr(lookup, "BITMAP_BIT_LIMIT", bits)
    monkeypatch.setattr(lookup, "_BLOCK_WORDS", 512 if bits > 64 else 1)
    table = spark.range(2000).selectExpr("if(id % 50 = 0, null, concat('k', id div 2)) as key", "id as n")
    keys = spark.range(0, 3000, 3).selectExpr("concat('k', id) as key").union(spark.createDataFrame([(None,), ("k3",)], "key string"))
    parts = lookup.split_by_membership([table, table.where("n < 100").select("n", "key")], keys, "key")
    for (among, others), top in zip(parts, (2000, 100)):
        expected = {n for n in range(top) if n % 50 and n // 2 % 3 == 0}
        assert sorted(r.n for r in among.collect()) == sorted(expected)
        assert sorted(r.n for r in others.collect()) == sorted(set(range(top)) - expected)
