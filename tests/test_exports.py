"""The two jobs give the same results from CSV exports as from Parquet tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kerbside.plans.inspect import findings, inspect_csv_release, inspection_results
from kerbside.plans.prepare import OUTPUT_TABLES, prepare_all, prepare_csv_release
from kerbside.sources import tables
from kerbside.sources.csv import NULL_TOKENS, read_csv, stage_release, write_csv
from kerbside.sources.tables import drop_order, read_table, with_row_number
from kerbside.spec import TABLES


@pytest.fixture(scope="module")
def exports(spark, data_dir, tmp_path_factory):
    """(folder of CSV files, folder of Parquet tables) with the same rows. The
    second file of each table lists its columns in reverse."""
    folder, tables = (str(tmp_path_factory.mktemp(n)) for n in ("exports", "tables"))
    for name in TABLES:
        df = with_row_number(read_table(spark, f"{data_dir}/sf0.001", name, ordered=True), "n")
        texts = [c for c, kind in df.dtypes if kind == "string"]
        df = drop_order(df).withColumns({c: F.when(~F.col(c).isin(*NULL_TOKENS), F.col(c)) for c in texts}).checkpoint()
        half = df.count() // 2
        columns = [c for c in df.columns if c != "n"]
        for i, (part, order) in enumerate(((df.where(F.col("n") <= half), columns),
                                           (df.where(F.col("n") > half), columns[::-1]))):
            write_csv(part.coalesce(1).sortWithinPartitions("n").select(order), f"{folder}/{name}-{i}")
        df.coalesce(1).sortWithinPartitions("n").select(columns).write.parquet(f"{tables}/{name}.parquet")
    return folder, tables


def same_rows(a, b):
    assert a.dtypes == b.dtypes
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_prepare_job_from_exports(spark, exports, tmp_path):
    folder, tables = exports
    prepare_csv_release(spark, folder, str(tmp_path / "a"))
    prepare_all(spark, tables, str(tmp_path / "b"))
    for name in OUTPUT_TABLES:
        a, b = (spark.read.parquet(str(tmp_path / side / f"{name}.parquet")) for side in "ab")
        assert a.count() > 0
        same_rows(a, b)


def test_inspection_from_exports(spark, exports, tmp_path):
    folder, tables = exports
    found = inspect_csv_release(spark, folder, str(tmp_path / "out")).checkpoint()
    same_rows(found, inspection_results(findings(spark, tables)))
    assert found.select("section").distinct().count() == 9
    assert found.groupBy("section", "table_name", "item", "position", "metric").count().where("count > 1").isEmpty()


def test_files_are_found_in_any_case_and_split_unless_a_field_has_a_line_break(spark, tmp_path):
    (tmp_path / "in").mkdir()
    lines = "".join(f'K{i},{i}\n' for i in range(4000))
    for name in ("Collisions", "VEHICLES", "casualties"):
        (tmp_path / "in" / f"{name}.csv").write_text("collision_index,vehicle_reference\n" + lines)
    staged = stage_release(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert [read_table(spark, staged, name).count() for name in TABLES] == [4000] * 3

    (tmp_path / "b.csv").write_text('a,b\n"one\ntwo, ""three""",1\n')
    (tmp_path / "c.csv").write_text("a,b\n" + lines)
    spark.conf.set("spark.sql.files.maxPartitionBytes", 10_000)
    try:
        df = read_csv(spark, str(tmp_path / "*.csv"))
        assert df.rdd.getNumPartitions() > 4 and df.count() == 4001
        assert df.where("b = 1 and a not like 'K%'").first().a == 'one\ntwo, "three"'
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_a_missing_table_stops_the_job_before_it_writes(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "collisions.csv").write_text("collision_index\nA\n")
    with pytest.raises(FileNotFoundError, match="vehicles"):
        prepare_csv_release(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    assert not (tmp_path / "out").exists()


def test_first_rows_leave_later_files_unread(spark, tmp_path):
    (tmp_path / "a.csv").write_text("a,b\n1,x\n2,y\n")
    # Made up for the test: this row is too short, so reading it would fail.
    (tmp_path / "b.csv").write_text("a,b\n3\n")
    rows = read_csv(spark, str(tmp_path / "*.csv"), nrows=2).collect()
    assert sorted(r.a for r in rows) == [1, 2]
    with pytest.raises(Exception):
        read_csv(spark, str(tmp_path / "*.csv"), nrows=3).collect()


def test_first_rows_of_a_staged_table_are_found_without_sorting_it(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "FIRST_BLOCK", 2)
    (tmp_path / "in").mkdir()
    for name in TABLES:
        for part in "ab":
            (tmp_path / "in" / f"{name}-{part}.csv").write_text("collision_index\n" + "".join(f"{part}{i}\n" for i in range(3)))
    staged = stage_release(spark, str(tmp_path / "in"), str(tmp_path / "out"))
    df = read_table(spark, staged, "vehicles", ordered=True)
    assert [sorted(r.collision_index for r in head.collect()) for head in tables.beginnings(df)] == [
        ["a0", "a1"], ["a0", "a1", "a2"], ["a0", "a1", "a2", "b0", "b1", "b2"]]
