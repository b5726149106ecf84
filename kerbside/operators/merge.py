"""Merge a new release into a processed Parquet table: matching keys are
replaced, new keys inserted, all other rows kept."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from kerbside.operators.enrich import assert_many_to_one


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _rename(spark: SparkSession, source: str, to: str) -> None:
    fs, p = _fs(spark, source)
    if not fs.rename(p, _fs(spark, to)[1]):
        raise OSError(f"cannot rename {source} to {to}")


def _finish_swap(spark: SparkSession, target_path: str) -> None:
    """Put the last complete merge in place if a stopped run left no target."""
    fs, target = _fs(spark, target_path)
    if fs.exists(target):
        return
    found = fs.globStatus(_fs(spark, f"{target_path}._merge-*/_SUCCESS")[1]) or []
    ready = max(found, key=lambda f: f.getModificationTime(), default=None)
    if ready is None:
        raise FileNotFoundError(target_path)
    _rename(spark, ready.getPath().getParent().toString(), target_path)


def merged_release(target: DataFrame, release: DataFrame, key: str) -> DataFrame:
    """Target rows whose key the release does not carry, plus every release
    row.  An anti-join and a union: both sides stream, nothing is collected."""
    kept = target.join(release.select(key).distinct(), target[key].eqNullSafe(release[key]), "left_anti")
    return kept.unionByName(release.select(*target.columns))


def merge_release(spark: SparkSession, target_path: str, release: DataFrame, key: str) -> int:
    """Upsert ``release`` into the Parquet table at ``target_path`` in place.

    A release that repeats a key fails before anything is touched.  The
    merged table is written once, beside the target, and takes its place by
    renaming; the version before it stays as ``<target>._previous-<id>`` until
    its owner removes it.  A run that stops before the exchange leaves the
    target as it was; one that stops within it is finished by the next call,
    which then merges its own release.  Merging a release again changes
    nothing.  Returns the merged row count.
    """
    assert_many_to_one(release.select(key), [key], "release")
    target_path, run = target_path.rstrip("/"), uuid.uuid4().hex[:12]
    _finish_swap(spark, target_path)
    staging = f"{target_path}._merge-{run}"
    merged_release(spark.read.parquet(target_path), release, key).write.parquet(staging)
    _rename(spark, target_path, f"{target_path}._previous-{run}")
    _rename(spark, staging, target_path)
    spark.catalog.refreshByPath(target_path)
    return spark.read.parquet(target_path).count()
