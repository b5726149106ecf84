"""Merkle manifests of document sets: one root digest, and a proof for every row."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from hashlib import sha256

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.storage import broadcast_within, written

ARITY = 3   # consecutive nodes that share a parent
DEPTH = 7   # levels that one task folds or descends at once: 2,187 nodes at most
SPAN = ARITY**DEPTH
LEAF_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")

_RECORDS = "tree string, levels int, block bigint, digest string, children array<string>, top boolean"
_PATH = "array<struct<before: string, after: string>>"


@dataclass(frozen=True)
class Manifest:
    """`leaves` has a row for each document: all columns given as `row`, its `leaf` digest, its `tree`
    (source), the number of `levels` of that tree and its `position` there. `bands` and `top_bands` hold the records from a
    digest to its children, DEPTH levels a table, of the sources' trees and of the tree over
    their roots. `sources` has each tree's root digest and position in the tree above. `root` is
    the digest of everything, None without documents."""

    root: str | None
    leaves: DataFrame
    bands: list[DataFrame]
    sources: DataFrame
    top_bands: list[DataFrame]


def leaf_digest(columns: dict[str, Column] | None = None) -> Column:
    """SHA-256 of a document's columns, each as its length in bytes, a colon and its value, or `-`
    for null. `columns` replaces the stored columns of those names."""
    values = [(columns or {}).get(c, F.col(c)).cast("string") for c in LEAF_COLUMNS]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*parts), 256)


def _placed(rows: DataFrame, order: list[str], name: str) -> DataFrame:
    """`rows` with their `position` in the order of `order` within their `tree`, and the tree's
    number of `levels`. Rows are dealt to sorted ranges, so a tree may span many tasks."""
    spread = (
        rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
        .withColumn("n", F.monotonically_increasing_id()).withColumn("part", F.shiftright("n", 33))
    )
    spread = written(spread, name)
    runs = spread.groupBy("tree", "part").agg(F.min("n").alias("first"), F.count("*").alias("rows"))
    tree = Window.partitionBy("tree")
    before = F.sum("rows").over(tree.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    total = F.sum("rows").over(tree)
    levels = sum(((total > ARITY**k).cast("int") for k in range(1, 40)), (total > 1).cast("int"))
    runs = runs.select("tree", "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"), levels.alias("levels"))
    placed = spread.join(broadcast_within(runs, 100), ["tree", "part"])
    return placed.withColumn("position", F.col("n") + F.col("shift")).drop("n", "part", "shift")


def _fold(band: int) -> Callable[[pa.Table], pa.Table]:
    def fold(nodes: pa.Table) -> pa.Table:
        """Records of all parents above the nodes of one block, DEPTH levels or up to the root."""
        nodes = nodes.sort_by("position")
        digests = nodes.column("digest").to_pylist()
        levels = nodes.column("levels")[0].as_py()
        steps = min(DEPTH, levels - band * DEPTH)
        records = [] if steps else [(digests[0], [])]
        for _ in range(steps):
            runs = [digests[i:i + ARITY] for i in range(0, len(digests), ARITY)]
            digests = [sha256("".join(run).encode()).hexdigest() for run in runs]
            records += zip(digests, runs, strict=True)
        n = len(records)
        return pa.table({
            "tree": pa.repeat(nodes.column("tree")[0], n), "levels": pa.array([levels] * n, pa.int32()),
            "block": pa.array([nodes.column("block")[0].as_py()] * n, pa.int64()), "digest": [d for d, _ in records],
            "children": pa.array([c for _, c in records], pa.list_(pa.string())), "top": [False] * (n - 1) + [True]})
    return fold


def _grown(nodes: DataFrame, name: str) -> list[DataFrame]:
    """The records above `nodes` (tree, levels, position, digest), DEPTH levels a table."""
    deepest = nodes.agg(F.max("levels")).first()[0] or 0
    bands = []
    for band in range(max(1, -(-deepest // DEPTH))):
        blocks = nodes.select("tree", "levels", "position", "digest", F.expr(f"position div {SPAN}").alias("block"))
        records = written(blocks.groupBy("tree", "block").applyInArrow(_fold(band), _RECORDS), f"{name}-{band}")
        bands.append(records)
        nodes = records.where(F.col("top") & (F.col("levels") > (band + 1) * DEPTH)).withColumn("position", F.col("block"))
    return bands


def _enters(band: int) -> Column:
    """Whether a tree's root lies in this band."""
    return (F.greatest("levels", F.lit(1)) > band * DEPTH) & (F.col("levels") <= (band + 1) * DEPTH)


def _roots(bands: list[DataFrame]) -> DataFrame:
    """(tree, levels, digest) of every tree's root."""
    roots = [records.where(F.col("top") & _enters(band)) for band, records in enumerate(bands)]
    every = roots[0]
    for more in roots[1:]:
        every = every.unionAll(more)
    return every.select("tree", "levels", "digest")


def build_manifest(leaves: DataFrame) -> Manifest:
    """The Merkle trees over `leaves` (source, doc_id, leaf and any other columns).

    A source's leaves ascend by doc_id; every three consecutive nodes become the SHA-256 of their
    digests until one is left. The sources' roots, null first and then bytewise by
    name, are joined in the same way.

    Rows that repeat a doc_id in a source follow each other by digest. A null doc_id comes first. An
    empty table has no roots.
    """
    tree = F.coalesce(F.concat(F.lit("="), F.col("source").cast("string")), F.lit(""))
    # Rows are sampled to find the ranges: their digests are taken from files, not computed twice.
    named = written(leaves.select(tree.alias("tree"), "doc_id", "leaf", F.spark_partition_id().alias("task"),
                                  F.struct("*").alias("row")), "manifest-rows")
    placed = _placed(named, ["doc_id", "leaf", "task"], "manifest-leaves").drop("doc_id", "task")
    bands = _grown(placed.withColumnRenamed("leaf", "digest"), "manifest-records")
    roots = _roots(bands).select(F.lit("").alias("tree"), F.col("tree").alias("name"), F.col("levels").alias("depth"), "digest")
    sources = _placed(roots, ["name"], "manifest-sources")
    top_bands = _grown(sources, "manifest-top")
    root = _roots(top_bands).first()
    return Manifest(root and root.digest, placed, bands, sources, top_bands)


def _descend(band: int, carried: list[str]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def descend(records: pa.Table, requests: pa.Table) -> pa.Table:
        """Follow each request from the block's root by the digits of its position. The row that has a
        path brings the block's root and what was collected above it."""
        wanted = requests.filter(pc.is_null(requests.column("path")))
        start = requests.filter(pc.is_valid(requests.column("path")))
        children = dict(zip(records.column("digest").to_pylist(), records.column("children").to_pylist(), strict=True))
        steps = min(DEPTH, records.column("levels")[0].as_py() - band * DEPTH) if wanted.num_rows else 0
        top, above = (start.column(c).to_pylist() for c in ("digest", "path"))
        ends, paths = [], []
        for position in wanted.column("position").to_pylist():
            node, path = top[0], above[0].copy()
            for k in reversed(range(steps)):
                digit, run = position // ARITY**k % ARITY, children[node]
                path.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1:])})
                node = run[digit]
            ends.append(node)
            paths.append(path)
        kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
        return wanted.select(carried).append_column("digest", pa.array(ends, pa.string())).append_column("path", pa.array(paths, kind))
    return descend


def _paths(bands: list[DataFrame], starts: DataFrame, requests: DataFrame, name: str) -> DataFrame:
    """`requests` (tree, levels, position and any others) with the node's `digest` and `path`, the
    siblings met from the root down. `starts` (tree, levels, digest, path) has the
    trees' roots. Requests that share a way share its upper parts."""
    at = None
    for band in reversed(range(len(bands))):
        roots = starts.where(_enters(band)).select("tree", F.lit(0).cast("bigint").alias("block"), "digest", "path")
        at = roots if at is None else roots.unionAll(at)
        asked = requests
        if band:
            asked = (requests.where(F.col("levels") > band * DEPTH)
                     .select("tree", F.expr(f"position div {SPAN**band}").alias("position")).distinct())
        both = asked.withColumn("block", F.expr(f"position div {SPAN}")).unionByName(at, allowMissingColumns=True)
        kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in asked.schema)
        at = bands[band].groupBy("tree", "block").cogroup(both.groupBy("tree", "block")).applyInArrow(
            _descend(band, asked.columns), f"{kinds}, digest string, path {_PATH}")
        if band:
            at = written(at, f"{name}-{band}").select("tree", F.col("position").alias("block"), "digest", "path")
    return at


def inclusion_proofs(manifest: Manifest, requests: DataFrame) -> DataFrame:
    """The proofs of `requests`, which are some or all rows of the manifest's leaves.

    Returned are `row`, `leaf`, `subroot` (the source's root), `root` and `path`: for each level from
    the leaf up, the digests of the siblings `before` and `after` the node, as joined hex text. No
    requests give an empty table.
    """
    tops = _roots(manifest.top_bands)
    tops = tops.withColumn("path", F.array().cast(_PATH))
    sources = written(_paths(manifest.top_bands, tops, manifest.sources.drop("digest"), "manifest-source-paths"), "manifest-subroots")
    starts = sources.select(F.col("name").alias("tree"), F.col("depth").alias("levels"), "digest", "path")
    found = _paths(manifest.bands, starts, requests.select("tree", "levels", "position", "row"), "manifest-paths")
    known = starts.select("tree", F.col("digest").alias("subroot"))
    return found.join(broadcast_within(known, 150), "tree").select(
        "row", F.col("digest").alias("leaf"), "subroot", F.lit(manifest.root).alias("root"), F.reverse("path").alias("path"))


def folded(leaf: Column | str, path: Column | str) -> Column:
    """The root that a leaf's digest and its siblings lead to."""
    return F.aggregate(path, F.col(leaf) if isinstance(leaf, str) else leaf, lambda node, level: F.sha2(F.concat(level["before"], node, level["after"]), 256))


def proof_digest(path: Column | str) -> Column:
    """SHA-256 of a proof's sibling digests, from the leaf up, left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)
