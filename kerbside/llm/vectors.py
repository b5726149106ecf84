"""Near-duplicate embeddings by Euclidean p-stable hashing and exact cosines."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.batches import mix
from kerbside.llm.components import connected_components
from kerbside.llm.storage import written

COSINE = 0.95
# Vectors at the least cosine are 0.316 apart: one of the tables then joins them in 99.5 % of
# cases, while vectors at right angles share a bucket of a table in 0.02 %.
TABLES, PROJECTIONS, CELL = 24, 12, 2.0
SLOT = 1024  # vectors of a bucket that one comparison takes from each side


def _buckets(unit: np.ndarray) -> np.ndarray:
    """One bucket key for each vector and table: its cells on PROJECTIONS random lines."""
    rng = np.random.default_rng(unit.shape[1])
    lines = rng.standard_normal((unit.shape[1], TABLES * PROJECTIONS))
    cells = np.floor(unit @ lines / CELL + rng.random(TABLES * PROJECTIONS)).astype(np.int64).view(np.uint64)
    keys = np.tile(mix(np.arange(TABLES, dtype=np.uint64) + np.uint64(TABLES * unit.shape[1])), (len(unit), 1))
    for k in range(PROJECTIONS):
        keys = mix(keys + cells[:, k::PROJECTIONS])
    return keys.view(np.int64)


def _hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 2048):
            part = batch.slice(start, 2048)
            unit, keys, nodes = ([None] * part.num_rows for _ in range(3))
            by_size: dict[int, list[int]] = {}
            values = [np.array(v, np.float64) if v else np.zeros(0) for v in part.column("embedding").to_pylist()]
            for i, v in enumerate(values):
                if len(v) and np.isfinite(v).all() and v.any():
                    by_size.setdefault(len(v), []).append(i)
            for at in by_size.values():
                x = np.stack([values[i] for i in at])
                x /= np.abs(x).max(axis=1, keepdims=True)  # keeps squares of extreme numbers finite
                x = x / np.linalg.norm(x, axis=1, keepdims=True) + 0.0
                bits = x.view(np.uint64)
                place = mix(np.arange(1, x.shape[1] + 1, dtype=np.uint64))
                names = np.stack([mix(bits ^ place).sum(axis=1), mix(bits + place).sum(axis=1)], axis=1)
                for i, row, key, name in zip(at, x, _buckets(x), names, strict=True):
                    unit[i], keys[i], nodes[i] = row, key, name.tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("vec_id"), pa.array(nodes, pa.binary()), pa.array(unit, pa.list_(pa.float64())), pa.array(keys, pa.list_(pa.int64()))],
                ["vec_id", "node", "unit", "keys"])


def _compare(group: pa.Table) -> pa.RecordBatch:
    """Links in one part of a bucket: for each vector the rows it is linked with here first,
    and the smallest node that these links reach."""
    left = group.column("side").to_numpy() == 0
    unit = np.stack(group.column("unit").to_numpy(zero_copy_only=False))
    keys = np.stack(group.column("keys").to_numpy(zero_copy_only=False))
    copies = group.column("copies").to_numpy()
    close = unit @ unit.T >= COSINE
    np.fill_diagonal(close, False)
    if not left.all():  # pairs within one side are another part's
        close &= left[:, None] != left[None, :]
    label = np.arange(len(unit))
    while True:
        least = np.minimum(label, np.where(close, label[None, :], len(unit)).min(axis=1))
        least = least[least]
        if (least == label).all():
            break
        label = least
    for earlier in range(group.column("table")[0].as_py()):
        close &= keys[:, earlier][:, None] != keys[:, earlier][None, :]
    nodes = group.column("node").combine_chunks()
    return pa.RecordBatch.from_arrays(
        [nodes, pa.array((close * copies[None, :]).sum(axis=1)), nodes.take(pa.array(label))], ["node", "links", "root"])


def _links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """`_compare` for each run of equal (bucket, part, other) in sorted rows."""
    rest = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        keys = np.stack([table.column(c).to_numpy() for c in ("bucket", "part", "other")], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist()]
        for a, b in zip(edges[:-1], edges[1:], strict=True):
            if b - a > 1:
                yield _compare(table.slice(a, b - a).combine_chunks())
        rest = table.slice(edges[-1])
    if rest is not None and len(rest) > 1:
        yield _compare(rest.combine_chunks())


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Groups of vectors with a cosine of at least 0.95: one row for each row of `vectors`
    (vec_id, embedding).

    Returned are vec_id, n_links (other rows linked directly), component_id (the smallest
    vec_id that links reach) and kept (vec_id = component_id).

    Equal directions become one node. Vectors of a shared bucket are compared exactly; large
    buckets are cut into parts, and every pair of parts is compared by a task of its own.
    Each pair counts in the first table that joins it.

    Vectors that are null, empty, zero or not finite link with nothing, nor do vectors of
    different lengths. An empty table gives an empty result.
    """
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    hashed = written(rows.mapInArrow(_hashed, "vec_id bigint, node binary, unit array<double>, keys array<bigint>"), "vectors")
    copies = written(hashed.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.min("vec_id").alias("smallest")), "vector-nodes")
    nodes = hashed.where("node is not null").dropDuplicates(["node"]).select("node", "unit", "keys")

    entries = written(nodes.select("node", F.posexplode("keys").alias("table", "bucket")), "vector-buckets")
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    members = (
        entries.join(sizes, "bucket").withColumn("parts", F.ceil(F.col("size") / SLOT).cast("int"))
        .withColumn("mine", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("node", "table", "bucket", F.least("mine", "with").alias("part"), F.greatest("mine", "with").alias("other"),
                (F.col("mine") > F.col("with")).cast("int").alias("side"))
    )
    dealt = (
        members.join(nodes, "node").join(copies.select("node", "copies"), "node")
        .repartition("bucket", "part", "other").sortWithinPartitions("bucket", "part", "other")
    )
    found = written(dealt.mapInArrow(_links, "node binary, links bigint, root binary"), "vector-links")
    links = found.groupBy("node").agg(F.sum("links").alias("links"))
    component = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))

    placed = (
        copies.join(links, "node", "left").join(component, "node", "left")
        .withColumn("component", F.coalesce("component_id", "node")).drop("component_id")
    )
    least = placed.groupBy("component").agg(F.min("smallest").alias("component_id"))
    placed = placed.join(least, "component").select("node", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    component_id = F.when(F.col("node").isNull(), F.col("vec_id")).otherwise(F.col("component_id"))
    return (
        hashed.select("vec_id", "node").join(placed, "node", "left").withColumn("component_id", component_id)
        .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"), "component_id",
                F.col("vec_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def embedding_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_duplicate_vectors(spark.read.parquet(f"{root}/embeddings.parquet"))
