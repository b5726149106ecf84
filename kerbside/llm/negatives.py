"""Hard negatives for embeddings by exact integer products, several to a multiplication."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbside.llm.storage import written

SCALE = 256           # a component x counts as floor(SCALE * x)
LIMIT = 16_384        # larger components could take scores beyond 64 bits
POSITIVES, NEGATIVES = 5, 3
LEAST, MOST = 50, 95  # per cent of the positive's score that a negative's has
PART = 4096           # anchors, and candidates, that one task compares
SLICE = 256           # anchors whose scores are held at once
EXACT = 53            # bits of an integer that a float64 holds exactly

_FOUND = "anchor string, anchor_id bigint, place int, id bigint, score bigint"


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Inner products of all integer rows of `anchors` with all of `candidates`, exactly.

    Components are raised by a bias to be at least 0. The raised components of several
    candidates are laid side by side in one wide integer, in fields that hold a whole sum of
    products, so one multiplication serves them all; what the bias added is taken off
    after unpacking. The wide integers are float64 values below 2**53, whose products and sums
    are exact; where not even one field fits, they are Python integers.
    """
    least = min(anchors.min(initial=0), candidates.min(initial=0))
    a, c = anchors - least, candidates - least
    width = max(1, (int(a.max(initial=0)) * int(c.max(initial=0)) * a.shape[1]).bit_length())
    kind, fields = (np.float64, EXACT // width) if width <= EXACT else (object, 16)
    rows = -(-len(c) // fields)
    padded = np.zeros((fields * rows, c.shape[1]), np.int64)
    padded[:len(c)] = c
    wide = np.zeros((rows, c.shape[1]), np.int64 if kind is np.float64 else object)
    for k in range(fields):
        wide += padded[k * rows:(k + 1) * rows].astype(wide.dtype) << (width * k)
    sums = a.astype(kind) @ wide.T.astype(kind)
    sums = sums.astype(np.int64) if kind is np.float64 else sums
    scores = np.concatenate([(sums >> (width * k)) & ((1 << width) - 1) for k in range(fields)], axis=1)[:, :len(c)]
    bias = least * (a.sum(axis=1)[:, None] + c.sum(axis=1)[None, :]) + a.shape[1] * least * least
    return (scores + bias).astype(np.int64)


def _first(scores: np.ndarray, allowed: np.ndarray, count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(row, column) of the `count` highest allowed scores of each row, the first column winning ties."""
    lowest = np.iinfo(np.int64).min
    left = np.where(allowed, scores, lowest)
    rows = np.arange(len(left))
    for _ in range(min(count, left.shape[1])):
        best = left.argmax(axis=1)
        found = left[rows, best] > lowest
        if not found.any():
            return
        yield rows[found], best[found]
        left[rows, best] = lowest


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), len(values) // len(column))


def _compare(negatives: bool) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(anchors: pa.Table, candidates: pa.Table) -> pa.Table:
        """The best positives of each anchor among the candidates, or the best negatives for each of
        its positives."""
        found: list[list[np.ndarray]] = [[np.zeros(0, np.int64)] for _ in range(4)]
        if anchors.num_rows and candidates.num_rows:
            candidates = candidates.sort_by("vec_id")  # the first of equal scores has the smallest vec_id
            ids, labels = (candidates.column(c).to_numpy() for c in ("vec_id", "label"))
            values, own, classes = _matrix(candidates.column("units")), anchors.column("vec_id").to_numpy(), anchors.column("label").to_numpy()
            units = _matrix(anchors.column("units"))
            wanted = anchors.column("positives").to_pylist() if negatives else []
            for at in range(0, len(units), SLICE):
                scores = packed_products(units[at:at + SLICE], values)
                same = classes[at:at + SLICE, None] == labels[None, :]
                if negatives:
                    picked = []
                    for place in range(POSITIVES):
                        # 50 p <= 100 n <= 95 p in whole numbers that can't overflow.
                        bounds = [(-(-LEAST * p[place] // 100), MOST * p[place] // 100) if place < len(p) else (1, 0) for p in wanted[at:at + SLICE]]
                        low, high = np.array(bounds, np.int64).T[:, :, None]
                        picked += [(place, *hit) for hit in _first(scores, ~same & (scores >= low) & (scores <= high), NEGATIVES)]
                else:
                    others = own[at:at + SLICE, None] != ids[None, :]
                    picked = [(0, *hit) for hit in _first(scores, same & others, POSITIVES)]
                for place, row, column in picked:
                    for values_of, more in zip(found, (row + at, np.full(len(row), place), ids[column], scores[row, column]), strict=True):
                        values_of.append(more)
        row, place, ids, scores = (np.concatenate(f) for f in found)
        names = anchors.select(["anchor", "vec_id"]).take(pa.array(row))
        return pa.table({"anchor": names.column(0), "anchor_id": names.column(1), "place": pa.array(place.astype(np.int32)), "id": ids, "score": scores})
    return compare


def _dealt(rows: DataFrame, sizes: dict[int, tuple[int, int]], mine: int) -> DataFrame:
    """`rows` in parts of about PART rows, copied for every part of the other side."""
    def parts(side: int) -> Column:
        count = F.lit(1)
        for length, counts in sizes.items():
            count = F.when(F.col("length") == length, -(-counts[side] // PART) or 1).otherwise(count)
        return count
    part = F.pmod(F.xxhash64("anchor"), parts(mine)).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts(1 - mine) - 1))
    return rows.withColumn("part0" if mine == 0 else "part1", part).withColumn("part1" if mine == 0 else "part0", other)


def _search(anchors: DataFrame, rows: DataFrame, sizes: dict[int, tuple[int, int]], negatives: bool) -> DataFrame:
    keys = ["length", "part0", "part1"]
    left, right = _dealt(anchors, sizes, 0), _dealt(rows, sizes, 1)
    left = left.toDF(*left.columns)  # both sides may come from one table: columns get names of their own
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_compare(negatives), _FOUND)


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """Hard negatives among `vectors` (vec_id, embedding, label) for the rows where `is_anchor` holds.

    Components count as floor(256 x); a score is the inner product with the anchor. An anchor's
    positives are its first 5 other rows of the same label. For each of them the first 3 rows of
    other labels with 50 to 95 % of the positive's score are returned: anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score. Higher scores come first, ties by
    smaller vec_id.

    Every anchor meets every row, in parts of 4,096 by 4,096 rows, a task's work each.

    Rows take no part if vec_id, label or vector is null, or if a component is null, not finite or
    over 16,384 in size. Vectors of different lengths aren't compared. Rows with the anchor's own
    vec_id are never its positives; rows that repeat another vec_id count each, an anchor that is
    repeated whole counts once. An empty table gives an empty result.
    """
    usable = F.forall("embedding", lambda x: F.coalesce(F.abs(x) <= LIMIT, F.lit(False)))
    rows = (
        vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"),
                       F.col("label").cast("bigint").alias("label"), is_anchor.alias("is_anchor"))
        .where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & usable)
        .withColumn("units", F.transform("embedding", lambda x: F.floor(x * SCALE)))
    )
    rows = written(rows.select("vec_id", "label", "units", "is_anchor", F.size("units").alias("length"),
                               F.sha1(F.to_json(F.struct("vec_id", "label", "units"))).alias("anchor")), "mined-vectors")
    counts = rows.groupBy("length").agg(F.count_if("is_anchor").alias("anchors"), F.count("*").alias("rows"))
    sizes = {r.length: (r.anchors, r.rows) for r in counts.collect()}
    anchors = rows.where("is_anchor").dropDuplicates(["anchor"]).drop("is_anchor")
    rows = rows.drop("is_anchor")

    positives = written(_ranked(_search(anchors, rows, sizes, False), ["anchor"], POSITIVES), "mined-positives")
    wanted = positives.groupBy("anchor").agg(F.transform(F.array_sort(F.collect_list(F.struct("rank", "score"))), lambda p: p["score"]).alias("positives"))
    found = _ranked(_search(anchors.join(wanted, "anchor"), rows, sizes, True), ["anchor", "place"], NEGATIVES)
    of = positives.select("anchor", (F.col("rank") - 1).alias("place"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(of, ["anchor", "place"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
