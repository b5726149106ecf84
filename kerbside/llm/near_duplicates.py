"""Near-duplicate documents by MinHash, odd sketches and exact confirmation."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.batches import mix, pieces, shingle_hashes
from kerbside.llm.components import connected_components
from kerbside.llm.storage import broadcast_within, in_small_batches, written

WIDTH = 5            # words in a shingle
SIMILARITY = 75      # per cent of the union that two linked documents share
SAMPLES = 128        # MinHash values of a document
BANDS, ROWS = 24, 4  # a pair at the least similarity shares a band in 99.99 % of cases
WORDS = 4            # 64-bit words of an odd sketch
# Differing sketch bits up to which a pair is confirmed on its full sets. A pair at the
# least similarity differs in 50 bits of 256 on average; 88 is over four deviations more.
MAX_BITS = 88
# Where many texts are almost similar enough, larger sketches tell them apart: at the
# least similarity they differ in 647 bits of 2,048 on average, with a deviation of 23.
FINE_SAMPLES, FINE_WORDS, FINE_MAX_BITS = 2048, 32, 738
# Texts sketched at once: their samples, not their bytes, take most memory when texts are short.
PIECE_ROWS, FINE_PIECE_ROWS = 2000, 250
SLOT = 4096          # documents of a band bucket that one task compares others with

_MULTIPLIERS = mix(np.arange(1, FINE_SAMPLES + 1, dtype=np.uint64)) | np.uint64(1)
_SIGNATURES = ("doc_id bigint, text_key bigint, n_shingles bigint, set_id binary, "
               "sketch0 bigint, sketch1 bigint, sketch2 bigint, sketch3 bigint, bands array<bigint>")


def odd_sketch(samples: np.ndarray, words: int = WORDS) -> np.ndarray:
    """Parity bitmaps, one row for each row of MinHash samples: sample i flips the bit
    that the hash of (i, value) chooses, so equal samples cancel out in an XOR."""
    numbers = np.arange(samples.shape[1], dtype=np.uint64)
    bit = mix(samples ^ mix(numbers + np.uint64(1))) % np.uint64(64 * words)
    flips = np.zeros((len(samples), 64 * words), np.uint8)
    np.bitwise_xor.at(flips, (np.arange(len(samples))[:, None], bit.astype(np.int64)), 1)
    return np.packbits(flips, axis=1, bitorder="little").view(np.int64)


def minhash_samples(hashes: np.ndarray, offsets: np.ndarray, count: int = SAMPLES) -> np.ndarray:
    """`count` minima for each text that has shingles."""
    starts = offsets[:-1][np.diff(offsets) > 0]
    return np.stack([np.minimum.reduceat(mix(hashes * m), starts) for m in _MULTIPLIERS[:count]], axis=1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", max_rows=PIECE_ROWS):
        hashes, offsets = shingle_hashes(batch.column("text"), WIDTH)
        full = np.flatnonzero(np.diff(offsets) > 0)
        count = np.zeros(batch.num_rows, np.int64)
        ids: list[bytes | None] = [None] * batch.num_rows
        bands = [None] * batch.num_rows
        sketch = np.zeros((batch.num_rows, WORDS), np.int64)
        if len(full):
            samples = minhash_samples(hashes, offsets)
            sketch[full] = odd_sketch(samples)
            keys = np.zeros((len(full), BANDS), np.uint64)
            for k in range(ROWS):
                keys = mix(keys + samples[:, k:BANDS * ROWS:ROWS])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64)).view(np.int64)
            for i, row in zip(full, keys, strict=True):
                distinct = np.unique(hashes[offsets[i]:offsets[i + 1]])
                count[i] = len(distinct)
                # Sums of independently scrambled members name a set whatever its order.
                ids[i] = np.array([mix(distinct).sum(), mix(distinct ^ _MULTIPLIERS[0]).sum()]).tobytes()
                bands[i] = row
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(count), pa.array(ids, pa.binary()),
             *(pa.array(sketch[:, k]) for k in range(WORDS)), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "set_id", *(f"sketch{k}" for k in range(WORDS)), "bands"])


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for whole in batches:
        for batch in pieces(pieces([whole], "text_a"), "text_b"):
            (ha, oa), (hb, ob) = (shingle_hashes(batch.column(c), WIDTH) for c in ("text_a", "text_b"))
            linked = np.zeros(batch.num_rows, bool)
            for i in range(batch.num_rows):
                a, b = np.unique(ha[oa[i]:oa[i + 1]]), np.unique(hb[ob[i]:ob[i + 1]])
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked[i] = 100 * shared >= SIMILARITY * (len(a) + len(b) - shared)
            yield batch.select(["a", "b"]).filter(pa.array(linked))


def _fine_sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text", max_rows=FINE_PIECE_ROWS):
        hashes, offsets = shingle_hashes(batch.column("text"), WIDTH)
        sketch = odd_sketch(minhash_samples(hashes, offsets, FINE_SAMPLES), FINE_WORDS)
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_id"), *(pa.array(sketch[:, k]) for k in range(FINE_WORDS))],
            ["set_id", *(f"sketch{k}" for k in range(FINE_WORDS))])


def _texts_of(chosen: DataFrame, texts: DataFrame, sets: DataFrame) -> DataFrame:
    """(set_id, text): one text for each of the `chosen` sets. Other texts aren't moved
    while the list of chosen sets is small enough to broadcast."""
    owners = written(sets.join(chosen.distinct(), "set_id"), "chosen-sets")
    same = (F.col("t.text_key") == F.col("o.text_key")) & F.col("t.doc_id").eqNullSafe(F.col("o.doc_id"))
    found = texts.alias("t").join(broadcast_within(owners, 100).alias("o"), same)
    return written(found.select("set_id", "text").dropDuplicates(["set_id"]), "chosen-texts")


def _confirmed(pairs: DataFrame, found: DataFrame) -> DataFrame:
    """The pairs (a, b) of sets whose full shingle sets are similar enough."""
    both = (
        pairs.join(found.select(F.col("set_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(found.select(F.col("set_id").alias("b"), F.col("text").alias("text_b")), "b")
    )
    return written(both.select("a", "b", "text_a", "text_b").mapInArrow(_similar, "a binary, b binary"), "links")


def _sketch_columns(side: str, words: int = WORDS) -> list[Column]:
    return [F.col(f"sketch{k}").alias(f"{side}{k}") for k in range(words)]


def _close(words: int = WORDS, most: int = MAX_BITS) -> Column:
    bits = [F.bit_count(F.col(f"a{k}").bitwiseXOR(F.col(f"b{k}"))) for k in range(words)]
    return sum(bits[1:], bits[0]) <= most


def _across_components(placed: DataFrame, nodes: DataFrame, found: DataFrame) -> DataFrame:
    """Close pairs (a, b) of different components in the buckets of `placed`: each set
    `apart` from its leader's component against all others of the bucket. A bucket's sets
    are dealt to slots; those apart are copied to each slot. A pair that shares several
    buckets is taken in one of them."""
    schema = "set_id binary, " + ", ".join(f"sketch{k} bigint" for k in range(FINE_WORDS))
    fine = written(found.mapInArrow(_fine_sketches, schema), "fine-sketches").join(nodes.select("set_id", "bands"), "set_id")
    placed = placed.join(fine, "set_id").withColumn("slots", F.ceil(F.col("size") / SLOT).cast("int"))
    probes = placed.where("apart").select(
        "band", F.col("set_id").alias("a"), F.col("component").alias("component_a"), F.col("bands").alias("bands_a"),
        *_sketch_columns("a", FINE_WORDS), F.explode(F.sequence(F.lit(0), F.col("slots") - 1)).alias("slot"))
    targets = placed.select(
        "band", F.col("set_id").alias("b"), F.col("component").alias("component_b"), F.col("bands").alias("bands_b"),
        "apart", *_sketch_columns("b", FINE_WORDS), F.pmod(F.xxhash64("set_id"), F.col("slots")).cast("int").alias("slot"))
    return (
        probes.join(targets, ["band", "slot"])
        .where((F.col("component_a") != F.col("component_b")) & (~F.col("apart") | (F.col("a") < F.col("b")))
               & _close(FINE_WORDS, FINE_MAX_BITS)
               & (F.col("band") == F.array_min(F.array_intersect("bands_a", "bands_b"))))
        .select("a", "b")
    )


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicate documents: one row for each row of `docs` (doc_id, text).

    Documents are linked if their sets of five-word shingles share at least 75 % of
    their union. Returned are doc_id, n_shingles, component_id (the smallest doc_id that
    links reach), kept (doc_id = component_id), text_key (a hash of the text) and group_key (the
    same for all rows of a group, null without shingles).

    Equal sets become one node first. MinHash bands then bring candidates together:
    every node of a bucket meets the bucket's leader, the node with the most company over
    all its bands, and, where that leaves several components in a bucket, the nodes
    outside the leader's component meet all others. Odd sketches discard pairs clearly below the threshold; the rest is
    confirmed on the full sets. Large buckets are compared in slots, by several tasks.

    Null or blank texts have no shingles and link with nothing. Rows that repeat a
    doc_id are judged by their own text. A null doc_id is never a component_id unless
    the component has no other. An empty table gives an empty result.
    """
    texts = in_small_batches(docs).select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    signed = written(texts.mapInArrow(_signatures, _SIGNATURES), "signatures")
    filled = signed.where("n_shingles > 0")
    owner = filled.groupBy("set_id").agg(
        F.min(F.struct("doc_id", "text_key")).alias("o"), F.min("doc_id").alias("smallest"))
    sets = written(owner.select("set_id", "o.doc_id", "o.text_key", "smallest"), "sets")
    chosen = filled.join(sets, (filled.set_id == sets.set_id) & filled.doc_id.eqNullSafe(sets.doc_id)
                         & (filled.text_key == sets.text_key), "left_semi").dropDuplicates(["set_id"])
    nodes = written(chosen.select("set_id", *(f"sketch{k}" for k in range(WORDS)), "bands"), "nodes")

    entries = nodes.select("set_id", F.explode("bands").alias("band"))
    sizes = entries.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = written(entries.join(sizes, "band"), "shared-bands")
    # The text that others were copied from shares the most bands: it leads its buckets.
    weights = shared.groupBy("set_id").agg(F.sum("size").alias("weight"))
    leaders = shared.join(weights, "set_id").groupBy("band").agg(F.max(F.struct("weight", "set_id")).alias("leader"))
    members = written(shared.join(leaders.select("band", F.col("leader.set_id").alias("first")), "band"), "members")
    sketches = nodes.drop("bands")
    pairs = (
        members.where("set_id <> first").select(F.least("first", "set_id").alias("a"), F.greatest("first", "set_id").alias("b")).distinct()
        .join(sketches.select(F.col("set_id").alias("a"), *_sketch_columns("a")), "a")
        .join(sketches.select(F.col("set_id").alias("b"), *_sketch_columns("b")), "b")
        .where(_close()).select("a", "b")
    )
    pairs = written(pairs, "pairs")
    paired = pairs.select(F.col("a").alias("set_id")).unionAll(pairs.select("b"))
    links = _confirmed(pairs, _texts_of(paired, texts, sets))

    component = connected_components(links)
    placed = (
        members.where("size > 2").join(component.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component_id", "set_id"))
    )
    head = component.select(F.col("node").alias("first"), F.col("component_id").alias("head"))
    placed = (
        placed.join(head, "first", "left").withColumn("head", F.coalesce("head", "first"))
        .where("set_id <> first").withColumn("apart", F.col("component") != F.col("head"))
    )
    split = placed.where("apart").select("band").distinct()
    placed = written(placed.join(split, "band").select("band", "set_id", "component", "apart", "size"), "split-buckets")
    if not placed.isEmpty():
        found = _texts_of(placed.select("set_id"), texts, sets)
        more = written(_across_components(placed, nodes, found), "more-pairs")
        component = connected_components(links.unionAll(_confirmed(more, found)))

    grouped = (
        signed.select("doc_id", "text_key", "n_shingles", "set_id")
        .join(component.withColumnRenamed("node", "set_id"), "set_id", "left")
        .withColumn("component", F.coalesce("component_id", "set_id")).drop("component_id")
    )
    smallest = (
        sets.join(component.withColumnRenamed("node", "set_id"), "set_id", "left")
        .groupBy(F.coalesce("component_id", "set_id").alias("component")).agg(F.min("smallest").alias("smallest"))
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return (
        grouped.join(smallest, "component", "left").withColumn("component_id", component_id)
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"),
                "text_key", F.col("component").alias("group_key"))
    )


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet")).drop("text_key", "group_key")
