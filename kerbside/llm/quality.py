"""Quality selection by importance resampling of hashed n-grams."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.batches import mix, pieces, word_hashes
from kerbside.llm.storage import broadcast_within, written

BUCKETS = 1 << 16       # hash buckets of words and word pairs
TARGET_ROWS = 200_000   # most labelled documents that the target model is fitted on
BINS = 4096


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(text number, bucket) of every word and word pair."""
    words, bounds = word_hashes(texts, lower=False)
    document = np.repeat(np.arange(len(texts)), np.diff(bounds))
    pairs = mix(words[:-1] + mix(words[1:]))[document[:-1] == document[1:]]
    found = np.concatenate([words, pairs])
    return np.concatenate([document, document[:-1][document[:-1] == document[1:]]]), (found % np.uint64(BUCKETS)).astype(np.int64)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in pieces(batches, "text"):
        document, bucket = _features(batch.column("text"))
        raw += np.bincount(bucket, minlength=BUCKETS)
        good = batch.column("target").to_numpy(zero_copy_only=False).astype(bool)
        target += np.bincount(bucket[good[document]], minlength=BUCKETS)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(raw), pa.array(target)], ["bucket", "raw", "target"])


def fit_log_ratio(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log of target over raw probability for each bucket: raw counts cover all `docs`
    (doc_id, text), target counts those of `good` (doc_id)."""
    good = good.select("doc_id").where("doc_id is not null").distinct().withColumn("target", F.lit(True))
    marked = docs.select("doc_id", "text").join(broadcast_within(good, 16), "doc_id", "left")
    marked = marked.select("text", F.coalesce("target", F.lit(False)).alias("target"))
    counts = marked.mapInArrow(_feature_counts, "bucket bigint, raw bigint, target bigint")
    raw, target = np.ones(BUCKETS), np.ones(BUCKETS)
    for row in counts.groupBy("bucket").agg(F.sum("raw").alias("raw"), F.sum("target").alias("target")).collect():
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    return np.log(target / target.sum()) - np.log(raw / raw.sum())


def weigh(docs: DataFrame, log_ratio: np.ndarray) -> DataFrame:
    """(doc_id, text_key, log_weight) of all `docs`."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            document, bucket = _features(batch.column("text"))
            weight = np.bincount(document, log_ratio[bucket], batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(weight)], ["doc_id", "text_key", "log_weight"])

    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id bigint, text_key bigint, log_weight double")


def largest(rows: DataFrame, value: str, count: int) -> Column:
    """A condition that holds for the `count` rows with the largest `value`, and for all
    rows that tie with the last of them. Finds the border by counting ever finer bins."""
    low, high = rows.agg(F.min(value), F.max(value)).first()
    above = 0
    while low is not None and low < high:
        step = (high - low) / BINS
        if not low < low + step < high:
            break
        inside = rows.where(F.col(value).between(low, high))
        bins = inside.groupBy(F.least(F.floor((F.col(value) - low) / step), F.lit(BINS - 1)).alias("bin")).agg(
            F.count("*").alias("n"), F.min(value).alias("low"), F.max(value).alias("high"))
        for row in bins.orderBy(F.desc("bin")).collect():
            low, high = row.low, row.high
            if above + row.n >= count:
                break
            above += row.n
    return F.lit(count > 0) & (F.col(value) >= F.lit(low))


def resample(docs: DataFrame, labels: DataFrame, seed: int = 0) -> DataFrame:
    """Documents drawn so that their n-grams follow those of good documents.

    `docs` has doc_id and text, `labels` doc_id and quality (1 good, 0 not). Returned is
    one row for each document: doc_id, log_weight (target over raw likelihood), sample_key (the same plus
    Gumbel noise, fixed by seed, id and text) and kept: true for the rows with the largest
    keys, which is a weighted sample without replacement. The share kept is the share of
    good documents among the labelled ones.

    Null and blank texts weigh 0. Without labels all documents are kept. Equal rows get equal keys,
    so ties at the border are kept together.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    known = labels.where("quality is not null")
    total, good = known.agg(F.count("*"), F.sum((F.col("quality") == 1).cast("int"))).first()
    sample = known.where("quality = 1").select("doc_id").orderBy(F.xxhash64("doc_id")).limit(TARGET_ROWS)
    weighed = weigh(docs, fit_log_ratio(docs, sample) if good else np.zeros(BUCKETS))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "text_key"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = written(weighed.withColumn("sample_key", F.col("log_weight") - F.log(-F.log(uniform))), "sample-keys")
    count = round(keyed.count() * (good / total if total else 1))
    return keyed.select("doc_id", "log_weight", "sample_key", largest(keyed, "sample_key", count).alias("kept"))


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with their weights, and which of them the sample keeps."""
    return resample(*(spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "labels")))
