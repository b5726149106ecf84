"""Language identification by rank-order n-gram profiles."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kerbside.llm.batches import pieces
from kerbside.llm.storage import in_small_batches

GRAMS = 3           # longest n-gram
PROFILE_SIZE = 400  # ranks of a language profile and of a document's
UNKNOWN = "und"

_SHIFT = np.int64(21)  # bits of a code point


def _letters(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all texts in lower case, everything but letters as 0, with a 0
    before and after each text; and the offset of each text."""
    lowered = [t.lower() for t in texts]
    codes = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "replace"), np.uint32).astype(np.int64)
    present = np.flatnonzero(np.bincount(codes))
    keep = np.zeros(present[-1] + 1, np.int64)
    for code in present:
        keep[code] = code if chr(code).isalpha() else 0
    return keep[codes], np.concatenate([[0], np.cumsum([len(t) + 1 for t in lowered])])


def _grams(codes: np.ndarray) -> np.ndarray:
    """The n-grams of up to GRAMS characters as numbers; a word's edge counts as a
    character, but no n-gram holds text on both sides of one."""
    found = [codes[codes > 0]]
    for n in range(2, GRAMS + 1):
        parts = [codes[k:len(codes) - n + 1 + k] for k in range(n)]
        inner = np.logical_and.reduce([p > 0 for p in parts[1:-1]]) if n > 2 else True
        whole = inner & ((parts[0] > 0) | (parts[-1] > 0))
        value = parts[0]
        for part in parts[1:]:
            value = (value << _SHIFT) | part
        found.append(value[whole] if n < 3 else value[whole] | np.int64(-2**63))
    return np.concatenate(found)


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        languages = batch.column("lang")
        for language in pc.unique(languages).to_pylist():
            texts = batch.column("text").filter(pc.equal(languages, language)).to_pylist()
            grams, counts = np.unique(_grams(_letters(texts)[0]), return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array([language] * len(grams), pa.string()), pa.array(grams), pa.array(counts)],
                ["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The `size` most frequent n-grams of each language, most frequent first, counted
    over all rows of `docs` (text, lang) that have both. Equal counts rank by the n-gram.
    Only these short lists reach the caller."""
    known = in_small_batches(docs).where("text is not null and lang is not null").select(F.col("text"), F.col("lang"))
    counts = known.mapInArrow(_gram_counts, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in top.orderBy("lang", "place").collect():
        profiles.setdefault(row.lang, []).append(row.gram)
    return profiles


def _classifier(profiles: dict[str, list[int]], size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    names = sorted(profiles)
    grams = np.unique(np.concatenate([np.array(profiles[n], np.int64) for n in names] or [np.zeros(0, np.int64)]))
    ranks = np.full((len(grams) + 1, len(names)), -1, np.int64)
    for k, name in enumerate(names):
        ranks[np.searchsorted(grams, np.array(profiles[name], np.int64)), k] = np.arange(len(profiles[name]))

    def judge(codes: np.ndarray) -> tuple[str | None, float]:
        found, counts = np.unique(_grams(codes), return_counts=True)
        if not len(found):
            return UNKNOWN, 0.0
        if not names:
            return None, 0.0
        found = found[np.argsort(-counts, kind="stable")[:size]]
        at = np.searchsorted(grams, found)
        at[grams[np.minimum(at, len(grams) - 1)] != found] = len(grams)
        theirs = ranks[at]
        apart = np.where(theirs < 0, size, np.abs(theirs - np.arange(len(found))[:, None])).sum(axis=0)
        best = int(np.argmin(apart))
        return names[best], float(1 - apart[best] / (size * len(found)))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            codes, offsets = _letters(pc.fill_null(batch.column("text"), "").to_pylist())
            judged = [judge(codes[a:b + 1]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            rest = [batch.column(i) for i in range(batch.num_columns)]
            yield pa.RecordBatch.from_arrays(
                [*rest, pa.array([j[0] for j in judged], pa.string()), pa.array([j[1] for j in judged], pa.float64())],
                [*batch.schema.names, "lang_pred", "score"])

    return predict


def held_out() -> F.Column:
    """True for the quarter of documents that profiles are never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> DataFrame:
    """`docs` with lang_pred, the language whose profile is nearest to the text's own, and
    score, 1 for equal profiles and 0 for profiles without a common n-gram.

    The distance sums, over the text's most frequent n-grams, how many places each stands
    from its place in the language's profile. Ties go to the first language by name. A
    text that is null or has no letters gives `und` and score 0; without any profile,
    other texts give null. Columns named lang_pred or score are replaced.
    """
    docs = in_small_batches(docs).drop("lang_pred", "score").withColumn("text", F.col("text").cast("string"))
    fields = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_classifier(profiles, size), f"{fields}, lang_pred string, score double")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The predicted language of every document; profiles come from the labelled
    documents outside the held-out quarter."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    profiles = learn_profiles(docs.where(~held_out()))
    rows = docs.select("doc_id", held_out().alias("held_out"), "text")
    return identify_languages(rows, profiles).select("doc_id", "held_out", "lang_pred", "score")
