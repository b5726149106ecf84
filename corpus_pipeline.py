"""Raw documents to token ids: the stages of a training-corpus build, in order."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.decontaminate import benchmark_overlap
from kerbside.llm.language import UNKNOWN, held_out, identify_languages, learn_profiles
from kerbside.llm.near_duplicates import near_duplicates
from kerbside.llm.sentencepieces import encode
from kerbside.llm.storage import broadcast_within, written
from kerbside.llm.surrogates import replace_personal_data, surrogate_key


def _matching(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Rows of `docs` whose doc_id and text are (left_semi) or aren't (left_anti) in `keys` (doc_id,
    text_key). Texts aren't moved while the keys are few enough to broadcast."""
    keys = broadcast_within(keys, 40)
    same = docs["doc_id"].cast("bigint").eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"].cast("string")) == keys["text_key"])
    return docs.join(keys, same, how)


def _aside(docs: DataFrame) -> DataFrame:
    """doc_id, text and all columns but text as one, numbered, so that their names can't clash with those a step adds."""
    return docs.select("doc_id", "text", F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(docs.columns) if c != "text")).alias("row"))


def _columns(docs: DataFrame) -> list[Column]:
    """The columns of `docs` from rows set aside."""
    return [F.col(c) if c == "text" else F.col("row").getField(f"c{i}").alias(c) for i, c in enumerate(docs.columns)]


def drop_unknown_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents whose text has a language: null texts and texts without letters go."""
    profiles = learn_profiles(docs.where(~held_out()))
    known = identify_languages(_aside(docs), profiles).where(F.coalesce("lang_pred", F.lit("")) != UNKNOWN)
    return known.select(_columns(docs))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest doc_id.
    Of rows that repeat a document exactly one stays."""
    groups = near_duplicates(docs)
    first = groups.where("group_key is not null").groupBy("group_key").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key")).alias("k"))
    chosen = first.select("k.doc_id", "k.text_key").unionAll(groups.where("group_key is null").select("doc_id", "text_key").distinct())
    rows = groups.groupBy("doc_id", "text_key").agg(F.count("*").alias("n"))
    same = chosen.doc_id.eqNullSafe(rows.doc_id) & (chosen.text_key == rows.text_key)
    chosen = written(chosen.join(rows, same).select(chosen.doc_id, chosen.text_key, "n"), "chosen-documents")
    once = _matching(docs, chosen.where("n = 1").drop("n"), "left_semi")
    repeated = _matching(docs, chosen.where("n > 1").drop("n"), "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(repeated)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a passage of the benchmark. Null texts have none."""
    found = benchmark_overlap(docs, spark.read.parquet(f"{root}/benchmark.parquet")).where("contaminated")
    return _matching(docs, written(found.select("doc_id", "text_key").distinct(), "contaminated"), "left_anti")


def replace_private_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, with personal data replaced and n_chars, if there, counted anew. Null texts stay null."""
    replaced = replace_personal_data(_aside(docs), surrogate_key()).select(_columns(docs))
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced


def encode_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents with ids, the token ids of their text: the end id alone for null ones."""
    encoded = encode(_aside(docs), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encoded.select(*(c for c, name in zip(_columns(docs), docs.columns, strict=True) if name != "ids"), "ids")


STAGES = [
    ("language", drop_unknown_languages),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_text),
    ("personal_data", replace_private_text),
    ("tokens", encode_text),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents under `root`. Each stage's rows are written to the
    shared checkpoint folder and read again by the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, root), f"corpus-{name}")
    return docs
