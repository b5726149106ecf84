"""SentencePiece encoding and decoding through a table of distinct marked words."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kerbside.llm.batches import pieces
from kerbside.llm.storage import in_small_batches

MARK = "▁"  # what the library turns a space into
TABLE_ROWS = 200_000  # distinct marked words that a task remembers (some 60 MB) before it starts anew

# A marked word: white-space marks and what follows up to the next mark. No piece of a
# vocabulary checked by `_load` crosses from one to the next.
_MARKED = re.compile(r" +[^ ]*")


def _load(name: str) -> SentencePieceProcessor:
    """The model shipped to this executor. Raises ValueError if it has a piece with a
    mark after other characters: then words can't be segmented one by one."""
    model = SentencePieceProcessor(model_file=SparkFiles.get(name))
    crossing = [p for p in map(model.id_to_piece, range(model.get_piece_size())) if MARK in p.lstrip(MARK)]
    if crossing:
        raise ValueError(f"pieces cross white-space marks: {crossing[:3]}")
    return model


def _ship(spark: SparkSession, model_path: str) -> str:
    spark.sparkContext.addFile(model_path)
    return model_path.rsplit("/", 1)[-1]


def encode(docs: DataFrame, model_path: str) -> DataFrame:
    """`docs` (text) with ids: the ids of the whole text, then the end id.

    Each task segments every distinct marked word once and joins the ids back in the
    order of the text. Null and empty texts give the end id alone. A column named ids is
    replaced.
    """
    name = _ship(docs.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(name)
        end = np.array([model.eos_id()], np.int32).tobytes()
        # A mark with nothing after it: the library adds none to an empty text, so ask in context.
        lone = np.array(model.encode("a ")[len(model.encode("a")):], np.int32).tobytes()
        table = {" ": lone}
        for batch in pieces(batches, "text"):
            texts = pc.fill_null(batch.column("text"), "").to_pylist()
            # The library marks the beginning of a text as if a space stood there.
            words = [_MARKED.findall(" " + t.replace(MARK, " ")) if t else [] for t in texts]
            new = list(set().union(*words) - table.keys())
            if len(table) + len(new) > TABLE_ROWS:
                table = {" ": lone}
                new = list(set().union(*words) - table.keys())
            for word, ids in zip(new, model.encode([w[1:] for w in new], num_threads=1), strict=True):
                table[word] = np.array(ids, np.int32).tobytes()
            rows = [b"".join(map(table.__getitem__, w)) + end for w in words]
            offsets = np.concatenate([[0], np.cumsum([len(r) // 4 for r in rows])]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(rows), np.int32)))
            yield pa.RecordBatch.from_arrays([*batch.columns, ids], [*batch.schema.names, "ids"])

    docs = in_small_batches(docs).drop("ids").withColumn("text", F.col("text").cast("string"))
    return docs.mapInArrow(run, docs.withColumn("ids", F.lit(None).cast("array<int>")).schema)


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """`encoded` (ids) with decoded, the text the ids stand for. Null ids give an empty text."""
    name = _ship(encoded.sparkSession, model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _load(name)
        for batch in batches:
            ids = batch.column("ids")
            texts = [model.decode(row.values.to_numpy().tolist()) if row.is_valid and len(row) else "" for row in ids]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "decoded"])

    encoded = encoded.drop("decoded")
    return encoded.mapInArrow(run, encoded.withColumn("decoded", F.lit(None).cast("string")).schema)


def token_digests(docs: DataFrame, model_path: str) -> DataFrame:
    """doc_id, n_tokens, ids_sha256 (of the decimal ids joined by spaces) and
    decoded_sha256 for each row of `docs`: enough to compare two encodings."""
    encoded = decode(encode(docs.select("doc_id", "text"), model_path).drop("text"), model_path)
    return encoded.select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Token digests of all documents with the 32,000-piece model of the folder that
    TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return token_digests(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
