"""Word-piece counts by a linear longest-match automaton."""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kerbside.llm.batches import pieces

MARK = "▁"  # begins a word
TABLE_ROWS = 1_000_000  # distinct words whose counts a task remembers


class PieceCounter:
    """Counts the pieces of a greedy longest-match segmentation, character by character.

    The trie's nodes carry a failure link and the number of pieces that are complete
    once the match can't go on: following the link pops them at once, so no character is
    read twice and no piece is built. A character outside the vocabulary counts as its UTF-8 bytes.
    """

    def __init__(self, vocabulary: Iterable[str]) -> None:
        vocabulary = {p for p in vocabulary if p}
        self.next: list[dict[str, int]] = [{}]
        price = [0]
        for piece in [*vocabulary, *set("".join(vocabulary))]:
            node = 0
            for character in piece:
                if character not in self.next[node]:
                    self.next[node][character] = len(self.next)
                    self.next.append({})
                    price.append(0)
                node = self.next[node][character]
            price[node] = 1 if piece in vocabulary else len(piece.encode())
        self.failure, self.popped = [0] * len(price), [0] * len(price)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for character, node in self.next[parent].items():
                waiting.append(node)
                if price[node]:
                    self.popped[node] = price[node]
                    continue
                popped, link = self.popped[parent], self.failure[parent]
                while character not in self.next[link]:
                    popped, link = popped + self.popped[link], self.failure[link]
                self.popped[node], self.failure[node] = popped, self.next[link][character]

    def count(self, word: str) -> int:
        node = total = 0
        for character in word:
            while (following := self.next[node].get(character)) is None and node:
                total += self.popped[node]
                node = self.failure[node]
            if following is None:
                total += len(character.encode("utf-8", "replace"))
            else:
                node = following
        while node:
            total += self.popped[node]
            node = self.failure[node]
        return total


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """`docs` (text) with n_tokens: the word pieces of the whole text, with the vocabulary of
    the SentencePiece model at `model_path`.

    Words are parts between white space; each is matched from its beginning mark on. Null,
    empty and blank texts have none. A column named n_tokens is replaced.
    """
    docs = docs.drop("n_tokens").withColumn("text", F.col("text").cast("string"))
    docs.sparkSession.sparkContext.addFile(model_path)
    name = os.path.basename(model_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = SentencePieceProcessor(model_file=SparkFiles.get(name))
        ordinary = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
        counter, table = PieceCounter(map(model.id_to_piece, ordinary)), {}
        for batch in pieces(batches, "text"):
            words = [t.split() for t in pc.fill_null(batch.column("text"), "").to_pylist()]
            new = set().union(*words)
            if len(table) + len(new) > TABLE_ROWS:
                table = {}
            for word in new - table.keys():
                table[word] = counter.count(MARK + word)
            counts = pa.array([sum(map(table.__getitem__, w)) for w in words], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns, counts], [*batch.schema.names, "n_tokens"])

    return docs.mapInArrow(run, docs.withColumn("n_tokens", F.lit(None).cast("bigint")).schema)


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Word-piece counts of all documents."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("text")
