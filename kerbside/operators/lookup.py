"""Joins against small dimension tables, broadcast only behind a size check."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest dimension table (in bytes of its rows as text) that is shipped whole to every task.
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024
# Most keys that are shipped to every task as 64-bit hashes (about 250 MB there).
BROADCAST_KEY_LIMIT = 4_000_000
# A bitmap of keys has this many bits per key, up to 128 MB in all; it is shipped in blocks of 512 words.
BITS_PER_KEY = 32
BITMAP_BIT_LIMIT = 2**30
_BLOCK_WORDS = 512


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when its rows take at most ``max_bytes``.

    Measuring them is an action over the (small) table; beyond the bound the
    table is joined by the planner's own choice, normally a shuffle join.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})))).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df


def split_by_key(df: DataFrame, keys: Sequence[str], hashes: DataFrame,
                 max_keys: int = BROADCAST_KEY_LIMIT) -> tuple[DataFrame, DataFrame]:
    """(rows whose key may be among ``hashes``, all other rows), without moving
    any row of ``df``.

    ``hashes`` holds ``xxhash64`` of the wanted keys in one column.  As two keys may
    share a hash, the first part can hold some more rows; with more than
    ``max_keys`` hashes it holds all.
    """
    hashes = hashes.toDF("_wanted").distinct().checkpoint()
    if hashes.count() > max_keys:
        return df, df.where(F.lit(False))
    match = F.xxhash64(*keys) == F.col("_wanted")
    return df.join(F.broadcast(hashes), match, "left_semi"), df.join(F.broadcast(hashes), match, "left_anti")


def _key_bitmap(keys: DataFrame, key: str) -> tuple[DataFrame, Column]:
    """A small table and the condition to join it on, which holds for every row whose
    ``key`` is among ``keys`` and, with enough bits, for about 3% of the other keys."""
    blocks = min(keys.count() * BITS_PER_KEY, BITMAP_BIT_LIMIT) // (64 * _BLOCK_WORDS) + 1
    bit = F.pmod(F.xxhash64(key), F.lit(blocks * _BLOCK_WORDS * 64))
    unset = keys.sparkSession.range(blocks * _BLOCK_WORDS).select(F.col("id").alias("_word"), F.lit(0).cast("long").alias("_bits"))
    words = keys.select(bit.alias("_bit")).selectExpr("_bit div 64 as _word", "shiftleft(1L, int(_bit % 64)) as _bits").union(unset)
    table = (words.withColumn("_block", F.expr(f"_word div {_BLOCK_WORDS}")).repartition("_block")
             .groupBy("_block", "_word").agg(F.bit_or("_bits").alias("_bits"))
             .groupBy("_block").agg(F.sort_array(F.collect_list(F.struct("_word", "_bits")))["_bits"].alias("_words"))).checkpoint()
    in_block = F.pmod(bit, F.lit(64 * _BLOCK_WORDS)).cast("int")
    word = F.get("_words", F.shiftright(in_block, 6))
    return F.broadcast(table), (F.col("_block") == F.floor(bit / (64 * _BLOCK_WORDS))) & (F.getbit(word, F.pmod(in_block, F.lit(64))) == 1)


def split_by_membership(tables: Sequence[DataFrame], keys: DataFrame, key: str) -> list[tuple[DataFrame, DataFrame]]:
    """For each table: (rows whose ``key`` is among ``keys``, all other rows); a null key is not.

    Exact for any number of keys, while only few rows move.  A bitmap of the
    keys tells most of the other rows; a second one, of the other keys that the
    first lets through, tells most of the wanted rows.  Only rows that are in both are joined.
    """
    keys = keys.select(key)
    hit = _key_bitmap(keys, key)
    found = [table.select(key).join(*hit, "left_semi") for table in tables]
    strangers = reduce(DataFrame.union, found).distinct().join(keys, key, "left_anti").checkpoint()
    doubt = _key_bitmap(strangers, key)
    doubted = keys.join(*doubt, "left_semi").checkpoint()
    parts = []
    for table in tables:
        maybe = table.join(*hit, "left_semi")
        unsure = maybe.join(*doubt, "left_semi")
        parts.append((maybe.join(*doubt, "left_anti").unionByName(unsure.join(doubted, key, "left_semi")),
                      table.join(*hit, "left_anti").unionByName(unsure.join(doubted, key, "left_anti"))))
    return parts
