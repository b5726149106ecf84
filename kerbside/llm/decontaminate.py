"""Benchmark decontamination with a positional inverted index, in DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.storage import broadcast_within, written

WINDOW = 10  # consecutive words that count as an occurrence
SLOP = 3     # places that two rare words may be off for a proximity match

# Runs of ASCII characters that are neither letters nor digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _split(text: Column) -> Column:
    return F.split(text, _BETWEEN)


def _lowered(word: Column) -> Column:
    """`word` with A-Z in lower case and other letters as they are."""
    return F.when(F.lower(word) == word, word).otherwise(F.translate(word, _UPPER, _LOWER))


def _benchmark_words(benchmark: DataFrame) -> DataFrame:
    """(item, item_id, words) of every item that has words; `item` names its row."""
    words = F.filter(_split(F.translate(F.col("text").cast("string"), _UPPER, _LOWER)), lambda w: w != "")
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words.alias("words")).where(F.size("words") > 0)
    return items.distinct().withColumn("item", F.xxhash64("item_id", "words"))


def build_index(texts: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Postings (term, doc_id, text_key, position) of the words of `texts` that the
    `vocabulary` (word, term) holds."""
    tokens = texts.select("doc_id", "text_key", F.posexplode(_split(F.col("text"))).alias("position", "word"))
    tokens = tokens.where("word <> ''").withColumn("word", _lowered(F.col("word")))
    return written(tokens.join(broadcast_within(vocabulary, 64), "word").drop("word"), "postings")


def rarest_terms(items: DataFrame, vocabulary: DataFrame, postings: DataFrame, window: int) -> DataFrame:
    """(item, place, term): for each window of each item the two words with the shortest
    posting lists, of the words that any document has."""
    lengths = postings.groupBy("term").agg(F.count("*").alias("n"))
    known = vocabulary.join(lengths, "term", "left").fillna(0, ["n"])
    places = items.select("item", F.posexplode("words").alias("place", "word")).join(known, "word")
    rows = places.groupBy("item").agg(F.array_sort(F.collect_list(F.struct("place", "n", "term"))).alias("terms"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("terms") - window + 1, F.lit(1)))
    windows = rows.select("item", F.explode(F.transform(starts, lambda s: F.slice("terms", s, window))).alias("w"))
    by_length = F.array_sort(F.transform(F.filter("w", lambda t: t.n > 0), lambda t: F.struct(t.n.alias("n"), t.place.alias("place"), t.term.alias("term"))))
    return windows.select("item", F.explode(F.slice(by_length, 1, 2)).alias("t")).select("item", "t.place", "t.term").distinct()


def _aligned(hits: Column, least: Column) -> Column:
    """The shifts between item and document at which at least `least` rare words fit."""
    shifts = F.array_distinct(F.transform(hits, lambda h: h.shift))
    return F.filter(shifts, lambda d: F.size(F.filter(hits, lambda h: h.shift == d)) >= least)


def _close_by(hits: Column, slop: int) -> Column:
    """Whether two different rare words fit, or are off by up to `slop` places."""
    following = F.slice(hits, 2, F.greatest(F.size(hits) - 1, F.lit(0)))
    off = F.zip_with(F.slice(hits, 1, F.size(following)), following,
                     lambda a, b: (b.shift - a.shift <= slop) & (a.place != b.place))
    return F.exists(off, lambda x: x)


def _phrase_hits(document: Column, found: Column, window: int) -> Column:
    """Positions of the document's words in exact occurrences of the item's windows."""
    size = F.least(F.size(found.words), F.lit(window))

    def at(shift: Column) -> Column:
        same = F.transform(found.words, lambda w, j: F.coalesce(_lowered(F.get(document, shift + j)) == w, F.lit(False)))
        starts = F.sequence(F.lit(0), F.size(found.words) - size)
        return F.transform(F.array(same), lambda s: F.flatten(F.transform(
            F.filter(starts, lambda i: F.forall(F.slice(s, i + 1, size), lambda x: x)),
            lambda i: F.sequence(shift + i, shift + i + size - 1))))[0]

    return F.array_distinct(F.flatten(F.transform(found.shifts, at)))


def benchmark_overlap(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slop: int = SLOP) -> DataFrame:
    """Which words of each row of `docs` (doc_id, text) occur in `benchmark` (item_id, text).

    An item's windows are its runs of `window` words, or all its words if it has fewer. A
    word inside an exact occurrence of a window is hit. Returned are doc_id, n_words,
    n_hit, n_items (items that occur), items_sha256 (of their ids, sorted as text and joined by
    commas), contaminated (n_hit > 0), n_near (items that only come close: two of
    their rare words stand up to `slop` places from where the phrase has them) and
    text_key, a hash that tells apart rows with one doc_id.

    Postings are stored for the words the benchmark uses. For each window the two
    shortest lists are intersected after subtracting each word's place in the item;
    only the texts of documents where they meet are read again and compared word by word.

    Null texts have no words. Items without an id are searched but not counted or listed.
    An empty benchmark hits nothing. Repeated rows each get the same result.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("text_key", F.xxhash64("text"))
    items = written(_benchmark_words(benchmark), "benchmark-items")
    vocabulary = written(items.select(F.explode("words").alias("word")).distinct()
                         .withColumn("term", F.xxhash64("word")), "benchmark-vocabulary")
    postings = build_index(texts, vocabulary)
    anchors = written(rarest_terms(items, vocabulary, postings, window), "rarest-terms")

    key = ["doc_id", "text_key"]
    hits = (
        postings.join(broadcast_within(anchors, 40), "term")
        .select(*key, "item", "place", (F.col("position") - F.col("place")).alias("shift"))
        .groupBy(*key, "item").agg(F.array_sort(F.collect_set(F.struct("shift", "place"))).alias("hits"))
        .join(items, "item").where(F.size("hits") >= F.least(F.size("words"), F.lit(2)))
    )
    least = F.least(F.size("words"), F.lit(2))
    hits = hits.select(*key, "item_id", "words", _aligned(F.col("hits"), least).alias("shifts"),
                       _close_by(F.col("hits"), slop).alias("near")).where("near or size(shifts) > 0")
    found = written(hits.groupBy(*key).agg(F.collect_list(F.struct("item_id", "words", "shifts", "near")).alias("found")), "candidates")

    def joined(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
        same = left.doc_id.eqNullSafe(right.doc_id) & (left.text_key == right.text_key)
        return left.join(right, same, how)

    keys = found.select(*key)
    reread = joined(texts, broadcast_within(keys, 40), "left_semi").dropDuplicates(key)
    reread = joined(reread, found, "inner").select(reread.doc_id, reread.text_key, "text", "found")
    # The array around the split text binds it once for all items.
    compared = F.transform(F.array(_split(F.col("text"))), lambda d: F.transform(
        "found", lambda f: F.struct(f.item_id.alias("item_id"), f.near.alias("near"), _phrase_hits(d, f, window).alias("at"))))[0]
    exact = F.array_sort(F.array_distinct(F.transform(F.filter("c", lambda c: (F.size(c.at) > 0) & c.item_id.isNotNull()), lambda c: c.item_id)))
    near = F.transform(F.filter("c", lambda c: c.near & c.item_id.isNotNull()), lambda c: c.item_id)
    result = written(
        reread.select(*key, compared.alias("c")).select(
            *key, F.size(F.array_distinct(F.flatten(F.transform("c", lambda c: c.at)))).alias("n_hit"),
            exact.alias("items"), near.alias("near"))
        .select(*key, "n_hit", "items", F.size(F.array_except("near", "items")).alias("n_near")), "overlaps")

    # Only the first and last part of a split text can be empty.
    parts = _split(F.col("text"))
    counted = texts.select(*key, F.coalesce(F.transform(F.array(parts), lambda p: F.size(p) - F.when(
        F.size(p) == 1, (p[0] == "").cast("int")).otherwise((p[0] == "").cast("int") + (F.get(p, F.size(p) - 1) == "").cast("int")))[0],
        F.lit(0)).cast("bigint").alias("n_words"))
    hit = F.coalesce(F.col("n_hit"), F.lit(0)).cast("bigint")
    listed = F.coalesce(F.array_join("items", ","), F.lit(""))
    result = broadcast_within(result, 300)
    return joined(counted, result, "left").select(
        counted.doc_id, "n_words", hit.alias("n_hit"),
        F.when(F.col("items").isNull(), 0).otherwise(F.size("items")).cast("bigint").alias("n_items"),
        F.sha2(listed, 256).alias("items_sha256"), (hit > 0).alias("contaminated"),
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), counted.text_key)


def document_benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark words in all documents."""
    docs, benchmark = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return benchmark_overlap(docs, benchmark).drop("text_key")
