"""Document operators against plain versions on small rows, odd ones included."""

from __future__ import annotations

import hashlib
import os
import random
import re
import tracemalloc
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from kerbside.llm.decontaminate import benchmark_overlap
from kerbside.llm.language import identify_languages, learn_profiles
from kerbside.llm.near_duplicates import _fine_sketches, near_duplicates
from kerbside.llm.quality import largest, resample
from kerbside.llm.sentencepieces import decode, encode
from kerbside.llm.storage import BATCH_BYTES, in_small_batches
from kerbside.llm.surrogates import assign_surrogates, find_entities, replace_personal_data, surrogate
from kerbside.llm.wordpieces import PieceCounter, count_tokens

DOCS = "doc_id bigint, text string, set_id string, hits string"  # names that operators use inside


def words(count: int, seed: int) -> list[str]:
    return [f"w{random.Random(seed * 1000 + i).randrange(10**6)}" for i in range(count)]


def documents(spark, texts):
    return spark.createDataFrame([(i, t, "x", "y") for i, t in texts], DOCS)


@pytest.fixture(scope="module")
def odd_texts():
    base = words(60, 1)
    near = [*base[:30], "changed", *base[31:]]
    far = [*base[:30], *words(30, 2)]
    return [(0, " ".join(base)), (1, " ".join(near)), (2, " ".join(far)), (3, " ".join(base).upper()), (3, " ".join(base)),
            (4, None), (5, ""), (6, " \n"), (7, "two words"), (8, "Two\twords"), (None, " ".join(base)),
            (9, " ".join(words(30_000, 3)))]


def test_near_duplicates_match_full_comparison(spark, odd_texts):
    sets = []
    for _, text in odd_texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 75 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    ids = [i for i, _ in odd_texts]
    expected = []
    for k, own in enumerate(ids):
        least = min((ids[m] for m in range(len(ids)) if group[m] == group[k] and ids[m] is not None), default=None)
        expected.append((own, len(sets[k]), least, own == least))
    got = [tuple(r)[:4] for r in near_duplicates(documents(spark, odd_texts)).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert near_duplicates(documents(spark, [])).count() == 0


def test_sketches_of_short_texts_take_little_memory():
    rows = pa.record_batch({"set_id": [b"s"] * 10_000, "text": [" ".join(words(20, i)) for i in range(10_000)]})
    tracemalloc.start()
    assert sum(batch.num_rows for batch in _fine_sketches(iter([rows]))) == 10_000
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 60_000_000


def test_long_texts_reach_python_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"n": [batch.num_rows], "size": [batch.nbytes]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    try:
        spark.conf.unset(setting)
        texts = in_small_batches(spark.range(0, 90, 1, 1).select(F.repeat(F.lit("word "), 40_000).alias("text")))
        got = texts.mapInArrow(sizes, "n bigint, size bigint").collect()
        assert sum(r.n for r in got) == 90 and max(r.size for r in got) < BATCH_BYTES + 300_000
        spark.conf.set(setting, "7000000")
        in_small_batches(texts)
        assert spark.conf.get(setting) == "7000000"
    finally:
        spark.conf.unset(setting) if before is None else spark.conf.set(setting, before)


def test_benchmark_overlap_matches_a_scan(spark, odd_texts):
    base = words(60, 1)
    items = [(1, " ".join(base[5:20])), (2, "TWO words"), (10, " ".join(base[12:24])), (11, None), (12, "!"), (None, "two words"),
             (13, " ".join([*base[40:45], "other", *base[46:52]])), (14, " ".join(base[22:38])), (15, " ".join([*base[2:9], "more", *base[9:11]])),
             (16, "nobody says two")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower())
    count = Counter(w for _, text in odd_texts for w in split(text))
    expected = []
    for own, text in odd_texts:
        mine, hit, found, near = split(text), set(), set(), set()
        for item, phrase in items:
            w = split(phrase)
            size = min(10, len(w))
            rare = {p for i in range(len(w) - size + 1) for p in sorted((p for p in range(i, i + size) if count[w[p]]), key=lambda p: (count[w[p]], p))[:2]}
            shifts = [(j - p, p) for p in rare for j, word in enumerate(mine) if word == w[p]]
            near |= {str(item)} if item is not None and any(p != q and abs(a - b) <= 3 for a, p in shifts for b, q in shifts) else set()
            for i in range(len(w) - size + 1 if w else 0):
                at = [j for j in range(len(mine) - size + 1) if mine[j:j + size] == w[i:i + size]]
                hit |= {p for j in at for p in range(j, j + size)}
                found |= {str(item)} if at and item is not None else set()
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected.append((own, len(mine), len(hit), len(found), digest, bool(hit), len(near - found)))
    assert sum(row[6] for row in expected) > 5
    got = [tuple(r)[:7] for r in benchmark_overlap(documents(spark, odd_texts), benchmark).collect()]
    assert sorted(got, key=str) == sorted(expected, key=str)
    assert not benchmark_overlap(documents(spark, odd_texts), benchmark.limit(0)).where("contaminated").count()


def test_encoding_equals_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    texts = [None, "", " ", "  ", "a  b ", " a", "▁", "a▁b", "\n a\tb", "ﬁ é 東京 🙂", "</s> <0x0A>", "x " * 3000]
    rows = decode(encode(documents(spark, list(enumerate(texts))), path), path).collect()
    for row in rows:
        ids = [*model.encode(texts[row.doc_id] or ""), model.eos_id()]
        assert (row.ids, row.decoded) == (ids, model.decode(ids))


def test_languages_by_rank_distance(spark):
    english, french = "the cat sat with the other cats and then they left", "le chat est dans la maison avec les autres chats"
    rows = spark.createDataFrame([(english, "en"), (french, "fr"), (None, "en"), ("x", None)], "text string, lang string")
    profiles = learn_profiles(rows)
    assert set(profiles) == {"en", "fr"}
    asked = documents(spark, [(0, "then the other cat"), (1, "les chats dans la maison"), (2, None), (3, "12 !?"), (4, "")])
    got = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(asked, profiles).collect()}
    assert [got[i][0] for i in range(5)] == ["en", "fr", "und", "und", "und"]
    assert all(0 <= score <= 1 for _, score in got.values())
    assert identify_languages(asked, {}).where("doc_id = 0").first().lang_pred is None


def test_surrogates_are_distinct_and_consistent(spark):
    # Names, addresses, numbers and passwords here are made up for the test.
    text = "Frau Anna Weber (anna.weber@post.example.com) called +1 (212) 555-0147 from 10.1.2.3. password=hunter22"
    rows = documents(spark, [(0, text), (1, "Mr. Weber wrote to anna.weber@post.example.com"), (2, None), (3, "clean"), (3, "clean")])
    got = {r.doc_id: r for r in replace_personal_data(rows, b"key").collect()}
    assert [got[i].n_replaced for i in range(4)] == [6, 2, 0, 0]
    for a, b, _ in find_entities(text):
        assert text[a:b] not in got[0].text
    surname = re.search(r"Frau \w+ (\w+)", got[0].text)[1]
    assert got[1].text.startswith(f"Mr. {surname} ") and got[1].text.split()[-1] in got[0].text
    assert (got[2].text, got[3].text) == (None, "clean")


def found(text: str) -> list[tuple[str, str]]:
    return [(kind, text[a:b]) for a, b, kind in find_entities(text)]


def test_names_are_found_next_to_any_punctuation():
    for text in ("'Alice Smith'", "“Alice Smith”", "<b>Alice Smith</b>", "[Alice Smith]", "Contact:Alice Smith", "–Alice Smith,"):
        assert found(text) == [("given", "Alice"), ("family", "Smith")], text
    assert found("(by:Mr. Smith)") == [("family", "Smith")]


def test_surnames_of_several_parts_are_found_whole():
    for text, name in (("John F. Kennedy", "Kennedy"), ("Robert O'Brien left", "O'Brien"), ("Anna Müller-Schmidt", "Müller-Schmidt"), ("Иван Б. Петров", "Петров")):
        assert found(text)[1:] == [("family", name)], text
    assert found("Dr. Weber") == [("family", "Weber")]
    made = surrogate("family", "O'Neil-Weber", b"key")
    assert re.fullmatch(r"O'[A-Z][a-z]+-[A-Z][a-z]+", made) and made != "O'Neil-Weber"


def test_plain_words_are_no_personal_data():
    for text in ("Marie était là", "Anna öffnete die Tür", "Елена ёлку", "the San Francisco Bay", "St. John Street", "The secret: always listen",
                 "token: yesterday, of course", "the token: well-known"):
        assert found(text) == [], text
    # Made-up secrets.
    for text, secret in (("password: letmein", "letmein"), ("token: ab12cd34", "ab12cd34"), ("secret=plainword", "plainword"), ('"api_key": "x9-y8-z7"', "x9-y8-z7")):
        assert found(text) == [("secret", secret)], text


def test_long_secrets_are_replaced_whole():
    # The token and the key are made up for the test.
    token, key = "aB3.-_" * 100, "sk-" + "a1-B" * 40
    assert found(f"token={token} and") == [("secret", token)]
    assert found(f"use {key}, please") == [("key", key)]
    assert len(surrogate("secret", token, b"key")) == 600


def test_later_mentions_get_the_same_surrogates(spark):
    text = "Smith? Alice Smith arrived. Smith said so to Smithson, and Alice's friend left with Alice."
    row = replace_personal_data(documents(spark, [(0, text)]), b"key").first()
    given, family = re.search(r"\? (\w+) (\w+) arrived", row.text).groups()
    assert row.text == re.sub(r"\bAlice\b", given, re.sub(r"\bSmith\b", family, text))
    assert row.n_replaced == 6 and given != "Alice" and family != "Smith"


def test_national_phone_numbers_and_long_addresses():
    # Numbers and addresses here are made up for the test.
    for number in ("06 12 34 56 78", "06.12.34.56.78", "020 7946 0958", "(020) 7946 0958", "01632 960 001", "07700 900123", "030 1234567",
                   "089/1234567", "0221 12 34 56", "8 (495) 123-45-67", "+33 6 12 34 56 78", "212-555-0147"):
        assert found(f"Call {number}, or write.") == [("phone", number)], number
        assert found(surrogate("phone", number, b"key"))[0][0] == "phone"
    for address in ("2001:db8::8a2e:370:7334", "2001:0db8:85a3:0000:0000:8a2e:0370:7334", "fe80::1"):
        assert found(f"From [{address}]:80.") == [("ip", address)], address
        assert found(surrogate("ip", address, b"key"))[0][0] == "ip"
    for text in ("04 08 15 16 23 42", "01 02 03 04 05", "1 2 3 4 5 6 7 8", "010 020 030 040 050", "12 020 7946 0958 11", "01.02.2023 12:30", "05-06-2023",
                 "12:30:45", "00:1a:2b:3c:4d:5e", "std::vector", "feed::add", "1:2:3:4:5:6:7:8:9", "0.12 0.34 0.56 0.78"):
        assert not found(f"See {text}, please."), text


def test_surrogates_that_clash_try_again(spark):
    entities = spark.createDataFrame([("id", f"{i:02d}") for i in range(60)], "kind string, value string")
    made = assign_surrogates(entities, b"key").collect()
    assert len({r.surrogate for r in made}) == 60 and not {r.surrogate for r in made} & {r.value for r in made}


def test_piece_counts_equal_greedy_matching(spark):
    pick = random.Random(5)
    for _ in range(200):
        vocabulary = {"".join(pick.choices("abc", k=pick.randint(1, 4))) for _ in range(6)}
        word, at, pieces = "".join(pick.choices("abcd", k=12)), 0, 0
        while at < len(word):
            at += next((k for k in range(4, 0, -1) if word[at:at + k] in vocabulary and at + k <= len(word)), 1)
            pieces += 1
        assert PieceCounter(vocabulary).count(word) == pieces
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    counts = count_tokens(documents(spark, [(0, "the the"), (1, None), (2, " ")]), path).orderBy("doc_id").collect()
    assert [r.n_tokens for r in counts] == [2, 0, 0]


def test_resampling_prefers_the_target(spark):
    good, bad = (lambda i: " ".join(f"good{(i + k) % 9}" for k in range(20))), (lambda i: " ".join(f"bad{(i + k) % 9}" for k in range(20)))
    rows = documents(spark, [(i, good(i) if i % 2 else bad(i)) for i in range(60)])
    labels = spark.createDataFrame([(i, i % 2) for i in range(30)], "doc_id bigint, quality int")
    kept = {r.doc_id for r in resample(rows, labels).where("kept").collect()}
    assert kept == {i for i in range(60) if i % 2}
    assert resample(rows, labels.limit(0)).where("kept").count() == 60


def test_largest_finds_the_exact_border(spark):
    pick = random.Random(3)
    values = [pick.gauss(0, 1) ** 9 for _ in range(500)]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    assert sorted(r.v for r in rows.where(largest(rows, "v", 123)).collect()) == sorted(values)[-123:]
