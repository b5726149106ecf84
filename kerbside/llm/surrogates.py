"""Personal data replaced by keyed surrogates of the same type and format."""

from __future__ import annotations

import hashlib
import hmac
import os
import re
import unicodedata
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.llm.batches import pieces
from kerbside.llm.names import GIVEN, SYLLABLES, TITLES
from kerbside.llm.storage import broadcast_within, in_small_batches, written

_EMAIL = re.compile(r"(?<![\w.+-])(?P<email>[\w+-][\w.+-]{0,63}@[^\W_](?:[\w-]{0,62}\.){1,8}[^\W\d_]{2,24})")
# National phone numbers: 06 12 34 56 78, 020 7946 0958, (030) 1234567 or 8 (495) 123-45-67, but not as part of
# a longer row of numbers, nor counting up from 01.
_NATIONAL = "|".join([
    *(rf"(?!01.02.03|02.03.04|03.04.05|04.05.06|05.06.07)0[1-9](?:{between}\d\d){{4}}" for between in (" ", r"\.", "-")),
    r"(?:\(0[1-9]\d{1,3}\) ?|0[1-9]\d{1,3}(?: ?[/-] ?| ))(?:\d{3,4}[ -]\d{3,4}|\d{6,8}|\d\d(?:[ -]\d\d){2,3})",
    r"8[ -]?(?:\(\d{3}\)|\d{3})[ -]?\d{3}-\d\d-\d\d"])
_IPV6 = re.compile(
    r"(?<![\w.])(?<!\d:)(?P<ip>(?:[\da-fA-F]{1,4}:){7}[\da-fA-F]{1,4}"
    r"|(?=[a-fA-F:]*\d)(?:[23][\da-fA-F]{3}|[fF][c-fC-F][\da-fA-F]{2})(?::[\da-fA-F]{1,4}){0,6}::[\da-fA-F]{1,4}(?::[\da-fA-F]{1,4}){0,5})(?![\w:])")
_NUMBERS = re.compile(
    r"(?<![\w.])(?=[\d+(A-Z])(?:(?P<ip>(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d))(?!\.?\w)"
    r"|(?P<iban>[A-Z]{2}\d{2}(?: ?[A-Z\d]{4}){3,7}(?: ?[A-Z\d]{1,3})?)\b"
    r"|(?P<card>\d{13,19}|\d{4}(?:-\d{4}){3}|\d{4}(?: \d{4}){3}|3\d{3}[ -]\d{6}[ -]\d{5})(?!\w)"
    r"|(?P<id>\d{3}-\d{2}-\d{4})(?!\w)"
    r"|(?P<phone>\+\d{1,3}(?:[ .-]?\(?\d{1,4}\)?){2,6}|\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}[ .-]\d{3}[ .-]\d{4}"
    rf"|(?<!\d[ .-])(?:{_NATIONAL})(?![ .-]\d))(?!\w))")
_SECRETS = re.compile(
    r"(?<!\w)(?P<key>(?:AKIA|ASIA)[A-Z\d]{16}|gh[opsu]_[A-Za-z\d]{36}|sk-[\w-]{20,})(?!\w)"
    # After a colon, a plain word is a secret only if it is called a password: "the secret: always listen".
    r"|(?i:\b(?:(?:password|passwd|pwd)\b[\"']?\s{0,3}:|(?:password|passwd|pwd|secret|token|api[_-]?key)\b[\"']?\s{0,3}"
    r"(?:=|:(?!\s{0,3}[\"']?[^\W\d_]+(?:['’-][^\W\d_]+)*[\"'.,;:!?)]*(?:\s|$))))\s{0,3}[\"']?)(?P<secret>[^\s\"'<>]{6,})")
_TITLE = "|".join(TITLES)
_GIVEN = {name: kind for kind, names in GIVEN.items() for name in names}
_CAPITALS = "".join(c for c in map(chr, range(0x41, 0x530)) if c.isupper())
_PART = rf"(?:[ODd]['’])?[{_CAPITALS}][^\W\d_]{{1,30}}"  # Weber, O'Brien
_SURNAME = rf"{_PART}(?:-{_PART}){{0,3}}"
# San Francisco Bay and St. John Street are places.
_NAMES = re.compile(
    rf"\b(?<!San )(?<!Santa )(?<!St )(?<!St\. )(?<!Saint )(?:(?:{_TITLE})\b\.? )?(?P<given>{'|'.join(sorted(_GIVEN, key=len, reverse=True))})"
    rf" (?:[{_CAPITALS}]\.? ){{0,2}}(?P<family>{_SURNAME})\b|\b(?:{_TITLE})\b\.? (?P<surname>{_SURNAME})\b")
# The slow patterns run only over texts that hold what each needs.
_NAME_WORDS = {*_GIVEN, *TITLES}
_LETTERS = re.compile(r"[^\W\d_]+")
_SECRET_PARTS = ("AKIA", "ASIA", "gho_", "ghp_", "ghs_", "ghu_", "sk-", "=", ":")


def _apart(found: list[tuple[int, int, str]]) -> list[tuple[int, int, str]]:
    """`found` in order, without those that overlap an earlier or longer one."""
    kept, end = [], 0
    for entity in sorted(found, key=lambda f: (f[0], -f[1])):
        if entity[0] >= end:
            kept.append(entity)
            end = entity[1]
    return kept


def find_entities(text: str) -> list[tuple[int, int, str]]:
    """(start, end, kind) of the personal data in `text`, in order and without overlap.
    A name that was found once is found wherever its given name or surname stands alone."""
    patterns = []
    if not _NAME_WORDS.isdisjoint(_LETTERS.findall(text)):
        patterns.append(_NAMES)
    if any(part in text for part in _SECRET_PARTS):
        patterns.append(_SECRETS)
    if any(digit in text for digit in "0123456789"):
        patterns.append(_NUMBERS)
        if "::" in text or text.count(":") > 6:
            patterns.append(_IPV6)
    if "@" in text:
        patterns.append(_EMAIL)
    found = []
    for pattern in patterns:
        for match in pattern.finditer(text):
            found += [(*match.span(kind), "family" if kind == "surname" else kind)
                      for kind, value in match.groupdict().items() if value]
    kept = _apart(found)
    names: dict[str, str] = {}
    for start, end, kind in kept:
        if kind in {"given", "family"}:
            names.setdefault(text[start:end], kind)
    if names:
        again = re.compile(rf"(?<!\w)(?:{'|'.join(sorted(map(re.escape, names), key=len, reverse=True))})(?!\w)")
        kept = _apart(kept + [(*word.span(), names[word[0]]) for word in again.finditer(text)])
    return kept


def _script(text: str) -> str:
    name = unicodedata.name(text[0], "")
    return next((s for s in SYLLABLES if name.startswith(s.upper())), "latin")


def _numbers(key: bytes, label: str) -> Iterator[int]:
    """An endless stream of keyed numbers for `label`."""
    block = 0
    while True:
        yield from memoryview(hmac.digest(key, f"{block}\0{label}".encode("utf-8", "replace"), "sha512")).cast("H")
        block += 1


@lru_cache(maxsize=64)
def _next_names(key: bytes, kind: tuple[str, str]) -> dict[str, str]:
    """Each given name's successor in a keyed order: no two names share one, none keeps its own."""
    order = sorted(GIVEN[kind], key=lambda n: hmac.digest(key, n.encode(), "sha256"))
    return dict(zip(order, order[1:] + order[:1], strict=True))


def _luhn(digits: list[int]) -> int:
    return sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))) % 10


def _like(text: str, stream: Iterator[int]) -> str:
    """Random characters of the same classes; other characters stay. Lower-case hex stays hex."""
    letters = "abcdef" if re.fullmatch(r"[a-f]*\d[\da-f]*", text) else "abcdefghijklmnopqrstuvwxyz"
    pick = lambda kind: kind[next(stream) % len(kind)]
    return "".join(pick("0123456789") if c.isdigit() else pick(letters) if c.islower() else
                   pick(letters).upper() if c.isupper() else c for c in text)


def surrogate(kind: str, value: str, key: bytes, attempt: int = 0) -> str:
    """The replacement of `value`: the same for the same key, kind, value and attempt.

    Given names keep gender and script, surnames script and capitals; numbers keep their length and
    separators, cards a valid or invalid check digit, phones the country code or leading 0, addresses
    a valid form. From the eighth attempt on, free text grows, so that short formats
    can't run out of surrogates.
    """
    stream = _numbers(key, f"{kind}\0{attempt}\0{value}")
    more = attempt // 8
    if kind == "given":
        return _next_names(key, _GIVEN[value])[value]
    if kind == "family":
        if "-" in value:
            first, rest = value.split("-", 1)
            return f"{surrogate(kind, first, key, attempt)}-{surrogate(kind, rest, key, attempt)}"
        if value[1:2] in {"'", "’"}:
            return value[:2] + surrogate(kind, value[2:], key, attempt)
        parts = SYLLABLES[_script(value)]
        name = "".join(parts[next(stream) % len(parts)] for _ in range(3 + more)).capitalize()
        return name.upper() if value.isupper() and len(value) > 1 else name
    if kind == "email":
        local, domain = value.split("@")
        return f"{_like(local + 'x' * more, stream)}@{_like(domain.split('.')[0], stream)}.example.com"
    if kind == "ip" and ":" in value:
        return ":".join(["2001", "db8", *(f"{next(stream):x}" for _ in range(6))])
    if kind == "ip":
        return ".".join(str(1 + next(stream) % n) for n in (223, 254, 254, 254))
    if kind == "key":
        return value[:4] + _like(value[4:] + "x" * more, stream)
    if kind == "phone":
        code = re.match(r"\+\d{1,3}(?=\D)|\+\d|\(?0\d|8(?=[ (-])|", value)[0]
        return code + _like(value[len(code):] + "0" * more, stream)
    if kind == "card":
        made = value[0] + _like(value[1:], stream)
        wanted = _luhn([int(c) for c in value if c.isdigit()]) == 0
        for last in "0123456789" if wanted else "":
            if _luhn([int(c) for c in made[:-1] + last if c.isdigit()]) == 0:
                made = made[:-1] + last
        return made
    return _like(value + ("x" if kind == "secret" else "0") * more, stream)


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        at, kinds, values = [], [], []
        for row, text in enumerate(pc.fill_null(batch.column("text"), "").to_pylist()):
            for kind, value in {(k, text[a:b]) for a, b, k in find_entities(text)}:
                at.append(row)
                kinds.append(kind)
                values.append(value)
        rows = batch.select(["doc_id", "text_key"]).take(pa.array(at, pa.int64()))
        yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(kinds, pa.string()), pa.array(values, pa.string())],
                                         ["doc_id", "text_key", "kind", "value"])


def assign_surrogates(entities: DataFrame, key: bytes) -> DataFrame:
    """(kind, value, attempt, surrogate) of the distinct `entities` (kind, value): no two
    entities share a surrogate, and none gets a value that occurs in the data.
    Entities that clash try again until none is left."""

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = [surrogate(k, v, key, a) for k, v, a in zip(*(batch.column(c).to_pylist() for c in ("kind", "value", "attempt")), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(made, pa.string())], [*batch.schema.names, "surrogate"])

    schema = "kind string, value string, attempt int, surrogate string"
    # Given names are exchanged within their list, which keeps them distinct by itself.
    entities = entities.where("kind <> 'given'").select("kind", "value").distinct()
    made = written(entities.withColumn("attempt", F.lit(0)).mapInArrow(make, schema), "surrogates")
    real = made.select(F.col("value").alias("surrogate")).distinct().withColumn("taken", F.lit(True))
    while True:
        first = made.groupBy("surrogate").agg(F.min(F.struct("attempt", "kind", "value")).alias("first"), F.count("*").alias("n"))
        clashes = (
            first.where("n > 1").join(real, "surrogate", "full")
            .join(made, "surrogate").where(F.col("taken") | (F.struct("attempt", "kind", "value") != F.col("first")))
            .select("kind", "value", (F.col("attempt") + 1).alias("attempt"))
        )
        clashes = written(clashes, "surrogate-clashes")
        if clashes.isEmpty():
            return made
        again = clashes.mapInArrow(make, schema)
        made = written(made.join(clashes, ["kind", "value"], "left_anti").unionByName(again), "surrogates")


def replace_personal_data(docs: DataFrame, key: bytes) -> DataFrame:
    """`docs` (doc_id, text) with personal data in text replaced and n_replaced, the number of
    replacements.

    One entity gets one surrogate wherever it stands, and two entities never share one:
    e-mail and IP addresses, phone, card, bank and identity numbers, access keys,
    passwords, and names after a title or with a known given name, also where the text
    repeats a part of them. Surrogates follow from
    `key` and the entity; only the rare entities whose surrogate clashed with another
    are joined back to their documents.

    Null texts stay null with no replacements, an empty table stays empty. All other columns stay; one
    named n_replaced is replaced.
    """
    docs = in_small_batches(docs).drop("n_replaced").withColumn("text", F.col("text").cast("string"))
    keyed = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.xxhash64("text").alias("text_key"), "text")
    mentions = written(keyed.mapInArrow(_mentions, "doc_id string, text_key bigint, kind string, value string"), "mentions")
    retried = assign_surrogates(mentions, key).where("attempt > 0").select("kind", "value", "attempt")
    exceptions = (
        mentions.join(retried, ["kind", "value"]).groupBy("text_key")
        .agg(F.collect_set(F.struct("kind", "value", "attempt")).alias("__retried"))
    )
    exceptions = written(exceptions, "surrogate-exceptions")
    rows = docs.withColumn("__text_key", F.xxhash64("text"))
    rows = (
        rows.join(broadcast_within(exceptions, 500), rows["__text_key"] == exceptions.text_key, "left")
        .select(*(rows[f"`{c}`"] for c in docs.columns), "__retried")
    )

    names = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            texts, counts = [], []
            for text, retried in zip(batch.column("text").to_pylist(), batch.column("__retried").to_pylist(), strict=True):
                attempts = {(r["kind"], r["value"]): r["attempt"] for r in retried or []}
                parts, end = [], 0
                entities = find_entities(text) if text else []
                for a, b, kind in entities:
                    parts += [text[end:a], surrogate(kind, text[a:b], key, attempts.get((kind, text[a:b]), 0))]
                    end = b
                texts.append("".join(parts) + text[end:] if entities else text)
                counts.append(len(entities))
            columns = [pa.array(texts, pa.string()) if n == "text" else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(counts, pa.int64())], [*names, "n_replaced"])

    return rows.mapInArrow(run, docs.withColumn("n_replaced", F.lit(None).cast("bigint")).schema)


def surrogate_key() -> bytes:
    """The secret that surrogates depend on, from SURROGATE_KEY. Without one, every call draws a
    new key: an entity then has one surrogate within a run, but another in the next."""
    secret = os.environ.get("SURROGATE_KEY")
    return hashlib.sha256(secret.encode()).digest() if secret else os.urandom(32)


def documents_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return replace_personal_data(docs, surrogate_key())
