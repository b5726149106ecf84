"""A content-addressed archive of WARC records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbside.operators.enrich import salted_left_lookup
from kerbside.session import scratch_path

REVISIT_BYTES = 1000  # smaller payloads are stored with each record that has them
HOT_ROWS = 100_000    # records of one payload from which on several tasks share them
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_END = "\r\n"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32(digest: Column) -> Column:
    """The Base32 text, as WARC headers use it, of a SHA-1 digest in hex."""
    fifths = [F.lpad(F.conv(F.substring(digest, i, 5), 16, 32), 4, "0") for i in range(1, 41, 5)]
    return F.translate(F.concat(*fifths), _DIGITS, BASE32)


def _record_id(page: Column, url: Column) -> Column:
    """A URN for a page's record, the same whenever the page is archived again."""
    code = F.md5(F.concat_ws(" ", page.cast("string"), F.coalesce(url, F.lit(""))))
    parts = [F.substring(code, 1, 8), F.substring(code, 9, 4), F.concat(F.lit("8"), F.substring(code, 14, 3)),
             F.concat(F.lit("8"), F.substring(code, 18, 3)), F.substring(code, 21, 12)]
    return F.concat(F.lit("<urn:uuid:"), F.concat_ws("-", *parts), F.lit(">"))


def _field(name: str, value: Column | str) -> Column:
    """A header line, or nothing for a null value."""
    value = F.lit(value) if isinstance(value, str) else value
    return F.coalesce(F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit(_END)), F.lit(""))


def _uri(url: Column) -> Column:
    """`url` without characters that would end or split its header line."""
    for character, code in (("\r", "%0D"), ("\n", "%0A"), (" ", "%20")):
        url = F.replace(url, F.lit(character), F.lit(code))
    return url


def _with_responses(records: DataFrame) -> DataFrame:
    """`records` with the page and address (`first`) whose record holds their payload, null where it
    is their own."""
    copies = records.where(F.col("payload_bytes") >= REVISIT_BYTES).groupBy("sha256").agg(
        F.max(F.struct("page_id", "url")).alias("first"), F.count("*").alias("copies"))
    copies = copies.where("copies > 1 and first.page_id is not null").select("sha256", "first")
    found = salted_left_lookup(records, copies, ["sha256"], HOT_ROWS)
    return found.withColumn("first", F.when(~F.col("first.page_id").eqNullSafe(F.col("page_id")), F.col("first")))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Archive `pages` (page_id, url, html) under `path` as one WARC record each.

    `payloads` holds the bytes of every distinct payload once, named by their SHA-256; `records` the exact headers of each
    record, with the name of its payload. Of records with equal payloads of 1,000 bytes or more, that
    with the largest page_id is a response, the others revisit it. `date` is the time of
    capture.

    A null html is an empty payload; a null url leaves out the target line. Rows that repeat the
    page_id of a response are responses too; rows without a page_id revisit others, but aren't revisited.
    An empty table gives an empty archive.
    """
    payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), F.col("url").cast("string").alias("url"), payload.alias("payload"))
    pages = pages.withColumn("sha256", F.sha2("payload", 256)).withColumn("payload_bytes", F.octet_length("payload").cast("bigint"))
    digests = pages.select("page_id", "url", "sha256", "payload_bytes", F.sha1("payload").alias("sha1"))
    records = _with_responses(digests)

    revisit = F.col("first").isNotNull()
    http = F.concat(F.lit(f"HTTP/1.1 200 OK{_END}Content-Type: text/html; charset=utf-8{_END}"), _field("Content-Length", F.col("payload_bytes")), F.lit(_END))
    length = F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("payload_bytes"))
    head = F.concat(
        F.lit(f"WARC/1.1{_END}"), _field("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _field("WARC-Record-ID", _record_id(F.col("page_id"), F.col("url"))), _field("WARC-Date", date), _field("WARC-Target-URI", _uri(F.col("url"))),
        _field("WARC-Payload-Digest", F.concat(F.lit("sha1:"), base32(F.col("sha1")))),
        _field("WARC-Refers-To", F.when(revisit, _record_id(F.col("first.page_id"), F.col("first.url")))),
        _field("WARC-Refers-To-Target-URI", F.when(revisit, _uri(F.col("first.url")))), _field("WARC-Profile", F.when(revisit, _PROFILE)),
        _field("Content-Type", "application/http; msgtype=response"), _field("Content-Length", length), F.lit(_END), http)
    records.select("page_id", F.col("first.page_id").alias("refers_to"), "sha256", head.alias("head")).write.parquet(f"{path}/records")

    pages.select("sha256", "payload").dropDuplicates(["sha256"]).write.parquet(f"{path}/payloads")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records under `path`, one row each, with payloads checked against their names.

    Returned are page_id, record_type, refers_to (the page whose record holds the payload of a
    revisit), head (the exact headers), payload (in full, for revisits too), its
    payload_bytes and payload_digest (SHA-1 in hex). A damaged payload stops the job.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    intact = F.sha2("payload", 256) == F.col("sha256")
    payloads = payloads.withColumn("payload", F.when(intact, F.col("payload")).otherwise(
        F.raise_error(F.concat(F.lit("damaged payload "), F.col("sha256")))))
    payloads = payloads.withColumn("payload_bytes", F.octet_length("payload").cast("bigint")).withColumn("payload_digest", F.sha1("payload"))
    records = spark.read.parquet(f"{path}/records")
    return salted_left_lookup(records, payloads, ["sha256"], HOT_ROWS).select(
        "page_id", F.regexp_extract("head", "WARC-Type: ([a-z]+)", 1).alias("record_type"), "refers_to", "head", "payload", "payload_bytes", "payload_digest")


def write_warc(records: DataFrame, path: str) -> None:
    """Write archived `records` as WARC files, one for each task, that any WARC reader takes."""
    body = F.when(F.col("record_type") == "revisit", F.lit("")).otherwise(F.col("payload").cast("string"))
    records.select(F.concat("head", body).alias("value")).write.text(path, lineSep=2 * _END)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """All pages written to a new archive and read back from it."""
    path = scratch_path(spark, "archive")
    write_archive(spark.read.parquet(f"{root}/pages.parquet"), path)
    return read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
