"""A content-addressed web archive: payloads stored once, record headers apart, records put together by joins.

``write_archive`` keeps two Parquet tables: ``payloads`` (one row per distinct payload, under its
SHA-256) and ``records`` (the exact header bytes of every WARC record). ``read_archive`` joins them
back into the original WARC/1.1 records, byte for byte, and verifies each payload against its address.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dailybars.llm.common import key_filter

BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """SHA-1 in base32, as WARC headers carry it: 160 bits as 32 letters, 20 bits (5 hex digits) at a time."""
    hexed = F.sha1(payload)
    letters = []
    for i in range(8):
        number = F.conv(F.substring(hexed, 5 * i + 1, 5), 16, 10).cast("int")
        letters += [F.substring(F.lit(BASE32), F.shiftright(number, s).bitwiseAND(31) + 1, F.lit(1)) for s in (15, 10, 5, 0)]
    return F.concat(*letters)


def record_headers(pages: DataFrame, revisit_from: int = 0, key: str = "page_id", payload: str = "html",
                   url: str = "url", date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """The WARC header of every page: ``page_id, record_type, sha256, header, payload``.

    Of pages with equal payloads of at least ``revisit_from`` bytes, the one with the smallest key is
    a ``response``; the others are ``revisit`` records that refer to it and carry no payload. Smaller
    payloads always make responses. A null payload is empty, a null url is left out, and a control
    character in a url becomes a space. Pages that repeat the smallest key are all responses.
    """
    body = F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8")
    rows = pages.select(F.col(key).alias("page_id"), F.regexp_replace(F.col(url), r"[\x00-\x1f\x7f]", " ").alias("url"),
                        body.alias("payload")).withColumns({
        "sha256": F.sha2("payload", 256), "sha1": base32_sha1(F.col("payload")), "size": F.octet_length("payload")})
    first = (rows.where(F.col("size") >= revisit_from).groupBy("sha256")
             .agg(F.min("page_id").alias("first_id"), F.count("*").alias("uses")).where("uses > 1").drop("uses"))
    rows = rows.join(first, "sha256", "left")
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    record_id = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(c.cast("string"), F.lit("null")), F.lit(">"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), F.col("url")),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("sha1")),
        F.concat(F.lit("WARC-Refers-To: "), F.when(again, record_id(F.col("first_id")))),
        F.when(again, F.lit("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
        F.lit("Content-Type: text/html"),
        F.concat(F.lit("Content-Length: "), F.when(again, F.lit(0)).otherwise(F.col("size")).cast("string")),
        F.lit("\r\n"),
    ]
    return rows.select("page_id", F.when(again, "revisit").otherwise("response").alias("record_type"), "sha256",
                       F.encode(F.concat_ws("\r\n", *lines), "UTF-8").alias("header"), "payload")


def write_archive(records: DataFrame, path: str) -> None:
    """Store ``records`` (from :func:`record_headers`) under ``path``, each distinct payload once.

    Payloads that no other record has are written where they are. The others are grouped by address,
    copies collapsing before the shuffle. Payloads sharing an address must be equal: the writer compares
    a second hash within each group and fails on a difference.
    """
    payloads = records.select("sha256", "payload")
    shared, single = key_filter(payloads, [F.col("sha256")], records.count(), repeated=True).split(payloads, [F.col("sha256")])
    second = F.xxhash64("payload")
    same = F.when(F.min(second) == F.max(second), F.min("payload")).otherwise(
        F.raise_error(F.lit("different payloads share one digest")))
    single.unionByName(shared.groupBy("sha256").agg(same.alias("payload"))).write.parquet(f"{path}/payloads")
    records.select("page_id", "record_type", "sha256", "header").write.parquet(f"{path}/records")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The archive's records: ``header, payload`` (null for revisits' own block) and ``record``, the exact WARC bytes.

    ``payload`` is the full payload, of revisits too. One that no longer matches its address fails the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    checked = payloads.withColumn("payload", F.when(F.sha2("payload", 256) == F.col("sha256"), F.col("payload"))
                                  .otherwise(F.raise_error(F.lit("a stored payload does not match its digest"))))
    block = F.when(F.col("record_type") == "revisit", F.lit(b"")).otherwise(F.col("payload"))
    return (spark.read.parquet(f"{path}/records").join(checked, "sha256")
            .select("header", "payload", F.concat("header", block, F.lit(b"\r\n\r\n")).alias("record")))


def header_field(header: Column, name: str) -> Column:
    """The value of one field of a WARC header, null where it is absent."""
    found = F.regexp_extract(F.decode(header, "UTF-8"), rf"\r\n{name}: ([^\r\n]*)", 1)
    return F.when(found != "", found)
