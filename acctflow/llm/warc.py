"""A content-addressed archive of web records.

An archive has two tables.  ``payloads`` holds the bytes of each distinct
payload once, under their SHA-256 digest.  ``records`` holds the exact headers
of every WARC/1.1 record, with the digest of its payload.  Joining the two
gives back every record byte for byte.  Of records with the same payload one is
a response and the others are revisits that refer to it.

A payload that very many pages share is combined before the shuffle when
written, and read by a join that adaptive execution can split.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from acctflow.sources.sinks import write_table

_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest of binary ``data`` in upper-case base 32, as WARC headers carry it."""
    digest = F.sha1(data)
    # Ten hexadecimal digits are eight digits of base 32, which conv() writes as 0-9, A-V.
    parts = [F.lpad(F.conv(F.substring(digest, k, 10), 16, 32), 8, "0") for k in (1, 11, 21, 31)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _lines(*lines: Column | str) -> Column:
    """Header lines, each ended by CR LF; null ones are left out."""
    return F.concat(*[F.coalesce(F.concat(F.lit(x) if isinstance(x, str) else x, F.lit("\r\n")), F.lit("")) for x in lines])


def write_archive(pages: DataFrame, path: str, id_col: str = "page_id", url_col: str = "url", body_col: str = "html",
                  min_revisit: int = 0, captured: dt.datetime | None = None) -> None:
    """Write one record per row of ``pages`` below ``path``.

    The payload is the body in UTF-8; a null body is empty.  Among equal
    payloads of at least ``min_revisit`` bytes the row with the largest id is
    the response; rows that repeat that id are responses too, and rows without
    an id are responses only if no row with the payload has one.  Control
    characters in a url are percent-encoded; a null url has no header line.
    """
    body = F.coalesce(F.col(body_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), body.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    write_table(rows.groupBy("digest").agg(F.max("id").alias("owner"), F.first("payload").alias("payload"))
                .withColumn("payload_bytes", F.octet_length("payload").cast("long"))
                .withColumn("payload_digest", sha1_base32(F.col("payload"))), f"{path}/payloads")
    known = pages.sparkSession.read.parquet(f"{path}/payloads").drop("payload")
    first = F.col("id").eqNullSafe(F.col("owner")) | (F.col("payload_bytes") < min_revisit)
    url = F.col("url")
    for code in (*range(32), 127):
        url = F.replace(url, F.lit(chr(code)), F.lit(f"%{code:02X}"))
    name = lambda c: F.concat(F.lit("<urn:page:"), F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit(">"))
    http = _lines("HTTP/1.1 200 OK", "Content-Type: text/html; charset=utf-8",
                  F.concat(F.lit("Content-Length: "), "payload_bytes"), "")
    when = (captured or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    size = F.octet_length("http") + F.when(F.col("first"), F.col("payload_bytes")).otherwise(0)
    head = _lines("WARC/1.1", F.concat(F.lit("WARC-Type: "), F.when(F.col("first"), "response").otherwise("revisit")),
                  F.concat(F.lit("WARC-Record-ID: "), name("id")), f"WARC-Date: {when}",
                  F.concat(F.lit("WARC-Target-URI: "), url),
                  F.concat(F.lit("WARC-Payload-Digest: sha1:"), "payload_digest"),
                  F.when(~F.col("first"), F.lit(f"WARC-Profile: {_REVISIT}")),
                  F.when(~F.col("first"), F.concat(F.lit("WARC-Refers-To: "), name("owner"))),
                  "Content-Type: application/http; msgtype=response",
                  F.concat(F.lit("Content-Length: "), size), "")
    records = (rows.drop("payload").join(known, "digest").withColumn("first", first).withColumn("http", http)
               .select("id", "digest", F.concat(head, "http").alias("headers")))
    write_table(records, f"{path}/records")


def _field(name: str, pattern: str) -> Column:
    found = F.regexp_extract("headers", f"\r\n{name}: {pattern}\r\n", 1)
    return F.when(found != "", found)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """The records of an archive: ``id, record_type, refers_to, url, headers, payload, payload_bytes, payload_digest``.

    ``headers`` are the WARC and HTTP header lines.  ``payload`` is also given
    for revisits.  Size and SHA-1 digest are taken anew from the stored bytes,
    once per distinct payload; bytes that do not fit their digest raise an error.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        F.when(F.sha2("payload", 256) == F.col("digest"), F.col("digest"))
        .otherwise(F.raise_error(F.concat(F.lit("damaged payload "), "digest"))).alias("digest"),
        "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        sha1_base32(F.col("payload")).alias("payload_digest"))
    records = spark.read.parquet(f"{path}/records")
    kind = records.schema["id"].dataType
    return records.join(payloads, "digest").select(
        "id", _field("WARC-Type", "(\\w+)").alias("record_type"),
        _field("WARC-Refers-To", "<urn:page:(.*?)>").cast(kind).alias("refers_to"),
        _field("WARC-Target-URI", "([^\r]*)").alias("url"), "headers", "payload", "payload_bytes", "payload_digest")


def record_bytes() -> Column:
    """The whole record as a WARC file holds it, for rows of :func:`read_archive`."""
    body = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return F.concat(F.col("headers").cast("binary"), body, F.lit(b"\r\n\r\n"))
