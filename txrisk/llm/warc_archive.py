"""A content-addressed web archive: payloads stored once, record headers kept exactly.

An archive is a folder with two Parquet tables. ``payloads`` holds each
distinct payload once under its SHA-256. ``records`` holds one row per WARC
record: the exact bytes of its WARC and HTTP headers and the digest of its
payload. Joining the two restores every original record. As in a plain WARC
file, of equal payloads from a minimum size on one record is the response and
the others are revisits that refer to it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REVISIT_BYTES = 1000
_HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_END = "\r\n\r\n"


def _record_id(page: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), F.coalesce(page.cast("string"), F.lit("")), F.lit(">"))


def _line(name: str, value: Column | str) -> Column:
    return F.concat(F.lit(f"{name}: "), value if isinstance(value, Column) else F.lit(value), F.lit("\r\n"))


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z") -> None:
    """Archive every row of ``pages`` (``page_id, url, html``) in the new folder ``path``.

    A null ``html`` is an empty payload; line breaks in a URL are
    percent-encoded. Of equal payloads of at least ``REVISIT_BYTES`` bytes the
    one with the largest ``page_id`` is the response. Repeated rows with one
    ``page_id`` each keep a record of the same type.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumns(
        {"sha256": F.sha2("payload", 256), "sha1": F.sha1("payload"), "n_bytes": F.octet_length("payload").cast("long")}
    )
    rows.groupBy("sha256").agg(F.first("payload").alias("payload")).write.option("compression", "zstd").parquet(f"{path}/payloads")

    heads = rows.drop("payload")
    owners = heads.where(F.col("n_bytes") >= REVISIT_BYTES).groupBy("sha256").agg(F.max("page_id").alias("owner"))
    revisit = F.coalesce(F.col("owner") != F.col("page_id"), F.lit(False))
    url = F.replace(F.replace(F.coalesce("url", F.lit("")), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    http = F.lit(_HTTP)
    head = F.concat(
        F.lit("WARC/1.1\r\n"),
        _line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _line("WARC-Record-ID", _record_id(F.col("page_id"))),
        _line("WARC-Target-URI", url),
        _line("WARC-Date", captured_at),
        _line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "sha1")),
        F.when(revisit, F.concat(_line("WARC-Refers-To", _record_id(F.col("owner"))), _line("WARC-Profile", _REVISIT))).otherwise(""),
        _line("Content-Type", "application/http; msgtype=response"),
        _line("Content-Length", (F.lit(len(_HTTP)) + F.when(revisit, 0).otherwise(F.col("n_bytes"))).cast("string")),
        F.lit("\r\n"),
        http,
    )
    heads.join(owners, "sha256", "left").select("sha256", head.cast("binary").alias("head")).write.option(
        "compression", "zstd"
    ).parquet(f"{path}/records")


def _field(name: str) -> Column:
    """A header field. Only a line feed ends a line here, not the other line ends of Unicode, which a URL may have."""
    return F.regexp_extract(F.col("head").cast("string"), rf"(?dm)^{name}: (.*)\r$", 1)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive with its headers' fields, its full payload and its WARC bytes.

    ``intact`` is true when the stored payload still has the digests it was
    filed and announced under. ``record`` holds the record as it stands in a
    WARC file: a revisit has no payload there, while ``payload`` has the
    bytes it refers to.
    """
    payloads = spark.read.parquet(f"{path}/payloads").select(
        "sha256",
        "payload",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        (F.sha2("payload", 256) == F.col("sha256")).alias("_same"),
    )
    records = spark.read.parquet(f"{path}/records").select("sha256", "head")
    joined = records.join(payloads, "sha256").withColumn("record_type", _field("WARC-Type"))
    page = r"<urn:page:(-?\d*)>"
    own = F.when(F.col("record_type") == "response", F.col("payload")).otherwise(F.lit(b""))
    return joined.select(
        _number(_field("WARC-Record-ID"), page).alias("page_id"),
        _field("WARC-Target-URI").alias("url"),
        "record_type",
        _number(_field("WARC-Refers-To"), page).alias("refers_to"),
        "payload",
        "payload_bytes",
        "payload_digest",
        (F.col("_same") & (_field("WARC-Payload-Digest") == F.concat(F.lit("sha1:"), "payload_digest"))).alias("intact"),
        F.concat("head", own, F.lit(_END.encode())).alias("record"),
    )


def _number(text: Column, pattern: str) -> Column:
    return F.regexp_extract(text, pattern, 1).try_cast("bigint")


def export_warc(archive: DataFrame, path: str) -> None:
    """Write the records of :func:`read_archive` as uncompressed WARC files in the new folder ``path``."""
    body = F.expr(f"substring(record, 1, octet_length(record) - {len(_END)})").cast("string")
    archive.select(body).write.option("lineSep", _END).text(path)
