"""Content-addressed web archive: payload bytes once, exact record headers apart.

An archive is a folder with two Parquet tables: ``records`` (one exact WARC
header block per page, with the SHA-256 of its payload) and ``payloads`` (each
different payload once). A join on the digest gives every original record back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdrlake.session import scratch_path

CRLF = "\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _header(fields: list[tuple[str, Column]]) -> Column:
    """A header block; a NULL field is left out, and line ends inside a value become spaces."""
    lines = [F.concat(F.lit(f"{name}: "), F.regexp_replace(value, r"[\r\n]+", " "), F.lit(CRLF))
             for name, value in fields]
    return F.concat(F.lit(f"WARC/1.1{CRLF}"), *(F.coalesce(x, F.lit("")) for x in lines), F.lit(CRLF))


def _field(name: str) -> Column:
    found = F.regexp_extract("header", rf"(?md)^{name}: (.*)\r$", 1)
    return F.when(found != "", found)


def write_archive(pages: DataFrame, path: str, captured_at: str = "1970-01-01T00:00:00Z",
                  min_revisit_bytes: int = 100) -> None:
    """Archive page_id, url and html (NULL: empty) under the new folder ``path``.

    Of pages with equal payloads of ``min_revisit_bytes`` or more, the one with
    the smallest page_id is a response and the others revisit it. Repeated rows
    of that page are responses too, as are pages without an id when none of
    their copies has one. Other columns are left out.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    (rows.groupBy("digest").agg(F.first("payload").alias("payload"))
     .write.option("compression", "zstd").parquet(f"{path}/payloads"))
    heads = rows.select("page_id", "url", "digest", F.octet_length("payload").alias("size"))
    firsts = (heads.where(F.col("size") >= min_revisit_bytes)
              .groupBy("digest").agg(F.min("page_id").alias("first_id")))
    heads = heads.join(firsts, "digest", "left")
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    header = _header([
        ("WARC-Type", F.when(again, "revisit").otherwise("response")),
        ("WARC-Record-ID", F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                                    F.lit(">"))),
        ("WARC-Refers-To", F.when(again, F.concat(F.lit("<urn:page:"), "first_id", F.lit(">")))),
        ("WARC-Profile", F.when(again, REVISIT_PROFILE)),
        ("WARC-Target-URI", F.col("url")),
        ("WARC-Date", F.lit(captured_at)),
        ("WARC-Payload-Digest", F.concat(F.lit("sha256:"), "digest")),
        ("Content-Type", F.lit("text/html")),
        ("Content-Length", F.col("size").cast("string"))])
    (heads.select(header.alias("header"), "digest")
     .write.option("compression", "zstd").parquet(f"{path}/records"))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record: header, payload, and the payload's digest and size as found in its bytes.

    A payload that doesn't match the digest it is stored under fails the read.
    """
    payloads = spark.read.parquet(f"{path}/payloads")
    payloads = payloads.select(
        F.col("digest").alias("stored"), "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"))
    payloads = payloads.withColumn("payload_digest", F.when(
        F.col("stored") == F.col("payload_digest"), F.col("payload_digest")).otherwise(
        F.raise_error(F.concat(F.lit("payload damaged: "), "stored"))))
    return (spark.read.parquet(f"{path}/records").join(payloads, F.col("digest") == F.col("stored"))
            .select("header", "payload", "payload_bytes", "payload_digest"))


def whole_records(archive: DataFrame) -> DataFrame:
    """The original bytes of each record, as a WARC file holds them."""
    end = F.lit(CRLF * 2).cast("binary")
    return archive.select(F.concat(F.col("header").cast("binary"), "payload", end).alias("record"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, then list what the archive holds for each of them."""
    path = scratch_path(spark, "web-archive")
    write_archive(spark.read.parquet(f"{data_dir}/pages.parquet"), path)

    def page(name: str) -> Column:
        return F.regexp_extract(_field(name), r"^<urn:page:(-?\d+)>$", 1)

    ids = {name: F.when(page(name) != "", page(name)).cast("long") for name in ("WARC-Record-ID", "WARC-Refers-To")}
    return read_archive(spark, path).select(
        ids["WARC-Record-ID"].alias("page_id"), "payload_bytes", "payload_digest",
        _field("WARC-Type").alias("record_type"), ids["WARC-Refers-To"].alias("refers_to"))
