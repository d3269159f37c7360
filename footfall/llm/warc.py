"""A content-addressed web archive: payloads stored once, record headers kept exactly.

An archive is a folder of two tables.  ``payloads`` holds each distinct payload once,
under its SHA-256 digest.  ``records`` holds one WARC/1.1 header per capture, byte for
byte as a WARC file would show it, with the digest that leads to its payload.  A join
of the two restores every original record.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.session import join_path, new_work_path
from footfall.sources.tables import read_table

#: Payloads below this many bytes are never turned into revisits.
MIN_REVISIT_BYTES = 100

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _record_id(page_id: Column) -> Column:
    return F.concat(F.lit("<urn:page:"), page_id.cast("string"), F.lit(">"))


def _header(record_type: Column, refers_to: Column, date: str) -> Column:
    """The header block of one record; lines whose value is null are left out."""
    safe_url = F.regexp_replace("url", "[\\r\\n]", "")
    length = F.when(record_type == "revisit", 0).otherwise(F.col("payload_bytes"))
    lines = [
        F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), record_type),
        F.concat(F.lit("WARC-Record-ID: "), _record_id(F.col("page_id"))),
        F.lit(f"WARC-Date: {date}"),
        F.concat(F.lit("WARC-Target-URI: "), safe_url),
        F.concat(F.lit("WARC-Payload-Digest: sha256:"), F.col("digest")),
        F.when(record_type == "revisit", F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("WARC-Refers-To: "), _record_id(refers_to)),
        F.lit("Content-Type: text/html; charset=utf-8"),
        F.concat(F.lit("Content-Length: "), length.cast("string")),
    ]
    return F.concat(F.concat_ws("\r\n", *lines), F.lit("\r\n\r\n"))


def write_archive(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``) to ``path``.

    Of captures with one payload of at least ``MIN_REVISIT_BYTES`` bytes, the one with the
    smallest ``page_id`` becomes a response and the others revisit it; all others are
    responses.  A null page is an empty payload; rows without ``page_id`` get no record id
    and are revisits where a numbered page has their payload.  Repeated rows are repeated
    records.  Other columns are ignored.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    captures = (pages.select("page_id", "url", payload.alias("payload"))
                .withColumn("digest", F.sha2("payload", 256))
                .withColumn("payload_bytes", F.octet_length("payload").cast("long")))
    (captures.select("digest", "payload").dropDuplicates(["digest"])
     .write.parquet(join_path(path, "payloads")))

    # Only digests and ids are shuffled here; copies meet in a per-digest minimum first.
    slim = captures.drop("payload")
    firsts = (slim.filter(F.col("payload_bytes") >= MIN_REVISIT_BYTES)
              .groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("copies"))
              .filter("copies > 1").drop("copies"))
    linked = slim.join(firsts, "digest", "left")
    is_revisit = F.coalesce(~F.col("page_id").eqNullSafe(F.col("first_page")), F.lit(False)) \
        & F.col("first_page").isNotNull()
    record_type = F.when(is_revisit, "revisit").otherwise("response")
    (linked.withColumn("header", _header(record_type, F.when(is_revisit, F.col("first_page")), date))
     .select("page_id", "digest", "header")
     .write.parquet(join_path(path, "records")))


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of an archive: ``page_id``, ``header`` and the full ``payload`` it stands
    for, with its ``payload_digest`` and ``payload_bytes``.

    Each payload is hashed again; one that does not match its digest stops the job.
    """
    payloads = spark.read.parquet(join_path(path, "payloads"))
    actual = F.sha2("payload", 256)
    damaged = F.raise_error(F.concat(F.lit("damaged payload "), F.col("digest")))
    checked = payloads.select(
        "digest", "payload", F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(actual == F.col("digest"), actual).otherwise(damaged).alias("payload_digest"))
    return spark.read.parquet(join_path(path, "records")).join(checked, "digest").drop("digest")


def header_field(name: str) -> Column:
    """The value of one line of ``header``, or null where the line is absent."""
    value = F.regexp_extract("header", rf"\r\n{name}: ([^\r]*)", 1)
    return F.when(value != "", value)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the ``pages`` table in the shared folder, read the archive back, and report
    each page's payload size, digest, record type and the page that it revisits."""
    path = new_work_path(spark, "web-archive")
    write_archive(read_table(spark, data_dir, "pages", ["page_id", "url", "html"]), path)
    refers_to = F.regexp_extract(header_field("WARC-Refers-To"), "<urn:page:(-?[0-9]+)>", 1)
    return read_archive(spark, path).select(
        "page_id", "payload_bytes", "payload_digest",
        header_field("WARC-Type").alias("record_type"), refers_to.cast("long").alias("refers_to"))
