"""A content-addressed web archive that round-trips WARC records byte for byte.

A record consists of its ``header`` (the WARC header and any HTTP header, verbatim), its ``payload`` and a blank
line. An archive folder has two Parquet tables: ``headers``, each with the SHA-256 of its payload, and
``payloads``, deduplicated by that digest. Payloads are bucketed by digest, so they are shuffled once on write
and never on read. A manifest, written last, marks the archive as complete.

Digests are verified twice: payloads with the same digest must also match on a second hash before deduplication,
and every payload is rehashed on read. A missing or corrupt payload raises an error instead of dropping the record.
"""

from __future__ import annotations

import json
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    first,
    lit,
    lpad,
    md5,
    nullif,
    octet_length,
    raise_error,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring,
    translate,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from ebbline.errors import InvalidInputError
from ebbline.llm.bucketed import bucket_count, read_bucketed, write_bucketed
from ebbline.llm.joins import skew_join
from ebbline.llm.kernels.warc_files import BLANK_LINE, RECORD_SCHEMA, split_files
from ebbline.storage import join_path, exists, read_text, stage, write_text

_HEADER_SCHEMA = "header binary, digest binary, refers boolean"
_PAYLOAD_SCHEMA = "digest binary, payload binary"

# The WARC 1.1 profile for a revisit record whose payload is identical to an earlier one.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# The base-32 digits produced by Spark's conv(), and the RFC 4648 alphabet they map to.
_BASE32_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def write_page_archive(
    pages_df: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> None:
    """Write one record per row of ``pages_df`` to a new archive, with its UTF-8 encoded HTML as the payload.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest ``page_id`` is a
    response and the others are revisits of it. Smaller payloads are all responses, but are still stored only once.

    Null HTML becomes an empty payload, a null URL becomes "about:blank", and whitespace in URLs is escaped. Null
    IDs sort first. Duplicate rows produce identical records. Other columns are ignored, and empty input produces
    an empty archive.
    """
    payload = coalesce(col("html").cast("binary"), lit(b"")).alias("payload")
    payloads_df = pages_df.select(
        col("page_id").cast("long"), _target_uri(col("url")).alias("target"), payload
    )
    payloads_df = payloads_df.withColumn("digest", _sha256("payload"))
    meta_df = payloads_df.withColumns(
        {"size": octet_length("payload"), "sha1": F.sha1("payload")}
    ).drop("payload")
    meta_df = stage(
        meta_df.select(
            struct("page_id", "target").alias("page"), "digest", "size", "sha1"
        )
    )
    meta_df = skew_join(
        meta_df, meta_df.groupBy("digest").agg(F.max("page").alias("latest")), "digest"
    )
    meta_df = meta_df.withColumn(
        "refers", (col("size") >= min_revisit_bytes) & (col("page") != col("latest"))
    )
    date = captured_at.astimezone(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    _write_archive(
        meta_df.select(_build_page_header(date).alias("header"), "digest", "refers"),
        payloads_df,
        folder,
    )


def write_record_archive(records: DataFrame, folder: str) -> None:
    """Write existing ``header`` and ``payload`` records to a new archive, treating nulls as empty bytes."""
    records = records.select(
        *[coalesce(name, lit(b"")).alias(name) for name in ("header", "payload")]
    )
    records = records.withColumn("digest", _sha256("payload"))
    _write_archive(
        records.select("header", "digest", lit(False).alias("refers")), records, folder
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``header``, full ``payload`` and original ``record``, which omits the payload for revisits."""
    manifest_path = join_path(folder, "manifest.json")
    if not exists(spark, manifest_path):
        raise InvalidInputError(f"{folder} is not a complete archive")
    num_buckets = json.loads(read_text(spark, manifest_path))["buckets"]
    payloads_df = read_bucketed(
        spark,
        join_path(folder, "payloads"),
        StructType.fromDDL(_PAYLOAD_SCHEMA),
        "digest",
        num_buckets,
    )
    joined_df = skew_join(
        spark.read.schema(_HEADER_SCHEMA).parquet(join_path(folder, "headers")),
        payloads_df,
        "digest",
        "left",
    )
    integrity_error = raise_error(
        concat(lit("missing or altered payload "), F.hex("digest"))
    )
    digest_matches = _sha256("payload") == col("digest")
    verified_df = joined_df.withColumn(
        "payload", when(digest_matches, col("payload")).otherwise(integrity_error)
    )
    body = when(col("refers"), lit(b"")).otherwise(col("payload"))
    return verified_df.select(
        "header", "payload", concat("header", body, lit(BLANK_LINE)).alias("record")
    )


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``header`` and ``payload`` of every record in plain or gzipped WARC files of up to 2 GB each."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select("path", "content")
        .mapInArrow(split_files, RECORD_SCHEMA)
    )


def write_warc_files(records: DataFrame, folder: str) -> None:
    """Write the ``record`` column to a new folder as gzipped WARC files, one per partition."""
    trimmed_record = substring("record", 1, octet_length("record") - len(BLANK_LINE))
    records.select(trimmed_record.cast("string")).write.text(
        folder, compression="gzip", lineSep=BLANK_LINE.decode()
    )


def get_header_field(name: str, header: str = "header") -> Column:
    """Return the value of the first header field called ``name``, or null if it is missing or empty."""
    value = regexp_extract(
        col(header).cast("string"), rf"\r\n(?i:\Q{name}\E):[ \t]*([^\r]*)", 1
    )
    return nullif(value, lit(""))


def sha1_hex_to_base32(sha1: Column) -> Column:
    """Convert a hex SHA-1 digest to the Base32 encoding used in WARC headers."""
    chunks = [
        lpad(conv(substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 40, 10)
    ]
    return translate(concat(*chunks), _BASE32_DIGITS, _BASE32_ALPHABET)


def _write_archive(headers: DataFrame, payloads_df: DataFrame, folder: str) -> None:
    spark = headers.sparkSession
    if exists(spark, join_path(folder, "headers")):
        raise InvalidInputError(f"{folder} already holds an archive")
    headers.write.parquet(join_path(folder, "headers"), compression="zstd")
    hashes_match = F.min("second_hash") == F.max("second_hash")
    collision_error = raise_error(
        concat(lit("different payloads share the digest "), F.hex("digest"))
    )
    hashed_df = payloads_df.select(
        "digest", "payload", xxhash64("payload").alias("second_hash")
    )
    deduped_df = hashed_df.groupBy("digest").agg(
        when(hashes_match, first("payload")).otherwise(collision_error).alias("payload")
    )
    num_buckets = bucket_count(spark)
    write_bucketed(deduped_df, join_path(folder, "payloads"), "digest", num_buckets)
    write_text(
        spark,
        join_path(folder, "manifest.json"),
        json.dumps({"digest": "sha256", "buckets": num_buckets}),
    )


def _build_page_header(date: str) -> Column:
    """Build the WARC and HTTP headers for a page."""
    is_revisit = col("refers")
    http_header = _format_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": col("size")},
    )
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page", date),
        "WARC-Date": date,
        "WARC-Target-URI": col("page.target"),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1_hex_to_base32(col("sha1"))),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("latest", date)),
        "WARC-Refers-To-Target-URI": when(is_revisit, col("latest.target")),
        "WARC-Refers-To-Date": when(is_revisit, date),
        "Page-ID": col("page.page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("latest.page_id")),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": octet_length(http_header)
        + when(is_revisit, 0).otherwise(col("size").cast("long")),
    }
    return concat(_format_header("WARC/1.1", fields), http_header).cast("binary")


def _format_header(start_line: str, fields: dict[str, Column | str]) -> Column:
    """Format a header with its terminating blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), lit(value).cast("string"))
        for name, value in fields.items()
    ]
    return concat_ws("\r\n", lit(start_line), *lines, lit("\r\n"))


def _record_id(page: str, date: str) -> Column:
    """Build a name-based UUID, so revisits can reference their response and task retries write the same record."""
    name_hash = md5(
        concat_ws(" ", lit(date), f"{page}.page_id", f"{page}.target", F.hex("digest"))
    )
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    return coalesce(
        nullif(regexp_replace(url, r"[\x00-\x20]", "%20"), lit("")), lit("about:blank")
    )


def _sha256(payload: str) -> Column:
    return unhex(sha2(payload, 256))
