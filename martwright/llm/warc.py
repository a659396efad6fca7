"""Archive pages as WARC records with deduplicated payloads, and list the contents of archives.

Revisit records are identified from digests alone, so payloads are shuffled only once, when the files are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    format_string,
    greatest,
    length,
    lit,
    map_from_arrays,
    md5,
    nullif,
    posexplode,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from martwright.llm.corpus import materialize_with_broadcast_hint
from martwright.llm.warc_files import CHUNK_BYTES
from martwright.llm.words import strided_offsets, text_or_empty
from martwright.operators.dedup import keep_first
from martwright.operators.lookups import lookup
from martwright.scratch import materialize

# The standard WARC profile for a revisit whose payload is identical to that of the record it refers to.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def pages_to_chunks(
    pages: DataFrame,
    captured_at: str,
    min_revisit_bytes: int = 1000,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Convert pages (``page_id``, ``url``, ``html``) to a chunk table for ``write_chunks``, one record per page.

    The payload is the UTF-8 encoded HTML, or empty if that is null. Among identical payloads of at least
    ``min_revisit_bytes``, the page with the highest id becomes the response and the others become revisits. Ties go
    to the highest record id, and null ids sort lowest. Duplicate rows produce one record. A missing URL is recorded
    as ``about:blank``. ``captured_at`` is the crawl timestamp, such as ``2026-01-31T12:00:00Z``.
    """
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("content")
    )
    records = hashed.withColumn(
        "record_id",
        _record_id(lit(captured_at).alias("at"), "page_id", "url", "content"),
    )
    revisits = materialize_with_broadcast_hint(
        _find_revisits(
            records.filter(length("payload") >= min_revisit_bytes).drop(
                "url", "payload"
            )
        )
    )
    resolved = keep_first(records, ["record_id"], ["record_id"]).join(
        revisits, "record_id", "left"
    )

    is_revisit = col("refers_to").isNotNull()
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": lit(captured_at),
        "WARC-Target-URI": _target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha1:"), sha1("payload")),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": col("refers_to"),
        "Page-ID": col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
    }
    warc_records = resolved.select(
        "record_id",
        map_from_arrays(lit(list(headers)), array(*headers.values())).alias("headers"),
        format_string(_HTTP_HEADER_TEMPLATE, length("payload"))
        .cast("binary")
        .alias("http_head"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
    )
    return chunk_payloads(warc_records, chunk_bytes)


def chunk_payloads(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split records (``record_id``, ``headers``, ``http_head``, ``payload``) into one row per payload chunk."""
    starts = strided_offsets(greatest(length("payload") - 1, lit(0)), chunk_bytes)
    payload_slices = transform(
        starts, lambda start: substring("payload", start + 1, chunk_bytes)
    )
    with_size = records.withColumn("payload_bytes", length("payload").cast("bigint"))
    chunks = with_size.select(
        "*", posexplode(payload_slices).alias("chunk_no", "data")
    ).drop("payload")
    return chunks.withColumns(
        {
            name: when(col("chunk_no") == 0, col(name))
            for name in ("headers", "http_head")
        }
    )


def list_records(chunks: DataFrame) -> DataFrame:
    """Return one row per record in the output of ``read_chunks``, with the payload size and SHA-1 as read.

    A revisit inherits both from the response it ``refers_to``; they are null if no archive contains that response.
    """
    headers = col("headers")
    is_last = col("is_last")
    fields = {
        "page_id": headers["page-id"].try_cast("bigint"),
        "url": headers["warc-target-uri"],
        "record_type": headers["warc-type"],
        "original": headers["warc-refers-to"],
        "payload_bytes": col("payload_bytes"),
        "payload_digest": when(is_last, col("running_digest")),
        "digest_ok": col("digest_ok"),
        "n_chunks": col("chunk_no") + 1,
    }
    boundary_chunks = chunks.filter((col("chunk_no") == 0) | is_last).select(
        "record_id", *(v.alias(k) for k, v in fields.items())
    )
    records = materialize(
        boundary_chunks.groupBy("record_id").agg(
            *(F.max(name).alias(name) for name in fields)
        )
    )

    inherited_cols = ["payload_bytes", "payload_digest", "digest_ok"]
    non_revisits = records.filter("original IS NULL")
    originals = non_revisits.select(
        col("record_id").alias("original"),
        col("page_id").alias("refers_to"),
        *inherited_cols,
    )
    revisits = lookup(
        records.filter("original IS NOT NULL").drop(*inherited_cols),
        originals,
        ["original"],
    )
    return non_revisits.unionByName(revisits, allowMissingColumns=True).drop("original")


def _find_revisits(candidates: DataFrame) -> DataFrame:
    """Map the ``record_id`` of each duplicate payload to the canonical record it ``refers_to``."""
    candidates = materialize(candidates)
    canonical_id = F.max(struct("page_id", "record_id"))["record_id"]
    canonical_records = candidates.groupBy("content").agg(
        canonical_id.alias("refers_to"), count("*").alias("copies")
    )
    joined = lookup(candidates, canonical_records.filter("copies > 1"), ["content"])
    return (
        joined.filter("record_id != refers_to")
        .select("record_id", "refers_to")
        .distinct()
    )


def _record_id(*parts: Column | str) -> Column:
    """Build a deterministic, name-based UUID, so that a retried task produces the same record ids."""
    hex_digest = md5(to_json(struct(*parts)))
    return regexp_replace(
        hex_digest, "^(.{8})(.{4}).(.{3}).(.{3})(.{12})$", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))
