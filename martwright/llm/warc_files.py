"""Read and write WARC 1.1 archives as a table of chunks, so that no task has to hold a whole record in memory.

A record consists of the rows sharing a ``record_id``. Its payload is split across ``data`` chunks, numbered from 0 by
``chunk_no``. Chunk 0 also carries the WARC ``headers`` and the HTTP header block. Reads and writes both stream one
chunk at a time. Tasks open files through PyArrow, which supports shared file systems, HDFS and object stores.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martwright.filesystem import HadoopDirectory
from martwright.frames import to_ddl, create_empty_df
from martwright.scratch import materialize

CHUNK_BYTES = 2**16

CHUNK_COLUMNS = {
    "record_id": "string",
    "chunk_no": "int",
    "headers": "map<string,string>",
    "http_head": "binary",
    "payload_bytes": "bigint",
    "data": "binary",
}

# Reading adds the payload's running SHA-1 and, on the last chunk, whether it matches the declared digest.
READ_COLUMNS = {
    **CHUNK_COLUMNS,
    "running_digest": "string",
    "is_last": "boolean",
    "digest_ok": "boolean",
}

_MAX_HEADER_BYTES = 2**24
_BATCH_BYTES = 2**22
_RECORD_END = b"\r\n\r\n"


def write_chunks(
    chunks: DataFrame, output_dir: str, compression_level: int = 3
) -> DataFrame:
    """Write a chunk table to an empty or new directory, and return each archive's ``file``, ``records`` and ``bytes``.

    Each shuffle partition becomes one archive, with one gzip member per record. Files are renamed into place only
    when complete, and task retries write the same bytes, so a lost executor leaves no partial or duplicate archives.
    The write fails if a record's chunks are missing, duplicated or do not add up to the declared size.
    """
    if HadoopDirectory(chunks.sparkSession, output_dir).last_name("*") is not None:
        raise FileExistsError(f"{output_dir} is not empty")

    def write_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sub_batches = (
            batch.slice(offset, 64)
            for batch in batches
            for offset in range(0, len(batch), 64)
        )
        rows = chain.from_iterable(sub_batch.to_pylist() for sub_batch in sub_batches)
        if (first_row := next(rows, None)) is None:
            return
        fs, path = _resolve_filesystem(output_dir)
        file_name = f"part-{TaskContext.get().partitionId():05d}.warc.gz"
        temp_path = f"{path}/.draft-{uuid.uuid4().hex}"
        fs.create_dir(path)
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BATCH_BYTES
        ) as archive:
            for record_count, (_, record_chunks) in enumerate(
                groupby(chain([first_row], rows), itemgetter("record_id")), 1
            ):
                compressor = zlib.compressobj(compression_level, wbits=31)
                archive.writelines(
                    map(compressor.compress, _serialize_record(record_chunks))
                )
                archive.write(compressor.flush())
            file_size = archive.tell()
        fs.move(temp_path, f"{path}/{file_name}")
        yield pa.record_batch(
            {"file": [file_name], "records": [record_count], "bytes": [file_size]}
        )

    sorted_chunks = (
        chunks.select(*CHUNK_COLUMNS)
        .repartition("record_id")
        .sortWithinPartitions("record_id", "chunk_no")
    )
    return materialize(
        sorted_chunks.mapInArrow(
            write_partition, "file string, records bigint, bytes bigint"
        )
    )


def read_chunks(
    spark: SparkSession, input_dir: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files in a directory as chunks of at most ``chunk_bytes``.

    Each file is read by a single task. Header names are lowercased. An empty payload yields one empty chunk, and a
    directory without archives yields no rows. ``digest_ok`` is null unless the record declares the SHA-1 of its own
    payload. The read fails if a file is truncated or is not a valid archive.
    """
    if HadoopDirectory(spark, input_dir).last_name("*.{warc,warc.gz}") is None:
        return create_empty_df(spark, READ_COLUMNS)
    schema = StructType.fromDDL(to_ddl(READ_COLUMNS))
    arrow_schema = to_arrow_schema(schema)

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            for chunk in _read_archive(path, chunk_bytes):
                buffer.append(chunk)
                buffered_bytes += len(chunk["data"]) + 1000
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(input_dir)
    )
    return files_df.select("path").mapInArrow(read_partition, schema)


def stream_chunks(archive: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    """Yield chunk rows from an open, decompressed archive."""
    while version := archive.readline(16):
        if version.isspace():
            continue
        if not version.startswith(b"WARC/"):
            raise ValueError(f"Expected the start of a record, not {version!r}")
        headers = _parse_header_fields(_read_header_block(archive, _MAX_HEADER_BYTES))
        remaining = int(headers["content-length"])
        http_head = b""
        if headers.get("content-type", "").startswith("application/http"):
            http_head = _read_header_block(archive, min(remaining, _MAX_HEADER_BYTES))
            remaining -= len(http_head)

        record = {"record_id": headers["warc-record-id"], "payload_bytes": remaining}
        first_chunk_fields = {"headers": list(headers.items()), "http_head": http_head}
        digest = hashlib.sha1()
        for chunk_no in count():
            data = archive.read(min(remaining, chunk_bytes))
            if len(data) < min(remaining, chunk_bytes):
                raise EOFError(f"The record {record['record_id']} is cut off")
            remaining -= len(data)
            digest.update(data)
            chunk = {
                "chunk_no": chunk_no,
                "data": data,
                "running_digest": digest.hexdigest(),
                "is_last": not remaining,
            }
            yield record | first_chunk_fields | chunk | {
                "digest_ok": (
                    None
                    if remaining
                    else _matches_declared_digest(digest.digest(), headers)
                )
            }
            first_chunk_fields = {}
            if not remaining:
                break


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = _resolve_filesystem(uri)
    with fs.open_input_stream(path, compression=None) as raw_stream:
        buffered = io.BufferedReader(raw_stream, _BATCH_BYTES)
        try:
            yield from stream_chunks(
                gzip.GzipFile(fileobj=buffered) if path.endswith(".gz") else buffered,
                chunk_bytes,
            )
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error!r}") from error


def _serialize_record(chunks: Iterator[dict]) -> Iterator[bytes]:
    first_chunk = next(chunks)
    http_head = first_chunk["http_head"] or b""
    generated_headers = {
        "WARC-Record-ID": first_chunk["record_id"],
        "Content-Length": len(http_head) + first_chunk["payload_bytes"],
    }
    input_headers = [
        field
        for field in first_chunk["headers"] or ()
        if field[0].lower() not in ("warc-record-id", "content-length")
    ]
    fields = [
        f"{name}: {value}"
        for name, value in [*input_headers, *generated_headers.items()]
        if value is not None
    ]
    if any("\r" in field or "\n" in field for field in fields):
        raise ValueError(f"A header of {first_chunk['record_id']} holds a line break")
    yield "\r\n".join(["WARC/1.1", *fields, "", ""]).encode() + http_head

    bytes_written, in_order = 0, True
    for expected_no, chunk in enumerate(chain([first_chunk], chunks)):
        bytes_written = bytes_written + len(chunk["data"])
        in_order = in_order and chunk["chunk_no"] == expected_no
        yield chunk["data"]
    if bytes_written != first_chunk["payload_bytes"] or not in_order:
        raise ValueError(
            f"The chunks of {first_chunk['record_id']} do not make up its payload"
        )
    yield _RECORD_END


def _read_header_block(archive: BinaryIO, limit: int) -> bytes:
    """Read up to and including the first blank line, but at most ``limit`` bytes."""
    lines = []
    while limit and (line := archive.readline(limit)):
        lines.append(line)
        limit -= len(line)
        if line in (b"\r\n", b"\n"):
            break
    return b"".join(lines)


def _parse_header_fields(header_block: bytes) -> dict[str, str]:
    """Parse a header block, unfolding continuation lines and joining the values of repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in (
        header_block.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\n")
    ):
        name, colon, value = line.partition(":")
        if colon:
            name = name.lower()
            fields[name] = (
                f"{fields[name]}, {value.strip()}" if name in fields else value.strip()
            )
    return fields


def _matches_declared_digest(digest: bytes, headers: dict[str, str]) -> bool | None:
    algorithm, _, declared = (
        headers.get("warc-payload-digest", "").upper().partition(":")
    )
    if algorithm != "SHA1" or headers.get("warc-type") == "revisit":
        return None
    return (
        declared == digest.hex().upper()
        or declared == base64.b32encode(digest).decode()
    )


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    """Return the file system and path. Spark leaves URIs unescaped, but PyArrow expects them percent-encoded."""
    return FileSystem.from_uri(
        quote(location, safe="/:@") if ":/" in location else location
    )
