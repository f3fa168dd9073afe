"""Read and write web archives (WARC 1.1) on the executors, with one gzip member per record.

Archives are streamed through PyArrow's file systems, so a task holds one record at a time, and
the folder may be any URI that both Spark and PyArrow can open.
"""

from __future__ import annotations

import base64
import hashlib
import re
import string
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, sha2, when

from wattspan.llm.steps import frees_shuffles, stream_rows
from wattspan.operators.skew import skew_aware_join
from wattspan.sources.files import Folder
from wattspan.sources.scratch import materialize

RECORD_SCHEMA = (
    "page_id long, payload_bytes long, payload_digest string, record_type string, "
    "refers_to long, url string, record_id string, payload binary, "
    "fault string, archive string, offset long"
)
_SUFFIX = ".warc.gz"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP = 16 + zlib.MAX_WBITS
_READ_BYTES = 16 << 10
_BUFFER_BYTES = 1 << 20
_NULL_RECORD = (None,) * 8


class CorruptRecordError(ValueError):
    """Raised when a record's compression, framing or digests are invalid."""


@frees_shuffles
def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 1 << 30,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per ``page_id``, ``url``, ``html`` row and return the archives written.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the copy with the smallest id is
    stored and the others become revisit records. Rows sharing that id are each stored in full, and
    a null id is never referenced. Null html becomes an empty payload, a null URL is omitted, and
    characters not allowed in a header are percent-encoded. The folder must not already contain
    archives. Empty input produces no archives.
    """
    target = Folder(pages.sparkSession, folder)
    if target.names(f"*{_SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    payload = coalesce("html", lit("")).cast("binary")
    df = pages.select("page_id", "url", payload.alias("payload"))
    df = df.withColumns({"size": F.length("payload"), "digest": sha2("payload", 256)})
    digest_groups = df.filter(col("size") >= min_revisit_bytes).groupBy("digest")
    digest_groups = digest_groups.agg(
        F.min("page_id").alias("first"), count("*").alias("n_pages")
    )
    df = skew_aware_join(df, digest_groups.filter(col("n_pages") > 1), "digest", "left")

    refers_to = when(~col("page_id").eqNullSafe(col("first")), col("first"))
    stored_payload = when(refers_to.isNull(), col("payload")).otherwise(lit(b""))
    records = df.select("page_id", "url", "size", "digest", refers_to, stored_payload)
    write_partition = partial(
        _write_partition,
        folder=target.create(),
        archive_bytes=archive_bytes,
        date=f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}",
    )
    sorted_records = records.sortWithinPartitions("page_id", "digest", "url")
    manifest = stream_rows(
        sorted_records, write_partition, "archive string, n_records long, n_bytes long"
    )
    return materialize(manifest, "archives")


def read_archives(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Read all records from the archives under ``folder``, verifying framing and digests.

    ``payload_bytes`` and the hex ``payload_digest`` describe the full payload even for a revisit
    record, whose ``payload`` is null. A corrupt record fails the job, or becomes a row with the
    error in ``fault`` if ``strict`` is false. Records after a corrupt gzip member can't be located,
    so the rest of that archive is skipped.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files = reader.option("pathGlobFilter", f"*{_SUFFIX}").load(folder)

    def read_partition(paths: Iterator[tuple[str]]) -> Iterator[tuple]:
        for (path,) in paths:
            for *record, error, offset in _read_archive(path):
                if error and strict:
                    raise CorruptRecordError(f"{path}, byte {offset}: {error}")
                yield *record, error, path, offset

    return stream_rows(
        files.select("_metadata.file_path"), read_partition, RECORD_SCHEMA
    )


def _to_arrow_uri(uri: str) -> str:
    """Replace Hadoop's ``s3a`` and ``s3n`` schemes, which PyArrow doesn't support, with ``s3``."""
    return re.sub(r"^s3[an]://", "s3://", uri)


def _write_partition(
    rows: Iterator[tuple], folder: str, archive_bytes: int, date: str
) -> Iterator[tuple]:
    """Write each archive to a temporary file, then rename it, so task retries are idempotent."""
    fs, root = FileSystem.from_uri(_to_arrow_uri(folder))
    members = (
        zlib.compress(_serialize_record(*row, date), wbits=_GZIP) for row in rows
    )
    for archive_idx, first_member in enumerate(members):
        name = f"part-{TaskContext.get().partitionId():05}-{archive_idx:05}{_SUFFIX}"
        temp_path = f"{root}/.draft-{uuid.uuid4().hex}"
        n_records = 0
        n_bytes = 0
        with fs.open_output_stream(temp_path, None, _BUFFER_BYTES) as stream:
            for member in chain([first_member], members):
                n_records, n_bytes = n_records + 1, n_bytes + stream.write(member)
                if n_bytes >= archive_bytes:
                    break
        fs.move(temp_path, f"{root}/{name}")
        yield f"{folder}/{name}", n_records, n_bytes


def _serialize_record(
    page_id: int | None,
    url: str | None,
    size: int,
    digest: str,
    refers_to: int | None,
    payload: bytes,
    date: str,
) -> bytes:
    def make_record_id(page: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page}/{digest}').urn}>"

    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}"
    block = http_headers.encode() + _BLANK_LINE + payload
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=string.punctuation),
        "WARC-Page-ID": page_id,
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if refers_to is not None:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(refers_to),
            "WARC-Refers-To-Page-ID": refers_to,
        }
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _read_archive(uri: str) -> Iterator[tuple]:
    """Yield each record's fields, error message (or None) and gzip member offset."""
    fs, path = FileSystem.from_uri(_to_arrow_uri(uri))
    with fs.open_input_stream(path, None, _BUFFER_BYTES) as stream:
        offset = 0
        try:
            for member, compressed_size in _iter_gzip_members(stream):
                try:
                    yield *_parse_record(member), None, offset
                except ValueError as error:
                    yield *_NULL_RECORD, str(error), offset
                offset += compressed_size
        except (zlib.error, EOFError) as error:
            yield *_NULL_RECORD, f"broken gzip member: {error}", offset


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[bytes, int]]:
    pending = b""
    while pending := pending or stream.read(_READ_BYTES):
        decompressor = zlib.decompressobj(_GZIP)
        chunks = []
        input_bytes = 0
        while not decompressor.eof:
            if not pending:
                raise EOFError("the archive ends within it")
            chunks.append(decompressor.decompress(pending))
            input_bytes += len(pending)
            pending = (
                decompressor.unused_data
                if decompressor.eof
                else stream.read(_READ_BYTES)
            )
        yield b"".join(chunks), input_bytes - len(pending)


def _parse_record(member: bytes) -> tuple:
    if not member.startswith(b"WARC/"):
        raise CorruptRecordError("no WARC version line")
    fields, body = _split_header(member)
    length = _get_int_field(fields, "content-length")
    if length is None or length < 0 or body[length:] != _BLANK_LINE:
        raise CorruptRecordError("Content-Length doesn't frame the block")
    payload, http_headers = body[:length], {}
    _verify_digest(payload, fields, "warc-block-digest")
    if fields.get("content-type", "").startswith("application/http"):
        http_headers, payload = _split_header(payload)

    record_type = fields.get("warc-type")
    if record_type == "revisit":
        declared_digest = fields.get("warc-payload-digest")
        payload = None
        size = _get_int_field(http_headers, "content-length")
        digest = declared_digest and _decode_digest(declared_digest)[1].hex()
    else:
        _verify_digest(payload, fields, "warc-payload-digest")
        size = len(payload)
        digest = hashlib.sha256(payload).hexdigest()
    page_id = _get_int_field(fields, "warc-page-id")
    refers_to = _get_int_field(fields, "warc-refers-to-page-id")
    url = fields.get("warc-target-uri")
    record_id = fields.get("warc-record-id")
    return page_id, size, digest, record_type, refers_to, url, record_id, payload


def _split_header(message: bytes) -> tuple[dict[str, str], bytes]:
    header, _, body = message.partition(_BLANK_LINE)
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = (line.partition(":") for line in unfolded.split("\r\n")[1:])
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _get_int_field(fields: dict[str, str], name: str) -> int | None:
    return int(fields[name]) if name in fields else None


def _verify_digest(content: bytes, fields: dict[str, str], name: str) -> None:
    if name in fields:
        algorithm, expected = _decode_digest(fields[name])
        if hashlib.new(algorithm, content).digest() != expected:
            raise CorruptRecordError(f"{name} doesn't match")


def _decode_digest(labelled_digest: str) -> tuple[str, bytes]:
    """Return the algorithm and raw bytes of a hex or base32 digest. Most crawlers use base32."""
    label, _, value = labelled_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if len(value) == 2 * hashlib.new(algorithm).digest_size and "=" not in value:
        return algorithm, bytes.fromhex(value)
    return algorithm, base64.b32decode(value + "=" * (-len(value) % 8), casefold=True)
