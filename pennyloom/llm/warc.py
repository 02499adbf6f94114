"""Write web pages to Zstandard WARC archives, and read those archives into a DataFrame of validated records.

Tasks stream the files through Arrow's file systems (shared mounts, HDFS, S3, GCS), so archives can be any size.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from typing import TypeVar
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    make_valid_utf8,
    octet_length,
    regexp_extract,
    sha2,
    struct,
    when,
    xxhash64,
)

from pennyloom.llm.tasks import Columns, map_partitions, encode_utf8
from pennyloom.llm.warc_format import (
    BLANK_LINE,
    Record,
    WarcError,
    compress_archive,
    format_record,
    labelled_digest,
    read_archive,
)
from pennyloom.operators.joins import join_per_group
from pennyloom.session import configure
from pennyloom.sources.files import Folder

RECORD_SCHEMA = """archive string, offset long, record_type string, headers map<string, string>, http_head string,
    payload binary, payload_digest string, error string"""

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_PAGE_URN = "urn:pennyloom:page:"
_BATCH_BYTES = 8 << 20
_BUFFER_BYTES = 1 << 20

Item = TypeVar("Item")


def _file_system(uri: str) -> tuple[FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    return FileSystem.from_uri(f"{'s3' if scheme == 's3a' else scheme}:{rest}")


def _batch_by_size(
    items: Iterable[Item], size_fn: Callable[[Item], int], target_size: int
) -> Iterator[list[Item]]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def _with_originals(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Add an ``original`` column with the canonical page for large duplicate payloads. Payloads are shuffled once."""
    # Small payloads are not deduplicated, so their join key only needs to spread them across partitions.
    is_large = octet_length("payload") >= min_revisit_bytes
    keyed = pages.withColumn(
        "key",
        when(is_large, sha2("payload", 256)).otherwise(F.hex(xxhash64("page_id"))),
    )
    original = F.max(struct("page_id", "url")).alias("original")
    groups = (
        keyed.filter(is_large).groupBy("key").agg(original, count("*").alias("pages"))
    )
    return join_per_group(
        keyed, groups.filter(col("pages") > 1).drop("pages"), ["key"], "left"
    )


def _target_uri(page_id: int | None, url: str | None) -> str:
    return quote(url, safe=string.punctuation) if url else f"{_PAGE_URN}{page_id}"


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = labelled_digest(payload)
    is_revisit = original is not None and original["page_id"] != page["page_id"]
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{_PAGE_URN}{page['page_id']}:{digest}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page["page_id"], page["url"]),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": f"<{_PAGE_URN}{original['page_id']}:{digest}>",
            "WARC-Refers-To-Target-URI": _target_uri(
                original["page_id"], original["url"]
            ),
            "WARC-Refers-To-Date": date,
        }
    http_head = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(payload)
    )
    return format_record(
        headers, http_head + BLANK_LINE + (b"" if is_revisit else payload)
    )


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 64 << 20,
) -> None:
    """Write one record per (``page_id``, ``url``, ``html``) row to ``.warc.zst`` files in a new or empty folder.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is a response record, and
    the rest are revisit records that refer to it and store only the HTTP head. Each file holds about ``archive_bytes``
    before compression and is published atomically, under a name that task retries reuse. ``_SUCCESS`` is written last.

    Null html becomes an empty payload. A null url is replaced by a URN derived from the id, and whitespace and control
    characters in a url are percent-encoded. Null ids sort first. Duplicate rows produce identical records. Other
    columns are ignored, and empty input produces a folder with no archives.
    """
    folder = Folder(configure(pages.sparkSession), path)
    if folder.names():
        raise FileExistsError(f"{path} is not empty")
    folder.create()
    uri = folder.uri()
    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        fs, base_path = _file_system(uri)
        records = (
            _format_page_record(page, date)
            for batch in batches
            for page in batch.to_pylist()
        )
        for file_index, archive in enumerate(
            _batch_by_size(records, len, archive_bytes)
        ):
            temp_path = f"{base_path}/_draft-{uuid4().hex}"
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=_BUFFER_BYTES
            ) as stream:
                stream.writelines(compress_archive(archive))
            fs.move(
                temp_path,
                f"{base_path}/part-{TaskContext.get().partitionId():06d}-{file_index:04d}.warc.zst",
            )
            yield {"records": [len(archive)]}

    columns = (
        col("page_id").cast("long"),
        make_valid_utf8("url").alias("url"),
        encode_utf8("html").alias("payload"),
    )
    annotated_pages = _with_originals(pages.select(*columns), min_revisit_bytes)
    # Sort deterministically so that a retried task writes the same records to the same files.
    sorted_pages = annotated_pages.sortWithinPartitions("page_id", "key", "url").drop(
        "key"
    )
    map_partitions(sorted_pages, write_partition, "records long").write.save(
        format="noop", mode="append"
    )
    folder.publish_text("_SUCCESS", "")


def _record_to_row(
    archive: str, offset: int, result: Record | WarcError, strict: bool
) -> dict:
    row = dict.fromkeys(("record_type", *Record._fields, "error"))
    if isinstance(result, Record):
        http_head = (
            None if result.http_head is None else result.http_head.decode("latin-1")
        )
        row |= result._asdict() | {
            "record_type": result.headers["warc-type"],
            "http_head": http_head,
        }
    elif strict:
        raise WarcError(f"{archive}, at byte {offset}: {result}")
    else:
        row["error"] = str(result)
    return {"archive": archive, "offset": offset, **row}


def read_archives(
    spark: SparkSession, path: str, strict: bool = True, max_record_bytes: int = 1 << 30
) -> DataFrame:
    """Read the ``.warc.zst`` files at or below ``path``, in parallel, into one row per record.

    The dictionary, which may be compressed, is loaded from the leading skippable frame if present. Every other frame
    must hold one record with a valid checksum, version, mandatory headers, length and digests. ``headers`` has
    lower-case keys, ``offset`` is the byte offset of the record's frame in its ``archive``, and ``payload_digest`` is
    hex-encoded. A revisit record carries the digest of the payload that it refers to.

    Corrupt data, or a record larger than ``max_record_bytes``, fails the job. With ``strict=False`` it becomes a row
    with an ``error`` and no record data, and reading continues wherever the framing allows. Empty files and folders
    produce no rows.
    """

    def iter_rows(archive: str) -> Iterator[dict]:
        fs, file_path = _file_system(archive)
        with fs.open_input_stream(
            file_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield from (
                _record_to_row(archive, *entry, strict)
                for entry in read_archive(stream, max_record_bytes)
            )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (
            row
            for batch in batches
            for archive in batch["file_path"].to_pylist()
            for row in iter_rows(archive)
        )
        for row_batch in _batch_by_size(
            rows, lambda row: 1000 + len(row["payload"] or b""), _BATCH_BYTES
        ):
            yield {name: [row[name] for row in row_batch] for name in row_batch[0]}

    archive_files = spark.read.load(
        path, "binaryFile", pathGlobFilter="*.warc.zst", recursiveFileLookup=True
    )
    return map_partitions(
        archive_files.select("_metadata.file_path"), read_partition, RECORD_SCHEMA
    )


def parse_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id generated by ``write_archives``. Return null for any other id."""
    return regexp_extract(record_id, rf"^<{_PAGE_URN}(-?\d+):", 1).try_cast("long")
