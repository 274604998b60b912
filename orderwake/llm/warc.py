"""Read and write web pages as Zstandard WARC archives."""

from __future__ import annotations

import hashlib
import io
import string
from collections.abc import Callable, Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, regexp_extract, sha2, when
from pyspark.sql.pandas.types import from_arrow_schema

from orderwake.llm import warc_format
from orderwake.llm.batches import iter_batch_slices, sanitize_text
from orderwake.llm.frames import with_group_aggregate
from orderwake.sources.files import Folder

ARCHIVE_BYTES = 16 << 20
WHOLE_FILE_BYTES = 64 << 20
BATCH_BYTES = 1 << 20
DICTIONARY_BYTES = 32 << 10
MIN_REVISIT_BYTES = 100

# The standard WARC profile for revisit records with an identical payload.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_headers": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)


def read_warc(
    spark: SparkSession,
    path: str,
    strict: bool = True,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Read the records of all ``.warc.zst`` files under ``path`` into a DataFrame with ``RECORD_SCHEMA``.

    Validates each record's version, mandatory fields, length, terminator and digests. Invalid data fails the job if
    ``strict``, and otherwise produces a row with ``error`` set. A directory with no archives produces no rows.

    Spark loads files of up to ``whole_file_bytes`` from any storage it supports. Larger files are streamed through
    Arrow file systems (local, HDFS, S3, GCS, Azure), so a task holds at most ``whole_file_bytes`` plus one record.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.zst", recursiveFileLookup=True)
        .load(path)
    )
    small_files = files.where(col("length") <= whole_file_bytes).select(
        "path", "content"
    )
    large_files = files.where(col("length") > whole_file_bytes).select("path")
    archives = small_files.unionByName(large_files, allowMissingColumns=True)
    return archives.mapInArrow(
        partial(_read_archives, strict), from_arrow_schema(RECORD_SCHEMA)
    )


def write_warc(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one WARC record per row of ``page_id``, ``url`` and ``html`` to the new directory ``path``.

    The payload is the UTF-8 HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are deduplicated: rows
    with the smallest ID become response records, and the rest become revisit records referencing that ID. Smaller
    payloads and rows with a null ID are always responses. Other columns are ignored. Each archive holds about
    ``archive_bytes`` of uncompressed data and has its own compression dictionary. Spark commits the files, so failed
    tasks leave no partial output.
    """
    df = pages.select(
        col("page_id").cast("long"),
        "url",
        sanitize_text("html").cast("binary").alias("payload"),
    )
    df = df.withColumn("digest", sha2("payload", 256))
    df = with_group_aggregate(
        df, "digest", "first", F.min, "page_id", salt_by="page_id"
    )
    is_revisit = (octet_length("payload") >= min_revisit_bytes) & (
        col("page_id") > col("first")
    )
    df = df.withColumn("first", when(is_revisit, col("first")))
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    archives = df.mapInArrow(
        partial(_pack_archives, date, archive_bytes), "archive binary"
    )

    # Spark's text writer emits raw bytes plus a line separator. Use an empty skippable frame so readers ignore it.
    line_sep = warc_format.build_skippable_frame(
        warc_format.SKIPPABLE_MAGICS[0], b""
    ).decode("ascii")
    archives.select(col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    ).text(path, "none", line_sep)
    folder = Folder(pages.sparkSession, path)
    for name in folder.names():
        if name.endswith(".txt"):
            folder.rename(name, f"{name.removesuffix('.txt')}.warc.zst")


def extract_page_id(record_id: Column) -> Column:
    """Extract the page ID from a record ID generated by ``write_warc``; return null for any other ID."""
    return regexp_extract(record_id, r"^<urn:page:(-?\d+):", 1).try_cast("long")


def _read_archives(
    strict: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_records() -> Iterator[dict]:
        for batch in batches:
            for path, content in zip(
                batch["path"].to_pylist(), batch["content"], strict=True
            ):
                with (
                    io.BytesIO(content.as_py())
                    if content.is_valid
                    else _open_archive(path)
                ) as file:
                    for record in warc_format.read_records(file):
                        if strict and "error" in record:
                            raise warc_format.WarcError(
                                f"{path} at byte {record['offset']}: {record['error']}"
                            )
                        yield {"archive": path, **record}

    for rows in _batch_by_size(
        iter_records(),
        lambda record: 1024 + len(record.get("payload", b"")),
        BATCH_BYTES,
    ):
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)


def _open_archive(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(
        quote(uri, safe=":/@").replace("s3a://", "s3://", 1)
    )
    return filesystem.open_input_stream(path, compression=None, buffer_size=BATCH_BYTES)


def _pack_archives(
    date: str, archive_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for chunk in iter_batch_slices(batch["payload"])
        for page in batch[chunk].to_pylist()
    )
    for records in _batch_by_size(
        (_build_record(date, **page) for page in pages), len, archive_bytes
    ):
        dictionary = _train_dictionary(records)
        header_frames = (
            [
                warc_format.build_skippable_frame(
                    warc_format.DICTIONARY_MAGIC, dictionary.as_bytes()
                )
            ]
            if dictionary
            else []
        )
        compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
        yield pa.record_batch(
            {
                "archive": [
                    b"".join([*header_frames, *map(compressor.compress, records)])
                ]
            }
        )


def _build_record(
    date: str,
    page_id: int | None,
    url: str | None,
    payload: bytes,
    digest: str,
    first: int | None,
) -> bytes:
    headers = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": _format_record_id(page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    block = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
        % len(payload)
    )
    if first is None:
        block += payload
    else:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(first, digest),
        }
    headers["WARC-Block-Digest"] = f"sha256:{hashlib.sha256(block).hexdigest()}"
    return warc_format.format_record(headers, block)


def _format_record_id(page_id: int | None, digest: str) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}:{digest[:16]}>"


def _train_dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """Train a compression dictionary, or return ``None`` if there are too few records.

    Samples the prefixes of a few hundred records, since that is where records are most similar.
    """
    samples = [record[:2048] for record in records[:: 1 + len(records) // 256]]
    dict_size = min(DICTIONARY_BYTES, sum(map(len, samples)) // 10)
    if len(samples) < 16:
        return None
    return zstandard.train_dictionary(dict_size, samples, k=512, d=8, f=16)


def _batch_by_size(
    items: Iterable, size_of: Callable[[object], int], target_size: int
) -> Iterator[list]:
    batch, size = [], 0
    for item in items:
        batch.append(item)
        if (size := size + size_of(item)) >= target_size:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
