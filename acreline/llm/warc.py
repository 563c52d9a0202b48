"""Read and write web archives (WARC 1.1, ISO 28500) on any Spark-supported file system."""

import base64
import gzip
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from itertools import groupby, islice
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    length,
    lit,
    raise_error,
    substr,
    substring,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from acreline.llm.corpus import sanitize_utf8
from acreline.sources import files

Batches = Iterator[pa.RecordBatch]

ARCHIVE_BYTES = 16 << 20

_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START_PATTERN = re.compile(re.escape(_GZIP_MAGIC) + rb"|WARC/1\.[01]\r\n")
_HEADER_PATTERN = re.compile(rb"WARC/1\.[01]\r\n((?:[^\r\n]++\r\n)++)\r\n")
_RECORD_END = b"\r\n\r\n"
_DECOMPRESS_CHUNK_BYTES = 1 << 14
_RECORDS_PER_BATCH = 1000
# Each rename takes several round trips to storage, so run them concurrently.
_MAX_CONCURRENT_RENAMES = 32
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "place": pa.int64(),
        "digest": pa.binary(),
        "intact": pa.bool_(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "target_uri": pa.string(),
        "content": pa.binary(),
    }
)


class Record(NamedTuple):
    """A byte range in an archive, containing one record or, if ``headers`` is empty, unparseable data.

    Records in the same gzip member share that member's byte range.
    """

    start: int
    end: int
    headers: dict[str, str]
    content: bytes | None


def write_warc(
    pages_df: DataFrame,
    output_dir: str,
    captured_at: datetime,
    archive_bytes: int = ARCHIVE_BYTES,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write each page as a gzipped ``resource`` record to ``.warc.gz`` files of about ``archive_bytes`` each.

    ``output_dir`` must be new, and ``captured_at`` must be in UTC. No shuffle is performed. Null HTML is written as
    empty, null or empty URLs become ``about:blank``, and invalid URL characters are percent-encoded. Record IDs are
    derived from the page's ID, URL and HTML, so duplicate rows produce duplicate records. Other columns are
    ignored, and empty input produces a directory with no archives.
    """
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"

    def build_archives(batches: Batches) -> Batches:
        records = (
            _serialize_record("resource", page_id, date, html, url or "about:blank")
            for batch in batches
            for page_id, url, html in zip(
                *(column.to_pylist() for column in batch.columns)
            )
        )
        for file_index, first_record in enumerate(records):
            name = f"pages-{TaskContext.get().partitionId():05}-{file_index:05}.warc.gz"
            content = bytearray(_build_warcinfo_record(name, date) + first_record)
            while len(content) < archive_bytes and (record := next(records, None)):
                content += record
            if content[-1]:
                content += _build_warcinfo_record(f"end of {name}", date)
            yield pa.record_batch({"archive": [name], "content": [bytes(content)]})

    columns = (
        sanitize_utf8(col(id_col).cast("string")),
        sanitize_utf8(url_col),
        sanitize_utf8(html_col).cast("binary"),
    )
    archives_df = (
        pages_df.select(*columns)
        .toDF("id", "url", "html")
        .mapInArrow(build_archives, "archive string, content binary")
    )
    write_archives(archives_df, output_dir)


def write_archives(archives_df: DataFrame, output_dir: str) -> None:
    """Write gzipped ``(archive, content)`` rows as files in a new directory. Archive names must be unique basenames.

    Spark has no binary writer, but its text writer preserves arbitrary bytes and commits safely on task retries.
    It always appends a line separator to each row, so a NUL separator replaces the archive's last byte,
    which is zero whenever the last gzip member is under 16 MiB uncompressed.
    """
    spark = archives_df.sparkSession
    content = col("content")
    trimmed = when(
        content.endswith(lit(b"\0")), substring(content, 1, length(content) - 1)
    )
    validated = trimmed.otherwise(
        raise_error(concat("archive", lit(" must end in a small gzip member")))
    )
    if files.list_child_names(spark, output_dir):
        raise FileExistsError(f"{output_dir} is not empty")
    staging_dir = f"{output_dir}/_staging-{uuid.uuid4().hex}"
    archives_df.select("archive", validated.cast("string")).write.partitionBy(
        "archive"
    ).text(staging_dir, "none", lineSep="\0")

    def rename_part_file(partition: str) -> None:
        (part_file,) = files.list_child_names(spark, f"{staging_dir}/{partition}")
        files.rename(
            spark,
            f"{staging_dir}/{partition}/{part_file}",
            f"{output_dir}/{unquote(partition.partition('=')[2])}",
        )

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(
            pool.map(
                rename_part_file,
                [
                    name
                    for name in files.list_child_names(spark, staging_dir)
                    if name.startswith("archive=")
                ],
            )
        )
    files.remove_folder(spark, staging_dir)


def read_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read ``.warc`` and ``.warc.gz`` files as ``(archive, content)`` rows, keyed by relative path.

    Each task loads entire files into memory.
    """
    files_df = spark.read.load(
        input_dir,
        "binaryFile",
        pathGlobFilter="*.{warc,warc.gz}",
        recursiveFileLookup=True,
    )
    relative_path = substr(
        "path", lit(len(files.qualify_path(spark, input_dir).rstrip("/")) + 2)
    )
    return files_df.select(relative_path.alias("archive"), "content")


def read_warc(
    spark: SparkSession, input_dir: str, with_content: bool = True
) -> DataFrame:
    """Recursively read uncompressed or gzipped archives, returning one row per record.

    The columns are ``archive, offset, length``, ``place`` (the record's zero-based index in its gzip member), the
    SHA-256 ``digest`` of the stored bytes, ``intact``, ``record_id, record_type, target_uri`` and ``content``.
    After corrupt data, parsing resumes at the next valid record. The skipped bytes are returned as one row with
    ``intact`` false, so rows with ``place`` 0 cover the entire archive. ``intact`` is also false when a record's
    content does not match its block digest. Empty files yield no rows.
    """

    def iter_rows(archive: str, data: memoryview) -> Iterator[tuple]:
        for (start, end), member_records in groupby(
            split_records(data), lambda record: record[:2]
        ):
            digest = hashlib.sha256(data[start:end]).digest()
            for index, (_, _, headers, content) in enumerate(member_records):
                metadata = (
                    headers.get(f"warc-{name}")
                    for name in ("record-id", "type", "target-uri")
                )
                intact = _has_valid_digest(headers, content)
                yield archive, start, end - start, index, digest, intact, *metadata, (
                    content if with_content else None
                )

    def parse_archives(batches: Batches) -> Batches:
        for batch in batches:
            for archive, content in zip(*batch.columns):
                rows = iter_rows(
                    archive.as_py(), memoryview(content.as_buffer()).cast("B")
                )
                while chunk := list(islice(rows, _RECORDS_PER_BATCH)):
                    yield pa.record_batch(list(zip(*chunk)), schema=_RECORD_SCHEMA)

    records_df = read_archives(spark, input_dir).mapInArrow(
        parse_archives, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records_df if with_content else records_df.drop("content")


def split_records(data: bytes | memoryview) -> Iterator[Record]:
    """Yield an archive's records and unparseable byte ranges in file order."""
    last_end = position = 0
    while candidate := _RECORD_START_PATTERN.search(data, position):
        position = candidate.start() + 1
        if records := _parse_records_at(data, candidate.start()):
            if last_end < candidate.start():
                yield Record(last_end, candidate.start(), {}, None)
            yield from records
            last_end = position = records[0].end
    if last_end < len(data):
        yield Record(last_end, len(data), {}, None)


def _parse_records_at(data: bytes | memoryview, start: int) -> list[Record]:
    """Parse the uncompressed record or gzip member at ``start``. Return an empty list unless it parses completely."""
    if data[start : start + len(_GZIP_MAGIC)] != _GZIP_MAGIC:
        return [record] if (record := _parse_plain_record_at(data, start)) else []
    decompressor = zlib.decompressobj(wbits=31)
    chunks = []
    input_offset = start
    try:
        while not decompressor.eof and input_offset < len(data):
            chunks.append(
                decompressor.decompress(
                    data[input_offset : input_offset + _DECOMPRESS_CHUNK_BYTES]
                )
            )
            input_offset = min(input_offset + _DECOMPRESS_CHUNK_BYTES, len(data))
    except zlib.error:
        return []
    decompressed = b"".join(chunks)
    records = []
    parse_offset = 0
    while decompressor.eof and (
        record := _parse_plain_record_at(decompressed, parse_offset)
    ):
        records.append(
            record._replace(
                start=start, end=input_offset - len(decompressor.unused_data)
            )
        )
        parse_offset = record.end
    return records if parse_offset == len(decompressed) else []


def _parse_plain_record_at(data: bytes | memoryview, start: int) -> Record | None:
    if not (header := _HEADER_PATTERN.match(data, start)):
        return None
    fields = (
        line.partition(":") for line in str(header[1], "utf-8", "replace").split("\r\n")
    )
    headers = {name.lower(): value.strip() for name, _, value in fields if name}
    if not re.fullmatch(
        "[0-9]{1,18}", content_length := headers.get("content-length", "")
    ):
        return None
    end = header.end() + int(content_length)
    if data[end : end + len(_RECORD_END)] != _RECORD_END:
        return None
    return Record(
        start, end + len(_RECORD_END), headers, bytes(data[header.end() : end])
    )


def _has_valid_digest(headers: dict[str, str], content: bytes | None) -> bool:
    algorithm, _, expected = headers.get("warc-block-digest", "").lower().partition(":")
    if content is None or algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return content is not None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def _build_warcinfo_record(record_key: str, date: str) -> bytes:
    return _serialize_record(
        "warcinfo",
        record_key,
        date,
        b"software: acreline\r\nformat: WARC File Format 1.1\r\n",
    )


def _serialize_record(
    record_type: str, record_key: str, date: str, content: bytes, url: str | None = None
) -> bytes:
    digest = hashlib.sha256(content).hexdigest()
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{record_key} {url} {digest}').urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe="!#$%&'()*+,/:;=?@[]"),
        "WARC-Block-Digest": f"sha256:{digest}",
        "Content-Type": (
            "text/html; charset=utf-8" if url else "application/warc-fields"
        ),
        "Content-Length": str(len(content)),
    }
    header = "".join(f"{name}: {value}\r\n" for name, value in headers.items() if value)
    return gzip.compress(
        f"WARC/1.1\r\n{header}\r\n".encode() + content + _RECORD_END,
        compresslevel=1,
        mtime=0,
    )
