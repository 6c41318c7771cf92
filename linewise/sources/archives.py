"""Read zipped feeds into DataFrames.

Python only decompresses each archive and splits its CSV text into fields, one chunk at a time. Column
resolution by name, type casting and all later processing use Spark expressions.
"""

from __future__ import annotations

import codecs
import csv
import io
import lzma
import struct
import zipfile
import zlib
from collections.abc import Collection, Iterator, Sequence
from itertools import islice
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from linewise.functions.text import field_at, parse_as
from linewise.runtime import files, limits
from linewise.sources.schemas import COLUMN_TYPES, TABLE_SUFFIX

UNREADABLE_STATUSES = ("missing", "corrupt")
CHUNK_ROWS = 2_000

_BATCH_ROWS = 50_000
_MAX_CACHED_BYTES = 64 << 20
_MAX_FIELD_SIZE = 2**31 - 1
# Archives with more members than this are read with multiple members per task.
_MAX_MEMBER_TASKS = 1_000
_BLOCK_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "block": pa.int64(),
        "text": pa.string(),
        "intact": pa.bool_(),
    }
)
_CHUNK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "member": pa.string(),
        "status": pa.string(),
        "size_bytes": pa.int64(),
        "header": pa.list_(pa.string()),
        "first_row": pa.int64(),
        "rows": pa.list_(pa.list_(pa.string())),
    }
)

# Exceptions the standard library raises for truncated, corrupt, encrypted or unsupported archives.
_ARCHIVE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    struct.error,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)


def read_zip_files(spark: SparkSession, path: str) -> DataFrame:
    """Read ZIP files as ``feed_archives`` rows, using each file's stem as the feed name."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .select(
            F.xxhash64("path", "modificationTime").alias("archive_id"),
            F.regexp_extract("path", r"([^/]+?)(?:\.zip)?$", 1).alias("feed_name"),
            F.col("modificationTime").alias("published_at"),
            F.col("content").alias("zip_bytes"),
        )
    )


def unpack_archives(
    archives: DataFrame,
    tables: Collection[str] | None = None,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Unpack each archive's members into chunks of rows, optionally limited to the given ``tables``.

    A member with a header has status ``table`` and produces at least one chunk, where ``rows`` holds
    the raw fields starting at data row ``first_row``. Other members produce one row: ``empty`` if they
    have no header, ``ignored`` if not named ``*.txt``. An archive with null content produces one ``missing``
    row. An archive with any corrupt member, requested or not, produces one ``corrupt`` row.
    """
    members = None if tables is None else {table + TABLE_SUFFIX for table in tables}

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(_MAX_FIELD_SIZE)
        buffer, buffered_rows = [], 0
        for batch in batches:
            for archive_id, content in zip(
                batch["archive_id"], batch["zip_bytes"], strict=True
            ):
                for chunk in _iter_archive_chunks(content.as_py(), members, chunk_rows):
                    buffer.append({"archive_id": archive_id.as_py(), **chunk})
                    buffered_rows += 1 + len(chunk.get("rows", ()))
                    if buffered_rows >= _BATCH_ROWS:
                        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)
                        buffer, buffered_rows = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _CHUNK_SCHEMA)

    return archives.select("archive_id", "zip_bytes").mapInArrow(
        unpack_batches, from_arrow_schema(_CHUNK_SCHEMA)
    )


def read_text_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Read a ZIP file's ``*.txt`` members as numbered blocks of whole lines: ``file``, ``block`` and ``text``.

    Each member is streamed from storage and decompressed in its own task. Every task emits a final row with
    a null ``file``, where ``intact`` reports whether its members passed the integrity check. If Arrow cannot
    open the storage, Spark loads the whole archive in one task instead, which fails at 2 GiB or more.
    """
    block_bytes = limits.TEXT_BLOCK_BYTES.of(spark)
    schema = from_arrow_schema(_BLOCK_SCHEMA)
    uri = files.qualified_uri(spark, path).replace("s3a://", "s3://", 1)

    def decompress_members(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = [index for batch in batches for index in batch["id"].to_pylist()]
        with _open_input_file(uri) as source:
            yield from _iter_block_batches(source, indexes, block_bytes)

    def decompress_archive(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["zip_bytes"]):
            yield from _iter_block_batches(
                pa.BufferReader(content.as_buffer()), None, block_bytes
            )

    if count := _count_members(uri):
        return spark.range(
            count, numPartitions=min(count, _MAX_MEMBER_TASKS)
        ).mapInArrow(decompress_members, schema)
    return (
        read_zip_files(spark, path)
        .select("zip_bytes")
        .mapInArrow(decompress_archive, schema)
    )


def unreadable_archives(chunks: DataFrame) -> DataFrame:
    """Return the ID and status of each missing or corrupt archive."""
    return chunks.where(F.col("status").isin(*UNREADABLE_STATUSES)).select(
        "archive_id", "status"
    )


def list_archive_tables(chunks: DataFrame) -> DataFrame:
    """Return one row per table in each archive, including tables with no data rows."""
    table_name = F.left("member", F.length("member") - len(TABLE_SUFFIX))
    return chunks.where(F.col("first_row") == 0).select(
        "archive_id", table_name.alias("table_name")
    )


def extract_typed_table(chunks: DataFrame, table: str) -> DataFrame:
    """Extract one table from all archives, resolving its schema columns by header name.

    Missing columns and unparseable numbers become null. Columns not in the schema go in the ``extra_columns`` map.
    """
    schema = COLUMN_TYPES[table]
    header, fields = F.col("header"), F.col("fields")

    def index_of(name: Column | str) -> Column:
        return F.array_position(header, name).cast("int") - 1

    extra_names = F.array_except(header, F.lit(list(schema)))
    table_chunks = chunks.where(
        (F.col("member") == table + TABLE_SUFFIX) & (F.col("status") == "table")
    ).select(
        "archive_id",
        "rows",
        *[index_of(name).alias(f"{name}_index") for name in schema],
        extra_names.alias("extra_names"),
        F.transform(extra_names, index_of).alias("extra_indexes"),
    )
    extra_values = F.transform("extra_indexes", lambda index: field_at(fields, index))
    return table_chunks.withColumn("fields", F.explode("rows")).select(
        "archive_id",
        *[
            parse_as(field_at(fields, F.col(f"{name}_index")), dtype).alias(name)
            for name, dtype in schema.items()
        ],
        F.map_from_arrays("extra_names", extra_values).alias("extra_columns"),
    )


def _iter_archive_chunks(
    content: bytes | None, members: Collection[str] | None, chunk_rows: int
) -> Iterator[dict]:
    opened = None if content is None else _open_if_intact(content)
    if opened is None:
        yield {"status": "missing" if content is None else "corrupt"}
        return
    archive, cache = opened
    for name, entry in _deduplicate_entries(archive).items():
        if members is None or name in members:
            for chunk in _iter_member_chunks(
                name, cache.get(entry) or archive.open(entry), chunk_rows
            ):
                yield {"member": name, "size_bytes": entry.file_size, **chunk}


def _deduplicate_entries(archive: zipfile.ZipFile) -> dict[str, zipfile.ZipInfo]:
    return {entry.filename: entry for entry in archive.infolist() if not entry.is_dir()}


def _open_if_intact(
    content: bytes,
) -> tuple[zipfile.ZipFile, dict[zipfile.ZipInfo, BinaryIO]] | None:
    """Verify all checksums up front so a corrupt archive emits no data rows. Cache decompressed members that fit."""
    cache, remaining_bytes = {}, _MAX_CACHED_BYTES
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        for entry in archive.infolist():
            with archive.open(entry) as member:
                if entry.file_size <= remaining_bytes:
                    cache[entry], remaining_bytes = (
                        io.BytesIO(member.read()),
                        remaining_bytes - entry.file_size,
                    )
                while member.read(1 << 20):
                    pass
    except _ARCHIVE_ERRORS:
        return None
    return archive, cache


def _open_input_file(uri: str) -> pa.NativeFile:
    file_system, path = FileSystem.from_uri(uri)
    return file_system.open_input_file(path)


def _count_members(uri: str) -> int | None:
    """Return the number of entries in the central directory, or None if it cannot be read through Arrow."""
    try:
        with _open_input_file(uri) as source:
            return len(zipfile.ZipFile(source).infolist())
    except _ARCHIVE_ERRORS:
        return None


def _iter_block_batches(
    source: pa.NativeFile, indexes: Sequence[int] | None, block_bytes: int
) -> Iterator[pa.RecordBatch]:
    return (
        pa.RecordBatch.from_pylist([row], _BLOCK_SCHEMA)
        for row in _blocks(source, indexes, block_bytes)
    )


def _blocks(
    source: pa.NativeFile, indexes: Sequence[int] | None, block_bytes: int
) -> Iterator[dict]:
    """Yield text blocks from the entries at ``indexes`` (all if None). Non-table entries are only verified."""
    try:
        archive = zipfile.ZipFile(source)
        entries = archive.infolist()
        table_entries = {
            entry
            for name, entry in _deduplicate_entries(archive).items()
            if name.endswith(TABLE_SUFFIX)
        }
        for entry in (
            entries if indexes is None else [entries[index] for index in indexes]
        ):
            with archive.open(entry) as member:
                for block_index, data in enumerate(
                    iter(lambda: member.read(block_bytes) + member.readline(), b"")
                ):
                    if entry in table_entries:
                        lines = (
                            data if block_index else data.removeprefix(codecs.BOM_UTF8)
                        ).removesuffix(b"\n")
                        yield {
                            "file": entry.filename,
                            "block": block_index,
                            "text": lines.decode(errors="replace"),
                        }
    except _ARCHIVE_ERRORS:
        yield {"intact": False, "text": ""}
    else:
        yield {"intact": True, "text": ""}


def _iter_member_chunks(name: str, member: BinaryIO, chunk_rows: int) -> Iterator[dict]:
    if not name.endswith(TABLE_SUFFIX):
        yield {"status": "ignored"}
        return
    with io.TextIOWrapper(
        member, encoding="utf-8-sig", errors="replace", newline=""
    ) as text_stream:
        records = filter(None, csv.reader(text_stream))
        header = next(records, None)
        if header is None:
            yield {"status": "empty"}
            return
        first_row = 0
        while (rows := list(islice(records, chunk_rows))) or first_row == 0:
            yield {
                "status": "table",
                "header": header,
                "first_row": first_row,
                "rows": rows,
            }
            first_row += chunk_rows
