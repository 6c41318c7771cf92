"""A sink that writes many text files with names derived from the data.

Spark's built-in writers generate their own file names and need a directory and a commit per file. Here
tasks write through Arrow file systems instead. Each file is renamed to its final name only when complete,
and a retried task rewrites the same rows, so executor loss cannot leave a partial output file.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linewise.runtime import files
from linewise.runtime.session import temporary_setting
from linewise.sources.store import Store, overwrite_writer

# Limit batches by bytes rather than rows, because a chunk or its source archive may be an entire file.
BATCH_BYTES = 2 << 20

_MAX_NAME_LENGTH = 200


def write_named_files(chunks: DataFrame, store: Store, table: str) -> DataFrame:
    """Write files into a table's subdirectories, overwrite the table with their listing, and return the listing.

    Consecutive rows with the same ``names`` (an array of directory names followed by a file name) hold the
    ``text`` chunks of one file. An empty array reuses the previous row's names, and a row with null names
    writes no file. Names are percent-encoded, so a path cannot escape the table's directory.
    Each non-null ``note`` is listed with its file's ``path``.
    """
    root_uri = files.qualified_uri(store.spark, store.path(table)).replace(
        "s3a://", "s3://", 1
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, base_path = FileSystem.from_uri(root_uri)
        for names, runs in groupby(_runs(batches), key=itemgetter(0)):
            if names is None:
                yield from (_build_listing_batch(run, None) for _, run in runs)
                continue
            *dir_names, file_name = map(_sanitize_name, names)
            dir_path = "/".join([base_path, *dir_names])
            temp_path = f"{dir_path}/.{uuid.uuid4().hex}"
            file_system.create_dir(dir_path)
            with file_system.open_output_stream(temp_path, compression=None) as file:
                for _, run in runs:
                    file.write(concat_bytes(run["text"]))
                    yield _build_listing_batch(run, "/".join([*dir_names, file_name]))
            file_system.move(temp_path, f"{dir_path}/{file_name}")

    key = F.when(F.array_size("names") == 0, "").otherwise(F.to_json("names"))
    keyed_chunks = chunks.select(
        key.alias("key"), "names", F.col("text").cast("binary"), "note"
    )
    listing = keyed_chunks.mapInArrow(
        write_partition, chunks.select("note").schema.toNullable().add("path", "string")
    )
    with temporary_setting(
        store.spark, "spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES
    ):
        overwrite_writer(listing).parquet(store.path(table))
    return store.spark.read.schema(listing.schema).parquet(
        f"{store.path(table)}/part-*.parquet"
    )


def concat_bytes(chunks: pa.Array) -> pa.Buffer:
    """Concatenate the values of a binary array without converting them to Python objects."""
    list_array = pa.ListArray.from_arrays([0, len(chunks)], chunks)
    return pc.binary_join(list_array, pa.scalar(b"", chunks.type))[0].as_buffer()


def _runs(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[list[str] | None, pa.RecordBatch]]:
    names = None
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["key"]).run_ends.to_pylist()]
        ):
            if (run_names := batch["names"][start].as_py()) != []:
                names = run_names
            yield names, batch[start:end]


def _build_listing_batch(run: pa.RecordBatch, path: str | None) -> pa.RecordBatch:
    notes = run["note"].drop_null()
    return pa.record_batch(
        {"note": notes, "path": pa.array([path] * len(notes), pa.string())}
    )


def _sanitize_name(name: str) -> str:
    """Encode a name as a collision-free path segment that is not empty, hidden or too long."""
    encoded = quote(name, safe="")
    if len(encoded) > _MAX_NAME_LENGTH or not encoded:
        return f"{hashlib.sha256(name.encode()).hexdigest()}+{encoded[-_MAX_NAME_LENGTH // 2 :]}"
    return f"%{ord(encoded[0]):X}{encoded[1:]}" if encoded[0] in "._" else encoded
