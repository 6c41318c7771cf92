"""Helpers for building small test inputs."""

import io
import zipfile
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq

from linewise.sources.schemas import COLUMN_TYPES

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(name, rows):
    """Build an Arrow input table from tuples in schema order. Omitted trailing columns are null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[data_type]
            for column, data_type in COLUMN_TYPES[name].items()
        }
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )


def table(spark, name, rows):
    """Return the result of ``make_arrow_table`` as a DataFrame."""
    return spark.createDataFrame(make_arrow_table(name, rows))


def write_tables(folder, tables):
    """Write every input table to ``folder`` as Parquet and return its path. Tables not provided are written empty."""
    for name in COLUMN_TYPES:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_zip_bytes(members):
    """Return the bytes of a ZIP archive built from ``{name: text}`` members."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()


def monday_timestamp(**offset):
    """Return midnight UTC on Monday, 26 February 2024, plus the given ``timedelta`` offset."""
    return datetime(2024, 2, 26, tzinfo=timezone.utc) + timedelta(**offset)


def format_gtfs_time(seconds):
    """Format seconds as ``HH:MM:SS``."""
    return f"{seconds // 3600:02d}:{seconds // 60 % 60:02d}:{seconds % 60:02d}"


@contextmanager
def override_spark_conf(spark, settings):
    """Temporarily override Spark settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def override_limits(spark, limits):
    """Temporarily apply ``{limit: value}`` overrides so that small inputs exercise the code paths for large ones."""
    return override_spark_conf(
        spark, {limit.key: value for limit, value in limits.items()}
    )
