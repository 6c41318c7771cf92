"""Read and write a single feed as CSV files with headers. The input may be a directory or a ZIP file."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import col_by_name, parse_as
from linewise.runtime import files
from linewise.runtime.parallel import run_concurrently, get_task_count
from linewise.runtime.scratch import materialize_measured
from linewise.runtime.session import temporary_setting
from linewise.sources import archives
from linewise.sources.csv_files import read_written_csv, write_csv
from linewise.sources.csv_records import parse_lines, read_csv
from linewise.sources.schemas import CLEANED_SUFFIX, COLUMN_TYPES, TABLE_SUFFIX

# One open writer per member lets a task skip sorting its lines by member. Above this limit it falls back to sorting.
_OPEN_MEMBERS = 16


class UnreadableFeedError(ValueError):
    """Raised when a feed's ZIP file is corrupt."""


def read_feed(
    spark: SparkSession, path: str, missing_words: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Read every ``*.txt`` table with a header from a directory or ``.zip`` file, keyed by name without the suffix.

    Schema columns are cast to their types and all others stay strings. Empty fields and ``missing_words`` become null.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"There is no feed at {path}")
    raw_tables = (
        _read_zip_tables(spark, path)
        if path.lower().endswith(".zip")
        else _read_folder_tables(spark, path)
    )
    # Table names are later used as file names, so flatten any directories in the member path.
    tables = {
        name.removesuffix(TABLE_SUFFIX).replace("/", "__"): df
        for name, df in raw_tables.items()
        if df
    }
    return {
        name: cast_columns(df, COLUMN_TYPES.get(name, {}), missing_words)
        for name, df in tables.items()
    }


def cast_columns(
    text: DataFrame,
    column_types: Mapping[str, str],
    missing_words: Collection[str] = (),
) -> DataFrame:
    """Cast string columns by name, regardless of their order in the file. Invalid values become null."""

    def cast_column(name: str) -> Column:
        value = col_by_name(name)
        if missing_words:
            value = F.when(~value.isin(*missing_words), value)
        return parse_as(value, column_types.get(name, "string"), as_written=True).alias(
            name
        )

    return text.select(*map(cast_column, text.columns))


def write_cleaned(
    spark: SparkSession, feed: Mapping[str, DataFrame], folder: str
) -> None:
    """Write each table as ``<name>_cleaned.csv``."""
    run_concurrently(
        spark,
        lambda name: write_csv(feed[name], f"{folder}/{name}{CLEANED_SUFFIX}"),
        feed,
    )


def read_cleaned(
    spark: SparkSession, feed: Mapping[str, DataFrame], folder: str
) -> dict[str, DataFrame]:
    """Read back the output of ``write_cleaned``, using the schemas of the tables in ``feed``."""
    raw_tables = {
        name: read_written_csv(
            spark, f"{folder}/{name}{CLEANED_SUFFIX}", feed[name].columns
        )
        for name in feed
    }
    return {
        name: cast_columns(df, dict(feed[name].dtypes))
        for name, df in raw_tables.items()
    }


def _read_folder_tables(
    spark: SparkSession, folder: str
) -> dict[str, DataFrame | None]:
    file_names = [
        name
        for name in files.list_child_names(spark, folder)
        if name.endswith(TABLE_SUFFIX)
    ]
    return run_concurrently(
        spark, lambda name: read_csv(spark, f"{folder}/{name}"), file_names
    )


def _read_zip_tables(spark: SparkSession, path: str) -> dict[str, DataFrame | None]:
    """Decompress each member in one task, as it is not splittable, then split and parse its text blocks in parallel."""
    blocks = archives.read_text_blocks(spark, path).repartition(
        get_task_count(spark), "file", "block"
    )
    lines = blocks.select(
        "file",
        "block",
        "intact",
        F.posexplode(F.split("text", "\n")).alias("number", "line"),
    )
    lines, metrics = lines.withColumn("folder", F.hash("file")), F.struct(
        F.collect_set("file"), F.bool_and("intact")
    )
    with temporary_setting(
        spark, "spark.sql.maxConcurrentOutputFileWriters", _OPEN_MEMBERS
    ):
        lines, (members, is_intact) = materialize_measured(lines, metrics, "folder")
    if not is_intact:
        raise UnreadableFeedError(f"{path} is not an intact ZIP file")
    lines = lines.drop("intact")

    def parse_member(member: str) -> DataFrame | None:
        return parse_lines(
            lines.filter(
                (F.col("folder") == F.hash(F.lit(member))) & (F.col("file") == member)
            )
        )

    return run_concurrently(spark, parse_member, sorted(members))
