"""Write and read back CSV files with headers, preserving quotes, line breaks and leading/trailing whitespace.

Spark's reader only supports line breaks inside fields by reading each file unsplit. That is safe for files this
library writes, because they are well formed and bounded in size. Use ``csv_records`` for external files.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.sources.store import overwrite_writer

ROWS_PER_FILE = 1_000_000


def write_csv(table: DataFrame, path: str) -> None:
    """Write ``table`` as CSV files with headers, overwriting the directory at ``path``."""
    if len(table.columns) == 1:
        # Readers skip empty lines, so write nulls in a single-column table as quoted empty strings.
        table = table.select(F.coalesce(table[0].cast("string"), F.lit(""))).toDF(
            *table.columns
        )
    writer = overwrite_writer(table).option("maxRecordsPerFile", ROWS_PER_FILE)
    writer.csv(
        path,
        header=True,
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def read_written_csv(
    spark: SparkSession, path: str, columns: Sequence[str], **options: str
) -> DataFrame:
    """Read the CSV files under ``path`` as strings. ``columns`` must match the columns they were written with."""
    schema = ", ".join(f"field_{index} string" for index in range(len(columns)))
    return (
        spark.read.options(**options)
        .csv(path, schema, header=True, escape='"', multiLine=True)
        .toDF(*columns)
    )
