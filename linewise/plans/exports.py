"""Feed exports for downstream consumers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linewise.functions.text import (
    col_by_name,
    array_to_csv,
    columns_to_csv,
    is_missing,
)
from linewise.operators.agencies import FEED, IS_SHARED, split_feed_by_agency
from linewise.relational.combine import with_lookup_hint, union_all
from linewise.runtime.parallel import get_task_count
from linewise.runtime.scratch import materialize_measured
from linewise.runtime.session import temporary_setting
from linewise.sources.csv_files import ROWS_PER_FILE, read_written_csv
from linewise.sources.named_files import write_named_files
from linewise.sources.schemas import FEED_TABLES, TABLE_SUFFIX, get_schema_ddl
from linewise.sources.store import Store
from linewise.sources.tables import read_parquet_feed

__all__ = ["export_agency_feeds"]

_TABLE_KEY = ["agency_id", "table_name"]

# By default, Spark launches one task per agency directory every time it lists a table's files.
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def export_agency_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write one self-contained CSV feed per agency and return statistics for each exported table.

    Each feed is written to ``feeds/<agency>`` (percent-encoded) and can be loaded on its own with ``load_csv_feed``.
    Its seven ``<table>.txt`` paths are directories of CSV files with headers, so large agencies are written in parallel.
    """
    empty_feed = {
        name: spark.createDataFrame([], get_schema_ddl(name)) for name in FEED_TABLES
    }
    feed = empty_feed | read_parquet_feed(spark, data_dir)
    output = Store.at(spark, output_dir)
    agency_tables = split_feed_by_agency(feed)
    records = union_all(
        _to_csv_records(name, feed[name], agency_tables[name]) for name in feed
    )

    agencies = feed["routes"].select("agency_id").dropna().distinct()
    tables = agencies.withColumn("table_name", F.explode(F.lit(list(feed))))
    counts = records.groupBy(*_TABLE_KEY).agg(
        F.count("*").alias("rows"), F.count_if(IS_SHARED).alias("shared_rows")
    )
    file_count = F.greatest(F.ceil(F.col("rows") / ROWS_PER_FILE), F.lit(1)).alias(
        "files"
    )
    tables = tables.join(counts, _TABLE_KEY, "left").select(
        *_TABLE_KEY, "rows", "shared_rows", file_count
    )
    tables, record_count = materialize_measured(tables, F.zeroifnull(F.sum("rows")))
    manifest = write_named_files(
        _build_file_chunks(feed, tables, records, record_count), output, "feeds"
    )

    with temporary_setting(spark, _LISTING_PARALLELISM_CONF, get_task_count(spark)):
        file_stats = union_all(
            _compute_file_stats(output, name, table) for name, table in feed.items()
        )
    stat_cols = ("row_count", "empty_fields", "total_chars")
    stats = (
        manifest.select("note.*", F.substring_index("path", "/", -1).alias("file_name"))
        .join(file_stats, "file_name")
        .groupBy(*_TABLE_KEY)
        .agg(*[F.sum(name).alias(name) for name in stat_cols])
    )
    return (
        tables.join(stats, _TABLE_KEY, "left")
        .select(*_TABLE_KEY, stat_cols[0], "shared_rows", *stat_cols[1:])
        .fillna(0)
    )


def _to_csv_records(name: str, table: DataFrame, agency_df: DataFrame) -> DataFrame:
    return agency_df.select(
        FEED, F.lit(name), IS_SHARED, columns_to_csv(table.dtypes)
    ).toDF(*_TABLE_KEY, IS_SHARED, "record")


def _build_file_chunks(
    feed: dict[str, DataFrame], tables: DataFrame, records: DataFrame, record_count: int
) -> DataFrame:
    """Return each file's header followed by its records. File names are unique across all directories."""
    columns_by_table = F.create_map(
        *[F.lit(item) for name, table in feed.items() for item in (name, table.columns)]
    )
    headers = tables.withColumn(
        "file", F.explode(F.sequence(F.lit(0), F.col("files") - 1))
    ).withColumns(
        {
            "record": array_to_csv(columns_by_table[F.col("table_name")]),
            "note": F.struct(*_TABLE_KEY),
        }
    )
    full_file_count = record_count // ROWS_PER_FILE
    multi_file_tables = with_lookup_hint(
        tables.filter(F.col("files") > 1), full_file_count
    )
    file_index = F.zeroifnull(F.pmod(F.xxhash64("record"), F.col("files")))
    file_name = F.format_string(
        "%s-%s-%d.csv", "table_name", F.md5("agency_id"), "file"
    )
    path_parts = F.array(
        "agency_id", F.concat("table_name", F.lit(TABLE_SUFFIX)), file_name
    )
    return (
        union_all(
            [
                headers,
                records.join(multi_file_tables, _TABLE_KEY, "left").withColumn(
                    "file", file_index
                ),
            ]
        )
        .repartition(
            max(get_task_count(tables.sparkSession), full_file_count),
            *_TABLE_KEY,
            "file",
        )
        .sortWithinPartitions(*_TABLE_KEY, "file", F.isnull("note"))
        .select(
            F.when(F.isnotnull("note"), path_parts).otherwise(F.array()).alias("names"),
            F.concat("record", F.lit("\n")).alias("text"),
            "note",
        )
    )


def _compute_file_stats(output: Store, name: str, table: DataFrame) -> DataFrame:
    options = {"recursiveFileLookup": "true", "pathGlobFilter": f"{name}-*.csv"}
    df = read_written_csv(output.spark, output.path("feeds"), table.columns, **options)
    empty_fields = sum(
        is_missing(col_by_name(column)).cast("int") for column in table.columns
    )
    concatenated_text = F.concat_ws(
        "",
        *[col_by_name(column) for column, dtype in table.dtypes if dtype == "string"],
    )
    return df.groupBy(
        df.metadataColumn("_metadata")["file_name"].alias("file_name")
    ).agg(
        F.count("*").alias("row_count"),
        F.sum(empty_fields).alias("empty_fields"),
        F.sum(F.length(concatenated_text)).alias("total_chars"),
    )
