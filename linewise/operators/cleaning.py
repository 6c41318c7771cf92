"""Profile missing values and standardize dates in the tables of a single feed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.dates import is_date_column, iso_date
from linewise.functions.text import col_by_name, is_missing
from linewise.relational.combine import create_small_dataframe, union_all

# A column is reported when strictly more than this percentage of its values is missing.
HIGH_MISSING_PCT = 10


def missing_profile(feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count, missing count and missing percentage per table and column, scanning each table once."""
    per_table = union_all(
        table.agg(
            *missing_counts(table),
            F.lit(name).alias("table_name"),
            F.lit(table.columns).alias("column_name"),
        )
        for name, table in feed.items()
    )
    per_column = F.inline(F.arrays_zip("column_name", "missing_count"))
    return with_missing_share(per_table.select("table_name", per_column, "row_count"))


def missing_counts(table: DataFrame) -> list[Column]:
    """Build the aggregate expressions ``row_count`` and ``missing_count`` (an array with one count per column)."""
    counts = [
        F.count_if(is_missing(col_by_name(name), dtype)) for name, dtype in table.dtypes
    ]
    return [F.count("*").alias("row_count"), F.array(*counts).alias("missing_count")]


def with_missing_share(counts: DataFrame) -> DataFrame:
    """Add ``missing_pct`` (null for empty tables) and ``high_missing``, from ``missing_count`` and ``row_count``."""
    return counts.withColumns(
        {
            "missing_pct": F.try_divide(100 * F.col("missing_count"), "row_count"),
            "high_missing": is_high_missing("missing_count", "row_count"),
        }
    )


def is_high_missing(
    missing_count_col: str, row_count_col: str, threshold_pct: float = HIGH_MISSING_PCT
) -> Column:
    """Check whether strictly more than ``threshold_pct`` percent of values are missing, avoiding division."""
    return 100 * F.col(missing_count_col) > threshold_pct * F.col(row_count_col)


def high_missing(
    profile: DataFrame, threshold_pct: float = HIGH_MISSING_PCT
) -> DataFrame:
    """Return the profile rows above the missing-value threshold. No source data is dropped or imputed."""
    return profile.filter(is_high_missing("missing_count", "row_count", threshold_pct))


def standardize_dates(
    table: DataFrame, columns: Iterable[str] | None = None
) -> DataFrame:
    """Convert ``yyyyMMdd`` values to ISO dates and anything else to null. Defaults to all date columns."""
    date_columns = filter(is_date_column, table.columns) if columns is None else columns
    return table.withColumns(
        {name: iso_date(col_by_name(name).cast("string")) for name in date_columns}
    )


def date_conversions(feed: Mapping[str, DataFrame], key_col: str) -> DataFrame:
    """Return the raw and standardized form of every date column value, with its row's ``key_col``."""
    raw_dates = union_all(
        table.unpivot(
            key_col,
            list(filter(is_date_column, table.columns)),
            "column_name",
            "raw_value",
        ).withColumn("table_name", F.lit(name))
        for name, table in feed.items()
    )
    return raw_dates.select(
        "table_name",
        "column_name",
        key_col,
        "raw_value",
        iso_date("raw_value").alias("iso_date"),
    )


def missing_as_null(table: DataFrame) -> DataFrame:
    """Replace NaN and empty strings with null."""
    values = {
        name: F.when(~is_missing(col_by_name(name), dtype), col_by_name(name))
        for name, dtype in table.dtypes
    }
    return table.withColumns(values)


def column_statistics(feed: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table column's data type, null count, exact distinct count, and total text length or integer sum."""
    return union_all(_column_statistics(name, table) for name, table in feed.items())


def _column_statistics(table_name: str, table: DataFrame) -> DataFrame:
    # Adding zero normalizes -0.0 to 0.0, so that equal numbers cast to the same string.
    values = [
        col_by_name(name) + 0 if dtype == "double" else col_by_name(name)
        for name, dtype in table.dtypes
    ]
    string_values = F.array(*[value.cast("string") for value in values])
    frequencies = (
        table.select(F.posexplode(string_values).alias("index", "value"))
        .groupBy("index", "value")
        .count()
    )
    # Add a zero count for every column so that the columns of an empty table still appear in the result.
    zero_counts = create_small_dataframe(
        table.sparkSession,
        [{"index": index, "count": 0} for index in range(len(values))],
    )
    column_name, data_type = (
        F.lit(list(items))[F.col("index")] for items in zip(*table.dtypes, strict=True)
    )
    is_integer = data_type.isin("int", "bigint")
    return (
        union_all([frequencies, zero_counts])
        .groupBy("index")
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(F.when(F.isnull("value"), F.col("count"))).alias("null_count"),
            F.count("value").alias("distinct_count"),
            F.zeroifnull(F.sum(F.length("value") * F.col("count"))).alias(
                "total_chars"
            ),
            F.zeroifnull(
                F.sum(F.when(is_integer, F.col("value").cast("long")) * F.col("count"))
            ).alias("total"),
        )
        .select(
            F.lit(table_name).alias("table_name"),
            column_name.alias("column_name"),
            data_type.alias("data_type"),
            "row_count",
            "null_count",
            "distinct_count",
            F.when(data_type == "string", F.col("total_chars")).alias("total_chars"),
            F.when(is_integer, F.col("total")).alias("total"),
        )
    )
