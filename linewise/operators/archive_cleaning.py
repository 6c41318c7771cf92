"""List, profile and clean the members of many archives at once.

Each member has its own header, so rows are kept as arrays of fields, and the chunks from
``sources.archives.unpack_archives`` are processed with array functions. One query plan then covers all members.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linewise.functions.dates import DATE_MARKER, iso_date
from linewise.functions.text import array_to_csv, field_at
from linewise.operators.cleaning import with_missing_share
from linewise.sources.schemas import CLEANED_SUFFIX, TABLE_SUFFIX

_MEMBER_KEY = ("archive_id", "member")


def list_members(chunks: DataFrame) -> DataFrame:
    """Return one row per member or unreadable archive, with its size, header and data row count."""
    row_count = F.sum(F.array_size("rows")).alias("row_count")
    return chunks.groupBy(*_MEMBER_KEY, "status", "size_bytes", "header").agg(row_count)


def nullify_missing_words(
    chunks: DataFrame, null_values: Collection[str] = ()
) -> DataFrame:
    """Replace exact matches of ``null_values`` with null, and count them per column in ``word_counts``."""
    if not null_values:
        return chunks.withColumn(
            "word_counts", F.array_repeat(F.lit(0), F.array_size("header"))
        )

    def count_matches(_: Column, index: Column) -> Column:
        return F.array_size(
            F.filter("rows", lambda fields: field_at(fields, index).isin(*null_values))
        )

    def nullify_fields(fields: Column) -> Column:
        return F.transform(
            fields, lambda field: F.when(~field.isin(*null_values), field)
        )

    rows = F.transform("rows", nullify_fields)
    return chunks.withColumn(
        "word_counts", F.transform("header", count_matches)
    ).withColumn("rows", rows)


def chunk_profile() -> Column:
    """Build the partial column profile for one chunk from ``nullify_missing_words``."""

    def profile_column(name: Column, index: Column) -> Column:
        values = F.array_compact(
            F.transform("rows", lambda fields: field_at(fields, index))
        )
        dates = F.when(
            _is_date_column(name),
            F.array_compact(F.transform(values, lambda text: iso_date(text))),
        )
        return F.struct(
            (index + 1).alias("column_position"),
            name.alias("column_name"),
            F.array_size("rows").alias("row_count"),
            F.get("word_counts", index).alias("word_count"),
            F.array_size(values).alias("value_count"),
            F.array_size(dates).alias("date_count"),
            F.array_min(dates).alias("first_date"),
            F.array_max(dates).alias("last_date"),
        )

    return F.struct(
        *_MEMBER_KEY, "status", F.transform("header", profile_column).alias("columns")
    )


def profile_columns(chunks: DataFrame) -> DataFrame:
    """Return one row per table column, with missing-value and date conversion statistics.

    Non-table members and unreadable archives each get a single row with a null column name.
    """
    return merge_profiles(
        nullify_missing_words(chunks).select(chunk_profile().alias("note"))
    )


def merge_profiles(chunk_profiles: DataFrame) -> DataFrame:
    """Aggregate the ``chunk_profile`` structs in the ``note`` column into the output of ``profile_columns``."""
    per_chunk = chunk_profiles.select("note.*").select(
        *_MEMBER_KEY, "status", F.inline_outer("columns")
    )
    per_column = per_chunk.groupBy(
        *_MEMBER_KEY, "status", "column_position", "column_name"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.sum("word_count").alias("word_count"),
        F.sum(F.col("row_count") - F.col("value_count")).alias("missing_count"),
        F.zeroifnull(F.sum(F.col("value_count") - F.col("date_count"))).alias(
            "dates_lost"
        ),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    return with_missing_share(per_column)


def cleaning_report(profile: DataFrame) -> DataFrame:
    """Aggregate the output of ``profile_columns`` to one row per ``*.txt`` member or unreadable archive."""

    def collect_column_names(condition: Column) -> Column:
        matching_columns = F.collect_list(
            F.when(condition, F.struct("column_position", "column_name"))
        )
        return F.sort_array(matching_columns)["column_name"]

    is_table = F.col("status") == "table"
    report_columns = {
        "output_name": _output_name(),
        "row_count": F.max("row_count"),
        "high_missing": collect_column_names(F.col("high_missing")),
        "date_columns": collect_column_names(_is_date_column(F.col("column_name"))),
        "dates_lost": F.sum("dates_lost"),
        "first_date": F.min("first_date"),
        "last_date": F.max("last_date"),
    }
    return (
        profile.filter(F.col("status") != "ignored")
        .groupBy(*_MEMBER_KEY, "status")
        .agg(
            *[
                F.when(is_table, expr).alias(name)
                for name, expr in report_columns.items()
            ]
        )
        .withColumn("status", F.when(is_table, "cleaned").otherwise(F.col("status")))
    )


def cleaned_text(chunks: DataFrame) -> DataFrame:
    """Serialize each chunk from ``nullify_missing_words`` as cleaned CSV with its profile, without a shuffle."""

    def format_row(fields: Column) -> Column:
        def clean_field(is_date: Column, index: Column) -> Column:
            return F.when(is_date, iso_date(F.get(fields, index))).otherwise(
                F.get(fields, index)
            )

        return array_to_csv(F.transform("is_date", clean_field))

    header = F.when(F.col("first_row") == 0, array_to_csv(F.col("header")))
    csv_text = F.concat_ws("\n", header, F.transform("rows", format_row), F.lit(""))
    path_parts = F.when(
        F.col("status") == "table",
        F.array(F.col("archive_id").cast("string"), _output_name()),
    )
    flagged_chunks = chunks.withColumn(
        "is_date", F.transform("header", _is_date_column)
    )
    return flagged_chunks.select(path_parts, csv_text, chunk_profile()).toDF(
        "names", "text", "note"
    )


def _is_date_column(column_name: Column) -> Column:
    return F.lower(column_name).contains(DATE_MARKER)


def _output_name() -> Column:
    return F.replace("member", F.lit(TABLE_SUFFIX), F.lit(CLEANED_SUFFIX))
