"""Parallel parser for CSV files with headers that applies the same rules at any file size.

Records end with LF or CRLF, and empty lines are skipped. A field that begins with a quote extends to the
closing quote and may contain commas, line breaks and doubled quotes; any other quote is a literal
character. Whitespace is not trimmed. Empty and missing fields become null, and extra fields
are dropped. An unterminated quoted field extends through the file's last line.

Whether a line break falls inside a quoted field depends on all preceding lines. However, each line or
block of lines is just a transition from the quote state at its start to the state at its end. These
transitions are composed within blocks and then across them, so no task has to read a whole file. Only the
small chunks of lines (keyed by the ``stretch`` column) that contain part of a multiline record are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from linewise.functions.text import field_at
from linewise.relational.ordering import RunningTotal, along
from linewise.runtime.scratch import materialize, materialize_measured

# Identifies a line by its file, the block's order within the file, and the line's order within the block.
LINE_KEY = ["file", "block", "number"]

_LINES_PER_CHUNK = 256

_QUOTED_TEXT = '(?:[^"]++|"")*+'
_CLOSED_FIELDS = rf'(?:(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+,)*+'
_ENDS_IN_QUOTED_FIELD = rf'\A{_CLOSED_FIELDS}"{_QUOTED_TEXT}\z'
_FIELD = rf',(?:"({_QUOTED_TEXT})"?)?+([^,]*+)'


class UnreadableCsvError(ValueError):
    """Raised when a table's files have mismatched headers."""


def read_csv(spark: SparkSession, path: str) -> DataFrame | None:
    """Read a CSV file, or a directory of files with the same header, using ``parse_lines``."""
    lines = spark.read.text(path, lineSep="\n").select(
        "_metadata.file_path",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
        F.make_valid_utf8("value"),
    )
    return parse_lines(materialize(lines.toDF(*LINE_KEY, "line")))


def parse_lines(lines: DataFrame) -> DataFrame | None:
    """Parse materialized ``line`` rows into a table of string columns, or return None if there is no header.

    For duplicate column names, the first occurrence is used.
    """
    lines = lines.withColumn(
        "stretch", F.xxhash64("file", "block", F.expr(f"number DIV {_LINES_PER_CHUNK}"))
    )
    chunks, has_multiline = materialize_measured(
        _summarize_chunks(lines), F.bool_or("from_outside")
    )
    records = _assemble_records(
        lines, chunks.drop("first_filled"), has_multiline
    ).filter(_is_non_empty_line())

    line = F.col("line")
    record = F.when(line.endswith("\r"), F.regexp_replace(line, r"\r\z", "")).otherwise(
        line
    )
    header_keys = materialize(_find_header_keys(chunks))
    fields = _split_fields(record).alias("fields")
    headers = (
        records.join(header_keys, LINE_KEY, "left_semi")
        .select(fields)
        .distinct()
        .take(2)
    )
    if len(headers) > 1:
        raise UnreadableCsvError(
            f"One table has the headers {headers[0].fields} and {headers[1].fields}"
        )
    if not headers:
        return None
    names = headers[0].fields
    columns = [
        field_at(F.col("fields"), names.index(name)).alias(name or "unnamed")
        for name in dict.fromkeys(names)
    ]
    return (
        records.join(header_keys, LINE_KEY, "left_anti").select(fields).select(*columns)
    )


def _is_non_empty_line() -> Column:
    return ~F.col("line").isin("", "\r")


def _summarize_chunks(lines: DataFrame) -> DataFrame:
    """Aggregate each chunk into one transition, with the number of its first non-empty line as ``first_filled``."""
    aggregations = {
        "number": F.min,
        "from_outside": F.bool_or,
        "from_inside": F.bool_and,
        "first_filled": F.min,
    }
    lines = _with_quote_transitions(lines).withColumn(
        "first_filled", F.when(_is_non_empty_line(), F.col("number"))
    )
    chunks = lines.groupBy("file", "block", "stretch")
    return chunks.agg(
        *[agg_func(name).alias(name) for name, agg_func in aggregations.items()]
    )


def _find_header_keys(chunks: DataFrame) -> DataFrame:
    """Return the ``LINE_KEY`` of each file's header record, which starts on the first non-empty line."""
    # Aggregate numeric minimums in two steps, because Spark sorts its entire input to find the minimum of a struct.
    blocks = (
        chunks.dropna(subset="first_filled")
        .groupBy("file", "block")
        .agg(F.min("first_filled").alias("number"))
    )
    return blocks.groupBy("file").agg(
        F.min("block").alias("block"), F.min_by("number", "block").alias("number")
    )


def _assemble_records(
    lines: DataFrame, chunks: DataFrame, has_multiline: bool
) -> DataFrame:
    """Return one ``line`` row per CSV record.

    A chunk in which no line opens a quoted field is a single transition, regardless of line order: it ends inside
    a field only if it starts inside one and no line closes it. If it starts outside, each line is a complete record.
    """
    if not has_multiline:
        return lines
    candidate_lines = lines.join(
        materialize(chunks.filter("from_outside").select("stretch")),
        "stretch",
        "left_semi",
    )
    transitions = (
        _with_quote_transitions(candidate_lines)
        .select(*chunks.columns)
        .union(chunks.filter("not from_outside"))
    )
    multiline_chunks = materialize(
        _mark_record_boundaries(transitions)
        .filter("is_fragment")
        .select("stretch")
        .distinct()
    )
    merged_records = materialize(
        _merge_multiline_records(lines.join(multiline_chunks, "stretch", "left_semi"))
    )
    return (
        lines.join(multiline_chunks, "stretch", "left_anti")
        .select(*LINE_KEY, "line")
        .union(merged_records)
    )


def _with_quote_transitions(lines: DataFrame) -> DataFrame:
    has_quote = F.col("line").contains('"')
    opens, stays_open = (
        text.rlike(_ENDS_IN_QUOTED_FIELD)
        for text in (F.col("line"), F.concat(F.lit('"'), "line"))
    )
    return lines.withColumns(
        {"from_outside": has_quote & opens, "from_inside": ~has_quote | stays_open}
    )


def _split_fields(record: Column) -> Column:
    quoted, plain = (
        F.regexp_extract_all(F.concat(F.lit(","), record), F.lit(_FIELD), group)
        for group in (1, 2)
    )
    unquoted = F.zip_with(
        quoted,
        plain,
        lambda inner, rest: F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest),
    )
    return F.when(record.contains('"'), unquoted).otherwise(F.split(record, ","))


def _mark_record_boundaries(lines: DataFrame) -> DataFrame:
    """Add ``is_fragment`` (part of a multiline record) and ``starts`` (1 if it starts a record) to each transition."""
    block_window = Window.partitionBy("file", "block").orderBy("number")
    file_window = Window.partitionBy("file").orderBy("block")
    lines = _compose_quote_transitions(lines, block_window)
    state_cols = ("from_outside", "from_inside")
    blocks = lines.groupBy("file", "block").agg(
        *[F.max_by(name, "number").alias(name) for name in state_cols]
    )
    starts_in_quotes = (
        F.lag("from_outside", default=False).over(file_window).alias("entered_inside")
    )
    lines = lines.join(
        _compose_quote_transitions(blocks, file_window).select(
            "file", "block", starts_in_quotes
        ),
        ["file", "block"],
    )

    ends_in_quotes = F.when(F.col("entered_inside"), F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    is_continuation = F.coalesce(
        F.lag(ends_in_quotes).over(block_window), "entered_inside"
    )
    return lines.withColumns(
        {
            "is_fragment": ends_in_quotes | is_continuation,
            "starts": (~is_continuation).cast("int"),
        }
    )


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge the lines of each multiline record into its first line, leaving other lines unchanged."""
    lines = materialize(
        _mark_record_boundaries(_with_quote_transitions(lines)).select(
            *LINE_KEY, "line", "is_fragment", "starts"
        )
    )
    fragments = along(
        lines.filter("is_fragment"),
        ["file"],
        ["block", "number"],
        {"record": RunningTotal("starts")},
    )
    parts = F.sort_array(F.collect_list(F.struct("block", "number", "line")))
    record = F.array_join(parts["line"], "\n")
    merged_records = fragments.groupBy("file", "record").agg(
        parts[0]["block"], parts[0]["number"], record
    )
    return (
        lines.filter("not is_fragment")
        .select(*LINE_KEY, "line")
        .union(merged_records.drop("record"))
    )


def _compose_quote_transitions(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace each row's ending quote states, ``from_outside`` and ``from_inside``, with their cumulative values.

    A transition preserves, flips or sets the state, so only the last one that sets it and any later flips matter.
    """
    outside = F.col("from_outside")
    inside = F.col("from_inside")
    transitions = transitions.withColumn(
        "flipped", F.count_if(outside & ~inside).over(order) % 2 == 1
    )
    last_set = F.last(
        F.when(outside == inside, outside != F.col("flipped")), ignorenulls=True
    ).over(order)
    start_states = {"from_outside": False, "from_inside": True}
    end_states = {
        name: F.coalesce(last_set, F.lit(state)) != F.col("flipped")
        for name, state in start_states.items()
    }
    return transitions.withColumns(end_states)
