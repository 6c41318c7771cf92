"""Column expressions for parsing and serialising a feed's text fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The regex that a field must match to be parsed as each numeric type.
_NUMBER_PATTERNS = {
    "int": r"\A\s*[+-]?[0-9]{1,9}\s*\z",
    "double": r"\A\s*[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z",
}


def col_by_name(name: str) -> Column:
    """Reference a column by its literal name, which may come from a file header and contain dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def field_at(fields: Column, index: Column | int) -> Column:
    """Return the raw field at ``index``, or null if it is empty or the index is out of bounds."""
    return F.nullif(F.get(fields, index), F.lit(""))


def parse_as(text: Column, data_type: str, as_written: bool = False) -> Column:
    """Cast text to ``data_type``. An ``int`` or ``double`` that is not a plain numeric literal becomes null.

    ``as_written`` also accepts Spark's string form of any value, such as ``NaN``, so exported tables round-trip.
    """
    value = text.try_cast(data_type)
    if data_type not in _NUMBER_PATTERNS:
        return value
    matches_pattern = text.rlike(_NUMBER_PATTERNS[data_type])
    return F.when(
        (
            (value.cast("string") == text) | matches_pattern
            if as_written
            else matches_pattern
        ),
        value,
    )


def is_missing(value: Column, data_type: str = "string") -> Column:
    """Return true for null, NaN and the empty string. Whitespace and markers such as ``NA`` are not missing."""
    if data_type == "string":
        return value.isNull() | (value == "")
    if data_type in ("float", "double"):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def array_to_csv(fields: Column) -> Column:
    """Serialise a string array as one CSV record, for tables whose columns are only known from the data."""
    return _quote_empty_record(F.array_join(F.transform(fields, _quote_field), ",", ""))


def columns_to_csv(dtypes: Sequence[tuple[str, str]]) -> Column:
    """Serialise columns with a known schema like ``array_to_csv``, using expressions that support Spark codegen."""

    def format_field(name: str, data_type: str) -> Column:
        text = col_by_name(name).cast("string")
        return F.coalesce(
            text if data_type in _NUMBER_PATTERNS else _quote_field(text), F.lit("")
        )

    fields = [format_field(*column) for column in dtypes]
    return (
        _quote_empty_record(fields[0])
        if len(fields) == 1
        else F.concat_ws(",", *fields)
    )


def _quote_field(field: Column) -> Column:
    needs_quotes = (
        field.contains('"')
        | field.contains(",")
        | field.contains("\r")
        | field.contains("\n")
    )
    quoted = F.concat(F.lit('"'), F.replace(field, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(field)


def _quote_empty_record(record: Column) -> Column:
    """Quote a record consisting of one empty field, which CSV readers would otherwise skip as a blank line."""
    return F.coalesce(F.nullif(record, F.lit("")), F.lit('""'))
