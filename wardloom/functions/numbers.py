"""Parsing and formatting of numeric strings, and rounding that is reproducible outside Spark."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    format_string,
    lit,
    regexp_replace,
    rint,
    rlike,
    substring_index,
    when,
)

from wardloom.functions.columns import ColumnOrName, as_column

# A plain cast would also accept 'NaN', 'Infinity', '12d', hexadecimal and surrounding tabs.
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_numeric_string(text: ColumnOrName) -> Column:
    """Check whether a string is a decimal number, allowing a sign, an exponent and surrounding spaces."""
    return rlike(text, lit(_DECIMAL_PATTERN))


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double; null for any other string."""
    return when(is_numeric_string(text), as_column(text).try_cast("double"))


def round_to_tenths(number: Column) -> Column:
    """Round to one decimal place using the exact binary value, as C and Python do.

    Spark's ``round`` uses the decimal representation instead, so it rounds 0.35 (actually 0.3499...) up.
    """
    return coalesce(
        call_function("format_number", number, lit("0.0")).try_cast("double"), number
    )


def round_to_hundredths(number: Column) -> Column:
    """Round to two decimal places as NumPy does: scale, round half to even, and scale back."""
    return rint(number * 100) / 100


def format_double(number: ColumnOrName) -> Column:
    """Format a double as the shortest string that round-trips: ``5.0``, ``12500000.0``, ``1e-05``.

    Spark's cast uses scientific notation outside 0.001 to 9999999, which would affect ordinary result values.
    """
    number = as_column(number)
    text = number.cast("string")
    magnitude = F.abs(number)
    positional = regexp_replace(
        number.try_cast("decimal(38,21)").cast("string"), r"(?<=[0-9])0+$", ""
    )
    mantissa = regexp_replace(text, r"(\.0)?E.*", "")
    scientific = format_string(
        "%se%+03d", mantissa, substring_index(text, "E", -1).try_cast("int")
    )
    return (
        when(~text.contains("E"), text)
        .when((magnitude >= 1e-4) & (magnitude < 1e16), positional)
        .when(magnitude > 0, scientific)
    )
