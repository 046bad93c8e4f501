"""Strict parsers for string columns. Invalid values become null instead of failing the job.

Each cast is guarded by a regex, because Spark's casts accept formats that exports do not allow
(``1d``, ``0x1p3``, ``2020-7-3``) and reject the rest slowly, by raising and catching an error.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, ltrim, when

INTEGER_PATTERN = r"[+-]?[0-9]++"
DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"

_PLACED_FINISH_PATTERN = r"T?[0-9]++"
_ISO_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check that the whole string matches. Unlike ``$``, this does not ignore a final newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_as(text: Column, data_type: str) -> Column:
    """Parse text as ``string``, ``int``, ``bigint`` or ``double``, returning null if invalid."""
    if data_type == "string":
        return text
    pattern = DECIMAL_PATTERN if data_type == "double" else INTEGER_PATTERN
    return when(is_full_match(text, pattern), text.try_cast(data_type))


def parse_date(text: Column) -> Column:
    """Parse a valid date in strict ``yyyy-MM-dd`` format, returning null for anything else."""
    return when(is_full_match(text, _ISO_DATE_PATTERN), text.try_cast("date"))


def is_placed(finish: Column) -> Column:
    """Check whether a finish is a position, such as ``3`` or ``T32`` (tied), rather than ``CUT``."""
    return is_full_match(finish, _PLACED_FINISH_PATTERN)


def finish_position(finish: Column) -> Column:
    """Extract the numeric finish position, or null if there is none or it overflows 32 bits."""
    return when(is_placed(finish), ltrim(finish, lit("T")).try_cast("int"))
