"""Strict RFC 4180 parsing of individual CSV lines.

Spark's CSV reader repairs malformed quotes and accepts numbers such as `NaN` or `1e3`. Input
files must be validated, not repaired, so their lines are matched and split with these expressions.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract_all,
    replace,
    split,
    when,
)

# Digits with an optional minus sign and an optional fractional part.
_DECIMAL_PATTERN = r"-?[0-9]++(?:\.[0-9]++)?"

# Raw field patterns. Possessive quantifiers keep matching linear and avoid stack overflows.
ANY_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
DECIMAL_OR_EMPTY_FIELD_PATTERN = rf'"(?:{_DECIMAL_PATTERN})?"|(?:{_DECIMAL_PATTERN})?'


def matches_field_patterns(line: Column, patterns: Sequence[str]) -> Column:
    """Check whether the entire line matches the given field patterns, separated by commas."""
    return line.rlike(
        r"\A" + ",".join(f"(?:{pattern})" for pattern in patterns) + r"\z"
    )


def split_raw_fields(line: Column) -> Column:
    """Split a line into fields, preserving quotes; return null if the quoting is invalid."""
    terminated = concat(line, lit(","))
    return when(~line.contains('"'), split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{ANY_FIELD_PATTERN}),)++\z"),
        regexp_extract_all(terminated, lit(f"({ANY_FIELD_PATTERN}),"), 1),
    )


def unquote(field: Column) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes, preserving whitespace."""
    content = field.substr(lit(2), length(field) - 2)
    unescaped = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unescaped).otherwise(field)


def is_plain_integer(value: Column) -> Column:
    """Check for an optional minus sign and at most 18 digits, which always fits in a bigint."""
    return _may_be_number(value) & value.rlike(r"\A-?[0-9]{1,18}\z")


def is_plain_decimal(value: Column) -> Column:
    return _may_be_number(value) & value.rlike(rf"\A{_DECIMAL_PATTERN}\z")


def _may_be_number(value: Column) -> Column:
    """Pre-filter cheaply to skip the regex: numeric strings sort between `-` and `:`."""
    return value.between("-", ":")
