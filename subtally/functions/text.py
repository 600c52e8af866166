"""Clean and parse exported string columns into labels, dates and monetary amounts.

These expressions never raise, regardless of ANSI mode: unparseable text becomes null. Every job starts
with dozens of them, so each is built as a single SQL snippet to avoid many calls into the JVM.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, expr, lit, lower, nullif

from subtally.functions.money import PRICE_TYPE

UNKNOWN = "unknown"

# The Unicode space separators (category Zs). Tabs and line breaks are treated as data and not trimmed.
SPACES = "".join(
    map(chr, [0x20, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x202F, 0x205F, 0x3000])
)

# Spark's casts also accept values such as '2020-03' and '1e3', so the format is validated first.
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_MONEY_PATTERN = r"[+-]?[0-9]++(?:\.[0-9]++)?"


def trim_spaces(column: str) -> Column:
    """Trim leading and trailing Unicode space separators."""
    return expr(trim_spaces_sql(column))


def normalize_label(column: str) -> Column:
    """Trim and lowercase a label, such as a status or type, for comparison."""
    return lower(trim_spaces(column))


def blank_as_null(column: str) -> Column:
    """Trim the text and convert empty strings to null."""
    return nullif(trim_spaces(column), lit(""))


def coalesce_unknown(column: str) -> Column:
    """Replace null with 'unknown'."""
    return coalesce(column, lit(UNKNOWN))


def ascii_lower(column: str) -> Column:
    """Lowercase only the ASCII letters A to Z."""
    translate_sql = f"translate({column}, '{ascii_uppercase}', '{ascii_lowercase}')"
    return expr(f"if({_is_ascii(column)}, lower({column}), {translate_sql})")


def parse_date(column: str) -> Column:
    """Parse a yyyy-mm-dd date, ignoring surrounding spaces. Return null if invalid."""
    return expr(parse_date_sql(column))


def parse_money(column: str) -> Column:
    """Parse a plain decimal, rounding half away from zero to cents. Return null on invalid input or overflow."""
    return expr(parse_money_sql(column))


def trim_spaces_sql(column: str) -> str:
    """Build SQL to trim spaces. ASCII text only needs a plain `trim`, which Spark runs several times faster."""
    return f"if({_is_ascii(column)}, trim({column}), btrim({column}, '{SPACES}'))"


def parse_date_sql(column: str) -> str:
    format_check = f"octet_length({column}) = 10 AND instr({column}, '-') = 5 AND locate('-', {column}, 6) = 8"
    return _strict_cast(
        column, _DATE_PATTERN, "date", is_plain=f"{format_check} AND {column} >= '1'"
    )


def parse_money_sql(column: str) -> str:
    format_check = f"{_is_ascii(column)} AND NOT contains(lower({column}), 'e')"
    return _strict_cast(
        column,
        _MONEY_PATTERN,
        PRICE_TYPE,
        is_plain=f"{format_check} AND {column} >= '0'",
    )


def _strict_cast(column: str, pattern: str, data_type: str, is_plain: str) -> str:
    """Build SQL that casts the text if it matches `pattern`, ignoring surrounding spaces.

    The regex costs several times as much as the cast, so nearly all values take a fast path that skips it: if
    the text satisfies `is_plain` and ends in a digit, the cast accepts nothing that the pattern would reject.
    """
    ends_in_digit = f"contains('0123456789', substring({column}, -1))"
    extract_sql = (
        rf"regexp_extract({column}, r'\A\p{{Zs}}*+({pattern})\p{{Zs}}*+\z', 1)"
    )
    return f"try_cast(if({is_plain} AND {ends_in_digit}, {column}, {extract_sql}) AS {data_type})"


def _is_ascii(column: str) -> str:
    return f"octet_length({column}) = length({column})"
