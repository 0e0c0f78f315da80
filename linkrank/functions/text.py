"""Column expressions for tokenising and strictly parsing edge and state text.

Everything here is a built-in Spark expression, so it runs inside whole-stage
code generation with no Python in the data path.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer token: optional minus sign, then digits only.
INT_TOKEN = r"^-?[0-9]+$"
# A whole decimal number: optional sign, digits, optional point and fraction,
# optional exponent.  NaN, Infinity, hex and commas never match.
DECIMAL_NUMBER = r"[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?"

_FIRST_TWO = r"^\s*(\S+)(\s+(\S+))?"


def matches_fully(text: Column, pattern: str) -> Column:
    """Whether all of the text matches, a final line end included."""
    return text.rlike(rf"\A(?:{pattern})\z")


def first_token(line: Column) -> Column:
    """First run of non-white-space characters, or '' for a blank line."""
    return F.regexp_extract(line, _FIRST_TWO, 1)


def second_token(line: Column) -> Column:
    """Second run of non-white-space characters, or '' when there is none."""
    return F.regexp_extract(line, _FIRST_TWO, 3)


def is_int_token(token: Column) -> Column:
    """True when the token has integer shape (it may still overflow 64 bits)."""
    return token.rlike(INT_TOKEN)


def strict_bigint(token: Column) -> Column:
    """The token as BIGINT when it is an optional minus sign and digits that fit
    in 64 bits (leading zeros allowed); null otherwise."""
    return F.when(token.rlike(INT_TOKEN), token.try_cast("bigint"))


def strict_double(token: Column) -> Column:
    """The token as a finite DOUBLE when it is a decimal or E-notation number;
    null for anything else, including NaN, Infinity and values that overflow."""
    value = token.try_cast("double")
    finite = ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))
    return F.when(matches_fully(token, DECIMAL_NUMBER) & finite, value)


def trim_space(c: Column) -> Column:
    """Remove surrounding white space of any kind (Spark's trim only removes spaces)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def ascii_lower(c: Column) -> Column:
    """Lower-case the ASCII letters only, leaving every other character alone."""
    return F.translate(c, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
