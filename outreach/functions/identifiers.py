"""Normalize numeric member ids, which each source formats differently.

A string's *clean id* is its decimal value without fractional part, plus sign or leading zeros:
' 00123', '123.9' and '1.23e2' all normalize to '123'. Non-numeric strings and values that overflow
64 bits normalize to null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = r"\p{IsWhite_Space}*+"
_CLEAN_ID_PATTERN = r"\A[1-9][0-9]{0,17}+\z"
_SHORT_INTEGER_PATTERN = r"\A *+[0-9]{1,18}+ *+\z"
_INTEGER_PATTERN = rf"\A{_PADDING}[+-]?[0-9]++{_PADDING}\z"
_DECIMAL_PATTERN = (
    rf"\A{_PADDING}[+-]?([0-9]++\.?+[0-9]*+|\.[0-9]++)([eE][+-]?[0-9]++)?{_PADDING}\z"
)
_FIRST_20_DIGITS_PATTERN = r"\A(?<before>[^1-9eE]*+(?:[0-9]\.?+){19})[0-9]"


def strip_white_space(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, including tabs and non-breaking spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_commas(text: Column | str) -> Column:
    """Remove commas (thousands separators)."""
    return F.replace(text, F.lit(","))


def concat_id_parts(parts: Column | str) -> Column:
    """Concatenate an array of id parts into one id, skipping nulls."""
    return F.array_join(parts, "")


def id_number(text: Column) -> Column:
    """Parse the clean id as a bigint, which is cheaper to shuffle than a string."""
    return F.when(text.rlike(_SHORT_INTEGER_PATTERN), text.cast("bigint")).when(
        text.rlike(_DECIMAL_PATTERN), _parse_integer_part(text)
    )


def clean_id(text: Column) -> Column:
    """Return the clean id as a string, or null if the input is invalid."""
    return F.when(text.rlike(_CLEAN_ID_PATTERN), text).otherwise(
        id_number(text).cast("string")
    )


def strict_id(text: Column) -> Column:
    """Like `clean_id`, but return null if the input has a decimal point or an exponent."""
    return F.when(text.rlike(_INTEGER_PATTERN), clean_id(text))


def with_clean_id(
    frame: DataFrame, text: Column | str, keep_unusable: bool = False
) -> DataFrame:
    """Set `member_id` to the clean id of `text`, dropping invalid rows unless `keep_unusable`."""
    cleaned_df = _with_member_id(frame, clean_id, text)
    return cleaned_df if keep_unusable else cleaned_df.filter("member_id IS NOT NULL")


def with_numeric_id(frame: DataFrame, text: Column | str) -> DataFrame:
    """Like `with_clean_id`, but `member_id` is a bigint. Convert it back with `with_id_text`."""
    return _with_member_id(frame, id_number, text).filter("member_id IS NOT NULL")


def with_id_text(frame: DataFrame) -> DataFrame:
    """Cast a numeric `member_id` to its clean id string."""
    return frame.withColumn("member_id", F.col("member_id").cast("string"))


def _with_member_id(
    frame: DataFrame, parse_id: Callable[[Column], Column], text: Column | str
) -> DataFrame:
    parsed_id = parse_id(F.col(text) if isinstance(text, str) else text)
    # The single-element explode stops Catalyst from inlining the parse expression in every filter.
    return frame.withColumn("member_id", F.explode(F.array(parsed_id)))


def _parse_integer_part(text: Column) -> Column:
    """Parse the exact integer part of a decimal string of any length; null on 64-bit overflow.

    Casting to decimal rounds, so a long run of nines could carry into the integer part. An id has
    at most 19 digits, so zeroing the 20th significant digit stops the carry without changing the id.
    The cast to double is only used to detect exponents that are out of range for a decimal.
    """
    trimmed = strip_white_space(text)
    magnitude = F.abs(trimmed.cast("double"))
    decimal = F.regexp_replace(trimmed, _FIRST_20_DIGITS_PATTERN, "${before}0").cast(
        "decimal(38, 19)"
    )
    return F.when(magnitude < 0.5, 0).when(magnitude < 1e19, decimal.try_cast("bigint"))
