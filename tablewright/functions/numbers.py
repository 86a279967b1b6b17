"""Numeric expressions for strict parsing, missing values, indicators and binning."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.functions.strings import WHITE_SPACE, strip

DECIMAL_NUMBER_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
PADDED_NUMBER_PATTERN = (
    rf"\A[{WHITE_SPACE}]*({DECIMAL_NUMBER_PATTERN})[{WHITE_SPACE}]*\z"
)
# Fast path: common formats that can be cast directly, without further validation.
PLAIN_NUMBER_PATTERN = r"\A-?[0-9]{1,18}(?:\.[0-9]*)?\z"
PLAIN_INTEGER_PATTERN = r"\A-?[0-9]{1,9}(?:\.0*)?\z"
INT_MIN, INT_MAX = -(2**31), 2**31 - 1

# Compare scores at this many decimal places, so that summation order cannot break a tie.
TIE_DECIMALS = 9


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null, so that missing values have a single representation."""
    return F.nanvl(value, F.lit(None))


def measure_sql(name: str) -> str:
    """Return SQL that casts a numeric column to double and replaces NaN with null."""
    return f"nanvl(CAST({quoted(name)} AS DOUBLE), NULL)"


def as_nullable_double(name: str) -> Column:
    """Cast a numeric column to double and replace NaN with null."""
    return F.expr(measure_sql(name))


def indicator(condition: Column) -> Column:
    """Return 1 where the condition is true, and 0 where it is false or null."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def round_for_ranking(score: Column | str) -> Column:
    """Round a score to the precision used to detect ties."""
    return F.round(score, TIE_DECIMALS)


def parse_decimal(text: Column, decimal_comma: bool = False) -> Column:
    """Parse a decimal string as a finite double, returning null if invalid.

    Unlike a cast, this rejects 'NaN', 'Infinity', '12f' and hexadecimal notation.
    """
    normalised = F.replace(text, F.lit(","), F.lit(".")) if decimal_comma else text
    value = F.nullif(
        F.regexp_extract(normalised, PADDED_NUMBER_PATTERN, 1), F.lit("")
    ).cast("double")
    fast_path = F.when(
        normalised.rlike(PLAIN_NUMBER_PATTERN), normalised.cast("double")
    )
    return fast_path.when(F.abs(value) <= sys.float_info.max, value)


def parse_integer(text: Column) -> Column:
    """Parse a 32-bit integer without rounding, returning null if invalid. '80.0' parses as 80."""
    value = strip(text).try_cast("double")
    # Casting to double can lose a tiny fractional part, so check the string's significant digits.
    num_digits = F.length(
        F.btrim(F.regexp_replace(text, r"[eE].*|[^0-9]", ""), F.lit("0"))
    )
    is_exact = (num_digits == 0) | ((num_digits <= len(str(INT_MAX))) & (value != 0))
    is_valid_int = value.between(INT_MIN, INT_MAX) & (value == F.rint(value)) & is_exact
    fast_path = F.when(
        text.rlike(PLAIN_INTEGER_PATTERN), F.substring_index(text, ".", 1).cast("int")
    )
    return fast_path.when(
        text.rlike(PADDED_NUMBER_PATTERN), F.when(is_valid_int, value.try_cast("int"))
    )


def bin_index(value: Column, low: Column, high: Column, num_bins: Column) -> Column:
    """Return the zero-based index of a value's equal-width bin. The last bin includes `high`.

    All values fall in bin 0 when `low` equals `high`.
    """
    raw_index = F.floor(F.try_divide(num_bins * (value - low), high - low))
    return F.least(F.coalesce(raw_index, F.lit(0)), num_bins - 1).cast("int")
