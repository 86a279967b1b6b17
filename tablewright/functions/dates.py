"""Parse manually entered dates and compute ages, independently of the time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.strings import strip

# Supported date formats: 03-NOV-18 06.45.00.000000000 PM, and ISO with optional time.
SHEET_TIMESTAMP_PATTERN = r"(?i)\A[0-9]{2}-[a-z]{3}-[0-9]{2} (0[1-9]|1[0-2])(\.[0-5][0-9]){2}\.[0-9]{9} [ap]m\z"
SHEET_TIMESTAMP_FORMAT = "dd-MMM-yy hh.mm.ss.SSSSSSSSS a"
ISO_TIMESTAMP_PATTERN = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}( ([01][0-9]|2[0-3])(:[0-5][0-9]){2})?\z"
)

# Two-digit years 00-68 map to 20xx, and 69-99 to 19xx.
TWO_DIGIT_YEAR_CUTOFF = 2068
DAYS_PER_YEAR = 365.25
SECONDS_PER_DAY = 86_400

AGE_METHODS = ("days", "completed", "calendar")


def parse_date_text(text: Column) -> Column:
    """Parse a date string as `timestamp_ntz`, returning null for malformed or invalid dates."""
    trimmed = strip(text)
    # Parse as UTC, because only the time-zone-aware parser tolerates invalid dates.
    utc_ts = F.try_to_timestamp(
        F.concat(trimmed, F.lit("Z")), F.lit(SHEET_TIMESTAMP_FORMAT + "X")
    )
    sheet_ts = F.timestamp_add(
        "MICROSECOND", F.unix_micros(utc_ts), F.expr("TIMESTAMP_NTZ '1970'")
    )
    year_offset = F.when(
        F.substring(trimmed, 8, 2) > str(TWO_DIGIT_YEAR_CUTOFF % 100), -100
    ).otherwise(0)
    return F.when(
        trimmed.rlike(ISO_TIMESTAMP_PATTERN), trimmed.try_cast("timestamp_ntz")
    ).when(
        trimmed.rlike(SHEET_TIMESTAMP_PATTERN),
        F.timestamp_add("YEAR", year_offset, sheet_ts),
    )


def age_years(birth_date: Column, as_of: Column, method: str = "days") -> Column:
    """Compute the age in years at `as_of`; negative if `birth_date` is later.

    'days' divides the elapsed days, rounded down, by 365.25; 'completed' counts whole years,
    truncated toward zero; 'calendar' subtracts the calendar years.
    """
    start = birth_date.cast("timestamp_ntz")
    end = as_of.cast("timestamp_ntz")
    if method == "days":
        seconds = (end - start).cast("decimal(18,6)")
        return F.floor(seconds / SECONDS_PER_DAY).cast("double") / DAYS_PER_YEAR
    if method == "completed":
        years = F.year(end) - F.year(start)
        month_day_sign = F.signum(_month_day_key(end) - _month_day_key(start))
        is_year_incomplete = F.signum(years) * month_day_sign < 0
        return years - F.when(is_year_incomplete, F.signum(years)).otherwise(0.0)
    if method == "calendar":
        return (F.year(end) - F.year(start)).cast("double")
    raise ValueError(f"Unknown age method {method!r}; choose from {AGE_METHODS}")


def _month_day_key(timestamp: Column) -> Column:
    """Encode month and day as an MMDD integer, which unlike day of year is stable in leap years."""
    return F.month(timestamp) * 100 + F.dayofmonth(timestamp)
