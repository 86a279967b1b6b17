"""String expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters with Unicode's White_Space property, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def strip_to_null(text: Column) -> Column:
    """Trim whitespace, returning null if the result is empty."""
    return F.nullif(strip(text), F.lit(""))


def contains_text(text: Column, substring: str, ignore_case: bool = True) -> Column:
    """Check whether `text` contains the literal `substring`; null text returns false."""
    if ignore_case:
        escaped = "".join(char if char.isalnum() else "\\" + char for char in substring)
        is_match = text.rlike("(?iu)" + escaped)
    else:
        is_match = text.contains(substring)
    return text.isNotNull() & is_match


def full_name(first: Column, last: Column, skip_null: bool = True) -> Column:
    """Concatenate two names with a space. Nulls are skipped if `skip_null`, otherwise propagated."""
    return (
        F.concat_ws(" ", first, last)
        if skip_null
        else F.concat(first, F.lit(" "), last)
    )


def truncate_text(text: Column, width: int) -> Column:
    """Truncate text to `width` characters for display, appending '...' if it reaches that length."""
    truncated = F.concat(F.substring(text, 1, width), F.lit("..."))
    return F.when(F.length(text) >= width, truncated).otherwise(text)
