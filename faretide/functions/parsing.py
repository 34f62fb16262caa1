"""Parse numbers and timestamps from raw string columns.

Each parser requires a full match and returns null otherwise. Malformed values are not repaired, and
results do not depend on `spark.sql.ansi.enabled`. The regexes are needed because Spark's casts are more
lenient than the validation rules: they trim whitespace and accept signs, exponents and partial dates.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, nullif, when

from faretide.schemas import AMOUNT, COUNT, TIMESTAMP_NTZ

# Accepted formats. `\z` is used because `$` would also match before a trailing line break.
DIGITS_PATTERN = r"\A[0-9]+\z"
PLAIN_DECIMAL_PATTERN = r"\A[0-9]++(?:\.[0-9]++)?\z"
INTEGER_LITERAL_PATTERN = r"\A *[+-]?[0-9]+ *\z"
NUMBER_LITERAL_PATTERN = (
    r"\A *[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *\z"
)
TIMESTAMP_PATTERN = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def is_missing(text: Column) -> Column:
    """Return whether `text` is null or empty. Whitespace does not count as missing."""
    return text.isNull() | (text == "")


def plain_decimal(text: Column) -> Column:
    """Parse ASCII digits with an optional fraction, rounded to six decimal places. Values >= 10^12 become null."""
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast(AMOUNT))


def positive_decimal(text: Column) -> Column:
    """Parse with `plain_decimal`, returning null for zero."""
    return nullif(plain_decimal(text), lit(0))


def plain_double(text: Column) -> Column:
    """Parse an unsigned decimal string of any magnitude and precision as a double."""
    return when(text.rlike(PLAIN_DECIMAL_PATTERN), text.try_cast("double"))


def plain_count(text: Column) -> Column:
    """Parse ASCII digits as a 32-bit integer, returning null on overflow."""
    return when(text.rlike(DIGITS_PATTERN), text.try_cast(COUNT))


def integer_literal(text: Column) -> Column:
    """Parse a 32-bit integer, allowing a sign and surrounding spaces."""
    return when(text.rlike(INTEGER_LITERAL_PATTERN), text.try_cast(COUNT))


def number_literal(text: Column) -> Column:
    """Parse a number to six decimal places, allowing a sign, decimal point, exponent and surrounding spaces."""
    # The decimal cast expands exponents digit by digit, so skip it for tiny values like `1e-999999999`.
    underflows = (text.contains("e") | text.contains("E")) & (
        F.abs(text.try_cast("double")) < 1e-7
    )
    value = when(underflows, lit(0).cast(AMOUNT)).otherwise(text.try_cast(AMOUNT))
    return when(text.rlike(NUMBER_LITERAL_PATTERN), value)


def wall_clock(text: Column) -> Column:
    """Parse a strict `yyyy-MM-dd HH:mm:ss` string as `TIMESTAMP_NTZ`. Invalid values, including year 0, become null."""
    return when(
        text.rlike(TIMESTAMP_PATTERN) & ~text.startswith("0000"),
        text.try_cast(TIMESTAMP_NTZ),
    )
