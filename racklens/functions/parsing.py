"""Parse IDs, prices, timestamps and sizes from string columns.

Invalid input yields null instead of an error. Every value is validated against a regex before it is
cast, because Spark's casts also accept strings such as `NaN`, `12d` or a date without a time.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    left,
    length,
    lit,
    octet_length,
    regexp_substr,
    right,
    substring,
    translate,
    when,
)

from racklens.functions.text import replace_text, trim_whitespace

NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
ID_PATTERN = r"[0-9]{1,18}"
TIMESTAMP = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"

# Patterns for the price, model height and model size on a product page.
PAGE_PRICE_PATTERN = r"[0-9]+\.?[0-9]+"
MODEL_HEIGHT_PATTERN = r"[0-9]{3}(?=cm)"
MODEL_SIZE_PATTERN = r"[0-9]+/[0-9]+"

# An article code is a style code followed by a colour code of this many digits.
COLOR_DIGITS = 3

_WHITESPACE_PATTERN = r"\p{IsWhite_Space}"


def _cast_if_full_match(text: Column, pattern: str, data_type: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text.try_cast(data_type))


def _extract_first_match(text: Column, pattern: str) -> Column:
    return regexp_substr(text, lit(pattern))


def parse_id(text: Column) -> Column:
    """Parse a string of 1 to 18 digits as a bigint."""
    return _cast_if_full_match(text, ID_PATTERN, "bigint")


def is_padded_id(text: Column) -> Column:
    """Check whether a string is 1 to 18 digits with optional surrounding whitespace."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}*{ID_PATTERN}{_WHITESPACE_PATTERN}*\z")


def parse_padded_id(text: Column) -> Column:
    """Parse a string validated by `is_padded_id`. The cast already trims ASCII whitespace."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, text).otherwise(trim_whitespace(text)).try_cast("bigint")


def parse_number(text: Column) -> Column:
    """Parse a string of digits with an optional fractional part as a double."""
    return _cast_if_full_match(text, NUMBER_PATTERN, "double")


def first_number(text: Column) -> Column:
    """Extract the first number in a string."""
    return _extract_first_match(text, NUMBER_PATTERN).cast("double")


def extract_first_integer(text: Column) -> Column:
    """Extract the first sequence of digits in a string, e.g. 97 from `97.5%`."""
    return _extract_first_match(text, "[0-9]+").cast("double")


def parse_timestamp(text: Column) -> Column:
    """Parse a valid timestamp that exactly matches `TIMESTAMP_FORMAT` as `timestamp_ntz`."""
    return _cast_if_full_match(text, TIMESTAMP, "timestamp_ntz")


def format_timestamp(timestamp: Column) -> Column:
    """Format a local timestamp as `TIMESTAMP_FORMAT`.

    `date_format` would convert through the session time zone and shift timestamps in its DST gap.
    """
    return substring(timestamp.cast("string"), 1, len(TIMESTAMP_FORMAT))


def extract_price_token(text: Column) -> Column:
    """Extract the price from a page's price block as a string.

    Requires at least two digits and does not handle thousands separators: `$1,249.00` -> `249.00`.
    """
    return _extract_first_match(text, PAGE_PRICE_PATTERN)


def parse_price(text: Column) -> Column:
    """Parse a detail row's price, ignoring surrounding dollar signs and whitespace."""
    stripped = trim_whitespace(replace_text(text, "$", " "))
    return coalesce(parse_number(text), parse_number(stripped))


def parse_listing_price(text: Column) -> Column:
    """Parse the price on a listing tile, such as `$ 1,249.00`."""
    return parse_number(translate(text, "$, ", ""))


def parse_leading_price(text: Column) -> Column:
    """Parse the first amount in free-form price text: a range's lower bound or the current price."""
    return first_number(replace_text(text, ",", ""))


def size_number(size_text: Column) -> Column:
    """Extract the model's height in centimetres as a string."""
    return _extract_first_match(size_text, MODEL_HEIGHT_PATTERN)


def size_model(size_text: Column) -> Column:
    """Extract the size the model wears, such as `31/32`."""
    return _extract_first_match(size_text, MODEL_SIZE_PATTERN)


def style_code(code: Column) -> Column:
    """Strip the colour suffix from an article code. Return an empty string if nothing remains."""
    return left(code, length(code) - COLOR_DIGITS)


def color_code(code: Column) -> Column:
    """Return the colour suffix of an article code."""
    return right(code, lit(COLOR_DIGITS))


def style_number(code: Column) -> Column:
    """Parse the style prefix of an all-digit article code as a bigint."""
    return when(parse_id(code).isNotNull(), parse_id(style_code(code)))
