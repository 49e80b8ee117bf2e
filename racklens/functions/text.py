"""Normalisation of names, colours and fits."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    transform,
    trim,
)

# All characters with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def replace_text(text: Column, old: str, new: str) -> Column:
    """Replace every occurrence of a literal substring, from left to right."""
    return replace(text, lit(old), lit(new))


def trim_whitespace(text: Column) -> Column:
    """Trim whitespace, including the tabs, newlines and non-breaking spaces Spark's `trim` keeps."""
    return btrim(text, lit(WHITESPACE))


def collapse_whitespace(text: Column) -> Column:
    """Trim a string and collapse consecutive whitespace into a single space."""
    return trim(regexp_replace(text, f"[{WHITESPACE}]+", " "))


def normalize_name(name: Column) -> Column:
    """Convert a name to snake case: `' Narrow__Cuffed Shorts '` -> `'narrow_cuffed_shorts'`."""
    return replace_text(trim_whitespace(lower(replace_text(name, "__", " "))), " ", "_")


def normalize_fit(fit: Column) -> Column:
    """Convert a fit to snake case without trimming: `'Slim Fit'` -> `'slim_fit'`."""
    return lower(replace_text(fit, " ", "_"))


def normalize_color(color: Column) -> Column:
    """`'Deep ink/Worn'` becomes `'deep_ink_worn'`. Nothing is trimmed."""
    return lower(replace_text(replace_text(color, "/", "_"), " ", "_"))


def text_lines(text: Column) -> Column:
    """Split a string into non-empty lines. Whitespace-only lines are kept."""
    return array_remove(split(text, "\n"), "")


def word_set(text: Column) -> Column:
    """Return the distinct alphanumeric tokens in a string, lowercased and sorted."""
    words = regexp_extract_all(text, lit(r"[\p{L}\p{Nd}]+"), 0)
    return sort_array(array_distinct(transform(words, lower)))
