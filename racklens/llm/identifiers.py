"""PII patterns: four identifier formats with validators, plus a pattern for unverified candidates.

The patterns use possessive quantifiers to avoid backtracking and start only where a match is
possible, so they run in linear time and constant stack space on text of any length.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    forall,
    length,
    lit,
    regexp_replace,
    sequence,
    split,
    substr,
    when,
)

from racklens.llm.columns import let


@dataclass(frozen=True)
class IdentifierFormat:
    """A regex `pattern`, a validator for its matches, and a substring `mark` in every match."""

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    mark: str = ""


def _extract_digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]+", "")


def _is_card_number(value: Column) -> Column:
    def passes_luhn(digits: Column) -> Column:
        def add_digit(acc: Column, position: Column) -> Column:
            digit = F.ascii(substr(digits, -position, lit(1))) - ord("0")
            doubled = when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
            return acc + when(position % 2 == 0, doubled).otherwise(digit)

        checksum = aggregate(sequence(lit(1), length(digits)), lit(0), add_digit)
        return length(digits).between(12, 19) & (checksum % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_ip(value: Column) -> Column:
    def is_valid_octet(octet: Column) -> Column:
        return coalesce(octet.try_cast("int") <= 255, lit(False))

    return forall(split(value, r"\."), is_valid_octet)


IDENTIFIER_FORMATS = (
    IdentifierFormat(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda value: lit(True),
        mark="@",
    ),
    IdentifierFormat("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip),
    IdentifierFormat("card", r"[0-9](?:[ -]?[0-9])++", _is_card_number),
    IdentifierFormat(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: length(_extract_digits(value)).between(9, 15),
        mark="+",
    ),
)

# Candidate identifiers: obfuscated emails with "at" and "dot" spelled out, IPv6 or MAC addresses,
# groups of digits, and any token containing a digit or an at sign.
_SPELLED_DOT = r"(?: dot | ?[\[(]dot[\])] ?)"
_CANDIDATE_ALTERNATIVES = (
    rf"[\w.+-]++(?: ?[\[(]at[\])] ?[\w-]++(?:(?:\.|{_SPELLED_DOT})[\w-]++)++"
    rf"| at [\w-]++(?:{_SPELLED_DOT}[\w-]++)++)",
    r"\p{XDigit}{1,4}+(?::{1,2}\p{XDigit}{1,4}+){2,7}+(?!\w)",
    r"[+(]{0,2}\d(?:(?:[ ./-]|\) ?| ?\()?\d)++(?![\w@]|[./-][A-Za-z])",
    r"(?=[A-Za-z._%+/-]*+[\d@])@?\w++(?:[.%+@/-]\w++)*+",
)
CANDIDATE_PATTERN = rf"(?<![\w.%+@/-])(?:{'|'.join(_CANDIDATE_ALTERNATIVES)})"
CANDIDATE_LENGTHS = (6, 254)

# Candidates that are not PII: dates, times, year ranges and decimal amounts.
_DATE_PATTERN = r"(?:19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](?:19|20)?\d\d"
NON_PII_PATTERN = rf"^(?:(?:{_DATE_PATTERN})(?: \d\d?)?|\d\d?:\d\d:\d\d|[12]\d{{3}}-[12]\d{{3}}|\d+\.\d\d?)$"
