"""Native column expressions for operators that run no Python on the executors."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    floor,
    get,
    left,
    length,
    lit,
    log2,
    nvl,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
)


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once no matter how often it is referenced."""
    return transform(array(value), func)[0]


def prefix_sums(numbers: Column) -> Column:
    """Return the inclusive prefix sums of a non-empty array.

    Appending to an array copies it, so this uses a stride-doubling scan instead: O(n log n).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.pow(2, step).cast("int")
        return transform(acc, lambda x, i: x + nvl(get(acc, i - stride), lit(0)))

    def scan(values: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(values)))), values, scan_step)

    return let(numbers, scan)


def find_regex_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of a pattern, or an empty array for null text.

    Each match has its `value`, its `start` and exclusive `end` as 0-based code point offsets, and
    up to `context_chars` characters `before` and `after` it, truncated at the adjacent matches.
    """

    def locate_matches(values: Column) -> Column:
        def build_matches(gaps: Column) -> Column:
            def build_match(end: Column, i: Column) -> Column:
                return struct(
                    (end - length(values[i])).alias("start"),
                    end.alias("end"),
                    values[i].alias("value"),
                    right(gaps[i], lit(context_chars)).alias("before"),
                    left(gaps[i + 1], lit(context_chars)).alias("after"),
                )

            offset_deltas = transform(
                values, lambda value, i: length(gaps[i]) + length(value)
            )
            return transform(prefix_sums(offset_deltas), build_match)

        return when(
            size(values) > 0, let(split(text, pattern), build_matches)
        ).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)
