"""Parse material shares from composition lines such as `Cotton 97%, Elastane 3%`."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    transform,
    when,
    zeroifnull,
)

from racklens.functions.parsing import extract_first_integer, first_number
from racklens.functions.text import replace_text, trim_whitespace
from racklens.schemas import MATERIALS

# Garment layers whose "<layer>: " labels are stripped from a composition line, in this order.
LAYERS = ("Pocket lining", "Shell", "Lining")
OUTER_LAYER = "Shell"

# Composition lines that still contain one of these markers are excluded from the catalog.
LAYER_MARKERS = ("Pocket lining:", "Lining:", "Shell:", "Pocket:")

# Absolute tolerance when checking that the four shares of a complete blend sum to 1.
SHARE_TOLERANCE = 0.001


def strip_layer_labels(composition: Column) -> Column:
    """Remove the `LAYERS` labels from a composition line."""
    return reduce(
        lambda text, layer: replace_text(text, f"{layer}: ", ""), LAYERS, composition
    )


def layer_label(composition: Column) -> Column:
    """Return the layer whose label prefixes a composition line, or null if there is none."""
    return coalesce(
        *(when(composition.startswith(f"{layer}: "), layer) for layer in LAYERS)
    )


def has_layer_marker(composition: Column) -> Column:
    """Check whether a line contains any of `LAYER_MARKERS`. Return false for null input."""
    has_marker = reduce(or_, map(composition.contains, LAYER_MARKERS))
    return composition.isNotNull() & has_marker


def composition_tokens(composition: Column) -> Column:
    """Split a line on commas. Each token is normally one material and its percentage."""
    return split(composition, ",")


def material_name(token: Column) -> Column:
    """Extract the lowercase material name from a token."""
    return lower(trim_whitespace(regexp_replace(token, "[0-9.%]", "")))


def shares_by_position(composition: Column) -> dict[str, Column]:
    """Parse the four shares with the catalog's original positional rules, truncated to whole percent.

    The first token is treated as cotton and the third as elastane, regardless of their names. Only
    the second is matched by name; if it is elastane, it takes precedence over the third.
    """
    first, second, third = (
        get(composition_tokens(composition), index) for index in range(3)
    )
    tokens = {
        "cotton": first,
        "polyester": when(second.contains("Polyester"), second),
        "elastane": when(second.contains("Elastane"), second).otherwise(third),
        "elasterell": when(second.contains("Elasterell"), second),
    }
    return {
        name: zeroifnull(extract_first_integer(token)) / 100
        for name, token in tokens.items()
    }


def shares_by_name(composition: Column) -> dict[str, Column]:
    """Parse the four shares by summing the tokens that name each material, ignoring case."""
    tokens = composition_tokens(lower(composition))

    def compute_share(material: str) -> Column:
        matching_tokens = F.filter(tokens, lambda token: token.contains(material))
        percentages = array_compact(transform(matching_tokens, first_number))
        return zeroifnull(aggregate(percentages, lit(0.0), add)) / 100

    return {material: compute_share(material) for material in MATERIALS}


def is_complete_blend() -> Column:
    """Check whether the four share columns of a catalog row sum to 1."""
    return F.abs(reduce(add, map(col, MATERIALS)) - 1) <= SHARE_TOLERANCE
