"""Per-task memory usage when parsing a large batch. The pages are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from racklens.crawl import listing, products
from racklens.crawl.pages import parse_pages
from racklens.functions.markup import Selector, find_elements
from racklens.schemas import CRAWL_PAGES
from racklens.shop import DEFAULT_SHOP
from tests.support.builders import (
    make_arrow_table,
    make_df,
    listing_page,
    swatch,
    tile,
    week,
)

ELEMENT_SETS = {
    "catalog": (*listing.LISTING_ELEMENTS, *products.PRODUCT_ELEMENTS),
    "links": listing.LINK_ELEMENTS,
    "swatches": (*listing.LISTING_ELEMENTS, *products.SWATCH_ELEMENTS),
    "tiles": listing.TILE_ELEMENTS,
}


def test_peak_memory_does_not_scale_with_number_of_distinct_long_pages():
    def measure_peak_memory(n_pages: int) -> int:
        pages = ("<li>x</li>" * (1000 + n) for n in range(n_pages))
        tracemalloc.start()
        try:
            matches = list(find_elements(pages, [Selector("li", first=True)]))
            assert matches == n_pages * [([("x",)],)]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(120) < 1.5 * measure_peak_memory(40)


def test_long_page_is_released_before_next_page_is_tokenized():
    html = '<li class="tile">Shirts &amp; jeans</li>' * 10_000

    def measure_peak_memory(n_pages: int) -> int:
        tracemalloc.start()
        try:
            matches = list(
                find_elements(n_pages * [html], [Selector("li", first=True)])
            )
            assert matches == n_pages * [([("Shirts & jeans",)],)]
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(3) < 1.35 * measure_peak_memory(1)


@pytest.mark.parametrize("elements", ELEMENT_SETS.values(), ids=ELEMENT_SETS)
def test_large_batch_is_parsed_in_chunks_without_copying(spark, monkeypatch, elements):
    fetches = make_df(spark, CRAWL_PAGES, [])
    selectors = DEFAULT_SHOP.selectors(*elements)
    calls = []
    map_in_arrow = type(fetches).mapInArrow

    def spy_map_in_arrow(df, func, schema):
        calls.append((df.columns, func))
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(type(fetches), "mapInArrow", spy_map_in_arrow)
    parse_pages(fetches, selectors)
    ((columns, parse),) = calls

    bodies = [
        listing_page(tile(str(n))) + swatch(str(n)) + 20_000 * " " for n in range(500)
    ]
    rows = [(n, 1, str(n % 400), week(0), 200, html) for n, html in enumerate(bodies)]
    table = make_arrow_table(
        CRAWL_PAGES, [dict(zip(CRAWL_PAGES.names, fetch)) for fetch in rows]
    )
    baseline_bytes = pa.total_allocated_bytes()
    actual = {}
    for chunk in parse(iter(table.select(columns).to_batches())):
        assert (
            len(chunk) <= 100
            and pa.total_allocated_bytes() - baseline_bytes < table.nbytes / 10
        )
        for page in chunk.to_pylist():
            matches = (
                [tuple(match.values()) for match in page[name]] for name in selectors
            )
            actual[page["fetch_id"]] = tuple(matches)
    assert actual == dict(
        enumerate(find_elements(bodies[100:], list(selectors.values())), 100)
    )
