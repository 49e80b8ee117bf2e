"""Shop site profiles: URL patterns, HTML selectors and description labels."""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from pathlib import Path

from pyspark.sql import Column
from pyspark.sql.functions import concat, get, lit, regexp_extract_all

from racklens.functions.markup import ITEM_TEXT, Selector

_PRODUCT_LIST = Selector(
    "ul", "products-listing small", {"classes": "class"}, first=True
)
_TILE_FIELDS = {"product_id": "data-articlecode", "product_category": "data-category"}
_SWATCH_FIELDS = {"product_id": "data-articlecode", "color_name": "data-color"}

# Selectors for the shop's listing and product pages. Each becomes a column of a parsed page.
ELEMENTS = {
    "item_count": Selector(
        "h2", "load-more-heading", {"total": "data-total"}, first=True
    ),
    "product_list": _PRODUCT_LIST,
    "tiles": Selector("article", "hm-product-item", _TILE_FIELDS, inside=_PRODUCT_LIST),
    "tile_names": Selector("a", "link", inside=_PRODUCT_LIST),
    "tile_prices": Selector("span", "price regular", inside=_PRODUCT_LIST),
    "image_links": Selector(
        "a",
        fields={"href": "href"},
        first=True,
        inside=Selector("div", "image-container"),
    ),
    "active_swatches": Selector("a", "filter-option miniature active", _SWATCH_FIELDS),
    "other_swatches": Selector("a", "filter-option miniature", _SWATCH_FIELDS),
    "headline": Selector("h1", "primary product-item-headline", first=True),
    "price_block": Selector("div", "primary-row product-item-price", first=True),
    "blocks": Selector("div", "pdp-description-list-item"),
    "links": Selector("a", "link", inside=Selector("nav", first=True)),
}

# The second competitor's composition lines. Lists after the first describe other products.
RIVAL_ELEMENTS = {
    "fabric_lines": Selector(
        "li",
        "fabric",
        {"text": ITEM_TEXT, "layer": "data-layer"},
        inside=Selector("ul", "details", first=True),
    ),
}

# Maps each description label used by the catalog to its detail column.
LABELS = {
    "Art. No.": "product_id",
    "Composition": "composition",
    "Fit": "fit",
    "Product safety": "product_safety",
    "Size": "size",
    "More sustainable materials": "sustainable",
}


@dataclass(frozen=True, eq=False)
class Shop:
    """A site profile. Supporting another site with the same page structure only takes a new one."""

    site: str = "https://shop.example.com/en_us"
    product_path: str = "/productpage."
    product_suffix: str = ".html"
    page_size_query: str = "?page-size="
    elements: Mapping[str, Selector] = field(default_factory=ELEMENTS.copy)
    labels: Mapping[str, str] = field(default_factory=LABELS.copy)

    @classmethod
    def from_file(cls, path: str, base: "Shop | None" = None) -> "Shop":
        """Load a profile from a JSON file of field and element overrides applied to `base`."""

        def build_selector(inside: dict | None = None, **kwargs) -> Selector:
            return Selector(**kwargs, inside=inside and build_selector(**inside))

        profile = json.loads(Path(path).read_text(encoding="utf-8"))
        elements = {
            name: build_selector(**spec)
            for name, spec in profile.pop("elements", {}).items()
        }
        base = base or cls()
        return replace(base, **profile, elements={**base.elements, **elements})

    def selectors(self, *names: str) -> dict[str, Selector]:
        """Return the named selectors, so that a job parses only the elements it needs."""
        return {name: self.elements[name] for name in names}

    def listing_url(self, start_url: Column, total: Column) -> Column:
        """Build the listing URL that shows all `total` items on one page."""
        return concat(start_url, lit(self.page_size_query), total)

    def product_url_tail(self, code: Column) -> Column:
        """Build the trailing path of a product URL, which is the same on every regional site."""
        return concat(lit(self.product_path), code, lit(self.product_suffix))

    def product_url(self, code: Column) -> Column:
        """Return the product page URL for an article code, or null if the code is null."""
        return concat(lit(self.site), self.product_url_tail(code))

    def product_code(self, url: Column) -> Column:
        """Extract the article code from a URL in `product_url` format; return null otherwise."""
        prefix = re.escape(self.site + self.product_path)
        suffix = re.escape(self.product_suffix)
        pattern = rf"(?s)\A{prefix}(.*){suffix}\z"
        return get(regexp_extract_all(url, lit(pattern), 1), 0)


DEFAULT_SHOP = Shop()
RIVAL_SHOP = Shop(
    "https://rival.example.org", "/item/", product_suffix="", elements=RIVAL_ELEMENTS
)
