"""Pure-Python reference for the page and crawl jobs. Shares no code with the Spark jobs."""

import re
import statistics
from collections import Counter, defaultdict
from datetime import datetime
from itertools import zip_longest

import pyarrow.parquet as pq

from tests.support import html_tree

PREFIX = "https://shop.example.com/en_us/productpage."
SUFFIX = ".html"
KNOWN_ATTRIBUTES = [
    "Art. No.",
    "Composition",
    "Fit",
    "Product safety",
    "Size",
    "More sustainable materials",
]
EMPTY_PAGE = html_tree.Element("")


def build_product_url(code):
    return None if code is None else PREFIX + code + SUFFIX


def extract_match(pattern, text):
    match = re.search(pattern, text or "", re.ASCII)
    return match and match[match.re.groups]


def parse_total(page):
    heading = page.first("h2", "load-more-heading")
    return heading and heading.attributes.get("data-total")


def parse_listing(page):
    """Return lists of codes, categories, names and prices, or None if there is no product list."""
    grid = page.first("ul", "products-listing small")
    if grid is None:
        return None
    tiles = [tile.attributes for tile in grid.all("article", "hm-product-item")]
    return (
        [tile.get("data-articlecode") for tile in tiles],
        [tile.get("data-category") for tile in tiles],
        [link.text for link in grid.all("a", "link")],
        [price.text for price in grid.all("span", "price regular")],
    )


def tiles_on(page):
    return [
        (pos, *tile) for pos, tile in enumerate(zip_longest(*parse_listing(page) or []))
    ]


def parse_swatches(page):
    """Return an (is_active, code, color) tuple for each swatch."""
    return [
        (
            bool(state),
            link.attributes.get("data-articlecode"),
            link.attributes.get("data-color"),
        )
        for state in (" active", "")
        for link in page.all("a", "filter-option miniature" + state)
    ]


def parse_swatch_codes(page):
    return [code for _, code, _ in parse_swatches(page) if code is not None]


def parse_header(page):
    headline = page.first("h1", "primary product-item-headline")
    price_tag = page.first("div", "primary-row product-item-price")
    return headline and (
        headline.text,
        extract_match(r"\d+\.?\d+", price_tag and price_tag.text),
    )


def parse_attributes(page):
    blocks = page.all("div", "pdp-description-list-item")
    block_lines = [re.findall("[^\n]+", block.text) for block in blocks]
    return {lines[0]: lines[1:] for lines in block_lines if lines}


def lines_on(page):
    """Yield the position, six known attribute values and layer label of each description line."""
    attributes = parse_attributes(page)
    value_lists = [attributes.get(label, []) for label in KNOWN_ATTRIBUTES]
    for pos in range(max(map(len, value_lists))):
        values = [values[: pos + 1][-1] if values else None for values in value_lists]
        layer = extract_match("^(Pocket lining|Shell|Lining): ", values[1])
        for label in ("Pocket lining: ", "Shell: ", "Lining: "):
            values[1] = values[1] and values[1].replace(label, "")
        yield pos, *values, layer


def parse_shares(composition):
    first, second, third = ((composition or "").split(",") + ["", ""])[:3]
    tokens = (
        first,
        second if "Polyester" in second else "",
        second if "Elastane" in second else third,
        second if "Elasterell" in second else "",
    )
    return [int(extract_match(r"\d+", token) or 0) / 100 for token in tokens]


def clean(details):
    """Return deduplicated catalog rows and outcome counts for detail rows given in crawl order."""
    latest_by_key, outcomes = {}, Counter()
    for row in details:
        (
            code,
            composition,
            fit,
            _,
            size,
            sustainable,
            name,
            price,
            color,
            *ids,
            run_ts,
            _,
        ) = row[5:]
        ids = [
            extract_match(r"\A\d{1,18}\Z", (text or "").strip())
            for text in (code, *ids)
        ]
        if None in ids:
            outcomes["rejected"] += 1
            continue
        if extract_match("Pocket lining:|Lining:|Shell:|Pocket:", composition):
            outcomes["marked"] += 1
            continue
        key = (
            *map(int, ids),
            name and name.replace("__", " ").lower().strip().replace(" ", "_"),
            color and re.sub("[ /]", "_", color).lower(),
            fit and fit.replace(" ", "_").lower(),
            price and float(price),
        )
        outcomes["superseded" if (key, run_ts) in latest_by_key else "kept"] += 1
        sizes = extract_match(r"(\d{3})cm", size), extract_match(r"\d+/\d+", size)
        other_fields = (
            *sizes,
            *parse_shares(composition),
            sustainable,
            datetime.fromisoformat(run_ts),
        )
        latest_by_key[key, run_ts] = (*key, *other_fields)
    return list(latest_by_key.values()), outcomes


class ReferenceCrawl:
    """Compute the expected rows for each job, with one public method per job."""

    def __init__(self, data_dir):
        def read_rows(name):
            return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

        self._starts = sorted(
            (row["start_id"], row["url"]) for row in read_rows("start_urls")
        )
        self._runs = dict(
            sorted((row["run_id"], row["run_ts"]) for row in read_rows("crawl_runs"))
        )
        self._attempts = defaultdict(dict)
        self._pages = {}
        self._usable = []
        for fetch in sorted(
            read_rows("crawl_pages"), key=lambda f: (f["fetched_at"], f["fetch_id"])
        ):
            key = fetch["run_id"], fetch["url"]
            self._attempts[key][fetch["fetch_id"]] = fetch["http_status"]
            if fetch["http_status"] == 200 and fetch["html"] is not None:
                self._pages[key] = html_tree.parse(fetch["html"])
                self._usable.append((*key, fetch["fetched_at"], self._pages[key]))
        self._stored_runs = {run for run, _ in self._attempts} & set(self._runs)

    def _page(self, run, url):
        return self._pages.get((run, url), EMPTY_PAGE)

    def _per_page(self, extract_rows):
        return [
            (*key, *row)
            for key, page in self._pages.items()
            for row in extract_rows(page)
        ]

    def _listing_url(self, run, url):
        total = parse_total(self._page(run, url))
        return None if total is None else f"{url}?page-size={total}"

    def _listing(self, run):
        for start_id, url in self._starts:
            for tile in tiles_on(self._page(run, self._listing_url(run, url))):
                yield run, start_id, *tile

    def _details(self, run):
        run_ts = self._runs[run].strftime("%Y-%m-%d %H:%M:%S")
        for *tile_key, listed_code, _, _, _ in self._listing(run):
            swatches = parse_swatches(self._page(run, build_product_url(listed_code)))
            for swatch_pos, (_, code, _) in enumerate(swatches):
                page = self._page(run, build_product_url(code))
                header = parse_header(page)
                for pos, article_no, *values, layer in lines_on(page) if header else []:
                    ids = (
                        (article_no[:-3], article_no[-3:])
                        if article_no
                        else (None, None)
                    )
                    colors = [
                        color
                        for _, swatch_code, color in swatches
                        if article_no and swatch_code == article_no
                    ]
                    for color in colors or [None]:
                        crawl_position = *tile_key, swatch_pos, pos
                        yield *crawl_position, article_no, *values, *header, color, *ids, run_ts, layer

    def select_elements(self):
        def find_matches(page):
            selected = {
                "links": (page.first("nav") or EMPTY_PAGE).all("a", "link"),
                "headline": page.all("h1", "primary product-item-headline")[:1],
                "blocks": page.all("div", "pdp-description-list-item"),
            }
            for name, elements in selected.items():
                for pos, element in enumerate(elements):
                    yield name, pos, element.text, element.attributes.get("href")

        return self._per_page(find_matches)

    def listing_total(self):
        pages = self._pages.items()
        totals = [
            (*key, parse_total(page), self._listing_url(*key)) for key, page in pages
        ]
        return [row for row in totals if row[2] is not None]

    def listing_products(self):
        return self._per_page(tiles_on)

    def listing_links(self):
        def extract_links(page):
            anchors = [
                container.first("a") for container in page.all("div", "image-container")
            ]
            return enumerate(
                anchor and anchor.attributes.get("href") for anchor in anchors
            )

        return self._per_page(extract_links)

    def color_variants(self):
        return self._per_page(
            lambda page: [(n, *row) for n, row in enumerate(parse_swatches(page))]
        )

    def product_headers(self):
        return self._per_page(lambda page: filter(None, [parse_header(page)]))

    def description_attributes(self):
        return self._per_page(lambda page: parse_attributes(page).items())

    def description_rows(self):
        return self._per_page(lines_on)

    def attribute_census(self):
        runs_by_label = defaultdict(list)
        for run, _, label, _ in self.description_attributes():
            runs_by_label[label].append(run)
        return [
            (label, len(runs), min(runs), label in KNOWN_ATTRIBUTES)
            for label, runs in runs_by_label.items()
        ]

    def crawl_coverage(self):
        for run in self._stored_runs:
            tile_codes = {
                tile[1:3]: tile[3] for tile in self._listing(run) if tile[3] is not None
            }
            covered = {
                tile_codes[row[1:3]] for row in self._details(run) if clean([row])[0]
            }
            listings, articles = {start_id for start_id, _ in tile_codes}, set(
                tile_codes.values()
            )
            counts = [
                len(items) for items in (self._starts, listings, articles, covered)
            ]
            yield run, *counts, (
                counts[1] / counts[0] * counts[3] / counts[2] if tile_codes else 0.0
            )

    def page_defects(self):
        for (run, url), page in self._pages.items():
            header = parse_header(page)
            swatches = parse_swatches(page)
            attributes = parse_attributes(page)
            article_numbers = attributes.get("Art. No.")
            defects = {
                "no_headline": not header,
                "no_price": header and header[1] is None,
                "no_swatches": not swatches,
                "swatch_without_code": len(parse_swatch_codes(page)) < len(swatches),
                "no_description": not attributes,
                "no_composition": attributes and not attributes.get("Composition"),
                "no_article_number": attributes and not article_numbers,
                "unknown_label": set(attributes) - set(KNOWN_ATTRIBUTES),
                "wrong_article_number": article_numbers
                and not url.endswith(f"/productpage.{article_numbers[0]}.html"),
            }
            if "/productpage." in url:
                yield from (
                    (run, url, name) for name, applies in defects.items() if applies
                )

    def collect_listing(self):
        return [row for run in self._runs for row in self._listing(run)]

    def expand_variants(self):
        visits = Counter((row[0], row[3]) for row in self.collect_listing())
        for (run, code), n_visits in visits.items():
            for pos, (_, *swatch) in enumerate(
                parse_swatches(self._page(run, build_product_url(code)))
            ):
                yield run, code, n_visits, pos, *swatch

    def collect_details(self):
        return [row for run in self._runs for row in self._details(run)]

    def crawl_to_catalog(self):
        return clean(self.collect_details())[0]

    def stream_ingest_crawls(self):
        return [
            (run, *row) for run in self._runs for row in clean(self._details(run))[0]
        ]

    def crawl_stage_counts(self):
        for run in self._runs:
            outcomes = clean(self._details(run))[1]
            counts = [
                outcomes[outcome]
                for outcome in ("rejected", "marked", "superseded", "kept")
            ]
            yield run, len(list(self._listing(run))), outcomes.total(), *counts

    def crawl_to_price_report(self):
        categories, prices = {}, defaultdict(list)
        for run, _, _, code, category, _, _ in self.collect_listing():
            if extract_match(r"\A\d{4,18}\Z", code):
                categories.setdefault((run, int(code[:-3])), category)
        for run, _, style, _, _, _, fit, price, *_ in self.stream_ingest_crawls():
            prices[run, categories.get((run, style)), fit].append(price)
        for group_key, values in prices.items():
            non_null = [price for price in values if price is not None]
            yield *group_key, len(values), (
                statistics.median(non_null) if non_null else None
            )

    def missing_pages(self):
        for run in self._stored_runs:
            article_urls = [build_product_url(row[3]) for row in self._listing(run)]
            required_urls = {
                "variant": [
                    build_product_url(c)
                    for url in article_urls
                    for c in parse_swatch_codes(self._page(run, url))
                ],
                "article": article_urls,
                "listing": [self._listing_url(run, url) for _, url in self._starts],
                "start": [url for _, url in self._starts],
            }
            for url, kind in {
                url: kind for kind, urls in required_urls.items() for url in urls
            }.items():
                statuses = list(self._attempts.get((run, url), {}).values())
                if url is not None and (run, url) not in self._pages:
                    yield run, url, kind, len(statuses), (
                        statuses[-1] if statuses else None
                    )

    def listing_audit(self):
        for run in self._stored_runs:
            for start_id, url in self._starts:
                total = parse_total(self._page(run, url))
                listing_url = self._listing_url(run, url)
                columns = parse_listing(self._page(run, listing_url))
                lengths = list(map(len, columns[1:])) if columns else [None] * 3
                defects = {
                    "no_start_page": (run, url) not in self._pages,
                    "no_total": total is None,
                    "no_listing_page": (run, listing_url) not in self._pages,
                    "no_list": columns is None,
                    "misaligned": len(set(lengths)) > 1,
                    "wrong_total": total != str(lengths[0]),
                }
                yield run, start_id, total, *lengths, next(
                    filter(defects.get, defects), "ok"
                )

    def swatch_reach(self):
        for run in self._runs:
            hops = {row[3]: 0 for row in self._listing(run) if row[3] is not None}
            queue = list(hops)
            for code in queue:
                for neighbor in parse_swatch_codes(
                    self._page(run, build_product_url(code))
                ):
                    if neighbor not in hops:
                        hops[neighbor] = hops[code] + 1
                        queue.append(neighbor)
            urls = {url for page_run, url in self._pages if page_run == run}
            fetched = {
                code
                for url in urls
                if url == build_product_url(code := url[len(PREFIX) : -len(SUFFIX)])
            }
            yield from (
                (run, code, hops.get(code), code in fetched)
                for code in fetched | set(hops)
            )

    def stream_crawl_frontier(self):
        discovered_at, fetched_at = {}, {}
        for run, url, timestamp, page in self._usable:
            fetched_at.setdefault((run, url), timestamp)
            for code in parse_swatch_codes(page):
                discovered_at.setdefault((run, code), timestamp)
        for (run, code), timestamp in discovered_at.items():
            yield run, code, timestamp, fetched_at.get((run, build_product_url(code)))
