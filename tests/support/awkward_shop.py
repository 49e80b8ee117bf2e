"""A small synthetic shop dataset of edge cases, including malformed pages and rows."""

import random
from datetime import timedelta
from pathlib import Path

from tests.support.builders import (
    SITE,
    article,
    block,
    make_detail,
    listing_page,
    product_page,
    product_url,
    start_page,
    swatch,
    tile,
    week,
    write_tables,
)

LISTINGS = {
    "sound": (
        "3",
        listing_page(tile("0000001001", None), tile("0000002001"), tile("0000001001")),
    ),
    "shifted": (
        "2",
        listing_page(tile("0000001002", "sale", None), tile("0000003001", "Jeans")),
    ),
    "miscounted": (
        "04",
        listing_page(tile(None), tile(""), tile("12"), tile("0000009001")),
    ),
    "two-lists": (
        "1",
        listing_page(tile("4001"), '<a class="link">More</a>')
        + listing_page(tile("5")),
    ),
    "empty": ("0", listing_page()),
    "no-list": (
        "",
        '<ul class="products-listing large"></ul><div class="image-container"></div>',
    ),
    "no-listing-page": ("7", None),
    "no-total": (None, None),
}

PRODUCTS = {
    "0000001001": product_page(
        swatch("0000001002", "Deep ink/Worn"),
        swatch("0000001001", "Ink", "active"),
        swatch("0000001002", "DEEP INK WORN"),
        swatch("0000001003", None),
        swatch("0000001004", "Rust", "sold-out"),
        swatch(None, "Moss"),
        block(
            "Composition",
            "Shell: Cotton 98%, Elastane 2%",
            "Pocket lining: Polyester 65%",
        ),
        block("Fit", "Loose Fit"),
        block("Fit", "Slim Fit"),
        block("Size", "Shown at 1188cm in 31/32"),
        block("Art. No.", "0000001001"),
        name="\n\t Slim__Jeans&reg;&nbsp;\n",
    ),
    "0000001002": product_page(
        swatch("0000001002", "Navy", "active"),
        swatch("0000001001", "Ink"),
        swatch("0000001005", "Fog"),
        block(
            "Composition",
            "Lining: Shell: Cotton 90%",
            "Pocket: Cotton 100%",
            "Lining:Wool 1%",
        ),
        block("More sustainable materials", "Recycled cotton 20%", " "),
        block("Art. No.", "0000001002"),
        price="<del>$1,249.00</del> $99.00",
    ),
    "0000001003": product_page(
        swatch("0000006001"),
        block("Art. No.", " 0000001003"),
        block("Composition"),
        price="$5",
    ),
    "0000002001": product_page(
        *(swatch(f"000000200{color}") for color in range(1, 7)),
        block(),
        block("FIT", "Wide"),
        block("Composition", "Cotton 50%"),
        block("Art. No.", "0000002001"),
    ),
    "0000002002": product_page(
        block("Art. No.", "0000002001"), block("Composition", "Cotton 60%")
    ),
    "0000002003": product_page(block("Art. No.", "0000002003"), name=None),
    "0000002004": product_page(block("Fit", "Slim Fit"), price=None),
    "0000002005": product_page(block("Art. No.", "pending", "0000002005"), name=""),
    "0000002006": "",
    "0000003001": product_page().replace("<h1", "<H1 href=#top"),
    "12": product_page(swatch("12"), block("Art. No.", "12")),
    "": product_page(swatch(""), swatch("4001", "Oat")),
    "4001": product_page(swatch("4001", "Ash"), block("Art. No.", "4001"))[:-12],
    "0000006001": product_page(swatch("0000007001"), swatch("0000001001")),
    "0000007001": product_page(swatch("0000008001"), swatch("0000006001")),
    "0000010001": product_page(swatch("0000011001")),
}

COMPOSITIONS = [
    None,
    "",
    "Cotton 100%",
    "Polyester 65%, Cotton 35%",
    "Cotton 97.5%, Elastane 2.5%",
    "cotton 80%, ELASTANE 2%, polyester 18%",
    "Cotton 72%, Polyester 20%, Modal 7%, Elastane 1%",
    "Cotton 90%, Elasterell-P 8%, Elastane 2%",
    "98% Cotton,2 % Elastane",
    "Cotton 60%,\xa0Reclaimed cotton 40%,, 5%",
    "Cotton blend, Elastane, Wool 3%",
    "Cotton 99999999999%",
    "Pocket: Cotton 100%",
    "Lining:Cotton 100%",
    "lining: Cotton 100%",
]


def write(folder: Path, seed: int = 5) -> str:
    """Write all input tables, with duplicate rows and in random order."""
    rng = random.Random(seed)
    listing_names = [*LISTINGS, "never-fetched", "sound"]
    tables = {
        "crawl_runs": [
            {"run_id": run, "run_ts": week(run // 2)} for run in (1, 2, 3, 8)
        ],
        "crawl_pages": _make_fetches(),
        "raw_details": _details(rng),
        "catalog_history": _make_history(rng),
        "raw_listings": _make_tiles(rng),
        "raw_swatches": _make_swatches(rng),
        "rival_listings": _make_competitor_tiles(rng),
    }
    for rows in tables.values():
        rows += rng.choices(rows, k=len(rows) // 3)
        rng.shuffle(rows)
    start_urls = [
        {"start_id": 10 * n, "url": f"{SITE}/{name}"}
        for n, name in enumerate(listing_names)
    ]
    return write_tables(folder, start_urls=start_urls, **tables)


def _make_fetches() -> list[dict]:
    html_by_url = {product_url(code): html for code, html in PRODUCTS.items()}
    html_by_url["https://shop.example.com/de_de/productpage.1.html"] = product_page(
        block("Art. No.", "1")
    )
    for name, (total, html) in LISTINGS.items():
        html_by_url[f"{SITE}/{name}"] = start_page(total)
        html_by_url[f"{SITE}/{name}?page-size={total}"] = html
    requests = [
        (run, url, 15, 200, html)
        for run in (1, 2, 3, 4)
        for url, html in html_by_url.items()
    ]
    discounted_url = product_url("0000001001")
    variant_url = product_url("0000002002")
    requests += [
        (1, discounted_url, 14, 200, product_page(name="Outdated")),
        (1, discounted_url, 30, 429, "Slow down"),
        (
            2,
            discounted_url,
            15,
            200,
            html_by_url[discounted_url].replace("20.00", "18.00"),
        ),
        (3, variant_url, 29, 200, html_by_url[variant_url].replace("60%", "70%")),
        (1, product_url("0000001005"), 44, 503, product_page(swatch("1"))),
        (1, product_url("0000001005"), 45, None, None),
        (2, product_url("0000009001"), 60, None, None),
        (2, product_url("0000009001"), 60, 404, "Not here"),
    ]
    return [
        {
            "fetch_id": fetch_id,
            "run_id": run,
            "url": url,
            "fetched_at": week(run) + timedelta(minutes=minute),
            "http_status": status,
            "html": html,
        }
        for fetch_id, (run, url, minute, status, html) in enumerate(requests)
    ]


def _details(rng: random.Random) -> list[dict]:
    codes = ["0000001001", "1001", "\xa00000001002", "999999999999999999"]
    rows = [
        make_detail(
            3 * row_no,
            rng.choice(codes),
            rng.randrange(3),
            composition=rng.choice(COMPOSITIONS),
            layer_label=rng.choice([None, "Shell", "shell", "Lining", "Pocket lining"]),
            product_name=rng.choice(
                [None, "\n\tÉCRU  Jeans\xa0", "écru____jeans", "__A___b"]
            ),
            product_price=rng.choice(
                ["20", "$ 20.00\n", "NaN", "12d", "1,299.00", "", None, "9.5"]
            ),
            color_name=rng.choice(["Deep ink/Worn", "DEEP INK WORN", None]),
            size=rng.choice(
                [None, "188 cm", "is 1187cm in 31/32 or 33/34", "size M, 190cm"]
            ),
            sustainable=rng.choice([None, " Recycled "]),
        )
        for row_no in range(300)
    ]
    bad_timestamps = [
        None,
        "2024-02-30 10:00:00",
        "2024-03-03",
        "2024-3-3 2:30:00",
        f"{week(0)}\n",
    ]
    bad_fields = [
        {"scrapy_datetime": ts} for ts in [*bad_timestamps, "2024-03-03 24:00:00"]
    ]
    bad_fields += [
        {"product_id": code} for code in (None, "", "1.0", "-1", "1" * 19, "١٢")
    ]
    bad_fields += [{"style_id": ""}, {"color_id": "x"}]
    return [
        *rows,
        *(make_detail(1000 + n, **override) for n, override in enumerate(bad_fields)),
        {"row_no": 1},
    ]


def _make_history(rng: random.Random) -> list[dict]:
    blends = [(1.0, 0.0, 0.0), (0.98, 0.0, 0.02), (0.65, 0.0, 0.0), (0.0, 0.0, 0.0)]
    blends += [(1 - n / 8, n / 8, 0.0) for n in range(1, 7)]
    names = [
        None,
        "",
        "slim_jeans",
        "jeans_SLIM",
        "écru_slim_pull-on_jeans",
        "***",
        ' a,"b"\r\n',
    ]
    rows_by_key = {}
    for _ in range(500):
        cotton, polyester, elastane = rng.choice(blends)
        row = article(
            rng.randrange(1, 13) * 1000 + rng.randrange(1, 9),
            rng.choice([0, 1, 2, 4, 5]),
            rng.choice(
                [None, 0.0, 5.0, 19.99, 20.0, 20.0, 20.0, 29.99, 30.0, 80.0, 2e7]
            ),
            product_name=rng.choice(names),
            color_name=rng.choice(
                [None, "", "ink", "ink", "Ink", "écru", "zinc", "😀", "～"]
            ),
            fit=rng.choice([None, "", "slim_fit", "slim_fit", "Slim_fit", "wide"]),
            cotton=cotton,
            polyester=polyester,
            elastane=elastane,
            size_number=rng.choice([None, "088"]),
            sustainable=rng.choice([None, "", " ", "Recycled \\ cotton"]),
        )
        rows_by_key[(*list(row.values())[:7], row["scrapy_datetime"])] = row
    max_int64 = 2**63 - 1
    return [
        *rows_by_key.values(),
        article(max_int64, 5, style_id=max_int64, sustainable="ü" * 40_000),
        article(50_001, 3, None),
    ]


def _make_tiles(rng: random.Random) -> list[dict]:
    codes = [f"{style:07}{color:03}" for style in range(1, 10) for color in (1, 2)]
    prices = [
        None,
        "",
        "$ 20.00",
        "$20.004",
        "20.006",
        "$ 20,000,000",
        "25",
        "USD 5",
        "5\n",
    ]
    return [
        {
            "scrapy_datetime": week(snapshot),
            "start_id": start_id,
            "listing_pos": listing_pos,
            "product_id": rng.choice(
                [*codes, None, "", "001", "10001", " 11001", "1" * 19]
            ),
            "product_category": rng.choice([None, "jeans", "Jeans"]),
            "product_price": rng.choice(prices),
        }
        for snapshot in (0, 1, 5, 9)
        for start_id in (2, 10)
        for listing_pos in range(12)
    ]


def _make_swatches(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(120):
        style = rng.randrange(1, 10)
        style_codes = [f"{style:07}{color:03}" for color in (1, 2, 3)]
        extra_codes = {1: ["1001", "12", ""], 2: ["0000003001"], 3: ["0000004003"]}.get(
            style, []
        )
        rows.append(
            {
                "scrapy_datetime": week(rng.choice([0, 2])),
                "parent_id": rng.choice(style_codes),
                "swatch_pos": rng.randrange(3),
                "product_id": (
                    rng.choice([*style_codes, *extra_codes, None])
                    if style < 9
                    else None
                ),
                "color_name": rng.choice(
                    [None, "Deep ink/Worn", "deep INK worn", " Ink", "Écru"]
                ),
            }
        )
    return rows


def _make_competitor_tiles(rng: random.Random) -> list[dict]:
    prices = [
        None,
        "See bag",
        "$20",
        "USD 1,299.50",
        "$20.00 - $25.00",
        "Now $15.00 Was $1,020.00",
    ]
    names = [None, "- -", "SLIM JEANS", "Slim slim Jeans"]
    names += ["Écru Pull On Jeans", "Ecru Pull On Jeans"]
    return [
        {
            "product_id": rng.choice(
                [None, " ", *(f"R-{number}" for number in range(9))]
            ),
            "brand": rng.choice([None, "Own Label"]),
            "product_name": rng.choice(names),
            "product_price": rng.choice(prices),
            "fit": rng.choice([None, "Slim Fit", "SLIM FIT", "Barrel"]),
            "color_name": rng.choice([None, "Ink/Worn"]),
            "scrapy_datetime": week(rng.choice([0, 5, 7])),
        }
        for _ in range(80)
    ]
