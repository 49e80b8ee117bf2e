"""Element selection with the lenient HTML parser. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from racklens.functions.markup import TEXT, Selector, find_elements
from racklens.operators.elements import select_elements
from tests.support import html_tree
from tests.support.builders import table
from tests.support.compare import assert_same_rows

LINK = {"text": TEXT, "href": "href"}


def find(html: str, selector: Selector) -> list:
    ((matches,),) = find_elements([html], [selector])
    return [match[0] if match and len(match) == 1 else match for match in matches]


@pytest.mark.parametrize(
    ("css_class", "expected"),
    [
        ("a", ["1", "2", "3", "4", "7"]),
        ("a b", ["2", "7"]),
        ("", list("1234567")),
        ("d", []),
    ],
)
def test_single_class_matches_any_token_and_multiple_classes_match_exactly(
    css_class, expected
):
    classes = ["a", " a\n b ", "b a", "a b c", "A b", "ab", "&#97; b"]
    html = "".join(
        f'<p class="{names}">{number}</p>' for number, names in enumerate(classes, 1)
    )
    assert find(html, Selector("p", css_class)) == expected


@pytest.mark.parametrize(
    ("written", "expected"),
    [
        ("/p?a=1&region=us&copy=2&not2", "/p?a=1&region=us&copy=2&not2"),
        ("/p?a=1&amp;region=us&#38;b", "/p?a=1&region=us&b"),
        ("&reg; &reg &region; &reg", "® ® &region; ®"),
    ],
)
def test_query_parameters_are_not_decoded_as_entities(written, expected):
    assert find(f'<a href="{written}">', Selector("a", fields={"href": "href"})) == [
        expected
    ]


def test_matches_entity_encoded_class():
    assert find('<p class="x&#45;y">1', Selector("p", "x-y")) == ["1"]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<P> a <b>b</b>\n</p>", [" a b\n"]),
        ("<p>a<p>b</p>c", ["abc", "b"]),
        ("<div><p>a<b>b</div>c", ["ab"]),
        ("<p>a</b></br>b</p>", ["ab"]),
        ("<p>a<br>b<img>c</p>d", ["abc"]),
        ("<p/>a<p id=x/>b", ["", "b"]),
        ("<p>a<!-- <p>x</p> -->b<!-- open", ["ab"]),
        ("<p>a<SCRIPT>'</p><p>'</script >b<style>p{}</style><script>open", ["ab"]),
        ("<p>&lt;p&gt; &amp;amp; &#8482;&nbsp;&am<b>p;", ["<p> &amp; ™\xa0&amp;"]),
        ("<p>1 < 2 <3</p>", ["1 < 2 <3"]),
        ('<i title="<p>"><p title=\'a > b\'>c<b class="cut', ["c"]),
        ("<!DOCTYPE html><?xml?><pre>x</pre>", []),
        ("", []),
    ],
)
def test_element_and_text_boundaries(html, expected):
    assert find(html, Selector("p")) == expected


def test_out_of_range_character_reference_is_replaced():
    assert find(f"<p>a&#{'9' * 5000};b", Selector("p")) == [
        "a\N{REPLACEMENT CHARACTER}b"
    ]


def test_parses_attributes_regardless_of_case_and_quoting():
    html = """<a HREF=/x/?a=1><a href = 'it"s'><a href="&amp;"><a href><a data-href="no">"""
    assert find(html, Selector("a", fields={"href": "href"})) == [
        "/x/?a=1",
        'it"s',
        "&",
        "",
        None,
    ]


def test_selector_first_and_inside_options():
    html = "<a>0</a><nav><a>1</a><a>2</a></nav><nav></nav><nav><a>3</a></nav>"
    all_navs = Selector("nav")
    first_nav = Selector("nav", first=True)
    assert find(html, Selector("a", first=True)) == ["0"]
    assert find(html, Selector("a", inside=first_nav)) == ["1", "2"]
    assert find(html, Selector("a", inside=all_navs)) == ["1", "2", "3"]
    assert find(html, Selector("a", first=True, inside=all_navs)) == ["1", None, "3"]
    assert find(html, Selector("a", "absent", first=True, inside=first_nav)) == [None]


@pytest.mark.parametrize(
    "piece", ["<a ", "<a b='", "<!--", "<b></i>", "<script>", "<", "<a =="]
)
def test_pathological_markup_parses_in_linear_time(piece):
    start_time = time.process_time()
    find(piece * 100_000, Selector("a", fields={"href": "href"}))
    assert time.process_time() - start_time < 5


PIECES = [
    *(
        "<div>",
        '<DIV class="box">',
        "<div class='box wide'>",
        "<div/>",
        "</div>",
        "</DIV >",
    ),
    *(
        "<a href=x>",
        '<a class=link title="a > b" href="?a&amp;b">',
        "</a>",
        "<b>",
        "</b>",
        "<br>",
    ),
    *(
        "<!-- <a> -->",
        "<script>'<a>'</script>",
        "<style></div></style>",
        "text",
        "\n",
        "&reg;",
    ),
]


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(PIECES), max_size=25).map("".join), max_size=3)
)
def test_find_elements_matches_standard_parser(pages):
    box = Selector("div", "box")
    selectors = [
        box,
        Selector("a", "link", LINK),
        Selector("a", first=True, inside=box),
    ]
    for html, (boxes, links, first_links) in zip(
        pages, find_elements(pages, selectors), strict=True
    ):
        tree = html_tree.parse(html)
        assert boxes == [(element.text,) for element in tree.all("div", "box")]
        assert links == [
            (a.text, a.attributes.get("href")) for a in tree.all("a", "link")
        ]
        anchors = [element.first("a") for element in tree.all("div", "box")]
        assert first_links == [anchor and (anchor.text,) for anchor in anchors]


def test_select_elements_preserves_other_columns_and_handles_null_html(spark):
    pages = table(spark, "id int, html string", [(1, "<a href=x>y"), (2, None)])
    selected = select_elements(pages, {"links": Selector("a", fields=LINK)})
    assert selected.columns == ["id", "links"]
    assert_same_rows(selected, [(1, [{"text": "y", "href": "x"}]), (2, [])])


def test_select_elements_handles_pages_from_other_sites(spark, data_root):
    pages = spark.read.parquet(str(data_root / "sf0.01" / "pages.parquet")).drop("url")
    paragraphs = Selector("p", inside=Selector("article", first=True))
    selected = select_elements(pages, {"found": paragraphs})
    expected = [
        (
            page_id,
            [
                element.text
                for element in html_tree.parse(html).first("article").all("p")
            ],
        )
        for page_id, html in pages.collect()
    ]
    assert_same_rows(selected.select("page_id", "found.text"), expected)
