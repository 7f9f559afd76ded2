"""Test main-text extraction on synthetic HTML pages with known article content."""

import html
import random
import re

import pytest

from kinscope.llm import queries
from kinscope.llm.markup import parse_page
from kinscope.llm.tables import SCHEMAS, read_corpus_table
from kinscope.llm.templates import infer_templates, extract_main_text, main_text
from tests.comparison import assert_same_rows
from tests.llm.corpora import prose, table, add_extra_columns

# No tag or CSS class marks the boilerplate here, so it can only be detected by comparing pages.
UNLABELLED_PAGE_TEMPLATE = """<body><div>The Daily Placeholder<div>Home | Archive</div></div>
<div><h1>{title}</h1><p>Reading this page means that you accept our terms.</p>{body}{extra}</div>
<div>{teaser}</div><div>Printed on recycled electrons.</div>"""


def test_extracts_article_text_from_sample(spark, sample_tables):
    expected = []
    for page_id, url, source in read_corpus_table(
        spark, sample_tables, "pages"
    ).collect():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", source, re.DOTALL)[1]
        )
        text = "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
                    for block in blocks
                ),
            )
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample_tables).collect(), expected)


def test_inferred_template_removes_unmarked_boilerplate(spark):
    rng = random.Random(13)
    rows, expected = [], []
    for page_id in range(30):
        blocks = [
            prose(rng, 2),
            *(prose(rng, 40 if page_id else 1) for _ in range(1 + page_id % 4)),
        ]
        blocks += ["A passage that several articles quote."] * (page_id % 3 == 1)
        source = UNLABELLED_PAGE_TEMPLATE.format(
            title=blocks[0],
            body="".join(f"<p>{block}" for block in blocks[1:]),
            extra='<div class="x">Members read on.</div>' * (page_id % 2),
            teaser=prose(rng, 15),
        )
        rows.append((page_id, f"https://Daily.example/{page_id}", source))
        expected.append((page_id, "\n".join(blocks)))
    pages = table(spark, rows, SCHEMAS["pages"])
    assert "accept our terms" in main_text(rows[1][2], [])
    assert infer_templates(pages).first().host == "daily.example"
    assert_same_rows(
        extract_main_text(pages).select("page_id", "text").collect(), expected
    )


def test_template_ignores_out_of_order_or_improperly_nested_equivalence_classes():
    source = (
        "<article><h1>Title</h1><p>one</p><p>two</p><p>three</p><p>four</p></article>"
    )
    members_by_text = {
        node.text: {"token": node.token, "prose": node.prose}
        for node in parse_page(source)
    }
    one, two, three, four = (
        members_by_text[text] for text in ("one", "two", "three", "four")
    )
    assert main_text(source, [[one, four], [two, three]]) == "Title"
    assert main_text(source, [[one, three], [two, four]]) == "Title\ntwo\nfour"
    assert main_text(source, [[three, one]]) == "Title\none\ntwo\nthree\nfour"


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain &amp; simple &#x1F600; 1 < 2 &lt;p&gt;", "plain & simple 😀 1 < 2 <p>"),
        (
            '<P title="a>b">un<B>broken<br>\n line<p> </p><li>item<li>next',
            "unbroken line\nitem\nnext",
        ),
        (
            '<title>T</title><script>a="</p><p>x"</script><!-- <p>y --><style>p{}</style><p>z<script>open',
            "z",
        ),
        (
            """<header><h1>Site</h1></header><div id="cookieNotice">Accept</div><main><article><header><h1>Title</h1>
            </header><p>Body <span class="ad">Buy</span>text<aside>More</aside><form>Mail <button>Go</button></form>
            <div hidden>no</div><table><tr><td>a<td>b</table><article>Reply</article><footer>Tags</footer></article>
            <section class="comments"><p>A comment that is far longer than the whole article is.</section></main>""",
            "Title\nBody text\na\nb",
        ),
        (
            """<form><div class="has-sidebar"><ul><li><a href=1>A</a><li><a href=2>B</a><li><a href=3>C</a></ul>
            <h1>Title</h1><div><p>The first of <a href=4>two</a> paragraphs.<p>The second.</div></div></form>""",
            "Title\nThe first of two paragraphs.\nThe second.",
        ),
        (
            """<div class="with-ads"><article><h1>Title</h1><p>Short.</article></div>
            <footer>A footer that is far longer than the whole article is.</footer>""",
            "Title\nShort.",
        ),
        ("<div>" * 5000 + "deep" + "</span></section>" * 5000 + "<a " * 5000, "deep"),
    ],
    ids=["references", "blocks", "scripts", "furniture", "wrappers", "short", "deep"],
)
def test_extracts_main_text_without_template(source, text):
    assert main_text(source, []) == text


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ('<p>One <span class="ad"><span>Buy</span> it now</span>line.', "One line."),
        (
            '<p>One.</p><a class="promo" href=1>Buy<div><p>it</div>now</a><p>Two.',
            "One.\nTwo.",
        ),
        (
            '<p>One.</p><x-box id="consent"><div>Ok? <button>Yes</button></div><p>Why</x-box>Two.',
            "One.\nTwo.",
        ),
        ('<p>One <i class="icon-share"/>line.', "One line."),
        (
            '<p>One.<span class="share">never closed<p>Two.</span> Three.',
            "One.\nTwo. Three.",
        ),
        ('<span class="share">never closed<p>One.<p>Two.', "One.\nTwo."),
        (
            '<x-page class="has-sidebar"><h1>Title</h1><p>One.</p></x-page>',
            "Title\nOne.",
        ),
    ],
    ids=[
        "nested",
        "blocks",
        "custom",
        "self-closing",
        "ended by its block",
        "never ended",
        "wrapper",
    ],
)
def test_removes_inline_boilerplate_and_its_descendants(source, text):
    assert main_text(source, []) == text


def test_preserves_text_for_edge_cases_and_hosts_with_only_duplicate_pages(spark):
    duplicate_html = "<nav>Menu</nav><h1>Title</h1><p>Same words.</p>"
    long_text = "word " * 100_000
    rows = [
        (1, None, duplicate_html),
        (None, "no host", "<p>x"),
        (2, "http://a/", None),
        (3, "http://a/", ""),
    ]
    rows += [(4, "http://a/", f"<p>{long_text}end")] + [
        (5, "http://b/", duplicate_html)
    ] * 4
    pages = add_extra_columns(
        table(spark, rows, SCHEMAS["pages"]), "text", "host", "tokens"
    )
    expected = ["Title\nSame words.", "x", "", "", f"{long_text}end"] + [
        "Title\nSame words."
    ] * 4
    assert_same_rows(
        extract_main_text(pages).select("page_id", "host", "text").collect(),
        [(row[0], "extra", text) for row, text in zip(rows, expected)],
    )
    assert extract_main_text(pages.limit(0)).collect() == []
