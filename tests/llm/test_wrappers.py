import html
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from logwright.llm import queries
from logwright.llm.dom import Element
from logwright.llm.wrappers import (
    Slot,
    extract_main_text,
    extract_site_texts,
    match_trees,
)
from logwright.sources.literals import create_literal_df
from tests.llm.support import (
    mutate_text,
    prose,
    read_stored_rows,
    with_placeholder_columns,
)
from tests.support.compare import assert_rows

PAGE_SCHEMA = "page_id long, url string, html string"


def make_article_paragraphs(seed: int) -> list[str]:
    return [prose(100 * seed + i, 30) for i in range(2 + seed % 4)]


def to_html_paragraphs(texts) -> str:
    return "".join(f"<p>{text}</p>" for text in texts)


def make_non_semantic_page(seed: int) -> str:
    """Build a synthetic page with no semantic markup to distinguish content from boilerplate."""
    return (
        f"<div><div>Welcome to the Daily Example</div>{'<div><i>Sale now on</i></div>' * (seed % 2)}"
        f"<div class=c{seed}><div><h1>Title {seed}</h1>{to_html_paragraphs(make_article_paragraphs(seed))}<p>Thanks for reading</p></div>"
        f"<div><p>Weather {seed}</p></div></div><div><a href=x>More {prose(seed, 5)}</a></div>"
        f"<div>{prose(-1, 300)}</div>"
    )


def test_tree_matching_preserves_order_and_hierarchy():
    def build_tree(node_cls, label, *children):
        child_nodes = [build_tree(node_cls, *child) for child in children]
        return (
            Element(label, label, children=child_nodes)
            if node_cls is Element
            else Slot(label, children=child_nodes)
        )

    page = build_tree(Element, "r", "a", ("b", "x", "y"), ("c", "z"))
    wrapper = build_tree(Slot, "r", ("b", "x"), ("b", "x", "q", "y"), "a", "c", "z")
    assert sorted(element.label for element, _ in match_trees(page, wrapper)) == [
        "b",
        "c",
        "r",
        "x",
        "y",
    ]


def test_template_is_learned_from_same_site_pages():
    pages = [make_non_semantic_page(seed) for seed in range(8)]
    assert extract_site_texts(pages) == [
        " ".join([f"Title {seed}", *make_article_paragraphs(seed)]) for seed in range(8)
    ]
    assert "Thanks for reading" in extract_site_texts(pages[:1])[0]


def test_near_duplicate_articles_are_not_treated_as_boilerplate():
    articles = [
        [
            mutate_text(make_article_paragraphs(3)[0], seed % 2, seed),
            *make_article_paragraphs(3)[1:],
        ]
        for seed in range(12)
    ] + [make_article_paragraphs(5)]
    for template in ("<article>{}</article>", "<div>{}</div>"):
        assert extract_site_texts(
            [template.format(to_html_paragraphs(texts)) for texts in articles]
        ) == list(map(" ".join, articles))


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<title>t</title><script>var p='</p>'</script><style>p{}</style><!-- c --><p>a",
            "a",
        ),
        ("<p>a &amp;lt; &#233;\n b", "a &lt; é b"),
        (
            "<header>h</header><nav>n</nav><main>m<aside>s</aside>n<form>f</form></main><footer>f</footer>",
            "m n",
        ),
        (
            "<article><header><h1>T</h1></header><p><b>open<p>next</article>x",
            "T open next",
        ),
        ("<p>un<b>brok</b>en<br>line", "unbroken line"),
        (
            "<article><p>a<span class='adSlot'>buy</span></p><div id=comments><article>long reply</article></div>",
            "a",
        ),
        (
            "<form><div class=has-sidebar><article>kept</article><div class=sidebar>no</div></div></form>",
            "kept",
        ),
        (
            "<p>teaser</p><article class=has-comments><h1>kept</h1><p class=comment>no</article>",
            "kept",
        ),
        (
            "<p hidden>a<p style='display: none'>b<p class=download>c<p role=banner>d",
            "c",
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul><li>d</ul><p>e<table><tr><td>f<td>g<tr><td>h</table>",
            "a b c d e f g h",
        ),
        (
            "<b><p>a</b>b</p></div></span><p>see <a href=x>this link</a>",
            "ab see this link",
        ),
        ("<div>" * 5000 + "deep", "deep"),
        ("<![odd x]><p>&#" + "9" * 5000 + ";", "\ufffd"),
        (
            "".join(f"<div class={'ab'[n % 2] * n}>x</div>" for n in range(1, 300)),
            " ".join("x" * 299),
        ),
    ],
    ids=range(14),
)
def test_single_page_extraction_uses_markup_heuristics(page, text):
    assert extract_site_texts([page]) == [text]


HTML_FRAGMENTS = [
    f"<{slash}{tag}>"
    for slash in ("", "/")
    for tag in "p div b a li td nav article svg form".split()
]
HTML_FRAGMENTS += ["x", "y z", "<", "&#", "<!", "<br/>", "<p/>"]


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=30), max_size=4))
def test_malformed_html_yields_normalised_whitespace(pages):
    assert all(
        text == " ".join(text.split())
        for text in extract_site_texts(["".join(page) for page in pages])
    )


def test_extraction_handles_edge_case_rows_and_host_skew(spark):
    rows = [
        (
            seed,
            f"https://{['hot', 'HOT'][seed % 2]}.example/{seed}",
            make_non_semantic_page(seed),
        )
        for seed in range(200)
    ]
    edge_case_rows = [(-1, None, None), (-2, "no host", ""), (None, "a://b", "<p>x")]
    edge_case_rows += [(-3, "a://c", "<p>" + "word " * 200_000)] * 2
    pages_df = with_placeholder_columns(
        create_literal_df(spark, rows + edge_case_rows, PAGE_SCHEMA),
        "host",
        "group",
        "groups",
        "text",
    )
    texts_df = extract_main_text(pages_df, pages_per_wrapper=25)
    expected = [
        (seed, " ".join([f"Title {seed}", *make_article_paragraphs(seed)]))
        for seed in range(200)
    ]
    expected += [
        (-1, ""),
        (-2, ""),
        (None, "x"),
        *[(-3, " ".join(["word"] * 200_000))] * 2,
    ]
    assert_rows(texts_df.drop("url"), expected)
    assert (
        texts_df.where("page_id >= 0")
        .selectExpr("spark_partition_id()")
        .distinct()
        .count()
        > 2
    )
    assert extract_main_text(pages_df.limit(0)).isEmpty()


def test_extracts_article_text_from_sample_pages(spark, sample_data):
    expected = []
    for page_id, url, page in read_stored_rows(
        sample_data, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page_id, url, text, len(text)))
    assert_rows(queries.page_texts(spark, sample_data), expected)
