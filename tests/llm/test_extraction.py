"""Tests for main content extraction. All pages, including malformed markup, are synthetic."""

import html
import random
import re
from itertools import product

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, unhex

from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import make_df, collect_tuples
from tickerloom.llm import queries
from tickerloom.llm.block_features import BlockFeatures
from tickerloom.llm.extraction import PRIOR_WEIGHTS, Extractor, fit_extractor
from tickerloom.llm.min_cut import label_by_min_cut
from tickerloom.llm.page_blocks import parse_page

TAG_SOUP = [
    template.format(tag)
    for tag in ("p", "li", "td", "nav", "h1", "article", "a", "br", "button")
    for template in ("<{}>", "</{}>", '<{} class="ad" href>', "<{}/>")
]


def brute_force_min_cost_labels(gains, edges):
    def compute_cost(labels):
        unary_cost = sum(
            abs(gain) for gain, label in zip(gains, labels) if label != (gain > 0)
        )
        return unary_cost + sum(
            weight for u, v, weight in edges if labels[u] != labels[v]
        ), sum(labels)

    return list(min(product([False, True], repeat=len(gains)), key=compute_cost))


def generate_sentence(rng, n_words):
    return f"{generate_text(rng.random(), n_words).capitalize()}."


def generate_page(seed, style):
    """Return an HTML page and its expected article text blocks.

    `style` sets how sections are marked up: semantic tags ('tags'), descriptive class names ('classes') or
    random class names ('nothing').
    """
    rng = random.Random(seed)

    def render_section(tag, class_name, inner_html):
        if style == "tags" and tag != "div":
            return f"<{tag}>{inner_html}</{tag}>"
        return f'<div class="{f"c{rng.randrange(999)}" if style == "nothing" else class_name}">{inner_html}</div>'

    def render_links(count):
        return (
            "<ul>"
            + "".join(
                f'<li><a href="/{i}">{generate_text(rng.random(), 3)}</a>'
                for i in range(count)
            )
            + "</ul>"
        )

    expected = [
        generate_text(seed, 6),
        *(generate_sentence(rng, rng.choice([1, 25, 60])) for _ in range(4)),
        generate_sentence(rng, 70),
    ]
    body = [f"<h1>{expected[0]}</h1>", *(f"<p>{text}</p>" for text in expected[1:])]
    body.insert(3, render_section("aside", "ad-slot", render_links(2)))
    comments = "".join(
        render_section(
            "div", "entry", f"<h4>Reader</h4><p>{generate_sentence(rng, 14)}</p>"
        )
        for _ in range(4)
    )
    sections = [
        render_section(
            "div",
            "cookieBanner",
            f"<p>{generate_sentence(rng, 12)}</p><button>OK</button>",
        ),
        render_section(
            "header",
            "site-header",
            f"<span>{generate_text(1, 2)}</span>{render_links(5)}",
        ),
        render_section("article", "post has-comments", "".join(body)),
        render_section("div", "comments", comments),
        render_section(
            "aside",
            "sidebar",
            f"<h3>More</h3>{render_links(6)}<p>{generate_sentence(rng, 15)}</p>",
        ),
        render_section("form", "newsletter", "<label>Mail</label><input name=mail>"),
        render_section("footer", "footer", f"&copy; {generate_sentence(rng, 9)}"),
    ]
    return (
        f"<html><head><title>{expected[0]}</title></head><body>{''.join(sections)}</body></html>",
        expected,
    )


def make_pages_df(spark, pages):
    return with_conflicting_columns(
        make_df(spark, list(enumerate(pages)), "page_id long, html string")
    )


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.integers(-9, 9), min_size=8, max_size=8),
    st.lists(
        st.tuples(st.integers(0, 7), st.integers(0, 7), st.integers(0, 9)), max_size=20
    ),
)
def test_min_cut_matches_brute_force(gains, edges):
    assert label_by_min_cut(gains, edges) == brute_force_min_cost_labels(gains, edges)


def test_min_cut_handles_chain_longer_than_recursion_limit():
    chain = [(node, node + 1, 5) for node in range(20_000)]
    assert all(label_by_min_cut([3, *[0] * 19_999, -2], chain))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<p> a \n\t<b>b</b>c&nbsp;&amp;lt; &#233;&eacute </p>", ["a bc &lt; éé"]),
        ("<p><b>a<br><p>b<br>c<br> <br>d<div>e</div>f", ["a", "b c", "d", "e", "f"]),
        (
            '<script>a="</p>"</script><style>p{}</style><!-- <p>no --><p>yes<svg><title>no</title></svg>!',
            ["yes!"],
        ),
        (
            '<p hidden>a<p style="DISPLAY: none">b<p>c<span aria-hidden="true">d</span>',
            ["c"],
        ),
        (
            '<body hidden><p><i aria-hidden="true">icon</i>a <b hidden>no <b>no</b> no</b>b <b>c',
            ["a b c"],
        ),
        ("<table><tr><td>a<td>b<tr><td>c</table></div></span>d", ["a", "b", "c", "d"]),
        ('<pre>x <span class="comment"># why</span></pre>', ["x # why"]),
        (
            "\N{BYTE ORDER MARK}1 < 2 <![if x]>&#" + "9" * 5000 + ";",
            ["1 < 2 \N{REPLACEMENT CHARACTER}"],
        ),
    ],
    ids=[
        "spacing",
        "breaks",
        "scripts",
        "hidden",
        "hidden styling",
        "tables",
        "styling",
        "junk",
    ],
)
def test_parse_page_splits_visible_text_at_block_tags(markup, blocks):
    assert [block.text for block in parse_page(markup)[1]] == blocks


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.sampled_from(["some words", " ", "<", ">", "&", "<!"])
        | st.sampled_from(TAG_SOUP),
        min_size=12,
    )
)
def test_arbitrary_markup_yields_trimmed_non_empty_blocks(fragments):
    assert all(
        text and text == " ".join(text.split())
        for text in Extractor().content("".join(fragments))
    )


@pytest.mark.parametrize("style", ["tags", "classes", "nothing"])
def test_extracts_article_for_every_markup_style(style):
    for seed in range(40):
        page, expected = generate_page(seed, style)
        assert Extractor().content(page) == expected


def test_neighbour_smoothing_keeps_block_rejected_by_classifier():
    first = generate_text(1, 50)
    last = generate_text(2, 50)
    page = f'<nav><a href="/">Home</a></nav><article><p>{first}<p><a href="/x">The full report</a><p>{last}</article>'
    _, gains, edges = Extractor().graph(page)
    assert gains[2] < 0 and brute_force_min_cost_labels(gains, edges) == [
        False,
        True,
        True,
        True,
    ]
    assert Extractor().content(page) == [first, "The full report", last]
    assert Extractor(neighbours=0, siblings=0).content(page) == [first, last]


def test_ignores_wrappers_bylines_teasers_and_nested_comments():
    text = generate_text(1, 80)
    comment = generate_text(2, 300)
    article = f"<article><header><h1>Title</h1>By Kim</header><p>{text}<article><p>{comment}</article></article>"
    page = f'<form><div class="sidebar-layout"><article><p>A teaser.</article>{article}</div></form>'
    assert Extractor().content(page) == ["Title", text]
    comment_heavy_page = f'<article class="comments-open"><h1>Title</h1><p>{text}</article><ol id="comments"><li>{comment}</ol>'
    assert Extractor().content(comment_heavy_page) == ["Title", text]


def test_heading_slug_id_does_not_mark_section_as_boilerplate():
    text_a, text_b, text_c = (generate_text(seed, 40) for seed in range(3))
    page = f'<article><h1 id="search">Search</h1><p>{text_a}<h2 id="social-costs">Social costs</h2><p>{text_b}'
    page += f'<section id="side-effects"><h2>2. Side <em>effects</em></h2><p>{text_c}</section>'
    page += f'<section id="comments"><h2>Comments</h2><p>{text_a}</section>'
    page += (
        f'<section id="reader-comments"><h2>Reader comments</h2><p>{text_a}</section>'
    )
    page += f'<section id="search-offers" class="ad"><h2>Search offers</h2><p>{text_b}</section></article>'
    assert Extractor().content(page) == [
        "Search",
        text_a,
        "Social costs",
        text_b,
        "2. Side effects",
        text_c,
    ]


def test_classifier_trained_on_semantic_markup_generalizes_to_unmarked_pages(spark):
    held_out = [generate_page(seed, "nothing") for seed in range(100, 140)]
    untrained = Extractor(BlockFeatures(*[0.0] * len(PRIOR_WEIGHTS)))
    trained = fit_extractor(
        make_pages_df(
            spark, [generate_page(seed, "tags")[0] for seed in range(60)] * 2
        ),
        30,
        untrained,
    )
    assert not any(untrained.content(page) for page, _ in held_out)
    assert sum(trained.content(page) == expected for page, expected in held_out) >= 38


def test_returns_one_text_per_edge_case_page(spark):
    lines = [f"{generate_text(seed, 8)}." for seed in range(20_000)]
    cases = [
        (None, ""),
        ("", ""),
        (" \n", ""),
        ("<nav>Only a menu</nav>", ""),
        ("Just text.", "Just text."),
    ]
    cases += [("<p>Same.<p>Same.", "Same.\nSame.")] * 2 + [
        ("<div>" * 50_000 + lines[0], lines[0])
    ]
    cases += [("<article><p>" + "<p>".join(lines), "\n".join(lines))]
    pages_df = make_pages_df(spark, [page for page, _ in cases])
    result_df = pages_df.select(
        "page_id", fit_extractor(pages_df).main_text(col("html")).alias("text")
    )
    assert collect_tuples(result_df) == list(enumerate(text for _, text in cases))
    invalid_utf8_df = spark.range(1).select(
        Extractor().main_text(unhex(lit("4869FF207468657265")).cast("string"))
    )
    assert invalid_utf8_df.first()[0] == "Hi\N{REPLACEMENT CHARACTER} there"


def test_empty_input_returns_default_extractor_and_no_rows(spark):
    assert fit_extractor(make_pages_df(spark, [])) == Extractor()
    assert make_pages_df(spark, []).select(Extractor().main_text(col("html"))).isEmpty()


def test_extracts_exact_article_from_every_sample_page(spark, large_dir):
    def extract_article(page):
        fragments = re.split(
            "</?(?:p|h1)>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        blocks = (
            " ".join(html.unescape(re.sub("<b>|<br>", "", fragment)).split())
            for fragment in fragments
        )
        return "\n".join(filter(None, blocks))

    rows = collect_tuples(
        queries.read(spark, large_dir, "pages"), "page_id", "url", "html"
    )
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in rows
    ]
    assert collect_tuples(queries.page_texts(spark, large_dir)) == expected
