"""Tests for HTML main-text extraction. All pages are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from panelcast.llm.html_extraction import (
    learn_host_paths,
    extract_main_text,
    extract_page_text,
)
from tests.helpers import assert_rows
from tests.llm.corpora import documents, random_text

SCHEMA = "page_id long, url string, html string"
BOILERPLATE_HTML = """<header><h1>Site</h1></header><nav><a href="/a>b">Home</a></nav><div id="cookie-notice">We bake.</div>
<aside><p>Elsewhere, at some length</p></aside><form><label>Name</label><textarea><p>x</p></textarea></form>
<div class="comments"><article class="comment"><p>{0}</p></article><div class="content"><p>{0}</p></div></div>
<div><ul><li><a href=/1>One more story</a><li><a href=/2>Another story</a></ul></div><p hidden>Unseen</p>
<footer>&copy; Us</footer><!-- <p>old</p> --><script>var t="</p>";</script><style>p{{}}</style>
""".format(
    "Me too. " * 20
)
ARTICLE_HTML = "<p><b>First\n  &amp; fore<i>most</i><br>line<p>A <a href=x>link</a>, 1 < 2 &#x1F600;</p><ul><li>a<li>b</ul>"
EXPECTED_TEXT = "Title\n\nFirst & foremost line\n\nA link, 1 < 2 😀\n\na\n\nb"


@pytest.mark.parametrize(
    "template",
    [
        "<!DOCTYPE html><head><title>Tab</title></head><body>{0}<article><h1>Title</h1>{1}</article>{0}",
        "<body class='has-sidebar menu-open'>{0}<main><article><header><h1>Title</h1></header>{1}{0}</article></main>",
        "{0}<div class='post post-17 tag-social'><h1>Title</h1><div class=entry-content>{1}</div></div></span>{0}",
        "<FORM><DIV class=x9><ARTICLE><h1 id=comments-on-ads>Title</h1><section>{1}<span class=ad>Buy</span></FORM>{0}",
        "<table><tr><td class=menu><a href=/>Home</a><td><h1>Title</h1>{1}</table>{0}",
        "<h1>Title</h1>{1}{0}",
    ],
)
def test_strips_boilerplate_and_markup_and_keeps_article_text(template):
    assert (
        extract_page_text(template.format(BOILERPLATE_HTML, ARTICLE_HTML))
        == EXPECTED_TEXT
    )


@pytest.mark.parametrize(
    "template, further",
    [
        (
            '<article class="post share-enabled">{0}</article><div>Copyright by us</div>',
            [],
        ),
        ('<div class="post comments-open">{0}</div>', []),
        ('<div class="post widget">{0}</div>', []),
        (
            "<form><div>{0}</div><label>Name</label></form><div>Copyright by us</div>",
            [],
        ),
        (
            "<article>{0}<section id=related-work>A</section><section id=binary-search>B</section>"
            "<section id=social-history>C</section><div class=related-posts>Gone</div></article>",
            ["A", "B", "C"],
        ),
        (
            '<article>{0}<p>Use <code class="search">grep</code> and <span class="related-term">this</span>.</article>',
            ["Use grep and this."],
        ),
        (
            "<article>{0}<table><tr><td><a href=1>Ada</a><td><a href=2>Bo</a></table></article>",
            ["Ada", "Bo"],
        ),
        (
            '<main><div class="body">{0}</div><div class="lead">In short.</div></main>',
            ["In short."],
        ),
        (
            "<div>" * 100
            + "<div class=a>{0}</div></div></div><div><div class=b>Elsewhere",
            [],
        ),
    ],
)
def test_keeps_article_text_despite_boilerplate_like_names_links_or_deep_nesting(
    template, further
):
    body = random_text(random.Random(1), 40)
    assert extract_page_text(
        BOILERPLATE_HTML + template.format(f"<p>{body}</p>")
    ) == "\n\n".join([body, *further])


def test_removes_per_host_boilerplate_and_breaks_ties_deterministically(spark):
    rng = random.Random(3)
    template = "<article><p>{0}</p><div class=z>{1}</div><div class=y>Do call us.</div></article>"
    page_parts = [(random_text(rng, 50), random_text(rng, 5)) for _ in range(6)]
    pages = [
        (i, "http://varied", template.format(*parts))
        for i, parts in enumerate(page_parts)
    ]
    pages += [(10, "http://copies", template.format(*page_parts[0]))] * 6
    expected = [
        (i, "\n\n".join(parts))
        for i, parts in [
            *enumerate(page_parts),
            *[(10, [*page_parts[0], "Do call us."])] * 6,
        ]
    ]
    # These two pages vote for different containers, producing a tie.
    pages += [
        (20, "http://tied", "<div class=b>A longer text</div><div class=a>Two</div>")
    ]
    pages += [
        (21, "http://tied", "<div class=b>One</div><div class=a>A longer text</div>")
    ]
    result_df = extract_main_text(documents(spark, pages, SCHEMA)).select(
        "page_id", "text"
    )
    assert_rows(result_df, [*expected, (20, "Two"), (21, "A longer text")])
    assert (
        extract_page_text(
            "<div class=b><div><div>One</div></div></div><div class=a><div><div>Two"
        )
        == "One"
    )


@given(
    st.lists(
        st.sampled_from(
            "< > </ <p <div <a <script <!-- = \" ' & class=ad </div> <li> </p> x".split()
            + [" "]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert all(
        block == " ".join(block.split())
        for block in extract_page_text("".join(fragments)).split("\n\n")
    )


def test_host_majority_vote_overrides_outlier_page_and_keeps_second_template(spark):
    rng = random.Random(1)
    main_template = "<div class='k{0}'><p>{1}</p></div><div class=q><p>{2}</p></div>"
    articles = [random_text(rng, 80) for _ in range(12)] + ["Short.", ""]
    pages = [
        (
            i,
            f"https://u@Hot.example:{i}/{i}",
            main_template.format(i, articles[i], random_text(rng, 20)),
        )
        for i in range(14)
    ]
    articles += [random_text(rng, 50) for _ in range(8)]
    pages += [
        (i, "http://hot.example", f"<section><p>{articles[i]}</p></section>")
        for i in range(14, 22)
    ]
    articles += ["The article of another host."]
    pages += [
        (22, "//other.example/?x", main_template.format(0, "Byline", articles[22]))
    ]
    assert extract_page_text(pages[12][2]) != "Short."
    pages_df = documents(spark, pages, SCHEMA)
    expected_paths = [
        ("hot.example", [["div.k#"], ["section"]], None),
        ("other.example", [["div.q"]], None),
    ]
    assert_rows(learn_host_paths(pages_df), expected_paths)
    assert_rows(
        extract_main_text(pages_df).select("page_id", "text"), enumerate(articles)
    )


def test_handles_edge_case_pages_and_empty_input(spark):
    long_text = random_text(random.Random(2), 50_000)
    pages = [
        (1, None, "<p>a"),
        (None, "no url", "b"),
        (2, "http://h", None),
        (3, "http://h", ""),
    ]
    pages += [
        (4, "http://h", "<nav>x"),
        *[(5, "http://deep", "<div>" * 3000 + long_text)] * 2,
    ]
    expected = [
        (*page[:2], text)
        for page, text in zip(pages, ["a", "b", "", "", "", long_text, long_text])
    ]
    assert_rows(extract_main_text(documents(spark, pages, SCHEMA)), expected)
    assert extract_main_text(documents(spark, [], SCHEMA)).collect() == []
