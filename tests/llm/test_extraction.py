"""Test article extraction from HTML templates. All sites and comments are synthetic."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapewright.llm.extraction import extract_main_text, extract_cohort_texts
from tapewright.llm.html_blocks import Block, parse_page
from tests.llm.corpus import create_documents_df, sort_rows, generate_text
from tests.support.rows import collect_sorted_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"
LAYOUTS = {
    "semantic": """<html><head><title>{title}</title><script>a = "</p>"</script></head><body>
        <header><h1>The Site</h1></header><nav><ul>{links}</ul></nav><div class="ad">{advert}</div>
        <main><article><header><h1>{title}</h1></header>{paragraphs}<footer>Share</footer></article>
        <section id="comments">{comments}</section></main><aside>{teaser}</aside>
        <form><label>Search</label><input></form><footer>All rights reserved</footer></body>""",
    "meaningless classes": """<div class="q"><ul>{links}</ul></div><div class="w"><div class="e">
        <h1>{title}</h1><div class="r">{paragraphs}<div class="t">{advert}</div>
        <p>We use biscuits; by reading on you agree.</p><ul>{links}</ul></div>
        <div class="y"><h3>What you say</h3>{comments}</div></div>
        <div class="u">{teaser}</div></div><div class="i">All rights reserved</div>""",
    "comments inside": """<div><ul>{links}</ul></div><div><h1>{title}</h1>{paragraphs}
        <section>{comments}</section></div><div>{teaser}</div>""",
    "no paragraph tags": """<div id="a">{advert}</div><div id="b"><h1>{title}</h1>{boxes}
        <div id="c">{comments}</div></div><div id="d">{teaser}</div>""",
    "two parts": """<div class="a"><h1>{title}</h1><div class="b">{opening}</div>
        <div class="c">{advert}</div><div class="d">{rest}</div>
        <div class="e">{comments}</div></div><div class="f">{teaser}</div>""",
    "table": """<TABLE><TR><TD colspan=2>The Site<TR><TD><UL>{links}</UL>{advert}
        <TD><H1>{title}</H1>{lines}<TR><TD>All rights reserved</TABLE>""",
}


def make_page(layout: str, page_id: int, story: int | None = None) -> tuple[str, str]:
    """Return a page's HTML and its expected article text."""
    story = page_id if story is None else story
    rng = random.Random(page_id)
    title = generate_text((story, "title"), 5)
    paragraphs = [generate_text((story, i), 40) for i in range(1 + story % 4)]
    comments = (
        f'<div class="k"><div class="n">{generate_text((page_id, i), 2)}</div>'
        f"<p>{generate_text((i, page_id), 70, 'cc')}</p></div>"
        for i in range(rng.randrange(6))
    )
    html = LAYOUTS[layout].format(
        title=title,
        paragraphs="".join(f"<p>{text}</p>" for text in paragraphs),
        boxes="".join(f"<div>{text}</div>" for text in paragraphs),
        opening=f"<p class='x'>{paragraphs[0]}</p>",
        rest="".join(f"<p class='x'>{text}</p>" for text in paragraphs[1:]),
        lines="<BR><BR>".join(paragraphs),
        links="".join(
            f"<li><a href='/{n}'>{generate_text((n, page_id), 4, 'bb')}</a>"
            for n in range(5)
        ),
        advert=generate_text(rng.randrange(3), 12, "bb"),
        teaser=generate_text(page_id, 15, "cc"),
        comments="".join(comments),
    )
    return html, "\n".join([title, *paragraphs])


def extract_block_texts(html: str) -> list[str]:
    return [event.text for event in parse_page(html) if isinstance(event, Block)]


def test_strips_markup_and_decodes_entities():
    html = """<!DOCTYPE html><style>p{}</style><p title='a>b'>A<b>b</b>&amp;lt; &#233;&eacute;
        1 < 2<!-- <p>no --><span hidden>no</span> z<p>next<br>line</p><div style="display: none">no
        </div><svg><text>no</text></svg><textarea>no</textarea><ul><li>one<li>two</ul><script>no"""
    assert extract_block_texts(html) == [
        "Ab&lt; éé 1 < 2 z",
        "next",
        "line",
        "one",
        "two",
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    pages, articles = zip(*(make_page(layout, page_id) for page_id in range(30)))
    assert extract_cohort_texts(pages) == list(articles)


def test_handles_host_with_multiple_layouts():
    pages, articles = zip(
        *(make_page(layout, n) for layout in ("semantic", "table") for n in range(12))
    )
    assert extract_cohort_texts(pages) == list(articles)


@pytest.mark.parametrize("count", [1, 2, 9])
def test_extracts_article_from_single_page_or_duplicates(count):
    pages, articles = zip(
        *(make_page("semantic", page_id, story=3) for page_id in range(count))
    )
    assert extract_cohort_texts(pages) == list(articles)


def test_page_without_article_does_not_return_ad_text():
    pages = [make_page("semantic", page_id)[0] for page_id in range(8)]
    pages[0] = re.sub("<article>.*</article>", "<article></article>", pages[0])
    assert (
        extract_cohort_texts(pages)[0]
        == extract_cohort_texts(['<div class="ad">Buy now</div>'])[0]
        == ""
    )


def test_article_repeated_on_most_host_pages_is_not_boilerplate():
    pages, articles = zip(
        *(make_page("two parts", n, story=max(n, 15)) for n in range(22))
    )
    assert extract_cohort_texts(pages) == list(articles)


HTML_FRAGMENTS = "<div> </div> <p> </p> <li> <td> </table> <a> <h1> <article> <nav> <br> a b < &#x".split()


@given(
    st.lists(
        st.lists(st.sampled_from([*HTML_FRAGMENTS, "<b hidden>", "</b>"])).map("".join)
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_malformed_html_yields_subset_of_page_blocks(pages):
    for html, text in zip(pages, extract_cohort_texts(pages), strict=True):
        assert set(text.splitlines()) <= set(extract_block_texts(html))


def test_splits_large_host_and_preserves_edge_case_rows(spark):
    rows = [
        (n, f"https://Big.example/{n}", *make_page("meaningless classes", n))
        for n in range(90)
    ]
    long_text = generate_text("long", 100_000)
    rows += [
        (7, "http://flood.example", "<p>again \U0001f600", "again \U0001f600")
    ] * 100
    rows += [
        (None, None, None, ""),
        (-1, "::", "", ""),
        (-2, "", "<div>" * 5_000 + "deep", "deep"),
    ]
    rows += [(-3, "long.example", long_text, long_text)]
    result_df = extract_main_text(
        create_documents_df(spark, [row[:3] for row in rows], PAGE_SCHEMA),
        cohort_pages=30,
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        (*row[:2], row[3], len(row[3])) for row in rows
    )
    assert (
        collect_sorted_rows(
            extract_main_text(create_documents_df(spark, [], PAGE_SCHEMA))
        )
        == []
    )
