import html
import re
import time
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from seriesml.llm.html_extraction import find_dense_line_ranges, main_text
from seriesml.llm.queries import page_texts
from tests.llm.support import to_row_multiset, generate_text

BLOCKS = [
    "The headline",
    generate_text(1, 70),
    "Short.",
    generate_text(2, 60),
    generate_text(3, 50),
    "The end.",
]
HEADLINE = f"<h1>{BLOCKS[0]}</h1>"
PARAGRAPHS = "".join(f"\n<p>{block}</p>" for block in BLOCKS[1:])
BODY = HEADLINE + PARAGRAPHS
MENU = (
    "<ul>"
    + "".join(f'<li><a href="/{n}">{generate_text(n, 12)}</a>' for n in range(30))
    + "</ul>"
)
NOISE = generate_text(4, 25)
LONG_NOISE = generate_text(5, 400)
COMMENTS = "".join(
    f"<div><b>reader {n}</b><p>{generate_text(n, 30)}</p></div>" for n in range(10, 20)
)
LAYOUTS = {
    "marked": f"<header><h1>Site</h1>{MENU}</header><main><article><header>{HEADLINE}</header>{PARAGRAPHS}"
    f"<footer>{NOISE}</footer><article>{LONG_NOISE}</article></article><p>{NOISE}</p></main>"
    f"<aside>{LONG_NOISE}</aside>",
    "named": f'<div class="cookie-bar">{LONG_NOISE}</div><div class="post has-sidebar">{HEADLINE}'
    f"<div class=adBox>{NOISE}</div>{PARAGRAPHS}<form><label>{NOISE}</label></form></div>"
    f"<div id='comments'><p>{LONG_NOISE}</p></div>",
    "unnamed": f"<div>{MENU}</div><div>{NOISE}</div><div>{BODY}</div><div><h3>Replies</h3>{COMMENTS}</div>"
    f"<div>{NOISE}</div>",
    "long replies": f"<div>{BODY}</div><div>{f'<p>{generate_text(6, 60)}</p>' * 9}</div>",
    "split": f"<div class=a>{HEADLINE}{'</div><div class=a><p>'.join(PARAGRAPHS.rsplit('<p>', 1))}</div>"
    f"<div class=b>{NOISE}</div>",
    "headline apart": f"<div>{MENU}</div><div>{HEADLINE}<div>{PARAGRAPHS}</div></div><div>{NOISE}</div>",
    "table": f"<TABLE><TR><TD>{MENU}<TD>{'<BR>'.join(BLOCKS)}<TR><TD>{NOISE}</TABLE>",
    "wrapped in a form": f'<form><div class="sidebar-layout"><div>{BODY}</div><div>{NOISE}</div></div></form>',
    "teasers": f"<article><h2>Other</h2>{NOISE}</article><article>{BODY}</article><article>{NOISE}</article>",
    "code": f'<title>{NOISE}</title><script>s = "<p>{LONG_NOISE}</p>"</script><!-- <p>{NOISE} -->{BODY}'
    f'<p style="display: none">{NOISE}<p hidden>{NOISE}<style>{NOISE}',
    "unclosed menu": f"<nav>{MENU}<main>{BODY}</main><footer>{LONG_NOISE}",
    "unclosed header": f"<header>{NOISE}<article>{BODY}</article>",
    "teaser in a sidebar": f"<aside><article><h1>Other</h1>{LONG_NOISE}</article></aside><div>{BODY}</div>",
    "wrapped in an article": f"<article><nav>{NOISE}</nav><article>{BODY}</article></article>",
    "main by role": f"<div><h1>Site</h1>{f'<p>{LONG_NOISE}</p>' * 5}</div><div role=main>{BODY}</div>",
    "closed at once": f"<!--><script src='a.js'/><svg><title/></svg><nav hidden/>{BODY}",
    "odd end tags": f"<script src=/a/>{NOISE}</script defer><!-- {NOISE} --!>{BODY}",
    "unseen": f"<article>{BODY}<video>{NOISE}</video><p style='Visibility: Hidden'>{NOISE}</p>"
    f"<div class=ad data-link=/offer/>{NOISE}</div></article>",
    "a comment as the only article": f"<div>{BODY}</div><article><b>reader</b><p>{generate_text(7, 120)}</p></article>",
    "article under a tagline": f"<div><h1>Site</h1><p>{NOISE}</div><article>{BODY.replace('h1>', 'h2>')}</article>",
    "announced comments": f"<article>{BODY}<section><h2><i>10</i> Comments</h2>{COMMENTS}</section></article>",
    "announced loosely": f"<main>{BODY}<h3>Kommentare (1)</h3><h4>reader</h4><p>{LONG_NOISE}</main>",
    "announced midway": f"<article>{HEADLINE}<div><h3>Related posts</h3>{MENU}</div>{PARAGRAPHS}</article>",
    "teaser first": f"<article><h2>Other</h2><p>{NOISE}</p></article><div>{BODY}</div>",
    "teaser with a headline": f"<article><h1>Other</h1><p>{NOISE}</p></article><div>{BODY}</div>",
    "story outside the main part": f"<main><p>{NOISE}</p></main><div>{BODY}</div>",
    "comment by property": f"<article>{BODY}<div itemprop=comment>{LONG_NOISE}</div></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_full_article_without_boilerplate(layout):
    assert main_text(
        f"<!DOCTYPE html><html><body>{LAYOUTS[layout]}</body></html>".encode()
    ) == "\n".join(BLOCKS)


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            '<p title="a > b"> x &amp;lt; <b>y</b>z\n\t&#233;&nbsp;&#x1F600; 1 < 2 </p>',
            "x &lt; yz é 😀 1 < 2",
        ),
        ("<nav>menu</nav><article><p><a href=/x/>A</a></article>", "A"),
        (
            "<article><h1>Comments</h1>a<h2>Replies</h2>b<h2>Comments on c</h2>d",
            "Comments\na\nComments on c\nd",
        ),
        ("no markup", "no markup"),
        ("<nav>only a menu</nav>", ""),
        ("", ""),
    ],
)
def test_decodes_entities_once_and_collapses_whitespace(page, text):
    assert main_text(page.encode()) == text


def test_dense_line_ranges_span_density_surge_to_drop():
    line_lengths = [9, 0, 0, 5, 80, 0, 90, 3, 0, 0, 20, 0, 0, 70, 1]
    assert list(find_dense_line_ranges(line_lengths, window=2, surge_share=0.5)) == [
        range(3, 8),
        range(13, 15),
    ]


@pytest.mark.parametrize("mark", ["article", "main"])
def test_surge_share_applies_to_pages_with_semantic_tags(mark):
    page = f"<{mark}>{BODY}</{mark}><div>{LONG_NOISE}</div>".encode()
    assert main_text(page) == "\n".join(BLOCKS)
    assert main_text(page, surge_share=0.01) == "\n".join([*BLOCKS, LONG_NOISE])


@pytest.mark.parametrize("n_later", [1, 3, 9])
@pytest.mark.parametrize(
    "layout",
    [
        "<main>{}<div>{}</div><div>{}</div></main>",
        "<main><div>{}{}</div><div>{}</div></main>",
        "<div>{}<div class=lead>{}</div><div class=body>{}</div></div>",
        "<div><div>{}{}</div><div><div>{}</div></div></div>",
        "{}<div>{}</div><div>{}</div>",
        "<div id=part1>{}{}</div><div id=part2>{}</div>",
    ],
)
def test_extracts_article_split_across_containers(layout, n_later):
    paragraphs = [generate_text(n, 50) for n in range(3 + n_later)]
    sections = (
        "".join(f"<p>{text}</p>" for text in section)
        for section in (paragraphs[:3], paragraphs[3:])
    )
    page = f"<div>{NOISE}</div><div>{MENU}</div>{layout.format(HEADLINE, *sections)}<div>{NOISE}</div>"
    assert main_text(page.encode()) == "\n".join([BLOCKS[0], *paragraphs])


def test_article_without_headline_keeps_short_trailing_section():
    page = f"<div>{PARAGRAPHS}</div><div><p>One more.</p><p>And the last.</p></div>"
    assert main_text(page.encode()) == "\n".join(
        [*BLOCKS[1:], "One more.", "And the last."]
    )


def test_extraction_resumes_after_density_drop_only_for_dense_text():
    def extract_with_trailing_html(trailing_html):
        return main_text(
            f"<main>{HEADLINE}<div>{PARAGRAPHS}</div>{MENU}<div>{trailing_html}</div></main>".encode()
        )

    assert extract_with_trailing_html(f"<p>{NOISE}</p>") == "\n".join(BLOCKS)
    assert extract_with_trailing_html(PARAGRAPHS) == "\n".join([*BLOCKS, *BLOCKS[1:]])


@given(
    st.lists(
        st.sampled_from(
            [*"<div> </div> <p> </body> <article> <h1> <a ' = &#0; x".split(), " "]
        )
    )
)
def test_handles_malformed_html(fragments):
    assert "\n\n" not in main_text("".join(fragments).encode())


def test_adversarial_pages_parse_in_linear_time():
    start_time = time.process_time()
    for fragment in (
        "<div>x",
        "<b></i>",
        "<a b='",
        "<!--",
        "<script>",
        "<script ",
        "<title/>",
        "<p ",
        "<p'",
        "<",
        "&#1",
    ):
        main_text((fragment * 30_000).encode())
    assert time.process_time() - start_time < 20
    assert main_text(b"a &#" + b"9" * 5000 + b"; b") == "a � b"


def test_query_extracts_article_from_every_page(spark, corpus):
    def extract_article(page):
        inner_html = (
            re.sub("(?s).*<article>|</article>.*", "", page)
            if "<article>" in page
            else page
        )
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", inner_html.replace("<b>", ""))
        )
        return "\n".join(filter(None, blocks))

    expected = [
        (page_id, url, extract_article(page or ""))
        for page_id, url, page in corpus.pages
    ]
    assert to_row_multiset(page_texts(spark, corpus.folder)) == Counter(
        (*row, len(row[2])) for row in expected
    )


def test_empty_corpus_returns_no_rows(spark, empty_corpus):
    assert not to_row_multiset(page_texts(spark, empty_corpus.folder))
