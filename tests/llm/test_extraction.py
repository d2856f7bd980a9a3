"""Tests for main text extraction. The pages defined here, including their notices and comments, are synthetic."""

import html
import math
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

from panelwright.llm.extraction import extract_main_text
from panelwright.llm.queries import read_corpus
from tests.llm.corpus import (
    colliding_columns_preserved,
    make_dataframe,
    add_colliding_columns,
)

FIRST_PARAGRAPH = "The river rose overnight, and by morning the lower town was under water. Nobody was hurt, the mayor said."
SECOND_PARAGRAPH = "Repairs will take months. The bridge, built long ago, is closed; a ferry runs twice an hour, weather permitting."
ARTICLE_HTML = f"<p>{FIRST_PARAGRAPH}</p><p>{SECOND_PARAGRAPH}</p>"
LINK_LIST_HTML = (
    "<ul>"
    + "".join(f'<li><a href="/{i}">Another story, number {i}.</a>' for i in range(12))
    + "</ul>"
)
COMMENT_HTML = (
    "<p>I was there, and I tell you, it was worse. Much worse. Nobody came, nobody helped, nobody asked.</p>"
    * 6
)
COMMENTS_WITH_AUTHORS_HTML = "".join(
    f'<div class="k"><div class="n">Reader {i}, today</div>{COMMENT_HTML}</div>'
    for i in range(3)
)
COMMENT_TEXT = " ".join(COMMENT_HTML.replace("<p>", "").split("</p>")).strip()

CASES = {
    "semantic markup": (
        f"<html><head><title>Site</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
        f"<header><h1>The Daily, since long ago.</h1></header><nav>{LINK_LIST_HTML}</nav><main><article>"
        f"<header><h1>Flood</h1></header>{ARTICLE_HTML}<aside>Read also: more, and more.</aside>"
        f'<div class="ad-slot">Buy boots, now.</div><p>End.</p></article>'
        f'<section id="comments"><article>{COMMENT_HTML}</article></section></main>'
        f"<form><label>Your name, please.</label><input></form><footer>&copy; The Daily.</footer>",
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End.",
    ),
    "nameless boxes": (
        f'<div class="a1">{LINK_LIST_HTML}</div><div class="b2">We store small files on your device.</div>'
        f'<div class="c3"><div class="d4"><h1>Flood</h1></div><div class="e5">{ARTICLE_HTML}<h2>Next</h2><p>Yes</p>'
        f'<ul><li>Sand<li>Bags</ul></div></div><div class="f6"><div><p>Nice one, thanks.</p></div></div>',
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Next Yes Sand Bags",
    ),
    "nameless comments longer than the article": (
        f'<div class="x"><h1>Flood</h1>{ARTICLE_HTML}</div><div class="y"><div>{COMMENT_HTML}</div><div>{COMMENT_HTML}</div></div>',
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "signed comments after a story without a headline": (
        f'<div class="x">{ARTICLE_HTML}</div><div class="y">{COMMENTS_WITH_AUTHORS_HTML}</div>',
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "signed comments inside the article": (
        f"<article><h1>Flood</h1>{ARTICLE_HTML}<section><h2>Your views</h2>{COMMENTS_WITH_AUTHORS_HTML}</section></article>",
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "a list of signed comments": (
        f'<div class="x">{ARTICLE_HTML}</div><div class="y"><ol><li><b>Ann</b>{COMMENT_HTML}<li><b>Bo</b>{COMMENT_HTML}</ol></div>',
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "a comment as an article within the article": (
        f"<article><h1>Flood</h1>{ARTICLE_HTML}<section><article>{COMMENT_HTML}</article></section></article>",
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "comments that only a heading announces": (
        f"<div><h1>Flood</h1>{ARTICLE_HTML}<h3>6 Comments</h3>{COMMENT_HTML}</div>",
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "a section of the article about comments": (
        f"<div>{ARTICLE_HTML}<h2>Comments</h2><p>{FIRST_PARAGRAPH}</p><h2>Loops</h2><p>{SECOND_PARAGRAPH}</p></div>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Comments {FIRST_PARAGRAPH} Loops {SECOND_PARAGRAPH}",
    ),
    "a closing list with labelled items": (
        f"<div>{ARTICLE_HTML}<ul><li>Night<p>{FIRST_PARAGRAPH}</p><li>Later<p>{SECOND_PARAGRAPH}</p></ul></div>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Night {FIRST_PARAGRAPH} Later {SECOND_PARAGRAPH}",
    ),
    "equal boxes with headings after an introduction": (
        f"<article>{ARTICLE_HTML}<div><h2>Night</h2><p>{FIRST_PARAGRAPH}</p></div><div><h2>Later</h2><p>{SECOND_PARAGRAPH}</p></div></article>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Night {FIRST_PARAGRAPH} Later {SECOND_PARAGRAPH}",
    ),
    "a page that is only a discussion": (
        f"<article>{COMMENTS_WITH_AUTHORS_HTML}</article>",
        " ".join(f"Reader {i}, today {COMMENT_TEXT}" for i in range(3)),
    ),
    "names written as one word": (
        f'<div>{ARTICLE_HTML}<ol class="commentlist"><li>{COMMENT_HTML}</ol></div><div id="disqus_thread">{COMMENT_HTML}</div>',
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "columns told apart by numbers": (
        f'<div class="row"><div class="col-md-8">{ARTICLE_HTML}</div><div class="col-md-4"><p>About us.</p></div></div>',
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "boxes without any attribute": (
        f"<div><p>We store small files on your device.</p></div><div><h1>Flood</h1>{ARTICLE_HTML}</div>"
        f"<div>{COMMENT_HTML}</div><div><p>All rights reserved.</p></div>",
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "a masthead without any attribute": (
        f"<div><h1>The Daily</h1><p>Since long ago</p></div><div>{ARTICLE_HTML}</div>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "an article in equal boxes": (
        f'<div class="part"><h1>Flood</h1>{ARTICLE_HTML}</div><div class="part"><p>End.</p></div>',
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End.",
    ),
    "boxes for paragraphs": (
        f'<div class="q"><p>We store small files on your device. By going on, you agree to that.</p></div>'
        f'<div class="w"><h1>Flood</h1><div>{FIRST_PARAGRAPH}</div><div>{SECOND_PARAGRAPH}</div><div>End.</div></div>',
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} End.",
    ),
    "an article's own header and lead": (
        f'<div class="site-header"><h1>The Daily</h1></div><div class="post"><header><h1>Flood</h1></header>'
        f'<div class="lead"><p>In short.</p></div><div class="body">{ARTICLE_HTML}</div></div>',
        f"Flood In short. {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "a lesser heading that is the page's title": (
        f'<title>Flood in town | Daily</title><div class="a"><h2>Flood in town</h2>{ARTICLE_HTML}</div>'
        f'<div class="b"><h2>Your views</h2><div class="c">{COMMENT_HTML}</div></div>',
        f"Flood in town {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "classes that only describe the article": (
        f'<div class="layout with-sidebar"><article class="category-social tag-legal">{ARTICLE_HTML}</article></div>'
        f'<div class="comments">{COMMENT_HTML}</div>',
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "an advert inside a paragraph": (
        f'<p>{FIRST_PARAGRAPH} <span class="ad">Buy <b>boots</b>.</span> {SECOND_PARAGRAPH}</p>',
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "sections and quotes": (
        f"<div><h1>Flood</h1><section><h2>Night</h2>{ARTICLE_HTML}</section><p>So</p>"
        f"<blockquote><p>Wet</p></blockquote></div><div>{LINK_LIST_HTML}</div>",
        f"Flood Night {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} So Wet",
    ),
    "table layout": (
        f"<table><tr><td>{LINK_LIST_HTML}<td>{FIRST_PARAGRAPH}<br><br>{SECOND_PARAGRAPH}<tr><td class=foot>All rights reserved.</table>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "nameless table layout": (
        f"<table><tr><td>Welcome to our site</td></tr><tr><td>{LINK_LIST_HTML}</td><td><h1>Flood</h1>{ARTICLE_HTML}</td>"
        f"<td><p>Buy boots now</p></td></tr><tr><td>All rights reserved.</td></tr></table>",
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "a table in the article": (
        f"<div>{ARTICLE_HTML}<table><tr><th>Day<th>Level<tr><td>One<td>7</table></div>",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Day Level One 7",
    ),
    "wrappers named like furniture": (
        f'<form><div class="has-sidebar"><div><h1>Flood</h1>{ARTICLE_HTML}</div>'
        f'<div class="sidebar">{COMMENT_HTML}</div></div></form>',
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    **{
        f"a section called {name}": (
            f'<article><h1>Flood</h1>{ARTICLE_HTML * 9}<section id="{name}"><p>{FIRST_PARAGRAPH}</p></section></article>',
            f"Flood {f'{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} ' * 9}{FIRST_PARAGRAPH}",
        )
        for name in ("discussion", "related-work", "side-effects")
    },
    "much text in a box of the article that is named like furniture": (
        f'<article>{ARTICLE_HTML * 9}<div class="related-work">{ARTICLE_HTML}</div><div class="related">Read on.</div></article>',
        " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10),
    ),
    **{
        f"a body in {name} below its headline": (
            f'<h1>Flood</h1><div class="{name}">{ARTICLE_HTML}</div><div class="comments">{COMMENT_HTML}</div>',
            f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        )
        for name in ("entry-content share-enabled", "content-sidebar-wrap")
    },
    **{
        f"a lesser headline in {container}": (
            f"<nav>{LINK_LIST_HTML}</nav><{container}><h2>Flood</h2>{ARTICLE_HTML}",
            f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
        )
        for container in ('div class="left-side"', "form")
    },
    "closing steps": (
        f'<article>{ARTICLE_HTML}<div class="s"><div>Step 1</div><p>{FIRST_PARAGRAPH}</p></div>'
        f'<div class="s"><div>Step 2</div><p>{SECOND_PARAGRAPH}</p></div></article>',
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Step 1 {FIRST_PARAGRAPH} Step 2 {SECOND_PARAGRAPH}",
    ),
    "a nameless notice inside the article": (
        f'<article><h1>Flood</h1><div class="x9"><p>We store small files on your device. By going on, you agree.</p>'
        f'</div>{ARTICLE_HTML}<div class="y7"><pre>pump()</pre></div></article>',
        f"Flood {FIRST_PARAGRAPH} {SECOND_PARAGRAPH} pump()",
    ),
    "a tiny article before a long footer": (
        f"<article><h1>Dry</h1><p>Again.</p></article><footer>{ARTICLE_HTML}</footer>",
        "Dry Again.",
    ),
    "references, inline tags and white space": (
        "<article><p>Fish &amp; <b>ch</b>ips,\n\t<a href=x>caf&eacute;</a> &#8364;5 &lt;b&gt;"
        "<br>next<!-- no --></article>",
        "Fish & chips, café €5 <b> next",
    ),
    "hidden parts": (
        f'<div>{ARTICLE_HTML}<p hidden>No.</p><p>Se<span style="display: none">cret, se</span>en.</p></div>',
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} Seen.",
    ),
    "broken markup": (
        f"</div></p><![odd]><article><p><b>{FIRST_PARAGRAPH}<br><p>{SECOND_PARAGRAPH}</i></span><p>1 < 2",
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH} 1 < 2",
    ),
    "an endless reference": (f"a &#{'9' * 5000}; b", "a \ufffd b"),
    "deep nesting": (
        "<div>" * 20_000 + ARTICLE_HTML,
        f"{FIRST_PARAGRAPH} {SECOND_PARAGRAPH}",
    ),
    "very long": (
        f"<nav>{LINK_LIST_HTML}</nav><div>{ARTICLE_HTML * 10_000}</div>",
        " ".join([FIRST_PARAGRAPH, SECOND_PARAGRAPH] * 10_000),
    ),
    "no markup": ("Just words", "Just words"),
    "only furniture": (
        f"<nav>{LINK_LIST_HTML}</nav><article></article><footer>Imprint, terms.</footer>",
        "",
    ),
    "empty": ("", ""),
    "null": (None, ""),
}


@pytest.fixture(scope="module")
def extracted(spark):
    rows = [(None, name, page) for name, (page, _) in CASES.items()] + [
        (1, None, ARTICLE_HTML)
    ] * 2
    return extract_main_text(
        add_colliding_columns(make_dataframe(spark, "pages", rows), "text")
    ).collect()


@pytest.mark.parametrize("case", CASES)
def test_extracts_only_article_text(extracted, case):
    assert [row.text for row in extracted if row.url == case] == [CASES[case][1]]


def test_preserves_duplicate_rows_and_input_columns(extracted):
    assert [
        (row.n_blocks, row.n_content_blocks) for row in extracted if row.page_id == 1
    ] == [(2, 2)] * 2
    assert colliding_columns_preserved(extracted)


def test_malformed_html_yields_whitespace_normalized_text(spark):
    tags = "p div a li td tr table h1 span svg nav form main article header section script body br".split()
    fragments = [
        f"<{prefix}{tag}{attrs}>"
        for tag in tags
        for prefix, attrs in (("", ""), ("/", ""), ("", " hidden href"))
    ]
    fragments += ["word. ", "\n", "&", "&#", "<", "<!--", "-->", "<![", "<?", '"'] * 3
    rows = [
        (i, None, "".join(random.Random(i).choices(fragments, k=i % 80)))
        for i in range(5000)
    ]
    actual = extract_main_text(make_dataframe(spark, "pages", rows)).collect()
    assert len(actual) == len(rows) and all(
        row.text == " ".join(row.text.split()) for row in actual
    )


def test_threshold_controls_boilerplate_removal(spark, sample_dir):
    pages_df = read_corpus(spark, sample_dir, "pages")
    obfuscated_df = pages_df.withColumn(
        "html", F.regexp_replace("html", r' (class|id)="[^"]*"', ' $1="q7"')
    )
    for row in [
        *extract_main_text(pages_df).collect(),
        *extract_main_text(obfuscated_df).collect(),
    ]:
        article = re.search("<article>(.*)</article>", row.html, re.DOTALL)[1]
        assert row.text == " ".join(
            html.unescape(re.sub("<[^>]*>", " ", article)).split()
        )
    assert all(
        row.text.count("©")
        for row in extract_main_text(pages_df, threshold=0).collect()
    )


def test_extracts_article_with_obfuscated_classes_and_ids(spark):
    def obfuscate_attributes(page):
        return re.sub(
            r'\b(class|id)="([^"]*)"',
            lambda match: f'{match[1]}="q{zlib.crc32(match[2].encode())}"',
            page,
        )

    pages = [
        (1, name, obfuscate_attributes(page))
        for name, (page, text) in CASES.items()
        if "Flood" in text
    ]
    assert [
        row.url
        for row in extract_main_text(make_dataframe(spark, "pages", pages)).collect()
        if FIRST_PARAGRAPH not in row.text
    ] == []


@pytest.mark.parametrize("threshold", [0.25, 0.5, 1.0])
def test_generic_containers_are_selected_by_fused_ratio(spark, threshold):
    def compute_fused_ratio(paragraphs):
        n_chars = sum(map(len, paragraphs))
        return math.sqrt(
            n_chars
            * (1 + n_chars / 200 + "".join(paragraphs).count("."))
            / len(paragraphs)
        )

    def make_random_container():
        word_counts = rng.choices(range(1, 13), k=rng.randint(1, 9))
        return [
            " ".join(rng.choices(["word", "end."], k=n_words))
            for n_words in word_counts
        ]

    rng = random.Random(7)
    pages = [[make_random_container() for _ in range(5)] for _ in range(200)]
    rows = [
        (
            page_id,
            None,
            "".join(
                f'<div class="c{i}"><p>{"<p>".join(container)}</div>'
                for i, container in enumerate(page)
            ),
        )
        for page_id, page in enumerate(pages)
    ]
    for row in extract_main_text(
        make_dataframe(spark, "pages", rows), threshold=threshold
    ).collect():
        max_ratio = max(map(compute_fused_ratio, pages[row.page_id]))
        assert row.text == " ".join(
            " ".join(container)
            for container in pages[row.page_id]
            if compute_fused_ratio(container) >= threshold * max_ratio
        )
