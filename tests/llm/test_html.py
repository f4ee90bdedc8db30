"""Tests for HTML parsing, hierarchical decoding, and the default extractor on held-out pages."""

from itertools import product

import numpy as np
import pytest
from hirelake.llm.html.dom import Nodes
from hirelake.llm.html.extractor import decode
from hirelake.llm.queries import main_text

# One article wrapped in the boilerplate of three sites. All content is synthetic.
TITLE = "Harbour ferry returns after repairs"
ARTICLE_PARAGRAPHS = [
    "The old ferry crossed the harbour again on Monday, four months after a storm tore off its "
    "ramp. About two hundred people waited on the pier, some of them since dawn.",
    "Engineers replaced the ramp, both winches and most of the wiring. The work cost less than "
    "feared, the council said, because the hull was sound.",
    "Fares stay the same.",
]
BODY_HTML = "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE_PARAGRAPHS)
LINKS_HTML = "<ul>" + "<li><a href='/x'>Local news</a></li>" * 5 + "</ul>"
COMMENT_HTML = (
    "<p>I took that ferry every day as a child, and I am very glad to see it back.</p>"
)
SAMPLE_PAGES = [
    f"""<header><h1>The Daily Tide</h1><nav>{LINKS_HTML}</nav></header>
    <div class=cookie-banner>We use cookies to improve this site. <button>Fine</button></div>
    <main><article><h1>{TITLE}</h1>{BODY_HTML}<div class=ad>Boats for sale, at half price.</div>
    <section class=comments><h3>Comments</h3>{COMMENT_HTML * 9}</section></article></main>
    <aside><h2>About us</h2><p>We have reported on this town since 1921.</p></aside>
    <footer>All rights reserved.</footer>""",
    f"""<div id=topMenu>{LINKS_HTML}</div><div id=wrap><div class=storyBody><h1>{TITLE}</h1>{BODY_HTML}</div>
    <form><p>Get our letter every week, free of charge.</p><input></form>
    <div id=sidebar><p>Sunny today, with light wind from the west.</p>{LINKS_HTML}</div></div>
    <div class=footer><p>Published by the Daily Tide.</p></div>""",
    f"""<div class=a1>{LINKS_HTML}</div><div class=b2><div class=c3><h1>{TITLE}</h1>{BODY_HTML}</div>
    <div class=d4><h3>More</h3>{LINKS_HTML}</div></div><div class=e5>Made in the harbour town.</div>""",
]


def blocks(html):
    return [text for text in Nodes([html]).texts if text]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a &amp;amp; b&nbsp;&#x263A;\n c</p>", ["a &amp; b ☺ c"]),
        (
            "<p>un<b>bro</b>ken <i>and</i> <i>spaced<p>next",
            ["unbroken and spaced", "next"],
        ),
        ("a<br>b<br> <br>c<hr>d", ["a b", "c", "d"]),
        (
            '<title>t</title><script>x="</p>"</SCRIPT><style>p{}</style>a<!-- <p>b -->c',
            ["ac"],
        ),
        ("<a title='1 > 0' href=x>link</a> 1 < 2", ["link 1 < 2"]),
        (
            "<p hidden>a<p style='display: none'>b</p><p title='a hidden b'>c<svg>d</svg>",
            ["c"],
        ),
        ("<ul><li>a<li>b</ul></div></p><table><tr><td>c<td>d", ["a", "b", "c", "d"]),
        ("a<!-- never closed <p>b", ["a"]),
        pytest.param(
            "&#" + "9" * 5_000 + ";", ["\N{REPLACEMENT CHARACTER}"], id="huge reference"
        ),
    ],
)
def test_parser_extracts_visible_blocks(html, expected):
    assert blocks(html) == expected


@pytest.mark.parametrize("seed", range(20))
def test_decode_returns_highest_scoring_consistent_labels(seed):
    nodes = Nodes(["<div><p>a</p>b<div></div></div><ul><li>c<li>d</ul>"])
    num_nodes = len(nodes.parents)
    log_odds = np.random.default_rng(seed).normal(size=num_nodes)

    def is_consistent(mask):
        parents = {nodes.parents[node] for node in range(1, num_nodes) if mask[node]}
        return parents == {
            node for node in range(num_nodes) if mask[node] and not nodes.texts[node]
        }

    expected = max(
        filter(is_consistent, product([False, True], repeat=num_nodes)),
        key=log_odds.dot,
    )
    assert tuple(decode(nodes, log_odds)) == expected
