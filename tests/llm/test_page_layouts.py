"""Pages written by hand in layouts that web sites use; each must come out exactly."""

import time

import pytest

from aptdeals.llm import html_text

MENU = '<nav class="menu"><ul><li><a href="/">Home</a><li><a href="/news">News</a></ul></nav>'
FOOT = '<footer><p>&copy; 2024 The Harbour Post</p><a href="/terms">Terms of use</a></footer>'
STORY = "The old bridge opened again on Monday after two years of repairs, and the first trams crossed it at dawn."
MORE = "Engineers replaced four hundred bolts, and the city expects the new deck to last for sixty years."

#: Name of the layout: (what stands in the body, the lines of its main text).
LAYOUTS = {
    "title in a header of the article": (
        f"{MENU}<article><header><h1>Bridge opens</h1><p>By the city desk</p></header><p>{STORY}</p><p>{MORE}</p></article>{FOOT}",
        ["Bridge opens", "By the city desk", STORY, MORE],
    ),
    "table with short cells": (
        f"{MENU}<article><h1>Bridge in figures</h1><p>{STORY}</p><table><tr><th>Part</th><th>Number</th></tr>"
        f"<tr><td>Bolts</td><td>400</td></tr></table><p>{MORE}</p></article>{FOOT}",
        ["Bridge in figures", STORY, "Part", "Number", "Bolts", "400", MORE],
    ),
    "definition list": (
        f"{MENU}<main><h1>Words of the trade</h1><p>{STORY}</p><dl><dt>Deck</dt><dd>The part that carries the road.</dd>"
        f"<dt>Pier</dt><dd>A support in the river.</dd></dl></main>{FOOT}",
        ["Words of the trade", STORY, "Deck", "The part that carries the road.", "Pier", "A support in the river."],
    ),
    "readers' comments under a heading": (
        f"{MENU}<article><h1>Bridge opens</h1><p>{STORY}</p><p>{MORE}</p></article>"
        f'<section class="comments"><h2>2 comments</h2><div class="comment"><p>I crossed it this morning and it was lovely.</p></div>'
        f'<div class="comment"><p>About time, too.</p></div></section>{FOOT}',
        ["Bridge opens", STORY, MORE],
    ),
    "comments inside the article": (
        f'<article class="post"><h1>Bridge opens</h1><p>{STORY}</p><p>{MORE}</p><div id="comments"><h3>1 comment</h3>'
        f"<ul><li><p>Well done to everybody who worked on it.</p></li></ul></div></article>{FOOT}",
        ["Bridge opens", STORY, MORE],
    ),
    "picture with a caption": (
        f'{MENU}<article><h1>Bridge opens</h1><figure><img src="a.jpg"><figcaption>The first tram at dawn.</figcaption></figure><p>{STORY}</p></article>{FOOT}',
        ["Bridge opens", "The first tram at dawn.", STORY],
    ),
    "blocks named by classes only": (
        f'<div class="navbar"><a href="/">Home</a> <a href="/a">About</a></div><div class="post-content"><h1>Bridge opens</h1><p>{STORY}</p><p>{MORE}</p></div>'
        f'<div class="sidebar"><h3>Most read</h3><ul><li>Ferry strike ends</li><li>Rain again</li></ul></div><div class="footer">All rights reserved</div>',
        ["Bridge opens", STORY, MORE],
    ),
    "advert and sign-up form between paragraphs": (
        f'<header class="masthead"><p>The Harbour Post</p></header><article><h1>Bridge opens</h1><p>{STORY}</p><div class="advert"><p>Buy fine boots today!</p></div>'
        f'<form class="newsletter"><label>Your address</label><input><button>Sign up</button></form><p>{MORE}</p></article>{FOOT}',
        ["Bridge opens", STORY, MORE],
    ),
    "subheadings, quotation and list": (
        f"{MENU}<article><h1>Bridge opens</h1><p>{STORY}</p><h2>What changed</h2><ol><li>New bolts</li><li>New rails</li></ol>"
        f"<blockquote>It will outlive us all.</blockquote><p>{MORE}</p></article>{FOOT}",
        ["Bridge opens", STORY, "What changed", "New bolts", "New rails", "It will outlive us all.", MORE],
    ),
    "cookie notice before everything": (
        f'<div class="cookie-consent"><p>We use cookies to make this site better for you.</p><button>Accept</button></div>{MENU}'
        f"<main><article><h1>Bridge opens</h1><p>{STORY}</p></article></main><aside><h3>Related</h3><p>How the bridge was built in the first place.</p></aside>{FOOT}",
        ["Bridge opens", STORY],
    ),
}


@pytest.fixture(scope="module")
def model():
    return html_text.train()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts(model, layout):
    body, wanted = LAYOUTS[layout]
    blocks = html_text.page_blocks(f"<html><head><title>Bridge opens - The Harbour Post</title></head><body>{body}</body></html>")
    assert [text for (text, _), main in zip(blocks, model.label([blocks])[0]) if main] == wanted


def test_time_follows_the_length_of_a_page():
    """Tags that are never closed, and closing tags without an opening one."""
    times = []
    for repeats in (20_000, 40_000):
        start = time.process_time()
        blocks = html_text.page_blocks("<div class='part'>some words</section>" * repeats)
        times.append(time.process_time() - start)
        assert len(blocks) == repeats
    assert times[1] < 3.5 * times[0]
