"""Test HTML stripping against known cases and Python's built-in HTML parser."""

from __future__ import annotations

import html
import random
from html.entities import html5
from html.parser import HTMLParser

from tests.samples import evaluate
from tomescope.functions.markup import decode_entities, strip_html
from tomescope.functions.text import WHITESPACE

# Synthetic HTML fragments, including deliberate edge cases.
FRAGMENTS = [
    "text",
    "two  words",
    " ",
    "\n",
    "é📦",
    "1 < 2",
    "<3",
    "a > b",
    "& ",
    "&amp;",
    "&amp;lt;",
    "&nbsp;",
    "&#32;",
    "&#x41;",
    "&lt;b&gt;",
    "<p>",
    "</p>",
    "<BR/>",
    '<a href="x>y">',
    "<a title='it\"s > that'>",
    "<img alt=it's>",
    "<!-- <b>hidden</b> -->",
    "<!DOCTYPE html>",
    '<?xml version="1.0"?>',
    "<script>if (a<b) x='</p>'</script>",
    '<STYLE type="text/css">p > b {}</STYLE>',
    "<scripture>",
    '<script src="x"/>',
]


class VisibleTextParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.pieces = []

    def handle_data(self, data):
        if self.cdata_elem is None:
            self.pieces[-1:] = ["".join(self.pieces[-1:]) + data]

    def end_piece(self, *_):
        self.pieces.append("")

    handle_starttag = handle_endtag = handle_comment = handle_decl = handle_pi = (
        end_piece
    )


def extract_visible_text(page: str) -> str:
    parser = VisibleTextParser()
    parser.feed(page)
    parser.close()
    return " ".join(filter(None, (piece.strip(WHITESPACE) for piece in parser.pieces)))


def test_strip_html_handles_known_cases(spark):
    cases = {
        None: None,
        "": None,
        "<br><!-- x -->": "",
        "a<b>c</b>": "a c",
        "<p> keeps  inner\nspace&nbsp;</p>": "keeps  inner\nspace",
        "&amp;lt;": "&lt;",
        "R&D &unknown; &#; &": "R&D &unknown; &#; &",
        "ends <b": "ends",
        'a</p title="x>y">b': "a b",
        "a<style>p {}</style title='x>y'>b": "a b",
    }
    assert evaluate(spark, strip_html, list(cases)) == list(cases.values())


def test_strip_html_matches_html_parser_on_random_pages(spark):
    rng = random.Random(1)
    pages = ["".join(rng.choices(FRAGMENTS, k=rng.randint(1, 12))) for _ in range(3000)]
    assert dict(zip(pages, evaluate(spark, strip_html, pages))) == {
        page: extract_visible_text(page) for page in pages
    }


def test_decode_entities_matches_html_unescape_for_named_and_numeric_entities(spark):
    code_points = [0, 65, 128, 129, 151, 160, 0xD800, 0xFEFF, 0x1F4E6, 0x110000, 10**30]
    texts = (
        [f"&{name}" for name in html5]
        + [f"&#{n};" for n in code_points]
        + [f"&#X00{n:x};" for n in code_points]
    )
    assert evaluate(spark, decode_entities, texts) == [
        html.unescape(text) for text in texts
    ]


def test_strip_html_does_not_fail_or_hang_on_long_malformed_pages(spark):
    pages = [
        fragment * 100_000
        for fragment in ("<a ", '<a b="', "<!--", "<script>", "<i>", "< ", " ", "&")
    ]
    results = evaluate(spark, strip_html, [f"start{page}" for page in pages])
    assert all(result.startswith("start") for result in results)
