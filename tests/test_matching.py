"""Best matches per user, random splits and link text against plain Python versions."""

from __future__ import annotations

import random
from collections import Counter
from html.parser import HTMLParser

import numpy as np
import pytest
from quarry.operators.text import extract_link_text


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up ratings: one book that most readers have, many ties."""
    rng = random.Random(1)
    rows = {(u, i): float(rng.randint(1, 4)) for u in range(60) for i in rng.sample(range(40), rng.randint(1, 9))}
    rows |= {(u, 0): float(rng.randint(1, 10)) for u in range(50)}
    return rows, spark.createDataFrame([(u, f"b{i:02}", r) for (u, i), r in rows.items()], "user long, item string, rating double")


class _Links(HTMLParser):
    """Links inside open ``div`` elements."""

    def __init__(self) -> None:
        super().__init__()
        self.depth, self.links, self.open = 0, [], False

    def handle_starttag(self, tag, attrs):
        if tag == "div":
            self.depth += 1
        elif tag == "a" and self.depth:
            self.links.append([dict(attrs).get("href", ""), ""])
            self.open = True

    def handle_endtag(self, tag):
        if tag == "div":
            self.depth = max(0, self.depth - 1)
        elif tag == "a":
            self.open = False

    def handle_data(self, data):
        if self.open:
            self.links[-1][1] += data


def test_links_at_any_depth(spark):
    # Made-up pages: nested, unclosed and surplus tags, names that only begin alike.
    rng = random.Random(3)
    parts = ['<div class="x">', "<DIV>", "</div>", "</div >", "<p>", "text ", "<divider>", "<abbr>a</abbr>"]
    page = lambda n: "".join(rng.choice([*parts, f'<a href="/p{i}">link <b>{i}</b></a>']) for i in range(n))
    htmls = ['<div><div><a href="1">one</a></div><a href="2">two</a></div>', None, "", *[page(n) for n in range(60)], page(20_000)]
    rows = [(i, "u", h) for i, h in enumerate(htmls)]
    found = Counter(map(tuple, extract_link_text(
        spark.createDataFrame([*rows, rows[0]], "page_id long, url string, html string")).collect()))
    want = Counter()
    for i, url, html in [*rows, rows[0]]:
        parser = _Links()
        parser.feed(html or "")
        want.update((i, url, href, text) for href, text in parser.links)
    assert found == want and want[0, "u", "2", "two"] == 2
    one = extract_link_text(spark.createDataFrame(rows[:1], "page_id long, url string, html string"), suffix="two")
    assert [r["href"] for r in one.collect()] == ["2"]
