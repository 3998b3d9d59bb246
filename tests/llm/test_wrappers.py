"""Wrappers of made-up hosts, whose pages' texts are known."""

import json
import os
import random
import re

import pytest

from folioweek.llm.wrappers import align, extract_text, main_text, read_page, reading_guide


def guide_of(pages):
    wrapper = read_page(pages[0])
    for page in pages[1:]:
        wrapper = align(wrapper, read_page(page))
    return reading_guide(json.loads(json.dumps(wrapper)))


def texts(pages):
    return [main_text(p, guide_of(pages)) for p in pages]


def test_repeats_options_and_slots():
    a = read_page("<ul><li>x</ul><p>one<p>same")
    b = read_page("<ul><li>x<li>y<li>z</ul><h2>new</h2><p>two<p>same<p>more")
    ul, h2, *paragraphs = align(a, b)
    assert [e[0] for e in ul[2]["ul"]] == [1] and h2[1] == 1
    assert [e[:2] for e in paragraphs] == [[0, 0], [1, 0]]
    assert paragraphs[0][2]["p"][0][2][""][0] is None


def test_article_without_its_surroundings():
    page = """<!DOCTYPE html><body class="has-sidebar"><header><h1>Site</h1></header><nav><a href=/>Home</a></nav>
    <!-- <p>old</p> --><script>if (a < b) document.write("<p>no</p>")</script><div class="cookie-notice">We use cookies</div>
    <article class="post"><header><h1>T&eacute;a &amp;amp; more</h1></header><p>One<b>two</b>&nbsp; three<br>4 &lt; 5 < 6<p title="a > b">Next
    <aside>Read also</aside><div class="comments"><article class="comment">First!</article></div><ul><li>a<li>b</ul></article>
    <form>Search</form><footer>&copy; us</footer>"""
    want = "Téa &amp; more Onetwo three 4 < 5 < 6 Next a b"
    assert texts([page]) == [want]
    assert texts([page, page.replace("Next", "Last"), "<p>Only this</p>"]) == [want, want.replace("Next", "Last"), "Only this"]


def test_template_text_of_pages_without_named_elements():
    """What all pages of a host say in the same place is not their text; nor are lists of links."""
    r = random.Random(1)
    bodies = [["".join(r.choices("abc def ", k=40)).strip() for _ in range(r.randint(1, 6))] for _ in range(9)]
    pages = [
        f"<table><tr><td>Welcome to us<td><a href=x>{r.random()}</a></table>" + "".join(f"<p>{b}</p>" for b in body) + "<h6>All rights reserved</h6>"
        for body in bodies
    ]
    assert texts(pages) == [" ".join(" ".join(b).split()) for b in bodies]


def test_whole_table_against_its_articles(spark):
    pages = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001", "pages.parquet"))
    for row in extract_text(pages).collect():
        article = re.search(r"<article>(.*?)(</article>|\Z)", row["row"]["html"], re.S)[1]
        words = re.sub("<[^>]*>", " ", article.replace("<b>", "")).replace("&amp;", "&").split()
        assert row["text"] == " ".join(words)


def test_odd_rows(spark):
    rows = [(1, "http://A.example/x", "<p>a</p>", "w"), (1, "http://a.example/x", "<p>a</p>", "w"), (None, None, None, None), (2, "", "", "h"), (3, "no host", "<div " * 500 + "x", "")]
    pages = spark.createDataFrame([*rows, (4, "x://deep", "<div>" * 3000 + "down", "")], "page_id long, url string, html string, `host.text` string")
    got = {(r["row"]["page_id"], r["text"]) for r in extract_text(pages).collect()}
    assert {(1, "a"), (None, ""), (2, ""), (4, "down")} <= got and len(got) == 5
    assert extract_text(pages.where("false")).collect() == []


@pytest.mark.parametrize("seed", range(20))
def test_wrappers_fit_all_their_pages(seed):
    """Random pages of nested elements: no text is lost in alignment."""
    r = random.Random(seed)

    def element(depth):
        tag = r.choice(["div", "section", "p", "ul"]) if depth < 4 else "p"
        inner = "".join(element(depth + 1) for _ in range(r.randint(0, 3))) if tag != "p" else ""
        return f"<{tag}>{r.randint(0, 9)}{inner}</{tag}>"

    pages = ["<article>" + element(0) + element(0) + "</article>" for _ in range(12)]
    assert texts(pages) == [" ".join(re.findall(r"\d", p)) for p in pages]
