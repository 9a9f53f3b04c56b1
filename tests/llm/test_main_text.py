"""Main text of made-up web pages."""

import random
from functools import cache

import pytest

from eventide.llm import main_text


@pytest.fixture(scope="module")
def extract(spark):
    def run(pages):
        rows = spark.createDataFrame([(i, url, html, "x", 0) for i, (url, html) in enumerate(pages)],
                                     "page_id bigint, url string, html string, text string, path int")
        found = main_text.extract_main_text(rows, "page_id", "url", "html")
        assert found.columns == ["page_id", "url", "text", "n_chars"]
        texts = {row["page_id"]: row["text"] for row in found.collect()}
        return [texts[i] for i in range(len(pages))]
    return run


def test_marked_articles(extract):
    around = ("<!DOCTYPE html><html><head><title>T</title><script>var t='</p>';</script></head><body class='has-sidebar'>"
              "<header>Site</header><nav><ul><li>Menu</ul></nav><div class='ad'>Buy</div>{}"
              "<aside>More</aside><form>Name <input></form><footer>&copy; 2020</footer></body>")
    pages = {
        "<article><h1>A &amp; B</h1><p>one\n  two<br>three<p><b>four</b>!</article>": "A & B\none two three\nfour!",
        "<article><header><h1>Title</h1></header>Text &lt;b&gt; &eacute;&#8364;</article>": "Title\nText <b> é€",
        "<article>Body<div class='social share-bar'>Tweet</div><section id='comments'><article>Nice!</article></section>"
        "</article>": "Body",
        "<form><article>In a form</article></form>": "In a form",
        "<article></article>": "",
        "<article><p>Cut off &am": "Cut off &am",
        "<article><nav>never closed</article><article>Second</article>": "Second",
        "<article>" + "<p>long text</p>" * 20000 + "</article>": "\n".join(["long text"] * 20000),
    }
    # The same article on every page of a host stays: it is marked.
    found = extract([(f"https://a.example/{i}", around.format(body)) for i, body in enumerate(pages)]
                    + [("https://a.example/x", around.format(next(iter(pages))))] * 2
                    + [(None, None), ("https://a.example/y", ""), (None, around.format("<article>no url</article>"))])
    article = next(iter(pages.values()))
    # An article that holds nothing leaves what stands outside of asides: nothing here.
    assert found == [*pages.values(), article, article, "", "", "no url"]


def test_unmarked_pages_lose_what_the_nearest_page_shares(extract):
    page = "<body><div>Welcome to {}</div><div>{}</div><p>All rights reserved</p></body>".format
    found = extract([
        ("https://b.example/news/1", page("news", "First story</div><div>told at length")),
        ("http://b.example/news/2?page=3", page("news", "Second story")),
        ("https://b.example/shop/1", page("the shop", "A kettle")),
        ("https://b.example/shop/2/", page("the shop", "A lamp")),
        ("https://b.example/shop/2#top", page("the shop", "A lamp")),
        ("https://other.example/news/1", page("news", "Alone on its host")),
        ("https://c.example/1", page("c", "Copied")), ("https://c.example/2", page("c", "Copied"))])
    assert found == ["First story\ntold at length", "Second story", "A kettle", "A lamp", "A lamp",
                     "Welcome to news\nAlone on its host\nAll rights reserved",
                     *["Welcome to c\nCopied\nAll rights reserved"] * 2]


def test_marked_articles_lose_what_most_pages_of_the_host_share(extract):
    article = "<article><h1>Story {0}</h1><p>Follow us everywhere</p><p>Told {0}</p>{1}</article>".format
    quote = "<p>A quoted line</p>"
    told = [("https://d.example/%d" % i, article(i, quote if i < 3 else "")) for i in range(8)]
    # Published on every page with small changes, so most of its lines recur.
    again = [("https://e.example/%d" % i, f"<article><p>One</p><p>Two</p><p>Three</p><p>Edition {i}</p></article>")
             for i in range(8)]
    few = [("https://f.example/%d" % i, article(i, "")) for i in range(3)]
    assert extract(told + again + few) == [
        *[f"Story {i}\nTold {i}" + "\nA quoted line" * (i < 3) for i in range(8)],
        *[f"One\nTwo\nThree\nEdition {i}" for i in range(8)],
        *[f"Story {i}\nFollow us everywhere\nTold {i}" for i in range(3)]]


def test_no_pages(spark):
    none = spark.createDataFrame([], "page_id bigint, url string, html string")
    assert main_text.extract_main_text(none, "page_id", "url", "html").count() == 0


@pytest.mark.parametrize("rows_kept", [1000, 3])
def test_common_lines_are_a_longest_common_subsequence(monkeypatch, rows_kept):
    monkeypatch.setattr(main_text, "ROWS_KEPT", rows_kept)
    rng = random.Random(1)
    for _ in range(300):
        ours, theirs = ([rng.randrange(6) for _ in range(rng.randrange(15))] for _ in range(2))

        @cache
        def longest(i, j):
            if i == len(ours) or j == len(theirs):
                return 0
            return max(longest(i + 1, j), longest(i, j + 1), (ours[i] == theirs[j]) + longest(i + 1, j + 1)
                       if ours[i] == theirs[j] else 0)

        found = [ours[at] for at in sorted(main_text.common_lines(ours, theirs))]
        rest = iter(theirs)
        assert len(found) == longest(0, 0) and all(line in rest for line in found)
