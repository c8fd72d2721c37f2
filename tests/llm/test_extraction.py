import random

import pytest

from joinlens.llm.extraction import common_lines, main_text, page_lines


def test_longest_common_subsequence():
    rng = random.Random(2)
    for _ in range(300):
        a, b = ([rng.randrange(6) for _ in range(rng.randrange(25))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        found = [a[i] for i in sorted(common_lines(a, b))]
        rest = iter(b)
        assert len(found) == best[-1][-1] and all(x in rest for x in found)


def test_lines_of_a_page():
    html = (
        "<html><head><title>t</title><script>var t='</p>';</script></head><body><nav><ul><li>menu</li></ul></nav>"
        "<div class='ad big'>buy</div><article><h1>Title  &amp;\n more</h1><p><b>one<br>two<p>three &lt;x&gt;</p>"
        "<aside>note</aside><div id=comments><p>first!</p></div><p>fo<i>ur</i></p></article><form>name</form><footer>&copy;</footer>"
    )
    assert [t for t, _ in page_lines(html)] == ["Title & more", "one two", "three <x>", "four"]


@pytest.mark.parametrize(
    "html",
    [
        "<div class='content has-sidebar'><article><p>text</p></article></div>",
        "<div class='content sidebar'><main><p>text</p></main></div>",
        "<main><div class='widget'><article>text</article></div><div id=comments><article class='comment-body'>first!</article></div></main>",
        "<form><nav>menu</nav><article>text</article><input><button>go</button></form>",
        "<form id=page><header>site</header><div>text</div><footer>end</footer></form>",
        "<form><input type=hidden><div>text</div></form>",
        "<article><div class='article-header'><h1>text</h1></div><div class='share-buttons'>share</div></article>",
        "<article><div class='header'><h1>text</h1></div><form><p>Name</p><label>mail</label></form></article>",
        "<div class='site-header'>site</div><p>text</p><aside><article>teaser</article></aside><form><p>name",
        "<template><article>unseen</article></template><div>text</div><ul class='nav-menu'><li>home</ul>",
    ],
)
def test_wrappers_keep_the_main_text(html):
    assert [t for t, _ in page_lines(f"<html><body class='no-comments'>{html}")] == ["text"]


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        ("<html><head><title>t</title><body><p>text", ["text"]),
        ("<!DOCTYPE html><title>t</title><meta charset=utf-8><p>text", ["text"]),
        ("<head><link rel=x><style>p{}</style><article>text", ["text"]),
        ("<head>text", ["text"]),
        ("<ul><li class=ad>buy<li>text</ul>", ["text"]),
        ("<p class=ad>buy<div>text</div>", ["text"]),
        ("<table><tr><td class=ad>buy<td>one<tr><td>two</table>", ["one", "two"]),
        ("<table><tr class=ad><td>buy<tbody><tr><td><p>one<table><tr><td>two</table>three</table>", ["one", "two", "three"]),
        ("<dl><dt class=promo>buy<dd>text</dl>", ["text"]),
        ("<ul><li>one<ul><li class=ad>buy</ul>two<li>three</ul>", ["one", "two", "three"]),
        ("<article>Price <span class='share'>of one share</span> fell</article>", ["Price of one share fell"]),
        ("<article><section id=search><h2 id=related>How search works</h2><p>text</p></section><div class=related>more</div></article>", ["How search works", "text"]),
    ],
)
def test_left_out_tags_and_names_in_sentences(html, lines):
    assert [t for t, _ in page_lines(html)] == lines


def test_site_with_names_that_say_nothing(spark):
    # A made-up site: its repeated blocks can be told from the text only by comparing pages.
    page = lambda k, more="": (
        f"<div class=x1>Home</div><article><div class=x2>Written by us</div><h2>On this topic</h2><p>Fact {k}</p><div class=x3>Note {k}{more}</div><p>More {k}</p></article><div class=x4>Call us</div>"
    )
    rows = [(i, f"http://a.example.com/{i:03}", page(i)) for i in range(12)] + [(100, "http://b.example.com/1", page(1)), (101, "http://b.example.com/2", page(1, "!"))]
    got = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"On this topic\nFact {i}\nNote {i}\nMore {i}" for i in range(12))
    assert got[101] == "Written by us\nOn this topic\nFact 1\nNote 1!\nMore 1"


def test_neighbours_lose_shared_lines(spark):
    page = lambda k: f"<div>Welcome</div><div>Text {k}</div><div>Call us</div>"
    rows = [(i, f"http://a.example.com/x/{i:03}", page(i)) for i in range(40)]
    rows += [(50, "http://b.example.com/", page(1)), (51, None, None), (52, "http://[bad", ""), (53, "http://c.example.com/1", "<article><p>same</article>")]
    rows += [(54, "http://c.example.com/2", "<article><p>same</article>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").selectExpr("*", "1 AS host")
    got = {r.page_id: r.text for r in main_text(pages.repartition(7)).collect()}
    assert all(got[i] == f"Text {i}" for i in range(40))
    assert got[50] == "Welcome\nText 1\nCall us" and got[51] == got[52] == "" and got[53] == got[54] == "same"
    assert main_text(pages.limit(0)).count() == 0


def test_copies_keep_their_text(spark):
    page = lambda k: f"<div>Welcome</div><div>Text {k}</div>"
    copies = ["http://a.example.com/1", "https://a.example.com/1", "http://www.a.example.com/1", "http://a.example.com/1?from=mail", "http://a.example.com/1#top"]
    rows = [(i, f"{copies[i % 5]}{i // 5 or ''}", page("one")) for i in range(40)]
    rows += [(50, "http://a.example.com/2", page("two")), (51, "http://a.example.com/2?x", page("two")), (52, "http://a.example.com/3", page("three"))]
    rows += [(60 + i, f"http://b.example.com/?id={i}", page("alone")) for i in range(3)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.text for r in main_text(pages.repartition(7)).collect()}
    assert all(got[i] == "Text one" for i in range(40)) and got[50] == got[51] == "Text two" and got[52] == "Text three"
    assert all(got[60 + i] == "Welcome\nText alone" for i in range(3))
