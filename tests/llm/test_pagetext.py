import pytest
from pyspark.sql import functions as F

from repsheet.llm.pagetext import Page, main_texts, site_branches

KIND = "page_id long, url string, html string"

LABELLED = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body class="has-sidebar">
<header><a href="/">Home</a></header><nav><ul><li>Menu</ul></nav><div id="cookie-notice">We use cookies</div>
<div class="wrapper comments-open"><article class="post-17"><header><h1>Title &amp;  more</h1></header>
<p>First<br>line &eacute;&#33; <b>bold</b>ly<p>Second <script>var x = "</p>"</script>one<div class="advert">Buy</div>
<aside>See also</aside><form><p>Your mail</form><ul><li>a<li>b</ul><footer>Tags</footer>
<section class="comments"><article><p>Nice!</p></article></section></article></div>
<aside>More</aside><footer>&copy; 2024</footer></body></html>"""


def test_labelled_page():
    assert Page(LABELLED).main_text(frozenset()).split("\n\n") == ["Title & more", "First line é! boldly", "Second one", "a", "b"]


@pytest.mark.parametrize("html,want", [
    ("", ""), ("plain &lt;text", "plain <text"), ("<p>a</b>b</p>", "ab"), ("a<![ x[ y ]]>b", "ab"), ("a<p cla", "a"), ("a<!-- b", "a"),
    ("1 < 2 & 3", "1 < 2 & 3"), ("<table><tr><td>a<td>b<tr><td>c</table>", "a\n\nb\n\nc"), ("<p>a<div>b</div>c</p>d", "a\n\nb\n\nc\n\nd"),
    ("<nav>m</nav><main>x<form>y</form></main>z", "x"), ("<form><article>x</article></form>", "x"), ("<p>a&nbsp; b</p>\n", "a b")])
def test_broken_markup(html, want):
    assert Page(html).main_text(frozenset()) == want


def test_layout_without_names_is_found_by_comparing_pages(spark):
    """Made-up pages that mark neither article nor menus: what all pages of a site share goes, at its place only."""
    page = "<div><a>Start</a> <a>About</a></div><div><p>Story {0}</p><p>Start About</p></div><div>Call us: 555</div>"
    rows = [(i, f"https://{'A' if i % 2 else 'a'}.org/{i}", page.format(i)) for i in range(30)]
    rows += [(i, f"http://b.org/{i}", page.format(i)) for i in range(30, 34)]
    pages = spark.createDataFrame(rows, KIND)
    got = {r.page_id: r.text for r in main_texts(pages).collect()}
    assert all(got[i] == f"Story {i}\n\nStart About" for i in range(30))
    # four pages are too few to tell
    assert all(got[i] == f"Start About\n\nStory {i}\n\nStart About\n\nCall us: 555" for i in range(30, 34))
    tree = site_branches(pages.withColumn("site", F.substring("url", -5, 1))).collect()
    assert all(0 <= r.importance <= 1 for r in tree)


def test_copies_of_an_article_stay(spark):
    rows = [(i, "http://a.org", LABELLED) for i in range(40)]
    assert {r.text.split("\n\n")[0] for r in main_texts(spark.createDataFrame(rows, KIND)).collect()} == {"Title & more"}


def test_odd_rows(spark):
    long = "<p>word</p>" * 50_000
    rows = [(1, "http://a.org", None), (1, "http://a.org", None), (None, None, "<p>x"), (3, "no address", ""), (4, "", f"<article>{long}")]
    pages = spark.createDataFrame(rows, KIND).withColumn("text", F.lit(1)).withColumn("site", F.lit("clash"))
    got = sorted(map(tuple, main_texts(pages).collect()), key=str)
    assert [(r[0], r[1], r[3]) for r in got] == [(1, "http://a.org", 0), (1, "http://a.org", 0), (3, "no address", 0), (4, "", 299_998),
                                                 (None, None, 1)]
    assert main_texts(pages.limit(0)).collect() == []
