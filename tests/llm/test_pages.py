"""Article extraction from made-up pages."""

from __future__ import annotations

from quadmill.llm.html_extract import extract_articles, text_blocks

PAGE = """<!DOCTYPE html><html><head><title>no</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<nav><ul><li><a href="/x">Menu {0}</a></li></ul></nav><!-- <p>hidden</p> --><div class="ad">Buy {0}</div>
<article><h1>Title&nbsp;{0} &amp; more</h1><p><b>First <i>par</i>t<br>two<p>Second
  block {0}</p><form>Name <input></form></article>
<div id="comments"><p>Comment {0}</p></div><aside>See also</aside><footer>&copy; site {0}</footer></body></html>"""

PLAIN = "<body><div class='menu'><a href=1>Home</a></div><div><p>Story {0} is told here</p></div><section><p>Same line on all pages</p></section>"


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, article string")


def test_articles(spark):
    rows = [(i, f"http://a.example.com/{i}", PAGE.format(i), "clash") for i in range(5)]
    rows += [(10 + i, f"http://b.example.com/{i}", PLAIN.format(i), None) for i in range(4)]
    rows += [(20, None, None, None), (21, "http://c.example.com/", "", None), (0, "http://a.example.com/0", PAGE.format(0), None)]
    found = [(r.page_id, r.article) for r in extract_articles(pages(spark, rows)).collect()]
    want = [(i, f"Title {i} & more First part two Second block {i}") for i in [0, 0, 1, 2, 3, 4]]
    want += [(10 + i, f"Story {i} is told here") for i in range(4)] + [(20, ""), (21, "")]
    assert sorted(found) == want


def test_old_and_new_layouts_on_one_host(spark):
    old = "<body><div><p>Old story {0}</p></div></body>"
    new = "<body><article><p>New story {0}</p></article><div><p>Beside {0}</p></div></body>"
    rows = [(i, f"http://a.example.com/{i}", (old if i < 4 else new).format(i), None) for i in range(8)]
    found = {r.page_id: r.article for r in extract_articles(pages(spark, rows)).collect()}
    assert found == {i: f"{'Old' if i < 4 else 'New'} story {i}" for i in range(8)}


def test_wrappers_are_no_furniture():
    kept = lambda page: [text for path, text, _ in text_blocks(page) if "!" not in path]
    comments = "<div id=comments><article class=comment><p>Reply</p></article></div>"
    assert kept(f"<body class='single has-sidebar'><article class=share><p>Text</p></article>{comments}</body>") == ["Text"]
    assert kept(f"<form><div id=content-sidebar-wrap><main><p>Text</p>{comments}</main><nav>Menu</nav></div></form>") == ["Text"]
    assert kept("<html><head><title>No</title><body><p>Text</p></body></html>") == ["Text"]
    assert kept("<html><head><meta charset=utf-8><p>Text</p>") == ["Text"]


def test_articles_are_no_notices(spark):
    opening = "In the district court, before the honourable judges of the second chamber, "
    rows = [(i, f"http://a.example.com/{i}", f"<body><article>{opening} case {i}</article></body>", None) for i in range(5)]
    story = "<body><div><p>Story {0}</p></div></body>"
    copied = "<body><div><h2>Copied</h2><pre>One text on three pages</pre></div></body>"
    rows += [(10 + i, f"http://b.example.com/{i}", story.format(i) if i < 4 else copied, None) for i in range(7)]
    found = {r.page_id: r.article for r in extract_articles(pages(spark, rows)).collect()}
    want = {i: f"{opening}case {i}" for i in range(5)} | {10 + i: f"Story {i}" for i in range(4)}
    assert found == want | {14 + i: "Copied One text on three pages" for i in range(3)}


def test_no_pages(spark):
    assert extract_articles(pages(spark, [])).count() == 0


def test_repeated_headings_and_captions_are_text(spark):
    recipe = ("<body><article><h1>Soup {0}</h1><h2>Ingredients</h2><p>Leek and {0} onions</p><figure><figcaption>A bowl</figcaption></figure>"
              "<section class='related-work market-share'><p>Older soups</p></section><div class='related'>Cake</div></article></body>")
    rows = [(i, f"http://a.example.com/{i}", recipe.format(i), None) for i in range(5)]
    found = {r.page_id: r.article for r in extract_articles(pages(spark, rows)).collect()}
    assert found == {i: f"Soup {i} Ingredients Leek and {i} onions A bowl Older soups" for i in range(5)}
