"""Main text of web pages.  All pages in these tests are made up for the test."""

from stageline.llm.main_text import extract, main_text

STORY = "The river rose again on Monday, and the mill stood still."


def test_marked_article_is_kept_whole():
    page = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style></head><body><header>Site name</header>
    <nav><ul><li><a href="/a">News</a></li></ul></nav><div class="ad">Buy two, get three, pay four, today.</div>
    <article><header><h1>Flood &amp; mill</h1></header><p><b>{STORY}<br>Then it<!-- x --> fell.<p>Short.</p>
    <ul><li>One <i>by</i> one<li>Two</ul><div class="share-bar"><a href="#">Tweet</a></div>
    <script>var t = "</p>";</script><p>Caf&eacute;&nbsp; 5 &lt; 6</p></article>
    <section id="comments"><article class="comment"><p>{STORY} {STORY}</p></article></section>
    <footer>&copy; 2025</footer></body></html>"""
    want = ["Flood & mill", f"{STORY} Then it fell.", "Short.", "One by one", "Two", "Café 5 < 6"]
    assert main_text(page) == "\n".join(want)


def test_article_without_marks_is_found_by_its_paths():
    body = "".join(f"<div>{STORY} It was day {i}, they said.</div>" for i in range(5))
    page = f"""<body><div id=top><span>Our site</span></div><table><tr><td><a href=a>Home</a><td><a href=b>Shop</a></table>
    <div id=x><h2>Water</h2>{body}<div>End.</div></div><div class="side-bar sidebar">{STORY}</div><div>Imprint</div></body>"""
    lines = main_text(page).split("\n")
    assert lines[0] == "Water" and lines[-1] == "End." and len(lines) == 7


def test_main_element_and_inner_article():
    page = f"<main><div>Path / to / page</div><article><p>{STORY}</article></main>"
    assert main_text(page) == STORY
    assert main_text(f"<main><p>{STORY}</p><form>Your name</form></main>") == STORY


def test_odd_pages():
    for page in (None, "", "   ", "<html></html>", "<article></article><footer>x</footer>", "<!-- open", "<script>never closed"):
        assert main_text(page) == ""
    assert main_text("just a line") == "just a line"
    assert main_text("<p>cut off &am") == "cut off &am"
    assert main_text('<article><p>one word<p class="x') == "one word"
    deep = "<div>" * 3000 + "deep" + "</div>" * 3000
    assert main_text(deep) == "deep"
    long = "<article>" + f"<p>{STORY}</p>" * 30000 + "</article>"
    assert main_text(long) == "\n".join([STORY] * 30000)


def test_table_of_pages(spark):
    rows = [(1, f"<article>{STORY}</article>", "a"), (1, f"<article>{STORY}</article>", "a"), (None, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, html string, main_text string")
    found = extract(pages).select("row.page_id", "row.main_text", "main_text").toDF("id", "old", "new").collect()
    assert sorted(map(tuple, found), key=str) == sorted([(1, "a", STORY), (1, "a", STORY), (None, None, "")], key=str)
    assert extract(pages.limit(0)).count() == 0
