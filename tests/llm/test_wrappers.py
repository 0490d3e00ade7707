"""Wrappers and main texts of small made-up pages."""

from __future__ import annotations

import time

from panelspark.llm import wrappers

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p><p>no";</script></head><body>
<header>Site</header><nav><ul><li><a href="/a">A</a></li><li>B</li></ul></nav><!-- <p>no</p> --><div class="ad">Buy</div>{body}
<section id="comments"><p>First!</p></section><footer>&copy; x</footer></body></html>"""


def test_article_blocks(spark):
    body = """<article><header><h1>A &amp; B</h1></header><p>One <b>bold</b>
      word&nbsp;more.<p><b>Open.<br><p title="a > b">x<br>y</p><div class="share">Share</div><ul><li>i<li>j</ul>
      <form>mail</form><script>no()</script>&lt;p&gt; &am</article>"""
    expected = "A & B\nOne bold word more.\nOpen.\nx y\ni\nj\n<p> &am"
    rows = [(1, "http://h.com/1", PAGE.format(body=body), "c"), (2, "http://h.com/2", PAGE.format(body="<article><p>Z</p></article>"), "c"),
            (3, None, PAGE.format(body=body)[:-30], "c"), (4, "http://h.com/4", None, "c"), (5, "http://h.com/5", "", "c"),
            (6, "http://h.com/6", "plain text", "c"), (6, "http://h.com/6", "plain text", "c")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    for limit in (16_000_000, -1):  # the second joins by host instead
        got = sorted((r.page_id, r.text, r.n_chars) for r in wrappers.main_texts(pages, limit).collect())
        texts = [expected, "Z", expected, "", "", "plain text", "plain text"]
        assert got == [(r[0], t, len(t)) for r, t in zip(rows, texts)]
    assert wrappers.main_texts(pages.limit(0)).count() == 0


def test_without_an_article_element():
    body = "<div class='box'><div class='text'><h2>Head</h2>" + "<p>Some longer paragraph of text.</p>" * 4 + "</div></div>"
    text = wrappers.extract(PAGE.format(body=body), None)
    assert text == "\n".join(["Head"] + ["Some longer paragraph of text."] * 4)


def test_alignment_finds_slots_options_and_repeats():
    a = wrappers.wrapper_of("<div><h1>Same</h1><p>one</p><p>two</p></div>")
    b = wrappers.wrapper_of("<div><h1>Same</h1><img><h2>Extra</h2><p>three</p></div>")
    div = wrappers.align(a, b)[4][0]
    assert [(x[0], x[1], x[2]) for x in div[4]] == [("h1", False, False), ("h2", True, False), ("p", False, True)]
    assert div[4][0][4][0][4] == "Same" and div[4][2][4][0][4] is None


def test_wrappers_do_not_grow_with_the_pages():
    page = lambda n: "<div>" + "".join(f"<p id='p{n + i}'>x</p> text <ul><li>y</ul>" for i in range(n)) + "</div>" * n
    merged = wrappers.wrapper_of(page(3))
    for n in range(4, 40):
        merged = wrappers.align(merged, wrappers.wrapper_of(page(n)))
    assert [x[0] for x in merged[4][0][4]] == ["p", "#", "ul"]
    deep = "<div>" * 5000 + "inside" + "</div>" * 5000
    assert wrappers.extract(deep, None) == "inside"


def test_ids_made_of_words_do_not_add_items():
    words = "early late first last north south red blue".split()
    page = lambda a: f"<article id='{a}-page'><h2 id='{a}-life'>{a}</h2><p>Text</p></article>"
    merged = wrappers.wrapper_of(page("some"))
    for word in words:
        merged = wrappers.align(merged, wrappers.wrapper_of(page(word)))
    assert [x[0] for x in merged[4]] == ["article"] and [x[0] for x in merged[4][0][4]] == ["h2", "p"]


def test_texts_of_the_template_are_left_out(spark):
    page = """<body><header><b>Site</b></header><div><ul><li>Home</li><li>About</li></ul><div>We use <i>your</i> data.</div>
      <header><h1>Title {0}</h1></header><p>Lead {0}</p><div><p>Long text {0} about <b>your</b> things.</p><ul><li>Point {0}</li></ul></div></div></body>"""
    words = ["one", "two", "three", "four"]
    rows = [(i, f"http://h.com/{i}", page.format(w)) for i, w in enumerate(words)]
    rows += [(10 + i, f"http://copies.com/{i}", page.format("x")) for i in range(4)]  # one page four times shows no template
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r.text for r in wrappers.main_texts(pages).collect()}
    for i, w in enumerate(words):
        assert got[i] == f"Title {w}\nLead {w}\nLong text {w} about your things.\nPoint {w}"
    assert got[10] == got[13] == "Home\nAbout\nWe use your data.\nTitle x\nLead x\nLong text x about your things.\nPoint x"


def test_a_marked_title_is_not_the_article():
    body = "<h1 class='article-title'>Title</h1><p class='story-date'>May</p><div class='content'><p>A much longer text.</p><p>More of it.</p></div>"
    assert wrappers.extract(PAGE.format(body=body), None) == "Title\nMay\nA much longer text.\nMore of it."


def test_nothing_beside_the_longest_element_is_lost():
    body = "<div><h1>Title</h1><p>Lead</p><div><h2>Part</h2>" + "<p>Some longer paragraph of text.</p>" * 9 + "<ul><li>Point</ul></div></div>"
    expected = ["Title", "Lead", "Part", *["Some longer paragraph of text."] * 9, "Point"]
    assert wrappers.extract(PAGE.format(body=body), None).split("\n") == expected


def test_a_button_within_a_sentence_does_not_cut_it():
    text = wrappers.extract("<div><div>One <span class='share'>Share<div>it</div></span> sentence.</div><p>Two.</p></div>", None)
    assert text.replace("\n", " ") == "One sentence. Two."
    assert wrappers.extract("<p>One <span class='share'>Share</span> sentence.</p>", None) == "One sentence."


def test_class_names_of_a_whole_page_do_not_empty_it():
    text = "<h1>Title</h1><p>Some longer paragraph of text.</p><p>More.</p>"
    expected = "Title\nSome longer paragraph of text.\nMore."
    menu = "<nav><a href='/'>" + "A long menu. " * 20 + "</a></nav><div class='comments'><p>" + "First! " * 40 + "</p></div>"
    for names in ("no-sidebar", "with-sidebar wide", "has-header-image", "widget", "page-header"):
        assert wrappers.extract(f"<body class='{names}'>{text}{menu}</body>", None) == expected
        assert wrappers.extract(f"<body><div class='{names}'>{text}{menu}</div></body>", None) == expected
    controls = "<select><option>One</select><button>Send</button><textarea>x</textarea>"
    assert wrappers.extract(f"<body><form id='all'>{text}{controls}{menu}</form><footer>End</footer></body>", None) == expected
    assert wrappers.extract(f"<body>{text}<form><p>Your address, please, and your name</p></form></body>", None) == expected


def texts_of(spark, pages):
    rows = [(i, f"http://h.com/{i}", page) for i, page in enumerate(pages)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.text for r in wrappers.main_texts(frame).orderBy("page_id").collect()]


def test_wrappers_decide_within_articles_and_keep_recurring_headings(spark):
    words = ["one", "two", "three", "four"]
    inside = """<h1>Soup {0}</h1><p>Ad of the day</p><h2>Ingredients</h2><p>Water of kind {0}, salt of kind {0}, and a lot of time.</p>
                <h2>Method</h2><p>Boil {0} for long, until all of it is soft. Then wait, and eat it slowly.</p><h2>See also</h2>"""
    expected = "Soup {0}\nIngredients\nWater of kind {0}, salt of kind {0}, and a lot of time.\nMethod\nBoil {0} for long, until all of it is soft. Then wait, and eat it slowly."
    for page in (f"<body><article>{inside}</article></body>", f"<body><div>{inside}</div></body>"):
        assert texts_of(spark, [page.format(w) for w in words]) == [expected.format(w) for w in words]
        assert "Ad of the day" in wrappers.extract(page.format("one"), None)  # no wrapper, no template


def test_near_copies_of_an_article_keep_their_text(spark):
    pages = [f"<article><h1>Title</h1><p>The same long text on every page.</p><p>Part {w}</p></article>" for w in "abcd"]
    assert texts_of(spark, pages)[0] == "Title\nThe same long text on every page.\nPart a"


def test_distinct_classes_do_not_add_items():
    word = lambda i: "".join(chr(97 + int(d)) for d in str(i))
    page = lambda i: f"<div class='post {word(i)}'><x-{word(i)}><h2 class='{word(i)}{i}'>T</h2></x-{word(i)}><p class='q{word(i)}'>Text {i}</p></div>"
    merged = wrappers.wrapper_of(page(0))
    for i in range(1, 3000):
        merged = wrappers.align(merged, wrappers.wrapper_of(page(i)))
    assert len(str(merged)) < 1000


def test_broken_markup_takes_linear_time():
    begin = time.time()
    for part in ("<a ", "<!", "<b>", "<div>", "<a '", "<script ", "<p><b>x", "</b>"):
        wrappers.extract(part * (300_000 // len(part)), None)
    assert time.time() - begin < 20
