"""Main text of made-up pages."""

from bizlens.llm.html_text import extract, extract_text

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body>
<header>Top <b>bar</b></header><nav><ul><li><a href="/">Home</a></ul></nav><!-- <p>no</p> -->
<div class="{wrap}"><h1>Head &amp; tail</h1><p>One<b> two</b><br>three<p>1 &lt; 2
 &nbsp; ok<script>var x = "</p>";</script><div class="ad box">Buy</div><ul><li>a</li><li>b</li></ul>
<form>Mail</form><section id="comments">First!</section></div>
<aside>Side</aside><footer>&copy; us</footer>"""
TEXT = "Head & tail\n\nOne two three\n\n1 < 2 ok\n\na\n\nb"


def test_article_without_its_surroundings():
    page = PAGE.replace('div class="{wrap}"', "article").replace("</section></div>", "</section></article>")
    assert extract(page, None) == TEXT
    assert extract(page + "</body></html>", "/html/body/article") == TEXT


def test_broken_markup():
    assert extract(None, None) == extract("", "x") == extract("<p", None).strip("<p") == ""
    assert extract("a < b <p title='x>y'>c</p></div></div>d<!-- open", None) == "a < b\n\nc\n\nd"
    assert extract("<div>" * 3000 + "deep", None) == "deep"


def test_head_without_an_end():
    for head in ("<head><title>T</title><style>p{}</style>", "<head><meta name=a><title>T</title></head>",
                 "<head><title>T", "<title>T</title>"):
        assert extract(f"<html>{head}<body><p>text<script>'</head>'</script></body></html>", None) == "text"
    assert extract("<head><title>T</title><link rel=x><p>text<script>'</head>'</script>more", None) == "textmore"


def test_names_of_outer_containers_drop_no_text():
    for body in ("<body class='has-sidebar'><p>text", "<body class='custom-header-image'><article class='share'>text",
                 "<body><a>Skip</a><div class='sidebar-wrap'><main id='nav-target'>text</main></div>",
                 "<div class='page no-comments'><p>text</p><div class='left-sidebar'>links</div></div>",
                 "<div class='sidebar-layout'><nav>Home</nav><p>text</p><footer>us</footer></div>",
                 "<div class='sidebar-wrap'><article>text</article></div><p>x</p>",
                 "<article>text</article><div class='sidebar'><article>teaser</article></div>",
                 "<p>text</p><div id='comments'><article>first!</article></div>"):
        assert extract(f"<html>{body}", None) == "text"


def test_template_finds_the_slot_without_an_article(spark):
    page = PAGE.replace("{wrap}", "post")
    rows = [(k, "http://a.com/", page.replace("One", f"One {k}") + "<div class='x'>tail</div>", "clash")
            for k in range(6)]
    rows += [(10, None, None, ""), (11, "http://b.com", "<p>alone</p>", ""), (11, "http://b.com", "<p>alone</p>", "")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, main string")
    found = [(r.page_id, r.text, r.n_chars) for r in extract_text(pages).orderBy("page_id").collect()]
    want = [TEXT.replace("One", f"One {k}") for k in range(6)]
    assert found == [(k, t, len(t)) for k, t in enumerate(want)] + [(10, "", 0), (11, "alone", 5), (11, "alone", 5)]
    assert extract_text(pages.limit(0)).count() == 0


def test_content_tells_the_slot_of_pages_without_names(spark):
    """Ten made-up pages of bare divisions: site name, advert, article with a notice, contact."""
    page = ("<body><div><h1>Site</h1></div><div>Buy {k} now</div><div><h1>Title {k}</h1><div><p>{text}</p></div>"
            "<div>Read our terms</div><ul><li>same</li></ul></div><div>Write to us</div></body>")
    texts = [f"Story {k} " * 20 for k in range(9)] + [""]
    rows = [(k, "http://a.com/", page.format(k=k, text=text)) for k, text in enumerate(texts)]
    found = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text.split("\n\n") for r in found} == {
        k: list(filter(None, [f"Title {k}", text.strip(), "same"])) for k, text in enumerate(texts)}


def test_an_empty_article_has_no_text():
    assert extract("<div class='ad'>Buy</div><article></article><div>more</div>", None) == ""
    assert extract("<body><div>Buy</div><div></div></body>", "/body/div[2]") == ""
