from weblens.llm.html_extraction import extract_main_text, main_text

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t = "</p><p>no";</script></head>
<body class=dark><header>No</header><nav><ul><li>No<li>No</ul></nav><!-- no <p>no</p> -->
<div class="ad-box ad">No</div><article class="ad-free"><header><h1>A &amp; B</h1></header>
<p>First <b>bold</b>&nbsp;text<br>goes
 on<p>Second <span class="ad">no</span>one</p><form>No</form><ul><li>x<li>y</ul><section id="comments"><p>No</section>
last &lt;i&gt;</article><aside>No</aside><footer>No"""


def test_article_without_chrome():
    assert main_text(PAGE, None) == "A & B\nFirst bold text goes on\nSecond one\nx\ny\nlast <i>"


def test_broken_markup_keeps_its_text():
    assert main_text("a < b <p class='x\">c</q> d<", None) == "a < b\nc d<"
    assert main_text("<div><p>one<div>two</div>three", None) == "one\ntwo\nthree"
    assert main_text("<script>never closed <p>no", None) == ""
    assert main_text("", None) == main_text("   ", None) == ""


def test_letters_that_grow_in_lower_case():
    page = "{0}<title>{0}</title>{0}<SCRIPT>var t = '</scripts>'</Script ><p>{0}stanbul</p>"
    assert main_text(page.format("\u0130"), None) == "\u0130\n\u0130\n\u0130stanbul"


def test_only_whole_names_mark_an_element():
    page = """<div class="content no-sidebar"><h2 id="related-work">A</h2><h2 id=search>B</h2><p id="navigation">C</p>
<section id="search"><h2>D</h2></section><h2 class="promo">No</h2><div class="wide sidebar">No</div><div id="menu">No</div></div>"""
    assert main_text(page, None) == "A\nB\nC\nD"


def test_elements_around_the_whole_page_stay():
    article = "<article><p>Long words about it</p></article>"
    assert main_text("<form id=page><p>Long words about it</p><div class=menu>No</div></form><form>No</form>", None) == "Long words about it"
    assert main_text(f"<div class='layout sidebar'><div class=sidebar>No</div>{article}</div>", None) == "Long words about it"
    assert main_text(f"<div class=comments>{article}</div><p>Text</p>", None) == "Text"


def test_markup_that_ends_early():
    assert main_text("<p>a <svg/> b<svg><path d='x'></path></svg> c</p><!-->d<!--->e<!-- no --!>f", None) == "a b c\ndef"
    assert main_text("<div data-x='use class=menu here' title=\"id='ad'\">Text</div>", None) == "Text"


def test_headings_between_varying_blocks_stay_and_pages_may_nest_deeply(spark):
    page = "<div>Our shop</div><h1>Title {0}</h1><h2>Summary</h2><p>Words {0}</p><div>All rights</div>"
    deep = "<div>" * 3000 + "<p>Deep {0}</p>" + "</div>" * 3000
    rows = [(k, f"http://a.example/{k}", page.format(k)) for k in range(6)] + [(10 + k, "http://b.example/", deep.format(k)) for k in range(6)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.main_text for r in got} == {
        **{k: f"Title {k}\nSummary\nWords {k}" for k in range(6)}, **{10 + k: f"Deep {k}" for k in range(6)}}


def test_constant_nodes_are_template_and_varying_slots_content(spark):
    page = "<div id=top>Our shop</div><div id=text><h2>Title {0}</h2><p>Words {0}</p></div><div id=legal>All rights</div>"
    rows = [(k, f"https://Shop.example/{k}", page.format(k), "x") for k in range(8)]
    rows += [(100, "https://other.example/", page.format(1), None), (101, None, None, None), (101, None, None, None)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string, host string"))
    assert got.columns == ["page_id", "url", "host", "main_text"]
    texts = sorted((r.page_id, r.main_text) for r in got.collect())
    assert texts[:8] == [(k, f"Title {k}\nWords {k}") for k in range(8)]
    # A host with one page shows no variation, so nothing of it is template.
    assert texts[8:] == [(100, "Our shop\nTitle 1\nWords 1\nAll rights"), (101, ""), (101, "")]


def test_copies_of_one_page_are_no_template(spark):
    rows = [(k, "http://a.example/", "<p>Same text</p>") for k in range(20)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    assert {r.main_text for r in got.collect()} == {"Same text"}
    assert extract_main_text(got.selectExpr("page_id", "url", "main_text html").limit(0)).count() == 0


def test_text_outside_a_teaser_article_stays(spark):
    page = "<div id=top>Our shop</div><div id=text>Long words about {0} in a plain element</div><article>Teaser {0}</article>"
    rows = [(k, f"http://a.example/{k}", page.format(k)) for k in range(8)]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.main_text for r in got} == {
        k: f"Long words about {k} in a plain element\nTeaser {k}" for k in range(8)}
    # Without other pages of the host, an article counts only if it holds most of the text.
    assert main_text(page.format(1), None) == "Our shop\nLong words about 1 in a plain element\nTeaser 1"
    assert main_text("<div>Our shop</div><article>Long words about it</article>", None) == "Long words about it"
