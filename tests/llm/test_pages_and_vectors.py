"""Page and vector operators on small made-up tables with odd rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from quill.llm import boilerplate, main_text, search

PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style></head><body><header><h1>Site name</h1></header>
<nav><ul><li><a href="/a">Home</a></li></ul></nav><div class="cookie-notice">We use cookies on this site.</div>
<div class="content-with-sidebar"><article class="post"><h1>A title &amp; more</h1><p>First   part<br>second <b>part</b>.
<p>With a <a href="x>y">link</a> &lt;i&gt;<aside>See also this</aside><form><label>Your mail</label></form>
<section id="comments"><p>Great post, thanks for writing it!</p></section></article></div>
<script>var a = "<p>no</p>"</script><footer>&copy; Site</footer></body></html>"""


def test_main_text(spark):
    pages = spark.createDataFrame([(1, "u1", PAGE, 0), (2, "u2", None, 0), (3, None, "", 0), (4, "u4", "<nav>x</nav>", 0), (5, "u5", "<p>a<", 0)],
                                  "page_id long, url string, html string, text int")
    got = {r.page_id: r.text for r in main_text.extract_main_text(pages).collect()}
    assert got[1] == "A title & more\nFirst part\nsecond part.\nWith a link <i>"
    assert got[2] == got[3] == got[4] == "" and len(got) == 5


def words(n, name):
    return " ".join(f"{name}{i}" for i in range(n))


# A made-up story with short headings, list items and one-line paragraphs between long ones.
STORY = ["The title", "By someone", words(60, "a"), "What to bring", "A coat", "Two apples", "One map", "He left.", "She stayed.", words(45, "b"), "The end."]
STORY_HTML = "<h1>{}</h1><p>{}</p><p>{}</p><h2>{}</h2><ul><li>{}</li><li>{}</li><li>{}</li></ul><p>{}</p><p>{}</p><p>{}</p><p>{}</p>".format(*STORY)
LINKS = "<div><ul><li><a href='/'>Home</a></li><li><a href='/n'>All news</a></li><li><a href='/c'>Contact</a></li></ul></div>"


def test_story_outside_article_elements_stays_whole():
    tree = main_text.train_tree()
    teasers = "".join(f"<article class='card'><h3><a href='/{i}'>Teaser {i}</a></h3><p>{words(12, 't')}</p></article>" for i in range(4))
    for page in (f"{LINKS}<div>{STORY_HTML}</div>{teasers}", f"{teasers}<div>{STORY_HTML}</div>{LINKS}"):
        assert main_text.main_text(f"<body>{page}</body>", tree).split("\n") == STORY


def test_story_on_a_page_without_article_elements_stays_whole():
    tree = main_text.train_tree()
    for page in (f"{LINKS}<div>{STORY_HTML}</div><div>Made by us</div>", f"{LINKS}{STORY_HTML}{LINKS}"):
        assert main_text.main_text(f"<body>{page}</body>", tree).split("\n") == STORY


def test_short_article_stays_beside_longer_text():
    page = f"<body><article><h1>News</h1><p>{words(30, 'n')}</p></article><div>{words(200, 'o')}</div></body>"
    assert f"News\n{words(30, 'n')}" in main_text.main_text(page, main_text.train_tree())


@pytest.mark.parametrize("page", [
    "<div class='sidebar-layout'><article>{}</article></div>",
    "<div class='nav-open'><article>{}</article></div>",
    "<div class='post comments-open'>{}</div>",
    "<main><div class='legal-article'>{}</div></main>",
    "<form id='aspnetForm'><div class='legal'>{}</div></form><div class='cookie-notice'>We use cookies to make this site work for you.</div>",
    "<article>{}</article><div class='comments'><p>" + words(300, "c") + "</p></div>",
])
def test_names_alone_never_remove_the_story(page):
    assert main_text.main_text(f"<body>{LINKS}{page.format(STORY_HTML)}</body>", main_text.train_tree()).split("\n") == STORY


def test_link_density_decides_inside_an_article():
    others = "<p>Other stories</p>" + "".join(f"<li><a href='/{i}'>Another long story {i}</a></li>" for i in range(4))
    page = (f"<article><h1>Title</h1><section id='social-history'><p>{words(50, 's')}</p></section><p><a href='/buy'>Buy this lamp now</a></p>"
            f"<p>{words(70, 'e')} <a href='/x'>as told</a></p><ul>{others}</ul></article>")
    kept = main_text.main_text(page, main_text.train_tree())
    assert kept.startswith(f"Title\n{words(50, 's')}\n{words(70, 'e')} as told") and "lamp" not in kept and "Another" not in kept


def test_pages_without_rows(spark):
    assert main_text.extract_main_text(spark.createDataFrame([], "page_id long, url string, html string")).count() == 0


def test_site_lines_go(spark):
    rows = [(i, "a.example", f"Menu\nMenu\nown {i}\n\n both") for i in range(10)] + [(20, "b.example", "Menu\nalone"), (21, None, "Menu"), (22, "a.example", None)]
    pages = spark.createDataFrame(rows, "page_id long, site string, body string")
    got = {r.page_key: r for r in boilerplate.drop_site_lines(pages, "page_id", F.col("site"), boilerplate.text_lines(F.col("body"))).collect()}
    assert len(got) == 13
    assert (got[3].text, got[3].n_lines, got[3].n_dropped) == ("own 3", 4, 3)
    assert got[20].text == "Menu\nalone" and got[21].text == "Menu" and got[22].text == ""


def test_search_is_exact_with_ties(spark):
    rng = np.random.default_rng(2)
    vectors = rng.integers(-3, 4, (300, 6))
    rows = [(int(i * 7), [int(x) for x in v]) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    asked = table.where("vec_id % 5 = 0")
    want = set()
    for i in range(0, 300, 5):
        order = sorted((j for j in range(300) if j != i), key=lambda j: (-int(vectors[i] @ vectors[j]), j))[:9]
        want |= {(i * 7, rank, j * 7, int(vectors[i] @ vectors[j])) for rank, j in enumerate(order, 1)}
    for settings in ({}, {"shard_rows": 60, "block_rows": 25}):
        assert {tuple(r) for r in search.nearest_by_product(table, asked, 9, **settings).collect()} == want
    assert search.nearest_by_product(table.limit(0), asked.limit(0), 9).count() == 0
    assert search.nearest_by_product(table.limit(3), table.limit(3), 9).count() == 6
