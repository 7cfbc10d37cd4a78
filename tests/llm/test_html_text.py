import random

import pytest
from pyspark.sql import functions as F

from salesfloor.llm import html_text

# A made-up page with all that an article page has around its text.
PAGE = """<!DOCTYPE html><html><head><title>Not this</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header>Site name</header><nav><ul><li><a href="/">Home</a></li></ul></nav><div class="cookie-notice">We use cookies and
so on and so forth for many words to come</div><!-- ad --><div class="ad">Buy one more of these now</div><article><h1>Title {i}</h1>
<p>First   text &amp; <b>more</b><br>of
it {i}.</p><p>A second paragraph &lt;here&gt; with words.</p><p>End.</p></article><aside>See also</aside>
<section id="comments"><p>I liked reading this very much indeed</p></section><form>Mail <input></form><footer>&copy; us</footer></body></html>"""


def test_article_without_its_surroundings(spark):
    rows = [(i, PAGE.format(i=i)) for i in range(30)] + [(None, None), (40, ""), (41, "<p>cut of"), (42, "plain words")]
    pages = spark.createDataFrame(rows, "page_id long, html string")
    weights = html_text.learn_weights(pages)
    assert weights[html_text.WORD] > 0 > max(w for t, w in weights.items() if t != html_text.WORD and t[0] != "<")
    got = {r[0]: r[1] for r in pages.select("page_id", html_text.extract(F.col("html"), weights)).collect()}
    for i in range(30):
        expected = f"Title {i}\n\nFirst text & more of it {i}.\n\nA second paragraph <here> with words.\n\nEnd."
        assert got[i] == expected
    assert (got[None], got[40], got[41], got[42]) == ("", "", "cut of", "plain words")


def test_empty_table(spark):
    pages = spark.createDataFrame([], "page_id long, html string")
    weights = html_text.learn_weights(pages)
    assert pages.select(html_text.extract(F.col("html"), weights)).count() == 0


TEXT = "<h1>Title</h1><p>Some words of the article.</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div class="site has-sidebar">{TEXT}</div>',
        f'<div class="sidebar"><article>{TEXT}</article></div>',
        f"<form id=all><main>{TEXT}</main></form>",
        f"<form id=all>{TEXT}</form>",
        f'<div><p class="notice">Old<div>{TEXT}</div></div>',
        f'<ul><li class="share">Share<li class="x">{TEXT}</ul>',
        f'<ul><li class="share">Share</ul>{TEXT}',
        f'<table><tr><td class="menu">Home<td>{TEXT}</table>',
        f'<div class="ad">{TEXT}',
        f'<svg/>{TEXT}<svg class="x" /><svg><path d="M0"/></svg>',
        f"<title-bar></title-bar>{TEXT}",
    ],
)
def test_only_the_unwanted_element_is_left_out(page):
    assert html_text.main_text(page, html_text.weights_from({})) == "Title\n\nSome words of the article."


def test_lists_and_links_stay_though_menus_are_full_of_them(spark):
    pages = spark.createDataFrame([(i, PAGE.format(i=i)) for i in range(300)], "page_id long, html string")
    weights = html_text.learn_weights(pages)
    items = "<ul><li>Salt</li><li><a href='/x'>Black pepper</a></li></ul>"
    page = f"<nav><ul><li><a>Home</a></li></ul></nav><article><p>Take these.</p>{items}<p>Stir.</p>{items}</article><footer>Us</footer>"
    expected = "Take these.\n\nSalt\n\nBlack pepper\n\nStir.\n\nSalt\n\nBlack pepper"
    assert html_text.main_text(page, weights) == expected


# A made-up text of three blocks, and the marks that shop pages and blogs put around such a text.
STORY = "<p>One two three four five six.</p><p>Seven eight nine ten.</p>"
PLAIN = "One two three four five six.\n\nSeven eight nine ten."


@pytest.mark.parametrize(
    "page, expected",
    [
        (f"<article><p title=it's>It is.</p>{STORY}</article>", f"It is.\n\n{PLAIN}"),
        (f'<article><p title="a > b" data-x=">">It is.</p>{STORY}</article>', f"It is.\n\n{PLAIN}"),
        (f'<div class="cookie-wall">We would like to store things here</div><article>{STORY}</article>', PLAIN),
        (f'<article>{STORY}</article><div class="user-comments"><div class="comment-body">I liked it</div></div>', PLAIN),
        (f'<article>{STORY}</article><div id=c><article class="comment">I liked it so much</article></div>', PLAIN),
        (f"<main><h1>Head</h1><article>{STORY}</article></main>", f"Head\n\n{PLAIN}"),
        (f"<main><article>{STORY}</article><article>More</article></main>", f"{PLAIN}\n\nMore"),
        (f"<article>{STORY}</article><article>More of this</article>", f"{PLAIN}\n\nMore of this"),
        ("<div>" * 5000 + '<div class="ad">Buy</div>' + STORY + "</div>" * 5000, PLAIN),
        (f'<article><p>Lead.</p><div class="adBox">Buy one and get two more</div>{STORY}</article>', f"Lead.\n\n{PLAIN}"),
        (f"<p>Our shop</p><article>{STORY}</article><p>All rights</p>", PLAIN),
    ],
)
def test_page_shapes(page, expected):
    seen = {(html_text.EDGE, False): 1000, ("/" + html_text.EDGE, False): 1000, (html_text.WORD, True): 100_000}
    assert html_text.main_text(page, html_text.weights_from(seen)) == expected


def test_best_run_equals_a_brute_force_search():
    rng = random.Random(3)
    for _ in range(300):
        scores = [rng.choice((-7, -3, -1, 0, 1, 2, 4)) for _ in range(rng.randint(0, 14))]
        start, end = html_text.best_run(scores)
        spans = [(a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)]
        assert sum(scores[start:end]) == max([0, *(sum(scores[a:b]) for a, b in spans)])


def test_unlisted_kinds_are_learned_from_marked_pages(spark):
    # "zzbox" is in no list; only the pages tell that it is never part of an article.
    box = '<div class="zzbox">Call our shop at any time of the day or night</div>'
    pages = spark.createDataFrame([(i, f"{box}<article>{STORY}</article>") for i in range(50)], "page_id long, html string")
    weights = html_text.learn_weights(pages)
    for page in (f"{box}{STORY}", f"<div>{STORY}{box}</div>", f"<article>{STORY}{box}</article>"):
        assert html_text.main_text(page, weights) == PLAIN
        assert html_text.main_text(page, {html_text.WORD: 1.0}) != PLAIN


def test_pages_can_overrule_the_lists(spark):
    noted = f'<article><div class="notice">{STORY}</div></article>'
    pages = spark.createDataFrame([(i, noted) for i in range(500)], "page_id long, html string")
    assert html_text.main_text(noted, html_text.weights_from({})) == ""
    assert html_text.main_text(noted, html_text.learn_weights(pages)) == PLAIN
