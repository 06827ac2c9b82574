"""Main text of made-up pages, and of pages built around known paragraphs."""

import random

from pyspark.sql import functions as F

from picoseq.llm.main_text import main_text, page_text

LONG = "This is one of the long paragraphs that a reader of the page came for, and it says so in many words."


def test_article_without_its_surroundings():
    html = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var t="</p>";</script></head>
    <body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/">Home</a></ul></nav>
    <div class="top ad">Buy &amp; save</div><article class="post"><h1>Head&shy;line &lt;1&gt;</h1>
    <p>{LONG}<br>same  block<p>Short.<p class="cookie-notice">We use cookies.<p>Next &#233;
    <form><p>Mail <input name=x></form><ul><li>one<li>two</ul><script>x</script>
    <section id="comments"><p>{LONG}</section></article><aside>{LONG}</aside><footer>&copy; x</footer>"""
    assert page_text(html).split("\n") == ["Head­line <1>", f"{LONG} same block", "Short.", "Next é", "one", "two"]


def test_short_blocks_follow_their_neighbours_without_an_article():
    menu = "".join(f'<div><a href="/{i}">Menu entry number {i}</a></div>' for i in range(5))
    html = f"<body>{menu}<div>Tiny</div>{menu}<div>{LONG}</div><div>Yes.</div><div>{LONG}</div>{menu}</body>"
    assert page_text(html) == f"{LONG}\nYes.\n{LONG}"


def test_a_teaser_in_an_article_does_not_hide_the_story():
    teaser = '<article class="card"><h3>Other news</h3><p>Read more.</article>'
    text = page_text(f"<body><div><p>{LONG}<p>Yes.<p>{LONG}</div><div>{teaser}</div></body>")
    assert text.startswith(f"{LONG}\nYes.\n{LONG}")


def test_long_lists_of_links_in_an_article_are_left_out():
    links = "".join(f'<a href="/{i}">Offer number {i} of the week</a> ' for i in range(9))
    assert page_text(f"<article><p>{LONG}<p>{links}<p>{LONG}</article>") == f"{LONG}\n{LONG}"


def test_names_that_only_contain_a_listed_word_do_not_hide_the_text():
    for names in ('class="content with-sidebar"', 'id="page" class="no-comments"', 'class="social-page"'):
        html = f'<body><div {names}><h1>Title</h1><p>{LONG}<p>{LONG}<div class="comment-list"><p>{LONG}</div></div>'
        assert page_text(html) == f"Title\n{LONG}\n{LONG}"


def test_pages_wrapped_in_a_form_or_a_widget_keep_their_text():
    for wrapper in ('form id="aspnetForm"', 'div class="widget Blog"', 'div class="col share"'):
        tag = wrapper.split()[0]
        inner = f'<h1>Title</h1><p>{LONG}<p>{LONG}<div class="comments"><p>{LONG * 40}</div><div class="promo"><p>{LONG}</div><form>Mail</form>'
        assert page_text(f"<body><nav>x</nav><{wrapper}>{inner * 1}</{tag}></body>") == f"Title\n{LONG}\n{LONG}"


def test_long_notices_do_not_pass_for_the_text():
    for wrapper in ('form', 'div class="cookie"', 'div class="related"', 'div class="comments"'):
        assert page_text(f"<body><p>{LONG}</p><{wrapper}><p>{LONG}<p>{LONG}</{wrapper.split()[0]}>") == LONG


def test_odd_pages():
    assert page_text(None) == page_text("") == page_text("<nav>x</nav>") == ""
    assert page_text("only text & more") == "only text & more"
    assert page_text("<p>a</b></div></p>" * 3 + "<p") in ("a\na\na", "a\na\na\n<p")
    assert page_text("<article>" + "<p>x" * 30_000).count("x") == 30_000
    assert page_text("<article>" + "</i><b>" * 30_000 + "end") == "end"


def test_paragraphs_come_back_whole(spark):
    rng = random.Random(2)
    rows = []
    for i in range(60):
        blocks = [" ".join(rng.choices(["the", "Ti.", "é&", "<x>", "ING!!", "|"], k=rng.randint(1, 80))) for _ in range(9)]
        body = "".join("<p>" + b.replace("&", "&amp;").replace("<", "&lt;").replace(" ", " \n", 1) + "</p>" for b in blocks)
        rows.append((i, f"<html><body><nav>n</nav><article>{body}</article><footer>f</footer>", "\n".join(blocks)))
    rows.append((60, None, ""))
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert pages.filter(main_text(F.col("html")) != F.col("text")).count() == 0
    assert pages.limit(0).select(main_text(F.col("html"))).collect() == []
