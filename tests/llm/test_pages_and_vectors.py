"""Main text of pages, and searches and links of embeddings."""

import numpy as np

from covisit.llm.embedding_links import link_embeddings
from covisit.llm.html_text import extract_main_text, main_text
from covisit.llm.neighbor_graph import nearest_neighbours


def test_main_text_without_furniture(spark):
    page = ("<html><body><div class=menu>Menu</div><div class=x9>Same on each page</div><div><h1>T&eacute;st {0}</h1>"
            "<p>One <b>two</b>\n three<br>{0}<p>five &amp six</div><form>q</form><div class='comments'><p>bad {0}</div></body>")
    rows = [(i, "https://site.example/" + str(i), page.format(i)) for i in range(12)]
    rows += [(20, None, None), (21, "x", ""), (22, "x", "plain <text"), (23, "x", "<p a='>unclosed")]
    made = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r.page_id: r.main_text for r in extract_main_text(made).collect()}
    assert all(got[i] == f"Tést {i}\n\nOne two three {i}\n\nfive & six" for i in range(12))
    assert got[20] == got[21] == "" and got[22].startswith("plain")


def texts_of(spark, pages):
    rows = [(i, "https://site.example/" + str(i), page) for i, page in enumerate(pages)]
    made = spark.createDataFrame(rows, "page_id long, url string, html string")
    return [r.main_text for r in extract_main_text(made).orderBy("page_id").collect()]


def test_names_do_not_take_the_article_away(spark):
    body = "A long text about the number {0}, which no other page has."
    pages = [f"<div class='content has-sidebar'><article><header class='entry-header'><h1>T{{0}}</h1></header><p>{body}</article></div>",
             f"<div class=widget><h1>T{{0}}</h1><p>{body}</div><div class=ad>Buy {{0}}</div>",
             f"<h1>T{{0}}</h1><p>{body}</p><nav>Menu {{0}}</nav>"]
    for page in pages:
        assert texts_of(spark, [page.format(i) for i in range(3)]) == [f"T{i}\n\n{body.format(i)}" for i in range(3)]
    teaser = f"<div><p>{body}</p></div><article class=card>Next: {{0}}</article>"
    assert all(body.format(i) in text for i, text in enumerate(texts_of(spark, [teaser.format(i) for i in range(3)])))


def test_long_furniture_goes_by_name():
    """Comments, forms and notices are made up; each is longer than the article."""
    article, long = "<h1>Title</h1><p>A short text.</p>", "<p>Words that do not belong to it.</p>" * 20
    around = ["section id='comments'", "ol class='comment-list'", "form", "div class='cookie-notice'", "div class='site-footer'",
              "div class='sidebar-right'", "div class='comments-area'"]
    for element in around:
        other = f"<{element}>{long}</{element.split()[0]}>"
        for page in (f"<article>{article}</article>{other}", f"<div>{article}</div>{other}"):
            assert main_text(page, frozenset()) == "Title\n\nA short text.", page
    single = f"<section id='comments'><article class='comment-body'>{long}</article></section>"
    assert main_text(f"<main>{article}{single}</main>", frozenset()) == "Title\n\nA short text."
    whole = f"<form id='page'><div class='ad'>{long}</div><h1>Title</h1><p>{'A long text. ' * 99}</p></form>"
    assert main_text(whole, frozenset()).startswith("Title\n\nA long text.") and "belong" not in main_text(whole, frozenset())


def test_adverts_within_a_line():
    page = "<article><p>Before <span class='ad'>buy <b>this</b></span> after.</p><pre>x = 1 <span class='hljs-comment'># one</span></pre>"
    assert main_text(page + "<h2 id='comments-on-results'>Comments</h2></article>", frozenset()) == (
        "Before after.\n\nx = 1 # one\n\nComments")


def test_small_sites_lose_what_their_pages_repeat(spark):
    page = "<div class=x9>Home News</div><div><h1>T{0}</h1><p>A text about {0} and nothing else.</div><div class=x8>All rights</div>"
    for count in (2, 3, 9):
        assert texts_of(spark, [page.format(i) for i in range(count)]) == [
            f"T{i}\n\nA text about {i} and nothing else." for i in range(count)]
    # Two copies of one article differ in a date only.
    copy = "<article><h1>Title</h1><p>The same article at two addresses.</p><p>{0}</p></article>"
    assert all("Title\n\nThe same article" in text for text in texts_of(spark, [copy.format(i) for i in range(2)]))


def made_vectors():
    rng = np.random.default_rng(0)
    base = rng.standard_normal((300, 16))
    near = np.repeat(base[:20], 5, axis=0) + 0.05 * rng.standard_normal((100, 16))
    rows = [v.tolist() for v in np.concatenate([base, near, base[:3], base[:3]]).astype(np.float32)]
    return rows + [None, [0.0] * 16, [float("nan")] * 16, [None] * 16, [], [1.0, 2.0]]


def test_links_equal_those_of_all_pairs(spark):
    rows = made_vectors()
    made = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    got = {r.id: r for r in link_embeddings(made, recall=0.999).collect()}
    unit = np.array(rows[:406], dtype=float)
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    links = unit @ unit.T >= 0.95
    assert [got[i].n_links for i in range(406)] == (links.sum(axis=1) - 1).tolist()
    assert all(got[i].n_links == 0 and got[i].kept for i in range(406, len(rows)))


def test_neighbours_against_all_vectors(spark):
    rows = made_vectors()
    made = spark.createDataFrame(list(enumerate(rows)), "vec_id long, embedding array<float>")
    got = {(r.query_id, r["rank"]): r.vec_id for r in nearest_neighbours(made, made.where("vec_id % 20 = 0"), 10).collect()}
    vectors, hits = np.array(rows[:406], dtype=float), 0
    for query in range(0, 406, 20):
        scores = vectors @ vectors[query]
        scores[query] = -np.inf
        best = set(np.lexsort((np.arange(406), -scores))[:10].tolist())
        hits += len(best & {got[query, rank] for rank in range(1, 11)})
    assert hits >= 0.9 * 10 * 21
