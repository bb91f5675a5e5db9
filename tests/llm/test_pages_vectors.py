"""Operators on pages, addresses and vectors, on rows that the tests make up."""

import numpy as np

from strata.llm import embeddings, page_text, queries, url_filter
from strata.llm.components import connected_components


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 300)] + [(500, 400), (400, 400), (500, 400)], "a long, b long")
    found = {r.node: r.component for r in connected_components(links).collect()}
    assert found == {i: 1 for i in range(1, 301)} | {400: 400, 500: 400}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((60, 64))
    near = base[:30] + rng.standard_normal((30, 64)) * 0.2
    vectors = [*np.concatenate([base, near, base[:5] * 3, base[:5]]).tolist(), None, [0.0] * 64, [float("nan")] * 64, [None] * 64, []]
    df = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<double>")
    found = {r.vec_id: r.n_links for r in embeddings.near_duplicates(df, "vec_id", "embedding").collect()}
    x = np.array(vectors[:100])
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    expected = (x @ x.T >= 0.95).sum(axis=1) - 1
    assert found == dict(enumerate(expected.tolist())) | {i: 0 for i in range(100, 105)}


def test_each_pair_of_a_large_group_is_found_once(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "BLOCK", 90)  # so that the group is dealt into blocks
    rng = np.random.default_rng(3)
    x = np.concatenate([rng.standard_normal(32) + rng.standard_normal((400, 32)) * 0.15, rng.standard_normal((100, 32))])
    df = spark.createDataFrame(list(enumerate(x.tolist())), "id long, vector array<double>")
    pairs = embeddings._candidates(embeddings._entries(df, *embeddings.bands(500, 0.95)), 0.95)
    assert pairs.count() == pairs.distinct().count()
    found = {r.id: (r.n_links, r.component_id) for r in embeddings.near_duplicates(df, "id", "vector").collect()}
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    close = x @ x.T >= 0.95
    smallest = np.arange(500)
    while (spread := np.where(close, smallest, 500).min(axis=1)).tolist() != smallest.tolist():
        smallest = spread
    assert found == {i: (int(close[i].sum()) - 1, int(smallest[i])) for i in range(500)}


def test_rules_and_hosts(spark):
    urls = ["https://A.Example.com/en/1?x=/de/", "http://www.example.com/en/", "http://example.com", "x.net/es/1", None, "http://b.net/fr/a#b", "http://notexample.com/en/1"]
    df = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    rows = {r.page_id: r for r in url_filter.judge(df, "page_id", "url", queries.URL_RULES).collect()}
    assert [rows[i].host for i in range(7)] == ["a.example.com", "www.example.com", "example.com", "", "", "b.net", "notexample.com"]
    assert [rows[i].rule for i in range(7)] == ["example.com/en/", "www.example.com/en/", None, None, None, "net/fr/", "com/"]
    assert rows[0].path == "/en/1" and rows[0].verdict == "block" and rows[1].verdict == "allow"


def test_branches_far_down_a_path_are_told_apart(spark):
    rules = {"h.example/2024/05/12/casino/": "block", "h.example/2024/05/12/news/": "allow"}
    urls = [f"http://h.example/2024/05/{day}/{branch}/{name}" for day in (12, 13) for branch, names in (("casino", 30), ("news", 40))
            for name in (chr(97 + i // 26) + chr(97 + i % 26) for i in range(names))]
    few = [f"http://few.example/a/b/c/{branch}/{name}" for branch in ("casino", "news") for name in "xyz"]
    rules |= {f"few.example/a/b/c/{branch}/{name}": verdict for branch, verdict in (("casino", "block"), ("news", "allow")) for name in "xy"}
    df = spark.createDataFrame(list(enumerate(urls + few)), "page_id long, url string")
    rows = url_filter.judge(df, "page_id", "url", rules).collect()
    assert len(rows) == len(urls + few)
    assert all(r.verdict == ("block" if "/casino/" in r.path else "allow") for r in rows)


def test_article_text():
    html = """<html><head><title>T</title><script>var a="</p>";</script></head><body><nav><a href="/">Home</a></nav>
        <article><h1>A &amp; B</h1><p>One<b> two</b><br>three<p>Four &lt; five<div class="comments">I agree</div><aside>More</aside></article><footer>&copy; x</footer>"""
    assert page_text.blocks(html) == ["A & B", "One two three", "Four < five"]


def test_article_in_unwanted_surroundings():
    article = "<article><h1>A</h1><form>Your mail <input></form><div class='share'>Share</div><p>Text</p></article>"
    teaser = "<aside><article>Read this too</article></aside>"
    for start, end in [("<form>", "</form>"), ("<div class='content has-sidebar'>", "</div>"), ("<div class='content sidebar-left'>", "</div>"), ("<main><h1>Top</h1><form>", "</form></main>")]:
        top = ["Top"] if "Top" in start else []
        assert page_text.blocks(f"<body>{start}{article}{teaser}{end}</body>") == [*top, "A", "Text"]
    assert page_text.blocks("<main>Text<div class='comments'><article>I agree</article></div></main>") == ["Text"]
    assert page_text.blocks("<article><nav>Menu</nav></article>") == []


def test_text_in_a_form_without_article():
    html = "<form><nav>Menu</nav><p>Text</p><label>Name</label><input><select><option>One</select><button>Send</button><p>More</p></form>"
    assert page_text.blocks(html) == ["Text", "More"]


def test_shared_runs_go_where_no_article_is_marked(spark):
    menu = "<div>these are the ten words that all our pages show</div>"
    rows = [(i, f"http://h.example/{i}", f"<body>{menu}<p>Page {i} tells its own story.</p>") for i in range(3)] + [(9, None, None)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html")
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Page {i} tells its own story." for i in range(3)} | {9: ""}


def test_copies_of_a_page_keep_their_text(spark):
    story = "This story has more than eight words and stands on one page only."
    urls = ["http://h.example/a", "http://h.example/a", "http://h.example/a?utm_source=x"]
    df = spark.createDataFrame([(i, url, f"<p>{story}</p>") for i, url in enumerate(urls)], "page_id long, url string, html string")
    assert [r.text for r in page_text.extract(df, "page_id", "url", "html").collect()] == [story] * 3


def test_notice_on_two_of_many_pages_goes(spark):
    notice = "<div>Notice {} is shown on two pages of this large host only.</div>"
    rows = [(i, f"http://h.example/{i}", f"<p>Page {i}</p>" + (notice.format(i % 10) if i < 20 else "")) for i in range(1200)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html")
    assert {r.page_id: r.text for r in found.collect()} == {i: f"Page {i}" for i in range(1200)}


def test_tags_in_scripts_and_similar_names():
    assert page_text.blocks("<article><p>One</p><svg-icon name='x'></svg-icon><p>Two</p><svg><text>No</text></svg><p>Three</p></article>") == ["One", "Two", "Three"]
    for hidden in ("<script>var a = '<article>';</script>", "<!-- <main> -->", "<textarea><article></textarea>"):
        assert page_text.blocks(f"<body>{hidden}<p>Text</p></body>") == ["Text"]
    assert page_text.blocks("<!-- <article> --><nav>Menu</nav><main><p>Text</p></main><p>Outside</p>") == ["Text"]


def test_names_of_paragraphs_and_words_with_two_meanings():
    html = "<article><p class='social'>Social policy</p><div class='market-share'>Market share</div><div class='share-buttons'>Share this</div><div class='post-comments'>I agree</div></article>"
    assert page_text.blocks(html) == ["Social policy", "Market share"]


def test_short_menu_entries_go_where_no_article_is_marked(spark):
    menu = "".join(f"<div>{w}</div>" for w in "Home News Sport Culture Science Travel Jobs Contact Imprint".split())
    html = "<!-- <article> --><body>{}<p>Page {} tells its own story.</p>"
    rows = [(i, f"http://{h}.example/{i}", html.format(menu, i)) for i, h in enumerate(("h", "H", "h"))] + [(i, None, html.format(menu, i)) for i in (7, 8)]
    found = page_text.extract(spark.createDataFrame(rows, "page_id long, url string, html string"), "page_id", "url", "html")
    texts = {r.page_id: r.text for r in found.collect()}
    assert [texts[i] for i in range(3)] == [f"Page {i} tells its own story." for i in range(3)]
    assert texts[7].startswith("Home\n\nNews")  # pages without an address aren't compared
