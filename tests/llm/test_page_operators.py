"""Pages and vectors made up for the tests."""

import hashlib

import numpy as np

from tidewater.llm.components import components
from tidewater.llm.embeddings import link_vectors
from tidewater.llm.html_text import extract_main_text, main_text
from tidewater.llm.urls import judge_urls
from tidewater.llm.warc import read_archives, write_archives

PAGES = "page_id long, url string, html string, size int"


def test_archive_round_trip(spark, tmp_path):
    long = "<p>é&amp;\r\n\r\n</p>" * 200
    rows = [(1, "http://a/ b\n", long, 0), (9, "http://c", long, 0), (4, None, "short", 0), (5, "http://d", "short", 0), (6, "u", None, 0), (None, "v", long, 0)]
    rows += [(100 + i, f"http://e/{i}", f"<p>page {i} of many</p>" * 20, 0) for i in range(60)]
    folder = f"file://{tmp_path}/archives"
    found = read_archives(write_archives(spark.createDataFrame(rows, PAGES), folder), folder, with_payload=True).collect()
    assert len(found) == len(rows)
    by_id = {r["page_id"]: r for r in found}
    for page_id, _, html, _ in rows:
        payload = (html or "").encode()
        r = by_id[page_id]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (1, None)
        assert (r["record_type"], r["refers_to"]) == (("revisit", 9) if revisit else ("response", None))
        assert bytes(r["payload"]) == (b"" if revisit else payload)
    empty = spark.createDataFrame([], PAGES)
    assert read_archives(write_archives(empty, folder), folder).count() == 0


def test_article_without_its_surroundings(spark):
    page = """<html><head><title>t</title></head><body><nav><ul><li><a href=/>Home</a></ul></nav>
      <div class="cookie-notice">We use cookies, as everyone does, all the time.</div>
      <article><h1>A &amp; B</h1><p>First <b>para</b>graph,<br>with a break.<p>Second one.</p><script>x="</p>"</script></article>
      <div id=comments><p>Nice article, thank you, really.</p></div><footer>&copy; us</footer>"""
    want = "A & B\nFirst paragraph, with a break.\nSecond one."
    assert main_text(page) == want
    assert main_text(page.replace("article>", "div>")) == want
    rows = extract_main_text(spark.createDataFrame([(1, "u", page, 0), (2, None, None, 0), (3, "u", "", 0)], PAGES)).collect()
    assert [(r["text"], r["n_chars"]) for r in rows] == [(want, len(want)), ("", 0), ("", 0)]


def test_lists_tables_and_sections_go_with_their_article():
    long = "A sentence of the article, with some words, goes on. " * 4
    parts = ["Title", *[long.strip()] * 3, "a short item", "another one", "cell", "12", "Section", "Brief, but part of it.", "quoted"]
    inner = f"""<h1>Title</h1>{f"<p>{long}</p>" * 3}<ul><li>a short item<li>another one</ul><table><tr><td>cell<td>12</table>
      <section><h2>Section</h2><section><p>Brief, but part of it.</p></section></section><blockquote><p>quoted</p></blockquote>
      <ul><li><a href=/1>Another page</a><li><a href=/2>And one more</a></ul>"""
    for name in ("article", "div"):
        assert main_text(f"<body><div><a href=/>Home</a></div><{name}>{inner}</{name}></body>").split("\n") == parts


def test_only_names_of_the_element_itself_put_it_outside():
    text = "<div class='entry-header'><h1>Title</h1></div><p>Text of the article, with a few words.</p>"
    want = "Title\nText of the article, with a few words."
    for name in ("content has-sidebar", "no-sidebar", "with_comments"):
        assert main_text(f"<div class='{name}'>{text}</div><div class='box sidebar'><p>Beside it, some other text.</p></div>") == want
    for wrapper in ("<div class=sidebar>", "<form id=page>", "<div id='search'><div>"):
        for name in ("article", "main"):
            assert main_text(f"<body>{wrapper}<{name}>{text}</{name}>") == want
    for name in ("site-header", "cookie-notice", "comments-area", "sidebar"):
        assert main_text(f"<article>{text}</article><div class={name}><article><p>Some other text.</p></article></div>") == want
    assert main_text(f"<article>{text}<article class=comment><p>Well said.</p></article></article>") == want
    assert main_text(f"<div>{text}</div><aside><article><p>Read this too.</p></article></aside>") == want


def test_longest_rule_decides_and_models_judge_the_rest(spark):
    urls = [f"http://{h}.com/good/{i}" for i in range(60) for h in ("fine", "nice")] + [f"http://bad.net/es/spam{i}" for i in range(120)]
    urls += ["HTTP://WWW.Example.COM/en/1?q", "https://x.example.com/en/1", "http://bad.org/es/spam7", "http://fine.org/good/7", "none", None]
    pages = spark.createDataFrame([(i, u, None, 0) for i, u in enumerate(urls)], PAGES)
    found = {r["page_id"]: tuple(r)[1:5] for r in judge_urls(pages).collect()}
    assert len(found) == len(urls)
    n = len(urls)
    assert found[n - 6] == ("www.example.com", "/en/1", "www.example.com/en/", "allow")
    assert found[n - 5] == ("x.example.com", "/en/1", "example.com/en/", "block")
    assert found[n - 4][2:] == (None, "block") and found[n - 3][2:] == (None, "allow")
    assert found[n - 2][:3] == found[n - 1][:3] == ("", "", None)


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("tidewater.llm.embeddings.BLOCK", 40)  # several cells and blocks
    rng = np.random.default_rng(2)
    base = rng.normal(size=(60, 8))
    unit = np.concatenate([base, base[:30] + rng.normal(size=(30, 8)) * 0.12, np.repeat(base[:1], 80, 0) + rng.normal(size=(80, 8)) * 0.1, base[5:8]])
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(unit)]
    u = unit / np.linalg.norm(unit, axis=1, keepdims=True)
    near = u @ u.T >= 0.95
    reach = np.arange(len(u))
    for _ in range(len(u)):
        reach = np.array([reach[row].min() for row in near])
    odd = [(900, None, 0), (901, [0.0] * 8, 0), (902, [float("nan")] + [1.0] * 7, 0), (903, [None] + [1.0] * 7, 0), (904, [1.0], 0)]
    found = {r["vec_id"]: tuple(r)[1:] for r in link_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, id int")).collect()}
    assert found == {i: (int(near[i].sum()) - 1, int(reach[i]), int(reach[i]) == i) for i in range(len(u))} | {i: (0, i, True) for i, _, _ in odd}


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(10, 40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3), (129, 100)]
    found = {tuple(r) for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {(i, 10) for i in range(11, 41)} | {(i, 100) for i in range(101, 130)}


def test_path_scores_decide_inside_an_article():
    prose = "<p>A sentence of the article, with some words, goes on. And it has more to say, as you see.</p>"
    page = f"<article><h1>Title</h1>{(prose + '<div>Print <span>Save</span></div>') * 6}<h2>End</h2><p>Short.</p></article>"
    text = main_text(page).split("\n")
    assert len(text) == 9 and text[0] == "Title" and text[-2:] == ["End", "Short."] and "Print Save" not in text


def test_quotes_forms_and_deep_pages():
    assert main_text("<p title=don't>Hello there.</p>") == main_text("<p \">Hello there.</p>") == "Hello there."
    assert main_text('<p title="a > b">Hello there.</p>') == "Hello there."
    assert main_text("<form><h1>Title</h1><p>All text of this page stands in a form.</p></form>").startswith("Title\nAll text")
    words = [f"word{i}" for i in range(20_000)]
    assert main_text("".join(f"<div>{w}" for w in words)).split("\n")[-1] == words[-1]
    assert main_text("<p " * 20_000) == ""
