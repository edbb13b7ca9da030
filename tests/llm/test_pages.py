"""Page operators on small pages made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

from paperflow.llm import html_extraction, warc

SCHEMA = "page_id long, url string, html string, id string, host string"


def table(spark, rows):
    return spark.createDataFrame([(*r, "x", None) for r in rows], SCHEMA)


def test_archives_round_trip(spark, tmp_path):
    long = "WARC/1.1\r\n\r\n0\r\n\r\n é" * 5000
    same = "y" * 1000
    pages = [(1, "http://a/ b", long), (2, None, None), (3, "http://a", ""), (4, "u", same), (9, "u", same), (7, "u", same), (5, "u", "y" * 999),
             (6, "u", "y" * 999), (-8, "u", "z")]
    warc.write_archives(table(spark, pages), str(tmp_path / "w"), segment_bytes=7000)
    records = warc.read_records(spark, str(tmp_path / "w"))
    assert records.where("type = 'continuation'").count() > 5
    rows = {r.page: r for r in warc.read_pages(spark, str(tmp_path / "w")).withColumn("page", warc.page_of("id")).withColumn(
        "other", warc.page_of("refers_to")).collect()}
    assert len(rows) == len(pages) and not any(r.problem for r in rows.values())
    for page_id, _, html in pages:
        payload, row = (html or "").encode(), rows[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        revisit = page_id in (4, 7)
        assert (row.type, row.other) == (("revisit", 9) if revisit else ("response", None))
        assert row.payload == (None if revisit else payload)


def test_every_row_has_its_own_records(spark, tmp_path):
    """Made-up rows repeat page ids, with equal and with other payloads, or have none."""
    long, other = "a" * 5000, "b" * 5000
    pages = [(1, "u", long), (1, "u", long), (1, "v", other), (2, "u", other), (2, "u", "c" * 3000), (None, "u", long), (None, None, None),
             (None, "w", "d" * 4000), (None, "w", "d" * 4000), (3, "u", "s"), (3, "u", "s")]
    table(spark, pages).write.parquet(str(tmp_path / "pages.parquet"))
    rows = warc.archived_pages(spark, str(tmp_path)).collect()
    assert not any(r.problem for r in rows)
    found = Counter((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in rows)

    def row(page_id, payload, kind="response", refers_to=None):
        return page_id, len(payload), hashlib.sha1(payload.encode()).hexdigest(), kind, refers_to

    assert found == Counter([
        row(1, long), row(1, long, "revisit", 1), row(None, long, "revisit", 1), row(2, other), row(1, other, "revisit", 2), row(2, "c" * 3000),
        row(None, ""), row(None, "d" * 4000), row(None, "d" * 4000, "revisit"), row(3, "s"), row(3, "s")])


def test_broken_archives_are_reported():
    block = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n" + warc.chunked(b"abc" * 10, 7)
    parts = [{"segment": 1, "block": block[:40]}, {"segment": 2, "block": block[40:]}]
    assert warc._payload(None, len(block), parts, "response")[2:] == (b"abc" * 10, None)
    assert warc._payload(None, len(block), parts[:1], "response")[3] == "segments missing"
    assert warc._payload(None, len(block) - 9, [{"segment": 1, "block": block[:-9]}], "response")[3] == "broken chunks"


PAGE = """<!DOCTYPE html><html><head><title>t</title><style>p{}</style></head><body><nav><ul><li>Menu</ul></nav>
<div class="cookie-notice">We use cookies</div><!-- <p>no</p> --><article><header><h1>A &amp; B</h1></header><p><b>One<br> two&nbsp;x<p>Three
four</p><div class=share>Share</div><script>var t="</p>";</script><div class="box">Read more at Site</div></article>
<section class="comments"><p>First!</p></section><footer>&copy; Site</footer></body></html>"""


def test_main_text():
    assert html_extraction.main_text(PAGE) == "A & B\nOne two x\nThree four\nRead more at Site"
    assert html_extraction.main_text("<div>a<i>b</i> c<table><tr><td>d<td>e</table>f") == "ab c\nd\ne\nf"
    assert html_extraction.main_text("<p>x &lt; y</p><p>cut <a hre") == "x < y\ncut"
    assert html_extraction.main_text(None) == html_extraction.main_text("") == html_extraction.main_text("<nav>a</nav>") == ""


def test_names_and_attributes_that_only_look_like_chrome():
    assert html_extraction.main_text('<div style="overflow:hidden" title="menu hidden" data-id="nav">a</div>') == "a"
    assert html_extraction.main_text('<div class="page has-sidebar overflow-hidden"><p>a</p><div class="sidebar">b</div></div>') == "a"
    assert html_extraction.main_text('<div class="page-header">x</div><article><div class="post-header">a</div>b</article>') == "a\nb"
    assert html_extraction.main_text("<div hidden>a</div><div HIDDEN=''>b</div><p>c") == "c"


def test_names_in_an_article_that_speak_of_its_subject():
    kept = ['class="related-work"', 'class="side effects"', 'id="comments-on-theory"', 'class="navier-stokes"', 'class="promoter"', 'class="text social-science"']
    for names in kept:
        assert html_extraction.main_text(f"<article><p>a</p><div {names}>b</div></article>") == "a\nb"
    for names in ['class="related-posts"', 'class="box share"', 'id="comments"', 'class="cookie_notice"', 'class="inline-ad"', 'class="ad-slot-wrapper"']:
        assert html_extraction.main_text(f"<article><p>a</p><div {names}>b</div></article>") == "a"


def test_formulas_and_closed_drawings_keep_the_text():
    assert html_extraction.main_text("<p>so <math display=block><mi>x</mi><mo>=</mo><mn>2</mn></math> holds<math/> here") == "so x=2 holds here"
    for drawing in ("<svg/>", "<svg />", '<svg class="a>b" width = 5 hidden/>', "<SVG\nid='x' />", "<svg><path/><text>no</text></svg>", "<svg width=5/>no</svg>"):
        assert html_extraction.main_text(f"<p>a{drawing}b<p>c<svg>no</svg>d") == "ab\ncd"


def test_deeply_nested_and_unbalanced_pages():
    deep = "<div>" * 20_000 + "a" + "</section>" * 20_000 + "<p>b"
    assert html_extraction.main_text(deep) == "a\nb"
    assert len(html_extraction.style_rows(deep)) == 20_002


def test_site_style_tree_removes_what_repeats(spark):
    pages = [(k, f"https://Site.example:80/{k}", PAGE.replace("Three", f"Three {k}").replace("One", f"One {k}")) for k in range(20)]
    others = [(100 + k, "https://copies.example/", PAGE) for k in range(20)]
    rows = {r.page_id: r.text for r in html_extraction.extract(table(spark, [*pages, *others, (None, None, None), (200, "", "<p>z")])).collect()}
    assert rows[3] == "A & B\nOne 3 two x\nThree 3 four".replace("A & B\n", "") or rows[3] == "A & B\nOne 3 two x\nThree 3 four"
    # Copies of one page say nothing about its layout.
    assert rows[105] == html_extraction.main_text(PAGE)
    assert rows[None] == "" and rows[200] == "z" and len(rows) == 42
    assert html_extraction.extract(table(spark, pages).where("false")).count() == 0


def test_text_that_always_differs_stays_however_many_copies_the_host_has(spark):
    page = "<div class=bar>Site</div><p>text {0}</p>"
    tables = [page.format(k) + f"<table><tr><td>row {k}</table>" for k in [*range(10), *[10] * 190]]
    pages = [(k, "http://a/", html) for k, html in enumerate([*tables, *(page.format(k) for k in range(100, 300))])]
    rows = {r.page_id: r.text for r in html_extraction.extract(table(spark, pages)).collect()}
    assert [rows[k] for k in (0, 9, 150, 399)] == ["text 0\nrow 0", "text 9\nrow 9", "text 10\nrow 10", "text 299"]
