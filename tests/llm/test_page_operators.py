"""Main text and archives of web pages made up for the tests."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import time

import pytest
from pyspark.sql import functions as F

from callgrid.llm import page_text, warc


def test_blocks_of_awkward_markup():
    html = ('<head><title>T</title></head><nav><li>Home</nav><div id="cookie-notice">We use</div>'
            '<script>var t="</p>";</script><h1>Head &amp; line</h1><p>One<br>two &nbsp; 3 < 4</p>'
            '<div class="comments"><article class="comment">hey</article></div><p>Last <b>bo</b>ld<footer>c')
    assert [text for text, _ in page_text.text_blocks(html)] == ["Head & line", "One two 3 < 4", "Last bold"]
    assert page_text.text_blocks(None) == page_text.text_blocks("") == []


def test_common_lines_are_the_longest():
    assert page_text.common_lines(list("abcxbz"), list("zabqxb")) == {0, 1, 3, 4}
    assert page_text.common_lines([], ["a"]) == set()
    assert page_text.common_lines(["Home", "A", "Home"], ["A", "Home"]) == {1, 2}


def test_common_lines_against_all_subsequences():
    draw = random.Random(4)
    for _ in range(300):
        left, right = ([draw.choice("abc") for _ in range(draw.randint(0, 7))] for _ in range(2))
        found = sorted(page_text.common_lines(left, right))
        rest = iter(right)
        assert all(left[i] in rest for i in found)
        subsequences = lambda lines: {k for n in range(len(lines) + 1) for k in itertools.combinations(lines, n)}
        assert len(found) == max(map(len, subsequences(left) & subsequences(right)))


def test_repeated_lines_take_little_time():
    start = time.monotonic()
    assert len(page_text.common_lines(["x"] * 50_000, ["y"] + ["x"] * 50_000)) == 50_000
    # Of 3000 times yyx, each gives two lines for two of the left, or three for four: 7000
    # lines fit into 8000, less one because the left begins with x.
    assert len(page_text.common_lines(["x", "y"] * 4000, ["y", "y", "x"] * 3000)) == 6999
    assert time.monotonic() - start < 10


@pytest.mark.parametrize("name, kept", [("content has-sidebar", True), ("no-ads", True), ("content-with-comments", True),
                                        ("sidebar", False), ("top-banner", False), ("comments-list", False)])
def test_names_that_only_mention_a_frame(name, kept):
    assert bool(page_text.text_blocks(f'<div class="{name}"><p>Story</p></div>')) == kept


def test_lines_of_the_nearest_page_go(spark):
    frame = "<p>Our site</p>{}<p>Call us</p>"
    pages = [(1, "http://h/a/1", frame.format("<p>first</p>")), (2, "http://H/a/2", frame.format("<p>second</p>")),
             (3, "http://other/a/2", frame.format("<p>third</p>")), (4, None, None), (5, "http://h/b", ""),
             (6, "http://z/1", "<p>same</p>"), (7, "http://z/2", "<p>same</p>"),
             (8, "http://y/1", "<article><p>same</article>x"), (None, "http://y/2", "<article>same</article>")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(table).collect()}
    assert found == {1: "first", 2: "second", 3: "Our site\n\nthird\n\nCall us", 4: "", 5: "", 6: "same",
                     7: "same", 8: "same\n\nx", None: "same"}
    assert page_text.extract_text(table.limit(0)).collect() == []


def test_text_beside_an_article_element_stays(spark):
    page = "<p>Our site</p><div>{0} story</div><article class='card'>Other news</article><p>Call us</p>"
    table = spark.createDataFrame([(i, f"http://h/{i}", page.format(i)) for i in (1, 2)],
                                  "page_id long, url string, html string")
    found = {r.page_id: r.text for r in page_text.extract_text(table).collect()}
    assert found == {1: "1 story\n\nOther news", 2: "2 story\n\nOther news"}


def test_archives_round_trip(spark, tmp_path):
    pages = {3: "aé", 1: "aé", 2: None, 4: "", 5: "q\r\n\r\nWARC/1.1\r\n", 6: "x" * 300_000}
    table = spark.createDataFrame([(i, f"http://h/{i} ", html) for i, html in pages.items()],
                                  "page_id long, url string, html string")
    warc.write_archives(table, str(tmp_path / "all"))
    rows = {r.record_id: r for r in warc.read_archives(spark, str(tmp_path / "all")).collect()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {
        "urn:page:3": "urn:page:1", "urn:page:4": "urn:page:2"}
    for i, html in pages.items():
        row, data = rows[f"urn:page:{i}"], (html or "").encode()
        assert row.payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        assert row.payload_length == len(data) and row.target_uri == f"http://h/{i}"
        assert row.payload == (None if row.record_type == "revisit" else html or "")
    wanted = warc.read_archives(spark, str(tmp_path / "all"), payload=False).where(
        (F.col("record_type") == "revisit") & F.col("record_id").isin("urn:page:3", "urn:page:1"))
    assert [r.record_id for r in wanted.collect()] == ["urn:page:3"]
    assert warc.archived(table.limit(0)).collect() == []
