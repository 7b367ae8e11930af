"""Main texts of small pages written for the tests."""

from __future__ import annotations

import pytest

from batchlens.llm.wrapper import add_main_text


def main_texts(spark, pages):
    """Texts of pages of one host, spread over partitions."""
    rows = [(i, f"http://site.example/{i}", html) for i, html in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id int, url string, html string").repartition(min(len(rows), 8))
    return [row.text for row in sorted(add_main_text(table).collect(), key=lambda row: row.page_id)]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ("<nav><a>Home</a></nav><article><h1>A &amp; B</h1><p>One<br>two&nbsp; three<p>Four <b>bold</b>er</article><footer>x</footer>", "A & B\n\nOne two three\n\nFour bolder"),
        ("<body class='has-sidebar'><div class=sidebar>x</div><div><p>Text</p><form>no</form></div><script>var t='</p>';</script>", "Text"),
        ("<main><header><h1>T</h1></header><ul><li>a<li>b</ul><section class='comments'><p>hi</p></section></main>", "T\n\na\n\nb"),
        ("<p>unclosed 'quote <a title=\"x>y\">link</a><!-- <p>no</p> -->", "unclosed 'quote link"),
        ("5 < 6 and no markup", "5 < 6 and no markup"),
        ("", ""),
    ],
)
def test_single_pages(spark, html, text):
    assert main_texts(spark, [html]) == [text]


@pytest.mark.parametrize("count", [2, 3, 8, 33])
def test_blocks_that_stay_the_same_are_template(spark, count):
    pages = [
        f"<div class=page data-id={i}><p>Welcome to this site</p><h2>Title {i}</h2><p>Story number {i}</p><p>All rights reserved</p></div>"
        for i in range(count)
    ]
    assert main_texts(spark, pages) == [f"Title {i}\n\nStory number {i}" for i in range(count)]


def test_template_of_pages_with_many_copies(spark):
    pages = ["<p>Welcome</p><h2>One</h2>"] * 70 + ["<p>Welcome</p><h2>Two</h2>", ""]
    assert main_texts(spark, pages) == ["One"] * 70 + ["Two", ""]


def test_copies_of_a_page_keep_their_text(spark):
    page = "<article><h1>Same</h1><p>The same story everywhere</p></article>"
    assert main_texts(spark, [page] * 20) == ["Same\n\nThe same story everywhere"] * 20


def test_versions_of_a_marked_article_keep_what_they_share(spark):
    pages = [f"<div>Menu</div><article><h1>Same title</h1><p>Shared words</p><p>Version {i}</p></article>" for i in range(2)]
    assert main_texts(spark, pages) == [f"Same title\n\nShared words\n\nVersion {i}" for i in range(2)]


def test_text_outside_any_element(spark):
    assert main_texts(spark, ["Both", "Both<p>One</p>", "Both<p>Two</p>"]) == ["", "One", "Two"]


def test_table_of_pages(spark):
    rows = [(i, f"http://h{i % 3}.example/{i}", f"<article><p>Page {i}</p></article>", "old") for i in range(100)]
    rows += [(100, None, "<p>No address</p>", "old"), (101, "http://h1.example/", None, None), (101, "http://h1.example/", None, None)]
    pages = spark.createDataFrame(rows, "page_id int, url string, html string, text string")
    found = sorted((r.page_id, r.text) for r in add_main_text(pages).collect())
    assert found == [*((i, f"Page {i}") for i in range(100)), (100, "No address"), (101, ""), (101, "")]
    assert add_main_text(pages.where("false")).count() == 0
