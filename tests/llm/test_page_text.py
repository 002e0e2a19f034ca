"""Main text of pages whose markup says little or misleads. All pages are made up for the test."""

import pytest

from marketlens.llm import page_text


@pytest.mark.parametrize(
    "html,text",
    [
        ('<div class="layout has-sidebar"><article><h1 class="page-header">A</h1><p class="share-price">B</p></article></div>', "A\n\nB"),
        ('<div class="post no-comments"><p>A</p></div>', "A"),
        ('<div class="sidebar"><h1>A</h1><p>B</p></div><div class="site-footer">C</div>', "A\n\nB"),
        ('<p>A <span class="ad">Buy <span>now</span> cheap</span> B</p>', "A B"),
        ("<div>" * 20_000 + "A" + "</div>" * 20_000, "A"),
    ],
)
def test_misleading_markup(html, text):
    assert page_text.article(html, {1}) == text


def test_templates_without_telling_marks_are_found_by_counting(spark):
    # Neither tags nor classes tell the menu and the imprint from the text.
    page = "<div><ul><li>Start</li><li>Shop</li></ul></div><div><p>Text {0}</p><p>More {0}</p></div><div>Imprint</div>"
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", page.format(i)) for i in range(20)], "page_id long, url string, html string")
    counted = {r.page_id: r.text for r in page_text.main_text(pages).collect()}
    assert counted == {i: f"Text {i}\n\nMore {i}" for i in range(20)}
    uncounted = page_text.main_text(pages, min_pages=100).first()
    assert "Imprint" in uncounted.text and "Shop" in uncounted.text
