"""Pages with ordinary markup that is easily misread."""

from __future__ import annotations

from ordo.llm import pages


def text(html):
    return [x for x, _, chrome in pages.page_lines(html) if not chrome]


def test_omitted_head_end_and_empty_svg_lose_nothing():
    assert text("<html><head><title>t</title><script>'<p>no</p>'</script><body><p>Story</p></body></html>") == ["Story"]
    assert text("<p>One</p><svg class='i' viewBox='0 0 1 1'/><p>Two</p><svg><text>no</text></svg><p>Three</p>") == ["One", "Two", "Three"]


def test_classes_of_wrappers_do_not_discard_what_they_hold():
    assert text("<div class='content has-sidebar'><p>Story</p><div class='sidebar left'>no</div><div id='site-nav'>no</div></div>") == ["Story"]
    assert text("<div class='promo'><article><p>Story</p><div class='related'><article>no</article></div></article>no</div><p>End</p>") == ["Story", "End"]
    assert text("<aside><article>no</article></aside>") == []


def test_class_names_of_page_parts_are_no_story():
    parts = "comment-body ad-container sidebar-content menu-wrapper cookie-wrapper page-footer".split()
    assert text("<div class='content has-sidebar'><p>Story</p>" + "".join(f"<div class='{c}'>no</div>" for c in parts) + "</div>") == ["Story"]


def test_lines_go_only_if_a_third_page_has_them(spark):
    told = "".join(f"<p>Part {i} of a long story</p>" for i in range(9))
    page = lambda own, story="": f"<div>Our site</div><div>{own}</div>{story}"
    html = [page("One", told), page("Two", told), page("Three"), page("Three"), page("Four")]
    rows = [(i, f"https://b.example/{i}", h) for i, h in enumerate(html)]
    got = {r.page_id: r.text.split("\n") for r in pages.extract_main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert len(got[0]) == len(got[1]) == 10 and got[0][0] == "One" and got[2] == got[3] == ["Three"] and got[4] == ["Four"]


def test_pages_are_shuffled_compressed(spark):
    html = "<p>" + " ".join(f"word {i}" for i in range(500))
    site = spark.createDataFrame([(1, "http://a/1", html), (2, "http://a/2", None), (3, "http://a/3", ""), (4, None, "<p>é")], "page_id long, url string, html string")
    sizes = [None if r[0] is None else len(r[0]) for r in site.select(pages.packed("html")).collect()]
    assert sizes[0] < len(html) / 3 and sizes[1] is None
    found = pages.extract_main_text(site)
    assert "packed(html" in found._jdf.queryExecution().optimizedPlan().toString()
    assert [r.text for r in found.orderBy("page_id").collect()] == [html[3:], "", "", "é"]
