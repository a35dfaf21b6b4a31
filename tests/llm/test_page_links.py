"""Links of pages to other addresses of the same page."""

from __future__ import annotations

from epiframe.llm.url_filter import page_links


def test_link_targets_are_resolved_against_the_page(spark):
    page = "HTTP://A.example/Dir/page?x=1#top"
    targets = {
        "next.html": "http://a.example/Dir/next.html",
        "?id=2": "http://a.example/Dir/page?id=2",
        "../up": "http://a.example/up",
        "./": "http://a.example/Dir/",
        "/root": "http://a.example/root",
        "//B.example/C": "http://b.example/C",
        "Https://B.Example/C?D=http://E": "https://b.example/C?D=http://E",
        "go?to=http://c.example/": "http://a.example/Dir/go?to=http://c.example/",
    }
    rows = [(page, f'<link rel="canonical" href="{t}">') for t in targets] + [("http://b.example", '<link rel="canonical" href="n">')]
    got = page_links(spark.createDataFrame(rows, "url string, html string")).collect()
    assert {(r.src, r.dst) for r in got} == {("http://a.example/Dir/page?x=1", t) for t in targets.values()} | {("http://b.example", "http://b.example/n")}
