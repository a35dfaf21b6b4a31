"""Archives of pages that were fetched more than once."""

from __future__ import annotations

from epiframe.llm.warc import read_archives, write_archives


def test_every_version_of_a_page_is_kept(spark, tmp_path):
    long = "x" * 200_000
    rows = [(1, "a"), (2, "a"), (2, "b"), (3, long), (3, long + "y"), (4, "c"), (4, "c"), (None, long), (None, long + "z")]
    write_archives(spark.createDataFrame([(i, "http://a.example/", t) for i, t in rows], "page_id long, url string, html string"), f"{tmp_path}/warc")
    got = read_archives(spark, f"{tmp_path}/warc").collect()
    assert len({r.record_id for r in got}) == len(rows)
    payloads = {r.record_id: r.payload for r in got}
    assert sorted(r.payload or payloads[r.refers_to] for r in got) == sorted(t.encode() for _, t in rows)
    assert sum(r.record_type == "revisit" for r in got) == 2
