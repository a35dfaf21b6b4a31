"""The whole pipeline on a sample table with nulls and repeated rows."""

from __future__ import annotations

import os

import corpus_pipeline


def test_stages_shrink_the_corpus_and_fill_sequences(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "odd"))
    rows = packed.where("bin_id IS NOT NULL").groupBy("bin_id").sum("size").collect()
    assert rows and all(r[1] <= 2048 for r in rows)


def _words(first, n):
    """Made-up text of words that no other text has."""
    return " ".join(f"w{first + i}" for i in range(n))


def test_stages_keep_the_right_documents_and_all_their_columns(spark, tmp_path):
    texts = {
        1: _words(0, 60),
        2: _words(100, 60),
        3: _words(100, 60) + " end",
        4: "too short",
        5: "again and again it says " * 30,
        6: _words(300, 60),
    }
    names = ["doc_id", "text", "source", "_verdict", "kept", "score", "size", "target", "shards", "_id", "rows", "a.b", "_place"]
    rows = [(i, t, "s" if i % 2 else None, *[f"{n} of {i}" for n in names[3:]]) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, ", ".join(["doc_id long", "text string", "source string", *[f"`{n}` string" for n in names[3:]]]))
    spark.createDataFrame([(1, 1, 0), (2, 1, 0), (6, 1, 0)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    kept = []
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == names
        got = docs.collect()
        assert all(tuple(r) == rows[r.doc_id - 1] for r in got)
        kept.append({r.doc_id for r in got})
    good, different, mixed = kept
    assert good == {1, 2, 3, 6} and different in ({1, 2, 6}, {1, 3, 6}) and mixed <= different
