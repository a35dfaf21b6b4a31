"""Links between texts of which neither is the most central one of its group."""

from __future__ import annotations

import random

from epiframe.llm.near_duplicates import near_duplicate_classes


def test_links_between_less_central_texts_are_found(spark, tmp_path):
    # Made-up texts: forty versions near a common original; two texts far from it, but near each other.
    original = [f"w{i}" for i in range(200)]
    rows = []
    for i in range(40):
        words = list(original)
        words[5 * i] = f"x{i}"
        rows.append((i, " ".join(words)))
    far = original[:165] + [f"z{i}" for i in range(35)]
    rows += [(100, " ".join(far)), (101, " ".join(["other", *far[1:]])), (102, " ".join([*far[:-1], "end"]))]
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: 0 for i in range(40)} | {100: 100, 101: 100, 102: 100}


def test_every_link_in_a_large_group_of_edited_copies_is_found(spark, tmp_path, monkeypatch):
    # Made-up texts: pairs with edits in the same places of one original.  The pairs share nothing that other copies lack.
    monkeypatch.setattr("epiframe.llm.near_duplicates.BLOCK", 50)
    rng = random.Random(11)
    rows = []
    for pair in range(100):
        places = rng.sample(range(300), 6)
        for doc in (2 * pair, 2 * pair + 1):
            words = [f"w{i}" for i in range(300)]
            for place in places:
                words[place] = f"x{doc}-{place}"
            rows.append((doc, " ".join(words)))
    got = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path), 3, 85).collect()
    assert {r.doc_id: r.component_id for r in got} == {doc: doc - doc % 2 for doc, _ in rows}
