"""Benchmark passages in documents against a search for every window."""

from __future__ import annotations

import random
import re

from epiframe.llm.decontamination import anchors, benchmark_matches, contaminated_documents, passages, posting_table, term_counts

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SMALL = {upper: upper + 32 for upper in range(65, 91)}


def words_of(text):
    return WORDS.findall((text or "").translate(SMALL))


def searched(docs, items, window):
    out = []
    for doc_id, text in docs:
        words, hit, found = words_of(text), set(), set()
        for item_id, passage in items:
            terms = words_of(passage)
            size = min(window, len(terms))
            for start in range(len(terms) - size + 1 if terms else 0):
                for at in range(len(words) - size + 1):
                    if words[at : at + size] == terms[start : start + size]:
                        hit.update(range(at, at + size))
                        found.add("" if item_id is None else str(item_id))
        out.append((doc_id, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_hits_equal_a_search_for_every_window(spark, tmp_path):
    rng = random.Random(3)

    # Made-up texts of few different words, so that windows nearly match in many places.
    def text(n):
        return " ".join(rng.choice(["der", "Die", "é1", "É1", "of", "x-y", "Rare%d" % rng.randint(0, 9)]) for _ in range(n))

    items = [(i, text(rng.randint(1, 12))) for i in range(12)] + [(2, text(9)), (None, "one"), (50, None), (51, "..."), (11, text(6)), (110, "of of of")]
    docs = [(i, text(rng.randint(0, 60))) for i in range(60)]
    for i in range(60, 100):
        passage = words_of(rng.choice(items)[1])
        docs.append((i, f"{text(8)}, {' / '.join(passage).upper()} {text(5)} {' '.join(passage[1:])}"))
    docs += [(3, "one more"), (3, "one more"), (None, "ONE"), (None, None), (200, ""), (201, "of " * 3000)]
    left = spark.createDataFrame([(*d, 1, "y") for d in docs], "doc_id long, text string, n_hit int, term string")
    right = spark.createDataFrame([(*i, "z") for i in items], "item_id long, text string, terms string")
    got = contaminated_documents(left, right, str(tmp_path), window=4).collect()
    assert sorted(((r.doc_id, r.n_words, r.n_hit, r.item_ids) for r in got), key=str) == searched(docs, items, 4)


def test_rare_words_at_their_distance_match_without_the_phrase(spark):
    items = spark.createDataFrame([(1, "a quick brown fox jumps")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "the quick red fox jumps over"), (2, "quick and then a fox"), (3, "a a a brown brown")], "doc_id long, text string")
    texts = passages(items)
    places = anchors(texts, term_counts(docs, texts.selectExpr("explode(terms) AS term").distinct()), 5)
    index = posting_table(docs, places.select("term").distinct(), 5)
    assert [(r.doc_id, r.start, r.spans) for r in benchmark_matches(index, places, 5).collect()] == [(1, 0, [])]


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    some = spark.createDataFrame([(1, "Some words.")], "doc_id long, text string")
    assert contaminated_documents(docs, items, str(tmp_path / "a")).count() == 0
    assert [tuple(r) for r in contaminated_documents(some, items, str(tmp_path / "b")).collect()] == [(1, 2, 0, [])]
