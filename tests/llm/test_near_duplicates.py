"""Near duplicates against brute force over small made-up texts, and components against union-find."""

from __future__ import annotations

import random
import re

import pytest

from epiframe.llm.components import connected_components
from epiframe.llm.near_duplicates import near_duplicate_classes, without_near_duplicates
from epiframe.llm.shingles import shingle_set

SCHEMA = "doc_id long, text string, bands string, root int"


def _brute_force(rows, words, percent):
    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({c: c + 32 for c in range(65, 91)}))
        return {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()

    sets = {d: shingles(t) for d, t, *_ in rows}
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for a, x in sets.items():
            for b, y in sets.items():
                if x and y and 100 * len(x & y) >= percent * len(x | y) and group[a] != group[b]:
                    group[a] = group[b] = min(group[a], group[b])
                    changed = True
    return {d: (len(sets[d]), group[d], group[d] == d) for d in sets}


def _texts():
    rng = random.Random(5)
    base = [f"w{rng.randrange(500)}" for _ in range(120)]
    near = []
    for _ in range(12):
        words = list(base)
        for _ in range(rng.randrange(4)):
            words[rng.randrange(120)] = f"x{rng.randrange(999)}"
        near.append(" ".join(words))
    other = [" ".join(f"y{rng.randrange(900)}" for _ in range(60)) for _ in range(5)]
    odd = [None, "", " \n\t", "One", "one", "one two", "ONE  two\n", "ärger Ärger", near[0].upper(), near[0] + "\n", "long " * 20000]
    return [(i, t, "x", 1) for i, t in enumerate(near + other + odd)]


@pytest.mark.parametrize(("words", "percent"), [(3, 85), (5, 80)])
def test_groups_match_brute_force(spark, tmp_path, words, percent):
    rows = _texts()
    got = near_duplicate_classes(spark.createDataFrame(rows, SCHEMA), str(tmp_path), words, percent).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == _brute_force(rows, words, percent)


def test_repeated_rows_and_null_ids_leave_one_row_per_text(spark, tmp_path):
    rows = [(1, "a b c d e f", "x", 1)] * 2 + [(2, "A b c d e f", "x", 1), (None, "a b c d e f", "x", 1), (None, "q", "x", 1), (4, None, None, None)]
    kept = without_near_duplicates(spark.createDataFrame(rows, SCHEMA), str(tmp_path)).collect()
    assert sorted((r.doc_id or 0, r.text or "") for r in kept) == [(0, "a b c d e f"), (0, "q"), (1, "a b c d e f"), (4, "")]
    assert kept[0].__fields__ == ["doc_id", "text", "bands", "root"]


def test_empty_table(spark, tmp_path):
    assert near_duplicate_classes(spark.createDataFrame([], SCHEMA), str(tmp_path)).count() == 0


def test_shingles_do_not_depend_on_the_piece_size(monkeypatch):
    text = ("alpha  beta\tgamma " * 50 + "x" * 300 + " end").encode()
    whole = shingle_set(text, 3)
    monkeypatch.setattr("epiframe.llm.shingles._PIECE", 64)
    assert (shingle_set(text, 3) == whole).all()


def test_components_match_union_find(spark, tmp_path):
    rng = random.Random(3)
    edges = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(100 + i, 101 + i) for i in range(20)] + [(None, 5), (7, 7)]
    parent = {n: n for e in edges if None not in e for n in e}
    for _ in edges:
        for a, b in edges:
            if a is not None:
                parent[a] = parent[b] = min(parent[a], parent[b])
    linked = {n for a, b in edges if a is not None and a != b for n in (a, b)}
    got = connected_components(spark.createDataFrame(edges, "src long, dst long"), str(tmp_path)).collect()
    assert sorted((r.node, r.root) for r in got) == sorted((n, parent[n]) for n in linked)
