"""Mixing targets and packing rules on small made-up tables."""

from __future__ import annotations

from collections import defaultdict

import numpy as np

from epiframe.llm.mixing import mixed_documents, mixture_plan, shard_quotas, target_sizes
from epiframe.llm.packing import packed_documents, packed_sequences

DOCS = "doc_id long, text string, source string, size string"


def test_targets_are_shared_by_weight_below_the_limit():
    assert target_sizes([100, 100, 100], [5, 2, 1]) == [187.5, 75.0, 37.5]
    # The first would get 5/8 of 210 but stops at 30; the rest is shared 2 to 1.
    assert target_sizes([10, 100, 100], [5, 2, 1]) == [30.0, 120.0, 60.0]
    assert target_sizes([0, 10], [5, 2]) == [0.0, 10.0]
    assert target_sizes([], []) == []


def test_quotas_deal_every_block_once():
    quotas = shard_quotas([1000, 0, 37], 7)
    assert quotas.sum(axis=0).tolist() == [1000, 0, 37]
    assert np.ptp(quotas.sum(axis=1)) <= 3


def test_mix_comes_near_targets_and_repeats(spark, tmp_path):
    rows = [(i, "w " * (1 + i % 50), f"s{i % 4}" if i % 5 else None, "x") for i in range(2000)] + [(None, None, "s0", "x"), (7, "w " * 8, "s3", "x")]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixture_plan(docs, str(tmp_path / "a")).collect()
    assert len(plan) == len(rows)
    taken, targets = defaultdict(int), {}
    for r in plan:
        assert r.size == len((r.text or "").split())
        assert len(r.shards) <= 3
        taken[r.source] += r.size * len(r.shards)
        targets[r.source] = r.target
    assert all(abs(taken[s] - t) <= 0.01 * t for s, t in targets.items())
    again = mixture_plan(docs, str(tmp_path / "b")).collect()
    assert sorted(map(str, plan)) == sorted(map(str, again))
    mixed = mixed_documents(docs, str(tmp_path / "c"))
    assert mixed.columns == docs.columns
    assert mixed.count() == sum(len(r.shards) for r in plan)
    assert mixed_documents(docs.limit(0), str(tmp_path / "d")).count() == 0


def test_packing_keeps_its_rules(spark):
    rows = [(i, f"s{i % 9}" if i % 10 else None, 1 + (i * 37) % 130, i % 300, "x") for i in range(900)]
    rows += [(5000, "s1", 1000, None, "x"), (5001, None, None, None, "x"), (5001, None, 0, None, "x"), (None, "s2", 3, 4, "x")]
    got = packed_sequences(spark.createDataFrame(rows, "doc_id long, source string, size long, cluster long, bin string"), capacity=256).collect()
    assert sum(r.size for r in got) == sum(r[2] or 0 for r in rows)
    bins, clusters = defaultdict(list), {r[0]: r[3] for r in rows}
    for r in got:
        assert (r.bin_id is None) == (r.size == 0)
        if r.size:
            bins[r.bin_id].append(r)
    for pieces in bins.values():
        pieces.sort(key=lambda r: r.start)
        assert [r.start for r in pieces] == [sum(p.size for p in pieces[:k]) for k in range(len(pieces))]
        assert sum(r.size for r in pieces) <= 256
        held = [clusters[r.doc_id] for r in pieces if clusters[r.doc_id] is not None]
        assert len(held) == len(set(held))
    assert sum(r.size for r in got) / (256 * len(bins)) > 0.9
    long = sorted((r.piece_start, r.size) for r in got if r.doc_id == 5000)
    assert long == [(0, 256), (256, 256), (512, 256), (768, 232)]


def test_copies_never_share_a_sequence(spark):
    docs = spark.createDataFrame([(i, "Same  words" if i % 2 else "same words", None, "x") for i in range(30)] + [(99, None, None, None)], DOCS)
    got = packed_documents(docs).collect()
    assert len({r.bin_id for r in got if r.size}) == 30
    assert packed_documents(docs.limit(0)).count() == 0
