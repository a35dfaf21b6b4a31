"""Quality scores against trusted documents."""

from __future__ import annotations

import random

from epiframe.llm.quality import quality_verdicts


def test_junk_on_every_other_word_is_rejected(spark, monkeypatch):
    # Weights are set by hand: texts score -0.12, as texts do that have junk on every other word.
    monkeypatch.setattr("epiframe.llm.quality.gram_weights", lambda docs, trusted: [-0.12] * (1 << 15))
    docs = spark.createDataFrame([(1, "a b c d e f g h i j k l")], "doc_id long, text string")
    assert not quality_verdicts(docs, docs.select("doc_id")).first().kept


def test_few_trusted_documents_do_not_reject_a_large_corpus(spark):
    rng = random.Random(4)
    rows = [(i, " ".join(f"w{int(rng.paretovariate(0.7)) % 5000}" for _ in range(100))) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    judged = quality_verdicts(docs, docs.where("doc_id < 20").select("doc_id")).where("NOT base_failed")
    good, kept = judged.selectExpr("count(*)", "count_if(kept)").first()
    assert good > 1000
    assert kept >= 0.99 * good
