"""Quality counts and fingerprints against plain Python over small made-up texts."""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import functions as F

from epiframe.llm.fingerprints import edited_fingerprints, fingerprint, likeness
from epiframe.llm.quality import quality_verdicts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PROSE = "the river runs past the old mill and over the weir into the quiet valley below"


def _counts(text):
    text = text or ""
    words, places, covered = WORD.findall(text), {}, set()
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i : i + 5]), []).append(i)
    for found in places.values():
        if len(found) > 1:
            covered.update(k for i in found for k in range(i, i + 5))
    lines = [line for line in text.split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_quality_counts_and_verdicts(spark):
    good = [f"{PROSE} number{i} with more to tell" for i in range(40)]
    bad = [" ".join(f"{w}$$$" for w in PROSE.split()) + f" %%% junk{i}" for i in range(40)]
    odd = [None, "", " ", "a b", "a b c d e f g h i j " * 3, "x\nx\n\n \nx", "é|ü <b>", "w " * 5000]
    rows = [(i, t, 5.0) for i, t in enumerate(good + bad + odd)] + [(0, good[0], 5.0), (None, good[1], None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    trusted = spark.createDataFrame([(i,) for i in range(40)] + [(None,)], "doc_id long")
    got = quality_verdicts(docs, trusted).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == _counts(r.text)
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
    verdicts = {r.doc_id: r.kept for r in got}
    assert all(verdicts[i] for i in range(40))
    assert not any(verdicts[i] for i in range(40, 80))
    assert quality_verdicts(docs.limit(0), trusted).count() == 0
    assert quality_verdicts(docs, trusted.limit(0)).where("kept").count() > 80


def test_edited_texts_and_likeness(spark):
    texts = [None, "", "one", "two", PROSE, PROSE + " again", "naïve café 🙂 " * 7, " ".join(f"w{i}" for i in range(3000))]
    rows = [(10 * i - 30, t, "x") for i, t in enumerate(texts)]
    got = {r.doc_id: r for r in edited_fingerprints(spark.createDataFrame(rows, "doc_id long, text string, next string")).collect()}
    falling = sorted(rows, reverse=True, key=lambda r: r[0])
    for k, (doc_id, text, _) in enumerate(falling):
        text, following = text or "", falling[(k + 1) % len(rows)][1] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[doc_id].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert got[doc_id].n_chars == len(text)
        assert 0 <= got[doc_id].near_edited <= 1
    assert got[-30].fingerprint == got[-20].fingerprint == ""
    assert got[-10].near_next == 0  # two texts of one word each


def test_likeness_estimates_the_share_of_common_shingles(spark):
    words = [f"w{i}" for i in range(1200)]
    rows = [(" ".join(words[:800]), " ".join(words[k : 800 + k])) for k in (0, 100, 400, 800)]
    pairs = spark.createDataFrame(rows, "a string, b string").select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("j"))
    for row, true in zip(pairs.collect(), (1.0, 696 / 896, 396 / 1196, 0.0), strict=True):
        assert abs(row.j - true) < 0.13


def test_one_document_follows_itself(spark):
    row = edited_fingerprints(spark.createDataFrame([(1, "abcd")], "doc_id long, text string")).first()
    assert row.edited_sha256 == hashlib.sha256(b"abab").hexdigest()
    assert row.near_next == 1
