"""Quality rules: counts that expose broken text, and a likelihood ratio against trusted text.

A document's hashed words and word pairs are scored by how much likelier each is in trusted documents than
in the whole corpus.  The mean over the document, so that length does not
matter, is compared with a fixed threshold.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.columns import BLANK, gram_hashes, let, text_or_empty, word_hashes
from epiframe.sources.tables import read_table

#: Number of counters that hashed words and word pairs share.
BUCKETS = 1 << 15
#: At most this many trusted documents are used; their ids are sent to every executor.
TRUSTED_LIMIT = 20_000
#: So many grams with the corpus's own shares are added to the trusted ones (at most as many as the corpus has), so that
#: a small trusted set says little and never makes common words look bad.
SMOOTHING = 100_000
#: Documents whose mean log-likelihood ratio lies below this are rejected.
THRESHOLD = -0.10
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5


def _repeated_words(hashes: Column) -> Column:
    """Number of words covered by windows that occur at least twice in the text."""

    def covered(windows: Column) -> Column:
        ranked = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        twice = let(
            ranked,
            lambda r: F.filter(
                r, lambda w, k: F.coalesce(F.get(r, k - 1)["h"] == w["h"], F.lit(False)) | F.coalesce(F.get(r, k + 1)["h"] == w["h"], F.lit(False))
            ),
        )
        places = F.sort_array(F.transform(twice, lambda w: w["i"]))
        return F.aggregate(
            places,
            F.struct(F.lit(0).alias("end"), F.lit(0).alias("total")),
            lambda a, i: F.struct(
                (i + REPEAT_WINDOW).alias("end"),
                (a["total"] + i + REPEAT_WINDOW - F.greatest(a["end"], i)).alias("total"),
            ),
            lambda a: a["total"],
        )

    return let(
        gram_hashes(hashes, REPEAT_WINDOW),
        lambda windows: F.when(F.size(F.array_distinct(windows)) < F.size(windows), covered(windows)).otherwise(0),
    )


def _duplicate_lines(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK[1:]}"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def text_counts(text: Column, score: Callable[[Column], Column]) -> Column:
    """A struct of the base counts of one text, with ``score`` applied to its word hashes.

    Null text counts as empty.  A line counts if it has a word, and as a duplicate if it equals an earlier line.
    """
    text = text_or_empty(text)
    return let(
        word_hashes(text),
        lambda hashes: F.struct(
            F.size(hashes).cast("long").alias("n_words"),
            (F.length(text) - F.regexp_count(text, F.lit(BLANK))).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _duplicate_lines(text).cast("long").alias("n_dup_lines"),
            _repeated_words(hashes).cast("long").alias("n_repeat_words"),
            score(hashes).alias("score"),
        ),
    )


def _judged(counts: Column) -> Column:
    """The counts with ``base_failed`` and ``kept``."""
    failed = (counts["n_words"] < MIN_WORDS) | (counts["n_repeat_words"] * 100 > counts["n_words"] * MAX_REPEATED_PERCENT)
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return F.struct(
        *[counts[f].alias(f) for f in fields],
        failed.alias("base_failed"),
        (~failed & (counts["score"] >= THRESHOLD)).alias("kept"),
        counts["score"].alias("score"),
    )


def _features(hashes: Column) -> Column:
    """Counter numbers of a text's words and word pairs."""
    return F.transform(F.concat(hashes, gram_hashes(hashes, 2)), lambda h: F.pmod(h, F.lit(BUCKETS)).cast("int"))


def gram_weights(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """Log-likelihood ratio of each counter, trusted documents against the whole corpus.

    The counts cover every document.  ``trusted`` holds ``doc_id``; of more
    than ``TRUSTED_LIMIT`` ids, those with the least hashes are used.  What
    reaches the driver are ``BUCKETS`` pairs of counts.
    """
    ids = trusted.select(F.col("doc_id").cast("long")).where("doc_id IS NOT NULL").distinct()
    ids = ids.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRUSTED_LIMIT).withColumn("trusted", F.lit(1))
    counts = (
        docs.select(F.col("doc_id").cast("long"), "text")
        .join(F.broadcast(ids), "doc_id", "left")
        .select("trusted", F.explode(let(word_hashes(F.col("text")), _features)).alias("bucket"))
        .groupBy("bucket")
        .agg(F.count("*").alias("raw"), F.count("trusted").alias("target"))
    )
    rows = counts.collect()
    raw_total, target_total = sum(r.raw for r in rows), sum(r.target for r in rows)
    added = min(SMOOTHING, raw_total)
    weights = [0.0] * BUCKETS
    if target_total:
        for r in rows:
            share = r.raw / raw_total
            weights[r.bucket] = log((r.target + added * share) / (target_total + added) / share)
    return weights


def _verdict(docs: DataFrame, trusted: DataFrame) -> Column:
    """A struct of counts, ``base_failed``, ``kept`` and ``score`` for the ``text`` of a row of ``docs``."""
    weights = F.from_json(F.lit(json.dumps(gram_weights(docs, trusted))), "array<double>")

    def score(hashes: Column) -> Column:
        return let(
            _features(hashes),
            lambda grams: F.aggregate(grams, F.lit(0.0), lambda a, g: a + F.get(weights, g)) / F.greatest(F.size(grams), F.lit(1)),
        )

    return let(text_counts(F.col("text"), score), _judged)


def quality_verdicts(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """Judge every document; all columns of ``docs`` stay, the counts, ``score`` and ``kept`` are added.

    ``docs`` has ``doc_id`` and ``text``; columns of the same names as added ones are replaced.  A document
    is kept if it passes the base counts and its ``score``, the mean
    log-likelihood ratio of its words and word pairs, is at least
    ``THRESHOLD``.  Without trusted documents every score is 0.
    """
    added = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"]
    own = [F.col(f"`{c}`") for c in docs.columns if c not in added]
    return docs.select(*own, F.inline(F.array(_verdict(docs, trusted))))


def good_documents(docs: DataFrame, trusted: DataFrame) -> DataFrame:
    """The documents that :func:`quality_verdicts` keeps, with their own columns only, whatever these are called."""
    return docs.where(_verdict(docs, trusted)["kept"])


def trusted_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids of the documents that people labelled as good and harmless."""
    return read_table(spark, tables_dir, "labels").where("quality = 1 AND toxic = 0").select("doc_id")


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and verdict for every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return quality_verdicts(docs, trusted_documents(spark, tables_dir)).drop("text")
