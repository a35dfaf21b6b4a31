"""Find passages of benchmark texts in training documents with a positional inverted index.

Every run of ten words of a benchmark text is a window.  Its rarest word in the documents tells where to look.
The index stores the postings of the two rarest words of all windows: document, position, and the words around.
The rarest word's postings, moved back by the word's place in the benchmark text, say where that text would start;
so do those of the second rarest, and only places on which both lists agree are compared word by word.  All steps are Spark's own functions.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.columns import let, text_or_empty
from epiframe.sources.tables import read_table
from epiframe.sources.workspace import run_folder, stored

#: Words are runs of ASCII letters and digits and all characters beyond ASCII.
SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
WINDOW = 10
#: Size of the bit table that sorts out most words without postings before the index is joined.
BITS = 1 << 20
_PLACE = ["doc_id", "text_key"]


def passage_words(text: str | Column) -> Column:
    """The words of a text, with A-Z as small letters."""
    return F.array_remove(F.split(F.translate(text_or_empty(text), ascii_uppercase, ascii_lowercase), SEPARATORS), "")


def _hashed(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _around(terms: Column, at: Column, window: int) -> Column:
    """The ``window - 1`` terms on either side of a place and the one between; null beyond the text's ends."""
    return F.transform(F.sequence(F.lit(1 - window), F.lit(window - 1)), lambda k: F.get(terms, at + k))


def passages(items: DataFrame) -> DataFrame:
    """The distinct texts of ``items`` as ``terms``, each with a ``passage`` number and its ``item_ids``."""
    named = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), _hashed(passage_words("text")).alias("terms"))
    grouped = named.where(F.size("terms") > 0).groupBy("terms").agg(F.collect_set("item_id").alias("item_ids"))
    return grouped.select(F.xxhash64("terms").alias("passage"), "terms", "item_ids")


def term_counts(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """How often each of the distinct ``terms`` occurs in all documents, as ``(term, times)``."""
    words = docs.select(F.explode(passage_words("text")).alias("word")).select(F.xxhash64("word").alias("term"))
    return words.join(terms, "term", "left_semi").groupBy("term").agg(F.count("*").alias("times"))


def anchors(texts: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """Places in the passages that hold the rarest or second rarest word of a window.

    Returns ``passage``, ``place``, ``term``, ``around``, ``least`` (words that have to agree) and
    whether the place is the ``rarest`` or the ``second`` of some window; a passage of one word has no second.
    """
    places = texts.select("passage", F.posexplode("terms").alias("place", "term")).join(counts, "term", "left")
    place = F.struct(F.coalesce("times", F.lit(0)).alias("times"), "place", "term")
    ordered = places.groupBy("passage").agg(F.array_sort(F.collect_list(F.struct("place", place.alias("word")))).alias("words"))
    least = F.least(F.size("words"), F.lit(window))
    runs = F.transform(
        F.sequence(F.lit(1), F.size("words") - least + 1),
        lambda start: F.slice(F.array_sort(F.slice("words.word", start, least)), 1, 2),
    )
    ranked = ordered.select("passage", least.alias("least"), F.explode(runs).alias("two")).select("passage", "least", F.posexplode("two").alias("rank", "word"))
    chosen = ranked.groupBy("passage", "least", "word.place", "word.term").agg(
        F.bool_or(F.col("rank") == 0).alias("rarest"), F.bool_or(F.col("rank") == 1).alias("second")
    )
    return chosen.join(texts.select("passage", "terms"), "passage").withColumn("around", _around(F.col("terms"), F.col("place"), window)).drop("terms")


def _bit_table(terms: DataFrame) -> Column:
    """``BITS`` bits as an array of longs, with the bits of all ``terms`` set; its size does not depend on the data."""
    slot = F.col("term").bitwiseAND(F.lit(BITS - 1))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int"))
    rows = terms.groupBy(F.shiftright(slot, 6).alias("part")).agg(F.bit_or(bit).alias("bits")).collect()
    table = [0] * (BITS // 64)
    for row in rows:
        table[row.part] = row.bits
    return F.split(F.lit(",".join(map(str, table))), ",").cast("array<long>")


def posting_table(docs: DataFrame, terms: DataFrame, window: int) -> DataFrame:
    """Per document: ``n_words`` and the ``postings`` (term, position, words around) of at least the given terms."""
    table = _bit_table(terms)

    def listed(term: Column) -> Column:
        slot = term.bitwiseAND(F.lit(BITS - 1))
        return F.bit_get(F.get(table, F.shiftright(slot, 6).cast("int")), slot.bitwiseAND(F.lit(63)).cast("int")) == 1

    def indexed(words: Column) -> Column:
        found = F.filter(F.transform(words, lambda term, i: F.struct(term.alias("term"), i.alias("position"))), lambda p: listed(p["term"]))
        postings = F.transform(found, lambda p: F.struct(p["term"].alias("term"), p["position"].alias("position"), _around(words, p["position"], window).alias("near")))
        return F.struct(F.size(words).cast("long").alias("n_words"), postings.alias("postings"))

    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_key"), let(_hashed(passage_words("text")), indexed).alias("of"))
    return keyed.select(*_PLACE, "of.*")


def _agreeing(equal: Column, window: int) -> tuple[Column, Column]:
    """How many neighbours agree without a break before and after the middle of ``equal``."""
    before = F.array_position(F.reverse(F.slice(equal, 1, window - 1)), False)
    after = F.array_position(F.slice(equal, window + 1, window - 1), False)
    return tuple(F.when(at == 0, window - 1).otherwise(at - 1).cast("int") for at in (before, after))


def benchmark_matches(index: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Where documents hold words of a passage at the passage's own distances.

    One row per document, ``passage`` and ``start`` (where the passage's first word would stand) on which the postings of
    a rarest and a second rarest word agree.  ``spans`` are the stretches (first and last position) of whole windows, which are exact phrases;
    without any, the match is one of proximity: rare words at the right distance among others that differ.
    """
    postings = index.select(*_PLACE, F.explode("postings").alias("p")).select(*_PLACE, "p.*")
    equal = F.zip_with("near", "around", lambda a, b: F.coalesce(a == b, F.lit(False)))
    met = postings.join(places, "term").withColumn("equal", equal)
    before, after = _agreeing(F.col("equal"), window)
    span = F.when(
        F.col("rarest") & (before + after + 1 >= F.col("least")), F.struct((F.col("position") - before).alias("first"), (F.col("position") + after).alias("last"))
    )
    lists = met.select(*_PLACE, "passage", (F.col("position") - F.col("place")).alias("start"), "least", "rarest", "second", span.alias("span"))
    both = lists.groupBy(*_PLACE, "passage", "start").agg(
        F.bool_or("rarest").alias("rarest"), F.bool_or(F.col("second") | (F.col("least") == 1)).alias("second"), F.collect_set("span").alias("spans")
    )
    return both.where("rarest AND second").drop("rarest", "second")


def contaminated_documents(docs: DataFrame, items: DataFrame, folder: str, window: int = WINDOW) -> DataFrame:
    """How much of each document repeats ``window`` or more successive words of a benchmark text.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other columns are ignored.  A
    benchmark text of fewer words counts as one window, one without words as none, and a null text has no words.  Returns per row of
    ``docs`` its ``doc_id``, ``n_words``, ``n_hit`` (words inside any such passage) and the ``item_ids`` of the texts found, in order;
    a null item_id is the empty text.  Rows that repeat a doc_id are judged by their own texts.
    """
    texts = stored(passages(items), folder, "passages")
    vocabulary = stored(texts.select(F.explode("terms").alias("term")).distinct(), folder, "vocabulary")
    counts = stored(term_counts(docs, vocabulary), folder, "term-counts")
    places = stored(anchors(texts, counts, window), folder, "anchors")
    index = stored(posting_table(docs, places.select("term").distinct(), window), folder, "postings")
    phrases = benchmark_matches(index, places, window).where(F.size("spans") > 0)
    found = phrases.join(texts.select("passage", "item_ids"), "passage").groupBy(*_PLACE).agg(
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("spans")))).alias("spans"),
    )
    covered = F.aggregate(
        "spans",
        F.struct(F.lit(0).cast("long").alias("words"), F.lit(-1).alias("last")),
        lambda total, span: F.struct(
            (total["words"] + F.greatest(span["last"] - F.greatest(span["first"] - 1, total["last"]), F.lit(0))).alias("words"),
            F.greatest(total["last"], span["last"]).alias("last"),
        ),
    )["words"]
    hits = found.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "item_ids", covered.alias("n_hit"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    return index.select(*_PLACE, "n_words").join(hits, same, "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"), F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids")
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in all ``documents``, with a digest of the items found in each."""
    docs, items = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    found = contaminated_documents(docs, items, run_folder(spark, "decontamination"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
