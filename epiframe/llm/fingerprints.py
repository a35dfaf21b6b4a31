"""Short fingerprints that tell how alike two texts are.

One-permutation MinHash: each shingle of five words is hashed once, the hash's upper part picks one of
``BINS`` bins, and each bin keeps its least hash.  An empty bin takes the value of a filled one, which it finds by its own
pseudo-random walk over the bins (optimal densification), so that any two
texts agree in a bin with the probability of their likeness.  Of every bin four bits are
stored, as one hexadecimal digit; ``likeness`` corrects for digits that agree by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epiframe.llm.columns import WORD, gram_hashes, let, text_or_empty, word_hashes
from epiframe.sources.tables import read_table

SHINGLE_WORDS = 5
BINS = 256
#: Each bin walks over all bins from a start of its own with an odd stride of its own.
_STARTS = [(i * 2654435761 >> 7) % BINS for i in range(1, BINS + 1)]
_STRIDES = [(i * 40503 >> 5) % BINS | 1 for i in range(1, BINS + 1)]
_INVERSES = [pow(stride, -1, BINS) for stride in _STRIDES]
#: So many steps are taken for all empty bins together; what is then still empty is looked up at once.
_JOINT_STEPS = 4
#: Hexadecimal digits kept of a bin's least hash, besides the two that name the bin.
_DIGITS = 6


def _bin(h: Column) -> Column:
    return F.shiftright(h, 56) + BINS // 2


def _bin_values(shingles: Column) -> Column:
    """For each bin its least hash without the bin's number, as hexadecimal digits; a dot for an empty bin."""
    # In sorted order a bin's hashes follow each other, its least one first.
    firsts = let(
        F.sort_array(shingles), lambda r: F.filter(r, lambda h, i: (i == 0) | (_bin(h) != _bin(F.get(r, i - 1))))
    )

    def gap(a: Column, end: Column) -> Column:
        return F.repeat(F.lit(".,"), (end - a["next"]).cast("int"))

    joined = F.aggregate(
        firsts,
        F.struct(F.lit("").alias("values"), F.lit(0).cast("long").alias("next")),
        lambda a, h: F.struct(
            F.concat(a["values"], gap(a, _bin(h)), F.right(F.lpad(F.hex(h), 16, "0"), F.lit(_DIGITS)), F.lit(",")).alias("values"),
            (_bin(h) + 1).cast("long").alias("next"),
        ),
        lambda a: F.concat(a["values"], gap(a, F.lit(BINS))),
    )
    return F.slice(F.split(joined, ","), 1, BINS)


def _filled(values: Column) -> Column:
    """No bin empty: an empty one takes the value of the first filled bin on its walk."""
    numbers = F.filter(F.transform(values, lambda v, i: F.when(v != ".", i)), lambda i: i.isNotNull())

    def nearest(bins: Column, i: Column) -> Column:
        steps = F.transform(bins, lambda b: F.pmod((b - F.get(F.lit(_STARTS), i)) * F.get(F.lit(_INVERSES), i), F.lit(BINS)) * BINS + b)
        return F.get(values, F.array_min(steps) % BINS)

    def step(state: Column, t: int) -> Column:
        targets = F.lit([(start + t * stride) % BINS for start, stride in zip(_STARTS, _STRIDES, strict=True)])
        return F.transform(state, lambda v, i: F.when(v != ".", v).otherwise(F.get(values, F.get(targets, i))))

    state = values
    for t in range(_JOINT_STEPS):
        state = step(state, t)
    return let(numbers, lambda bins: F.transform(state, lambda v, i: F.when(v != ".", v).otherwise(nearest(bins, i))))


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as ``BINS`` hexadecimal digits; empty for null and for a text without words.

    A text of fewer than five words has its whole word sequence as its only shingle.
    """
    shingles = let(
        word_hashes(text), lambda w: F.when(F.size(w) < SHINGLE_WORDS, F.array(F.xxhash64(w))).otherwise(gram_hashes(w, SHINGLE_WORDS))
    )
    # Every bin shows another digit of its value, so that one value in many bins doesn't agree by chance in all.
    digits = F.transform(let(_bin_values(shingles), _filled), lambda v, i: F.substring(v, i % _DIGITS + 1, F.lit(1)))
    return F.when(text_or_empty(text).rlike(WORD), F.lower(F.array_join(digits, ""))).otherwise("")


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of shingles that two fingerprinted texts have in common, from 0 to 1."""
    equal = F.size(F.filter(F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x == y), lambda same: same))
    corrected = F.greatest((equal / BINS - 1 / 16) / (15 / 16), F.lit(0.0))
    return F.when(a == b, 1.0).when((a == "") | (b == ""), 0.0).otherwise(corrected)


def with_next_document(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next``: a struct of ``columns`` from the next document in falling order of doc_id.

    The last document's next is the first.  Documents are cut into ranges of doc_id; each range gets a copy of the
    first documents of the range that follows it, so no range needs to see another, and only the
    ranges' bounds reach the driver.  Rows with equal doc_id follow in order of their text's hash; a null doc_id comes last.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)))
    ranges = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = (
        docs.select(order.alias("key"))
        .repartitionByRange(ranges, "key")
        .groupBy(F.spark_partition_id().alias("range"))
        .agg(F.min("key").alias("low"), F.max("key").alias("high"))
        .orderBy("low")
        .collect()
    )
    if not bounds:
        return docs.withColumn("next", F.struct(*columns))
    lows, highs = [b.low for b in bounds], [b.high for b in bounds]
    steps = [1 << k for k in reversed(range(len(lows).bit_length()))]
    number = F.aggregate(
        F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(F.lit(lows), at + step - 1) <= F.col("_key"), at + step).otherwise(at)
    )
    home = F.struct((F.col("_number") - 1).alias("range"), F.lit(False).alias("copy"))
    before = F.struct(F.pmod(F.col("_number"), F.lit(len(lows))).alias("range"), F.lit(True).alias("copy"))
    is_first = F.col("_key") == F.get(F.lit(highs), F.col("_number") - 1)
    placed = (
        docs.withColumn("_key", order)
        .withColumn("_number", number)
        .withColumn("_place", F.explode(F.when(is_first, F.array(home, before)).otherwise(F.array(home))))
    )
    falling = Window.partitionBy("_place.range").orderBy("_place.copy", F.desc("_key"), F.xxhash64("text"))
    return (
        placed.withColumn("next", F.lead(F.struct(*columns)).over(falling))
        .where(~F.col("_place.copy"))
        .drop("_key", "_number", "_place")
    )


def edited_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it.

    The edited text has its last half (rounded down, in code points) replaced by as many
    leading code points of the next document in falling order of doc_id.
    Returns ``doc_id``, ``n_chars``, ``edited_sha256``, both fingerprints, and the likeness of the text's fingerprint
    to the edited one (``near_edited``) and to the next document's (``near_next``).  Null texts count as empty.
    """
    own = docs.select("doc_id", text_or_empty("text").alias("text")).withColumn("fingerprint", fingerprint(F.col("text")))
    pairs = with_next_document(own, ["text", "fingerprint"])
    half = F.floor(F.length("text") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.length("text") - half), F.substring("next.text", F.lit(1), half))
    made = let(edited, lambda e: F.struct(F.sha2(e, 256).alias("sha256"), fingerprint(e).alias("fingerprint")))
    return pairs.withColumn("edited", made).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.col("edited.sha256").alias("edited_sha256"),
        "fingerprint",
        F.col("edited.fingerprint").alias("edited_fingerprint"),
        likeness(F.col("fingerprint"), F.col("edited.fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next.fingerprint")).alias("near_next"),
    )


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited versions."""
    return edited_fingerprints(read_table(spark, tables_dir, "documents"))
