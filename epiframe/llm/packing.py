"""Pack documents into training sequences of fixed length by conflict-constrained best fit.

Documents are dealt by hash to shards of bounded size, and each shard is packed on its own.  Its
bins are kept in order of free space.  A document, longest first, goes to the tightest
bin that holds neither a text of its duplicate cluster nor one of its source slot; if
the tightest does not fit these rules, the search goes on to the next larger one, and
opens a new bin after the last.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.columns import let, words
from epiframe.sources.tables import read_table

CAPACITY = 2048
#: Documents per shard on average; with this many, the bins left open at a shard's end hardly count.
SHARD_DOCUMENTS = 4096
PACKED = "bin_id long, start long, doc_id long, source string, piece_start long, size long"


def source_slots(sources: list[str | None], sizes: list[int], capacity: int) -> list[int | None]:
    """A slot number per document; two documents in one slot never share a bin.

    A source has one slot, or, if it holds so many of the documents that bins would stay half
    empty, as many as its share calls for.  Documents without a source have no slot.
    """
    per_bin = capacity * len(sizes) / max(1, sum(sizes))
    first, slots = 0, {}
    for source, n in sorted(Counter(s for s in sources if s is not None).items()):
        count = max(1, round(2 * per_bin * n / len(sources)))
        slots[source] = (first, count)
        first += count
    seen: Counter = Counter()
    out: list[int | None] = []
    for source in sources:
        if source is None:
            out.append(None)
            continue
        start, count = slots[source]
        out.append(start + seen[source] % count)
        seen[source] += 1
    return out


def best_fit(sizes: list[int], slots: list[int | None], clusters: list[int | None], capacity: int) -> list[int]:
    """Bin number of each document; ``sizes`` are at most ``capacity`` and in falling order."""
    repeated = {c: i for i, c in enumerate(k for k, n in Counter(clusters).items() if n > 1 and k is not None)}
    free: list[tuple[int, int]] = []  # (free space, bin), in order
    in_slots: list[int] = []
    in_clusters: list[int] = []
    out = []
    for size, slot, cluster in zip(sizes, slots, clusters, strict=True):
        slot_bit = 0 if slot is None else 1 << slot
        cluster_bit = 1 << repeated[cluster] if cluster in repeated else 0
        at = bisect_left(free, (size, -1))
        while at < len(free) and (in_slots[free[at][1]] & slot_bit or in_clusters[free[at][1]] & cluster_bit):
            at += 1
        if at < len(free):
            space, number = free.pop(at)
        else:
            space, number = capacity, len(in_slots)
            in_slots.append(0)
            in_clusters.append(0)
        in_slots[number] |= slot_bit
        in_clusters[number] |= cluster_bit
        if space > size:
            insort(free, (space - size, number))
        out.append(number)
    return out


def _pack_shard(part: pd.DataFrame, capacity: int) -> pd.DataFrame:
    part = part.sort_values(["size", "doc_id", "cluster"], ascending=[False, True, True], kind="stable")
    # Whole stretches of a long document fill bins of their own; its rest is packed like a short document.
    rest = (part["size"] % capacity).where(part["size"] % capacity > 0, capacity)
    full = part.loc[part.index.repeat((part["size"] - rest) // capacity)]
    full = full.assign(piece_start=full.groupby(level=0).cumcount() * capacity, size=capacity, bin=range(len(full)), start=0)
    tail = part.assign(piece_start=part["size"] - rest, size=rest).sort_values("size", ascending=False, kind="stable")
    sizes = tail["size"].tolist()
    sources = [None if pd.isna(s) else s for s in tail["source"]]
    clusters = [None if pd.isna(c) else int(c) for c in tail["cluster"]]
    bins = best_fit(sizes, source_slots(sources, sizes, capacity), clusters, capacity)
    tail = tail.assign(bin=[len(full) + b for b in bins])
    tail["start"] = tail.groupby("bin")["size"].cumsum() - tail["size"]
    out = pd.concat([full, tail])
    out["bin_id"] = out["shard"].astype("int64") * 2**32 + out["bin"]
    return out[["bin_id", "start", "doc_id", "source", "piece_start", "size"]]


def packed_sequences(sized: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place every document in sequences of ``capacity`` units.

    ``sized`` has ``doc_id``, ``source``, ``size`` (units, such as words or
    tokens) and ``cluster`` (equal for copies; null: none).  Returns one row
    per piece: ``bin_id``, ``start`` in the bin, ``doc_id``, ``source``, ``piece_start`` in the document
    and ``size``.  Documents longer than a bin are cut; those with a null or zero
    size keep one row with a null bin.
    """
    rows = sized.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce(F.col("size"), F.lit(0)).cast("long").alias("size"), F.col("cluster").cast("long")
    )
    shards = max(1, round(rows.count() / SHARD_DOCUMENTS))
    shard = F.pmod(F.xxhash64("doc_id", "cluster", "size"), F.lit(shards)).cast("int")
    packed = (
        rows.where("size > 0")
        .withColumn("shard", shard)
        .groupBy("shard")
        .applyInPandas(lambda part: _pack_shard(part, capacity), PACKED)
    )
    none = F.lit(None).cast("long")
    empty = rows.where("size = 0").select(
        none.alias("bin_id"), none.alias("start"), "doc_id", "source", F.lit(0).cast("long").alias("piece_start"), "size"
    )
    return packed.union(empty)


def packed_documents(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack texts by their number of words; texts equal but for case and spacing form a cluster."""
    measured = let(words(F.lower("text")), lambda w: F.struct(F.size(w).alias("size"), F.xxhash64(w).alias("cluster")))
    sized = docs.select("doc_id", "source", measured.alias("m")).select("doc_id", "source", "m.*")
    return packed_sequences(sized, capacity)


def document_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training sequences of 2,048 words made from all documents."""
    return packed_documents(read_table(spark, tables_dir, "documents"))
