"""Mix the documents of several sources so that each source gets its share of the words.

Every source's documents fall by hash into blocks.  A source gives whole passes over its blocks and then
the blocks that come nearest to what its target leaves.  A splitting tree deals the drawn
blocks to output shards: each node halves its shards and draws the left half's number of blocks per source from the
multivariate hypergeometric distribution, so quotas are exact and every shard is a
fair sample.  Within a shard documents are ordered by hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.columns import word_count
from epiframe.sources.tables import read_table
from epiframe.sources.workspace import run_folder, stored

SEED = 71
BLOCKS = 1024
#: A source is repeated at most this often.
MAX_PASSES = 3
WORDS_PER_SHARD = 4_000_000
WEIGHTS = (5.0, 2.0, 1.0)
#: With more sources than this the table of draws (about 20 KB each) is joined by a shuffle, not a broadcast.
BROADCAST_SOURCES = 500


def target_sizes(sizes: Sequence[int], weights: Sequence[float]) -> list[float]:
    """Share the sum of ``sizes`` by weight, no source above ``MAX_PASSES`` times its size.

    What a full source cannot take is shared again among the others by weight.
    """
    targets = [0.0] * len(sizes)
    total, open_ = float(sum(sizes)), [i for i, s in enumerate(sizes) if s > 0]
    left = total
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = [i for i in open_ if weights[i] * unit > MAX_PASSES * sizes[i]]
        if not full:
            for i in open_:
                targets[i] = weights[i] * unit
            break
        for i in full:
            targets[i] = float(MAX_PASSES * sizes[i])
            left -= targets[i]
        open_ = [i for i in open_ if i not in set(full)]
    return targets


def drawn_blocks(blocks: np.ndarray, sizes: np.ndarray, target: float, seed: int) -> list[int]:
    """Blocks in the order they are drawn, so that their sizes add up to nearly ``target``."""
    rng = np.random.default_rng([SEED, seed])
    whole = int(sizes.sum())
    passes = min(MAX_PASSES, int(target // whole)) if whole else 0
    out = [int(b) for _ in range(passes) for b in rng.permutation(blocks)]
    left = target - passes * whole if passes < MAX_PASSES else 0.0
    skipped = []
    for i in rng.permutation(len(blocks)):
        if 0 < sizes[i] <= left:
            out.append(int(blocks[i]))
            left -= int(sizes[i])
        elif sizes[i]:
            skipped.append(i)
    best = min(skipped, key=lambda i: abs(left - sizes[i]), default=None)
    if passes < MAX_PASSES and best is not None and abs(left - sizes[best]) < left:
        out.append(int(blocks[best]))
    return out


def shard_quotas(drawn: Sequence[int], shards: int) -> np.ndarray:
    """Number of blocks of each source (columns) in each shard (rows); column sums are ``drawn``."""
    quotas = np.zeros((shards, len(drawn)), dtype=np.int64)
    rng = np.random.default_rng(SEED)
    nodes = [(0, shards, np.asarray(drawn, dtype=np.int64))]
    while nodes:
        first, end, counts = nodes.pop()
        if end - first == 1:
            quotas[first] = counts
            continue
        middle = (first + end) // 2
        share = int(counts.sum()) * (middle - first) // (end - first)
        left = rng.multivariate_hypergeometric(counts, share, method="marginals")
        nodes += [(first, middle, left), (middle, end, counts - left)]
    return quotas


def _block_draws(sized: DataFrame, sources: DataFrame, sizes: list[int], folder: str) -> DataFrame:
    """Per source number: for each block the shards that draw it."""
    blocks = sized.groupBy("source", "block").agg(F.sum("size").alias("size"))
    blocks = blocks.join(F.broadcast(sources) if len(sizes) <= BROADCAST_SOURCES else sources, blocks["source"].eqNullSafe(sources["name"]))

    def choose(part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values("block")
        number = int(part["number"].iloc[0])
        order = drawn_blocks(part["block"].to_numpy(), part["size"].to_numpy(), float(part["target"].iloc[0]), number)
        return pd.DataFrame({"number": [number], "blocks": [order]})

    order = stored(
        blocks.select("number", "block", blocks["size"], "target").groupBy("number").applyInPandas(choose, "number int, blocks array<int>"),
        folder,
        "drawn",
    )
    drawn = [0] * len(sizes)
    for row in order.select("number", F.size("blocks").alias("n")).collect():
        drawn[row.number] = row.n
    bounds = np.cumsum(shard_quotas(drawn, max(1, -(-sum(sizes) // WORDS_PER_SHARD))), axis=0)

    def deal(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for number, blocks in zip(part["number"], part["blocks"], strict=True):
                shards: list[list[int]] = [[] for _ in range(BLOCKS)]
                for block, shard in zip(blocks, np.searchsorted(bounds[:, number], np.arange(len(blocks)), "right"), strict=True):
                    shards[block].append(int(shard))
                rows.append((number, shards))
            yield pd.DataFrame(rows, columns=["number", "shards"])

    return order.mapInPandas(deal, "number int, shards array<array<int>>")


def mixture_plan(docs: DataFrame, folder: str, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """Every row of ``docs`` with its part in the mix.

    ``docs`` has ``doc_id``, ``source`` and ``text``.  Sources in code-point
    order, null last, have the given weights in turn.  Adds ``size`` (words; 0 for null text),
    ``source_size``, ``target`` (words the source should give) and ``shards``: one output shard for
    each time the mix takes the document, none if it is left out.  One row of sums per source reaches the driver.
    """
    block = F.pmod(F.xxhash64("doc_id", "text", F.lit(SEED)), F.lit(BLOCKS)).cast("int")
    sized = docs.drop("size", "block", "source_size", "target", "shards").withColumns({"size": word_count(F.col("text")), "block": block})
    blocks = stored(sized.groupBy("source", "block").agg(F.sum("size").alias("size")), folder, "blocks")
    totals = blocks.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [row["size"] for row in totals]
    targets = target_sizes(sizes, [weights[i % len(weights)] for i in range(len(sizes))])
    sources = docs.sparkSession.createDataFrame(
        [(i, row["source"], row["size"], target) for i, (row, target) in enumerate(zip(totals, targets, strict=True))],
        "number int, name string, source_size long, target double",
    )
    parts = stored(sources.join(_block_draws(blocks, sources, sizes, folder), "number"), folder, "parts")
    return (
        sized.join(F.broadcast(parts) if len(sizes) <= BROADCAST_SOURCES else parts, F.col("source").eqNullSafe(F.col("name")))
        .withColumn("shards", F.get("shards", F.col("block")))
        .drop("number", "name", "block")
    )


def mixed_documents(docs: DataFrame, folder: str, weights: Sequence[float] = WEIGHTS) -> DataFrame:
    """The mix itself: the columns of ``docs``, one row each time a document is taken, shuffled within shards."""
    taken = mixture_plan(docs, folder, weights).select(*docs.columns, F.posexplode("shards").alias("_time", "_shard"))
    taken = taken.withColumn("_place", F.xxhash64("doc_id", "text", "_time", F.lit(SEED + 1)))
    return taken.repartition("_shard", F.pmod("_place", F.lit(8))).sortWithinPartitions("_shard", "_place").select(*docs.columns)


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the mix takes, beside its source's size and target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    plan = mixture_plan(docs, run_folder(spark, "mixing"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards")
