"""Near-duplicate documents: MinHash signatures, banding, exact confirmation and connected components.

Every text gets one minimum per universal hash function over its whole
shingle set.  Texts that agree in all rows of a band are candidates.  Texts with equal sets count
as one from the start.  A first pass compares each text of a band group with the group's most
central text, which settles nearly all large groups.  A second pass compares all texts that share a band but no
component, block by block, so that only links and never the candidates are written.  A candidate link must pass first the estimate
from the signatures and then the comparison of the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from epiframe.llm.components import connected_components
from epiframe.llm.shingles import mix, shingle_set
from epiframe.sources.tables import read_table
from epiframe.sources.workspace import run_folder, stored

#: A pair at 85% likeness shares no band of 4 rows among 32 with a probability below 1e-10.
BANDS, ROWS = 32, 4
#: Candidates whose estimated likeness lies this far below the threshold are not compared in full
#: (over five standard deviations of the estimate from 128 minima).
SLACK = 0.2
#: Large groups are compared in blocks of about this many texts, two blocks at a time.
BLOCK = 512
#: So many shingles are counted at once when the sets of two blocks are compared.
_COLUMNS = 4096
_SHINGLES_AT_ONCE = 8192
_rng = np.random.default_rng(20240607)
_FACTORS = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _rng.integers(0, 1 << 63, BANDS * ROWS, dtype=np.uint64)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The least value of each universal hash function over a non-empty shingle set, as 32-bit numbers."""
    low = np.full(len(_FACTORS), np.iinfo(np.uint64).max, dtype=np.uint64)
    for at in range(0, len(shingles), _SHINGLES_AT_ONCE):
        block = shingles[at : at + _SHINGLES_AT_ONCE]
        for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS, strict=True)):
            low[i] = min(low[i], (block * factor + shift).min())
    return (low >> np.uint64(32)).astype(np.uint32)


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; it holds the band's number, so keys of different bands differ."""
    rows = signature.astype(np.uint64).reshape(BANDS, ROWS)
    key = np.arange(BANDS, dtype=np.uint64)
    for r in range(ROWS):
        key = mix(key * np.uint64(0x9E3779B97F4A7C15) + rows[:, r])
    return key.view(np.int64)


def _set_key(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Per row: ``doc_id``, the set's size and key, its bands, and a byte of each minimum."""

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, keys, bands, signatures = [], [], [], []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_buffer() or b"", shingle_words) if text.is_valid else np.empty(0)
                sizes.append(len(shingles))
                if len(shingles):
                    signature = minima(shingles)
                    keys.append(_set_key(shingles))
                    bands.append(band_keys(signature))
                    signatures.append(signature.astype(np.uint8).tobytes())
                else:
                    keys.append(None)
                    bands.append(None)
                    signatures.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(keys, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                    pa.array(signatures, pa.binary()),
                ],
                names=["doc_id", "n_shingles", "set_key", "bands", "signature"],
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary"
    )


def _full_sets(docs: DataFrame, shingle_words: int) -> DataFrame:
    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column("text"):
                shingles = shingle_set(text.as_buffer() or b"", shingle_words)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([_set_key(shingles)], pa.binary()), pa.array([shingles.view(np.int64)], pa.list_(pa.int64()))],
                    names=["set_key", "shingles"],
                )

    return docs.select("text").mapInArrow(full, "set_key binary, shingles array<long>")


def _band_members(texts: DataFrame, folder: str) -> DataFrame:
    """``(band, set_key, members)`` for every text in a band group of more than one."""
    entries = stored(texts.select("set_key", F.explode("bands").alias("band")), folder, "bands")
    groups = entries.groupBy("band").agg(F.count("*").alias("members")).where("members > 1")
    return stored(entries.join(stored(groups, folder, "groups"), "band"), folder, "members")


def _hubs(members: DataFrame, folder: str) -> DataFrame:
    """The most central text of each band group, as ``(band, hub)``.

    Central is the text that shares bands with most others: copies with few changes lie close to
    their common original, and copies with many changes are more like it than like each other.
    """
    weights = stored(members.groupBy("set_key").agg(F.sum("members").alias("weight")), folder, "weights")
    hubs = (
        members.join(weights, "set_key")
        .groupBy("band")
        .agg(F.max(F.struct("weight", "set_key")).getField("set_key").alias("hub"))
    )
    return stored(hubs, folder, "hubs")


@F.pandas_udf(DoubleType())
def _estimated(a: pd.Series, b: pd.Series) -> pd.Series:
    """Likeness from the share of equal signature bytes, corrected for chance agreement."""
    left = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)
    right = np.frombuffer(b"".join(b), np.uint8).reshape(len(b), -1)
    return pd.Series(((left == right).mean(axis=1) * 256 - 1) / 255)


def _sets_of(keys: DataFrame, texts: DataFrame, docs: DataFrame, folder: str, shingle_words: int) -> DataFrame:
    """``(set_key, shingles)`` for each of the distinct ``keys``."""
    ids = texts.join(keys, "set_key").select(F.col("first_id").alias("doc_id"))
    sets = _full_sets(docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL").join(ids, "doc_id"), shingle_words)
    return stored(sets.dropDuplicates(["set_key"]), folder, "sets")


def _confirmed(pairs: DataFrame, texts: DataFrame, docs: DataFrame, folder: str, shingle_words: int, percent: int) -> DataFrame:
    """The pairs (``set_key``, ``hub`` and any other columns) whose full shingle sets are alike enough."""
    side = texts.select("set_key", "signature", "n_shingles")
    likely = (
        pairs.join(side, "set_key")
        .join(side.toDF("hub", "hub_signature", "hub_shingles"), "hub")
        .where(F.least("n_shingles", "hub_shingles") * 100 >= F.greatest("n_shingles", "hub_shingles") * percent)
        .where(_estimated("signature", "hub_signature") >= percent / 100 - SLACK)
        .select(*pairs.columns)
    )
    likely = stored(likely, folder, "pairs")
    sets = _sets_of(likely.select("set_key").union(likely.select("hub")).distinct(), texts, docs, folder, shingle_words)
    shared = F.size(F.array_intersect("shingles", "hub_shingles"))
    return (
        likely.join(sets, "set_key")
        .join(sets.toDF("hub", "hub_shingles"), "hub")
        .select(*pairs.columns, shared.alias("_shared"), (F.size("shingles") + F.size("hub_shingles")).alias("_both"))
        .where(F.col("_shared") * 100 >= (F.col("_both") - F.col("_shared")) * percent)
        .select(*pairs.columns)
    )


def _in_cells(rows: DataFrame, group: str) -> DataFrame:
    """``rows`` dealt to cells so that any two texts of a ``group`` of ``members`` texts meet in one of them.

    A group of up to ``BLOCK`` texts is one cell.  A larger one is cut into blocks, and every two blocks are a cell.
    """
    blocks = F.ceil(F.col("members") / BLOCK)
    dealt = rows.withColumn("_own", F.pmod(F.xxhash64("set_key"), blocks)).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cell = F.xxhash64(group, F.least("_own", "_other"), F.greatest("_own", "_other"))
    return dealt.where((blocks == 1) | (F.col("_own") != F.col("_other"))).withColumn("cell", cell).drop("_own", "_other", group, "members")


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each cell, from batches sorted by ``cell``."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = pa.Table.from_batches([batch])
        rows = rows if held is None else pa.concat_tables([held, rows])
        cells = rows.column("cell").to_numpy()
        starts = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1).tolist()]
        for start, end in zip(starts, starts[1:], strict=False):
            yield rows.slice(start, end - start)
        held = rows.slice(starts[-1])
    if held is not None:
        yield held


def _connecting(labels: np.ndarray, alike: Callable[[int], np.ndarray]) -> Iterator[tuple[int, int]]:
    """As few pairs of alike rows as connect all that are alike.

    Rows with equal labels count as connected.  ``alike(i)`` tells which of the rows after ``i`` are like it.
    """
    labels = labels.copy()
    for i in range(len(labels) - 1):
        if (labels[i + 1 :] == labels[i]).all():
            continue
        found = i + 1 + np.flatnonzero(alike(i) & (labels[i + 1 :] != labels[i]))
        if len(found):
            joined, at = np.unique(labels[found], return_index=True)
            yield from ((i, j) for j in found[at].tolist())
            labels[np.isin(labels, joined)] = labels[i]


def _numbered(keys: list[bytes]) -> np.ndarray:
    numbers: dict[bytes, int] = {}
    return np.array([numbers.setdefault(k, len(numbers)) for k in keys])


def _compared(rows: DataFrame, links: Callable[[pa.Table], Iterator[tuple[bytes, bytes]]]) -> DataFrame:
    """``(src, dst)`` for the ``links`` that each cell's rows give."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            found = list(links(cell))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(side, pa.binary()) for side in zip(*found, strict=True)], names=["src", "dst"])

    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions") or 200)
    return rows.repartition(tasks, "cell").sortWithinPartitions("cell").mapInArrow(compare, "src binary, dst binary")


def _likely_links(percent: int) -> Callable[[pa.Table], Iterator[tuple[bytes, bytes]]]:
    """Links between texts of different components whose signatures do not rule the threshold out."""
    least = ((percent / 100 - SLACK) * 255 + 1) / 256 * BANDS * ROWS

    def links(cell: pa.Table) -> Iterator[tuple[bytes, bytes]]:
        keys, roots = cell.column("set_key").to_pylist(), _numbered(cell.column("root").to_pylist())
        sizes = cell.column("n_shingles").to_numpy()
        signatures = np.frombuffer(b"".join(cell.column("signature").to_pylist()), np.uint8).reshape(len(keys), -1)

        def alike(i: int) -> np.ndarray:
            near = np.minimum(sizes[i], sizes[i + 1 :]) * 100 >= np.maximum(sizes[i], sizes[i + 1 :]) * percent
            near &= roots[i + 1 :] != roots[i]
            at = np.flatnonzero(near)
            near[at] = np.count_nonzero(signatures[i + 1 + at] == signatures[i], axis=1) >= least
            return near

        for i, j in _connecting(np.arange(len(keys)), alike):
            yield keys[i], keys[j]

    return links


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.int64)
    for first in range(0, int(common.sum()), _COLUMNS):
        start, end = np.searchsorted(column, [first, first + _COLUMNS])
        held = np.zeros((len(sets), min(_COLUMNS, int(common.sum()) - first)), np.float32)
        held[owner[start:end], column[start:end] - first] = 1
        shared += (held @ held.T).astype(np.int64)
    return shared


def _exact_links(percent: int) -> Callable[[pa.Table], Iterator[tuple[bytes, bytes]]]:
    """Links between components that have texts with full shingle sets alike enough."""

    def links(cell: pa.Table) -> Iterator[tuple[bytes, bytes]]:
        roots = cell.column("root").to_pylist()
        sets = [s.values.to_numpy() for s in cell.column("shingles")]
        sizes, shared = np.array([len(s) for s in sets]), shared_counts(sets)

        def alike(i: int) -> np.ndarray:
            both = shared[i, i + 1 :]
            return both * 100 >= (sizes[i] + sizes[i + 1 :] - both) * percent

        for i, j in _connecting(_numbered(roots), alike):
            yield roots[i], roots[j]

    return links


def _links_across(
    members: DataFrame, rooted: DataFrame, texts: DataFrame, docs: DataFrame, folder: str, shingle_words: int, percent: int
) -> DataFrame:
    """Links ``(src, dst)`` between the roots of components, from all texts that share a band but no component.

    Signatures first sort these texts into families: whatever may be alike is in one family.  Full sets are then read
    once per text and compared within each family.
    """
    roots = rooted.select("set_key", "root")
    placed = stored(members.join(roots, "set_key"), folder, "placed")
    split = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high").select("band")
    near = placed.join(stored(split, folder, "split"), "band").join(texts.select("set_key", "signature", "n_shingles"), "set_key")
    likely = stored(_compared(_in_cells(near, "band"), _likely_links(percent)), folder, "likely")
    families = stored(connected_components(likely, f"{folder}/likely-links").toDF("set_key", "family").distinct(), folder, "families")
    sizes = stored(families.groupBy("family").agg(F.count("*").alias("members")), folder, "family-sizes")
    sets = _sets_of(families.select("set_key"), texts, docs, folder, shingle_words)
    cells = stored(_in_cells(families.join(sizes, "family").join(roots, "set_key"), "family"), folder, "cells")
    return _compared(cells.join(sets, "set_key"), _exact_links(percent))


def _rooted(texts: DataFrame, members: DataFrame, docs: DataFrame, folder: str, shingle_words: int, percent: int) -> DataFrame:
    """Each text's ``set_key`` and ``first_id`` with the ``root`` of its component over all links."""
    hubs = _hubs(members, folder)
    pairs = members.join(hubs, "band").where(F.col("set_key") != F.col("hub")).select("set_key", "hub").distinct()
    central = _confirmed(pairs, texts, docs, f"{folder}/central", shingle_words, percent)
    roots = connected_components(central.select(F.col("set_key").alias("src"), F.col("hub").alias("dst")), f"{folder}/central")
    rooted = (
        texts.select("set_key", "first_id")
        .join(roots.withColumnRenamed("node", "set_key"), "set_key", "left")
        .withColumn("root", F.coalesce("root", "set_key"))
    )
    rooted = stored(rooted, folder, "roots")
    across = _links_across(members, rooted, texts, docs, f"{folder}/across", shingle_words, percent)
    merged = connected_components(across, f"{folder}/across")
    return rooted.join(merged.toDF("root", "merged"), "root", "left").select(
        "set_key", "first_id", F.coalesce("merged", "root").alias("root")
    )


def near_duplicate_classes(
    docs: DataFrame, folder: str, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets are alike.

    ``docs`` has ``doc_id`` and ``text``; other columns are ignored.  Two
    documents are linked when 100 * |intersection| >= ``percent`` * |union|.  Returns one row per input row:
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id that
    can be reached over links) and ``kept`` (the row's doc_id is its
    component_id).  Documents without words or text are linked with
    nothing.  Rows with a null doc_id are linked through equal sets only and
    count as kept only if no row of their group has an id.  Work tables go below ``folder``.
    """
    rows = stored(sketches(docs, shingle_words), folder, "sketches")
    texts = stored(
        rows.where("n_shingles > 0")
        .groupBy("set_key")
        .agg(F.min("doc_id").alias("first_id"), F.first(F.struct("bands", "signature", "n_shingles")).alias("sketch"))
        .select("set_key", "first_id", "sketch.*"),
        folder,
        "texts",
    )
    members = _band_members(texts.where("first_id IS NOT NULL"), folder)
    rooted = stored(_rooted(texts, members, docs, folder, shingle_words, percent), folder, "components")
    firsts = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = stored(rooted.join(firsts, "root").select("set_key", "component_id"), folder, "classes")
    return (
        rows.select("doc_id", "n_shingles", "set_key")
        .join(named, "set_key", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")))
        .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def without_near_duplicates(docs: DataFrame, folder: str, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, its columns unchanged.

    Of rows that repeat a doc_id one row per text stays, and so it does of rows without an id unless all of them are copies
    of documents with one.
    """
    classes = stored(near_duplicate_classes(docs, folder, shingle_words, percent), folder, "verdicts")
    repeated = classes.groupBy("doc_id").agg(F.count("*").alias("rows"), F.max("kept").alias("kept")).where("NOT kept OR rows > 1")
    repeated = stored(repeated.select(F.col("doc_id").alias("_id"), "kept"), folder, "dropped-or-repeated")
    key = F.col("doc_id").cast("long").eqNullSafe(F.col("_id"))
    once = docs.join(repeated, key, "left_anti")
    several = docs.join(repeated.where("kept"), key, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(several)


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents alike in at least 85% of their three-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return near_duplicate_classes(docs, run_folder(spark, "near-duplicates"), shingle_words=3, percent=85)
