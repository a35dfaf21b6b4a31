"""Encode documents as token ids and keep them bit-packed in binary files.

A file is a row of blocks, and a block holds whole documents in order::

    4 bytes  "TOKS"
    uint32   bits per id, the least that hold every id of the vocabulary
    uint64   number of documents
    int64[]  doc_id of each document (the least int64 for null)
    uint64[] end of each document, in ids from the block's start
    bytes    all ids, each in that many bits, lowest bit first, filled up to whole bytes
    1 byte   newline

Document k's ids start at bit ``ends[k - 1] * bits``, so any document can be read without its neighbours.
"""

from __future__ import annotations

import functools
import os
import re
import zlib
from array import array
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from epiframe.llm.binary_files import read_files, write_blocks
from epiframe.sources.tables import read_table
from epiframe.sources.workspace import run_folder, stored

MAGIC = b"TOKS"
NO_ID = -(1 << 63)
#: A block is closed once it has so many ids, a file once it has so many blocks: about 16 MB at 16 bits.
BLOCK_IDS = 1 << 19
BLOCKS_PER_FILE = 16
END_ID = 2
#: Encoded parts of texts that a Python worker remembers; later ones are encoded each time.
KNOWN_PARTS = 500_000
_BORDER = re.compile(r"(?<=[a-zA-Zà-öø-ÿß])(?=[.,*%&$#!])")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids of ``bits`` bits each, without gaps."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    return np.packbits((ids[:, None] >> np.arange(bits)) & 1, bitorder="little").tobytes()


def unpack(data: bytes | memoryview, bits: int, start: int, end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of packed data, read from their own bytes only."""
    first = start * bits // 8
    part = np.frombuffer(data, np.uint8)[first : -(-end * bits // 8)]
    if bits in (8, 16, 32):
        return part.view(f"<u{bits // 8}").astype(np.uint32)
    skipped = start * bits - first * 8
    flags = np.unpackbits(part, bitorder="little")[skipped : skipped + (end - start) * bits]
    return flags.reshape(-1, bits) @ (1 << np.arange(bits, dtype=np.uint32))


def block_bytes(doc_ids: list[int | None], ids: list[np.ndarray], bits: int) -> bytes:
    """One block without its end mark."""
    head = np.array([bits], "<u4").tobytes() + np.array([len(doc_ids)], "<u8").tobytes()
    names = np.array([NO_ID if d is None else d for d in doc_ids], "<i8").tobytes()
    ends = np.cumsum([len(x) for x in ids]).astype("<u8").tobytes()
    return MAGIC + head + names + ends + pack(np.concatenate(ids), bits)


def blocks(content: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, int, memoryview]]:
    """``(doc_ids, ends, bits, packed ids)`` of each block in a file."""
    at, data = 0, memoryview(content)
    while at < len(data):
        if data[at : at + 4] != MAGIC:
            raise ValueError("not a token file")
        bits = int(np.frombuffer(data, "<u4", 1, at + 4)[0])
        docs = int(np.frombuffer(data, "<u8", 1, at + 8)[0])
        names = np.frombuffer(data, "<i8", docs, at + 16)
        ends = np.frombuffer(data, "<u8", docs, at + 16 + 8 * docs).astype(np.int64)
        at += 16 + 16 * docs
        size = -(-int(ends[-1]) * bits // 8)
        yield names, ends, bits, data[at : at + size]
        at += size + 1


@functools.cache
def word_encoder(tokenizer_path: str) -> Callable[[str], np.ndarray]:
    """Encode texts with a tokenizer that drops blanks and never joins across them, nor a letter with punctuation.

    The parts of a text between such borders are then encoded one by one with the same result, and frequent
    ones only once.  The encoder and what it remembers serve all tasks of a Python worker.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    known: dict[str, bytes] = {}

    def encode(text: str) -> np.ndarray:
        parts = _BORDER.sub(" ", text).replace("\n", " ").split(" ")
        found = list(map(known.get, parts))
        if None in found:
            new = list({part for part, ids in zip(parts, found, strict=True) if ids is None})
            encodings = tokenizer.encode_batch_fast(new, add_special_tokens=False)
            fresh = {part: array("I", e.ids).tobytes() for part, e in zip(new, encodings, strict=True)}
            if len(known) < KNOWN_PARTS:
                known.update(fresh)
            found = [fresh[part] if ids is None else ids for part, ids in zip(parts, found, strict=True)]
        return np.frombuffer(b"".join(found), np.uint32)

    return encode


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_ID) -> None:
    """Write the ids of every ``text``, each followed by ``end_id``, in ascending order of ``doc_id``.

    Null text counts as empty, a null doc_id comes first.  Every executor must find the tokenizer's file.
    """
    bits = max(Tokenizer.from_file(tokenizer_path).get_vocab_size() - 1, end_id, 1).bit_length()
    end = np.array([end_id], "<u4")

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, names, ids, held = word_encoder(tokenizer_path), [], [], 0
        for batch in batches:
            for name, text in zip(batch.column("doc_id"), batch.column("text"), strict=True):
                names.append(name.as_py())
                ids.append(np.concatenate([encode(text.as_py() or ""), end]))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield pa.RecordBatch.from_arrays([pa.array([block_bytes(names, ids, bits)], pa.binary())], names=["block"])
                    names, ids, held = [], [], 0
        if names:
            yield pa.RecordBatch.from_arrays([pa.array([block_bytes(names, ids, bits)], pa.binary())], names=["block"])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    write_blocks(ordered.mapInArrow(encoded, "block binary"), path, b"\n", BLOCKS_PER_FILE)


def read_token_counts(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Per document, from the files: ``doc_id``, ``start``, ``n_tokens`` and the ids' ``ids_crc32``.

    ``start`` is the number of ids in all documents before it.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, content in zip(batch.column("path"), batch.column("content"), strict=True):
                before = 0
                for names, ends, bits, packed in blocks(content.as_buffer()):
                    starts = np.concatenate([[0], ends[:-1]])
                    ids = unpack(packed, bits, 0, int(ends[-1])).astype("<u4")
                    sums = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([file.as_py()] * len(names)),
                            pa.array(names, mask=names == NO_ID),
                            pa.array(starts + before),
                            pa.array(ends - starts),
                            pa.array(sums, pa.int64()),
                        ],
                        names=["path", "doc_id", "at", "n_tokens", "ids_crc32"],
                    )
                    before += int(ends[-1])

    rows = read_files(spark, path).mapInArrow(read, "path string, doc_id long, at long, n_tokens long, ids_crc32 long")
    rows = stored(rows, folder, "counts")
    # One row per file: the window is small.
    earlier = Window.orderBy("path").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy("path").agg(F.sum("n_tokens").alias("ids"))
    files = files.select("path", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return rows.join(files, "path").select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", "ids_crc32")


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Write all documents as token files and report what the files hold.

    The tokenizer's folder is ``TOKENIZER_DIR`` of the environment unless given.
    """
    folder = run_folder(spark, "token-files")
    tokenizer_path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(read_table(spark, tables_dir, "documents"), f"{folder}/tokens", tokenizer_path)
    return read_token_counts(spark, f"{folder}/tokens", folder)
