"""Find the licences that texts state, by the sentences of their notices and one-line references.

Every known wording is cut into sentences, and each normalised sentence gets an identifier.  A text is searched for all known
sentences at once; a wording is a rule, the sequence of its sentences' identifiers, and holds where they follow one another
without other words between them.  Longer rules come before shorter ones: what lies inside a longer wording states nothing.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from epiframe.llm.licence_wordings import NOTICES, short_forms
from epiframe.sources.tables import read_table

HOLDER = "{holder}"
#: A holder's name has one to so many words.
HOLDER_WORDS = 6
#: Known wordings are sent to every task, so a table of more characters than this is refused.
WORDINGS_LIMIT = 64_000_000

_WORD = re.compile(r"[^\W_]+")
_PART = re.compile(r"(\{holder\})|(?<=[.!?:;])\s+")


def normalised(text: str) -> str:
    """The runs of letters and digits of a text in small letters, with one space around each."""
    return " ".join(["", *_WORD.findall(text.lower()), ""])


@dataclass(frozen=True)
class Wording:
    """A rule: sentences in order, each with the number of holders' names before it."""

    licence: str
    is_notice: bool
    sentences: tuple[tuple[int, str], ...]
    #: Holders' names after the last sentence.
    names_after: int

    @classmethod
    def of(cls, licence: str, is_notice: bool, text: str) -> Wording:
        sentences, names = [], 0
        for part in _PART.split(text):
            if part == HOLDER:
                names += 1
            elif part and (sentence := normalised(part)).strip():
                sentences.append((names, sentence))
                names = 0
        return cls(licence, is_notice, tuple(sentences), names)


@dataclass
class Recogniser:
    """Finds the wordings that a text states."""

    wordings: Iterable[Wording]
    _starting: dict[str, list[Wording]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        self._sentences = ahocorasick.Automaton()
        for wording in dict.fromkeys(self.wordings):
            if wording.sentences:
                self._starting.setdefault(wording.sentences[0][1], []).append(wording)
                for _, sentence in wording.sentences:
                    self._sentences.add_word(sentence, sentence)
        self._sentences.make_automaton()

    def _span(self, wording: Wording, start: int, found: dict[str, set[int]], n_words: int) -> tuple[int, int] | None:
        """First and last word (exclusive) of the wording where its first sentence begins at ``start``; None if it does not hold there."""
        ends = {start}
        for place, (names, sentence) in enumerate(wording.sentences):
            if names and place:
                ends = {e + k for e in ends for k in range(names, names * HOLDER_WORDS + 1)}
            length = sentence.count(" ") - 1
            ends = {e + length for e in ends & found[sentence]}
        before, after = wording.sentences[0][0], wording.names_after
        last = max((e for e in ends if e + after <= n_words), default=None)
        if last is None or start < before:
            return None
        # A name at either end reaches as far as it may.
        return max(0, start - before * HOLDER_WORDS), min(n_words, last + after * HOLDER_WORDS)

    def stated(self, text: str) -> list[Wording]:
        """Wordings that occur outside longer ones, in the order of their first words."""
        if not self._starting:
            return []
        plain = normalised(text)
        hits = [(end - len(sentence) + 1, sentence) for end, sentence in self._sentences.iter(plain)]
        if not hits:
            return []
        spaces = [i for i, c in enumerate(plain) if c == " "]
        found: defaultdict[str, set[int]] = defaultdict(set)
        for offset, sentence in hits:
            found[sentence].add(bisect_right(spaces, offset) - 1)
        spans: dict[tuple[int, int], list[Wording]] = {}
        for first, wordings in self._starting.items():
            for start in found[first]:
                for wording in wordings:
                    if span := self._span(wording, start, found, len(spaces) - 1):
                        spans.setdefault(span, []).append(wording)
        out: dict[Wording, None] = {}
        reached = -1
        for start, end in sorted(spans, key=lambda s: (s[0], -s[1])):
            if end > reached:
                out.update(dict.fromkeys(spans[start, end]))
                reached = end
        return list(out)


def stated_licences(texts: DataFrame, key: str, wordings: list[Wording]) -> DataFrame:
    """``key`` and ``found``, the licences of each text in order, with whether a notice and whether a short form states them.

    ``found`` is empty where nothing is stated or the text is null.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        recogniser = Recogniser(wordings)
        kind = pa.list_(pa.struct([("license_id", pa.string()), ("full_notice", pa.bool_()), ("short_form", pa.bool_())]))
        for batch in batches:
            rows = []
            for text in batch.column(1):
                kinds: dict[str, set[bool]] = {}
                for wording in recogniser.stated(text.as_py() or ""):
                    kinds.setdefault(wording.licence, set()).add(wording.is_notice)
                rows.append([{"license_id": k, "full_notice": True in v, "short_form": False in v} for k, v in kinds.items()])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=[key, "found"])

    columns = texts.select(key, "text")
    found = "array<struct<license_id: string, full_notice: boolean, short_form: boolean>>"
    return columns.mapInArrow(scan, f"`{key}` {columns.schema[key].dataType.simpleString()}, found {found}")


def common_wordings() -> list[Wording]:
    """Wordings of common software and content licences."""
    notices = [Wording.of(licence, True, text) for licence, texts in NOTICES.items() for text in texts]
    return notices + [Wording.of(licence, False, text) for licence, texts in short_forms().items() for text in texts]


def listed_wordings(licences: DataFrame) -> list[Wording]:
    """Wordings of a table with ``license_id``, ``notice`` and ``short_forms``; a table too large to be a list of licences is refused."""
    characters = F.coalesce(F.length("notice"), F.lit(0)) + F.coalesce(F.length(F.array_join("short_forms", "")), F.lit(0))
    if (licences.agg(F.sum(characters)).first()[0] or 0) > WORDINGS_LIMIT:
        raise ValueError(f"the licences hold more than {WORDINGS_LIMIT} characters")
    out = []
    for row in licences.select("license_id", "notice", "short_forms").collect():
        out += [Wording.of(row.license_id, True, row.notice or "")]
        out += [Wording.of(row.license_id, False, text or "") for text in row.short_forms or []]
    return out


def licence_scan(docs: DataFrame) -> DataFrame:
    """``doc_id`` of every document with ``licences``, the common licences it states, and ``noticed``, those stated by a full notice."""
    found = stated_licences(docs.select(F.col("doc_id").cast("long"), "text"), "doc_id", common_wordings())
    notices = F.filter("found", lambda f: f["full_notice"])
    return found.select("doc_id", F.col("found.license_id").alias("licences"), notices["license_id"].alias("noticed"))


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that each document states."""
    return licence_scan(read_table(spark, tables_dir, "documents"))


def source_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each source text's stated licences out of the table of licences, one row for each."""
    wordings = listed_wordings(read_table(spark, tables_dir, "licenses"))
    found = stated_licences(read_table(spark, tables_dir, "source_texts"), "path", wordings)
    return found.select("path", F.inline("found"))
