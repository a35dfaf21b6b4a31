"""Stated licences, against a word-by-word search; the texts are made up for the tests."""

from __future__ import annotations

import os
import re

import pytest

from epiframe.llm.licence_wordings import NOTICES, short_forms
from epiframe.llm.licenses import Recogniser, Wording, common_wordings, licence_scan, source_licences

COMMON = Recogniser(common_wordings())
MIT = NOTICES["MIT"][0]
BSD = NOTICES["BSD-3-Clause"][1]
GNU = "This program is free software; " + NOTICES["LGPL-2.1-or-later"][0].replace(", either", "; either")


def _licences(text):
    return [w.licence for w in COMMON.stated(text)]


def test_each_wording_is_found_alone():
    texts = [(k, t) for source in (NOTICES, short_forms()) for k, ts in source.items() for t in ts]
    assert {t: set(_licences(t.replace("{holder}", "A. Nyone & Sons"))) for _, t in texts} == {t: {k} for k, t in texts}


@pytest.mark.parametrize(
    ("text", "licences"),
    [
        ("Some words.\nReleased under the MIT License.", ["MIT"]),
        ("no end\nLicensed under CC BY-NC 4.0.\nmore", ["CC-BY-NC-4.0"]),
        ("MIT License\n\nCopyright (c) 2020 A. Nyone\n\n" + MIT.replace(" of ", "\n// of ").upper(), ["MIT"]),
        ("We talked about the MIT License and permission.", []),
        ("Licensed under the GNU General Public License, version 3. Licensed under the Apache License, Version 2.0.", ["GPL-3.0", "Apache-2.0"]),
        ("# SPDX-License-Identifier: Apache-2.0\nimport os", ["Apache-2.0"]),
        ("/* SPDX-License-Identifier: GPL-2.0-or-later */", ["GPL-2.0-or-later"]),
        (BSD.replace("{holder}", "the Tidewater Institute"), ["BSD-3-Clause"]),
        (BSD.split(" 3. ")[0], ["BSD-2-Clause"]),
        (GNU, ["LGPL-2.1-or-later"]),
        ("GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nCopyright", ["GPL-3.0"]),
        (MIT.replace("The above", "And now for other words. The above"), []),
        ("", []),
    ],
)
def test_common_licences(text, licences):
    assert _licences(text) == licences


def test_scan_of_documents(spark):
    rows = [(1, MIT + " Licensed under GPLv3.", "x"), (2, None, "x"), (3, "word " * 300_000 + MIT, "x"), (3, "", None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, licences string")
    got = sorted((r.doc_id, r.licences, r.noticed) for r in licence_scan(docs).collect())
    assert got == [(1, ["MIT", "GPL-3.0"], ["MIT"]), (2, [], []), (3, [], []), (3, ["MIT"], ["MIT"])]
    assert licence_scan(docs.limit(0)).collect() == []


def _longest(words, at, wanted):
    """The furthest end of the wanted words from ``at`` on, where None stands for one to six words; None if they don't follow."""
    if not wanted:
        return at
    if wanted[0] is None:
        ends = [_longest(words, at + k, wanted[1:]) for k in range(1, 7) if at + k <= len(words)]
        return max((e for e in ends if e is not None), default=None)
    return _longest(words, at + 1, wanted[1:]) if words[at : at + 1] == wanted[:1] else None


def _plainly(text, wordings):
    words = re.findall(r"[^\W_]+", text.lower())
    found = []
    for licence, notice, wording in wordings:
        parts = re.findall(r"\{holder\}|[^\W_]+", wording.lower())
        wanted = [None if p == "{holder}" else p for p in parts]
        found += [(i, end, licence, notice) for i in range(len(words)) if (end := _longest(words, i, wanted)) is not None]
    return {f[2:] for f in found if not any(o[0] <= f[0] and f[1] <= o[1] and o[1] - o[0] > f[1] - f[0] for o in found)}


def test_names_at_the_ends_and_repeated_sentences():
    wordings = [("A", True, "Ask {holder}. Ask {holder}"), ("B", True, "{holder} says yes. Or no."), ("C", False, "says yes"), ("D", False, "or no")]
    known = Recogniser(Wording.of(*w) for w in wordings)
    for text in ["ask a b ask c", "ask ask ask", "ask ask", "he says yes or no", "says yes or no", "says yes, no or no", "a says: yes. ask b, ask or no"]:
        assert {(w.licence, w.is_notice) for w in known.stated(text)} == _plainly(text, wordings), text


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_source_texts_equal_a_word_by_word_search(spark, data_root, folder):
    tables_dir = os.path.join(data_root, folder)
    wordings = []
    for r in spark.read.parquet(f"{tables_dir}/licenses.parquet").collect():
        wordings += [(r.license_id, True, r.notice), *[(r.license_id, False, s) for s in r.short_forms]]
    expected = set()
    for r in spark.read.parquet(f"{tables_dir}/source_texts.parquet").collect():
        kinds = _plainly(r.text or "", wordings)
        expected |= {(r.path, k, (k, True) in kinds, (k, False) in kinds) for k, _ in kinds}
    got = [tuple(r) for r in source_licences(spark, tables_dir).collect()]
    assert len(got) == len(set(got)) and set(got) == expected and expected
