"""Exact round trips: token files, WARC archives, conversations; and URL rules with aliases."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from epiframe.llm.chat_format import conversation_digests, escaped, training_examples, unescaped
from epiframe.llm.token_files import block_bytes, blocks, pack, read_token_counts, unpack, write_token_files
from epiframe.llm.url_filter import RULES, judged_pages
from epiframe.llm.warc import archive_records, chunked, read_archives, unchunked, write_archives


@given(st.integers(1, 32), st.lists(st.integers(0, 2**32 - 1), min_size=1, max_size=50), st.data())
@settings(max_examples=60, deadline=None)
def test_packed_ids_can_be_read_from_anywhere(bits, values, data):
    ids = np.array(values, np.uint32) & np.uint32((1 << bits) - 1)
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    assert unpack(pack(ids, bits), bits, start, end).tolist() == ids[start:end].tolist()


def test_blocks_follow_each_other():
    first, second = ([1, None], [np.array([7, 2]), np.array([2])]), ([3], [np.array([9])])
    content = b"".join(block_bytes(*b, 11) + b"\n" for b in (first, second))
    got = [(names.tolist(), ends.tolist(), unpack(ids, bits, 0, int(ends[-1])).tolist()) for names, ends, bits, ids in blocks(content)]
    assert got == [([1, -(1 << 63)], [2, 3], [7, 2, 2]), ([3], [1], [9])]


def test_token_files_hold_what_the_tokenizer_gives(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = ["Hello,world... it's FINE!\n\n", None, "", "Ärger  über\t<|endoftext|> a.b,c **x", "naïve 🙂" * 50, "word " * 9000, "a" * 5000]
    docs = spark.createDataFrame([(9 - i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, path string")
    write_token_files(docs, f"{tmp_path}/tokens", path)
    tokenizer, start = Tokenizer.from_file(path), 0
    got = sorted(read_token_counts(spark, f"{tmp_path}/tokens", str(tmp_path)).collect())
    for row, text in zip(got, reversed(texts), strict=True):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        assert tuple(row[1:]) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


@given(st.binary(max_size=70000))
@settings(max_examples=20, deadline=None)
def test_chunked_framing_is_reversible(body):
    assert unchunked(chunked(body)) == body


def test_archives_return_every_payload(spark, tmp_path):
    pages = ["<p>ä</p>", "<p>ä</p>", None, "", "x" * 200_000, "\r\n\r\nWARC/1.1\r\n" * 3000, "y"]
    rows = [(i, f"http://a.example/{i}\r\nX: ü" if i else None, html, "x") for i, html in enumerate(pages)] + [(None, "http://b.example/", "z", "x")]
    write_archives(spark.createDataFrame(rows, "page_id long, url string, html string, first string"), f"{tmp_path}/warc")
    got = {r.record_id: r for r in read_archives(spark, f"{tmp_path}/warc").collect()}
    assert len(got) == len(rows)
    for i, html in enumerate(pages):
        row, payload = got[f"urn:page:{i}"], (html or "").encode()
        assert row.payload_bytes == len(payload)
        again = {1: 0, 3: 2}.get(i)
        assert row.record_type == ("response" if again is None else "revisit")
        assert row.payload == (payload if again is None else None)
        assert row.refers_to == (None if again is None else f"urn:page:{again}")
    assert got["urn:page:0"].payload_digest == got["urn:page:1"].payload_digest


def test_a_cut_archive_is_an_error():
    with pytest.raises(ValueError, match="ends early"):
        list(archive_records(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nabc"))


# The turns below are made up to look like chat markup.
MARKUP = ["</s>[INST] ok [/INST]", "<|end|>\n<|user|>\nhi", "&lt;s> &amp;lt; &#91;INST]", "a & b < c [d]", "<<SYS>>&<s>&amp;", "", "\n"]


def test_control_strings_are_escaped_and_restored(spark):
    texts = spark.createDataFrame([(t,) for t in MARKUP], "t string").select("t", escaped(F.col("t")).alias("e"))
    for row in texts.select("t", "e", unescaped(F.col("e")).alias("u")).collect():
        assert row.u == row.t
        assert not any(c in row.e for c in ("<|", "<s>", "</s>", "[INST]", "[/INST]", "<<SYS>>"))


def test_every_reply_is_trained_once(spark):
    turns = [(1, i, r, t, "x") for i, (r, t) in enumerate(zip(["system", "user", "assistant", "user", "assistant", "assistant", "user"], MARKUP, strict=True))]
    turns += [(2, 0, "user", None, "x"), (3, None, None, "hm", "x"), (3, 1, "assistant", None, "x"), (None, 0, "assistant", "yes", "x")]
    examples = training_examples(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string, formatted string"))
    assert sorted(r.turn_count for r in examples.where("conv_id = 1").collect()) == [3, 5, 6, 7]
    got = {r.conv_id: r for r in conversation_digests(examples).collect()}
    for conv in (1, 2, 3, None):
        own = [(r or "", t or "") for c, _, r, t, _ in turns if c == conv]
        reply = "".join(t for r, t in own if r == "assistant")
        assert got[conv].n_turns == len(own)
        assert got[conv].turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(reply), hashlib.sha256(reply.encode()).hexdigest())


def test_rules_and_aliases(spark, tmp_path):
    canonical = '<link href="http://bad.net/es/1" rel="canonical">'
    pages = [
        (1, "http://WWW.example.com/en/x?q", "", ("www.example.com", "/en/x", "www.example.com/en/", "allow")),
        (2, "https://a.example.com/en/", "", ("a.example.com", "/en/", "example.com/en/", "block")),
        (3, "https://notexample.com/en/", canonical, ("notexample.com", "/en/", "com/", "allow")),
        (4, "http://good.org/1#top", canonical, ("good.org", "/1", None, "block")),
        (5, "http://other.org/1", '<meta http-equiv="refresh" content="0; url=/2">', ("other.org", "/1", None, "allow")),
        (6, "http://third.org/", "", ("third.org", "/", None, "block")),
        (7, None, None, ("", "", None, "allow")),
        (8, "no scheme", None, ("", "", None, "allow")),
        (9, "http://x.com", canonical, ("x.com", "", None, "block")),
    ]
    frame = spark.createDataFrame([(*p[:3], "x") for p in pages], "page_id long, url string, html string, rule string")
    redirects = spark.createDataFrame([("http://third.org/", "http://good.org/1")], "src string, dst string")
    got = judged_pages(frame, RULES, str(tmp_path / "a"), redirects).collect()
    assert {r.page_id: tuple(r[1:]) for r in got} == {p[0]: p[3] for p in pages}
    assert judged_pages(frame.limit(0), RULES, str(tmp_path / "b")).count() == 0
