"""Importance resampling against a plain version over lists of words."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from barforge.llm import resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text, longest):
    words = WORD.findall((text or "").encode().lower())
    return [b" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)], len(words)


def expected(rows, target, longest, percent, min_words):
    buckets = resampling.BUCKETS
    corpus, wanted = Counter(), Counter()
    for tally, texts in ((corpus, [t for _, t in rows]), (wanted, target)):
        for text in texts:
            tally.update(zlib.crc32(r) % buckets for r in runs(text, longest)[0])
    s, t = corpus.total() + buckets, wanted.total() + buckets
    out = []
    for key, text in rows:
        found, n_words = runs(text, longest)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * s / ((corpus[b] + 1) * t))) for b in (zlib.crc32(r) % buckets for r in found)]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"{resampling.SEED}:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
        out.append([n_words >= min_words, -score, key is None, key or 0, (key, len(found), weight, score)])
    drawn = sum(x[0] for x in out) * percent // 100
    out.sort(key=lambda x: (not x[0], *x[1:4]))
    return [(*x[4], i + 1 if i < drawn else None) for i, x in enumerate(out)]


@pytest.mark.parametrize(("longest", "percent"), [(1, 40), (3, 100)])
def test_equals_the_plain_version(spark, odd_documents, longest, percent):
    """The target texts are made up."""
    target = ["abc deé ABC", None, "", "Straße 12-3 x\x7fy", "ab ab ab"] * 3
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    found = resampling.resample(odd_documents, frame, percent=percent, min_words=3, max_words=longest)
    rows = [(r.doc_id, r.text) for r in odd_documents.select("doc_id", "text").collect()]
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(expected(rows, target, longest, percent, 3), key=repr)


def test_empty_tables(spark, odd_documents):
    nothing = odd_documents.limit(0)
    assert resampling.resample(nothing, nothing).count() == 0
    assert resampling.resample(odd_documents, nothing).count() == odd_documents.count()


def test_long_texts_are_cut_between_words(monkeypatch):
    monkeypatch.setattr(resampling, "_PIECE_BYTES", 5)
    text = "one twoé  three,four " * 3 + "abcdefghijklmnop"
    pieces = list(resampling._pieces(text.encode()))
    assert "".join(pieces) == text and len(pieces) > 5
    assert [w for p in pieces for w in WORD.findall(p.encode())] == WORD.findall(text.encode())
