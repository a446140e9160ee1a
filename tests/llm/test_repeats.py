"""Repeated passages against a count of all windows."""

import hashlib
import random
from collections import Counter

import pytest

from tessera.llm.repeats import repeated_passages


def brute_force(texts, width):
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    out = {}
    for doc, d in enumerate(data):
        gone = bytearray(len(d))
        for i in range(len(d) - width + 1):
            if count[d[i:i + width]] > 1:
                gone[i:i + width] = b"\x01" * width
        spans = sum(gone[i] and not (i and gone[i - 1]) for i in range(len(d)))
        out[doc] = (len(d), sum(gone), spans, hashlib.sha256(bytes(b for b, g in zip(d, gone) if not g)).hexdigest())
    return out


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(31)
    say = lambda n: "".join(rng.choice("abé \n") for _ in range(n))
    common = [say(n) for n in (90, 99, 100, 101, 260, 700)]
    out = [None, "", "x", "a" * 700, "ab" * 300, "a" * 99, say(3000)]
    for _ in range(150):
        text = say(rng.randint(0, 300)) + rng.choice(common) + say(rng.randint(0, 200)) + rng.choice(common)
        at = rng.randrange(len(text))
        out.append(text[:at] + rng.choice(["", "", "\x00", "Q"]) + text[at:])
    return out + out[20:30] + [say(50) + common[5][i:i + 300] for i in range(0, 300, 7)]


@pytest.mark.parametrize("width,class_limit", [(100, 20_000), (100, 3), (400, 20_000)])
def test_matches_window_counts(spark, texts, width, class_limit):
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in repeated_passages(docs, width, class_limit).collect()}
    assert got == brute_force(texts, width)


def test_empty_table(spark):
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
