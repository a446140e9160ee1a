"""The benchmark search against a plain scan over every window."""

import hashlib
import random
import re

import pytest

from tessera.llm.decontamination import benchmark_passages, remove_contaminated

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(docs, items):
    out = {}
    for doc_id, text in docs:
        mine, hit, found = words(text), set(), set()
        for item_id, item in items:
            theirs = words(item)
            size = min(13, len(theirs))
            windows = {tuple(theirs[i:i + size]) for i in range(len(theirs) - size + 1)} if size else set()
            for i in range(len(mine) - size + 1):
                if tuple(mine[i:i + size]) in windows:
                    hit.update(range(i, i + size))
                    found.add(str(item_id))
        out[doc_id] = (len(mine), len(hit), sorted(found))
    return out


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(5)
    vocabulary = ["Ab", "ÀB", "c3", "x", "yy", "ß", "zeta"]
    say = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n", "  ", "\x00"]) for _ in range(n))
    items = [(i, say(rng.choice([2, 5, 13, 14, 40]))) for i in range(30)] + [(98, None), (99, "..."), (100, "Ab")]
    docs = [(i, say(rng.choice([0, 3, 12, 60, 400]))) for i in range(60)]
    docs += [(i + 100, say(50) + items[i][1] + say(9)) for i in range(30)] + [(200, None), (201, ""), (202, "!?")]
    return docs, items


@pytest.mark.parametrize("block_bytes", [8_000_000, 700])
def test_matches_brute_force(spark, tables, block_bytes):
    docs, items = tables
    found = benchmark_passages(
        spark.createDataFrame([(*d, "extra") for d in docs], "doc_id long, text string, items string"),
        spark.createDataFrame(items, "item_id long, text string"), block_bytes=block_bytes)
    got = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found.collect()}
    assert got == brute_force(docs, items)


def test_empty_tables_and_repeated_rows(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b"), (1, "a b"), (2, None)], "doc_id long, text string")
    assert [(r.n_words, r.n_hit) for r in benchmark_passages(docs, none).orderBy("doc_id").collect()] == [(2, 0), (2, 0), (0, 0)]
    assert benchmark_passages(docs.limit(0), none).count() == 0


def test_removal_keeps_clean_documents(spark):
    question = " ".join(hashlib.md5(str(i).encode()).hexdigest() for i in range(20))
    docs = spark.createDataFrame([(1, question), (2, "clean text"), (3, None)], "doc_id long, text string")
    items = spark.createDataFrame([("q", question)], "item_id string, text string")
    assert {r.doc_id for r in remove_contaminated(docs, items).collect()} == {2, 3}
