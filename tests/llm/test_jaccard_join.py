"""Components and set sizes of the Jaccard join against a comparison of all pairs."""

import os
import random
import re

import pytest

from tessera.llm import links
from tessera.llm.jaccard_join import keep_one_of_each, similar_documents
from tessera.session import work_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sets(text, words):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()


def brute_force(texts, words, percent):
    mine = [sets(t, words) for t in texts]
    root = list(range(len(texts)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i
    for i, a in enumerate(mine):
        for j, b in enumerate(mine[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                low, high = sorted((top(i), top(j)))
                root[high] = low
    return {i: (len(s), top(i)) for i, s in enumerate(mine)}


def edited(rng, text, edits):
    words = text.split()
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"w{rng.randrange(9999)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    say = lambda n: " ".join(f"v{rng.randrange(400)}" for _ in range(n))
    base = [say(n) for n in (30, 60, 150, 150, 300)]
    out = [None, "", " ", "One", "one", "one two", "one  TWO\n", "one two three", "A\x00 b \x0b c"]
    out += [edited(rng, rng.choice(base), rng.choice([0, 0, 1, 2, 3, 4, 6, 9])) for _ in range(260)]
    chain = base[2].split()
    out += [" ".join(chain[i:] + [f"c{k}" for k in range(i)]) for i in range(0, 60, 3)]
    return out + [say(40) + " " + base[0] for _ in range(60)] + out[:3]


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80)])
def test_matches_all_pairs(spark, texts, words, percent):
    rows = [(i, t, 0, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id int, component string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(docs, words, percent).collect()}
    assert got == brute_force(texts, words, percent)


def test_nothing_alike_and_empty_table(spark):
    docs = spark.createDataFrame([(i, f"{i} {i * 7} {i * 11} {i * 13}") for i in range(1, 20)], "doc_id long, text string")
    assert all(r.component_id == r.doc_id for r in similar_documents(docs).collect())
    assert similar_documents(docs.limit(0)).count() == 0


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(1, 400)] + [(1000 + i % 7, 1000) for i in range(9)] + [(5, 5)]
    got = {r.id: r.component for r in links.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 401)} | {1000 + i: 1000 for i in range(7)}


def test_only_the_list_of_copies_stays_stored(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " more"), (3, "something else altogether"), (4, None)], "doc_id long, text string")
    folder = os.path.dirname(work_dir(spark, "any")).removeprefix("file:")
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    assert sorted(r.doc_id for r in keep_one_of_each(docs).collect()) == [1, 3, 4]
    assert [name.rsplit("-", 1)[0] for name in set(os.listdir(folder)) - before] == ["near-copies"]
