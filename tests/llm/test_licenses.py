"""License notices against a search of every place in every text. The texts are made up for this test."""

import random
import re

from tessera.llm import licenses
from tessera.llm.licenses import PHRASES, license_labels, notices

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def least_edits(said, notice):
    row = [0] * (len(said) + 1)
    for i, word in enumerate(notice, 1):
        last, row[0] = row[0], i
        for j, other in enumerate(said, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (word != other))
    return min(row)


def test_finds_every_notice_within_its_edits(spark, monkeypatch):
    monkeypatch.setattr(licenses, "PIECE_WORDS", 20)  # so that notices cross the edges of pieces
    rng = random.Random(13)
    texts = (("long", "a1 b2 c3 d4 e5 f6 g7 h8 i9 j10 k11 l12 m13 n14 o15"), ("short", "red green blue cyan pink grey"))
    docs = []
    for i in range(300):
        said = []
        for _ in range(rng.randint(0, 4)):
            said += [rng.choice("xyz") for _ in range(rng.choice([4, 6, 30]))]
            notice = words(rng.choice([*texts, *PHRASES])[1])
            for _ in range(rng.choice([0, 0, 1, 2, 3, 4])):
                at = rng.randrange(len(notice) + 1)
                notice[at:at + rng.randint(0, 1)] = rng.choice([[], ["new"]])
            said += notice
        docs.append((i, rng.choice([" ", ", ", "\n"]).join(w.upper() if rng.random() < 0.3 else w for w in said), i))
    docs += [(900, None, 0), (901, "", 0), (902, "mit", 0), (None, "CC BY-NC", 0), (7, "cc by nc cc by nc", 0), (7, docs[7][1], 0)]
    table = spark.createDataFrame(docs, "doc_id long, text string, n_words int")
    want = []
    for doc_id, text, _ in docs:
        said = words(text)
        base = sorted((at, label) for label, p in PHRASES for at in range(len(said)) if said[at:at + len(words(p))] == words(p))
        other = {label: 1 - least_edits(said, words(t)) / len(words(t)) for label, t in texts}
        other = {label: score for label, score in other.items() if score >= 0.8}
        join = lambda labels: ",".join(sorted(set(labels)))
        want.append((doc_id, len(said), len(base), base[0][0] if base else None, base[-1][0] if base else None,
                     join(label for _, label in base), join([*(label for _, label in base), *other]),
                     round(1.0 if base else max(other.values(), default=0.0), 9)))
    got = [(*r[:7], round(r.score, 9)) for r in license_labels(table, notices(texts=texts)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len({w[6] for w in want}) > 6


def test_only_the_best_fitting_license_counts(spark):
    said = {"Licensed under the GNU Lesser General Public License, version 3.": "lgpl-3", "licensed under the GNU General Public License version 2": "gpl-2",
            "Licensed under the Apache License, Version 2.0.": "apache-2", "Licensed under a Creative Commons Attribution 4.0 Internation License": "cc-by-4"}
    table = spark.createDataFrame([(text,) * 2 for text in said], "doc_id string, text string")
    assert {r.doc_id: r["labels"] for r in license_labels(table).collect()} == said
    assert license_labels(table.limit(0)).count() == 0
