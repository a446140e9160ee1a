"""Segmentation sums against direct enumeration, and held-out accuracy."""

import os

import numpy as np
from pyspark.sql import functions as F

from tessera.llm import language


def test_word_probability_sums_all_segmentations():
    pieces = language.Pieces.load(language.default_vocabulary())
    chances = np.random.default_rng(0).dirichlet(np.ones(pieces.count), 2).T
    model = language.WordModel(pieces, chances)
    data = np.frombuffer("théx in".encode(), np.uint8)
    starts, ends = np.array([0, 6]), np.array([5, 8])
    known = {int(h): int(i) for h, i in zip(pieces.hashes, pieces.ids)}

    def total(text, lang):
        out = 0.0 if text else 1.0
        for cut in range(1, len(text) + 1):
            piece = np.frombuffer(text[:cut], np.uint8)
            number = known.get(int(language.SpanHash(piece).spans(np.array([0]), np.array([cut]))[0]))
            out += 0 if number is None else chances[number, lang] * total(text[cut:], lang)
        return out

    got = np.exp(model.log_chances(data, starts, ends))
    want = [[total(b" " + data[s:e].tobytes(), lang) for lang in range(2)] for s, e in zip(starts, ends)]
    assert np.allclose(got, want, rtol=1e-9)
    counts = model.expected_counts(data, starts, ends, np.array([3, 1]), 1)
    lengths = np.zeros(pieces.count)
    for text in (b" " + data[0:5].tobytes(), b" in"):
        for i in range(len(text)):
            for j in range(i + 1, len(text) + 1):
                number = known.get(int(language.SpanHash(np.frombuffer(text[i:j], np.uint8)).spans(np.array([0]), np.array([j - i]))[0]))
                if number is not None:
                    lengths[number] = j - i
    assert np.isclose((counts * lengths).sum(), 3 * 6 + 3)  # every byte of every word is explained once


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    report = language.language_report(spark, os.path.join(data_root, "sf0.01"))
    judged = report.where("held_out").join(docs, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert judged >= 0.97


def test_odd_rows(spark):
    rows = [(1, "the cat " * 50, "en", 0.0), (2, "le chat " * 50, "fr", 0.0), (3, None, "en", 0.0), (4, "12 !?", None, 0.0),
            (5, "", "fr", 0.0), (6, "жжж" * 5000, None, 0.0), (1, "the cat " * 50, "en", 0.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    model = language.train_languages(docs, language.default_vocabulary())
    got = {r.doc_id: r.lang_pred for r in language.predict_languages(docs, model).collect()}
    assert (got[1], got[2], got[3], got[4], got[5]) == ("en", "fr", "und", "und", "und") and got[6] in ("en", "fr")
    assert {r.doc_id for r in language.remove_unidentified(docs, model).collect()} >= {1, 2}
    empty = language.train_languages(docs.limit(0), language.default_vocabulary())
    assert {r.lang_pred for r in language.predict_languages(docs, empty).collect()} == {"und"}
