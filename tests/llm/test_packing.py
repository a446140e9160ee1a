"""Exact round trip of all token ids, full sequences, and similar documents side by side."""

import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import packing

CASES = [None, "", " \n", "It's a dog's life, isn't it?", "…,!x", "ça va? L'été", "a,'s b'sx 'll", "x1y2 33", "İstanbul ΣΑΣ", "é ,́a",
         "<|endoftext|> z<|endoftext|>", "a<|EndOfText|>!<|endoftext|>B", " nb sp", "#tag@home a-b_c", "日本語テキスト"]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(8)
    words = ["alpha", "Beta,", "γάμμα", "delta's", "(eps)", "zeta.eta", "x", "42"]
    return CASES + [" ".join(rng.choices(words, k=rng.choice([3, 90, 900, 6000]))) for _ in range(120)] + ["copy of it"] * 50


def test_every_token_is_packed_once(spark, texts):
    path = packing.default_tokenizer()
    tokenizer = Tokenizer.from_file(path)
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    got = packing.pack_documents(spark.createDataFrame(rows, "doc_id long, text string, start int"), path, shard_tokens=60_000).collect()
    pieces = {}
    for r in got:
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        at = 0
        for r in sorted(pieces[i], key=lambda r: r.start):
            assert r.start == at and r.doc_tokens == len(ids)
            at += r.length
            assert r.ids_crc32 == zlib.crc32(np.array(ids[r.start:at], "<u4").tobytes())
        assert at == len(ids)
    sequences = {}
    for r in got:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    short = 0
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= packing.SEQUENCE
        short += end < packing.SEQUENCE
    assert short <= 12


def test_neighbours_share_words():
    ids = np.array([5, 6, 7, 900, 901, 902, 5, 6, 8, 900, 901, 903], np.uint16)
    rows = packing.pack_shard(ids, np.arange(0, 13, 3), np.ones(1 << 16), 3.0, sequence=6)
    assert [r[0] for r in rows] == [0, 2, 1, 3]


def test_shards_hold_similar_documents(spark):
    rng = random.Random(9)
    common = "the of and to in is that for it as was with be by on not he his but at".split()
    subjects = ["river boat harbour sail anchor", "bread oven flour yeast baker", "violin opera chorus piano melody", "goal striker referee stadium league",
                "planet comet orbit telescope galaxy", "judge verdict lawyer trial jury", "horse saddle stable gallop rider", "virus vaccine clinic fever nurse"]
    docs = [(i, " ".join(rng.sample(common * 2 + subjects[i * 5 % 8].split(), 45))) for i in range(320)]
    got = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(4), packing.default_tokenizer(), sequence=256, shard_tokens=1000)
    order = [r.doc_id for r in got.where("start = 0").orderBy("sequence_id", "offset").collect()]
    assert sorted(order) == list(range(320))
    assert sum(a * 5 % 8 == b * 5 % 8 for a, b in zip(order, order[1:])) > 220


def test_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], "doc_id long, text string"), packing.default_tokenizer()).count() == 0
