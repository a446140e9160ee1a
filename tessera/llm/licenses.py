"""Find license notices in documents by voting on diagonals.

Documents and notices are compared by runs of three words. Every run of every document is joined
with the notices; a run at word p of a document that stands at word q of a notice votes for the
diagonal p - q, where the notice would begin. An inserted or missing word moves the rest of a
notice to a neighbouring diagonal, so neighbours are merged before votes are counted. Every edit
destroys at most three runs, so a notice within its allowed edits always gathers enough votes.
The words around each diagonal are then compared with the notice, which decides.

The notices form a small table that is broadcast. A document's words travel with its runs only
inside a task; what is shuffled are matching runs with as many words as their notice has.

Nulls and odd rows: a null text has no words. Long texts are handled in pieces with overlapping
edges. Repeated rows each get a row; rows with one id and different texts are told apart. An
empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read, written
from tessera.llm.text_arrays import ALNUM_WORD, LOWER, SpanHash, concat_ranges, text_slices, word_spans

RUN = 3
PIECE_WORDS = 10_000
EDIT_SHARE = 0.2
SAME_PLACE = 2

#: Phrases that name a license and must stand word for word.
PHRASES = (
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
)

#: Opening words of the standard notices of common licenses.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("apache-2", "Licensed under the Apache License, Version 2.0"),
    ("apache-1", "Licensed under the Apache License, Version 1.1"),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("lgpl-3", "licensed under the GNU Lesser General Public License, version 3"),
    ("agpl-3", "licensed under the GNU Affero General Public License, version 3"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-4", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa-4", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc-4", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
)


@dataclass
class Notice:
    """A notice's words as codes, and how many of them may be added, missing or changed."""

    label: str
    words: np.ndarray
    edits: int
    exact: bool


def notices(phrases=PHRASES, texts=NOTICES, edit_share: float = EDIT_SHARE) -> list[Notice]:
    """``phrases`` allow no edits, ``texts`` one for every five words."""
    found = []
    for exact, pairs in ((True, phrases), (False, texts)):
        for label, text in pairs:
            _, _, data, offsets = next(text_slices(pa.array([text])))
            words = word_codes(data, offsets)[0]
            edits = 0 if exact else int(len(words) * edit_share)
            if len(words) - RUN + 1 - RUN * edits < 1:
                raise ValueError(f"too few words to find with {edits} edits: {text!r}")
            found.append(Notice(label, words, edits, exact))
    return found


def word_codes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every lower-cased word, and the first word of every text."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, ALNUM_WORD)
    return SpanHash(data).spans(starts, ends), first


def _longs(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.ListArray:
    """One list for each range of ``values``."""
    size = np.maximum(ends - starts, 0)
    return pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), pa.array(values[concat_ranges(starts, size)].view(np.int64)))


def _pieces(batches: Iterator[pa.RecordBatch], margin: int) -> Iterator[pa.RecordBatch]:
    """Pieces of documents: the hashes of their runs, and their words with ``margin`` more on either side."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column("text")):
            codes, first = word_codes(data, offsets)
            runs = SpanHash(codes).windows(RUN)
            count = -(-np.diff(first) // PIECE_WORDS)
            doc = np.repeat(np.arange(end - row), count)
            start = first[doc] + PIECE_WORDS * concat_ranges(np.zeros(len(count), np.int64), count)
            stop = np.minimum(start + PIECE_WORDS, first[doc + 1] - RUN + 1)
            low, high = np.maximum(start - margin, first[doc]), np.minimum(start + PIECE_WORDS + margin, first[doc + 1])
            rows = pa.array(doc + row)
            for i in range(0, len(doc), 500):
                part = slice(i, i + 500)
                yield pa.record_batch([
                    batch.column("doc_id").take(rows[part]), batch.column("text_hash").take(rows[part]),
                    pa.array(start[part] - first[doc[part]]), pa.array(low[part] - first[doc[part]]),
                    _longs(runs, start[part], stop[part]), _longs(codes, low[part], high[part])],
                    ["doc_id", "text_hash", "start", "low", "runs", "words"])


def _least_edits(said: np.ndarray, known: np.ndarray, notice: np.ndarray) -> np.ndarray:
    """For each row of words, the fewest edits that turn some stretch of it into the notice."""
    steps = np.arange(said.shape[1] + 1)
    edits = np.zeros((len(said), said.shape[1] + 1), np.int64)
    for word in notice:
        changed = edits[:, :-1] + ~(known & (said == word))
        row = edits + 1
        row[:, 1:] = np.minimum(row[:, 1:], changed)
        edits = np.minimum.accumulate(row - steps, axis=1) + steps
    return edits.min(axis=1)


def _verified(batches: Iterator[pa.RecordBatch], known: list[Notice]) -> Iterator[pa.RecordBatch]:
    """Rows whose words hold their notice, with the share of its words that is unedited."""
    for batch in batches:
        which = batch.column("notice").to_numpy()
        said = batch.column("said")
        score = np.full(len(batch), -1.0)
        for number in np.unique(which):
            notice, rows = known[number], np.flatnonzero(which == number)
            mine = said.take(pa.array(rows))
            size = mine.value_lengths().to_numpy()
            words = np.zeros((len(rows), int(size.max())), np.uint64)
            there = np.arange(words.shape[1]) < size[:, None]
            words[there] = mine.flatten().to_numpy().view(np.uint64)
            edits = _least_edits(words, there, notice.words)
            score[rows] = np.where(edits <= notice.edits, 1 - edits / len(notice.words), -1)
        found = pa.array(score >= 0)
        kept = batch.append_column("score", pa.array(score)).filter(found)
        yield kept.select(["doc_id", "text_hash", "notice", "diagonal", "score"])


def license_places(docs: DataFrame, known: list[Notice]) -> DataFrame:
    """``doc_id, text_hash, notice, diagonal, score``: where in which document each notice stands.

    ``docs``: doc_id, text and text_hash, which tells texts apart. ``diagonal`` is the word at
    which the notice begins. Of notices that begin within two words of each other, only the best
    fitting one counts; phrases that must stand word for word always count.
    """
    margin = max(len(n.words) + n.edits for n in known)
    kind = docs.schema["doc_id"].dataType.simpleString()
    pieces = docs.select("doc_id", "text_hash", "text").mapInArrow(
        lambda rows: _pieces(rows, margin), f"doc_id {kind}, text_hash bigint, start bigint, low bigint, runs array<bigint>, words array<bigint>")
    of_notices = [(int(run), number, at, len(n.words), n.edits) for number, n in enumerate(known)
                  for at, run in enumerate(SpanHash(n.words).windows(RUN).view(np.int64))]
    table = docs.sparkSession.createDataFrame(of_notices, "run bigint, notice int, place int, size int, edits int")
    met = (pieces.select("doc_id", "text_hash", "start", "low", "words", F.posexplode("runs").alias("i", "run"))
           .join(F.broadcast(table), "run")  # a few hundred rows, as many as the notices have words
           .withColumn("diagonal", F.col("start") + F.col("i") - F.col("place")))
    begin = F.greatest(F.col("diagonal") - F.col("edits") - F.col("low"), F.lit(0))
    length = F.col("diagonal") + F.col("size") + F.col("edits") - F.col("low") - begin
    met = met.select("doc_id", "text_hash", "notice", "size", "edits", "diagonal", F.slice("words", (begin + 1).cast("int"), length.cast("int")).alias("said"))
    place = ["doc_id", "text_hash", "notice"]
    votes = met.groupBy(*place, "size", "edits", "diagonal", "said").agg(F.count("*").alias("votes"))
    along = Window.partitionBy(*place).orderBy("diagonal")
    apart = F.coalesce(F.col("diagonal") - F.lag("diagonal").over(along) > F.col("edits"), F.lit(True))
    votes = votes.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(along))
    whole = Window.partitionBy(*place, "place")
    enough = votes.withColumn("all", F.sum("votes").over(whole)).where(F.col("all") >= F.col("size") - RUN + 1 - RUN * F.col("edits"))
    found = enough.select(*place, "diagonal", "place", "said").mapInArrow(
        lambda rows: _verified(rows, known), f"doc_id {kind}, text_hash bigint, notice int, diagonal bigint, score double")
    exact = F.col("notice").isin([i for i, n in enumerate(known) if n.exact])
    near = Window.partitionBy("doc_id", "text_hash", exact).orderBy("diagonal").rangeBetween(-SAME_PLACE, SAME_PLACE)
    return found.withColumn("best", F.max("score").over(near)).where(exact | (F.col("score") == F.col("best"))).drop("best")


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, text_hash, n_words`` for every document."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [np.zeros(0, np.int64)]
            for _, _, data, offsets in text_slices(batch.column("text")):
                parts.append(np.diff(word_spans(LOWER[data], offsets, ALNUM_WORD)[2]))
            yield pa.record_batch([batch.column("doc_id"), batch.column("text_hash"), pa.array(np.concatenate(parts))], ["doc_id", "text_hash", "n_words"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text_hash", "text").mapInArrow(counted, f"doc_id {kind}, text_hash bigint, n_words bigint")


def license_labels(docs: DataFrame, known: list[Notice] | None = None) -> DataFrame:
    """Per document: its words, the places of exact phrases, and the labels and score of all notices.

    ``docs``: doc_id and text. ``base_labels`` come from exact phrases alone, ``labels`` from both;
    ``score`` is the unedited share of the best fitting notice, 0 without any.
    """
    known = known or notices()
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    names = docs.sparkSession.createDataFrame([(i, n.label, n.exact) for i, n in enumerate(known)], "notice int, label string, exact boolean")
    places = license_places(docs, known).join(F.broadcast(names), "notice")
    base = lambda value: F.when(F.col("exact"), F.col(value))
    joined = lambda labels: F.concat_ws(",", F.array_sort(F.collect_set(labels)))
    found = places.groupBy(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).agg(
        F.count(base("label")).alias("n_base"), F.min(base("diagonal")).alias("first_word"), F.max(base("diagonal")).alias("last_word"),
        joined(base("label")).alias("base_labels"), joined("label").alias("labels"), F.max("score").alias("score"))
    found = written(found, "licenses")
    none = {"n_base": F.lit(0).cast("bigint"), "base_labels": F.lit(""), "labels": F.lit(""), "score": F.lit(0.0)}
    filled = [F.coalesce(c, none[c]).alias(c) if c in none else F.col(c) for c in found.columns[2:]]
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_hash").eqNullSafe(F.col("_hash"))
    return word_counts(docs).join(found, same, "left").select("doc_id", "n_words", *filled)


def license_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The license notices of all documents."""
    return license_labels(read(spark, tables_dir, "documents"))
