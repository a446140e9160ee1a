"""Find passages of benchmark items in a corpus, so that test questions stay out of training data.

The benchmark's windows of 13 consecutive words are searched in every whole document at once
with a Wu-Manber search over words. For each pattern length a shift table, indexed by a hash of
two neighbouring words, tells how far the search may jump; where it may not jump, the block's
bucket of patterns is looked up and the words are compared one by one. Items shorter than 13
words are searched as a whole.

The patterns travel to the executors in blocks of bounded text size, one pass over the corpus
for each block, so a benchmark of any size works; documents are never shuffled for the search.

Nulls and odd rows: a null or word-free document has no words and no hits. Items without words,
and null items, match nothing. Repeated documents each get a row. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, written
from tessera.llm.text_arrays import (ALNUM_WORD, LOWER, SpanHash, concat_ranges, mix, text_slices,
                                     word_spans)

WINDOW_WORDS = 13
BLOCK_BYTES = 8_000_000
TABLE_BITS = 20
LANE = 64

FOUND_SCHEMA = "doc_id {id}, n_words bigint, spans array<struct<first:int,end:int>>, items array<string>"


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code for every word, and the first word of every text."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, ALNUM_WORD)
    return SpanHash(data).spans(starts, ends), first


def _block(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Table index of two neighbouring words."""
    return (mix(left * np.uint64(3) + right) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)


class PatternSet:
    """Patterns of one length, with the tables that the search needs."""

    def __init__(self, patterns: np.ndarray, items: np.ndarray):
        """``patterns``: one row of word codes each; ``items``: the item that holds it."""
        self.length = length = patterns.shape[1]
        order = np.lexsort(patterns.T)
        patterns, items = patterns[order], items[order]
        new = np.ones(len(patterns), bool)
        new[1:] = (patterns[1:] != patterns[:-1]).any(axis=1)
        self.owners, self.first_owner = items, np.append(np.flatnonzero(new), len(items))
        patterns = patterns[new]
        self.shift = np.full(1 << TABLE_BITS, max(1, length - 1), np.uint8 if length < 256 else np.int32)
        for end in range(1, length):
            np.minimum.at(self.shift, _block(patterns[:, end - 1], patterns[:, end]), length - 1 - end)
        if length == 1:
            self.shift[_block(patterns[:, 0], patterns[:, 0])] = 0
        bucket = _block(patterns[:, max(0, length - 2)], patterns[:, -1])
        order = np.argsort(bucket, kind="stable")
        self.patterns, self.bucket, self.ids = patterns[order], bucket[order], order

    def search(self, codes: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts of all occurrences, and which pattern occurs there."""
        at, stop = first[:-1] + self.length - 1, first[1:]
        fits = at < stop
        at, stop = at[fits], stop[fits]
        lanes = -(-(stop - at) // LANE)
        step = concat_ranges(np.zeros(len(lanes), np.int64), lanes) * LANE
        at, stop = np.repeat(at, lanes) + step, np.repeat(stop, lanes)
        stop = np.minimum(stop, at + LANE)
        ends, blocks = [], []
        while len(at):
            block = _block(codes[at - (self.length > 1)], codes[at])
            jump = self.shift[block]
            stay = jump == 0
            ends.append(at[stay])
            blocks.append(block[stay])
            at = at + np.maximum(jump, 1)
            go = at < stop
            at, stop = at[go], stop[go]
        ends, blocks = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (ends, blocks))
        low, high = np.searchsorted(self.bucket, blocks), np.searchsorted(self.bucket, blocks, "right")
        start = np.repeat(ends - self.length + 1, high - low)
        which = concat_ranges(low, high - low)
        for word in range(self.length):
            same = codes[start + word] == self.patterns[which, word]
            start, which = start[same], which[same]
        return start, self.ids[which]


def pattern_sets(texts: pa.Array, window: int = WINDOW_WORDS) -> list[PatternSet]:
    """The windows of all item texts, grouped by length."""
    found: dict[int, tuple[list, list]] = {}
    for row, end, data, offsets in text_slices(texts):
        codes, first = _words(data, offsets)
        count = np.diff(first)
        for length in np.unique(np.minimum(count, window)):
            if length:
                mine = np.flatnonzero(np.minimum(count, window) == length)
                windows = count[mine] - length + 1
                starts = concat_ranges(first[mine], windows)
                rows, items = found.setdefault(int(length), ([], []))
                rows.append(codes[starts[:, None] + np.arange(length)])
                items.append(np.repeat(mine + row, windows))
    return [PatternSet(np.concatenate(rows), np.concatenate(items)) for rows, items in found.values()]


def _search_batches(batches: Iterator[pa.RecordBatch], sets: list[PatternSet], names: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            codes, first = _words(data, offsets)
            n = end - row
            covered, pairs = np.zeros(len(codes) + 1, np.int32), [np.zeros((0, 2), np.int64)]
            for patterns in sets:
                start, which = patterns.search(codes, first)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + patterns.length, -1)
                owners = np.diff(patterns.first_owner)[which]
                item = patterns.owners[concat_ranges(patterns.first_owner[which], owners)]
                doc = np.repeat(np.searchsorted(first, start, "right") - 1, owners)
                pairs.append(np.unique(np.stack([doc, item], axis=1), axis=0))
            hit = np.cumsum(covered[:-1]) > 0
            pairs = np.unique(np.concatenate(pairs), axis=0)
            yield pa.record_batch([
                batch.column(0).slice(row, n), pa.array(np.diff(first)), _spans_by_document(hit, first),
                pa.ListArray.from_arrays(np.searchsorted(pairs[:, 0], np.arange(n + 1)).astype(np.int32),
                                         pa.array(names[pairs[:, 1]], pa.string()))],
                ["doc_id", "n_words", "spans", "items"])


def _spans_by_document(hit: np.ndarray, first: np.ndarray) -> pa.ListArray:
    """Runs of hit words, numbered within their document."""
    starts, ends = hit.copy(), hit.copy()
    starts[1:] &= ~hit[:-1]
    ends[:-1] &= ~hit[1:]
    filled = first[1:] > first[:-1]
    head, tail = first[:-1][filled], first[1:][filled] - 1
    starts[head], ends[tail] = hit[head], hit[tail]
    starts, ends = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    base = first[np.searchsorted(first, starts, "right") - 1]
    spans = pa.StructArray.from_arrays([pa.array((starts - base).astype(np.int32)), pa.array((ends - base).astype(np.int32))],
                                       ["first", "end"])
    return pa.ListArray.from_arrays(np.searchsorted(starts, first).astype(np.int32), spans)


def benchmark_passages(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       item_id_col: str = "item_id", item_text_col: str = "text",
                       window: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Per document: ``n_words``, the hit word ``spans``, ``n_hit`` and the ``items`` that occur.

    ``spans`` are runs of words covered by an occurring window, as [first, end) word numbers.
    They may touch or overlap when the benchmark takes several blocks.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    items = items.select(F.col(item_id_col).cast("string").alias("item_id"), F.col(item_text_col).alias("text")).dropna()
    size = items.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    blocks = max(1, -(-size // block_bytes))
    schema = FOUND_SCHEMA.format(id=docs.schema["doc_id"].dataType.simpleString())
    passes = []
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow()
        sets, names = pattern_sets(table["text"], window), np.array(table["item_id"].to_pylist(), object)
        passes.append(docs.mapInArrow(lambda rows, s=sets, n=names: _search_batches(rows, s, n), schema))
    found = reduce(DataFrame.unionAll, passes)
    if blocks > 1:
        found = (found.groupBy("doc_id", "n_words")
                 .agg(F.count("*").alias("rows"), F.flatten(F.collect_list("spans")).alias("spans"),
                      F.flatten(F.collect_list("items")).alias("items"))
                 .select("doc_id", "n_words", "spans", "items",
                         F.explode(F.sequence(F.lit(1), (F.col("rows") / blocks).cast("int"))).alias("copy")).drop("copy"))
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n")),
        lambda done, span: F.struct(
            F.greatest(done["end"], span["end"]).alias("end"),
            (done["n"] + F.greatest(F.lit(0), span["end"] - F.greatest(span["first"], done["end"]))).alias("n")),
        lambda done: done["n"])
    return found.select("doc_id", "n_words", "spans", covered.alias("n_hit"),
                        F.array_sort(F.array_distinct("items")).alias("items"))


def is_contaminated(n_hit, n_words):
    """A document counts as contaminated when a twentieth of its words or more are benchmark text."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold benchmark text, how much of it, and a digest of the items found."""
    found = benchmark_passages(read(spark, tables_dir, "documents"), read(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "items", "spans")


def remove_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents; clean documents keep all columns.

    The contaminated ids are few beside the corpus, so Spark can broadcast them when they are
    small enough. A document with a null id is judged by no other row and stays.
    """
    found = benchmark_passages(docs, items)
    bad = written(found.where(is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id").distinct(), "contaminated")
    return docs.join(bad, "doc_id", "left_anti")
