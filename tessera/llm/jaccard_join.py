"""Group documents whose sets of word shingles are nearly equal: an exact Jaccard join.

Jaccard distance is a metric, and single shingles serve as its pivots: a document is nearest to
the pivots that it contains, and rarer pivots come first. Two documents at the threshold must
meet at one of the first few pivots of both, so each document is copied only to these regions
(a tenth of its shingles for a similarity of 0.9). Inside the regions, documents are joined by
:func:`tessera.llm.links.link_regions`, again with pivots and the triangle inequality.

Rarity comes from counts over all documents: shingles that are frequent in some part of the
corpus come last, and the others are ordered by how frequent their words are. It only decides
which pivots come first, so it changes the cost and never the result. Documents with equal sets
are handled as one.

Nulls and odd rows: documents without words have an empty set and are linked with nothing; those
with fewer words than a shingle have one element, the whole sequence; repeated rows fall
together. Extra columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.links import link_regions
from tessera.llm.tables import read, settled, written
from tessera.llm.text_arrays import LOWER, SPACED_WORD, SpanHash, concat_ranges, mix, text_slices, word_spans

SHINGLE_WORDS = 3
THRESHOLD_PERCENT = 90
COMMON_SHARE = 0.0005
WORD_SHARE = 0.000002
BUCKETS = 64
NAME_BITS = np.uint64(58)


def _levels_of(hashes: np.ndarray, known: np.ndarray, levels: np.ndarray) -> np.ndarray:
    """The level of every hash, 0 where it is not among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(hashes), np.int64)
    at = np.minimum(np.searchsorted(known, hashes), len(known) - 1)
    return np.where(known[at] == hashes, levels[at], 0)


@dataclass
class Rarity:
    """Frequent words and shingles (sorted hashes) with levels from 1 to 31, rarest first.

    Both tables hold only what exceeds a fixed share of the corpus, so their size is bounded.
    """

    words: np.ndarray
    word_levels: np.ndarray
    shingles: np.ndarray
    shingle_levels: np.ndarray

    def ranked(self, hashes: np.ndarray, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The hashes of word windows with their upper bits replaced, so that rare ones sort first."""
        sums = np.concatenate([[0], np.cumsum(_levels_of(codes, self.words, self.word_levels))])
        by_words = (sums[ends] - sums[starts]) // np.maximum(ends - starts, 1)
        frequent = _levels_of(hashes, self.shingles, self.shingle_levels)
        level = np.where(frequent > 0, 32 + frequent, by_words).astype(np.uint64)
        return (level << NAME_BITS) | _names(hashes)


def _names(hashes: np.ndarray) -> np.ndarray:
    """The bits of shingle hashes that ranking keeps."""
    return hashes & np.uint64((1 << int(NAME_BITS)) - 1)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, words: int, rarity: Rarity | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of every text end to end, and the first of each (n + 1 values)."""
    data = LOWER[data]
    starts, ends, first = word_spans(data, offsets, SPACED_WORD)
    said = SpanHash(data).spans(starts, ends)
    codes = SpanHash(said)
    count = np.diff(first)
    windows = np.where(count >= words, count - words + 1, np.minimum(count, 1))
    at = concat_ranges(first[:-1], windows)
    doc = np.repeat(np.arange(len(count)), windows)
    until = np.minimum(at + words, first[doc + 1])
    hashes = codes.spans(at, until)
    if rarity:
        hashes = rarity.ranked(hashes, said, at, until)
    for low, high in _slices(windows):
        hashes[low:high].sort()
    new = np.ones(len(doc), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(count) + 1))


def _slices(counts: np.ndarray) -> Iterator[tuple[int, int]]:
    ends = np.cumsum(counts)
    return zip((ends - counts).tolist(), ends.tolist())


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    total = np.concatenate([np.zeros(1, values.dtype), np.cumsum(values, dtype=values.dtype)])
    return total[first[1:]] - total[first[:-1]]


def _set_ids(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A 64-bit name for every set."""
    return mix(_sums(mix(_names(hashes)), first) + np.diff(first).astype(np.uint64)).view(np.int64)


def _summary_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            hashes, first = shingle_sets(data, offsets, words)
            doc = np.repeat(np.arange(end - row), np.diff(first))
            bucket = (hashes >> np.uint64(58)).astype(np.int64)
            profile = np.bincount(doc * BUCKETS + bucket, minlength=(end - row) * BUCKETS).astype(np.int32)
            yield pa.record_batch([batch.column(0).slice(row, end - row), pa.array(np.diff(first)), pa.array(_set_ids(hashes, first)),
                                   pa.FixedSizeListArray.from_arrays(pa.array(profile), BUCKETS).cast(pa.list_(pa.int32()))],
                                  ["doc_id", "n_shingles", "id", "profile"])


def _frequent_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Words and shingles that return within a few megabytes of text, with their counts there."""
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0), 2_000_000):
            lower = LOWER[data]
            said = SpanHash(lower).spans(*word_spans(lower, offsets, SPACED_WORD)[:2])
            for of_words, hashes, least in ((True, said, 2), (False, shingle_sets(data, offsets, words)[0], 3)):
                values, counts = np.unique(hashes, return_counts=True)
                often = counts >= least
                yield pa.record_batch([pa.array(np.full(int(often.sum()), of_words)), pa.array(values[often].view(np.int64)), pa.array(counts[often])],
                                      ["of_words", "hash", "n"])


def _rarity(texts: DataFrame, words: int, n_docs: int) -> Rarity:
    """Levels of the words and shingles that exceed their share of all words or documents."""
    found = texts.mapInArrow(lambda rows: _frequent_batches(rows, words), "of_words boolean, hash bigint, n bigint")
    counts = written(found.groupBy("of_words", "hash").agg(F.sum("n").alias("n")), "frequent")
    n_words = counts.where("of_words").agg(F.sum("n")).first()[0] or 0

    def table(kind: str, least: float) -> tuple[np.ndarray, np.ndarray]:
        rows = counts.where(kind).where(F.col("n") >= least).select("hash", "n").toArrow()
        hashes, n = rows["hash"].to_numpy().astype(np.int64).view(np.uint64), rows["n"].to_numpy()
        order = np.argsort(hashes)
        steps = np.log2(n[order] / least) * 30 / np.log2(max(2, n.max(initial=1) / least))
        return hashes[order], np.clip(1 + steps, 1, 31).astype(np.int64)
    return Rarity(*table("of_words", max(2, WORD_SHARE * n_words)), *table("not of_words", max(3, COMMON_SHARE * n_docs)))


def _region_batches(batches: Iterator[pa.RecordBatch], words: int, percent: int, rarity: Rarity) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, _, data, offsets in text_slices(batch.column(0)):
            hashes, first = shingle_sets(data, offsets, words, rarity)
            size = np.diff(first)
            reach = size - -(-size * percent // 100) + (size > 0)
            place = concat_ranges(np.zeros(len(size), np.int64), reach)
            regions = hashes[concat_ranges(first[:-1], reach)]
            ids = _set_ids(hashes, first)
            yield pa.record_batch([pa.array(regions.view(np.int64)), pa.array(np.repeat(ids, reach)),
                                   pa.StructArray.from_arrays([pa.array(place.astype(np.int32)), pa.array(np.repeat(size, reach).astype(np.int32))],
                                                              ["place", "size"])], ["region", "id", "info"])


def _distance_batches(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(2)):
            left, left_first = shingle_sets(data, offsets, words)
            _, _, data, offsets = next(text_slices(batch.column(3).slice(row, end - row), 1 << 62))
            right, right_first = shingle_sets(data, offsets, words)
            distance = np.empty(end - row)
            for i in range(end - row):
                both = np.concatenate([left[left_first[i]:left_first[i + 1]], right[right_first[i]:right_first[i + 1]]])
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                distance[i] = 1 - common / (len(both) - common)
            yield pa.record_batch([batch.column(0).slice(row, end - row), batch.column(1).slice(row, end - row), pa.array(distance)],
                                  ["a", "b", "distance"])


def similar_documents(docs: DataFrame, words: int = SHINGLE_WORDS, percent: int = THRESHOLD_PERCENT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id``, the smallest id reachable over links.

    Two documents are linked when they share at least ``percent`` of their joint shingles.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    sets = written(docs.mapInArrow(lambda rows: _summary_batches(rows, words), f"doc_id {kind}, n_shingles bigint, id bigint, profile array<int>"), "set-ids")
    filled = sets.where("n_shingles > 0").groupBy("id").agg(F.min("doc_id").alias("doc_id"), F.first("profile").alias("profile"))
    rarity = _rarity(docs.select("text"), words, sets.count())
    members = docs.select("text").mapInArrow(lambda rows: _region_batches(rows, words, percent, rarity),
                                             "region bigint, id bigint, info struct<place:int,size:int>")

    def possible(x, y):
        """Whether enough shingles can follow the one at which both meet."""
        rest = F.least(x["size"] - x["place"], y["size"] - y["place"])
        return (100 + percent) * rest.cast("bigint") >= percent * (x["size"] + y["size"]).cast("bigint")

    def classes(info):
        """Sizes of linked sets differ by no more than one step."""
        step = F.floor(F.log(info["size"]) / -np.log(percent / 100 - 1e-6))
        return F.array(step, step + 1)

    def prepare(ids: DataFrame):
        """Compare profiles first: counts by bucket differ by no more than the sets do."""
        firsts = filled.join(ids, "id")
        texts = written(docs.join(firsts.select("id", "doc_id"), "doc_id").select("id", "text"), "near-texts")
        profiles = written(firsts.select("id", "profile"), "profiles")
        side = lambda table, column, name: table.select(F.col("id").alias(name), F.col(column).alias(f"{name}_{column}"))
        both = F.aggregate(F.zip_with("a_profile", "b_profile", lambda x, y: F.least(x, y)), F.lit(0), lambda x, y: x + y)
        size = lambda column: F.aggregate(column, F.lit(0), lambda x, y: x + y)
        near = (100 + percent) * both.cast("bigint") >= percent * (size("a_profile") + size("b_profile")).cast("bigint")

        def measure(pairs: DataFrame) -> DataFrame:
            close = pairs.join(side(profiles, "profile", "a"), "a").join(side(profiles, "profile", "b"), "b").where(near).select("a", "b")
            close = written(close, "near-pairs")
            needed = close.select(F.explode(F.array("a", "b")).alias("id")).distinct()
            few = written(texts.join(needed, "id", "left_semi"), "compared-texts")
            return (close.join(side(few, "text", "a"), "a").join(side(few, "text", "b"), "b")
                    .select("a", "b", "a_text", "b_text").mapInArrow(lambda rows: _distance_batches(rows, words), "a bigint, b bigint, distance double"))
        return measure

    groups = link_regions(members, possible, prepare, 1 - percent / 100 + 1e-12, classes=classes)
    named = groups.join(filled, "id")
    least_id = named.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = named.join(least_id, "component").select("id", "component_id")
    alone = filled.select("id", F.col("doc_id").alias("first_id"))
    return (sets.select("doc_id", "n_shingles", "id").join(alone, "id", "left").join(named, "id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(
            F.coalesce("component_id", "first_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document, that of the smallest id, from every group of near-equal texts."""
    extra = settled(lambda: similar_documents(docs, words, percent).where("doc_id != component_id").select("doc_id").distinct(), "near-copies")
    return docs.join(extra, "doc_id", "left_anti")


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document, linked at nine tenths of common three-word shingles."""
    return similar_documents(read(spark, tables_dir, "documents"))
