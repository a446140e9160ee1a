"""Pack documents into training sequences next to documents with similar words.

Texts become token ids once. Documents with similar vocabulary are brought into the same shard by
min-hashes: one that prefers the commonest words and so tells languages apart, then some that
prefer rare words. Each shard has an inverted index with BM25 weights, whose document
frequencies come from the whole corpus. A seed document opens a sequence; the index returns its
nearest unused neighbours, and they fill the window in order of score. The document that no
longer fits is cut, and its rest opens the next sequence, so only the last sequence of a shard
has padding.

Shards are read as a stream of bounded size, so neither a common word nor a large group of copies
can overfill a task.

Nulls and odd rows: a null text counts as empty and keeps its end token; repeated rows are packed
once each; an empty table gives no pieces. Extra columns are ignored.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm.tables import read, written
from tessera.llm.text_arrays import (LOWER, SPACED_WORD, SpanHash, WordCache, concat_ranges, mix, text_slices,
                                     word_spans)

SEQUENCE = 2048
END_ID = 1
SHARD_TOKENS = 2_000_000
QUERY_TERMS = 16
NEIGHBOURS = 8
K1, B = 1.2, 0.75
#: For each min-hash by which documents are sorted, the power of a term's frequency that delays it.
DELAYS = (-2.0, 1.0, 1.0, 1.0)

_LETTER = np.zeros(256, bool)
_LETTER[[*range(ord("A"), ord("Z") + 1), *range(ord("a"), ord("z") + 1)]] = True
_MARK = np.zeros(256, bool)
_MARK[0x21:0x7F] = True
_MARK[_LETTER] = False
_MARK[ord("'")] = False


class WordTokens:
    """Token ids of whole texts, with every distinct word tokenised once.

    Words may be split where the tokenizer itself always splits: at white space, and between ASCII
    letters and marks other than an apostrophe.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.special = [t.content.lower().encode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.cache = WordCache()
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def _encode(self, words: list[bytes]) -> list[list[int]]:
        plain = [w.isalpha() and w.isascii() for w in words]
        rest = iter(self.tokenizer.encode_batch_fast(
            [w.decode() for w, simple in zip(words, plain) if not simple], add_special_tokens=False))
        model = self.tokenizer.model
        return [[t.id for t in model.tokenize(w.decode())] if simple else next(rest).ids for w, simple in zip(words, plain)]

    def _special_spans(self, text: bytes) -> Iterator[tuple[int, int]]:
        """Where the tokenizer's special tokens may stand; they keep their case and stay whole."""
        for token in self.special:
            at = text.find(token)
            while at >= 0:
                yield at, at + len(token)
                at = text.find(token, at + 1)

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and each text's first id (n + 1 values)."""
        given, data = data, LOWER[data]
        breaks = np.zeros(len(data), bool)
        breaks[1:] = (_LETTER[data[:-1]] & _MARK[data[1:]]) | (_MARK[data[:-1]] & _LETTER[data[1:]])
        for at, end in self._special_spans(data.tobytes()):
            data[at:end], breaks[at + 1:end] = given[at:end], False
        starts, ends, first = word_spans(data, offsets, SPACED_WORD, breaks)

        def learn(at: np.ndarray, restart: bool) -> None:
            if restart:
                self.ids, self.starts = self.ids[:0], self.starts[:1]
            new = self._encode([data[a:b].tobytes() for a, b in zip(starts[at], ends[at])])
            self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum([len(x) for x in new], dtype=np.int64)])
            self.ids = np.concatenate([self.ids, np.fromiter((i for x in new for i in x), np.uint32)])

        rows = self.cache.lookup(SpanHash(data).spans(starts, ends), learn)
        count = self.starts[rows + 1] - self.starts[rows]
        before = np.concatenate([[0], np.cumsum(count)])
        return self.ids[concat_ranges(self.starts[rows], count)], before[first]


#: Kept between the tasks of a worker.
_tokens: dict[str, WordTokens] = {}


def _token_batches(batches: Iterator[pa.RecordBatch], tokenizer_file: str) -> Iterator[pa.RecordBatch]:
    if tokenizer_file not in _tokens:
        _tokens[tokenizer_file] = WordTokens(tokenizer_file)
    encoder = _tokens[tokenizer_file]
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            ids, first = encoder.encode(data, offsets)
            ids = np.insert(ids, first[1:], END_ID)
            first = first + np.arange(len(first))
            packed = pa.LargeBinaryArray.from_buffers(pa.large_binary(), end - row, [None, pa.py_buffer(first * 2), pa.py_buffer(ids.astype("<u2"))])
            yield pa.record_batch([batch.column(0).slice(row, end - row), packed.cast(pa.binary())], ["doc_id", "ids"])


def tokenize_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and the ``ids`` as little-endian 16-bit numbers, end token included."""
    if Tokenizer.from_file(tokenizer_file).get_vocab_size() > 1 << 16:
        raise ValueError("token ids must fit 16 bits")
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda rows: _token_batches(rows, tokenizer_file), f"doc_id {kind}, ids binary")


def _ids_of(batch: pa.RecordBatch, column: int) -> tuple[np.ndarray, np.ndarray]:
    _, _, data, offsets = next(text_slices(batch.column(column), 1 << 62))
    return np.frombuffer(data.tobytes(), "<u2"), offsets // 2


def _frequency_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        if batch.num_rows:
            ids, first = _ids_of(batch, 0)
            pairs = np.unique(np.repeat(np.arange(batch.num_rows), np.diff(first)) << 16 | ids)
            total += np.bincount(pairs & 0xFFFF, minlength=1 << 16)
    terms = np.flatnonzero(total)
    yield pa.record_batch([pa.array(terms), pa.array(total[terms])], ["term", "docs"])


def term_orders(frequency: np.ndarray) -> np.ndarray:
    """A random order of all terms for each of ``DELAYS``; the first term of a document is its min-hash.

    Terms of a single document connect nothing and come last.
    """
    draws = mix(np.arange(1, len(DELAYS) * len(frequency) + 1, dtype=np.uint64)).reshape(len(DELAYS), -1)
    waits = -np.log((draws >> np.uint64(11)).astype(float) / 2 ** 53 + 2 ** -54)
    return np.where(frequency > 1, waits * np.maximum(frequency, 1.0) ** np.array(DELAYS)[:, None], np.inf)


def min_hashes(ids: np.ndarray, first: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """One row of min-hashes for each order; every document has an id."""
    return np.stack([np.minimum.reduceat(order[ids], first[:-1]) for order in orders])


def _hashed_batches(batches: Iterator[pa.RecordBatch], orders: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            hashes = min_hashes(*_ids_of(batch, 1), orders)
            yield pa.record_batch([*batch.columns, *map(pa.array, hashes)], ["doc_id", "ids", *[f"alike_{i}" for i in range(len(DELAYS))]])


class LexicalIndex:
    """An inverted index over one shard, with BM25 weights stored in the postings."""

    def __init__(self, ids: np.ndarray, first: np.ndarray, rarity: np.ndarray, mean_length: float):
        self.size, length = len(first) - 1, np.diff(first)
        pairs, times = np.unique(np.repeat(np.arange(self.size), length) << 16 | ids, return_counts=True)
        doc, term = pairs >> 16, pairs & 0xFFFF
        weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * length[doc] / mean_length))
        best = np.lexsort((-weight, doc))
        at = np.searchsorted(doc, np.arange(self.size + 1))
        self.terms = [term[best[a:min(b, a + QUERY_TERMS)]] for a, b in zip(at[:-1], at[1:])]
        order = np.argsort(term, kind="stable")
        self.docs, self.weights = doc[order], weight[order]
        self.postings = np.searchsorted(term[order], np.arange((1 << 16) + 1))
        self.unused = np.ones(self.size, bool)

    def neighbours(self, doc: int) -> list[int]:
        """The best unused documents for the most telling terms of ``doc``, best first."""
        low, high = self.postings[self.terms[doc]], self.postings[self.terms[doc] + 1]
        at = concat_ranges(low, high - low)
        scores = np.bincount(self.docs[at], self.weights[at], self.size) * self.unused
        best = np.argpartition(-scores, min(NEIGHBOURS, self.size - 1))[:NEIGHBOURS]
        best = best[scores[best] > 0]
        return best[np.argsort(-scores[best], kind="stable")].tolist()


def pack_shard(ids: np.ndarray, first: np.ndarray, rarity: np.ndarray, mean_length: float, sequence: int = SEQUENCE) -> np.ndarray:
    """Rows of (document, start, length, sequence number, offset) that fill sequences without gaps."""
    index, out = LexicalIndex(ids, first, rarity, mean_length), []
    length, number, offset = np.diff(first), 0, 0
    seed, doc, following = 0, 0, 1
    queue: list[int] = []
    while True:
        index.unused[doc] = False
        start = 0
        while start < length[doc]:
            if offset == 0:
                seed, queue = doc, []
            take = min(int(length[doc]) - start, sequence - offset)
            out.append((doc, start, take, number, offset))
            start, offset = start + take, offset + take
            if offset == sequence:
                number, offset = number + 1, 0
        queue = (queue or index.neighbours(seed)) if offset else []
        if queue:
            doc = queue.pop(0)
            continue
        while following < index.size and not index.unused[following]:
            following += 1
        if following == index.size:
            return np.array(out, np.int64)
        doc = following


def _pack_batches(batches: Iterator[pa.RecordBatch], rarity: np.ndarray, mean_length: float, sequence: int, shard_tokens: int) -> Iterator[pa.RecordBatch]:
    base, held, tokens = TaskContext.get().partitionId() << 40, [], 0

    def packed() -> pa.RecordBatch:
        nonlocal base
        table = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        ids, first = _ids_of(table, 1)
        rows = pack_shard(ids, first, rarity, mean_length, sequence)
        wide = ids.astype("<u4")
        at = first[rows[:, 0]] + rows[:, 1]
        sums = [zlib.crc32(wide[a:b]) for a, b in zip(at, at + rows[:, 2])]
        numbers = rows[:, 3] + base
        base += int(rows[:, 3].max()) + 1
        return pa.record_batch(
            [table.column(0).take(pa.array(rows[:, 0])), pa.array(rows[:, 1]), pa.array(rows[:, 2]), pa.array(sums, pa.int64()),
             pa.array(np.diff(first)[rows[:, 0]]), pa.array(numbers), pa.array(rows[:, 4])],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    for batch in batches:
        for row, end, data, _ in text_slices(batch.column(1), shard_tokens // 2):
            held.append(batch.slice(row, end - row))
            tokens += len(data) // 2
            if tokens >= shard_tokens:
                yield packed()
                held, tokens = [], 0
    if held:
        yield packed()


def pack_documents(docs: DataFrame, tokenizer_file: str, sequence: int = SEQUENCE, shard_tokens: int = SHARD_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of a document: where it starts there, and its place in a sequence."""
    tokens = written(tokenize_documents(docs, tokenizer_file, id_col, text_col), "tokens")
    found = tokens.select("ids").mapInArrow(_frequency_batches, "term bigint, docs bigint")
    table = found.groupBy("term").agg(F.sum("docs").alias("docs")).toArrow()
    rows, total = tokens.agg(F.count("*"), F.sum(F.octet_length("ids") / 2)).first()
    frequency = np.zeros(1 << 16)
    frequency[table["term"].to_numpy()] = table["docs"].to_numpy()
    rarity, mean_length = np.log1p((rows - frequency + 0.5) / (frequency + 0.5)), (total or 1) / max(rows, 1)
    kind = tokens.schema["doc_id"].dataType.simpleString()
    orders, alike = term_orders(frequency), [f"alike_{i}" for i in range(len(DELAYS))]
    hashed = tokens.mapInArrow(lambda parts: _hashed_batches(parts, orders), f"doc_id {kind}, ids binary, {', '.join(f'{c} double' for c in alike)}")
    return (hashed.repartitionByRange(*alike, "doc_id").sortWithinPartitions(*alike, "doc_id").select("doc_id", "ids").mapInArrow(
        lambda parts: _pack_batches(parts, rarity, mean_length, sequence, shard_tokens),
        f"doc_id {kind}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint"))


def default_tokenizer() -> str:
    """The public word tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2,048 tokens."""
    return pack_documents(read(spark, tables_dir, "documents"), default_tokenizer())
