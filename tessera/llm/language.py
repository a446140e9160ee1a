"""Identify the language of whole texts with unigram models that sum over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary. The probability of
a word is the sum, over all ways to cut it into pieces, of the products of the pieces'
probabilities; a forward pass computes it. No single segmentation has to be chosen, so the
score is smooth and works for words that no vocabulary lists. The text's languages are compared
by the product over all its words.

The models are learned by expectation maximisation: a forward-backward pass spreads each word of
the training texts over its segmentations, and the expected counts of pieces are summed on the
cluster. Training uses at most ``docs_per_language`` documents of each language; predictions
always read whole texts.

Words are lower-cased (ASCII letters) and cut after 32 bytes. Nulls and odd rows: texts that are
null or have no letter get the language ``und`` with score 0, as does everything when nothing was
learned. Rows without a label teach nothing. Extra columns are ignored.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tessera.llm.tables import read, written
from tessera.llm.text_arrays import LOWER, SPACED_WORD, SpanHash, WordCache, text_slices, word_spans

UNKNOWN = "und"
DOCS_PER_LANGUAGE = 500
ROUNDS = 2
CHUNK = 32
WORDS_AT_ONCE = 20_000
FILTER_BITS = 22
SMOOTHING = 0.1
SPACE = ord(" ")


@dataclass
class Pieces:
    """The vocabulary as span hashes; a space stands for the beginning of a word."""

    hashes: np.ndarray
    ids: np.ndarray
    maybe: np.ndarray
    longest: int
    count: int

    @classmethod
    def load(cls, model_file: str) -> Pieces:
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        found: dict[bytes, int] = {}
        for number in range(model.get_piece_size()):
            if model.is_control(number) or model.is_unknown(number):
                continue
            text = model.id_to_piece(number)
            piece = bytes([int(text[3:5], 16)]) if model.is_byte(number) else text.replace("▁", " ").encode()
            if len(piece) <= CHUNK and piece == piece.lower() and piece not in found:
                found[piece] = len(found)
        for byte in range(256):
            found.setdefault(bytes([byte]), len(found))
        ends = np.cumsum([len(p) for p in found])
        data = np.frombuffer(b"".join(found), np.uint8)
        hashes = SpanHash(data).spans(np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(hashes)
        maybe = np.zeros(1 << FILTER_BITS, bool)
        maybe[hashes >> np.uint64(64 - FILTER_BITS)] = True
        return cls(hashes[order], order, maybe, max(map(len, found)), len(found))

    def prior(self) -> np.ndarray:
        """Starting probabilities: public vocabularies list frequent pieces first."""
        weights = 1 / (np.arange(self.count) + 300.0)
        return (weights / weights.sum())[:, None]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The piece of every hash, or ``count`` where there is none."""
        out = np.full(len(hashes), self.count)
        likely = np.flatnonzero(self.maybe[hashes >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(self.hashes, hashes[likely]), len(self.hashes) - 1)
        same = self.hashes[at] == hashes[likely]
        out[likely[same]] = self.ids[at[same]]
        return out


def _chunks(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of words in lower case; long words continue in a new span after 32 bytes."""
    starts, ends, _ = word_spans(data, offsets, SPACED_WORD)
    breaks = np.zeros(len(data), bool)
    long = np.flatnonzero(ends - starts > CHUNK)
    for start, end in zip(starts[long], ends[long]):
        breaks[start:end:CHUNK] = True
    return word_spans(data, offsets, SPACED_WORD, breaks) if len(long) else word_spans(data, offsets, SPACED_WORD)


class WordModel:
    """Word probabilities under all languages, worked out once per word."""

    def __init__(self, pieces: Pieces, chances: np.ndarray):
        """``chances``: a probability for each piece (row) and language (column)."""
        self.pieces, self.chances = pieces, np.vstack([chances, np.zeros((1, chances.shape[1]))])

    def _matrix(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[SpanHash, np.ndarray, np.ndarray]:
        """Words with a leading space end to end, longest first."""
        size = ends - starts + 1
        at = np.cumsum(size) - size
        text = np.full(int(size.sum()), SPACE, np.uint8)
        body = np.arange(len(text)) - np.repeat(at, size) - 1
        letters = body >= 0
        text[letters] = data[(body + np.repeat(starts, size))[letters]]
        return SpanHash(text), at, size

    def _forward(self, hashes: SpanHash, at: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, list]:
        """Probabilities of all prefixes, and the pieces found: (start, end, words, piece)."""
        sums = np.zeros((CHUNK + 2, len(at), self.chances.shape[1]))
        sums[0] = 1
        found = []
        reach = np.searchsorted(-size, -np.arange(CHUNK + 2), "right")
        for start in range(int(size[0])):
            for end in range(start + 1, min(int(size[0]), start + self.pieces.longest) + 1):
                n = reach[end]
                piece = self.pieces.find(hashes.spans(at[:n] + start, at[:n] + end))
                words = np.flatnonzero(piece < self.pieces.count)
                if len(words):
                    piece = piece[words]
                    sums[end, words] += sums[start, words] * self.chances[piece]
                    found.append((start, end, words, piece))
        return sums, found

    def log_chances(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Log probability of every word in every language."""
        out = np.zeros((len(starts), self.chances.shape[1]))
        order = np.argsort(starts - ends, kind="stable")
        for low in range(0, len(order), WORDS_AT_ONCE):
            mine = order[low:low + WORDS_AT_ONCE]
            hashes, at, size = self._matrix(data, starts[mine], ends[mine])
            sums, _ = self._forward(hashes, at, size)
            out[mine] = np.log(sums[size, np.arange(len(mine))])
        return out

    def expected_counts(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, times: np.ndarray, language: int) -> np.ndarray:
        """How often each piece is used over all segmentations of words that occur ``times``."""
        counts = np.zeros(self.pieces.count)
        order = np.argsort(starts - ends, kind="stable")
        for low in range(0, len(order), WORDS_AT_ONCE):
            mine = order[low:low + WORDS_AT_ONCE]
            hashes, at, size = self._matrix(data, starts[mine], ends[mine])
            sums, found = self._forward(hashes, at, size)
            sums = sums[:, :, language]
            rest = np.zeros_like(sums)
            every = np.arange(len(mine))
            rest[size, every] = times[mine] / sums[size, every]
            for start, end, words, piece in sorted(found, key=lambda f: -f[1]):
                use = self.chances[piece, language] * rest[end, words]
                rest[start, words] += use
                counts += np.bincount(piece, use * sums[start, words], len(counts))
        return counts


def _count_batches(batches: Iterator[pa.RecordBatch], pieces: Pieces, languages: list[str], chances: np.ndarray) -> Iterator[pa.RecordBatch]:
    model, total = WordModel(pieces, chances), np.zeros((len(languages), pieces.count))
    for batch in batches:
        names = np.array(batch.column(0).to_pylist(), object)
        for row, end, data, offsets in text_slices(batch.column(1)):
            data = LOWER[data]
            starts, ends, first = _chunks(data, offsets)
            hashes, doc = SpanHash(data).spans(starts, ends), np.repeat(np.arange(end - row), np.diff(first))
            for number, name in enumerate(languages):
                mine = np.flatnonzero((names[row:end] == name)[doc])
                _, at, times = np.unique(hashes[mine], return_index=True, return_counts=True)
                if len(at):
                    total[number] += model.expected_counts(data, starts[mine][at], ends[mine][at], times, min(number, chances.shape[1] - 1))
    language, piece = np.nonzero(total)
    yield pa.record_batch([pa.array(language), pa.array(piece), pa.array(total[language, piece])], ["language", "piece", "uses"])


@dataclass
class LanguageModel:
    """Learned piece probabilities; a few megabytes at most, whatever the corpus."""

    pieces: Pieces
    languages: list[str]
    chances: np.ndarray


def train_languages(labelled: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
                    docs_per_language: int = DOCS_PER_LANGUAGE, rounds: int = ROUNDS) -> LanguageModel:
    """Learn from at most ``docs_per_language`` documents of each language, chosen by a hash of their id."""
    pieces = Pieces.load(model_file)
    docs = labelled.select(F.xxhash64(F.col(id_col)).alias("pick"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    # Few documents of a large language can be among the first by hash, so only those are ranked.
    sizes = docs.groupBy("lang").agg(F.count("*").alias("n"))
    share = F.col("pick") / 2.0 ** 64 + 0.5
    early = docs.select("lang", "pick").join(F.broadcast(sizes), "lang").where(share * F.col("n") <= 2 * docs_per_language + 100)
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("pick"))
    chosen = written(early.withColumn("rank", rank).where(F.col("rank") <= docs_per_language).select("lang", "pick").distinct(), "language-picks")
    sample = written(docs.join(F.broadcast(chosen), ["lang", "pick"], "left_semi").select("lang", "text"), "language-sample")
    languages = sorted(r.lang for r in chosen.select("lang").distinct().collect())
    chances = pieces.prior()
    for _ in range(rounds if languages else 0):
        counted = sample.mapInArrow(lambda rows, c=chances: _count_batches(rows, pieces, languages, c), "language long, piece long, uses double")
        counts = np.full((pieces.count, len(languages)), SMOOTHING)
        sums = counted.groupBy("language", "piece").agg(F.sum("uses").alias("uses")).toArrow()
        counts[sums["piece"].to_numpy(), sums["language"].to_numpy()] += sums["uses"].to_numpy()
        chances = counts / counts.sum(axis=0)
    return LanguageModel(pieces, languages, chances)


def _has_letter(text: str) -> bool:
    return any(c.isalpha() for c in text)


def _predict_batches(batches: Iterator[pa.RecordBatch], model: LanguageModel) -> Iterator[pa.RecordBatch]:
    words, cache = WordModel(model.pieces, model.chances), WordCache()
    known = np.zeros((0, len(model.languages)))
    letter = np.zeros(256, bool)
    letter[ord("a"):ord("z") + 1] = True
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            data = LOWER[data]
            starts, ends, first = _chunks(data, offsets)

            def learn(at: np.ndarray, restart: bool) -> None:
                nonlocal known
                known = np.vstack([known[:0] if restart else known, words.log_chances(data, starts[at], ends[at])])

            rows = cache.lookup(SpanHash(data).spans(starts, ends), learn)
            total = np.concatenate([np.zeros((1, known.shape[1])), np.cumsum(known[rows], axis=0)])
            total = total[first[1:]] - total[first[:-1]]
            seen = np.concatenate([[0], np.cumsum(letter[data])])
            real = seen[offsets[1:]] > seen[offsets[:-1]]
            for doc in np.flatnonzero(~real & (offsets[1:] > offsets[:-1])):
                real[doc] = _has_letter(batch.column(1)[row + int(doc)].as_py())
            best = total.argmax(axis=1)
            score = np.where(real, 1 / np.exp(total - total.max(axis=1)[:, None]).sum(axis=1), 0.0)
            names = np.where(real, np.array(model.languages, object)[best], UNKNOWN)
            yield pa.record_batch([batch.column(0).slice(row, end - row), pa.array(names, pa.string()), pa.array(score)],
                                  ["doc_id", "lang_pred", "score"])


def predict_languages(docs: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the likeliest language and its probability among the learned ones, for whole texts."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    if not model.languages:
        return docs.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(lambda rows: _predict_batches(rows, model), f"doc_id {kind}, lang_pred string, score double")


def default_vocabulary() -> str:
    """The public piece vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, set apart by their id to measure accuracy."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def language_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read(spark, tables_dir, "documents")
    model = train_languages(docs.where(~held_out(F.col("doc_id"))), default_vocabulary())
    return predict_languages(docs, model).select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")


def remove_unidentified(docs: DataFrame, model: LanguageModel, least_score: float = 0.5) -> DataFrame:
    """``docs`` without those that have no letters or fit no learned language clearly."""
    found = predict_languages(docs, model)
    bad = written(found.where((F.col("lang_pred") == UNKNOWN) | (F.col("score") < least_score)).select("doc_id").distinct(), "unidentified")
    return docs.join(bad, "doc_id", "left_anti")
