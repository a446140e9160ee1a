"""Cut passages of 400 bytes or more that occur again anywhere in the corpus.

This is suffix-array de-duplication: suffixes are sorted, each with the length of the prefix that
it shares with its neighbour, and a suffix that shares 400 bytes is a repeat. Only a sample of
suffixes is sorted outright. In every window of 400 bytes the 32-byte gram with the least hash is
its anchor, so equal windows have equal anchors at the same place. Spark sorts the suffixes that
begin at anchors, spilling to disk as needed. The order of all other suffixes is induced from
them: stepping left from the anchors, suffixes are split by the byte in front, and common-prefix
lengths are carried along as minima over the skipped neighbours.

Most of the corpus never gets that far. Anchors that occur once cannot begin a repeat, and equal
stretches around an anchor are merged before any text moves. An anchor with more than
``class_limit`` different stretches does not go to one task; its windows are matched by their own
128-bit hashes instead, in an ordinary aggregation.

Nulls and odd rows: a null text counts as empty. Rows without an id cannot be reported and are left
out. A row that is repeated is a repeat of itself. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read, written
from tessera.llm.text_arrays import SpanHash, concat_ranges, mix, text_slices

MIN_BYTES = 400
GRAM = 32
CLASS_LIMIT = 20_000
SORT_BYTES = 6_000_000


def anchored_runs(data: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
    """Runs of window starts with one anchor: (document, first start, number of starts, bytes up to the anchor, anchor hash)."""
    grams = SpanHash(data).windows(GRAM)
    reach = width - GRAM + 1
    if len(grams) < reach:
        return tuple(np.zeros(0, np.int64) for _ in range(4)) + (np.zeros(0, np.uint64),)
    value, place, size = grams, np.arange(len(grams), dtype=np.int32), 1
    while size < reach:
        step = min(size, reach - size)
        left, right = slice(None, len(value) - step), slice(step, None)
        later = value[right] < value[left]
        value, place = np.where(later, value[right], value[left]), np.where(later, place[right], place[left])
        size += step
    windows = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], windows)
    doc, anchor = np.repeat(np.arange(len(windows)), windows), place[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(starts)))
    return doc[first], starts[first], count, anchor[first] - starts[first], grams[anchor[first]]


def _run_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, data, offsets in text_slices(batch.column(1)):
            doc, start, count, before, anchor = anchored_runs(data, offsets, width)
            stretch = SpanHash(data).spans(start, start + count + width - 1) if len(doc) else anchor
            yield pa.record_batch([
                batch.column(0).take(pa.array(doc + row)), pa.array((start - offsets[doc]).astype(np.int32)), pa.array(count.astype(np.int32)),
                pa.array(before.astype(np.int32)), pa.array(anchor.view(np.int64)), pa.array(stretch.view(np.int64))],
                ["doc_id", "start", "n", "before", "anchor", "stretch"])


def _text_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """The bytes around each wanted anchor: ``left`` of it in reverse, and ``right`` from it on."""
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(0)):
            runs = batch.column(1).slice(row, end - row)
            doc = np.repeat(np.arange(end - row), runs.value_lengths().to_numpy(zero_copy_only=False))
            rows = runs.flatten()
            start, n, before = (rows.field(k).to_numpy() for k in ("start", "n", "before"))
            at = offsets[doc] + start
            text = data.tobytes()
            for low in range(0, len(at), 4096):
                part = slice(low, low + 4096)
                cut = list(zip(at[part].tolist(), (at[part] + before[part]).tolist(), (at[part] + n[part] + width - 1).tolist()))
                yield pa.record_batch([
                    rows.field(k).slice(low, 4096) for k in ("anchor", "stretch", "n", "big")] + [
                    pa.array([text[a:b][::-1] for a, b, _ in cut], pa.binary()), pa.array([text[b:c] for _, b, c in cut], pa.binary())],
                    ["anchor", "stretch", "n", "big", "left", "right"])


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row of ``width`` bytes for each value, filled up with zeros."""
    _, _, data, offsets = next(text_slices(column, 1 << 62))
    size = np.minimum(np.diff(offsets), width)
    out = np.zeros((len(size), width), np.uint8)
    out[np.repeat(np.arange(len(size)), size), concat_ranges(np.zeros(len(size), np.int64), size)] = data[concat_ranges(offsets[:-1], size)]
    return out


def _least_between(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each pair of successive ``places`` the least of ``values`` after the first, up to the second; -1 if they go back."""
    out = np.full(len(places), -1, values.dtype)
    ahead = np.flatnonzero(places[1:] > places[:-1]) + 1
    near = places[ahead] == places[ahead - 1] + 1
    out[ahead[near]] = values[places[ahead[near]]]
    far = ahead[~near]
    if len(far):
        pairs = np.stack([places[far - 1] + 1, places[far] + 1], axis=1).ravel()
        out[far] = np.minimum.reduceat(np.append(values, values[-1]), pairs)[::2]
    return out


def induced_repeats(group: np.ndarray, left: np.ndarray, before: np.ndarray, right: np.ndarray, count: np.ndarray, width: int) -> np.ndarray:
    """Which window starts are repeats, as a table of stretch by distance from the anchor.

    Stretches come sorted by anchor (``group``) and ``right``. Stepping left, ``order`` lists the
    stretches that still share all bytes back to the anchor with another one, by group and then by
    ``right``; ``shared`` is the length of ``right`` that each has in common with the one ahead.
    """
    longest = int(before.max()) + 1
    repeat = np.zeros((len(group), longest), bool)
    order, group = np.arange(len(group)), group.copy()
    differs = right[1:] != right[:-1]
    shared = np.full(len(order), -1, np.int64)
    shared[1:] = np.where(differs.any(axis=1), differs.argmax(axis=1), width)
    shared[1:][group[1:] != group[:-1]] = -1
    for distance in range(longest):
        if distance:
            letter = left[order, distance - 1]
            go_on = before[order] >= distance
            same = group[1:] == group[:-1]
            if not go_on.all() or (same & (letter[1:] != letter[:-1])).any():
                places = np.flatnonzero(go_on)
                places = places[np.lexsort((letter[places], group[places]))]
                key = group[places] * 256 + letter[places]
                least = _least_between(shared, places)
                new = np.ones(len(places), bool)
                new[1:] = key[1:] != key[:-1]
                least[new] = -1
                alone = new & np.append(new[1:], True)
                order, shared, group = order[places][~alone], least[~alone], (np.cumsum(new) - 1)[~alone]
            if not len(order):
                break
        valid = (before[order] - distance < count[order]).astype(np.int64)
        block = np.cumsum(shared < width - distance) - 1
        repeat[order, distance] = (valid > 0) & (np.bincount(block, valid)[block] > 1)
    return repeat


def _sorted_batches(batches: Iterator[pa.RecordBatch], width: int, limit: int = SORT_BYTES) -> Iterator[pa.RecordBatch]:
    """Gather whole anchors up to ``limit`` bytes and find the repeats among their stretches."""
    held, size = [], 0

    def judged(rows: pa.Table) -> pa.RecordBatch:
        rows = rows.combine_chunks().to_batches()[0]
        anchor, count = rows.column(0).to_numpy(), rows.column(2).to_numpy()
        before = np.diff(next(text_slices(rows.column(3), 1 << 62))[3])
        group = np.concatenate([[0], np.cumsum(anchor[1:] != anchor[:-1])])
        found = induced_repeats(group, _matrix(rows.column(3), int(before.max()) + 1), before, _matrix(rows.column(4), width), count, width)
        edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
        row, low = np.nonzero(edge == 1)
        high = np.nonzero(edge == -1)[1]
        return pa.record_batch([rows.column(0).take(pa.array(row)), rows.column(1).take(pa.array(row)),
                                pa.array((before[row] - high + 1).astype(np.int32)), pa.array((before[row] - low).astype(np.int32))],
                               ["anchor", "stretch", "low", "high"])

    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size += batch.nbytes
        if size >= limit:
            rows = pa.Table.from_batches(held)
            last = rows.column(0)[-1].as_py()
            whole = int(np.searchsorted(rows.column(0).to_numpy(), last))
            if whole:
                yield judged(rows.slice(0, whole))
                held = rows.slice(whole).combine_chunks().to_batches()
                size = sum(b.nbytes for b in held)
    if held:
        yield judged(pa.Table.from_batches(held))


def _window_batches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    """Two hashes for every single window of the stretches."""
    for batch in batches:
        for row in range(batch.num_rows):
            before = batch.column(3)[row].as_py()
            data = np.frombuffer(before[::-1] + batch.column(4)[row].as_py(), np.uint8)
            one, two = SpanHash(data).windows(width), SpanHash(mix(data.astype(np.uint64) + np.uint64(77))).windows(width)
            starts = np.arange(len(one), dtype=np.int32)
            same = lambda k: pa.array(np.full(len(one), batch.column(k)[row].as_py()))
            yield pa.record_batch([same(0), same(1), pa.array(starts), pa.array(one.view(np.int64)), pa.array(two.view(np.int64))],
                                  ["anchor", "stretch", "low", "one", "two"])


def _cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, end, data, offsets in text_slices(batch.column(1)):
            text, out = data.tobytes(), []
            for doc, (low, high) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                digest, at, spans = hashlib.sha256(), 0, []
                for span in sorted(batch.column(2)[row + doc].as_py() or [], key=lambda s: s["first"]):
                    if spans and span["first"] <= spans[-1]["end"]:
                        spans[-1]["end"] = max(spans[-1]["end"], span["end"])
                    else:
                        spans.append(span)
                for span in spans:
                    digest.update(text[low + at:low + span["first"]])
                    at = span["end"]
                digest.update(text[low + at:high])
                out.append((high - low, sum(s["end"] - s["first"] for s in spans), len(spans), digest.hexdigest(), spans))
            columns = list(zip(*out))
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.struct([("first", pa.int32()), ("end", pa.int32())]))]
            yield pa.record_batch([batch.column(0).slice(row, end - row), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                                  ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"])


def repeated_passages(docs: DataFrame, width: int = MIN_BYTES, class_limit: int = CLASS_LIMIT,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document its ``n_bytes``, the removed byte ``spans``, ``n_removed``, ``n_spans`` and a digest of what is kept."""
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).where("doc_id is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()
    key = ["anchor", "stretch"]
    runs = written(docs.mapInArrow(lambda rows: _run_batches(rows, width),
                                   f"doc_id {kind}, start int, n int, before int, anchor bigint, stretch bigint"), "runs")
    stretches = runs.groupBy(*key).agg(F.count("*").alias("times"), F.min(F.struct("doc_id", "start", "n", "before")).alias("at"))
    classes = stretches.groupBy("anchor").agg(F.count("*").alias("kinds"), F.max("times").alias("most")).where("kinds > 1 or most > 1")
    busy = written(stretches.join(classes, "anchor"), "stretches")
    wanted = busy.where("kinds > 1").groupBy("at.doc_id").agg(F.collect_list(F.struct(
        "at.start", "at.n", "at.before", *key, (F.col("kinds") > class_limit).alias("big"))).alias("runs"))
    around = docs.join(wanted, "doc_id").select("text", "runs").mapInArrow(
        lambda rows: _text_batches(rows, width), "anchor bigint, stretch bigint, n int, big boolean, left binary, right binary")
    rows = around.where("not big").select(*key, "n", "left", "right")
    hits = rows.repartition("anchor").sortWithinPartitions("anchor", "right").mapInArrow(
        lambda parts: _sorted_batches(parts, width), "anchor bigint, stretch bigint, low int, high int")
    hits = hits.unionByName(busy.where("times > 1").select(*key, F.lit(0).alias("low"), (F.col("at.n") - 1).alias("high")))
    if not busy.where(F.col("kinds") > class_limit).isEmpty():
        windows = around.where("big").select(*key, "n", "left", "right").mapInArrow(
            lambda parts: _window_batches(parts, width), "anchor bigint, stretch bigint, low int, one bigint, two bigint")
        again = windows.groupBy("one", "two").agg(F.count("*").alias("times")).where("times > 1").select("one", "two")
        hits = hits.unionByName(windows.join(again, ["one", "two"]).select(*key, "low", F.col("low").alias("high")))
    span = F.struct((F.col("start") + F.col("low")).alias("first"), (F.col("start") + F.col("high") + width).alias("end"))
    spans = runs.join(hits, key).groupBy("doc_id").agg(F.collect_list(span).alias("spans"))
    return docs.join(spans, "doc_id", "left").select("doc_id", "text", "spans").mapInArrow(
        _cut_batches, f"doc_id {kind}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, spans array<struct<first:int,end:int>>")


def repeat_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses when repeated passages are cut."""
    return repeated_passages(read(spark, tables_dir, "documents"))
