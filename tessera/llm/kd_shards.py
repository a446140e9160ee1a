"""Cut a corpus into shards of near-equal bytes along its metadata, with a k-d tree.

Documents that are alike in length, source or language end up in the same shard, so readers can
skip shards. Starting from the whole corpus, every node is split at a weighted median along the
dimension in which it is widest, until each leaf holds one shard's bytes. Medians are found by
counting bytes in 4,096 intervals of the key and looking again inside the interval that holds
the median; only these counts reach the driver.

Equal texts stay together. Only a text whose copies outweigh a whole shard is spread over
several. Nulls and odd rows: a null text counts as empty; null metadata values are one value of
their own; repeated rows each get a slot. Extra columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read, written

DIMENSIONS = ("length", "source", "lang")
INTERVALS = 4096
TOLERANCE = 0.001
PIECES = 1024
SLOT_BLOCK = 1_000_000


@dataclass
class Node:
    """A part of the corpus that still has to become ``shards`` shards, the first of them ``first``."""

    first: int
    shards: int
    weight: int
    ranges: dict[str, tuple[int, int]]


def _keys(text: Column, columns: list[str]) -> dict[str, Column]:
    """Sort keys: up to 31 bits of the value, then 32 bits of the text's hash, so ties can be split."""
    tie = F.expr("text_hash & 4294967295")
    place = {"length": (F.log2(F.octet_length(text) + 1) * (1 << 26)).cast("bigint")}
    for name in DIMENSIONS[1:]:
        value = F.xxhash64(F.col(name).cast("string")) if name in columns else F.lit(0).cast("bigint")
        place[name] = F.shiftrightunsigned(value, 34)
    return {name: F.shiftleft(value, 32).bitwiseOR(tie) for name, value in place.items()}


def _of_node(values: dict[int, int], shards: int) -> Column:
    """The value of the row's node, looked up in one constant array."""
    return F.array(*[F.lit(values.get(node, -1)).cast("bigint") for node in range(shards)])[F.col("node")]


def _split(units: DataFrame, nodes: list[Node], shards: int) -> dict[int, tuple[str, int, int]]:
    """For each node the dimension, the key at which its right part begins, and a heavy key that goes left (or -1)."""
    dims = {n.first: max(DIMENSIONS, key=lambda d: n.ranges[d][1] - n.ranges[d][0]) for n in nodes}
    units = units.withColumn("key", _key_of(dims, shards))
    half = {n.first: n.weight * (n.shards // 2) / n.shards for n in nodes}
    found: dict[int, tuple[str, int, int]] = {}
    state = {n.first: (*n.ranges[dims[n.first]], half[n.first], -1) for n in nodes}
    while state:
        size = {k: max(1, -(-(high - low + 1) // INTERVALS)) for k, (low, high, _, _) in state.items()}
        low, high, apart = (_of_node({k: v[i] for k, v in state.items()}, shards) for i in (0, 1, 3))
        counts = (units.where((F.col("key") >= low) & (F.col("key") <= high) & (F.col("key") != apart))
                  .groupBy("node", F.floor((F.col("key") - low) / _of_node(size, shards)).alias("interval"))
                  .agg(F.sum("weight").alias("weight")).collect())
        for node in [n for n in nodes if n.first in state]:
            k = node.first
            low_key, high_key, wanted, heavy = state.pop(k)
            at, weight = high_key + 1, 0
            for interval, weight in sorted((r.interval, r.weight) for r in counts if r.node == k):
                if weight > wanted:
                    at = low_key + interval * size[k]
                    break
                wanted -= weight
            nearer = at + size[k] if weight - wanted < wanted else at
            if at > high_key:
                found[k] = (dims[k], at, heavy)
            elif min(wanted, weight - wanted) <= TOLERANCE * node.weight / node.shards:
                found[k] = (dims[k], nearer, heavy)
            elif size[k] > 1:
                state[k] = (at, min(high_key, at + size[k] - 1), wanted, heavy)
            elif heavy < 0 and half[k] >= weight:
                state[k] = (*node.ranges[dims[k]], half[k] - weight, at)
            else:
                found[k] = (dims[k], nearer, heavy)
    return found


def _key_of(dims: dict[int, str], shards: int) -> Column:
    """The row's key in the dimension chosen for its node."""
    chosen = _of_node({node: DIMENSIONS.index(dim) for node, dim in dims.items()}, shards)
    return F.when(chosen == 0, F.col(DIMENSIONS[0])).when(chosen == 1, F.col(DIMENSIONS[1])).when(chosen == 2, F.col(DIMENSIONS[2]))


def _measure(units: DataFrame, shards: dict[int, int]) -> list[Node]:
    """Weight and key ranges of every node that has rows."""
    rows = units.groupBy("node").agg(F.sum("weight").alias("weight"), *[
        f(name).alias(f"{label}_{name}") for name in DIMENSIONS for label, f in (("min", F.min), ("max", F.max))]).collect()
    return [Node(r.node, shards[r.node], r.weight, {d: (r[f"min_{d}"], r[f"max_{d}"]) for d in DIMENSIONS}) for r in rows]


def kd_shards(docs: DataFrame, shards: int | None = None, target_bytes: int | None = None,
              id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for every document.

    Give the number of ``shards`` or the ``target_bytes`` of one. ``size`` is the text's UTF-8
    bytes plus one for a separator; ``slot`` numbers a shard's documents from 0 without gaps.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    meta = docs.select(F.col(id_col).alias("doc_id"), (F.octet_length(text) + 1).cast("bigint").alias("size"),
                       F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"),
                       text.alias("text"), *[c for c in DIMENSIONS[1:] if c in docs.columns])
    keys = _keys(F.col("text"), docs.columns)
    meta = written(meta.select("doc_id", "size", "text_crc32", "text_hash", *[k.alias(n) for n, k in keys.items()]), "shard-meta")
    total, rows = meta.agg(F.sum("size"), F.count("*")).first()
    total = total or 0
    shards = shards or max(1, -(-total // target_bytes))
    group = ["text_hash", "text_crc32"]
    heavy = [r.text_hash for r in meta.groupBy(*group).agg(F.sum("size").alias("size"))
             .where(F.col("size") > total / shards).collect()]
    piece = F.when(F.col("text_hash").isin(heavy), F.pmod(F.xxhash64("doc_id"), F.lit(PIECES))).otherwise(0)
    meta = meta.withColumn("piece", piece.cast("int"))
    spread = [(F.min(d) + F.when(F.col("piece") > 0, F.pmod(F.xxhash64("piece"), F.lit(1 << 30))).otherwise(0)).alias(d) for d in DIMENSIONS]
    units = written(meta.groupBy(*group, "piece").agg(F.sum("size").alias("weight"), *spread)
                    .withColumn("node", F.lit(0)), "shard-units")
    parts = {0: shards}
    while max(parts.values()) > 1:
        nodes = [n for n in _measure(units, parts) if n.shards > 1]
        cuts = _split(units, nodes, shards)
        moves = (_key_of({k: cut[0] for k, cut in cuts.items()}, shards) >= _of_node({k: cut[1] for k, cut in cuts.items()}, shards)) & (
            _key_of({k: cut[0] for k, cut in cuts.items()}, shards) != _of_node({k: cut[2] for k, cut in cuts.items()}, shards))
        right = _of_node({n.first: n.first + n.shards // 2 for n in nodes}, shards).cast("int")
        units = written(units.withColumn("node", F.when(moves, right).otherwise(F.col("node"))), "shard-units")
        parts = {k: v for first, count in parts.items()
                 for k, v in ((first, max(1, count // 2)), (first + count // 2, count - count // 2))}
    placed = meta.join(units.select(*group, "piece", F.col("node").alias("shard")), [*group, "piece"])
    return _with_slots(placed.select("doc_id", "size", "text_crc32", "shard"), 1 + rows // SLOT_BLOCK)


def _with_slots(placed: DataFrame, blocks: int) -> DataFrame:
    """Number the rows of each shard from 0: within blocks first, then blocks end to end."""
    placed = written(placed.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int")), "shard-placed")
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    ahead = (placed.groupBy("shard", "block").agg(F.count("*").alias("n"))
             .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("ahead")))
    inside = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id", "text_crc32")) - 1
    return (placed.withColumn("inside", inside).join(ahead, ["shard", "block"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("ahead") + F.col("inside")).alias("slot")))


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes."""
    placed = kd_shards(read(spark, tables_dir, "documents"), shards=16)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
