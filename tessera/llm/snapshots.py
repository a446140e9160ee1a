"""Collapse logged conversations to their longest versions and render them as chat text.

Chat services often log a conversation again after every turn, so most logged rows are prefixes
of a longer conversation. Every turn gets a rolling hash of the conversation up to it. A
conversation whose last hash appears inside a longer one is a snapshot and goes; of
conversations with equal turns, the smallest id stays.

Nulls and odd rows: a null role or text differs from an empty one and renders as nothing. Turns
delivered twice count once; different turns with one number are ordered by role and text. Turns
without a conversation id belong to no conversation and are left out. Extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.tables import read

TURN_TEMPLATE = "<|{role}|>\n{text}<|end|>\n"
ORDER = ["turn", "role", "text_hash"]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns`` and ``n_copies`` of the conversations that prefix no other one."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", "role", F.xxhash64(F.col("text").isNull(), "text").alias("text_hash"),
        F.xxhash64(F.lit(1), F.col("text").isNull(), "text").alias("text_hash_2")).distinct()
    in_order = Window.partitionBy("conv_id").orderBy(*ORDER)
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    numbered = rows.withColumn("n_turns", F.row_number().over(in_order)).withColumn(
        "last", F.lead(F.lit(False), 1, True).over(in_order))
    said = ["n_turns", F.col("role").isNull(), "role", "text_hash", "text_hash_2"]
    prefixes = numbered.select(
        "conv_id", "n_turns", "last",
        F.bit_xor(F.xxhash64(*said)).over(so_far).alias("prefix"),
        F.bit_xor(F.xxhash64(F.lit(1), *said)).over(so_far).alias("prefix_2"))
    key = ["n_turns", "prefix", "prefix_2"]
    whole = prefixes.where("last").groupBy(*key).agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_copies"))
    return (whole.join(prefixes.where("not last").select(*key).distinct(), key, "left_anti")
            .select("conv_id", "n_turns", "n_copies"))


def render_conversations(turns: DataFrame, kept: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """``kept`` with a ``text`` column: all turns of each conversation in order, by ``template``."""
    said = F.struct("turn", "role", "text")
    before, _, rest = template.partition("{role}")
    between, _, after = rest.partition("{text}")
    line = lambda t: F.concat(F.lit(before), F.coalesce(t["role"], F.lit("")), F.lit(between),
                              F.coalesce(t["text"], F.lit("")), F.lit(after))
    whole = (turns.select("conv_id", "turn", "role", "text").join(kept.select("conv_id"), "conv_id", "left_semi")
             .groupBy("conv_id").agg(F.array_distinct(F.sort_array(F.collect_list(said))).alias("said")))
    return kept.join(whole, "conv_id").select(*kept.columns, F.concat_ws("", F.transform("said", line)).alias("text"))


def chat_transcripts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every maximal conversation of the log, rendered for training."""
    turns = read(spark, tables_dir, "conversations")
    return render_conversations(turns, maximal_conversations(turns))
