"""Classify inbox messages as they arrive, writing each message's label exactly once.

The token model is counted once from the labelled corpus and stored as two small tables.
Arriving messages are compared with the labelled ones of the same day of arrival (a redelivery is
an identical row, so it shares ``msg_id`` and ``received_at``), and only new ones are scored and
appended. Files may overlap in time, and a replayed micro-batch adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tessera.operators import bayes
from tessera.sources.tables import SCHEMAS
from tessera.streaming.sinks import PARTITION, append_unseen, run, stored, utc_day

LABELS = "msg_id long, received_at timestamp, label string, ham_score double, spam_score double"


def inbox_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1000) -> DataFrame:
    return (spark.readStream.schema(SCHEMAS["inbox"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))


def classify_arrivals(spark: SparkSession, source: str, corpus_lines: DataFrame, table: str,
                      checkpoint: str, model_dir: str, available_now: bool = True) -> DataFrame:
    """Label arriving messages (log-space prior rule, ham on ties) into the table at ``table``.

    Returns ``msg_id, received_at, label, ham_score, spam_score`` read back from the sink.
    """
    bayes.class_term_counts(corpus_lines).write.mode("overwrite").parquet(f"{model_dir}/counts")
    bayes.class_totals(corpus_lines).write.mode("overwrite").parquet(f"{model_dir}/totals")
    counts = spark.read.parquet(f"{model_dir}/counts")
    totals = spark.read.parquet(f"{model_dir}/totals")

    def score(messages: DataFrame) -> DataFrame:
        labelled = bayes.classify_with(counts, totals, messages.select("msg_id", "text"), "msg_id")
        return labelled.join(messages.select("msg_id", "received_at"), "msg_id").select(
            "msg_id", "received_at", F.col("label_log_add").alias("label"),
            F.col("ham_log_add").alias("ham_score"), F.col("spam_log_add").alias("spam_score"))

    run(inbox_stream(spark, source), lambda batch: append_unseen(
        batch, table, ["msg_id", "received_at"], utc_day("received_at"), score), checkpoint, available_now)
    return stored(spark, table, StructType.fromDDL(LABELS)).drop(PARTITION)
