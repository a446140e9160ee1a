"""Parquet tables that take each row once, in whatever order and however often it arrives.

Rows are partitioned by day. A micro-batch is compared with the stored rows of its own days, and
only what is new is appended. A replayed micro-batch, a redelivered row and a write that stopped
half-way therefore all lead to the same table, and no watermark decides what counts.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import date, datetime, timedelta, timezone
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tessera.operators import upsert

DAY_MICROS = 86_400 * 1_000_000
PARTITION = "stored_day"
EPOCH = date(1970, 1, 1)


def utc_day(ts: str) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / DAY_MICROS).cast("int"))


def stored(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """The rows at ``table`` with their partition, or none before the first write."""
    schema = StructType([*schema.fields, StructField(PARTITION, StringType())])
    try:
        return spark.read.schema(schema).parquet(table)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def append_unseen(batch: DataFrame, table: str, key: Sequence[str], day: Column,
                  prepare: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> None:
    """Append the rows of ``batch`` whose ``key`` is not stored yet, once each.

    ``day`` gives a row's partition and must follow from its key, so that only the batch's days are
    searched. Nulls in a key equal each other. ``prepare`` turns new rows into those to store; it
    keeps the key.
    """
    spark, name = batch.sparkSession, F.coalesce(day.cast("string"), F.lit("none"))
    rows = batch.dropDuplicates(list(key)).persist()
    try:
        days = [r[0] for r in rows.select(name).distinct().collect()]
        old = stored(spark, table, batch.select(*key).schema).where(F.col(PARTITION).isin(days))
        old = old.select(*[F.col(c).alias(f"old_{c}") for c in key])
        same = reduce(lambda x, y: x & y, [F.col(c).eqNullSafe(F.col(f"old_{c}")) for c in key])
        fresh = prepare(rows.join(old, same, "left_anti")).withColumn(PARTITION, name)
        fresh.hint("rebalance", PARTITION).write.mode("append").partitionBy(PARTITION).parquet(table)
    finally:
        rows.unpersist()


def run(stream: DataFrame, store: Callable[[DataFrame], None], checkpoint: str, available_now: bool = True) -> None:
    """Pass every micro-batch of ``stream`` to ``store``, with progress kept at ``checkpoint``."""
    writer = stream.writeStream.foreachBatch(lambda batch, _: store(batch)).option("checkpointLocation", checkpoint)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()


def append_final_days(events: DataFrame, root: str, checkpoint: str, day: Column, key: Sequence[str],
                      summarise: Callable[[DataFrame], DataFrame], late_days: int = 0,
                      complete_until: datetime | None = None) -> DataFrame:
    """Summaries of a stream's distinct ``events`` by ``day``, each appended once, when it is final.

    Events are stored by day under ``root``. ``complete_until`` says up to which time of arrival
    the source is complete; a day is final when an event at most ``late_days`` late must have
    arrived by then. Without it the source has ended, and every day is final. ``summarise`` gets the
    events of final days and returns rows with ``key``, which includes ``day``. An event that
    still arrives for a day given out before raises ``ValueError`` instead of being lost.
    """
    spark, columns = events.sparkSession, events.columns
    closed = upsert.last_version(spark, root)
    since = None if closed is None else EPOCH + timedelta(days=closed)

    def in_time(fresh: DataFrame) -> DataFrame:
        if since and not fresh.where(day < F.lit(since)).isEmpty():
            raise ValueError(f"events arrived for days before {since}, whose results are final")
        return fresh

    run(events, lambda batch: append_unseen(batch, f"{root}/events", columns, day, in_time), checkpoint)
    kept = stored(spark, f"{root}/events", events.schema)
    if since:
        kept = kept.where(F.col(PARTITION) >= str(since))
    if complete_until is None:
        last = kept.where(F.col(PARTITION) != "none").agg(F.max(PARTITION)).first()[0]
        end = date.fromisoformat(last) + timedelta(days=1) if last else since
    else:
        end = complete_until.astimezone(timezone.utc).date() - timedelta(days=late_days)
        kept = kept.where(F.col(PARTITION) < str(end))
    result = summarise(kept.drop(PARTITION))
    append_unseen(result, f"{root}/days", key, F.col("day"))
    if end and (since is None or end > since):
        upsert.commit(spark, root, (end - EPOCH).days, {"op": "append_final_days"})
    return stored(spark, f"{root}/days", result.schema).drop(PARTITION)
