"""Structured Streaming jobs over arriving rating events.

The source is a folder of Parquet files of rating rows. Files may overlap in time and arrive in
any order, and no row can make another one count as late:

* :func:`dedup_to_table`     -- valid events, redeliveries dropped, appended to a clean table.
* :func:`quarantine_to_table` -- invalid rows with a reason, appended to a quarantine table.
* :func:`daily_movie_counts` -- count and mean rating per movie and UTC day of rating, each
  day appended once, when no counted event can still arrive.
* :func:`residuals_by_day`   -- error of a saved factor model on arriving events, per UTC
  day of arrival.
* :func:`latest_rating_state` -- the current rating per (user, movie), kept up to date
  through an idempotent upsert sink.

Every job checkpoints its progress. Redeliveries are identical rows; they are found among the
stored rows of the same day (see :mod:`tessera.streaming.sinks`), so a stop and restart neither
loses nor repeats output.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.vectors import dot
from tessera.operators import upsert
from tessera.sources.ratings import EVENT_COLUMNS, is_valid, quarantine_reason
from tessera.sources.tables import SCHEMAS
from tessera.streaming.sinks import DAY_MICROS, PARTITION, append_final_days, append_unseen, run, stored, utc_day

LATE_DAYS = 8


def rating_stream(spark: SparkSession, source: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Rating rows arriving as Parquet files under ``source`` (a folder or glob)."""
    return (spark.readStream.schema(SCHEMAS["ratings"])
            .option("maxFilesPerTrigger", max_files_per_trigger).parquet(source))


def valid_events(spark: SparkSession, source: str) -> DataFrame:
    """The stream's valid rows, redeliveries included."""
    return rating_stream(spark, source).where(is_valid()).select(*EVENT_COLUMNS)


def dedup_to_table(spark: SparkSession, source: str, table: str, checkpoint: str,
                   available_now: bool = True) -> DataFrame:
    """Append each distinct valid event once to the Parquet table at ``table``."""
    events = valid_events(spark, source)
    run(events, lambda batch: append_unseen(batch, table, EVENT_COLUMNS, utc_day("received_at")), checkpoint, available_now)
    return stored(spark, table, events.schema).drop(PARTITION)


def quarantine_to_table(spark: SparkSession, source: str, table: str, checkpoint: str,
                        available_now: bool = True) -> DataFrame:
    """Append every invalid row, once per occurrence, with its reason."""
    bad = (rating_stream(spark, source).select(*EVENT_COLUMNS, quarantine_reason().alias("reason"))
           .filter(F.col("reason").isNotNull()))
    writer = bad.writeStream.format("parquet").option("path", table).option("checkpointLocation", checkpoint)
    if available_now:
        writer.trigger(availableNow=True).start().awaitTermination()
    else:
        writer.start()
    return spark.read.schema(bad.schema).parquet(table)


def daily_movie_counts(spark: SparkSession, source: str, table: str, checkpoint: str,
                       complete_until: datetime | None = None) -> DataFrame:
    """Count and mean rating per (movie, UTC day of rating) over events at most 8 days late.

    An event counts when ``received_at <= rated_at + 8 days``, whatever else arrives. Each run
    reads what is new and appends the days that are final at ``complete_until``, the time up to
    which all arrivals are in the source; without it the source has ended and all days are final.
    """
    on_time = F.unix_micros("received_at") <= F.unix_micros("rated_at") + LATE_DAYS * DAY_MICROS

    def counts(events: DataFrame) -> DataFrame:
        return (events.groupBy("item_id", utc_day("rated_at").alias("day"))
                .agg(F.count(F.lit(1)).alias("n_events"), F.avg("rating").alias("avg_rating")))

    return append_final_days(valid_events(spark, source).where(on_time), table, checkpoint, utc_day("rated_at"),
                             ["item_id", "day"], counts, LATE_DAYS, complete_until)


def residuals_by_day(spark: SparkSession, source: str, user_factors: DataFrame,
                     item_factors: DataFrame, table: str, checkpoint: str, rank: int = 10,
                     complete_until: datetime | None = None) -> DataFrame:
    """Per UTC day of arrival: events, scored events and the model's mean squared error.

    Days are appended once, when they are final; see :func:`daily_movie_counts`.
    """
    u = user_factors.select("user_id", F.col("features").alias("_uf"))
    i = item_factors.select("item_id", F.col("features").alias("_if"))

    def errors(events: DataFrame) -> DataFrame:
        scored = (events.join(u, "user_id", "left").join(i, "item_id", "left")
                  .withColumn("prediction", dot("_uf", "_if", rank)))
        return scored.groupBy(utc_day("received_at").alias("day")).agg(
            F.count(F.lit(1)).alias("n_events"), F.count("prediction").alias("n_scored"),
            F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)).alias("mse"))

    return append_final_days(valid_events(spark, source), table, checkpoint, utc_day("received_at"), ["day"], errors,
                             complete_until=complete_until)


def latest_rating_state(spark: SparkSession, source: str, table_root: str, checkpoint: str,
                        available_now: bool = True) -> DataFrame:
    """Keep the current rating per (user, movie) in an upsert sink fed by the stream.

    Each micro-batch is merged with :func:`tessera.operators.upsert.merge_rating_events`,
    which recognises events it has already merged; redeliveries and replayed micro-batches
    therefore leave the table unchanged.
    """
    run(valid_events(spark, source), lambda batch: upsert.merge_rating_events(batch.sparkSession, table_root, batch),
        checkpoint, available_now)
    return upsert.read_current(spark, table_root)
