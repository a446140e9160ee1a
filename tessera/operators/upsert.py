"""Idempotent upserts and restartable incremental appends on plain Parquet folders.

Without a transactional table format, a table folder is made safe to update with a commit
log: every change writes a new data version (``<root>/data/v=<n>``) and then a commit record
(``<root>/_commits/v=<n>``). Readers use only the newest committed version, so a job that
dies half-way leaves nothing visible and the retry simply rewrites that version. Commit
records are written through Spark's output committer, so they appear whole or not at all.

Merges are designed to be order-independent and replay-safe:

* :func:`merge_latest` (catalogue): keep, per key, the row with the latest timestamp.
* :func:`merge_rating_events` (current ratings): remember every distinct event, append only
  events not seen before, and fold the new ones into the per-pair state.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.ratings import EVENT_COLUMNS


# ----------------------------------------------------------------------------- commit log

def committed(spark: SparkSession, root: str) -> DataFrame | None:
    """The commit records of the table at ``root`` (``v`` plus JSON ``info``), or None."""
    try:
        return spark.read.schema("info string, v long").json(f"{root.rstrip('/')}/_commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def last_version(spark: SparkSession, root: str) -> int | None:
    log = committed(spark, root)
    if log is None:
        return None
    row = log.agg(F.max("v").alias("v")).first()
    return None if row is None else row["v"]


def commit(spark: SparkSession, root: str, version: int, info: dict) -> None:
    spark.createDataFrame([(json.dumps(info, sort_keys=True),)], "info string").coalesce(1) \
        .write.mode("overwrite").json(f"{root.rstrip('/')}/_commits/v={version}")


def read_version(spark: SparkSession, root: str, name: str, version: int) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}/v={version}")


def write_version(df: DataFrame, root: str, name: str, version: int) -> None:
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/{name}/v={version}")


# ----------------------------------------------------------------------- latest-version merge

def latest_per_key(rows: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` tuple (a partial aggregate)."""
    key = list(key)
    cols = [c for c in rows.columns if c not in key]
    best = rows.groupBy(*key).agg(F.max_by(F.struct(*cols), F.struct(*order)).alias("_r"))
    return best.select(*key, *[F.col(f"_r.{c}").alias(c) for c in cols])


def merge_latest(spark: SparkSession, root: str, batch: DataFrame, key: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into the table at ``root``: per key the greatest ``order`` wins.

    Older versions never overwrite newer ones, any batch order gives the same table, and
    replaying a batch changes nothing. Returns the new committed table.
    """
    version = last_version(spark, root)
    incoming = latest_per_key(batch, key, order)
    if version is None:
        merged, new_version = incoming, 0
    else:
        current = read_version(spark, root, "data", version)
        merged = latest_per_key(current.unionByName(incoming), key, order)
        new_version = version + 1
    write_version(merged, root, "data", new_version)
    commit(spark, root, new_version, {"op": "merge_latest"})
    return read_version(spark, root, "data", new_version)


def read_current(spark: SparkSession, root: str, name: str = "data") -> DataFrame:
    version = last_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no committed version at {root}")
    return read_version(spark, root, name, version)


# ------------------------------------------------------------------------ current ratings

RATING_ORDER = ("rated_at", "received_at", "rating")
PAIR = ("user_id", "item_id")


def _pair_state(events: DataFrame) -> DataFrame:
    """Per (user, movie): the latest event's rating and times, and the number of events."""
    agg = events.groupBy(*PAIR).agg(
        F.max_by(F.struct("rating", "rated_at", "received_at"), F.struct(*RATING_ORDER)).alias("_r"),
        F.count(F.lit(1)).alias("n_events"))
    return agg.select(*PAIR, "_r.rating", "_r.rated_at", "_r.received_at", "n_events")


def merge_rating_events(spark: SparkSession, root: str, batch: DataFrame) -> DataFrame:
    """Merge a batch of distinct valid rating events into the current-ratings table at ``root``.

    Events already merged (in this or any earlier batch) are recognised by an anti-join with
    the stored events of the batch's pairs, so replays and redeliveries never count twice.
    The new events are folded into the per-pair state by a full outer join on the pair.
    """
    version = last_version(spark, root)
    new_version = 0 if version is None else version + 1
    # Stage the batch once: every later step reads the same rows, even if the batch's own
    # plan would not reproduce them (a sample, a non-deterministic split, a live source).
    write_version(batch.select(*EVENT_COLUMNS).distinct(), root, "staging", new_version)
    batch = read_version(spark, root, "staging", new_version)
    if version is None:
        new_events, state = batch, None
    else:
        stored = spark.read.parquet(f"{root.rstrip('/')}/events").filter(F.col("v") <= version).drop("v")
        seen = stored.join(batch.select(*PAIR).distinct(), list(PAIR), "left_semi")
        new_events = batch.join(seen, list(EVENT_COLUMNS), "left_anti")
        state = read_version(spark, root, "data", version)
    write_version(new_events, root, "events", new_version)
    delta = _pair_state(read_version(spark, root, "events", new_version))
    if state is None:
        merged = delta
    else:
        a, b = state.alias("a"), delta.alias("b")
        take_b = F.col("a.rated_at").isNull() | (
            F.struct("b.rated_at", "b.received_at", "b.rating") > F.struct("a.rated_at", "a.received_at", "a.rating"))
        pick = lambda c: F.when(take_b, F.col(f"b.{c}")).otherwise(F.col(f"a.{c}")).alias(c)
        merged = a.join(b, list(PAIR), "full_outer").select(
            *PAIR, pick("rating"), pick("rated_at"), pick("received_at"),
            (F.coalesce("a.n_events", F.lit(0)) + F.coalesce("b.n_events", F.lit(0))).alias("n_events"))
    write_version(merged, root, "data", new_version)
    commit(spark, root, new_version, {"op": "merge_rating_events"})
    return read_version(spark, root, "data", new_version)


# ------------------------------------------------------------------- windowed incremental

def append_windows(spark: SparkSession, source: DataFrame, root: str, time_col: str,
                   window_seconds: int, start_micros: int, end_micros: int,
                   windows_per_commit: int = 32, max_commits: int | None = None,
                   prepare=None) -> int:
    """Append consecutive ``[start, start + window)`` slices of ``source`` to the table at ``root``.

    Slices are written in groups of ``windows_per_commit`` by one Spark job each, into
    ``<root>/data/w=<slice start>`` with dynamic partition overwrite, and the group is then
    committed. A restart resumes after the last committed slice; a group that was being
    written when the job stopped is rewritten in place, so no event is ever stored twice.
    ``prepare`` turns the rows of a group into the rows to store (validation, de-duplication;
    it must keep the ``w`` column). ``max_commits`` bounds the groups of one run. Returns the
    number of groups committed by this call.
    """
    step = window_seconds * 1_000_000
    last = last_version(spark, root)
    first = start_micros if last is None else last + step
    done = 0
    t = F.unix_micros(time_col)
    g_start = first
    while g_start < end_micros and (max_commits is None or done < max_commits):
        g_end = min(g_start + windows_per_commit * step, start_micros + -(-(end_micros - start_micros) // step) * step)
        # Timestamp literals, unlike a computed number, reach the Parquet scan as a filter.
        first_time, end_time = (F.timestamp_micros(F.lit(x)) for x in (g_start, g_end))
        rows = source.filter((F.col(time_col) >= first_time) & (F.col(time_col) < end_time)) \
            .withColumn("w", (F.lit(g_start) + F.floor((t - F.lit(g_start)) / step) * step).cast("long"))
        if prepare is not None:
            rows = prepare(rows)
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("w").parquet(f"{root.rstrip('/')}/data"))
        last_window = g_end - step
        commit(spark, root, last_window, {"op": "append_windows", "first_window": g_start,
                                          "last_window": last_window, "window_seconds": window_seconds})
        done += 1
        g_start = g_end
    return done


def read_windows(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All committed slices of the table at ``root`` (uncommitted slices are ignored)."""
    last = last_version(spark, root)
    if last is None:
        return spark.createDataFrame([], schema)
    return spark.read.parquet(f"{root.rstrip('/')}/data").filter(F.col("w") <= last).drop("w")
