"""Table-maintenance jobs: upserts of current ratings and catalogue rows, and an incremental
append of clean rating events.

Each job keeps its table in the folder ``root`` with a commit log (see
:mod:`tessera.operators.upsert`) and returns the committed table. Run a job again with the same
``root`` whenever more rows have arrived: rows merged earlier change nothing, and a run that was
stopped is continued where its last commit ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import upsert
from tessera.plans.common import Tables
from tessera.session import work_dir
from tessera.sources.ratings import EVENT_COLUMNS, is_valid, valid_events

DAY_SECONDS = 86_400


def ratings_latest_upsert(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Merge all rating events into the table of each user's current rating per movie."""
    events = valid_events(Tables(spark, tables_dir).ratings)
    current = upsert.merge_rating_events(spark, root or work_dir(spark, "current_ratings"), events)
    return current.select("user_id", "item_id", "rating", "rated_at", "received_at", "n_events")


def movie_catalogue_merge(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Apply the catalogue feed as upserts by movie; the latest version of each stays."""
    movies = Tables(spark, tables_dir).movies.select("item_id", "title", "release_date", "url", "updated_at")
    current = upsert.merge_latest(spark, root or work_dir(spark, "catalogue_current"), movies, ["item_id"], ["updated_at"])
    return current.select("item_id", "title", "release_date", "url", "updated_at")


def _clean(rows: DataFrame) -> DataFrame:
    return rows.select(*EVENT_COLUMNS, "w").filter(is_valid()).distinct()


def ratings_incremental_restart(spark: SparkSession, tables_dir: str, root: str | None = None,
                                window_seconds: int = DAY_SECONDS, windows_per_commit: int = 32,
                                most_commits: int | None = None) -> DataFrame:
    """Append clean rating events by arrival window, from the last committed window on.

    ``most_commits`` bounds the work of one run; the next run goes on from there. A committed
    window is closed, the input's last one too, so give it days that have ended.
    """
    root = root or work_dir(spark, "ratings_incremental")
    ratings = Tables(spark, tables_dir).ratings
    bounds = ratings.agg(F.min(F.unix_micros("received_at")).alias("lo"),
                         F.max(F.unix_micros("received_at")).alias("hi")).first()
    if bounds["lo"] is None:
        return valid_events(ratings)
    day = window_seconds * 1_000_000
    upsert.append_windows(spark, ratings, root, "received_at", window_seconds, bounds["lo"] // day * day,
                          bounds["hi"] + 1, windows_per_commit, most_commits, prepare=_clean)
    return upsert.read_windows(spark, root).select(*EVENT_COLUMNS)


# Reference SQL (DuckDB) for the jobs above: the final tables equal one pass over the input.

RATINGS_LATEST_UPSERT_SQL = """
WITH ev AS (SELECT DISTINCT user_id, item_id, rating, rated_at, received_at FROM ratings
            WHERE item_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5))
SELECT user_id, item_id,
       arg_max(rating, (rated_at, received_at, rating)) AS rating,
       arg_max(rated_at, (rated_at, received_at, rating)) AS rated_at,
       arg_max(received_at, (rated_at, received_at, rating)) AS received_at,
       count(*) AS n_events
FROM ev GROUP BY user_id, item_id
"""

MOVIE_CATALOGUE_MERGE_SQL = """
SELECT item_id, arg_max(title, updated_at) AS title, arg_max(release_date, updated_at) AS release_date,
       arg_max(url, updated_at) AS url, max(updated_at) AS updated_at
FROM movies GROUP BY item_id
"""

RATINGS_INCREMENTAL_RESTART_SQL = """
SELECT DISTINCT user_id, item_id, rating, rated_at, received_at FROM ratings
WHERE item_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5)
"""
