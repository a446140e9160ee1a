"""Rating-event and catalogue jobs: ingest, quarantine, per-user and per-movie views.

Every job starts from the same rule: a valid event names a movie and carries a whole rating
from 1 to 5, and identical rows are one event. Per-user work is aggregated map-side before
any shuffle, so the shared account that holds a large share of all events never reaches a
single task as raw rows.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.vectors import is_well_formed
from tessera.operators.approx import approx_distinct_per_key
from tessera.operators.joins import join_keyed
from tessera.plans.common import Tables, job_output
from tessera.sources.catalogue import current_titles, current_versions
from tessera.sources.ratings import EVENT_COLUMNS, is_valid, quarantine, valid_events

RANK = 10


def _events(t: Tables) -> DataFrame:
    return valid_events(t.ratings)


def ratings_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Distinct valid rating events, written as the clean events table."""
    return job_output(spark, "ratings_clean", _events(Tables(spark, tables_dir)), out)


def ratings_quarantine(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Invalid rating rows with a reason, written to their own table."""
    return job_output(spark, "ratings_quarantine", quarantine(Tables(spark, tables_dir).ratings), out)


def user_item_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The movies each user rated, sorted, repeats kept.

    Events are first counted per (user, movie) map-side, so the list built per user has one
    entry per distinct movie, and is expanded to repeats only at the end.
    """
    ev = _events(Tables(spark, tables_dir))
    per_pair = ev.groupBy("user_id", "item_id").agg(F.count(F.lit(1)).alias("n"))
    lists = per_pair.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct("item_id", "n"))).alias("_p"))
    items = F.flatten(F.transform("_p", lambda x: F.array_repeat(x["item_id"], x["n"].cast("int"))))
    return lists.select("user_id", items.alias("items")).withColumn("n_items", F.size("items").cast("long"))


def user_history(spark: SparkSession, tables_dir: str, users: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """All valid events of the chosen users (default: every user) with each user's event count."""
    ev = _events(Tables(spark, tables_dir))
    if users is not None:
        chosen = users if isinstance(users, DataFrame) else spark.createDataFrame(
            [(int(u),) for u in users], "user_id long")
        ev = ev.join(chosen.select("user_id").distinct(), "user_id", "left_semi")
    counts = ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"))
    return join_keyed(ev, counts, ["user_id"]).select(*EVENT_COLUMNS, "n_events")


def user_top_rated(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each user's ``n`` highest-rated events (newest first among equal ratings)."""
    ev = _events(Tables(spark, tables_dir))
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.desc("rated_at"),
                                              F.desc("received_at"), F.asc("item_id"))
    return (ev.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("user_id", "rank", "item_id", "rating", "rated_at"))


def attach_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid event with the current title of its movie (null when unknown)."""
    t = Tables(spark, tables_dir)
    return join_keyed(_events(t), current_titles(t.movies), ["item_id"], "left").select(*EVENT_COLUMNS, "title")


def movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per movie: valid events, distinct raters, mean rating and current title."""
    t = Tables(spark, tables_dir)
    stats = _events(t).groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_events"), F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"))
    return stats.join(current_titles(t.movies), "item_id", "left")


def movie_catalogue_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """The current version of each movie with its number of versions, as a written table."""
    cur = current_versions(Tables(spark, tables_dir).movies).select(
        "item_id", "title", "release_date", "genres", "updated_at", "n_versions")
    return job_output(spark, "movie_catalogue", cur, out)


def cold_start_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Users and movies with valid events but no factor row, with their event counts."""
    t = Tables(spark, tables_dir)
    ev = _events(t)
    users = (ev.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_events"))
             .join(t.user_factors.select("user_id"), "user_id", "left_anti")
             .select(F.lit("user").alias("side"), F.col("user_id").alias("id"), "n_events"))
    items = (ev.groupBy("item_id").agg(F.count(F.lit(1)).alias("n_events"))
             .join(t.movie_factors.select("item_id"), "item_id", "left_anti")
             .select(F.lit("movie").alias("side"), F.col("item_id").alias("id"), "n_events"))
    return users.unionByName(items)


def factor_shapes(spark: SparkSession, tables_dir: str, rank: int = RANK) -> DataFrame:
    """Row counts, distinct ids, vector length range and malformed vectors per factor table."""
    t = Tables(spark, tables_dir)

    def shape(df: DataFrame, side: str, id_col: str) -> DataFrame:
        length = F.when(F.col("features").isNotNull(), F.size("features"))
        return df.agg(F.lit(side).alias("side"), F.count(F.lit(1)).alias("n_rows"),
                      F.count_distinct(id_col).alias("n_ids"),
                      F.min(length).cast("int").alias("min_len"),
                      F.max(length).cast("int").alias("max_len"),
                      F.count_if(~is_well_formed("features", rank)).alias("n_bad"))
    return (shape(t.user_factors, "user", "user_id")
            .unionByName(shape(t.movie_factors, "movie", "item_id")))


def factor_lookup(spark: SparkSession, tables_dir: str, side: str = "user",
                  ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Factor vectors of the requested ids (default: every id of the model)."""
    t = Tables(spark, tables_dir)
    if side == "user":
        factors, id_col = t.user_factors, "user_id"
    elif side == "movie":
        factors, id_col = t.movie_factors, "item_id"
    else:
        raise ValueError("side must be 'user' or 'movie'")
    factors = factors.select(F.col(id_col).alias("id"), "features")
    if ids is None:
        return factors.select(F.lit(side).alias("side"), "id", "features")
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).alias("id"))
    else:
        wanted = spark.createDataFrame([(int(i),) for i in ids], "id long")
    found = factors.join(wanted.filter(F.col("id").isNotNull()), "id", "left_semi")
    return found.select(F.lit(side).alias("side"), "id", "features")


def approx_distinct_raters(spark: SparkSession, tables_dir: str, sketch_bits: int = 14) -> DataFrame:
    """Per movie: exact distinct valid events and an estimate of its distinct raters."""
    t = Tables(spark, tables_dir)
    valid = t.ratings.select(*EVENT_COLUMNS).filter(is_valid())
    n_events = valid.distinct().groupBy("item_id").agg(F.count(F.lit(1)).alias("n_events"))
    est = approx_distinct_per_key(valid, "item_id", "user_id", sketch_bits)
    return n_events.join(est, "item_id").select("item_id", "n_events",
                                                F.col("approx_distinct").alias("approx_users"))


# Reference SQL (DuckDB) for the jobs above, over the input tables registered as views.

_SQL_EVENTS = """
ev AS (SELECT DISTINCT user_id, item_id, rating, rated_at, received_at FROM ratings
       WHERE item_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5)),
titles AS (SELECT item_id, arg_max(title, updated_at) AS title FROM movies GROUP BY item_id)
"""

RATINGS_INGEST_SQL = "WITH" + _SQL_EVENTS + "SELECT * FROM ev"

RATINGS_QUARANTINE_SQL = """
SELECT user_id, item_id, rating, rated_at, received_at,
       CASE WHEN item_id IS NULL THEN 'missing_item'
            WHEN rating IS NULL THEN 'missing_rating'
            ELSE 'rating_out_of_range' END AS reason
FROM ratings WHERE item_id IS NULL OR rating IS NULL OR rating NOT IN (1, 2, 3, 4, 5)
"""

USER_ITEM_LISTS_SQL = "WITH" + _SQL_EVENTS + """
SELECT user_id, list_sort(list(item_id)) AS items, count(*) AS n_items FROM ev GROUP BY user_id
"""

USER_HISTORY_SQL = "WITH" + _SQL_EVENTS + """
SELECT *, count(*) OVER (PARTITION BY user_id) AS n_events FROM ev
"""

USER_TOP_RATED_SQL = "WITH" + _SQL_EVENTS + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, rating, rated_at FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id
            ORDER BY rating DESC, rated_at DESC, received_at DESC, item_id) AS rank FROM ev)
WHERE rank <= 10
"""

ATTACH_TITLES_SQL = "WITH" + _SQL_EVENTS + """
SELECT ev.*, titles.title FROM ev LEFT JOIN titles USING (item_id)
"""

MOVIE_RATING_STATS_SQL = "WITH" + _SQL_EVENTS + """
SELECT item_id, count(*) AS n_events, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating,
       any_value(titles.title) AS title
FROM ev LEFT JOIN titles USING (item_id) GROUP BY item_id
"""

MOVIE_CATALOGUE_INGEST_SQL = """
SELECT item_id, arg_max(title, updated_at) AS title, arg_max(release_date, updated_at) AS release_date,
       arg_max(genres, updated_at) AS genres, max(updated_at) AS updated_at, count(*) AS n_versions
FROM movies GROUP BY item_id
"""

COLD_START_REPORT_SQL = "WITH" + _SQL_EVENTS + """
SELECT 'user' AS side, user_id AS id, count(*) AS n_events FROM ev
WHERE user_id NOT IN (SELECT user_id FROM user_factors) GROUP BY user_id
UNION ALL
SELECT 'movie', item_id, count(*) FROM ev
WHERE item_id NOT IN (SELECT item_id FROM movie_factors) GROUP BY item_id
"""

FACTOR_SHAPES_SQL = """
SELECT 'user' AS side, count(*) AS n_rows, count(DISTINCT user_id) AS n_ids,
       CAST(min(len(features)) AS INTEGER) AS min_len, CAST(max(len(features)) AS INTEGER) AS max_len,
       count(*) FILTER (WHERE features IS NULL OR len(features) <> 10
                        OR len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0) AS n_bad
FROM user_factors
UNION ALL
SELECT 'movie', count(*), count(DISTINCT item_id), min(len(features)), max(len(features)),
       count(*) FILTER (WHERE features IS NULL OR len(features) <> 10
                        OR len(list_filter(features, lambda x: x IS NULL OR isnan(x) OR isinf(x))) > 0)
FROM movie_factors
"""

FACTOR_LOOKUP_SQL = """
SELECT 'user' AS side, user_id AS id, features FROM user_factors
"""
