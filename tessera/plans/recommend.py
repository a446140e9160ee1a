"""Recommendation jobs over a saved rank-10 factor model.

The model is the ``user_factors`` and ``movie_factors`` tables. Scores are dot products in
double precision; rankings order by score (rounded to 12 decimals), then movie id. Metrics
use the valid, de-duplicated rating events as the relevant items.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.operators import metrics, recommend
from tessera.operators.approx import approx_similar
from tessera.plans.common import Tables
from tessera.session import checkpoint_root
from tessera.sources.catalogue import current_titles
from tessera.sources.ratings import valid_events

K = 10
DEFAULT_ANCHOR = 1


def _events(t: Tables) -> DataFrame:
    return valid_events(t.ratings)


def _chosen_users(t: Tables, users: Iterable[int] | DataFrame | None) -> DataFrame:
    """The factor rows of the chosen users, or of every user."""
    if users is None:
        return t.user_factors
    if not isinstance(users, DataFrame):
        users = t.user_factors.sparkSession.createDataFrame([(int(u),) for u in users], "user_id long")
    return t.user_factors.join(users.select("user_id"), "user_id", "left_semi")


def _top_once(t: Tables, users: DataFrame, n: int) -> DataFrame:
    """The ``n`` best movies per user, stored, so that reports read them without scoring again."""
    checkpoint_root(users.sparkSession)
    return recommend.top_n(users, t.movie_factors, n).checkpoint()


def predict_ratings(spark: SparkSession, tables_dir: str, pairs: DataFrame | None = None) -> DataFrame:
    """Prediction for each distinct (user, movie) pair that the model covers.

    ``pairs`` holds ``user_id, item_id``; by default they are those of the valid events.
    """
    t = Tables(spark, tables_dir)
    pairs = (_events(t) if pairs is None else pairs).select("user_id", "item_id").distinct()
    return recommend.predict(pairs, t.user_factors, t.movie_factors) \
        .select("user_id", "item_id", "prediction")


def _scored_events(t: Tables) -> DataFrame:
    return recommend.predict(_events(t), t.user_factors, t.movie_factors, how="left")


def rating_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each valid event the model covers, with its prediction and residual.

    Events are scored where they meet the factors, so a pair rated k times yields k rows.
    """
    scored = _scored_events(Tables(spark, tables_dir)).filter(F.col("prediction").isNotNull())
    return scored.select("user_id", "item_id", "rated_at", "received_at", "rating", "prediction",
                         (F.col("rating") - F.col("prediction")).alias("residual"))


def rating_mse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean squared error over the valid events the model can score, with coverage counts."""
    scored = _scored_events(Tables(spark, tables_dir))
    err = F.pow(F.col("rating") - F.col("prediction"), 2)
    return scored.agg(
        F.avg(err).alias("mse"),
        F.count(F.col("prediction")).alias("n_scored"),
        F.count_if(F.col("prediction").isNull()).alias("n_unscored"),
    ).select("mse", F.sqrt("mse").alias("rmse"), "n_scored", "n_unscored")


def score_user_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of every user of the model against every movie of the model."""
    t = Tables(spark, tables_dir)
    return recommend.score_all(t.user_factors, t.movie_factors)


def recommend_top_n(spark: SparkSession, tables_dir: str, n: int = K,
                    users: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """The ``n`` highest-scoring movies for the chosen users (default: every user).

    Movies that a user has already rated are included.
    """
    t = Tables(spark, tables_dir)
    return recommend.top_n(_chosen_users(t, users), t.movie_factors, n)


def rank_all_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The complete ranking of all movies for every user, with real movie ids."""
    t = Tables(spark, tables_dir)
    return recommend.rank_all(t.user_factors, t.movie_factors)


def recommendation_hits(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Each user's top-k list with a hit flag and the running hit count."""
    t = Tables(spark, tables_dir)
    recs = _top_once(t, t.user_factors, k)
    return metrics.hits(recs, _events(t)).select("user_id", "rank", "item_id", "hit", "hits_so_far")


def average_precision_at_k(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """AP@k of every user of the model (1.0 for a user without events)."""
    t = Tables(spark, tables_dir)
    recs = _top_once(t, t.user_factors, k)
    return metrics.average_precision(recs, _events(t), t.user_factors, k, empty_value=1.0)


def map_at_k(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """MAP@k over all users of the model; users without events count as 0."""
    t = Tables(spark, tables_dir)
    recs = _top_once(t, t.user_factors, k)
    return metrics.mean_average_precision(recs, _events(t), t.user_factors, k) \
        .select("k", "map", "n_users")


def map_at_10_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAP@10 of the model's full per-user rankings of every movie against the rated movies."""
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    recs = recommend.rank_all(t.user_factors, t.movie_factors, first=K).checkpoint()
    m = metrics.mean_average_precision(recs, _events(t), t.user_factors, K)
    return m.select(F.col("map").alias("map_at_10"), "n_users", "n_users_with_events")


def user_report_job(spark: SparkSession, tables_dir: str, n: int = K,
                    users: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Titled top-n recommendations, titled top-n rated events and AP@n of the chosen users (default: all)."""
    t = Tables(spark, tables_dir)
    ev = _events(t)
    chosen = _chosen_users(t, users)
    recs = _top_once(t, chosen, n)
    users = chosen.select("user_id")
    ap = metrics.average_precision(recs, ev, users, n, empty_value=1.0) \
        .select("user_id", F.col("ap").alias("ap_at_10"))
    w = Window.partitionBy("user_id").orderBy(F.desc("rating"), F.desc("rated_at"),
                                              F.desc("received_at"), F.asc("item_id"))
    rated = (ev.join(users, "user_id", "left_semi")
             .withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
             .select("user_id", F.lit("rated").alias("kind"), "rank", "item_id",
                     F.col("rating").alias("value")))
    recommended = recs.select("user_id", F.lit("recommended").alias("kind"), "rank", "item_id",
                              F.col("score").alias("value"))
    rows = recommended.unionByName(rated).join(current_titles(t.movies), "item_id", "left")
    return rows.join(ap, "user_id").select("user_id", "kind", F.col("rank").cast("int"), "item_id",
                                           "title", "value", "ap_at_10")


def recommend_unseen_titled(spark: SparkSession, tables_dir: str, n: int = K) -> DataFrame:
    """Each user's n best movies not yet rated, with current titles."""
    t = Tables(spark, tables_dir)
    seen = _events(t).select("user_id", "item_id").distinct()
    recs = recommend.top_n_unseen(t.user_factors, t.movie_factors, seen, n)
    return recs.join(current_titles(t.movies), "item_id", "left") \
        .select("user_id", "rank", "item_id", "score", "title")


def similar_movies_job(spark: SparkSession, tables_dir: str, anchor: int = DEFAULT_ANCHOR,
                       n: int = 11) -> DataFrame:
    """The n movies most similar to one anchor (itself included), with current titles."""
    t = Tables(spark, tables_dir)
    anchors = t.movie_factors.select("item_id").filter(F.col("item_id") == anchor)
    sim = recommend.similar_items(t.movie_factors, n, include_self=True, anchors=anchors)
    return sim.join(current_titles(t.movies), "item_id", "left") \
        .select("rank", "item_id", "title", "similarity")


def similar_items_all(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """For every movie, its k most similar other movies."""
    return recommend.similar_items(Tables(spark, tables_dir).movie_factors, k, include_self=False)


def approx_similar_items(spark: SparkSession, tables_dir: str, k: int = K) -> DataFrame:
    """Approximate k most similar other movies per movie (single-precision shortlist,
    similarities reported exactly)."""
    unit = recommend.centred_vectors(Tables(spark, tables_dir).movie_factors)
    return approx_similar(unit, key="item_id", vec="unit", dim=recommend.RANK, k=k)


def approx_map_at_10(spark: SparkSession, tables_dir: str, fraction: float = 0.01,
                     seed: int = 17) -> DataFrame:
    """MAP@10 estimated on a uniform random sample of the model's users.

    Each user gets a seeded hash of its id; the sample is the users whose hash falls under
    the ``fraction`` quantile of all hashes (an approximate-percentile sketch, so no task ever
    sorts or gathers the user table). Hashes are uniform, so this is a uniform sample of
    about ``fraction * users`` users.
    """
    t = Tables(spark, tables_dir)
    hashed = t.user_factors.select("user_id", "features", F.xxhash64(F.lit(seed), "user_id").alias("_h"))
    cut = hashed.agg(F.percentile_approx("_h", fraction, 100_000).alias("_cut"))
    sampled = hashed.crossJoin(F.broadcast(cut)).filter(F.col("_h") <= F.col("_cut")).select("user_id", "features")
    recs = recommend.top_n(sampled, t.movie_factors, K)
    ev = _events(t).join(sampled.select("user_id"), "user_id", "left_semi")
    m = metrics.mean_average_precision(recs, ev, sampled.select("user_id"), K)
    return m.select(F.col("map").alias("map_at_10_estimate"), F.col("n_users").alias("n_sampled"))


# Reference SQL (DuckDB) for the jobs above, over the input tables registered as views.
# Scores are dot products of the 10 factor values in double; rankings compare scores rounded
# to 12 decimals, then movie id.

_SQL_BASE = """
ev AS (SELECT DISTINCT user_id, item_id, rating, rated_at, received_at FROM ratings
       WHERE item_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5)),
titles AS (SELECT item_id, arg_max(title, updated_at) AS title FROM movies GROUP BY item_id),
scores AS (
  SELECT u.user_id, m.item_id,
         list_sum(list_transform(range(1, 11), lambda i: CAST(u.features[i] AS DOUBLE) * CAST(m.features[i] AS DOUBLE))) AS score
  FROM user_factors u CROSS JOIN movie_factors m),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id) AS rank FROM scores),
top AS (SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked WHERE rank <= 10),
hits AS (
  SELECT t.*, EXISTS (SELECT 1 FROM ev WHERE ev.user_id = t.user_id AND ev.item_id = t.item_id) AS hit FROM top t),
run AS (
  SELECT *, CAST(sum(CAST(hit AS INTEGER)) OVER (PARTITION BY user_id ORDER BY rank) AS INTEGER) AS hits_so_far
  FROM hits),
nev AS (SELECT user_id, count(*) AS n FROM ev GROUP BY user_id),
ap AS (
  SELECT u.user_id, coalesce(n.n, 0) AS n_actual,
         coalesce((SELECT sum(hits_so_far / rank) FROM run r WHERE r.user_id = u.user_id AND r.hit), 0.0)
           / greatest(least(10, coalesce(n.n, 0)), 1) AS ap_raw
  FROM user_factors u LEFT JOIN nev n USING (user_id))
"""

_SQL_PRED = """
ev AS (SELECT DISTINCT user_id, item_id, rating, rated_at, received_at FROM ratings
       WHERE item_id IS NOT NULL AND rating IN (1, 2, 3, 4, 5)),
pred AS (
  SELECT p.user_id, p.item_id,
         list_sum(list_transform(range(1, 11), lambda i: CAST(u.features[i] AS DOUBLE) * CAST(m.features[i] AS DOUBLE))) AS prediction
  FROM (SELECT DISTINCT user_id, item_id FROM ev) p
  JOIN user_factors u USING (user_id) JOIN movie_factors m USING (item_id))
"""

PREDICT_RATINGS_SQL = "WITH" + _SQL_PRED + "SELECT * FROM pred"

RATING_RESIDUALS_SQL = "WITH" + _SQL_PRED + """
SELECT ev.user_id, ev.item_id, rated_at, received_at, rating, prediction, rating - prediction AS residual
FROM ev JOIN pred USING (user_id, item_id)
"""

RATING_MSE_SQL = "WITH" + _SQL_PRED + """
SELECT avg(power(rating - prediction, 2)) AS mse, sqrt(avg(power(rating - prediction, 2))) AS rmse,
       count(prediction) AS n_scored, count(*) FILTER (WHERE prediction IS NULL) AS n_unscored
FROM ev LEFT JOIN pred USING (user_id, item_id)
"""

SCORE_USER_ITEMS_SQL = "WITH" + _SQL_BASE + "SELECT user_id, item_id, score FROM scores"

RECOMMEND_TOP_N_SQL = "WITH" + _SQL_BASE + "SELECT * FROM top"

RANK_ALL_ITEMS_SQL = "WITH" + _SQL_BASE + """
SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, score FROM ranked
"""

RECOMMENDATION_HITS_SQL = "WITH" + _SQL_BASE + "SELECT user_id, rank, item_id, hit, hits_so_far FROM run"

AVERAGE_PRECISION_AT_K_SQL = "WITH" + _SQL_BASE + """
SELECT user_id, n_actual, CASE WHEN n_actual = 0 THEN 1.0 ELSE ap_raw END AS ap FROM ap
"""

MAP_AT_K_SQL = "WITH" + _SQL_BASE + """
SELECT CAST(10 AS INTEGER) AS k, sum(CASE WHEN n_actual = 0 THEN 0.0 ELSE ap_raw END) / count(*) AS map,
       count(*) AS n_users FROM ap
"""

MAP_AT_10_JOB_SQL = "WITH" + _SQL_BASE + """
SELECT sum(CASE WHEN n_actual = 0 THEN 0.0 ELSE ap_raw END) / count(*) AS map_at_10,
       count(*) AS n_users, count(*) FILTER (WHERE n_actual > 0) AS n_users_with_events FROM ap
"""

USER_REPORT_JOB_SQL = "WITH" + _SQL_BASE + """
, rated AS (
  SELECT user_id, CAST(rank AS INTEGER) AS rank, item_id, rating AS value FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id
              ORDER BY rating DESC, rated_at DESC, received_at DESC, item_id) AS rank
    FROM ev WHERE user_id IN (SELECT user_id FROM user_factors))
  WHERE rank <= 10),
rows AS (
  SELECT user_id, 'recommended' AS kind, rank, item_id, score AS value FROM top
  UNION ALL
  SELECT user_id, 'rated', rank, item_id, value FROM rated)
SELECT r.user_id, r.kind, r.rank, r.item_id, t.title, r.value,
       CASE WHEN a.n_actual = 0 THEN 1.0 ELSE a.ap_raw END AS ap_at_10
FROM rows r LEFT JOIN titles t USING (item_id) JOIN ap a USING (user_id)
"""

RECOMMEND_UNSEEN_TITLED_SQL = "WITH" + _SQL_BASE + """
, unseen AS (
  SELECT s.*, row_number() OVER (PARTITION BY user_id ORDER BY round(score, 12) DESC, item_id) AS r
  FROM scores s WHERE NOT EXISTS (SELECT 1 FROM ev WHERE ev.user_id = s.user_id AND ev.item_id = s.item_id))
SELECT user_id, CAST(r AS INTEGER) AS rank, item_id, score, t.title
FROM unseen LEFT JOIN titles t USING (item_id) WHERE r <= 10
"""

_SQL_SIMILAR = """
titles AS (SELECT item_id, arg_max(title, updated_at) AS title FROM movies GROUP BY item_id),
c AS (
  SELECT item_id, list_transform(features, lambda x: CAST(x AS DOUBLE) - list_avg(list_transform(features, lambda y: CAST(y AS DOUBLE)))) AS v
  FROM movie_factors),
n AS (SELECT item_id, v, sqrt(list_sum(list_transform(v, lambda x: x * x))) AS norm FROM c),
sim AS (
  SELECT a.item_id AS anchor_id, b.item_id,
         CASE WHEN a.norm > 0 AND b.norm > 0
              THEN list_sum(list_transform(range(1, 11), lambda i: a.v[i] * b.v[i])) / (a.norm * b.norm) END AS similarity
  FROM n a CROSS JOIN n b)
"""

SIMILAR_MOVIES_JOB_SQL = "WITH" + _SQL_SIMILAR + """
SELECT CAST(rank AS INTEGER) AS rank, item_id, t.title, similarity FROM (
  SELECT *, row_number() OVER (ORDER BY round(similarity, 12) DESC NULLS LAST, item_id) AS rank
  FROM sim WHERE anchor_id = 1) s
LEFT JOIN titles t USING (item_id) WHERE rank <= 11
"""

SIMILAR_ITEMS_ALL_SQL = "WITH" + _SQL_SIMILAR + """
SELECT anchor_id, CAST(rank AS INTEGER) AS rank, item_id, similarity FROM (
  SELECT *, row_number() OVER (PARTITION BY anchor_id
            ORDER BY round(similarity, 12) DESC NULLS LAST, item_id) AS rank
  FROM sim WHERE anchor_id <> item_id)
WHERE rank <= 10
"""
