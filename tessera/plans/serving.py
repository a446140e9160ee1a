"""Keep what is served up to date: the published factor model and each user's top movies."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import als
from tessera.operators.joins import join_keyed
from tessera.operators.recommend import predict
from tessera.operators.topk import top_k_pairs
from tessera.plans.common import Tables
from tessera.plans.training import SPLIT_AT, time_split
from tessera.session import checkpoint_root, work_dir
from tessera.sources.models import load_factor_model, save_factor_model
from tessera.sources.published import current, publish, read_published
from tessera.sources.ratings import valid_events

FIRST_RUN = dt.datetime(2025, 12, 31, tzinfo=dt.timezone.utc)
TIE_DECIMALS = 9


def model_refresh_job(spark: SparkSession, tables_dir: str, model_dir: str | None = None,
                      split_at: dt.datetime = SPLIT_AT, seed: int = 42) -> DataFrame:
    """Train anew on ratings before ``split_at`` and publish whichever model predicts later ones better.

    Both models are measured on the later events that both can score. The saved model stays when
    there is nothing to train or to test on. ``model_dir`` is replaced in one step. Returns one
    row: ``n_train, n_test, saved_rmse, new_rmse, baseline_rmse, published``.
    """
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    saved = als.FactorModel(t.user_factors, t.movie_factors, als.RANK)
    train, test = time_split(valid_events(t.ratings).checkpoint(), split_at)
    test = (test.join(saved.users.select("user_id"), "user_id", "left_semi")
            .join(saved.items.select("item_id"), "item_id", "left_semi")).checkpoint()
    n_train, mean = train.agg(F.count("*"), F.avg("rating")).first()
    n_test = test.count()
    new = als.fit(train, seed=seed) if n_train else None

    def rmse(predicted: DataFrame) -> float:
        return predicted.agg(F.sqrt(F.avg(F.pow(F.col("rating") - F.col("prediction"), 2)))).first()[0]

    errors = [None] * 3
    if n_test:
        errors = [rmse(predict(test, m.users, m.items, m.rank)) for m in (saved, new)] + [rmse(test.withColumn("prediction", F.lit(mean)))]
    better = bool(n_test) and errors[1] < errors[0]
    chosen = new if better else saved
    folder = model_dir or work_dir(spark, "served_model")
    load_factor_model(spark, folder, save_factor_model(chosen.users, chosen.items, folder))
    return spark.createDataFrame([(n_train, n_test, *errors, "new" if better else "saved")],
                                 "n_train long, n_test long, saved_rmse double, new_rmse double, baseline_rmse double, published string")


def recommend_for_new_ratings(spark: SparkSession, tables_dir: str, since: dt.datetime | None = None,
                              serving_dir: str | None = None, n: int = 10) -> DataFrame:
    """New top-``n`` lists for the users with a rating received at or after ``since``.

    Their vectors are solved from all their ratings against the saved movie vectors, so users whom
    the model doesn't know get lists too. The lists replace theirs in the table published at
    ``serving_dir``; all other users' lists stay. By default ``since`` is the time up to which the
    last run had seen ratings. Returns the new lists: ``user_id, rank, item_id, score``.
    """
    t = Tables(spark, tables_dir)
    checkpoint_root(spark)
    folder = serving_dir or work_dir(spark, "served_lists")
    last = current(spark, folder)
    if since is None:
        since = dt.datetime.fromisoformat(last["info"]["seen_until"]) if last else FIRST_RUN
    events = valid_events(t.ratings)
    changed = events.where(F.col("received_at") >= F.lit(since)).select("user_id").distinct().checkpoint()
    users = als.fold_in(join_keyed(events, changed, ["user_id"], "left_semi"), t.movie_factors)
    lists = top_k_pairs(users, t.movie_factors, left_keys=["user_id"], right_keys=["item_id"], left_vec="features",
                        right_vec="features", dim=als.RANK, k=n, decimals=TIE_DECIMALS).select("user_id", "rank", "item_id", "score").checkpoint()
    served = lists
    if last:
        served = read_published(spark, folder, last)["lists"].join(changed, "user_id", "left_anti").unionByName(lists)
    seen = t.ratings.agg(F.unix_micros(F.max("received_at"))).first()[0]
    until = max(since, dt.datetime.fromtimestamp(0, dt.timezone.utc) + dt.timedelta(microseconds=seen or 0))
    publish({"lists": served}, {"lists": served.count()}, folder, {"seen_until": until.isoformat()})
    return lists
