"""Streaming jobs give the batch result however the input is cut into files and runs."""

import os
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tessera.plans.common import Tables
from tessera.plans.spam import _lines
from tessera.session import work_dir
from tessera.sources.ratings import EVENT_COLUMNS, is_valid
from tessera.streaming import inbox, ratings

DAY = 86_400


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return Tables(spark, os.path.join(data_root, "sf0.001"))


@pytest.fixture(scope="module")
def events(spark, tables):
    """Ratings, plus made-up rows dated 2099: an invalid one and a valid one."""
    far = datetime(2099, 1, 1, tzinfo=timezone.utc)
    odd = spark.createDataFrame([(1, None, 3.0, far, far), (1, 2, 3.0, far, far)], tables.ratings.select(*EVENT_COLUMNS).schema)
    return tables.ratings.select(*EVENT_COLUMNS).unionByName(odd)


def rows(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=str)


def daily(events):
    late = F.unix_seconds("received_at") - F.unix_seconds("rated_at")
    return (events.where(is_valid()).distinct().where(late <= 8 * DAY)
            .groupBy("item_id", F.to_date("rated_at").alias("day")).agg(F.count("*"), F.avg("rating")))


@pytest.mark.parametrize("files", [1, 4, 16])
def test_overlapping_files_lose_nothing(spark, events, files):
    base = work_dir(spark, "stream-test")
    events.repartition(files).write.parquet(f"{base}/source")
    clean = ratings.dedup_to_table(spark, f"{base}/source", f"{base}/clean", f"{base}/c1")
    assert rows(clean) == rows(events.where(is_valid()).distinct())
    assert rows(ratings.daily_movie_counts(spark, f"{base}/source", f"{base}/daily", f"{base}/c2")) == rows(daily(events))


def test_restarts_with_redeliveries(spark, tables, events):
    base = work_dir(spark, "stream-test")
    cut = datetime(*events.where("year(received_at) < 2099").select(F.expr("percentile_approx(unix_seconds(received_at), 0.5)").cast("timestamp"))
                   .first()[0].timetuple()[:3], tzinfo=timezone.utc)
    early = events.where(F.col("received_at") < F.lit(cut))

    def run(until):
        source = f"{base}/source"
        factors = tables.user_factors, tables.movie_factors
        return (ratings.dedup_to_table(spark, source, f"{base}/clean", f"{base}/c1"),
                ratings.daily_movie_counts(spark, source, f"{base}/daily", f"{base}/c2", until),
                ratings.residuals_by_day(spark, source, *factors, f"{base}/errors", f"{base}/c3", complete_until=until),
                ratings.latest_rating_state(spark, source, f"{base}/state", f"{base}/c4"))

    early.repartition(3).write.parquet(f"{base}/source")
    first = [rows(df) for df in run(cut)]
    events.repartition(3).write.mode("append").parquet(f"{base}/source")
    clean, counts, errors, state = run(None)
    valid = events.where(is_valid()).distinct()
    assert rows(clean) == rows(valid)
    assert rows(counts) == rows(daily(events)) and 0 < len(first[1]) < counts.count()
    assert set(first[1]) <= set(rows(counts)) and set(first[2]) <= set(rows(errors))
    assert rows(errors.select("day", "n_events")) == rows(valid.groupBy(F.to_date("received_at")).count())
    assert rows(state.select("user_id", "item_id", "n_events")) == rows(valid.groupBy("user_id", "item_id").count())


def test_event_for_a_final_day_is_an_error(spark, events):
    base = work_dir(spark, "stream-test")
    few = events.where(is_valid()).distinct().orderBy(*EVENT_COLUMNS).limit(20)
    few.write.parquet(f"{base}/source")
    ratings.daily_movie_counts(spark, f"{base}/source", f"{base}/daily", f"{base}/c")
    late = few.limit(1).withColumn("rated_at", F.lit(datetime(2001, 1, 1))).withColumn("received_at", F.lit(datetime(2001, 1, 2)))
    late.write.mode("append").parquet(f"{base}/source")
    with pytest.raises(Exception, match="results are final"):
        ratings.daily_movie_counts(spark, f"{base}/source", f"{base}/daily", f"{base}/c")


def test_each_message_is_labelled_once(spark, tables):
    base = work_dir(spark, "stream-test")
    messages = tables.inbox

    def run():
        return inbox.classify_arrivals(spark, f"{base}/source", _lines(tables), f"{base}/labels", f"{base}/c", f"{base}/model")

    messages.where("msg_id % 2 = 0").repartition(4).write.parquet(f"{base}/source")
    assert rows(run().select("msg_id")) == rows(messages.where("msg_id % 2 = 0").select("msg_id").distinct())
    messages.repartition(4).write.mode("append").parquet(f"{base}/source")
    assert rows(run().select("msg_id")) == rows(messages.select("msg_id").distinct())
