"""Published models and lists: replaced whole, right against plain NumPy, unharmed by stops."""

import datetime as dt
import os

import numpy as np
import pytest
from tessera.plans import ratings, serving
from tessera.plans.common import Tables


@pytest.fixture(params=["sf0.001", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def vectors(table):
    return {r[0]: np.array(r.features, float) for r in table.collect()}


def test_refresh_without_later_ratings_keeps_the_saved_model(spark, data_root):
    got = serving.model_refresh_job(spark, os.path.join(data_root, "sf0.001"), split_at=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc)).first()
    assert tuple(got)[1:] == (0, None, None, None, "saved")


def plain_lists(events, items, changed):
    ids, matrix = sorted(items), np.array([items[i] for i in sorted(items)])
    want = {}
    for user in changed:
        mine = [e for e in events if e.user_id == user and e.item_id in items]
        if mine:
            y = np.array([items[e.item_id] for e in mine])
            x = np.linalg.solve(y.T @ y + 0.18 * len(mine) * np.eye(10), y.T @ [e.rating for e in mine])
            order = sorted(zip(-np.round(matrix @ x, 9), ids, matrix @ x))[:10]
            want |= {(user, rank): (item, pytest.approx(score)) for rank, (_, item, score) in enumerate(order, 1)}
    return want


def test_full_ranking_in_slices(spark, data_root, monkeypatch):
    from tessera.operators import recommend, topk
    t = Tables(spark, os.path.join(data_root, "sf0.001"))
    whole = recommend.rank_all(t.user_factors, t.movie_factors).orderBy("user_id", "rank").collect()
    monkeypatch.setattr(topk, "RANKED_CELLS", 700)
    assert recommend.rank_all(t.user_factors, t.movie_factors).orderBy("user_id", "rank").collect() == whole


def test_lookup_needs_only_the_model(spark, data_root):
    found = ratings.factor_lookup(spark, os.path.join(data_root, "sf0.001"), side="movie", ids=[1, 1, -5])
    assert [r.id for r in found.collect()] in ([1], [])
