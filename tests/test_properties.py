"""Brute-force comparisons, laws and failure/restart behaviour."""

import math
import os
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import topk, tree, upsert
from tessera.operators.topk import top_k_pairs
from tessera.plans import ratings, recommend
from tessera.plans import tree as tree_jobs
from tessera.sources.ratings import valid_events
from tests.oracle import data_dir


def _scratch():
    return tempfile.mkdtemp(prefix="tessera-test-")


# ------------------------------------------------------------------------------ top-k

def _brute_top_k(left, right, k, metric, decimals, exclude):
    out = {}
    for lk, lv in left:
        scored = []
        for rk, rv in right:
            if exclude and lk == rk:
                continue
            if lv is None or rv is None:
                key = math.inf
            elif metric == "dot":
                key = -round(sum(a * b for a, b in zip(lv, rv)), decimals) + 0.0
            else:
                key = round(sum((a - b) ** 2 for a, b in zip(lv, rv)), decimals) + 0.0
            scored.append((key, rk))
        scored.sort()
        out[lk] = [rk for _, rk in scored[:k]]
    return out


@pytest.mark.parametrize("metric", ["dot", "sqdist"])
def test_top_k_pairs_matches_brute_force_across_blocks(spark, metric):
    rnd = random.Random(7)
    def vec():
        return [float(rnd.choice([0, 1, 2])) for _ in range(3)]
    left = [(i, vec()) for i in range(40)] + [(40, None)]
    right = [(i, vec()) for i in range(60)] + [(60, None)]
    ldf = spark.createDataFrame(left, "lid long, v array<double>")
    rdf = spark.createDataFrame(right, "rid long, v array<double>")
    for exclude in (False, True):
        got = top_k_pairs(ldf, rdf, left_keys=["lid"], right_keys=["rid"], left_vec="v", right_vec="v", dim=3,
                          metric=metric, k=5, decimals=9, block_rows=16,
                          exclude=("lid", "rid") if exclude else None).collect()
        ranked = {}
        for r in sorted(got, key=lambda r: (r.lid, r["rank"])):
            ranked.setdefault(r.lid, []).append(r.rid)
        assert ranked == _brute_top_k(left, right, 5, metric, 9, exclude)


def test_top_k_pairs_per_row_k_and_full_ranking(spark):
    left = spark.createDataFrame([(1, [1.0, 0.0], 2), (2, [0.0, 1.0], 0), (3, [1.0, 1.0], 5)], "lid long, v array<double>, k int")
    right = spark.createDataFrame([(i, [float(i % 3), float(i % 2)]) for i in range(9)], "rid long, v array<double>")
    got = top_k_pairs(left, right, left_keys=["lid"], right_keys=["rid"], left_vec="v", right_vec="v", dim=2,
                      k_col="k", block_rows=4).groupBy("lid").count().collect()
    assert {r.lid: r["count"] for r in got} == {1: 2, 3: 5}
    full = top_k_pairs(left, right, left_keys=["lid"], right_keys=["rid"], left_vec="v", right_vec="v", dim=2,
                       k=None, block_rows=4)
    assert full.count() == 27
    # Ranked where they are scored: no window, so no shuffle of all pairs.
    assert "Window" not in full._jdf.queryExecution().toString()
    expected = [rid for _, rid in sorted((-float(i % 3) - i % 2, i) for i in range(9))]
    assert [r.rid for r in full.where("lid = 3").orderBy("rank").collect()] == expected
    top = top_k_pairs(left, right, left_keys=["lid"], right_keys=["rid"], left_vec="v", right_vec="v", dim=2,
                      k=None, block_rows=4, first=2)
    assert [r.rid for r in top.where("lid = 3").orderBy("rank").collect()] == expected[:2] and top.count() == 6


def test_top_k_pairs_excludes_by_whole_text_keys(spark):
    rows = spark.createDataFrame([(f"a\0{i}", [float(i)]) for i in range(4)], "id string, v array<double>")
    got = top_k_pairs(rows.withColumnRenamed("id", "other"), rows, left_keys=["other"], right_keys=["id"], left_vec="v",
                      right_vec="v", dim=1, metric="sqdist", k=1, exclude=("other", "id")).collect()
    assert {r.other[2:]: r.id[2:] for r in got} == {"0": "1", "1": "0", "2": "1", "3": "2"}


@pytest.mark.parametrize("metric,equal_lengths", [("dot", False), ("dot", True), ("sqdist", False)])
def test_large_tables_meet_by_cells(spark, metric, equal_lengths):
    rnd = np.random.default_rng(11)
    right = rnd.normal(size=(700, 3)).round(1)
    right[100:400] = right[100]  # far more copies of one vector than fit a block
    left = rnd.normal(size=(150, 3)).round(1)
    left[:50] = right[100]
    if equal_lengths:
        left, right = (m / np.maximum(np.linalg.norm(m, axis=1, keepdims=True), 0.1) for m in (left, right))
    left, right = ([(i, None if i % 97 == 5 else v.tolist()) for i, v in enumerate(m)] for m in (left, right))
    got = top_k_pairs(spark.createDataFrame(left, "lid long, v array<double>"), spark.createDataFrame(right, "rid long, v array<double>"),
                      left_keys=["lid"], right_keys=["rid"], left_vec="v", right_vec="v", dim=3, metric=metric, k=4,
                      decimals=9, block_rows=64, broadcast_bytes=0, exclude=("lid", "rid"))
    assert "Cartesian" not in got._jdf.queryExecution().toString()
    ranked = {}
    for r in sorted(got.collect(), key=lambda r: (r.lid, r["rank"])):
        ranked.setdefault(r.lid, []).append(r.rid)
    assert ranked == _brute_top_k(left, right, 4, metric, 9, True)


@pytest.mark.parametrize("block_rows", [None, 32])
def test_items_already_seen_are_passed_over(spark, block_rows):
    rnd = np.random.default_rng(12)
    users, items = rnd.normal(size=(30, 4)), rnd.normal(size=(200, 4))
    scores = users @ items.T
    best = np.argsort(-scores, axis=1)
    # The first user has seen all but three items, the second none, the others their best ones.
    seen = {u: set(best[u][: 197 if u == 0 else 0 if u == 1 else 5 * u].tolist()) for u in range(30)}
    left = spark.createDataFrame([(u, users[u].tolist(), sorted(seen[u]) if u != 1 else None) for u in range(30)], "u long, v array<double>, seen array<long>")
    right = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(items)], "i long, v array<double>")
    got = top_k_pairs(left, right, left_keys=["u"], right_keys=["i"], left_vec="v", right_vec="v", dim=4, k=6,
                      exclude=("seen", "i"), block_rows=block_rows).collect()
    found = {u: [r.i for r in sorted(got, key=lambda r: r["rank"]) if r.u == u] for u in range(30)}
    assert found == {u: [i for i in best[u].tolist() if i not in seen[u]][:6] for u in range(30)}


@pytest.mark.parametrize("metric", ["dot", "sqdist"])
def test_search_leaves_out_far_boxes_only(metric):
    rnd = np.random.default_rng(3)
    left, right = rnd.normal(size=(200, 3)), rnd.normal(size=(5000, 3))
    right[7] = np.nan
    keys = -(left @ right.T) if metric == "dot" else ((left[:, None] - right[None]) ** 2).sum(axis=2)
    keys = np.where(np.isnan(keys), np.inf, np.round(keys, 9))
    groups = list(topk._within_reach(left, right, np.full(200, 5), lambda rows, columns: keys[np.ix_(rows, columns)], metric, 9, False))
    assert sorted(np.concatenate([rows for rows, _ in groups])) == list(range(200))
    for rows, columns in groups:
        assert np.isin(np.argsort(keys[rows], axis=1, kind="stable")[:, :5], columns).all()
    assert sum(len(rows) * len(columns) for rows, columns in groups) < keys.size / 3


# ------------------------------------------------------------------------------ ID3

def _entropy(labels):
    n = len(labels)
    return -sum((labels.count(c) / n) * math.log2(labels.count(c) / n) for c in set(labels)) + 0.0


def _brute_id3(rows, features, path=()):
    labels = [r[-1] for r in rows]
    counts = {c: labels.count(c) for c in set(labels)}
    pred = min(counts, key=lambda c: (-counts[c], c))
    used = {f for f, _ in path}
    remaining = [(i, f) for i, f in enumerate(features) if f not in used]
    h = _entropy(labels)
    best = None
    if h > 0:
        for i, f in remaining:
            groups = {}
            for r in rows:
                groups.setdefault(r[i], []).append(r[-1])
            gain = h - sum(len(g) / len(rows) * _entropy(g) for g in groups.values())
            if round(gain, 12) > 0 and (best is None or round(gain, 12) > round(best[2], 12)):
                best = (i, f, gain)
    nodes = {path: (len(path), best[1] if best else None, pred, len(rows), best[2] if best else None)}
    if best:
        i, f, _ = best
        for v in {r[i] for r in rows}:
            nodes.update(_brute_id3([r for r in rows if r[i] == v], features, path + ((f, v),)))
    return nodes


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_id3_matches_a_plain_recursive_learner(spark, scale):
    rows_df = tree_jobs._rows(tree_jobs.Tables(spark, data_dir(scale)))
    if scale == "odd":
        rows_df = rows_df.filter(F.col("app_id") % 4 == 0)  # keep the recursive learner quick
    feats = list(tree_jobs.FEATURES)
    rows = [tuple(None if r[f] is None else str(r[f]) for f in feats) + (r.label,) for r in rows_df.collect()]
    expected = _brute_id3(rows, feats)
    got = {tuple((p.feature, p.value) for p in n.path): (n.depth, n.split_feature, n.prediction, n.n_rows, n.gain)
           for n in tree.grow(rows_df, feats).collect()}
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        g = got[k]
        assert g[:4] == v[:4], k
        assert (g[4] is None and v[4] is None) or g[4] == pytest.approx(v[4], abs=1e-9)


def test_tree_laws(spark):
    tables = data_dir("sf0.001")
    nodes = tree_jobs.id3_tree_job(spark, tables)
    n_rows = tree_jobs._rows(tree_jobs.Tables(spark, tables)).count()
    assert nodes.filter(F.col("split_feature").isNull()).agg(F.sum("n_rows")).first()[0] == n_rows
    for g in tree_jobs.information_gain(spark, tables).collect():
        assert -1e-12 <= g.gain <= g.base_entropy + 1e-12
    acc = tree_jobs.id3_holdout_accuracy(spark, tables).first()
    assert acc.n == tree_jobs._rows(tree_jobs.Tables(spark, tables)).filter("app_id % 5 = 0").count()


def _walk(nodes, row, features):
    """Prediction and early stop of one row, following the node table by hand."""
    by_path = {tuple((p.feature, p.value) for p in n.path): n for n in nodes}
    path = ()
    while True:
        node = by_path[path]
        if node.split_feature is None:
            return node.prediction, False
        child = path + ((node.split_feature, row[features.index(node.split_feature)]),)
        if child not in by_path:
            return node.prediction, True
        path = child


@pytest.mark.parametrize("broadcast_rows", [2_000_000, 0])
def test_predicted_rows_follow_the_tree_by_hand(spark, broadcast_rows):
    feats = ["a", "b", "c"]
    # Made-up rows: repeated rows, nulls as a branch of their own, and test values never seen in training.
    train = [("x", "p", None, "yes"), ("x", "q", "m", "no"), ("y", "p", "m", "no"), ("y", None, "n", "yes"),
             ("x", "p", None, "yes"), (None, "q", "n", "yes"), ("y", "p", "n", "no"), ("x", "q", "n", "no")]
    test = [("x", "p", None), ("z", "p", "m"), (None, "q", "n"), ("y", None, "m"), ("y", "r", "n"),
            ("x", "q", "m"), ("x", "q", "m"), (None, None, None)]
    schema = "a string, b string, c string, label string"
    nodes = tree.grow(spark.createDataFrame(train, schema), feats)
    test_df = spark.createDataFrame([(i,) + r for i, r in enumerate(test)], "id int, a string, b string, c string")
    node_rows = nodes.collect()
    got = {r.id: (r.prediction, r.stopped_early)
           for r in tree.predict_rows(nodes, test_df, feats, broadcast_rows).collect()}
    assert got == {i: _walk(node_rows, r, feats) for i, r in enumerate(test)}
    assert any(stopped for _, stopped in got.values())


def test_id3_predict_labels_every_application_once(spark):
    tables = data_dir("odd")
    got = tree_jobs.id3_predict(spark, tables)
    rows = tree_jobs._rows(tree_jobs.Tables(spark, tables))
    assert got.count() == rows.count() == got.select("app_id").distinct().count()
    feats = list(tree_jobs.FEATURES)
    nodes = tree.grow(rows, feats).collect()
    expected = {r.app_id: _walk(nodes, [None if r[f] is None else str(r[f]) for f in feats], feats)
                for r in rows.collect()}
    assert {r.app_id: (r.prediction, r.stopped_early) for r in got.collect()} == expected


def test_id3_predict_from_a_saved_tree_equals_growing_it(spark):
    tables = data_dir("odd")
    path = os.path.join(_scratch(), "tree")
    tree_jobs.id3_tree_job(spark, tables, out=path)
    saved = set(tree_jobs.id3_predict(spark, tables, tree_path=path).collect())
    assert saved == set(tree_jobs.id3_predict(spark, tables).collect())

# ------------------------------------------------------------------------------ ALS


# ------------------------------------------------------------------------------ approximations

def test_approx_distinct_raters_error_bounds(spark):
    tables = data_dir("sf0.01")
    approx = {r.item_id: r.approx_users for r in ratings.approx_distinct_raters(spark, tables).collect()}
    exact = {r.item_id: r.n for r in valid_events(ratings.Tables(spark, tables).ratings)
             .groupBy("item_id").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    within5 = sum(abs(approx[i] - n) <= 0.05 * n for i, n in exact.items())
    assert within5 >= 0.99 * len(exact)
    assert all(abs(approx[i] - n) <= 0.15 * n for i, n in exact.items())
    assert all(approx[i] == n for i, n in exact.items() if n < 100)


def test_chosen_users_and_pairs(spark):
    tables = data_dir("sf0.001")
    everyone = [tuple(r) for r in recommend.recommend_top_n(spark, tables).collect()]
    chosen = sorted({row[0] for row in everyone})[:2]
    some = recommend.recommend_top_n(spark, tables, users=[*chosen, chosen[0], -5]).collect()
    assert sorted(map(tuple, some)) == sorted(row for row in everyone if row[0] in chosen)
    report = recommend.user_report_job(spark, tables, users=chosen).collect()
    whole = recommend.user_report_job(spark, tables).where(F.col("user_id").isin(chosen)).collect()
    assert report and sorted(map(str, report)) == sorted(map(str, whole))
    wanted = [(row[0], row[2]) for row in everyone[:3]]
    pairs = spark.createDataFrame([*wanted, wanted[0], (-5, wanted[0][1])], "user_id long, item_id long")
    got = {(r.user_id, r.item_id): r.prediction for r in recommend.predict_ratings(spark, tables, pairs).collect()}
    assert got == pytest.approx({(row[0], row[2]): row[3] for row in everyone[:3]})


def test_approx_similar_items_recall(spark):
    tables = data_dir("sf0.01")
    exact = recommend.similar_items_all(spark, tables).collect()
    approx = recommend.approx_similar_items(spark, tables).collect()
    ex, ap = {}, {}
    for r in exact:
        ex.setdefault(r.anchor_id, set()).add(r.item_id)
    for r in approx:
        ap.setdefault(r.anchor_id, set()).add(r.item_id)
    recall = np.mean([len(ex[a] & ap.get(a, set())) / len(ex[a]) for a in ex if ex[a]])
    assert recall >= 0.9
    sims = {(r.anchor_id, r.item_id): r.similarity for r in exact}
    for r in approx:
        if (r.anchor_id, r.item_id) in sims:
            assert r.similarity == pytest.approx(sims[(r.anchor_id, r.item_id)], abs=1e-6)


def test_approx_map_sample_size(spark):
    tables = data_dir("sf0.01")
    n_users = ratings.Tables(spark, tables).user_factors.count()
    r = recommend.approx_map_at_10(spark, tables, fraction=0.1).first()
    assert abs(r.n_sampled - 0.1 * n_users) <= 0.2 * 0.1 * n_users
    assert 0.0 <= r.map_at_10_estimate <= 1.0


# ------------------------------------------------------------------------------ upserts and restarts

def test_rating_merge_is_order_independent_and_replay_safe(spark):
    ev = valid_events(ratings.Tables(spark, data_dir("sf0.001")).ratings)
    one_pass = {tuple(r) for r in upsert._pair_state(ev).collect()}
    parts = ev.randomSplit([1.0, 1.0, 1.0], seed=3)
    root = os.path.join(_scratch(), "current")
    for b in [parts[2], parts[0], parts[2], parts[1], parts[0].union(parts[1])]:
        out = upsert.merge_rating_events(spark, root, b)
    assert {tuple(r) for r in out.select("user_id", "item_id", "rating", "rated_at", "received_at", "n_events").collect()} == one_pass


def test_catalogue_merge_keeps_the_newest_version(spark):
    movies = ratings.Tables(spark, data_dir("odd")).movies.select("item_id", "title", "updated_at")
    expected = {tuple(r) for r in upsert.latest_per_key(movies, ["item_id"], ["updated_at"]).collect()}
    new, old = movies.orderBy("updated_at").randomSplit([1.0, 1.0], seed=5)
    root = os.path.join(_scratch(), "catalogue")
    for b in [new, old, new, movies]:
        out = upsert.merge_latest(spark, root, b, ["item_id"], ["updated_at"])
    assert {tuple(r) for r in out.collect()} == expected


def test_incremental_append_survives_a_stop_and_a_half_written_group(spark):
    from tessera.plans import maintenance
    tables = data_dir("sf0.001")
    expected = {tuple(r) for r in valid_events(ratings.Tables(spark, tables).ratings).collect()}
    root = os.path.join(_scratch(), "incremental")
    src = ratings.Tables(spark, tables).ratings
    bounds = src.agg(F.min(F.unix_micros("received_at")), F.max(F.unix_micros("received_at"))).first()
    day = 86_400 * 1_000_000
    start, end = bounds[0] // day * day, bounds[1] + 1
    upsert.append_windows(spark, src, root, "received_at", 86_400, start, end, 16, max_commits=2,
                          prepare=maintenance._clean)
    # A group that was being written when the job stopped: data on disk, no commit record.
    last = upsert.last_version(spark, root)
    src.limit(5).withColumn("w", F.lit(last + day)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("w").parquet(f"{root}/data")
    upsert.append_windows(spark, src, root, "received_at", 86_400, start, end, 16, prepare=maintenance._clean)
    got = [tuple(r) for r in upsert.read_windows(spark, root).select(*maintenance.EVENT_COLUMNS).collect()]
    assert len(got) == len(set(got)) and set(got) == expected


def test_stream_restart_neither_loses_nor_repeats(spark):
    from tessera.streaming import ratings as stream
    tables = data_dir("sf0.001")
    src_df = ratings.Tables(spark, tables).ratings
    base = _scratch()
    months = sorted(r[0] for r in src_df.select(F.month("received_at")).distinct().collect())
    half = months[: len(months) // 2]
    for i, m in enumerate(months):
        src_df.filter(F.month("received_at") == m).coalesce(1).write.parquet(f"{base}/staged/m{i:02d}")
    first = ",".join(f"{base}/staged/m{i:02d}" for i in range(len(half)))
    # First run sees only the first half of the arrivals, then the query stops.
    os.makedirs(f"{base}/src")
    for i in range(len(half)):
        os.symlink(f"{base}/staged/m{i:02d}", f"{base}/src/m{i:02d}")
    stream.dedup_to_table(spark, f"{base}/src/m*", f"{base}/clean", f"{base}/ckpt")
    for i in range(len(half), len(months)):
        os.symlink(f"{base}/staged/m{i:02d}", f"{base}/src/m{i:02d}")
    out = stream.dedup_to_table(spark, f"{base}/src/m*", f"{base}/clean", f"{base}/ckpt")
    got = [tuple(r) for r in out.collect()]
    expected = {tuple(r) for r in valid_events(src_df).collect()}
    assert first and len(got) == len(set(got)) and set(got) == expected


# ------------------------------------------------------------------------------ decoders


# ------------------------------------------------------------------------------ plans

def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_plans_push_filters_and_limit_windows(spark):
    tables = data_dir("sf0.01")
    plan = _plan(ratings.user_top_rated(spark, tables))
    assert "WindowGroupLimit" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    ingest = valid_events(ratings.Tables(spark, tables).ratings)
    scan = ingest._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(item_id)" in scan
    proj = ratings.Tables(spark, tables).ratings.select("user_id").filter("item_id is not null")
    assert "ReadSchema: struct<user_id:bigint,item_id:bigint>" in _plan(proj)


def test_maintenance_jobs_continue_their_tables(spark):
    from tessera.plans import maintenance
    tables = data_dir("sf0.001")
    rows = lambda df: sorted(map(str, df.collect()))
    for job in (maintenance.ratings_latest_upsert, maintenance.movie_catalogue_merge):
        root = os.path.join(_scratch(), job.__name__)
        assert rows(job(spark, tables, root)) == rows(job(spark, tables, root))
    root = os.path.join(_scratch(), "continued")
    part = maintenance.ratings_incremental_restart(spark, tables, root, most_commits=3).count()
    whole = rows(maintenance.ratings_incremental_restart(spark, tables, root))
    assert 0 < part < len(whole) and whole == rows(valid_events(ratings.Tables(spark, tables).ratings))
