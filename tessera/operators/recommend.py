"""Serving from a saved factor model: predictions, per-user rankings and similar items.

A factor model is two tables, ``user_id, features`` and ``item_id, features``, with vectors
of a fixed rank. A user's score for an item is the dot product of their vectors in double
precision. Rankings order scores from high to low after rounding to 12 decimals, breaking
ties by item id, so results are deterministic across partitionings.

Pair predictions are equi-joins to the factor tables. Everything that ranks all items for
many users goes through the blocked top-k operator, which scores user blocks against item
blocks with one matrix product per pair of blocks and never sorts the full pair set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.vectors import centred_unit, dot
from tessera.operators.topk import top_k_pairs

RANK = 10
TIE_DECIMALS = 12


def predict(pairs: DataFrame, user_factors: DataFrame, item_factors: DataFrame,
            rank: int = RANK, how: str = "inner") -> DataFrame:
    """``pairs`` (with ``user_id, item_id``) plus a ``prediction`` column.

    Pairs whose user or item has no factor row are dropped, or get a null prediction with
    ``how="left"``. Factor ids are unique, so every row is scored once where it is joined.
    """
    u = user_factors.select("user_id", F.col("features").alias("_uf"))
    i = item_factors.select("item_id", F.col("features").alias("_if"))
    return (pairs.join(u, "user_id", how).join(i, "item_id", how)
            .withColumn("prediction", dot("_uf", "_if", rank)).drop("_uf", "_if"))


def score_all(user_factors: DataFrame, item_factors: DataFrame, rank: int = RANK,
              broadcast_rows: int = 2_000_000) -> DataFrame:
    """Every (user, item) pair with its score: ``user_id, item_id, score``.

    The item side is broadcast when its row count (checked) is under ``broadcast_rows``, so
    the pairs are generated next to the user rows without shuffling them.
    """
    items = item_factors.select("item_id", F.col("features").alias("_if"))
    items = F.broadcast(items) if item_factors.count() <= broadcast_rows else items
    users = user_factors.select("user_id", F.col("features").alias("_uf"))
    cores = user_factors.sparkSession.sparkContext.defaultParallelism
    if users.rdd.getNumPartitions() < cores:
        users = users.repartition(cores)
    return (users.crossJoin(items)
            .select("user_id", "item_id", dot("_uf", "_if", rank).alias("score")))


def _ranked(users: DataFrame, items: DataFrame, k: int | None, rank: int,
            exclude: tuple[str, str] | None = None, first: int | None = None) -> DataFrame:
    res = top_k_pairs(users, items, left_keys=["user_id"], right_keys=["item_id"],
                      left_vec="features", right_vec="features", dim=rank, metric="dot",
                      k=k, exclude=exclude, decimals=TIE_DECIMALS, first=first)
    return res.select("user_id", "rank", "item_id", "score", "sort_key")


def top_n(user_factors: DataFrame, item_factors: DataFrame, n: int = 10,
          rank: int = RANK) -> DataFrame:
    """The ``n`` best items per user: ``user_id, rank, item_id, score``."""
    return _ranked(user_factors.select("user_id", "features"),
                   item_factors.select("item_id", "features"), n, rank).drop("sort_key")


def rank_all(user_factors: DataFrame, item_factors: DataFrame, rank: int = RANK,
             first: int | None = None) -> DataFrame:
    """The complete ranking of every item for every user: ``user_id, rank, item_id, score``.

    With ``first``, every item is still ranked, but only the first ranks are returned.
    """
    return _ranked(user_factors.select("user_id", "features"),
                   item_factors.select("item_id", "features"), None, rank, first=first).drop("sort_key")


def top_n_unseen(user_factors: DataFrame, item_factors: DataFrame, seen: DataFrame,
                 n: int = 10, rank: int = RANK) -> DataFrame:
    """The ``n`` best items per user among items the user has not seen.

    ``seen`` holds distinct ``user_id, item_id`` pairs. Each user's seen items travel with the user as
    one list and are passed over in the search, so no longer list of candidates is needed.
    """
    lists = seen.groupBy("user_id").agg(F.collect_list("item_id").alias("_seen"))
    users = user_factors.select("user_id", "features").join(lists, "user_id", "left")
    return _ranked(users, item_factors.select("item_id", "features"), n, rank, exclude=("_seen", "item_id")).drop("sort_key")


def centred_vectors(item_factors: DataFrame, rank: int = RANK) -> DataFrame:
    """``item_id, unit``: each vector minus its mean, scaled to unit norm (null if constant)."""
    return item_factors.select("item_id", centred_unit("features", rank).alias("unit"))


def similar_items(item_factors: DataFrame, k: int = 10, include_self: bool = False,
                  anchors: DataFrame | None = None, rank: int = RANK) -> DataFrame:
    """For each anchor, the ``k`` items of highest mean-centred cosine (Pearson correlation).

    Null similarities (constant vectors) sort last; ties by item id. ``anchors`` restricts the
    anchor set (a table with ``item_id``); by default every item is an anchor.
    Returns ``anchor_id, rank, item_id, similarity``.
    """
    unit = centred_vectors(item_factors, rank)
    left = unit if anchors is None else unit.join(anchors.select("item_id").distinct(), "item_id")
    left = left.select(F.col("item_id").alias("anchor_id"), "unit")
    res = top_k_pairs(left, unit, left_keys=["anchor_id"], right_keys=["item_id"],
                      left_vec="unit", right_vec="unit", dim=rank, metric="dot", k=k,
                      decimals=TIE_DECIMALS, exclude=None if include_self else ("anchor_id", "item_id"))
    return res.select("anchor_id", "rank", "item_id", F.col("score").alias("similarity"))
