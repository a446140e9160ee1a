"""Multiway ID3 decision trees grown level by level with DataFrame aggregates.

Entropy, information gain and the ID3 tree depend on the training rows only through the
counts of each combination of feature values and label. The learner therefore makes one
pass over the rows, grouping them into *profiles* (distinct feature values + label, with a
row count); the number of profiles is bounded by the product of the feature cardinalities,
not by the number of rows. Every level of the tree is then a handful of aggregates over the
profiles of the still-growing nodes:

* count ``(node, feature, value, label)`` once for every unused feature,
* turn the counts into each node's entropy and each feature's gain,
* pick the best feature per node (rounded gain, earliest feature on ties),
* route profiles into child nodes by appending ``(feature, value)`` to their path.

No job is started per node, and the active profiles are checkpointed after each level so
lineage stays short and a lost executor only replays one level. Feature values are compared
as text exactly as stored; a null value is a branch of its own.

The tree is returned as a node table:
``path array<struct<feature, value>>, depth, split_feature, prediction, n_rows, gain``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.operators.joins import BROADCAST_ROWS, join_keyed, keyed_side
from tessera.session import checkpoint_root

GAIN_DECIMALS = 12
PATH_TYPE = T.ArrayType(T.StructType([T.StructField("feature", T.StringType()),
                                      T.StructField("value", T.StringType())]))


def profiles(rows: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """Distinct (feature values as text, label) combinations with their row count ``n``."""
    cols = [F.col(f).cast("string").alias(f) for f in features]
    return rows.select(*cols, F.col(label).alias("label")).groupBy(*features, "label") \
        .agg(F.count(F.lit(1)).alias("n"))


def _entropy_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, n_rows, entropy, prediction`` from ``keys, label, n`` counts.

    Group totals come from a window rather than a join, so a null key (a missing feature
    value is a branch of its own) groups like any other value.
    """
    keys = list(keys)
    with_total = counts.withColumn("n_rows", F.sum("n").over(Window.partitionBy(*keys)))
    p = F.col("n") / F.col("n_rows")
    return with_total.groupBy(*keys).agg(
        F.first("n_rows").alias("n_rows"),
        (F.sum(-p * F.log2(p)) + F.lit(0.0)).alias("entropy"),
        F.min_by("label", F.struct(-F.col("n"), F.col("label"))).alias("prediction"))


def entropy(rows: DataFrame, label: str = "label") -> DataFrame:
    """One row: ``n_rows, entropy`` of ``label`` (log base 2; 0 for a single class)."""
    counts = rows.groupBy(F.col(label).alias("label")).agg(F.count(F.lit(1)).alias("n")) \
        .withColumn("_all", F.lit(0))
    return _entropy_from_counts(counts, ["_all"]).select("n_rows", "entropy")


def _value_of(features: Sequence[str], feature: Column) -> Column:
    """The profile's value (text) of the feature named by ``feature``."""
    expr = F.lit(None).cast("string")
    for f in features:
        expr = F.when(feature == f, F.col(f)).otherwise(expr)
    return expr


def _unpivot(prof: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """One row per (profile, feature): ``keys, feature, position, value, label, n``."""
    entries = F.array(*[F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                                 F.col(f).alias("value")) for i, f in enumerate(features)])
    return prof.select(*keys, "label", "n", F.inline(entries))


def feature_gains(prof: DataFrame, features: Sequence[str], node_keys: Sequence[str] = ()) -> DataFrame:
    """Information gain of every feature for every node.

    ``prof`` has the feature columns, ``label``, ``n`` and the ``node_keys``; a column
    ``path`` among the keys restricts each node to features not yet used on its path.
    Returns ``node_keys, feature, position, n_values, base_entropy, cond_entropy, gain``.
    """
    keys = list(node_keys) or ["_all"]
    if not node_keys:
        prof = prof.withColumn("_all", F.lit(0))
    long = _unpivot(prof, features, keys)
    if "path" in keys:
        used = F.transform("path", lambda p: p["feature"])
        long = long.filter(~F.array_contains(used, F.col("feature")))
    base = _entropy_from_counts(prof.groupBy(*keys, "label").agg(F.sum("n").alias("n")), keys) \
        .select(*keys, F.col("n_rows").alias("_node_rows"), F.col("entropy").alias("base_entropy"))
    value_keys = keys + ["feature", "position", "value"]
    per_value = _entropy_from_counts(
        long.groupBy(*value_keys, "label").agg(F.sum("n").alias("n")), value_keys)
    cond = (per_value.join(base, keys)
            .groupBy(*keys, "feature", "position")
            .agg(F.count(F.lit(1)).cast("int").alias("n_values"),
                 F.first("base_entropy").alias("base_entropy"),
                 (F.sum(F.col("n_rows") / F.col("_node_rows") * F.col("entropy")) + F.lit(0.0))
                 .alias("cond_entropy")))
    # Rounding can push the difference a little outside its exact range.
    gain = F.greatest(F.lit(0.0), F.least("base_entropy", F.col("base_entropy") - F.col("cond_entropy")))
    out = cond.withColumn("gain", gain)
    return out if node_keys else out.drop("_all")


def best_feature(gains: DataFrame, node_keys: Sequence[str] = ()) -> DataFrame:
    """Per node, the feature of highest gain rounded to 12 places (earliest on ties).

    Returns ``node_keys, feature, gain`` with nulls when no rounded gain is positive.
    """
    rounded = F.round("gain", GAIN_DECIMALS)
    pick = F.min_by(F.struct("feature", "gain"), F.struct(-rounded, F.col("position")))
    positive = gains.filter(rounded > 0)
    if not node_keys:
        return positive.agg(pick.alias("_b")).select(F.col("_b.feature").alias("feature"),
                                                     F.col("_b.gain").alias("gain"))
    keys = list(node_keys)
    best = positive.groupBy(*keys).agg(pick.alias("_b"))
    return (gains.select(*keys).distinct().join(best, keys, "left")
            .select(*keys, F.col("_b.feature").alias("feature"), F.col("_b.gain").alias("gain")))


def grow(rows: DataFrame, features: Sequence[str], label: str = "label") -> DataFrame:
    """Grow the ID3 tree and return its node table (one row per node)."""
    features = list(features)
    spark = rows.sparkSession
    checkpoint_root(spark)
    active = profiles(rows, features, label).withColumn("path", F.lit([]).cast(PATH_TYPE))
    active = active.checkpoint(eager=True)
    levels: list[DataFrame] = []
    depth = 0
    while True:
        # All rows of the first level share one path, so the profiles stay where they are and
        # partial aggregates do the work before anything is shuffled by path.
        level = active
        stats = _entropy_from_counts(level.groupBy("path", "label").agg(F.sum("n").alias("n")), ["path"])
        if depth < len(features):
            chosen = best_feature(feature_gains(level, features, ["path"]), ["path"])
            nodes = stats.join(chosen, "path", "left")
        else:
            nodes = stats.withColumn("feature", F.lit(None).cast("string")) \
                .withColumn("gain", F.lit(None).cast("double"))
        # A pure node is a leaf whatever the gains say.
        split = F.when(F.col("entropy") > 0, F.col("feature"))
        nodes = nodes.select("path", F.lit(depth).alias("depth"), split.alias("split_feature"),
                             "prediction", "n_rows",
                             F.when(split.isNotNull(), F.col("gain")).alias("gain"))
        levels.append(nodes)
        splits = nodes.filter(F.col("split_feature").isNotNull()).select("path", "split_feature")
        routed = level.join(splits, "path")
        child = F.concat("path", F.array(F.struct(F.col("split_feature").alias("feature"),
                                                  _value_of(features, F.col("split_feature")).alias("value"))))
        active = routed.withColumn("path", child.cast(PATH_TYPE)).drop("split_feature")
        active = active.checkpoint(eager=True)
        if active.isEmpty():
            break
        depth += 1
    # The node table is read many times by routing and summaries; materialise it once.
    return reduce(DataFrame.unionByName, levels).checkpoint(eager=True)


def summary(nodes: DataFrame) -> DataFrame:
    """One row: ``n_nodes, n_leaves, depth`` (splits on the longest root-to-leaf path)."""
    return nodes.agg(F.count(F.lit(1)).alias("n_nodes"),
                     F.count_if(F.col("split_feature").isNull()).alias("n_leaves"),
                     F.coalesce(F.max("depth"), F.lit(0)).cast("int").alias("depth"))


def predict(nodes: DataFrame, rows: DataFrame, features: Sequence[str],
            broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Route rows down the tree; adds ``prediction`` and ``stopped_early`` to every row.

    At a split a row follows the child for its value; when no child has that value it stops
    and takes the majority class of the node where it stopped. Pass profiles (see
    :func:`profiles`) rather than raw rows to route each distinct combination only once.
    """
    features = list(features)
    other = [c for c in rows.columns if c not in features]
    checkpoint_root(rows.sparkSession)
    active = rows.select(*other, *[F.col(f).cast("string").alias(f) for f in features]) \
        .withColumn("path", F.lit([]).cast(PATH_TYPE))
    # Every row starts at the root, so a plain shuffle join on the path would send all of them
    # to one task. The node lookups are keyed joins instead: broadcast when the node table is
    # small enough (checked once), salted otherwise.
    node_info = keyed_side(nodes.select("path", "split_feature", "prediction"), ["path"], broadcast_rows)
    child_paths = keyed_side(nodes.select(F.col("path").alias("_child")).withColumn("_exists", F.lit(True)),
                             ["_child"], broadcast_rows)
    done: list[DataFrame] = []
    for _ in range(len(features) + 1):
        at = node_info.join(active)
        step = F.array(F.struct(F.col("split_feature").alias("feature"),
                                _value_of(features, F.col("split_feature")).alias("value")))
        at = at.withColumn("_child", F.when(F.col("split_feature").isNotNull(),
                                            F.concat("path", step).cast(PATH_TYPE)))
        # Each level is materialised once, so the levels' outputs do not replay the joins of
        # the levels above them.
        at = child_paths.join(at, "left").checkpoint(eager=True)
        done.append(at.filter(F.col("_exists").isNull()).select(
            *other, *features, "prediction", F.col("split_feature").isNotNull().alias("stopped_early")))
        active = at.filter(F.col("_exists")).select(*other, *features, F.col("_child").alias("path"))
        if active.isEmpty():
            break
    return reduce(DataFrame.unionByName, done)


def predict_rows(nodes: DataFrame, rows: DataFrame, features: Sequence[str],
                 broadcast_rows: int = BROADCAST_ROWS) -> DataFrame:
    """Every row of ``rows`` with ``prediction`` and ``stopped_early`` added.

    Each distinct combination of feature values is routed down the tree once (see
    :func:`predict`), so the routing joins run on a table bounded by the feature
    cardinalities. The rows then get their combination's outcome through a null-safe keyed
    join: broadcast when the routed table is small, salted otherwise, so a combination shared
    by a large share of the rows never lands on one task.
    """
    features = list(features)
    other = [c for c in rows.columns if c not in features]
    as_text = rows.select(*other, *[F.col(f).cast("string").alias(f) for f in features])
    combos = as_text.groupBy(*features).agg(F.count(F.lit(1)).alias("n"))
    routed = predict(nodes, combos, features, broadcast_rows).select(*features, "prediction", "stopped_early")
    return join_keyed(as_text, routed, features, broadcast_rows=broadcast_rows, null_safe=True)
