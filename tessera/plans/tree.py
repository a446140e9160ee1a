"""Decision-tree jobs on loan-style applications with a yes/no outcome.

Resubmitted applications (identical rows with the same ``app_id``) count once. Features are
compared as text exactly as stored -- no trimming or case folding -- and a missing value is a
branch of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import tree
from tessera.plans.common import Tables, job_output

# The features of an application, in the order that breaks ties between equal gains.
FEATURES = ("house", "married", "civil_servant", "car", "education", "age_band", "city_tier")
HOLDOUT_MODULUS = 5


def _rows(t: Tables) -> DataFrame:
    return t.applicants.dropDuplicates(["app_id"])


def applicants_dedup(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """One row per application, every column unchanged, written as the clean training table."""
    return job_output(spark, "applicants_clean", _rows(Tables(spark, tables_dir)), out)


def split_on_feature(spark: SparkSession, tables_dir: str, feature: str = "house",
                     value: str | None = "1") -> DataFrame:
    """Applications whose ``feature`` (as text) equals ``value`` (null: is null), without it."""
    if feature not in FEATURES:
        raise ValueError(f"feature must be one of {FEATURES}")
    rows = _rows(Tables(spark, tables_dir))
    as_text = F.col(feature).cast("string")
    cond = as_text.isNull() if value is None else as_text == F.lit(value)
    return rows.filter(cond).drop(feature)


def shannon_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entropy of the outcome over all applications, with the class counts."""
    rows = _rows(Tables(spark, tables_dir))
    counts = rows.agg(F.count_if(F.col("label") == "yes").alias("n_yes"),
                      F.count_if(F.col("label") == "no").alias("n_no"))
    return tree.entropy(rows, "label").crossJoin(counts).select("n_rows", "n_yes", "n_no", "entropy")


def information_gain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Information gain of each feature at the root of the tree."""
    prof = tree.profiles(_rows(Tables(spark, tables_dir)), FEATURES)
    return tree.feature_gains(prof, FEATURES).select(
        "feature", "n_values", "base_entropy", "cond_entropy", "gain")


def best_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature the root splits on (null when no gain is positive)."""
    prof = tree.profiles(_rows(Tables(spark, tables_dir)), FEATURES)
    return tree.best_feature(tree.feature_gains(prof, FEATURES))


def id3_tree_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Grow the multiway information-gain tree on the de-duplicated applications and write
    its node table."""
    nodes = tree.grow(_rows(Tables(spark, tables_dir)), FEATURES)
    return job_output(spark, "id3_tree", nodes, out)


def tree_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Node count, leaf count and depth of the tree grown on the applications."""
    return tree.summary(tree.grow(_rows(Tables(spark, tables_dir)), FEATURES))


def id3_holdout_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on applications with app_id % 5 = 0 of a tree grown on the others."""
    rows = _rows(Tables(spark, tables_dir))
    held = F.col("app_id") % HOLDOUT_MODULUS == 0
    nodes = tree.grow(rows.filter(~held), FEATURES)
    routed = tree.predict(nodes, tree.profiles(rows.filter(held), FEATURES), FEATURES)
    return routed.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
        F.coalesce(F.sum(F.when(F.col("prediction") == F.col("label"), F.col("n"))), F.lit(0))
        .cast("long").alias("correct"),
        F.coalesce(F.sum(F.when(F.col("stopped_early"), F.col("n"))), F.lit(0))
        .cast("long").alias("n_stopped_early"),
    ).select("n", "correct", F.when(F.col("n") > 0, F.col("correct") / F.col("n")).alias("accuracy"),
             "n_stopped_early")


def id3_predict(spark: SparkSession, tables_dir: str, tree_path: str | None = None) -> DataFrame:
    """Label every application with a grown tree.

    The tree is the node table saved at ``tree_path`` (as written by :func:`id3_tree_job`),
    or, when none is given, the tree grown on the applications themselves. A row follows the
    child for its value at each split and, when no child has that value, stops and takes
    the majority class of the node where it stopped. Returns ``app_id, label, prediction,
    stopped_early``, one row per application.
    """
    rows = _rows(Tables(spark, tables_dir))
    nodes = spark.read.parquet(tree_path) if tree_path else tree.grow(rows, FEATURES)
    return tree.predict_rows(nodes, rows, FEATURES).select("app_id", "label", "prediction", "stopped_early")

# Reference SQL (DuckDB) for the root-level jobs above, over the input tables as views.
# Feature values are compared as text; entropy uses log base 2.

_SQL_ROWS = """
rows AS (SELECT DISTINCT * FROM applicants),
long AS (
  SELECT app_id, label, unnest(['house', 'married', 'civil_servant', 'car', 'education', 'age_band', 'city_tier']) AS feature,
         unnest([0, 1, 2, 3, 4, 5, 6]) AS position,
         unnest([CAST(house AS VARCHAR), CAST(married AS VARCHAR), CAST(civil_servant AS VARCHAR), CAST(car AS VARCHAR),
                 education, age_band, CAST(city_tier AS VARCHAR)]) AS value
  FROM rows),
base AS (
  SELECT sum(-(n / t) * log2(n / t)) + 0.0 AS h, any_value(t) AS t
  FROM (SELECT label, count(*) AS n, sum(count(*)) OVER () AS t FROM rows GROUP BY label)),
per_value AS (
  SELECT feature, position, value, sum(n) AS nv, sum(-(n / nv_all) * log2(n / nv_all)) AS hv
  FROM (SELECT feature, position, value, label, count(*) AS n,
               sum(count(*)) OVER (PARTITION BY feature, value) AS nv_all
        FROM long GROUP BY feature, position, value, label)
  GROUP BY feature, position, value),
gains AS (
  SELECT feature, position, CAST(count(*) AS INTEGER) AS n_values, any_value(base.h) AS base_entropy,
         sum(nv / base.t * hv) + 0.0 AS cond_entropy
  FROM per_value CROSS JOIN base GROUP BY feature, position)
"""

APPLICANTS_DEDUP_SQL = "SELECT DISTINCT * FROM applicants"

SPLIT_ON_FEATURE_SQL = """
SELECT DISTINCT app_id, married, civil_servant, car, education, age_band, city_tier, label
FROM applicants WHERE CAST(house AS VARCHAR) = '1'
"""

SHANNON_ENTROPY_SQL = "WITH" + _SQL_ROWS + """
SELECT (SELECT count(*) FROM rows) AS n_rows,
       (SELECT count(*) FROM rows WHERE label = 'yes') AS n_yes,
       (SELECT count(*) FROM rows WHERE label = 'no') AS n_no,
       (SELECT h FROM base) AS entropy
"""

INFORMATION_GAIN_SQL = "WITH" + _SQL_ROWS + """
SELECT feature, n_values, base_entropy, cond_entropy, base_entropy - cond_entropy AS gain FROM gains
"""

BEST_SPLIT_SQL = "WITH" + _SQL_ROWS + """
, g AS (SELECT feature, position, base_entropy - cond_entropy AS gain FROM gains
        WHERE round(base_entropy - cond_entropy, 12) > 0)
SELECT arg_min(feature, (-round(gain, 12), position)) AS feature,
       arg_min(gain, (-round(gain, 12), position)) AS gain
FROM g
"""
