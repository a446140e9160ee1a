"""The movie catalogue feed: one row per version of a movie; the latest ``updated_at`` wins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CATALOGUE_COLUMNS = ("item_id", "title", "release_date", "video_release_date", "url", "genres",
                     "updated_at")


def current_versions(movies: DataFrame) -> DataFrame:
    """The latest version of every movie plus ``n_versions``, via one partial aggregate.

    ``max_by`` keeps a single row per movie in each map-side buffer, so a movie with many
    versions never gathers them in one place.
    """
    cols = [c for c in CATALOGUE_COLUMNS if c in movies.columns and c != "item_id"]
    agg = movies.groupBy("item_id").agg(
        F.max_by(F.struct(*cols), F.col("updated_at")).alias("_cur"),
        F.count(F.lit(1)).alias("n_versions"))
    return agg.select("item_id", *[F.col(f"_cur.{c}").alias(c) for c in cols], "n_versions")


def current_titles(movies: DataFrame) -> DataFrame:
    """``item_id, title`` of the latest version of every movie (title as stored)."""
    return (movies.groupBy("item_id")
            .agg(F.max_by("title", "updated_at").alias("title")))
