"""Rating events: validity rule, de-duplication and quarantine.

A rating event is valid when it names a movie and its rating is one of the whole numbers
1 to 5. Identical rows are redeliveries of one event. Invalid rows are never dropped
silently: :func:`quarantine` returns each with the first reason that applies, so valid rows
(with repeats) plus quarantined rows account for every input row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The ratings a valid event may carry.
VALID_RATINGS = (1.0, 2.0, 3.0, 4.0, 5.0)
EVENT_COLUMNS = ("user_id", "item_id", "rating", "rated_at", "received_at")


def is_valid() -> Column:
    return F.col("item_id").isNotNull() & F.col("rating").isin(*VALID_RATINGS)


def quarantine_reason() -> Column:
    """'missing_item', 'missing_rating', 'rating_out_of_range', or null for a valid row."""
    return (F.when(F.col("item_id").isNull(), F.lit("missing_item"))
            .when(F.col("rating").isNull(), F.lit("missing_rating"))
            .when(~F.col("rating").isin(*VALID_RATINGS), F.lit("rating_out_of_range")))


def valid_events(ratings: DataFrame) -> DataFrame:
    """Each distinct valid rating event once, with the five event columns unchanged.

    De-duplication hashes on all five columns, so a user holding a large share of the
    events is spread over every partition rather than landing in one.
    """
    return ratings.select(*EVENT_COLUMNS).filter(is_valid()).distinct()


def quarantine(ratings: DataFrame) -> DataFrame:
    """Every invalid row, once per occurrence, with its reason."""
    return (ratings.select(*EVENT_COLUMNS, quarantine_reason().alias("reason"))
            .filter(F.col("reason").isNotNull()))
