"""Range and as-of join helpers for events within a few days of each other.

A join on the key with a date-range condition compares every pair of rows for that key. These
functions reduce one side to one row per key and date for an equi-join on the date, so the cost
scales linearly with the row count and hot keys are spread across their dates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array, date_add, desc, explode

from riskloom.operators.dedup import first_per_key


def explode_date_range(date_col: str, first_offset: int, last_offset: int) -> Column:
    """Generate one row per date from ``first_offset`` to ``last_offset`` days after ``date_col``."""
    return explode(
        array(*(date_add(date_col, n) for n in range(first_offset, last_offset + 1)))
    )


def group_by_forward_window(
    anchors_df: DataFrame,
    daily_df: DataFrame,
    join_key: str,
    anchor_date_col: str,
    event_date_col: str,
    window_days: int,
) -> GroupedData:
    """Join each anchor to events from its date through ``window_days`` later, and group by anchor.

    Anchor rows must be distinct, and ``daily_df`` must have one row per key and ``event_date_col``.
    An anchor with no matching events still forms a group, with null event values.
    """
    exploded_df = anchors_df.withColumn(
        event_date_col, explode_date_range(anchor_date_col, 0, window_days)
    )
    return exploded_df.join(daily_df, [join_key, event_date_col], "left").groupBy(
        *anchors_df.columns
    )


def get_latest_as_of(
    events_df: DataFrame,
    join_key: str,
    event_date_col: str,
    as_of_col: str,
    lookback_days: int,
    tiebreakers: Sequence[Column],
) -> DataFrame:
    """Return the latest event per key and as-of date, on that date or up to ``lookback_days`` before.

    The result carries a sort-merge join hint. Without it, Spark would estimate its size from the
    source files and broadcast a table that is many times larger in memory.
    """
    exploded_df = events_df.withColumn(
        as_of_col, explode_date_range(event_date_col, 0, lookback_days)
    )
    return first_per_key(
        exploded_df, [join_key, as_of_col], [desc(event_date_col), *tiebreakers]
    ).hint("merge")
