"""Deduplicate rows by key using an explicit sort order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from riskloom.functions.numbers import ColumnOrName


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Return the first row per key in the given order, treating null keys as equal.

    ``dropDuplicates`` would keep an arbitrary row. Spark plans this as a window group limit, which
    keeps one row per key in each map task before the shuffle, so a hot key cannot overload a task.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
