"""Helpers for reshaping DataFrames."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from riskloom.functions.numbers import nan_to_null


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def melt(
    df: DataFrame, columns: Sequence[str], var_name: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into ``var_name`` and ``value`` columns, converting NaN to null."""
    numeric_df = df.select(*keep, *(nan_to_null(name).alias(name) for name in columns))
    return numeric_df.unpivot(list(keep), list(columns), var_name, "value")
