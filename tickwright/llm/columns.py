"""Helpers for adding columns to a DataFrame, regardless of its existing column names."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    explode_outer,
    lit,
    struct,
    transform,
)

Step = Callable[[Column], Column]


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls in a string column with empty strings."""
    return coalesce(text, lit(""))


def record(**fields: Column) -> Column:
    """Build a struct with the given field names."""
    return struct(*(value.alias(name) for name, value in fields.items()))


def let(value: Column, body: Step) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return transform(array(value), lambda x: body(x))[0]


def total(numbers: Column) -> Column:
    """Sum an array of integers."""
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def derive_columns(df: DataFrame, initial: Column, *steps: Step) -> DataFrame:
    """Apply ``steps`` to ``initial`` in order, and add the resulting struct's fields as columns.

    Each step is evaluated once per row. Spark would inline a plain expression into every downstream
    filter and lambda that references it, so each result is exploded from a single-element array.
    """
    temp_col = unique_column_name(df, "derived")
    df = df.withColumn(temp_col, initial)
    for step in steps:
        df = df.withColumn(temp_col, array(step(col(temp_col))))
        df = df.withColumn(temp_col, explode_outer(temp_col))
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def derive_from_lookup(
    df: DataFrame, join_key: Column, lookup_df: DataFrame, *steps: Step
) -> DataFrame:
    """Left join ``lookup_df`` where its ``key`` equals ``join_key``, then apply :func:`derive_columns`.

    The first step receives the matching row as a struct, or null if there is no match. With a
    materialized lookup table, both sides are shuffled only for this join, so adaptive query
    execution can split a skewed key.
    """
    key_col = unique_column_name(df, "wanted")
    match_col = unique_column_name(df, "found")
    joined_df = df.withColumn(key_col, join_key).join(
        lookup_df.select(struct("*").alias(match_col)),
        col(key_col) == col(match_col)["key"],
        "left",
    )
    return derive_columns(joined_df, col(match_col), *steps).drop(key_col, match_col)
