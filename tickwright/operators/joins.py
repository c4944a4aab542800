"""Join helpers for nullable and heavily skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, octet_length

from tickwright.sources.scratch import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
# Upper bound on the size of a value in a join's hash table, excluding string contents.
_BYTES_PER_VALUE = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on ``keys`` using null-safe equality, keeping the left side's key columns.

    Null-safe keys also force a separate shuffle for each side, even if ``right`` was just
    aggregated by the same keys. Adaptive query execution needs this to split hot keys across tasks.
    """
    aliases = {key: f"_right_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()]
    return left.join(right.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Apply :func:`null_safe_join` to a ``df`` of any size and a ``lookup`` with few rows per key.

    Spark estimates table size from file size, so it could broadcast millions of duplicate rows
    that compress well. Here ``df`` is never broadcast, and the lookup is broadcast only after its
    size has been measured. If it is too large, both sides are shuffled.
    """
    hinted_lookup = broadcast_if_small(
        materialize(lookup, "lookup"), max_broadcast_bytes
    )
    return null_safe_join(df, hinted_lookup, keys, how)


def broadcast_if_small(
    df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Hint a broadcast join if ``df`` fits in ``max_broadcast_bytes``, otherwise a sort-merge join.

    Expects a materialized DataFrame with only primitive columns.
    """
    string_lengths = (
        octet_length(name) for name, dtype in df.dtypes if dtype == "string"
    )
    fixed_bytes = count("*") * len(df.columns) * _BYTES_PER_VALUE
    estimated_bytes = sum(
        size or 0 for size in df.agg(fixed_bytes, *map(F.sum, string_lengths)).first()
    )
    return df.hint("broadcast" if estimated_bytes <= max_broadcast_bytes else "merge")
