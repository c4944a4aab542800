"""Partitioning helpers that distribute rows across tasks in chunks of bounded size."""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    col,
    count_if,
    explode,
    floor,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tickwright.operators.joins import null_safe_join


def group_by_address(df: DataFrame, num_addresses: int) -> GroupedData:
    """Group rows by a zero-based integer ``address``, assigning groups to partitions round-robin.

    Hash partitioning a few hundred equal-sized groups would give some tasks twice the average load.
    """
    num_partitions = min(
        num_addresses, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    keyed_df = df.withColumn("address", col("address").cast("int"))
    return keyed_df.repartitionById(num_partitions, "address").groupBy("address")


def assign_tiles(
    df: DataFrame, group_key: str, row_id: Column, weight: Column, capacity: int
) -> DataFrame:
    """Tile each group so that every ``probing`` row is paired with every row in exactly one tile.

    Only pairs in which neither row is ``promising`` are skipped; the caller guarantees that they
    cannot match.

    The probe and member sides are each split into chunks with a total ``weight`` of about
    ``capacity``, and a ``tile`` holds one chunk from each side. In the output, ``probing`` and
    ``member`` give a row's roles in that tile. A row is replicated once per opposite-side chunk, so
    even a heavily skewed group has linear cost if few of its rows are probes or few are promising.
    """
    is_probe = col("probing")
    is_member = col("member")
    is_promising = col("promising")
    # Grid 0 pairs promising probes with all rows; grid 1 pairs other probes with promising rows.
    is_first_grid = col("grid") == 0
    grid_df = (
        df.withColumn("grid", explode(lit([0, 1])))
        .withColumns(
            {
                "probing": is_probe & (is_promising == is_first_grid),
                "member": is_first_grid | is_promising,
            }
        )
        .filter(is_probe | is_member)
    )

    def count_chunks(has_role: Column) -> Column:
        return least(ceil(F.sum(when(has_role, weight)) / capacity), count_if(has_role))

    grid_sizes = grid_df.groupBy(group_key, "grid").agg(
        count_chunks(is_probe).alias("down"), count_chunks(is_member).alias("across")
    )
    height = col("down")
    width = col("across")
    tile = col("tile")
    grid_row = pmod(xxhash64(row_id), height)
    grid_col = pmod(xxhash64(row_id), width)
    member_tiles = when(
        is_member, sequence(grid_col, grid_col + (height - 1) * width, width)
    )
    probe_tiles = when(is_probe, sequence(grid_row * width, (grid_row + 1) * width - 1))
    tiles = array_union(member_tiles.otherwise(array()), probe_tiles.otherwise(array()))
    tile_columns = {
        "probing": is_probe & (floor(tile / width) == grid_row),
        "member": is_member & (tile % width == grid_col),
        "tile": 2 * tile + col("grid"),
    }
    return (
        null_safe_join(
            grid_df, grid_sizes.filter((height > 0) & (width > 0)), [group_key, "grid"]
        )
        .withColumn("tile", explode(tiles))
        .withColumns(tile_columns)
        .drop("grid", "down", "across", "promising")
    )
