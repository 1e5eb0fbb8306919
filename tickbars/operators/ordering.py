"""Row numbering and next-row lookups for groups that are too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    shiftright,
    struct,
    when,
)

from tickbars.operators.summaries import GroupSummary

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_POSITION_BITS = 33
# Low bits dropped from a position to get its block id in each pass. The last pass has one block.
_BLOCK_BITS = (16, 32, 48, None)


def with_sort_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Sort rows and add a position that increases within each group but is not consecutive.

    Range partitioning splits a large group into evenly sized partitions, one per task.
    """
    return df.orderBy(*keys, *order_by).withColumn(
        output_col, monotonically_increasing_id()
    )


def with_row_numbers(
    sorted_df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    output_col: str,
    sort_id_cols: Sequence[str] = (),
) -> DataFrame:
    """Number each group's rows consecutively from 1, given saved ``with_sort_position`` output.

    Positions are consecutive within a partition, so each partition only needs an offset from the
    row counts of earlier ones, and no rows are sorted again. If the rows come from multiple sorts,
    ``sort_id_cols`` identifies and orders those sorts. Keys must not be null.
    """
    partition_order = [*sort_id_cols, "_slice"]
    with_partition_id = sorted_df.withColumn(
        "_slice", shiftright(position_col, _POSITION_BITS)
    )
    partition_stats = with_partition_id.groupBy(*keys, *partition_order).agg(
        count("*").alias("_rows"), F.max(position_col).alias("_last_place")
    )
    running_count = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy(*partition_order)
    )
    offsets = partition_stats.withColumn("_shift", running_count - col("_last_place"))
    return (
        GroupSummary.of(offsets, [*keys, *partition_order], weight="_rows")
        .join_to(with_partition_id)
        .select(
            *sorted_df.columns, (col(position_col) + col("_shift")).alias(output_col)
        )
    )


def filter_with_next_row(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    keep: Column,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Attach the next row in the group to each row, then filter by the ``keep`` predicate.

    ``position_col`` is a long column that is unique within a group. The ``next`` struct holds the
    next row's position and ``carry`` columns, and is null for the last row in the group.

    The first pass applies ``lead`` within blocks of 65,536 positions. Only each block's two
    boundary rows advance to the next pass, whose blocks are 65,536 times wider. This limits every
    window partition to 131,072 rows, however dense or sparse the positions are.
    """
    position = col(position_col)
    is_boundary = col("_edge")
    current_row = struct(position_col, *carry)
    result = df.withColumns({"_edge": lit(True), "next": when(lit(False), current_row)})
    for bits in _BLOCK_BITS:
        boundary_block_id = lit(0) if bits is None else shiftright(position, bits)
        block_id = when(is_boundary, boundary_block_id).otherwise(
            shiftright(position, _BLOCK_BITS[0])
        )
        block_window = Window.partitionBy(*keys, is_boundary, block_id).orderBy(
            position
        )
        next_row = lead(current_row).over(block_window)
        result = result.withColumns(
            {
                "next": coalesce("next", next_row),
                "_edge": is_boundary
                & (next_row.isNull() | lag(position).over(block_window).isNull()),
            }
        ).filter(is_boundary | keep)
    return result.filter(keep).drop("_edge")
