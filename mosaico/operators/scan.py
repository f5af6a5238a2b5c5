"""Blocked prefix scans: running sums and running maxima without a single
task per partition key.

A window ``PARTITION BY site ORDER BY ...`` sends every row of a site to one
task; with a handful of sites (or one site holding a third of the data) that
is one task for most of the table. Instead the ordered rows are cut into
blocks of at most ``block_size`` consecutive values of the last order column:

1. each block is reduced to one total (a map-side combined aggregate);
2. the totals of whole days (all order columns but the last) get an exclusive
   running total per partition key, a window over one row per key and day;
3. the block totals get one inside their day, and add that of earlier days.
   Ids need not follow dates, so a day can touch many blocks;
4. rows get their running total inside their block (a window partitioned by
   the block, so no task holds more than one block's rows) and add the total
   of all earlier blocks, joined on the block key the rows are already
   partitioned by.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mosaico.operators.relational import join_null_safe

DEFAULT_BLOCK = 1 << 16


def prefix_aggregate(df: DataFrame, partition: Sequence[str], order: Sequence[str], value: str,
                     result: str, how: str = "sum", inclusive: bool = True,
                     block_of: str | None = None, block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``result``: the running ``sum`` or ``max`` of ``value`` per ``partition``
    in ``order``, including the current row when ``inclusive``.

    ``block_of`` is the last order column, an integer column whose values cut
    the order into blocks; the order must be unique within a partition.
    """
    block_of = block_of or order[-1]
    agg = {"sum": F.sum, "max": F.max}[how]
    part, days = list(partition), list(order[:-1])
    blk = [*days, "_blk"]

    def combined(a: str, b: str) -> Column:
        if how == "max":
            return F.greatest(a, b)
        zero = F.lit(0)
        return F.when(F.col(a).isNotNull() | F.col(b).isNotNull(),
                      F.coalesce(F.col(a), zero) + F.coalesce(F.col(b), zero))

    def before(keys: list[str], by: list[str]) -> Column:
        earlier = Window.partitionBy(*keys).orderBy(*by).rowsBetween(Window.unboundedPreceding, -1)
        return agg("_total").over(earlier)

    rows = df.withColumn("_blk", F.floor(F.col(block_of) / F.lit(block_size)))

    totals = rows.groupBy(*part, *blk).agg(agg(value).alias("_total"))
    blocks = totals.withColumn("_before", before([*part, *days], ["_blk"])).drop("_total")
    if days:
        per_day = (rows.groupBy(*part, *days).agg(agg(value).alias("_total"))
                   .withColumn("_earlier_days", before(part, days)).drop("_total"))
        blocks = (join_null_safe(blocks, per_day, [*part, *days])
                  .withColumn("_before", combined("_earlier_days", "_before")).drop("_earlier_days"))

    upper = Window.currentRow if inclusive else -1
    inside = (Window.partitionBy(*part, *blk).orderBy(*order)
              .rowsBetween(Window.unboundedPreceding, upper))
    rows = rows.withColumn("_within", agg(value).over(inside))

    # NULL is a partition key like any other (a site without a label is still
    # one site), so the block totals are matched null-safely.
    j = join_null_safe(rows, blocks, [*part, *blk])
    return j.withColumn(result, combined("_before", "_within")).drop("_blk", "_before", "_within")


def running_total(df: DataFrame, partition: Sequence[str], order: Sequence[str], value: str,
                  result: str, block_of: str | None = None,
                  block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Inclusive running sum of ``value`` per ``partition`` in ``order``."""
    return prefix_aggregate(df, partition, order, value, result, "sum", True, block_of, block_size)


def running_max_before(df: DataFrame, partition: Sequence[str], order: Sequence[str], value: str,
                       result: str, block_of: str | None = None,
                       block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Maximum of ``value`` over the earlier rows of the partition (NULL for the first)."""
    return prefix_aggregate(df, partition, order, value, result, "max", False, block_of,
                            block_size)
