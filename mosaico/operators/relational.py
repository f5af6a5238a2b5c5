"""Small relational helpers shared by the plans."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str],
                   how: str = "left") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL (grouping semantics), keeping
    one copy of each key column."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys])
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def share_of(count_col: str, *partition: str) -> F.Column:
    """``count_col`` divided by its total over the rows sharing ``partition``.

    Meant for already aggregated tables, whose partitions are small."""
    from pyspark.sql import Window
    return F.col(count_col) / F.sum(count_col).over(Window.partitionBy(*partition))
