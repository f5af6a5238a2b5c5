"""Differences between two large tables that should be the same.

Rows are first summed up in digests, one for each partition and bucket of keys.
Buckets with equal digests hold equal rows and go no further; only rows of the
others are shuffled and compared column by column. Comparing two tables that agree
thus costs one pass over each.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKETS = 4096


def row_digest(columns: Sequence[str]) -> Column:
    """A 64-bit hash of a row that tells a null from every value and its place."""
    return F.xxhash64(*[c for name in columns for c in (F.col(name).isNull(), F.col(name))])


def table_differences(stored: DataFrame, current: DataFrame, keys: Sequence[str], partition: str,
                      buckets: int = BUCKETS) -> DataFrame:
    """One row per key on which the tables disagree: ``keys``, ``ds_state``
    ('missing' in ``stored``, 'surplus' there, or 'changed') and ``stale``, the
    differing columns of a changed row in order. Null equals null.

    Both tables have the same columns and one row per key; ``partition``, one of
    the keys, has few values. Keys are never null."""
    others = [c for c in stored.columns if c not in keys]
    where = [partition, "_bucket"]

    def in_buckets(df: DataFrame) -> DataFrame:
        return df.select(*stored.columns).withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))

    def digests(df: DataFrame, name: str) -> DataFrame:
        found = F.struct(F.count("*").alias("n"), F.bit_xor(row_digest(stored.columns)).alias("rows"))
        return df.groupBy(*where).agg(found.alias(name))

    stored, current = in_buckets(stored), in_buckets(current)
    unequal = (digests(stored, "a").join(digests(current, "b"), where, "full_outer")
               .where(~F.col("a").eqNullSafe(F.col("b"))).select(*where))
    old = stored.join(unequal, where, "left_semi").drop("_bucket").withColumn("_old", F.lit(True)).alias("old")
    new = current.join(unequal, where, "left_semi").drop("_bucket").withColumn("_new", F.lit(True)).alias("new")
    changed = {c: ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in sorted(others)}
    state = (F.when(F.col("_old").isNull(), "missing").when(F.col("_new").isNull(), "surplus")
             .when(reduce(lambda a, b: a | b, changed.values()), "changed"))
    stale = F.filter(F.array(*[F.when(differs, F.lit(c)) for c, differs in changed.items()]), lambda c: c.isNotNull())
    return (old.join(new, list(keys), "full_outer")
            .select(*keys, state.alias("ds_state"), F.when(state == "changed", stale).alias("stale"))
            .where(F.col("ds_state").isNotNull()))
