"""Every version of a table's rows over successive full loads.

A history has two parts. Open versions are the rows of the latest load, each with the
load it first appeared in. A version that ends moves to the closed part, in the
folder of the load that ended it, and is never touched again. A load costs one join
with the open part, whatever the length of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.operators.storage import (append_load, current_versions, new_version, path_exists, publish,
                                       staging_folder)


def record_load(spark: SparkSession, warehouse: str, name: str, rows: DataFrame, keys: Sequence[str]) -> int:
    """Add a full load of ``rows`` (one per key, keys never null) to the history
    ``name`` and return its number, from 1. A load that fails leaves the history as
    it was and can be repeated."""
    versions = current_versions(spark, warehouse)
    number = int(versions.get(f"{name}/loads", 0)) + 1
    columns = rows.columns
    before = (spark.read.parquet(versions[name]) if name in versions
              else rows.limit(0).withColumn("nr_from", F.lit(0)))
    old = before.select(*keys, F.struct(*columns).alias("old"), "nr_from")
    new = rows.select(*keys, F.struct(*columns).alias("new"))
    same = reduce(lambda a, b: a & b, [F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")) for c in columns])
    same = same & F.col("old").isNotNull() & F.col("new").isNotNull()
    with staging_folder(spark, "history") as staging:
        old.join(new, list(keys), "full_outer").withColumn("same", same).drop(*keys).write.parquet(staging)
        pairs = spark.read.parquet(staging)
        ended = pairs.where(~F.col("same") & F.col("old").isNotNull())
        append_load(ended.select("nr_from", F.lit(number - 1).alias("nr_to"), "old.*"),
                    f"{warehouse.rstrip('/')}/{name}_closed", str(number))
        folder = new_version(warehouse, name)
        first = F.when(F.col("same"), F.col("nr_from")).otherwise(F.lit(number))
        pairs.where(F.col("new").isNotNull()).select(first.alias("nr_from"), "new.*").write.parquet(folder)
    publish(spark, warehouse, {name: folder, f"{name}/loads": str(number)})
    return number


def read_history(spark: SparkSession, warehouse: str, name: str) -> DataFrame:
    """All versions: ``nr_from`` and ``nr_to``, the first and last load that had the
    row (``nr_to`` is null for rows of the latest load), and the row."""
    versions = current_versions(spark, warehouse)
    rows = spark.read.parquet(versions[name]).withColumn("nr_to", F.lit(None).cast("int"))
    closed = f"{warehouse.rstrip('/')}/{name}_closed"
    if path_exists(spark, closed):
        # A load that failed half-way may have left versions that never ended.
        ended = spark.read.parquet(closed).where(F.col("load") <= int(versions[f"{name}/loads"])).drop("load")
        rows = rows.unionByName(ended)
    return rows.select("nr_from", "nr_to", *[c for c in rows.columns if c not in ("nr_from", "nr_to")])
