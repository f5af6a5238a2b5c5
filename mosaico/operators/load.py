"""Load modes of the warehouse, as pure ``(target, batch) -> table`` transforms.

Parquet tables have no ``MERGE`` or ``DELETE``, so every keyed mode is a join
on the key: ``insert_ignore`` is an anti join, the upserts are a full outer
join with presence flags, and tenant replacement is an anti join on the tenant
column. "First row per key" is a ``min`` over a struct sort key, an aggregate
that Spark combines map-side, so a key repeated many times is reduced before
the shuffle instead of being sorted in one task.

``write_tenant_partitions`` turns a computed table into files: it stages the
whole result first (a plan must never overwrite a path it is reading), then
replaces only the tenant partitions that changed.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mosaico.functions.columns import first_by


def _cols(cols: Iterable[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = (),
                  last: bool = False) -> DataFrame:
    """One row per key: the first (or last) by ``order`` ascending, NULLs last.

    Remaining ties are broken by the row's own values, so the choice is
    deterministic and independent of partitioning.
    """
    payload = [c for c in df.columns if c not in keys]
    sort_key = first_by(*_cols(order)) if order else F.lit(0)
    packed = F.struct(sort_key.alias("k"), F.struct(*payload).alias("v"))
    agg = F.max(packed) if last else F.min(packed)
    return (df.groupBy(*keys).agg(agg.alias("_pick"))
            .select(*keys, *[F.col(f"_pick.v.{c}").alias(c) for c in payload])
            .select(*df.columns))


def append_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Bulk insert with no key: duplicates are kept."""
    return target.unionByName(batch)


def insert_ignore(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                  order: Sequence[str | Column] = ()) -> DataFrame:
    """Rows already in the target win; within the batch the first row per key wins."""
    fresh = first_per_key(batch, keys, order)
    fresh = fresh.join(target.select(*keys), list(keys), "left_anti")
    return target.unionByName(fresh.select(*target.columns))


def upsert_columns(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                   update_cols: Sequence[str], order: Sequence[str | Column] = ()) -> DataFrame:
    """New keys are inserted whole; a matched key takes ``update_cols`` from the
    batch, even when the batch value is NULL, and keeps every other column.

    A key repeated in the batch applies its last row by ``order``.
    """
    b = first_per_key(batch, keys, order, last=True) if order else batch
    t = target.withColumn("_in_t", F.lit(True))
    b = b.withColumn("_in_b", F.lit(True))
    joined = t.alias("t").join(b.alias("b"), list(keys), "full_outer")
    in_b = F.col("b._in_b").isNotNull()
    in_t = F.col("t._in_t").isNotNull()
    out = []
    for c in target.columns:
        if c in keys:
            out.append(F.col(c))
        elif c in update_cols:
            out.append(F.when(in_b, F.col(f"b.{c}")).otherwise(F.col(f"t.{c}")).alias(c))
        else:
            out.append(F.when(in_t, F.col(f"t.{c}")).otherwise(F.col(f"b.{c}")).alias(c))
    return joined.select(*out)


def upsert_all_except(target: DataFrame, batch: DataFrame, keys: Sequence[str],
                      keep_cols: Sequence[str], order: Sequence[str | Column] = ()) -> DataFrame:
    """Upsert where a matched key updates every column except ``keep_cols``."""
    update = [c for c in target.columns if c not in keys and c not in keep_cols]
    return upsert_columns(target, batch, keys, update, order)


def replace_table(target: DataFrame, batch: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Full replace. An empty batch keeps the old rows unless ``allow_empty``.

    Deciding emptiness needs one probe of the batch (``isEmpty`` stops at the
    first row found)."""
    if not allow_empty and batch.isEmpty():
        return target
    return batch.select(*target.columns)


def replace_tenants(target: DataFrame, batch: DataFrame, tenant_col: str,
                    tenants: DataFrame, allow_empty: bool = False) -> DataFrame:
    """Replace the rows of the tenants listed in ``tenants`` (one column named
    ``tenant_col``) by their batch rows; every other tenant is untouched.

    A listed tenant without batch rows is emptied only when ``allow_empty``.
    """
    named = tenants.select(tenant_col).distinct()
    b = batch.join(named, tenant_col, "left_semi")
    if allow_empty:
        cleared = named
    else:
        cleared = b.select(tenant_col).distinct()
    kept = target.join(cleared, tenant_col, "left_anti")
    return kept.unionByName(b.select(*target.columns)).select(*target.columns)


def apply_tenant_modes(target: DataFrame, batch: DataFrame, registry: DataFrame,
                       keys: Sequence[str], update_cols: Sequence[str],
                       tenant_col: str = "cd_empresa") -> DataFrame:
    """Apply one consolidated batch, each tenant by its registered mode.

    ``registry`` has ``(tenant_col, ds_mode)``. A ``replace`` tenant with batch
    rows ends with exactly those rows; a ``merge`` tenant keeps its rows and is
    upserted on ``update_cols``; tenants without batch rows are untouched.
    """
    modes = registry.select(tenant_col, "ds_mode")
    b = batch.join(modes, tenant_col, "left")
    b_replace = b.where(F.col("ds_mode") == "replace").drop("ds_mode")
    b_merge = b.where(F.coalesce(F.col("ds_mode"), F.lit("merge")) != "replace").drop("ds_mode")
    replaced = b_replace.select(tenant_col).distinct()
    merging = b_merge.select(tenant_col).distinct()
    untouched = target.join(replaced.unionByName(merging), tenant_col, "left_anti")
    t_merge = target.join(merging, tenant_col, "left_semi")
    merged = upsert_columns(t_merge, b_merge.select(*target.columns), keys, update_cols)
    return (untouched.unionByName(b_replace.select(*target.columns)).unionByName(merged)
            .select(*target.columns))


def load_counts(target: DataFrame, batch: DataFrame, registry: DataFrame,
                keys: Sequence[str], tenant_col: str = "cd_empresa") -> DataFrame:
    """Per-tenant audit of applying ``batch`` by mode: rows before, in the batch,
    inserted, matched, removed and after. One pass: a full outer join of the
    two key sets, then a grouped count."""
    t = target.select(*keys).withColumn("_t", F.lit(1))
    b = batch.select(*keys).withColumn("_b", F.lit(1))
    j = t.join(b, list(keys), "full_outer")
    per = j.groupBy(tenant_col).agg(
        F.count("_t").alias("n_before"),
        F.count("_b").alias("n_batch"),
        F.count(F.when(F.col("_t").isNull(), 1)).alias("n_inserted"),
        F.count(F.when(F.col("_t").isNotNull() & F.col("_b").isNotNull(), 1)).alias("n_matched"),
        F.count(F.when(F.col("_b").isNull(), 1)).alias("n_t_only"),
    )
    reg = registry.select(tenant_col, "ds_mode")
    replace_with_batch = (F.col("ds_mode") == "replace") & (F.col("n_batch") > 0)
    n_removed = F.when(replace_with_batch, F.col("n_t_only")).otherwise(F.lit(0)).cast("bigint")
    return (per.join(reg, tenant_col, "left")
            .select(F.col(tenant_col).cast("int").alias(tenant_col), "ds_mode", "n_before",
                    "n_batch", "n_inserted", "n_matched", n_removed.alias("n_removed"),
                    (F.col("n_before") + F.col("n_inserted") - n_removed).alias("n_after")))


# -- writing -------------------------------------------------------------------

def write_tenant_partitions(spark: SparkSession, result: DataFrame, path: str, staging: str,
                            tenant_col: str = "cd_empresa",
                            emptied: Sequence[int] = ()) -> None:
    """Write ``result`` into the table at ``path``, partitioned by tenant,
    replacing only the tenant partitions present in ``result``.

    The whole result is first written to ``staging`` (so a result computed
    from the table itself is complete before anything is replaced), then the
    staged partitions overwrite their counterparts with dynamic partition
    overwrite. Tenants in ``emptied`` have their partition overwritten by an
    empty file set.
    """
    result.write.mode("overwrite").partitionBy(tenant_col).parquet(staging)
    staged = spark.read.schema(result.schema).parquet(staging)
    (staged.select(*result.columns).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(tenant_col).parquet(path))
    data_cols = T.StructType([f for f in result.schema.fields if f.name != tenant_col])
    for tenant in emptied:
        (spark.createDataFrame([], data_cols).write.mode("overwrite")
         .parquet(f"{path.rstrip('/')}/{tenant_col}={tenant}"))
