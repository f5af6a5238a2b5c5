"""Warehouse load jobs: extract -> shape -> quarantine -> apply load mode -> write.

A warehouse is a folder of Parquet tables. Tenant tables (visits, exams,
patients) are partitioned by ``cd_empresa``; a load rewrites only the tenant
partitions that receive rows, after the whole result has been staged, and
appends a per-tenant row-count audit. Upserted tables (ledger, teleradiology)
are partitioned by ranges of their key, and an upsert rewrites only the ranges
it touches. Replaced tables switch to a new version, several at the same moment.

Rejected rows go to the table's quarantine with a reason, in a folder named
after the load, which a repeated load overwrites.

Every ``*_refresh`` entry point runs its job into a fresh warehouse folder
under the session's shared folder and returns the loaded table.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mosaico.operators.dims import Dimensions
from mosaico.operators.load import (apply_tenant_modes, first_per_key, insert_ignore,
                                    load_counts, replace_tenants, upsert_all_except,
                                    upsert_columns, write_tenant_partitions)
from mosaico.operators.storage import (append_load, current_versions, new_version, path_exists,
                                       publish, replace_together, staging_folder)
from mosaico.plans import exams as exams_plan
from mosaico.plans import ledger as ledger_plan
from mosaico.plans import patients as patients_plan
from mosaico.plans import teleradiology as tele_plan
from mosaico.plans import tickets as tickets_plan
from mosaico.plans import vaccinations as vacc_plan
from mosaico.plans import visits as visits_plan
from mosaico.plans.privacy import honour_erasures
from mosaico.schemas import (EXAMS_KEY, EXAMS_OUT, LEDGER_KEY, LEDGER_OUT, PATIENTS_KEY,
                             PATIENTS_OUT, TELERADIOLOGY_KEY, TELERADIOLOGY_OUT, TICKET_FIELDS_KEY,
                             TICKET_FIELDS_OUT, TICKETS_KEY, TICKETS_OUT, VACCINATIONS_OUT,
                             VISITS_KEY, VISITS_OUT)
from mosaico.session import new_run_dir
from mosaico.sources.tables import Sources

AUDIT_SCHEMA = T.StructType([
    T.StructField("ds_table", T.StringType()), T.StructField("dt_load", T.TimestampNTZType()),
    T.StructField("cd_empresa", T.IntegerType()), T.StructField("ds_mode", T.StringType()),
    *[T.StructField(n, T.LongType()) for n in
      ("n_before", "n_batch", "n_inserted", "n_matched", "n_removed", "n_after")]])


# The name of a load that reads every extract whole.
FULL_LOAD = "full"
KEY_RANGE = "key_range"
KEYS_PER_RANGE = 1_000_000


@dataclass(frozen=True)
class TableSpec:
    """A warehouse table: name, schema, load key and how a key match merges."""
    name: str
    schema: T.StructType
    keys: tuple[str, ...]
    merge: Callable[[DataFrame, DataFrame], DataFrame]
    tenant_col: str | None = "cd_empresa"
    update_cols: tuple[str, ...] = field(default=())
    # Insert-only tables never change an existing row: loads append new keys.
    insert_only: bool = False
    order: tuple[str, ...] = field(default=())
    # Upserted tables lie in ranges of this column, a number that few rows share.
    range_of: str | None = None
    # How the table knows a patient, and what goes when the patient is erased: these
    # columns, or the whole row.
    person_key: tuple[str, ...] = field(default=())
    person_cols: tuple[str, ...] = field(default=())


def _upsert(keys, cols):
    return lambda t, b: upsert_columns(t, b, keys, cols)


VISITS = TableSpec("atendimentos", VISITS_OUT, VISITS_KEY, _upsert(VISITS_KEY, ["cd_paciente"]),
                   update_cols=("cd_paciente",), person_key=("cd_empresa", "cd_paciente"),
                   person_cols=("cd_paciente",))
EXAMS = TableSpec("exames", EXAMS_OUT, EXAMS_KEY,
                  lambda t, b: insert_ignore(t, b, EXAMS_KEY, ["ds_material", "ds_lote"]),
                  insert_only=True, order=("ds_material", "ds_lote"))
PATIENTS = TableSpec("pacientes", PATIENTS_OUT, PATIENTS_KEY,
                     _upsert(PATIENTS_KEY, ["ds_paciente"]), update_cols=("ds_paciente",),
                     person_key=("cd_empresa", "cd_paciente"))
TELERADIOLOGY = TableSpec("teleradiologia", TELERADIOLOGY_OUT, TELERADIOLOGY_KEY,
                          lambda t, b: upsert_all_except(t, b, TELERADIOLOGY_KEY, ["cd_empresa"]),
                          tenant_col=None, range_of="cd_exame", person_key=("cd_exame",),
                          person_cols=("paciente",))
LEDGER = TableSpec("lancamentos", LEDGER_OUT, LEDGER_KEY,
                   _upsert(LEDGER_KEY, ["ds_conta", "nr_realizado"]), tenant_col=None,
                   update_cols=("ds_conta", "nr_realizado"), range_of="cd_pagamento")
VACCINATIONS = TableSpec("vacina_facil", VACCINATIONS_OUT, (), lambda t, b: b, tenant_col=None,
                         person_key=("cd_paciente",),
                         person_cols=("ds_paciente", "cd_paciente", "dt_nascimento"))
TICKETS = TableSpec("chamados", TICKETS_OUT, TICKETS_KEY,
                    lambda t, b: insert_ignore(t, b, TICKETS_KEY), tenant_col=None,
                    insert_only=True)
TICKET_FIELDS = TableSpec("chamados_campos", TICKET_FIELDS_OUT, TICKET_FIELDS_KEY,
                          lambda t, b: insert_ignore(t, b, TICKET_FIELDS_KEY), tenant_col=None,
                          insert_only=True)


# -- table access ----------------------------------------------------------------

def table_path(warehouse: str, name: str) -> str:
    return f"{warehouse.rstrip('/')}/{name}"


table_exists = path_exists


def table_folder(spark: SparkSession, warehouse: str, spec: TableSpec) -> str:
    """Where the table's rows lie now: its current version, if it has versions."""
    return current_versions(spark, warehouse).get(spec.name) or table_path(warehouse, spec.name)


def read_table(spark: SparkSession, warehouse: str, spec: TableSpec) -> DataFrame:
    """The table's rows in schema order; an empty frame if it was never written."""
    path = table_folder(spark, warehouse, spec)
    if not table_exists(spark, path):
        return spark.createDataFrame([], spec.schema)
    return spark.read.schema(spec.schema).parquet(path).select(*spec.schema.names)


def quarantine(spark: SparkSession, warehouse: str, table: str, rejects: DataFrame,
               load: str) -> None:
    """Keep the rows that one load rejected, with their reason. Repeating the load
    replaces them."""
    rejects.write.mode("overwrite").parquet(table_path(warehouse, f"quarantine/{table}/load={load}"))


def read_quarantine(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    """Everything rejected for a table. A record that several loads rejected for
    the same reason is there once."""
    return spark.read.parquet(table_path(warehouse, f"quarantine/{table}")).drop("load").distinct()


def quarantine_null_keys(spark: SparkSession, warehouse: str, spec: TableSpec, rejects: DataFrame,
                         load: str) -> None:
    """Keep rows without a load key. There are hardly ever any, and then no folder."""
    table = f"{spec.name}_sem_chave"
    known = table_exists(spark, table_path(warehouse, f"quarantine/{table}/load={load}"))
    if known or not rejects.isEmpty():
        quarantine(spark, warehouse, table, rejects, load)


def _null_key(keys: Sequence[str]):
    if not keys:
        return F.lit(False)
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])


def stage_batch(spark: SparkSession, batch: DataFrame, spec: TableSpec, run: str
                ) -> tuple[DataFrame, DataFrame]:
    """Compute the batch once into the run folder and split it into loadable
    rows and NULL-key rejects; every later step of the load reads this copy."""
    staged_path = f"{run}/batch"
    batch.select(*spec.schema.names).withColumn("_null_key", _null_key(spec.keys)) \
        .write.parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    loadable = staged.where(~F.col("_null_key")).drop("_null_key")
    rejected = staged.where(F.col("_null_key")).drop("_null_key") \
        .withColumn("ds_reason", F.lit("null key"))
    return loadable, rejected


# -- tenant tables ------------------------------------------------------------------

def load_tenant_table(spark: SparkSession, warehouse: str, spec: TableSpec, batch: DataFrame,
                      registry: DataFrame, load: str = FULL_LOAD) -> DataFrame:
    """Apply ``batch`` to a tenant table, each tenant by its registered mode.

    'replace' tenants with batch rows end with exactly those rows, 'merge'
    tenants are merged by ``spec.merge``, tenants without batch rows are left
    alone (an empty extract never clears a tenant). Returns this load's
    per-tenant audit, which is also appended to the warehouse's audit table.
    """
    path = table_path(warehouse, spec.name)
    exists = table_exists(spark, path)
    audit_path = table_path(warehouse, f"load_audit/{spec.name}/run={uuid.uuid4().hex}")
    with staging_folder(spark, f"load-{spec.name}") as run:
        batch, rejected = stage_batch(spark, batch, spec, run)
        quarantine_null_keys(spark, warehouse, spec, rejected, load)
        modes = registry.select(F.col("tenant_id").alias("cd_empresa"), "ds_mode")

        # Only tenants present in the batch change. Their ids are a small, bounded
        # set; filtering the table by them prunes every other tenant's partition at
        # file listing, so neither the audit nor the merge reads untouched tenants.
        target = whole = read_table(spark, warehouse, spec)
        if exists:
            touched = [r[0] for r in batch.select("cd_empresa").distinct().collect()]
            target = whole.where(F.col("cd_empresa").isin(touched))
            whole = whole.where(~F.col("cd_empresa").isin(touched))
        # The audit describes the table as it is before the load, so it is
        # written before anything is replaced.
        counts = load_counts(target, batch, modes, spec.keys).unionByName(untouched_counts(whole, modes))
        (counts.select(F.lit(spec.name).alias("ds_table"),
                       F.localtimestamp().cast("timestamp_ntz").alias("dt_load"), "*")
         .to(AUDIT_SCHEMA).coalesce(1).write.parquet(audit_path))

        if exists and spec.insert_only:
            _insert_by_mode(spark, path, target, batch, modes, spec, run)
        elif exists:
            result = apply_tenant_modes(target, batch, modes, spec.keys, spec.update_cols)
            write_tenant_partitions(spark, result.select(*spec.schema.names), path, f"{run}/result")
        else:
            # Nothing to merge with: the batch is the table. Large tenants are
            # spread over several tasks and files.
            first = first_per_key(batch, spec.keys, list(spec.order)) if spec.insert_only else batch
            (first.select(*spec.schema.names).hint("rebalance", "cd_empresa").write
             .partitionBy("cd_empresa").parquet(path))
    return spark.read.schema(AUDIT_SCHEMA).parquet(audit_path)


def untouched_counts(rows: DataFrame, modes: DataFrame) -> DataFrame:
    """Audit rows of tenants that a load leaves alone. Nothing but the partition
    column is asked for, so the row counts come from the files' footers."""
    none = F.lit(0).cast("bigint")
    counted = rows.groupBy("cd_empresa").agg(F.count("*").alias("n_before")).join(modes, "cd_empresa", "left")
    return counted.select("cd_empresa", "ds_mode", "n_before", none.alias("n_batch"), none.alias("n_inserted"),
                          none.alias("n_matched"), none.alias("n_removed"), F.col("n_before").alias("n_after"))


def load_history(spark: SparkSession, warehouse: str, spec: TableSpec) -> DataFrame:
    """Every load of a tenant table, numbered from 1, with each tenant's rows before
    and after it, as the loads themselves recorded them."""
    path = table_path(warehouse, f"load_audit/{spec.name}")
    audit = spark.read.schema(AUDIT_SCHEMA).parquet(path)
    # One row for each load and tenant.
    number = F.dense_rank().over(Window.orderBy("dt_load"))
    return (audit.withColumn("nr_load", number).where((F.col("n_before") > 0) | (F.col("n_after") > 0))
            .select("nr_load", "cd_empresa", "ds_mode", "n_before", "n_after"))


def new_keys(target: DataFrame, batch: DataFrame, spec: TableSpec) -> DataFrame:
    """Batch rows whose key is not in the table yet, first per key by the
    table's order: what an insert-only load appends."""
    fresh = first_per_key(batch, spec.keys, list(spec.order))
    return fresh.join(target.select(*spec.keys), list(spec.keys), "left_anti") \
        .select(*spec.schema.names)


def _insert_by_mode(spark: SparkSession, path: str, target: DataFrame, batch: DataFrame,
                    modes: DataFrame, spec: TableSpec, run: str) -> None:
    """Insert-only tenant table: 'replace' tenants with batch rows are rewritten
    from the batch; other tenants get their new keys appended, so a load costs
    the size of the batch, not of the table."""
    b = batch.join(modes, "cd_empresa", "left")
    replace = b.where(F.col("ds_mode") == "replace").drop("ds_mode")
    merge = b.where(F.coalesce(F.col("ds_mode"), F.lit("merge")) != "replace").drop("ds_mode")
    # Both results are staged before the table changes.
    appended = f"{run}/appended"
    new_keys(target.join(merge.select("cd_empresa").distinct(), "cd_empresa", "left_semi"),
             merge, spec).write.parquet(appended)
    reloaded = f"{run}/reloaded"
    first_per_key(replace.select(*spec.schema.names), spec.keys, list(spec.order)) \
        .write.parquet(reloaded)
    (spark.read.schema(spec.schema).parquet(reloaded).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("cd_empresa").parquet(path))
    spark.read.schema(spec.schema).parquet(appended).write.mode("append") \
        .partitionBy("cd_empresa").parquet(path)


def replace_tenant_rows(spark: SparkSession, warehouse: str, spec: TableSpec, batch: DataFrame,
                        tenants: Sequence[int], allow_empty: bool = False) -> None:
    """Replace the named tenants' rows by ``batch``; other tenants stay as they are.
    A named tenant without batch rows is emptied only when ``allow_empty``."""
    path = table_path(warehouse, spec.name)
    named = spark.createDataFrame([(t,) for t in tenants], "cd_empresa int")
    target = read_table(spark, warehouse, spec)
    result = replace_tenants(target, batch.select(*spec.schema.names), "cd_empresa", named,
                             allow_empty)
    result = result.join(named, "cd_empresa", "left_semi")
    with_rows = {r[0] for r in batch.select("cd_empresa").distinct().collect()}
    emptied = [t for t in tenants if t not in with_rows] if allow_empty else []
    with staging_folder(spark, f"staging-{spec.name}") as staging:
        write_tenant_partitions(spark, result.select(*spec.schema.names), path, staging,
                                emptied=emptied)


def _fresh_warehouse(spark: SparkSession) -> str:
    return new_run_dir(spark, "warehouse")


def _without_erased(spark: SparkSession, warehouse: str, src: Sources, spec: TableSpec, batch: DataFrame,
                    source: str | None = None) -> DataFrame:
    return honour_erasures(spark, warehouse, src, batch, spec.person_key, spec.person_cols, source)


def visits_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None
                   ) -> DataFrame:
    """Load the visits of every registered tenant; returns the loaded table."""
    warehouse = warehouse or _fresh_warehouse(spark)
    src = Sources(spark, source_dir)
    dims = Dimensions(src)
    batch = _without_erased(spark, warehouse, src, VISITS, visits_plan.visits_batch(src, dims))
    load_tenant_table(spark, warehouse, VISITS, batch, src.tenants)
    return read_table(spark, warehouse, VISITS)


def exams_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None
                  ) -> DataFrame:
    """Load the exams of every registered tenant; returns the loaded table."""
    warehouse = warehouse or _fresh_warehouse(spark)
    src = Sources(spark, source_dir)
    dims = Dimensions(src)
    load_tenant_table(spark, warehouse, EXAMS, exams_plan.exams_batch(src, dims), src.tenants)
    return read_table(spark, warehouse, EXAMS)


def patients_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None
                     ) -> DataFrame:
    """Load the patients seen at every registered tenant; returns the loaded table."""
    warehouse = warehouse or _fresh_warehouse(spark)
    src = Sources(spark, source_dir)
    dims = Dimensions(src)
    batch = _without_erased(spark, warehouse, src, PATIENTS, patients_plan.patients_batch(src, dims))
    load_tenant_table(spark, warehouse, PATIENTS, batch, src.tenants)
    return read_table(spark, warehouse, PATIENTS)


# -- whole tables -------------------------------------------------------------------

def upsert_table(spark: SparkSession, warehouse: str, spec: TableSpec, batch: DataFrame,
                 load: str = FULL_LOAD, keys_per_range: int = KEYS_PER_RANGE) -> None:
    """Merge ``batch`` into a keyed table; the table is never cleared. Insert-only
    tables get their new keys appended. Others are read and rewritten only in the
    key ranges that the batch touches. ``keys_per_range`` is the table's for good."""
    with staging_folder(spark, f"load-{spec.name}") as run:
        batch, rejected = stage_batch(spark, batch, spec, run)
        quarantine_null_keys(spark, warehouse, spec, rejected, load)
        path = table_folder(spark, warehouse, spec)
        exists = table_exists(spark, path)
        if spec.insert_only:
            new_keys(read_table(spark, warehouse, spec), batch, spec).write.mode("append").parquet(path)
            return

        key_range = F.floor(F.col(spec.range_of) / keys_per_range).alias(KEY_RANGE)
        if not exists:  # nothing to merge with
            (batch.select("*", key_range).hint("rebalance", KEY_RANGE)
             .write.partitionBy(KEY_RANGE).parquet(path))
            return
        touched = [r[0] for r in batch.select(key_range).distinct().collect()]
        stored = spark.read.schema(T.StructType([*spec.schema, T.StructField(KEY_RANGE, T.LongType())])).parquet(path)
        target = stored.where(F.col(KEY_RANGE).isin(touched)).select(*spec.schema.names)
        merged = spec.merge(target, batch).select("*", key_range).hint("rebalance", KEY_RANGE)
        write_tenant_partitions(spark, merged, path, f"{run}/result", KEY_RANGE)


def reload_table(spark: SparkSession, warehouse: str, spec: TableSpec, batch: DataFrame,
                 load: str = FULL_LOAD) -> None:
    """Clear a table without a key, then append ``batch``, repeats kept and columns
    bound by name. Readers see the old rows until the new ones are complete; an
    empty batch leaves them."""
    with staging_folder(spark, f"load-{spec.name}") as staging:
        batch.to(spec.schema).write.parquet(f"{staging}/batch")
        staged = spark.read.schema(spec.schema).parquet(f"{staging}/batch")
        if not staged.isEmpty():  # probed on the staged copy, so the batch runs once
            folder = new_version(warehouse, spec.name)
            append_load(staged, folder, load)
            publish(spark, warehouse, {spec.name: folder})


def teleradiology_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                          source: str = tele_plan.DEFAULT_SOURCE,
                          date_from: dt.date = tele_plan.DEFAULT_FROM,
                          date_to: dt.date = tele_plan.DEFAULT_TO) -> DataFrame:
    """Upsert teleradiology production of one source and window; returns the table."""
    warehouse = warehouse or _fresh_warehouse(spark)
    src = Sources(spark, source_dir)
    batch = tele_plan.teleradiology_batch(src, Dimensions(src), source, date_from, date_to)
    upsert_table(spark, warehouse, TELERADIOLOGY,
                 _without_erased(spark, warehouse, src, TELERADIOLOGY, batch, source))
    return read_table(spark, warehouse, TELERADIOLOGY)


def ledger_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None
                   ) -> DataFrame:
    """Upsert the ledger (each payment read once); returns the table."""
    warehouse = warehouse or _fresh_warehouse(spark)
    src = Sources(spark, source_dir)
    upsert_table(spark, warehouse, LEDGER, ledger_plan.ledger_batch(src, Dimensions(src)))
    return read_table(spark, warehouse, LEDGER)


def vaccinations_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None
                         ) -> DataFrame:
    """Rebuild the vaccination-clinic table; returns the table."""
    warehouse = warehouse or _fresh_warehouse(spark)
    src = Sources(spark, source_dir)
    batch = vacc_plan.vaccinations_batch(src, Dimensions(src))
    reload_table(spark, warehouse, VACCINATIONS,
                 _without_erased(spark, warehouse, src, VACCINATIONS, batch, vacc_plan.DEFAULT_SOURCE))
    return read_table(spark, warehouse, VACCINATIONS)


def load_tickets(spark: SparkSession, warehouse: str, pages: DataFrame, load: str = FULL_LOAD) -> None:
    """Clear and reload the tickets and ticket-fields tables from landed pages,
    together; rejected pages and items go to quarantine. A feed without any
    accepted item leaves both tables as they were."""
    with staging_folder(spark, "ticket-items") as run:
        # Parse the feed once; both tables and the quarantine read the parsed items.
        tickets_plan.feed_items(pages).write.parquet(run)
        items = spark.read.parquet(run)
        quarantine(spark, warehouse, TICKETS.name, tickets_plan.rejected_from_checked(pages, items), load)
        accepted = items.where(F.col("ds_reason").isNull()).select(*tickets_plan.ITEM_ORDER, "item.*")
        if not accepted.isEmpty():
            replace_together(spark, warehouse, {
                TICKETS.name: tickets_plan.tickets_from_items(accepted).to(TICKETS.schema),
                TICKET_FIELDS.name: tickets_plan.ticket_fields_from_items(accepted).to(TICKET_FIELDS.schema)})


def tickets_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None
                    ) -> DataFrame:
    """Reload the tickets tables from the landed pages; returns the tickets table."""
    warehouse = warehouse or _fresh_warehouse(spark)
    load_tickets(spark, warehouse, Sources(spark, source_dir).ticket_pages)
    return read_table(spark, warehouse, TICKETS)


def ticket_fields_refresh(spark: SparkSession, source_dir: str, warehouse: str | None = None
                          ) -> DataFrame:
    """Reload the tickets tables from the landed pages; returns the fields table."""
    warehouse = warehouse or _fresh_warehouse(spark)
    load_tickets(spark, warehouse, Sources(spark, source_dir).ticket_pages)
    return read_table(spark, warehouse, TICKET_FIELDS)


# -- quarantine reports ---------------------------------------------------------------

def _quarantined(spark: SparkSession, name: str, rows: DataFrame) -> DataFrame:
    warehouse = _fresh_warehouse(spark)
    quarantine(spark, warehouse, name, rows, FULL_LOAD)
    return read_quarantine(spark, warehouse, name)


def visits_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source visits the load skips, with the first failing check, as written
    to the visits quarantine."""
    src = Sources(spark, source_dir)
    return _quarantined(spark, VISITS.name, visits_plan.visit_rejects(src, Dimensions(src)))


def exams_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Source exams the load skips, with the first failing check, as written to
    the exams quarantine."""
    src = Sources(spark, source_dir)
    return _quarantined(spark, EXAMS.name, exams_plan.exam_rejects(src, Dimensions(src)))


def ticket_items_rejected(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed pages and ticket items that cannot be loaded, as written to the
    tickets quarantine."""
    return _quarantined(spark, TICKETS.name,
                        tickets_plan.rejected_items(Sources(spark, source_dir).ticket_pages))
