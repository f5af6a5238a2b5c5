"""Erase persons from a loaded warehouse.

A person may be registered at several sites, under other ids. A request for one record
therefore erases all records of the same person. The list of erased records is written
before any table changes, so loads honour it from then on, and an erasure that fails on
the way is finished by running it again.

Tables are rewritten in place, and only the partitions that hold rows of these persons.
Older versions of replaced tables, extracts and streamed change logs are not touched:
their owner has to remove them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mosaico.operators.load import write_tenant_partitions
from mosaico.operators.storage import path_exists, staging_folder
from mosaico.plans import jobs
from mosaico.plans.identity import identity_clusters
from mosaico.plans.privacy import RECORD, erased_folder, keys_of_records, marked, without_marked
from mosaico.plans.teleradiology import DEFAULT_SOURCE as TELERADIOLOGY_SOURCE
from mosaico.plans.vaccinations import DEFAULT_SOURCE as VACCINATIONS_SOURCE
from mosaico.session import written
from mosaico.sources.tables import Sources

PERSON = ["cluster_source", "cluster_id"]
COUNTS = {"n_patients": jobs.PATIENTS, "n_visits": jobs.VISITS, "n_vaccinations": jobs.VACCINATIONS,
          "n_teleradiology": jobs.TELERADIOLOGY}


def records_of_persons(patients: DataFrame, requests: DataFrame) -> DataFrame:
    """Every record of the persons in ``requests``, with ``requested``: whether it was
    named itself. Requests for unknown records name nobody."""
    clusters = written(identity_clusters(patients).select(*RECORD, *PERSON), "persons")
    named = requests.select(*RECORD).distinct().withColumn("requested", F.lit(True))
    persons = clusters.join(named, RECORD).select(*PERSON).distinct()
    return (clusters.join(persons, PERSON).join(named, RECORD, "left")
            .select(*RECORD, F.coalesce("requested", F.lit(False)).alias("requested")))


def erase_persons(spark: SparkSession, warehouse: str, src: Sources, requests: DataFrame, name: str,
                  vaccinations_source: str = VACCINATIONS_SOURCE,
                  teleradiology_source: str = TELERADIOLOGY_SOURCE) -> DataFrame:
    """Erase the persons whose records ``requests`` names (``ds_source``,
    ``cd_paciente``), and account for it: one row per erased record, with its rows
    deleted or cleared in each table. ``name`` stands for this erasure: repeating it
    finishes it and returns the same account."""
    source_of = {jobs.VACCINATIONS.name: vaccinations_source, jobs.TELERADIOLOGY.name: teleradiology_source}
    path = f"{erased_folder(warehouse)}/erasure={name}"
    if not path_exists(spark, f"{path}/_SUCCESS"):
        records = account = written(records_of_persons(src.patients, requests), "erased")
        for column, spec in COUNTS.items():
            known = keys_of_records(records, src, spec.person_key, source_of.get(spec.name))
            rows = jobs.read_table(spark, warehouse, spec).select(*spec.person_key)
            counts = rows.join(known, list(spec.person_key)).groupBy(*RECORD).agg(F.count("*").alias(column))
            account = account.join(counts, RECORD, "left")
        account.fillna(0, list(COUNTS)).write.mode("overwrite").parquet(path)
    account = spark.read.parquet(path)
    for spec in COUNTS.values():
        known = keys_of_records(account.select(*RECORD), src, spec.person_key, source_of.get(spec.name))
        clear_table(spark, warehouse, spec, known)
    return account


def clear_table(spark: SparkSession, warehouse: str, spec: jobs.TableSpec, known: DataFrame) -> None:
    """Rewrite the partitions that hold rows of the records in ``known``."""
    path = jobs.table_folder(spark, warehouse, spec)
    if not path_exists(spark, path):
        return
    part = T.StructField("load", T.StringType())
    if spec.range_of:
        part = T.StructField(jobs.KEY_RANGE, T.LongType())
    elif spec.tenant_col:
        part = spec.schema[spec.tenant_col]
    schema = T.StructType([f for f in spec.schema if f.name != part.name] + [part])
    with staging_folder(spark, f"erase-{spec.name}") as staging:
        known.select(*spec.person_key).write.parquet(f"{staging}/known")
        known = spark.read.parquet(f"{staging}/known")
        rows = marked(spark.read.schema(schema).parquet(path), known, spec.person_key)
        found = (rows.groupBy(part.name).agg(F.count("*").alias("rows"), F.count("_erased").alias("erased"))
                 .where(F.col("erased") > 0).collect())  # one row per partition
        if found:
            emptied = [r[0] for r in found if r.rows == r.erased and not spec.person_cols]
            kept = without_marked(rows.where(F.col(part.name).isin([r[0] for r in found])), spec.person_cols)
            write_tenant_partitions(spark, kept.select(*schema.names).hint("rebalance", part.name), path,
                                    f"{staging}/result", part.name, emptied)
