"""The list of erased patient records, and how loads honour it.

A warehouse keeps the records (source and patient id) that were erased on request.
Every later load of a table with patient data takes them out of its batch, so the same
extracts never bring an erased value back. A warehouse without a list costs a load one
look for its folder.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.operators.storage import path_exists
from mosaico.sources.tables import Sources

ERASED = "pacientes_apagados"
RECORD = ["ds_source", "cd_paciente"]


def erased_folder(warehouse: str) -> str:
    return f"{warehouse.rstrip('/')}/{ERASED}"


def erased_records(spark: SparkSession, warehouse: str) -> DataFrame | None:
    """Every record erased from the warehouse, or None if there never was any."""
    path = erased_folder(warehouse)
    if not path_exists(spark, path):
        return None
    return spark.read.schema("ds_source string, cd_paciente bigint").parquet(path).select(*RECORD).distinct()


def keys_of_records(records: DataFrame, src: Sources, keys: Sequence[str], source: str | None) -> DataFrame:
    """``records`` with the columns ``keys`` by which a table knows them: the tenant
    and the patient id, the exam, or the patient id alone. Tables without a tenant
    in their key hold one ``source``."""
    if "cd_empresa" in keys:
        tenants = src.tenants.select("ds_source", F.col("tenant_id").cast("int").alias("cd_empresa"))
        return records.join(tenants, "ds_source")
    of_source = records.where(F.col("ds_source") == source)
    if "cd_exame" not in keys:
        return of_source
    visits = of_source.join(src.visits.where(F.col("ds_source") == source)
                            .select(*RECORD, "cd_atendimento"), RECORD)
    exams = src.exams.where(F.col("ds_source") == source).select("ds_source", "cd_atendimento", "cd_exame")
    return visits.join(exams, ["ds_source", "cd_atendimento"]).select(*RECORD, "cd_exame").dropDuplicates(["cd_exame"])


def marked(rows: DataFrame, known: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` with ``_erased``, true for those of a record in ``known``. Spark
    splits the rows of a very frequent patient when it joins a long list."""
    return rows.join(known.select(*keys, F.lit(True).alias("_erased")), list(keys), "left")


def without_marked(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Marked rows lose the values in ``columns``; without columns they go."""
    if not columns:
        return rows.where(F.col("_erased").isNull()).drop("_erased")
    cleared = {c: F.when(F.col("_erased").isNull(), F.col(c)) for c in columns}
    return rows.withColumns(cleared).drop("_erased")


def honour_erasures(spark: SparkSession, warehouse: str, src: Sources, batch: DataFrame, keys: Sequence[str],
                    columns: Sequence[str], source: str | None = None) -> DataFrame:
    """A load's ``batch`` without the values of erased records."""
    records = erased_records(spark, warehouse)
    if records is None:
        return batch
    known = keys_of_records(records, src, keys, source)
    return without_marked(marked(batch, known, keys), columns).select(*batch.columns)
