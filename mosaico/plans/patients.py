"""Warehouse patients: each patient once per tenant where they had a visit.

Plan shape: the set of (patient, tenant) pairs is derived from a narrow
projection of the visits extract and the broadcast room registry, reduced by
a map-side combined distinct; the patients extract collapses copies on its
key and meets those pairs in a semi-join-like inner join (one row per pair).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mosaico.functions.columns import decode_with_default
from mosaico.functions.labels import MARITAL_DEFAULT, MARITAL_STATUS
from mosaico.operators.dims import Dimensions
from mosaico.schemas import PATIENTS_OUT
from mosaico.sources.tables import Sources


def patient_tenants(src: Sources, dims: Dimensions, where: Column | None = None) -> DataFrame:
    """``(ds_source, cd_paciente, cd_empresa)`` for every patient with a visit at a tenant."""
    v = src.visits if where is None else src.visits.where(where)
    rooms = dims.room_tenants().select("ds_source", "cd_sala", "cd_empresa")
    return (v.select("ds_source", "cd_paciente", "cd_sala").where(F.col("cd_paciente").isNotNull())
            .join(rooms, ["ds_source", "cd_sala"])
            .select("ds_source", "cd_paciente", F.col("cd_empresa").cast("int"))
            .distinct())


def patients_batch(src: Sources, dims: Dimensions, where: Column | None = None) -> DataFrame:
    # Partition by the record key once: the copy-collapsing aggregate and the
    # join with the (patient, tenant) pairs both reuse that partitioning.
    p = src.patients.repartition("ds_source", "cd_paciente").distinct()
    j = p.join(patient_tenants(src, dims, where), ["ds_source", "cd_paciente"])
    return (j.withColumn("ds_civil", decode_with_default("ds_civil", MARITAL_STATUS,
                                                          MARITAL_DEFAULT))
            .select(*PATIENTS_OUT.names))
