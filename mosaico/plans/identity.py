"""Patient identity across source databases.

The same person can be registered in several clinic databases under
different ids. Records are linked when they share a valid tax id (CPF), or
when they have the same birth date and the same normalised name; persons are
the connected components of those links.

Name normalisation (Unicode canonical decomposition with combining marks
dropped) has no built-in Spark expression, so it is a vectorised pandas UDF
over the one name column; everything else is DataFrame work.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from mosaico.functions.columns import cpf_digits, decode_with_default
from mosaico.functions.labels import MARITAL_DEFAULT, MARITAL_STATUS
from mosaico.operators.dims import Dimensions
from mosaico.operators.graph import connected_components
from mosaico.plans.visits import visits_batch
from mosaico.sources.tables import Sources


def normalised_name(names):
    """Column of normalised names, computed by a vectorised pandas UDF.

    The UDF body is a closure built here, so it is shipped to the Python
    workers by value and needs nothing but the standard library there."""
    def normalise(name):
        import re as _re
        import unicodedata as _ud
        s = _ud.normalize("NFD", name.strip().lower())
        s = "".join(ch for ch in s if _ud.category(ch) != "Mn")
        return _re.sub(r"\s+", " ", s).strip()

    @pandas_udf("string")
    def udf(col: pd.Series) -> pd.Series:
        return col.map(normalise, na_action="ignore")

    return udf(names)


def patient_cross_site_matches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tax ids held by patient records in at least two source databases."""
    p = (Sources(spark, source_dir).patients
         .select("ds_source", "cd_paciente", cpf_digits("ds_cpf").alias("cpf"))
         .where(F.col("cpf").isNotNull()).distinct())
    return (p.groupBy("cpf").agg(
        F.count("*").alias("n_records"),
        F.count_distinct("ds_source").alias("n_sources"),
        F.array_sort(F.collect_set("ds_source")).alias("sources"))
        .where(F.col("n_sources") >= 2))


def identity_clusters(patients: DataFrame) -> DataFrame:
    """``(ds_source, cd_paciente, cluster_source, cluster_id, cluster_size)`` for
    every distinct patient record."""
    nodes = patients.select("ds_source", "cd_paciente").distinct()
    # Collapse copies first, so the Python name normaliser sees each record once.
    recs = (patients.select("ds_source", "cd_paciente", "ds_cpf", "dt_nascimento", "ds_paciente")
            .distinct()
            .select("ds_source", "cd_paciente", cpf_digits("ds_cpf").alias("cpf"), "dt_nascimento",
                    normalised_name("ds_paciente").alias("nome")))
    by_cpf = recs.where(F.col("cpf").isNotNull()).select(
        "ds_source", "cd_paciente", F.concat(F.lit("c:"), "cpf").alias("link"))
    by_name = recs.where(F.col("dt_nascimento").isNotNull() & (F.length("nome") > 0)).select(
        "ds_source", "cd_paciente",
        F.concat(F.lit("n:"), F.col("dt_nascimento").cast("string"), F.lit("|"), "nome")
        .alias("link"))
    labels = connected_components(nodes, by_cpf.unionByName(by_name),
                                  ["ds_source", "cd_paciente"])
    sizes = labels.groupBy("label").agg(F.count("*").alias("cluster_size"))
    return labels.join(sizes, "label").select(
        "ds_source", "cd_paciente", F.col("label.ds_source").alias("cluster_source"),
        F.col("label.cd_paciente").alias("cluster_id"), "cluster_size")


def patient_identity_clusters(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every patient record with the person (cluster) it belongs to."""
    return identity_clusters(Sources(spark, source_dir).patients)


def person_visit_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Visits per person across all tenants."""
    src = Sources(spark, source_dir)
    dims = Dimensions(src)
    clusters = identity_clusters(src.patients)
    tenant_source = dims.tenants().select(F.col("tenant_id").alias("cd_empresa"), "ds_source")
    v = (visits_batch(src, dims).where(F.col("cd_paciente").isNotNull())
         .select("cd_empresa", "cd_paciente", "dt_data")
         .join(tenant_source, "cd_empresa")
         .join(clusters, ["ds_source", "cd_paciente"]))
    return v.groupBy("cluster_source", "cluster_id").agg(
        F.count("*").alias("n_visits"), F.count_distinct("cd_empresa").alias("n_tenants"),
        F.count_distinct("ds_source", "cd_paciente").alias("n_records"),
        F.min("dt_data").alias("first_visit"), F.max("dt_data").alias("last_visit"))


DETAILS = ("ds_paciente", "dt_nascimento", "cpf", "ds_sexo", "ds_civil", "nr_peso", "nr_altura",
           "ds_cidade", "ds_estado", "ds_profissao")


def person_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """One record per person. Each detail comes from the record visited last that has
    it, so a row may combine several records; ``conflict`` marks persons whose
    records disagree on the tax id or the birth date.

    Every detail is the minimum of (rank, value) over the person's records, which
    Spark combines before it shuffles, however many records a person has."""
    src = Sources(spark, source_dir)
    key = ["ds_source", "cd_paciente"]
    last = (src.visits.where(F.col("cd_paciente").isNotNull()).groupBy(*key)
            .agg(F.max(F.unix_date("dt_data")).alias("last_visit")))
    records = (src.patients.withColumn("cpf", cpf_digits("ds_cpf")).select(*key, *DETAILS).distinct()
               .join(last, key, "left")
               .join(identity_clusters(src.patients).drop("cluster_size"), key))
    rank = [F.col("last_visit").isNull().alias("never"), (-F.col("last_visit")).alias("latest"), *key]
    first = lambda c: F.min(F.when(F.col(c).isNotNull(), F.struct(*rank, F.col(c).alias("value"))))["value"]
    differs = lambda c: F.coalesce(F.min(c) != F.max(c), F.lit(False))
    found = records.groupBy("cluster_source", "cluster_id").agg(
        F.count("*").alias("n_records"), *[first(c).alias(c) for c in DETAILS],
        (differs("cpf") | differs("dt_nascimento")).alias("conflict"))
    return found.select(
        "cluster_source", "cluster_id", "n_records", "ds_paciente", "dt_nascimento", F.col("cpf").alias("ds_cpf"),
        "ds_sexo", decode_with_default("ds_civil", MARITAL_STATUS, MARITAL_DEFAULT).alias("ds_civil"),
        "nr_peso", "nr_altura", "ds_cidade", "ds_estado", "ds_profissao", "conflict")
