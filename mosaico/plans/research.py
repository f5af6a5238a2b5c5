"""Exams and findings for research, without anything that identifies a patient.

Ids are replaced by keyed pseudonyms (HMAC-SHA-256), birth dates by decades, and
groups of fewer than five patients are left out. Without the secret nobody can
compute a pseudonym from an id, not even by trying all ids. The secret travels
inside the function that uses it and appears in no query plan or log.
"""

from __future__ import annotations

import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mosaico.operators.dims import Dimensions
from mosaico.operators.relational import join_null_safe
from mosaico.operators.skew import salted_join
from mosaico.plans.exams import exam_rows
from mosaico.session import written
from mosaico.sources.tables import Sources

MIN_PATIENTS = 5
RECORD = ["ds_source", "cd_paciente"]


def pseudonym(record: Column, secret: bytes) -> Column:
    """A name for ``record`` (text) that only holders of ``secret`` can compute."""
    @F.pandas_udf("string")
    def of(records: pd.Series) -> pd.Series:
        import hashlib
        import hmac
        return records.map(lambda r: hmac.new(secret, r.encode(), hashlib.sha256).hexdigest())
    return of(record)


def research_exams(src: Sources, dims: Dimensions, secret: bytes, min_patients: int = MIN_PATIENTS) -> DataFrame:
    """One row per loaded exam of a known patient, but for birth decades and sexes
    with fewer than ``min_patients`` patients among these exams."""
    findings = dims.codes("achado", "cd_achado").select("ds_source", "cd_achado",
                                                        F.col("cd_achado_label").alias("ds_achado"))
    visits = (src.visits.where(F.col("cd_paciente").isNotNull())
              .select("ds_source", "cd_atendimento", "cd_paciente").distinct())
    exams = written(exam_rows(src, dims, extra=["cd_achado"])
                    .select("ds_source", "cd_atendimento", "cd_exame", "cd_empresa", "dt_data", "ds_modalidade",
                            "cd_achado").distinct()
                    .join(visits, ["ds_source", "cd_atendimento"])
                    .join(findings, ["ds_source", "cd_achado"], "left")
                    .select(*RECORD, F.year("dt_data").alias("year"), "ds_modalidade", "ds_achado"), "research-exams")
    decade = (F.floor(F.year("dt_nascimento") / 10) * 10).cast("int")
    patients = (src.patients.select(*RECORD, decade.alias("birth_decade"), "ds_sexo").distinct()
                .join(exams.select(*RECORD).distinct(), RECORD, "left_semi"))
    group = ["birth_decade", "ds_sexo"]
    large = patients.groupBy(*group).agg(F.count("*").alias("_n")).where(F.col("_n") >= min_patients)
    named = (join_null_safe(patients, large, group, "inner")
             .withColumn("person", pseudonym(F.concat_ws(":", *RECORD), secret)))
    return (salted_join(exams, written(named.select(*RECORD, "person", *group), "research-persons"), RECORD)
            .select("person", *group, "year", "ds_modalidade", "ds_achado"))


def research_exam_export(spark: SparkSession, source_dir: str, secret: bytes | None = None) -> DataFrame:
    """Exams for research. Pass the same ``secret`` again to get the same pseudonyms;
    without one, a new secret is drawn that nobody keeps."""
    src = Sources(spark, source_dir)
    return research_exams(src, Dimensions(src), secret or secrets.token_bytes(32))
