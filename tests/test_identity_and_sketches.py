"""Queries without a SQL statement: identity clusters against a brute-force
union-find built here, and the approximate reports against exact answers."""

import math
import re
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from mosaico.plans import identity, reports


def _norm(name):
    s = unicodedata.normalize("NFD", name.strip().lower())
    s = "".join(c for c in s if unicodedata.category(c) != "Mn")
    return re.sub(r"\s+", " ", s).strip()


def _cpf(raw):
    if raw is None:
        return None
    d = re.sub(r"[.\- ]", "", raw)
    return d if re.fullmatch(r"[0-9]{11}", d) else None


def _brute_clusters(rows):
    nodes = sorted({(r.ds_source, r.cd_paciente) for r in rows})
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    keys = defaultdict(set)
    for r in rows:
        n = (r.ds_source, r.cd_paciente)
        c = _cpf(r.ds_cpf)
        if c:
            keys["c" + c].add(n)
        if r.dt_nascimento is not None and r.ds_paciente is not None and _norm(r.ds_paciente):
            keys[f"n{r.dt_nascimento}|{_norm(r.ds_paciente)}"].add(n)
    for members in keys.values():
        ms = sorted(members)
        for m in ms[1:]:
            a, b = find(ms[0]), find(m)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comp = defaultdict(list)
    for n in nodes:
        comp[find(n)].append(n)
    out = {}
    for members in comp.values():
        root = min(members)
        for n in members:
            out[n] = (root[0], root[1], len(members))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_identity_clusters_match_union_find(spark, scale):
    d = data_dir(scale)
    patients = spark.read.parquet(f"{d}/patients.parquet").collect()
    want = _brute_clusters(patients)
    got = {(r.ds_source, r.cd_paciente): (r.cluster_source, r.cluster_id, r.cluster_size)
           for r in identity.patient_identity_clusters(spark, d).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_person_visit_summary_matches_brute_force(spark, scale):
    d = data_dir(scale)
    clusters = _brute_clusters(spark.read.parquet(f"{d}/patients.parquet").collect())
    source_of = {r.tenant_id: r.ds_source
                 for r in spark.read.parquet(f"{d}/tenants.parquet").collect()}
    per = defaultdict(list)
    for v in reports._visits(spark, d).collect():
        if v.cd_paciente is None:
            continue
        node = (source_of[v.cd_empresa], v.cd_paciente)
        if node in clusters:
            per[clusters[node][:2]].append((v.cd_empresa, node, v.dt_data))
    want = {k: (len(vs), len({t for t, _, _ in vs}), len({n for _, n, _ in vs}),
                min(x for _, _, x in vs), max(x for _, _, x in vs)) for k, vs in per.items()}
    got = {(r.cluster_source, r.cluster_id): (r.n_visits, r.n_tenants, r.n_records,
                                              r.first_visit, r.last_visit)
           for r in identity.person_visit_summary(spark, d).collect()}
    assert got == want


def test_patients_distinct_approx_within_bound(spark):
    d = data_dir("sf0.01")
    approx = {(r.cd_empresa, r.month): (r.n_visits, r.n_patients_approx)
              for r in reports.patients_distinct_approx(spark, d).collect()}
    exact_df = (reports._visits(spark, d).withColumn("month", F.date_format("dt_data", "yyyy-MM"))
                .groupBy("cd_empresa", "month")
                .agg(F.count("*").alias("n"), F.count_distinct("cd_paciente").alias("p")))
    exact = {(r.cd_empresa, r.month): (r.n, r.p) for r in exact_df.collect()}
    assert set(approx) == set(exact)
    for k, (n, p) in exact.items():
        assert approx[k][0] == n
        assert abs(approx[k][1] - p) <= max(0.05 * p, 2)
