"""Erasing persons: every table against the same rows worked out here, one by one, and
the same again after the extracts were loaded anew."""

from collections import Counter

import pytest

from tests.compare import spark_rows
from tests.conftest import data_dir
from mosaico.plans import jobs
from mosaico.plans.erasure import COUNTS, erase_persons
from mosaico.plans.identity import patient_identity_clusters
from mosaico.sources.tables import Sources

LOADS = (jobs.visits_refresh, jobs.patients_refresh, jobs.vaccinations_refresh, jobs.teleradiology_refresh)
CLEARED = {"n_visits": ["cd_paciente"], "n_vaccinations": ["ds_paciente", "cd_paciente", "dt_nascimento"],
           "n_teleradiology": ["paciente"]}


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_persons_are_erased_for_good(spark, scratch, scale):
    source, wh = data_dir(scale), f"{scratch}/wh"
    src = Sources(spark, source)
    for load in LOADS:
        load(spark, source, wh)
    read = lambda: {name: [r.asDict() for r in jobs.read_table(spark, wh, spec).collect()]
                    for name, spec in COUNTS.items()}
    before = read()
    requests = src.patients.where("cd_paciente % 50 = 0")
    account = {(r.ds_source, r.cd_paciente): r for r in erase_persons(spark, wh, src, requests, "first").collect()}

    persons = {(r.ds_source, r.cd_paciente): (r.cluster_source, r.cluster_id)
               for r in patient_identity_clusters(spark, source).collect()}
    asked = {k for k in persons if k[1] is not None and k[1] % 50 == 0}
    gone = {k for k, person in persons.items() if person in {persons[a] for a in asked}}
    assert account.keys() == gone and {k for k, r in account.items() if r.requested} == asked

    site = {r.tenant_id: r.ds_source for r in src.tenants.collect()}
    patient = {(r.ds_source, r.cd_atendimento): r.cd_paciente for r in src.visits.collect()}
    exam = {r.cd_exame: patient.get(("D", r.cd_atendimento)) for r in src.exams.where("ds_source = 'D'").collect()}
    owner = {"n_patients": lambda r: (site[r["cd_empresa"]], r["cd_paciente"]),
             "n_visits": lambda r: (site[r["cd_empresa"]], r["cd_paciente"]),
             "n_vaccinations": lambda r: ("I", r["cd_paciente"]), "n_teleradiology": lambda r: ("D", exam[r["cd_exame"]])}
    want = {}
    for name, rows in before.items():
        counts = Counter(owner[name](r) for r in rows)
        assert {k: r[name] for k, r in account.items()} == {k: counts[k] for k in gone}
        assert scale == "odd" or sum(r[name] for r in account.values()) > 0
        left = [r | dict.fromkeys(CLEARED[name]) if owner[name](r) in gone else r
                for r in rows if name in CLEARED or owner[name](r) not in gone]
        want[name] = Counter(tuple(r.values()) for r in left)
    tables = lambda: {name: Counter(tuple(r.values()) for r in rows) for name, rows in read().items()}
    assert tables() == want

    for load in LOADS:  # the same extracts bring nothing back
        load(spark, source, wh)
    assert tables() == want
    again = erase_persons(spark, wh, src, requests, "first")
    assert spark_rows(again) == Counter(tuple(r) for r in account.values()) and tables() == want
