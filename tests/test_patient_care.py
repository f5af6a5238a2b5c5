"""Recalled lots, early repeats, occupancy, table differences and the research
export, on rows made up for these tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.conftest import data_dir
from mosaico.operators.differences import table_differences
from mosaico.functions.labels import MARITAL_DEFAULT, MARITAL_STATUS
from mosaico.operators.history import read_history, record_load
from mosaico.plans import identity, patient_care, research
from mosaico.sources.tables import Sources


def day(n):
    return dt.date(2022, 1, 1) + dt.timedelta(n)


def test_early_repeats(spark):
    ddl = "person string, kind string, day date, cd_empresa int, cd_exame long"
    rows = [("ana", "mr", day(0), 1, 10), ("ana", "mr", day(0), 1, 11), ("ana", "mr", day(30), 2, 12),
            ("ana", "mr", day(61), 1, 13), ("ana", "ct", day(1), 1, 14), ("bia", "mr", day(5), 1, 15),
            ("ana", "mr", day(30), 3, 16), ("ana", "mr", day(62), 1, 17)]
    got = patient_care.early_repeats(spark.createDataFrame(rows, ddl))
    assert {tuple(r) for r in got.collect()} == {(2, 12, 1, 10, 30), (3, 16, 1, 10, 30), (1, 17, 1, 13, 1)}
    r = random.Random(1)
    rows = [(r.choice("ab"), r.choice(["mr", "ct"]), day(r.randint(0, 400)), r.randint(1, 3), i) for i in range(150)]
    want = set()
    for p, k, d, tenant, exam in rows:
        earlier = [((d - d2).days, t2, e2) for p2, k2, d2, t2, e2 in rows if (p2, k2) == (p, k) and 1 <= (d - d2).days <= 30]
        if earlier:
            n, t2, e2 = min(earlier)
            want.add((tenant, exam, t2, e2, n))
    assert {tuple(x) for x in patient_care.early_repeats(spark.createDataFrame(rows, ddl)).collect()} == want


def test_peak_occupancy(spark):
    at = lambda d, h, m=0: dt.datetime(2022, 1, d, h, m)
    ddl = "cd_empresa int, entrada timestamp_ntz, saida timestamp_ntz"
    rows = [(1, at(1, 8), at(1, 9)), (1, at(1, 9), at(1, 10)), (1, at(1, 9), at(3, 12)), (1, at(1, 23), at(2, 1)),
            (1, at(2, 0, 30), at(2, 0, 40)), (1, at(2, 5), at(2, 5)), (1, at(2, 6), None), (1, at(2, 7), at(2, 6)),
            (2, at(1, 8), at(1, 9)), (1, at(3, 12), at(3, 13))]
    got = {tuple(r) for r in patient_care.peak_occupancy(spark.createDataFrame(rows, ddl)).collect()}
    assert got == {(1, dt.date(2022, 1, 1), 2, at(1, 9)), (1, dt.date(2022, 1, 2), 3, at(2, 0, 30)),
                   (1, dt.date(2022, 1, 3), 1, at(3, 12)), (2, dt.date(2022, 1, 1), 1, at(1, 8))}
    r = random.Random(2)
    stays = [(1, s := at(1, 0) + dt.timedelta(minutes=r.randint(0, 4000)), s + dt.timedelta(minutes=r.randint(1, 600)))
             for _ in range(200)]
    want = {}
    for _, t, _ in stays:
        n = sum(a <= t < b for _, a, b in stays)
        want[t.date()] = max(want.get(t.date(), (0, t)), (n, t), key=lambda x: (x[0], -x[1].timestamp()))
    got = patient_care.peak_occupancy(spark.createDataFrame(stays, ddl)).collect()
    assert {r.day: (r.n_peak, r.peak_at) for r in got} == want


def test_differences(spark):
    ddl = "tenant int, id long, a string, b string"
    old = [(1, 1, "x", None), (1, 2, "x", "y"), (1, 3, None, "y"), (2, 1, "x", "y"), (2, 4, "x", "y"), (3, 1, None, None)]
    new = [(1, 1, None, "x"), (1, 2, "x", "Y"), (1, 3, None, "y"), (2, 1, "x", "y"), (2, 5, "x", "y"), (3, 1, None, None)]
    made = lambda rows: spark.createDataFrame(rows, ddl)
    for buckets in (1, 4096):
        got = table_differences(made(old), made(new), ["tenant", "id"], "tenant", buckets).collect()
        assert {(r.tenant, r.id, r.ds_state, tuple(r.stale or ())) for r in got} == {
            (1, 1, "changed", ("a", "b")), (1, 2, "changed", ("b",)), (2, 4, "surplus", ()), (2, 5, "missing", ())}
    assert table_differences(made(old), made(old), ["tenant", "id"], "tenant").count() == 0


def test_research_export_identifies_nobody(spark):
    source = data_dir("sf0.01")
    rows = research.research_exam_export(spark, source, b"made up for the test")
    same = research.research_exam_export(spark, source, b"made up for the test")
    other = research.research_exam_export(spark, source)
    people = lambda df: {r[0] for r in df.select("person").distinct().collect()}
    assert people(rows) == people(same) and not people(rows) & people(other)
    sizes = rows.groupBy("birth_decade", "ds_sexo").agg(F.count_distinct("person").alias("n"))
    assert sizes.agg(F.min("n")).first()[0] >= 5
    assert "made up" not in rows._jdf.queryExecution().toString()


def test_history_keeps_every_version(spark, scratch):
    made = lambda *rows: spark.createDataFrame(rows, "id long, a string")
    loads = [made((1, "x"), (2, None), (3, "z")), made((1, "x"), (2, "y")), made((1, "X"), (2, "y"), (3, "z"))]
    for rows in loads:
        record_load(spark, scratch, "h", rows, ["id"])
    want = {(1, 2, 1, "x"), (3, None, 1, "X"), (1, 1, 2, None), (2, None, 2, "y"), (1, 1, 3, "z"), (3, None, 3, "z")}
    assert {tuple(r) for r in read_history(spark, scratch, "h").collect()} == want
    assert record_load(spark, scratch, "h", loads[-1], ["id"]) == 4
    assert {tuple(r) for r in read_history(spark, scratch, "h").collect()} == want


def test_person_master_takes_the_latest_value_of_each_detail(spark):
    source = data_dir("odd")
    src = Sources(spark, source)
    last = {}
    for r in src.visits.collect():
        key = (r.ds_source, r.cd_paciente)
        last[key] = max(last.get(key, r.dt_data), r.dt_data)
    person = {(r.ds_source, r.cd_paciente): (r.cluster_source, r.cluster_id)
              for r in identity.patient_identity_clusters(spark, source).collect()}
    records = {}
    for r in set(src.patients.collect()):
        records.setdefault(person[r.ds_source, r.cd_paciente], []).append(r)
    got = {(r.cluster_source, r.cluster_id): r for r in identity.person_master(spark, source).collect()}
    assert set(got) == set(records) and max(len(x) for x in records.values()) > 1
    digits = lambda c: (lambda d: d if len(d) == 11 and d.isdigit() else None)((c or "").translate({46: "", 45: "", 32: ""}))
    for key, of in records.items():
        of.sort(key=lambda r: ((r.ds_source, r.cd_paciente) not in last,
                               -last.get((r.ds_source, r.cd_paciente), dt.date.min).toordinal(), r.ds_source, r.cd_paciente))
        first = lambda values: next((v for v in values if v is not None), None)
        row, cpfs = got[key], [digits(r.ds_cpf) for r in of]
        assert row.n_records == len(of) and row.ds_cpf == first(cpfs)
        for c in ("ds_paciente", "dt_nascimento", "ds_sexo", "nr_peso", "nr_altura", "ds_cidade", "ds_estado", "ds_profissao"):
            assert row[c] == first(r[c] for r in of)
        assert row.ds_civil == MARITAL_STATUS.get(first(r.ds_civil for r in of), MARITAL_DEFAULT)
        assert row.conflict == (len({c for c in cpfs if c}) > 1 or len({r.dt_nascimento for r in of} - {None}) > 1)
