"""The warehouse loads over a few extracts made up for these tests, against rows
written out by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from mosaico.operators.backlog import daily_backlog
from mosaico.plans import jobs
from mosaico.schemas import SOURCES

DAY = dt.date(2021, 3, 4)
AT = dt.datetime(2021, 3, 4)


def hours(n):
    return AT + dt.timedelta(hours=n)


def code(source, kind, number, label, parent=None, flag=None):
    return dict(ds_source=source, ds_kind=kind, cd_code=number, ds_label=label, cd_parent=parent, sn_flag=flag)


VISIT = dict(ds_source="D", cd_atendimento=1, cd_paciente=1000, cd_sala=100, cd_medico=1, cd_revisor=2, cd_auditor=9,
             cd_complemento=4, cd_localizacao=3, nr_aviso=7, nr_controle=555, nr_score=2, ds_status=5, dt_data=DAY,
             dt_hora=3600, dt_agendamento=dt.datetime(2021, 3, 1, 15, 4, 5), dt_hora_entrada=hours(8),
             dt_hora_saida=hours(10))
EXAM = dict(ds_source="D", cd_exame=11, cd_atendimento=1, cd_procedimento=50, cd_medico=1, cd_plano=70, cd_achado=5,
            dt_assinado=hours(60), nr_vl_particular=Decimal("10.50"))
SHOT = dict(ds_source="I", cd_exame=11, cd_atendimento=1, cd_procedimento=50, cd_plano=70, nr_vl_particular=Decimal(9))

EXTRACTS = {
    "tenants": [dict(tenant_id=1, ds_source="D", cd_local=10, ds_mode="replace"),
                dict(tenant_id=2, ds_source="I", cd_local=21, ds_mode="merge")],
    "codes": [code("D", "empresa", 10, "North"), code("D", "sala", 100, "MR room", 10), code("D", "sala", 101, "Lost", 99),
              code("D", "aviso", 7, "Fasting"), code("D", "localizacao", 3, None), code("D", "material", 90, "Gel"),
              code("D", "material", 91, "Contrast"), code("D", "procedimento", 50, "Knee", 60), code("D", "modalidade", 60, "MR"),
              code("D", "plano", 70, "Gold", 80), code("D", "fornecedor", 80, "Payer"), code("D", "achado", 5, "Normal"),
              code("D", "complemento", 4, "01 - left - knee"),
              code("I", "empresa", 21, "Clinic"), code("I", "sala", 100, "Nurse", 21), code("I", "procedimento", 50, "Flu", 60),
              code("I", "modalidade", 60, "Vaccine"), code("I", "plano", 70, "Own"), code("I", "funcionario", 8, "Clerk"),
              code("A", "fornecedor", 1, "Landlord"), code("A", "conta", 2, "Rent", 3), code("A", "grupo", 3, "Costs", None, True),
              code("A", "conta", 4, "Exams", 5), code("A", "grupo", 5, "Income"), code("A", "empresa", 6, " site "),
              code("A", "forma", 7, "Cash")],
    "physicians": [dict(cd_medico=1, ds_source="D", ds_medico="Dr One", ds_guerra="One", ds_crm_nr="12", ds_crm_uf="SP", sn_clinico=True),
                   dict(cd_medico=2, ds_source="D", ds_medico="Dr Two", ds_guerra="Two", ds_crm_nr="34"),
                   dict(cd_medico=1, ds_source="I", ds_medico="Dr Three", ds_guerra="Three")],
    "patients": [dict(cd_paciente=1000, ds_source="D", ds_paciente=" ANA ", ds_civil="2")] * 2
    + [dict(cd_paciente=1001, ds_source="D", ds_paciente="Bia", ds_civil=" 2"), dict(cd_paciente=1002, ds_source="D"),
       dict(cd_paciente=1000, ds_source="I", ds_paciente="Caio", dt_nascimento=dt.date(1990, 1, 2))],
    "visits": [VISIT, VISIT, VISIT | dict(cd_atendimento=2, cd_sala=101),  # the site of room 101 doesn't exist
               dict(ds_source="D", cd_atendimento=3, cd_paciente=1001, cd_sala=100, cd_medico=2, nr_aviso=8, ds_status=18, dt_data=DAY),
               VISIT | dict(cd_atendimento=4, cd_paciente=None),
               dict(ds_source="I", cd_atendimento=1, cd_paciente=1000, cd_sala=100, cd_medico=1, nr_controle=6, dt_data=DAY,
                    dt_hora=60, cd_funcionario_marcacao=8, cd_funcionario_recepcao=9),
               dict(ds_source="I", cd_atendimento=2, cd_paciente=1000, cd_sala=100, cd_medico=1, dt_data=DAY)],
    "exams": [EXAM, EXAM, EXAM | dict(cd_exame=12, cd_plano=71), EXAM | dict(cd_exame=13, cd_procedimento=None),
              EXAM | dict(cd_exame=14, cd_atendimento=3, cd_medico=2, nr_vl_particular=None),
              SHOT, SHOT | dict(cd_exame=12), SHOT | dict(cd_exame=13, cd_atendimento=2)],
    "stock_use": [dict(cd_exame=11, ds_source="D", cd_material=m, ds_lote=lot)
                  for m, lot in ((90, "L0"), (91, None), (91, "L2"), (91, "L1"), (None, "L"))],
    "signed_reports": [],
    "audit_log": [dict(cd_log=i, ds_source="D", cd_key=11, ds_table=t, ds_operation=op, ds_field=f, ds_after=a, dt_log=hours(h))
                  for i, (t, op, f, a, h) in enumerate([
                      ("atendimentos", "INSERT", None, None, 6), ("atendimentos", "INSERT", None, None, 2),
                      ("laudos", "UPDATE", "dt_assinado", "2021-03-04 00:30:00", 0.5),  # before the request
                      ("laudos", "UPDATE", "dt_assinado", "2021-03-05 10:00:00", 30),
                      ("laudos", "UPDATE", "dt_assinado", "2021-03-05 09:00:00", 40),
                      ("laudos", "UPDATE", "dt_assinado", None, 3)])],
    "ledger_entries": [dict(cd_lancamento=1, cd_fornecedor=1, cd_conta=2, cd_empresa=6),
                       dict(cd_lancamento=2, cd_fornecedor=1, cd_conta=4, cd_empresa=6),
                       dict(cd_lancamento=3, cd_fornecedor=None, cd_conta=4, cd_empresa=6)],
    "payments": [dict(cd_pagamento=1, cd_lancamento=1, cd_forma=7, dt_lancamento=DAY, nr_realizado=Decimal("5.25")),
                 dict(cd_pagamento=2, cd_lancamento=2, cd_forma=8, dt_realizacao=DAY, nr_realizado=Decimal(7)),
                 dict(cd_pagamento=3, cd_lancamento=1), dict(cd_pagamento=4, cd_lancamento=3), dict(cd_pagamento=5, cd_lancamento=9)],
}

EXAM_ROW = dict(cd_atendimento=1, cd_exame=11, ds_convenio="Payer", ds_modalidade="MR", ds_procedimento="Knee",
                ds_solicitante="Dr One", ds_crm_solicitante="12-SP", nr_vl_particular=Decimal("10.50"), cd_empresa=1,
                ds_material="Contrast", ds_lote="L1")
SHOT_ROW = dict(data_mes="2021/03", ds_procedimento="Flu", ds_modalidade="Vaccine", nr_controle=6, dt_data=DAY,
                ds_paciente="Caio", cd_paciente=1000, dt_nascimento=dt.date(1990, 1, 2), ds_sala="Nurse",
                ds_med_solicitante="Three", ds_fun_marcacao="Clerk", nr_qtde="1", nr_vl_particular=Decimal(9), dt_hora=60,
                ds_empresa="Clinic")
PAID = dict(ds_fornecedor="Landlord", ds_empresa=" site ")
TELE_ROW = dict(empresa="North", data=DAY, paciente=" ANA ", protocolo=555, aviso="Fasting", modalidade="MR",
                procedimento="Knee", medico_executante="Dr One", medico_revisor="Dr Two", cd_exame=11,
                crm_medico_revisor="34", crm_medico_executante="12", crm_uf_med_executante="SP",
                dthora_pedido_cliente=hours(1), dthora_integracao_tele=hours(2), dt_primeira_assinatura=hours(40),
                dt_hora_assinado=hours(60), ds_complemento="left ", ds_achado="Normal", cd_empresa=1, cd_auditor=9,
                ds_auditoria="Correcao do Formato do Laudo")

EXPECTED = {  # columns that aren't named are null
    jobs.visits_refresh: [
        dict(cd_atendimento=1, dt_data=DAY, dt_hora=3600, nr_controle=555, dt_agendamento="2021-03-01 15:04:05", cd_empresa=1,
             ds_executante="Dr One", ds_aviso="Fasting", entrada=hours(8), saida=hours(10), ds_status="ATENDIDO", cd_paciente=1000),
        dict(cd_atendimento=3, dt_data=DAY, cd_empresa=1, ds_executante="Dr Two", cd_paciente=1001),
        dict(cd_atendimento=1, dt_data=DAY, dt_hora=60, nr_controle=6, cd_empresa=2, ds_executante="Dr Three", cd_paciente=1000),
        dict(cd_atendimento=2, dt_data=DAY, cd_empresa=2, ds_executante="Dr Three", cd_paciente=1000)],
    jobs.exams_refresh: [
        EXAM_ROW, dict(cd_atendimento=3, cd_exame=14, ds_convenio="Payer", ds_modalidade="MR", ds_procedimento="Knee",
                       ds_solicitante="Dr Two", cd_empresa=1)],
    jobs.patients_refresh: [
        dict(cd_paciente=1000, ds_paciente=" ANA ", ds_civil="CASADO(A)", cd_empresa=1),
        dict(cd_paciente=1001, ds_paciente="Bia", ds_civil="OUTRO(A)", cd_empresa=1),
        dict(cd_paciente=1000, ds_paciente="Caio", dt_nascimento=dt.date(1990, 1, 2), ds_civil="OUTRO(A)", cd_empresa=2)],
    jobs.vaccinations_refresh: [SHOT_ROW, SHOT_ROW],
    jobs.teleradiology_refresh: [
        TELE_ROW, TELE_ROW | dict(cd_exame=12, dthora_integracao_tele=None, dt_primeira_assinatura=hours(60))],
    jobs.ledger_refresh: [
        PAID | dict(cd_pagamento=1, cd_lancamento=1, dt_lancamento=DAY, nr_realizado=Decimal("-5.25"), ds_grupo="Costs",
                    ds_conta="Rent", ds_forma="Cash"),
        PAID | dict(cd_pagamento=2, cd_lancamento=2, dt_realizacao=DAY, nr_realizado=Decimal(7), ds_grupo="Income", ds_conta="Exams"),
        PAID | dict(cd_pagamento=3, cd_lancamento=1, ds_grupo="Costs", ds_conta="Rent")],
}


@pytest.fixture(scope="module")
def extracts(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("extracts")
    for name, rows in EXTRACTS.items():
        schema = SOURCES[name]
        made = spark.createDataFrame([tuple(r.get(c) for c in schema.names) for r in rows], schema)
        made.write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


@pytest.mark.parametrize("load", EXPECTED, ids=lambda f: f.__name__)
def test_load_gives_the_expected_rows(spark, extracts, load):
    found = load(spark, extracts)
    want = [tuple(r.get(c) for c in found.columns) for r in EXPECTED[load]]
    assert not {c for r in EXPECTED[load] for c in r} - set(found.columns)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)


def test_daily_backlog(spark):
    day = lambda n: dt.date(2022, 2, n)
    rows = [("a", day(3), day(5)), ("a", day(3), None), ("a", day(7), day(7)), ("a", day(7), day(1)), ("a", day(8), day(20)),
            ("a", None, day(4)), (None, day(2), None), ("b", None, day(2))]
    items = spark.createDataFrame(rows, "site string, opened date, closed date")
    found = daily_backlog(items, F.col("opened"), F.col("closed"), ["site"]).collect()
    assert {tuple(r) for r in found} == {
        ("a", day(3), 2, 2, 0), ("a", day(4), 2, 0, 0), ("a", day(5), 1, 0, 1), ("a", day(6), 1, 0, 0),
        ("a", day(7), 1, 2, 1), ("a", day(8), 2, 1, 0), (None, day(2), 1, 1, 0)}
    assert daily_backlog(items.limit(0), F.col("opened"), F.col("closed")).count() == 0
