"""Declared schemas of the clinic extracts and of the warehouse tables.

Every source is read against its declared schema (never inferred), and every
warehouse table is bound to its target schema by column name.
"""

from __future__ import annotations

import re

from pyspark.sql import types as T

_SIMPLE = {"int": T.IntegerType(), "bigint": T.LongType(), "string": T.StringType(),
           "boolean": T.BooleanType(), "date": T.DateType(), "double": T.DoubleType(),
           "timestamp_ntz": T.TimestampNTZType()}


def _type(name: str) -> T.DataType:
    m = re.fullmatch(r"decimal\((\d+),\s*(\d+)\)", name)
    return T.DecimalType(int(m[1]), int(m[2])) if m else _SIMPLE[name]


def _schema(spec: str) -> T.StructType:
    """``"a int, b decimal(18,2)"`` as a StructType of nullable fields."""
    fields = [f.split(None, 1) for f in re.split(r",\s*(?![^()]*\))", spec.strip())]
    return T.StructType([T.StructField(n, _type(t.strip())) for n, t in fields])


MILESTONES = ("dt_hora_entrada", "dt_hora_senha", "dt_hora_ficha", "dt_hora_sala00",
              "dt_hora_sala10", "dt_hora_sala01", "dt_hora_sala02", "dt_hora_saida")

SOURCES: dict[str, T.StructType] = {
    "tenants": _schema("tenant_id int, ds_source string, cd_local int, ds_mode string"),
    "codes": _schema("ds_source string, ds_kind string, cd_code bigint, ds_label string, "
                     "cd_parent bigint, sn_flag boolean"),
    "physicians": _schema("cd_medico bigint, ds_source string, ds_medico string, ds_guerra string, "
                          "ds_crm_nr string, ds_crm_uf string, sn_clinico boolean"),
    "patients": _schema("cd_paciente bigint, ds_source string, ds_paciente string, "
                        "dt_nascimento date, ds_cpf string, ds_sexo string, ds_civil string, "
                        "nr_peso decimal(18,2), nr_altura decimal(18,2), ds_cidade string, "
                        "ds_estado string, ds_profissao string"),
    "visits": _schema("cd_atendimento bigint, ds_source string, cd_paciente bigint, cd_sala bigint, "
                      "cd_medico bigint, cd_revisor bigint, cd_auditor bigint, "
                      "cd_localizacao bigint, cd_complemento bigint, "
                      "cd_funcionario_marcacao bigint, cd_funcionario_recepcao bigint, "
                      "nr_aviso bigint, nr_controle bigint, nr_score int, ds_status int, "
                      "dt_data date, dt_hora int, dt_agendamento timestamp_ntz, "
                      + ", ".join(f"{m} timestamp_ntz" for m in MILESTONES)),
    "exams": _schema("cd_exame bigint, ds_source string, cd_atendimento bigint, "
                     "cd_procedimento bigint, cd_medico bigint, cd_plano bigint, cd_achado bigint, "
                     "dt_assinado timestamp_ntz, nr_vl_co decimal(18,2), nr_vl_hm decimal(18,2), "
                     "nr_vl_mf decimal(18,2), nr_vl_ct decimal(18,2), nr_vl_md decimal(18,2), "
                     "nr_vl_particular decimal(18,2), nr_vl_convenio decimal(18,2)"),
    "stock_use": _schema("cd_exame bigint, ds_source string, cd_material bigint, ds_lote string"),
    "signed_reports": _schema("cd_laudo bigint, ds_source string, dt_assinado timestamp_ntz"),
    "audit_log": _schema("cd_log bigint, ds_source string, cd_key bigint, ds_table string, "
                         "ds_operation string, ds_field string, ds_after string, "
                         "dt_log timestamp_ntz"),
    "ledger_entries": _schema("cd_lancamento bigint, cd_fornecedor bigint, cd_conta bigint, "
                              "cd_empresa bigint, ds_historico string"),
    "payments": _schema("cd_pagamento bigint, cd_lancamento bigint, cd_forma bigint, "
                        "dt_lancamento date, dt_realizacao date, nr_realizado decimal(18,2)"),
    "ticket_pages": _schema("page int, dt_fetch timestamp_ntz, body string"),
}

VISITS_OUT = _schema(
    "cd_atendimento bigint, dt_data date, dt_hora int, nr_controle bigint, dt_agendamento string, "
    "cd_empresa int, ds_executante string, ds_aviso string, entrada timestamp_ntz, "
    "senha timestamp_ntz, ficha timestamp_ntz, entrada_preparo timestamp_ntz, "
    "saida_preparo timestamp_ntz, entrada_exame timestamp_ntz, saida_exame timestamp_ntz, "
    "saida timestamp_ntz, ds_status string, cd_paciente bigint, ds_localizacao string")
VISITS_KEY = ("cd_empresa", "cd_atendimento")

EXAMS_OUT = _schema(
    "cd_atendimento bigint, cd_exame bigint, ds_convenio string, ds_modalidade string, "
    "ds_procedimento string, ds_solicitante string, ds_crm_solicitante string, "
    "nr_vl_co decimal(18,2), nr_vl_hm decimal(18,2), nr_vl_mf decimal(18,2), "
    "nr_vl_ct decimal(18,2), nr_vl_md decimal(18,2), nr_vl_particular decimal(18,2), "
    "nr_vl_convenio decimal(18,2), cd_empresa int, ds_material string, ds_lote string")
EXAMS_KEY = ("cd_exame", "cd_empresa")

PATIENTS_OUT = _schema(
    "cd_paciente bigint, ds_paciente string, dt_nascimento date, ds_cpf string, ds_sexo string, "
    "ds_civil string, nr_peso decimal(18,2), nr_altura decimal(18,2), ds_cidade string, "
    "ds_estado string, ds_profissao string, cd_empresa int")
PATIENTS_KEY = ("cd_paciente", "cd_empresa")

VACCINATIONS_OUT = _schema(
    "data_mes string, ds_aviso string, ds_procedimento string, ds_modalidade string, "
    "nr_controle bigint, dt_data date, ds_paciente string, cd_paciente bigint, "
    "dt_nascimento date, ds_sala string, ds_med_solicitante string, ds_fun_marcacao string, "
    "ds_fun_recepcao string, nr_qtde string, nr_vl_particular decimal(18,2), dt_hora int, "
    "ds_empresa string")

TELERADIOLOGY_OUT = _schema(
    "empresa string, data date, paciente string, protocolo bigint, aviso string, "
    "modalidade string, procedimento string, medico_executante string, medico_revisor string, "
    "cd_exame bigint, crm_medico_revisor string, crm_uf_med_revisor string, "
    "crm_medico_executante string, crm_uf_med_executante string, "
    "dthora_pedido_cliente timestamp_ntz, dthora_integracao_tele timestamp_ntz, "
    "dt_primeira_assinatura timestamp_ntz, dt_hora_assinado timestamp_ntz, "
    "ds_complemento string, ds_achado string, cd_empresa int, cd_auditor bigint, "
    "ds_auditoria string")
TELERADIOLOGY_KEY = ("cd_exame",)

LEDGER_OUT = _schema(
    "cd_pagamento bigint, cd_lancamento bigint, dt_lancamento date, dt_realizacao date, "
    "nr_realizado decimal(18,2), ds_grupo string, ds_fornecedor string, ds_forma string, "
    "ds_empresa string, ds_conta string")
LEDGER_KEY = ("cd_lancamento", "cd_pagamento")

# The 30 ticket keys of the helpdesk feed, in table column order.
TICKET_FIELDS = (
    "idchamado", "protocolo", "titulo", "email_cliente", "prioridade", "tempotrabalho",
    "tempoabertura", "data_criacao", "deadline", "nomecliente", "tipochamado",
    "avaliadoproblemaresolvido", "avaliadoatendimento", "avaliacaocomentario",
    "dataprimeiraresposta", "dataencerramento", "ultimasituacao", "dataultimasituacao",
    "sla_inicio", "sla_deadline", "sla_inicializacao_cumprido", "sla_deadline_cumprido",
    "descsituacao", "categoria", "departamento", "atendente", "id_cliente", "status",
    "dataultimostatus", "nomeorganizacao",
)
TICKETS_OUT = T.StructType([T.StructField(f, T.StringType()) for f in TICKET_FIELDS])
TICKETS_KEY = ("idchamado",)
TICKET_FIELDS_OUT = _schema("id string, idchamado string, label string, value string")
TICKET_FIELDS_KEY = ("id", "idchamado")
