"""Reference SQL (DuckDB dialect) stating what the teleradiology and audit-log
lookup queries return. The lookups are written as correlated subqueries, the
way the question is naturally asked; the Spark plans decorrelate them."""

_REQUESTS = """
SELECT DISTINCT e.ds_source, e.cd_exame, e.dt_assinado,
  CAST(v.dt_data AS TIMESTAMP) + to_seconds(v.dt_hora) AS dt_pedido
FROM (SELECT DISTINCT ds_source, cd_exame, cd_atendimento, dt_assinado FROM exams) e
JOIN (SELECT DISTINCT ds_source, cd_atendimento, dt_data, dt_hora FROM visits) v
  ON v.ds_source = e.ds_source AND v.cd_atendimento = e.cd_atendimento
"""

EXAM_FIRST_SIGNATURE = f"""
WITH r AS ({_REQUESTS}),
s AS (
  SELECT r.*, (SELECT l.dt_log FROM audit_log l
               WHERE l.ds_source = r.ds_source AND l.ds_field = 'dt_assinado'
                 AND l.cd_key = r.cd_exame AND l.ds_after IS NOT NULL
                 AND l.dt_log > r.dt_pedido
               ORDER BY l.ds_after COLLATE "binary", l.dt_log LIMIT 1) AS from_log_ts
  FROM r)
SELECT ds_source, cd_exame, dt_pedido, coalesce(from_log_ts, dt_assinado) AS dt_primeira_assinatura,
  from_log_ts IS NOT NULL AS from_log
FROM s
"""

EXAM_INTEGRATION_TIME = """
SELECT e.ds_source, e.cd_exame, min(l.dt_log) AS dt_integracao, count(l.cd_log) AS n_inserts
FROM (SELECT DISTINCT ds_source, cd_exame FROM exams) e
LEFT JOIN audit_log l ON l.ds_source = e.ds_source AND l.cd_key = e.cd_exame
  AND l.ds_table = 'atendimentos' AND l.ds_operation = 'INSERT'
GROUP BY e.ds_source, e.cd_exame
"""

TELERADIOLOGY_REFRESH = """
WITH v AS (SELECT DISTINCT * FROM visits WHERE ds_source = 'D'
           AND dt_data BETWEEN DATE '2019-01-01' AND DATE '2022-12-31'
           AND nr_controle IS NOT NULL),
e AS (SELECT DISTINCT * FROM exams WHERE ds_source = 'D' AND cd_procedimento IS NOT NULL),
p AS (SELECT DISTINCT ds_source, cd_paciente, ds_paciente FROM patients WHERE ds_source = 'D'),
c AS (SELECT * FROM codes WHERE ds_source = 'D'),
ph AS (SELECT * FROM physicians WHERE ds_source = 'D'),
base AS (
  SELECT s.ds_label AS empresa, v.dt_data AS data, p.ds_paciente AS paciente,
    v.nr_controle AS protocolo, av.ds_label AS aviso, mo.ds_label AS modalidade,
    pr.ds_label AS procedimento, me.ds_medico AS medico_executante,
    mr.ds_medico AS medico_revisor, e.cd_exame, mr.ds_crm_nr AS crm_medico_revisor,
    mr.ds_crm_uf AS crm_uf_med_revisor, me.ds_crm_nr AS crm_medico_executante,
    me.ds_crm_uf AS crm_uf_med_executante,
    CAST(v.dt_data AS TIMESTAMP) + to_seconds(v.dt_hora) AS dthora_pedido_cliente,
    e.dt_assinado AS dt_hora_assinado,
    split_part(co.ds_label, '- ', 2) AS ds_complemento, ah.ds_label AS ds_achado,
    t.tenant_id AS cd_empresa, v.cd_auditor,
    CASE v.nr_score WHEN 1 THEN 'Laudo em Concordancia'
      WHEN 2 THEN 'Correcao do Formato do Laudo' WHEN 3 THEN 'Erro Conceitual Parcial'
      WHEN 4 THEN 'Erro Conceitual Completo' END AS ds_auditoria
  FROM v
  JOIN p ON p.cd_paciente = v.cd_paciente
  JOIN c r ON r.ds_kind = 'sala' AND r.cd_code = v.cd_sala
  JOIN c s ON s.ds_kind = 'empresa' AND s.cd_code = r.cd_parent
  JOIN e ON e.cd_atendimento = v.cd_atendimento
  JOIN ph me ON me.cd_medico = v.cd_medico AND me.sn_clinico
  LEFT JOIN ph mr ON mr.cd_medico = v.cd_revisor
  LEFT JOIN c pr ON pr.ds_kind = 'procedimento' AND pr.cd_code = e.cd_procedimento
  LEFT JOIN c mo ON mo.ds_kind = 'modalidade' AND mo.cd_code = pr.cd_parent
  LEFT JOIN c av ON av.ds_kind = 'aviso' AND av.cd_code = v.nr_aviso
  LEFT JOIN c co ON co.ds_kind = 'complemento' AND co.cd_code = v.cd_complemento
  LEFT JOIN c ah ON ah.ds_kind = 'achado' AND ah.cd_code = e.cd_achado
  LEFT JOIN tenants t ON t.ds_source = 'D' AND t.cd_local = s.cd_code)
SELECT empresa, data, paciente, protocolo, aviso, modalidade, procedimento, medico_executante,
  medico_revisor, cd_exame, crm_medico_revisor, crm_uf_med_revisor, crm_medico_executante,
  crm_uf_med_executante, dthora_pedido_cliente,
  (SELECT min(l.dt_log) FROM audit_log l WHERE l.ds_source = 'D' AND l.cd_key = b.cd_exame
     AND l.ds_table = 'atendimentos' AND l.ds_operation = 'INSERT') AS dthora_integracao_tele,
  coalesce((SELECT l.dt_log FROM audit_log l
            WHERE l.ds_source = 'D' AND l.ds_field = 'dt_assinado' AND l.cd_key = b.cd_exame
              AND l.ds_after IS NOT NULL AND l.dt_log > b.dthora_pedido_cliente
            ORDER BY l.ds_after COLLATE "binary", l.dt_log LIMIT 1),
           dt_hora_assinado) AS dt_primeira_assinatura,
  dt_hora_assinado, ds_complemento, ds_achado, cd_empresa, cd_auditor, ds_auditoria
FROM base b
"""

_MINUTES = ("date_diff('microsecond', dthora_pedido_cliente, dt_primeira_assinatura) / 6e7")

SIGNATURE_TURNAROUND = f"""
WITH t AS ({TELERADIOLOGY_REFRESH})
SELECT cd_empresa, strftime(data, '%Y-%m') AS month, count(*) AS n_exams,
  count({_MINUTES}) AS n_signed, avg({_MINUTES}) AS avg_minutes, max({_MINUTES}) AS max_minutes
FROM t GROUP BY ALL
"""

MODALITY_TURNAROUND = f"""
WITH t AS ({TELERADIOLOGY_REFRESH})
SELECT cd_empresa, modalidade, count(*) AS n_exams, count({_MINUTES}) AS n_signed,
  avg({_MINUTES}) AS avg_minutes, max({_MINUTES}) AS max_minutes
FROM t GROUP BY ALL
"""

_DRIFT = "date_diff('microsecond', dt_hora_assinado, dt_primeira_assinatura) / 6e7"

EXAM_SIGNATURE_DRIFT = f"""
WITH t AS (SELECT *, CASE WHEN {_DRIFT} <> 0 THEN {_DRIFT} END AS drift
           FROM ({TELERADIOLOGY_REFRESH}))
SELECT cd_empresa, strftime(data, '%Y-%m') AS month, count(*) AS n_exams,
  count(drift) AS n_drifted, avg(drift) AS avg_drift_minutes, max(drift) AS max_drift_minutes
FROM t GROUP BY ALL
"""

PHYSICIAN_WORKLOAD = f"""
WITH t AS ({TELERADIOLOGY_REFRESH})
SELECT medico_executante, crm_medico_executante, crm_uf_med_executante,
  strftime(data, '%Y-%m') AS month, count(*) AS n_exams, count(medico_revisor) AS n_reviewed,
  count(ds_auditoria) AS n_audited, count(DISTINCT cd_empresa) AS n_tenants
FROM t GROUP BY ALL
"""

AUDIT_SCORE_SUMMARY = f"""
WITH t AS ({TELERADIOLOGY_REFRESH}),
g AS (SELECT cd_empresa, cd_auditor, ds_auditoria, count(*) AS n_exams
      FROM t WHERE cd_auditor IS NOT NULL GROUP BY ALL)
SELECT cd_empresa, cd_auditor, ds_auditoria, n_exams,
  n_exams / sum(n_exams) OVER (PARTITION BY cd_empresa, cd_auditor) AS share
FROM g
"""

REPORTING_BACKLOG_DAILY = f"""
WITH t AS (SELECT cd_empresa, CAST(dthora_pedido_cliente AS DATE) AS req,
                  CAST(dt_primeira_assinatura AS DATE) AS sig
           FROM ({TELERADIOLOGY_REFRESH}) WHERE dthora_pedido_cliente IS NOT NULL),
span AS (SELECT cd_empresa, min(req) AS lo, max(req) AS hi FROM t GROUP BY cd_empresa),
days AS (SELECT cd_empresa, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day
         FROM span)
SELECT d.cd_empresa, d.day,
  (SELECT count(*) FROM t WHERE t.cd_empresa IS NOT DISTINCT FROM d.cd_empresa
     AND t.req <= d.day AND (t.sig IS NULL OR t.sig > d.day)) AS n_pending,
  (SELECT count(*) FROM t WHERE t.cd_empresa IS NOT DISTINCT FROM d.cd_empresa
     AND t.req = d.day) AS n_requested,
  (SELECT count(*) FROM t WHERE t.cd_empresa IS NOT DISTINCT FROM d.cd_empresa
     AND t.sig = d.day) AS n_signed
FROM days d
"""

# Streaming the audit log in any split ends with exactly the batch lookup.
EXAM_FIRST_SIGNATURE_STREAM = EXAM_FIRST_SIGNATURE
