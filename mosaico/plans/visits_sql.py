"""Reference SQL (DuckDB dialect) stating what the visits queries return.

Each constant is an independent statement of a query's result over the raw
extracts, registered as views under their table names; the tests compare the
Spark plans with them.
"""

# Rooms whose site exists and is a registered tenant.
ROOM_TENANTS = """
SELECT r.ds_source, r.cd_code AS cd_sala, r.ds_label AS ds_sala, s.cd_code AS cd_site,
       s.ds_label AS ds_site, t.tenant_id, t.ds_mode
FROM codes r
JOIN codes s ON s.ds_source = r.ds_source AND s.ds_kind = 'empresa' AND s.cd_code = r.cd_parent
JOIN tenants t ON t.ds_source = r.ds_source AND t.cd_local = s.cd_code
WHERE r.ds_kind = 'sala'
"""

VISITS_REFRESH = f"""
WITH rt AS ({ROOM_TENANTS})
SELECT DISTINCT
  v.cd_atendimento, v.dt_data, v.dt_hora, v.nr_controle,
  strftime(v.dt_agendamento, '%Y-%m-%d %H:%M:%S') AS dt_agendamento,
  rt.tenant_id AS cd_empresa,
  p.ds_medico AS ds_executante,
  a.ds_label AS ds_aviso,
  v.dt_hora_entrada AS entrada, v.dt_hora_senha AS senha, v.dt_hora_ficha AS ficha,
  v.dt_hora_sala00 AS entrada_preparo, v.dt_hora_sala10 AS saida_preparo,
  v.dt_hora_sala01 AS entrada_exame, v.dt_hora_sala02 AS saida_exame,
  v.dt_hora_saida AS saida,
  CASE v.ds_status
    WHEN 1 THEN 'CANCELADO' WHEN 2 THEN 'MARCADO' WHEN 3 THEN 'CONFIRMADO'
    WHEN 4 THEN 'BLOQUEADO' WHEN 5 THEN 'ATENDIDO' WHEN 6 THEN 'ENTREGA RESULTADO'
    WHEN 7 THEN 'MODIFICACAO DADOS' WHEN 8 THEN 'TRANSFERENCIA HORARIO'
    WHEN 9 THEN 'IMPRESSAO FICHA' WHEN 10 THEN 'DIGITACAO LAUDO' WHEN 11 THEN 'RECEPCAO'
    WHEN 12 THEN 'IMPRESSAO LAUDO' WHEN 13 THEN 'IMPRESSAO ETIQUETA' WHEN 14 THEN 'CONGELADO'
    WHEN 15 THEN 'ASSINATURA LAUDO' WHEN 16 THEN 'ASSINATURA PROVISORIA'
    WHEN 17 THEN 'IMPRESSAO PROTOCOLO'
  END AS ds_status,
  v.cd_paciente,
  l.ds_label AS ds_localizacao
FROM visits v
JOIN rt ON rt.ds_source = v.ds_source AND rt.cd_sala = v.cd_sala
JOIN physicians p ON p.ds_source = v.ds_source AND p.cd_medico = v.cd_medico
LEFT JOIN codes a ON a.ds_source = v.ds_source AND a.ds_kind = 'aviso' AND a.cd_code = v.nr_aviso
LEFT JOIN codes l ON l.ds_source = v.ds_source AND l.ds_kind = 'localizacao'
  AND l.cd_code = v.cd_localizacao
WHERE EXISTS (SELECT 1 FROM patients pa
              WHERE pa.ds_source = v.ds_source AND pa.cd_paciente = v.cd_paciente)
"""

VISITS_REJECTS = """
WITH v AS (SELECT DISTINCT ds_source, cd_atendimento, cd_sala, cd_medico, cd_paciente FROM visits),
f AS (
  SELECT v.ds_source, v.cd_atendimento,
    EXISTS (SELECT 1 FROM codes r WHERE r.ds_source = v.ds_source AND r.ds_kind = 'sala'
            AND r.cd_code = v.cd_sala) AS has_room,
    EXISTS (SELECT 1 FROM codes r JOIN codes s ON s.ds_source = r.ds_source
            AND s.ds_kind = 'empresa' AND s.cd_code = r.cd_parent
            WHERE r.ds_source = v.ds_source AND r.ds_kind = 'sala' AND r.cd_code = v.cd_sala)
      AS has_site,
    EXISTS (SELECT 1 FROM codes r JOIN codes s ON s.ds_source = r.ds_source
            AND s.ds_kind = 'empresa' AND s.cd_code = r.cd_parent
            JOIN tenants t ON t.ds_source = s.ds_source AND t.cd_local = s.cd_code
            WHERE r.ds_source = v.ds_source AND r.ds_kind = 'sala' AND r.cd_code = v.cd_sala)
      AS has_tenant,
    EXISTS (SELECT 1 FROM physicians p WHERE p.ds_source = v.ds_source
            AND p.cd_medico = v.cd_medico) AS has_performer,
    EXISTS (SELECT 1 FROM patients p WHERE p.ds_source = v.ds_source
            AND p.cd_paciente = v.cd_paciente) AS has_patient
  FROM v)
SELECT ds_source, cd_atendimento,
  CASE WHEN NOT has_room THEN 'room' WHEN NOT has_site THEN 'site'
       WHEN NOT has_tenant THEN 'tenant' WHEN NOT has_performer THEN 'performer'
       ELSE 'patient' END AS ds_reason
FROM f
WHERE NOT (has_room AND has_site AND has_tenant AND has_performer AND has_patient)
"""

VISITS_LEGACY_BOOKING_TEXT = f"""
WITH rt AS ({ROOM_TENANTS})
SELECT DISTINCT rt.tenant_id AS cd_empresa, v.cd_atendimento,
  strftime(v.dt_agendamento, '%Y-%m-%d %I:%m:%S') AS dt_agendamento_legacy
FROM visits v
JOIN rt ON rt.ds_source = v.ds_source AND rt.cd_sala = v.cd_sala
JOIN physicians p ON p.ds_source = v.ds_source AND p.cd_medico = v.cd_medico
WHERE EXISTS (SELECT 1 FROM patients pa
              WHERE pa.ds_source = v.ds_source AND pa.cd_paciente = v.cd_paciente)
"""

VISIT_MILESTONE_DURATIONS = f"""
WITH v AS ({VISITS_REFRESH})
SELECT cd_empresa, cd_atendimento,
  date_diff('microsecond', entrada, senha) / 1e6 AS s_senha,
  date_diff('microsecond', senha, ficha) / 1e6 AS s_ficha,
  date_diff('microsecond', ficha, entrada_preparo) / 1e6 AS s_preparo_in,
  date_diff('microsecond', entrada_preparo, saida_preparo) / 1e6 AS s_preparo,
  date_diff('microsecond', saida_preparo, entrada_exame) / 1e6 AS s_exame_in,
  date_diff('microsecond', entrada_exame, saida_exame) / 1e6 AS s_exame,
  date_diff('microsecond', saida_exame, saida) / 1e6 AS s_saida,
  date_diff('microsecond', entrada, saida) / 1e6 AS s_total
FROM v
"""

VISIT_DAILY_FLOW = f"""
WITH v AS ({VISITS_REFRESH})
SELECT cd_empresa, dt_data, count(*) AS n_visits, count(DISTINCT cd_paciente) AS n_patients,
  count(saida) AS n_completed,
  avg(date_diff('microsecond', entrada, saida) / 6e7) AS avg_stay_min
FROM v GROUP BY cd_empresa, dt_data
"""

VISIT_STATUS_COUNTS = f"""
WITH v AS ({VISITS_REFRESH}),
g AS (SELECT cd_empresa, ds_status, count(*) AS n_visits FROM v GROUP BY ALL)
SELECT cd_empresa, ds_status, n_visits,
  n_visits / sum(n_visits) OVER (PARTITION BY cd_empresa) AS share
FROM g
"""

ROOM_HOURLY_LOAD = f"""
WITH rt AS ({ROOM_TENANTS}),
v AS (SELECT DISTINCT * FROM visits)
SELECT rt.tenant_id AS cd_empresa, v.cd_sala, rt.ds_sala,
  CAST(floor(v.dt_hora / 3600) AS INTEGER) AS hour, count(*) AS n_visits
FROM v JOIN rt ON rt.ds_source = v.ds_source AND rt.cd_sala = v.cd_sala
GROUP BY ALL
"""

PATIENT_VISIT_SUMMARY = f"""
WITH v AS ({VISITS_REFRESH})
SELECT cd_empresa, cd_paciente, count(*) AS n_visits, min(dt_data) AS first_visit,
  max(dt_data) AS last_visit, count(DISTINCT dt_data) AS n_days
FROM v WHERE cd_paciente IS NOT NULL GROUP BY ALL
"""

PATIENTS_DISTINCT_PER_TENANT = f"""
WITH v AS ({VISITS_REFRESH})
SELECT cd_empresa, count(*) AS n_visits, count(DISTINCT cd_paciente) AS n_patients
FROM v GROUP BY ALL
"""

VISIT_BOOKING_LEAD_DAYS = f"""
WITH v AS ({VISITS_REFRESH}),
x AS (SELECT *, date_diff('day', TRY_CAST(substr(dt_agendamento, 1, 10) AS DATE), dt_data) AS lead
      FROM v)
SELECT cd_empresa, strftime(dt_data, '%Y-%m') AS month, count(*) AS n_visits,
  count(lead) AS n_booked, avg(lead) AS avg_lead_days, CAST(min(lead) AS INTEGER) AS min_lead_days,
  CAST(max(lead) AS INTEGER) AS max_lead_days
FROM x GROUP BY ALL
"""

# Streaming the visits extracts in any split ends with exactly the batch load.
VISITS_STREAM_REFRESH = VISITS_REFRESH
