"""Reference SQL (DuckDB dialect) stating what the patients queries return."""

from mosaico.plans.visits_sql import ROOM_TENANTS

PATIENTS_REFRESH = f"""
WITH rt AS ({ROOM_TENANTS}),
pt AS (SELECT DISTINCT v.ds_source, v.cd_paciente, rt.tenant_id
       FROM visits v JOIN rt ON rt.ds_source = v.ds_source AND rt.cd_sala = v.cd_sala),
p AS (SELECT DISTINCT * FROM patients)
SELECT p.cd_paciente, p.ds_paciente, p.dt_nascimento, p.ds_cpf, p.ds_sexo,
  CASE p.ds_civil WHEN '1' THEN 'SOLTEIRO(A)' WHEN '2' THEN 'CASADO(A)'
    WHEN '3' THEN 'DIVORCIADO(A)' WHEN '4' THEN 'DESQUITADO(A)' WHEN '5' THEN 'SEPARADO(A)'
    WHEN '6' THEN 'VIUVO(A)' ELSE 'OUTRO(A)' END AS ds_civil,
  p.nr_peso, p.nr_altura, p.ds_cidade, p.ds_estado, p.ds_profissao, pt.tenant_id AS cd_empresa
FROM p JOIN pt ON pt.ds_source = p.ds_source AND pt.cd_paciente = p.cd_paciente
"""

PATIENT_CROSS_SITE_MATCHES = """
WITH c AS (
  SELECT DISTINCT ds_source, cd_paciente,
    regexp_replace(ds_cpf, '[.\\- ]', '', 'g') AS cpf
  FROM patients),
v AS (SELECT * FROM c WHERE regexp_full_match(cpf, '[0-9]{11}'))
SELECT cpf, count(*) AS n_records, count(DISTINCT ds_source) AS n_sources,
  list_sort(list(DISTINCT ds_source)) AS sources
FROM v GROUP BY cpf HAVING count(DISTINCT ds_source) >= 2
"""

ID_COLLISIONS = """
WITH x AS (
  SELECT DISTINCT 'patient' AS entity, cd_paciente AS id, ds_source FROM patients
  UNION ALL SELECT DISTINCT 'visit', cd_atendimento, ds_source FROM visits
  UNION ALL SELECT DISTINCT 'exam', cd_exame, ds_source FROM exams)
SELECT entity, id, count(*) AS n_sources, list_sort(list(ds_source)) AS sources
FROM x GROUP BY entity, id HAVING count(*) >= 2
"""

DUPLICATE_ROWS_REPORT = """
SELECT 'patients' AS table_name, count(*) AS n_rows,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS n_distinct,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS n_repeated,
  (SELECT count(*) FROM (SELECT DISTINCT ds_source, cd_paciente FROM patients)) AS n_keys
FROM patients
UNION ALL
SELECT 'visits', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM visits)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM visits)),
  (SELECT count(*) FROM (SELECT DISTINCT ds_source, cd_atendimento FROM visits))
FROM visits
UNION ALL
SELECT 'exams', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM exams)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM exams)),
  (SELECT count(*) FROM (SELECT DISTINCT ds_source, cd_exame FROM exams))
FROM exams
UNION ALL
SELECT 'stock_use', count(*), (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_use)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM stock_use)),
  (SELECT count(*) FROM (SELECT DISTINCT ds_source, cd_exame FROM stock_use))
FROM stock_use
UNION ALL
SELECT 'signed_reports', count(*),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM signed_reports)),
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM signed_reports)),
  (SELECT count(*) FROM (SELECT DISTINCT ds_source, cd_laudo FROM signed_reports))
FROM signed_reports
"""
