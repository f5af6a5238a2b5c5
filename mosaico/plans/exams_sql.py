"""Reference SQL (DuckDB dialect) stating what the exams queries return."""

from mosaico.plans.patients_sql import PATIENTS_REFRESH
from mosaico.plans.visits_sql import ROOM_TENANTS, VISITS_REFRESH

# Exams that load, before one stock row is chosen.
_EXAM_BASE = f"""
WITH rt AS ({ROOM_TENANTS}),
e AS (SELECT DISTINCT * FROM exams),
vt AS (SELECT DISTINCT v.ds_source, v.cd_atendimento, v.dt_data, rt.tenant_id
       FROM visits v JOIN rt ON rt.ds_source = v.ds_source AND rt.cd_sala = v.cd_sala)
SELECT e.ds_source, e.cd_atendimento, e.cd_exame, pay.ds_label AS ds_convenio,
  mo.ds_label AS ds_modalidade, pr.ds_label AS ds_procedimento, ph.ds_medico AS ds_solicitante,
  ph.ds_crm_nr || '-' || ph.ds_crm_uf AS ds_crm_solicitante,
  e.nr_vl_co, e.nr_vl_hm, e.nr_vl_mf, e.nr_vl_ct, e.nr_vl_md, e.nr_vl_particular,
  e.nr_vl_convenio, vt.tenant_id AS cd_empresa, vt.dt_data
FROM e
JOIN vt ON vt.ds_source = e.ds_source AND vt.cd_atendimento = e.cd_atendimento
JOIN codes pr ON pr.ds_source = e.ds_source AND pr.ds_kind = 'procedimento'
  AND pr.cd_code = e.cd_procedimento
JOIN codes mo ON mo.ds_source = e.ds_source AND mo.ds_kind = 'modalidade'
  AND mo.cd_code = pr.cd_parent
JOIN codes pl ON pl.ds_source = e.ds_source AND pl.ds_kind = 'plano' AND pl.cd_code = e.cd_plano
JOIN codes pay ON pay.ds_source = e.ds_source AND pay.ds_kind = 'fornecedor'
  AND pay.cd_code = pl.cd_parent
LEFT JOIN physicians ph ON ph.ds_source = e.ds_source AND ph.cd_medico = e.cd_medico
"""

_STOCK = """
SELECT s.ds_source, s.cd_exame, m.ds_label AS ds_material, s.ds_lote,
  row_number() OVER (PARTITION BY s.ds_source, s.cd_exame
                     ORDER BY m.ds_label ASC NULLS LAST, s.ds_lote ASC NULLS LAST) AS rn
FROM stock_use s
LEFT JOIN codes m ON m.ds_source = s.ds_source AND m.ds_kind = 'material'
  AND m.cd_code = s.cd_material
"""

_COLUMNS = """b.cd_atendimento, b.cd_exame, b.ds_convenio, b.ds_modalidade, b.ds_procedimento,
  b.ds_solicitante, b.ds_crm_solicitante, b.nr_vl_co, b.nr_vl_hm, b.nr_vl_mf, b.nr_vl_ct,
  b.nr_vl_md, b.nr_vl_particular, b.nr_vl_convenio, b.cd_empresa, st.ds_material, st.ds_lote"""

EXAMS_REFRESH = f"""
WITH b AS ({_EXAM_BASE}), st AS ({_STOCK})
SELECT {_COLUMNS}
FROM b LEFT JOIN st ON st.ds_source = b.ds_source AND st.cd_exame = b.cd_exame AND st.rn = 1
"""

EXAMS_REJECTS = f"""
WITH rt AS ({ROOM_TENANTS}),
e AS (SELECT DISTINCT ds_source, cd_exame, cd_atendimento, cd_procedimento, cd_plano FROM exams),
f AS (
  SELECT e.ds_source, e.cd_exame,
    EXISTS (SELECT 1 FROM visits v WHERE v.ds_source = e.ds_source
            AND v.cd_atendimento = e.cd_atendimento) AS has_visit,
    EXISTS (SELECT 1 FROM visits v JOIN rt ON rt.ds_source = v.ds_source AND rt.cd_sala = v.cd_sala
            WHERE v.ds_source = e.ds_source AND v.cd_atendimento = e.cd_atendimento) AS has_tenant,
    EXISTS (SELECT 1 FROM codes p WHERE p.ds_source = e.ds_source AND p.ds_kind = 'procedimento'
            AND p.cd_code = e.cd_procedimento) AS has_proc,
    EXISTS (SELECT 1 FROM codes p JOIN codes m ON m.ds_source = p.ds_source
            AND m.ds_kind = 'modalidade' AND m.cd_code = p.cd_parent
            WHERE p.ds_source = e.ds_source AND p.ds_kind = 'procedimento'
            AND p.cd_code = e.cd_procedimento) AS has_mod,
    EXISTS (SELECT 1 FROM codes p WHERE p.ds_source = e.ds_source AND p.ds_kind = 'plano'
            AND p.cd_code = e.cd_plano) AS has_plan,
    EXISTS (SELECT 1 FROM codes p JOIN codes m ON m.ds_source = p.ds_source
            AND m.ds_kind = 'fornecedor' AND m.cd_code = p.cd_parent
            WHERE p.ds_source = e.ds_source AND p.ds_kind = 'plano'
            AND p.cd_code = e.cd_plano) AS has_payer
  FROM e)
SELECT ds_source, cd_exame,
  CASE WHEN NOT has_visit THEN 'visit' WHEN NOT has_tenant THEN 'tenant'
       WHEN NOT has_proc THEN 'procedure' WHEN NOT has_mod THEN 'modality'
       WHEN NOT has_plan THEN 'plan' ELSE 'payer' END AS ds_reason
FROM f
WHERE NOT (has_visit AND has_tenant AND has_proc AND has_mod AND has_plan AND has_payer)
"""

EXAM_REVENUE_BY_PAYER_MONTH = f"""
WITH b AS ({_EXAM_BASE})
SELECT cd_empresa, ds_convenio, strftime(dt_data, '%Y-%m') AS month, count(*) AS n_exams,
  sum(nr_vl_particular) AS total_particular, sum(nr_vl_convenio) AS total_convenio
FROM (SELECT DISTINCT * FROM b) GROUP BY ALL
"""

MODALITY_MIX_BY_TENANT = f"""
WITH x AS ({EXAMS_REFRESH}),
g AS (SELECT cd_empresa, ds_modalidade, count(*) AS n_exams FROM x GROUP BY ALL)
SELECT cd_empresa, ds_modalidade, n_exams,
  n_exams / sum(n_exams) OVER (PARTITION BY cd_empresa) AS share
FROM g
"""

EXAM_STOCK_USAGE = """
SELECT s.ds_source, s.cd_material, any_value(m.ds_label) AS ds_material, count(*) AS n_rows,
  count(DISTINCT s.cd_exame) AS n_exams, count(DISTINCT s.ds_lote) AS n_lots
FROM stock_use s
LEFT JOIN codes m ON m.ds_source = s.ds_source AND m.ds_kind = 'material'
  AND m.cd_code = s.cd_material
GROUP BY s.ds_source, s.cd_material
"""

EXTRACT_COUNTS = """
WITH v AS (SELECT cd_empresa, count(*) AS n FROM ({visits}) GROUP BY ALL),
e AS (SELECT cd_empresa, count(*) AS n FROM ({exams}) GROUP BY ALL),
p AS (SELECT cd_empresa, count(*) AS n FROM ({patients}) GROUP BY ALL)
SELECT 'visits' AS ds_pipeline, t.tenant_id AS cd_empresa, coalesce(v.n, 0) AS n_rows
FROM tenants t LEFT JOIN v ON v.cd_empresa = t.tenant_id
UNION ALL
SELECT 'exams', t.tenant_id, coalesce(e.n, 0) FROM tenants t LEFT JOIN e ON e.cd_empresa = t.tenant_id
UNION ALL
SELECT 'patients', t.tenant_id, coalesce(p.n, 0) FROM tenants t
LEFT JOIN p ON p.cd_empresa = t.tenant_id
""".format(visits=VISITS_REFRESH, exams=EXAMS_REFRESH, patients=PATIENTS_REFRESH)

# Streaming the exams extracts in any split ends with exactly the batch load.
EXAMS_STREAM_REFRESH = EXAMS_REFRESH
