"""Reference SQL (DuckDB dialect) stating what the patient care queries return."""

from mosaico.plans.visits_sql import VISITS_REFRESH

LOT_RECALL_PATIENTS = """
WITH u AS (
  SELECT DISTINCT s.ds_source, s.cd_material, s.ds_lote, v.cd_paciente, s.cd_exame, v.dt_data
  FROM stock_use s JOIN exams e USING (ds_source, cd_exame)
  JOIN visits v ON v.ds_source = e.ds_source AND v.cd_atendimento = e.cd_atendimento
  WHERE s.ds_lote IS NOT NULL AND v.cd_paciente IS NOT NULL)
SELECT u.ds_source, u.cd_material, u.ds_lote, u.cd_paciente,
  (SELECT any_value(c.ds_label) FROM codes c WHERE c.ds_source = u.ds_source AND c.ds_kind = 'material'
     AND c.cd_code = u.cd_material),
  (SELECT any_value(p.ds_paciente) FROM patients p WHERE p.ds_source = u.ds_source AND p.cd_paciente = u.cd_paciente),
  count(DISTINCT cd_exame), min(dt_data), max(dt_data)
FROM u GROUP BY u.ds_source, u.cd_material, u.ds_lote, u.cd_paciente
"""

VISIT_PEAK_OCCUPANCY = f"""
WITH v AS (SELECT cd_empresa, entrada, saida FROM ({VISITS_REFRESH}) WHERE saida > entrada),
moments AS (SELECT DISTINCT cd_empresa, entrada AS moment FROM v),
n AS (SELECT m.cd_empresa, m.moment, count(*) AS n FROM moments m
      JOIN v ON v.cd_empresa = m.cd_empresa AND v.entrada <= m.moment AND m.moment < v.saida GROUP BY ALL)
SELECT cd_empresa, CAST(moment AS DATE) AS day, n AS n_peak, moment AS peak_at FROM n
QUALIFY row_number() OVER (PARTITION BY cd_empresa, CAST(moment AS DATE) ORDER BY n DESC, moment) = 1
"""
