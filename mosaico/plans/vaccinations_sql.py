"""Reference SQL (DuckDB dialect) stating what the vaccination queries return."""

VACCINATIONS_REFRESH = """
WITH v AS (SELECT DISTINCT * FROM visits WHERE ds_source = 'I' AND nr_controle IS NOT NULL),
e AS (SELECT DISTINCT * FROM exams WHERE ds_source = 'I'),
p AS (SELECT DISTINCT * FROM patients WHERE ds_source = 'I'),
c AS (SELECT * FROM codes WHERE ds_source = 'I')
SELECT strftime(v.dt_data, '%Y/%m') AS data_mes, av.ds_label AS ds_aviso,
  pr.ds_label AS ds_procedimento, mo.ds_label AS ds_modalidade, v.nr_controle, v.dt_data,
  p.ds_paciente, v.cd_paciente, p.dt_nascimento, r.ds_label AS ds_sala,
  me.ds_guerra AS ds_med_solicitante, fm.ds_label AS ds_fun_marcacao,
  fr.ds_label AS ds_fun_recepcao, '1' AS nr_qtde, e.nr_vl_particular, v.dt_hora,
  s.ds_label AS ds_empresa
FROM e
JOIN v ON v.cd_atendimento = e.cd_atendimento
JOIN c r ON r.ds_kind = 'sala' AND r.cd_code = v.cd_sala AND r.cd_parent = 21
JOIN c s ON s.ds_kind = 'empresa' AND s.cd_code = r.cd_parent
JOIN physicians me ON me.ds_source = 'I' AND me.cd_medico = v.cd_medico
JOIN p ON p.cd_paciente = v.cd_paciente
JOIN c pl ON pl.ds_kind = 'plano' AND pl.cd_code = e.cd_plano
JOIN c pr ON pr.ds_kind = 'procedimento' AND pr.cd_code = e.cd_procedimento
JOIN c mo ON mo.ds_kind = 'modalidade' AND mo.cd_code = pr.cd_parent
LEFT JOIN c av ON av.ds_kind = 'aviso' AND av.cd_code = v.nr_aviso
LEFT JOIN c fm ON fm.ds_kind = 'funcionario' AND fm.cd_code = v.cd_funcionario_marcacao
LEFT JOIN c fr ON fr.ds_kind = 'funcionario' AND fr.cd_code = v.cd_funcionario_recepcao
"""

VACCINATION_MONTHLY_COUNTS = f"""
SELECT data_mes, ds_procedimento, count(*) AS n_doses, sum(nr_vl_particular) AS total_particular,
  count(DISTINCT cd_paciente) AS n_patients
FROM ({VACCINATIONS_REFRESH}) GROUP BY ALL
"""
