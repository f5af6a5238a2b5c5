"""Reference SQL (DuckDB dialect) stating what the ledger queries return."""

LEDGER_REFRESH = """
WITH c AS (SELECT * FROM codes WHERE ds_source = 'A')
SELECT p.cd_pagamento, p.cd_lancamento, p.dt_lancamento, p.dt_realizacao,
  CASE WHEN g.sn_flag THEN -p.nr_realizado ELSE p.nr_realizado END AS nr_realizado,
  g.ds_label AS ds_grupo, f.ds_label AS ds_fornecedor, fo.ds_label AS ds_forma,
  em.ds_label AS ds_empresa, ct.ds_label AS ds_conta
FROM payments p
JOIN ledger_entries l ON l.cd_lancamento = p.cd_lancamento
JOIN c f ON f.ds_kind = 'fornecedor' AND f.cd_code = l.cd_fornecedor
JOIN c ct ON ct.ds_kind = 'conta' AND ct.cd_code = l.cd_conta
JOIN c g ON g.ds_kind = 'grupo' AND g.cd_code = ct.cd_parent
JOIN c em ON em.ds_kind = 'empresa' AND em.cd_code = l.cd_empresa
LEFT JOIN c fo ON fo.ds_kind = 'forma' AND fo.cd_code = p.cd_forma
"""

LEDGER_MONTHLY_CASHFLOW = f"""
SELECT ds_empresa, ds_grupo, strftime(dt_realizacao, '%Y-%m') AS month, count(*) AS n_payments,
  sum(nr_realizado) AS total
FROM ({LEDGER_REFRESH}) GROUP BY ALL
"""

PAYMENT_METHOD_MIX = f"""
SELECT strftime(dt_realizacao, '%Y-%m') AS month, ds_forma, count(*) AS n_payments,
  sum(nr_realizado) AS total
FROM ({LEDGER_REFRESH}) GROUP BY ALL
"""

LEDGER_RUNNING_BALANCE = f"""
SELECT cd_pagamento, ds_empresa, dt_realizacao, nr_realizado,
  CAST(sum(nr_realizado) OVER (PARTITION BY ds_empresa ORDER BY dt_realizacao, cd_pagamento
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
       AS DECIMAL(28, 2)) AS balance
FROM ({LEDGER_REFRESH}) WHERE dt_realizacao IS NOT NULL AND nr_realizado IS NOT NULL
"""

LEDGER_PAGE = f"""
SELECT * FROM (
  SELECT row_number() OVER (ORDER BY cd_lancamento ASC NULLS LAST, cd_pagamento ASC) AS pos, *
  FROM ({LEDGER_REFRESH}))
WHERE pos BETWEEN 501 AND 1000
"""

# Streaming the payments extracts in any split ends with exactly the batch load.
LEDGER_STREAM_UPSERT = LEDGER_REFRESH

PAYER_RECEIVABLES = """
WITH c AS (SELECT * FROM codes WHERE ds_source = 'A'),
payers AS (SELECT * FROM c WHERE ds_kind = 'fornecedor'
           AND cd_code IN (SELECT cd_parent FROM c WHERE ds_kind = 'plano')),
moves AS (
  SELECT pl.cd_parent AS cd_fornecedor, strftime(v.dt_data, '%Y-%m') AS month,
    coalesce(e.nr_vl_convenio, 0) AS billed, 0 AS received
  FROM (SELECT DISTINCT * FROM exams WHERE ds_source = 'A') e
  JOIN (SELECT DISTINCT cd_atendimento, dt_data FROM visits WHERE ds_source = 'A') v USING (cd_atendimento)
  JOIN c pl ON pl.ds_kind = 'plano' AND pl.cd_code = e.cd_plano
  UNION ALL
  SELECT l.cd_fornecedor, strftime(p.dt_realizacao, '%Y-%m'), 0, coalesce(p.nr_realizado, 0)
  FROM payments p JOIN ledger_entries l USING (cd_lancamento)
  JOIN c ct ON ct.ds_kind = 'conta' AND ct.cd_code = l.cd_conta
  JOIN c g ON g.ds_kind = 'grupo' AND g.cd_code = ct.cd_parent
  JOIN c em ON em.ds_kind = 'empresa' AND em.cd_code = l.cd_empresa
  WHERE p.dt_realizacao IS NOT NULL AND g.sn_flag IS DISTINCT FROM true),
m AS (SELECT cd_fornecedor, month, sum(billed) AS billed, sum(received) AS received FROM moves GROUP BY ALL)
SELECT m.cd_fornecedor, month, ds_label, billed, received,
  (SELECT sum(x.billed - x.received) FROM m x WHERE x.cd_fornecedor = m.cd_fornecedor AND x.month <= m.month)
FROM m JOIN payers ON payers.cd_code = m.cd_fornecedor
"""
