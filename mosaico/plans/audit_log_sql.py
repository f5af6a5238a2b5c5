"""Reference SQL (DuckDB dialect) stating what the audit-log reports return."""

AUDIT_CHANGE_SUMMARY = """
SELECT ds_source, ds_table, cd_key, ds_field, n_changes, first_log, last_log,
  ds_after AS last_value
FROM (SELECT *,
        count(*) OVER k AS n_changes, min(dt_log) OVER k AS first_log,
        max(dt_log) OVER k AS last_log,
        row_number() OVER (k ORDER BY dt_log DESC, cd_log DESC) AS rn
      FROM audit_log
      WINDOW k AS (PARTITION BY ds_source, ds_table, cd_key, ds_field))
WHERE rn = 1
"""

AUDIT_STATE_ASOF = """
SELECT ds_source, ds_table, cd_key, ds_field, ds_after AS value_asof, dt_log AS changed_at, cd_log
FROM (SELECT *, row_number() OVER (PARTITION BY ds_source, ds_table, cd_key, ds_field
                                   ORDER BY dt_log DESC, cd_log DESC) AS rn
      FROM audit_log
      WHERE ds_field IS NOT NULL AND dt_log <= TIMESTAMP '2021-01-01 00:00:00')
WHERE rn = 1
"""

AUDIT_LATE_ARRIVALS = """
SELECT cd_log, ds_source, dt_log, max_before,
  date_diff('microsecond', dt_log, max_before) AS lateness_us
FROM (SELECT cd_log, ds_source, dt_log,
        max(dt_log) OVER (PARTITION BY ds_source ORDER BY cd_log
                          ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_before
      FROM audit_log)
WHERE dt_log < max_before
"""

AUDIT_HOT_KEYS = """
SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, ds_source, cd_key) AS INTEGER) AS rank,
  ds_source, cd_key, n_rows, n_rows / (SELECT count(*) FROM audit_log) AS share
FROM (SELECT ds_source, cd_key, count(*) AS n_rows FROM audit_log GROUP BY ALL)
ORDER BY n_rows DESC, ds_source, cd_key LIMIT 20
"""

AUDIT_DAILY_VOLUME = """
SELECT ds_source, CAST(dt_log AS DATE) AS day, ds_table, ds_operation, count(*) AS n_rows,
  count(DISTINCT cd_key) AS n_keys
FROM audit_log GROUP BY ALL
"""

EXAM_SIGNATURE_VERSIONS = """
SELECT ds_source, cd_laudo, count(*) AS n_rows, count(DISTINCT dt_assinado) AS n_times,
  min(dt_assinado) AS first_signed, max(dt_assinado) AS last_signed
FROM signed_reports GROUP BY ALL
"""
