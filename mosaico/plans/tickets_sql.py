"""Reference SQL (DuckDB dialect) stating what the ticket queries return."""

from mosaico.schemas import TICKET_FIELDS

_WELL_FORMED = ("json_valid(body) AND json_type(body) = 'OBJECT' "
                "AND coalesce(json_type(body, '$.data') = 'ARRAY', false)")
_KEYS = "[" + ", ".join(f"'{f}'" for f in TICKET_FIELDS) + "]"

_ITEMS = f"""
SELECT page, dt_fetch, CAST(i AS INTEGER) AS pos, json_extract(body, '$.data[' || i || ']') AS item
FROM ticket_pages, range(CAST(json_array_length(body, '$.data') AS BIGINT)) t(i)
WHERE {_WELL_FORMED}
"""

_FIRST_MISSING = "CASE " + " ".join(
    f"WHEN NOT coalesce(list_contains(k, '{f}'), false) THEN 'missing key: {f}'"
    for f in TICKET_FIELDS) + " WHEN json_extract_string(item, '$.idchamado') IS NULL " \
    "THEN 'null idchamado' END"

_CHECKED = f"""
SELECT *, {_FIRST_MISSING} AS ds_reason
FROM (SELECT *, CASE WHEN json_type(item) = 'OBJECT' THEN json_keys(item) END AS k
      FROM ({_ITEMS}))
"""

_ACCEPTED = f"SELECT * FROM ({_CHECKED}) WHERE ds_reason IS NULL"

_FIELDS = ", ".join(f"json_extract_string(item, '$.{f}') AS {f}" for f in TICKET_FIELDS)

TICKETS_REFRESH = f"""
SELECT {", ".join(TICKET_FIELDS)}
FROM (SELECT {_FIELDS},
        row_number() OVER (PARTITION BY json_extract_string(item, '$.idchamado')
                           ORDER BY dt_fetch, page, pos) AS rn
      FROM ({_ACCEPTED}))
WHERE rn = 1
"""

TICKET_FIELDS_REFRESH = f"""
WITH a AS ({_ACCEPTED}),
cf AS (
  SELECT json_extract_string(a.item, '$.idchamado') AS idchamado, a.dt_fetch, a.page, a.pos,
    j AS fpos, json_extract(a.item, '$.campospersonalizados[' || j || ']') AS f
  FROM a, range(CAST(coalesce(CASE WHEN json_type(a.item, '$.campospersonalizados') = 'ARRAY'
                    THEN json_array_length(a.item, '$.campospersonalizados') END, 0) AS BIGINT)) t(j))
SELECT id, idchamado, label, value FROM (
  SELECT json_extract_string(f, '$.id') AS id, idchamado,
    json_extract_string(f, '$.label') AS label, json_extract_string(f, '$.value') AS value,
    row_number() OVER (PARTITION BY json_extract_string(f, '$.id'), idchamado
                       ORDER BY dt_fetch, page, pos, fpos) AS rn
  FROM cf WHERE json_extract_string(f, '$.id') IS NOT NULL)
WHERE rn = 1
"""

TICKET_ITEMS_REJECTED = f"""
SELECT page, dt_fetch, NULL::INTEGER AS pos, NULL::VARCHAR AS idchamado, 'bad page' AS ds_reason
FROM ticket_pages WHERE NOT coalesce({_WELL_FORMED}, false)
UNION ALL
SELECT page, dt_fetch, pos, json_extract_string(item, '$.idchamado') AS idchamado, ds_reason
FROM ({_CHECKED}) WHERE ds_reason IS NOT NULL
"""

_PARSE = "CASE WHEN regexp_full_match({0}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') " \
         "THEN try_strptime({0}, '%Y-%m-%d %H:%M:%S') END"

TICKET_RESOLUTION_HOURS = f"""
SELECT idchamado, created, first_response, closed,
  date_diff('microsecond', created, first_response) / 3.6e9 AS hours_to_first_response,
  date_diff('microsecond', created, closed) / 3.6e9 AS hours_to_close
FROM (SELECT idchamado, {_PARSE.format('data_criacao')} AS created,
        {_PARSE.format('dataprimeiraresposta')} AS first_response,
        {_PARSE.format('dataencerramento')} AS closed
      FROM ({TICKETS_REFRESH}))
"""

TICKET_SLA_BY_DEPARTMENT = f"""
SELECT departamento, strftime({_PARSE.format('data_criacao')}, '%Y-%m') AS month,
  count(*) AS n_tickets, count({_PARSE.format('dataencerramento')}) AS n_closed,
  count(*) FILTER (WHERE sla_deadline_cumprido = 'S') AS n_sla_met,
  count(*) FILTER (WHERE sla_deadline_cumprido = 'N') AS n_sla_missed
FROM ({TICKETS_REFRESH}) GROUP BY ALL
"""

TICKET_OPEN_BACKLOG = f"""
WITH t AS (SELECT CAST({_PARSE.format('data_criacao')} AS DATE) AS c,
                  CAST({_PARSE.format('dataencerramento')} AS DATE) AS x
           FROM ({TICKETS_REFRESH})),
t2 AS (SELECT * FROM t WHERE c IS NOT NULL),
days AS (SELECT CAST(unnest(generate_series(min(c), max(c), INTERVAL 1 DAY)) AS DATE) AS day
         FROM t2)
SELECT day,
  (SELECT count(*) FROM t2 WHERE c <= day AND (x IS NULL OR x > day)) AS n_open,
  (SELECT count(*) FROM t2 WHERE c = day) AS n_created,
  (SELECT count(*) FROM t2 WHERE x = day) AS n_closed
FROM days
"""

TICKET_COPY_CONFLICTS = f"""
WITH a AS (SELECT dt_fetch, page, {_FIELDS} FROM ({_ACCEPTED}))
SELECT idchamado, count(*) AS n_copies,
  count(DISTINCT ({", ".join(TICKET_FIELDS)})) AS n_variants,
  count(DISTINCT (page, dt_fetch)) AS n_pages, min(dt_fetch) AS first_fetch,
  max(dt_fetch) AS last_fetch
FROM a GROUP BY idchamado HAVING count(*) >= 2
"""

TICKET_CUSTOM_FIELD_MAP = f"""
WITH f AS ({TICKET_FIELDS_REFRESH}),
per_label AS (SELECT idchamado, label, value, n FROM (
  SELECT idchamado, label, value, count(*) OVER (PARTITION BY idchamado, label) AS n,
    row_number() OVER (PARTITION BY idchamado, label ORDER BY id) AS rn FROM f) WHERE rn = 1)
SELECT idchamado, map_from_entries(list((label, value) ORDER BY label)
                                   FILTER (WHERE label IS NOT NULL)) AS fields,
  sum(n)::BIGINT AS n_fields
FROM per_label GROUP BY idchamado HAVING count(label) > 0
"""

# Streaming the landed pages in arrival order ends with exactly the batch load.
TICKETS_STREAM_REFRESH = TICKETS_REFRESH
