"""Reference SQL (DuckDB dialect) stating what the table-level jobs return.

Each constant is a self-contained query over views named after the subject
tables (``port_calls``, ``call_times``, ``cargo_moves``, ``container_lines``).
The test-suite runs them with DuckDB and compares them with the Spark jobs in
``portflow.plans.analytics``; they are executable specifications, not the
implementation.
"""

# Day-first date-time: exactly dd/MM/yyyy HH:mm:ss, zero padded, real moment.
_TS = (
    r"(CASE WHEN regexp_full_match({c}, '\d{{2}}/\d{{2}}/\d{{4}} \d{{2}}:\d{{2}}:\d{{2}}') "
    r"THEN try_strptime({c}, '%d/%m/%Y %H:%M:%S') END)"
)
# Decimal-comma text: optional '-', digits, optionally ',' and one or two digits.
_DEC = (
    r"(CASE WHEN regexp_full_match({c}, '-?\d+(,\d{{1,2}})?') "
    r"THEN TRY_CAST(replace({c}, ',', '.') AS DECIMAL(18,2)) END)"
)
_DIGITS = r"(CASE WHEN regexp_full_match({c}, '\d+') THEN TRY_CAST({c} AS BIGINT) END)"


def ts(c: str) -> str:
    return _TS.format(c=c)


def dec(c: str) -> str:
    return _DEC.format(c=c)


def digits(c: str) -> str:
    return _DIGITS.format(c=c)


def hours(a: str, b: str) -> str:
    return f"(date_diff('microsecond', {a}, {b}) / 3600000000.0)"


_CALL_VALUES = [
    "cdtup", "id_berco", "berco", "porto_atracacao", "apelido_instalacao",
    "complexo_portuario", "tipo_autoridade", "data_atracacao", "data_chegada",
    "data_desatracacao", "data_inicio_operacao", "data_termino_operacao", "tipo_operacao",
    "tipo_navegacao", "nacionalidade_armador", "flag_mc_operacao", "terminal", "municipio",
    "uf", "sguf", "regiao_geografica",
]
_CALL_TEXT_ORDER = ", ".join(f"CAST({c} AS VARCHAR) DESC NULLS LAST" for c in _CALL_VALUES)

# Latest version of each call id.
CURRENT_CALLS_SQL = f"""
SELECT * FROM port_calls
QUALIFY row_number() OVER (
  PARTITION BY id_atracacao
  ORDER BY loaded_at DESC NULLS LAST, file_year DESC NULLS LAST, {_CALL_TEXT_ORDER}) = 1
"""

DISTINCT_MOVES = "(SELECT DISTINCT * FROM cargo_moves)"

BERTHING_FACT_SQL = f"""
SELECT c.id_atracacao, cdtup, id_berco, berco, porto_atracacao, apelido_instalacao,
       complexo_portuario, tipo_autoridade,
       {ts('data_atracacao')} AS data_atracacao, {ts('data_chegada')} AS data_chegada,
       {ts('data_desatracacao')} AS data_desatracacao,
       {ts('data_inicio_operacao')} AS data_inicio_operacao,
       {ts('data_termino_operacao')} AS data_termino_operacao,
       CAST(year({ts('data_inicio_operacao')}) AS INTEGER) AS ano_inicio_operacao,
       lpad(CAST(month({ts('data_inicio_operacao')}) AS VARCHAR), 2, '0') AS mes_inicio_operacao,
       tipo_operacao, nacionalidade_armador, flag_mc_operacao, terminal, municipio, uf, sguf,
       regiao_geografica, t_espera_atracacao, t_espera_inicio_op, t_operacao,
       t_espera_desatracacao, t_atracado, t_estadia
FROM port_calls c LEFT JOIN call_times t ON c.id_atracacao = t.id_atracacao
"""

CARGO_FACT_SQL = """
WITH m AS (SELECT *, coalesce(carga_geral_acondicionamento = 'Conteinerizada', false) AS flag
           FROM cargo_moves)
SELECT m.id_carga, id_atracacao, origem, destino,
       CASE WHEN flag THEN l.cd_mercadoria_conteinerizada ELSE cd_mercadoria END AS cd_mercadoria,
       tipo_operacao_carga, carga_geral_acondicionamento, conteiner_estado, tipo_navegacao,
       flag_autorizacao, flag_cabotagem, flag_longo_curso, flag_offshore, natureza_carga, sentido,
       teu, qt_carga, vl_peso_carga_bruta, m.file_year, loaded_at,
       flag AS carga_conteinerizada, l.vl_peso_carga_conteinerizada,
       CASE WHEN flag THEN l.vl_peso_carga_conteinerizada ELSE vl_peso_carga_bruta END AS peso_liquido
FROM m LEFT JOIN container_lines l ON m.id_carga = l.id_carga
"""

MONTHLY_PORT_THROUGHPUT_SQL = f"""
WITH cc AS ({CURRENT_CALLS_SQL}),
mv AS (SELECT m.*, cc.cdtup, {ts('cc.data_atracacao')} AS b
       FROM {DISTINCT_MOVES} m LEFT JOIN cc ON m.id_atracacao = cc.id_atracacao)
SELECT cdtup, CAST(year(b) AS INTEGER) AS year, CAST(month(b) AS INTEGER) AS month,
       count(*) AS movements, CAST(sum({dec('vl_peso_carga_bruta')}) AS DECIMAL(28,2)) AS gross_weight,
       count(*) FILTER (WHERE {dec('vl_peso_carga_bruta')} IS NULL) AS unparsed_weights,
       CAST(sum({digits('teu')}) AS BIGINT) AS teu
FROM mv GROUP BY ALL
"""

FIGURES_BY_VINTAGE_SQL = f"""
WITH vintages AS (
  SELECT vintage, lag(vintage) OVER (ORDER BY vintage) AS earlier
  FROM (SELECT year(loaded_at) AS vintage FROM port_calls UNION SELECT year(loaded_at) FROM cargo_moves)),
calls AS (
  SELECT vintage, earlier, id_atracacao, cdtup, {ts('data_atracacao')} AS b, {ts('data_desatracacao')} AS u
  FROM port_calls JOIN vintages ON year(loaded_at) <= vintage
  QUALIFY row_number() OVER (
    PARTITION BY vintage, id_atracacao
    ORDER BY loaded_at DESC NULLS LAST, file_year DESC NULLS LAST, {_CALL_TEXT_ORDER}) = 1),
cargo AS (
  SELECT vintage, id_atracacao, sum({dec('vl_peso_carga_bruta')}) AS g
  FROM {DISTINCT_MOVES} m JOIN vintages ON year(loaded_at) <= vintage GROUP BY ALL),
figures AS (
  SELECT vintage, earlier, cdtup, CAST(year(b) AS INTEGER) AS year, CAST(month(b) AS INTEGER) AS month, count(*) AS calls,
         CAST(coalesce(sum(CASE WHEN u > b THEN date_diff('second', b, u) END), 0) AS BIGINT) AS berth_seconds,
         CAST(sum(g) AS DECIMAL(28,2)) AS gross_weight
  FROM calls LEFT JOIN cargo USING (vintage, id_atracacao) GROUP BY ALL)
SELECT CAST(n.vintage AS INTEGER) AS vintage, n.cdtup, n.year, n.month, n.calls, n.berth_seconds, n.gross_weight,
       CASE WHEN o.vintage IS NOT NULL THEN n.calls <> o.calls OR n.berth_seconds <> o.berth_seconds
            OR n.gross_weight IS DISTINCT FROM o.gross_weight END AS revised
FROM figures n LEFT JOIN figures o ON n.earlier = o.vintage AND n.cdtup IS NOT DISTINCT FROM o.cdtup
 AND n.year IS NOT DISTINCT FROM o.year AND n.month IS NOT DISTINCT FROM o.month
"""

COMMODITY_TOP10_BY_YEAR_SQL = f"""
WITH a AS (
  SELECT file_year, cd_mercadoria,
         CAST(coalesce(sum({dec('vl_peso_carga_bruta')}), 0) AS DECIMAL(28,2)) AS gross_weight,
         count(*) AS movements
  FROM {DISTINCT_MOVES} m WHERE cd_mercadoria IS NOT NULL GROUP BY ALL)
SELECT file_year, CAST(rank AS INTEGER) AS rank, cd_mercadoria, gross_weight, movements FROM (
  SELECT *, row_number() OVER (PARTITION BY file_year ORDER BY gross_weight DESC, cd_mercadoria) AS rank
  FROM a) WHERE rank <= 10
"""

CONTAINER_SHARE_BY_PORT_SQL = f"""
WITH cc AS ({CURRENT_CALLS_SQL})
SELECT cc.cdtup, m.file_year, count(*) AS movements,
       count(*) FILTER (WHERE carga_geral_acondicionamento = 'Conteinerizada') AS containerised,
       (count(*) FILTER (WHERE carga_geral_acondicionamento = 'Conteinerizada')) / count(*) AS share
FROM {DISTINCT_MOVES} m LEFT JOIN cc ON m.id_atracacao = cc.id_atracacao GROUP BY ALL
"""

NAVIGATION_TYPE_MIX_SQL = f"""
WITH a AS (
  SELECT file_year, tipo_navegacao, count(*) AS movements,
         CAST(coalesce(sum({dec('vl_peso_carga_bruta')}), 0) AS DECIMAL(28,2)) AS gross_weight
  FROM {DISTINCT_MOVES} m GROUP BY ALL)
SELECT *, CASE WHEN sum(gross_weight) OVER (PARTITION BY file_year) <> 0
          THEN CAST(gross_weight AS DOUBLE) / CAST(sum(gross_weight) OVER (PARTITION BY file_year) AS DOUBLE)
          END AS share
FROM a
"""

ORIGIN_DESTINATION_FLOWS_SQL = f"""
SELECT origem, destino, file_year, count(*) AS movements,
       CAST(sum({dec('vl_peso_carga_bruta')}) AS DECIMAL(28,2)) AS gross_weight
FROM {DISTINCT_MOVES} m GROUP BY ALL
"""

COMMODITY_RANK_PER_PORT_SQL = f"""
WITH cc AS ({CURRENT_CALLS_SQL}),
a AS (SELECT cc.cdtup, m.cd_mercadoria, count(*) AS movements
      FROM {DISTINCT_MOVES} m JOIN cc ON m.id_atracacao = cc.id_atracacao
      WHERE m.cd_mercadoria IS NOT NULL GROUP BY ALL)
SELECT *, CAST(row_number() OVER (PARTITION BY cdtup ORDER BY movements DESC, cd_mercadoria) AS INTEGER) AS rank
FROM a
"""

PORT_TRADE_BALANCE_SQL = f"""
WITH cc AS ({CURRENT_CALLS_SQL}),
a AS (SELECT cc.cdtup, m.file_year,
         CAST(coalesce(sum({dec('vl_peso_carga_bruta')}) FILTER (WHERE sentido = 'Embarcados'), 0) AS DECIMAL(28,2)) AS embarked,
         CAST(coalesce(sum({dec('vl_peso_carga_bruta')}) FILTER (WHERE sentido = 'Desembarcados'), 0) AS DECIMAL(28,2)) AS disembarked
      FROM {DISTINCT_MOVES} m LEFT JOIN cc ON m.id_atracacao = cc.id_atracacao GROUP BY ALL)
SELECT *, CAST(embarked - disembarked AS DECIMAL(29,2)) AS balance FROM a
"""

CALL_CARGO_SUMMARY_SQL = f"""
WITH cc AS ({CURRENT_CALLS_SQL})
SELECT cc.id_atracacao, cc.cdtup, count(m.id_carga) AS movements,
       count(m.id_carga) FILTER (WHERE m.carga_geral_acondicionamento = 'Conteinerizada') AS containerised,
       CAST(coalesce(sum({dec('m.vl_peso_carga_bruta')}), 0) AS DECIMAL(28,2)) AS gross_weight,
       count(DISTINCT m.cd_mercadoria) AS commodities
FROM cc LEFT JOIN {DISTINCT_MOVES} m ON m.id_atracacao = cc.id_atracacao
GROUP BY cc.id_atracacao, cc.cdtup
"""

REPEATED_CARGO_LINES_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM cargo_moves GROUP BY ALL),
i AS (SELECT file_year, id_carga, sum(n) AS rows, count(*) AS versions FROM v GROUP BY ALL)
SELECT file_year, CAST(sum(rows) AS BIGINT) AS rows, CAST(sum(versions) AS BIGINT) AS distinct_rows,
       CAST(sum(rows) - sum(versions) AS BIGINT) AS extra_copies,
       count(*) FILTER (WHERE versions > 1) AS conflicting_ids
FROM i GROUP BY ALL
"""

CARGO_WEIGHT_RECONCILIATION_SQL = f"""
WITH f AS (SELECT DISTINCT id_carga, vl_peso_carga_bruta FROM cargo_moves
           WHERE carga_geral_acondicionamento = 'Conteinerizada'),
d AS (SELECT id_carga, count(*) AS lines,
             CAST(sum({dec('vl_peso_carga_conteinerizada')}) AS DECIMAL(28,2)) AS detail_sum,
             count(*) FILTER (WHERE {dec('vl_peso_carga_conteinerizada')} IS NULL) AS unparsed_lines
      FROM container_lines GROUP BY ALL)
SELECT f.id_carga, f.vl_peso_carga_bruta, {dec('f.vl_peso_carga_bruta')} AS gross, lines, detail_sum,
       unparsed_lines, CAST(detail_sum - {dec('f.vl_peso_carga_bruta')} AS DECIMAL(29,2)) AS difference
FROM f JOIN d ON f.id_carga = d.id_carga
"""

FLAGGED_CARGO_WITHOUT_DETAIL_SQL = """
SELECT id_carga, cd_mercadoria, vl_peso_carga_bruta, file_year FROM cargo_moves m
WHERE carga_geral_acondicionamento = 'Conteinerizada'
  AND NOT EXISTS (SELECT 1 FROM container_lines l WHERE l.id_carga = m.id_carga)
"""

TYPED_CARGO_FACT_SQL = f"""
WITH f AS ({CARGO_FACT_SQL})
SELECT id_carga, id_atracacao, origem, destino, cd_mercadoria, tipo_operacao_carga,
       carga_geral_acondicionamento, conteiner_estado, tipo_navegacao, flag_autorizacao,
       flag_cabotagem, flag_longo_curso, flag_offshore, natureza_carga, sentido,
       {digits('teu')} AS teu, {digits('qt_carga')} AS qt_carga,
       {dec('vl_peso_carga_bruta')} AS vl_peso_carga_bruta, file_year, loaded_at, carga_conteinerizada,
       {dec('vl_peso_carga_conteinerizada')} AS vl_peso_carga_conteinerizada,
       {dec('peso_liquido')} AS peso_liquido
FROM f
"""

_WAITS = f"""
w AS (SELECT cdtup, {ts('data_atracacao')} AS b, {ts('data_chegada')} AS a
      FROM ({CURRENT_CALLS_SQL})),
ww AS (SELECT cdtup, b, {hours('a', 'b')} AS wait_h FROM w WHERE a IS NOT NULL AND b IS NOT NULL)
"""

BERTH_WAIT_STATS_SQL = f"""
WITH {_WAITS}
SELECT cdtup, CAST(year(b) AS INTEGER) AS year, count(*) AS calls, avg(wait_h) AS mean_wait_h,
       max(wait_h) AS max_wait_h, (count(*) FILTER (WHERE wait_h > 48)) / count(*) AS share_over_48h
FROM ww GROUP BY ALL
"""

BERTH_WAIT_MONTHLY_TREND_SQL = f"""
WITH {_WAITS},
m AS (SELECT cdtup, CAST(year(b) AS INTEGER) AS year, CAST(month(b) AS INTEGER) AS month,
             count(*) AS calls, avg(wait_h) AS mean_wait_h FROM ww GROUP BY ALL)
SELECT m.*, m.mean_wait_h - p.mean_wait_h AS yoy_change_h
FROM m LEFT JOIN m p ON m.cdtup IS NOT DISTINCT FROM p.cdtup AND p.year = m.year - 1 AND p.month = m.month
"""

CALL_COUNTS_ROLLUP_SQL = f"""
WITH c AS (SELECT CAST(year({ts('data_atracacao')}) AS INTEGER) AS year, regiao_geografica, uf, cdtup
           FROM ({CURRENT_CALLS_SQL}))
SELECT CAST(grouping(regiao_geografica) + grouping(uf) + grouping(cdtup) AS INTEGER) AS level,
       year, regiao_geografica, uf, cdtup, count(*) AS calls
FROM c
GROUP BY GROUPING SETS ((year, regiao_geografica, uf, cdtup), (year, regiao_geografica, uf),
                        (year, regiao_geografica), (year))
"""

BERTH_PRODUCTIVITY_SQL = f"""
WITH c AS (SELECT id_atracacao, cdtup, id_berco, {ts('data_atracacao')} AS b,
                  {ts('data_inicio_operacao')} AS s, {ts('data_termino_operacao')} AS e
           FROM ({CURRENT_CALLS_SQL})),
c2 AS (SELECT * FROM c WHERE b IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL),
k AS (SELECT id_atracacao, sum({dec('vl_peso_carga_bruta')}) AS kg FROM {DISTINCT_MOVES} m
      WHERE id_atracacao IS NOT NULL GROUP BY ALL),
a AS (SELECT cdtup, id_berco, CAST(year(b) AS INTEGER) AS year, count(*) AS calls,
             sum({hours('s', 'e')}) AS operating_hours,
             coalesce(sum(CAST(kg AS DOUBLE)), 0) / 1000.0 AS tonnes
      FROM c2 LEFT JOIN k ON c2.id_atracacao = k.id_atracacao GROUP BY ALL)
SELECT *, CASE WHEN operating_hours > 0 THEN tonnes / operating_hours END AS tonnes_per_hour FROM a
"""

START_PERIOD_MISMATCH_SQL = f"""
WITH c AS (SELECT id_atracacao, {ts('data_atracacao')} AS b, {ts('data_inicio_operacao')} AS s
           FROM ({CURRENT_CALLS_SQL}))
SELECT id_atracacao, CAST(year(b) AS INTEGER) AS berth_year, CAST(month(b) AS INTEGER) AS berth_month,
       CAST(year(s) AS INTEGER) AS start_year, CAST(month(s) AS INTEGER) AS start_month
FROM c WHERE b IS NOT NULL AND s IS NOT NULL AND (year(b) <> year(s) OR month(b) <> month(s))
"""

DUPLICATE_CALL_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM port_calls GROUP BY ALL)
SELECT id_atracacao, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions,
       min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM v GROUP BY id_atracacao HAVING sum(n) > 1
"""

TIMES_KEY_CONFLICTS_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM call_times GROUP BY ALL)
SELECT id_atracacao, CAST(sum(n) AS BIGINT) AS rows, count(*) AS versions
FROM v GROUP BY id_atracacao HAVING count(*) > 1
"""

LATE_ROW_REPORT_SQL = f"""
SELECT file_year, CAST(year({ts('data_atracacao')}) AS INTEGER) AS berth_year, count(*) AS rows
FROM port_calls WHERE year({ts('data_atracacao')}) < file_year GROUP BY ALL
"""

DATE_PARSE_REPORT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS column_name, count(*) AS total,
       count(*) FILTER (WHERE {c} IS NULL) AS null_input,
       count(*) FILTER (WHERE {ts(c)} IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE {c} IS NOT NULL AND {ts(c)} IS NULL) AS unparsed
FROM port_calls"""
    for c in ["data_atracacao", "data_chegada", "data_desatracacao", "data_inicio_operacao",
              "data_termino_operacao"]
)

ORPHAN_CALL_TIMES_SQL = """
SELECT * FROM call_times t
WHERE NOT EXISTS (SELECT 1 FROM port_calls c WHERE c.id_atracacao = t.id_atracacao)
"""

ORPHAN_CARGO_MOVES_SQL = """
SELECT id_carga, id_atracacao, file_year,
       CASE WHEN id_atracacao IS NULL THEN 'null_call' ELSE 'unknown_call' END AS reason
FROM cargo_moves m
WHERE id_atracacao IS NULL
   OR NOT EXISTS (SELECT 1 FROM port_calls c WHERE c.id_atracacao = m.id_atracacao)
"""

ORPHAN_CONTAINER_LINES_SQL = """
SELECT * FROM container_lines l
WHERE NOT EXISTS (SELECT 1 FROM cargo_moves m WHERE m.id_carga = l.id_carga)
"""

_IMPLIED = {
    "t_espera_atracacao": ("a", "b"),
    "t_espera_inicio_op": ("b", "s"),
    "t_operacao": ("s", "e"),
    "t_espera_desatracacao": ("e", "u"),
    "t_atracado": ("b", "u"),
    "t_estadia": ("a", "u"),
}

DURATION_CONSISTENCY_CHECK_SQL = f"""
WITH j AS (
  SELECT c.id_atracacao, {ts('data_chegada')} AS a, {ts('data_atracacao')} AS b,
         {ts('data_inicio_operacao')} AS s, {ts('data_termino_operacao')} AS e,
         {ts('data_desatracacao')} AS u, t.*
  FROM port_calls c JOIN call_times t ON c.id_atracacao = t.id_atracacao),
p AS (
""" + " UNION ALL ".join(
    f"SELECT id_atracacao, '{n}' AS column_name, {dec(n)} AS reported, {hours(a, b)} AS implied FROM j"
    for n, (a, b) in _IMPLIED.items()
) + """)
SELECT * FROM p WHERE reported IS NOT NULL AND implied IS NOT NULL
  AND abs(CAST(reported AS DOUBLE) - implied) > 0.01
"""

CONFORM_TYPES_SQL = f"""
WITH f AS ({BERTHING_FACT_SQL}),
v AS (
""" + " UNION ALL ".join(
    f"SELECT id_atracacao, '{c}' AS column_name, CAST(length({c}) AS INTEGER) AS length, {n} AS lim FROM f"
    for c, n in [
        ("cdtup", 50), ("id_berco", 50), ("uf", 50), ("t_espera_atracacao", 50),
        ("t_espera_inicio_op", 50), ("t_operacao", 50), ("t_espera_desatracacao", 50),
        ("t_atracado", 50), ("berco", 100), ("porto_atracacao", 100), ("tipo_operacao", 100),
        ("municipio", 100),
    ]
) + """)
SELECT id_atracacao, column_name, length FROM v WHERE length > lim
"""

SENTINEL_TO_NULL_SQL = """
SELECT id_atracacao,
""" + ",\n".join(
    f"  CASE WHEN {c} = 'Valor Discrepante' THEN NULL ELSE {c} END AS {c}"
    for c in ["t_espera_atracacao", "t_espera_inicio_op", "t_operacao", "t_espera_desatracacao",
              "t_atracado", "t_estadia"]
) + ",\n  file_year FROM call_times"

# The current call table: the latest version of every call id.
UPSERT_BERTHING_FACT_SQL = CURRENT_CALLS_SQL

CURRENT_PORT_TABLES_SQL = f"""
WITH cc AS ({CURRENT_CALLS_SQL})
SELECT m.* REPLACE ({digits('m.teu')} AS teu, {digits('m.qt_carga')} AS qt_carga, {dec('m.vl_peso_carga_bruta')} AS vl_peso_carga_bruta),
       cc.cdtup, cc.id_berco, {ts('cc.data_atracacao')} AS data_atracacao, {ts('cc.data_chegada')} AS data_chegada,
       {ts('cc.data_desatracacao')} AS data_desatracacao, {ts('cc.data_inicio_operacao')} AS data_inicio_operacao,
       {ts('cc.data_termino_operacao')} AS data_termino_operacao
FROM {DISTINCT_MOVES} m LEFT JOIN cc ON m.id_atracacao = cc.id_atracacao
"""

STREAM_MONTHLY_CARGO_TOTALS_SQL = f"""
SELECT CAST(date_trunc('month', loaded_at) AS DATE) AS month_start, cd_mercadoria, count(*) AS movements,
       CAST(coalesce(sum({dec('vl_peso_carga_bruta')}), 0) AS DECIMAL(28,2)) AS gross_weight
FROM {DISTINCT_MOVES} m GROUP BY ALL
"""

_STRING_COLUMNS = {
    "port_calls": [
        "cdtup", "id_berco", "berco", "porto_atracacao", "apelido_instalacao", "complexo_portuario",
        "tipo_autoridade", "data_atracacao", "data_chegada", "data_desatracacao",
        "data_inicio_operacao", "data_termino_operacao", "tipo_operacao", "tipo_navegacao",
        "terminal", "municipio", "uf", "sguf", "regiao_geografica",
    ],
    "call_times": [
        "t_espera_atracacao", "t_espera_inicio_op", "t_operacao", "t_espera_desatracacao",
        "t_atracado", "t_estadia",
    ],
    "cargo_moves": [
        "origem", "destino", "cd_mercadoria", "tipo_operacao_carga", "carga_geral_acondicionamento",
        "conteiner_estado", "tipo_navegacao", "flag_autorizacao", "natureza_carga", "sentido", "teu",
        "qt_carga", "vl_peso_carga_bruta",
    ],
    "container_lines": ["cd_mercadoria_conteinerizada", "vl_peso_carga_conteinerizada"],
}

SENTINEL_CENSUS_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, '{c}' AS column_name,
       count(*) FILTER (WHERE {c} = 'Valor Discrepante') AS exact,
       count(*) FILTER (WHERE {c} <> 'Valor Discrepante'
                        AND lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g')) = 'valor discrepante') AS near
FROM {t}"""
    for t, cols in _STRING_COLUMNS.items()
    for c in cols
)

_BERTH_CALLS = f"""
iv AS (SELECT id_berco, id_atracacao, s, e FROM (
         SELECT id_berco, id_atracacao, {ts('data_atracacao')} AS s, {ts('data_desatracacao')} AS e
         FROM ({CURRENT_CALLS_SQL}))
       WHERE id_berco IS NOT NULL AND s IS NOT NULL AND e IS NOT NULL AND e > s)
"""

BERTH_TURNAROUND_GAPS_SQL = f"""
WITH {_BERTH_CALLS},
o AS (SELECT *, lag(id_atracacao) OVER w AS prev_id, lag(e) OVER w AS prev_e
      FROM iv WINDOW w AS (PARTITION BY id_berco ORDER BY s, id_atracacao))
SELECT id_berco, id_atracacao, prev_id AS prev_id_atracacao, {hours('prev_e', 's')} AS gap_hours FROM o
"""

BERTH_OVERLAP_CONFLICTS_SQL = f"""
WITH {_BERTH_CALLS}
SELECT a.id_berco, a.id_atracacao AS id_a, b.id_atracacao AS id_b,
       {hours('greatest(a.s, b.s)', 'least(a.e, b.e)')} AS overlap_hours
FROM iv a JOIN iv b ON a.id_berco = b.id_berco AND a.id_atracacao < b.id_atracacao
 AND a.s < b.e AND b.s < a.e
"""

BERTH_BUSY_PERIODS_SQL = f"""
WITH {_BERTH_CALLS},
o AS (SELECT *, max(e) OVER (PARTITION BY id_berco ORDER BY s, e, id_atracacao
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM iv),
f AS (SELECT *, sum(CASE WHEN prev_end IS NULL OR s > prev_end THEN 1 ELSE 0 END)
                  OVER (PARTITION BY id_berco ORDER BY s, e, id_atracacao ROWS UNBOUNDED PRECEDING) AS period
      FROM o)
SELECT id_berco, min(s) AS period_start, max(e) AS period_end, count(*) AS calls FROM f GROUP BY id_berco, period
"""

# -- the steps of the fact jobs (portflow.plans.steps) ----------------------

_DATES = ["data_atracacao", "data_chegada", "data_desatracacao", "data_inicio_operacao", "data_termino_operacao"]

PARSE_DAY_FIRST_SQL = "SELECT id_atracacao, " + ", ".join(f"{ts(c)} AS {c}" for c in _DATES) + " FROM port_calls"

YEAR_MONTH_SQL = f"""
SELECT id_atracacao,
       CAST(year({ts('data_atracacao')}) AS INTEGER) AS berth_year,
       CAST(month({ts('data_atracacao')}) AS INTEGER) AS berth_month,
       CAST(year({ts('data_inicio_operacao')}) AS INTEGER) AS start_year,
       CAST(month({ts('data_inicio_operacao')}) AS INTEGER) AS start_month
FROM port_calls
"""

PADDED_MONTH_SQL = f"""
SELECT id_atracacao, lpad(CAST(month({ts('data_inicio_operacao')}) AS VARCHAR), 2, '0') AS mes_inicio_operacao
FROM port_calls
"""

JOIN_CALL_TIMES_SQL = """
SELECT c.*, t.t_espera_atracacao, t.t_espera_inicio_op, t.t_operacao, t.t_espera_desatracacao,
       t.t_atracado, t.t_estadia
FROM port_calls c LEFT JOIN call_times t ON c.id_atracacao = t.id_atracacao
"""

JOIN_CARGO_DETAIL_SQL = """
SELECT m.*, l.cd_mercadoria_conteinerizada, l.vl_peso_carga_conteinerizada
FROM cargo_moves m LEFT JOIN container_lines l ON m.id_carga = l.id_carga
"""

CONTAINER_FLAG_SQL = """
SELECT id_carga, carga_geral_acondicionamento,
       coalesce(carga_geral_acondicionamento = 'Conteinerizada', false) AS carga_conteinerizada
FROM cargo_moves
"""

NET_WEIGHT_SQL = f"""
SELECT id_carga, carga_conteinerizada, vl_peso_carga_bruta, vl_peso_carga_conteinerizada, peso_liquido
FROM ({CARGO_FACT_SQL})
"""

COMMODITY_OVERRIDE_SQL = """
WITH m AS (SELECT *, coalesce(carga_geral_acondicionamento = 'Conteinerizada', false) AS flag FROM cargo_moves)
SELECT m.id_carga, flag AS carga_conteinerizada, m.cd_mercadoria AS cd_mercadoria_original,
       CASE WHEN flag THEN l.cd_mercadoria_conteinerizada ELSE m.cd_mercadoria END AS cd_mercadoria
FROM m LEFT JOIN container_lines l ON m.id_carga = l.id_carga
"""

BERTH_OCCUPANCY_DAILY_SQL = f"""
WITH {_BERTH_CALLS},
d AS (SELECT id_berco, s, e,
             unnest(generate_series(CAST(CAST(s AS DATE) AS TIMESTAMP), CAST(CAST(e AS DATE) AS TIMESTAMP),
                                    INTERVAL 1 DAY)) AS day_start
      FROM iv),
c AS (SELECT id_berco, CAST(day_start AS DATE) AS day, greatest(s, day_start) AS cs,
             least(e, day_start + INTERVAL 1 DAY) AS ce
      FROM d WHERE greatest(s, day_start) < least(e, day_start + INTERVAL 1 DAY)),
w AS (SELECT *, max(ce) OVER (PARTITION BY id_berco, day ORDER BY cs, ce
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_end FROM c)
SELECT id_berco, day, count(*) AS calls,
       sum(greatest(0.0, {hours('greatest(cs, coalesce(prev_end, cs))', 'ce')})) AS occupied_hours
FROM w GROUP BY id_berco, day HAVING sum(greatest(0.0, {hours('greatest(cs, coalesce(prev_end, cs))', 'ce')})) > 0
"""

CARGO_PER_CALL_HOUR_SQL = f"""
WITH c AS (SELECT id_atracacao, cdtup, {ts('data_atracacao')} AS b, {ts('data_desatracacao')} AS u
           FROM ({CURRENT_CALLS_SQL})),
c2 AS (SELECT * FROM c WHERE b IS NOT NULL AND u IS NOT NULL AND u > b),
k AS (SELECT id_atracacao, sum({dec('vl_peso_carga_bruta')}) AS kg FROM {DISTINCT_MOVES} m
      WHERE id_atracacao IS NOT NULL GROUP BY ALL),
a AS (SELECT cdtup, CAST(year(b) AS INTEGER) AS year, CAST(month(b) AS INTEGER) AS month, count(*) AS calls,
             sum({hours('b', 'u')}) AS hours_at_berth, coalesce(sum(CAST(kg AS DOUBLE)), 0) / 1000.0 AS tonnes
      FROM c2 LEFT JOIN k ON c2.id_atracacao = k.id_atracacao GROUP BY ALL)
SELECT *, CASE WHEN hours_at_berth > 0 THEN tonnes / hours_at_berth END AS tonnes_per_berth_hour FROM a
"""

BERTH_OCCUPANCY_MONTHLY_SQL = f"""
WITH daily AS ({BERTH_OCCUPANCY_DAILY_SQL}),
h AS (SELECT id_berco, CAST(date_trunc('month', day) AS DATE) AS month_start, sum(occupied_hours) AS occupied_hours
      FROM daily GROUP BY ALL),
{_BERTH_CALLS},
m AS (SELECT id_berco, id_atracacao, s, e,
             unnest(generate_series(date_trunc('month', s), date_trunc('month', e), INTERVAL 1 MONTH)) AS ms
      FROM iv),
c AS (SELECT id_berco, CAST(ms AS DATE) AS month_start, count(*) AS calls FROM m
      WHERE ms < e AND ms + INTERVAL 1 MONTH > s GROUP BY ALL)
SELECT h.id_berco, h.month_start, c.calls, h.occupied_hours,
       h.occupied_hours / (day(last_day(h.month_start)) * 24.0) AS share
FROM h JOIN c ON h.id_berco = c.id_berco AND h.month_start = c.month_start
"""

CALL_REVISION_HISTORY_SQL = f"""
WITH r AS (SELECT *, row_number() OVER (PARTITION BY id_atracacao ORDER BY loaded_at DESC NULLS LAST,
                                        file_year DESC NULLS LAST, {_CALL_TEXT_ORDER}) AS n FROM port_calls),
d AS (SELECT r.*, p.n IS NULL AS first, list_filter(
             [{", ".join(f"CASE WHEN r.{c} IS DISTINCT FROM p.{c} THEN '{c}' END" for c in _CALL_VALUES)}],
             lambda x: x IS NOT NULL) AS differs
      FROM r LEFT JOIN r p ON p.id_atracacao = r.id_atracacao AND p.n = r.n + 1)
SELECT id_atracacao, CAST(row_number() OVER w AS INTEGER) AS version, loaded_at AS valid_from,
       lead(loaded_at) OVER w AS valid_to, CASE WHEN first THEN [] ELSE differs END AS changed, {", ".join(_CALL_VALUES)}
FROM d WHERE first OR len(differs) > 0 WINDOW w AS (PARTITION BY id_atracacao ORDER BY n DESC)
"""

ANCHORAGE_QUEUE_DAILY_SQL = f"""
WITH q AS (SELECT id_atracacao, coalesce(cdtup, '<null>') AS place, {ts('data_chegada')} AS s, {ts('data_atracacao')} AS e
           FROM ({CURRENT_CALLS_SQL})),
d AS (SELECT *, unnest(generate_series(date_trunc('day', s), date_trunc('day', e), INTERVAL 1 DAY)) AS day_start
      FROM q WHERE e > s),
c AS (SELECT place, CAST(day_start AS DATE) AS day, greatest(s, day_start) AS cs, least(e, day_start + INTERVAL 1 DAY) AS ce
      FROM d WHERE greatest(s, day_start) < least(e, day_start + INTERVAL 1 DAY)),
m AS (SELECT place, day, max(n) AS peak_queue
      FROM (SELECT a.place, a.day, a.cs, count(*) AS n
            FROM (SELECT DISTINCT place, day, cs FROM c) a JOIN c b ON a.place = b.place AND a.day = b.day AND b.cs <= a.cs AND b.ce > a.cs
            GROUP BY ALL) GROUP BY ALL)
SELECT nullif(place, '<null>') AS cdtup, day, count(*) AS ships, sum({hours('cs', 'ce')}) AS waiting_hours, any_value(peak_queue) AS peak_queue
FROM c JOIN m USING (place, day) GROUP BY place, day
"""
