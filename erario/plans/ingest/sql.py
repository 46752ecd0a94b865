"""DuckDB SQL equivalents of the ingest jobs."""

from erario.operators.sql import facts, items
from erario.tables import REGISTRY_ITEM_FIELDS, REPORT_ITEM_FIELDS


def _parse_integer_sql(position: int, sql_type: str) -> str:
    value = f"CAST(envelope[{position}] AS VARCHAR)"
    return f"CASE WHEN regexp_full_match({value}, '-?[0-9]+') THEN TRY_CAST({value} AS {sql_type}) END"


PARSED_LINES_SQL = f"""
    WITH objects AS (
        SELECT *, CASE WHEN json_valid(raw_line) AND ltrim(raw_line) LIKE '{{%' THEN raw_line END AS doc
        FROM landed_lines),
    extracted AS (
        SELECT *, json_extract(doc, ['$.load_seq', '$.status', '$.id_ibge', '$.ano', '$.periodo']) AS envelope,
               CAST(coalesce(json_array_length(doc, '$.body.items'), 0) AS BIGINT) AS n_items
        FROM objects),
    typed AS (
        SELECT *, {_parse_integer_sql(1, "BIGINT")} AS load_seq, {_parse_integer_sql(2, "INTEGER")} AS status,
               {_parse_integer_sql(3, "BIGINT")} AS id_ibge, {_parse_integer_sql(4, "INTEGER")} AS ano, {_parse_integer_sql(5, "INTEGER")} AS periodo
        FROM extracted)
    SELECT *, load_seq IS NOT NULL AND status IS NOT NULL
              AND (feed <> 'rreo' OR (id_ibge IS NOT NULL AND ano IS NOT NULL AND periodo IS NOT NULL)) AS valid
    FROM typed"""


def landed_responses_sql(feed: str, item_fields: tuple[str, ...]) -> str:
    """Build a query for a feed's valid lines with typed bodies, quoting numeric item fields to preserve precision."""
    quoted_json = rf"""regexp_replace(doc, '("(?:{"|".join(item_fields)})"\s*:\s*)(-?[0-9][0-9.eE+-]*)', '\1"\2"', 'g')"""
    item_schema = ", ".join(f'"{name}": "VARCHAR"' for name in item_fields)
    return f"""
        SELECT line_id, load_seq, id_ibge, ano, periodo, status,
               json_transform(json_extract({quoted_json}, '$.body'), '{{"items": [{{{item_schema}}}]}}') AS body
        FROM ({PARSED_LINES_SQL}) WHERE valid AND feed = '{feed}'"""


LANDED_REPORT_CELLS_SQL = f"""
    SELECT load_seq, id_ibge, ano, periodo, item_pos, {", ".join(REPORT_ITEM_FIELDS)}
    FROM ({items("(" + landed_responses_sql("rreo", REPORT_ITEM_FIELDS) + ")")})"""

LANDED_REGISTRY_ENTRIES_SQL = f"""
    SELECT load_seq, item_pos, {", ".join(REGISTRY_ITEM_FIELDS)}
    FROM ({items("(" + landed_responses_sql("entes", REGISTRY_ITEM_FIELDS) + ")")})"""

LANDED_FILE_AUDIT_SQL = f"""
    WITH kinds AS (
        SELECT *, CASE WHEN trim(raw_line, ' ') = '' THEN 'blank'
                       WHEN doc IS NULL THEN 'corrupt'
                       WHEN NOT valid THEN 'incomplete'
                       WHEN line_id > min(line_id) OVER (PARTITION BY valid, feed, load_seq) THEN 'repeated'
                       WHEN status <> 200 THEN 'failed'
                       WHEN n_items = 0 THEN 'empty'
                       ELSE 'usable' END AS kind
        FROM ({PARSED_LINES_SQL}))
    SELECT feed, file_name, count(*) AS n_lines,
           count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'corrupt') AS n_corrupt,
           count(*) FILTER (kind = 'incomplete') AS n_incomplete, count(*) FILTER (kind = 'repeated') AS n_repeated,
           count(*) FILTER (kind = 'failed') AS n_failed, count(*) FILTER (kind = 'empty') AS n_empty,
           count(*) FILTER (kind = 'usable') AS n_usable,
           CAST(coalesce(sum(n_items) FILTER (kind = 'usable'), 0) AS BIGINT) AS n_items
    FROM kinds GROUP BY feed, file_name"""

SHEET_MEASUREMENTS_SQL = r"""
    WITH layouts(dataset, measures) AS (VALUES
        ('ideb', ['nota_ideb_anos_iniciais', 'nota_ideb_anos_finais']),
        ('censo', ['total_matriculas_rede_municipal']),
        ('rendimento', ['taxa_aprovacao_media']),
        ('inse', ['nivel_socioeconomico_inse']),
        ('social', ['cobertura_atencao_basica', 'idhm_longevidade', 'familias_cadastro_unico',
                    'total_servidores_ativos'])),
    records AS (
        SELECT line_id, measures, list_transform(
                   regexp_extract_all(raw_line || ';', '( *"(?:[^"]|"")*" *|[^;]*);', 1),
                   lambda field: trim(regexp_replace(trim(field, ' '), '^"(.*)"$', '\1'), ' ')) AS fields
        FROM indicator_lines JOIN layouts USING (dataset)),
    entries AS (
        SELECT line_id, unnest(measures) AS measure, fields[1] AS city, fields[3] AS year, unnest(fields[4:]) AS entry
        FROM records
        WHERE len(fields) = 3 + len(measures)
          AND regexp_full_match(fields[1], '[0-9]{1,18}') AND regexp_full_match(fields[3], '[0-9]{4}'))
    SELECT line_id, measure, TRY_CAST(city AS BIGINT) AS id_ibge, TRY_CAST(year AS INTEGER) AS ano,
           CASE WHEN regexp_full_match(entry, '-?[0-9]+([.,][0-9]+)?')
                THEN TRY_CAST(replace(entry, ',', '.') AS DECIMAL(24,4)) END AS amount
    FROM entries"""

_REQUESTS_SQL = """
    SELECT id_ibge, unnest((SELECT list(DISTINCT {ano: ano, periodo: periodo}) FROM report_responses),
                           recursive := true)
    FROM (SELECT DISTINCT id_ibge FROM target_cities)"""

_LATEST_RESPONSES_SQL = """
    SELECT * EXCLUDE (body), CASE WHEN status = 200 THEN body.items END AS items FROM report_responses
    QUALIFY load_seq = max(load_seq) OVER (PARTITION BY id_ibge, ano, periodo)"""

FETCHED_REPORTS_SQL = f"""
    SELECT id_ibge, ano, periodo, coalesce(status, 404) AS status, coalesce(len(items), 0) AS n_items,
           coalesce(len(list_filter(items, lambda item: item.valor IS NOT NULL)), 0) AS n_amounts
    FROM ({_REQUESTS_SQL}) LEFT JOIN ({_LATEST_RESPONSES_SQL}) USING (id_ibge, ano, periodo)"""

FETCHED_ANNEX_FACTS_SQL = f"""
    WITH sent AS (
        SELECT * EXCLUDE (items), {{items: list_filter(items, lambda item: item.anexo = 'RREO-Anexo 08')}} AS body
        FROM ({_LATEST_RESPONSES_SQL})),
    made AS (
        SELECT load_seq, count(*) AS n_facts, sum(valor) AS total FROM ({facts(responses="sent")}) GROUP BY load_seq)
    SELECT id_ibge, ano, periodo, coalesce(status, 404) AS status, coalesce(len(body.items), 0) AS n_items,
           coalesce(n_facts, 0) AS n_facts, CAST(coalesce(total, 0) AS DECIMAL(30,2)) AS total
    FROM ({_REQUESTS_SQL}) LEFT JOIN sent USING (id_ibge, ano, periodo) LEFT JOIN made USING (load_seq)"""

MISSING_REPORTS_SQL = """
    WITH bimesters AS (
        SELECT list({ano: ano, periodo: periodo})
        FROM (SELECT ano, periodo FROM report_responses UNION SELECT ano, periodo_cod FROM dim_tempo)
        WHERE periodo BETWEEN 1 AND 6),
    missing AS (
        SELECT id_ibge, unnest((FROM bimesters), recursive := true) FROM target_cities
        EXCEPT SELECT id_ibge, ano, periodo_cod FROM fato_fiscal JOIN dim_tempo USING (id_tempo)
        EXCEPT SELECT id_ibge, ano, periodo FROM report_responses WHERE status = 200 AND len(body.items) > 0)
    SELECT id_ibge, ano, periodo, count(load_seq) AS n_pulls, arg_max(status, load_seq) AS last_status,
           CASE WHEN count(load_seq) = 0 THEN 'never_requested'
                WHEN bool_or(status = 200) THEN 'empty' ELSE 'failed' END AS reason
    FROM missing LEFT JOIN report_responses USING (id_ibge, ano, periodo) GROUP BY id_ibge, ano, periodo"""

RETRIED_REPORTS_SQL = """
    WITH turns AS (
        SELECT *, row_number() OVER (PARTITION BY id_ibge, ano, periodo ORDER BY load_seq) AS attempt
        FROM report_responses),
    calls AS (
        FROM (SELECT DISTINCT id_ibge FROM target_cities), (SELECT DISTINCT ano, periodo FROM report_responses),
             range(1, 4) attempts(attempt)),
    answers AS (
        SELECT id_ibge, ano, periodo, attempt, coalesce(status, CASE attempt WHEN 1 THEN 404 ELSE 503 END) AS answer,
               CASE WHEN status = 200 THEN coalesce(len(body.items), 0) ELSE 0 END AS n_items
        FROM calls LEFT JOIN turns USING (id_ibge, ano, periodo, attempt))
    SELECT id_ibge, ano, periodo, attempt AS n_attempts, answer AS status, n_items
    FROM answers WHERE attempt = 3 OR (answer <> 429 AND answer < 500)
    QUALIFY attempt = min(attempt) OVER (PARTITION BY id_ibge, ano, periodo)"""
