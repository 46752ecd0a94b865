"""DuckDB reference queries for the data quality jobs."""

from erario.functions.sql import (
    IS_CUMULATIVE,
    IS_EDUCATION_LABEL,
    IS_TOTAL_LINE,
    headline_aggregates,
    is_number,
    slug,
    strip,
    to_amount,
)
from erario.operators.sql import (
    EDUCATION_EXPENSE_PREDICATE,
    LATEST_PULLS_SQL,
    cells,
    facts,
    items,
    selected_cells_sql,
)
from erario.plans.ingest.sql import SHEET_MEASUREMENTS_SQL
from erario.plans.load.sql import VALID_FACT_PREDICATE, registry_entries_sql
from erario.sources.sheets import LAYOUTS

CITY_VIOLATIONS_SQL = f"""
    SELECT load_seq, item_pos, column_name, id_ibge, rule
    FROM (SELECT load_seq, item_pos, id_ibge,
                 CASE WHEN e.nome_municipio IS NULL THEN 'not_null'
                      WHEN length(e.nome_municipio) > 100 THEN 'too_long' END AS nome_municipio,
                 CASE WHEN e.uf IS NULL THEN 'not_null' WHEN length(e.uf) > 2 THEN 'too_long' END AS uf,
                 CASE WHEN length(e.cnpj) > 14 THEN 'too_long' END AS cnpj,
                 CASE WHEN e.populacao IS NULL THEN 'out_of_range' END AS populacao
          FROM ({registry_entries_sql()}) e)
    UNPIVOT (rule FOR column_name IN (nome_municipio, uf, cnpj, populacao))"""

FACT_VIOLATIONS_SQL = f"""
    WITH facts AS ({facts()})
    SELECT load_seq, item_pos, 'cod_conta' AS column_name, id_ibge, id_tempo, 'too_long' AS rule,
           CAST(length(cod_conta) AS INTEGER) AS found_length
    FROM facts WHERE length(cod_conta) > 100
    UNION ALL SELECT load_seq, item_pos, 'estagio_orcamentario', id_ibge, id_tempo, 'too_long',
                     CAST(length(estagio_orcamentario) AS INTEGER)
    FROM facts WHERE length(estagio_orcamentario) > 50
    UNION ALL SELECT load_seq, item_pos, 'valor', id_ibge, id_tempo, 'out_of_range', NULL
    FROM facts WHERE valor IS NULL
    UNION ALL SELECT load_seq, item_pos, 'id_ibge', id_ibge, id_tempo, 'unknown_reference', NULL
    FROM facts ANTI JOIN dim_municipio USING (id_ibge)"""

REPEATED_KEYS_SQL = f"""
    SELECT source, key_text, count(*) AS n_rows
    FROM (SELECT 'entity_responses' AS source, concat_ws('|', load_seq, id_ibge) AS key_text FROM ({registry_entries_sql()})
          UNION ALL SELECT 'indicator_lines', concat_ws('|', id_ibge, ano, measure) FROM ({SHEET_MEASUREMENTS_SQL})
          UNION ALL SELECT 'censo_escolas', concat_ws('|', id_escola, ano) FROM censo_escolas
          UNION ALL SELECT 'target_cities', CAST(id_ibge AS VARCHAR) FROM target_cities)
    GROUP BY source, key_text HAVING count(*) > 1"""

_DIMENSION_BY_FOREIGN_KEY = {
    "id_ibge": "dim_municipio",
    "id_tempo": "dim_tempo",
    "cod_conta": "dim_legislacao_contas",
}

ORPHAN_KEYS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{key}' AS column_name, CAST({key} AS VARCHAR) AS missing_key,
           count(*) AS n_rows, min({id_column}) AS first_id
    FROM {table} ANTI JOIN {_DIMENSION_BY_FOREIGN_KEY[key]} USING ({key}) WHERE {key} IS NOT NULL GROUP BY {key}"""
    for table, id_column, foreign_keys in (
        ("fato_fiscal", "id_fato", _DIMENSION_BY_FOREIGN_KEY),
        ("fato_complementar", "id_fato", _DIMENSION_BY_FOREIGN_KEY),
        ("fato_indicadores_desempenho", "id_desempenho", ["id_ibge"]),
    )
    for key in foreign_keys
)

LOAD_FUNNEL_SQL = f"""
    WITH received AS (
        SELECT load_seq, count(*) AS received, bool_or(has_codes) AS has_codes,
               count(*) FILTER (contains(lower(coluna), 'despesas liquidadas')) AS liquidated
        FROM ({cells()}) GROUP BY load_seq)
    SELECT load_seq, id_ibge, ano, periodo, coalesce(received, 0) AS n_received,
           coalesce(liquidated, 0) AS n_liquidated, coalesce(kept, 0) AS n_kept, coalesce(made, 0) AS n_facts,
           CASE WHEN status <> 200 THEN 'http_error' WHEN n_received = 0 THEN 'no_data'
                WHEN NOT has_codes THEN 'no_code_column' WHEN n_kept = 0 THEN 'no_education_rows'
                WHEN n_facts = 0 THEN 'no_valid_amounts' ELSE 'loaded' END AS outcome
    FROM report_responses LEFT JOIN received USING (load_seq)
    LEFT JOIN (SELECT load_seq, count(*) AS kept FROM ({selected_cells_sql()}) GROUP BY load_seq) USING (load_seq)
    LEFT JOIN (SELECT load_seq, count(*) AS made FROM ({facts()}) GROUP BY load_seq) USING (load_seq)"""

SCHEMA_DRIFT_SQL = f"""
    SELECT ano, periodo, code_field, count(DISTINCT load_seq) AS n_responses, count(*) AS n_items,
           count(*) - count(code) AS n_no_code, count(*) - count(conta) AS n_no_label,
           count(*) FILTER (NOT {is_number("valor")}) AS n_bad_amount
    FROM (SELECT *, CASE WHEN count(cod_conta) OVER pull > 0 AND count(co_conta) OVER pull > 0 THEN 'both'
                         WHEN count(cod_conta) OVER pull > 0 THEN 'cod_conta'
                         WHEN count(co_conta) OVER pull > 0 THEN 'co_conta' ELSE 'none' END AS code_field
          FROM ({cells()}) WINDOW pull AS (PARTITION BY load_seq))
    GROUP BY ano, periodo, code_field"""

EXACT_FEED_CARDINALITY_SQL = f"""
    SELECT coalesce(nullif(concat_ws('-', ano, periodo), ''), 'all') AS scope, count(*) AS n_items,
           count(DISTINCT id_ibge) AS n_cities, count(DISTINCT conta) AS n_labels,
           count(DISTINCT (id_ibge, conta)) AS n_city_labels
    FROM ({items("report_responses")}) WHERE conta IS NOT NULL GROUP BY ROLLUP (ano, periodo)"""

EXACT_UNMATCHED_LABELS_SQL = f"""
    SELECT lower({strip("conta")}) AS label, count(*) AS n_items, CAST(sum(count(*)) OVER () AS BIGINT) AS n_total
    FROM ({items("report_responses")})
    WHERE contains(lower(coluna), 'despesas liquidadas') AND NOT {IS_EDUCATION_LABEL} GROUP BY label"""

TOTALS_AGAINST_DETAILS_SQL = f"""
    SELECT *, CAST(declared_total - detail_total AS DECIMAL(30,2)) AS difference, difference = 0 AS agrees
    FROM (SELECT id_ibge, ano, periodo, CAST(sum(amount) FILTER (is_total) AS DECIMAL(30,2)) AS declared_total,
                 CAST(sum(amount) FILTER (NOT is_total) AS DECIMAL(30,2)) AS detail_total,
                 count(*) FILTER (NOT is_total) AS n_details
          FROM (SELECT *, {to_amount("valor")} AS amount, {IS_TOTAL_LINE} AS is_total FROM ({cells()}))
          WHERE load_seq IN ({LATEST_PULLS_SQL}) AND amount IS NOT NULL AND {EDUCATION_EXPENSE_PREDICATE}
            AND contains(lower(coluna), 'até o bimestre')
          GROUP BY id_ibge, ano, periodo HAVING count(DISTINCT is_total) = 2)"""

BIMESTER_MISMATCHES_SQL = f"""
    WITH sums AS (
        SELECT id_ibge, cod_conta, ano, periodo_cod,
               CAST(sum(valor) FILTER ({IS_CUMULATIVE}) AS DECIMAL(30,2)) AS cumulative,
               CAST(sum(valor) FILTER (contains(lower(estagio_orcamentario), 'no bimestre')) AS DECIMAL(30,2))
               AS in_bimester
        FROM (SELECT DISTINCT * EXCLUDE (id_fato) FROM fato_fiscal) JOIN dim_tempo USING (id_tempo)
        WHERE id_ibge IS NOT NULL AND cod_conta IS NOT NULL AND periodo_cod BETWEEN 1 AND 6 GROUP BY ALL),
    earlier AS (SELECT id_ibge, cod_conta, ano, periodo_cod + 1 AS periodo_cod, cumulative AS previous FROM sums)
    SELECT id_ibge, cod_conta, ano, periodo_cod, cumulative,
           CASE periodo_cod WHEN 1 THEN 0 ELSE previous END AS previous_cumulative, in_bimester,
           CAST(cumulative - previous_cumulative - in_bimester AS DECIMAL(30,2)) AS difference
    FROM sums LEFT JOIN earlier USING (id_ibge, cod_conta, ano, periodo_cod) WHERE difference <> 0"""

RESTATEMENTS_SQL = f"""
    WITH pairs AS (
        SELECT load_seq, id_ibge, ano, periodo,
               lag(load_seq) OVER (PARTITION BY id_ibge, ano, periodo ORDER BY load_seq) AS previous_seq
        FROM report_responses WHERE status = 200 AND len(body.items) > 0 QUALIFY previous_seq IS NOT NULL),
    amounts AS (
        SELECT load_seq AS pull, {strip("item.conta")} AS conta, {strip("item.coluna")} AS coluna,
               CAST(sum({to_amount("valor")}) AS DECIMAL(30,2)) AS amount
        FROM ({items("report_responses")}) item WHERE item.conta IS NOT NULL AND item.coluna IS NOT NULL
        GROUP BY 1, 2, 3 HAVING amount IS NOT NULL),
    compared AS (
        FROM (SELECT load_seq, conta, coluna, amount AS old_value FROM pairs JOIN amounts ON pull = previous_seq)
        FULL JOIN (SELECT load_seq, conta, coluna, amount AS new_value FROM pairs JOIN amounts ON pull = load_seq)
        USING (load_seq, conta, coluna))
    SELECT load_seq, conta, coluna, previous_seq, id_ibge, ano, periodo,
           CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed' ELSE 'changed' END AS change,
           old_value, new_value
    FROM compared JOIN pairs USING (load_seq) WHERE old_value IS DISTINCT FROM new_value"""

_IS_FOLDED_PARENT = f"({slug('strip_accents(label)')} = 'educacao')"

ACCENT_FOLDING_EFFECT_SQL = f"""
    SELECT id_ibge, ano, periodo,
           {headline_aggregates(IS_CUMULATIVE, "(cod_conta = 'educacao')", "basis_default", "total_default")},
           {headline_aggregates(IS_CUMULATIVE, _IS_FOLDED_PARENT, "basis_folded", "total_folded")}
    FROM ({facts()})
    JOIN (SELECT load_seq, item_pos, ano, periodo, label FROM ({selected_cells_sql()})) USING (load_seq, item_pos)
    WHERE valor IS NOT NULL AND load_seq IN ({LATEST_PULLS_SQL}) GROUP BY id_ibge, ano, periodo"""

_ANNEX_EXPENSE_FILTER = f"{EDUCATION_EXPENSE_PREDICATE} AND anexo = 'RREO-Anexo 08'"

ANNEX_FILTER_EFFECT_SQL = f"""
    SELECT load_seq, pull.id_ibge, ano, periodo,
           count(*) FILTER (NOT filtered) AS n_all,
           CAST(coalesce(sum(valor) FILTER (NOT filtered), 0) AS DECIMAL(30,2)) AS total_all,
           count(*) FILTER (filtered) AS n_annex,
           CAST(coalesce(sum(valor) FILTER (filtered), 0) AS DECIMAL(30,2)) AS total_annex
    FROM (SELECT *, false AS filtered FROM ({facts()}) UNION ALL SELECT *, true FROM ({facts(_ANNEX_EXPENSE_FILTER)}))
    JOIN report_responses pull USING (load_seq) GROUP BY ALL"""

INDICATOR_COVERAGE_SQL = " UNION ALL ".join(
    f"""
    SELECT ano, '{dataset}' AS dataset, '{measure}' AS measure, count({measure}) AS n_cities,
           count({measure}) / (SELECT nullif(count(*), 0) FROM dim_municipio) AS coverage,
           '{dataset}' <> 'ideb' OR ano % 2 <> 0 AS due
    FROM (SELECT ano FROM dim_tempo UNION SELECT ano FROM fato_indicadores_desempenho)
    LEFT JOIN (FROM fato_indicadores_desempenho SEMI JOIN dim_municipio USING (id_ibge)) USING (ano) GROUP BY ano"""
    for dataset, measures in LAYOUTS.items()
    for measure in measures
)

STORE_AGAINST_SOURCE_SQL = f"""
    WITH pulls AS (
        SELECT id_ibge, ano, periodo, max(load_seq) AS load_seq, CAST(ano AS BIGINT) * 100 + periodo AS id_tempo
        FROM report_responses WHERE status = 200 GROUP BY id_ibge, ano, periodo),
    sides AS (
        SELECT *, true AS is_source FROM ({facts()}) WHERE {VALID_FACT_PREDICATE} UNION ALL BY NAME
        SELECT *, false AS is_source FROM fato_fiscal JOIN pulls USING (id_ibge, id_tempo)),
    sets AS (
        SELECT load_seq, valor, count(*) FILTER (is_source) AS sent, count(*) FILTER (NOT is_source) AS held
        FROM sides GROUP BY load_seq, cod_conta, estagio_orcamentario, valor)
    SELECT id_ibge, ano, periodo, load_seq,
           CAST(coalesce(sum(sent), 0) AS BIGINT) AS n_source, CAST(coalesce(sum(held), 0) AS BIGINT) AS n_stored,
           CAST(coalesce(sum(sent - least(sent, held)), 0) AS BIGINT) AS n_missing,
           n_stored - n_source + n_missing AS n_surplus,
           CAST(coalesce(sum(valor * CAST(sent AS INTEGER)), 0) AS DECIMAL(30,2)) AS source_total,
           CAST(coalesce(sum(valor * CAST(held AS INTEGER)), 0) AS DECIMAL(30,2)) AS stored_total,
           CASE WHEN n_missing = 0 AND n_surplus = 0 THEN 'equal' WHEN n_stored = 0 THEN 'not_loaded'
                WHEN n_source = 0 THEN 'withdrawn' WHEN n_missing = 0 AND min(sent) > 0 THEN 'repeated'
                ELSE 'differs' END AS state
    FROM pulls LEFT JOIN sets USING (load_seq) GROUP BY id_ibge, ano, periodo, load_seq"""

ANNUAL_AGAINST_CLOSING_SQL = f"""
    SELECT id_ibge, ano, cod_conta, CAST(sum(valor) FILTER (periodo_cod = 0) AS DECIMAL(30,2)) AS annual_amount,
           CAST(sum(valor) FILTER (periodo_cod = 6) AS DECIMAL(30,2)) AS closing_amount,
           CAST(coalesce(annual_amount, 0) - coalesce(closing_amount, 0) AS DECIMAL(30,2)) AS difference,
           CASE WHEN closing_amount IS NULL THEN 'annual_only' WHEN annual_amount IS NULL THEN 'closing_only'
                WHEN difference = 0 THEN 'agrees' ELSE 'differs' END AS outcome
    FROM (FROM (SELECT DISTINCT * EXCLUDE (id_fato) FROM fato_fiscal) JOIN dim_tempo USING (id_tempo)
          WHERE id_ibge IS NOT NULL AND cod_conta IS NOT NULL AND estagio_orcamentario ILIKE '%despesas liquidadas%'
            AND (periodo_cod = 0 OR periodo_cod = 6 AND {IS_CUMULATIVE})
          QUALIFY count(DISTINCT periodo_cod) OVER (PARTITION BY id_ibge, ano) = 2)
    GROUP BY id_ibge, ano, cod_conta"""
