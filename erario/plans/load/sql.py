"""DuckDB SQL equivalents of the load jobs' results."""

from erario.functions.sql import IS_EDUCATION_LABEL, is_number, strip, to_number
from erario.operators.sql import LATEST_PULLS_SQL, facts, items, selected_cells_sql
from erario.plans.dashboard.sql import (
    EDUCATION_TOTAL_SQL,
    category_totals_sql,
    headline_totals_sql,
    format_money_sql,
)
from erario.plans.ingest.sql import SHEET_MEASUREMENTS_SQL, landed_responses_sql
from erario.tables import (
    INDICATORS,
    LEGAL_FLAGS,
    REGISTRY_ITEM_FIELDS,
    REPORT_ITEM_FIELDS,
)

VALID_FACT_PREDICATE = "length(cod_conta) <= 100 AND length(estagio_orcamentario) <= 50 AND valor IS NOT NULL"


def untouched_facts_sql(table: str) -> str:
    """Return SQL for the stored facts of reports that have no successful pull."""
    return f"""
        SELECT * FROM {table} stored WHERE NOT EXISTS (
            FROM report_responses pull
            WHERE status = 200 AND pull.id_ibge = stored.id_ibge AND ano * 100 + periodo = stored.id_tempo)"""


UNTOUCHED_FACTS_SQL = untouched_facts_sql("fato_fiscal")


def registry_entries_sql(responses: str = "entity_responses") -> str:
    """Return SQL for the municipal registry entries with a numeric id. Out-of-range populations become null."""
    return f"""
        SELECT load_seq, item_pos, TRY_CAST(trunc({to_number("cod_ibge")}) AS BIGINT) AS id_ibge,
               ente AS nome_municipio, uf, cnpj,
               CASE WHEN {is_number("entry.populacao")}
                    THEN TRY_CAST(trunc({to_number("entry.populacao")}) AS INTEGER) ELSE 0 END AS populacao
        FROM ({items(responses)}) entry
        WHERE esfera = 'M' AND TRY_CAST(trunc({to_number("cod_ibge")}) AS BIGINT) IS NOT NULL"""


def _listed_cities_sql(responses: str = "entity_responses") -> str:
    return f"""
        SELECT id_ibge, nome_municipio, uf, populacao,
               CASE WHEN populacao < 20000 THEN 'Muito Pequeno' WHEN populacao < 100000 THEN 'Pequeno'
                    WHEN populacao < 750000 THEN 'Médio' ELSE 'Grande' END AS porte_municipio, cnpj, load_seq
        FROM ({registry_entries_sql(responses)})
        WHERE length(nome_municipio) <= 100 AND length(uf) <= 2 AND coalesce(length(cnpj), 0) <= 14
          AND populacao IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY id_ibge ORDER BY load_seq DESC, item_pos DESC) = 1"""


def _reported_accounts_sql(responses: str = "report_responses") -> str:
    return f"""
        SELECT slug AS cod_conta, label AS nome_conta FROM ({selected_cells_sql(responses=responses)}) WHERE length(slug) <= 100
        QUALIFY row_number() OVER (PARTITION BY slug ORDER BY load_seq DESC, item_pos) = 1"""


def _reported_periods_sql(responses: str = "report_responses") -> str:
    return f"""
        SELECT id_tempo, ano, periodo AS periodo_cod,
               CASE periodo WHEN 0 THEN 'Anual (DCA)' ELSE periodo || 'º Bimestre (RREO)' END AS periodo_rotulo
        FROM ({selected_cells_sql(responses=responses)})
        QUALIFY row_number() OVER (PARTITION BY id_tempo ORDER BY load_seq DESC) = 1"""


VERSIONED_CITIES_SQL = f"""
    WITH listed AS (FROM ({_listed_cities_sql()}) SEMI JOIN target_cities USING (id_ibge))
    FROM listed UNION ALL SELECT *, NULL FROM dim_municipio ANTI JOIN listed USING (id_ibge)"""

UPDATED_CITIES_SQL = f"SELECT * EXCLUDE (load_seq) FROM ({VERSIONED_CITIES_SQL})"

UPDATED_ACCOUNTS_SQL = f"""
    SELECT cod_conta, coalesce(reported.nome_conta, stored.nome_conta) AS nome_conta,
           {", ".join(f"CASE WHEN stored.nome_conta IS NULL THEN false ELSE {flag} END AS {flag}" for flag in LEGAL_FLAGS)}
    FROM dim_legislacao_contas stored FULL JOIN ({_reported_accounts_sql()}) reported USING (cod_conta)"""

UPDATED_PERIODS_SQL = f"""
    WITH reported AS ({_reported_periods_sql()})
    FROM reported UNION ALL FROM dim_tempo ANTI JOIN reported USING (id_tempo)"""

REGISTRY_CHANGES_SQL = f"""
    SELECT id_ibge,
           CASE WHEN s.uf IS NULL THEN 'new' WHEN r.uf IS NULL THEN 'unlisted'
                WHEN s.nome_municipio <> r.nome_municipio THEN 'renamed'
                WHEN s.porte_municipio IS DISTINCT FROM r.porte_municipio THEN 'band'
                WHEN s.uf <> r.uf OR s.populacao IS DISTINCT FROM r.populacao OR s.cnpj IS DISTINCT FROM r.cnpj
                THEN 'updated' END AS change,
           s.nome_municipio AS old_name, r.nome_municipio AS new_name,
           s.populacao AS old_population, r.populacao AS new_population,
           s.porte_municipio AS old_band, r.porte_municipio AS new_band
    FROM dim_municipio s FULL JOIN ({_listed_cities_sql()}) r USING (id_ibge) WHERE change IS NOT NULL"""

FISCAL_FACTS_SQL = facts()

_REVENUE_PREDICATE = """
    contains(lower(coluna), 'receitas realizadas') AND regexp_matches(lower(conta), 'imposto|cota-parte|fundeb')"""

REVENUE_FACTS_SQL = (
    f"SELECT * FROM ({facts(_REVENUE_PREDICATE)}) WHERE {VALID_FACT_PREDICATE}"
)

_OTHER_EXPENSE_PREDICATE = f"""
    contains(lower(coluna), 'despesas liquidadas') AND NOT {IS_EDUCATION_LABEL} AND regexp_matches(lower(conta),
        'saúde|hospital|ambulatório|assistência|abrigo|acolhimento|pessoal|folha|salário|aposentadoria')"""

OTHER_EXPENSE_FACTS_SQL = f"""
    SELECT * FROM ({facts(_OTHER_EXPENSE_PREDICATE, annex=strip("anexo"))})
    WHERE {VALID_FACT_PREDICATE} AND coalesce(length(anexo_origem), 0) <= 50 AND load_seq IN ({LATEST_PULLS_SQL})"""

APPENDED_FACTS_SQL = f"""
    SELECT (SELECT coalesce(max(id_fato), 0) FROM fato_fiscal) + row_number() OVER (ORDER BY load_seq, item_pos)
           AS id_fato, * EXCLUDE (load_seq, item_pos)
    FROM ({FISCAL_FACTS_SQL}) SEMI JOIN dim_municipio USING (id_ibge) WHERE {VALID_FACT_PREDICATE}"""


def _loaded_star_ctes(stored_facts_sql: str, pull_predicate: str) -> str:
    return f"""
        cities AS ({UPDATED_CITIES_SQL}),
        facts AS (
            {stored_facts_sql} UNION ALL BY NAME
            FROM ({FISCAL_FACTS_SQL}) SEMI JOIN cities USING (id_ibge) WHERE {VALID_FACT_PREDICATE} AND {pull_predicate})"""


_APPENDED_STAR_CTES = _loaded_star_ctes("FROM fato_fiscal", "true")
REPLACED_STAR_CTES = _loaded_star_ctes(
    UNTOUCHED_FACTS_SQL, f"load_seq IN ({LATEST_PULLS_SQL})"
)

_SLICE_SUMMARY_SQL = f"""
    SELECT id_ibge, id_tempo, nome_municipio, periodo_rotulo, count(*) AS n_facts, count(nome_conta) AS n_named,
           CAST(sum(valor) AS DECIMAL(30,2)) AS total
    FROM facts LEFT JOIN cities USING (id_ibge) LEFT JOIN ({UPDATED_PERIODS_SQL}) USING (id_tempo)
    LEFT JOIN ({UPDATED_ACCOUNTS_SQL}) USING (cod_conta) GROUP BY ALL"""

APPENDED_STAR_SLICES_SQL = f"WITH {_APPENDED_STAR_CTES} {_SLICE_SUMMARY_SQL}"

REPLACED_STAR_SLICES_SQL = f"WITH {REPLACED_STAR_CTES} {_SLICE_SUMMARY_SQL}"

_FACT_VALUE_COLUMNS = (
    "id_ibge, id_tempo, cod_conta, anexo_origem, estagio_orcamentario, valor"
)


def _slice_totals_sql(source_sql: str) -> str:
    return f"SELECT id_ibge, id_tempo, count(*) AS n, sum(valor) AS amount FROM ({source_sql}) GROUP BY ALL"


MERGED_REPORTS_SQL = f"""
    WITH {REPLACED_STAR_CTES},
    earlier AS (SELECT {_FACT_VALUE_COLUMNS} FROM fato_fiscal), later AS (SELECT {_FACT_VALUE_COLUMNS} FROM facts),
    pulls AS (
        SELECT id_ibge, CAST(ano AS BIGINT) * 100 + periodo AS id_tempo, max(load_seq) AS load_seq
        FROM report_responses WHERE status = 200 GROUP BY ALL)
    SELECT id_ibge, id_tempo, load_seq,
           CASE WHEN added.n IS NULL AND removed.n IS NULL THEN 'unchanged' WHEN was.n IS NULL THEN 'new'
                WHEN kept.n IS NULL THEN 'emptied' ELSE 'restated' END AS outcome,
           coalesce(added.n, 0) AS n_added, coalesce(removed.n, 0) AS n_removed,
           CAST(coalesce(kept.amount, 0) - coalesce(was.amount, 0) AS DECIMAL(30,2)) AS difference,
           coalesce(kept.n, 0) AS n_facts, CASE outcome WHEN 'unchanged' THEN 0 ELSE n_facts END AS n_written,
           CAST(coalesce(kept.amount, 0) AS DECIMAL(30,2)) AS total
    FROM pulls
    LEFT JOIN ({_slice_totals_sql("FROM earlier")}) was USING (id_ibge, id_tempo)
    LEFT JOIN ({_slice_totals_sql("FROM later")}) kept USING (id_ibge, id_tempo)
    LEFT JOIN ({_slice_totals_sql("FROM later EXCEPT ALL FROM earlier")}) added USING (id_ibge, id_tempo)
    LEFT JOIN ({_slice_totals_sql("FROM earlier EXCEPT ALL FROM later")}) removed USING (id_ibge, id_tempo)"""

TOTALS_BEFORE_AND_AFTER_SQL = f"""
    WITH {_APPENDED_STAR_CTES}
    SELECT nome_municipio, earlier.basis AS basis_before, earlier.total_mde AS total_before,
           later.basis AS basis_after, later.total_mde AS total_after
    FROM ({EDUCATION_TOTAL_SQL}) earlier
    FULL JOIN ({headline_totals_sql("facts", "cities")}) later USING (nome_municipio)"""

PUBLISHED_CATEGORIES_SQL = f"""
    WITH answers AS (
        SELECT * REPLACE (row_number() OVER (ORDER BY ano, periodo, id_ibge) AS load_seq)
        FROM (FROM report_responses SEMI JOIN target_cities USING (id_ibge)
              QUALIFY load_seq = max(load_seq) OVER (PARTITION BY id_ibge, ano, periodo))),
    cities AS ({UPDATED_CITIES_SQL}),
    facts AS (
        FROM fato_fiscal UNION ALL BY NAME
        FROM ({facts(responses="answers")}) SEMI JOIN cities USING (id_ibge) WHERE {VALID_FACT_PREDICATE}),
    accounts AS (
        SELECT cod_conta, coalesce(reported.nome_conta, stored.nome_conta) AS nome_conta
        FROM dim_legislacao_contas stored FULL JOIN ({_reported_accounts_sql("answers")}) reported USING (cod_conta))
    SELECT nome_municipio, nome_conta, list_order, total, {format_money_sql("total")} AS amount_text,
           {format_money_sql("total_mde")} AS headline_text
    FROM ({category_totals_sql("facts", "cities", "accounts")})
    JOIN ({headline_totals_sql("facts", "cities")}) USING (nome_municipio)"""

BACKFILL_REPORT_SQL = f"""
    WITH checked AS (
        SELECT *, {VALID_FACT_PREDICATE} AND id_ibge IN (SELECT id_ibge FROM ({UPDATED_CITIES_SQL})) AS accepted
        FROM ({FISCAL_FACTS_SQL})),
    stored AS (SELECT id_tempo FROM fato_fiscal UNION ALL SELECT id_tempo FROM checked WHERE accepted),
    periods AS (
        SELECT ano, periodo, count(DISTINCT load_seq) AS n_responses, count(*) FILTER (status <> 200) AS n_failed,
               count(*) FILTER (accepted) AS n_loaded,
               CAST(coalesce(sum(valor) FILTER (accepted), 0) AS DECIMAL(30,2)) AS total_loaded,
               count(*) FILTER (NOT accepted) AS n_rejected
        FROM report_responses LEFT JOIN checked USING (load_seq) GROUP BY ano, periodo)
    SELECT *, (SELECT count(*) FROM stored WHERE id_tempo = ano * 100 + periodo) AS n_stored FROM periods"""

_DEDUPLICATE_CLAUSE = "QUALIFY line_id = min(line_id) OVER (PARTITION BY load_seq)"

LANDED_STAR_FACTS_SQL = f"""
    WITH reports AS (FROM ({landed_responses_sql("rreo", REPORT_ITEM_FIELDS)}) {_DEDUPLICATE_CLAUSE}),
    registry AS (
        SELECT load_seq, status, body FROM ({landed_responses_sql("entes", REGISTRY_ITEM_FIELDS)}) {_DEDUPLICATE_CLAUSE})
    SELECT fact.load_seq, item_pos, id_ibge, nome_municipio, id_tempo, periodo_rotulo, cod_conta, nome_conta,
           estagio_orcamentario, valor
    FROM ({facts(responses="reports")}) fact JOIN ({_listed_cities_sql("registry")}) USING (id_ibge)
    JOIN ({_reported_periods_sql("reports")}) USING (id_tempo) JOIN ({_reported_accounts_sql("reports")}) USING (cod_conta)
    WHERE {VALID_FACT_PREDICATE}"""

_MEASURE_FIELDS = INDICATORS.fields[3:]
_LATEST_VALUE_AGGREGATES = ", ".join(
    f"arg_max(TRY_CAST(amount AS {field.type}), line_id) FILTER (measure = '{field.name}') AS {field.name}"
    for field in _MEASURE_FIELDS
)

UPDATED_INDICATORS_SQL = f"""
    WITH supplied AS (
        SELECT id_ibge, ano, {_LATEST_VALUE_AGGREGATES}
        FROM ({SHEET_MEASUREMENTS_SQL}) SEMI JOIN dim_municipio USING (id_ibge) GROUP BY id_ibge, ano),
    accepted AS (FROM supplied WHERE coalesce({", ".join(field.name for field in _MEASURE_FIELDS)}) IS NOT NULL)
    SELECT coalesce(id_desempenho, coalesce(max(id_desempenho) OVER (), 0)
                    + row_number() OVER (PARTITION BY id_desempenho IS NULL ORDER BY id_ibge, ano)) AS id_desempenho,
           id_ibge, ano, {", ".join(f"coalesce(accepted.{f.name}, stored.{f.name}) AS {f.name}" for f in _MEASURE_FIELDS)}
    FROM fato_indicadores_desempenho stored FULL JOIN accepted USING (id_ibge, ano)"""


def census_totals_sql(cities_table: str) -> str:
    """Return SQL for the municipal network's school, teacher and enrolment totals for the cities in ``cities_table``."""
    return f"""
        SELECT id_ibge, ano, count(*) AS n_schools, CAST(sum(docentes) AS BIGINT) AS n_teachers,
               TRY_CAST(sum(matriculas) AS INTEGER) AS enrolment
        FROM (SELECT DISTINCT * FROM censo_escolas) SEMI JOIN {cities_table} USING (id_ibge)
        WHERE lower(trim(rede, ' ')) = 'municipal' AND matriculas >= 0 GROUP BY id_ibge, ano"""


CENSUS_ENROLMENT_SQL = f"""
    WITH sums AS ({census_totals_sql("dim_municipio")})
    SELECT sums.*, total_matriculas_rede_municipal AS previous_enrolment,
           CASE WHEN id_desempenho IS NULL THEN 'insert'
                WHEN previous_enrolment = enrolment THEN 'unchanged' ELSE 'update' END AS action
    FROM sums LEFT JOIN fato_indicadores_desempenho USING (id_ibge, ano) WHERE enrolment IS NOT NULL"""
