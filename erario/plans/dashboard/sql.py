"""DuckDB reference queries for the expected output of the dashboard jobs."""

from erario.functions.sql import IS_CUMULATIVE, IS_PARENT, headline_aggregates

_CITY_FACTS_SQL = f"""(
    SELECT *, {IS_CUMULATIVE} AND NOT {IS_PARENT} AS is_detail FROM fato_fiscal JOIN dim_municipio USING (id_ibge))"""
_HEADLINE_COLUMNS = headline_aggregates(IS_CUMULATIVE, IS_PARENT, "basis", "total_mde")


def headline_totals_sql(facts: str, cities: str) -> str:
    """Build a query over the given tables for the headline total per city name."""
    return f"SELECT nome_municipio, {_HEADLINE_COLUMNS} FROM {facts} JOIN {cities} USING (id_ibge) GROUP BY nome_municipio"


def category_totals_sql(facts: str, cities: str, accounts: str) -> str:
    """Build a query over the given tables for the total per city name and account name."""
    return f"""
        SELECT nome_municipio, nome_conta, CAST(sum(valor) AS DECIMAL(30,2)) AS total,
               row_number() OVER (PARTITION BY nome_municipio ORDER BY nome_conta) AS list_order
        FROM (SELECT nome_municipio, coalesce(nome_conta, cod_conta) AS nome_conta, valor,
                     {IS_CUMULATIVE} AND NOT {IS_PARENT} AS is_detail
              FROM {facts} JOIN {cities} USING (id_ibge) LEFT JOIN {accounts} USING (cod_conta)
              QUALIFY is_detail OR NOT bool_or(is_detail) OVER (PARTITION BY nome_municipio))
        WHERE nome_conta IS NOT NULL GROUP BY nome_municipio, nome_conta"""


def format_money_sql(amount: str) -> str:
    """Build an expression that formats an amount in whole or half cents as currency, using integer arithmetic."""
    thousandths = f"CAST(abs({amount}) * 1000 AS HUGEINT)"
    cents = f"({thousandths} // 10 + CAST({thousandths} % 20 = 15 AS INTEGER))"
    return f"""format('R$ {{}}{{:,}}.{{:02d}}', CASE WHEN {amount} < 0 AND {cents} > 0 THEN '-' ELSE '' END,
                      CAST({cents} // 100 AS BIGINT), CAST({cents} % 100 AS INTEGER))"""


STAR_VIEW_SQL = """
    SELECT fato_fiscal.*, dim_municipio.* EXCLUDE (id_ibge), coalesce(nome_conta, cod_conta) AS nome_conta
    FROM fato_fiscal JOIN dim_municipio USING (id_ibge) LEFT JOIN dim_legislacao_contas USING (cod_conta)"""

CITY_PROFILES_SQL = f"""
    SELECT nome_municipio, row_number() OVER (ORDER BY id_fato) AS list_order, id_fato AS first_id_fato,
           populacao, porte_municipio, left(CAST(id_tempo AS VARCHAR), 4) AS ano
    FROM (SELECT * FROM {_CITY_FACTS_SQL} QUALIFY id_fato = min(id_fato) OVER (PARTITION BY nome_municipio))"""

EDUCATION_TOTAL_SQL = headline_totals_sql("fato_fiscal", "dim_municipio")

EDUCATION_TOTAL_BY_PERIOD_SQL = f"""
    SELECT id_ibge, id_tempo, nome_municipio, uf, count(*) AS n_facts, {_HEADLINE_COLUMNS}
    FROM {_CITY_FACTS_SQL} WHERE id_tempo IS NOT NULL GROUP BY id_ibge, id_tempo, nome_municipio, uf"""

SPEND_BY_CATEGORY_SQL = category_totals_sql(
    "fato_fiscal", "dim_municipio", "dim_legislacao_contas"
)

SPEND_BY_CITY_SQL = f"""
    SELECT nome_municipio, CAST(sum(valor) AS DECIMAL(30,2)) AS total,
           row_number() OVER (ORDER BY nome_municipio) AS list_order
    FROM (SELECT * FROM {_CITY_FACTS_SQL} QUALIFY is_detail OR NOT bool_or(is_detail) OVER ())
    GROUP BY nome_municipio"""

CITY_COMPARISON_BY_PERIOD_SQL = f"""
    SELECT id_tempo, id_ibge, nome_municipio, fallback, CAST(sum(valor) AS DECIMAL(30,2)) AS total,
           rank() OVER (PARTITION BY id_tempo ORDER BY sum(valor) DESC) AS total_rank
    FROM (SELECT *, NOT bool_or(is_detail) OVER (PARTITION BY id_tempo) AS fallback FROM {_CITY_FACTS_SQL})
    WHERE id_tempo IS NOT NULL AND (is_detail OR fallback)
    GROUP BY id_tempo, id_ibge, nome_municipio, fallback"""

NAMESAKE_CITIES_SQL = f"""
    WITH cities AS (
        SELECT id_ibge, nome_municipio, uf,
               CAST(coalesce(sum(valor) FILTER (is_detail), 0) AS DECIMAL(30,2)) AS own_total
        FROM {_CITY_FACTS_SQL} GROUP BY ALL)
    SELECT id_ibge, nome_municipio, uf, count(*) OVER same_name AS n_cities, own_total,
           CAST(sum(own_total) OVER same_name AS DECIMAL(30,2)) AS name_total
    FROM cities WINDOW same_name AS (PARTITION BY nome_municipio) QUALIFY n_cities > 1"""

CITY_PAGES_SQL = f"""
    WITH categories AS (SELECT nome_municipio, count(*) AS n_categories FROM ({SPEND_BY_CATEGORY_SQL}) GROUP BY ALL)
    SELECT nome_municipio, 'Resultados de ' || nome_municipio || ' - Ano ' || ano AS heading,
           format('{{:,}} hab', populacao) AS population_text, porte_municipio,
           {format_money_sql("total_mde")} AS total_text,
           coalesce(n_categories, 0) AS n_categories, total AS compared_total
    FROM ({CITY_PROFILES_SQL}) JOIN ({EDUCATION_TOTAL_SQL}) USING (nome_municipio)
    LEFT JOIN categories USING (nome_municipio) LEFT JOIN ({SPEND_BY_CITY_SQL}) USING (nome_municipio)"""
