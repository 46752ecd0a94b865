"""DuckDB reference queries for the spending jobs."""

from erario.functions.sql import (
    IS_CUMULATIVE,
    IS_EDUCATION_LABEL,
    IS_PARENT,
    IS_TOTAL_LINE,
    divide_to_cents,
    to_amount,
)
from erario.operators.sql import LATEST_PULLS_SQL, cells

_SPENDING_FACTS = f"""
    FROM (SELECT DISTINCT * EXCLUDE (id_fato) FROM fato_fiscal) JOIN dim_tempo USING (id_tempo)
    WHERE id_ibge IS NOT NULL AND periodo_cod BETWEEN 1 AND 6 AND {IS_CUMULATIVE} AND NOT {IS_PARENT}"""

_LATEST_FACTS = f"{_SPENDING_FACTS} QUALIFY periodo_cod = max(periodo_cod) OVER (PARTITION BY id_ibge, ano)"

ANNUAL_SPEND_SQL = f"""
    SELECT id_ibge, ano, periodo_cod, count(*) AS n_facts, CAST(sum(valor) AS DECIMAL(30,2)) AS spend,
           periodo_cod = 6 AS full_year
    FROM ({_LATEST_FACTS}) GROUP BY id_ibge, ano, periodo_cod"""

CATEGORY_SHARES_SQL = f"""
    SELECT id_ibge, ano, cod_conta, coalesce(any_value(nome_conta), cod_conta) AS nome_conta,
           CAST(sum(valor) AS DECIMAL(30,2)) AS amount, CAST(sum(valor) AS DOUBLE) / nullif(spend, 0) AS share,
           rank() OVER (PARTITION BY id_ibge, ano ORDER BY sum(valor) DESC) AS amount_rank
    FROM ({_LATEST_FACTS}) JOIN ({ANNUAL_SPEND_SQL}) USING (id_ibge, ano)
    LEFT JOIN dim_legislacao_contas USING (cod_conta)
    WHERE cod_conta IS NOT NULL GROUP BY id_ibge, ano, cod_conta, spend"""

SPEND_GROWTH_SQL = f"""
    SELECT id_ibge, ano, spend,
           CASE WHEN lag(ano) OVER years = ano - 1 THEN lag(spend) OVER years END AS previous_spend,
           CASE WHEN previous_spend > 0 THEN CAST(spend - previous_spend AS DOUBLE) / previous_spend END AS growth,
           CAST(count(*) OVER (years RANGE 2 PRECEDING) AS INTEGER) AS n_years,
           avg(spend) OVER (years RANGE 2 PRECEDING) AS mean_spend
    FROM ({ANNUAL_SPEND_SQL}) WHERE full_year WINDOW years AS (PARTITION BY id_ibge ORDER BY ano)"""

REAL_SPEND_GROWTH_SQL = f"""
    WITH levels AS (SELECT ano, arg_max(indice, id_indice) AS level FROM indice_precos WHERE indice > 0 GROUP BY ano),
    deflated AS (
        SELECT id_ibge, ano, (SELECT max(ano) FROM levels) AS base_year, spend,
               CAST(spend AS DOUBLE) * (SELECT arg_max(level, ano) FROM levels) / level AS real_spend
        FROM ({ANNUAL_SPEND_SQL}) LEFT JOIN levels USING (ano) WHERE full_year)
    SELECT *, CASE WHEN previous_real_spend > 0 THEN real_spend / previous_real_spend - 1 END AS real_growth
    FROM deflated
    LEFT JOIN (SELECT id_ibge, ano + 1 AS ano, real_spend AS previous_real_spend FROM deflated) USING (id_ibge, ano)"""

PER_CAPITA_RANKING_SQL = f"""
    SELECT *, rank() OVER (PARTITION BY ano ORDER BY per_capita DESC) AS national_rank,
           rank() OVER (PARTITION BY ano, porte_municipio ORDER BY per_capita DESC) AS band_rank,
           rank() OVER (PARTITION BY ano, uf ORDER BY per_capita DESC) AS state_rank
    FROM (SELECT id_ibge, ano, uf, porte_municipio, spend, {divide_to_cents("spend", "populacao")} AS per_capita
          FROM ({ANNUAL_SPEND_SQL}) JOIN dim_municipio USING (id_ibge)
          WHERE full_year AND populacao > 0 AND porte_municipio IS NOT NULL)"""

SPEND_ROLLUP_SQL = f"""
    WITH cities AS (
        SELECT *, coalesce(porte_municipio, 'unknown') AS band
        FROM ({ANNUAL_SPEND_SQL}) JOIN dim_municipio USING (id_ibge)),
    levels AS (
        SELECT ano, spend, populacao, 'state_band' AS level, uf, band AS porte_municipio FROM cities
        UNION ALL SELECT ano, spend, populacao, 'state', uf, 'ALL' FROM cities
        UNION ALL SELECT ano, spend, populacao, 'band', 'ALL', band FROM cities
        UNION ALL SELECT ano, spend, populacao, 'nation', 'ALL', 'ALL' FROM cities)
    SELECT ano, level, uf, porte_municipio, count(*) AS n_cities, CAST(sum(spend) AS DECIMAL(30,2)) AS spend,
           CAST(sum(spend) FILTER (populacao > 0) AS DOUBLE) / sum(populacao) FILTER (populacao > 0) AS per_capita
    FROM levels GROUP BY ano, level, uf, porte_municipio"""

SORTED_AMOUNTS_PER_INHABITANT_SQL = f"""
    SELECT id_tempo, cod_conta, list_sort(list(CAST(valor AS DOUBLE) / populacao)) AS amounts
    FROM (SELECT DISTINCT * EXCLUDE (id_fato) FROM fato_fiscal) JOIN dim_municipio USING (id_ibge)
    WHERE id_tempo IS NOT NULL AND cod_conta IS NOT NULL AND {IS_CUMULATIVE} AND populacao > 0
    GROUP BY id_tempo, cod_conta HAVING count(*) >= 5"""

BUDGET_EXECUTION_SQL = f"""
    SELECT *, CAST(liquidated AS DOUBLE) / nullif(committed, 0) AS liquidated_share
    FROM (SELECT id_ibge, ano, periodo,
                 CAST(sum(amount) FILTER (contains(stage, 'dotação')) AS DECIMAL(30,2)) AS budgeted,
                 CAST(sum(amount) FILTER (contains(stage, 'despesas empenhadas')) AS DECIMAL(30,2)) AS committed,
                 CAST(sum(amount) FILTER (contains(stage, 'despesas liquidadas')) AS DECIMAL(30,2)) AS liquidated,
                 CAST(sum(amount) FILTER (contains(stage, 'despesas pagas')) AS DECIMAL(30,2)) AS paid
          FROM (SELECT *, {to_amount("valor")} AS amount, lower(coluna) AS stage FROM ({cells()}))
          WHERE load_seq IN ({LATEST_PULLS_SQL}) AND {IS_EDUCATION_LABEL} AND NOT contains(stage, 'no bimestre')
            AND NOT {IS_TOTAL_LINE}
          GROUP BY id_ibge, ano, periodo)
    WHERE coalesce(budgeted, committed, liquidated, paid) IS NOT NULL"""

FORECAST_YEAR_AMOUNTS_SQL = f"""
    WITH bimesters AS (
        SELECT id_ibge, ano, periodo_cod, CAST(sum(valor) AS DECIMAL(30,2)) AS amount
        {_SPENDING_FACTS} GROUP BY ALL HAVING amount > 0),
    years AS (
        SELECT id_ibge, ano, max(amount) FILTER (periodo_cod = 3) AS mid_year,
               max(amount) FILTER (periodo_cod = 6) AS actual
        FROM bimesters GROUP BY id_ibge, ano HAVING mid_year IS NOT NULL)
    FROM years WHERE ano = (SELECT max(ano) FROM years WHERE actual IS NOT NULL)"""
