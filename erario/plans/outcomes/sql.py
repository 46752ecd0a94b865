"""DuckDB reference queries for the outcome jobs."""

from erario.functions.sql import SOCIOECONOMIC_BAND, divide_to_cents
from erario.plans.spending.sql import ANNUAL_SPEND_SQL

COST_PER_STUDENT_SQL = f"""
    SELECT id_ibge, ano, nome_municipio, uf, periodo_cod, spend, total_matriculas_rede_municipal AS enrolment,
           CASE WHEN enrolment > 0 THEN CAST(spend AS DOUBLE) / enrolment END AS cost
    FROM ({ANNUAL_SPEND_SQL}) JOIN dim_municipio USING (id_ibge)
    LEFT JOIN fato_indicadores_desempenho USING (id_ibge, ano)"""

POSITIVE_COSTS_SQL = f"""
    SELECT *, total_matriculas_rede_municipal AS enrolment, CAST(spend AS DOUBLE) / enrolment AS cost,
           {divide_to_cents("spend", "enrolment")} AS cost_in_cents
    FROM ({ANNUAL_SPEND_SQL}) JOIN fato_indicadores_desempenho USING (id_ibge, ano)
    WHERE spend > 0 AND enrolment > 0"""

COST_VS_OUTCOME_SQL = f"""
    SELECT ano, grades, count(*) AS n_cities, avg(cost) AS mean_cost, avg(ideb) AS mean_ideb,
           CASE WHEN count(DISTINCT cost) > 1 THEN regr_slope(ideb, cost) END AS slope,
           CASE WHEN count(DISTINCT cost) > 1 THEN regr_intercept(ideb, cost) END AS intercept,
           CASE WHEN count(DISTINCT cost) > 1 AND count(DISTINCT ideb) > 1 THEN corr(ideb, cost) END AS correlation
    FROM (SELECT ano, cost, nota_ideb_anos_iniciais AS iniciais, nota_ideb_anos_finais AS finais
          FROM ({POSITIVE_COSTS_SQL}))
    UNPIVOT (ideb FOR grades IN (iniciais, finais)) GROUP BY ano, grades"""

COST_OUTLIERS_SQL = f"""
    WITH centred AS (
        SELECT id_ibge, ano, porte_municipio, cost_in_cents AS cost,
               median(CAST(cost_in_cents AS DECIMAL(34,4))) OVER (PARTITION BY ano, porte_municipio) AS middle
        FROM ({POSITIVE_COSTS_SQL}) JOIN dim_municipio USING (id_ibge) WHERE full_year AND porte_municipio IS NOT NULL),
    spread AS (SELECT *, median(abs(cost - middle)) OVER (PARTITION BY ano, porte_municipio) AS deviation FROM centred)
    SELECT id_ibge, ano, porte_municipio, cost, CAST(middle AS DOUBLE) AS median_cost, CAST(deviation AS DOUBLE) AS mad,
           CASE WHEN cost > middle THEN 'high' ELSE 'low' END AS direction
    FROM spread WHERE deviation > 0 AND abs(cost - middle) > 5 * deviation"""

EFFICIENCY_FRONTIER_SQL = f"""
    WITH cities AS (
        SELECT id_ibge, ano, {SOCIOECONOMIC_BAND} AS inse_band, nota_ideb_anos_iniciais AS ideb, cost_in_cents AS cost
        FROM ({POSITIVE_COSTS_SQL})
        WHERE full_year AND cost_in_cents > 0 AND inse_band IS NOT NULL AND ideb IS NOT NULL)
    SELECT *, min(cost) OVER (PARTITION BY ano, inse_band ORDER BY ideb DESC) AS best_cost,
           CAST(best_cost AS DOUBLE) / cost AS efficiency,
           cost = best_cost AND ideb = max(ideb) OVER (PARTITION BY ano, inse_band ORDER BY cost) AS on_frontier
    FROM cities"""

PEER_COMPARISON_SQL = f"""
    SELECT *, count(*) OVER band AS n_peers, avg(ideb) OVER band AS peer_mean,
           rank() OVER (band ORDER BY ideb DESC) AS peer_rank, ideb * n_peers > sum(ideb) OVER band AS above_peers
    FROM (SELECT id_ibge, ano, {SOCIOECONOMIC_BAND} AS inse_band, nota_ideb_anos_iniciais AS ideb
          FROM fato_indicadores_desempenho)
    WHERE id_ibge IS NOT NULL AND inse_band IS NOT NULL AND ideb IS NOT NULL
    WINDOW band AS (PARTITION BY ano, inse_band)"""

_WEIGHTED_RATES = ", ".join(
    f"CAST(sum({rate} * matriculas) FILTER ({rate} BETWEEN 0 AND 100) AS DOUBLE)"
    f" / sum(matriculas) FILTER ({rate} BETWEEN 0 AND 100) AS {name}"
    for name, rate in (
        ("approval", "taxa_aprovacao"),
        ("failure", "taxa_reprovacao"),
        ("dropout", "taxa_abandono"),
    )
)

SCHOOL_FLOW_RATES_SQL = f"""
    SELECT id_ibge, ano, count(*) AS n_schools, CAST(sum(matriculas) AS BIGINT) AS enrolment, {_WEIGHTED_RATES}
    FROM (SELECT DISTINCT * FROM censo_escolas)
    WHERE id_ibge IS NOT NULL AND lower(trim(rede, ' ')) = 'municipal' AND matriculas > 0 GROUP BY id_ibge, ano"""
