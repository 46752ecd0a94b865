"""DuckDB reference queries for the output of the streaming jobs after all input is processed."""

from erario.functions.sql import IS_CUMULATIVE
from erario.operators.sql import LATEST_PULLS_SQL, facts
from erario.plans.ingest.sql import PARSED_LINES_SQL
from erario.plans.load.sql import (
    VALID_FACT_PREDICATE,
    VERSIONED_CITIES_SQL,
    UNTOUCHED_FACTS_SQL,
)

STREAMED_CITIES_SQL = VERSIONED_CITIES_SQL

STREAMED_STAR_SLICES_SQL = f"""
    SELECT id_ibge, id_tempo, load_seq, count(*) AS n_facts, CAST(sum(valor) AS DECIMAL(30,2)) AS total
    FROM ({UNTOUCHED_FACTS_SQL} UNION ALL BY NAME
          FROM ({facts()}) SEMI JOIN dim_municipio USING (id_ibge)
          WHERE {VALID_FACT_PREDICATE} AND load_seq IN ({LATEST_PULLS_SQL}))
    GROUP BY id_ibge, id_tempo, load_seq"""

CITY_TOTALS_SQL = f"""
    WITH pulls AS (
        SELECT load_seq, CAST(sum(valor) AS DECIMAL(30,2)) AS spend FROM ({facts()})
        WHERE valor IS NOT NULL AND {IS_CUMULATIVE} AND cod_conta <> 'educacao' GROUP BY load_seq)
    SELECT id_ibge, ano, periodo, load_seq, spend, count(*) OVER (PARTITION BY id_ibge, ano) AS n_responses
    FROM pulls JOIN report_responses USING (load_seq) WHERE periodo BETWEEN 1 AND 6
    QUALIFY row_number() OVER (PARTITION BY id_ibge, ano ORDER BY periodo DESC, load_seq DESC) = 1"""

FETCH_HEALTH_SQL = """
    SELECT CAST(fetched_at AS DATE) AS fetch_day, count(*) AS n_pulls, count(*) FILTER (status <> 200) AS n_failed,
           count(*) FILTER (status = 429) AS n_throttled,
           count(*) FILTER (status = 200 AND coalesce(len(body.items), 0) = 0) AS n_empty,
           CAST(coalesce(sum(len(body.items)) FILTER (status = 200), 0) AS BIGINT) AS n_items,
           n_failed * 10 > n_pulls AS alert
    FROM report_responses GROUP BY fetch_day"""

ARCHIVED_RESPONSES_SQL = f"""
    SELECT feed, load_seq, line_id, id_ibge, status, n_items, count(*) OVER response AS n_deliveries
    FROM ({PARSED_LINES_SQL}) WHERE valid
    WINDOW response AS (PARTITION BY feed, load_seq) QUALIFY line_id = min(line_id) OVER response"""
