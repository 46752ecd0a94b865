"""DuckDB reference queries for the maintenance jobs."""

from erario.functions.sql import slug, strip
from erario.tables import LEGAL_FLAGS


def _build_delete_counts_sql(
    tables: tuple[str, ...], key: str, deleted_keys_sql: str
) -> str:
    return " UNION ALL ".join(f"""
        SELECT '{table}' AS table_name, {key}, count(*) AS n_before,
               count(*) FILTER ({key} IS NULL OR {key} NOT IN ({deleted_keys_sql})) AS n_after
        FROM {table} GROUP BY {key}""" for table in tables)


CONTROL_TOTALS_SQL = """
    SELECT table_name, id_tempo, count(*) AS n_rows, count(DISTINCT id_ibge) AS n_cities,
           count(DISTINCT cod_conta) AS n_accounts, min(id_fato) AS min_id, max(id_fato) AS max_id,
           CAST(sum(valor) AS DECIMAL(30,2)) AS total
    FROM (SELECT 'fato_fiscal' AS table_name, * FROM fato_fiscal
          UNION ALL SELECT 'fato_complementar', * FROM fato_complementar)
    GROUP BY table_name, id_tempo"""

ROWS_AFTER_CITY_DELETE_SQL = _build_delete_counts_sql(
    (
        "dim_municipio",
        "fato_fiscal",
        "fato_complementar",
        "fato_indicadores_desempenho",
    ),
    "id_ibge",
    "SELECT id_ibge FROM dim_municipio EXCEPT SELECT id_ibge FROM target_cities",
)

ROWS_AFTER_PERIOD_DELETE_SQL = _build_delete_counts_sql(
    ("dim_tempo", "fato_fiscal", "fato_complementar"),
    "id_tempo",
    "SELECT id_tempo FROM dim_tempo WHERE ano < 2019",
)

ACCOUNT_DELETE_OUTCOMES_SQL = f"""
    SELECT cod_conta, nome_conta, count(id_fato) AS n_facts, count(DISTINCT id_ibge) AS n_cities,
           CASE WHEN count(id_fato) > 0 THEN 'blocked' ELSE 'deleted' END AS outcome
    FROM dim_legislacao_contas LEFT JOIN (FROM fato_fiscal UNION ALL FROM fato_complementar) USING (cod_conta)
    WHERE ({" OR ".join(LEGAL_FLAGS)}) IS NOT TRUE GROUP BY cod_conta, nome_conta"""

DISTINCT_FACTS_SQL = """
    SELECT min(id_fato) AS id_fato, id_ibge, id_tempo, cod_conta, anexo_origem, estagio_orcamentario, valor,
           count(*) AS n_copies
    FROM fato_fiscal GROUP BY ALL"""

_TRIMMED_ACCOUNT_NAME = strip("nome_conta")

REKEYED_ACCOUNTS_SQL = f"""
    WITH keyed AS (
        SELECT *, {slug(f"strip_accents({_TRIMMED_ACCOUNT_NAME})")} AS folded,
               CASE WHEN cod_conta = {slug(_TRIMMED_ACCOUNT_NAME)} AND length(folded) <= 100 THEN folded ELSE cod_conta END AS new_key
        FROM dim_legislacao_contas),
    merged AS (
        SELECT new_key, arg_min(nome_conta, cod_conta) AS nome_conta,
               {", ".join(f"bool_or({flag}) AS {flag}" for flag in LEGAL_FLAGS)}, count(*) AS n_merged
        FROM keyed GROUP BY new_key),
    used AS (
        SELECT coalesce(keyed.new_key, cod_conta) AS new_key, count(*) AS n_facts, sum(valor) AS total
        FROM (SELECT cod_conta, valor FROM fato_fiscal UNION ALL SELECT cod_conta, valor FROM fato_complementar)
        LEFT JOIN keyed USING (cod_conta) GROUP BY 1)
    SELECT new_key AS cod_conta, merged.* EXCLUDE (new_key), coalesce(n_facts, 0) AS n_facts,
           CAST(coalesce(total, 0) AS DECIMAL(30,2)) AS total
    FROM merged LEFT JOIN used USING (new_key)"""
