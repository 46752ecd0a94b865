"""DuckDB reference queries for the account jobs."""

from erario.functions.sql import slug, strip
from erario.operators.sql import cells, items

_FLAG_PATTERNS = {
    "is_base_receita_25": "imposto|cota-parte",
    "is_despesa_mde": "educação|ensino|creche|escola|magistério|mde",
    "is_fundeb_70": "magistério|professor",
    "is_despesa_saude": "saúde|hospital|ambulatório",
    "is_bloco_assistencia": "assistência|abrigo|acolhimento",
    "is_gasto_pessoal": "pessoal|folha|salário|aposentadoria",
}
FLAG_PREDICATES = {
    flag: f"regexp_matches(lower(nome_conta), '{pattern}')"
    for flag, pattern in _FLAG_PATTERNS.items()
}

CLASSIFIED_ACCOUNTS_SQL = f"""
    SELECT cod_conta, nome_conta, {", ".join(f"{predicate} AS {flag}" for flag, predicate in FLAG_PREDICATES.items())},
           {" + ".join(f"CAST({predicate} IS DISTINCT FROM stored.{flag} AS INTEGER)" for flag, predicate in FLAG_PREDICATES.items())}
           AS n_changed
    FROM dim_legislacao_contas stored"""

_LABELS_SQL = f"""
    SELECT id_ibge, {strip("conta")} AS label, {slug("label")} AS slug
    FROM ({items("report_responses")}) WHERE conta IS NOT NULL"""

SLUG_COLLISIONS_SQL = f"""
    SELECT slug, label, count(*) OVER (PARTITION BY slug) AS n_labels, count(*) AS n_items,
           count(DISTINCT id_ibge) AS n_cities
    FROM ({_LABELS_SQL}) GROUP BY slug, label QUALIFY n_labels > 1"""

UNKNOWN_SLUGS_SQL = f"""
    SELECT slug, count(*) AS n_items FROM ({_LABELS_SQL}) ANTI JOIN dim_legislacao_contas ON slug = cod_conta
    WHERE length(slug) BETWEEN 1 AND 100 GROUP BY slug"""

SLUG_CODE_LINKS_SQL = f"""
    SELECT DISTINCT {slug(strip("conta"))} AS slug, lower(code) AS source_code FROM ({cells()})
    WHERE slug <> '' AND source_code NOT IN ('', 'rreo2totaldespesas', 'rreo2totaldespesasintra')"""
