"""DuckDB reference queries for the expected output of the compliance jobs."""

from erario.functions.sql import IS_CUMULATIVE, divide_to_cents, strip
from erario.operators.sql import LATEST_PULLS_SQL, items
from erario.plans.accounts.sql import FLAG_PREDICATES
from erario.plans.load import sql as load
from erario.plans.outcomes.sql import COST_PER_STUDENT_SQL


def _amounts_sql(**conditions: str) -> str:
    sums = (
        f"CAST(coalesce(sum(valor) FILTER ({predicate}), 0) AS DECIMAL(30,2)) AS {alias}"
        for alias, predicate in conditions.items()
    )
    return f"""
        SELECT id_ibge, ano, periodo_cod, {", ".join(sums)}
        FROM (FROM (SELECT * EXCLUDE (id_fato) FROM fato_fiscal UNION SELECT * EXCLUDE (id_fato) FROM fato_complementar)
              JOIN dim_tempo USING (id_tempo)
              WHERE id_ibge IS NOT NULL AND periodo_cod BETWEEN 1 AND 6 AND {IS_CUMULATIVE}
              QUALIFY periodo_cod = max(periodo_cod) OVER (PARTITION BY id_ibge, ano))
        LEFT JOIN dim_legislacao_contas USING (cod_conta) GROUP BY id_ibge, ano, periodo_cod"""


def _audit_sql(spent_predicate: str, base_predicate: str, share: str) -> str:
    return f"""
        SELECT *, CASE WHEN base > 0 THEN CAST(spent AS DOUBLE) / base END AS ratio,
               CASE WHEN base > 0 THEN spent >= {share} * base END AS compliant,
               CASE WHEN base > 0 THEN CAST(round(greatest({share} * base - spent, 0), 2) AS DECIMAL(30,2)) END
               AS shortfall
        FROM ({_amounts_sql(spent=spent_predicate, base=base_predicate)})"""


EDUCATION_MINIMUM_SQL = _audit_sql("is_despesa_mde", "is_base_receita_25", "0.25")

FUNDEB_MINIMUM_SQL = _audit_sql(
    "is_fundeb_70",
    "cod_conta ILIKE '%fundeb%' AND estagio_orcamentario ILIKE '%receitas realizadas%'",
    "0.70",
)

HEALTH_MINIMUM_SQL = _audit_sql("is_despesa_saude", "is_base_receita_25", "0.15")

SPEND_BY_FLAG_SQL = _amounts_sql(
    assistance="is_bloco_assistencia",
    payroll="is_gasto_pessoal",
    education_payroll="is_gasto_pessoal AND is_despesa_mde",
)

SHORTFALL_STREAKS_SQL = f"""
    WITH failing AS (
        SELECT *, ano - 1 IS DISTINCT FROM lag(ano) OVER (PARTITION BY id_ibge ORDER BY ano) AS opens_run
        FROM ({EDUCATION_MINIMUM_SQL}) WHERE periodo_cod = 6 AND NOT compliant)
    SELECT id_ibge, first_year, max(ano) AS last_year, CAST(count(*) AS INTEGER) AS n_years,
           CAST(sum(shortfall) AS DECIMAL(30,2)) AS total_shortfall
    FROM (SELECT *, max(ano) FILTER (opens_run) OVER (PARTITION BY id_ibge ORDER BY ano) AS first_year FROM failing)
    GROUP BY id_ibge, first_year"""

SCORECARD_SQL = f"""
    WITH grid AS (SELECT *, unnest((SELECT list(DISTINCT ano) FROM dim_tempo)) AS ano FROM dim_municipio),
    scores AS (
        SELECT id_ibge AS city, ano AS ideb_year, nota_ideb_anos_iniciais AS ideb
        FROM fato_indicadores_desempenho WHERE ideb IS NOT NULL)
    SELECT id_ibge, ano, grid.nome_municipio, grid.uf, spend, cost,
           education.compliant AS education_ok, fund.compliant AS fundeb_ok, health.compliant AS health_ok,
           CAST(len(list_filter([education_ok, fundeb_ok, health_ok], lambda ok: NOT ok)) AS INTEGER) AS n_breaches,
           ideb, ideb_year
    FROM grid LEFT JOIN ({COST_PER_STUDENT_SQL}) USING (id_ibge, ano)
    LEFT JOIN ({EDUCATION_MINIMUM_SQL}) education USING (id_ibge, ano)
    LEFT JOIN ({FUNDEB_MINIMUM_SQL}) fund USING (id_ibge, ano)
    LEFT JOIN ({HEALTH_MINIMUM_SQL}) health USING (id_ibge, ano)
    ASOF LEFT JOIN scores ON city = grid.id_ibge AND ideb_year <= grid.ano"""

_COALESCED_FLAGS = ", ".join(
    f"coalesce({flag}, {predicate}) AS {flag}"
    for flag, predicate in FLAG_PREDICATES.items()
)

# The inner CTEs shadow the stored tables, so the audit queries run unchanged against the post-load star schema.
VERDICTS_AFTER_LOAD_SQL = f"""
    WITH {load.REPLACED_STAR_CTES},
    added AS (
        FROM ({load.REVENUE_FACTS_SQL} AND load_seq IN ({LATEST_PULLS_SQL}) UNION ALL {load.OTHER_EXPENSE_FACTS_SQL})
        SEMI JOIN cities USING (id_ibge)),
    others AS ({load.untouched_facts_sql("fato_complementar")} UNION ALL BY NAME FROM added),
    origins AS (
        SELECT added.*, ano, periodo, {strip("conta")} AS label
        FROM added JOIN ({items("report_responses")}) USING (load_seq, item_pos)),
    periods AS (
        SELECT id_tempo, ano, periodo_cod FROM ({load.UPDATED_PERIODS_SQL}) UNION
        SELECT id_tempo, ano, periodo FROM origins ANTI JOIN ({load.UPDATED_PERIODS_SQL}) USING (id_tempo)),
    names AS (
        SELECT cod_conta, nome_conta FROM ({load.UPDATED_ACCOUNTS_SQL}) UNION ALL
        SELECT cod_conta, first(label ORDER BY load_seq DESC, item_pos)
        FROM origins ANTI JOIN ({load.UPDATED_ACCOUNTS_SQL}) USING (cod_conta) GROUP BY cod_conta),
    accounts AS (
        SELECT cod_conta, {_COALESCED_FLAGS}
        FROM names LEFT JOIN (SELECT * EXCLUDE (nome_conta) FROM dim_legislacao_contas) USING (cod_conta)),
    pupils AS (
        SELECT id_ibge, ano, first(total_matriculas_rede_municipal ORDER BY id_desempenho DESC) AS stored_enrolment
        FROM fato_indicadores_desempenho GROUP BY id_ibge, ano),
    audited AS (
        WITH fato_fiscal AS (SELECT * EXCLUDE (load_seq, item_pos) FROM facts),
        fato_complementar AS (SELECT * EXCLUDE (load_seq, item_pos) FROM others),
        dim_tempo AS (FROM periods), dim_legislacao_contas AS (FROM accounts)
        SELECT id_ibge, ano, e.periodo_cod, e.base AS tax_base, e.spent AS education_spent,
               e.compliant AS education_ok, f.base AS fundeb_base, f.spent AS fundeb_spent, f.compliant AS fundeb_ok,
               h.spent AS health_spent, h.compliant AS health_ok
        FROM ({EDUCATION_MINIMUM_SQL}) e JOIN ({FUNDEB_MINIMUM_SQL}) f USING (id_ibge, ano)
        JOIN ({HEALTH_MINIMUM_SQL}) h USING (id_ibge, ano))
    SELECT audited.*, coalesce(enrolment, stored_enrolment) AS enrolment
    FROM audited LEFT JOIN ({load.census_totals_sql("cities")}) USING (id_ibge, ano) LEFT JOIN pupils USING (id_ibge, ano)"""

SCORE_GAINS_BY_COMPLIANCE_SQL = f"""
    WITH scores AS (SELECT id_ibge, ano, nota_ideb_anos_iniciais AS ideb FROM fato_indicadores_desempenho),
    verdicts AS (
        SELECT id_ibge, ano, CAST(compliant AS INTEGER) AS met FROM ({EDUCATION_MINIMUM_SQL}) WHERE periodo_cod = 6)
    SELECT ano, met + met_before AS years_compliant, count(*) AS n_cities, count(*) FILTER (ideb > start) AS n_improved,
           avg(start) AS mean_start, avg(ideb - start) AS mean_gain
    FROM scores JOIN (SELECT id_ibge, ano + 2 AS ano, ideb AS start FROM scores) USING (id_ibge, ano)
    JOIN verdicts USING (id_ibge, ano)
    JOIN (SELECT id_ibge, ano + 1 AS ano, met AS met_before FROM verdicts) USING (id_ibge, ano)
    WHERE ideb - start IS NOT NULL AND years_compliant IS NOT NULL GROUP BY ano, years_compliant"""


def _per_capita_sql(amount: str, headcount: str, condition: str = "true") -> str:
    return f"CASE WHEN {condition} AND {headcount} > 0 THEN {divide_to_cents(amount, headcount)} END"


SERVICE_UNIT_COSTS_SQL = f"""
    WITH reported AS (
        SELECT DISTINCT id_ibge, ano, true AS known FROM fato_complementar JOIN dim_tempo USING (id_tempo)
        WHERE periodo_cod = 6 AND {IS_CUMULATIVE} AND estagio_orcamentario ILIKE '%despesas liquidadas%')
    SELECT id_ibge, ano, {_per_capita_sql("health", "populacao", "known")} AS health_per_inhabitant, cobertura_atencao_basica,
           {_per_capita_sql("assistance", "familias_cadastro_unico", "known")} AS assistance_per_family,
           {_per_capita_sql("payroll", "total_servidores_ativos", "known")} AS payroll_per_employee
    FROM ({_amounts_sql(health="is_despesa_saude", assistance="is_bloco_assistencia", payroll="is_gasto_pessoal")})
    JOIN dim_municipio USING (id_ibge) LEFT JOIN fato_indicadores_desempenho USING (id_ibge, ano)
    LEFT JOIN reported USING (id_ibge, ano)
    WHERE periodo_cod = 6"""

TEACHER_COSTS_SQL = f"""
    WITH staffing AS (
        SELECT id_ibge, ano, CAST(sum(docentes) AS BIGINT) AS n_teachers,
               sum(matriculas) FILTER (matriculas >= 0) / sum(docentes) FILTER (matriculas >= 0) AS pupils_per_teacher
        FROM (SELECT DISTINCT * FROM censo_escolas)
        WHERE id_ibge IS NOT NULL AND lower(trim(rede, ' ')) = 'municipal' AND docentes > 0
        GROUP BY id_ibge, ano),
    pay AS (FROM ({_amounts_sql(teacher_pay="is_fundeb_70")}) WHERE periodo_cod = 6 AND teacher_pay <> 0)
    SELECT staffing.*, teacher_pay, {_per_capita_sql("teacher_pay", "n_teachers")} AS pay_per_teacher
    FROM staffing LEFT JOIN pay USING (id_ibge, ano)"""
