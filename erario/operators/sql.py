"""DuckDB SQL fragments for report cells and facts, shared by the jobs' reference queries."""

from erario.functions.sql import (
    IS_EDUCATION_LABEL,
    IS_TOTAL_LINE,
    slug,
    strip,
    to_amount,
    to_number,
)

EDUCATION_EXPENSE_PREDICATE = (
    f"contains(lower(coluna), 'despesas liquidadas') AND {IS_EDUCATION_LABEL}"
)

_ANNEX = "'RREO-Anexo 08'"

LATEST_PULLS_SQL = "SELECT max(load_seq) FROM report_responses WHERE status = 200 GROUP BY id_ibge, ano, periodo"


def items(responses: str) -> str:
    """Build a query that unnests a table's successful responses to one row per item."""
    return f"""
        SELECT * EXCLUDE (body),
               CAST(generate_subscripts(body.items, 1) - 1 AS INTEGER) AS item_pos,
               unnest(body.items, recursive := true)
        FROM {responses} WHERE status = 200"""


def cells(responses: str = "report_responses") -> str:
    """Build a query for report items with their source ``code`` and a per-response ``has_codes`` flag."""
    return f"""
        SELECT *, {strip("CASE WHEN count(cod_conta) OVER response > 0 THEN cod_conta ELSE co_conta END")} AS code,
               count(coalesce(cod_conta, co_conta)) OVER response > 0 AS has_codes
        FROM ({items(responses)}) WINDOW response AS (PARTITION BY load_seq)"""


def selected_cells_sql(
    predicate: str = EDUCATION_EXPENSE_PREDICATE, responses: str = "report_responses"
) -> str:
    """Build a query for cells matching ``predicate``, dropping a response's total lines if a detail line matches."""
    return f"""
        SELECT load_seq, item_pos, id_ibge, ano, periodo, CAST(ano AS BIGINT) * 100 + periodo AS id_tempo,
               {slug(strip("conta"))} AS slug, {strip("conta")} AS label, {strip("coluna")} AS stage, valor, anexo
        FROM ({cells(responses)}) WHERE has_codes AND {predicate}
        QUALIFY NOT {IS_TOTAL_LINE} OR bool_and({IS_TOTAL_LINE}) OVER (PARTITION BY load_seq)"""


def facts(
    predicate: str = EDUCATION_EXPENSE_PREDICATE,
    responses: str = "report_responses",
    annex: str = _ANNEX,
) -> str:
    """Build a query that converts selected cells with a non-zero amount to facts."""
    return f"""
        SELECT load_seq, item_pos, id_ibge, id_tempo, slug AS cod_conta, {annex} AS anexo_origem,
               stage AS estagio_orcamentario, {to_amount("kept.valor")} AS valor
        FROM ({selected_cells_sql(predicate, responses)}) kept WHERE {to_number("kept.valor")} <> 0"""
