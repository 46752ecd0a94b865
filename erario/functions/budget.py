"""Constants and predicates for budget reports: stages, account label keywords and total line codes."""

from __future__ import annotations

from pyspark.sql import Column

from erario.functions.text import is_one_of, mentions

# Phrases that identify a budget stage.
BUDGETED = "dotação"
COMMITTED = "despesas empenhadas"
LIQUIDATED = "despesas liquidadas"
PAID = "despesas pagas"
REALISED_REVENUE = "receitas realizadas"
YEAR_TO_DATE = "até o bimestre"
BIMESTER_ONLY = "no bimestre"

# Keywords that classify an account label as education spending, the revenue that funds it, or other audited spending.
EDUCATION_KEYWORDS = ("educação", "ensino", "infantil", "creche", "fundeb", "mde")
REVENUE_KEYWORDS = ("imposto", "cota-parte", "fundeb")
HEALTH_KEYWORDS = ("saúde", "hospital", "ambulatório")
ASSISTANCE_KEYWORDS = ("assistência", "abrigo", "acolhimento")
PAYROLL_KEYWORDS = ("pessoal", "folha", "salário", "aposentadoria")

# Source codes of a report's total lines, and the stored parent accounts that roll up other accounts.
TOTAL_CODES = ("RREO2TotalDespesas", "RREO2TotalDespesasIntra")
PARENT_ACCOUNTS = ("educacao", *TOTAL_CODES)

# The bimonthly budget execution report and its education annex.
REPORT_TYPE = "RREO"
EDUCATION_ANNEX = "RREO-Anexo 08"

ANNUAL_ACCOUNTS = 0
LAST_BIMESTER = 6


def is_bimester(period: Column) -> Column:
    """Return whether a period is one of the six bimesters rather than the annual accounts."""
    return period.between(1, LAST_BIMESTER)


def is_cumulative(stage: Column) -> Column:
    """Return whether a budget stage is year-to-date."""
    return mentions(stage, YEAR_TO_DATE)


def is_total_line(source_code: Column) -> Column:
    """Return whether a report cell belongs to one of the report's total lines."""
    return is_one_of(source_code, TOTAL_CODES)


def is_parent(account: Column) -> Column:
    """Return whether a stored account is a rollup of other accounts."""
    return is_one_of(account, PARENT_ACCOUNTS)


def is_cumulative_detail(stage: Column, account: Column) -> Column:
    """Return whether a fact is a year-to-date detail row, safe to sum within its report without double counting."""
    return ~is_parent(account) & is_cumulative(stage)
