"""DuckDB SQL equivalents of this package's column expressions, used in the jobs' reference queries."""

_WHITE_SPACE = r"\s\x{0B}\x{85}\p{Z}"

IS_EDUCATION_LABEL = (
    "regexp_matches(lower(conta), 'educação|ensino|infantil|creche|fundeb|mde')"
)
IS_TOTAL_LINE = (
    "coalesce(code IN ('RREO2TotalDespesas', 'RREO2TotalDespesasIntra'), false)"
)
IS_CUMULATIVE = (
    "coalesce(contains(lower(estagio_orcamentario), 'até o bimestre'), false)"
)
IS_PARENT = "coalesce(cod_conta IN ('educacao', 'RREO2TotalDespesas', 'RREO2TotalDespesasIntra'), false)"
SOCIOECONOMIC_BAND = "CAST(floor(nivel_socioeconomico_inse * 2) * 0.5 AS DECIMAL(4,1))"


def strip(text: str) -> str:
    """Return SQL that trims leading and trailing whitespace."""
    return f"regexp_replace({text}, '^[{_WHITE_SPACE}]+|[{_WHITE_SPACE}]+$', '', 'g')"


def slug(label: str) -> str:
    """Return SQL that normalises a label into an account key."""
    cleaned = f"regexp_replace(lower({label}), '[^a-z0-9{_WHITE_SPACE}]', '', 'g')"
    return f"regexp_replace({cleaned}, '[{_WHITE_SPACE}]+', '_', 'g')"


def is_number(text: str) -> str:
    """Return SQL that checks whether the text is numeric."""
    return rf"coalesce(regexp_full_match({text}, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *'), false)"


def to_number(text: str) -> str:
    """Return SQL that parses the text as a decimal, or null if it is not numeric."""
    return (
        f"CASE WHEN {is_number(text)} THEN TRY_CAST(trim({text}) AS DECIMAL(38,12)) END"
    )


def to_amount(text: str) -> str:
    """Return SQL that parses an amount to two decimal places, or null if invalid or on overflow."""
    return f"TRY_CAST(round({to_number(text)}, 2) AS DECIMAL(20,2))"


def divide_to_cents(amount: str, count: str) -> str:
    """Return SQL that divides an amount by a count, rounding to the nearest cent with integer arithmetic."""
    cents = f"(CAST(abs({amount}) * 200 AS HUGEINT) + {count}) // (2 * CAST({count} AS HUGEINT))"
    return f"CAST(CAST(sign({amount}) * ({cents}) AS DECIMAL(32,0)) * 0.01 AS DECIMAL(30,2))"


def headline_aggregates(
    is_cumulative: str, is_parent: str, basis_alias: str, total_alias: str
) -> str:
    """Return SQL aggregates for a headline total's basis and amount, using the given aliases."""
    detail_filter = f"FILTER ({is_cumulative} AND NOT {is_parent})"
    cumulative_parent_sum = f"sum(valor) FILTER ({is_cumulative} AND {is_parent})"
    return f"""
        CASE WHEN count(*) {detail_filter} > 0 THEN 'detail'
             WHEN {cumulative_parent_sum} <> 0 THEN 'parent_cumulative'
             WHEN bool_or({is_parent}) THEN 'parent_half'
             ELSE 'none' END AS {basis_alias},
        CASE WHEN count(*) {detail_filter} > 0 THEN CAST(sum(valor) {detail_filter} AS DECIMAL(31,3))
             WHEN {cumulative_parent_sum} <> 0 THEN CAST({cumulative_parent_sum} AS DECIMAL(31,3))
             ELSE CAST(coalesce(sum(valor) FILTER ({is_parent}), 0) * 0.5 AS DECIMAL(31,3)) END AS {total_alias}"""
