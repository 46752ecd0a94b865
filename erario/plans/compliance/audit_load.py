"""Load API responses and the school census, then audit compliance with the three legal minimums."""

from __future__ import annotations

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.functions.numbers import TOTAL_TYPE
from erario.operators.groups import bloom_prefilter
from erario.plans.accounts.flags import (
    KEYWORD_RULES,
    FlagRules,
    flag_unreviewed_accounts,
)
from erario.plans.compliance.minimums import (
    AUDITED_TABLES,
    VERDICT_RULES,
    get_audited_slices,
    aggregate_flagged_amounts,
)
from erario.plans.load.dimensions import upsert_cities
from erario.plans.load.facts import replace_complementary_facts
from erario.plans.load.indicators import ENROLMENT, downloaded_census, upsert_census
from erario.plans.load.star import landed_responses, load_reports
from erario.plans.spending.annual import CITY_YEAR_KEY
from erario.sources.exports import read_tables, working_copy
from erario.sources.store import Snapshot, Store
from erario.tables import (
    ACCOUNTS,
    INDICATORS,
    REGISTRY_RESPONSES,
    REPORT_RESPONSES,
    SCHOOL_CENSUS,
    TARGET_CITIES,
    Field,
    Table,
)

AUDIT_VERDICTS = Table(
    "audit_verdicts",
    (
        Field("id_ibge", "bigint"),
        Field("ano", "int"),
        Field("periodo_cod", "int"),
        Field("tax_base", TOTAL_TYPE),
        Field("education_spent", TOTAL_TYPE),
        Field("education_ok", "boolean"),
        Field("fundeb_base", TOTAL_TYPE),
        Field("fundeb_spent", TOTAL_TYPE),
        Field("fundeb_ok", "boolean"),
        Field("health_spent", TOTAL_TYPE),
        Field("health_ok", "boolean"),
        Field("enrolment", "int"),
    ),
    key=tuple(CITY_YEAR_KEY),
    bucket_by="id_ibge",
)

_OUTPUT_COLUMN_NAMES = {
    "education": "education_spent",
    "fund_revenue": "fundeb_base",
    "teacher_pay": "fundeb_spent",
    "health": "health_spent",
}


def compute_verdicts(snapshot: Snapshot) -> DataFrame:
    """Return one row per city and year with its enrolment and the amounts and verdicts of all three audits."""
    fiscal, complementary, periods, accounts = map(snapshot.read, AUDITED_TABLES)
    # A year's earlier bimesters don't affect the verdicts, so prefilter their facts before shuffling and aggregating.
    audited_slices = get_audited_slices(fiscal, complementary, periods)
    amounts = aggregate_flagged_amounts(
        bloom_prefilter(fiscal, audited_slices),
        bloom_prefilter(complementary, audited_slices),
        periods,
        accounts,
    )
    verdicts = amounts.withColumns(
        {name: minimum.is_met() for name, minimum in VERDICT_RULES.items()}
    )
    enrolment = (
        snapshot.read(INDICATORS)
        .groupBy(*CITY_YEAR_KEY)
        .agg(F.max_by(ENROLMENT, "id_desempenho").alias("enrolment"))
    )
    return (
        verdicts.withColumnsRenamed(_OUTPUT_COLUMN_NAMES)
        .join(enrolment, CITY_YEAR_KEY, "left")
        .select(*AUDIT_VERDICTS.columns)
    )


def audit_responses(
    store: Store,
    responses: tuple[DataFrame, DataFrame] | str,
    census: DataFrame | str | None = None,
    targets: DataFrame | None = None,
    rules: FlagRules = KEYWORD_RULES,
) -> DataFrame:
    """Load the audit inputs into a new or existing store, then write and return the verdicts.

    ``responses`` is a (registry, reports) pair or a landing directory. ``census`` is a DataFrame or a directory
    of downloaded CSV files. A report's latest pull replaces its spending, revenue and other expenses, so
    restatements are never double-counted and the job is idempotent. Unreviewed accounts are flagged
    by ``rules``. All writes commit atomically.
    """
    with store.transaction() as transaction:
        known_accounts = transaction.read(ACCOUNTS)
        source = (
            landed_responses(transaction, responses)
            if isinstance(responses, str)
            else nullcontext(responses)
        )
        with source as (registry, reports):

            def load_budgets() -> None:
                load_reports(transaction, reports, "replace")
                replace_complementary_facts(transaction, reports)
                flag_unreviewed_accounts(transaction, known_accounts, rules)

            def load_enrolment() -> None:
                if isinstance(census, str):
                    with downloaded_census(transaction, census) as schools:
                        upsert_census(transaction, schools)
                elif census is not None:
                    upsert_census(transaction, census)

            upsert_cities(transaction, registry, targets)
            run_concurrently(store.spark, load_budgets, load_enrolment)
        transaction.overwrite(AUDIT_VERDICTS, compute_verdicts(transaction))
    return store.read(AUDIT_VERDICTS)


def load_and_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load spending, revenue, flags and the census into a copy of the star schema, and audit the three legal minimums."""
    registry, reports, census, targets = read_tables(
        spark,
        data_dir,
        REGISTRY_RESPONSES,
        REPORT_RESPONSES,
        SCHOOL_CENSUS,
        TARGET_CITIES,
    )
    return audit_responses(
        working_copy(spark, data_dir), (registry, reports), census, targets
    )
