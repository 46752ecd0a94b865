"""Annual education spending per city, and its breakdown by account.

Reports are cumulative and may have been loaded more than once. A year's spending is therefore the
sum of the deduplicated cumulative detail facts of its latest bimester, never a sum across bimesters.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.numbers import ratio, total
from erario.operators.groups import join_group_summary
from erario.operators.ordering import with_rank
from erario.plans.dashboard.totals import with_account_names
from erario.scratch import checkpoint
from erario.sources.exports import read_tables
from erario.tables import ACCOUNTS, FISCAL_FACTS, PERIODS, PRICE_INDEX

CITY_YEAR_KEY = ["id_ibge", "ano"]


def get_facts_in_periods(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Return deduplicated facts in ``periods`` that have a non-null city, adding ``ano`` and ``periodo_cod``.

    The periods are joined first so that other partitions are pruned rather than read and shuffled. The join
    key is then cast, as Spark could otherwise reuse the join's partitioning and deduplicate each period in one task.
    """
    city_facts = (
        facts.filter(F.col("id_ibge").isNotNull())
        .select(*FISCAL_FACTS.columns)
        .drop("id_fato")
    )
    period_facts = city_facts.join(
        periods.select("id_tempo", "ano", "periodo_cod"), "id_tempo"
    )
    return (
        period_facts.withColumn("id_tempo", F.col("id_tempo").cast("string"))
        .distinct()
        .drop("id_tempo")
    )


def get_bimester_facts(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Apply ``get_facts_in_periods`` to bimesters only, excluding the annual accounts."""
    return get_facts_in_periods(
        facts, periods.filter(budget.is_bimester(F.col("periodo_cod")))
    )


def get_closing_periods(periods: DataFrame) -> DataFrame:
    """Return the last bimester of each year, whose cumulative amounts cover the full year."""
    return periods.filter(F.col("periodo_cod") == budget.LAST_BIMESTER)


def get_spending_facts(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each bimester's cumulative detail facts, which sum to a city's year-to-date spending."""
    is_additive = budget.is_cumulative_detail(
        F.col("estagio_orcamentario"), F.col("cod_conta")
    )
    return get_bimester_facts(facts.filter(is_additive), periods)


def aggregate_latest_bimester(rows: DataFrame, **aggregates: Column) -> DataFrame:
    """Return the latest ``periodo_cod`` per city and year, with the named aggregates over that bimester's rows."""
    bimesters = rows.groupBy(*CITY_YEAR_KEY, "periodo_cod").agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return bimesters.groupBy(*CITY_YEAR_KEY).agg(
        F.max("periodo_cod").alias("periodo_cod"),
        *(F.max_by(name, "periodo_cod").alias(name) for name in aggregates),
    )


def compute_annual_spend(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Return the latest bimester per city and year, with its ``n_facts``, ``spend`` and a ``full_year`` flag."""
    annual_spend = aggregate_latest_bimester(
        get_spending_facts(facts, periods),
        n_facts=F.count("*"),
        spend=total(F.col("valor")),
    )
    return annual_spend.withColumn(
        "full_year", F.col("periodo_cod") == budget.LAST_BIMESTER
    )


def compute_full_year_spend(facts: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute the same ``spend`` as ``compute_annual_spend`` for full years only, reading just the closing bimesters."""
    return (
        get_spending_facts(facts, get_closing_periods(periods))
        .groupBy(*CITY_YEAR_KEY)
        .agg(total(F.col("valor")).alias("spend"))
    )


def compute_account_shares(
    facts: DataFrame, periods: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Compute each account's ``amount``, ``share`` and rank within a city's annual spending.

    Facts with a null account count toward the total but are excluded from the output.
    """
    per_account = get_spending_facts(facts, periods).groupBy(
        *CITY_YEAR_KEY, "periodo_cod", "cod_conta"
    )
    amounts = checkpoint(per_account.agg(total(F.col("valor")).alias("amount")))
    annual_spend = aggregate_latest_bimester(amounts, spend=total(F.col("amount")))
    shares = (
        join_group_summary(amounts, annual_spend, [*CITY_YEAR_KEY, "periodo_cod"])
        .filter(F.col("spend").isNotNull() & F.col("cod_conta").isNotNull())
        .select(
            *CITY_YEAR_KEY,
            "cod_conta",
            "amount",
            ratio(F.col("amount"), F.col("spend")).alias("share"),
        )
    )
    ranked = with_rank(
        shares, "amount_rank", "amount", by=CITY_YEAR_KEY, identity=["cod_conta"]
    )
    enriched = with_account_names(ranked, accounts)
    return enriched.select(
        *CITY_YEAR_KEY, "cod_conta", "nome_conta", "amount", "share", "amount_rank"
    )


def growth(spend: DataFrame) -> DataFrame:
    """Compute year-on-year growth and a three-year rolling mean of full-year spending. Missing years are not filled."""
    city_window = Window.partitionBy("id_ibge").orderBy("ano")
    rolling_window = city_window.rangeBetween(-2, 0)
    previous_spend = F.col("previous_spend")
    return spend.withColumn(
        "previous_spend", F.first("spend").over(city_window.rangeBetween(-1, -1))
    ).select(
        *CITY_YEAR_KEY,
        "spend",
        previous_spend,
        F.when(
            previous_spend > 0, ratio(F.col("spend") - previous_spend, previous_spend)
        ).alias("growth"),
        F.count("*").over(rolling_window).cast("int").alias("n_years"),
        ratio(
            F.sum("spend").over(rolling_window), F.count("*").over(rolling_window)
        ).alias("mean_spend"),
    )


def get_latest_price_levels(releases: DataFrame) -> DataFrame:
    """Return each year's latest positive price index value as ``level``. Years without one are omitted."""
    return (
        releases.filter(F.col("indice") > 0)
        .groupBy("ano")
        .agg(F.max_by("indice", "id_indice").alias("level"))
    )


def real_growth(spend: DataFrame, price_levels: DataFrame) -> DataFrame:
    """Compute inflation-adjusted full-year spending and its year-on-year growth.

    The base year is the latest year with a price level. Missing price levels and missing years are not filled.
    """
    base = price_levels.agg(F.max(F.struct("ano", "level"))).scalar()
    previous_year_window = (
        Window.partitionBy("id_ibge").orderBy("ano").rangeBetween(-1, -1)
    )
    real_spend = F.col("real_spend")
    previous = F.col("previous_real_spend")
    return (
        join_group_summary(spend, price_levels, ["ano"])
        .withColumn("base", base)
        .withColumn(
            "real_spend", F.col("spend") * ratio(F.col("base.level"), F.col("level"))
        )
        .withColumn(
            "previous_real_spend", F.first(real_spend).over(previous_year_window)
        )
        .select(
            *CITY_YEAR_KEY,
            F.col("base.ano").alias("base_year"),
            "spend",
            real_spend,
            previous,
            F.when(previous > 0, (real_spend - previous) / previous).alias(
                "real_growth"
            ),
        )
    )


def annual_education_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each city's annual education spending without double-counting bimesters or reloads."""
    return compute_annual_spend(*read_tables(spark, data_dir, FISCAL_FACTS, PERIODS))


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the accounts that make up each city's annual education spending, with their shares."""
    return compute_account_shares(
        *read_tables(spark, data_dir, FISCAL_FACTS, PERIODS, ACCOUNTS)
    )


def spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year growth and three-year rolling mean of each city's education spending, in current prices."""
    return growth(
        compute_full_year_spend(*read_tables(spark, data_dir, FISCAL_FACTS, PERIODS))
    )


def real_spend_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the year-on-year growth of each city's education spending, in constant prices."""
    facts, periods, releases = read_tables(
        spark, data_dir, FISCAL_FACTS, PERIODS, PRICE_INDEX
    )
    return real_growth(
        compute_full_year_spend(facts, periods), get_latest_price_levels(releases)
    )
