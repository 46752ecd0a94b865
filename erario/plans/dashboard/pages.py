"""Format and publish the tables that back the city dashboard pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.concurrency import run_concurrently
from erario.functions.labels import money_text, population_text
from erario.operators.ordering import with_row_number
from erario.plans.dashboard.totals import (
    compute_category_totals,
    aggregate_city_sums,
    compute_comparison_totals,
    compute_headline_totals,
    build_city_profiles,
)
from erario.scratch import checkpoint, new_scratch_path
from erario.sources.exports import read_tables
from erario.tables import ACCOUNTS, CITIES, FISCAL_FACTS

# Mappings from column name to user-facing heading.
CATEGORY_HEADINGS = {"nome_conta": "Categoria de Despesa", "total": "Total (R$)"}
COMPARISON_HEADINGS = {"nome_municipio": "Município", "total": "Total Liquidado (R$)"}


def _publish_table(
    df: DataFrame, path: str, order: list[str], headings: dict[str, str]
) -> DataFrame:
    """Write ``df`` sorted and renamed for display, then read it back with the original column names."""
    display_df = df.orderBy(*order).withColumnsRenamed(headings)
    display_df.write.parquet(path)
    return (
        df.sparkSession.read.schema(display_df.schema).parquet(path).toDF(*df.columns)
    )


def publish_pages(
    spark: SparkSession, data_dir: str, output_dir: str, city_name: str | None = None
) -> DataFrame:
    """Write ``headlines``, ``categories`` and ``comparison`` under ``output_dir``, and return the headlines.

    ``data_dir`` is a store or an export. If ``city_name`` is set, pages are filtered to that exact name; the
    comparison always covers all cities. The facts are scanned once for all three tables.
    """
    facts, cities, accounts = read_tables(
        spark, data_dir, FISCAL_FACTS, CITIES, ACCOUNTS
    )
    sums = checkpoint(aggregate_city_sums(facts, cities, "cod_conta"))
    page_sums = (
        sums if city_name is None else sums.filter(F.col("nome_municipio") == city_name)
    )

    name_col = "nome_municipio"
    comparison_totals = compute_comparison_totals(sums).drop("fallback")
    category_totals = compute_category_totals(page_sums, accounts).withColumn(
        "amount_text", money_text(F.col("total"))
    )
    comparison, categories = run_concurrently(
        spark,
        lambda: _publish_table(
            comparison_totals,
            f"{output_dir}/comparison",
            [name_col],
            COMPARISON_HEADINGS,
        ),
        lambda: _publish_table(
            category_totals,
            f"{output_dir}/categories",
            [name_col, "nome_conta"],
            CATEGORY_HEADINGS,
        ),
    )
    headlines = (
        build_city_profiles(page_sums)
        .join(compute_headline_totals(page_sums), name_col)
        .join(categories.groupBy(name_col).count(), name_col, "left")
        .join(comparison, name_col, "left")
        .select(
            name_col,
            F.concat(F.lit("Resultados de "), name_col, F.lit(" - Ano "), "ano").alias(
                "heading"
            ),
            population_text(F.col("populacao")).alias("population_text"),
            "porte_municipio",
            money_text(F.col("total_mde")).alias("total_text"),
            F.zeroifnull("count").alias("n_categories"),
            F.col("total").alias("compared_total"),
        )
    )
    return _publish_table(headlines, f"{output_dir}/headlines", [name_col], {})


def read_categories(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the published categories, restore the original column names and add ``list_order`` per city name."""
    heading_to_column = {heading: name for name, heading in CATEGORY_HEADINGS.items()}
    categories = spark.read.parquet(f"{output_dir}/categories").withColumnsRenamed(
        heading_to_column
    )
    return with_row_number(categories, "list_order", ["nome_conta"], ["nome_municipio"])


def publish_city_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every city's page to a new scratch directory, and return the headline table."""
    return publish_pages(spark, data_dir, new_scratch_path(spark, "pages"))
