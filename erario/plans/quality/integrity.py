"""Report column constraint, unique key and foreign key violations, and coverage gaps, for the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.operators.constraints import find_orphan_keys, find_duplicate_keys
from erario.operators.groups import union_all
from erario.operators.responses import cells_to_facts, extract_selected_cells
from erario.plans.load.dimensions import validate_registry_cities
from erario.plans.load.facts import validate_facts
from erario.sources import sheets
from erario.sources.exports import read_table, read_tables
from erario.tables import (
    CITIES,
    INDICATOR_LINES,
    INDICATORS,
    PERIODS,
    REGISTRY_RESPONSES,
    REPORT_RESPONSES,
    SCHOOL_CENSUS,
    STAR_TABLES,
    TARGET_CITIES,
)


def check_city_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List null, length and range violations in the registry's municipal entries, by column."""
    violations = validate_registry_cities(
        read_table(spark, data_dir, REGISTRY_RESPONSES)
    ).violations()
    return violations.select("load_seq", "item_pos", "column_name", "id_ibge", "rule")


def check_fact_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List constraint violations in incoming facts: overlong codes or stages, out-of-range amounts, unknown cities."""
    responses, cities = read_tables(spark, data_dir, REPORT_RESPONSES, CITIES)
    violations = validate_facts(
        cells_to_facts(extract_selected_cells(responses)), cities
    ).violations()
    return violations.select(
        "load_seq",
        "item_pos",
        "column_name",
        "id_ibge",
        "id_tempo",
        "rule",
        "found_length",
    )


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in incoming data that would violate the target table's unique constraint."""
    registry, indicator_lines, schools, target_cities = read_tables(
        spark,
        data_dir,
        REGISTRY_RESPONSES,
        INDICATOR_LINES,
        SCHOOL_CENSUS,
        TARGET_CITIES,
    )
    checks = (
        (
            REGISTRY_RESPONSES,
            validate_registry_cities(registry).rows,
            ("load_seq", "id_ibge"),
        ),
        (
            INDICATOR_LINES,
            sheets.measurements(sheets.parse_sheets(indicator_lines)),
            ("id_ibge", "ano", "measure"),
        ),
        (SCHOOL_CENSUS, schools, SCHOOL_CENSUS.key),
        (TARGET_CITIES, target_cities, TARGET_CITIES.key),
    )
    return union_all(
        find_duplicate_keys(df, keys).select(
            F.lit(source.name).alias("source"),
            F.concat_ws("|", *keys).alias("key_text"),
            "n_rows",
        )
        for source, df, keys in checks
    )


def check_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign keys in the fact tables with no matching dimension row. Null keys are allowed."""
    star_dfs = dict(zip(STAR_TABLES, read_tables(spark, data_dir, *STAR_TABLES)))
    return union_all(
        find_orphan_keys(star_dfs[table], *table.key, star_dfs[dimension], key).select(
            F.lit(table.name).alias("table_name"),
            F.lit(key).alias("column_name"),
            F.col(key).cast("string").alias("missing_key"),
            "n_rows",
            "first_id",
        )
        for table in STAR_TABLES
        for dimension in table.dimensions
        for key in dimension.key
    )


def indicator_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of cities with each indicator per year, to show which sheets still need downloading.

    Includes every year in the periods or indicators table, with zeros for years that have no data loaded.
    School scores are published only in odd years, so their ``due`` flag is false in even years.
    """
    indicators, cities, periods = read_tables(
        spark, data_dir, INDICATORS, CITIES, PERIODS
    )
    years = periods.select("ano").union(indicators.select("ano"))
    counts = (
        F.struct(
            F.lit(dataset).alias("dataset"),
            F.lit(measure).alias("measure"),
            F.count(measure).alias("n_cities"),
        )
        for dataset, measures in sheets.LAYOUTS.items()
        for measure in measures
    )
    return (
        indicators.join(cities, "id_ibge", "left_semi")
        .unionByName(years, allowMissingColumns=True)
        .groupBy("ano")
        .agg(F.array(*counts).alias("counts"))
        .select("ano", F.inline("counts"))
        .withColumn(
            "coverage", F.try_divide("n_cities", cities.agg(F.count("*")).scalar())
        )
        .withColumn("due", (F.col("dataset") != "ideb") | (F.col("ano") % 2 != 0))
    )
