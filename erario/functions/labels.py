"""Keys, bands and display labels for periods, cities and amounts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# National city size bands, as (exclusive upper population bound, label) pairs.
SIZE_BANDS = ((20_000, "Muito Pequeno"), (100_000, "Pequeno"), (750_000, "Médio"))
LARGEST_SIZE_BAND = "Grande"


def size_band(
    population: Column, bands: Sequence[tuple[int, str]] = SIZE_BANDS
) -> Column:
    """Bucket a city's population into a size band."""
    return F.coalesce(
        *(F.when(population < upper_bound, band) for upper_bound, band in bands),
        F.lit(LARGEST_SIZE_BAND),
    )


def socioeconomic_band(index: Column) -> Column:
    """Round the socioeconomic index down to a multiple of 0.5."""
    return (F.floor(index * 2) / 2).cast("decimal(4,1)")


def period_key(year: Column, period: Column) -> Column:
    """Build the key of a reporting period in YYYYPP format."""
    return year.cast("bigint") * 100 + period


def period_label(period: Column) -> Column:
    """Return a period's display label: the annual accounts for 0, otherwise the bimonthly report."""
    return F.when(period == 0, "Anual (DCA)").otherwise(
        F.concat(period.cast("string"), F.lit("º Bimestre (RREO)"))
    )


def period_year(key: Column) -> Column:
    """Extract the year from a period key as a string."""
    return F.substring(key.cast("string"), 1, 4)


def money_text(amount: Column) -> Column:
    """Format an amount like ``R$ 1,234.50``, using half-even rounding."""
    return F.concat(F.lit("R$ "), F.format_number(F.bround(amount, 2), 2))


def population_text(population: Column) -> Column:
    """Format a population like ``12,345 hab``."""
    return F.concat(F.format_number(population, 0), F.lit(" hab"))
