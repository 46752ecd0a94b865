"""End-to-end refresh of the city pages: fetch, land, load and publish."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.plans.dashboard.pages import publish_pages, read_categories
from erario.plans.ingest.fetch import (
    RecordedService,
    ResponseService,
    land_from_service,
    report_requests,
)
from erario.plans.load.star import LoadMode, load_landing
from erario.scratch import new_scratch_path
from erario.sources.exports import read_tables, working_copy
from erario.sources.ledger import next_load_seq
from erario.sources.store import Store
from erario.tables import REGISTRY_RESPONSES, REPORT_RESPONSES, TARGET_CITIES


def update_pages(
    cities: DataFrame | Iterable[int],
    periods: DataFrame | Iterable[tuple[int, int]],
    service: ResponseService,
    store: Store,
    output_dir: str,
    mode: LoadMode = "replace",
    run_name: str | None = None,
    attempts: int = 1,
) -> DataFrame:
    """Fetch and load the registry and city reports, then publish pages for the whole store under ``output_dir``.

    ``cities`` is IDs or a DataFrame with ``id_ibge``; ``periods`` is pairs or a DataFrame of ``ano`` and ``periodo``.
    Responses are written as gzipped JSON Lines to a new directory under the store's ``_landing``, and only those are
    loaded. A failed request loads nothing and does not affect other requests. A failed load raises, leaves the store's
    tables unchanged and publishes nothing. Reusing the ``run_name`` of an interrupted run resumes it: responses that
    already landed are not refetched, except for transient failures with ``attempts`` remaining. Returns the headlines.
    """
    run_name = run_name or str(next_load_seq())
    spark = store.spark
    landing_dir = f"{store.root}/_landing/{run_name}"
    if not isinstance(cities, DataFrame):
        cities = spark.createDataFrame(
            [(city_id,) for city_id in cities], TARGET_CITIES.schema
        )
    if not isinstance(periods, DataFrame):
        periods = spark.createDataFrame(list(periods), "ano int, periodo int")
    land_from_service(
        service,
        report_requests(cities, periods),
        landing_dir,
        run_name,
        attempts,
        compression="gzip",
    )
    load_landing(store, landing_dir, cities, mode)
    return publish_pages(spark, store.root, output_dir)


def fetch_load_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a copy of the star schema from recorded responses, and return the published categories with headline totals."""
    target_cities, registry, reports = read_tables(
        spark, data_dir, TARGET_CITIES, REGISTRY_RESPONSES, REPORT_RESPONSES
    )
    store = working_copy(spark, data_dir)
    output_dir = new_scratch_path(spark, "pages")
    headlines = update_pages(
        target_cities,
        reports,
        RecordedService(registry, reports),
        store,
        output_dir,
        "append",
    )
    categories = read_categories(spark, output_dir).join(headlines, "nome_municipio")
    headline_text = F.col("total_text").alias("headline_text")
    return categories.select(
        "nome_municipio",
        "nome_conta",
        "list_order",
        "total",
        "amount_text",
        headline_text,
    )
