"""DataFrame source for the treasury's web service. HTTP requests run on executors."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from erario.operators.groups import union_all
from erario.scratch import checkpoint
from erario.sources.http import PagedClient
from erario.sources.json_lines import REGISTRY_FEED, REPORT_FEED
from erario.tables import REGISTRY_ITEM_FIELDS, REPORT_ITEM_FIELDS, body_type_ddl

# Maps each query parameter to the request column that supplies it. Null values are omitted.
REPORT_PARAMETERS = {
    "id_ente": "id_ibge",
    "an_exercicio": "ano",
    "nr_periodo": "periodo",
    "co_tipo_demonstrativo": "report_type",
    "co_anexo": "annex",
}

# Number of registry pages each connection fetches before the driver checks the results.
_PAGES_PER_BATCH = 8


class RegistryUnavailableError(Exception):
    """Raised when an entire batch of registry pages fails, so the last page cannot be determined."""


@dataclass(frozen=True)
class TreasuryService:
    """Fetches reports and the registry from the treasury's web service.

    ``connections`` is the number of concurrent tasks; keep it within the service's rate limit. Responses land
    after every ``chunk_size`` requests, which limits the work repeated after an interruption or executor loss.
    """

    client: PagedClient
    connections: int = 4
    chunk_size: int = 500

    def reports(self, requests: DataFrame) -> DataFrame:
        """Fetch each requested report, adding ``status`` and a ``body`` that combines all of its pages."""
        client = self.client

        def fetch_reports(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index, request in enumerate(batch.to_pylist()):
                    params = {
                        name: request[c]
                        for name, c in REPORT_PARAMETERS.items()
                        if request.get(c) is not None
                    }
                    result = client.read(REPORT_FEED, params)
                    with_status = batch.slice(index, 1).append_column(
                        "status", pa.array([result.status], pa.int32())
                    )
                    yield with_status.append_column(
                        "body", pa.array([result.body()], pa.string())
                    )

        schema = (
            StructType([*requests.schema])
            .add("status", "integer")
            .add("body", "string")
        )
        partitioned_requests = requests.repartition(
            self.connections
        ).sortWithinPartitions("id_ibge")
        responses = partitioned_requests.mapInArrow(fetch_reports, schema)
        return responses.withColumn(
            "body", F.from_json("body", body_type_ddl(REPORT_ITEM_FIELDS))
        )

    def registry(self, spark: SparkSession, first_seq: int) -> DataFrame:
        """Fetch the registry as one response per page, numbered in page order from ``first_seq``.

        The page count is unknown up front, so pages are fetched in batches until the last page is found.
        Every page up to and including it gets a row, even if it failed. Raises ``RegistryUnavailableError``
        rather than returning a truncated result.
        """
        batches = []
        batch_size = self.connections * _PAGES_PER_BATCH
        while True:
            start = len(batches) * batch_size
            batches.append(
                checkpoint(
                    self._registry_pages(
                        spark.range(start, start + batch_size, 1, self.connections)
                    )
                )
            )
            n_succeeded, last_page = (
                batches[-1]
                .agg(F.count("body"), F.min(F.when(F.col("is_last"), F.col("page"))))
                .first()
            )
            if last_page is not None:
                break
            if not n_succeeded:
                raise RegistryUnavailableError(
                    f"pages {start} to {start + batch_size - 1} all failed"
                )
        pages = union_all(batches).filter(F.col("page") <= last_page)
        body = F.from_json("body", body_type_ddl(REGISTRY_ITEM_FIELDS))
        return pages.select(
            (F.col("page") + first_seq).alias("load_seq"), "status", body.alias("body")
        )

    def _registry_pages(self, page_numbers: DataFrame) -> DataFrame:
        """Fetch the pages listed in the ``id`` column. A task stops early only once it has seen a last page."""
        client = self.client

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            schema = pa.schema(
                {
                    "page": pa.int64(),
                    "status": pa.int32(),
                    "body": pa.string(),
                    "is_last": pa.bool_(),
                }
            )
            for page in (
                number for batch in batches for number in batch["id"].to_pylist()
            ):
                result = client.read(
                    REGISTRY_FEED, {}, page * client.page_size, client.page_size
                )
                is_last = result.items is not None and not result.has_more
                yield pa.record_batch(
                    [[page], [result.status], [result.body()], [is_last]], schema=schema
                )
                if is_last:
                    break

        return page_numbers.mapInArrow(
            fetch_pages, "page long, status int, body string, is_last boolean"
        )
