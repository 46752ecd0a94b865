"""Ledger of fetch progress, used to resume an interrupted fetch.

Responses land in chunks, each named after its first ``load_seq``. A chunk's requests are recorded in the
ledger before they are sent. Its responses are written to a staging folder and moved into the feed with a single
rename, and an entry is committed only once that folder exists. This keeps the ledger and the landed lines
consistent wherever the job fails. A retried request gets a new entry with a higher ``load_seq``, so attempts
are counted across restarts and loads use the latest response. Only one job may run under a given name at a time.

    landing/_ledger/<name>/rreo/<first>-<stop>/chunk=<load_seq>/part-*.parquet
    landing/rreo/<load_seq>/part-*.json
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from erario import files
from erario.operators.constraints import conform_to_schema
from erario.operators.groups import with_membership_flag, join_group_summary
from erario.operators.ordering import with_global_row_number
from erario.sources.http import is_transient
from erario.sources.json_lines import REGISTRY_FEED, REPORT_FEED, write_response_files
from erario.tables import REPORT_REQUESTS, REPORT_RESPONSES

# Unique key of a request, also used as the sort order for sending requests.
_REQUEST_KEY = ("ano", "periodo", "id_ibge", "annex")


class IncompleteResponsesError(Exception):
    """Raised when a source does not return exactly one response per request."""


def next_load_seq() -> int:
    """Return the current time in microseconds, as a starting ``load_seq`` above those of earlier fetches."""
    return time.time_ns() // 1000


@dataclass(frozen=True)
class FetchLedger:
    """Tracks the progress of the fetch ``name`` in a landing folder. New files are written with ``compression``."""

    spark: SparkSession
    landing: str
    name: str
    compression: str | None = None

    def _folder(self, feed: str) -> str:
        return f"{self.landing}/_ledger/{self.name}/{feed}"

    def _chunks(self, path: str) -> dict[int, str]:
        return {
            int(name.removeprefix("chunk=")): f"{path}/{name}"
            for name in files.list_names(self.spark, path)
        }

    def _first_unused_seq(self, feed: str) -> int:
        """Return a ``load_seq`` above all those reserved by earlier runs, even if the clock has moved backwards."""
        range_ends = (
            int(name.partition("-")[2])
            for name in files.list_names(self.spark, self._folder(feed))
        )
        return max([next_load_seq(), *range_ends])

    def landed(self, feed: str) -> dict[int, str]:
        """Map the ID of each landed chunk in a feed to the path of its ledger entry."""
        plan_dirs = (
            f"{self._folder(feed)}/{name}"
            for name in files.list_names(self.spark, self._folder(feed))
        )
        entries = (
            entry for plan_dir in plan_dirs for entry in self._chunks(plan_dir).items()
        )
        return {
            chunk: path
            for chunk, path in entries
            if files.exists(self.spark, f"{self.landing}/{feed}/{chunk}")
        }

    def _requests(self, *entries: str) -> DataFrame:
        return self.spark.read.schema(REPORT_REQUESTS.schema).parquet(*entries)

    def answered(self) -> DataFrame:
        """Return the report requests that have a landed response, regardless of status."""
        return self._requests(*self.landed(REPORT_FEED).values())

    def answers(self, feed: str = REPORT_FEED) -> DataFrame:
        """Read the responses that this fetch has landed in a feed."""
        folders = [f"{self.landing}/{feed}/{chunk}" for chunk in self.landed(feed)]
        return self.spark.read.schema(REPORT_RESPONSES.schema).json(
            folders, mode="FAILFAST"
        )

    def outcomes(self) -> DataFrame:
        """Return ``n_attempts`` and the latest ``load_seq`` and ``status`` for each request with a response."""
        attempts = self.answered().join(
            self.answers().select("load_seq", "status"), "load_seq"
        )
        return attempts.groupBy(*_REQUEST_KEY).agg(
            F.count("*").alias("n_attempts"),
            F.max("load_seq").alias("load_seq"),
            F.max_by("status", "load_seq").alias("status"),
        )

    def _pending(self, requests: DataFrame, attempts: int) -> DataFrame:
        keys = (
            conform_to_schema(requests, REPORT_REQUESTS)
            .select(*_REQUEST_KEY)
            .distinct()
        )
        if not self.landed(REPORT_FEED):
            return keys
        if attempts == 1:
            # Without retries the ledger entries are sufficient, so skip parsing the responses.
            return with_membership_flag(
                keys, "answered", self.answered().select(*_REQUEST_KEY)
            ).filter("NOT answered")
        with_outcomes = join_group_summary(
            keys, self.outcomes().drop("load_seq"), _REQUEST_KEY
        )
        should_retry = is_transient(F.col("status")) & (F.col("n_attempts") < attempts)
        attempt = (F.zeroifnull("n_attempts") + 1).alias("attempt")
        return with_outcomes.filter(F.isnull("n_attempts") | should_retry).select(
            *_REQUEST_KEY, attempt
        )

    def enter_reports(
        self, requests: DataFrame, chunk_size: int | None, attempts: int = 1
    ) -> dict[int, DataFrame]:
        """Assign a ``load_seq`` to each distinct pending request and record the requests in the ledger in chunks.

        A request is pending if it has no response, or has fewer than ``attempts`` responses and the latest
        is a transient failure. If ``chunk_size`` is None, all requests go into a single chunk.
        """
        if chunk_size is not None and chunk_size < 1:
            raise ValueError("a chunk needs at least one request")
        if not files.exists(self.spark, f"{self.landing}/{REPORT_FEED}"):
            files.create_folder(self.spark, f"{self.landing}/{REPORT_FEED}")
        first_seq = self._first_unused_seq(REPORT_FEED)
        pending, count = with_global_row_number(
            self._pending(requests, attempts), "load_seq", _REQUEST_KEY, first_seq
        )
        plan_dir = f"{self._folder(REPORT_FEED)}/{first_seq}-{first_seq + count}"
        if count:
            chunk = F.col("load_seq") - (F.col("load_seq") - first_seq) % (
                chunk_size or count
            )
            conform_to_schema(pending, REPORT_REQUESTS).withColumn(
                "chunk", chunk
            ).write.partitionBy("chunk").parquet(plan_dir)
        return {
            chunk: self._requests(path)
            for chunk, path in sorted(self._chunks(plan_dir).items())
        }

    def enter_registry(self) -> int:
        """Record a full registry fetch as a single chunk and return its first ``load_seq``."""
        load_seq = self._first_unused_seq(REGISTRY_FEED)
        files.create_folder(
            self.spark,
            f"{self._folder(REGISTRY_FEED)}/{load_seq}-{load_seq + 1}/chunk={load_seq}",
        )
        return load_seq

    def land(
        self, feed: str, chunk: int, responses: DataFrame, expected: int | None = None
    ) -> None:
        """Atomically land a recorded chunk's responses. Nothing lands on failure or a row count mismatch."""
        with files.TemporaryFolder(
            self.spark, f"{self.landing}/_drafts"
        ) as staging_dir:
            write_response_files(responses, f"{staging_dir}/lines", self.compression)
            if (
                expected is not None
                and (actual := self.spark.read.text(f"{staging_dir}/lines").count())
                != expected
            ):
                raise IncompleteResponsesError(
                    f"{expected} requests got {actual} answers"
                )
            files.move(
                self.spark, f"{staging_dir}/lines", f"{self.landing}/{feed}/{chunk}"
            )
