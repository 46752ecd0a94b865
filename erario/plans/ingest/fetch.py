"""Plan budget report requests and write the responses to the landing zone."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache, partial
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from erario.functions import budget
from erario.functions.numbers import TOTAL_TYPE
from erario.operators.calendar import cross_join_periods
from erario.operators.groups import (
    bloom_prefilter,
    union_all,
    left_hash_join,
    deduplicate_wide_rows,
)
from erario.operators.ordering import with_global_row_number
from erario.operators.responses import (
    PULL_KEY,
    REQUEST_KEY,
    item_count,
    kept_cell_array,
    is_successful,
)
from erario.scratch import new_scratch_path
from erario.sources.exports import read_tables
from erario.sources.http import is_transient
from erario.sources.json_lines import REGISTRY_FEED, REPORT_FEED
from erario.sources.ledger import FetchLedger, next_load_seq
from erario.sources.service import TreasuryService
from erario.tables import FISCAL_FACTS, PERIODS, REPORT_RESPONSES, TARGET_CITIES

HTTP_NOT_FOUND = 404
HTTP_UNAVAILABLE = 503

# Takes requests (load_seq, id_ibge, ano, periodo, annex, attempt, report_type) and adds ``status`` and ``body``.
ReportSource = Callable[[DataFrame], DataFrame]


class ResponseService(Protocol):
    """Interface for fetching responses, implemented by the live ``TreasuryService`` and by ``RecordedService``."""

    chunk_size: int | None

    def registry(self, spark: SparkSession, first_seq: int) -> DataFrame:
        """Return the registry pages as ``load_seq``, ``status`` and ``body``, numbered from ``first_seq``."""

    def reports(self, requests: DataFrame) -> DataFrame:
        """Return the requests with the response ``status`` and ``body`` added."""


def report_requests(
    targets: DataFrame, periods: DataFrame, annex: str | None = None
) -> DataFrame:
    """Build one request per distinct target city and (``ano``, ``periodo``), for one ``annex`` or all annexes."""
    requests = cross_join_periods(
        targets.select("id_ibge").distinct(), periods.select("ano", "periodo")
    )
    return requests.withColumn("annex", F.lit(annex).cast("string"))


def _filter_requested_annex(responses: DataFrame) -> DataFrame:
    annex_items = F.filter(
        "body.items", lambda item: F.isnull("annex") | (item["anexo"] == F.col("annex"))
    )
    return responses.withColumn("body", F.col("body").withField("items", annex_items))


def _join_recorded_responses(
    requests: DataFrame, seq_lookup: DataFrame, recorded: DataFrame
) -> DataFrame:
    """Add the ``status`` and ``body`` of each request's recorded response, or null if there is no match.

    ``seq_lookup`` identifies that response by ``recorded_seq``; its other columns are the join keys to ``requests``.
    Bodies are far larger than their compressed size suggests, so they are never sorted or buffered: they are the
    stream side of a hash join built on the requests. A Bloom filter drops most unrequested bodies before the shuffle.
    """
    n_requests = requests.count()
    requests_with_seq = left_hash_join(
        requests, seq_lookup, seq_lookup.drop("recorded_seq").columns, n_requests
    )
    key_columns = [F.col("recorded_seq").alias("load_seq"), *REQUEST_KEY]
    recorded = bloom_prefilter(
        recorded.dropna(subset=list(REQUEST_KEY)),
        requests_with_seq.select(*key_columns),
    )
    if (
        len(annexes := requests.select("annex").distinct().take(2)) == 1
        and annexes[0].annex is not None
    ):
        # All requests are for the same annex, so filter out the other annexes' items before the shuffle.
        recorded = _filter_requested_annex(
            recorded.withColumn("annex", F.lit(annexes[0].annex))
        )
    bodies = recorded.select(F.struct(*PULL_KEY).alias("_pull"), "status", "body")
    responses = left_hash_join(
        requests_with_seq.withColumn("_pull", F.struct(*key_columns)),
        bodies,
        ["_pull"],
        n_requests,
    )
    return _filter_requested_annex(responses.drop("_pull", "recorded_seq"))


def make_replay_source(recorded: DataFrame) -> ReportSource:
    """Create a source that replays the latest recorded response for each request, or 404 if there is none.

    Like the live service, it returns only the items of the requested annex.
    """
    get_deduplicated = cache(
        lambda: deduplicate_wide_rows(recorded, PULL_KEY, ["load_seq"])
    )

    def replay(requests: DataFrame) -> DataFrame:
        latest_seqs = recorded.groupBy(*REQUEST_KEY).agg(
            F.max("load_seq").alias("recorded_seq")
        )
        responses = _join_recorded_responses(requests, latest_seqs, get_deduplicated())
        return responses.fillna({"status": HTTP_NOT_FOUND})

    return replay


def make_sequential_replay_source(recorded: DataFrame, attempts: int) -> ReportSource:
    """Create a source that replays a request's nth recorded response on its nth attempt, up to ``attempts``.

    Failures are replayed too. If no such response was recorded, the first attempt gets 404 and retries get 503.
    """
    get_deduplicated = cache(
        lambda: deduplicate_wide_rows(recorded, PULL_KEY, ["load_seq"])
    )

    def replay(requests: DataFrame) -> DataFrame:
        candidate_keys = bloom_prefilter(
            recorded.select(*PULL_KEY), requests.select(*REQUEST_KEY)
        )
        attempt_number = (
            F.row_number()
            .over(Window.partitionBy(*REQUEST_KEY).orderBy("load_seq"))
            .alias("attempt")
        )
        # Spark also applies this window limit before the shuffle, so frequently fetched reports do not cause skew.
        attempt_seqs = candidate_keys.select(
            *REQUEST_KEY, attempt_number, F.col("load_seq").alias("recorded_seq")
        ).filter(F.col("attempt") <= attempts)
        fallback_status = F.when(F.col("attempt") == 1, HTTP_NOT_FOUND).otherwise(
            HTTP_UNAVAILABLE
        )
        responses = _join_recorded_responses(requests, attempt_seqs, get_deduplicated())
        return responses.withColumn("status", F.coalesce("status", fallback_status))

    return replay


@dataclass(frozen=True)
class RecordedService:
    """A service that replays recorded responses, to simulate a fetch or rebuild a store offline."""

    registry_responses: DataFrame
    report_responses: DataFrame
    chunk_size: int | None = None

    def registry(self, spark: SparkSession, first_seq: int) -> DataFrame:
        """Return all recorded pages, renumbered from ``first_seq`` in their original order."""
        pages = self.registry_responses.select("load_seq", "status", "body")
        return with_global_row_number(pages, "load_seq", ["load_seq"], first_seq)[0]

    def reports(self, requests: DataFrame) -> DataFrame:
        """Return the latest recorded response for each request."""
        return make_replay_source(self.report_responses)(requests)


def land_reports(
    requests: DataFrame,
    source: ReportSource,
    checkpoint: FetchLedger,
    chunk_size: int | None = None,
    should_stop: Callable[[], bool] = lambda: False,
    attempts: int = 1,
) -> DataFrame:
    """Send requests with no checkpointed response to ``source`` and land every response, including failures.

    Transient failures are retried after all other requests have been sent, up to ``attempts`` attempts in total,
    counting previous runs. ``should_stop`` is checked after each chunk lands.
    Returns all responses this fetch has landed so far, including failures that were later retried successfully.
    """
    if attempts < 1:
        raise ValueError("a request needs at least one attempt")
    for _ in range(attempts):
        if not (chunks := checkpoint.enter_reports(requests, chunk_size, attempts)):
            break
        for chunk_id, chunk_requests in chunks.items():
            responses = source(
                chunk_requests.withColumn("report_type", F.lit(budget.REPORT_TYPE))
            )
            checkpoint.land(
                REPORT_FEED, chunk_id, responses, expected=chunk_requests.count()
            )
            if should_stop():
                return checkpoint.answers()
    return checkpoint.answers()


def fetch_resumably(
    cities: DataFrame,
    periods: DataFrame,
    annex: str | None,
    source: ReportSource,
    landing: str,
    *,
    name: str = "reports",
    chunk_size: int = TreasuryService.chunk_size,
    should_stop: Callable[[], bool] = lambda: False,
    attempts: int = 1,
) -> DataFrame:
    """Land one response per city and period, for one annex or all. Call again to resume after an interruption.

    A request with a response landed under this ``name`` is retried only after a transient failure, and only if
    ``attempts`` allows it. Increase ``attempts`` after an outage, and use a new name to check for restatements. A load
    in replace mode treats each response as the complete report, so use a separate landing directory for each annex.
    """
    checkpoint = FetchLedger(cities.sparkSession, landing, name)
    return land_reports(
        report_requests(cities, periods, annex),
        source,
        checkpoint,
        chunk_size,
        should_stop,
        attempts,
    )


def land_from_service(
    service: ResponseService,
    requests: DataFrame,
    landing: str,
    name: str | None = None,
    attempts: int = 1,
    compression: str | None = None,
) -> DataFrame:
    """Land the full registry and the requested reports, and return each response's status and item count.

    Reusing the ``name`` of an earlier fetch resumes it: only requests with no landed response and transient failures
    with ``attempts`` remaining are sent. ``compression`` is the codec for the landed files, such as ``gzip``.
    """
    spark = requests.sparkSession
    checkpoint = FetchLedger(spark, landing, name or str(next_load_seq()), compression)
    if not checkpoint.landed(REGISTRY_FEED):
        first_seq = checkpoint.enter_registry()
        checkpoint.land(REGISTRY_FEED, first_seq, service.registry(spark, first_seq))
    land_reports(
        requests, service.reports, checkpoint, service.chunk_size, attempts=attempts
    )
    return union_all(
        checkpoint.answers(feed).select(
            F.lit(feed).alias("feed"), *REQUEST_KEY, "status", _successful_item_count()
        )
        for feed in (REGISTRY_FEED, REPORT_FEED)
    )


def summarise_fetch_progress(checkpoint: FetchLedger) -> DataFrame:
    """Count landed calls and successful, retryable and permanently failed requests per period."""
    is_retryable = is_transient(F.col("status"))
    by_period = checkpoint.outcomes().groupBy("ano", "periodo")
    return by_period.agg(
        F.sum("n_attempts").alias("n_calls"),
        F.count_if(is_successful()).alias("n_done"),
        F.count_if(is_retryable).alias("n_to_retry"),
        F.count_if(~is_successful() & ~is_retryable).alias("n_refused"),
    )


def _successful_item_count() -> Column:
    return F.when(is_successful(), item_count()).otherwise(0).alias("n_items")


def summarise_responses(responses: DataFrame) -> DataFrame:
    """Return the status, item count and non-null amount count of each landed report."""
    n_amounts = F.zeroifnull(
        F.when(is_successful(), F.array_size(F.array_compact("body.items.valor")))
    ).cast("bigint")
    return responses.select(
        *REQUEST_KEY, "status", _successful_item_count(), n_amounts.alias("n_amounts")
    )


def summarise_response_facts(responses: DataFrame) -> DataFrame:
    """Return the status, item count, fact count and total fact amount of each landed report."""
    facts = F.when(
        is_successful(), F.filter(kept_cell_array(), lambda cell: cell["has_amount"])
    ).otherwise(F.array())
    amounts = F.array_compact("amounts")
    total = F.aggregate(
        amounts,
        F.lit(0).cast(TOTAL_TYPE),
        lambda acc, amount: (acc + amount).cast(TOTAL_TYPE),
    )
    return responses.withColumn("amounts", facts["valor"]).select(
        *REQUEST_KEY,
        "status",
        _successful_item_count(),
        F.array_size("amounts").cast("bigint").alias("n_facts"),
        total.alias("total"),
    )


def find_reports_to_fetch(
    targets: DataFrame, periods: DataFrame, responses: DataFrame, facts: DataFrame
) -> DataFrame:
    """Return the target cities' bimonthly reports with neither stored facts nor a successful, non-empty response."""
    periods = periods.withColumnRenamed("periodo_cod", "periodo")
    known_periods = periods.select("ano", "periodo").unionByName(
        responses.select("ano", "periodo")
    )
    expected_reports = report_requests(
        targets, known_periods.filter(budget.is_bimester(F.col("periodo")))
    )
    stored_reports = (
        facts.select("id_ibge", "id_tempo").distinct().join(periods, "id_tempo")
    )
    response_stats = responses.groupBy(*REQUEST_KEY).agg(
        F.count("*").alias("n_pulls"),
        F.max_by("status", "load_seq").alias("last_status"),
        F.max(F.when(is_successful(), item_count("anexo"))).alias("most_items"),
    )
    reason = (
        F.when(F.col("n_pulls").isNull(), "never_requested")
        .when(F.col("most_items").isNotNull(), "empty")
        .otherwise("failed")
    )
    return (
        expected_reports.join(stored_reports, list(REQUEST_KEY), "left_anti")
        .join(response_stats, list(REQUEST_KEY), "left")
        .filter(F.zeroifnull("most_items") == 0)
        .select(
            *REQUEST_KEY,
            F.zeroifnull("n_pulls").alias("n_pulls"),
            "last_status",
            reason.alias("reason"),
        )
    )


def fetch_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch every target city's report for every recorded period by replaying the recorded responses.

    Returns one row per request, read back from the landed files.
    """
    targets, recorded = read_tables(spark, data_dir, TARGET_CITIES, REPORT_RESPONSES)
    checkpoint = FetchLedger(spark, new_scratch_path(spark, "landing"), "reports")
    return summarise_responses(
        land_reports(
            report_requests(targets, recorded), make_replay_source(recorded), checkpoint
        )
    )


def fetch_annex_resume(
    spark: SparkSession, data_dir: str, annex: str = budget.EDUCATION_ANNEX
) -> DataFrame:
    """Simulate a restart: fetch one annex from the recorded responses, stop halfway, and resume.

    Returns one row per request summarising the facts in its landed response, matching an uninterrupted fetch.
    """
    targets, recorded = read_tables(spark, data_dir, TARGET_CITIES, REPORT_RESPONSES)
    chunk_size = max(report_requests(targets, recorded).count() + 1, 2) // 2
    landing = new_scratch_path(spark, "landing")
    run_fetch = partial(
        fetch_resumably,
        targets,
        recorded,
        annex,
        make_replay_source(recorded),
        landing,
        chunk_size=chunk_size,
    )
    run_fetch(should_stop=lambda: True)
    return summarise_response_facts(run_fetch())


def fetch_with_retries(
    spark: SparkSession, data_dir: str, attempts: int = 3
) -> DataFrame:
    """Fetch every target city's reports by replaying the recorded responses in order, retrying transient failures.

    Returns one row per request with its attempt count and the status and item count of its latest landed response.
    """
    targets, recorded = read_tables(spark, data_dir, TARGET_CITIES, REPORT_RESPONSES)
    checkpoint = FetchLedger(spark, new_scratch_path(spark, "landing"), "reports")
    source = make_sequential_replay_source(recorded, attempts)
    responses = land_reports(
        report_requests(targets, recorded), source, checkpoint, attempts=attempts
    )
    outcomes = checkpoint.outcomes().join(
        responses.select("load_seq", _successful_item_count()), "load_seq"
    )
    return outcomes.select(*REQUEST_KEY, "n_attempts", "status", "n_items")


def missing_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the missing reports to backfill, and whether each was never requested, empty or failed."""
    return find_reports_to_fetch(
        *read_tables(
            spark, data_dir, TARGET_CITIES, PERIODS, REPORT_RESPONSES, FISCAL_FACTS
        )
    )
