"""An n-gram language model with Good-Turing discounts and Katz backoff (Katz, 1987).

For a token ``w`` after the context ``h``, where ``h'`` is ``h`` without its first token::

    P(w | h) = discounted count(h w) / total(h)     if h w was seen
             = weight(h) * P(w | h')                otherwise

``weight(h)`` is the probability mass freed by discounting in ``h``, divided by the probability that ``h'``
assigns to the tokens not seen after ``h``. An unseen context has weight one. The mass freed from the unigrams
is the probability of an out-of-vocabulary word.

Discounted counts are fixed-point integers, so the sums used for the weights are exact and independent of
partitioning, and every context's probabilities sum to one. No n-gram is pruned, and no table is
collected or broadcast: each block of text looks up its distinct keys in the sharded tables.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erario.files import create_text_file, read_text
from erario.llm.batches import Columns, sizes_to_offsets
from erario.llm.sharded_tables import (
    SHARD_SCHEMA,
    TALLY_SIZE,
    TableLayout,
    AccessMode,
    BlockSource,
    map_blocks,
    attach_lookup_results,
)
from erario.llm.staging import Stage, keep, relay, workspace, write_table
from erario.llm.token_blocks import (
    TokenBlock,
    count_tokens,
    build_token_blocks,
    build_vocabulary_layout,
    build_word_blocks,
    word_counts,
    word_keys,
)
from erario.scratch import new_scratch_path

TOKENS_PER_SHARD = 600_000

# Counts above this threshold are not discounted.
_MAX_DISCOUNTED_COUNT = 5
# Fixed-point representation of a count of one. Leaves room for 2**49 training tokens.
_FIXED_POINT_SCALE = 1 << 14
# Additive smoothing constant for the unigram baseline.
_BASELINE_PSEUDOCOUNT = 0.5

_TableWriter = Callable[[str, DataFrame], None]


def _katz_discounts(n: Sequence[float]) -> list[int | None]:
    """Return each count's fixed-point discount from the counts of counts ``n``, or None if its ratio is outside (0, 1)."""
    cutoff_ratio = (
        (_MAX_DISCOUNTED_COUNT + 1) * n[_MAX_DISCOUNTED_COUNT + 1] / n[1] if n[1] else 1
    )
    discounts = []
    for count in range(1, _MAX_DISCOUNTED_COUNT + 1):
        turing_ratio = (
            (count + 1) * n[count + 1] / (count * n[count]) if n[count] else 0
        )
        discount = (
            round((1 - turing_ratio) / (1 - cutoff_ratio) * count * _FIXED_POINT_SCALE)
            if cutoff_ratio < 1
            else 0
        )
        discounts.append(
            discount if 0 < discount < count * _FIXED_POINT_SCALE else None
        )
    return discounts


def good_turing_discounts(counts_of_counts: Sequence[int]) -> list[int]:
    """Return the fixed-point discount for each count up to ``_MAX_DISCOUNTED_COUNT``, given the counts of counts.

    If noise or duplicates push a ratio outside (0, 1), the counts of counts are first smoothed with a power law (Gale
    and Sampson, 1995). The discount falls back to 0.5 only if the corpus is too small or too regular even for that.
    """
    discounts, counts = _katz_discounts(counts_of_counts), np.arange(
        1, _MAX_DISCOUNTED_COUNT + 2
    )
    observed_counts = [count for count in counts if counts_of_counts[count]]
    if None in discounts and len(observed_counts) > 1:
        slope, _ = np.polyfit(
            np.log(observed_counts),
            np.log(np.take(counts_of_counts, observed_counts)),
            1,
        )
        discounts = _katz_discounts([0, *counts**slope])
    return [0, *(discount or _FIXED_POINT_SCALE // 2 for discount in discounts)]


@dataclass(frozen=True)
class KatzSummary:
    """Metadata stored with a model's tables. ``losses`` holds the ``good_turing_discounts`` result for each order."""

    n_shards: int
    n_tokens: int
    n_documents: int
    n_types: int
    losses: Sequence[Sequence[int]]
    unigrams_freed: int = 0

    @property
    def order(self) -> int:
        """The maximum n-gram length."""
        return len(self.losses)

    def counts(self, order: int) -> TableLayout:
        """Return the layout of the table mapping an n-gram to its count and the count of its (n-1)-gram suffix."""
        return TableLayout(self.n_shards, order, [np.add, np.maximum], answer_width=1)

    def contexts(self, order: int) -> TableLayout:
        """Return the layout of the table mapping an n-gram context to the four terms of its backoff weight.

        The terms are the total count and total discount of the tokens seen after the context, followed by the
        same two sums for those tokens after the lower-order context.
        """
        return TableLayout(self.n_shards, order - 1, [np.add] * 4, answer_width=4)

    def freed(self, order: int, counts: np.ndarray) -> np.ndarray:
        """Return the fixed-point discount subtracted from each count."""
        return np.array([*self.losses[order - 1], 0]).take(counts, mode="clip")


class _BlockCounts(TokenBlock):
    """A token block with lookup results in the ``counts_<order>`` and ``contexts_<order>`` columns."""

    def __init__(self, block: pa.RecordBatch, summary: KatzSummary, order: int):
        super().__init__(block)
        self.summary, self.grams = summary, self.ngrams(order)

    def counts(self, order: int) -> np.ndarray:
        """Return the count of the n-gram ending at each token."""
        if order == 1:
            return self.unigram_counts(self.summary.n_documents)
        return self.summary.counts(order).values_for(
            self.grams[-order:], self.block[f"counts_{order}"]
        )[0]

    def open_contexts(
        self, order: int, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the tokens that need a context lookup, and their context keys.

        Most tokens can skip the lookup: a discounted n-gram implies that its context has no extra reserved mass,
        and the context's count equals that of the lower-order n-gram at the previous token.
        """
        needs_lookup = (counts == 0) | (counts > _MAX_DISCOUNTED_COUNT)
        needs_lookup[self.starts] = True
        positions = np.flatnonzero(needs_lookup)
        return positions, self.grams[-order:-1].take(positions, axis=1)

    def probabilities(
        self, order: int, unigram_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each token's probability given the previous ``order - 1`` tokens, its context total and n-gram count."""
        summary = self.summary
        counts = unigram_counts if order == 1 else self.counts(order)
        discounted_counts = counts * _FIXED_POINT_SCALE - summary.freed(order, counts)
        if order == 1:
            total, backoff_mass = _reserve_backoff_mass(
                summary.n_tokens, summary.unigrams_freed
            )
            return (
                np.where(counts > 0, discounted_counts, backoff_mass) / total,
                np.full(len(counts), total),
                counts,
            )
        lower_probs, lower_totals, lower_counts = self.probabilities(
            order - 1, unigram_counts
        )
        positions, keys = self.open_contexts(order, counts)
        context_counts, backoff_mass, *lower_terms = summary.contexts(order).values_for(
            keys, self.block[f"contexts_{order}"]
        )
        totals = np.roll(lower_counts, 1) * _FIXED_POINT_SCALE
        totals[positions], backoff_mass = _reserve_backoff_mass(
            context_counts, backoff_mass
        )
        unseen_prob = (
            lower_totals[positions]
            - lower_terms[0] * _FIXED_POINT_SCALE
            + lower_terms[1]
        ) / lower_totals[positions]
        probs = discounted_counts / totals
        probs[positions] += (
            (counts[positions] == 0)
            * (backoff_mass / totals[positions] / unseen_prob)
            * lower_probs[positions]
        )
        return probs, totals, counts


def _reserve_backoff_mass(
    count: np.ndarray, backoff_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a context's total and backoff mass, reserving one extra count for unseen tokens if nothing was discounted."""
    reserved_mass = (backoff_mass == 0) * _FIXED_POINT_SCALE
    return count * _FIXED_POINT_SCALE + reserved_mass, backoff_mass + reserved_mass


def _ngram_occurrences(
    block: pa.RecordBatch, summary: KatzSummary, order: int
) -> np.ndarray:
    tokens = _BlockCounts(block, summary, order)
    return np.vstack([tokens.grams, tokens.taught(), tokens.counts(order - 1)])


def _backoff_weight_terms(
    shard: pa.RecordBatch, summary: KatzSummary, order: int
) -> np.ndarray:
    *context, _, counts, lower_counts = summary.counts(order).entries(shard)
    return np.stack(
        [
            *context,
            counts,
            summary.freed(order, counts),
            lower_counts,
            summary.freed(order - 1, lower_counts),
        ]
    )


def _ngram_keys(block: pa.RecordBatch, order: int) -> np.ndarray:
    return TokenBlock(block).ngrams(order)


def _context_keys(
    block: pa.RecordBatch, summary: KatzSummary, order: int
) -> np.ndarray:
    tokens = _BlockCounts(block, summary, order)
    return tokens.open_contexts(order, tokens.counts(order))[1]


def _score_block(block: pa.RecordBatch, summary: KatzSummary) -> Columns:
    tokens = _BlockCounts(block, summary, summary.order)
    counts = tokens.counts(1)
    scores = np.log10(tokens.probabilities(summary.order, counts)[0])
    baseline = (counts + _BASELINE_PSEUDOCOUNT) / (
        summary.n_tokens + _BASELINE_PSEUDOCOUNT * (summary.n_types + 1)
    )
    return {
        "doc_id": block["doc_ids"].flatten(),
        "n_tokens": tokens.lengths,
        "n_known": np.add.reduceat(counts > 0, tokens.starts, dtype=np.int64),
        "unigram_score": np.add.reduceat(np.log10(baseline), tokens.starts),
        "score": np.add.reduceat(scores, tokens.starts),
        "token_scores": pa.ListArray.from_arrays(
            sizes_to_offsets(tokens.lengths), scores
        ),
    }


def _score_blocks(
    blocks: DataFrame,
    contexts: dict[int, DataFrame],
    summary: KatzSummary,
    per_token: bool,
) -> DataFrame:
    """Score token blocks that already have all their n-gram counts attached."""
    with workspace(blocks.sparkSession) as stage:
        enriched_blocks = blocks
        for order, table in contexts.items():
            query_blocks = blocks.select("block", "sizes", "words", f"counts_{order}")
            key_fn = partial(_context_keys, summary=summary, order=order)
            lookup_results = summary.contexts(order).look_up(
                table, query_blocks, key_fn
            )
            enriched_blocks = attach_lookup_results(
                enriched_blocks, stage(lookup_results), f"contexts_{order}"
            )
        schema = "doc_id long, n_tokens long, n_known long, unigram_score double, score double"
        if per_token:
            schema += ", token_scores array<double>"
        return keep(
            map_blocks(enriched_blocks, partial(_score_block, summary=summary), schema),
            "scores",
        )


def _collect_counts_of_counts(table: DataFrame) -> np.ndarray:
    return np.array(
        table.agg(
            *(F.zeroifnull(F.sum(F.col("tally")[count])) for count in range(TALLY_SIZE))
        ).first()
    )


def _train_unigrams(
    docs: DataFrame, is_training: Column, stage_next: Stage, save: _TableWriter
) -> tuple[KatzSummary, DataFrame]:
    """Train the unigram model and return its summary and the documents as token blocks."""
    spark = docs.sparkSession
    n_documents = docs.filter(is_training).count()
    with workspace(spark) as stage:
        blocks = stage(build_word_blocks(docs, is_training))
        n_all_tokens, n_train_tokens = count_tokens(blocks)
        layout = build_vocabulary_layout(
            max(
                n_all_tokens // TOKENS_PER_SHARD + 1,
                spark.sparkContext.defaultParallelism,
            )
        )
        vocabulary, lookup_results = layout.build(
            BlockSource(blocks.drop("doc_ids"), word_counts, AccessMode.ADDS_AND_ASKS),
            stage,
        )
        save("vocabulary", vocabulary)
        histogram = _collect_counts_of_counts(vocabulary)
        histogram[min(n_documents, TALLY_SIZE - 1)] += n_documents > 0
        summary = KatzSummary(
            layout.n_shards,
            n_train_tokens,
            n_documents,
            int(histogram.sum()),
            [good_turing_discounts(histogram)],
        )
        backoff_mass = int(np.dot(histogram, summary.freed(1, np.arange(TALLY_SIZE))))
        return replace(summary, unigrams_freed=backoff_mass), stage_next(
            build_token_blocks(blocks, lookup_results, layout)
        )


def _train_ngrams(
    docs: DataFrame,
    is_training: Column,
    order: int,
    stage: Stage,
    stage_next: Stage,
    save: _TableWriter,
    final_mode: AccessMode,
) -> tuple[KatzSummary, dict[int, DataFrame], DataFrame]:
    """Count n-grams one order at a time. Return the summary, context tables and token blocks with counts attached.

    Each n-gram occurrence carries the count of its lower-order n-gram, so the backoff weight terms need
    no lookup. Each count table is passed to ``save`` and then dropped.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    (summary, blocks), contexts = (
        _train_unigrams(docs, is_training, stage_next, save),
        {},
    )
    for length in range(2, order + 1):
        mode = final_mode if length == order else AccessMode.ADDS_AND_ASKS
        n_parts = length - 1
        with workspace(docs.sparkSession) as stage_results:
            with workspace(docs.sparkSession) as stage_counts:
                occurrences = BlockSource(
                    blocks.drop("doc_ids"),
                    partial(_ngram_occurrences, summary=summary, order=length),
                    mode,
                )
                counts, lookup_results = summary.counts(length).build(
                    occurrences, stage_counts, n_parts
                )
                summary = replace(
                    summary,
                    losses=[
                        *summary.losses,
                        good_turing_discounts(_collect_counts_of_counts(counts)),
                    ],
                )
                weight_terms = BlockSource(
                    counts,
                    partial(_backoff_weight_terms, summary=summary, order=length),
                    AccessMode.ADDS,
                )
                contexts[length], _ = summary.contexts(length).build(
                    weight_terms, stage, n_parts
                )
                save(f"counts_{length}", counts)
                save(f"contexts_{length}", contexts[length])
                lookup_results = stage_results(lookup_results)
            if mode == AccessMode.ADDS_AND_ASKS:
                blocks = stage_next(
                    attach_lookup_results(blocks, lookup_results, f"counts_{length}")
                )
    return summary, contexts, blocks


class KatzModel:
    """A trained model, stored in a folder as a vocabulary, count and context tables, and a summary."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.summary = KatzSummary(
            **json.loads(read_text(spark, f"{folder}/summary.json"))
        )

    def _table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SHARD_SCHEMA).parquet(f"{self.folder}/{name}")

    def score(self, docs: DataFrame, per_token: bool = False) -> DataFrame:
        """Return one row per row of ``docs``, regardless of ``doc_id``, with the text's log10 probability as ``score``.

        ``n_tokens`` counts the words plus the end token, so a null or empty text has one token. ``n_known`` counts
        the tokens seen in training. ``unigram_score`` is the log10 probability under an add-half unigram baseline.
        With ``per_token``, ``token_scores`` lists the log10 probability of each token.
        """
        summary = self.summary
        layout = build_vocabulary_layout(self.summary.n_shards)
        contexts = {}
        with relay(self.spark) as stage_next:
            blocks = stage_next(build_word_blocks(docs, F.lit(False)))
            blocks = stage_next(
                build_token_blocks(
                    blocks,
                    layout.look_up(self._table("vocabulary"), blocks, word_keys),
                    layout,
                )
            )
            for order in range(2, summary.order + 1):
                name, contexts[order] = f"counts_{order}", self._table(
                    f"contexts_{order}"
                )
                lookup_results = summary.counts(order).look_up(
                    self._table(name), blocks, partial(_ngram_keys, order=order)
                )
                blocks = stage_next(attach_lookup_results(blocks, lookup_results, name))
            return _score_blocks(blocks, contexts, summary, per_token)


def train_katz(docs: DataFrame, order: int = 3, folder: str | None = None) -> KatzModel:
    """Count all n-grams up to ``order`` in all rows, and write the model to a new ``folder``.

    A text's tokens are its words plus an end token, so a null or empty text contributes only the end token. Duplicate
    rows are counted each time. A model trained on no documents has an empty vocabulary and scores every text as 0.
    The summary is written last, so a folder without it holds an incomplete model and can't be loaded.
    """
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "katz-model")

    def save(name: str, table: DataFrame) -> None:
        write_table(table, f"{folder}/{name}")

    with workspace(spark) as stage, relay(spark) as stage_next:
        summary, _, _ = _train_ngrams(
            docs, F.lit(True), order, stage, stage_next, save, AccessMode.ADDS
        )
    create_text_file(spark, f"{folder}/summary.json", json.dumps(asdict(summary)))
    return KatzModel(spark, folder)


def train_and_score(
    docs: DataFrame, is_training: Column, order: int = 3
) -> tuple[DataFrame, KatzSummary]:
    """Return the scores and summary of ``train_katz(docs.where(is_training), order).score(docs)`` without saving the model.

    The shuffle that counts an n-gram also returns the count to its occurrences, and each table is dropped
    after use, so this takes about half the time and disk space.
    """
    with workspace(docs.sparkSession) as stage, relay(docs.sparkSession) as stage_next:
        summary, contexts, blocks = _train_ngrams(
            docs,
            is_training,
            order,
            stage,
            stage_next,
            lambda *_: None,
            AccessMode.ADDS_AND_ASKS,
        )
        return _score_blocks(blocks, contexts, summary, per_token=False), summary
