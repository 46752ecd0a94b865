"""Fill-in-the-middle (FIM) training examples (Bavarian et al., "Efficient Training of Language Models to Fill in
the Middle", 2022): each text is split into a prefix, middle and suffix, and the middle is moved to the end.

Texts are split at token boundaries. A token is a word with its leading ASCII whitespace, or the trailing
whitespace of a text. ``index_boundaries`` fits a learned rank index to all token boundaries of each text, and
``apply_fim_transform`` looks up the split points in that index using only built-in functions. The indexed table
can therefore be stored once and re-split with a different seed for every epoch. No shuffle is required.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.batches import Columns, map_chunks, sizes_to_offsets
from erario.llm.documents import select_keyed_texts
from erario.llm.rank_index import (
    INDEX_TYPE,
    MAX_ERROR_LIMIT,
    fit_indexes,
    last_rank,
    offset_at,
)
from erario.llm.words import get_utf8_buffer

PLAIN = "plain"
PREFIX_FIRST = "psm"
SUFFIX_FIRST = "spm"


@dataclass(frozen=True)
class FimConfig:
    """FIM settings: the seed, the percentage of texts to transform, the percentage of those in SPM form, and markers."""

    seed: int = 42
    percent: int = 50
    suffix_first_percent: int = 80
    prefix_marker: str = "<P>"
    suffix_marker: str = "<S>"
    middle_marker: str = "<M>"

    def __post_init__(self):
        has_nested_markers = any(a in b for a, b in permutations(self.markers, 2))
        pairs = product(self.markers, repeat=2)
        if has_nested_markers or any(
            b.startswith(a[i:]) for a, b in pairs for i in range(1, len(a))
        ):
            raise ValueError(
                "markers must not contain or overlap each other, or a text couldn't be restored"
            )

    @property
    def markers(self) -> tuple[str, str, str]:
        """The prefix, suffix and middle markers, in that order."""
        return self.prefix_marker, self.suffix_marker, self.middle_marker


def _token_boundaries(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token boundaries of all texts and the number of boundaries per text.

    A text's boundaries are 0 followed by the code point offset at which each token ends.
    """
    data, _ = get_utf8_buffer(texts)
    lead_bytes = data[data & 0xC0 != 0x80]
    is_whitespace = (lead_bytes == 0x20) | (lead_bytes - np.uint8(0x09) <= 0x0D - 0x09)
    text_offsets = sizes_to_offsets(pc.utf8_length(texts).to_numpy())
    is_token_end = np.zeros(len(lead_bytes) + 1, bool)
    is_token_end[1:-1] = ~is_whitespace[:-1] & is_whitespace[1:]
    is_token_end[text_offsets] = True
    token_ends = np.flatnonzero(is_token_end)[1:]
    first_tokens = np.searchsorted(token_ends, text_offsets, side="right")
    n_tokens = np.diff(first_tokens)
    return (
        np.insert(
            token_ends - np.repeat(text_offsets[:-1], n_tokens), first_tokens[:-1], 0
        ),
        n_tokens + 1,
    )


def _index_chunk(piece: pa.RecordBatch, max_error: int) -> Columns:
    boundaries = fit_indexes(*_token_boundaries(piece["text"]), max_error)
    return {"doc_id": piece["doc_id"], "text": piece["text"], "boundaries": boundaries}


def index_boundaries(docs: DataFrame, max_error: int = 32) -> DataFrame:
    """Return each row's ``doc_id`` and ``text`` with a rank index of its token ``boundaries``.

    ``max_error`` bounds the prediction error in code points. It affects only the index size, never the results.
    """
    if not 0 <= max_error <= MAX_ERROR_LIMIT:
        raise ValueError(f"max_error must be between 0 and {MAX_ERROR_LIMIT}")
    schema = f"doc_id long, text string, boundaries {INDEX_TYPE}"
    return map_chunks(
        select_keyed_texts(docs).drop("text_hash"),
        partial(_index_chunk, max_error=max_error),
        schema,
    )


def apply_fim_transform(
    indexed_df: DataFrame, config: FimConfig = FimConfig()
) -> DataFrame:
    """Apply the FIM transform to the output of ``index_boundaries``. See ``fill_in_middle`` for the result columns."""
    text = F.col("text")
    form = F.col("form")
    index = F.col("boundaries")
    digest = F.sha2(
        F.concat(F.lit(f"{config.seed}:"), F.col("doc_id").cast("string")), 256
    )
    rand_a, rand_b, rand_fim, rand_form = (
        F.conv(F.substring("digest", 8 * n + 1, 8), 16, 10).cast("long")
        for n in range(4)
    )
    split_ranks = [rand % (last_rank(index) + 1) for rand in (rand_a, rand_b)]
    is_eligible = (text != "") & ~F.greatest(
        *(text.contains(marker) for marker in config.markers)
    )
    fim_form = F.when(
        rand_form % 100 < config.suffix_first_percent, SUFFIX_FIRST
    ).otherwise(PREFIX_FIRST)
    sampled_df = indexed_df.withColumn("digest", digest).withColumns(
        {
            "form": F.when(
                (rand_fim % 100 < config.percent) & is_eligible, fim_form
            ).otherwise(PLAIN),
            "start": F.least(*split_ranks),
            "stop": F.greatest(*split_ranks),
        }
    )
    split_df = sampled_df.withColumns(
        {
            name: F.when(form != PLAIN, offset_at(index, F.col(name)))
            for name in ("start", "stop")
        }
    )

    start, stop = F.col("start"), F.col("stop")
    segments = (
        F.left(text, start),
        F.substr(text, stop + 1),
        F.substr(text, start + 1, stop - start),
    )
    prefix, suffix, middle = (
        F.concat(F.lit(marker), segment)
        for marker, segment in zip(config.markers, segments)
    )
    output = (
        F.when(form == PREFIX_FIRST, F.concat(prefix, suffix, middle))
        .when(form == SUFFIX_FIRST, F.concat(suffix, prefix, middle))
        .otherwise(text)
    )
    return split_df.select(
        "doc_id",
        last_rank(index).alias("n_tokens"),
        "form",
        start.alias("prefix_chars"),
        (stop - start).alias("middle_chars"),
        output.alias("text"),
    )


def fill_in_middle(docs: DataFrame, config: FimConfig = FimConfig()) -> DataFrame:
    """Return one row per row of ``docs`` with its ``doc_id``, ``n_tokens``, ``form`` and transformed ``text``.

    The form is ``psm`` (prefix, suffix, middle), ``spm`` (suffix, prefix, middle) or ``plain`` (unchanged).
    ``prefix_chars`` and ``middle_chars`` count code points and are null for plain texts. Equal split points give
    an empty middle. All random values are derived from the SHA-256 of the seed and the ID, so duplicate rows and
    task retries give the same result. A text stays plain if it is null or empty, contains a marker, or has no ID.
    """
    return apply_fim_transform(index_boundaries(docs), config)


def restore_original_text(
    text: Column, form: Column, config: FimConfig = FimConfig()
) -> Column:
    """Reconstruct the original text from the ``text`` and ``form`` produced by ``fill_in_middle``."""
    prefix, suffix, middle = config.markers

    def extract_between(marker: str, next_marker: str) -> Column:
        return F.substring_index(F.substring_index(text, next_marker, 1), marker, -1)

    middle_text = F.substring_index(text, middle, -1)
    return (
        F.when(
            form == PREFIX_FIRST,
            F.concat(
                extract_between(prefix, suffix),
                middle_text,
                extract_between(suffix, middle),
            ),
        )
        .when(
            form == SUFFIX_FIRST,
            F.concat(
                extract_between(prefix, middle),
                middle_text,
                extract_between(suffix, prefix),
            ),
        )
        .otherwise(text)
    )
