"""The array routines that run inside tasks, against their plain definitions."""

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from erario.llm.batches import bounded_slices, stable_argsort
from erario.llm.relative_lz import ReferenceBlock
from erario.llm.simhash import fingerprints
from erario.llm.suffix_array import SuffixArray
from erario.llm.token_blocks import hash_words
from erario.llm.varints import pack, unpack
from erario.llm.words import LOWERCASE_TRANSLATION, split_words
from tests.llm.corpora import ascii_lower, split_on_ascii_whitespace

hypothesis_settings = settings(
    max_examples=200, deadline=None, database=None, derandomize=True
)
integer_strategy = st.integers(0, 300) | st.integers(0, 2**63 - 1)


@hypothesis_settings
@given(st.lists(st.lists(integer_strategy), min_size=1))
def test_varints_come_back_from_any_slice(runs):
    packed = pack(
        np.array(sum(runs, []), np.int64), np.array([len(run) for run in runs])
    )
    values, counts = unpack(packed[1:])
    assert (values.tolist(), counts.tolist()) == (
        sum(runs[1:], []),
        [len(run) for run in runs[1:]],
    )


def test_varints_come_back_across_strips():
    draw = np.random.default_rng(1)
    counts = np.append(
        draw.integers(0, 3, 500) * draw.integers(0, 900, 500), [0, 2**15]
    )
    values = draw.integers(0, 2**63, counts.sum()) >> draw.integers(0, 64, counts.sum())
    assert all(map(np.array_equal, unpack(pack(values, counts)), (values, counts)))


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.sampled_from([*"aA \t\x00é", "b" * 7, "b" * 23])).map("".join),
        min_size=2,
    )
)
def test_word_hashes_are_equal_exactly_where_the_words_are(texts):
    hashes, sizes = hash_words(pa.array(texts)[1:])
    words = [split_on_ascii_whitespace(ascii_lower(text)) for text in texts[1:]]
    assert sizes.tolist() == list(map(len, words))
    assert (
        len(set(hashes))
        == len(set(sum(words, [])))
        == len(set(zip(hashes, sum(words, []), strict=True)))
    )


@hypothesis_settings
@given(st.lists(integer_strategy))
def test_stable_order_is_a_stable_sort(keys):
    assert stable_argsort(np.array(keys, np.int64)).tolist() == sorted(
        range(len(keys)), key=keys.__getitem__
    )


@hypothesis_settings
@given(st.lists(st.integers(0, 30)))
def test_bounded_slices_cover_everything_within_their_budget(sizes):
    pieces = [sizes[piece] for piece in bounded_slices(np.array(sizes, np.int64), 10)]
    assert sum(pieces, []) == sizes
    assert all(piece and sum(piece[:-1]) < 10 for piece in pieces)


@hypothesis_settings
@given(st.lists(st.text("aZÉ \t\n\x0b\x0c\r\x1c\x85\u00a0"), min_size=2))
def test_words_are_split_at_ascii_white_space_only(texts):
    words, sizes = split_words(pa.array(texts)[1:], LOWERCASE_TRANSLATION)
    expected = [split_on_ascii_whitespace(ascii_lower(text)) for text in texts[1:]]
    assert (words.to_pylist(), sizes.tolist()) == (
        sum(expected, []),
        [len(some) for some in expected],
    )


def test_a_fingerprint_bit_needs_a_strict_majority_however_many_features_vote():
    lists = [
        [str(n % 300).encode() for n in range(size)]
        for size in (0, 1, 2, 254, 255, 256, 0, 1000)
    ]
    lists.append([b"x"] * 700)

    def by_counting(features):
        hashes = [xxhash.xxh64_intdigest(feature, 42) for feature in features]
        return sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
        )

    assert fingerprints(lists).view(np.uint64).tolist() == list(map(by_counting, lists))


@hypothesis_settings
@given(
    st.text("abc", min_size=1, max_size=40),
    st.text("abcd", max_size=40),
    st.integers(1, 6),
)
def test_factors_and_their_boundaries_cover_exactly_the_shared_windows(
    reference, target, window
):
    spans = ReferenceBlock(list(reference)).shared_spans(list(target), window)
    starts = [
        start
        for start in range(len(target) - window + 1)
        if target[start : start + window] in reference
    ]
    assert {n for span in spans for n in range(*span)} == {
        start + n for start in starts for n in range(window)
    }


def test_a_window_that_a_greedy_cut_splits_is_still_found():
    assert list(ReferenceBlock(list("abc-bcde")).shared_spans(list("abcde"), 4)) == [
        (1, 5)
    ]


@hypothesis_settings
@given(
    st.lists(st.integers(0, 2), max_size=40),
    st.lists(st.integers(-1, 2), max_size=15),
    st.integers(1, 4),
)
def test_a_suffix_array_gives_all_maximal_matches(text, pattern, least):
    tokens, query = [*text, 3], [*pattern, -1]
    index = SuffixArray(np.array(tokens))
    assert index.order.tolist() == sorted(
        range(len(tokens)), key=lambda start: tokens[start:]
    )
    expected = [
        (at, start, length)
        for at in range(len(query))
        for start in range(len(tokens))
        if query[at - 1] != tokens[start - 1]
        if (
            length := next(
                n for n in range(len(query)) if query[at + n] != tokens[start + n]
            )
        )
        >= least
    ]
    found = index.maximal_matches(np.array(query), np.full(len(query), least))
    assert sorted(map(tuple, found.T.tolist())) == expected
