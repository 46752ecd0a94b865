"""Relative Lempel-Ziv parsing of words against one reference block (Kuruppu, Puglisi and Zobel, 2010)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import pairwise
from os.path import commonprefix

_UNKNOWN_WORD_SYMBOL = "\0"


class ReferenceBlock:
    """A sorted suffix index over a block of words, with each distinct word encoded as one character."""

    def __init__(self, words: Sequence[bytes]):
        self._symbols = {
            word: chr(code) for code, word in enumerate(dict.fromkeys(words), 1)
        }
        text = self._spell(words)
        self._suffixes = sorted(text[start:] for start in range(len(text)))

    def _spell(self, words: Sequence[bytes]) -> str:
        return "".join(
            [self._symbols.get(word, _UNKNOWN_WORD_SYMBOL) for word in words]
        )

    def _longest_match(self, text: str) -> int:
        """Return the length of the longest prefix of ``text`` that occurs in the block."""
        index = bisect_left(self._suffixes, text)
        return max(
            len(commonprefix([text, suffix]))
            for suffix in self._suffixes[max(index - 1, 0) : index + 1]
        )

    def _factors(self, text: str) -> Iterator[tuple[int, int]]:
        """Greedily factorize ``text`` into the longest substrings found in the block, skipping unknown words."""
        start = 0
        while start < len(text):
            if text[start] == _UNKNOWN_WORD_SYMBOL:
                start += 1
            else:
                stop = start + self._longest_match(text[start:])
                yield start, stop
                start = stop

    def shared_spans(
        self, words: Sequence[bytes], min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield spans of ``words`` whose union is exactly its matches of at least ``min_words`` words in the block.

        Long factors are matches themselves. A match can also cross one factor boundary, but never two, or the second
        factor would have been longer. The remaining matches are found by trying the starts just before each boundary.
        """
        text = self._spell(words)
        factors = list(self._factors(text))
        yield from (
            (start, stop) for start, stop in factors if stop - start >= min_words
        )
        for (left_start, left_stop), (right_start, right_stop) in pairwise(factors):
            max_stop = left_stop
            for start in range(
                max(left_start, left_stop - min_words) + 1,
                (
                    min(left_stop, right_stop - min_words + 1)
                    if left_stop == right_start
                    else 0
                ),
            ):
                stop = start + self._longest_match(text[start:right_stop])
                if stop - start >= min_words and stop > max_stop:
                    yield start, stop
                    if (max_stop := stop) == right_stop:
                        break
