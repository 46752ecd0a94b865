"""Statistical tests of whether a token was drawn uniformly at random from its encoding's alphabet."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Sequence
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

# Character classes of common secret key encodings, ordered by increasing alphabet size.
ENCODINGS = {
    "hex": (digits, "abcdef"),
    "upper hex": (digits, "ABCDEF"),
    "base32": (ascii_uppercase, "234567"),
    "base36": (digits, ascii_lowercase),
    "upper base36": (digits, ascii_uppercase),
    "base62": (digits, ascii_uppercase, ascii_lowercase),
    "base64": (ascii_uppercase, ascii_lowercase, digits + "+/"),
    "base64url": (ascii_uppercase, ascii_lowercase, digits + "-_"),
}


def infer_encoding(token: str) -> str | None:
    """Return the smallest matching encoding, or None if none matches or the token uses only one character class."""
    token_chars = set(token)
    for name, char_classes in ENCODINGS.items():
        if token_chars.issubset("".join(char_classes)):
            return None if any(map(token_chars.issubset, char_classes)) else name
    return None


def _normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def uniformity_p_value(
    observed: Sequence[int], expected_probs: Sequence[float]
) -> float:
    """Return the p-value of Pearson's chi-squared test, using the Wilson-Hilferty approximation."""
    n, dof = sum(observed), len(observed) - 1
    statistic = sum(
        (count - n * prob) ** 2 / (n * prob)
        for count, prob in zip(observed, expected_probs)
    )
    variance = 2 / (9 * dof)
    return _normal_tail(
        (math.cbrt(statistic / dof) - 1 + variance) / math.sqrt(variance)
    )


def runs_test_p_value(categories: Sequence[int]) -> float:
    """Return the two-sided p-value of the runs test, conditional on the category counts (Barton-David)."""
    n = len(categories)
    counts = Counter(categories).values()
    sum_squares = sum(count**2 for count in counts)
    sum_cubes = sum(count**3 for count in counts)
    variance = (
        sum_squares * (sum_squares + n * (n + 1)) - 2 * n * sum_cubes - n**3
    ) / (n * n * (n - 1))
    excess_runs = (
        1
        + sum(prev != curr for prev, curr in pairwise(categories))
        - (n + 1 - sum_squares / n)
    )
    return (
        2 * _normal_tail(max(abs(excess_runs) - 0.5, 0) / math.sqrt(variance))
        if variance > 0
        else 1.0
    )


def serial_correlation_p_value(values: Sequence[int]) -> float:
    """Return the two-sided p-value of the circular lag-1 serial correlation test (Knuth)."""
    n, total = len(values), sum(values)
    denominator = n * math.sumprod(values, values) - total**2
    if not denominator:
        return 0.0
    correlation = (
        n * math.sumprod(values, [*values[1:], values[0]]) - total**2
    ) / denominator
    return 2 * _normal_tail(
        abs(correlation + 1 / (n - 1)) * (n - 1) * math.sqrt((n + 1) / (n * (n - 3)))
    )


def randomness_p_value(token: str, encoding: str) -> float:
    """Return the Bonferroni-corrected minimum p-value of all tests, for a token of at least four characters.

    Short tokens have too few repeats to reveal a non-uniform distribution, so character classes are tested too.
    """
    char_classes = ENCODINGS[encoding]
    alphabet = "".join(char_classes)
    class_lookup = [
        class_id for class_id, members in enumerate(char_classes) for _ in members
    ]
    values = [alphabet.index(character) for character in token]
    class_ids = [class_lookup[value] for value in values]
    p_values = (
        uniformity_p_value(
            [token.count(character) for character in alphabet],
            [1 / len(alphabet)] * len(alphabet),
        ),
        uniformity_p_value(
            [class_ids.count(i) for i in range(len(char_classes))],
            [len(c) / len(alphabet) for c in char_classes],
        ),
        runs_test_p_value(class_ids),
        serial_correlation_p_value(values),
    )
    return min(1.0, len(p_values) * min(p_values))
