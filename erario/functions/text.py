"""String cleaning, matching and key generation for account labels and budget stages."""

from __future__ import annotations

import re
import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: six control characters and all separators.
WHITE_SPACE = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c)[0] == "Z"
)


def strip(text: Column) -> Column:
    """Remove leading and trailing whitespace, including the tabs and non-breaking spaces that ``trim`` leaves."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def matches(text: Column, pattern: str) -> Column:
    """Return whether a regex matches anywhere in the text. Null returns false, so the result is safe to negate."""
    return F.coalesce(F.rlike(text, F.lit(pattern)), F.lit(False))


def mentions(text: Column, *phrases: str) -> Column:
    """Return whether the text contains any phrase (case-insensitive, accent-sensitive). Null returns false."""
    if not phrases:
        return F.lit(False)
    if "" in phrases:
        return text.isNotNull()
    # A lookahead on the first letter before the alternation halves the cost of the search.
    first_letters = re.escape(
        "".join(phrase[0].lower() + phrase[0].upper() for phrase in phrases)
    )
    return matches(
        text, f"(?=[{first_letters}])(?iu:{'|'.join(map(re.escape, phrases))})"
    )


def is_one_of(text: Column, values: tuple[str, ...]) -> Column:
    """Return whether the text exactly equals any of the values. Null returns false."""
    return F.coalesce(text.isin(*values), F.lit(False))


@cache
def _accented_letters() -> dict[str, str]:
    """Map each letter whose NFD decomposition starts with a lowercase ASCII letter to that base letter."""
    base_letters = {
        letter: unicodedata.normalize("NFD", letter)[0]
        for letter in map(chr, range(0x80, 0x10000))
    }
    return {letter: base for letter, base in base_letters.items() if "a" <= base <= "z"}


def slug(label: Column, fold_accents: bool = False) -> Column:
    """Normalise a label into an account key of lowercase ASCII letters and digits, with ``_`` for whitespace.

    Other characters are removed, so "Educação" becomes ``educao``, matching the keys in existing
    stores. With ``fold_accents`` it becomes ``educacao``. Use the same setting throughout a store.
    """
    text = F.lower(label)
    if fold_accents:
        accent_map = _accented_letters()
        text = F.translate(text, "".join(accent_map), "".join(accent_map.values()))
    return F.regexp_replace(
        F.regexp_replace(text, r"(?U)[^a-z0-9\s]+", ""), r"(?U)\s+", "_"
    )
