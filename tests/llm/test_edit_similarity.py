import random

from pyspark.sql import functions as F

from erario.llm.edit_similarity import (
    are_within,
    greedy_edit_upper_bound,
    is_similar,
    is_within_edit_distance,
)
from tests.builders import make_df
from tests.llm.corpora import make_random_words, text_of


def test_optimized_similarity_checks_match_exact_levenshtein(spark):
    rng = random.Random(1)
    pairs = [("", ""), ("abcde", "abcdx"), ("abcd", "abcx")]
    for _ in range(2000):
        letters = rng.choices("abé  ", k=rng.randrange(60))
        edited = (
            rng.choice(["", "a", " ", "b a"]) if rng.random() < 0.15 else letter
            for letter in letters
        )
        pairs.append(("".join(letters), "".join(edited)))
    left, right = F.col("one"), F.col("other")
    distances_df = make_df(spark, "one string, other string", pairs).select(
        "*", F.levenshtein(left, right)
    )
    for *texts, distance, similar in distances_df.select(
        "*", is_similar(left, right, 0.8)
    ).collect():
        assert greedy_edit_upper_bound(*texts) >= distance
        assert is_within_edit_distance(
            *texts, distance
        ) and not is_within_edit_distance(*texts, distance - 1)
        assert are_within(*texts, distance) and not are_within(*texts, distance - 1)
        assert similar == (5 * distance <= max(map(len, texts)))


def test_greedy_upper_bound_counts_only_inserted_and_replaced_words():
    assert greedy_edit_upper_bound("a b c d e f g h", "a b new c d e ff g h") == len(
        "new "
    ) + len("ff ")


def test_distance_check_is_exact_for_long_texts_when_greedy_alignment_fails():
    words = make_random_words(4000, "long")
    original = text_of(words)
    shortened = text_of(words[:1000], words[1300:])
    distance = len(original) - len(shortened)
    assert greedy_edit_upper_bound(original, shortened) > len(original) / 5
    assert is_within_edit_distance(
        original, shortened, distance
    ) and not is_within_edit_distance(original, shortened + "?", distance - 1)
    assert not is_within_edit_distance(
        original, text_of(sorted(words)), len(original) // 5
    )


def test_distance_check_is_exact_when_alphabet_exceeds_cache_size():
    text = "".join(map(chr, range(0x1F300, 0x1F600))) * 2
    edited = "ab" + text[:700] + text[701:-1] + "c"
    assert is_within_edit_distance(text, edited, 4) and not is_within_edit_distance(
        text, edited, 3
    )
