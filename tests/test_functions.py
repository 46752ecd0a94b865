from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from erario.functions import labels, numbers, text
from tests.builders import make_df


@pytest.fixture
def check(spark):
    def check_cases(expression, cases, column_type="string"):
        df = make_df(spark, f"value {column_type}", [(value,) for value in cases])
        assert dict(df.select("value", expression(F.col("value"))).collect()) == cases

    return check_cases


def test_strip_removes_only_leading_and_trailing_unicode_whitespace(check):
    check(
        text.strip,
        {"\t a\xa0b\xa0\u3000\n": "a\xa0b", "\u200ba": "\u200ba", " ": "", None: None},
    )


def test_mentions_ignores_case_but_not_accents(check):
    cases = {
        "EDUCAÇÃO Básica": True,
        "Educacao": False,
        "FUNDEB (70%)": True,
        "70": False,
        None: False,
    }
    check(lambda label: text.mentions(label, "educação", "(70%)"), cases)


def test_mentions_handles_no_phrases_and_empty_phrase(check):
    check(text.mentions, {"a": False, None: False})
    check(
        lambda label: text.mentions(label, "x", ""), {"a": True, "": True, None: False}
    )


def test_slug_drops_accented_letters_and_keeps_leading_underscore(check):
    cases = {
        "Educação": "educao",
        "(-) MDE": "_mde",
        "1.1 - Creche": "11_creche",
        "Ensino\xa0Superior": "ensino_superior",
        "MDE_total": "mdetotal",
        "Ensino\r\n\tMédio": "ensino_mdio",
    }
    check(text.slug, cases)


def test_slug_with_accent_folding_keeps_base_letters(check):
    cases = {
        "EDUCAÇÃO": "educacao",
        "Educac\u0327a\u0303o": "educacao",
        "ệ 1º ø": "e_1_",
    }
    check(lambda label: text.slug(label, fold_accents=True), cases)


def test_to_amount_parses_exact_decimals_and_returns_null_for_invalid_input(check):
    valid = {
        "1e3": "1000",
        " -1.005 ": "-1.01",
        "0.004": "0",
        "+.5": "0.5",
        "0e99": "0",
        "1e-99999999": "0",
    }
    valid["999999999999999999.99"] = "999999999999999999.99"
    invalid = [
        "1,5",
        "NaN",
        "Infinity",
        "1d",
        "",
        "1\n",
        "١",
        "999999999999999999.995",
        "1e99999999999",
        None,
    ]
    check(
        numbers.to_amount,
        {raw: Decimal(amount) for raw, amount in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_is_nonzero_number_uses_unrounded_value(check):
    check(
        numbers.is_nonzero_number,
        {"0.004": True, "-1e-400": True, "-0.00": False, "0e5": False, "1x": False},
    )


def test_to_integer_truncates_toward_zero(check):
    cases = {
        "12.7": 12,
        "-12.7": -12,
        "2147483647.9": 2**31 - 1,
        "2147483648": None,
        "817e2": 81700,
        "n/d": None,
    }
    check(lambda raw: numbers.to_integer(raw, "int"), cases)


def test_divide_to_cents_avoids_double_rounding(spark):
    cases = [
        ("0.05", 10, "0.01"),
        ("-0.05", 10, "-0.01"),
        ("10737418.23", 2**31 - 1, "0"),
        ("10.00", 3, "3.33"),
    ]
    df = make_df(
        spark,
        "amount decimal(30,2), n int",
        [(Decimal(amount), n) for amount, n, _ in cases],
    )
    quotients = df.select(
        numbers.divide_to_cents(F.col("amount"), F.col("n"))
    ).collect()
    assert [quotient for (quotient,) in quotients] == [
        Decimal(expected) for *_, expected in cases
    ]


def test_to_integer_does_not_round_up_high_precision_decimals(check):
    check(
        lambda raw: numbers.to_integer(raw, "int"),
        {"19999." + "9" * 20: 19999, "1.99999e4": 19999},
    )


def test_size_band_lower_bounds_are_inclusive(check):
    cases = {
        0: "Muito Pequeno",
        19_999: "Muito Pequeno",
        20_000: "Pequeno",
        100_000: "Médio",
        750_000: "Grande",
    }
    check(labels.size_band, cases, "int")


def test_period_labels(check):
    check(labels.period_label, {0: "Anual (DCA)", 3: "3º Bimestre (RREO)"}, "int")


def test_money_text_uses_half_even_rounding(check):
    cases = {
        "1234.5": "R$ 1,234.50",
        "-7": "R$ -7.00",
        "35.005": "R$ 35.00",
        "35.015": "R$ 35.02",
        "-0.005": "R$ 0.00",
    }
    check(
        labels.money_text,
        {Decimal(amount): formatted for amount, formatted in cases.items()},
        "decimal(31,3)",
    )
