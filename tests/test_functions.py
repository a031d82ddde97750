"""Test the shared column expressions."""

from decimal import Decimal

import pytest
from pyspark.sql.functions import lit

from ledgerflow.functions import dates, numbers, text
from tests.builders import day


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(build_expr, *inputs):
        return list(
            spark.range(1).select(*(build_expr(lit(value)) for value in inputs)).first()
        )

    return evaluate_expr


def test_fold_ignores_case_and_accents_but_not_spaces(evaluate):
    texts = ["Non Catégorisé ", "CAFE\u0301", "ΑΘΉΝΑ", "Việt", "한글 🎂", "a\u00a0b"]
    expected = ["non categorise ", "cafe", "αθηνα", "viet", "한글 🎂", "a\u00a0b"]
    assert evaluate(text.fold, *texts) == expected
    assert [text.fold_literal(value) for value in texts] == expected


def test_normalizes_payee_and_strips_noise(evaluate):
    cases = {
        "x1234 epicerie  centrale 12/03 14h30": "EPICERIE CENTRALE",
        "VIR INST DE MME DUPONT": "DUPONT",
        "M.OU MME\u00a0\u00a0ZED\t01/02": "ZED",
        "MC DONALDS": "DONALDS",
        " X1234 DE ZED": "X1234 DE ZED",
        "ZED 01/02 ": "ZED 01/02",
        "DE": "DE",
        "DE " * 20_000 + "ZED" + " 01/02" * 20_000: "ZED",
    }
    cleaned = evaluate(
        lambda payee: text.strip_payee_noise(text.normalize_payee(payee)), *cases
    )
    assert cleaned == list(cases.values())


def test_escapes_user_input_into_valid_like_patterns(evaluate):
    cases = {
        r"a\%b\_": r"a\%b\_",
        r"a\b": "ab",
        "a\\": r"a\\",
        r"a\\": r"a\\",
        r"\\\x": r"\\x",
    }
    assert evaluate(text.like_pattern, *cases) == list(cases.values())
    assert evaluate(text.like_literal, "5%_\\") == [r"5\%\_\\"]


def test_parses_only_valid_dates_in_exact_formats(evaluate):
    date_strings = [
        "2024-02-29",
        "29/02/2024",
        "30/02/2024",
        "2024-2-9",
        "2024-02-29 ",
        "0000-01-01",
    ]
    assert (
        evaluate(dates.parse_day, *date_strings) == [day("2024-02-29")] * 2 + [None] * 4
    )
    compact_strings = ["20240229235959[-5:EST]", "2024022", "2024-02-29"]
    assert evaluate(dates.parse_compact_date, *compact_strings) == [
        day("2024-02-29"),
        None,
        None,
    ]


def test_rounds_half_away_from_zero(evaluate):
    assert evaluate(lambda col: numbers.round_double(col, 1), 0.25, -0.25, 0.75) == [
        0.3,
        -0.3,
        0.8,
    ]
    assert str(evaluate(lambda col: numbers.round_double(col, 4), -1e-9)) == "[0.0]"
    ratios = evaluate(
        lambda col: numbers.rounded_ratio(lit(1.0), col, 8), 512.0, -512.0, 0.0
    )
    assert ratios == [0.00195313, -0.00195313, None]


def test_precise_quotient_avoids_double_rounding(evaluate):
    def divide_by_million(numerator):
        divisor = lit(1_000_000).cast("bigint")
        quotient = numbers.precise_quotient(numerator.cast("decimal(38,4)"), divisor)
        return quotient.cast("decimal(28,4)")

    numerators = ["49.9999", "50", "-50", "1" + "0" * 26 + "50"]
    expected = ["0", "0.0001", "-0.0001", "1" + "0" * 22 + ".0001"]
    assert evaluate(divide_by_million, *numerators) == [
        Decimal(value) for value in expected
    ]


def test_find_root_of_increasing_and_decreasing_functions(evaluate):
    def solve(sign):
        return numbers.find_root(lambda x: sign * (x * x - 2), 0.0, 10.0)

    assert evaluate(solve, 1, -1) == pytest.approx([2**0.5] * 2, abs=1e-11)
