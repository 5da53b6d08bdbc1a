"""Test scalar expressions for text, dates, CSV fields and monetary amounts."""

from datetime import date
from decimal import Decimal
from fractions import Fraction

from hypothesis import example, given, settings
from hypothesis import strategies as st

from tallyhouse.analytics.star import add_line_measures
from tallyhouse.functions import csv_text, text
from tallyhouse.functions.money import LINE_MEASURES, percentage
from tests.support import make_df


def evaluate_expression(spark, expression, expected):
    """Evaluate an expression with each key of ``expected`` as string column ``x`` and return results by input."""
    return dict(
        make_df(spark, "x string", zip(expected)).selectExpr("x", expression).collect()
    )


def round_to_amount(value):
    """Round an exact fraction half away from zero to four places, returning None if it exceeds 14 integer digits."""
    unscaled = int(abs(value) * 10_000 + Fraction(1, 2))
    return (
        None
        if unscaled >= 10**18
        else Decimal(unscaled if value >= 0 else -unscaled).scaleb(-4)
    )


def decimals(precision, scale):
    return st.integers(-(10**precision) + 1, 10**precision - 1).map(
        lambda unscaled: Decimal(unscaled).scaleb(-scale)
    )


def test_trims_only_leading_and_trailing_spaces(spark):
    expected = {
        " a b ": "a b",
        "\ta": "\ta",
        "a\u00a0": "a\u00a0",
        "   ": "",
        None: None,
    }
    assert evaluate_expression(spark, text.trim_spaces("x"), expected) == expected


def test_title_case_splits_on_spaces_and_applies_synonyms_last(spark):
    expected = {
        "IN-store": "In-store",
        " on  HOLD": "On  Hold",
        "COMPLETE ": "Completed",
        None: None,
    }
    assert (
        evaluate_expression(
            spark, text.normalise_title_case("x", {"Complete": "Completed"}), expected
        )
        == expected
    )


def test_email_validation_requires_full_match(spark):
    # Synthetic addresses.
    expected = {
        "a.b+c@example.com": True,
        "a@example.com\n": False,
        "a@example.c": False,
        "a b@example.com": False,
    }
    assert evaluate_expression(spark, text.is_email("x"), expected) == expected


def test_date_parsing_is_lenient_but_rejects_invalid_or_ambiguous_input(spark):
    expected = {
        " 2026-3-7\t": date(2026, 3, 7),
        "2026-03-07T09:41": date(2026, 3, 7),
        "2026-03": date(2026, 3, 1),
        "2026": date(2026, 1, 1),
        "2026-02-30": None,
        "07/03/2026": None,
        "today": None,
        "": None,
    }
    assert evaluate_expression(spark, text.try_parse_date("x"), expected) == expected


def test_escapes_special_characters_in_literals_and_identifiers(spark):
    for value in [
        "it's",
        "back\\slash",
        "`tick`",
        "a.b",
        "new\nline",
        "${spark.app.name}",
    ]:
        assert spark.range(1).selectExpr(text.literal(value)).first()[0] == value
    assert spark.range(1).toDF("a.`b").selectExpr(text.quoted("a.`b")).first()[0] == 0


def test_integer_cast_accepts_only_optional_sign_and_digits(spark):
    expected = {
        "+7": 7,
        "-007": -7,
        "3.0": None,
        " 3": None,
        "two": None,
        "2147483648": None,
    }
    assert (
        evaluate_expression(spark, csv_text.try_cast_field("x", "int"), expected)
        == expected
    )


def test_decimal_cast_rounds_half_away_from_zero(spark):
    expected = {
        "1.005": Decimal("1.01"),
        "-1.005": Decimal("-1.01"),
        "999.995": None,
        "1e2": None,
    }
    assert (
        evaluate_expression(
            spark, csv_text.try_cast_field("x", "decimal(5,2)"), expected
        )
        == expected
    )


def test_count_fields_ignores_quoted_commas(spark):
    expected = {"a": 1, "a,": 2, '"a,b",c': 2, '"say ""a,b""",,': 3}
    assert evaluate_expression(spark, csv_text.count_fields("x"), expected) == expected


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(st.lists(st.tuples(decimals(27, 4), decimals(27, 4)), min_size=40, max_size=40))
@example(
    [
        (Decimal(1), Decimal(0)),
        (Decimal("4999.9999"), Decimal(10**10)),
        (Decimal(-5000), Decimal(10**10)),
    ]
)
def test_percentage_avoids_double_rounding(spark, pairs):
    df = make_df(spark, "part decimal(28,4), whole decimal(28,4)", pairs)
    for part, whole, actual in df.selectExpr(
        "*", percentage("part", "whole", places=4)
    ).collect():
        assert actual == (
            round_to_amount(100 * Fraction(part) / Fraction(whole)) if whole else None
        )


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.integers(-9999, 9999), decimals(10, 2), decimals(5, 2), decimals(10, 2)
        ),
        min_size=40,
    )
)
@example(
    [
        (1, Decimal("0.01"), Decimal("0.50"), Decimal(0)),
        (-1, Decimal("0.01"), Decimal("0.50"), Decimal(0)),
    ]
)
def test_line_measures_are_exact(spark, lines):
    schema = "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2), cost_price decimal(10,2)"
    for quantity, price, discount_pct, cost, *actual in add_line_measures(
        make_df(spark, schema, lines)
    ).collect():
        gross = quantity * price
        discount = round_to_amount(Fraction(gross) * Fraction(discount_pct) / 100)
        assert actual == [
            gross,
            discount,
            gross - discount,
            gross - discount - quantity * cost,
        ]


def test_null_input_or_overflow_propagates_null_to_dependent_measures(spark):
    schema = "quantity int, unit_price decimal(10,2), discount_pct decimal(5,2), cost_price decimal(10,2)"
    lines_df = make_df(
        spark, schema, [(2, "5", None, "1"), (2_000_000_000, "99999999", "0", "1")]
    )
    assert add_line_measures(lines_df).select(*LINE_MEASURES).collect() == [
        (10, None, None, None),
        (None,) * 4,
    ]
