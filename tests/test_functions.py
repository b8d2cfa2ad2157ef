"""Edge-case tests for scalar expressions. All names are synthetic."""

import unicodedata
from decimal import ROUND_HALF_UP, Decimal

import pytest

from careerrank.config import Calendar, Era, Weights
from careerrank.functions.literals import literal
from careerrank.functions.numbers import to_decimal, format_two_decimals
from careerrank.functions.scores import tier
from careerrank.functions.seasons import end_year, utc_date
from careerrank.functions.text import name_key, normalize_ascii_words, trim_whitespace
from careerrank.models.mixes import parse_weight_mixes
from careerrank.models.ranking import composite
from tests.support import create_df


def evaluate(spark, expression: str, data_type: str, values) -> list:
    return [
        row[0]
        for row in create_df(spark, f"x {data_type}", zip(values))
        .selectExpr(expression)
        .collect()
    ]


def test_name_key_expression_omits_hangul_syllables():
    """A regex character class listing every Hangul syllable overflows the task's stack and kills its JVM."""
    assert "한" not in name_key("x") and len(name_key("x").encode()) < 20_000


def test_name_key_normalizes_names(spark):
    expected_keys = {
        "Bo Plain": "bo plain",
        "Šarūnas Mureșan": "sarunas muresan",
        "Tav B. C. Orulé Jr. II": "tav c orule jr",
        "T.J. O'Vel-Dax, Jr.": "tj oveldax,",
        "Jim III": "jim",
        "Jim \t IV": "jim",
        "Jim Jr\n": "jim jr\n",
        "Jim\xa0Jr": "jim\xa0jr",
        " Jim  Dee ": " jim  dee ",
        "José Đoe O’Łø": "jose đoe o’łø",
        "İzel ΟΔΌΣ": "izel οδος",
        "Йозеф Ёж": "иозеф еж",
        "김한": unicodedata.normalize("NFD", "김한"),
        "": "",
        None: None,
    }
    assert evaluate(spark, name_key("x"), "string", expected_keys) == list(
        expected_keys.values()
    )
    decomposed = [name and unicodedata.normalize("NFD", name) for name in expected_keys]
    assert evaluate(spark, name_key("x"), "string", decomposed) == list(
        expected_keys.values()
    )


def test_name_key_strips_diacritics_from_decomposable_characters(spark):
    """Each character is wrapped in digits so that it is not treated as an initial or a final sigma."""
    names = [
        f"0{char}0"
        for char in map(chr, range(0x30000))
        if not unicodedata.is_normalized("NFD", char)
    ]
    decomposed = (unicodedata.normalize("NFD", name) for name in names)
    stripped = (
        [char for char in chars if unicodedata.category(char) != "Mn"]
        for chars in decomposed
    )
    assert evaluate(spark, name_key("x"), "string", names) == [
        "".join(chars).lower() for chars in stripped
    ]


@pytest.mark.parametrize("scale", [1, 2, 3])
def test_to_decimal_rounds_half_away_from_zero(spark, scale):
    midpoints = [
        Decimal(units * 10 + 5).scaleb(-scale - 1) for units in range(-20_000, 20_000)
    ]
    expected = [
        midpoint.quantize(Decimal(1).scaleb(-scale), ROUND_HALF_UP)
        for midpoint in midpoints
    ]
    assert (
        evaluate(spark, to_decimal("x", 6, scale), "double", map(float, midpoints))
        == expected
    )


def test_to_decimal_returns_null_on_overflow_or_non_finite_input(spark):
    values = [9999.94, 9999.95, float("inf"), float("nan"), None]
    assert evaluate(spark, to_decimal("x", 5, 1), "double", values) == [
        Decimal("9999.9"),
        None,
        None,
        None,
        None,
    ]


def test_score_formatting_matches_python(spark):
    values = [2.675, -0.001, 0.125, 0.5, 12345.678]
    assert evaluate(
        spark, format_two_decimals("x", "-"), "double", [*values, None]
    ) == [*(f"{v:.2f}" for v in values), "-"]


def test_tier_bounds_are_inclusive(spark):
    labels = evaluate(
        spark,
        tier("x", {"mid": 1.5, "top": 3.0}, "low"),
        "double",
        [3.0, 2.999, 1.5, -4.0, None],
    )
    assert labels == ["top", "mid", "mid", "low", "low"]


def test_composite_skips_null_and_unweighted_scores(spark):
    career = create_df(
        spark,
        "peak_z double, winning_z double, era_score double, longevity_z double",
        [(2, None, 1, None)],
    )
    weight_mixes = [
        Weights(),
        Weights(350, 300, 200, 150),
        Weights(-5, 1, 1, 1),
        Weights(0, 9, 0, 9),
    ]
    assert list(career.selectExpr(*map(composite, weight_mixes)).first()) == [
        90 / 55,
        90 / 55,
        1.0,
        None,
    ]


def test_word_normalization_keeps_only_ascii_alphanumerics(spark):
    assert evaluate(
        spark, normalize_ascii_words("x"), "string", ["İt's No.1—DRAFTé\n", "…"]
    ) == ["t s no 1 draft", ""]


def test_trims_unicode_whitespace(spark):
    assert evaluate(
        spark, trim_whitespace("x"), "string", ["\xa0\t a  b\N{EM SPACE}\n", "\x85"]
    ) == ["a  b", ""]


def test_sql_literals_round_trip(spark):
    values = ["it's \\ 100% é", "${spark.app.name}", 0.1, 1e-320, -(2**62), None]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_seasons_handle_century_rollover(spark):
    assert [
        len(Calendar().seasons(era)) for era in (Era.LEGACY, Era.MODERN, Era.BOTH)
    ] == [23, 30, 53]
    assert Calendar().seasons(Era.MODERN)[3] == "1999-00"
    assert evaluate(spark, end_year("x"), "string", ["1999-00"]) == [2000]


def test_utc_date_ignores_session_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "Asia/Tokyo"})
    day = (
        spark.range(1)
        .selectExpr(utc_date("TIMESTAMP '2026-08-31 23:59:59.9Z'"))
        .first()[0]
    )
    assert day.isoformat() == "2026-08-31"


def test_parses_weights_from_query_strings(spark):
    expected_weights = {
        None: (35, 30, 20, 15),
        "peak=-5&win=250&era=1e999&long=-0": (0, 100, 100, 0),
        "peak=12.5&win=.5&era=1e1&long=007": (12.5, 0.5, 10, 7),
        "peak=NaN&win=15px&era=3,5&long=0x10": (35, 30, 20, 15),
        "p%65ak=%34%30&win=+20+&era=%C2%A09&long=%20": (40, 20, 9, 0),
        "peak=5%&win=%zz&era=%FF&%=1": (35, 30, 20, 15),
        "peak=x&peak=90&win&PEAK=1&offera=2&long=1=2": (35, 0, 20, 15),
    }
    parsed = parse_weight_mixes(
        create_df(
            spark, "mix_id int, query_string string", enumerate(expected_weights)
        ),
        Weights(),
    )
    assert [tuple(row[1:]) for row in parsed.collect()] == list(
        expected_weights.values()
    )
