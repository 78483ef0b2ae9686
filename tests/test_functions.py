"""Edge-case tests for the column expressions."""

from datetime import date, datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.builders import EM_SPACE, NO_BREAK_SPACE, column, create_df
from wagelens.functions.dates import (
    fiscal_year,
    month_key,
    month_range,
    parse_date,
    to_the_second,
)
from wagelens.functions.numbers import (
    format_thousands,
    lenient_int,
    lenient_number,
    percent,
    strict_int,
)
from wagelens.functions.pay import normalize_unit, parse_amount
from wagelens.functions.text import (
    WHITE_SPACE,
    email_address,
    label,
    normalize_text,
    word_bigrams,
    words,
)


def assert_function_outputs(spark, function, expected, data_type="string"):
    results = (
        column(spark, expected, f"x {data_type}").select(function(F.col("x"))).collect()
    )
    assert dict(zip(expected, (row[0] for row in results), strict=True)) == expected


def test_trim_characters_match_regex_whitespace_class(spark):
    all_chars = "".join(chr(code_point) for code_point in range(1, 0xD800))
    regex_whitespace = (
        column(spark, [all_chars])
        .select(F.regexp_replace("x", r"(?U)\S", ""))
        .first()[0]
    )
    assert regex_whitespace == WHITE_SPACE


def test_normalize_text_trims_only_leading_and_trailing_whitespace(spark):
    assert_function_outputs(
        spark,
        normalize_text,
        {
            f"\t a{EM_SPACE}b{NO_BREAK_SPACE}\n": f"a{EM_SPACE}b",
            "à": "à",
            " ": "",
            None: None,
        },
    )


def test_labels_are_null_when_blank(spark):
    assert_function_outputs(
        spark,
        lambda text: label(text, "upper"),
        {" größe ": "GRÖSSE", EM_SPACE: None, "": None, None: None},
    )


def test_email_address_requires_at_sign(spark):
    assert_function_outputs(
        spark,
        email_address,
        {" HR@Mail.example\t": "hr@mail.example", "none": None, None: None},
    )


def test_word_bigrams_ignore_non_letters(spark):
    expected = {
        "Sr. Data-Analyst 2 é": ["sr data", "data analyst", "analyst é"],
        "one": [],
        "42": [],
        None: None,
    }
    assert_function_outputs(spark, lambda text: word_bigrams(words(text)), expected)


def test_parse_amount(spark):
    valid = {
        "$120,000.00": 120_000,
        "60 - 70": 60,
        ".5": 0.5,
        "72000.": 72_000,
        "+1.2e5": 120_000,
        "0": 0,
    }
    with_whitespace = {f"85{NO_BREAK_SPACE}500": 85_500, "5-\n6": 5}
    invalid = [
        "-500",
        "1e-3",
        "1e999",
        "45d",
        "0x1p3",
        "nan",
        "Infinity",
        "60 to 70",
        "1_000",
        "\N{FULLWIDTH DIGIT ONE}",
        "",
        None,
    ]
    assert_function_outputs(
        spark, parse_amount, valid | with_whitespace | dict.fromkeys(invalid)
    )


def test_normalize_unit(spark):
    valid = {
        "Year": "YEAR",
        "hour\n": "HOUR",
        " bi_weekly ": "BI-WEEKLY",
        "BiWeekly": "BI-WEEKLY",
        "Bi-Weekly": "BI-WEEKLY",
    }
    assert_function_outputs(
        spark,
        normalize_unit,
        valid | dict.fromkeys(["Bi Weekly", "Per Year", "", None]),
    )


def test_lenient_number_accepts_signs_and_rejects_currency(spark):
    valid = {"-1": -1, " +1\t": 1, "1e-3": 0.001, "0.5": 0.5}
    assert_function_outputs(
        spark,
        lenient_number,
        valid | dict.fromkeys(["$1", "1,000", "1d", "-1e999", "1 2", ".", None]),
    )


def test_lenient_int(spark):
    valid = {"01": 1, "+1": 1, f"{EM_SPACE}-3\n": -3, str(2**63 - 1): 2**63 - 1}
    assert_function_outputs(
        spark,
        lenient_int,
        valid | dict.fromkeys(["1.0", "1,000", "one", str(2**63), "", None]),
    )


@pytest.mark.parametrize("bad", ["1.0", None])
def test_strict_int_raises_on_invalid_input(spark, bad):
    with pytest.raises(PySparkException, match="x is no integer"):
        column(spark, ["1", bad]).select(strict_int("x")).collect()


def test_percentages_round_half_to_even(spark):
    df = create_df(
        spark, [(1, 16), (3, 16), (3, 2000), (5, 2000), (1, 0)], "part long, total long"
    )
    assert [row[0] for row in df.select(percent("part", "total", 1)).collect()] == [
        6.2,
        18.8,
        0.2,
        0.2,
        None,
    ]


def test_format_thousands(spark):
    assert_function_outputs(
        spark,
        format_thousands,
        {104_250.5: "104,250", 1_234_567.5: "1,234,568", 0.0: "0"},
        "double",
    )


def test_parse_date(spark):
    valid = {
        "2025-01-15 00:00:00": datetime(2025, 1, 15),
        "2025-03-09 02:30:00.25": datetime(2025, 3, 9, 2, 30, 0, 250_000),
        f"{EM_SPACE}2024-02-29\n": datetime(2024, 2, 29),
        "1/5/2025": datetime(2025, 1, 5),
        "12/31/2261": datetime(2261, 12, 31),
        "1678-01-01": datetime(1678, 1, 1),
    }
    invalid = [
        "2025-02-30",
        "13/1/2025",
        "45672",
        "2025",
        "2025-1-5",
        "2025-01-15T00:00:00",
        "2025-01-15 24:00:00",
    ]
    out_of_range = [
        "1677-12-31",
        "2262-01-01",
        "0024-03-21 00:00:00",
        "2025-01-15 00:00:00.1234567",
        "pending",
        None,
    ]
    assert_function_outputs(
        spark, parse_date, valid | dict.fromkeys(invalid + out_of_range)
    )


def test_calendar_keys_ignore_session_time_zone(spark):
    year_end = datetime(2024, 9, 30, 23, 59, 59)
    year_start = datetime(2024, 10, 1)
    assert_function_outputs(
        spark, month_key, {year_end: "2024-09", year_start: "2024-10"}, "timestamp_ntz"
    )
    assert_function_outputs(
        spark, fiscal_year, {year_end: 2024, year_start: 2025}, "timestamp_ntz"
    )
    assert_function_outputs(
        spark,
        to_the_second,
        {datetime(2025, 3, 9, 2, 30, 0, 5): "2025-03-09 02:30:00"},
        "timestamp_ntz",
    )


def test_month_range(spark):
    ranges_df = create_df(
        spark,
        [(date(2024, 12, 1), date(2025, 2, 1)), (date(2025, 2, 1), None)],
        "a date, b date",
    )
    months = [row[0] for row in ranges_df.select(month_range("a", "b")).collect()]
    assert months == [[date(2024, 12, 1), date(2025, 1, 1)], [date(2025, 2, 1)]]
