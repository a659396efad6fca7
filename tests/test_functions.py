"""Tests for the column functions. All names, addresses and corrupted values are synthetic."""

import random
import re
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from pyspark.sql.functions import struct

from martwright.functions import dates, numbers, text
from martwright.functions.places import standard_province
from martwright.plans.webshop.cleaning import ACRONYMS
from tests.samples import evaluate_column_function, create_numbered_df


def generate_random_texts(tokens, count=3000):
    rng = random.Random(7)
    return {"".join(rng.choices(tokens, k=rng.randint(1, 6))) for _ in range(count)}


def test_trim_covers_all_unicode_whitespace():
    separators = "\x1c\x1d\x1e\x1f"
    assert set(text.WHITE_SPACE) == {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (
            text.trim_text,
            {
                "\t a b\xa0\n": "a b",
                text.WHITE_SPACE: None,
                "": None,
                None: None,
                "\x1fa": "\x1fa",
            },
        ),
        (
            text.lower_text,
            {" ANN@Shop.Example ": "ann@shop.example", "ÉI": "éi", " ": None},
        ),
        (text.to_upper, {"éi": "ÉI"}),
        (text.title_case, {"vIÉ Ⅳ": "Vié Ⅳ"}),
        (text.collapse_spaces, {f" a{text.WHITE_SPACE}b\tc ": "a b c", "\xa0": None}),
        (
            text.markers_to_null,
            {"N/A": None, "": None, " N/A": " N/A", "none": "none", "-1.#IND": None},
        ),
        (
            text.title_case,
            {
                "usb-c lead 3m": "Usb-C Lead 3M",
                " o'neil  JR": "O'Neil  Jr",
                "ชาHOT": "ชาhot",
                " ": None,
            },
        ),
        (
            lambda column: text.acronym_title_case(column, ACRONYMS),
            {
                "usb-c hub": "USB-C Hub",
                "portable  ssd 1tb": "Portable SSD 1TB",
                "o'neil": "O'neil",
                " ": None,
            },
        ),
        (
            text.text_layout,
            {" 14-May-2026": "99-AAA-9999", "๑é": "๑é", "\t": "", None: ""},
        ),
        (
            standard_province,
            {
                " BKK": "Bangkok",
                "ชลบุรี": "Chonburi",
                "chiang mai": "Chiang Mai",
                "": None,
            },
        ),
        (
            text.placeholder_email,
            {
                "Ann O'Lee Jr.": "ann.o.lee.jr@unknown.local",
                "Unknown": "unknown@unknown.local",
            },
        ),
        (
            numbers.parse_money,
            {
                "฿25,160.00": Decimal(25160),
                "THB -1.005": Decimal("-1.01"),
                "1e3": Decimal(13),
                ".5": Decimal("0.5"),
                "0.00" + "4" + "9" * 60: Decimal(0),
                **dict.fromkeys(
                    [
                        "-",
                        ".",
                        "1.2.3",
                        "1-2",
                        "free",
                        "9" * 17,
                        "9999999999999999.995",
                        "",
                        None,
                    ]
                ),
            },
        ),
        (
            numbers.unitless_numeral,
            {
                "THB 649.9": "649.9",
                "2 pcs": "2",
                "+3.": "+3.",
                **dict.fromkeys(["1,299.00", "10%", "three", "๓", "1 2"]),
            },
        ),
        (
            numbers.plain_numeral,
            {
                "\t-2.50 ": "-2.50",
                **dict.fromkeys(["1e3", "NaN", "5 pcs", "+", "5\n5"]),
            },
        ),
        (
            numbers.integer_part,
            {
                "2.9": 2,
                "-2.9": -2,
                "-.5": 0,
                "2147483647.9": 2**31 - 1,
                "2147483648": None,
            },
        ),
        (
            numbers.is_whole,
            {
                "3": True,
                "3.": True,
                "3.000": True,
                "9" * 60: True,
                "3." + "0" * 60 + "1": False,
            },
        ),
        (
            dates.parse_timestamp,
            {
                " 2026-03-08T02:30:00.25\t": datetime(2026, 3, 8, 2, 30, 0, 250000),
                "2026-01-02 03:04:05": datetime(2026, 1, 2, 3, 4, 5),
                **dict.fromkeys(
                    [
                        "2026-02-30 10:00:00",
                        "2026-01-01 24:00:00",
                        "2026-01-01",
                        "2026-01-01 10:00:00Z",
                    ]
                ),
            },
        ),
    ],
    ids=lambda param: getattr(param, "__name__", ""),
)
def test_column_function_returns_expected_values(spark, function, cases):
    assert evaluate_column_function(spark, function, cases) == cases


def test_non_latin_names_get_distinct_placeholder_emails(spark):
    emails = evaluate_column_function(
        spark, text.placeholder_email, ["สมชาย", "สมหญิง"]
    ).values()
    assert len(set(emails)) == 2 and all(
        re.fullmatch(r"[0-9a-f]{32}@unknown\.local", email) for email in emails
    )


def test_title_case_matches_python_str_title(spark):
    texts = generate_random_texts(
        ["Ab", "a", "B", "É", "é", " ", " ", "-", "'", "3", "\t", "_", "&"]
    )
    assert evaluate_column_function(spark, text.title_case, texts) == {
        value: value.strip().title() or None for value in texts
    }


def test_acronym_title_case_matches_reference_implementation(spark):
    def reference_title_case(label):
        def convert_token_case(match):
            token = match[0]
            return (
                token.upper()
                if re.search(r"\d", token) or token.upper() in ACRONYMS
                else token.capitalize()
            )

        return re.sub("[^ -]+", convert_token_case, " ".join(label.split())) or None

    texts = generate_random_texts(
        [
            "Mug",
            "Usb",
            "USB",
            "HD",
            "MI",
            "Tv",
            "a",
            "B",
            "é",
            " ",
            " ",
            "-",
            "'",
            "3",
            "๓",
            "\n",
        ]
    )
    result = evaluate_column_function(
        spark, lambda column: text.acronym_title_case(column, ACRONYMS), texts
    )
    assert result == {value: reference_title_case(value) for value in texts}


def test_title_case_handles_very_long_strings(spark):
    expected = " ".join(["Word"] * 50_000)
    for function in (
        text.title_case,
        lambda column: text.acronym_title_case(column, []),
    ):
        assert set(
            evaluate_column_function(
                spark, function, [expected, expected.upper() + " " * 50_000]
            ).values()
        ) == {expected}


def test_parse_date_uses_first_matching_format(spark):
    cases = {
        "04/01/2026": date(2026, 1, 4),
        "\xa01/8/2026\n": date(2026, 8, 1),
        "aPR 3, 2026": date(2026, 4, 3),
        "2024-2-29": date(2024, 2, 29),
        **dict.fromkeys(
            [
                "31/02/2026",
                "April 3, 2026",
                "0000-01-01",
                "+2026-01-02",
                "26-1-2",
                "2026-01-02 10:00",
            ]
        ),
        None: None,
    }
    formats = ["yyyy-M-d", "d/M/yyyy", "MMM d, yyyy"]
    assert (
        evaluate_column_function(
            spark, lambda column: dates.parse_date(column, formats), cases
        )
        == cases
    )


def test_parse_date_rejects_unsupported_format_field(spark):
    with pytest.raises(ValueError, match="yy"):
        dates.parse_date("value", ["d/M/yy"])


def test_calendar_attributes_and_date_key(spark):
    def build_calendar_struct(column):
        return struct(
            *(
                attribute.alias(name)
                for name, attribute in dates.calendar_attributes(column).items()
            )
        )

    (result,) = evaluate_column_function(
        spark, build_calendar_struct, [date(2026, 3, 8)], "date"
    ).values()
    assert tuple(result) == (20260308, 2026, 1, "Q1", 3, "March", 8, "Sunday", True)
    assert evaluate_column_function(spark, dates.date_of_key, [20260308], "int") == {
        20260308: date(2026, 3, 8)
    }


def test_truncation_to_seconds_ignores_session_time_zone(spark):
    timestamps = [
        datetime(2026, 3, 8, 2, 30, 59, 999999),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    result = evaluate_column_function(
        spark, dates.cut_to_seconds, timestamps, "timestamp_ntz"
    )
    assert result == {ts: ts.replace(microsecond=0) for ts in timestamps}


def test_amounts_are_rounded_once_even_at_type_limits(spark):
    rng = random.Random(3)
    sales = [
        (1, Decimal("1236.35"), Decimal(10)),
        (2**31 - 1, Decimal("-9999999999999999.99"), Decimal("-99999.9999")),
    ]
    for _ in range(2000):
        price, rate = Decimal(rng.randint(1, 10**5)).scaleb(-2), Decimal(
            rng.randint(0, 10**6)
        ).scaleb(-4)
        sales.append((rng.randint(-5, 30), price, rate))
    gross = numbers.gross_amount("quantity", "price")
    amounts_df = create_numbered_df(
        spark,
        {"quantity": "int", "price": numbers.PRICE_TYPE, "rate": numbers.RATE_TYPE},
        sales,
    ).select(
        "*",
        numbers.percent_of(gross, "rate"),
        numbers.apply_percent_discount(gross, "rate"),
        numbers.apply_rate_discount(gross, "rate"),
    )
    with localcontext(prec=60, rounding=ROUND_HALF_UP):
        for _, quantity, price, rate, *amounts in amounts_df.collect():
            factors = rate / 100, 1 - rate / 100, 1 - rate
            assert amounts == [
                (quantity * price * factor).quantize(Decimal("0.01"))
                for factor in factors
            ]
