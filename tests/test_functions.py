"""Edge case tests for column expressions."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import make_date_row, day, in_order
from tillstar.functions.calendar import calendar_attributes, iso_year, week_start
from tillstar.functions.parsing import (
    blank_to_null,
    is_digits,
    parse_date,
    parse_date_as,
    parse_price,
    parse_quantity,
)
from tillstar.functions.text import plain_words, squeeze


@pytest.fixture(params=[True, False], ids=["ansi", "lenient"])
def check(request, spark, configure):
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(column_fn, expected: dict) -> None:
        input_df = spark.createDataFrame([(text,) for text in expected], "text string")
        assert (
            dict(in_order(input_df.select("text", column_fn(F.col("text")))))
            == expected
        )

    return assert_outputs


def test_parse_price_keeps_only_digits_and_dots(check):
    prices = {
        "150USD": "150",
        "$1,234.50": "1234.5",
        "-10.00": "10",
        "12,50": "1250",
        "1e3": "13",
        "18.": "18",
    }
    prices |= {
        "Rs. 500": "0.5",
        ".5": "0.5",
        "": "0",
        None: "0",
        "N/A": "0",
        "٣": "0",
        "0" * 60 + "1": "1",
    }
    prices |= {
        "19.99995": "20",
        "0.00004" + "9" * 50: "0",
        "99999999999999.99994": "99999999999999.9999",
    }
    invalid = ["1.2.3", ".", "123456789012345", "99999999999999.99995", "9" * 500]
    check(
        parse_price,
        {text: Decimal(price) for text, price in prices.items()}
        | dict.fromkeys(invalid),
    )


def test_parse_price_optionally_preserves_sign(check):
    check(
        lambda text: parse_price(text, keep_sign=True),
        {"-$10": -10, "10-": -10, "10": 10, None: 0, "-.": None},
    )


def test_parse_quantity_accepts_only_32_bit_integers(check):
    invalid = [
        "2.0",
        "2.5",
        "1e2",
        "1_000",
        "",
        None,
        "+",
        "--2",
        "2147483648",
        "٣",
        "\x015",
        "5\xa0",
    ]
    valid = {
        "5": 5,
        "05": 5,
        " 5 ": 5,
        "+5": 5,
        "\t5\r\n": 5,
        "0" * 30 + "5": 5,
        "-2147483648": -(2**31),
    }
    check(parse_quantity, valid | dict.fromkeys(invalid))


def test_parse_date_accepts_day_first_and_iso_formats(check):
    dates = {
        "15-01-23": "2023-01-15",
        "5-1-23": "2023-01-05",
        "2023-01-15": "2023-01-15",
        "23-01-15": "2015-01-23",
    }
    dates |= {
        "01-01-68": "2068-01-01",
        "01-01-69": "1969-01-01",
        "29-02-00": "2000-02-29",
        "1582-10-10": "1582-10-10",
    }
    invalid = [
        "31-02-23",
        "2023-02-31",
        "15-01-2023",
        "15-01-23 ",
        "15-01-23\n",
        "0999-01-01",
        "2023-1-15",
    ]
    invalid += ["1000-02-29", "0-1-23", "1-13-23", "", None]
    check(
        parse_date,
        {text: day(date) for text, date in dates.items()} | dict.fromkeys(invalid),
    )


def test_parse_date_with_custom_format(check):
    invalid = dict.fromkeys(
        ["03x02x2024", "3.2.2024", "30.02.2024", "03.02.0999", "03.02.2024 ", None]
    )
    check(
        lambda text: parse_date_as(text, "dd.mm.yyyy"),
        {"03.02.2024": day("2024-02-03"), **invalid},
    )
    check(
        lambda text: parse_date_as(text, "mm/dd/yyyy"),
        {"03/02/2024": day("2024-03-02")},
    )
    with pytest.raises(ValueError, match="once each"):
        parse_date_as(F.lit(""), "dd/mm/yy")


def test_is_digits_accepts_only_ascii_digits(check):
    invalid = dict.fromkeys(["", None, "-1", "1.0", " 1", "1\n", "٣"], False)
    check(is_digits, {"0": True, "007": True, "9" * 40: True, **invalid})


def test_only_empty_strings_become_null(check):
    check(blank_to_null, {"": None, None: None, " ": " ", "York": "York"})


def test_name_normalization_and_tokenization(check):
    check(squeeze, {"North  Ést\t": "northÉst\t", " ": ""})
    check(
        plain_words,
        {
            "Crème  SYRUP #2": ["creme", "syrup", "2"],
            "Cre\u0300me": ["creme"],
            None: [],
            "—": [],
        },
    )


def test_calendar_attributes_match_python_regardless_of_time_zone(spark, configure):
    # Samoa skipped 30 December 2011.
    configure({"spark.sql.session.timeZone": "Pacific/Apia"})
    dates_df = spark.sql("SELECT explode(sequence(0, 6000)) AS n").select(
        F.expr("DATE '2010-01-01' + n AS d")
    )
    for *attributes, year, monday in in_order(
        dates_df.select(
            "d", *calendar_attributes("d").values(), iso_year("d"), week_start("d")
        )
    ):
        date = attributes[0]
        assert tuple(attributes) == make_date_row(date.isoformat())
        assert (year, monday) == (
            date.isocalendar().year,
            date - datetime.timedelta(days=date.weekday()),
        )
