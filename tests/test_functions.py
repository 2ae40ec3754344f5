from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import to_multiset, make_df
from tillhouse.functions import codes, dates, money, numbers
from tillhouse.functions.numbers import MinusSignMode
from tillhouse.operators.filters import filter_date_range
from tillhouse.operators.joins import skew_join
from tillhouse.periods import Period

MAX_PRECISION_DIGITS = "1234567890" * 3 + "12345678"


def evaluate(spark, data_type, inputs, *expressions):
    rows = (
        make_df(spark, f"x {data_type}", [(value,) for value in inputs])
        .select("x", *expressions)
        .collect()
    )
    return {row[0]: row[1] if len(expressions) == 1 else tuple(row[1:]) for row in rows}


def test_parse_amount_in_each_minus_sign_mode(spark):
    expected = {
        "1,234.50": (123450,) * 4,
        "5-": (-5, 0, 5, 0),
        "-5": (-5, -5, 5, 5),
        " -5": (-5, 0, 5, 0),
        " 1.2.3 ": (123,) * 4,
        f"-{MAX_PRECISION_DIGITS}": (-int(MAX_PRECISION_DIGITS),) * 2
        + (int(MAX_PRECISION_DIGITS),) * 2,
        **dict.fromkeys(
            [
                None,
                "",
                "-",
                "abc",
                "1e3",
                "+4",
                "1 2",
                "7\n",
                "٣",
                MAX_PRECISION_DIGITS + "9",
            ],
            (0,) * 4,
        ),
    }
    assert (
        evaluate(
            spark,
            "string",
            expected,
            *(numbers.parse_amount("x", mode) for mode in MinusSignMode),
        )
        == expected
    )


def test_parse_quantity_allows_one_decimal_point_and_rounds_half_away_from_zero(spark):
    expected = {
        "1,234.500": 1235,
        "2.5-": -3,
        "2.499": 2,
        ".5": 1,
        "5.": 5,
        f"{MAX_PRECISION_DIGITS[:-1]}.4": int(MAX_PRECISION_DIGITS[:-1]),
    }
    malformed = ["1.2.3", ".", "1e3", f"{MAX_PRECISION_DIGITS}.0"]
    expressions = numbers.parse_quantity("x"), numbers.is_malformed_quantity("x")
    assert evaluate(spark, "string", [*expected, *malformed, None], *expressions) == {
        **{text: (value, False) for text, value in expected.items()},
        **dict.fromkeys(malformed, (0, True)),
        None: (0, False),
    }


def test_debit_credit_sign_preserves_38_digit_precision(spark):
    signed_amount = numbers.parse_amount(
        F.lit(MAX_PRECISION_DIGITS)
    ) * numbers.debit_credit_sign("x")
    expected = {
        "H": -int(MAX_PRECISION_DIGITS),
        "h": int(MAX_PRECISION_DIGITS),
        "S": int(MAX_PRECISION_DIGITS),
        None: int(MAX_PRECISION_DIGITS),
    }
    assert evaluate(spark, "string", expected, signed_amount) == expected


@pytest.mark.parametrize(
    ("parse", "good", "bad"),
    [
        (numbers.parse_amount, "5", "1e3"),
        (numbers.parse_quantity, "5", "1.2.3"),
        (dates.parse_dotted_date, "1.2.2024", "x"),
    ],
)
def test_strict_parsing_rejects_malformed_input_but_allows_null(
    spark, parse, good, bad
):
    strict_expr = parse("x", strict=True)
    assert evaluate(spark, "string", [good, None], strict_expr) == evaluate(
        spark, "string", [good, None], parse("x")
    )
    with pytest.raises(PySparkException, match=f"Not a .*: {bad}"):
        evaluate(spark, "string", [bad], strict_expr)


def test_parse_dotted_date(spark):
    expected = {
        "29.02.2024": date(2024, 2, 29),
        "1.3.1900": date(1900, 3, 1),
        "31.12.9999": date(9999, 12, 31),
        **dict.fromkeys(
            [
                None,
                "00.00.0000",
                "29.02.2023",
                "31.12.1899",
                "2024-03-12",
                "1.3.24",
                "1.3.2024\n",
                " 1.3.2024",
            ]
        ),
    }
    assert evaluate(spark, "string", expected, dates.parse_dotted_date("x")) == expected


def test_parse_date_key(spark):
    expected = {
        20240229: date(2024, 2, 29),
        **dict.fromkeys([None, 0, -20240101, 20240230, 20241301, 18991231, 2**31 - 1]),
    }
    assert evaluate(spark, "int", expected, dates.parse_date_key("x")) == expected


def test_next_period_start(spark):
    expected = {"1": date(2024, 2, 1), "01": date(2024, 2, 1), "12": date(2025, 1, 1)}
    expected |= dict.fromkeys([None, "0", "13", "1 ", "001", "1-1"])
    assert (
        evaluate(spark, "string", expected, dates.next_period_start(F.lit("2024"), "x"))
        == expected
    )


@pytest.mark.parametrize(
    ("as_of", "week", "month_end", "month_start"),
    [
        ("2021-03-01", ("2021-02-22", "2021-02-28"), "2021-02-28", "2021-02-01"),
        ("2021-03-03", ("2021-02-22", "2021-02-28"), "2021-02-28", "2021-03-01"),
        ("2021-03-07", ("2021-02-22", "2021-02-28"), "2021-02-28", "2021-03-01"),
        ("2021-03-17", ("2021-03-08", "2021-03-14"), "2021-02-28", "2021-03-01"),
        ("2021-04-01", ("2021-03-22", "2021-03-28"), "2021-03-31", "2021-03-01"),
    ],
)
def test_reporting_periods(as_of, week, month_end, month_start):
    day = date.fromisoformat(as_of)
    assert Period.last_week(day) == Period.parse(*week)
    assert Period.last_month(day).last.isoformat() == month_end
    assert Period.reporting_month(day) == Period.parse(month_start, week[1])


def test_date_expressions_match_period_bounds(spark):
    expected = {
        day: (
            *vars(Period.last_week(day)).values(),
            Period.last_month(day).last,
            Period.reporting_month(day).first,
        )
        for day in Period.parse("2023-12-01", "2025-03-31").days()
    }
    bounds = (
        *dates.last_full_week("x"),
        dates.previous_month_end("x"),
        dates.reporting_month_start("x"),
    )
    assert evaluate(spark, "date", expected, *bounds) == expected


@pytest.mark.parametrize("days", [-1, 0, 40, 400])
def test_date_string_filter_matches_parsed_date_filter(spark, days):
    period = Period(date(2024, 2, 5), date(2024, 2, 5) + timedelta(days=days))
    rows = [
        (f"{d:0{day_width}}.{m:0{month_width}}.2024",)
        for d in range(33)
        for m in range(14)
        for day_width in (1, 2, 3)
        for month_width in (1, 2)
    ]
    df = make_df(spark, "x string", rows)
    expected_df = df.where(
        dates.parse_dotted_date("x").between(period.first, period.last)
    )
    assert to_multiset(filter_date_range(df, "x", period)) == to_multiset(expected_df)


def test_timestamp_ntz_ignores_session_time_zone(spark, configure):
    in_range = [
        datetime(2024, 3, 10),
        datetime(2024, 3, 10, 2, 30),
        datetime(2024, 3, 10, 23, 59, 59, 999999),
    ]
    out_of_range = [datetime(2024, 3, 9, 23, 59), datetime(2024, 3, 11)]
    configure({"spark.sql.session.timeZone": "America/Los_Angeles"})
    df = make_df(
        spark,
        "x timestamp_ntz",
        [(timestamp,) for timestamp in in_range + out_of_range],
    )
    filtered_df = filter_date_range(df, "x", Period.parse("2024-03-10", "2024-03-10"))
    date_parts_df = filtered_df.select(dates.date_parts("x").alias("at"))
    assert to_multiset(date_parts_df, "at.weekday", "at.hour") == to_multiset(
        [("Sunday", 0), ("Sunday", 2), ("Sunday", 23)]
    )


def test_gross_price_removes_tax_only_from_normal_price(spark):
    price = F.lit(Decimal("1000.00"))
    expected = {"N": (909, Decimal("909.09")), "n": (1000, 1000), None: (1000, 1000)}
    assert (
        evaluate(
            spark,
            "string",
            expected,
            *(money.gross_price(price, "x", scale) for scale in (0, 2)),
        )
        == expected
    )


def test_unit_cost_rounds_half_away_from_zero_without_precision_loss(spark):
    cases = [
        (1300, 12, 108),
        (5, 2, 3),
        (-5, 2, -3),
        (5, -2, -3),
        (4_999_996, 10**7, 0),
        (7, 0, None),
        (0, 3, 0),
    ]
    cases.append(
        (int(MAX_PRECISION_DIGITS), 700, (int(MAX_PRECISION_DIGITS) + 350) // 700)
    )
    df = make_df(
        spark, "value decimal(38,0), pieces decimal(38,0)", [case[:2] for case in cases]
    )
    assert to_multiset(
        df.withColumn("cost", money.unit_cost("value", "pieces"))
    ) == to_multiset(cases)


def test_strip_leading_zeros(spark):
    expected = {"00100": "100", "000": "", " 01": " 01", None: None}
    assert (
        evaluate(spark, "string", expected, codes.strip_leading_zeros("x")) == expected
    )


def test_case_insensitive_rtrim_collation_is_opt_in(spark):
    left_df = make_df(spark, "code string", [("ab ",)])
    right_df = make_df(spark, "code string", [("AB",)])
    assert skew_join(left_df, right_df, ["code"]).isEmpty()
    collated_dfs = (
        df.withColumn("code", codes.collate_case_insensitive_rtrim("code"))
        for df in (left_df, right_df)
    )
    assert skew_join(*collated_dfs, ["code"]).count() == 1
