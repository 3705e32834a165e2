from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.academic.reports import GRADES
from tallyhouse.functions.formatting import (
    format_template,
    format_money,
    format_quantity,
)
from tallyhouse.functions.labels import LabelScale
from tallyhouse.functions.means import partial_mean_aggregates, rounded_mean
from tallyhouse.functions.parsing import (
    parse_cell_text,
    to_strict_date,
    to_decimal,
    to_double,
    to_integer,
    to_lenient_date,
    to_whole_number,
)
from tallyhouse.functions.times import (
    from_micros,
    parse_date,
    to_micros,
    truncate_to_seconds,
)
from tests import plain
from tests.compare import to_tuples
from tests.tables import create_dataframe

NUMBER_LIKE_STRINGS = st.from_regex(
    r" ?[-+]?[0159]{0,20}\.?[0459]{0,5}([eE][-+]?[012]{1,2})? ?", fullmatch=True
)


def assert_expression_results(
    spark, expression: str, expected: dict, input_type: str = "string"
) -> None:
    input_df = create_dataframe(
        spark, f"x {input_type}", [(value,) for value in expected]
    )
    assert (
        dict(
            zip(expected, (row[0] for row in input_df.selectExpr(expression).collect()))
        )
        == expected
    )


def test_to_integer(spark):
    valid = {
        "17": 17,
        "+17": 17,
        " -017 ": -17,
        "0" * 30 + "5": 5,
        str(2**63 - 1): 2**63 - 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        " ",
        "17.0",
        "1e1",
        "№17",
        "1 7",
        "\t17",
        "17\n",
        "١٧",
        "17L",
        "--1",
        str(2**63),
    ]
    assert_expression_results(spark, to_integer("x"), valid | dict.fromkeys(invalid))


def test_to_decimal(spark):
    valid = {
        "2.": 2,
        ".5": 0.5,
        " +1e1 ": 10,
        "1.2345": Decimal("1.235"),
        "-0.0005": Decimal("-0.001"),
        "0.0004": 0,
    }
    invalid = [
        None,
        "",
        ".",
        "1,5",
        "nan",
        "inf",
        "Infinity",
        "1d",
        "0x10",
        "1e",
        "1e12",
        "999999999999.9995",
        "9" * 400,
    ]
    assert_expression_results(
        spark, to_decimal("x", "decimal(15,3)"), valid | dict.fromkeys(invalid)
    )


def test_extreme_exponents_do_not_hang_or_raise(spark):
    expected = {
        "1e-999999999": 0,
        "1e-99999999999": 0,
        "0e999999999": 0,
        "1e2147483647": None,
    }
    assert_expression_results(spark, to_decimal("x", "decimal(15,3)"), expected)


def test_to_whole_number(spark):
    valid = {
        "17.0": 17,
        " 1.7E1 ": 17,
        "1200e-2": 12,
        "0.0": 0,
        "9007199254740993.0": 9007199254740993,
    }
    assert_expression_results(
        spark,
        to_whole_number("x"),
        valid | dict.fromkeys(["0.1", "1e-40", "1." + "0" * 40 + "1", "1e19", "x"]),
    )


@settings(max_examples=8, deadline=None, database=None)
@given(st.lists(NUMBER_LIKE_STRINGS, min_size=40))
def test_numeric_parsing_matches_python_reference(spark, texts):
    parsed_df = create_dataframe(
        spark, "x string", [(text,) for text in texts]
    ).selectExpr(to_decimal("x", "decimal(15,3)"), to_whole_number("x"), to_double("x"))
    assert to_tuples(parsed_df) == [
        (plain.quantity(text), plain.whole(text), plain.score(text)) for text in texts
    ]


def test_to_strict_date(spark):
    valid = ["2024-02-29", "2024-02-29 00:00", "2024-02-29T23:59:59"]
    invalid = [
        "2025-02-29",
        "2025-13-01",
        "0000-01-01",
        "2025-3-07",
        "2025",
        " 2024-02-29",
        "2024-02-29 ",
        "2024-02-29\n",
    ]
    invalid += [
        "2024-02-29 24:00",
        "2024-02-29 10:60",
        "2024-02-29 10:00:60",
        "2024-02-29 10:00:00.5",
        "2024-02-29 10",
    ]
    assert_expression_results(
        spark,
        to_strict_date("x"),
        dict.fromkeys(valid, date(2024, 2, 29)) | dict.fromkeys(invalid),
    )


def test_to_lenient_date(spark):
    valid = [
        "07.03.2025",
        "7.3.2025 25:00",
        " 2025/3/07T",
        "2025-3-7 x\ny",
        "2025-03-07 25:00:00",
    ]
    invalid = [
        "",
        "2025-13-01",
        "29.02.2025",
        "07.03.25",
        "0000-1-1",
        "2025-3/7",
        "07/03/2025",
        "2025.03.07",
        "7.3.2025\n",
    ]
    assert_expression_results(
        spark,
        to_lenient_date("x"),
        dict.fromkeys(valid, date(2025, 3, 7)) | dict.fromkeys(invalid),
    )


def test_parse_cell_text_avoids_double_rounding(spark):
    prices = {
        "1.00499999999999999999": 1,
        "9999999999.9949999999": Decimal("9999999999.99"),
        "2.675": Decimal("2.68"),
    }
    assert_expression_results(
        spark,
        parse_cell_text("x", "decimal(12,2)"),
        prices | {"1e-999999999": 0, "1e10": None},
    )
    assert_expression_results(
        spark,
        parse_cell_text("x", "decimal(20,1)"),
        {"1234567890123456789.25": Decimal("1234567890123456789.3")},
    )


def test_parse_cell_text_rejects_unsupported_types():
    with pytest.raises(ValueError, match="boolean"):
        parse_cell_text("x", "boolean")


def test_money_and_quantity_formatting(spark):
    money = {
        "1234567.5": "1234567.50",
        "0.005": "0.01",
        "-0.005": "-0.01",
        "-0.004": "0.00",
        "0": "0.00",
    }
    assert_expression_results(spark, format_money("x"), money, "decimal(15,3)")
    quantities = {
        "2": "2.0",
        "100": "100.0",
        "0.25": "0.25",
        "-0.005": "-0.005",
        "0": "0.0",
        "0.5": "0.5",
    }
    assert_expression_results(spark, format_quantity("x"), quantities, "decimal(15,3)")


def test_truncate_to_seconds_ignores_time_zone(spark):
    timestamps = [
        datetime(2025, 3, 30, 2, 30, 59, 999_999),
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2025, 1, 1),
    ]
    assert_expression_results(
        spark,
        truncate_to_seconds("x"),
        {ts: ts.replace(microsecond=0) for ts in timestamps},
        "timestamp_ntz",
    )


def test_microseconds_round_trip_across_full_datetime_range(spark):
    timestamps = [
        datetime.min,
        datetime(1969, 12, 31, 23, 59, 59, 1),
        datetime(2025, 3, 30, 2, 30, 0, 7),
        datetime.max,
    ]
    micros_by_ts = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta.resolution for ts in timestamps
    }
    assert_expression_results(spark, to_micros("x"), micros_by_ts, "timestamp_ntz")
    assert_expression_results(
        spark,
        from_micros("x"),
        {micros: ts for ts, micros in micros_by_ts.items()},
        "bigint",
    )


def test_format_template_preserves_quotes_and_backslashes(spark):
    assert_expression_results(
        spark,
        format_template("it's {value}\\n {{%s}}\n", value="x"),
        {7: "it's 7\\n {%s}\n"},
        "int",
    )


def test_rounded_mean_rounds_once_and_handles_extreme_values(spark):
    groups = {
        1.01: [1.005],
        -1.01: [-1.005],
        4.0: [4.004999999, 4.005, 4.005],
        4.67: [5, 5, 4],
        5e299: [1e300, 4],
    }
    groups |= {
        1e9: [1e9],
        0.0: [-0.001],
        333333333.67: [1e17, 1000000001, -1e17],
        -0.33: [9e28, -1, -9e28],
    }
    groups |= {1e20: [1e20, 1e20], 9e28: [9e28, 9e28]}
    df = create_dataframe(
        spark,
        "expected double, x double",
        [(mean, x) for mean, values in groups.items() for x in values],
    )
    means_df = (
        df.groupBy("expected", "x")
        .agg(*partial_mean_aggregates("x"))
        .groupBy("expected")
        .agg(rounded_mean())
    )
    assert dict(means_df.collect()) == {mean: mean for mean in groups}


def test_scales_can_be_relabelled(spark):
    scores_df = create_dataframe(spark, "x double", [(5.0,), (5.5,), (3.99,), (2.0,)])
    assert to_tuples(
        scores_df.select(GRADES.relabelled("A", "B", "C", "it's F").label("x"))
    ) == [
        ("A",),
        ("B",),
        ("C",),
        ("it's F",),
    ]
    with pytest.raises(ValueError):
        LabelScale((">= 1",), ("only one",))


def test_parse_date():
    assert parse_date(" 2025-03-07 ") == date(2025, 3, 7)
    assert (date.today() - parse_date(None)).days in (0, -1)
    with pytest.raises(ValueError):
        parse_date("07.03.2025")
