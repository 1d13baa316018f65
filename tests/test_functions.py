"""Test column expressions against synthetic edge-case values for each rule."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import expr, lit

from specimenflow.functions import parsing, text, times
from tests.compare import count_rows, create_df

INVALID_DATES = [
    "2021-02-29",
    " 2020-01-02",
    "2020-01-02\n",
    "2020-01",
    "0000-01-01",
    "",
    None,
]
INVALID_COUNTS = ["2147483648", " 1", "1 ", "1\n", "1.0", "+", "٣", "", None]

CASES = {
    parsing.parse_date: {
        "2020-02-29": date(2020, 2, 29),
        "2020-1-2": date(2020, 1, 2),
        "2020-01-02 25:61 or so": date(2020, 1, 2),
        **dict.fromkeys(INVALID_DATES),
    },
    parsing.parse_count: {
        "+3": 3,
        "-2147483648": -2147483648,
        "0" * 30 + "7": 7,
        **dict.fromkeys(INVALID_COUNTS),
    },
    parsing.parse_weight: {
        "999.99": Decimal("999.99"),
        "070": Decimal(70),
        **dict.fromkeys(["1000", "70.", ".5", "70.123", "70,5", "70 kg", "70\n", ""]),
    },
    text.normal_form: {" a-b c": "ABC", "é-ß_\t": "éß_\t", "- -": ""},
    text.trimmed_upper: {"  a b ": "A B", "\ta ": "\tA "},
    text.beyond_latin1: {"ÿ\n": False, "Ā": True, "😀": True, None: None},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
@pytest.mark.parametrize("ansi", ["true", "false"])
def test_edge_cases(spark, configure, function, ansi):
    configure({"spark.sql.ansi.enabled": ansi})
    input_df = create_df(spark, [(value,) for value in CASES[function]], "typed")
    assert (
        dict(count_rows(input_df.select("typed", function("typed"))).keys())
        == CASES[function]
    )


def test_wall_clock_time_ignores_daylight_saving(spark):
    before_gap, in_gap = (
        expr(f"TIMESTAMP_NTZ '2020-03-08 {time}'") for time in ("01:00", "02:30")
    )
    bucket_diff = times.time_bucket(in_gap, 1800) - times.time_bucket(before_gap, 1800)
    assert spark.range(1).select(
        times.hours_between(before_gap, in_gap), bucket_diff
    ).first() == (1.5, 3)


def test_csv_line_uses_minimal_quoting(spark):
    fields = text.text_fields(
        [lit(value) for value in [" a ", 'b"c', "d,e", "f\rg", None, 7]]
    )
    assert (
        spark.range(1).select(text.csv_line(fields)).first()[0]
        == ' a ,"b""c","d,e","f\rg",,7'
    )
