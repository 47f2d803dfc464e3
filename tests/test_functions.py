import pytest
from pyspark.sql import functions as F

from feederlake.functions.cells import decimal_text, parse_cell, get_unparseable_text
from feederlake.functions.dates import (
    LENIENT_ISO_DATE_FORMAT,
    date_format_to_regex,
    to_month_index,
    from_month_index,
    parse_date,
    parse_timestamp,
)
from feederlake.functions.numbers import is_finite, is_positive
from feederlake.functions.projects import size_band, normalize_technology
from feederlake.functions.text import is_blank
from tests.support import INF, NAN, assert_rows, day, moment


def assert_expression_results(
    spark, expression, cases, null_cases=(), data_type="string"
):
    """Assert that an expression on column x maps ``cases`` as given and ``null_cases`` to null."""
    expected = [*cases.items(), *((value, None) for value in null_cases)]
    df = spark.createDataFrame([(x,) for x, _ in expected], f"x {data_type}")
    assert_rows(df.select("x", expression), expected)


def test_is_blank_treats_only_spaces_as_whitespace(spark):
    cases = {None: True, "": True, "  ": True, "\t": False, " ": False, " a ": False}
    assert_expression_results(spark, is_blank("x"), cases)


def test_is_finite_and_is_positive_never_return_null(spark):
    non_finite = dict.fromkeys([None, NAN, INF, -INF], False)
    assert_expression_results(
        spark, is_finite("x"), {**non_finite, 0.0: True, -1.0: True}, data_type="double"
    )
    assert_expression_results(
        spark,
        is_positive("x"),
        {**non_finite, 0.0: False, 1e-9: True},
        data_type="double",
    )


def test_decimal_text(spark):
    cases = {
        "500": 500.0,
        " -7.5 ": -7.5,
        "+.5": 0.5,
        "5.": 5.0,
        "1E3": 1000.0,
        "0": 0.0,
    }
    invalid = [
        "",
        ".",
        "ABC",
        "NaN",
        "Infinity",
        "1e999",
        "1,240.5",
        "1.5d",
        "5\t",
        "5\n",
        "٣",
        None,
    ]
    assert_expression_results(spark, decimal_text("x"), cases, invalid)


@pytest.mark.parametrize(
    ("data_type", "readable", "unreadable"),
    [
        ("int", {" +007 ": 7, "-2147483648": -(2**31)}, ["2147483648", "1.0", "1e3"]),
        ("bigint", {"9223372036854775807": 2**63 - 1}, ["9223372036854775808"]),
        ("double", {"NaN": NAN, " 2.5 ": 2.5}, ["nan", "inf", "1e999", "3.5 MW"]),
        (
            "date",
            {" 2024-02-29": day("2024-02-29")},
            ["2025-02-29", "2025-2-3", "2025"],
        ),
        ("boolean", {"TRUE": True, " false ": False}, ["y", "1"]),
        (
            "timestamp_ntz",
            {
                "2025-03-09T02:30:00": moment("2025-03-09 02:30"),
                "2025-01-02": moment("2025-01-02"),
            },
            ["2025-01-02 03:04", "2025-01-02 24:00:00", "2025-01-02 03:04:05Z"],
        ),
    ],
)
def test_cells_are_parsed_strictly_and_unparseable_text_is_preserved(
    spark, data_type, readable, unreadable
):
    blanks = [None, "", "  "]
    assert_expression_results(
        spark, parse_cell("x", data_type), readable, [*unreadable, *blanks]
    )
    unparseable_cases = {text: text for text in unreadable}
    assert_expression_results(
        spark,
        get_unparseable_text("x", data_type),
        unparseable_cases,
        [*readable, *blanks],
    )


def test_parse_date_with_strict_formats(spark):
    invalid = [
        "2026-13-45",
        "2026-6-15",
        " 2026-06-15",
        "2026-06-15\n",
        "2026-06",
        "0000-01-01",
        None,
    ]
    assert_expression_results(
        spark, parse_date("x"), {"2026-06-15": day("2026-06-15")}, invalid
    )
    us_cases = {"06/05/2026": day("2026-06-05")}
    assert_expression_results(
        spark,
        parse_date("x", "MM/dd/yyyy"),
        us_cases,
        ["6/5/2026", "02/30/2026", "TBD"],
    )
    dotted_cases = {"30.05.2025": day("2025-05-30")}
    assert_expression_results(
        spark, parse_date("x", "dd.MM.yyyy"), dotted_cases, ["30/05/2025"]
    )


def test_parse_date_with_lenient_iso_format(spark):
    cases = {
        "2026": day("2026-01-01"),
        "2026-7": day("2026-07-01"),
        " 2026-7-4 ": day("2026-07-04"),
        "2026-07-04T23:59:00-05": day("2026-07-04"),
        "2026-07-04 or later": day("2026-07-04"),
    }
    invalid = [
        "2026-07 x",
        "Q3 2027",
        "2026-02-30",
        "+2026-07-04",
        "12026-07-04",
        "2026-07-04\t",
    ]
    assert_expression_results(
        spark, parse_date("x", LENIENT_ISO_DATE_FORMAT), cases, invalid
    )


def test_parse_date_converts_offset_timestamps_to_utc(spark):
    cases = {
        "2025/07/09 22:15:00-05": day("2025-07-10"),
        "2025/07/09 00:15:00+0530": day("2025-07-08"),
        "2025/07/09 00:00:00Z": day("2025-07-09"),
    }
    invalid = [
        "2025/07/09 22:15:00",
        "2025/07/09 22:15:00-05:00",
        "2025/07/09 24:00:00Z",
    ]
    assert_expression_results(
        spark, parse_date("x", "yyyy/MM/dd HH:mm:ssX"), cases, invalid
    )


def test_parse_timestamp_preserves_time_in_session_dst_gap(spark):
    cases = {"03/09/2025 02:30": moment("2025-03-09 02:30")}
    assert_expression_results(
        spark,
        parse_timestamp("x", "MM/dd/yyyy HH:mm"),
        cases,
        ["03/09/2025", "03/09/2025 02:30:00"],
    )


def test_rejects_unsupported_date_format_fields():
    with pytest.raises(ValueError, match="MMM"):
        date_format_to_regex("dd MMM yyyy")


def test_month_index_converts_back_to_date(spark):
    cases = {day("2025-12-31"): day("2026-01-01"), day("2026-11-15"): day("2026-12-01")}
    assert_expression_results(
        spark, from_month_index(to_month_index(F.col("x")) + 1), cases, [None], "date"
    )


def test_normalizes_technology_aliases(spark):
    cases = {
        **dict.fromkeys(["Solar", "SOLAR", "PV", "pv"], "Solar"),
        **dict.fromkeys(["Wind", "wind"], "Wind"),
        **dict.fromkeys(["Battery", "BESS"], "Battery"),
        **{unmapped: unmapped for unmapped in ["PV ", "HYDRO", "", None]},
    }
    assert_expression_results(spark, normalize_technology("x"), cases)


def test_size_band_upper_bounds_are_inclusive(spark):
    cases = {0.05: "small", 0.0501: "medium", 1.0: "medium", 1.01: "large"}
    assert_expression_results(spark, size_band("x"), cases, data_type="double")
